"""From raw documents to token ids: filter, deduplicate, protect, mix and encode a corpus.

Each stage takes (spark, docs, folder), works on all documents that the one before kept, and returns
what the next one gets. All but the last return the columns of `docs`.
"""

from __future__ import annotations

import os
import uuid
from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.bpe import encode, read_ranks
from tripflow.llm.jobs import WORD, rising_weights
from tripflow.llm.mixing import mix_sources, mixed_rows
from tripflow.llm.near_text import near_texts
from tripflow.llm.quality import learn_ratios, learned_cut, resampling_threshold, weigh
from tripflow.llm.storage import materialise
from tripflow.llm.surrogates import replace_personal
from tripflow.session import checkpoint_dir
from tripflow.sources.tables import read_table

# The encoder's workers share their machines' memory with what earlier stages still hold.
KEPT_CHUNKS = 50_000


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that importance resampling towards good text rejects."""
    labels = read_table(spark, folder, "labels")
    weighed = weigh(docs, learn_ratios(docs, labels))
    narrow = materialise(weighed.select("doc_id", "log_weight", "draw"))
    threshold = resampling_threshold(narrow, learned_cut(narrow, labels))
    return weighed.filter(F.col("draw") >= threshold).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, that with the smallest `doc_id`.

    Rows are told apart by a key of their own, as a `doc_id` may be missing or repeated.
    """
    path = f"{checkpoint_dir(spark)}/keyed-{uuid.uuid4().hex}"
    docs.withColumn("row_key", F.monotonically_increasing_id()).write.parquet(path)
    keyed = spark.read.parquet(path)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"]
    kept = (
        near_texts(keyed.select("row_key", "text"), "row_key")
        .join(keyed.select("row_key", "doc_id"), "row_key")
        .groupBy("component_id")
        .agg(first.alias("row_key"))
    )
    return keyed.join(kept, "row_key", "left_semi").select(*docs.columns)


def protect(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by made-up data of the same kind, keyed anew in each run."""
    replaced = replace_personal(docs, "doc_id", token_hex(32))
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and thin out sources to their weights, in shuffled shards."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    mixed = mix_sources(docs.withColumn("words", words), rising_weights, size="words")
    return mixed_rows(mixed, F.xxhash64(F.lit(1), "doc_id", "shard")).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every text; `ids` holds little-endian unsigned 32-bit token ids."""
    tokens = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return encode(docs.select("doc_id", "source", "text"), tokens, kept_chunks=KEPT_CHUNKS).select(
        "doc_id", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids"
    )


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("personal data", protect),
    ("source mix", mix),
    ("token ids", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the `documents` of `folder`, each written to shared storage and read again."""
    place = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{place}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
