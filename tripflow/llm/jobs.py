"""Jobs that apply the corpus operators to whole tables: (spark, folder) -> DataFrame."""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path
from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.alignment import alignments, text_key
from tripflow.llm.bpe import decode, encode, read_ranks
from tripflow.llm.language import identify, learn_languages
from tripflow.llm.mixing import Source, mix_sources
from tripflow.llm.near_text import near_texts
from tripflow.llm.near_vectors import near_vectors
from tripflow.llm.nearest import nearest
from tripflow.llm.quality import learn_ratios, learned_cut, resampling_threshold, weigh
from tripflow.llm.repeats import cut_spans, repeated_spans
from tripflow.llm.sharding import interleave
from tripflow.llm.storage import materialise
from tripflow.llm.surrogates import replace_personal
from tripflow.llm.urls import judge_urls, page_aliases
from tripflow.sources.tables import read_table

PAGE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
WORD = r"[^\x20\x09-\x0D]+"


def rising_weights(sources: Sequence[Source]) -> dict[Source, float]:
    """Weigh the sources 1, 2, 3, 1, 2, 3 and so on, in the order given."""
    return {name: 1.0 + place % 3 for place, name in enumerate(sources)}


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes, repeats counted."""
    documents = read_table(spark, folder, "documents")
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = materialise(documents.select("doc_id", "source", words.alias("size")))
    return mix_sources(sized, rising_weights, size="size").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size("copies")).alias("taken"),
        "source",
        "copies",
    )


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, each of 16 shards holding the sources in the same mix."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, folder, "documents").select(
        "doc_id",
        "source",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return interleave(rows, shards=16).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 400-byte strings that occur more than once."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    spans = repeated_spans(documents, "doc_id", length=400)
    removed = F.expr("aggregate(spans, 0L, (sum, span) -> sum + span.end - span.start)")
    return cut_spans(documents, spans, "doc_id").select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.coalesce(removed, F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "spans",
    )


def token_ids(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids, and of the text they decode to.

    `vocabulary` is a rank file; by default, the 50k byte-level one in $TOKENIZER_DIR.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokens = read_ranks(path)
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = encode(documents, tokens).select("doc_id", "ids")
    return decode(encoded, tokens).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's class of near-duplicates and its number of links, at a cosine of 0.95 or more."""
    return near_vectors(read_table(spark, folder, "embeddings"), "vec_id", similarity=0.95)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of near-duplicates and its number of links, on five-word shingles at 0.8 or more."""
    return near_texts(read_table(spark, folder, "documents"), "doc_id", similarity=0.8, words=5)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings found for every vector whose id is divisible by 20."""
    return nearest(read_table(spark, folder, "embeddings"), "vec_id", F.col("vec_id") % 20 == 0, count=20)


def blocked_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by host and path rules that reach aliases through redirects."""
    pages = read_table(spark, folder, "pages")
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return judge_urls(pages.select("page_id", "url"), "url", rules, page_aliases(pages))


def surrogate_documents(spark: SparkSession, folder: str, secret: str | None = None) -> DataFrame:
    """All documents with personal data replaced by made-up data of the same kind.

    Give a `secret` of your own to get the same replacements in several runs; otherwise each run draws one.
    """
    return replace_personal(read_table(spark, folder, "documents"), "doc_id", secret or token_hex(32))


def quality_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's importance weight and whether resampling towards good text keeps it."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels")
    ratios = learn_ratios(documents, labels)
    weighed = materialise(weigh(documents, ratios).select("doc_id", "log_weight", "draw"))
    threshold = resampling_threshold(weighed, learned_cut(weighed, labels))
    return weighed.withColumn("kept", F.col("draw") >= threshold)


def tokenizer_alignment(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies line up in each document, and how usual its pairs of tokens are.

    `vocabularies` is a folder with byte_bpe_50k.json and piece_bpe_32k.model; by default $TOKENIZER_DIR.
    """
    place = vocabularies or os.environ["TOKENIZER_DIR"]
    files = [Path(place, name).read_bytes() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    texts, _ = alignments(documents, *files)
    return documents.select("doc_id", text_key("text").alias("text_key")).join(texts, "text_key").drop("text_key")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones; the others are held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    documents = read_table(spark, folder, "documents").withColumn("held_out", held_out)
    network = learn_languages(documents.filter("NOT held_out"))
    return identify(documents.select("doc_id", "held_out", "text"), network).drop("text")
