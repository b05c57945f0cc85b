"""Language identification: accuracy on documents it has not seen, and odd rows."""

import os

from pyspark.sql import functions as F

from tripflow.llm import jobs, language


def test_languages_of_unseen_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = jobs.languages(spark, folder).join(documents, "doc_id").filter("held_out")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert right[0] >= 0.95 and 0 <= right[1] <= right[2] <= 1


def test_odd_texts_and_labels(spark):
    # Made up: two "languages" that differ in their letters; a rare one; missing labels and texts.
    rows = [("abba baba " * (n % 5 + 1), "ab") for n in range(60)] + [("xyzzy zyx " * (n % 40 + 1), "xy") for n in range(9)]
    odd = [(None, "ab"), ("", "ab"), ("12 !?", "xy"), ("abba", None), ("zyx" * 200_000, None), ("ABBA BABA", None)]
    frame = spark.createDataFrame(rows + odd, "text string, lang string").withColumn("score", F.lit("replaced"))
    network = language.learn_languages(frame, texts=40, steps=60)
    assert network.languages == ["ab", "xy"]
    found = {row.text: row for row in language.identify(frame, network).collect()}
    assert [found[text].lang_pred for text, _ in odd] == ["und", "und", "und", "ab", "xy", "ab"]
    assert found[None].score == 0 and 0.5 < found["abba"].score <= 1
    assert language.identify(frame.limit(0), network).count() == 0

    assert language.learn_languages(frame.filter("lang IS NULL")) is None
    assert {row.lang_pred for row in language.identify(frame, None).collect()} == {"und"}
