"""Tests for the preprocessing and sampling helpers shared by the operators."""

import zlib

from pyspark.sql.functions import col, lit

from tests.llm.prose import collect_column_by_id, make_documents_df, random_text
from tests.support import assert_rows_equal, make_df
from tunemill.llm.corpus import is_in_fold, deduplicate_by_id, prepare_text_column
from tunemill.llm.training import labelled_sample


def test_folds_are_assigned_by_crc32_of_id_string(spark):
    df = spark.range(-5, 50).toDF("doc_id").withColumn("held_out", is_in_fold(5, 0))
    expected = [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in range(-5, 50)]
    assert collect_column_by_id(df, "held_out") == expected


def test_deduplicate_by_id_keeps_row_with_max_text(spark):
    rows = [
        (1, "a", 1),
        (1, "b", 3),
        (1, "b", 2),
        (1, None, 0),
        (2, None, 4),
        (None, "z", 5),
    ]
    docs = make_df(spark, "doc_id long, text string, place int", rows)
    assert_rows_equal(deduplicate_by_id(docs), [(1, "b", 2), (2, None, 4)])


def test_invalid_utf8_is_replaced_before_reaching_python(spark):
    # The bytes are deliberately corrupted for this test.
    docs = spark.range(1).select(lit(b"a\xff").cast("string").alias("text"))
    assert docs.select(prepare_text_column(docs)).first()[0] == "a�"


def test_single_long_text_does_not_exhaust_sample_byte_budget(spark):
    docs = make_documents_df(spark, ["x" * 990, "short one", "short two"])
    sample = labelled_sample(docs, docs.withColumn("label", lit(1)), max_bytes=1000)
    assert sorted(sample["text"].to_pylist()) == ["short one", "short two"]


def test_sample_is_bounded_balanced_and_deduplicated(spark):
    docs = make_documents_df(
        spark, [random_text(seed) for seed in range(400)] + [random_text(0)] * 200
    )
    labels = docs.select(
        "doc_id", col("doc_id").between(1, 60).cast("int").alias("label")
    )
    sample = labelled_sample(docs, labels, max_examples=80)
    assert len(set(sample["text"].to_pylist())) == len(sample) == 80
    assert 28 <= sum(sample["label"].to_pylist()) <= 52
    assert labelled_sample(docs.repartition(7), labels, max_examples=80).equals(sample)
    small_sample = labelled_sample(docs, labels, max_bytes=8000)["text"].to_pylist()
    assert 7400 < sum(map(len, small_sample)) <= 8000 and all(
        len(text.split()) == 60 for text in small_sample
    )
