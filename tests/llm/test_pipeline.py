"""End-to-end tests for the five-stage corpus pipeline."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import array_distinct, col, desc, explode, length, split

import corpus_pipeline
from tests.llm.prose import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.llm.test_jaccard_join import brute_force_similarity_classes
from tests.llm.test_packing import validate_and_count_bins
from tests.support import make_df
from tunemill.llm.corpus import TABLES, read_table
from tunemill.llm.packing import BIN_CAPACITY


@pytest.fixture(scope="module")
def results(spark, sample_dir, tmp_path_factory):
    """Run the pipeline and return the sample documents followed by each stage's output."""
    output_dir = tmp_path_factory.mktemp("pipeline")
    corpus_pipeline.run(spark, sample_dir, str(output_dir))
    stage_outputs = [
        spark.read.parquet(str(output_dir / name)) for name, _ in corpus_pipeline.STAGES
    ]
    return [read_table(spark, sample_dir, "documents"), *stage_outputs]


def collect_texts(docs) -> dict[int, str]:
    return dict(docs.select("doc_id", "text").collect())


def test_each_stage_outputs_subset_of_input_documents(results):
    for before, after in zip(results[:4], results[1:5]):
        assert after.dtypes == before.dtypes
        assert collect_texts(after).keys() <= collect_texts(before).keys()
        assert after.where(col("n_chars") != length("text")).count() == 0


def test_filters_agree_with_quality_labels(spark, sample_dir, results):
    retained_texts = collect_texts(results[2])
    labels = read_table(spark, sample_dir, "labels").collect()
    assert sum(
        (row.doc_id in retained_texts) != row.quality for row in labels
    ) <= 0.01 * len(labels)


def test_recurring_line_is_retained_in_one_document(results):
    def get_most_common_line(docs) -> tuple[str, int]:
        lines = docs.select(explode(array_distinct(split("text", "\n"))).alias("line"))
        return lines.groupBy("line").count().orderBy(desc("count")).first()

    line, doc_count = get_most_common_line(results[2])
    assert doc_count > 50 and get_most_common_line(results[3])[1] < 5
    assert (
        sum(line in text.split("\n") for text in collect_texts(results[3]).values())
        == 1
    )


def test_first_document_per_cluster_is_retained_and_packed(results):
    before = collect_texts(results[3])
    after = collect_texts(results[4])
    assert (
        after.keys()
        == {component for _, _, component, _ in brute_force_similarity_classes(before)}
        != before.keys()
    )
    validate_and_count_bins(
        results[5], {n: len(text.split()) for n, text in after.items()}, BIN_CAPACITY
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, sample_dir, stage):
    rows = [
        (n, text, None if n % 2 else "aa", None, None)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs = make_df(spark, TABLES["documents"], [*rows, rows[5], (None,) * 5])
    result = stage(spark, with_conflicting_columns(docs), sample_dir)
    assert stage is corpus_pipeline.pack_sequences or result.dtypes == docs.dtypes
    assert {row.doc_id for row in result.collect()} <= {None, *range(len(rows))}
    assert stage(spark, docs.limit(0), sample_dir).collect() == []


def test_failed_run_resumes_after_last_completed_stage(
    spark, sample_dir, tmp_path, monkeypatch
):
    def run_pipeline(*conditions: str, resume: bool = False):
        stages = [
            (
                f"stage_{n}",
                lambda spark, docs, data_dir, condition=condition: docs.where(
                    condition
                ),
            )
            for n, condition in enumerate(conditions)
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(spark, sample_dir, str(tmp_path), resume)

    failing_condition = "raise_error(concat('outage at ', doc_id)) IS NULL"
    with pytest.raises(SparkRuntimeException, match="outage"):
        run_pipeline("doc_id IN (1, 2, 3)", failing_condition)
    assert [stage_dir.name for stage_dir in tmp_path.glob("stage_*")] == ["stage_0"]
    with pytest.raises(FileExistsError):
        run_pipeline("true", "true")
    assert collect_texts(
        run_pipeline(failing_condition, "doc_id > 1", resume=True)
    ).keys() == {2, 3}
