"""Monthly danceability report, with incremental updates and input validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tunemill.plans.chart_stats import (
    COUNTRY_MONTH_KEY,
    REPORT_KEY_PATTERN,
    SUMMARY_SCHEMA,
    summary_merge_aggregates,
    month_summaries,
    report_lines,
    select_statistics,
)
from tunemill.schemas import LINE_KEY
from tunemill.scratch import materialize, scratch_path
from tunemill.sources.batch_table import Batch
from tunemill.sources.chart_lines import REPORT_COLUMNS, validate_report_lines
from tunemill.sources.feed import stream_text_files
from tunemill.sources.keyed_table import KeyedTable, TableLayout
from tunemill.sources.quarantine import ValidationResult, write_validated_rows
from tunemill.sources.tables import read_in_parallel
from tunemill.sources.text_files import (
    validate_output_path,
    read_key_values,
    read_lines,
    write_key_values,
)
from tunemill.streaming.runner import DRAIN, run_stream

PREVIEW_LINES = 100
STATS_LAYOUT = TableLayout(
    {**SUMMARY_SCHEMA, "added_lines": "bigint"}, key=COUNTRY_MONTH_KEY
)


def run_chart_report(
    spark: SparkSession, input_path: str, output_path: str, overwrite: bool = False
) -> DataFrame:
    """Write the chart report, print a preview and return the report read back from the output."""
    validate_output_path(spark, input_path, output_path, overwrite)
    report = materialize(report_lines(month_summaries(read_lines(spark, input_path))))
    write_key_values(report, ["sort_key"], output_path, overwrite)
    for row in report.orderBy("sort_key").take(PREVIEW_LINES):
        print(row.report_key, row.report_value, sep="\t")
    saved_report = read_key_values(spark, output_path, REPORT_KEY_PATTERN)
    return saved_report.toDF("report_key", "report_value")


def update_chart_stats(
    spark: SparkSession, input_path: str, table_path: str, checkpoint_path: str
) -> DataFrame:
    """Merge unprocessed chart files into the stored statistics and return the result.

    `added_lines` counts the lines contributed by the latest batch of new files. A run with no new
    files is a no-op.
    """
    table = KeyedTable.create(spark, table_path, STATS_LAYOUT)

    def merge_batch(lines: DataFrame, batch: Batch) -> None:
        batch_stats = month_summaries(lines).withColumn(
            "added_lines", col("line_count")
        )
        combined = (
            table.read().withColumn("added_lines", lit(0)).unionByName(batch_stats)
        )
        added_lines = F.sum("added_lines").alias("added_lines")
        table.replace(
            combined.groupBy(*COUNTRY_MONTH_KEY).agg(
                added_lines, *summary_merge_aggregates()
            ),
            batch,
        )

    run_stream(
        stream_text_files(spark, input_path), merge_batch, checkpoint_path, DRAIN
    )
    return select_statistics(table.read(), *COUNTRY_MONTH_KEY, "added_lines")


def validate_chart_lines(lines: DataFrame, output_path: str) -> ValidationResult:
    """Write the lines that are valid for the report to a typed table and quarantine the rest."""
    validated = validate_report_lines(lines)
    return write_validated_rows(
        validated, LINE_KEY, REPORT_COLUMNS, "line_text", output_path
    )


def chart_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chart line's parsed report columns, or the reason it was rejected."""
    lines = read_in_parallel(spark, data_dir, "chart_lines")
    result = validate_chart_lines(lines, scratch_path(spark, "chart-lines"))
    return result.with_verdicts().select(*LINE_KEY, "verdict", *REPORT_COLUMNS)
