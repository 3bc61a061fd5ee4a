"""The typed table of chart entries, in which late and corrected deliveries replace earlier ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tunemill.schemas import DELIVERED_LINE_SCHEMA, DELIVERY_ORDER
from tunemill.scratch import scratch_path
from tunemill.sources.chart_lines import ENTRY_KEY, validate_entries
from tunemill.sources.keyed_table import KeyedTable, TableLayout
from tunemill.sources.quarantine import write_validated_rows
from tunemill.sources.tables import read_in_parallel

ENTRY_SCHEMA = {
    "country": "string",
    "snapshot_date": "date",
    "track_id": "string",
    "song": "string",
    "artists": "string",
    "daily_rank": "int",
    "danceability": "double",
}
ENTRIES_LAYOUT = TableLayout(
    ENTRY_SCHEMA | {name: DELIVERED_LINE_SCHEMA[name] for name in DELIVERY_ORDER},
    key=ENTRY_KEY,
    precedence=DELIVERY_ORDER,
    partition="trunc(snapshot_date, 'week')",
)
QUARANTINE_LAYOUT = TableLayout(
    {**DELIVERED_LINE_SCHEMA, "verdict": "string"}, key=DELIVERY_ORDER
)


def load_chart_entries(
    lines: DataFrame, table_path: str, quarantine_path: str
) -> DataFrame:
    """Upsert valid lines into the chart table, quarantine the rest, and return the table.

    Delivery order, not load order, determines precedence, so reloading a file is idempotent.
    """
    spark = lines.sparkSession
    table = KeyedTable.create(spark, table_path, ENTRIES_LAYOUT)
    quarantine = KeyedTable.create(spark, quarantine_path, QUARANTINE_LAYOUT)
    staging_path = scratch_path(spark, "chart-delivery")
    result = write_validated_rows(
        validate_entries(lines),
        DELIVERY_ORDER,
        list(ENTRY_SCHEMA),
        "line_text",
        staging_path,
    )
    quarantine.append(result.quarantined)
    table.upsert(result.accepted)
    return table.read().select(*ENTRY_SCHEMA, "delivered_at")


def chart_entries_upsert(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-02-01"
) -> DataFrame:
    """Load the deliveries before `cutoff`, upsert the rest, and return the chart table."""
    lines = read_in_parallel(spark, data_dir, "chart_lines")
    is_before_cutoff = col("delivered_at") < lit(cutoff).cast("timestamp_ntz")
    paths = scratch_path(spark, "chart-entries"), scratch_path(
        spark, "chart-quarantine"
    )
    load_chart_entries(lines.where(is_before_cutoff), *paths)
    return load_chart_entries(lines.where(~is_before_cutoff), *paths)
