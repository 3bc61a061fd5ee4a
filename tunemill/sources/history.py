"""The listening history table: one row per listener and minute, with song details as of write time.

Rows are partitioned by date and sorted by listener and hour, latest first, so looking up one
listener's hour reads only a few Parquet pages from one folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tunemill.functions.times import ISO_DATE
from tunemill.schemas import HISTORY_SCHEMA, HISTORY_KEY
from tunemill.sources.keyed_table import KeyedTable, TableLayout

# Precedence for writes to the same key. Rows not derived from a message have only `written_at`.
WRITE_ORDER_SCHEMA = {
    "written_at": "timestamp_ntz",
    "partition_id": "bigint",
    "msg_offset": "bigint",
    "song_id": "bigint",
}
# `play_date` is unvalidated producer input. Invalid dates share one fallback partition.
UNDATED = "undated"
DAY_PARTITION = (
    f"if(play_date RLIKE r'{ISO_DATE}' AND try_cast(play_date AS date) IS NOT NULL,"
    f" play_date, '{UNDATED}')"
)
HISTORY_LAYOUT = TableLayout(
    HISTORY_SCHEMA | WRITE_ORDER_SCHEMA,
    key=HISTORY_KEY,
    precedence=list(WRITE_ORDER_SCHEMA),
    partition=DAY_PARTITION,
    descending=["play_time"],
)


def create_history(spark: SparkSession, path: str) -> KeyedTable:
    """Return the history table at `path`, creating an empty one if it does not exist."""
    return KeyedTable.create(spark, path, HISTORY_LAYOUT)


def upsert_history(table: KeyedTable, df: DataFrame, unique: bool = False) -> None:
    """Upsert fully prepared history rows. Set `unique` if they are already unique by the table key."""
    missing_columns = {
        name: lit(None) for name in WRITE_ORDER_SCHEMA if name not in df.columns
    }
    table.upsert(df.withColumns(missing_columns), unique=unique)


def read_date_partition(table: KeyedTable, play_date: str) -> DataFrame:
    """Read the only partition that can contain rows for `play_date`."""
    return table.read([play_date if play_date in table.manifest().folders else UNDATED])
