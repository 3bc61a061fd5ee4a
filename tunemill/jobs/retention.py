"""Data retention: expiring old plays and handling listener erasure requests.

Only affected partitions are rewritten. Their old directories are added to the table's
`unused_folders`, which must be deleted for an erasure to be complete.
"""

from collections.abc import Callable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    to_json,
    trunc,
    try_divide,
    when,
)

from tunemill.functions.numbers import finite_or_null
from tunemill.functions.times import real_date
from tunemill.jobs.history_table import create_history_copy
from tunemill.operators.joins import skew_join
from tunemill.schemas import MESSAGE_SCHEMA, MESSAGE_KEY, TABLE_SCHEMAS
from tunemill.scratch import materialize, scratch_path
from tunemill.sources.batch_table import Batch
from tunemill.sources.history import DAY_PARTITION, UNDATED
from tunemill.sources.keyed_table import KeyedTable, TableLayout
from tunemill.sources.messages import check_records
from tunemill.sources.tables import read_in_parallel

# Runs are numbered as batches of a stream with this name, so each is applied exactly once.
EXPIRY_TAG = "expiry"
SUM_COLUMNS = {"plays": "bigint", "rated_plays": "bigint", "danceability_sum": "double"}
# Key columns cannot be null, so `song_key` holds the nullable song encoded as JSON.
TOTALS_LAYOUT = TableLayout(
    {"month_start": "date", "song_key": "string", "song": "string"} | SUM_COLUMNS,
    key=["month_start", "song_key"],
    partition="month_start",
)
# Logs are appended to and read unmerged to preserve duplicate rows.
LOG_LAYOUTS = {
    "play_messages": TableLayout(
        MESSAGE_SCHEMA, MESSAGE_KEY, partition="date(received_at)"
    ),
    "history_requests": TableLayout(
        TABLE_SCHEMAS["history_requests"], ["request_id"], partition=DAY_PARTITION
    ),
}
CUT_OFFS = ("2024-01-20", "2024-02-10", "2024-02-10")
LISTENERS_TO_ERASE = ("Orvaneth Quilbrask", "Vrellow Lobby Speakers")


def _with_day(plays: DataFrame) -> DataFrame:
    day = coalesce(real_date(col("play_date")), col("written_at").cast("date"))
    return plays.withColumn("day", day).withColumn("month_start", trunc("day", "month"))


def _aggregate_totals(df: DataFrame) -> DataFrame:
    return df.groupBy(*TOTALS_LAYOUT.key, "song").agg(
        *[F.sum(c).alias(c) for c in SUM_COLUMNS]
    )


def expire_plays(history: KeyedTable, totals_path: str, cut_off: str) -> KeyedTable:
    """Roll up plays before `cut_off` into monthly song totals and delete them from the history.

    Plays without a valid `play_date` fall back to the date of `written_at`. A run stages its
    aggregates in a pending table, deletes the plays, then merges the aggregates into the totals.
    A failure before the delete changes nothing; after it, the next run completes the merge.
    """
    cut_off = date.fromisoformat(cut_off).isoformat()
    totals = KeyedTable.create(history.spark, totals_path, TOTALS_LAYOUT)
    pending = KeyedTable.create(history.spark, f"{totals_path}/pending", TOTALS_LAYOUT)

    def merge_pending_totals() -> None:
        batch = Batch(EXPIRY_TAG, history.manifest().batches.get(EXPIRY_TAG, -1))
        if not totals.manifest().holds(batch):
            increments = pending.read()
            existing = totals.read_matching(increments.select(*TOTALS_LAYOUT.key))
            totals.upsert(
                _aggregate_totals(existing.unionByName(increments)), batch, unique=True
            )
            totals.merge_tiers()

    merge_pending_totals()
    snapshot = history.manifest()
    partitions = [day for day in snapshot.folders if day < cut_off or day == UNDATED]
    expired = _with_day(history.read(partitions, as_of=snapshot)).where(
        col("day") < cut_off
    )
    if expired.isEmpty():
        return totals
    danceability = finite_or_null(col("danceability"))
    rollup_columns = {
        "song_key": to_json(array("song")),
        "plays": lit(1),
        "rated_plays": danceability.isNotNull().cast("int"),
        "danceability_sum": danceability,
    }
    pending.replace(_aggregate_totals(expired.withColumns(rollup_columns)))
    batch = Batch(EXPIRY_TAG, snapshot.batches.get(EXPIRY_TAG, -1) + 1)
    history.retain(
        lambda df: _with_day(df).where(col("day") >= cut_off),
        partitions,
        batch,
        snapshot,
    )
    merge_pending_totals()
    return totals


def summarise_retention(history: KeyedTable, totals: KeyedTable) -> DataFrame:
    """Report expired plays, their mean danceability and retained plays per song and month."""
    retained = _with_day(history.read()).select("song", "month_start")
    return (
        totals.read()
        .unionByName(retained, allowMissingColumns=True)
        .groupBy("song", "month_start")
        .agg(
            coalesce(F.sum("plays"), lit(0)),
            try_divide(F.sum("danceability_sum"), F.sum("rated_plays")),
            count_if(col("plays").isNull()),
        )
        .toDF(
            "song", "month_start", "expired_plays", "expired_danceability", "kept_plays"
        )
    )


def store_log(df: DataFrame, name: str, path: str) -> KeyedTable:
    """Append archived `play_messages` or `history_requests` to a table that supports erasure."""
    if name not in LOG_LAYOUTS:
        raise ValueError(f"a log is one of {', '.join(LOG_LAYOUTS)}, not {name}")
    table = KeyedTable.create(df.sparkSession, path, LOG_LAYOUTS[name])
    table.append(df)
    return table


def _with_listener(df: DataFrame) -> DataFrame:
    """Add `listener` if missing, parsing it from any JSON object payload, even an invalid play."""
    return df if "listener" in df.columns else check_records(df)


def erase_listeners(table: KeyedTable, listeners: DataFrame) -> None:
    """Delete all rows whose `listener` is in `listeners` from a history or log table.

    Superseded row versions are deleted too. The operation is atomic and idempotent.
    """
    listeners = materialize(listeners.select("listener").distinct())

    def make_listener_filter(how: str) -> Callable[[DataFrame], DataFrame]:
        return lambda df: skew_join(_with_listener(df), listeners, ["listener"], how)

    affected_partitions = table.partitions_of(
        make_listener_filter("left_semi")(table.read_unmerged())
    )
    table.retain(make_listener_filter("left_anti"), affected_partitions)


def erase_and_report(tables: dict[str, KeyedTable], listeners: DataFrame) -> DataFrame:
    """Erase the listeners from each table and report erased and remaining row counts per day."""
    reports = []
    for name, table in tables.items():
        before = table.read_unmerged().withColumn("is_left", lit(False))
        erase_listeners(table, listeners)
        after = _with_listener(table.read_unmerged()).withColumn("is_left", lit(True))
        is_feed = "payload" in before.columns
        day = expr("string(date(received_at))" if is_feed else "play_date").alias(
            "row_day"
        )
        num_remaining = count_if("is_left")
        reports.append(
            before.unionByName(after, allowMissingColumns=True)
            .groupBy(lit(name).alias("source_table"), day)
            .agg(
                count_if(~col("is_left")) - num_remaining,
                num_remaining,
                count_distinct(when(col("is_left"), col("listener"))),
            )
            .toDF(
                "source_table",
                "row_day",
                "rows_erased",
                "rows_after",
                "listeners_after",
            )
        )
    return reduce(DataFrame.union, reports)


def history_expire_old_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run expiry for each of `CUT_OFFS` and report expired and retained plays by song and month."""
    history = create_history_copy(spark, data_dir)
    totals_path = scratch_path(spark, "totals")
    for cut_off in CUT_OFFS:
        totals = expire_plays(history, totals_path, cut_off)
    return summarise_retention(history, totals)


def history_erase_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase `LISTENERS_TO_ERASE` from copies of the history and both logs, and return a report."""
    tables = {"listening_history": create_history_copy(spark, data_dir)}
    for name in LOG_LAYOUTS:
        log_df = read_in_parallel(spark, data_dir, name)
        tables[name] = store_log(log_df, name, scratch_path(spark, name))
    listener_col = explode(lit(list(LISTENERS_TO_ERASE))).alias("listener")
    return erase_and_report(
        tables, spark.range(0, 1, numPartitions=1).select(listener_col)
    )
