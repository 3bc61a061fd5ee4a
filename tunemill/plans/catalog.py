"""Song catalog enrichment, match auditing and type inference for song files."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collate,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    max_by,
    posexplode,
    regexp_replace,
    struct,
    trim,
    when,
)

from tunemill.functions.csv_fields import unescape
from tunemill.functions.numbers import parse_decimal, parse_integer
from tunemill.functions.text import ascii_lower
from tunemill.operators.joins import skew_join
from tunemill.operators.ranking import keep_latest
from tunemill.schemas import (
    HISTORY_SCHEMA,
    HISTORY_KEY,
    MESSAGE_KEY,
    MESSAGE_ORDER,
    PLAY_SCHEMA,
    SONG_DETAILS,
)
from tunemill.sources.messages import check_messages, parse_distinct_plays
from tunemill.sources.quarantine import OK
from tunemill.sources.song_files import with_song_fields
from tunemill.sources.tables import read_in_parallel, read_table

OUTCOME_METRICS = ["messages", "malformed", "unmatched", "records"]
# Ordered narrowest to widest: each type accepts all values of the preceding types.
INFERRED_TYPES = ["int", "bigint", "double", "string"]


def named_songs(songs: DataFrame) -> DataFrame:
    """Return catalog rows with a non-null `song_name`, renamed to the join key `song`."""
    return songs.withColumnRenamed("song_name", "song").where(col("song").isNotNull())


def current_songs(
    songs: DataFrame, detail_cols: Iterable[str] = tuple(SONG_DETAILS)
) -> DataFrame:
    """Return the latest row (highest `song_id`) per `song`, with its `catalog_rows` count."""
    latest = max_by(struct("song_id", *detail_cols), "song_id")
    return (
        named_songs(songs)
        .groupBy("song")
        .agg(count("*").alias("catalog_rows"), latest.alias("last"))
        .select("song", "catalog_rows", "last.*")
    )


def count_rows_per_song(songs: DataFrame) -> DataFrame:
    """Count the catalog rows for each `song` as `catalog_rows`."""
    return named_songs(songs).groupBy("song").agg(count("*").alias("catalog_rows"))


def enrich_plays(plays: DataFrame, songs: DataFrame, costly: bool = False) -> DataFrame:
    """Join each play to every catalog row with exactly the same song name.

    Set `costly` to avoid computing `plays` twice; see `skew_join`.
    """
    return skew_join(plays, named_songs(songs), ["song"], costly=costly)


def build_history_rows(
    plays: DataFrame, catalog: DataFrame, costly: bool = False
) -> DataFrame:
    """Join plays to the output of `current_songs` and keep the latest play per history key."""
    return deduplicate_plays(
        skew_join(plays, catalog.drop("catalog_rows"), ["song"], costly=costly)
    )


def deduplicate_plays(enriched_plays: DataFrame) -> DataFrame:
    """Keep the latest play per history key and rename `received_at` to `written_at`."""
    latest_plays = keep_latest(enriched_plays, HISTORY_KEY, MESSAGE_ORDER)
    return latest_plays.withColumnRenamed("received_at", "written_at")


def possible_plays(messages: DataFrame) -> DataFrame:
    """Parse every message as a play, setting `song` to null for malformed messages."""
    song = when(col("verdict") == OK, col("song"))
    return check_messages(messages).withColumn("song", song).drop("payload", "verdict")


def outcome_counts() -> list[Column]:
    """Build `OUTCOME_METRICS` aggregates for `possible_plays` joined to per-song `catalog_rows`."""
    song = col("song")
    match_count = col("catalog_rows")
    increments = [
        lit(1),
        song.isNull(),
        song.isNotNull() & match_count.isNull(),
        match_count,
    ]
    return [
        coalesce(F.sum(increment.cast("bigint")), lit(0)).alias(metric)
        for metric, increment in zip(OUTCOME_METRICS, increments, strict=True)
    ]


def audit_song_matches(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Report played songs with zero or multiple catalog matches, with their near-match counts."""
    normalized_name = ascii_lower(trim("song"))
    exact_counts = count_rows_per_song(songs)
    near_counts = exact_counts.groupBy(normalized_name.alias("folded")).agg(
        F.sum("catalog_rows").alias("near_rows")
    )
    problem = when(col("catalog_rows") == 0, "unmatched").otherwise("ambiguous")
    return (
        plays.groupBy("song")
        .agg(count("*").alias("plays"), count_distinct("listener").alias("listeners"))
        .join(exact_counts, "song", "left")
        .where(~col("catalog_rows").eqNullSafe(1))
        .withColumn("folded", normalized_name)
        .join(near_counts, "folded", "left")
        .fillna(0, ["catalog_rows", "near_rows"])
        .select(
            "song",
            problem.alias("problem"),
            "plays",
            "listeners",
            "catalog_rows",
            "near_rows",
        )
    )


def fuzzy_match_songs(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Find the most likely catalog song for each played title with no exact match.

    Matching ignores case, whitespace, character width and Unicode form. Among multiple
    `candidates`, the highest `song_id` is chosen; if there are none, `song_name` is null.
    """
    match_key = collate(regexp_replace("song", r"(?U)\s", ""), "UNICODE_CI").alias(
        "loose"
    )
    catalog = named_songs(songs)
    candidates = catalog.groupBy(match_key).agg(
        count("*").alias("candidates"),
        F.max("song_id").alias("song_id"),
        max_by("song", "song_id").alias("song_name"),
    )
    return (
        plays.groupBy("song")
        .agg(count("*").alias("plays"))
        .join(catalog.select("song").distinct(), "song", "left_anti")
        .select("*", match_key)
        .join(candidates, "loose", "left")
        .fillna(0, ["candidates"])
        .drop("loose")
    )


def _narrowest_type_index(text: Column) -> Column:
    """Return the index of the first `INFERRED_TYPES` entry that fits `text`, or null if empty."""
    return (
        when(text == "", None)
        .when(parse_integer(text).isNotNull(), 0)
        .when(parse_integer(text, "bigint").isNotNull(), 1)
        .when(parse_decimal(text).isNotNull(), 2)
        .otherwise(3)
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column of each song file from all its well-formed lines."""
    column_key = ["file_id", "column_no"]
    text = col("text")
    cells = (
        with_song_fields(lines)
        .select("file_id", "line_no", posexplode("fields"))
        .withColumns({"column_no": col("pos") + 1, "text": unescape(col("col"))})
    )
    headers = cells.where("line_no = 1").select(*column_key, text.alias("column_name"))
    column_stats = (
        cells.where("line_no != 1")
        .groupBy(*column_key)
        .agg(
            get(lit(INFERRED_TYPES), F.max(_narrowest_type_index(text))).alias(
                "inferred_type"
            ),
            count_if(text != "").alias("filled_values"),
            count_if(text == "").alias("empty_values"),
        )
    )
    defaults = {"inferred_type": "string", "filled_values": 0, "empty_values": 0}
    return headers.join(column_stats, column_key, "left").fillna(defaults)


def enrich_plays_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the archived feed to the catalog, keeping every matching catalog row."""
    plays = parse_distinct_plays(
        read_in_parallel(spark, data_dir, "play_messages"), *PLAY_SCHEMA
    )
    enriched = enrich_plays(plays, read_table(spark, data_dir, "songs"), costly=True)
    return enriched.select(*MESSAGE_KEY, "song_id", *HISTORY_SCHEMA)


def song_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report songs whose plays are dropped or duplicated by the catalog join."""
    plays = parse_distinct_plays(
        read_in_parallel(spark, data_dir, "play_messages"), "listener", "song"
    )
    return audit_song_matches(plays, read_table(spark, data_dir, "songs"))


def song_match_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest catalog matches for misspelled titles that the exact join drops."""
    plays = parse_distinct_plays(
        read_in_parallel(spark, data_dir, "play_messages"), "song"
    )
    return fuzzy_match_songs(plays, read_table(spark, data_dir, "songs"))


def song_file_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each delivered song file to detect schema drift."""
    return infer_column_types(read_in_parallel(spark, data_dir, "song_lines"))
