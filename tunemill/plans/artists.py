"""Monthly artist metrics and collaboration graph analyses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    count_distinct,
    desc,
    explode,
    explode_outer,
    floor,
    get,
    greatest,
    lit,
    log,
    monotonically_increasing_id,
    size,
    sort_array,
    trunc,
    when,
    xxhash64,
)

from tunemill.functions.text import artists_of
from tunemill.operators.graphs import connected_components, hop_distances
from tunemill.operators.joins import skew_join
from tunemill.operators.sizes import materialize_if_large
from tunemill.plans.history import dated_plays
from tunemill.scratch import materialize
from tunemill.sources.tables import read_table

MILLISECONDS_PER_MINUTE = 60_000
# Lineup sizes within a tier differ by less than this factor, which gives at most eight tiers.
TIER_RATIO = 16.0


def monthly_artist_totals(history: DataFrame) -> DataFrame:
    """Aggregate plays, listeners and songs by artist and month; collaborators get equal credit."""
    minutes = greatest("duration_ms", lit(0)) / MILLISECONDS_PER_MINUTE
    return (
        dated_plays(history)
        .withColumn("lineup", artists_of(col("artists")))
        .withColumn("lineup_size", size("lineup"))
        .withColumn("artist", explode_outer("lineup"))
        .where(col("artist").isNotNull())
        .groupBy("artist", trunc("play_day", "month").alias("month_start"))
        .agg(
            count("*").alias("plays"),
            count_distinct("listener").alias("listeners"),
            count_distinct("song").alias("distinct_songs"),
            F.sum(1 / col("lineup_size")).alias("credited_plays"),
            F.sum(minutes / col("lineup_size")).alias("credited_minutes"),
        )
    )


def _lineup_members(songs: DataFrame) -> DataFrame:
    """Return one row per distinct lineup and `artist`, with lineup size, song count and `lead`."""
    lineups = materialize(
        songs.groupBy(sort_array(artists_of(col("artists"))).alias("names"))
        .agg(count("*").alias("songs"))
        .withColumn("lineup", monotonically_increasing_id())
    )
    return lineups.select(
        "lineup",
        "songs",
        size("names").alias("size"),
        get("names", 0).alias("lead"),
        explode("names").alias("artist"),
    )


def _lineup_signature(min_tier: int) -> Column:
    """Compute an order-independent 128-bit hash of an artist's lineups in `min_tier` and above."""
    hashes = [xxhash64("lineup", lit(seed)) for seed in range(2)]
    masked_hashes = [when(col("tier") >= min_tier, h).otherwise(0) for h in hashes]
    return array(*map(bit_xor, masked_hashes))


def _count_collaborators(members: DataFrame) -> DataFrame:
    """Count the distinct other artists that each artist shares a lineup with.

    Lineups are processed in size tiers, largest first. Artists with identical lineups so far share
    a signature, and partners are computed once per signature. Very large lineups therefore cost
    their size per distinct overlap pattern instead of being expanded into all artist pairs.
    """
    members = members.withColumn("tier", floor(log(TIER_RATIO, "size")))
    tiers = {row.tier for row in members.select("tier").distinct().collect()}
    sig_cols = {tier: f"troupe_{tier}" for tier in sorted(tiers or {0}, reverse=True)}
    signatures = materialize(
        members.groupBy("artist").agg(
            *[
                _lineup_signature(tier).alias(sig_col)
                for tier, sig_col in sig_cols.items()
            ]
        )
    )
    # Start at -1 because artists appear in their own lineups but are not their own partners.
    counts = signatures.select("artist", lit(-1).alias("count"))
    seen_partners: dict[str, DataFrame] = {}
    for tier, sig_col in sig_cols.items():
        tier_members = members.where(col("tier") == tier).select("lineup", "artist")
        sig_lineups = materialize_if_large(
            skew_join(tier_members, signatures, ["artist"])
            .select(*seen_partners, sig_col, "lineup")
            .distinct()
        )
        new_partners = (
            skew_join(sig_lineups, tier_members.toDF("lineup", "partner"), ["lineup"])
            .drop("lineup")
            .distinct()
        )
        for prev_sig_col, prev_partners in seen_partners.items():
            new_partners = skew_join(
                new_partners,
                prev_partners,
                [prev_sig_col, "partner"],
                "left_anti",
                costly=True,
            )
        seen_partners[sig_col] = materialize(new_partners.select(sig_col, "partner"))
        tier_counts = materialize_if_large(
            seen_partners[sig_col].groupBy(sig_col).count()
        )
        counts = counts.union(
            skew_join(signatures, tier_counts, [sig_col]).select("artist", "count")
        )
    return counts.groupBy("artist").agg(F.sum("count").alias("partners"))


def collaboration_groups(songs: DataFrame) -> DataFrame:
    """Return each artist's connected component and number of direct collaborators."""
    members = _lineup_members(songs)
    # An edge from each artist to the lead gives the same components as edges between all pairs.
    labels = connected_components(
        members.select("artist", "lead").toDF("source", "target")
    )
    groups = labels.groupBy("component").agg(
        F.min("node").alias("group_name"), count("*").alias("group_size")
    )
    return (
        skew_join(
            labels.withColumnRenamed("node", "artist"),
            materialize_if_large(groups),
            ["component"],
        )
        .join(_count_collaborators(members), "artist")
        .select("artist", "group_name", "group_size", "partners")
    )


def collaboration_distances(songs: DataFrame) -> DataFrame:
    """Compute each artist's hop distance from the most credited artist, or null if unreachable."""
    members = _lineup_members(songs).withColumnsRenamed(
        {"artist": "node", "lineup": "clique"}
    )
    artists = members.groupBy("node").agg(F.sum("songs").alias("songs"))
    top_artist = artists.orderBy(desc("songs"), "node").limit(1)
    distances = hop_distances(
        members.where("size > 1").select("node", "clique"), top_artist
    )
    artist_distances = artists.join(distances, "node", "left")
    return artist_distances.select(col("node").alias("artist"), "hops", "reached_from")


def artist_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plays, listeners and listening time per artist and month."""
    return monthly_artist_totals(read_table(spark, data_dir, "listening_history"))


def artist_collab_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of artists connected by collaborations in the catalog."""
    return collaboration_groups(read_table(spark, data_dir, "songs"))


def artist_collab_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's collaboration distance from the catalog's most credited artist."""
    return collaboration_distances(read_table(spark, data_dir, "songs"))
