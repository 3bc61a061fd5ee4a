"""Set similarity search with MinHash and LSH banding (Broder 1997; Indyk and Motwani 1998)."""

import math
import random

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from tunemill.operators.joins import skew_join, prefilter_by_keys
from tunemill.operators.pairs import TILE_ROWS, find_oversized_groups, match_within
from tunemill.operators.sizes import cpu_bound_partitions
from tunemill.scratch import materialize

SKETCH_WORDS, WORD_BITS = 4, 64
NUM_HASHES = SKETCH_WORDS * WORD_BITS
# Expected number of matching bands for a pair exactly at the similarity threshold.
EXPECTED_BAND_COLLISIONS = 7
BAND_WIDTH = 4
# In standard deviations. A pair at the threshold exceeds this tolerance once in 4,000 times.
SKETCH_TOLERANCE = 3.5


def _signatures(members: DataFrame, min_size: int) -> DataFrame:
    """Compute each set's `size`, MinHash `signature` and `sketch` (the lowest bit of each hash).

    A partial signature is much larger than an element, so elements are range-partitioned first.
    This yields one partial aggregate per set while still splitting very large sets across tasks.
    Hashes are computed one sketch word at a time because Spark skips codegen for wider rows.
    """
    min_hashes_sql = ", ".join(
        f"min(hash({seed}, word_hash))" for seed in range(WORD_BITS)
    )
    lowest_bits = expr(
        "aggregate(minima, 0L, (bits, least) -> (bits << 1) | (least & 1))"
    )
    words = sort_array(
        collect_list(struct("word", "minima", lowest_bits.alias("bits")))
    )
    return (
        members.select("set_id", xxhash64("element").alias("element_hash"))
        .repartitionByRange(cpu_bound_partitions(members), "set_id", "element_hash")
        .withColumn("word", explode(lit(list(range(SKETCH_WORDS)))))
        .withColumn("word_hash", xxhash64("word", "element_hash"))
        .groupBy("set_id", "word")
        .agg(count("*").alias("size"), expr(f"array({min_hashes_sql})").alias("minima"))
        .where(col("size") >= min_size)
        .groupBy("set_id", "size")
        .agg(flatten(words["minima"]).alias("signature"), words["bits"].alias("sketch"))
    )


def _shared_buckets(signatures: DataFrame, threshold: float, width: int) -> DataFrame:
    """Return `(bucket, number)` for LSH buckets with collisions. Ids alone keep shuffles small."""
    rng = random.Random(0)
    bands = [
        f"array({', '.join(map(str, rng.sample(range(NUM_HASHES), width)))})"
        for _ in range(math.ceil(EXPECTED_BAND_COLLISIONS / threshold**width))
    ]
    hashes = [col("signature")[col("band")[position]] for position in range(width)]
    buckets = (
        signatures.repartition(cpu_bound_partitions(signatures), "number")
        .withColumn("band", explode(expr(f"array({', '.join(bands)})")))
        .select(xxhash64("band", *hashes).alias("bucket"), "number")
    )
    collisions = materialize(
        buckets.groupBy("bucket").count().where("count > 1").select("bucket")
    )
    prefiltered = prefilter_by_keys(buckets, collisions, ["bucket"])
    return materialize(
        skew_join(prefiltered, collisions, ["bucket"], "left_semi", costly=True)
    )


def _is_candidate_pair(threshold: float) -> Column:
    """Check whether two sets could meet the threshold, based on their sizes and sketches."""
    mismatch_prob = (1 - threshold) / 2
    mean_distance = NUM_HASHES * mismatch_prob
    max_distance = mean_distance + SKETCH_TOLERANCE * math.sqrt(
        mean_distance * (1 - mismatch_prob)
    )
    hamming_distance = sum(
        bit_count(col("sketch")[word].bitwiseXOR(col("other_sketch")[word]))
        for word in range(SKETCH_WORDS)
    )
    size_ratio = least("size", "other_size") / greatest("size", "other_size")
    return (size_ratio >= threshold) & (hamming_distance <= max_distance)


def similar_sets(
    members: DataFrame,
    threshold: float,
    min_size: int = 1,
    tile_rows: int = TILE_ROWS,
    band_width: int = BAND_WIDTH,
) -> DataFrame:
    """Find set pairs with Jaccard similarity of at least `threshold` in `(set_id, element)` rows.

    Returns `(set_id, other_set_id, shared, similarity)` with the smaller id first. Returned values
    are exact; the false negative rate is at most about 1% at the threshold and lower above it.
    Wider bands produce more rows per set but fewer random collisions; for very many sets, choose
    a `band_width` close to the number of digits in the set count.
    """
    members = materialize(members.distinct())
    surrogate_id = monotonically_increasing_id()
    signatures = materialize(
        _signatures(members, min_size).withColumn("number", surrogate_id)
    )
    sketches = signatures.select("number", "size", "sketch")
    buckets = _shared_buckets(signatures, threshold, band_width)
    condition = _is_candidate_pair(threshold) & (col("number") < col("other_number"))
    oversized = find_oversized_groups(buckets, ["bucket"], tile_rows)
    pairs = match_within(
        skew_join(buckets, sketches, ["number"]), ["bucket"], condition, oversized
    )
    candidates = materialize(pairs.select("number", "other_number").distinct())
    set_lookup = signatures.select("number", struct("set_id", "size"))
    for id_col, struct_col in (("number", "one"), ("other_number", "other")):
        candidates = skew_join(
            candidates, set_lookup.toDF(id_col, struct_col), [id_col]
        )
    ordered_pair = least("one", "other"), greatest("one", "other")
    pair_cols = ["set_id", "other_set_id", "size", "other_size"]
    pair_exprs = [side[field] for field in ("set_id", "size") for side in ordered_pair]
    candidates = materialize(candidates.select(*pair_exprs).toDF(*pair_cols))

    other_members = members.withColumnRenamed("set_id", "other_set_id")
    candidate_elements = skew_join(members, candidates, ["set_id"])
    similarity = col("shared") / (col("size") + col("other_size") - col("shared"))
    return (
        skew_join(
            candidate_elements, other_members, ["other_set_id", "element"], "left_semi"
        )
        .groupBy(*pair_cols)
        .agg(count("*").alias("shared"))
        .select("set_id", "other_set_id", "shared", similarity.alias("similarity"))
        .where(col("similarity") >= threshold)
    )
