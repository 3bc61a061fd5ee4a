"""Distinct-count sketches with a fixed precision, so that any two stored sketches can be merged."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, xxhash64

# 2^14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate a non-null column into a HyperLogLog sketch, mergeable with `hll_union_agg`."""
    # Hash first, because the sketch ignores empty strings.
    return hll_sketch_agg(xxhash64(column), HLL_LG_CONFIG_K)
