"""Approximate nearest neighbour search by Euclidean distance, over query blocks and shards."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tunemill.llm.collision_index import CollisionIndex
from tunemill.llm.corpus import deduplicate_by_id, read_table
from tunemill.operators.joins import skew_join
from tunemill.operators.ranking import top_per_group
from tunemill.scratch import materialize
from tunemill.session import shuffle_partitions

CELL_KEY = ["dimensions", "shard", "block"]


def _valid_embeddings(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("long"), col("embedding").cast("array<double>"))
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid_vectors = df.where(is_finite & exists("embedding", lambda value: value != 0))
    deduplicated = deduplicate_by_id(valid_vectors, "vec_id", "embedding")
    return deduplicated.withColumn("dimensions", size("embedding"))


def _count_partitions(
    df: DataFrame, rows_per_partition: int, output_col: str
) -> DataFrame:
    return df.groupBy("dimensions").agg(
        ceil(count("*") / rows_per_partition).alias(output_col)
    )


def _hash_partition_id(num_partitions_col: str) -> Column:
    return pmod(xxhash64("vec_id"), num_partitions_col)


def _explode_partition_ids(num_partitions_col: str) -> Column:
    return explode(sequence(lit(0), col(num_partitions_col) - 1))


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    num_arrays: int = 64,
    miss_rate: float = 0.05,
    shard_rows: int = 8192,
    block_rows: int = 4096,
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours as `(query_id, rank, vec_id, score)`.

    Both inputs need `(vec_id, embedding)`; other columns are ignored. All vectors are indexed in
    shards of about `shard_rows`, hash-partitioned by id so duplicate embeddings do not cause skew.
    Each task searches one shard for about `block_rows` queries. The probability of missing a true
    neighbour is at most `miss_rate`. `score` is the exact distance in double precision. Ranks
    start at 1, with ties broken by ascending id.

    Queries never match themselves and are only compared with vectors of the same dimension. Rows
    are dropped if the id is null or the vector is null, all zeros, or contains a null or non-finite
    value. Duplicate ids keep the greatest vector. A query with fewer than `k` candidates returns
    all of them, and the result is empty if either input is empty.
    """
    if min(k, num_arrays, shard_rows, block_rows) < 1 or not 0 <= miss_rate < 1:
        raise ValueError("counts must be positive, and miss_rate from 0 to below 1")
    queries = _valid_embeddings(queries)
    vectors = _valid_embeddings(vectors)
    shard_counts = _count_partitions(vectors, shard_rows, "shards")
    grid = materialize(
        shard_counts.join(
            _count_partitions(queries, block_rows, "blocks"), "dimensions"
        )
    )

    def group_by_cell(df: DataFrame, shard: Column, block: Column):
        sharded = skew_join(df, grid, ["dimensions"]).withColumn("shard", shard)
        cells = sharded.select(*CELL_KEY[:2], block, "vec_id", "embedding")
        cells = cells.toDF(*CELL_KEY, "vec_id", "embedding")
        return cells.repartition(
            shuffle_partitions(df.sparkSession), *CELL_KEY
        ).groupBy(*CELL_KEY)

    def search_cell(block: pa.Table, shard: pa.Table) -> pa.Table:
        results = {"query_id": [], "vec_id": [], "score": []}
        if len(block) and len(shard):
            index = CollisionIndex(
                shard["vec_id"].to_numpy(),
                _to_embedding_matrix(shard),
                num_arrays,
                miss_rate,
            )
            for query_id, query in zip(
                block["vec_id"].to_pylist(), _to_embedding_matrix(block)
            ):
                ids, distances = index.search(query, query_id, k)
                results["query_id"] += [query_id] * len(ids[:k])
                results["vec_id"] += ids[:k].tolist()
                results["score"] += distances[:k].tolist()
        return pa.table(
            results, pa.schema(zip(results, [pa.int64(), pa.int64(), pa.float64()]))
        )

    candidates = (
        group_by_cell(
            queries, _explode_partition_ids("shards"), _hash_partition_id("blocks")
        )
        .cogroup(
            group_by_cell(
                vectors, _hash_partition_id("shards"), _explode_partition_ids("blocks")
            )
        )
        .applyInArrow(search_cell, "query_id long, vec_id long, score double")
    )
    nearest = top_per_group(candidates, ["query_id"], ["score", "vec_id"], k)
    return nearest.select("query_id", col("place").alias("rank"), "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours among all embeddings for each id divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.where(col("vec_id") % 100 == 0), vectors, k=10)
