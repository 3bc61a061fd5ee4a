"""Pack documents into fixed-length training sequences, keeping related documents separate.

Uses best-fit bin packing: each piece goes into the fullest bin that can hold it. A bin never holds
two pieces from the same source or the same duplicate cluster. The largest source or cluster is
packed first, since each of its pieces needs a separate bin anyway; the remaining pieces follow in
descending order of length.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from tunemill.llm.corpus import deduplicate_by_id, read_table, prepare_text_column
from tunemill.llm.texts import chunk_slices, shingle_sets, word_hashes
from tunemill.scratch import materialize
from tunemill.session import shuffle_partitions

BIN_CAPACITY = 1024
PIECES_PER_SHARD = 2048
SHINGLE_WORDS = 5
PIECE_COLUMNS = ["doc_id", "piece", "token_start", "n_tokens", "source", "cluster"]


def best_fit(
    pieces: Iterable[tuple[int, int, int]], capacity: int
) -> Iterator[tuple[int, int]]:
    """Yield `(bin id, offset)` for each `(size, source bit, cluster bit)`; a mask of 0 never conflicts."""
    # Open bins as (remaining capacity, id, source mask, cluster mask), fullest first.
    open_bins: list[tuple[int, int, int, int]] = []
    num_bins = 0
    for size, source_bit, cluster_bit in pieces:
        for index in range(bisect_left(open_bins, (size,)), len(open_bins)):
            remaining, bin_id, source_mask, cluster_mask = open_bins[index]
            if not (source_mask & source_bit or cluster_mask & cluster_bit):
                del open_bins[index]
                break
        else:
            remaining = capacity
            bin_id = num_bins
            source_mask = 0
            cluster_mask = 0
            num_bins += 1
        if remaining > size:
            insort(
                open_bins,
                (
                    remaining - size,
                    bin_id,
                    source_mask | source_bit,
                    cluster_mask | cluster_bit,
                ),
            )
        yield bin_id, capacity - remaining


def _to_bitmasks(values: pa.ChunkedArray) -> list[int]:
    codes = values.combine_chunks().dictionary_encode().indices.to_pylist()
    return [0 if code is None else 1 << code for code in codes]


def _sort_for_packing(table: pa.Table) -> pa.Table:
    tiebreakers = [("doc_id", "ascending"), ("piece", "ascending")]
    table = table.sort_by([("n_tokens", "descending"), *tiebreakers])
    in_largest_group = np.zeros(len(table), bool)
    for col_name in ("source", "cluster"):
        masks = _to_bitmasks(table[col_name])
        for most_common_mask, count in Counter(filter(None, masks)).most_common(1):
            if count > in_largest_group.sum():
                in_largest_group = np.array(
                    [mask == most_common_mask for mask in masks]
                )
    return table.take(np.argsort(~in_largest_group, kind="stable"))


def pack(
    items: DataFrame, capacity: int = BIN_CAPACITY, shard_pieces: int = PIECES_PER_SHARD
) -> DataFrame:
    """Pack `(doc_id, n_tokens, source, cluster)` rows into bins of `capacity` tokens.

    Only documents longer than a bin are split, into full pieces and a remainder. Returns one row per
    piece: `(doc_id, piece, token_start, n_tokens, source, cluster, bin_id, bin_offset)`. A null
    source or cluster never conflicts. A document with a null count or no tokens gets one empty
    piece with a null bin. Ties go to the smaller id and the older bin. Other columns are ignored,
    and ids are handled as in `deduplicate_by_id`. Empty input gives empty output.

    Pieces are hash-partitioned by id into shards of about `shard_pieces`, which are packed in
    parallel. This distributes a large source or cluster evenly, regardless of input partitioning.
    """
    if min(capacity, shard_pieces) < 1:
        raise ValueError("capacity and shard_pieces must be positive")
    total_tokens = greatest(col("n_tokens").cast("long"), lit(0)).alias("total")
    docs = materialize(items.select("doc_id", total_tokens, "source", "cluster"))
    last_piece = expr(f"greatest(total - 1, 0) div {capacity}")
    pieces = (
        deduplicate_by_id(docs, content="total")
        .withColumn("piece", explode(sequence(lit(0), last_piece)))
        .withColumn("token_start", col("piece") * capacity)
        .withColumn("n_tokens", least(col("total") - col("token_start"), lit(capacity)))
        .select(*PIECE_COLUMNS)
    )
    non_empty_pieces = pieces.where("n_tokens > 0")
    num_shards = non_empty_pieces.count() // shard_pieces + 1
    null_long = lit(None).cast("long")
    empty_pieces = pieces.where("n_tokens = 0").withColumns(
        {"bin_id": null_long, "bin_offset": null_long}
    )

    def pack_shard(table: pa.Table) -> pa.Table:
        table = _sort_for_packing(table)
        piece_specs = zip(
            table["n_tokens"].to_pylist(),
            _to_bitmasks(table["source"]),
            _to_bitmasks(table["cluster"]),
        )
        local_bin_ids, offsets = np.array(
            list(best_fit(piece_specs, capacity)), np.int64
        ).T
        bin_ids = local_bin_ids * num_shards + table["shard"].to_numpy()
        return pa.table(
            [*table.select(PIECE_COLUMNS).columns, bin_ids, offsets],
            names=output_columns,
        )

    output_columns = empty_pieces.columns
    return (
        non_empty_pieces.withColumn(
            "shard", pmod(xxhash64("doc_id", "piece"), num_shards)
        )
        .repartition(shuffle_partitions(items.sparkSession), "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, empty_pieces.schema.toNullable())
        .unionByName(empty_pieces)
    )


def pack_tokens(docs: DataFrame, capacity: int = BIN_CAPACITY) -> DataFrame:
    """Pack tokenised documents, `(doc_id, token_ids, source, cluster)`, into training sequences.

    Returns `(bin_id, token_ids, doc_ids, starts)`: an unpadded sequence with the document id and
    start offset of each piece, from which a trainer builds its attention mask. Null and empty token
    arrays are skipped. For duplicate ids the longest document is kept; other behaviour matches
    `pack`. The input is evaluated only once.
    """
    with_counts = docs.select(
        "doc_id",
        array_size("token_ids").alias("n_tokens"),
        "source",
        "cluster",
        "token_ids",
    )
    deduplicated = deduplicate_by_id(materialize(with_counts), content="n_tokens")
    piece_tokens = F.slice("token_ids", col("token_start") + 1, col("n_tokens"))
    piece = struct("bin_offset", "doc_id", piece_tokens.alias("token_ids"))
    return (
        pack(deduplicated, capacity)
        .where("bin_id IS NOT NULL")
        .join(deduplicated.select("doc_id", "token_ids"), "doc_id")
        .select("bin_id", piece.alias("piece"))
        .groupBy("bin_id")
        .agg(sort_array(collect_list("piece")).alias("pieces"))
        .select(
            "bin_id", flatten("pieces.token_ids"), "pieces.doc_id", "pieces.bin_offset"
        )
        .toDF("bin_id", "token_ids", "doc_ids", "starts")
    )


def pack_documents(docs: DataFrame, capacity: int = BIN_CAPACITY) -> DataFrame:
    """Pack `(doc_id, text, source)` documents by word count.

    A document's cluster is the MinHash of its five-word shingles. Exact duplicates always share a
    cluster, and near-duplicates do with probability equal to their Jaccard similarity. To pack by
    model tokens or exact near-duplicate groups, call `pack` or `pack_tokens` with those columns.
    Null and empty texts have no words and no cluster; other behaviour matches `pack`.
    """

    @arrow_udf("n_tokens long, cluster long")
    def compute_stats(texts: pa.Array) -> pa.Array:
        counts, clusters = np.zeros((2, len(texts)), np.int64)
        for chunk in chunk_slices(texts):
            words = word_hashes(texts[chunk])
            shingles = shingle_sets(words, SHINGLE_WORDS)
            counts[chunk] = words.lengths
            clusters[chunk] = shingles.reduce(shingles.values, np.minimum).view(
                np.int64
            )
        columns = [pa.array(counts), pa.array(clusters, mask=counts == 0)]
        return pa.StructArray.from_arrays(columns, ["n_tokens", "cluster"])

    doc_stats = docs.select(
        "doc_id", "source", compute_stats(prepare_text_column(docs)).alias("measures")
    )
    return pack(doc_stats.select("doc_id", "source", "measures.*"), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-word sequences, with no source or cluster repeated in a sequence."""
    return pack_documents(read_table(spark, data_dir, "documents"))
