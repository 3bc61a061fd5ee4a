"""An exact self-join of documents by the Jaccard similarity of their word shingles.

1. Group documents with identical shingle sets into a class, represented by its smallest id.
2. Shuffle all parity sketch blocks once to find those shared by different sets.
3. Skip each set's most frequent blocks. Most sets then have no shared blocks left, which proves
   that they have no match.
4. Partition the remaining candidates into tiles of bounded size, co-locating similar sets. Join
   candidates on block keys to tiles rather than to each other, so pairs never become rows.
5. Verify one tile, or the matching sets of two, per task, emitting only counts and a spanning
   forest.

No edge is missed, barring a 64-bit hash collision. Counting the edges in a large cluster of
near-duplicates is quadratic in the cluster size, with the work spread evenly across tasks.
Computing only the components is cheaper: one linear pass finds the cluster's connected core, whose
members need not be compared with each other.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from tunemill.llm.arrays import Lists, mix64, lengths_to_offsets
from tunemill.llm.corpus import deduplicate_by_id, read_table, prepare_text_column
from tunemill.llm.parity_sketch import Sketcher
from tunemill.llm.texts import chunk_slices, shingle_sets, word_hashes
from tunemill.operators.graphs import connected_components
from tunemill.operators.joins import skew_join, prefilter_by_keys
from tunemill.scratch import materialize
from tunemill.session import shuffle_partitions

SET_KEY = ["n_shingles", "digest", "check"]
SETS_PER_TILE = 256
# A set occupies one extra tile slot per this many shingles.
SHINGLES_PER_SLOT = 1024

Verifier = Callable[[DataFrame], DataFrame]


def similarity_classes(
    docs: DataFrame,
    percent: int = 80,
    width: int = 5,
    tile_sets: int = SETS_PER_TILE,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose `width`-word shingle sets have at least `percent`% Jaccard similarity.

    Returns `(doc_id, n_shingles, component_id)` for every document: its shingle set size and the
    smallest id in its connected component. `count_links` adds `n_links`, the number of directly
    linked documents. Texts are tokenised by `word_hashes` and never truncated. A text with fewer
    than `width` words has one shingle; a text that is null or has no words has no shingles or
    links. Other columns are ignored, and ids are handled as in `deduplicate_by_id`. The threshold
    is inclusive. Empty input returns no rows.
    """
    if not 0 < percent <= 100 or min(width, tile_sets) < 1:
        raise ValueError(
            "percent must be from 1 to 100, and width and tile_sets positive"
        )
    texts = docs.select(
        col("doc_id").cast("long"), prepare_text_column(docs).alias("text")
    )
    texts = deduplicate_by_id(texts)
    sketcher = Sketcher(percent)
    fingerprints = materialize(
        texts.mapInArrow(
            partial(_fingerprint_sets, width=width),
            "doc_id long, n_shingles long, digest long, check long",
        )
    )
    classes = materialize(
        fingerprints.where("n_shingles > 0")
        .groupBy(*SET_KEY)
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )
    candidates = materialize(
        _find_candidates(_find_shared_blocks(texts, classes, sketcher, width))
    )
    verify = partial(_verified, texts, sketcher=sketcher, width=width)
    edges = (_find_all_edges if count_links else _find_spanning_edges)(
        candidates, verify, tile_sets
    )

    class_components = (
        classes.join(_merge_components(edges), "doc_id", "left")
        .where("copies > 1 OR component_id IS NOT NULL")
        .select(
            *SET_KEY,
            coalesce("component_id", "doc_id").alias("component_id"),
            (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
    result = skew_join(
        fingerprints, materialize(class_components), SET_KEY, "left"
    ).select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, percent: int = 80, width: int = 5
) -> DataFrame:
    """Keep the document with the smallest id in each connected component, with all its columns.

    Components come from `similarity_classes`, so all null and empty texts are kept.
    """
    classes = similarity_classes(docs, percent, width, count_links=False)
    duplicate_ids = classes.where("doc_id != component_id").select("doc_id")
    return deduplicate_by_id(docs).join(duplicate_ids, "doc_id", "anti")


def _iter_shingle_chunks(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, Lists]]:
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            sets = shingle_sets(word_hashes(batch["text"][chunk]), width)
            yield batch["doc_id"][chunk].to_numpy(), sets


def _compute_set_keys(sets: Lists) -> list[np.ndarray]:
    """Compute the `SET_KEY` columns: the set size and two 64-bit checksums."""
    sums = (
        sets.reduce(hashes).view(np.int64)
        for hashes in (sets.values, mix64(sets.values))
    )
    return [sets.lengths, *sums]


def _fingerprint_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for ids, sets in _iter_shingle_chunks(batches, width):
        yield pa.record_batch(
            [ids, *_compute_set_keys(sets)], names=["doc_id", *SET_KEY]
        )


def _deduplicate_sets(
    chunks: Iterable[tuple[np.ndarray, Lists]],
) -> Iterator[tuple[np.ndarray, np.ndarray, Lists]]:
    """Yield each chunk's ids, digests and sets, dropping duplicates of a set with a smaller id.

    Duplicates are detected in the current and previous chunk. A set stays cached as long as it
    recurs, so each task emits few copies of a very common set.
    """
    min_ids = {}
    for ids, sets in chunks:
        set_keys = _compute_set_keys(sets)
        keyed_ids = list(
            zip(zip(*(column.tolist() for column in set_keys)), ids.tolist())
        )
        prev_min_ids, min_ids = min_ids, {}
        for set_key, doc_id in keyed_ids:
            min_ids[set_key] = min(
                doc_id, min_ids.get(set_key, prev_min_ids.get(set_key, doc_id))
            )
        unique_idx = np.flatnonzero(
            [min_ids[set_key] == doc_id for set_key, doc_id in keyed_ids]
        )
        yield ids[unique_idx], set_keys[1][unique_idx], sets.take(unique_idx)


def _emit_blocks(
    batches: Iterator[pa.RecordBatch], sketcher: Sketcher, width: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per block of each distinct set.

    Two sets are enough to show that a block is shared. As long as the block recurs in the task,
    further occurrences are known to be shared and get a `salt` to avoid skew in the next stage.
    """
    hot_keys = np.empty(0, np.int64)
    for ids, digests, sets in _deduplicate_sets(_iter_shingle_chunks(batches, width)):
        set_indices, bands = sketcher.seats(sets.lengths)
        keys, skip_counts = sketcher.block_keys(sets.take(set_indices), bands)
        order = np.argsort(keys.values)
        is_hot = pc.is_in(keys.values, pa.array(hot_keys)).to_numpy(
            zero_copy_only=False
        )
        is_hot[order[2:][keys.values[order[2:]] == keys.values[order[:-2]]]] = True
        hot_keys = keys.values[is_hot]

        sketch_idx = keys.owners()
        doc_idx = set_indices[sketch_idx]
        salt = np.where(is_hot, digests[doc_idx] | 1, 0)
        columns = [
            keys.values ^ salt,
            salt,
            ids[doc_idx],
            digests[doc_idx],
            bands[sketch_idx],
            skip_counts[sketch_idx],
        ]
        yield pa.record_batch(
            columns, names=["slot", "salt", "doc_id", "digest", "band", "spare"]
        )


def _find_shared_blocks(
    texts: DataFrame, classes: DataFrame, sketcher: Sketcher, width: int
) -> DataFrame:
    """Return the blocks that each class shares with at least one other class."""
    blocks = texts.mapInArrow(
        partial(_emit_blocks, sketcher=sketcher, width=width),
        "slot long, salt long, doc_id long, digest long, band long, spare long",
    )
    # `slot` combines the key and salt into one integer so that Spark can use radix sort.
    slot_window = Window.partitionBy("slot")
    is_shared = F.min("digest").over(slot_window) != F.max("digest").over(slot_window)
    shared_blocks = blocks.withColumn("are_several", is_shared).where(
        "are_several OR salt != 0"
    )
    return materialize(
        shared_blocks.selectExpr("doc_id", "band", "spare", "slot ^ salt AS key").join(
            classes.select("doc_id", "n_shingles", "copies"), "doc_id"
        )
    )


def _find_candidates(shared_blocks: DataFrame) -> DataFrame:
    """Return classes with shared blocks left after skipping the `spare` most frequent per band.

    Each row has the remaining block `keys` and an `anchor`, the smallest id with any of those keys.
    Similar sets therefore tend to have the same anchor.
    """
    key_stats = (
        shared_blocks.groupBy("key")
        .agg(count("*"), F.min("doc_id"))
        .toDF("key", "count", "first")
    )
    frequency_window = Window.partitionBy("doc_id", "band").orderBy(
        desc("count"), "key"
    )
    return (
        skew_join(shared_blocks, materialize(key_stats), ["key"])
        .repartition("doc_id")
        .withColumn("place", row_number().over(frequency_window))
        .where("place > spare")
        .groupBy("doc_id", "n_shingles", "copies")
        .agg(collect_list("key").alias("keys"), F.min("first").alias("anchor"))
    )


def _with_tiles(suspects: DataFrame, tile_sets: int) -> DataFrame:
    """Assign one `tile` per anchor. Oversized groups get several, and their min id as `pivot`."""
    load = F.sum(col("n_shingles") + SHINGLES_PER_SLOT) / (
        tile_sets * SHINGLES_PER_SLOT
    )
    anchors = suspects.groupBy("anchor").agg(ceil(load), F.min("doc_id"))
    oversized = anchors.toDF("anchor", "tiles", "pivot").where("tiles > 1")
    tile_idx = pmod(xxhash64("doc_id"), coalesce("tiles", lit(1)))
    with_tile_counts = skew_join(suspects, materialize(oversized), ["anchor"], "left")
    return with_tile_counts.withColumn("tile", xxhash64("anchor", tile_idx))


def _find_all_edges(suspects: DataFrame, verify: Verifier, tile_sets: int) -> DataFrame:
    """Verify every candidate set against each tile that shares a block key with it."""
    probes = _with_tiles(suspects, tile_sets).withColumn("key", explode("keys"))
    probes = probes.select("doc_id", "copies", "tile", "key")
    postings = materialize(probes.groupBy("key", col("tile").alias("other")).count())
    return verify(_assign_tile_pairs(skew_join(probes, postings, ["key"])))


def _find_spanning_edges(
    suspects: DataFrame, verify: Verifier, tile_sets: int
) -> DataFrame:
    """Find enough edges to preserve the connected components; `n_links` is not meaningful.

    Each tile of an oversized group is first verified on its own, with the pivot added. The sets
    connected to the pivot form the group's `core`. They get separate tiles, which are compared only
    with tiles outside that core.
    """
    oversized = materialize(
        _with_tiles(suspects, tile_sets).dropna(subset="pivot").drop("keys")
    )
    if oversized.isEmpty():
        return _find_all_edges(suspects, verify, tile_sets)
    with_pivots = oversized.withColumn("doc_id", explode(array("doc_id", "pivot")))
    local_edges = verify(
        _assign_tile_pairs(
            with_pivots.withColumns({"other": col("tile"), "count": lit(2)})
        )
    )
    cores = local_edges.join(oversized, "doc_id").where("root = pivot")
    cores = cores.select("doc_id", col("pivot").alias("core")).distinct()

    with_cores = suspects.join(cores, "doc_id", "left")
    with_cores = materialize(
        with_cores.withColumn("anchor", xxhash64("anchor", "core"))
    )
    probes = _with_tiles(with_cores, tile_sets).withColumn("key", explode("keys"))
    probes = probes.select("doc_id", "copies", "tile", "core", "key")
    # All sets with a null `core` hash to the same `side`.
    side = xxhash64("core")
    postings = probes.groupBy("key", side.alias("side"), col("tile").alias("other"))
    postings = materialize(postings.count())
    sides = materialize(postings.select("key", "side").distinct())
    cross_probes = skew_join(probes.dropna(subset="core"), sides, ["key"]).where(
        col("side") != side
    )
    tile_matches = skew_join(
        cross_probes, postings, ["key", "side"], costly=True
    ).unionByName(skew_join(probes.where("core IS NULL"), postings, ["key"]))
    return local_edges.union(verify(_assign_tile_pairs(tile_matches)))


def _assign_tile_pairs(tile_matches: DataFrame) -> DataFrame:
    """Assign each set to one `(low, high)` tile pair per `other` tile with a candidate match."""
    return materialize(
        tile_matches.where("tile != other OR count > 1")
        .select(
            "doc_id",
            "copies",
            least("tile", "other").alias("low"),
            greatest("tile", "other").alias("high"),
            (col("tile") <= col("other")).alias("is_low"),
        )
        .distinct()
    )


def _verified(
    texts: DataFrame, seats: DataFrame, sketcher: Sketcher, width: int
) -> DataFrame:
    """Verify each tile pair, returning the link count and smallest reachable id per linked set."""

    def verify(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        chunks = [sets for _, sets in _iter_shingle_chunks(table.to_batches(), width)]
        sizes = np.concatenate([chunk.lengths for chunk in chunks])
        sets = Lists(
            np.concatenate([chunk.values for chunk in chunks]),
            lengths_to_offsets(sizes),
        )
        ids, copies, is_low = (
            table[name].to_numpy() for name in ("doc_id", "copies", "is_low")
        )
        is_same_tile = table["low"][0] == table["high"][0]
        pair_mask = ids[:, None] < ids if is_same_tile else is_low[:, None] & ~is_low
        adjacency = np.zeros_like(pair_mask)
        for node, neighbours in sketcher.links(sets, pair_mask):
            adjacency[node, neighbours] = adjacency[neighbours, node] = True
        columns = {
            "doc_id": ids,
            "root": ids[_find_component_roots(adjacency)],
            "n_links": adjacency @ copies,
        }
        return pa.table(columns).filter(adjacency.any(axis=1))

    return materialize(
        prefilter_by_keys(texts, seats, ["doc_id"])
        .join(seats, "doc_id")
        .repartition(shuffle_partitions(texts.sparkSession), "low", "high")
        .groupBy("low", "high")
        .applyInArrow(verify, "doc_id long, root long, n_links long")
    )


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's component, given a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    while True:
        next_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        if (next_roots == roots).all():
            return roots
        roots = next_roots[next_roots]


def _merge_components(edges: DataFrame) -> DataFrame:
    """Merge per-task spanning forests into `(doc_id, component_id, n_links)` per linked class."""
    linked = materialize(
        edges.groupBy("doc_id").agg(
            F.min("root").alias("node"), F.sum("n_links").alias("n_links")
        )
    )
    # Only components that span multiple tasks still need to be merged.
    bridges = (
        edges.join(linked, "doc_id")
        .where("root != node")
        .select("root", "node")
        .distinct()
    )
    components = connected_components(materialize(bridges.toDF("source", "target")))
    min_ids = materialize(
        components.groupBy("component").agg(F.min("node").alias("smallest"))
    )
    id_map = materialize(
        skew_join(components, min_ids, ["component"]).select("node", "smallest")
    )
    return skew_join(linked, id_map, ["node"], "left").select(
        "doc_id", coalesce("smallest", "node").alias("component_id"), "n_links"
    )


def document_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and link count at 80% similarity of 5-word shingles."""
    return similarity_classes(read_table(spark, data_dir, "documents"))
