"""Tests for best-fit bin packing with conflict constraints."""

import random
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.prose import EDGE_CASE_TEXTS, random_text, with_conflicting_columns
from tests.support import assert_rows_equal, collect_sorted_rows, make_df
from tunemill.llm.corpus import read_table
from tunemill.llm.packing import (
    BIN_CAPACITY,
    best_fit,
    pack,
    pack_documents,
    pack_tokens,
    packed_documents,
)

ITEMS_SCHEMA = "doc_id long, n_tokens long, source string, cluster long"
BITS = st.sampled_from([0, 1, 2, 4, 1 << 70])


def validate_and_count_bins(packed, sizes: dict[int, int], capacity: int) -> int:
    """Assert that each token is packed exactly once with no conflicts, and return the bin count."""
    bins, token_counts = defaultdict(list), Counter()
    for piece in packed.orderBy("doc_id", "piece").collect():
        assert piece.token_start == token_counts[piece.doc_id]
        assert piece.piece == 0 or sizes[piece.doc_id] > capacity
        assert (piece.bin_id is None) == (piece.n_tokens == 0)
        token_counts[piece.doc_id] += piece.n_tokens
        bins[piece.bin_id].append(piece)
    assert dict(token_counts) == sizes
    bins.pop(None, None)
    for pieces in bins.values():
        used = 0
        for piece in sorted(pieces, key=lambda piece: piece.bin_offset):
            assert piece.bin_offset == used
            used += piece.n_tokens
        assert used <= capacity
        for column in ("source", "cluster"):
            values = [piece[column] for piece in pieces if piece[column] is not None]
            assert len(values) == len(set(values))
    return len(bins)


@given(st.lists(st.tuples(st.integers(1, 10), BITS, BITS), max_size=40))
@settings(max_examples=300, database=None, deadline=None)
def test_best_fit_selects_tightest_bin_without_conflicts(pieces):
    bins = []
    for piece, placement in zip(pieces, best_fit(pieces, 10), strict=True):
        size, source, cluster = piece
        candidates = [
            (bin_id, sum(other[0] for other in bin_pieces))
            for bin_id, bin_pieces in enumerate([*bins, []])
            if not any(other[1] & source or other[2] & cluster for other in bin_pieces)
        ]
        assert placement == max(
            (c for c in candidates if c[1] + size <= 10), key=lambda c: c[1]
        )
        if placement[0] == len(bins):
            bins.append([])
        bins[placement[0]].append(piece)


def test_assigns_expected_bins_and_offsets(spark):
    rows = [
        (1, 7, "a", 1),
        (2, 6, "b", 2),
        (3, 5, "c", 3),
        (4, 3, "a", 2),
        (5, 3, "d", None),
    ]
    packed = pack(make_df(spark, ITEMS_SCHEMA, rows), capacity=10).select(
        "doc_id", "bin_id", "bin_offset"
    )
    assert_rows_equal(packed, [(1, 0, 0), (4, 1, 0), (2, 2, 0), (3, 1, 3), (5, 0, 7)])


def test_skewed_source_and_cluster_are_spread_across_shards(spark):
    rng = random.Random(0)
    rows = [
        (n, rng.randint(1, 90), f"s{max(rng.randint(-9, 20), 0)}", n if n % 3 else 0)
        for n in range(3000)
    ]
    items = make_df(spark, ITEMS_SCHEMA, rows)
    sizes = {row[0]: row[1] for row in rows}
    packed = pack(items, capacity=100, shard_pieces=500)
    assert (
        validate_and_count_bins(packed, sizes, 100) < 1.05 * sum(sizes.values()) / 100
    )
    assert collect_sorted_rows(
        pack(items.repartition(5), 100, shard_pieces=500)
    ) == collect_sorted_rows(packed)


def test_handles_edge_case_token_counts(spark):
    rows = [
        (1, None, None, None),
        (2, -4, "a", 1),
        (3, 25, "a", 1),
        (4, 20, None, None),
    ]
    rows += [
        (5, 2, None, None),
        (5, 2, None, None),
        (6, 2, None, None),
        (None, 2, "b", 2),
    ]
    packed = pack(
        with_conflicting_columns(make_df(spark, ITEMS_SCHEMA, rows)), capacity=10
    )
    assert (
        validate_and_count_bins(packed, {1: 0, 2: 0, 3: 25, 4: 20, 5: 2, 6: 2}, 10) == 5
    )
    assert_rows_equal(pack(make_df(spark, ITEMS_SCHEMA, [])), [])


def test_duplicates_never_share_a_bin(spark):
    texts = [random_text(1), random_text(1).upper(), *EDGE_CASE_TEXTS]
    rows = [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id long, text string, source string", rows)
    )
    packed = pack_documents(docs)
    validate_and_count_bins(
        packed, {n: len((text or "").split()) for n, text, _ in rows}, BIN_CAPACITY
    )
    assert packed.where("doc_id < 2").select("bin_id").distinct().count() == 2


def test_sample_documents_reach_high_bin_utilization(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").collect()
    sizes = {doc.doc_id: len(doc.text.split()) for doc in docs}
    n_bins = validate_and_count_bins(
        packed_documents(spark, sample_dir), sizes, BIN_CAPACITY
    )
    assert sum(sizes.values()) > 0.95 * n_bins * BIN_CAPACITY


def test_sequences_contain_every_token_once_and_in_order(spark, no_broadcasts):
    sizes = {**{n: n * 7 % 23 for n in range(60)}, 60: 5000}
    tokens = {n: list(range(1000 * n, 1000 * n + size)) for n, size in sizes.items()}
    rows = [(n, ids, f"site {n % 9}", n // 2) for n, ids in tokens.items()]
    edge_case_rows = [
        rows[1],
        (2, [5], None, None),
        (61, None, None, None),
        (None, [6], None, None),
    ]
    schema = "doc_id long, token_ids array<int>, source string, cluster long"
    docs = make_df(spark, schema, rows + edge_case_rows)
    pieces_by_doc = {}
    for row in pack_tokens(
        docs.withColumn("bin_id", docs.source), capacity=16
    ).collect():
        assert 0 < len(row.token_ids) <= 16 and row.starts[0] == 0
        assert len({n % 9 for n in row.doc_ids}) == len(row.doc_ids)
        assert len({n // 2 for n in row.doc_ids}) == len(row.doc_ids)
        for n, start, end in zip(
            row.doc_ids, row.starts, [*row.starts[1:], None], strict=True
        ):
            pieces_by_doc.setdefault(n, []).append(row.token_ids[start:end])
    reassembled = {n: sum(sorted(pieces), []) for n, pieces in pieces_by_doc.items()}
    assert reassembled == {n: ids for n, ids in tokens.items() if ids}
    assert pack_tokens(docs.limit(0)).collect() == []
