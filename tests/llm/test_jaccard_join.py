"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.prose import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_conflicting_columns,
    random_words,
)
from tests.support import assert_rows_equal, make_df
from tunemill.llm import jaccard_join
from tunemill.llm.arrays import Lists, mix64, lengths_to_offsets
from tunemill.llm.corpus import read_table
from tunemill.llm.jaccard_join import (
    document_similarity,
    drop_near_duplicates,
    similarity_classes,
)
from tunemill.llm.parity_sketch import Sketcher, get_size_band
from tunemill.session import temporary_settings


def shingles(text: str | None, width: int) -> set[tuple]:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))
    } - {()}


def brute_force_similarity_classes(
    texts: dict[int, str | None], percent: int = 80, width: int = 5
) -> list[tuple]:
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    components = {doc_id: {doc_id} for doc_id in sets}
    link_counts = Counter()
    for left, right in combinations(sets, 2):
        overlap = len(sets[left] & sets[right])
        if overlap and 100 * overlap >= percent * (
            len(sets[left]) + len(sets[right]) - overlap
        ):
            link_counts.update([left, right])
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(sets[doc_id]), min(components[doc_id]), link_counts[doc_id])
        for doc_id in sets
    ]


def make_near_duplicate_corpus() -> list[str]:
    """Build near-duplicates of varied lengths, a long chain, a large cluster and a shared passage."""
    rng, texts = random.Random(0), []
    for size in [*range(1, 24), 36, 37, 68, 69, 132, 260]:
        base = random_words(size, size)
        for _ in range(4):
            prefix = base[: len(base) - rng.randint(0, size // 5)]
            texts.append(
                " ".join(prefix + random_words(rng.random(), rng.randint(0, size // 6)))
            )
    chain_words = random_words("chain", 400)
    cluster_words = random_words("crowd", 120)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    for number in range(60):
        edit_positions = {rng.randrange(120) for _ in range(rng.randint(1, 3))}
        texts.append(
            " ".join(
                f"x{number}" if i in edit_positions else w
                for i, w in enumerate(cluster_words)
            )
        )
    texts += [" ".join(cluster_words).upper()] * 100
    texts += [
        f"{random_text('passage')} {random_text(number, number)}"
        for number in range(1, 40)
    ]
    rng.shuffle(texts)
    return texts


@given(
    st.integers(1, 300), st.integers(30, 100), st.floats(0, 1), st.integers(0, 2**40)
)
@settings(max_examples=600, database=None, deadline=None)
def test_sets_at_threshold_share_enough_blocking_keys(overlap, percent, split, seed):
    n_differing = overlap * 100 // percent - overlap
    n_left_only = round(n_differing * split)
    hashes = mix64(np.arange(overlap + n_differing) + seed)
    parts = [np.sort(hashes[: n_left_only + overlap]), np.sort(hashes[n_left_only:])]
    sets = Lists(
        np.concatenate(parts),
        lengths_to_offsets(np.array([len(part) for part in parts])),
    )
    sketcher = Sketcher(percent)
    band = get_size_band(sets.lengths).max()
    assert {(0, band), (1, band)} <= set(zip(*sketcher.seats(sets.lengths)))

    keys, spare_counts = sketcher.block_keys(sets, np.array([band, band]))
    assert len(set(keys.at(0)) & set(keys.at(1))) > spare_counts.max()
    left_sketch, right_sketch = sketcher.folded(sets, band)
    assert np.bitwise_count(left_sketch ^ right_sketch).sum() <= n_differing


@pytest.mark.parametrize("count_links", [True, False])
@pytest.mark.parametrize("percent, width, tile_sets", [(80, 5, 8), (45, 2, 32)])
def test_similarity_classes_match_brute_force(
    spark, no_broadcasts, percent, width, tile_sets, count_links
):
    texts = make_near_duplicate_corpus()
    docs = make_documents_df(spark, texts).repartition(3)
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}
    ):
        result = similarity_classes(docs, percent, width, tile_sets, count_links)
    expected = brute_force_similarity_classes(dict(enumerate(texts)), percent, width)
    assert_rows_equal(result, [row if count_links else row[:3] for row in expected])


def test_large_near_duplicate_cluster_is_grouped_with_linear_work(spark, monkeypatch):
    base = random_words("crowd", 150)
    candidate_counts = []
    original_verify = jaccard_join._verified
    texts = [
        " ".join([*base[: n % 150], f"x{n}", *base[n % 150 + 1 :]]) for n in range(3000)
    ]

    def verify_spy(texts, candidates, **options):
        candidate_counts.append(candidates.count())
        return original_verify(texts, candidates, **options)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    result = similarity_classes(
        make_documents_df(spark, texts), tile_sets=32, count_links=False
    )
    assert_rows_equal(result, [(doc_id, 146, 0) for doc_id in range(3000)])
    assert sum(candidate_counts) < 2 * len(texts)


def test_task_emits_at_most_two_rows_per_slot_for_hot_blocks():
    texts = [
        f"{random_text('passage')} {n}" if n % 2 else random_text("copied")
        for n in range(2000)
    ]
    batches = pa.table({"doc_id": range(2000), "text": texts}).to_batches(
        max_chunksize=100
    )
    blocks = pa.Table.from_batches(
        jaccard_join._emit_blocks(batches, Sketcher(80), 5)
    ).to_pandas()
    assert blocks.groupby("slot").size().max() == 2
    assert set(blocks.doc_id) == {0, *range(1, 2000, 2)}


def test_sample_documents_match_brute_force(spark, sample_dir):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    assert_rows_equal(
        document_similarity(spark, sample_dir), brute_force_similarity_classes(texts)
    )


def test_counts_all_links_in_large_cluster(spark, tmp_path):
    base = random_words("crowd", 80)
    texts = [
        " ".join([*base[: n % 80], f"x{n}", *base[n % 80 + 1 :]]) for n in range(600)
    ]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(
        document_similarity(spark, str(tmp_path)),
        brute_force_similarity_classes(dict(enumerate(texts))),
    )


def test_handles_edge_case_rows(spark):
    long_text = random_text("long", 150_000)
    pair_at_threshold = ["a b c d e f g h", "a b c d e f g h i"]
    short_texts = ["Hi there", "hi\tTHERE\n", "É", "é", "hi\xa0there"]
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "",
        *pair_at_threshold,
        *short_texts,
        long_text,
        long_text + " end",
    ]
    rows = [
        *enumerate(texts, start=-3),
        (None, "hi there"),
        (8, "Hi there"),
        (8, "A lesser text"),
    ]
    docs = with_conflicting_columns(make_df(spark, "doc_id long, text string", rows))
    assert_rows_equal(
        similarity_classes(docs),
        brute_force_similarity_classes(dict(enumerate(texts, start=-3))),
    )


def test_handles_empty_input(spark):
    assert_rows_equal(similarity_classes(make_documents_df(spark, [])), [])


def test_deduplication_keeps_one_document_per_cluster_and_all_columns(spark):
    texts = [
        random_text(1),
        random_text(2),
        random_text(1) + " more",
        random_text(2),
        None,
        None,
    ]
    docs = with_conflicting_columns(make_documents_df(spark, texts))
    assert_rows_equal(
        drop_near_duplicates(docs), docs.where("doc_id NOT IN (2, 3)").collect()
    )
