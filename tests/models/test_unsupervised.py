"""Tests that unsupervised models recover known structure in synthetic data."""

import json
import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.rows import at, make_book_rows, make_message_row, make_payload, song
from tests.support import make_input_df
from tunemill.models.book_topics import book_topics, learn_topics
from tunemill.models.song_vectors import learn_song_vectors, song_vectors
from tunemill.models.sound import (
    SOUND_FEATURES,
    approx_similar_songs,
    cluster_moods,
    similar_songs,
    song_mood_clusters,
)
from tunemill.sources.messages import parse_original_plays


def make_catalog_df(spark, points: np.ndarray):
    rows = [
        song(n, "Tune", **dict(zip(SOUND_FEATURES, point)))
        for n, point in enumerate(points.tolist())
    ]
    invalid_rows = [
        rows[0] | {"song_id": -n, "energy": value}
        for n, value in enumerate([None, math.nan, math.inf], start=1)
    ]
    return make_input_df(spark, "songs", rows + invalid_rows)


def test_mood_clusters_are_compact_around_centroids(spark):
    rng = np.random.default_rng(12)
    points = rng.random((8, 7))[rng.integers(8, size=900)] + rng.normal(
        0, 0.05, (900, 7)
    )
    points = points.astype("float32").astype(float)
    rows = sorted(cluster_moods(make_catalog_df(spark, points)).collect())
    ids, labels, distances = map(np.array, zip(*rows))
    assert ids.tolist() == list(range(900)) and set(labels) == set(range(8))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(8)])
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distances == pytest.approx(centroid_distances[ids, labels])
    assert np.mean(centroid_distances.argmin(axis=1) == labels) >= 0.97
    assert np.sum(distances**2) < 0.25 * len(points) * points.var(axis=0).sum()


def test_similar_songs_match_brute_force_on_small_catalog(spark):
    points = np.random.default_rng(13).random((40, 7), dtype="float32").astype(float)
    nearest_ids = np.linalg.norm(points[:, None] - points, axis=2).argsort(axis=1)[
        :, 1:6
    ]
    rows = sorted(similar_songs(make_catalog_df(spark, points)).collect())
    assert [row.other_song_id for row in rows] == nearest_ids.ravel().tolist()


def test_books_on_same_subject_share_dominant_topic(spark, tmp_path):
    rng = Random(14)
    subjects = ["sea", "farm", "city"]
    lines = make_book_rows(-1, ["", "..."])
    for book_id in range(30):
        words = [f"the {subjects[book_id % 3]}{rng.randrange(20)}," for _ in range(150)]
        lines += make_book_rows(book_id, [" ".join(words)])
    topics_df = learn_topics(
        make_input_df(spark, "book_lines", lines), str(tmp_path), 8
    )
    rows = {row.book_id: row for row in topics_df.collect()}
    assert rows.pop(-1) == (-1, None, None, None)
    assert all(sum(row.topic_mix) == pytest.approx(1) for row in rows.values())
    for book_id, row in rows.items():
        assert all(term.startswith(subjects[book_id % 3]) for term in row.topic_terms)


def test_finds_rare_term_topic_among_many_common_terms(spark, tmp_path):
    rng, lines = Random(16), []
    for book_id in range(40):
        lines += make_book_rows(
            book_id, [" ".join(f"w{n}" for n in range(book_id % 8, 12_000, 8))]
        )
    for book_id in range(40, 43):
        lines += make_book_rows(
            book_id, [" ".join(f"rare{rng.randrange(30)}" for _ in range(1500))]
        )
    rows = learn_topics(
        make_input_df(spark, "book_lines", lines), str(tmp_path)
    ).collect()
    top_terms = [term for row in rows if row.book_id >= 40 for term in row.topic_terms]
    assert len(top_terms) == 3 * 8 and all(
        term.startswith("rare") for term in top_terms
    )
    metrics = json.loads((tmp_path / "metrics.json").read_text())
    assert (metrics["books"], metrics["terms"]) == (43, 12_030) and metrics[
        "coherence"
    ] > 0.5


def test_songs_in_similar_contexts_get_similar_embeddings(spark):
    rng = Random(15)
    plays = [("Solo", "Alone", 0)]
    for listener in range(60):
        plays += [
            (listener, f"{listener % 4} song {rng.randrange(8)}", n) for n in range(12)
        ]
    rows = [
        make_message_row(offset, make_payload(listener, name, id=offset), at(minute))
        for offset, (listener, name, minute) in enumerate(plays)
    ]
    plays_df = parse_original_plays(
        make_input_df(
            spark, "play_messages", [*rows, rows[5], make_message_row(-1, None)]
        )
    )
    embeddings = sorted(learn_song_vectors(plays_df).collect())
    assert {row.song: row.plays for row in embeddings} == Counter(
        name for _, name, _ in plays
    )
    assert not any(embeddings.pop().vector)
    vectors = np.array([row.vector for row in embeddings])
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(1, abs=1e-5)
    nearest_indices = (vectors @ vectors.T - 2 * np.eye(len(embeddings))).argmax(axis=1)
    assert [embeddings[index].song[0] for index in nearest_indices] == [
        row.song[0] for row in embeddings
    ]


@pytest.mark.parametrize(
    "query", [song_mood_clusters, approx_similar_songs, book_topics, song_vectors]
)
def test_handles_edge_case_and_empty_tables(spark, odd_dir, empty_dir, query):
    assert query(spark, odd_dir).collect()
    assert query(spark, empty_dir).collect() == []
