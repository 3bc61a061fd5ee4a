"""Tests that supervised models beat their baselines on held-out rows without data leakage."""

import json
import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from random import Random

import pytest
from pyspark.ml import PipelineModel

from tests.rows import make_chart_line, make_file_rows, song, make_history_row
from tests.support import assert_rows_equal, make_input_df, collect_sorted_rows
from tunemill.models.danceability import danceability_model, estimate_danceability
from tunemill.models.forecast import forecast_plays, song_play_forecast
from tunemill.models.lapses import listener_lapse_model, predict_churn
from tunemill.models.recommendations import (
    PRIOR_MEMBERS,
    recommend_songs,
    song_recommendations,
)
from tunemill.models.staying_power import (
    chart_staying_power_model,
    find_debuts,
    predict_staying_power,
    score_debuts,
)


def read_metrics(output_dir) -> dict:
    return json.loads((output_dir / "metrics.json").read_text())


def test_danceability_trains_on_older_releases_only(spark, tmp_path):
    rng, rows = Random(8), []
    for song_id in range(800):
        energy, tempo = rng.random(), rng.uniform(60, 180)
        danceability = (
            0.4 + 0.3 * energy - ((tempo - 120) / 120) ** 2 + rng.gauss(0, 0.02)
        )
        features = {"energy": energy, "tempo": tempo, "danceability": danceability}
        release_date = rng.choice([None, "1999", "2022-12-31", "2023", "2024-01"])
        rows.append(song(song_id, "Tune", album_release_date=release_date, **features))
    rows += [
        song(-1, None),
        song(-2, "Odd", danceability=1.5, energy=math.nan, tempo=math.inf),
    ]
    result = collect_sorted_rows(
        estimate_danceability(
            make_input_df(spark, "songs", rows), str(tmp_path / "first")
        )
    )
    metrics = read_metrics(tmp_path / "first")
    assert metrics["rmse"] < 0.3 * metrics["baseline_rmse"]
    assert len(result) == len(rows) and all(
        0 <= predicted <= 1 for *_, predicted in result
    )
    assert {song_id for song_id, subset, _ in result if subset == "missing"} == {-1, -2}

    test_ids = {song_id for song_id, subset, _ in result if subset == "test"}
    corrupted_rows = [
        row | {"danceability": 0.0} if row["song_id"] in test_ids else row
        for row in rows
    ]
    rerun_result = estimate_danceability(
        make_input_df(spark, "songs", corrupted_rows), str(tmp_path / "again")
    )
    assert_rows_equal(rerun_result, result)


def test_forecast_captures_level_and_weekly_seasonality_without_leakage(
    spark, tmp_path
):
    rng = Random(9)
    rows = [
        make_history_row("Ann", "Rare", "2024-02-01 01"),
        make_history_row("Ann", "s1", "2024-02-30 01"),
    ]
    for day in (date(2024, 1, 1) + timedelta(offset) for offset in range(63)):
        for number in range(rng.randrange(190, 210) * (2 if day.weekday() == 5 else 1)):
            rows.append(
                make_history_row("Ann", f"s{rng.randrange(25)}", f"{day} 01:{number}")
            )
    result = forecast_plays(
        make_input_df(spark, "listening_history", rows), str(tmp_path / "all")
    )
    metrics = read_metrics(tmp_path / "all")
    assert metrics["absolute_error"] < 0.9 * metrics["baseline_error"]
    play_counts = Counter((row["song"], row["play_date"]) for row in rows)
    assert result.count() == 25 * 7
    for name, day, _, actual, previous_week in result.collect():
        assert actual == play_counts[name, str(day)]
        assert previous_week == play_counts[name, str(day - timedelta(7))]

    past_rows = [row for row in rows if row["play_date"] < "2024-02-26"]
    past_only_result = forecast_plays(
        make_input_df(spark, "listening_history", past_rows), str(tmp_path / "past")
    )
    assert_rows_equal(
        past_only_result.drop("actual_plays"),
        collect_sorted_rows(result.drop("actual_plays")),
    )


def reference_recommendations(
    history: dict[str, set[str]], memberships: list[tuple], top_k: int
) -> list[tuple]:
    """Return each listener's top unplayed songs by brute force, given `(listener, cluster)` pairs."""
    songs = set().union(*history.values())
    recommendations = []
    members = defaultdict(list)
    for listener, cluster in memberships:
        members[cluster].append(listener)
    for listener, played_songs in history.items():
        scores = {
            name: max(
                (sum(name in history[member] for member in cluster) - 1)
                / (len(cluster) + PRIOR_MEMBERS)
                for cluster in members.values()
                if listener in cluster
            )
            for name in songs - played_songs
        }
        top_songs = sorted(scores, key=lambda name: (-scores[name], name))[:top_k]
        recommendations += [
            (listener, index + 1, name, scores[name])
            for index, name in enumerate(top_songs)
        ]
    return recommendations


def test_recommendations_match_brute_force_and_beat_popularity_baseline(
    spark, tmp_path
):
    rng, history = Random(10), defaultdict(set)
    rows = [
        make_history_row("Odd", None, "2024-01-01 01"),
        make_history_row("Odd", "Hit", "14/01/2024 01"),
    ]
    for listener in map(str, range(90)):
        played_songs = [
            "Hit",
            *(f"genre {int(listener) % 6} song {n}" for n in rng.sample(range(12), 7)),
        ]
        for index, name in enumerate(played_songs):
            day = "2024-02-25" if index < 5 else "2024-02-26"
            rows.append(make_history_row(listener, name, f"{day} 01:{index}"))
        history[listener].update(played_songs[:5])
    recommendations = recommend_songs(
        make_input_df(spark, "listening_history", rows), str(tmp_path)
    )
    memberships = spark.read.parquet(str(tmp_path / "circles")).collect()
    assert_rows_equal(
        recommendations, reference_recommendations(history, memberships, 10)
    )
    assert read_metrics(tmp_path)["hits"] > 3 * read_metrics(tmp_path)["baseline_hits"]


def test_heavy_listeners_get_remaining_unplayed_songs(spark, tmp_path):
    song_ids_by_listener = {
        "all": range(1100),
        "nearly all": range(2, 1100),
        "one": [0],
    }
    rows = [
        make_history_row(listener, f"s{song_id}", f"2024-01-01 01:{song_id}")
        for listener, song_ids in song_ids_by_listener.items()
        for song_id in song_ids
    ]
    recommendations = recommend_songs(
        make_input_df(spark, "listening_history", rows), str(tmp_path)
    ).collect()
    assert Counter(row.listener for row in recommendations) == {
        "nearly all": 2,
        "one": 10,
    }
    assert {row.song for row in recommendations if row.listener == "nearly all"} == {
        "s0",
        "s1",
    }


def test_staying_power_uses_only_debut_day_features(spark, tmp_path):
    rng = Random(11)
    debut_lines = []
    later_lines = []
    expected_labels = {}
    for track_id in map(str, range(300)):
        debut_date = rng.choice([date(2023, 11, 1), date(2024, 1, 12)])
        appeal = rng.random()
        last_day = 27 if appeal + rng.gauss(0, 0.15) > 0.5 else 28
        fields = {
            "track_id": track_id,
            "streams": 1000,
            "saves": int(150 * appeal),
            "energy": "n/a",
        }
        debut_lines.append(make_chart_line(date=debut_date, **fields))
        for offset in (*range(1, 9), last_day):
            later_lines.append(
                make_chart_line(date=debut_date + timedelta(offset), **fields)
            )
        if debut_date.year == 2024:
            expected_labels[track_id] = last_day == 27
    lines = make_input_df(
        spark, "chart_lines", make_file_rows(1, ["", *debut_lines, *later_lines])
    )
    scores = predict_staying_power(lines, str(tmp_path))
    assert dict(scores.select("track_id", "stayed").collect()) == expected_labels
    assert read_metrics(tmp_path)["area_under_roc"] > 0.85

    debuts = find_debuts(
        make_input_df(spark, "chart_lines", make_file_rows(1, debut_lines))
    )
    model = PipelineModel.load(str(tmp_path / "model"))
    debut_only_scores = score_debuts(model, debuts.where("year(debut_date) = 2024"))
    assert_rows_equal(
        debut_only_scores.drop("stayed"), collect_sorted_rows(scores.drop("stayed"))
    )


def test_churn_model_beats_recency_baseline_without_leakage(spark, tmp_path):
    rng, rows, expected = Random(12), [], []
    for listener in map(str, range(600)):
        play_probability, churn_day = rng.choice([0.08, 0.9]), rng.randrange(20, 110)
        active_days = [
            day for day in range(min(churn_day, 63)) if rng.random() < play_probability
        ]
        rows += [
            make_history_row(listener, None, f"{date(2024, 1, 1) + timedelta(d)} 01")
            for d in active_days
        ]
        if recent_days := [day for day in active_days if 21 <= day <= 48]:
            expected.append((listener, 48 - recent_days[-1], active_days[-1] <= 48))
    result = predict_churn(
        make_input_df(spark, "listening_history", rows), str(tmp_path)
    )
    assert_rows_equal(result.drop("probability"), expected)
    assert (
        read_metrics(tmp_path)["area_under_roc"]
        > read_metrics(tmp_path)["baseline_area"]
    )

    past_df = make_input_df(
        spark, "listening_history", [r for r in rows if r["play_date"] <= "2024-02-18"]
    )
    past_only_result = predict_churn(past_df, str(tmp_path / "past"))
    assert_rows_equal(
        past_only_result.drop("lapsed"), collect_sorted_rows(result.drop("lapsed"))
    )


def test_rejects_scoring_before_training_labels_are_known(spark, tmp_path):
    with pytest.raises(ValueError, match="watched to the end"):
        predict_staying_power(
            make_input_df(spark, "chart_lines", []), str(tmp_path), "2024-01-01"
        )


@pytest.mark.parametrize(
    "query",
    [
        danceability_model,
        song_play_forecast,
        song_recommendations,
        chart_staying_power_model,
        listener_lapse_model,
    ],
)
def test_edge_case_and_empty_inputs_produce_no_nulls_or_nans(
    spark, odd_dir, empty_dir, query
):
    rows = query(spark, odd_dir).collect()
    assert rows and all(
        value is not None and value == value for row in rows for value in row
    )
    assert query(spark, empty_dir).collect() == []
