"""DuckDB SQL equivalent of the `features` query."""

from tunemill.plans.features import FEATURES

SONG_FEATURE_CORRELATIONS = f"""
WITH names AS (SELECT unnest({FEATURES}) AS feature),
cells AS (
    SELECT song_id, unnest({FEATURES}) AS feature,
        unnest([{", ".join(f"{name}::DOUBLE" for name in FEATURES)}]) AS amount
    FROM songs WHERE {" AND ".join(f"isfinite({name}::DOUBLE)" for name in FEATURES)}),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY amount)
        + (count(*) OVER (PARTITION BY feature, amount) - 1) / 2 AS mean_rank
    FROM cells),
measured AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS used_songs,
        count(DISTINCT a.amount) > 1 AND count(DISTINCT b.amount) > 1 AS both_vary,
        corr(a.amount, b.amount) AS by_value, corr(a.mean_rank, b.mean_rank) AS by_rank
    FROM ranked AS a JOIN ranked AS b USING (song_id) GROUP BY a.feature, b.feature)
SELECT feature_a, feature_b, coalesce(used_songs, 0) AS used_songs,
    if(both_vary, by_value, NULL) AS pearson, if(both_vary, by_rank, NULL) AS spearman
FROM names AS a(feature_a) JOIN names AS b(feature_b) ON feature_a < feature_b
LEFT JOIN measured USING (feature_a, feature_b)"""
