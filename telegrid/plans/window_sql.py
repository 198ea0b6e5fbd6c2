"""Reference SQL (DuckDB dialect) for the window jobs.

Windows are 7 hours (25,200,000 ms) long and stepped by 6 hours
(21,600,000 ms).  On the dense 15-minute grid every window has 29 rows, and
the seeded 20% holdout of 29 rows is positions 8, 9, 12, 16, 22 and 27.
"""

from __future__ import annotations

from ..config import DEFAULT
from .feature_sql import TRAINING_FEATURES_SQL, _target_block

SIZE = 25200000
STEP = 21600000
HOLDOUT_29 = "(8, 9, 12, 16, 22, 27)"


def _windows(base: str) -> str:
    """CTEs over `base` (craft_id, b) giving window rows with positions."""
    return f"""
wb AS (SELECT DISTINCT craft_id, b FROM {base}),
w_ext AS (SELECT craft_id, min(b) AS t0, max(b) AS tmax FROM wb GROUP BY craft_id),
w_ids AS (
  SELECT craft_id, t0, unnest(range(0, (tmax - t0 - {SIZE}) // {STEP} + 1)) AS window_id
  FROM w_ext WHERE tmax - t0 >= {SIZE}
),
w_rows AS (
  SELECT i.craft_id, i.window_id, i.t0 + i.window_id * {STEP} AS ws, i.t0 + i.window_id * {STEP} + {SIZE} AS we, r.b,
         (row_number() OVER (PARTITION BY i.craft_id, i.window_id ORDER BY r.b) - 1)::INTEGER AS position,
         count(*) OVER (PARTITION BY i.craft_id, i.window_id) AS n_rows
  FROM w_ids i JOIN wb r ON r.craft_id = i.craft_id AND r.b BETWEEN i.t0 + i.window_id * {STEP} AND i.t0 + i.window_id * {STEP} + {SIZE}
),
w_split AS (
  SELECT *, CASE WHEN n_rows = 29 THEN position IN {HOLDOUT_29} END AS is_holdout FROM w_rows
)"""


_FEATURES = f"features AS ({TRAINING_FEATURES_SQL}), fb AS (SELECT craft_id, epoch_ms(bucket_start) AS b FROM features)"

SLIDING_WINDOW_ASSIGNMENT_SQL = f"""
WITH {_FEATURES}, {_windows('fb')}
SELECT craft_id, window_id, make_timestamp(ws * 1000) AS window_start, make_timestamp(we * 1000) AS window_end,
       make_timestamp(b * 1000) AS bucket_start, position
FROM w_rows
"""

HOLDOUT_SPLIT_SQL = f"""
WITH {_FEATURES}, {_windows('fb')}
SELECT craft_id, window_id, make_timestamp(b * 1000) AS bucket_start, position, is_holdout
FROM w_split
"""

_FEATURE_COLS = DEFAULT.feature_columns(with_target=False)

STANDARDIZE_WINDOW_FEATURES_SQL = f"""
WITH {_FEATURES}, {_windows('fb')},
fx AS (
  SELECT craft_id, epoch_ms(bucket_start) AS b, {", ".join(f'"{c}"::DOUBLE AS "{c}"' for c in _FEATURE_COLS)}
  FROM features
),
long AS (
  UNPIVOT (SELECT s.craft_id, s.window_id, s.b, s.is_holdout, {", ".join(f'f."{c}"' for c in _FEATURE_COLS)}
           FROM w_split s JOIN fx f ON f.craft_id = s.craft_id AND f.b = s.b)
  ON {", ".join(f'"{c}"' for c in _FEATURE_COLS)} INTO NAME feature VALUE x
),
stats AS (
  SELECT *,
    avg(CASE WHEN NOT is_holdout THEN x END) OVER w AS m,
    stddev_pop(CASE WHEN NOT is_holdout THEN x END) OVER w AS s,
    min(CASE WHEN NOT is_holdout THEN x END) OVER w AS lo,
    max(CASE WHEN NOT is_holdout THEN x END) OVER w AS hi
  FROM long
  WINDOW w AS (PARTITION BY craft_id, window_id, feature)
)
SELECT craft_id, window_id, make_timestamp(b * 1000) AS bucket_start, feature,
       (x - m) / (CASE WHEN lo = hi THEN 1.0 ELSE s END) AS z
FROM stats
"""

_BASELINE = f"""
{_target_block("power")}, {_windows('target')},
bx AS (
  SELECT s.*, t.NPWD2372 AS y, (s.b - s.ws) / 60000.0 AS x,
         (NOT s.is_holdout AND t.NPWD2372 IS NOT NULL) AS tr
  FROM w_split s JOIN target t ON t.craft_id = s.craft_id AND t.b = s.b
),
bs AS (
  SELECT *,
    avg(CASE WHEN tr THEN y END) OVER w AS my,
    avg(CASE WHEN tr THEN x END) OVER w AS mx,
    covar_pop(CASE WHEN tr THEN x END, CASE WHEN tr THEN y END) OVER w AS cv,
    var_pop(CASE WHEN tr THEN x END) OVER w AS vr
  FROM bx WINDOW w AS (PARTITION BY craft_id, window_id)
),
bp AS (
  SELECT *, my AS p_mean, my + (CASE WHEN vr > 0 THEN cv / vr ELSE 0.0 END) * (x - mx) AS p_trend FROM bs
),
baseline AS (
  SELECT craft_id, window_id, ws, we,
    sqrt(avg(CASE WHEN is_holdout THEN (y - p_mean) * (y - p_mean) END)) AS rmse_mean,
    sqrt(avg(CASE WHEN is_holdout THEN (y - p_trend) * (y - p_trend) END)) AS rmse_trend
  FROM bp GROUP BY craft_id, window_id, ws, we
),
winners AS (
  SELECT *, CASE WHEN rmse_trend < rmse_mean THEN 'trend' ELSE 'mean' END AS winner,
         CASE WHEN rmse_trend < rmse_mean THEN rmse_trend ELSE rmse_mean END AS rmse
  FROM baseline
)"""

SELECT_WINDOW_MODELS_BASELINE_SQL = f"""
WITH {_BASELINE}
SELECT craft_id, window_id, make_timestamp(ws * 1000) AS window_start, make_timestamp(we * 1000) AS window_end,
       rmse_mean, rmse_trend, winner, rmse
FROM winners
"""

_SEGMENTS = f"""
{_BASELINE},
runs AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR prev <> winner THEN 1 ELSE 0 END)
              OVER (PARTITION BY craft_id ORDER BY window_id) AS segment_no
  FROM (SELECT *, lag(winner) OVER (PARTITION BY craft_id ORDER BY window_id) AS prev FROM winners)
),
segs AS (
  SELECT craft_id, segment_no::BIGINT AS segment_no, any_value(winner) AS model_name, min(ws) AS s, max(we) AS e,
         min(window_id) AS first_window, arg_min(rmse, window_id) AS rmse, arg_max(rmse, window_id) AS last_rmse,
         count(*)::BIGINT AS n_windows
  FROM runs GROUP BY craft_id, segment_no
),
segments AS (
  SELECT *, coalesce(lead(rmse) OVER (PARTITION BY craft_id ORDER BY segment_no), last_rmse) AS boundary_rmse FROM segs
)"""

MERGE_WINNER_SEGMENTS_SQL = f"""
WITH {_SEGMENTS}
SELECT craft_id, segment_no, model_name,
       strftime(make_timestamp(s * 1000), '%Y-%m-%d %H:%M:%S') AS start_time,
       strftime(make_timestamp(e * 1000), '%Y-%m-%d %H:%M:%S') AS end_time,
       first_window, rmse, boundary_rmse, n_windows
FROM segments
"""
