"""Reference SQL (DuckDB dialect) for the dashboard jobs.

The date range is the training feature table's first to last calendar
date; a date bound means midnight.
"""

from __future__ import annotations

from ..config import DEFAULT
from .feature_sql import TRAINING_FEATURES_SQL
from .window_sql import _SEGMENTS

_SLICE = DEFAULT.command_slice()

_BASE = f"""
features AS ({TRAINING_FEATURES_SQL}),
rng AS (SELECT min(bucket_start)::DATE AS s, max(bucket_start)::DATE AS e FROM features),
kept AS (
  SELECT f.* FROM features f, rng
  WHERE f.bucket_start >= rng.s::TIMESTAMP AND f.bucket_start <= rng.e::TIMESTAMP
)"""

DASHBOARD_TIME_EXTENT_SQL = f"""
WITH features AS ({TRAINING_FEATURES_SQL})
SELECT craft_id, min(bucket_start) AS first_bucket, max(bucket_start) AS last_bucket,
       min(bucket_start)::DATE AS start_date, max(bucket_start)::DATE AS end_date
FROM features GROUP BY craft_id
"""

DASHBOARD_ENERGY_SERIES_SQL = f"""
WITH {_BASE}
SELECT craft_id, bucket_start, energy_received_sa AS energy_received FROM kept
"""

_TOTALS = f"""
{_BASE},
long AS (
  UNPIVOT (SELECT craft_id, bucket_start, {", ".join(f'"{c}"::BIGINT AS "{c}"' for c in _SLICE)} FROM kept)
  ON {", ".join(f'"{c}"' for c in _SLICE)} INTO NAME name VALUE value
),
totals AS (SELECT craft_id, name, sum(value)::BIGINT AS total FROM long GROUP BY craft_id, name),
ranked AS (
  SELECT *, (row_number() OVER (PARTITION BY craft_id ORDER BY total DESC, name ASC))::INTEGER AS rank FROM totals
),
top AS (SELECT * FROM ranked WHERE rank <= 10)"""

DASHBOARD_TOP_COMMANDS_SQL = f"""
WITH {_TOTALS}
SELECT craft_id, rank, name, total FROM top
"""

DASHBOARD_TOP_COMMANDS_APPROX_SQL = f"""
WITH {_TOTALS}
SELECT craft_id, rank, name, total::DOUBLE AS total FROM top
"""

DASHBOARD_TOP_COMMAND_SERIES_SQL = f"""
WITH {_TOTALS}
SELECT l.craft_id, l.name, l.bucket_start, l.value
FROM long l JOIN top t ON t.craft_id = l.craft_id AND t.name = l.name
"""

DASHBOARD_MODEL_CHANGE_POINTS_SQL = f"""
WITH {_SEGMENTS}
SELECT craft_id, segment_no, model_name,
       make_timestamp(2000, month(make_timestamp(s * 1000)), day(make_timestamp(s * 1000)),
                      hour(make_timestamp(s * 1000)), minute(make_timestamp(s * 1000)),
                      second(make_timestamp(s * 1000))::DOUBLE) AS change_point
FROM segments
"""
