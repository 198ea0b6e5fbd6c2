"""DuckDB reference SQL of the fleet jobs that SQL can state."""

from __future__ import annotations

from ..config import COMMAND_GROUPS, COMMAND_PAIRS, POINTING_TYPES
from .feature_sql import COMMAND_GROUP_COUNTS_15MIN_SQL

_MODES = ", ".join(f"'{m}'" for m in POINTING_TYPES)
_USED = ", ".join("('{}', '{}')".format(*sorted(p)) for p in COMMAND_PAIRS)

POINTING_MODE_POWER_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS id, craft_id, ut_ms, NPWD2372 AS v FROM power WHERE NPWD2372 IS NOT NULL AND NOT isnan(NPWD2372)),
held AS (SELECT DISTINCT r.id, r.craft_id, f.type AS mode, r.v FROM r JOIN ftl f
         ON f.craft_id = r.craft_id AND f.utb_ms <= r.ut_ms AND r.ut_ms < f.ute_ms WHERE f.type IN ({_MODES})),
usual AS (SELECT craft_id, avg(v) AS m FROM r GROUP BY craft_id)
SELECT craft_id, mode, count(*) AS n_readings, avg(v) AS mean_power, avg(v) - any_value(usual.m) AS difference
FROM held JOIN usual USING (craft_id) GROUP BY craft_id, mode
"""

FREQUENT_COMMAND_PAIRS_SQL = f"""
WITH long AS (UNPIVOT ({COMMAND_GROUP_COUNTS_15MIN_SQL}) ON {", ".join(f'"{g}"' for g in COMMAND_GROUPS)} INTO NAME g VALUE n),
pairs AS (SELECT a.g AS group_a, b.g AS group_b, count(*) AS n_buckets FROM long a JOIN long b
          ON a.craft_id = b.craft_id AND a.bucket_start = b.bucket_start AND a.g < b.g WHERE a.n > 0 AND b.n > 0 GROUP BY ALL)
SELECT row_number() OVER (ORDER BY n_buckets DESC, group_a, group_b) AS rank, group_a, group_b, n_buckets,
       (group_a, group_b) IN ({_USED}) AS in_use
FROM pairs
"""
