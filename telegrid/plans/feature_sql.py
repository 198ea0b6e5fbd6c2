"""Reference SQL (DuckDB dialect) for the per-source feature results.

Each constant states in plain SQL what the matching job in feature_jobs
computes, over views named like the raw tables.  The tests run both and
compare rows; the SQL favours clarity over speed.
"""

from __future__ import annotations

from ..config import (ANGLES, COMMAND_GROUPS, COMMAND_PAIRS, CONTEXT_COLUMNS, EVENT_KEYWORDS,
                      POINTING_TYPES, pair_name, pointing_name)

_B = 900000  # bucket width, ms


def _floor(col: str) -> str:
    return f"({col} - ((({col} % {_B}) + {_B}) % {_B}))"


def _ts(col: str) -> str:
    return f"make_timestamp(({col}) * 1000)"


def _nan(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def _angle_block(table: str = "saaf") -> str:
    return f"""
angle_agg AS (
  SELECT craft_id, {_floor('ut_ms')} AS b,
         {', '.join(f'avg({_nan(a)}) AS {a}' for a in ANGLES)}
  FROM {table} GROUP BY ALL
),
angle_grid AS (
  SELECT craft_id, unnest(range(lo, hi + {_B}, {_B})) AS b
  FROM (SELECT craft_id, min(b) AS lo, max(b) AS hi FROM angle_agg GROUP BY craft_id)
),
angle_means AS (
  SELECT g.craft_id, g.b, {', '.join(f'a.{a}' for a in ANGLES)}
  FROM angle_grid g LEFT JOIN angle_agg a ON a.craft_id = g.craft_id AND a.b = g.b
)"""


_ANGLE_AGG = _angle_block()

ANGLE_MEANS_15MIN_SQL = f"""
WITH {_ANGLE_AGG}
SELECT craft_id, {_ts('b')} AS bucket_start, {', '.join(ANGLES)} FROM angle_means
"""

ANGLE_COSINES_15MIN_SQL = f"""
WITH {_ANGLE_AGG}
SELECT craft_id, {_ts('b')} AS bucket_start,
       {', '.join(f'cos(radians({a})) AS cos_{a}' for a in ANGLES)}
FROM angle_means
"""

def _group_count(g: str) -> str:
    return f"count_if(substr(subsystem, 1, 4) = '{g}')::BIGINT AS \"{g}\""


def _command_block(table: str = "dmop") -> str:
    return f"""
command_counts AS (
  SELECT craft_id, {_floor('ut_ms')} AS b,
         {', '.join(_group_count(g) for g in COMMAND_GROUPS)}
  FROM {table} WHERE subsystem IS NOT NULL GROUP BY ALL
)"""


_COMMAND_COUNTS = _command_block()

COMMAND_GROUP_COUNTS_15MIN_SQL = f"""
WITH {_COMMAND_COUNTS}
SELECT craft_id, {_ts('b')} AS bucket_start, {', '.join(f'"{g}"' for g in COMMAND_GROUPS)}
FROM command_counts
"""

COMMAND_PAIR_FLAGS_15MIN_SQL = f"""
WITH {_COMMAND_COUNTS}
SELECT craft_id, {_ts('b')} AS bucket_start,
       {', '.join(f'(CASE WHEN "{a}" > 0 AND "{b}" > 0 THEN 1 ELSE 0 END)::INTEGER AS {pair_name(a, b)}' for a, b in COMMAND_PAIRS)}
FROM command_counts
"""


def _dense_counts(name: str, table: str, ts: str, aggs: list[str], cols: list[str]) -> str:
    return f"""
{name}_agg AS (
  SELECT craft_id, {_floor(ts)} AS b, {', '.join(aggs)} FROM {table} GROUP BY ALL
),
{name}_grid AS (
  SELECT craft_id, unnest(range(lo, hi + {_B}, {_B})) AS b
  FROM (SELECT craft_id, min(b) AS lo, max(b) AS hi FROM {name}_agg GROUP BY craft_id)
),
{name} AS (
  SELECT g.craft_id, g.b, {', '.join(f'coalesce(a."{c}", 0)::BIGINT AS "{c}"' for c in cols)}
  FROM {name}_grid g LEFT JOIN {name}_agg a ON a.craft_id = g.craft_id AND a.b = g.b
)"""


def _pointing_block(table: str = "ftl") -> str:
    return _dense_counts(
        "pointing", table, "utb_ms",
        [f"count_if(type = '{m}') AS {pointing_name(m)}" for m in POINTING_TYPES],
        [pointing_name(m) for m in POINTING_TYPES],
    )


_POINTING = _dense_counts(
    "pointing", "ftl", "utb_ms",
    [f"count_if(type = '{m}') AS {pointing_name(m)}" for m in POINTING_TYPES],
    [pointing_name(m) for m in POINTING_TYPES],
)

POINTING_START_COUNTS_15MIN_SQL = f"""
WITH {_POINTING}
SELECT craft_id, {_ts('b')} AS bucket_start, {', '.join(pointing_name(m) for m in POINTING_TYPES)} FROM pointing
"""

def _event_block(table: str = "evtf") -> str:
    return _dense_counts(
        "events", table, "ut_ms",
        [f"count_if(contains(description, '{k}')) AS {k}" for k in EVENT_KEYWORDS],
        list(EVENT_KEYWORDS),
    )


_EVENTS = _dense_counts(
    "events", "evtf", "ut_ms",
    [f"count_if(contains(description, '{k}')) AS {k}" for k in EVENT_KEYWORDS],
    list(EVENT_KEYWORDS),
)

EVENT_KEYWORD_COUNTS_15MIN_SQL = f"""
WITH {_EVENTS}
SELECT craft_id, {_ts('b')} AS bucket_start, {', '.join(EVENT_KEYWORDS)} FROM events
"""

def _context_block(table: str = "ltdata") -> str:
    return f"""
ctx_one AS (
  SELECT * FROM {table}
  QUALIFY row_number() OVER (
    PARTITION BY craft_id, ut_ms
    ORDER BY {', '.join(f'{c} DESC NULLS LAST' for c in CONTEXT_COLUMNS)}) = 1
),
ctx_grid AS (
  SELECT craft_id, unnest(range(lo, hi + {_B}, {_B})) AS b
  FROM (SELECT craft_id, min({_floor('ut_ms')}) AS lo, max({_floor('ut_ms')}) AS hi FROM {table} GROUP BY craft_id)
),
context AS (
  SELECT g.craft_id, g.b, {', '.join(f'c.{c}' for c in CONTEXT_COLUMNS)}
  FROM ctx_grid g ASOF LEFT JOIN ctx_one c ON c.craft_id = g.craft_id AND g.b >= c.ut_ms
)"""


_CONTEXT = _context_block()

CONTEXT_ASOF_15MIN_SQL = f"""
WITH {_CONTEXT}
SELECT craft_id, {_ts('b')} AS bucket_start, {', '.join(CONTEXT_COLUMNS)} FROM context
"""

RECEIVED_ENERGY_15MIN_SQL = f"""
WITH {_ANGLE_AGG}, {_CONTEXT}
SELECT a.craft_id, {_ts('a.b')} AS bucket_start,
       {', '.join(f'CASE WHEN c.sunmars_km = 0 THEN NULL ELSE 2e17 * cos(radians(a.{x})) / (c.sunmars_km * c.sunmars_km) END AS energy_received_{x}' for x in ANGLES)}
FROM angle_means a LEFT JOIN context c ON c.craft_id = a.craft_id AND c.b = a.b
"""

def _target_block(table: str = "power") -> str:
    return f"""
target_agg AS (
  SELECT craft_id, {_floor('ut_ms')} AS b, avg({_nan('NPWD2372')}) AS v FROM {table} GROUP BY ALL
),
target_grid AS (
  SELECT craft_id, unnest(range(lo, hi + {_B}, {_B})) AS b
  FROM (SELECT craft_id, min(b) AS lo, max(b) AS hi FROM target_agg GROUP BY craft_id)
),
target_known AS (
  SELECT g.craft_id, g.b, a.v,
    last_value(CASE WHEN a.v IS NOT NULL THEN g.b END IGNORE NULLS) OVER w_f AS t0,
    last_value(a.v IGNORE NULLS) OVER w_f AS v0,
    first_value(CASE WHEN a.v IS NOT NULL THEN g.b END IGNORE NULLS) OVER w_b AS t1,
    first_value(a.v IGNORE NULLS) OVER w_b AS v1
  FROM target_grid g LEFT JOIN target_agg a ON a.craft_id = g.craft_id AND a.b = g.b
  WINDOW w_f AS (PARTITION BY g.craft_id ORDER BY g.b ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w_b AS (PARTITION BY g.craft_id ORDER BY g.b ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
target AS (
  SELECT craft_id, b,
    CASE WHEN v IS NOT NULL THEN v
         WHEN t0 IS NOT NULL AND t1 IS NOT NULL THEN v0 + (v1 - v0) * (b - t0)::DOUBLE / (t1 - t0)::DOUBLE
         WHEN t0 IS NOT NULL THEN v0 END AS NPWD2372
  FROM target_known
)"""


_TARGET = _target_block()

POWER_TARGET_15MIN_SQL = f"""
WITH {_TARGET}
SELECT craft_id, {_ts('b')} AS bucket_start, NPWD2372 FROM target
"""


def _grid_rows(table: str, ts: str) -> str:
    return f"""
  SELECT g.craft_id, '{table}' AS source, {_ts('g.b')} AS bucket_start, coalesce(a.n, 0)::BIGINT AS n_rows
  FROM (SELECT craft_id, unnest(range(lo, hi + {_B}, {_B})) AS b
        FROM (SELECT craft_id, min({_floor(ts)}) AS lo, max({_floor(ts)}) AS hi FROM {table} GROUP BY craft_id)) g
  LEFT JOIN (SELECT craft_id, {_floor(ts)} AS b, count(*) AS n FROM {table} GROUP BY ALL) a
    ON a.craft_id = g.craft_id AND a.b = g.b"""


TIME_GRID_15MIN_SQL = "\nUNION ALL\n".join(
    _grid_rows(t, "utb_ms" if t == "ftl" else "ut_ms")
    for t in ("saaf", "dmop", "ftl", "evtf", "ltdata", "power")
)


# Training/test cut: three quarters of the target's UTC days, rounded down.
CUT_SQL = """
SELECT (lo // 86400000 + (3 * (hi // 86400000 - lo // 86400000 + 1)) // 4) * 86400000 AS cut
FROM (SELECT min(ut_ms) AS lo, max(ut_ms) AS hi FROM power)
"""

_FEATURE_ORDER = [
    *ANGLES, *[f"energy_received_{a}" for a in ANGLES], *COMMAND_GROUPS,
    *[pair_name(a, b) for a, b in COMMAND_PAIRS], *EVENT_KEYWORDS,
    *[pointing_name(m) for m in POINTING_TYPES], *CONTEXT_COLUMNS,
]


def _features_sql(part: str) -> str:
    op = "<" if part == "train" else ">="
    with_target = part == "train"
    periods = ",\n".join(
        f"{t}_p AS (SELECT * FROM {t} WHERE {'utb_ms' if t == 'ftl' else 'ut_ms'} {op} (SELECT cut FROM cut))"
        for t in ("saaf", "dmop", "ftl", "evtf", "ltdata", "power")
    )
    frames = ["angle_means", "command_counts", "events", "pointing", "context"] + (["target"] if with_target else [])
    keys = " UNION ".join(f"SELECT craft_id, b FROM {f}" for f in frames)
    cols = list(_FEATURE_ORDER) + (["NPWD2372"] if with_target else [])
    wide_cols = (
        [f"a.{x}" for x in ANGLES]
        + [f"CASE WHEN ctx.sunmars_km = 0 THEN NULL ELSE 2e17 * cos(radians(a.{x})) / (ctx.sunmars_km * ctx.sunmars_km) END AS energy_received_{x}" for x in ANGLES]
        + [f'cc."{g}"' for g in COMMAND_GROUPS]
        + [f'(CASE WHEN cc."{a}" > 0 AND cc."{b}" > 0 THEN 1 WHEN cc."{a}" IS NOT NULL THEN 0 END)::INTEGER AS {pair_name(a, b)}' for a, b in COMMAND_PAIRS]
        + [f"ev.{k}" for k in EVENT_KEYWORDS]
        + [f"pt.{pointing_name(m)}" for m in POINTING_TYPES]
        + [f"ctx.{c}" for c in CONTEXT_COLUMNS]
        + (["tg.NPWD2372"] if with_target else [])
    )
    joins = """
  LEFT JOIN angle_means a ON a.craft_id = k.craft_id AND a.b = k.b
  LEFT JOIN command_counts cc ON cc.craft_id = k.craft_id AND cc.b = k.b
  LEFT JOIN events ev ON ev.craft_id = k.craft_id AND ev.b = k.b
  LEFT JOIN pointing pt ON pt.craft_id = k.craft_id AND pt.b = k.b
  LEFT JOIN context ctx ON ctx.craft_id = k.craft_id AND ctx.b = k.b""" + (
        "\n  LEFT JOIN target tg ON tg.craft_id = k.craft_id AND tg.b = k.b" if with_target else "")
    blocks = [_angle_block("saaf_p"), _command_block("dmop_p"), _event_block("evtf_p"),
              _pointing_block("ftl_p"), _context_block("ltdata_p")]
    if with_target:
        blocks.append(_target_block("power_p"))
    return f"""
WITH cut AS ({CUT_SQL}),
{periods},
{", ".join(blocks)},
all_keys AS ({keys}),
wide AS (
  SELECT k.craft_id, k.b, {", ".join(wide_cols)}
  FROM all_keys k {joins}
),
filled AS (
  SELECT craft_id, b, {", ".join(f'last_value("{c}" IGNORE NULLS) OVER w AS "{c}"' for c in cols)}
  FROM wide
  WINDOW w AS (PARTITION BY craft_id ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT craft_id, {_ts('b')} AS bucket_start, {", ".join(f'coalesce("{c}", 0) AS "{c}"' for c in cols)}
FROM filled
"""


TRAINING_FEATURES_SQL = _features_sql("train")
TEST_FEATURES_SQL = _features_sql("test")

TRAINING_CUT_SQL = f"WITH cut AS ({CUT_SQL})" + " UNION ALL ".join(
    f"""
SELECT '{t}' AS source, '{period}' AS period, make_timestamp((SELECT cut FROM cut) * 1000) AS cut_time, count(*) AS n_rows
FROM {t} WHERE {"utb_ms" if t == "ftl" else "ut_ms"} {op} (SELECT cut FROM cut)"""
    for t in ("saaf", "dmop", "ftl", "evtf", "ltdata", "power") for period, op in (("training", "<"), ("test", ">=")))
