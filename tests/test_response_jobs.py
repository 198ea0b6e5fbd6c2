"""Power around events, by hand-worked examples.  All telemetry is made up."""

import pytest

from telegrid.plans import response_jobs

MINUTE = 60_000


def test_passages_pair_starts_with_ends(spark):
    events = [(0, "MAR_UMBRA_START"), (0, "MAR_UMBRA_START"), (10, "X_MAR_UMBRA_END"), (11, "MAR_UMBRA_END"), (20, "MAR_UMBRA_START"), (30, "MAR_UMBRA_START"),
              (40, "MAR_UMBRA_END MAR_UMBRA_START"), (50, "mar_umbra_end"), (60, "MAR_PENUMBRA_END"), (70, None)]
    evtf = spark.createDataFrame([(1, m * MINUTE, t) for m, t in events], "craft_id long, ut_ms long, description string")
    assert len(response_jobs.PASSAGES) == 7
    got = sorted((r.kind, r.start_ms // MINUTE, r.end_ms // MINUTE) for r in response_jobs.find_passages(evtf).collect())
    assert got == [("MAR_UMBRA", 0, 10), ("MAR_UMBRA", 30, 40)]
    readings = [(1, -10, 4.0), (1, 0, 1.0), (1, 9, 2.0), (1, 9, 2.0), (1, 10, 9.0), (1, 29, float("nan")), (2, 5, 7.0)]
    power = spark.createDataFrame([(c, m * MINUTE, v) for c, m, v in readings], "craft_id long, ut_ms long, NPWD2372 double")
    got = [(r.n_readings, r.mean_power, r.power_before) for r in response_jobs.passage_power(evtf, power).orderBy("start_time").collect()]
    assert got == [(3, pytest.approx(5 / 3), 4.0), (0, None, None)]


def test_power_after_a_command_group_sets_in(spark):
    bucket = 15 * MINUTE
    # AAAA sets in in buckets 1 and 5; OBCP in bucket 2 and, with no power before it, in bucket 0.
    dmop = spark.createDataFrame([(1, b * bucket + 5, c) for b, c in [(1, "AAAA1"), (1, "AAAA1"), (2, "AAAA2"), (2, "OBCP"), (5, "AAAA"), (0, "OBCP")]],
                                 "craft_id long, ut_ms long, subsystem string")
    power = spark.createDataFrame([(1, b * bucket, v) for b, v in [(0, 1.0), (1, 2.0), (1, 4.0), (2, 6.0), (4, 0.0), (5, 1.0)]], "craft_id long, ut_ms long, NPWD2372 double")
    got = {(r.command_group, r.offset_min): (r.n_onsets, r.mean_change) for r in response_jobs.command_response(dmop, power).collect()}
    assert got == {("AAAA", 0): (2, 1.5), ("AAAA", 15): (1, 5.0), ("AAAA", 45): (1, -1.0), ("AAAA", 60): (1, 0.0),
                   ("OBCP", 0): (1, 3.0), ("OBCP", 30): (1, -3.0), ("OBCP", 45): (1, -2.0)}
