"""Hand-worked examples: small made-up telemetry with known results."""

import datetime as dt

import pytest
from telegrid.plans.features import build_features

T0 = 1704067200000  # 2024-01-01 00:00:00 UTC


def ms(minute):
    return T0 + 60000 * minute


@pytest.fixture(scope="module")
def fixture_features(spark):
    # Made-up rows; times are minutes after T0.
    saaf = spark.createDataFrame([(1, ms(m), float(a), float(a), float(a), float(a))
                                  for m, a in [(1, 0), (14, 120), (15, 0), (50, 180), (76, 60)]],
                                 "craft_id long, ut_ms long, sa double, sx double, sy double, sz double")
    dmop = spark.createDataFrame([(1, ms(m), c) for m, c in
                                  [(2, "AMMM01"), (3, "ATTT02"), (4, "AMMM03"), (31, "ZZZZ01"), (46, "ATTT01")]],
                                 "craft_id long, ut_ms long, subsystem string")
    ftl = spark.createDataFrame([(1, ms(b), ms(e), t, None) for b, e, t in
                                 [(0, 40, "EARTH"), (40, 44, "SLEW"), (44, 70, "OTHER")]],
                                "craft_id long, utb_ms long, ute_ms long, type string, flagcomms boolean")
    evtf = spark.createDataFrame([(1, ms(m), d) for m, d in
                                  [(16, "GS1_AOS"), (17, "VALVE_CLOSED"), (18, "LOS_LOS"), (47, "gs1_los"), (48, "GS2_LOS")]],
                                 "craft_id long, ut_ms long, description string")
    ltdata = spark.createDataFrame([(1, ms(m), d, 1.0, 1.0, 1.0, 1.0, 1.0) for m, d in [(5, 2e8), (40, 1e8), (62, 4e8)]],
                                   "craft_id long, ut_ms long, sunmars_km double, earthmars_km double, "
                                   "sunmarsearthangle_deg double, solarconstantmars double, "
                                   "eclipseduration_min double, occultationduration_min double")
    power = spark.createDataFrame([(1, ms(m), float(v), None, None) for m, v in [(16, 1), (20, 3), (61, 8)]],
                                  "craft_id long, ut_ms long, NPWD2372 double, NPWD2401 double, NPWD2451 double")
    sources = dict(saaf=saaf, dmop=dmop, ftl=ftl, evtf=evtf, ltdata=ltdata, power=power)
    return build_features(sources).toPandas().set_index("bucket_start")


EXPECTED = {
    # minute: sa, energy_received_sa, AMMM, ATTT, AMMM_and_ATTT, LOS, is_earth, is_slew, sunmars_km, NPWD2372
    0: (60, 0, 2, 1, 1, 0, 1, 0, 0, 0),
    15: (0, 5, 2, 1, 1, 2, 0, 0, 2e8, 2),
    30: (0, 5, 0, 0, 0, 0, 0, 1, 2e8, 4),
    45: (180, -20, 0, 1, 0, 1, 0, 1, 1e8, 6),
    60: (180, -20, 0, 1, 0, 1, 0, 1, 1e8, 8),
    75: (60, -20, 0, 1, 0, 1, 0, 1, 1e8, 8),
}
COLS = ["sa", "energy_received_sa", "AMMM", "ATTT", "AMMM_and_ATTT", "LOS", "is_earth", "is_slew", "sunmars_km", "NPWD2372"]


def test_feature_table_hand_worked(fixture_features):
    df = fixture_features
    assert len(df) == 6
    for minute, values in EXPECTED.items():
        row = df.loc[dt.datetime(2024, 1, 1) + dt.timedelta(minutes=minute)]
        for c, v in zip(COLS, values):
            assert row[c] == pytest.approx(v, rel=1e-9, abs=1e-9), (minute, c, row[c], v)
