"""Ties, bin edges and machine time zones, on small rows made up for these tests."""

import subprocess
import sys
from pathlib import Path

from fulgur.operators import summaries, verification

ZONE_CHECK = """
from datetime import datetime
from fulgur.session import local_session
from fulgur.operators import grids, vertical
spark = local_session("1", 1)
rows = [(datetime(2020, 6, 1, h), 1.0, 2.0, float(h)) for h in range(4)]
df = spark.createDataFrame(rows, "ts timestamp_ntz, longitude double, latitude double, z double")
assert [r["z"] for r in vertical.second_step_geopotential(df).collect()] == [1.0]
assert grids.crop_to(df, df.filter("z between 1 and 2")).count() == 2
assert grids.alignment({"a": df, "b": df.filter("z <> 1")}).count() == 1
"""


def test_times_do_not_depend_on_the_machines_zone():
    import os

    env = os.environ | {"TZ": "Europe/Berlin", "PYTHONPATH": str(Path(__file__).resolve().parents[1])}
    done = subprocess.run([sys.executable, "-c", ZONE_CHECK], env=env, capture_output=True, text=True)
    assert done.returncode == 0, done.stderr[-2000:]


def test_bins_multiply_before_rounding_down(spark):
    df = spark.createDataFrame([(0.94,), (1.0,), (0.0,)], "output double")
    assert {r["bin"]: r["count"] for r in summaries.histogram(df, "output").collect()} == {47: 1, 49: 1, 0: 1}


def test_f1_ties_take_the_lowest_score(spark):
    # F1 is 2/3 at 0.9 (1 hit of 2, no false alarm) and at 0.5 (2 hits, 2 false alarms).
    rows = [("v", 0.9, 1.0), ("v", 0.5, 1.0), ("v", 0.5, 0.0), ("v", 0.5, 0.0)]
    df = spark.createDataFrame(rows, "split string, output double, target double")
    assert verification.f1_threshold(df, ["split"]).first()["threshold"] == 0.5


def test_fitted_skill_agrees_with_the_single_operators(spark):
    scored = [(((i * 37) % 50) / 50, float(i % 7 < 2)) for i in range(173)]
    for rows in (scored, [(o, 0.0) for o, _ in scored], [(0.3, 1.0), (0.3, 0.0), (0.8, 1.0)]):
        df = spark.createDataFrame(rows, "output double, target double")
        got = verification.fitted_skill(df).first().asDict()
        threshold = verification.f1_threshold(df).first()["threshold"]
        want = verification.skill_report(df, threshold).first().asDict()
        assert got["threshold_f1"] == threshold
        assert abs(got["threshold_calibration"] - verification.calibration_threshold(df)) < 1e-12
        assert {k: want[k] for k in got if k in want} == {k: v for k, v in got.items() if k in want} and len(want) - len(got) <= 2
