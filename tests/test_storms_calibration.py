"""Storms and calibration against brute-force versions, and undefined values, on rows made up for these tests."""

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from fulgur.functions.scores import logit_of
from fulgur.operators import calibration, storms, verification


def test_storms_match_a_flood_fill(spark):
    rng = random.Random(2)
    places = sorted({(rng.randrange(12), rng.randrange(-9, 9), rng.randrange(9)) for _ in range(170)})
    start = datetime(2020, 6, 30, 20)
    point = {p: (start + timedelta(hours=p[0]), p[1] / 4, p[2] / 4) for p in places}
    output = {p: rng.random() for p in places if rng.random() < 0.7}
    kind = "ts timestamp_ntz, longitude float, latitude float"
    members = spark.createDataFrame([*point.values(), point[places[0]]], kind)
    scores = spark.createDataFrame([(*point[p], x) for p, x in output.items()], kind + ", output double")
    expected, left = [], set(places)
    while left:
        storm, ahead = [], [min(left)]
        left.remove(ahead[0])
        while ahead:
            storm.append(ahead.pop())
            near = {p for p in left if max(abs(a - b) for a, b in zip(p, storm[-1], strict=True)) <= 1}
            left -= near
            ahead += near
        hits = sum(output.get(p, 0) > 0.5 for p in storm)
        expected.append((*point[min(storm)], point[max(storm)][0], len({p[1:] for p in storm}), len(storm), sum(p in output for p in storm), hits))
    assert 5 < len(expected) < len(places)
    assert sorted(map(tuple, storms.storm_events(members, scores, 0.5).collect())) == sorted(expected)
    assert storms.storm_events(members.limit(0), scores, 0.5).collect() == []


def test_calibration_is_the_best_rising_function(spark):
    rng = random.Random(6)
    rows = [(x, float(rng.random() < x * x)) for x in (round(rng.random(), 2) for _ in range(900))]
    odd = [(None, 1.0), (math.nan, 1.0), (0.5, None)]
    corners = calibration.fit_isotonic(spark.createDataFrame(rows + odd, "s double, t double").repartition(7), "s", "t")
    xs = sorted({x for x, _ in rows})
    n = np.array([sum(x == r[0] for r in rows) for x in xs])
    total = np.array([sum(r[1] for r in rows if r[0] == x) for x in xs])
    # The fit at i is the greatest, over starts up to i, of the least mean from there to an end from i on.
    best = [max(min(total[a : b + 1].sum() / n[a : b + 1].sum() for b in range(i, len(xs))) for a in range(i + 1)) for i in range(len(xs))]
    wanted = [*xs, -1.0, 2.0, (xs[3] + xs[4]) / 2, None, math.nan]
    found = calibration.apply_isotonic(spark.createDataFrame([(x,) for x in wanted], "s double").coalesce(1), "s", corners).collect()
    assert [r["probability"] for r in found[:-2]] == pytest.approx([*best, best[0], best[-1], (best[3] + best[4]) / 2])
    assert [r["probability"] for r in found[-2:]] == [None, None]
    assert np.dot(best, n) == pytest.approx(total.sum())
    none = calibration.fit_isotonic(spark.createDataFrame([], "s double, t double"), "s", "t")
    assert calibration.apply_isotonic(spark.createDataFrame([(0.5,)], "s double"), "s", none).first()["probability"] is None


def test_rows_without_a_score_have_no_loss(spark):
    rows = [("a", 0.5, 1.0), ("a", 0.5, 0.0)]
    loss = [verification.weighted_log_loss(spark.createDataFrame(r, "split string, output double, target double")).first() for r in (rows, [*rows, ("a", None, 1.0), ("a", math.nan, 0.0)])]
    assert loss[0] == loss[1] and loss[0]["loss"] == pytest.approx(math.log(2))


def test_thresholds_at_the_ends_have_infinite_odds():
    assert (logit_of(1.0), logit_of(0.0), logit_of(0.5)) == (math.inf, -math.inf, 0)
