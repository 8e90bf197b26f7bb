"""Distributions and histograms of attributions against NumPy, and splits by days from 06:00."""

import math

import numpy as np
import pandas as pd
import pytest

from fulgur.plans import gridded, reference_sql
from fulgur.schema import KEY
from tests.compare import duck_rows


@pytest.fixture(scope="module")
def by_variable(sf001):
    cols, rows = duck_rows(reference_sql("variable_attribution"), sf001)
    frame = pd.DataFrame(rows, columns=cols)
    cols, rows = duck_rows(reference_sql("stacked_cohorts"), sf001)
    cohorts = pd.DataFrame(rows, columns=cols)
    codes = cohorts[cohorts["scheme"] == "confmat"].set_index(KEY)["cohort"]
    names = {0: "TP_LC", 1: "TP_VC", 2: "FN", 3: "FP", 4: "TN", -1: "ERROR"}
    return frame.join(codes.map(names).rename("outcome"), on=KEY)


def test_shifted_days_never_part_a_night(spark, sf001):
    got = gridded.shifted_day_splits(spark, sf001).toPandas()
    assert not got.duplicated(KEY).any()
    ts = pd.to_datetime(got[["year", "month", "day", "hour"]])
    assert (got["daysim_shifted"] == (ts - pd.Timedelta(hours=6) - pd.Timestamp("2010-01-01")).dt.days).all()
    assert ((got["split"] == "test") == (got["year"] == got["year"].max())).all()
    days = got[got["split"] != "test"].groupby("daysim_shifted")["split"]
    assert (days.nunique() == 1).all()
    assert (days.first() == "val").sum() == math.ceil(0.2 * len(days))
