"""The cell-hour feature table against brute-force DuckDB/pandas over the same Parquet tables, and
the streamed table against the batch one."""

import math

import numpy as np
import pandas as pd
import pytest

from fulgur.plans import gridded, ingest, reference_sql
from fulgur.schema import LEVEL_VARS
from fulgur.session import scratch_path
from tests.compare import duck_rows

KEYS = ["ts", "longitude", "latitude"]


def duck_frame(sql, data_dir):
    cols, rows = duck_rows(sql, data_dir)
    return pd.DataFrame(rows, columns=cols)


def present_keys(data_dir):
    sql = """
    SELECT DISTINCT ts, longitude, latitude FROM model_levels
    INTERSECT SELECT DISTINCT ts, longitude, latitude FROM surface_fields
    INTERSECT SELECT DISTINCT ts, longitude, latitude FROM surface_pressure
    INTERSECT SELECT DISTINCT ts, longitude, latitude FROM flashes
    """
    return duck_frame(sql, data_dir)


def windowed(flash: pd.Series):
    """Centred three-row sum and max, null unless two of the three values are present."""
    v = list(flash)
    sums, maxes = [], []
    for i in range(len(v)):
        win = [x for x in v[max(0, i - 1): i + 2] if x is not None and not (isinstance(x, float) and math.isnan(x))]
        ok = len(win) >= 2
        sums.append(int(sum(win)) if ok else None)
        maxes.append(int(max(win)) if ok else None)
    return sums, maxes


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from tests.conftest import data_root

    path = data_root() / request.param
    if not path.exists():
        pytest.skip(f"no {request.param} folder")
    return str(path)


@pytest.fixture(scope="module")
def table(spark, folder):
    return gridded.cell_hour_features(spark, folder).toPandas()


def test_one_row_per_cell_hour_in_all_sources(table, folder):
    keys = present_keys(folder)
    got = set(map(tuple, table[KEYS].itertuples(index=False)))
    want = set(map(tuple, keys[KEYS].itertuples(index=False)))
    assert len(table) == len(got)
    assert {(t, float(a), float(b)) for t, a, b in got} == {(t, float(a), float(b)) for t, a, b in want}


def test_profiles_match_level_lists(table, folder):
    lp = duck_frame(reference_sql("level_profiles"), folder).set_index(KEYS)
    for row in table.itertuples(index=False):
        ref = lp.loc[(row.ts, row.longitude, row.latitude)]
        for v in LEVEL_VARS:
            got, want = getattr(row, v), ref[v]
            assert len(got) == 74
            for g, w in zip(got, want):
                if w is None or (isinstance(w, float) and math.isnan(w)):
                    assert g is None or math.isnan(g)
                else:
                    assert g == pytest.approx(w, rel=1e-6, abs=1e-12)


def test_topography_is_lowest_height(table):
    for row in table.itertuples(index=False):
        low = row.geoh[73]
        if low is None or math.isnan(low):
            assert row.topography is None or math.isnan(row.topography)
        else:
            assert row.topography == pytest.approx(low)


def test_windowed_labels_by_brute_force(table):
    t = table.sort_values(["longitude", "latitude", "year", "month", "ts"])
    for _, g in t.groupby(["longitude", "latitude", "year", "month"], sort=False):
        flash = [None if pd.isna(x) else float(x) for x in g["flash"]]
        sums, maxes = windowed(pd.Series(flash, dtype=object))
        got_s = [None if pd.isna(x) else int(x) for x in g["flash_windowed_sum"]]
        got_m = [None if pd.isna(x) else int(x) for x in g["flash_windowed_max"]]
        assert got_s == sums
        assert got_m == maxes


def test_calendar_columns(table):
    days = (pd.to_datetime(table["ts"]).dt.normalize() - pd.Timestamp("2010-01-01")).dt.days
    assert np.allclose(table["dayofyear"], np.mod(days, 365.2425), atol=1e-3)
    assert (table["daysim"] == np.trunc(days - 0.25).astype(int)).all()
    assert (table["hour"] == pd.to_datetime(table["ts"]).dt.hour).all()


def test_streamed_table_equals_batch_table_and_survives_restart(spark, table, folder):
    state = scratch_path(spark, "incremental-test")
    first = ingest.incremental_cell_hours(spark, folder, state_dir=state).toPandas()
    # A second run over the same state finds nothing new and leaves the table unchanged.
    second = ingest.incremental_cell_hours(spark, folder, state_dir=state).toPandas()
    cols = ["longitude", "latitude", "year", "month", "day", "hour", "flash", "flash_windowed_sum",
            "flash_windowed_max", "topography"]
    want = table[cols].sort_values(cols[:6]).reset_index(drop=True)
    for got in (first, second):
        got = got[cols].sort_values(cols[:6]).reset_index(drop=True)
        assert len(got) == len(want)
        pd.testing.assert_frame_equal(got.astype(object).where(got.notna(), None),
                                      want.astype(object).where(want.notna(), None), check_dtype=False)


def test_feature_splits_hold_out_the_year_and_keep_days_whole(spark, table, folder):
    out = scratch_path(spark, "feature-splits-test")
    got = gridded.feature_splits(spark, folder, out_dir=out).toPandas()
    assert len(got) == len(table)
    assert not got.duplicated(["longitude", "latitude", "year", "month", "day", "hour"]).any()
    test_year = table["year"].max()
    assert ((got["split"] == "test") == (got["year"] == test_year)).all()
    rest = got[got["year"] != test_year]
    per_day = rest.groupby("daysim")["split"].nunique()
    assert (per_day == 1).all()
    n_days = rest["daysim"].nunique()
    assert rest.groupby("daysim")["split"].first().eq("val").sum() == math.ceil(0.2 * n_days)
    # Each split is a folder of its own, readable alone and partitioned by year and hour.
    alone = spark.read.parquet(f"{out}/split=test")
    assert {"year", "hour"} <= set(alone.columns) and alone.count() == int((got["split"] == "test").sum())


def test_month_rebuild_replaces_rows_and_resume_skips_finished_months(spark, table, folder):
    out = scratch_path(spark, "cell-hours-build-test")
    first = ingest.build_cell_hours(spark, folder, out).count()
    assert first == len(table)
    months = sorted(ingest.done_months(spark, out))
    # Rebuilding one month replaces its rows; resuming finds every month done and writes nothing.
    again = ingest.build_cell_hours(spark, folder, out, months=months[:1], redo=True).count()
    resumed = ingest.build_cell_hours(spark, folder, out).count()
    assert again == first == resumed
    stored = spark.read.parquet(f"{out}/table")
    assert stored.dropDuplicates(["longitude", "latitude", "year", "month", "day", "hour"]).count() == first


def test_normalized_features_by_brute_force(spark, table, folder):
    got = gridded.normalized_features(spark, folder).toPandas()
    assert len(got) == len(table)
    settings = ["longitude", "latitude", "hour", "dayofyear", "topography"]
    bounds = {}
    for v in LEVEL_VARS:
        vals = np.concatenate([np.asarray([np.nan if x is None else x for x in arr], dtype=float)
                               for arr in table[v]])
        bounds[v] = (np.nanmin(vals), np.nanmax(vals))
    for v in settings:
        col = table[v].astype(float)
        bounds[v] = (col.min(), col.max())
    by_key = table.set_index(["longitude", "latitude", "year", "month", "day", "hour"], drop=False)
    for r in got.sample(n=min(len(got), 60), random_state=3).itertuples(index=False):
        row = by_key.loc[(r.longitude, r.latitude, r.year, r.month, r.day, r.hour)]
        want = []
        for v in LEVEL_VARS:
            lo, hi = bounds[v]
            want += [None if x is None or np.isnan(x) else (x - lo) / (hi - lo) for x in row[v]]
        for v in settings:
            lo, hi = bounds[v]
            x = row[v]
            want.append(None if pd.isna(x) else (float(x) - lo) / (hi - lo) if hi != lo else None)
        assert len(r.features) == 671
        for g, w in zip(r.features, want):
            if w is None:
                assert g is None or np.isnan(g)
            else:
                assert g == pytest.approx(w, rel=1e-5, abs=1e-6)
        label = [None if x is None or np.isnan(x) else float(x) for x in r.label]
        assert label == ([None] if pd.isna(row["flash"]) else [float(row["flash"])])


def test_streamed_batches_with_a_late_day_equal_the_batch_table(spark, table, folder, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq
    from pyspark.sql import functions as F

    from fulgur.sources.tables import Tables
    from fulgur.streaming.incremental import STREAMED, IncrementalCellHours, source_schemas

    tables = Tables(spark, folder)
    schemas = source_schemas(tables)
    days = sorted(r[0] for r in spark.read.parquet(f"{folder}/flashes.parquet")
                  .select(F.to_date("ts")).distinct().collect())
    late = days[len(days) // 2]
    sources = {}
    import pyarrow.compute as pc

    for name in STREAMED:
        whole = pq.read_table(f"{folder}/{name}.parquet")
        d = pc.cast(whole["ts"], pa.date32())
        day = pa.scalar(late, pa.date32())
        # Files land one per batch: the days before, the days after, and the middle day last.
        parts = [whole.filter(pc.less(d, day)), whole.filter(pc.greater(d, day)), whole.filter(pc.equal(d, day))]
        out = tmp_path / name
        out.mkdir()
        for i, part in enumerate(parts):
            pq.write_table(part, out / f"part-{i}.parquet")
        sources[name] = (str(out), "*.parquet")
    state = scratch_path(spark, "incremental-batches-test")
    job = IncrementalCellHours(spark, sources, tables.hybrid_levels(), state, schemas, files_per_batch=1)
    job.run()
    got = job.result().toPandas()
    cols = ["longitude", "latitude", "year", "month", "day", "hour", "flash", "flash_windowed_sum",
            "flash_windowed_max", "topography"]
    want = table[cols].sort_values(cols[:6]).reset_index(drop=True)
    got = got[cols].sort_values(cols[:6]).reset_index(drop=True)
    assert len(got) == len(want)
    pd.testing.assert_frame_equal(got.astype(object).where(got.notna(), None),
                                  want.astype(object).where(want.notna(), None), check_dtype=False)


def test_month_groups_respect_the_budget():
    sizes = {(2020, 6): 5, (2020, 7): 4, (2020, 8): 9, (2021, 6): 1, (2021, 7): 30}
    months = sorted(sizes)
    assert ingest.month_groups(sizes, months, budget=10) == [
        [(2020, 6), (2020, 7)], [(2020, 8), (2021, 6)], [(2021, 7)]
    ]
    assert ingest.month_groups(sizes, months, budget=10**9) == [months]
    assert ingest.month_groups(sizes, [], budget=10) == []
