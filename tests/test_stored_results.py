"""Results that jobs keep for one another: snapshots, model runs and their reports, and CSV dimensions."""

import math
import shutil

import pytest
from pyspark.sql import functions as F

from fulgur.models.network import NetworkConfig
from fulgur.operators import verification
from fulgur.plans import gridded, ingest, modelling
from fulgur.schema import KEY
from fulgur.session import scratch_path
from fulgur.sources.catalogue import Catalogue, fingerprint
from fulgur.sources.tables import read_delimited

SMALL = NetworkConfig(hidden=(8,), max_epochs=2)


def test_changed_tables_get_a_new_snapshot_and_old_ones_stay_readable(spark, tiny, tmp_path):
    data = tmp_path / "tables"
    data.mkdir()
    for name in ingest.FEATURE_SOURCES:
        shutil.copyfile(f"{tiny}/{name}.parquet", data / f"{name}.parquet")
    catalogue = Catalogue(spark, str(tmp_path / "store"))
    rows = gridded.newest_stored_split(spark, str(data), catalogue=catalogue)
    table = ingest.stored_cell_hours(spark, str(data), catalogue)
    last = table.agg(F.max("year")).first()[0]
    assert rows.count() == table.filter(F.col("year") == last).count() > 0
    assert rows.exceptAll(table).isEmpty()
    first = catalogue.newest("feature-splits", fingerprint(spark, str(data), ingest.FEATURE_SOURCES))

    # Without the last year's observations, the year before is held out.
    flashes = spark.read.parquet(f"{tiny}/flashes.parquet").filter(F.year("ts") < last)
    changed = tmp_path / "changed"
    flashes.coalesce(1).write.parquet(str(changed))
    shutil.copyfile(next(changed.glob("part-*.parquet")), data / "flashes.parquet")
    now = gridded.newest_stored_split(spark, str(data), catalogue=catalogue)
    assert {r["year"] for r in now.select("year").distinct().collect()} == {flashes.agg(F.max(F.year("ts"))).first()[0]}
    old = gridded.newest_stored_split(spark, str(data), snapshot=first, catalogue=catalogue)
    assert old.select("year").distinct().first()[0] == last


def test_unknown_splits_and_snapshots_are_errors(spark, tiny, tmp_path):
    catalogue = Catalogue(spark, str(tmp_path))
    with pytest.raises(ValueError, match="unknown split"):
        gridded.newest_stored_split(spark, tiny, "tests", catalogue=catalogue)
    with pytest.raises(ValueError, match="unknown snapshot"):
        gridded.newest_stored_split(spark, tiny, snapshot="none", catalogue=catalogue)


def test_a_result_whose_writing_failed_is_not_found(spark, tmp_path):
    catalogue = Catalogue(spark, str(tmp_path))

    def fail(path):
        spark.range(3).write.parquet(path)
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        catalogue.store(fail, "numbers", "x")
    assert catalogue.newest("numbers", "x") is None
    older = catalogue.store(lambda path: spark.range(3).write.parquet(path), "numbers", "x", size=3)
    newer = catalogue.store(lambda path: spark.range(4).write.parquet(path), "numbers", "x", size=4)
    assert catalogue.newest("numbers", "x") == newer
    assert catalogue.newest("numbers", "x", size=3) == older
    assert catalogue.newest("numbers", "y") is None


def test_every_epoch_is_scored_and_the_report_follows_from_the_predictions(spark, sf001):
    history = {r["epoch"]: r for r in modelling.train_network(spark, sf001, config=SMALL).collect()}
    scores = modelling.epoch_scores(spark, sf001, SMALL).orderBy("epoch").collect()
    assert [r["epoch"] for r in scores] == sorted(history) == list(range(1, len(history) + 1))
    for r in scores:
        assert r["tp"] + r["fn"] == r["positives"] and r["tp"] + r["fp"] + r["fn"] + r["tn"] == r["rows"] > 0
        assert (r["val_loss"], r["mcc"], r["used_threshold"]) == tuple(history[r["epoch"]][c] for c in ("val_loss", "mcc", "used_threshold"))
    report = modelling.test_score_report(spark, sf001, config=SMALL).collect()
    preds = modelling.score_test_year(spark, sf001, config=SMALL).filter("target IS NOT NULL").collect()
    assert len(report) == 1
    r = report[0]
    hits = [(p["output"] > r["used_threshold"], p["target"] > 0.5) for p in preds]
    assert (r["tp"], r["fp"], r["fn"], r["tn"]) == tuple(hits.count(x) for x in ((True, True), (True, False), (False, True), (False, False)))
    assert r["rows"] == len(preds) and math.isclose(r["observed_rate"], r["positives"] / r["rows"])
    assert r["used_threshold"] == history[r["epoch"]]["used_threshold"]


def test_windowed_maximum_scores_every_test_hour_once(spark, sf001):
    got = modelling.score_windowed_maximum(spark, sf001, config=SMALL)
    test = gridded.newest_stored_split(spark, sf001)
    want = test.select(*KEY, F.col("flash_windowed_max").cast("double").alias("target"))
    assert got.select(*KEY, "target").exceptAll(want).isEmpty() and got.count() == want.count()
    assert got.filter("output IS NULL OR output NOT BETWEEN 0 AND 1").isEmpty()


def test_models_are_compared_on_the_same_hours(spark, sf001):
    rows = {r["model"]: r for r in modelling.model_comparison(spark, sf001, SMALL).collect()}
    assert set(rows) == {"network", "baseline"}
    assert rows["network"]["rows"] == rows["baseline"]["rows"] > 0
    assert rows["network"]["positives"] == rows["baseline"]["positives"]


def test_report_without_rows_has_zero_counts(spark):
    empty = spark.createDataFrame([(None, 1.0)], "output double, target double")
    r = verification.skill_report(empty, 0.5).collect()[0]
    assert (r["rows"], r["tp"], r["f1"], r["accuracy"]) == (0, 0, 0.0, None)


def test_delimited_columns_are_found_by_name(spark, tmp_path):
    path = tmp_path / "cells.csv"
    path.write_text("altitude;note;latitude;longitude\n1200;a;47.25;11.5\n-;b;46;9\nNaN;c;46;9.25\n")
    cells = read_delimited(spark, str(path), {"longitude": "float", "latitude": "float", "altitude": "double"}, ";")
    rows = cells.orderBy("longitude").collect()
    assert [tuple(r)[:2] for r in rows] == [(9.0, 46.0), (9.25, 46.0), (11.5, 47.25)]
    assert rows[0]["altitude"] is None and math.isnan(rows[1]["altitude"]) and rows[2]["altitude"] == 1200.0
    with pytest.raises(ValueError, match="no column height"):
        read_delimited(spark, str(path), {"height": "double"}, ";")


def test_regions_of_cells_read_from_csv(spark, sf001):
    got = gridded.cell_regions(spark, sf001)
    table = spark.read.parquet(f"{sf001}/grid_cells.parquet").select("longitude", "latitude", "altitude")
    assert got.drop("subdomain").exceptAll(table).isEmpty() and got.count() == table.count()
    path = scratch_path(spark, "cells")
    spark.createDataFrame([(1200.0, 46.0, 9.0), (499.0, 48.0, 9.0), (700.0, 47.0, 11.0), (700.0, 47.25, 12.0), (math.nan, 47.0, 9.25)],
                          "altitude double, latitude float, longitude float").write.csv(path, header=True)
    regions = {(r["altitude"], r["longitude"]): r["subdomain"] for r in gridded.cell_regions(spark, sf001, path).filter("NOT isnan(altitude)").collect()}
    assert regions == {(1200.0, 9.0): "HA", (499.0, 9.0): "FL", (700.0, 11.0): "NMR", (700.0, 12.0): "SMR"}
    assert gridded.cell_regions(spark, sf001, path).filter("isnan(altitude)").first()["subdomain"] is None
