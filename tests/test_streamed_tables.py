"""Streaming ingest of tables that are stored as several files, over a restart."""

from fulgur.plans import ingest
from fulgur.streaming import incremental
from fulgur.streaming.incremental import IncrementalCellHours


def test_tables_of_several_files_are_streamed_and_each_month_is_built_once(spark, tiny, tmp_path, monkeypatch):
    data = tmp_path / "tables"
    for name in ingest.FEATURE_SOURCES:
        spark.read.parquet(f"{tiny}/{name}.parquet").repartition(3).write.parquet(f"{data}/{name}.parquet")
    written = []
    write_months, rebuild = incremental.write_months, IncrementalCellHours.rebuild

    def counted(job, months):
        written.extend(months)
        rebuild(job, months)

    def stopped(table, out_dir):
        raise RuntimeError("stopped")

    state = str(tmp_path / "state")
    monkeypatch.setattr(incremental, "write_months", stopped)
    try:
        ingest.incremental_cell_hours(spark, str(data), state)
    except RuntimeError:
        pass
    monkeypatch.setattr(incremental, "write_months", write_months)
    monkeypatch.setattr(IncrementalCellHours, "rebuild", counted)
    got = ingest.incremental_cell_hours(spark, str(data), state)
    want = ingest.stored_cell_hours(spark, tiny).select(got.columns)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).isEmpty()
    assert len(written) == len(set(written)) > 0
    # Nothing is new now, so nothing is built.
    written.clear()
    ingest.incremental_cell_hours(spark, str(data), state)
    assert not written
