"""A warehouse refreshed from two deliveries, a stopped refresh, and loads with missing or wrong inputs."""

from __future__ import annotations

import pytest

from orderlake.operators import checks
from orderlake.plans import jobs, reports
from orderlake.sources.raw import RAW_COLUMNS, RawSource, raw_schema
from orderlake.sources.releases import Releases


def _delivery(spark, folder, rows: dict[str, int]) -> RawSource:
    """Inputs with so many rows of made-up text each; those not named are missing."""
    for table, n in rows.items():
        data = [tuple(f"{column}{i}" for column in RAW_COLUMNS[table]) for i in range(n)]
        spark.createDataFrame(data, raw_schema(table)).write.parquet(f"{folder}/{RawSource('').input_name(table)}.parquet")
    return RawSource(str(folder))


def _build(spark, source, store, cfg, expected, run_id, prefix):
    """Stands in for the whole build: the raw layer only."""
    log = jobs.raw_load(spark, source, store, expected, run_id)
    return log.selectExpr("'raw' as layer", "table_name as object_name", "row_count as rows")


@pytest.fixture()
def raw_only(monkeypatch):
    monkeypatch.setattr(jobs, "warehouse_rebuild", _build)
    monkeypatch.setattr(jobs, "create_views", lambda *_: None)


def _counts(df) -> dict[str, tuple]:
    return {r.object_name: (r.previous_rows, r.current_rows, r.added_rows) for r in df.collect()}


def test_second_delivery_replaces_the_first(spark, tmp_path, raw_only):
    first = _delivery(spark, tmp_path / "1", {"orders": 3, "sellers": 2})
    second = _delivery(spark, tmp_path / "2", {"orders": 5, "sellers": 1, "products": 4})
    releases = Releases(spark, str(tmp_path / "warehouse"))
    assert releases.store() is None and releases.read_log("load_log").isEmpty()
    assert _counts(jobs.warehouse_refresh(spark, first, releases))["purchases"] == (0, 3, 3)
    found = _counts(jobs.warehouse_refresh(spark, second, releases))
    assert (found["purchases"], found["sellers"], found["products"], found["reviews"]) == ((3, 5, 2), (2, 1, -1), (0, 4, 4), (0, 0, 0))
    assert set(_counts(jobs.warehouse_refresh(spark, second, releases)).values()) == {(5, 5, 0), (1, 1, 0), (4, 4, 0), (0, 0, 0)}
    log = releases.read_log("load_log").where("table_name = 'purchases'").orderBy("run_id").collect()
    assert [(r.run_id, r.row_count) for r in log] == [(1, 3), (2, 5), (3, 5)]
    assert releases.store().read("raw", "sellers.parquet").count() == 1
    assert releases.store(1).read("raw", "sellers.parquet").count() == 2


def test_stopped_refresh_leaves_the_warehouse_and_starts_again(spark, tmp_path, raw_only):
    first, second = (_delivery(spark, tmp_path / str(n), {"orders": n}) for n in (3, 5))
    releases = Releases(spark, str(tmp_path / "warehouse"))
    jobs.warehouse_refresh(spark, first, releases)
    with pytest.raises(checks.CheckFailed):  # the delivery note says 6 rows
        jobs.warehouse_refresh(spark, second, releases, expected={"purchases": 6})
    assert releases.store().read("raw", "purchases.parquet").count() == 3
    assert releases.read_log("load_log").select("run_id").distinct().count() == 1
    assert _counts(jobs.warehouse_refresh(spark, second, releases, expected={"purchases": 5}))["purchases"] == (3, 5, 2)
    assert sorted(r.run_id for r in releases.read_log("load_log").where("table_name = 'purchases'").collect()) == [1, 2]
    with pytest.raises(RuntimeError):
        releases.release(releases.draft(), 2)


def test_each_raw_load_is_a_run_and_missing_inputs_have_no_rows(spark, tmp_path):
    folder = _delivery(spark, tmp_path, {"orders": 4}).source_dir
    with pytest.raises(checks.CheckFailed):
        reports.raw_load(spark, folder, {"purchases": 4, "sellers": 9})
    for run_id in (1, 2):
        found = {r.table_name: (r.row_count, r.run_id) for r in reports.raw_load(spark, folder).collect()}
        assert found["purchases"] == (4, run_id) and found["sellers"] == (0, run_id) and len(found) == 9
