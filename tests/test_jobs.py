"""Build jobs: run ids, reruns, gates, CSV round trip and idempotent rebuilds."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orderlake.config import DEFAULT
from orderlake.operators import checks, star
from orderlake.plans import jobs, reports
from orderlake.plans.warehouse import RAW_TABLES, Warehouse
from orderlake.sources.raw import RawSource
from orderlake.sources.store import Store


@pytest.fixture()
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "warehouse"))


def test_raw_load_numbers_runs_and_keeps_rows(spark, data_dir, store):
    source = RawSource(f"{data_dir}/sf0.001")
    first = {r.table_name: r for r in jobs.raw_load(spark, source, store).collect()}
    second = {r.table_name: r for r in jobs.raw_load(spark, source, store).collect()}
    assert {r.run_id for r in first.values()} == {1} and {r.run_id for r in second.values()} == {2}
    assert set(first) == {source.input_name(t) for t in RAW_TABLES}
    for name, r in first.items():
        assert second[name].row_count == r.row_count
        assert store.read("raw", f"{name}.parquet").count() == r.row_count
    cmp = checks.rerun_comparison(store.read_log("load_log")).collect()
    assert len(cmp) == 9 and all(r.identical == 1 for r in cmp)


def test_raw_load_gate_fails_on_wrong_count(spark, data_dir, store):
    with pytest.raises(checks.CheckFailed):
        jobs.raw_load(spark, RawSource(f"{data_dir}/sf0.001"), store, {"purchases": -1})


def test_missing_input_loads_zero_rows(spark, data_dir, store, tmp_path):
    names = dict(RawSource(f"{data_dir}/sf0.001").file_names)
    names["sellers"] = "no_such_table"
    source = RawSource(f"{data_dir}/sf0.001", file_names=names)
    out = {r.table_name: r.row_count for r in jobs.raw_load(spark, source, store).collect()}
    assert out["no_such_table"] == 0


def test_rfm_csv_round_trip(spark, data_dir, tmp_path):
    rfm = reports.customer_rfm(spark, f"{data_dir}/sf0.001")
    back = jobs.rfm_csv_export(rfm, str(tmp_path / "rfm_csv"))
    cols = list(back.columns)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in rfm.select(*cols).collect())
    files = [p for p in (tmp_path / "rfm_csv").iterdir() if p.name.endswith(".csv")]
    assert len(files) == 1
    lines = files[0].read_text(encoding="utf-8").splitlines()
    assert lines[0].split(",") == cols
    ids = [line.split(",")[0] for line in lines[1:]]
    assert ids == sorted(ids)


def test_rebuild_twice_is_identical(spark, data_dir, tmp_path):
    source = RawSource(f"{data_dir}/sf0.001")
    first = sorted(tuple(r) for r in jobs.warehouse_rebuild(spark, source, Store(spark, str(tmp_path / "a")), DEFAULT).collect())
    again_store = Store(spark, str(tmp_path / "b"))
    jobs.warehouse_rebuild(spark, source, again_store, DEFAULT)
    second = sorted(tuple(r) for r in jobs.warehouse_rebuild(spark, source, again_store, DEFAULT).collect())
    assert first == second
    layers = {r[0] for r in first}
    assert layers == {"raw", "clean", "star", "mart"}
    runs = again_store.read_log("build_log").select("run_id").distinct().count()
    assert runs == 2


def test_independent_rfm_route_agrees(spark, data_dir):
    assert reports.rfm_independent_compare(spark, f"{data_dir}/sf0.001").count() == 0


def test_serving_contract_passes(spark, data_dir):
    out = reports.check_serving_contract(spark, f"{data_dir}/sf0.001").collect()
    assert out and all(r.status == "PASS" for r in out)
    assert spark.table("serving_fact_order_items").filter(F.lit(True)).count() > 0


def test_control_totals_agree_with_star(spark, data_dir):
    out = reports.control_totals_run(spark, f"{data_dir}/sf0.001").collect()
    assert out and all(r.status == "PASS" for r in out), [r for r in out if r.status != "PASS"]


def test_clean_reports_follow_their_input_and_stop_at_repeated_keys(spark, data_dir, tmp_path):
    source = str(tmp_path / "raw")
    for name in RawSource("").file_names.values():
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(f"{source}/{name}.parquet")
    orders = f"{source}/{RawSource('').input_name('orders')}.parquet"
    before = reports.clean_orders(spark, source).count()
    one = spark.read.parquet(orders).limit(1)
    one.withColumn("order_id", F.lit("f" * 32)).write.mode("append").parquet(orders)
    assert reports.clean_orders(spark, source).count() == before + 1
    one.write.mode("append").parquet(orders)
    with pytest.raises(checks.CheckFailed, match="repeated keys in orders"):
        reports.clean_orders(spark, source)


def test_csv_export_joins_many_parts_in_order(spark, data_dir, tmp_path):
    rfm = reports.customer_rfm(spark, f"{data_dir}/sf0.001")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        back = jobs.rfm_csv_export(rfm.repartition(8), str(tmp_path / "csv"))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert back.count() == rfm.count()
    lines = (tmp_path / "csv" / "customer_rfm.csv").read_text(encoding="utf-8").splitlines()[1:]
    assert lines == sorted(lines)


def test_stored_ids_take_far_less_than_a_byte_a_character(spark, tmp_path):
    ids = spark.range(0, 20_000, 1, 1).select(F.md5(F.col("id").cast("string")).alias("order_id"))
    assert Store(spark, str(tmp_path)).write(ids, "star", "ids").count() == 20_000
    assert sum(part.stat().st_size for part in Path(tmp_path, "star", "ids").glob("*.parquet")) < 20_000 * 32 * 0.7


def test_star_and_marts_share_what_they_both_read(spark, data_dir, monkeypatch):
    built, build = [], star.order_history
    monkeypatch.setattr(star, "order_history", lambda *tables: built.append(1) or build(*tables))
    assert reports.marts_build(spark, f"{data_dir}/sf0.001").count() == 2
    assert len(built) == 1
    base = Warehouse(spark, f"{data_dir}/sf0.001", keep=False).rfm_base
    assert base.inputFiles() and all("/rfm_base/" in path for path in base.inputFiles())
