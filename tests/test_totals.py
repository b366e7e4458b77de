"""Control totals as a nested document, and the comparison of two runs."""

from __future__ import annotations

import json

import pytest

from orderlake.config import DEFAULT
from orderlake.operators import checks, controls
from orderlake.plans import reports, totals
from orderlake.plans.warehouse import RAW_TABLES, Warehouse

PATHS = "path array<string>, value string"


def test_figures_are_named_by_report_key_and_column(spark):
    df = spark.createDataFrame([(1, None, 2.00005, None), (2, "b.c", 1.75 - 4e-16, "x")], "step int, state string, share double, note string")
    df = df.selectExpr("*", "cast(3 as decimal(10,2)) as money")
    found = {".".join(r.path): r.value for r in totals.figures(df, "r", ("step", "state")).collect()}
    assert found == {
        "r.1.(null).share": "2.0001", "r.1.(null).money": "3.00", "r.2.b.c.share": "1.7500", "r.2.b.c.note": "x", "r.2.b.c.money": "3.00"
    }


def test_document_is_nested_and_read_by_its_own_names(spark, tmp_path):
    rows = [(["a", "1", "n"], "5"), (["a", "2.5", "n"], "6"), (["b", "é"], "7.10")]
    path = str(tmp_path / "totals.json")
    for _ in range(2):  # the second run replaces the document
        totals.write_document(spark.createDataFrame(rows, PATHS), path)
    document = json.loads(spark.read.text(path, wholetext=True).first()[0])
    assert document == {"a": {"1": {"n": "5"}, "2.5": {"n": "6"}}, "b": {"é": "7.10"}}
    assert sorted((r.path, r.value) for r in totals.read_document(spark, path).collect()) == rows


def test_totals_are_computed_once(spark, data_dir, tmp_path, monkeypatch):
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    df = spark.createDataFrame([(["a", "1"], "5"), (["b"], "6")], PATHS)
    totals.write_document(df.mapInArrow(count, df.schema), str(tmp_path / "totals.json"))
    assert computed.value == 2

    df = spark.createDataFrame([("orders.all", "-1")], "test_name string, value string")
    monkeypatch.setattr(reports.controls, "control_totals", lambda raw, cfg: df.mapInArrow(count, df.schema))
    found = {r.test_name: r.status for r in reports.control_totals_run(spark, f"{data_dir}/sf0.001").collect()}
    assert computed.value == 3 and found["orders.all"] == "FAIL"


def test_groups_of_figures_do_not_join_the_inputs_anew(spark, data_dir):
    wh = Warehouse(spark, f"{data_dir}/sf0.001")
    found = controls.control_totals({t: wh.raw(t) for t in RAW_TABLES}, DEFAULT)
    assert not [path for path in found.inputFiles() if path.endswith(("order_items.parquet", "customers.parquet", "reviews.parquet"))]


def test_document_from_elsewhere(spark, tmp_path):
    """Figures written as numbers keep their digits; nulls are no figures."""
    (tmp_path / "d.json").write_text('{"x": {"price": 1.50, "n": 12, "none": null}}')
    assert {r.path[1]: r.value for r in totals.read_document(spark, str(tmp_path / "d.json")).collect()} == {"price": "1.50", "n": "12"}


def test_changed_vanished_and_new_figures_fail(spark):
    old = spark.createDataFrame([(["same"], "1"), (["changed"], "1"), (["gone"], "1")], PATHS)
    new = spark.createDataFrame([(["same"], "1"), (["changed"], "1.0"), (["new"], "1")], PATHS)
    found = {r.path: (r.pinned_value, r.current_value, r.status) for r in totals.drift(old, new).collect()}
    assert found == {"same": ("1", "1", "PASS"), "changed": ("1", "1.0", "FAIL"), "gone": ("1", None, "FAIL"), "new": (None, "1", "FAIL")}
    assert totals.drift(old, old, strict=True).count() == 3
    for pinned, current in ((old, new), (old, old.limit(0)), (old.limit(0), old)):
        with pytest.raises(checks.CheckFailed):
            totals.drift(pinned, current, strict=True)


def test_totals_of_a_whole_run(spark, data_dir):
    """Figures found by counting the inputs themselves."""
    folder = f"{data_dir}/sf0.001"
    found = {".".join(r.path): r.value for r in totals.run_totals(spark, folder).collect()}
    raw = {name: spark.read.parquet(f"{folder}/{name}.parquet").toPandas() for name in ("purchases", "order_items", "payments")}
    assert found["order_funnel.1.orders"] == str(len(raw["purchases"]))
    assert found["duplicate_rows.payments.rows"] == str(len(raw["payments"]))
    for path, table in (("price", "order_items"), ("freight_value", "order_items"), ("payment_value", "payments")):
        cents = sum(round(float(x) * 100) for x in raw[table][path].dropna())
        assert found[f"raw_sums.{path}"] == f"{cents // 100}.{cents % 100:02d}"
