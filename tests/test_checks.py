"""Validation operators pass on correct builds and fail on deliberately broken inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlake.operators import checks
from orderlake.plans import reports


def test_constraints_count_duplicates_and_null_keys(spark):
    orders = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "order_id string")
    v = checks.key_violations(orders, ["order_id"]).first().violations
    assert v == 3


def test_constraints_on_built_tables_are_clean(spark, data_dir):
    out = {(r.table_name, r.rule): r.violations for r in reports.check_constraints(spark, f"{data_dir}/sf0.001").collect()}
    assert all(v == 0 for (t, rule), v in out.items() if rule == "pk")
    assert ("orders", "pk") in out and ("customers", "state_length") in out


def test_foreign_keys_find_orphans(spark):
    child = spark.createDataFrame([("x",), ("x",), ("y",), (None,)], "k string")
    parent = spark.createDataFrame([("y",)], "k string")
    r = checks.orphans("rel", child, F.col("k"), parent, F.col("k")).first()
    assert (r.orphan_rows, r.orphan_keys) == (2, 1)


def test_row_rules_and_sequence_hold_on_build(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    assert all(r.violations == 0 for r in reports.check_row_rules(spark, src).collect())
    assert all(r.violations == 0 for r in reports.check_order_sequence(spark, src).collect())
    assert all(r.holds == 1 for r in reports.check_conservation(spark, src).collect())


def test_row_rules_catch_broken_marts(spark):
    fact = spark.createDataFrame([(-1, 2)], "delivery_days int, is_late int")
    rfm = spark.createDataFrame([(2, 5, 6, "Loyal")], "frequency int, r_score int, m_score int, segment string")
    matrix = spark.createDataFrame([(0, 99.0, 5, 4), (1, 10.0, 5, 6)], "month_offset int, retention_pct double, cohort_size int, active_customers int")
    out = {r.rule: r.violations for r in checks.check_row_rules(fact, rfm, matrix).collect()}
    assert out == {
        "negative_delivery_days": 1,
        "late_flag_domain": 1,
        "segment_rule": 1,
        "score_range": 1,
        "offset0_retention": 1,
        "active_le_size": 1,
    }


def test_expectations_fail_on_missing_and_wrong(spark):
    actual = spark.createDataFrame([("a", "1"), ("b", "2.0001")], "test_name string, value string")
    expected = spark.createDataFrame([("a", "1"), ("b", "2"), ("c", "3")], "test_name string, value string")
    out = {r.test_name: r.status for r in checks.check_expectations(actual, expected).collect()}
    assert out == {"a": "PASS", "b": "FAIL", "c": "FAIL"}
    with pytest.raises(checks.CheckFailed):
        checks.raise_on(checks.check_expectations(actual, expected), F.col("status") == "FAIL", "expectations")


def test_load_counts_treat_missing_as_zero(spark):
    log = spark.createDataFrame([("purchases", 10)], "table_name string, row_count bigint")
    expected = spark.createDataFrame([("purchases", 10), ("customers", 4)], "table_name string, expected bigint")
    out = {r.table_name: (r.loaded, r.status) for r in checks.check_load_counts(log, expected).collect()}
    assert out == {"purchases": (10, "PASS"), "customers": (0, "FAIL")}


def test_table_diff_counts_multiplicity(spark):
    left = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], "k string, v int")
    right = spark.createDataFrame([("a", 1), ("b", 3)], "k string, v int")
    out = sorted(tuple(r) for r in checks.table_diff(left, right, ["k", "v"]).collect())
    assert out == [("left_only", "a", 1), ("left_only", "b", 2), ("right_only", "b", 3)]


def test_null_reconciliation_flags_mismatch(spark):
    src = spark.createDataFrame([("t", "c", 1), ("t", "d", 0)], "table_name string, column_name string, nulls bigint")
    loaded = spark.createDataFrame([("t", "c", 1), ("t", "d", 2)], "table_name string, column_name string, nulls bigint")
    out = {r.column_name: r.status for r in checks.null_count_reconciliation(src, loaded).collect()}
    assert out == {"c": "OK", "d": "MISMATCH"}


def test_tables_are_read_once_to_compare_them(spark):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    left = spark.createDataFrame([(1, "a")] * 25_001 + [(2, None), (3, "c")], "n int, s string")
    right = spark.createDataFrame([(1, "a"), (2, None), (3, "d"), (3, "d")], "n int, s string")
    found = checks.table_diff(left.mapInArrow(count, left.schema), right, ["n", "s"]).groupBy("side", "n", "s").count().collect()
    assert {tuple(r) for r in found} == {("left_only", 1, "a", 25_000), ("left_only", 3, "c", 1), ("right_only", 3, "d", 2)}
    assert read.value == 25_003
