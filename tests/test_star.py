"""Population, delivery and late rules, star laws and keys on the small and odd data sets."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlake.config import DEFAULT
from orderlake.operators import cleaning, star
from orderlake.plans.warehouse import Warehouse
from orderlake.sources.raw import raw_schema


def orders(spark, data):
    return cleaning.clean_orders(spark.createDataFrame(data, raw_schema("orders")))


def test_delivery_days_and_late_flag(spark):
    df = orders(
        spark,
        [
            ("a", "c", "delivered", "2017-05-01 23:00:00", None, None, "2017-05-02 01:00:00", "2017-05-02 00:00:00"),
            ("b", "c", "delivered", "2017-05-01 10:00:00", None, None, "2017-05-03 23:59:59", "2017-05-03 00:00:00"),
            ("c", "c", "delivered", "2017-05-01 10:00:00", None, None, "2017-05-04 00:00:01", "2017-05-03 00:00:00"),
            ("d", "c", "delivered", "2017-05-05 10:00:00", None, None, "2017-05-04 10:00:00", None),
            ("e", "c", "canceled", "2017-05-01 10:00:00", None, None, "2017-05-09 10:00:00", "2017-05-03 00:00:00"),
            ("f", "c", "delivered", "2017-05-01 10:00:00", None, None, None, "2017-05-03 00:00:00"),
        ],
    )
    out = {r.order_id: r for r in star.delivery_outcomes(df).collect()}
    assert (out["a"].delivery_days, out["a"].is_late) == (0, 0)
    assert (out["b"].delivery_days, out["b"].is_late) == (2, 0)
    assert (out["c"].delivery_days, out["c"].is_late) == (2, 1)
    assert (out["d"].delivery_days, out["d"].is_late) == (None, 0)
    assert (out["e"].delivery_days, out["e"].is_late) == (8, None)
    assert (out["f"].delivery_days, out["f"].is_late) == (None, None)


def test_exclusion_reasons_cover_every_order(spark):
    df = orders(
        spark,
        [
            ("in", "c", "shipped", "2017-01-01 00:00:00", None, None, None, None),
            ("edge", "c", "approved", "2018-09-01 00:00:00", None, None, None, None),
            ("early", "c", "delivered", "2016-12-31 23:59:59", None, None, None, None),
            ("status", "c", "canceled", "2017-06-01 00:00:00", None, None, None, None),
            ("nulls", "c", None, None, None, None, None, None),
            ("nots", "c", "invoiced", "not set", None, None, None, None),
        ],
    )
    excluded = {r.order_id: r.exclusion_reason for r in star.excluded_orders(df, DEFAULT).collect()}
    assert excluded == {
        "edge": "out_of_window",
        "early": "out_of_window",
        "status": "out_of_scope_status",
        "nulls": "out_of_scope_status",
        "nots": "unclassified",
    }
    assert star.population_orders(df, DEFAULT).count() + len(excluded) == df.count()


@pytest.fixture(scope="module")
def small(spark, data_dir):
    return Warehouse(spark, f"{data_dir}/sf0.001")


def test_star_laws(small):
    fact, items = small.fact_orders, small.fact_order_items
    assert fact.count() + small.excluded_orders.count() == small.orders.count()
    n = fact.count()
    keys = [r.order_key for r in fact.select("order_key").collect()]
    assert sorted(keys) == list(range(1, n + 1))
    by_id = [r.order_id for r in fact.orderBy("order_key").select("order_id").collect()]
    assert by_id == sorted(by_id)
    assert items.join(fact, "order_key", "left_anti").count() == 0
    assert items.join(small.dim_product, "product_key", "left_anti").count() == 0
    assert items.join(small.dim_seller, "seller_key", "left_anti").count() == 0
    assert fact.join(small.dim_customer, "customer_key", "left_anti").count() == 0
    assert fact.join(small.dim_date, "date_key", "left_anti").count() == 0


def test_rollups_do_not_fan_out(small):
    fact = small.fact_orders
    check = fact.join(
        small.items.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")), "order_id", "left"
    ).filter(F.coalesce("n", F.lit(0)) != F.col("item_count"))
    assert check.count() == 0
    pays = small.payments.groupBy("order_id").agg(F.sum("payment_value").alias("p"))
    assert fact.join(pays, "order_id", "left").filter(~F.col("p").eqNullSafe(F.col("payment_total"))).count() == 0


def test_dim_date_calendar(small):
    d = {r.full_date: r for r in small.dim_date.filter(F.col("full_date").isin(dt.date(2017, 1, 2), dt.date(2018, 9, 1))).collect()}
    mon = d[dt.date(2017, 1, 2)]
    assert (mon.date_key, mon.day_of_week, mon.day_name, mon.month_name, mon.week_of_year) == (20170102, 1, "Monday", "January", 1)
    assert (mon.is_in_window, mon.is_jan_aug) == (1, 1)
    assert (d[dt.date(2018, 9, 1)].is_in_window, d[dt.date(2018, 9, 1)].is_jan_aug) == (0, 0)


def test_odd_data_builds_one_row_per_order(spark, data_dir):
    wh = Warehouse(spark, f"{data_dir}/odd")
    fact = wh.fact_orders
    assert fact.count() == fact.select("order_id").distinct().count()
    assert wh.customer_rfm.count() == wh.dim_customer.count()


def test_item_lines_meet_orders_once_for_both_dimensions(spark, data_dir, monkeypatch):
    matched, match = [], star.population_items
    monkeypatch.setattr(star, "population_items", lambda *tables: matched.append(1) or match(*tables))
    wh = Warehouse(spark, f"{data_dir}/sf0.001")
    sold = match(wh.items, wh.orders, wh.cfg)
    for dim, key in ((wh.dim_product, "product_id"), (wh.dim_seller, "seller_id")):
        assert {r[0] for r in dim.select(key).collect()} == {r[0] for r in sold.select(key).distinct().collect()}
    assert len(matched) == 1


def _numbered_items(spark, lines, products):
    """The item fact of orders a, b and c for lines of (order, number, product, seller)."""
    items = spark.createDataFrame(
        [(*line, None, 1.0, 1.0, 0) for line in lines],
        "order_id string, order_item_id int, product_id string, seller_id string, shipping_limit_date timestamp_ntz, "
        "price double, freight_value double, flag_shipping_limit_anomaly int",
    )
    fact = spark.createDataFrame(
        [(o, key, 1, 20170101, 0, 5, "delivered", sum(line[0] == o for line in lines)) for key, o in enumerate("abc", 1)],
        "order_id string, order_key long, customer_key long, date_key int, is_late int, review_score int, order_status string, item_count int",
    )
    sellers = spark.createDataFrame([("s1", 1), ("s2", 2)], "seller_id string, seller_key long")
    product_dim = spark.createDataFrame(products, "product_id string, product_key long")
    return star.fact_order_items(items, fact, product_dim, sellers, items.select("product_id", "seller_id").distinct().localCheckpoint())


def test_item_keys_skip_lines_that_the_dimensions_lack(spark):
    lines = [("a", 1, "p1", "s1"), ("a", 2, "p9", "s1"), ("b", 1, "p2", "s1"), ("b", 2, None, "s1"), ("c", 1, "p1", "s2"), ("c", 2, "p1", "s1")]
    found = _numbered_items(spark, lines, [("p1", 1), ("p2", 2), ("p2", 3)])
    keys = sorted(found.select("order_item_key", "order_id", "order_item_id").collect())
    assert keys == [(1, "a", 1), (2, "b", 1), (3, "b", 1), (4, "c", 1), (5, "c", 2)]


def test_item_lines_are_read_once_for_the_item_fact(spark):
    found = _numbered_items(spark, [("a", 1, "p1", "s1"), ("b", 1, "p2", "s1"), ("c", 1, "p1", "s2")], [("p1", 1), ("p2", 2)])
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert sum("LogicalRDD" in leaf and "shipping_limit_date" in leaf for leaf in plan) == 1
    assert [r.order_item_key for r in found.orderBy("order_id").collect()] == [1, 2, 3]
