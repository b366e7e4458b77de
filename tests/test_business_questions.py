"""Growth by slice, categories bought together, shipping distance and segment moves over small hand-made stars."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from orderlake.config import DEFAULT
from orderlake.functions import columns as C
from orderlake.operators import analyses, customers, slicing
from orderlake.plans import reports

MONEY = "decimal(18,2)"


def _star(spark, orders, lines=()):
    """A star from (order, state, day) and (order, price); each order has its own customer."""
    fact = spark.createDataFrame([(i, i, day) for i, _, day in orders], "order_key long, customer_key long, date_key int")
    days = {i: day for i, _, day in orders}
    items = spark.createDataFrame([(i, i, days[i], price) for i, price in lines], "order_key long, customer_key long, date_key int, price double")
    people = spark.createDataFrame([(i, state) for i, state, _ in orders], "customer_key long, customer_state string")
    return slicing.Star(fact, items.withColumn("price", F.col("price").cast(MONEY)), people, people, people, people)


def test_growth_inside_each_state(spark):
    orders = [(1, "A", 20170115), (2, "A", 20170120), (3, "A", 20180105), (4, "A", 20180201), (5, None, 20180831), (6, "B", 20170301)]
    star = _star(spark, orders, [(1, 10.0), (2, 30.0), (2, 0.5), (3, 81.0), (4, 5.0), (5, 7.0)])
    found = {(r.customer_state, r.month_label): r for r in slicing.growth(star, ["customer_state"], DEFAULT).collect()}
    assert len(found) == 3 * 20 and {m for _, m in found} == {f"{y}-{m:02d}" for y in (2017, 2018) for m in range(1, 13) if (y, m) < (2018, 9)}
    row = lambda *key: (found[key].gmv, found[key].orders, found[key].gmv_ytd, found[key].gmv_rolling_12m, found[key].yoy_change, found[key].mom_change)
    money = Decimal
    assert row("A", "2017-01") == (money("40.50"), 2, money("40.50"), money("40.50"), None, None)
    assert row("A", "2017-02") == (0, 0, money("40.50"), money("40.50"), None, -1.0)
    assert row("A", "2017-12") == (0, 0, money("40.50"), money("40.50"), None, None)
    assert row("A", "2018-01") == (money("81"), 1, money("81"), money("81"), 1.0, None)
    assert row("A", "2018-02") == (money("5"), 1, money("86"), money("86"), None, 0.0)
    assert row(None, "2018-08") == (money("7"), 1, money("7"), money("7"), None, None)
    assert row("B", "2017-03") == (0, 1, 0, 0, None, None)  # an order without lines


def test_states_add_up_to_the_unsliced_reports(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    total = reports.state_growth_report(spark, folder).groupBy("month_label").agg(*(F.sum(c).alias(c) for c in ("gmv", "gmv_ytd", "gmv_rolling_12m", "orders")))
    found = {r.month_label: r for r in total.collect()}
    for report, column in ((reports.gmv_ytd, "gmv_ytd"), (reports.gmv_rolling_12m, "gmv_rolling_12m"), (reports.orders_mom, "orders"), (reports.gmv_ytd, "gmv")):
        assert {m: r[column] for m, r in found.items()} == {r.month_label: r[column] for r in report(spark, folder).collect()}


def test_category_pairs_match_brute_force(spark):
    names = ["a", "b", "unknown", "é"]
    lines = [(order, (order * k) % 7) for order in range(40) for k in range(1, 2 + order % 4)] + [(1, 1), (1, 1)]
    products = [(key, names[key % 4]) for key in range(7)]
    baskets = {}
    for order, product in lines:
        baskets.setdefault(order, set()).add(names[product % 4])
    with_all = lambda *c: sum(set(c) <= held for held in baskets.values())
    expected = {
        (a, b): (n, with_all(a), with_all(b), n * len(baskets) / (with_all(a) * with_all(b))) for a, b in combinations(sorted(names), 2) if (n := with_all(a, b))
    }
    items = spark.createDataFrame(lines, "order_key long, product_key long").repartition(3)
    found = analyses.category_pairs(items, spark.createDataFrame(products, "product_key long, category_name_english string")).collect()
    assert {(r.category_a, r.category_b): tuple(r)[2:] for r in found} == expected and len(found) == len(expected)


@pytest.mark.parametrize(
    ("a", "b", "km"),
    [((0.0, 0.0), (0.0, 180.0), 20015.09), ((-23.55, -46.63), (-23.55, -46.63), 0.0), ((-23.5505, -46.6333), (-22.9068, -43.1729), 360.75), ((0.0, 0.0), (None, 0.0), None)],
)
def test_known_distances(spark, a, b, km):
    found = spark.createDataFrame([(*a, *b)], "a double, b double, c double, d double").select(C.distance_km("a", "b", "c", "d")).first()[0]
    assert found is km if km is None else found == pytest.approx(km, abs=0.01)


def test_shipments_by_distance(spark):
    fact = spark.createDataFrame([(1, "c1", 4, 0), (2, "c2", 10, 1), (3, "c3", None, None), (4, "c4", 2, 0)], "order_key long, customer_id string, delivery_days int, is_late int")
    # Order 1 has two sellers; order 3 has no freight; orders 3 and 4 have no place.
    lines = [(1, 1, 5.0), (1, 1, 6.0), (1, 2, 20.0), (2, 1, None), (2, 1, 3.0), (3, 1, None), (4, 3, 8.0)]
    items = spark.createDataFrame(lines, "order_key long, seller_key long, freight_value double").withColumn("freight_value", F.col("freight_value").cast(MONEY))
    sellers = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 3.0), (3, None, None)], "seller_key long, geolocation_lat double, geolocation_lng double")
    address = spark.createDataFrame([("c1", "00001"), ("c2", "00001"), ("c3", "00009"), ("c4", "00001")], "customer_id string, customer_zip_code_prefix string")
    places = spark.createDataFrame([("00001", 0.0, 0.0)], "geolocation_zip_code_prefix string, geolocation_lat_avg double, geolocation_lng_avg double")
    found = {r.distance_km_from: tuple(r)[1:] for r in analyses.shipping_distance(fact, items, sellers, address, places).collect()}
    assert found == {0: (2, 7.0, 7.0, 0.5), 250: (1, 20.0, 4.0, 0.0), None: (2, 8.0, 2.0, 0.0)}


def test_segments_before_and_now(spark, data_dir):
    day = lambda m, d: dt.datetime(2018, m, d)
    orders = [(f"p{i}", day(1 + i, 1)) for i in range(5)] + [("p0", day(8, 5)), ("new", day(8, 1)), ("p4", day(2, 1))]
    fact = spark.createDataFrame(orders, "customer_unique_id string, order_purchase_timestamp timestamp_ntz")
    then = customers.segments_as_of(fact, day(8, 1), DEFAULT)
    assert {r.customer_unique_id: r.segment for r in then.collect()} == {
        "p0": "Lapsed one-time", "p1": "Lapsed one-time", "p2": "Lapsed one-time", "p3": "Recent one-time", "p4": "Champions"
    }
    now = spark.createDataFrame([("p0", "Champions"), ("p1", "Lapsed one-time"), ("p2", "Lapsed one-time"), ("new", "Recent one-time")], "customer_unique_id string, segment string")
    found = {(r.from_segment, r.to_segment): (r.customers, str(r.share_pct)) for r in customers.segment_migration(now, then).collect()}
    assert found == {("Lapsed one-time", "Champions"): (1, "33.33"), ("Lapsed one-time", "Lapsed one-time"): (2, "66.67"), ("New", "Recent one-time"): (1, "100.00")}
    moved = reports.segment_migration(spark, f"{data_dir}/sf0.001").agg(F.sum("customers")).first()[0]
    assert moved == reports.customer_rfm(spark, f"{data_dir}/sf0.001").count()
