"""Sliced measures: the fixed-grain reports are special cases, and item slices count orders per slice."""

from __future__ import annotations

from decimal import Decimal

import pytest

from orderlake.config import DEFAULT
from orderlake.operators import measures, slicing
from orderlake.plans.warehouse import Warehouse


def _rows(df, cols):
    out = [tuple(r[c] for c in cols) for r in df.collect()]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.fixture(scope="module")
def wh(spark, data_dir):
    return Warehouse(spark, f"{data_dir}/sf0.01", DEFAULT)


def test_month_slice_equals_monthly_sales(wh):
    got = slicing.sales_kpis(wh.star_schema, ["month_label"])
    want = measures.sales_kpis(wh.fact_orders, wh.fact_order_items)
    assert _rows(got, want.columns) == _rows(want, want.columns)


def test_state_slice_equals_delivery_by_state(wh):
    got = slicing.delivery_kpis(wh.star_schema, ["customer_state"])
    want = measures.delivery_kpis(wh.fact_orders, wh.dim_customer)
    assert _rows(got, want.columns) == _rows(want, want.columns)


def test_year_slice_equals_review_and_customer_measures(wh):
    for sliced, fixed in (
        (slicing.review_kpis(wh.star_schema, ["year"]), measures.review_kpis(wh.fact_orders)),
        (slicing.customer_kpis(wh.star_schema, ["year"]), measures.customer_kpis(wh.fact_orders)),
    ):
        assert _rows(sliced, fixed.columns) == _rows(fixed, fixed.columns)


def test_where_keeps_only_selected_values(wh):
    all_states = {r.customer_state: r for r in slicing.sales_kpis(wh.star_schema, ["customer_state"]).collect()}
    picked = sorted(s for s in all_states if s is not None)[:3]
    got = slicing.sales_kpis(wh.star_schema, ["customer_state"], {"customer_state": picked}).collect()
    assert sorted(r.customer_state for r in got) == picked
    for r in got:
        assert r == all_states[r.customer_state]


def _tiny_star(spark):
    # Made-up rows: order 1 buys in two categories, order 2 in one, order 3 has no items,
    # order 4 buys a product with no category and one missing from the product dimension.
    facts = spark.createDataFrame(
        [(1, 10, 20180105, "a", 3, 1, 5), (2, 10, 20180210, "a", 5, 0, 4), (3, 11, 20180210, "b", None, None, None),
         (4, 12, 20180301, "c", 2, 0, 1)],
        "order_key long, customer_key long, date_key int, order_status string, delivery_days int, is_late int, "
        "review_score int",
    )
    items = spark.createDataFrame(
        [(1, 1, 100, 10, 20180105, Decimal("10.00"), Decimal("1.00")),
         (2, 1, 101, 10, 20180105, Decimal("5.00"), Decimal("0.50")),
         (3, 1, 100, 10, 20180105, Decimal("7.00"), Decimal("0.00")),
         (4, 2, 100, 10, 20180210, Decimal("3.00"), Decimal("1.00")),
         (5, 4, 102, 12, 20180301, Decimal("2.00"), Decimal("2.00")),
         (6, 4, 999, 12, 20180301, Decimal("4.00"), Decimal("0.00"))],
        "order_item_key long, order_key long, product_key long, customer_key long, date_key int, "
        "price decimal(18,2), freight_value decimal(18,2)",
    )
    products = spark.createDataFrame(
        [(100, "A"), (101, "B"), (102, None)], "product_key long, category_name_english string"
    )
    customers = spark.createDataFrame(
        [(10, "SP"), (11, "RJ"), (12, None)], "customer_key long, customer_state string"
    )
    dates = spark.createDataFrame(
        [(20180105, 2018, "2018-01"), (20180210, 2018, "2018-02"), (20180301, 2018, "2018-03")],
        "date_key int, year int, month_label string",
    )
    sellers = spark.createDataFrame([], "seller_key long, seller_state string")
    return slicing.Star(facts, items.withColumn("seller_key", items.product_key), customers, products, sellers, dates)


def test_item_slice_counts_each_order_once_per_category(spark):
    star = _tiny_star(spark)
    got = {r.category_name_english: r for r in slicing.sales_kpis(star, ["category_name_english"]).collect()}
    assert set(got) == {"A", "B", None}
    assert (got["A"].total_orders, got["A"].total_items, got["A"].total_gmv) == (2, 3, Decimal("20.00"))
    assert (got["B"].total_orders, got["B"].total_items, got["B"].total_gmv) == (1, 1, Decimal("5.00"))
    # The uncategorised product and the product missing from the dimension both slice as NULL.
    assert (got[None].total_orders, got[None].total_items, got[None].total_gmv) == (1, 2, Decimal("6.00"))
    assert got["A"].aov == pytest.approx(10.0)
    late = {r.category_name_english: r for r in slicing.delivery_kpis(star, ["category_name_english"]).collect()}
    assert (late["A"].late_orders, late["A"].measurable_orders) == (1, 2)
    assert late["A"].avg_delivery_days == pytest.approx(4.0)


def test_order_slice_keeps_itemless_orders_and_totals(spark):
    star = _tiny_star(spark)
    by_state = {r.customer_state: r for r in slicing.sales_kpis(star, ["customer_state"]).collect()}
    assert by_state["RJ"].total_orders == 1 and by_state["RJ"].total_items == 0 and by_state["RJ"].total_gmv is None
    total = slicing.sales_kpis(star).collect()
    assert len(total) == 1
    assert (total[0].total_orders, total[0].total_items, total[0].total_gmv) == (4, 6, Decimal("31.00"))
    repeat = {r.customer_state: r for r in slicing.customer_kpis(star, ["customer_state"]).collect()}
    assert (repeat["SP"].unique_customers, repeat["SP"].repeat_customers) == (1, 1)
    filtered = slicing.sales_kpis(star, [], {"category_name_english": "A"}).collect()
    assert (filtered[0].total_orders, filtered[0].total_gmv) == (2, Decimal("20.00"))


def test_unknown_attribute_is_rejected(spark):
    with pytest.raises(ValueError):
        slicing.sales_kpis(_tiny_star(spark), ["no_such_column"])


def test_seller_slice_matches_brute_force(wh):
    sliced = slicing.delivery_kpis(wh.star_schema, ["seller_id", "month_label"])
    got = {(r.seller_id, r.month_label): r for r in sliced.collect()}
    items = wh.fact_order_items.select("order_key", "seller_id").distinct().collect()
    facts = {r.order_key: r for r in wh.fact_orders.select("order_key", "order_purchase_timestamp", "is_late").collect()}
    want: dict[tuple, list[int]] = {}
    for it in items:
        order = facts[it.order_key]
        key = (it.seller_id, order.order_purchase_timestamp.strftime("%Y-%m"))
        late, measurable = want.setdefault(key, [0, 0])
        want[key] = [late + (order.is_late == 1), measurable + (order.is_late is not None)]
    assert set(got) == set(want)
    for key, (late, measurable) in want.items():
        assert (got[key].late_orders, got[key].measurable_orders) == (late, measurable)
