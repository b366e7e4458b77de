"""Time-series measures on a spine with missing months, and the two-grain sales measures."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from orderlake.config import DEFAULT
from orderlake.operators import measures


def items(spark, data):
    return spark.createDataFrame(
        [(k, Decimal(p)) for k, p in data], "date_key int, price decimal(18,2)"
    )


def test_gaps_are_zero_filled_and_never_shift_comparisons(spark):
    fi = items(spark, [(20170115, "10.00"), (20170320, "5.00"), (20180115, "30.00"), (20180301, "0.00")])
    yoy = {r.month_label: r for r in measures.gmv_yoy(spark, fi, DEFAULT).collect()}
    assert len(yoy) == 20
    assert yoy["2017-02"].gmv == Decimal("0.00") and yoy["2017-02"].gmv_prior is None
    assert yoy["2018-01"].gmv_prior == Decimal("10.00") and abs(yoy["2018-01"].yoy_change - 2.0) < 1e-12
    assert yoy["2018-02"].gmv_prior is None
    assert yoy["2018-03"].gmv_prior == Decimal("5.00") and yoy["2018-03"].yoy_change == -1.0
    ytd = {r.month_label: r.gmv_ytd for r in measures.gmv_ytd(spark, fi, DEFAULT).collect()}
    assert ytd["2017-12"] == Decimal("15.00") and ytd["2018-01"] == Decimal("30.00")
    roll = {r.month_label: r for r in measures.gmv_rolling_12m(spark, fi, DEFAULT).collect()}
    assert roll["2017-11"].is_full_window == 0 and roll["2017-12"].is_full_window == 1
    assert roll["2018-01"].gmv_rolling_12m == Decimal("35.00")
    assert roll["2018-03"].gmv_rolling_12m == Decimal("30.00")


def test_orders_mom_prior_is_null_after_empty_month(spark):
    fact = spark.createDataFrame(
        [(dt.datetime(2017, 1, 5),), (dt.datetime(2017, 1, 6),), (dt.datetime(2017, 3, 1),), (dt.datetime(2017, 4, 1),)],
        "order_purchase_timestamp timestamp_ntz",
    )
    out = {r.month_label: r for r in measures.orders_mom(spark, fact, DEFAULT).collect()}
    assert out["2017-01"].orders_prior is None and out["2017-02"].orders == 0
    assert out["2017-02"].orders_prior == 2 and out["2017-02"].mom_change == -1.0
    assert out["2017-03"].orders_prior is None
    assert out["2017-04"].orders_prior == 1 and out["2017-04"].mom_change == 0.0


def test_sales_measures_do_not_count_orders_per_item(spark):
    fact = spark.createDataFrame(
        [(1, dt.datetime(2017, 5, 1)), (2, dt.datetime(2017, 5, 2)), (3, dt.datetime(2017, 6, 1))],
        "order_key long, order_purchase_timestamp timestamp_ntz",
    )
    fi = spark.createDataFrame(
        [(1, 20170501, Decimal("10.00"), Decimal("1.00")), (1, 20170501, Decimal("20.00"), Decimal("2.00")), (2, 20170502, Decimal("5.00"), Decimal("0.00"))],
        "order_key long, date_key int, price decimal(18,2), freight_value decimal(18,2)",
    )
    out = {r.month_label: r for r in measures.sales_kpis(fact, fi).collect()}
    may = out["2017-05"]
    assert (may.total_orders, may.total_items, may.total_gmv) == (2, 3, Decimal("35.00"))
    assert may.aov == 17.5 and may.items_per_order == 1.5 and may.total_customer_paid == Decimal("38.00")
    june = out["2017-06"]
    assert june.total_gmv is None and june.total_items == 0 and june.total_customer_paid == Decimal("0.00")
