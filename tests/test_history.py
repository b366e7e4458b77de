"""The order history: numbered alike however busy a person is, and read by the fact and the cohorts without moving orders again."""

from __future__ import annotations

import datetime as dt

from orderlake.config import DEFAULT
from orderlake.operators import customers, star
from orderlake.operators.cleaning import ORDER_TIMES

# (order, person, purchase day); two orders of one person share their time.
BOUGHT = [
    ("o1", "ann", dt.datetime(2017, 1, 5)),
    ("o2", "ann", dt.datetime(2017, 1, 5)),
    ("o3", "ann", dt.datetime(2017, 1, 20)),
    ("o4", "ann", dt.datetime(2017, 3, 1)),
    ("o5", "bob", dt.datetime(2017, 1, 7)),
    ("o6", "eve", dt.datetime(2016, 12, 7)),
    ("o7", "eve", dt.datetime(2017, 2, 7)),
]


def rows(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


def _tables(spark):
    times = ", ".join(f"{name} timestamp_ntz" for name in ORDER_TIMES)
    orders = [(o, f"c-{o}", "delivered", t, None, None, None, None) for o, _, t in BOUGHT]
    people = [(f"c-{o}", person) for o, person, _ in BOUGHT]
    return (
        spark.createDataFrame(orders, f"order_id string, customer_id string, order_status string, {times}"),
        spark.createDataFrame(people, "customer_id string, customer_unique_id string"),
    )


def test_busy_people_are_numbered_like_others(spark):
    orders, people = _tables(spark)
    expected = [("o1", 1), ("o2", 2), ("o3", 3), ("o4", 4), ("o5", 1), ("o6", 1), ("o7", 2)]
    for many in (1, 3, 100):
        history = star.order_history(orders, people, DEFAULT, many=many)
        assert rows(history.select("order_id", "customer_order_seq")) == expected
        assert rows(history.where("is_first_order = 1").select("order_id")) == [("o1",), ("o5",), ("o6",)]


def test_cohorts_come_from_the_history(spark):
    history = star.order_history(*_tables(spark), DEFAULT).localCheckpoint()
    cohorts = customers.cohort_assignment(history, DEFAULT)
    assert "Exchange" not in cohorts._jdf.queryExecution().executedPlan().toString()
    assert rows(cohorts.select("customer_unique_id", "cohort_month")) == [("ann", "2017-01"), ("bob", "2017-01"), ("eve", "pre-2017")]
    assert rows(customers.cohort_activity(history, cohorts, DEFAULT)) == [("2017-01", 0, 2, 2), ("2017-01", 2, 2, 1)]
