"""Exact money and percentages on hand-made rows."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F
from orderlake.functions.columns import pct
from orderlake.operators.ranking import band_from_rank


def test_percentages_are_rounded_once(spark):
    rows = [("10006.12", "12345678.91", "0.0810"), ("-1", "8", "-12.5000"), ("1", "0", None), (None, "1", None), ("1", "3", "33.3333"), ("2", "3", "66.6667")]
    df = spark.createDataFrame(rows, "n string, d string, expected string")
    money = lambda c: F.col(c).cast("decimal(28,2)")
    found = df.select("expected", pct(money("n"), money("d"), 4, 10).alias("p")).collect()
    assert [r.p for r in found] == [None if r.expected is None else Decimal(r.expected) for r in found]


def test_bands_of_more_people_than_an_integer_times_five(spark):
    n = 600_000_000
    bands = spark.range(1).select(*(band_from_rank(F.lit(r), F.lit(n), 5, highest_first=True).alias(f"b{r}") for r in (1, n))).first()
    assert tuple(bands) == (5, 1)
