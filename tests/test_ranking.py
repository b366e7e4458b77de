"""Distributed exact ranking against brute force on small rows with ties and a hot group."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlake.operators.ranking import band_from_rank, global_rank, with_sum_before


def test_global_rank_matches_sorted_order(spark):
    random.seed(7)
    data = [(f"id{i:04d}", random.choice([None, 1, 2, 2, 3])) for i in range(500)]
    df = spark.createDataFrame(data, "k string, v int").repartition(7)
    ranked = global_rank(df, [F.col("v").asc_nulls_first(), F.col("k").asc()], "r").collect()
    expected = sorted(data, key=lambda t: (t[1] is not None, t[1] or 0, t[0]))
    got = sorted(ranked, key=lambda r: r.r)
    assert [r.r for r in got] == list(range(1, 501))
    assert [(r.k, r.v) for r in got] == expected


def test_global_rank_is_stable_across_partitionings(spark):
    data = [(f"k{i}",) for i in range(300)]
    a = global_rank(spark.createDataFrame(data, "k string").repartition(3), [F.col("k").asc()], "r")
    b = global_rank(spark.createDataFrame(data, "k string").repartition(11), [F.col("k").asc()], "r")
    assert sorted(tuple(r) for r in a.collect()) == sorted(tuple(r) for r in b.collect())


def test_sums_before_carry_on_from_part_to_part(spark):
    random.seed(3)
    # one group holds a third of the rows, and one has no name
    data = [("hot", f"o{i:04d}", random.randint(0, 50), random.randint(-3, 9)) for i in range(300)]
    data += [(f"g{i % 40}" if i % 40 else None, f"p{i:04d}", random.randint(0, 50), 1) for i in range(600)]
    df = spark.createDataFrame(data, "g string, o string, t int, v int").repartition(5)
    order = [F.col("t").asc(), F.col("o").asc()]
    found = with_sum_before(df, F.col("v"), order, F.floor(F.col("t") / 7), "before", ["g"]).collect()
    assert len(found) == len(data)
    for r in found:
        assert r.before == sum(v for g, o, t, v in data if g == r.g and (t, o) < (r.t, r.o))
    whole = with_sum_before(df, F.lit(1), order, F.col("t"), "before").collect()
    assert [r.before for r in sorted(whole, key=lambda r: (r.t, r.o))] == list(range(len(data)))


def test_bands_cut_at_floored_fifths(spark):
    n = 7
    df = spark.range(1, n + 1).select(F.col("id").alias("r"))
    scores = [
        r.s for r in df.select("r", band_from_rank(F.col("r"), F.lit(n), 5, highest_first=True).alias("s")).orderBy("r").collect()
    ]
    assert scores == [5, 4, 3, 3, 2, 1, 1]
    one = spark.range(1, 2).select(
        band_from_rank(F.col("id"), F.lit(1), 5, highest_first=True).alias("r"),
        band_from_rank(F.col("id"), F.lit(1), 5, highest_first=False).alias("m"),
    ).first()
    assert (one.r, one.m) == (1, 5)
