"""Control totals of a whole run: pinned as one document, and compared with a later run.

A run's totals are all figures of the reports below and three sums over the cleaned
tables, a few hundred in all. The pinned document nests them by report, key values and
column. A comparison takes the pinned figures and their names from the document alone, so
a figure that has vanished since is found as well as one that is new.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.columns import sum_money
from orderlake.operators import checks
from orderlake.plans import reports
from orderlake.plans.warehouse import open_warehouse

#: Reports whose figures are control totals, with the columns that name a row.
TOTALS: dict[str, tuple[Callable[[SparkSession, str], DataFrame], tuple[str, ...]]] = {
    "duplicate_rows": (reports.duplicate_rows, ("table_name",)),
    "key_cardinality": (reports.key_cardinality, ("table_name", "key_columns")),
    "order_funnel": (reports.order_funnel, ("step",)),
    "year_splits": (reports.year_splits, ("year",)),
    "monthly_trend": (reports.monthly_trend, ("month_label",)),
    "repeat_rate_by_population": (reports.repeat_rate_by_population, ("population",)),
    "reconciliation_summary": (reports.reconciliation_summary, ()),
    "excluded_status_audit": (reports.excluded_status_audit, ("order_status",)),
    "late_flag_audit": (reports.late_flag_audit, ()),
    "review_kpis": (reports.review_kpis, ("year",)),
    "top_categories": (reports.top_categories, ("rank",)),
}


def _text(df: DataFrame, name: str) -> Column:
    """A figure as exact text; doubles with four places, rounded half-up after their last binary digits are gone."""
    value = F.col(name)
    if dict(df.dtypes)[name] in ("double", "float"):
        value = F.round(value.cast("decimal(32,12)"), 4).cast("decimal(24,4)")
    return value.cast("string")


def figures(df: DataFrame, name: str, keys: tuple[str, ...]) -> DataFrame:
    """(path, value): every filled column of every row of a report, named by report, key values and column."""
    row = [F.lit(name), *(F.coalesce(F.col(key).cast("string"), F.lit("(null)")) for key in keys)]
    cells = [F.struct(F.array(*row, F.lit(c)).alias("path"), _text(df, c).alias("value")) for c in df.columns if c not in keys]
    return df.select(F.inline(F.array(*cells))).where("value IS NOT NULL")


def run_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """(path, value) of all control totals of the warehouse over ``source_dir``."""
    wh = open_warehouse(spark, source_dir)
    sums = [(wh.items, "price"), (wh.items, "freight_value"), (wh.payments, "payment_value")]
    found = [figures(df.agg(sum_money(c).alias(c)), "raw_sums", ()) for df, c in sums]
    found += [figures(report(spark, source_dir), name, keys) for name, (report, keys) in TOTALS.items()]
    return reduce(DataFrame.unionByName, found)


def write_document(totals: DataFrame, path: str) -> None:
    """Pin totals as one nested JSON document, replacing an earlier one at ``path``."""
    document: dict = {}
    # A sort in Spark would compute all reports twice, first to find the bounds of its ranges.
    for row in sorted(totals.collect(), key=lambda row: row["path"]):
        place = reduce(lambda held, name: held.setdefault(name, {}), row["path"][:-1], document)
        place[row["path"][-1]] = row["value"]
    text = json.dumps(document, indent=2, ensure_ascii=False)
    totals.sparkSession.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def read_document(spark: SparkSession, path: str) -> DataFrame:
    """(path, value) of all figures in a pinned document, whatever their names and depth."""
    found = []

    def walk(names: list[str], held) -> None:
        if isinstance(held, dict):
            for name, inner in held.items():
                walk([*names, name], inner)
        elif held is not None:
            found.append((names, str(held)))

    for row in spark.read.text(path, wholetext=True).collect():
        walk([], json.loads(row["value"], parse_int=str, parse_float=str))
    return spark.createDataFrame(found, "path array<string>, value string")


def drift(pinned: DataFrame, current: DataFrame, strict: bool = False) -> DataFrame:
    """Every figure of either run with both values; PASS if both exist and are equal, else FAIL.

    In strict mode any FAIL stops the job, and the error names the figures.
    """
    named = lambda df, column: df.select(F.array_join("path", ".").alias("path"), F.col("value").alias(column))
    both = named(pinned, "pinned_value").join(named(current, "current_value"), "path", "full")
    same = F.coalesce(F.col("pinned_value") == F.col("current_value"), F.lit(False))
    found = both.select("path", "pinned_value", "current_value", F.when(same, "PASS").otherwise("FAIL").alias("status"))
    if strict:
        checks.raise_on(found, F.col("status") == "FAIL", "control totals differ from the pinned ones")
    return found
