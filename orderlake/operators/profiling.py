"""Profiling of the raw layer: NULLs, duplicates, dates, keys, values, fan-out,
orphans, lookup coverage and text encoding.

Every profile is one aggregate per table (or per key), so each table is scanned
once per profile and only one-row-per-column results come back.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import columns as C


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def null_counts(df: DataFrame, table: str) -> DataFrame:
    """Rows and NULL count of every column of one table, from a single aggregate."""
    agg = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)],
    )
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls")) for i, c in enumerate(df.columns)])
    return agg.select(F.lit(table).alias("table_name"), F.posexplode(pairs).alias("pos", "p"), "__rows").select(
        "table_name",
        F.col("p.column_name").alias("column_name"),
        F.col("__rows").cast("long").alias("rows"),
        F.col("p.nulls").cast("long").alias("nulls"),
        "pos",
    )


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    rows = _union_all([null_counts(df, name) for name, df in tables.items()])
    return rows.select(
        "table_name", "column_name", "rows", "nulls", C.pct(F.col("nulls"), F.col("rows")).alias("null_pct")
    )


def text_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, exact distinct values and characters (Unicode code points) of every column.

    Equal values of a column are counted first, so a value that fills a column is no burden.
    """
    frames = []
    for name, df in tables.items():
        cells = F.array(*(F.struct(F.lit(c).alias("column_name"), df[c].alias("value")) for c in df.columns))
        values = df.select(F.explode(cells).alias("cell")).groupBy("cell.column_name", "cell.value").agg(F.count("*").alias("n"))
        measured = values.groupBy("column_name").agg(
            F.sum("n").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
            F.count("value").alias("distinct_values"),
            F.coalesce(F.sum(F.char_length("value") * F.col("n")), F.lit(0)).alias("characters"),
        )
        # A table without rows still has its columns.
        columns = df.sparkSession.createDataFrame([(name, c) for c in df.columns], "table_name string, column_name string")
        frames.append(columns.join(measured, "column_name", "left").fillna(0).select("table_name", *measured.columns))
    return _union_all(frames)


def duplicate_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    frames = []
    for name, df in tables.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        frames.append(
            groups.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
                F.count(F.lit(1)).cast("long").alias("distinct_rows"),
            ).select(F.lit(name).alias("table_name"), "rows", "distinct_rows")
        )
    return _union_all(frames).withColumn("duplicate_rows", F.col("rows") - F.col("distinct_rows"))


def date_columns(df: DataFrame) -> list[str]:
    """Columns named as a date or timestamp (``order_approved_at`` is therefore not one)."""
    return [c for c in df.columns if "date" in c or "timestamp" in c]


def date_profile(tables: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    frames = []
    for name, df in tables.items():
        cols = list(columns[name]) if columns and name in columns else date_columns(df)
        if not cols:
            continue
        aggs = []
        for i, c in enumerate(cols):
            parsed = C.parse_ts(c)
            aggs += [
                F.min(parsed).alias(f"mn{i}"),
                F.max(parsed).alias(f"mx{i}"),
                F.count_if(F.col(c).isNull()).alias(f"nu{i}"),
                F.count_if(F.col(c).isNotNull() & parsed.isNull()).alias(f"un{i}"),
            ]
        agg = df.agg(*aggs)
        items = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"mn{i}").alias("min_ts"),
                    F.col(f"mx{i}").alias("max_ts"),
                    F.col(f"nu{i}").cast("long").alias("nulls"),
                    F.col(f"un{i}").cast("long").alias("unparseable"),
                )
                for i, c in enumerate(cols)
            ]
        )
        frames.append(agg.select(F.lit(name).alias("table_name"), F.explode(items).alias("r")).select("table_name", "r.*"))
    return _union_all(frames)


def key_cardinality(tables: Mapping[str, DataFrame], keys: Sequence[tuple[str, Sequence[str]]]) -> DataFrame:
    frames = []
    for table, cols in keys:
        groups = tables[table].groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
        frames.append(
            groups.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
                F.count(F.lit(1)).cast("long").alias("distinct_keys"),
            ).select(F.lit(table).alias("table_name"), F.lit(",".join(cols)).alias("key_columns"), "rows", "distinct_keys")
        )
    return _union_all(frames).withColumn("surplus_rows", F.col("rows") - F.col("distinct_keys"))


def value_distribution(attributes: Sequence[tuple[str, DataFrame, F.Column]]) -> DataFrame:
    """Count and share of each value per attribute; NULL is a value of its own."""
    frames = [
        df.groupBy(value.cast("string").alias("value")).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("attribute"), "value", "rows"
        )
        for name, df, value in attributes
    ]
    counts = _union_all(frames)
    total = F.sum("rows").over(Window.partitionBy("attribute"))
    return counts.select(
        "attribute", "value", F.col("rows").cast("long"), C.pct(F.col("rows"), total).alias("share_pct")
    )


def fanout_profile(children: Mapping[str, DataFrame], key: str = "order_id") -> DataFrame:
    frames = []
    for name, df in children.items():
        per_parent = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        frames.append(
            per_parent.agg(
                F.count(F.lit(1)).alias("parents"),
                F.count_if(F.col("n") == 1).alias("exactly_one"),
                F.count_if(F.col("n") >= 2).alias("several"),
                F.sum("n").alias("rows"),
                F.max("n").alias("max_rows"),
            ).select(F.lit(name).alias("child"), "*")
        )
    rows = _union_all(frames)
    return rows.select(
        "child",
        F.col("parents").cast("long"),
        F.col("exactly_one").cast("long"),
        F.col("several").cast("long"),
        C.pct(F.col("several"), F.col("parents")).alias("several_pct"),
        C.ratio(F.col("rows"), F.col("parents")).alias("mean_rows"),
        F.col("max_rows").cast("long"),
    )


def childless_parents(orders: DataFrame, children: Mapping[str, DataFrame], key: str = "order_id") -> DataFrame:
    frames = []
    for missing, child in children.items():
        lonely = orders.join(child.select(key).distinct(), key, "left_anti")
        frames.append(
            lonely.groupBy("order_status").agg(F.count(F.lit(1)).cast("long").alias("orders")).select(
                F.lit(missing).alias("missing"), "order_status", "orders"
            )
        )
    return _union_all(frames)


def lookup_coverage(relations: Sequence[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """Per relation, keys absent from the lookup and the left rows an inner join would lose."""
    frames = []
    for name, left, left_key, lookup, lookup_key in relations:
        keys = lookup.select(F.col(lookup_key).alias("__k")).distinct()
        lost = left.select(F.col(left_key).alias("__k")).join(keys, "__k", "left_anti")
        frames.append(
            lost.groupBy("__k").agg(F.count(F.lit(1)).cast("long").alias("rows_lost")).select(
                F.lit(name).alias("relation"), F.col("__k").alias("missing_key"), "rows_lost"
            )
        )
    return _union_all(frames)


_NON_ASCII = "[^\\x{0000}-\\x{007F}]"
_SUPPLEMENTARY = "[\\x{10000}-\\x{10FFFF}]"


def encoding_audit(columns: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    frames = []
    for table, df, c in columns:
        v = F.col(c)
        frames.append(
            df.agg(
                F.count(v).cast("long").alias("non_null"),
                F.count_if(v.contains("?")).cast("long").alias("with_question_mark"),
                F.count_if(v.rlike(_NON_ASCII)).cast("long").alias("with_non_ascii"),
                F.count_if(v.rlike(_SUPPLEMENTARY)).cast("long").alias("with_supplementary"),
            ).select(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), "*")
        )
    return _union_all(frames)


def raw_keys() -> list[tuple[str, list[str]]]:
    """Natural keys of the raw tables, simple and composite, by input table name."""
    return [
        ("purchases", ["order_id"]),
        ("purchases", ["customer_id"]),
        ("customers", ["customer_id"]),
        ("customers", ["customer_unique_id"]),
        ("order_items", ["order_id", "order_item_id"]),
        ("payments", ["order_id", "payment_sequential"]),
        ("reviews", ["review_id"]),
        ("reviews", ["order_id"]),
        ("reviews", ["review_id", "order_id"]),
        ("products", ["product_id"]),
        ("sellers", ["seller_id"]),
    ]
