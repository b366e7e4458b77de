"""Validation operators: expectations, load counts, constraints, foreign keys,
cast loss, row rules, purchase sequence, conservation, table differences,
NULL reconciliation, rerun comparison and the serving contract.

Each check returns a small DataFrame of findings; the jobs decide whether a
finding stops the run (``raise_on``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.operators.customers import segment_col


class CheckFailed(RuntimeError):
    """A validation gate found violations."""


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def raise_on(df: DataFrame, condition: F.Column, what: str) -> DataFrame:
    """Stop the job when any result row matches ``condition``; return the results otherwise."""
    bad = df.filter(condition).limit(20).collect()
    if bad:
        raise CheckFailed(f"{what}: {[r.asDict() for r in bad]}")
    return df


# ---------------------------------------------------------------- expectations

def check_expectations(actual: DataFrame, expected: DataFrame, tolerance: float = 0.0) -> DataFrame:
    """Compare (test_name, value) pairs; a test missing on either side is a FAIL."""
    a = actual.select("test_name", F.col("value").cast("string").alias("actual"))
    e = expected.select("test_name", F.col("value").cast("string").alias("expected"))
    rows = e.join(a, "test_name", "full_outer")
    num_a, num_e = F.col("actual").try_cast("double"), F.col("expected").try_cast("double")
    same = F.coalesce(
        F.when(num_a.isNotNull() & num_e.isNotNull(), F.abs(num_a - num_e) <= F.lit(tolerance)),
        F.col("actual") == F.col("expected"),
        F.lit(False),
    )
    return rows.select(
        "test_name", "expected", "actual", F.when(same, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status")
    )


def check_load_counts(latest_log: DataFrame, expected: DataFrame) -> DataFrame:
    rows = expected.join(latest_log.select("table_name", F.col("row_count").alias("loaded")), "table_name", "left")
    loaded = F.coalesce("loaded", F.lit(0)).cast("long")
    return rows.select(
        "table_name",
        F.col("expected").cast("long"),
        loaded.alias("loaded"),
        F.when(loaded == F.col("expected"), F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
    )


# ---------------------------------------------------------------- constraints

PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "orders": ("order_id",),
    "customers": ("customer_id",),
    "order_items": ("order_id", "order_item_id"),
    "payments": ("order_id", "payment_sequential"),
    "reviews": ("order_id",),
    "products": ("product_id",),
    "sellers": ("seller_id",),
    "geolocation": ("geolocation_zip_code_prefix",),
    "category_translation": ("product_category_name",),
}

ZIP_COLUMNS = {
    "customers": "customer_zip_code_prefix",
    "sellers": "seller_zip_code_prefix",
    "geolocation": "geolocation_zip_code_prefix",
}
STATE_COLUMNS = {"customers": "customer_state", "sellers": "seller_state"}


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key occurs more than once plus rows with a NULL key part, in one aggregate."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    bad = F.when(any_null, F.col("n")).when(F.col("n") > 1, F.col("n")).otherwise(F.lit(0))
    return groups.agg(F.coalesce(F.sum(bad), F.lit(0)).cast("long").alias("violations"))


def check_constraints(clean: Mapping[str, DataFrame]) -> DataFrame:
    frames = []
    for table, keys in PRIMARY_KEYS.items():
        frames.append(
            key_violations(clean[table], keys).select(F.lit(table).alias("table_name"), F.lit("pk").alias("rule"), "violations")
        )
    for table, c in ZIP_COLUMNS.items():
        frames.append(
            clean[table].agg(F.count_if(F.col(c).isNotNull() & (F.length(c) != 5)).cast("long").alias("violations")).select(
                F.lit(table).alias("table_name"), F.lit("zip_length").alias("rule"), "violations"
            )
        )
    for table, c in STATE_COLUMNS.items():
        frames.append(
            clean[table].agg(F.count_if(F.col(c).isNotNull() & (F.length(c) != 2)).cast("long").alias("violations")).select(
                F.lit(table).alias("table_name"), F.lit("state_length").alias("rule"), "violations"
            )
        )
    return _union_all(frames)


def orphans(name: str, child: DataFrame, child_col: F.Column, parent: DataFrame, parent_col: F.Column) -> DataFrame:
    """Child rows whose non-NULL key has no parent row, and the distinct such keys."""
    keys = parent.select(parent_col.alias("__k")).distinct()
    lost = child.select(child_col.alias("__k")).filter(F.col("__k").isNotNull()).join(keys, "__k", "left_anti")
    per_key = lost.groupBy("__k").agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("orphan_rows"),
        F.count(F.lit(1)).cast("long").alias("orphan_keys"),
    ).select(F.lit(name).alias("relation"), "orphan_rows", "orphan_keys")


def check_foreign_keys(relations: Sequence[tuple[str, DataFrame, F.Column, DataFrame, F.Column]]) -> DataFrame:
    return _union_all([orphans(*r) for r in relations])


def check_cast_loss(pairs: Sequence[tuple[str, str, DataFrame, F.Column, F.Column]]) -> DataFrame:
    """Per (table, column): rows whose raw text is present but whose cleaned value is lost; one scan for each input."""
    inputs: dict[int, list] = {}
    for pair in pairs:
        inputs.setdefault(id(pair[2]), []).append(pair)
    frames = []
    for held in inputs.values():
        counts = held[0][2].agg(*(F.count_if(raw.isNotNull() & lost).alias(f"c{i}") for i, (*_, raw, lost) in enumerate(held)))
        named = (F.struct(F.lit(pair[0]).alias("table_name"), F.lit(pair[1]).alias("column_name"), F.col(f"c{i}").alias("lost")) for i, pair in enumerate(held))
        frames.append(counts.select(F.inline(F.array(*named))))
    return _union_all(frames)


def _rule_rows(df: DataFrame, rules: Sequence[tuple[str, F.Column]]) -> DataFrame:
    """One aggregate over ``df`` turned into one (rule, violations) row per rule."""
    agg = df.agg(*[F.count_if(cond).alias(f"r{i}") for i, (_, cond) in enumerate(rules)])
    items = F.array(*[F.struct(F.lit(n).alias("rule"), F.col(f"r{i}").cast("long").alias("violations")) for i, (n, _) in enumerate(rules)])
    return agg.select(F.explode(items).alias("x")).select("x.*")


def check_row_rules(fact: DataFrame, rfm: DataFrame, matrix: DataFrame) -> DataFrame:
    def in_range(c: str) -> F.Column:
        return F.coalesce(F.col(c).between(1, 5), F.lit(False))

    return _union_all(
        [
            _rule_rows(
                fact,
                [
                    ("negative_delivery_days", F.col("delivery_days") < 0),
                    ("late_flag_domain", F.col("is_late").isNotNull() & ~F.col("is_late").isin(0, 1)),
                ],
            ),
            _rule_rows(
                rfm,
                [
                    ("segment_rule", ~F.col("segment").eqNullSafe(segment_col(F.col("frequency"), F.col("r_score")))),
                    ("score_range", ~in_range("r_score") | ~in_range("m_score")),
                ],
            ),
            _rule_rows(
                matrix,
                [
                    ("offset0_retention", (F.col("month_offset") == 0) & (F.col("retention_pct") != F.lit(100))),
                    ("active_le_size", F.col("active_customers") > F.col("cohort_size")),
                ],
            ),
        ]
    )


def check_order_sequence(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Five rules on the purchase sequence; ``history`` is in-scope cleaned orders with their person."""
    present = fact.agg(F.count_if(F.col("customer_order_seq").isNull()).alias("v"))
    dup = fact.filter(F.col("customer_order_seq").isNotNull()).groupBy("customer_unique_id", "customer_order_seq").agg(
        F.count(F.lit(1)).alias("n")
    ).agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("v"))
    firsts = fact.groupBy("customer_unique_id").agg(F.count_if(F.col("is_first_order") == 1).alias("n")).agg(
        F.count_if(F.col("n") > 1).alias("v")
    )
    consistent = fact.agg(
        F.count_if(~(F.col("is_first_order") == 1).eqNullSafe(F.col("customer_order_seq") == 1)).alias("v")
    )
    earliest = history.filter(F.col("order_purchase_timestamp").isNotNull()).groupBy("customer_unique_id").agg(
        F.min("order_purchase_timestamp").alias("first_ts")
    )
    earlier = fact.filter(F.col("is_first_order") == 1).join(earliest, "customer_unique_id", "inner").agg(
        F.count_if(F.col("first_ts") < F.col("order_purchase_timestamp")).alias("v")
    )
    frames = [
        d.select(F.lit(n).alias("rule"), F.col("v").cast("long").alias("violations"))
        for n, d in [
            ("seq_present", present),
            ("seq_unique", dup),
            ("one_first", firsts),
            ("flag_consistent", consistent),
            ("no_earlier_order", earlier),
        ]
    ]
    return _union_all(frames)


def check_conservation(
    fact: DataFrame,
    excluded: DataFrame,
    orders: DataFrame,
    centroids: DataFrame,
    raw_geolocation: DataFrame,
    retention: DataFrame,
    rfm: DataFrame,
) -> DataFrame:
    """Layer identities: each side is a one-row aggregate; sides are unioned and paired by name."""

    def side(name: str, which: str, df: DataFrame, value: F.Column) -> DataFrame:
        return df.agg(F.coalesce(value, F.lit(0)).cast("long").alias("v")).select(
            F.lit(name).alias("identity"), F.lit(which).alias("side"), "v"
        )

    count = F.count(F.lit(1))
    sizes = retention.select("cohort_month", "cohort_size").distinct()
    parts = _union_all(
        [
            side("orders", "l", fact, count),
            side("orders", "l", excluded, count),
            side("orders", "r", orders, count),
            side("geolocation_points", "l", centroids, F.sum(F.col("sample_count") + F.col("filtered_count"))),
            side("geolocation_points", "r", raw_geolocation, count),
            side("cohort_members", "l", sizes, F.sum("cohort_size")),
            side("cohort_members", "r", rfm, count),
        ]
    )
    paired = parts.groupBy("identity").agg(
        F.sum(F.when(F.col("side") == "l", F.col("v"))).cast("long").alias("left_value"),
        F.sum(F.when(F.col("side") == "r", F.col("v"))).cast("long").alias("right_value"),
    )
    return paired.withColumn("holds", (F.col("left_value") == F.col("right_value")).cast("int"))


def table_diff(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows present on one side and not the other, counting repeated rows with multiplicity.

    Equal rows of both sides meet once, where those of the left count up and those of the right down.
    """
    both = left.select(*columns, F.lit(1).alias("__more")).unionByName(right.select(*columns, F.lit(-1).alias("__more")))
    more = both.groupBy(*columns).agg(F.sum("__more").alias("__more")).filter(F.col("__more") != 0)
    side = F.when(F.col("__more") > 0, F.lit("left_only")).otherwise(F.lit("right_only"))
    # A row that is there very often is repeated in steps, so that no array gets large.
    last, step = F.abs("__more") - 1, 10_000
    begun = more.select(side.alias("side"), *columns, last.alias("__last"), F.explode(F.sequence(F.lit(0).cast("long"), last, F.lit(step).cast("long"))).alias("__first"))
    each = F.explode(F.sequence("__first", F.least(F.col("__first") + step - 1, F.col("__last"))))
    return begun.select("side", *columns, each.alias("__copy")).drop("__copy")


def null_count_reconciliation(source_nulls: DataFrame, loaded_nulls: DataFrame) -> DataFrame:
    s = source_nulls.select("table_name", "column_name", F.col("nulls").alias("source_nulls"))
    l = loaded_nulls.select("table_name", "column_name", F.col("nulls").alias("loaded_nulls"))
    rows = s.join(l, ["table_name", "column_name"], "full_outer")
    ok = F.coalesce(F.col("source_nulls") == F.col("loaded_nulls"), F.lit(False))
    return rows.select(
        "table_name",
        "column_name",
        "source_nulls",
        "loaded_nulls",
        F.when(ok, F.lit("OK")).otherwise(F.lit("MISMATCH")).alias("status"),
    )


def rerun_comparison(load_log: DataFrame) -> DataFrame:
    """Row counts of the two latest load runs side by side."""
    runs = load_log.select("run_id").distinct().orderBy(F.col("run_id").desc()).limit(2)
    ranked = runs.select("run_id", F.row_number().over(Window.orderBy(F.col("run_id").desc())).alias("k"))
    rows = load_log.join(F.broadcast(ranked), "run_id", "inner")
    pivot = rows.groupBy("table_name").agg(
        F.max(F.when(F.col("k") == 2, F.col("row_count"))).cast("long").alias("previous_count"),
        F.max(F.when(F.col("k") == 1, F.col("row_count"))).cast("long").alias("latest_count"),
    )
    same = F.coalesce(F.col("previous_count") == F.col("latest_count"), F.lit(False))
    return pivot.withColumn("identical", same.cast("int"))


FORBIDDEN_FACT_TYPES = (T.TimestampType, T.TimestampNTZType, T.DateType)


def check_serving_contract(
    spark: SparkSession,
    views: Mapping[str, str],
    expected_rows: Mapping[str, int],
    required_columns: Mapping[str, Sequence[str]],
    sentinel_free: Mapping[str, tuple[str, str]],
    slim_facts: Sequence[str],
    allowed_text: Sequence[str] = ("order_status",),
) -> DataFrame:
    """Existence, row count, required columns, no sentinel and slim fact types, one row per check."""
    results: list[tuple[str, str, str, str, str]] = []
    for view, table in views.items():
        exists = spark.catalog.tableExists(table)
        results.append((view, "exists", "true", str(exists).lower(), "PASS" if exists else "FAIL"))
        if not exists:
            continue
        df = spark.table(table)
        if view in expected_rows:
            n = df.count()
            exp = expected_rows[view]
            results.append((view, "row_count", str(exp), str(n), "PASS" if n == exp else "FAIL"))
        missing = [c for c in required_columns.get(view, ()) if c not in df.columns]
        results.append((view, "required_columns", "", ",".join(missing), "PASS" if not missing else "FAIL"))
        if view in sentinel_free:
            c, value = sentinel_free[view]
            hits = df.filter(F.col(c) == F.lit(value)).count()
            results.append((view, "no_sentinel", "0", str(hits), "PASS" if hits == 0 else "FAIL"))
        if view in slim_facts:
            bad = [
                f.name
                for f in df.schema.fields
                if isinstance(f.dataType, FORBIDDEN_FACT_TYPES)
                or (isinstance(f.dataType, T.StringType) and f.name not in allowed_text)
            ]
            results.append((view, "slim_types", "", ",".join(bad), "PASS" if not bad else "FAIL"))
    schema = "view_name string, check string, expected string, actual string, status string"
    return spark.createDataFrame(results, schema)

