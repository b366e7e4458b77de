"""Incremental landing: new files land once, reruns land nothing, rows arrive unchanged."""

from __future__ import annotations

from orderlake.plans.warehouse import RAW_TABLES
from orderlake.sources.raw import RawSource, raw_schema
from orderlake.sources.store import Store
from orderlake.streaming import landing


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def _drop(spark, folder, name, data):
    spark.createDataFrame(data, raw_schema("payments")).coalesce(1).write.parquet(f"{folder}/{name}")


def test_landing_takes_only_new_files(spark, tmp_path):
    incoming = tmp_path / "incoming"
    folder = incoming / "payments.parquet"
    # Made-up payment rows, including a NULL key, a repeated row and an unparsable value.
    first = [
        ("o1", "1", "credit_card", "2", "10.50"),
        ("o1", "1", "credit_card", "2", "10.50"),
        (None, "1", "voucher", "1", "3.00"),
    ]
    second = [("o2", "1", "boleto", "1", "not a number"), ("o3", "2", None, None, "")]
    _drop(spark, folder, "a", first)
    source = RawSource(str(incoming))
    store = Store(spark, str(tmp_path / "warehouse"))

    landed_rows = lambda: {r.table_name: r.row_count for r in landing.land_new_files(spark, source, store).collect()}["payments"]
    assert landed_rows() == 3
    assert landed_rows() == 0
    _drop(spark, folder, "b", second)
    # A run that stops before it writes its log: the next one logs these rows.
    assert landing.land_table(spark, source, "payments", store) == 5
    assert landed_rows() == 2
    landed = store.read("raw", "payments.parquet")
    assert landed.schema == raw_schema("payments")
    assert rows(landed) == rows(spark.createDataFrame(first + second, raw_schema("payments")))


def test_landing_logs_every_table_and_reruns_land_nothing(spark, data_dir, tmp_path):
    source = RawSource(f"{data_dir}/sf0.001")
    store = Store(spark, str(tmp_path / "warehouse"))
    first = {r.table_name: r for r in landing.land_new_files(spark, source, store).collect()}
    second = {r.table_name: r for r in landing.land_new_files(spark, source, store).collect()}
    assert set(first) == {source.input_name(t) for t in RAW_TABLES}
    assert {r.run_id for r in first.values()} == {1} and {r.run_id for r in second.values()} == {2}
    for table in RAW_TABLES:
        name = source.input_name(table)
        assert first[name].row_count == source.read(spark, table).count()
        assert second[name].row_count == 0
        assert store.read("raw", f"{name}.parquet").count() == first[name].row_count
    assert store.read_log("load_log").count() == 18
