"""CSV exports with values that hold quotes and line breaks; the rows are made up for the test."""

from __future__ import annotations

from orderlake.operators.profiling import text_profile
from orderlake.plans import jobs, reports
from orderlake.sources.raw import RAW_COLUMNS, RawSource
from orderlake.sources.store import Store

VALUES = ["plain", "  outer  ", "007", "a,b", 'say "hi"', '"', "one\ntwo", "one\r\ntwo\r\n", "\rlone", "back\\slash\\", 'both\\"', "çãé", "🙂🙂", None, "x"]


def _line(row) -> str:
    quoted = lambda v: '"' + v.replace('"', '""') + '"' if any(c in v for c in ',"\r\n') else v
    return ",".join(quoted(v or "") for v in row)


def _export(folder, table: str, rows: list[tuple], end: str, files: int = 2) -> None:
    path = folder / f"{RawSource('').input_name(table)}.csv"
    path.mkdir()
    for i in range(files):
        lines = [",".join(RAW_COLUMNS[table]), *map(_line, rows[i::files])]
        (path / f"part-{i}.csv").write_bytes("".join(line + end for line in lines).encode())


def test_every_value_arrives_as_it_was(spark, tmp_path):
    reviews = [tuple(VALUES[(i + k) % len(VALUES)] for k in range(7)) for i in range(len(VALUES))]
    sellers = [tuple(VALUES[(i * 3 + k) % len(VALUES)] for k in range(4)) for i in range(len(VALUES))]
    _export(tmp_path, "reviews", reviews, "\r\n")
    _export(tmp_path, "sellers", sellers, "\n", files=1)
    _export(tmp_path, "customers", [], "\n")
    source, key = RawSource(str(tmp_path), "csv"), lambda row: tuple(map(str, row))
    store = Store(spark, str(tmp_path / "store"))
    log = {r.table_name: r.row_count for r in jobs.raw_load(spark, source, store).collect()}
    assert (log["reviews"], log["sellers"], log["customers"], log["products"]) == (len(VALUES), len(VALUES), 0, 0)
    for table, rows in (("reviews", reviews), ("sellers", sellers)):
        loaded = [tuple(r) for r in store.read("raw", f"{table}.parquet").collect()]
        assert sorted(loaded, key=key) == sorted(rows, key=key)
    found = {(r.table_name, r.column_name): tuple(r)[2:] for r in reports.load_profile(spark, source).collect()}
    assert len(found) == sum(map(len, RAW_COLUMNS.values()))
    for k, column in enumerate(RAW_COLUMNS["reviews"]):
        values = [row[k] for row in reviews if row[k] is not None]
        assert found["reviews", column] == (len(reviews), len(reviews) - len(values), len(set(values)), sum(map(len, values)))
    assert found["customers", "customer_city"] == (0, 0, 0, 0)


def test_records_that_lie_in_several_splits(spark, tmp_path):
    rows = [tuple(VALUES[(i * 5 + k) % len(VALUES)] for k in range(7)) for i in range(40)]
    rows.append(("long", "one\r\n,\"\n" * 60, None, "\n", "x", "\r", "end\r"))
    _export(tmp_path, "reviews", rows, "\r\n")
    key, before = (lambda row: tuple(map(str, row))), spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("64b", "777b"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            loaded = [tuple(r) for r in RawSource(str(tmp_path), "csv").read(spark, "reviews").collect()]
            assert sorted(loaded, key=key) == sorted(rows, key=key)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_profile_counts_equal_values_once(spark):
    rows = spark.createDataFrame([("a", None), ("a", None), ("A", "🙂 ")], "x string, y string")
    assert [tuple(r) for r in text_profile({"t": rows}).orderBy("column_name").collect()] == [("t", "x", 3, 0, 2, 3), ("t", "y", 3, 2, 1, 2)]
