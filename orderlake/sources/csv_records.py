"""CSV files whose quoted values hold line breaks, read in parallel and without changing them.

Spark's own CSV reader keeps such a value only if one task reads the whole file, and even then
it turns CRLF within quotes into LF where records end with CRLF. Here files are read as lines, a split
at a time. A line break ends a record if an even number of quotes stands before it, so a
first pass counts the quotes of each split; that tells which splits begin within a value.
A record that lies in several splits is put together from its parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_PARTS = "record string, file string, split long, begins boolean, ends boolean"
_OPTIONS = {"mode": "FAILFAST", "escape": '"', "multiLine": "true", "lineSep": "\n"}


def _lines(spark: SparkSession, path: str) -> DataFrame:
    place = F.col("_metadata")
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select("value", place["file_path"].alias("file"), place["file_block_start"].alias("split"))


def _begun_inside(lines: DataFrame) -> set[tuple[str, int]]:
    """The splits that begin within a quoted value; there are never more than scan tasks."""
    quotes = F.length("value") - F.length(F.translate("value", '"', ""))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    counted = lines.groupBy("file", "split").agg(F.sum(quotes).alias("n")).withColumn("before", F.sum("n").over(earlier))
    return {(r.file, r.split) for r in counted.where("before % 2 = 1").select("file", "split").collect()}


def _joined(begun_inside: set[tuple[str, int]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Lines as records, or as parts of records at either end of a split; the header is left out."""

    def parts(records: pa.Array, split: tuple[str, int], begins: np.ndarray, ends: bool) -> pa.RecordBatch:
        n = len(records)
        columns = [records, pa.array([split[0]] * n), pa.array([split[1]] * n, pa.int64()), pa.array(begins), pa.array([ends] * n)]
        return pa.RecordBatch.from_arrays(columns, ["record", "file", "split", "begins", "ends"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, held, inside = None, None, False  # lines since the last record's end; whether they begin within a value

        def rest() -> Iterator[pa.RecordBatch]:
            if split is not None and len(held):
                yield parts(pc.binary_join(pa.ListArray.from_arrays([0, len(held)], held), "\n"), split, np.array([not inside]), False)

        for batch in batches:
            files, splits = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            places = [*zip(files, splits, strict=True)]
            cuts = [i for i in range(len(places)) if i == 0 or places[i] != places[i - 1]]
            for first, last in zip(cuts, [*cuts[1:], len(places)], strict=True):
                lines = batch.column(0)[first:last].cast(pa.string())
                if places[first] != split:
                    yield from rest()
                    split, held, inside = places[first], lines[:0], places[first] in begun_inside
                    lines = lines[1:] if split[1] == 0 else lines
                lines = pa.concat_arrays([held, lines])
                quotes = np.cumsum(pc.count_substring(lines, '"').to_numpy(zero_copy_only=False)) + inside
                at = np.concatenate([[0], np.flatnonzero(quotes % 2 == 0) + 1]).astype(np.int32)
                if len(at) > 1:
                    begins = np.ones(len(at) - 1, dtype=bool)
                    begins[0] = not inside
                    yield parts(pc.binary_join(pa.ListArray.from_arrays(pa.array(at), lines), "\n"), split, begins, True)
                    inside = False
                held = lines[int(at[-1]) :]
        yield from rest()

    return join


def _glued(parts: DataFrame) -> DataFrame:
    """Records from their parts: of each split no more than its first and last one."""
    number = F.sum(F.col("begins").cast("int")).over(Window.partitionBy("file").orderBy("split", "begins"))
    pieces = F.array_sort(F.collect_list(F.struct("split", "begins", "record")))
    whole = parts.withColumn("number", number).groupBy("file", "number").agg(pieces.alias("pieces"))
    return whole.select(F.array_join("pieces.record", "\n").alias("record"))


def read_records(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """The records of a CSV file, or of a folder of them, as text columns.

    Every file has a header line. Values that hold a comma, quote or line break are quoted
    and their quotes doubled; lines end with LF or CRLF. An empty field is NULL, all else
    stays as it is. A record with too few or too many fields stops the read.
    """
    lines = _lines(spark, path)
    begun_inside = _begun_inside(lines)
    found = lines.mapInArrow(_joined(begun_inside), _PARTS)
    records = found.where("begins AND ends").select("record")
    if begun_inside:
        records = records.union(_glued(found.where("NOT (begins AND ends)")))
    records = records.select(F.regexp_replace("record", r"\r\z", "").alias("record")).where("record != ''")
    schema = ", ".join(f"`{name}` string" for name in columns)
    return records.select(F.from_csv("record", schema, _OPTIONS).alias("fields")).select("fields.*")
