"""Reading inputs, naming working columns and keeping results of expensive steps."""

from __future__ import annotations

import uuid
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.sources.storage import ensure_checkpoint_dir


def read(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, label: str, **options: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Later steps and retried tasks then see the same rows, whatever executors are lost.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it if ``df`` has such a column."""
    while name.lower() in {column.lower() for column in df.columns}:
        name = f"_{name}"
    return name


def with_fields(df: DataFrame, *fields: tuple[str, T.DataType]) -> T.StructType:
    """The schema of ``df`` followed by new columns, which must not exist in it yet."""
    taken = {name.lower() for name in df.columns} & {name.lower() for name, _ in fields}
    if taken:
        raise ValueError(f"columns exist already: {', '.join(sorted(taken))}")
    return T.StructType([*df.schema.fields, *(T.StructField(name, kind) for name, kind in fields)])


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """The rows of ``counts`` with the greatest ``n``, never more than ``limit``.

    They are those above a bound, which comes from a count of the rows of each magnitude. So
    nothing is sorted, and all or none of the rows with about the same ``n`` are among them.
    """
    size = F.floor(F.log2("n") * 16)
    sizes = counts.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect()
    held = np.cumsum([row["count"] for row in sizes], dtype=np.int64)
    fits = int(np.searchsorted(held, limit, side="right"))
    return counts.where(size >= sizes[fits - 1]["size"] if fits else F.lit(False))


#: Longs in a filter, 8 MB.
FILTER_SIZE = 1 << 20


def key_filter(keys: DataFrame) -> np.ndarray:
    """A filter of fixed size for the hashes in column ``key``; ask it with ``may_hold``.

    It lets all of these keys pass and, up to some tens of millions, few others. It
    saves rows from a shuffle that couldn't match there; it never decides a match.
    """
    bit = F.expr("shiftleft(1L, cast(shiftrightunsigned(key, 58) as int))")
    found = keys.groupBy((F.col("key").bitwiseAND(FILTER_SIZE - 1)).cast("int").alias("slot")).agg(F.bit_or(bit).alias("bits")).toArrow()
    out = np.zeros(FILTER_SIZE, dtype=np.uint64)
    out[found["slot"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return out


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    keys = keys.view(np.uint64)
    return (bits[keys & np.uint64(FILTER_SIZE - 1)] >> (keys >> np.uint64(58))) & np.uint64(1) == 1


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def is_held_out(doc_id: str, share: int) -> Column:
    """Whether the checksum of the id as text falls in the one of ``share`` parts that teaches nothing."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % share == 0, F.lit(False))
