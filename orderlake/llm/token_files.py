"""Texts as files of token ids from which single documents or columns can be read.

The files are Parquet with one row per document, in ascending order of document id.
Ids are dictionary-encoded, about two bytes each. Row groups and pages are small
and carry their ranges, so a filter on ``doc_id`` reads just the pages that hold
it, and counts are read without ids.

A null text is empty and has only the end id. Null ids come first. Rows with the
same id are ordered by a hash of their text; equal rows all stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.encoding import encoded, id_lists, replace_ids, tokenizer_file
from orderlake.llm.tables import read, saved

END_ID = 2
FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": str(1 << 20),  # holds all ids of a vocabulary of 250,000
    "parquet.writer.version": "PARQUET_2_0",  # counts and offsets that outgrow a dictionary are delta-encoded
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(1 << 18),
    "parquet.page.row.count.limit": "1000",
}


def write_token_files(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", end_id: int = END_ID) -> DataFrame:
    """Write the ids of all texts and return the files' rows: doc_id, part, part_start, n_tokens, ids."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, ids, at in encoded(batch.column(1), tokenizer, end_id):
                n = len(at) - 1
                columns = [batch.column(0)[first : first + n], pa.array(np.full(n, part)), pa.array(start + at[:-1]), pa.array(np.diff(at)), id_lists(ids, at)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "part_start", "n_tokens", "ids"])
                start += int(at[-1])

    kind = docs.schema[doc_id].dataType.simpleString()
    order = [F.col("doc_id"), F.xxhash64("text")]
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).repartitionByRange(*order).sortWithinPartitions(*order)
    schema = f"doc_id {kind}, part long, part_start long, n_tokens long, ids array<int>"
    return saved(rows.mapInArrow(encode, schema), "token-ids", **FILE_OPTIONS)


def with_starts(files: DataFrame) -> DataFrame:
    """The files' rows with ``start``, the number of ids in all documents before."""
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = F.broadcast(parts.select("part", F.coalesce(before, F.lit(0)).alias("before")))  # one row per file
    return files.join(offsets, "part").withColumn("start", F.col("before") + F.col("part_start"))


def token_file_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document lies in the token files, with a checksum of the ids that were read back."""
    files = write_token_files(read(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    rows = with_starts(files).select("doc_id", "start", "n_tokens", "ids")
    kind = files.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(replace_ids, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")
