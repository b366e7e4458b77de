"""Removing lines that repeat an earlier line of the corpus, exactly or but for one word.

Near repeats come from a deletion-neighbourhood join: each line emits the hash of
every variant with one word left out, lines with an equal variant meet, and the
place of the word that was left out verifies that the edit distance is one. Only
minima are taken per variant, so no pairs are made, however many lines share one.

Lines within one edit share their first or their second half. Lines that share
neither with another line can't have a near repeat and emit no variants.

A line's words are its runs of letters, digits and non-ASCII characters, without
regard to the case of A-Z. Order is by document id, then by a hash of the text,
then by place in the text; a null id comes first. A line goes if an earlier line
equals it or, from ``near_words`` words on, differs by one inserted, deleted or
replaced word. Lines with fewer than ``min_words`` words, by default those without any, always stay. Null and empty
texts stay as they are. Rows that are equal in id and text are one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import words as W
from orderlake.llm.tables import key_filter, may_hold, read, saved, spare_name

MIN_WORDS = 1
NEAR_WORDS = 8
#: Text that is worked on at once; the working arrays take some fifty bytes for each of its bytes.
TEXT_BYTES = 1 << 19
_STEP = 0xD1342543DE82EF95


class Lines:
    """The lines of a block that have words, and hashes of any run of their words."""

    def __init__(self, block: W.Block) -> None:
        doc = np.searchsorted(block.word_at, np.arange(len(block.hashes)), side="right") - 1
        breaks = np.flatnonzero(block.data == 10)
        line = np.searchsorted(breaks, block.begins)
        self.start = np.flatnonzero(np.diff(line + doc, prepend=-1))
        self.end = np.append(self.start[1:], len(line)).astype(np.int64)[: len(self.start)]
        self.doc = doc[self.start]
        self.number = line[self.start] - np.searchsorted(breaks, block.doc_at)[self.doc]
        self.size = self.end - self.start
        n = len(block.hashes)
        self.up, self.down = W.powers(n + 1, _STEP), W.powers(n + 1, W.inverse(_STEP))
        self.total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(block.hashes * self.up[:n], out=self.total[1:])

    def run(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return W.mix((self.total[end] - self.total[begin]) * self.down[begin] + (end - begin).astype(np.uint64))

    def without_one(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(line, place left out, hash of the rest) for each word of the given lines."""
        line = np.repeat(which, self.size[which])
        place = np.arange(len(line)) - np.repeat(np.cumsum(self.size[which]) - self.size[which], self.size[which])
        begin, end = self.start[line], self.end[line]
        word = begin + place
        rest = self.total[word] - self.total[begin] + (self.total[end] - self.total[word + 1]) * self.down[1]
        return line, place, W.mix(rest * self.down[begin] + (self.size[line] - 1).astype(np.uint64))


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _in_lines(docs: DataFrame, doc_id: str, text: str, emit, schema: str) -> DataFrame:
    """``emit(lines)`` for all texts: arrays of line indexes and of further columns, after each line's place."""
    kind = docs.schema[doc_id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in W.blocks(batch.column(2), W.ALNUM, TEXT_BYTES):
                if len(block.hashes):
                    lines = Lines(block)
                    which, *columns = emit(lines)
                    row = pa.array(lines.doc[which] + block.first)
                    place = pa.StructArray.from_arrays([batch.column(0).take(row), batch.column(1).take(row), pa.array(lines.number[which].astype(np.int64))], ["id", "row", "line"])
                    yield pa.RecordBatch.from_arrays([place, *columns], ["at", *(c.split()[0] for c in schema.split(", "))])

    rows = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("row"), text)
    return rows.mapInArrow(run, f"at struct<id:{kind},row:long,line:long>, {schema}")


def _whole(lines: Lines) -> tuple:
    which = np.arange(len(lines.start))
    return which, _signed(lines.run(lines.start, lines.end)), pa.array(lines.size)


def _halves(lines: Lines) -> tuple:
    """Each longer line's halves, cut as for its own length and as for a partner that is one word shorter."""
    which = np.flatnonzero(lines.size >= NEAR_WORDS - 1)
    start, end, size = lines.start[which], lines.end[which], lines.size[which]
    cuts = [lines.run(start, start + half) for half in (size // 2, (size - 1) // 2)]
    cuts += [lines.run(end - half, end) ^ np.uint64(1) for half in ((size + 1) // 2, size // 2)]
    whole = lines.run(start, end)
    return np.tile(which, 4), _signed(np.concatenate(cuts)), _signed(np.tile(whole, 4))


#: How a line takes part in a variant: as the shorter line itself, by any left-out word, or by the word at one place.
SHORTER, LONGER, SAME_LENGTH = 0, 1, 2


def _variants(lines: Lines, shared: np.ndarray, met: np.ndarray | None = None) -> tuple:
    """Key, line hash and role of each variant of the lines with a half in ``shared``; only those in ``met`` if given."""
    long, halves, _ = _halves(lines)
    which = long[: len(long) // 4][may_hold(shared, halves.to_numpy()).reshape(4, -1).any(axis=0)]
    line, place, rest = lines.without_one(which[lines.size[which] >= NEAR_WORDS])
    whole = lines.run(lines.start[which], lines.end[which])
    keys = np.concatenate([whole, rest, W.mix(rest + place.astype(np.uint64) + np.uint64(1))])
    roles = np.repeat([SHORTER, LONGER, SAME_LENGTH], [len(which), len(line), len(line)])
    which = np.concatenate([which, line, line])
    if met is not None:
        known = may_hold(met, keys)
        which, keys, roles = which[known], keys[known], roles[known]
    return which, _signed(keys), _signed(lines.run(lines.start[which], lines.end[which])), pa.array(roles)


def _near_repeats(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """The place of each line within one edit of an earlier one."""

    def of_several(keyed: DataFrame):
        """A filter for the keys that different lines share."""
        met = keyed.groupBy("key").agg(F.min("whole").alias("a"), F.max("whole").alias("b")).where("a != b")
        return docs.sparkSession.sparkContext.broadcast(key_filter(met.select("key")))

    shared = of_several(_in_lines(docs, doc_id, text, _halves, "key long, whole long"))
    schema = "key long, whole long, role long"
    met = of_several(_in_lines(docs, doc_id, text, lambda x: _variants(x, shared.value), schema))
    found = saved(_in_lines(docs, doc_id, text, lambda x: _variants(x, shared.value, met.value), schema), "variants")
    earliest = found.groupBy("key").agg(*(F.min(F.when(F.col("role") == r, F.col("at"))).alias(f"first_{r}") for r in range(3)))
    partner = F.when(F.col("role") == SHORTER, F.col(f"first_{LONGER}")).when(F.col("role") == LONGER, F.col(f"first_{SHORTER}")).otherwise(F.col(f"first_{SAME_LENGTH}"))
    return found.join(earliest, "key").where(F.col("at") > partner).select("at")


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """The place ``at`` (id, text hash, line number from 0) of every line that repeats an earlier one."""
    lines = saved(_in_lines(docs, doc_id, text, _whole, "whole long, size long").where(f"size >= {min_words}"), "lines")
    first = lines.groupBy("whole", "size").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1")
    exact = lines.join(first, ["whole", "size"]).where("at > first").select("at")
    return exact.union(_near_repeats(docs, doc_id, text)).distinct()


def without_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", removed: str = "removed_lines", **options) -> DataFrame:
    """All of ``docs`` without the repeated lines, whose numbers are in a column ``removed`` (null if none).

    It replaces a column of that name.
    """
    docs = docs.drop(removed)
    key, of_id, of_row = (spare_name(docs, name) for name in ("key", "of_id", "of_row"))

    @F.pandas_udf("string")
    def keep(texts: pd.Series, lines: pd.Series) -> pd.Series:
        return pd.Series([t if n is None else _without(t, set(n)) for t, n in zip(texts, lines, strict=True)], dtype=object)

    found = repeated_lines(docs, doc_id, text, **options)
    found = found.groupBy(F.col("at.id").alias(of_id), F.col("at.row").alias(of_row)).agg(F.sort_array(F.collect_list("at.line")).alias(removed))
    keyed = docs.withColumn(key, F.xxhash64(text))
    joined = keyed.join(found, keyed[doc_id].eqNullSafe(found[of_id]) & (keyed[key] == found[of_row]), "left")
    return joined.withColumn(text, keep(text, removed)).select(*docs.columns, removed)


def _without(text: str, numbers: set[int]) -> str:
    return "\n".join(line for number, line in enumerate(text.split("\n")) if number not in numbers)


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one, and the numbers of those lines."""
    return without_repeated_lines(read(spark, sf_dir, "documents"))
