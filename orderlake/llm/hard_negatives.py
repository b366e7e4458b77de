"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Rows are packed by sort, tile and recurse into leaves of near vectors with one label; each
leaf has a bounding box, and so has each run of leaves. The product of an anchor with a box
lies between two sums over its coordinates, which tell without looking inside whether the
box can hold a row for that anchor: boxes outside the score window, or strictly below the
last score that still counts, are left out, and the best ones are searched first.

Anchors are searched in blocks of bounded size, each in one pass over the leaves for the
positives and one for the negatives. Every task hands on only the first few rows of an anchor.

Odd input: rows whose id, label or vector is null, or with a null or non-finite component,
take no part. Shorter vectors count as filled up with zeros. Equal scores go by the smaller
id, so copies of a vector are kept apart. An id that occurs twice stands for two rows, of
which neither is the other's positive. A score must fit 64 bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.tables import saved

#: Anchors searched in one pass.
ANCHORS = 1 << 14
#: Rows tiled together, and rows of a leaf.
SLAB, LEAF = 1 << 14, 256
#: Components are scaled by this and rounded down.
SCALE = 256

_NONE = np.iinfo(np.int64)
_LEAVES = "id long, label long, vector array<bigint>, leaf int"
_FOUND = "query long, slot int, id long, score long"


def _matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """A list column as rows of equal length, filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat, ends = column.flatten().to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    length = np.diff(ends)
    width = int(length.max(initial=0)) if width is None else width
    if (length == width).all():
        return flat.reshape(len(length), width)
    out = np.zeros((len(length), width), dtype=flat.dtype)
    out[np.arange(width) < length[:, None]] = flat
    return out


# ---------------------------------------------------------------- packing


def _tiled(rows: np.ndarray, vectors: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """``rows`` in an order that puts near vectors into the same leaf: sorted by one coordinate, cut into slabs, each tiled by the next."""
    leaves = -(-len(rows) // LEAF)
    rows = rows[np.argsort(vectors[rows, spread[0]], kind="stable")] if len(spread) else rows
    if leaves <= 1 or len(spread) <= 1:
        return rows
    size = LEAF * int(np.ceil(leaves / np.ceil(leaves ** (1 / min(len(spread), 3)))))
    return np.concatenate([_tiled(rows[at : at + size], vectors, spread[1:]) for at in range(0, len(rows), size)])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the rows of each slab in the order of their leaves, label by label."""
    held, count = [], 0

    def tiled() -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held)
        vectors, labels = _matrix(table["vector"]), table["label"].to_numpy()
        spread = np.argsort(-vectors.astype(np.float64).std(axis=0), kind="stable")[:8]
        parts = [_tiled(np.flatnonzero(labels == label), vectors, spread) for label in np.unique(labels)]
        leaf = np.concatenate([np.arange(len(part)) // LEAF for part in parts]).astype(np.int32)
        yield from table.take(pa.array(np.concatenate(parts))).append_column("leaf", pa.array(leaf)).to_batches()

    for batch in batches:
        held, count = [*held, batch], count + batch.num_rows
        if count >= SLAB:
            yield from tiled()
            held, count = [], 0
    if count:
        yield from tiled()


def packed(df: DataFrame, key: str, label: str, vector: str) -> DataFrame:
    """(id, label, vector, leaf) of the rows that take part, written leaf by leaf; vectors are whole numbers."""
    value = lambda x: x.cast("double")
    sound = F.forall(df[vector], lambda x: x.isNotNull() & ~F.isnan(value(x)) & (F.abs(value(x)) < float("inf")))
    rows = df.where(df[key].isNotNull() & df[label].isNotNull() & df[vector].isNotNull() & F.coalesce(sound, F.lit(False)))
    whole = F.transform(df[vector], lambda x: F.floor(value(x) * SCALE))
    rows = rows.select(df[key].cast("long").alias("id"), df[label].cast("long").alias("label"), whole.alias("vector"))
    # The id keeps a label or vector with very many rows from falling to one task.
    near = ["label", F.get("vector", F.lit(0)), "id"]
    return saved(rows.repartitionByRange(*near).sortWithinPartitions(*near).mapInArrow(_pack, _LEAVES), "vector-leaves")


# ---------------------------------------------------------------- search


class First:
    """The first ``k`` rows of each slot: higher scores first, then smaller ids."""

    def __init__(self, least: np.ndarray, k: int) -> None:
        self.score = np.repeat(least[:, None], k, axis=1)
        self.id = np.full(self.score.shape, _NONE.max)
        self.k = k

    def beats(self, slot: np.ndarray, score: np.ndarray, ids: np.ndarray) -> np.ndarray:
        last, last_id = self.score[slot, -1], self.id[slot, -1]
        return (score > last) | ((score == last) & (ids < last_id))

    def add(self, slot: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        new = self.beats(slot, score, ids)
        slot, score, ids = slot[new], score[new], ids[new]
        if not len(slot):
            return
        changed = np.unique(slot)
        slot = np.concatenate([np.repeat(changed, self.k), slot])
        score = np.concatenate([self.score[changed].ravel(), score])
        ids = np.concatenate([self.id[changed].ravel(), ids])
        order = np.lexsort((ids, -score, slot))
        slot, score, ids = slot[order], score[order], ids[order]
        rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
        keep = rank < self.k
        self.score[slot[keep], rank[keep]], self.id[slot[keep], rank[keep]] = score[keep], ids[keep]

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        slot, rank = np.nonzero(self.id != _NONE.max)
        return slot, self.id[slot, rank], self.score[slot, rank]


@dataclass
class Anchors:
    """A block of anchors; with ``low`` and ``high`` (one column for each positive) also their score windows."""

    id: np.ndarray
    label: np.ndarray
    vector: np.ndarray
    low: np.ndarray | None = None
    high: np.ndarray | None = None


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, in the fastest type that holds every partial sum."""
    norm = np.sqrt((a.astype(np.float64) ** 2).sum(axis=1).max(initial=0) * (b.astype(np.float64) ** 2).sum(axis=1).max(initial=0))
    kind = np.float32 if norm < 2**23 else np.float64 if norm < 2**52 else np.int64
    return a.astype(kind) @ b.astype(kind).T


def _bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest product of each anchor with a row in each box."""
    up, down = np.maximum(anchors, 0).astype(np.float64), np.minimum(anchors, 0).astype(np.float64)
    least, most = up @ low.T + down @ high.T, up @ high.T + down @ low.T
    slack = 1e-9 * (np.abs(least) + np.abs(most))
    return least - slack, most + slack


def _search(anchors: Anchors, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The first ``k`` rows of each anchor with its own label, or in each of its windows with another one."""
    positives = anchors.low is None
    windows = 1 if positives else anchors.low.shape[1]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.full((len(anchors.id), 1), _NONE.min + 1) if positives else anchors.low
        best = First(least.ravel(), k)
        top = np.full(len(anchors.id), _NONE.max) if positives else anchors.high.max(axis=1)
        needed = lambda rows: best.score[:, -1].reshape(-1, windows)[rows].min(axis=1)

        def visit(ids: np.ndarray, label: int, vectors: np.ndarray, rows: np.ndarray) -> None:
            scores = _products(anchors.vector[rows], vectors)
            fits = (scores >= needed(rows).astype(scores.dtype)[:, None]) & (scores <= top[rows].astype(scores.dtype)[:, None])
            if positives:
                fits &= anchors.id[rows, None] != ids
                if len(ids) > k:  # a row below the leaf's own first k can't count
                    fits &= scores >= np.partition(np.where(fits, scores, scores.min()), -k, axis=1)[:, -k, None]
            row, at = np.nonzero(fits)
            score, row, ids = scores[row, at].astype(np.int64), rows[row], ids[at]
            for window in range(windows):
                inside = slice(None) if positives else score <= anchors.high[row, window]
                best.add(row[inside] * windows + window, score[inside], ids[inside])

        for batch in batches:
            ids, labels, leaves = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1, 3))
            vectors = _matrix(batch.column(2), anchors.vector.shape[1])
            cuts = np.flatnonzero(np.diff(labels, prepend=labels[:1] - 1))
            for begin, end in zip(cuts, [*cuts[1:], len(ids)], strict=True):
                rows = np.flatnonzero((anchors.label == labels[begin]) == positives)
                starts = begin + np.flatnonzero(np.diff(leaves[begin:end], prepend=-1))
                low, high = (f.reduceat(vectors[:end], starts, axis=0) for f in (np.minimum, np.maximum))
                under, over = _bounds(anchors.vector[rows], low.min(axis=0)[None], high.max(axis=0)[None])
                rows = rows[(over[:, 0] >= needed(rows)) & (under[:, 0] <= top[rows])]
                if not len(rows):
                    continue
                under, over = _bounds(anchors.vector[rows], low, high)
                for leaf in np.argsort(-over.max(axis=0), kind="stable"):
                    open_rows = (over[:, leaf] >= needed(rows)) & (under[:, leaf] <= top[rows])
                    if open_rows.any():
                        held = slice(starts[leaf], starts[leaf + 1] if leaf + 1 < len(starts) else end)
                        visit(ids[held], labels[begin], vectors[held], rows[open_rows])
        slot, ids, score = best.found()
        yield pa.RecordBatch.from_arrays([pa.array(slot // windows), pa.array((slot % windows).astype(np.int32)), pa.array(ids), pa.array(score)], ["query", "slot", "id", "score"])

    return search


def _hundredths(score: np.ndarray, n: int) -> np.ndarray:
    """``n`` hundredths of each score, rounded down, without leaving 64 bits on the way."""
    return score // 100 * n + score % 100 * n // 100


def _first(leaves: DataFrame, anchors: Anchors, k: int) -> DataFrame:
    """(query, slot, id, score, rank) of the first ``k`` rows that any task found."""
    order = Window.partitionBy("query", "slot").orderBy(F.desc("score"), "id")
    found = leaves.mapInArrow(_search(anchors, k), _FOUND)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(
    df: DataFrame, key: str, label: str, vector: str, is_anchor: Callable[[Column], Column], positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``is_anchor`` tells from an id whether it is an anchor's. For each of an anchor's first
    ``positives`` other rows with its label, the first ``negatives`` rows with another label
    are returned that score ``least`` to ``most`` hundredths of the positive's score.
    """
    spark = df.sparkSession
    leaves = packed(df, key, label, vector)
    chosen = leaves.where(is_anchor(F.col("id")))
    blocks = max(1, -(-chosen.count() // ANCHORS))
    chosen = saved(chosen.repartition(blocks), "anchors", maxRecordsPerFile=str(ANCHORS))
    width = leaves.agg(F.max(F.size("vector"))).first()[0] or 0
    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    out = []
    for path in sorted(chosen.inputFiles()):
        block = spark.read.schema(chosen.schema).parquet(path).toArrow()
        anchors = Anchors(block["id"].to_numpy(), block["label"].to_numpy(), _matrix(block["vector"], width))
        near = _first(leaves, anchors, positives).toArrow()
        query, rank = near["query"].to_numpy(), near["rank"].to_numpy() - 1
        score, ids = (np.zeros((len(anchors.id), positives), dtype=np.int64) for _ in range(2))
        score[query, rank], ids[query, rank] = near["score"].to_numpy(), near["id"].to_numpy()
        filled = np.zeros(score.shape, dtype=bool)
        filled[query, rank] = True
        # 100 * score lies between the two products; a window without a positive is empty.
        anchors.low = np.where(filled, -_hundredths(-score, least), _NONE.max)
        anchors.high = np.where(filled, _hundredths(score, most), _NONE.min)
        pairs = pa.table({"query": np.arange(score.size) // positives, "slot": (np.arange(score.size) % positives).astype(np.int32), "anchor_id": np.repeat(anchors.id, positives), "positive_id": ids.ravel(), "positive_score": score.ravel()})
        found = _first(leaves, anchors, negatives).withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
        out.append(saved(found.join(spark.createDataFrame(pairs), ["query", "slot"]).select(*names), "hard-negatives"))
    if not out:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return spark.read.schema(out[0].schema).parquet(*(path for part in out for path in part.inputFiles()))
