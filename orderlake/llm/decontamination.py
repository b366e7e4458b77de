"""Finding and removing evaluation items that leaked into training documents.

The items' word windows form a hash set that every task gets as a broadcast.
Each document's own windows are looked up in it and every hit is verified on the
words themselves. The set is bounded: items beyond the bound are taken in further
passes over the documents.

A text's words are its runs of letters, digits and non-ASCII characters, without
regard to the case of A-Z. A window is ``size`` neighbouring words of an item; a
shorter item is one window. Null and empty texts have no words and no hits,
items without words match nothing, and repeated items count once per id.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.llm import words as W
from orderlake.llm.tables import read, saved, spare_name, with_fields

WINDOW = 13
#: Characters of item text whose windows one broadcast may hold, about 40 bytes a character.
MAX_ITEM_CHARS = 4_000_000
#: Text that is searched at once, which bounds the memory of the working arrays.
TEXT_BYTES = 1 << 19
FOUND = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("runs", T.ArrayType(T.LongType())),  # first word and end of each hit run, in turn
        T.StructField("cuts", T.ArrayType(T.LongType())),  # the same runs as UTF-8 byte offsets
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)


class ItemWindows:
    """Hashes of all items' windows by window length, with the words and item ids behind each."""

    def __init__(self, items: Iterable[tuple[str, str]], size: int) -> None:
        found: dict[int, dict[int, tuple[bytes, set[str]]]] = defaultdict(dict)
        for item_id, text in items:
            for block in W.blocks(pa.array([text]), W.ALNUM):
                length = min(size, len(block.hashes))
                for at, key in enumerate(W.windows(block.hashes, length).tolist() if length else ()):
                    found[length].setdefault(key, (_words(block, at, at + length), set()))[1].add(item_id)
        self.by_length = {n: (np.array(sorted(known), dtype=np.uint64), known) for n, known in found.items()}
        self.filters = {n: self._filter(keys) for n, (keys, _) in self.by_length.items()}

    @staticmethod
    def _filter(keys: np.ndarray) -> np.ndarray:
        bits = np.zeros(1 << 22, dtype=bool)
        bits[keys >> np.uint64(42)] = True
        return bits

    def hits(self, block: W.Block) -> Iterator[tuple[int, int, set[str]]]:
        """First word, end and item ids of each window of ``block`` that an item holds."""
        for length, (keys, known) in self.by_length.items():
            every = W.windows(block.hashes, length)
            maybe = np.flatnonzero(self.filters[length][every >> np.uint64(42)])
            maybe = maybe[np.isin(every[maybe], keys)]
            doc_end = block.word_at[np.searchsorted(block.word_at, maybe, side="right")]
            for at in maybe[maybe + length <= doc_end].tolist():
                words, item_ids = known[int(every[at])]
                if words == _words(block, at, at + length):
                    yield at, at + length, item_ids


def _words(block: W.Block, begin: int, end: int) -> bytes:
    return b" ".join(
        block.data[i:j].tobytes().lower() for i, j in zip(block.begins[begin:end], block.ends[begin:end], strict=True)
    )


def _merge(runs: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Join overlapping and touching runs of (first word, end, first byte, end)."""
    out: list[tuple[int, int, int, int]] = []
    for run in sorted(runs):
        if out and run[0] <= out[-1][1]:
            last = out.pop()
            run = (last[0], max(last[1], run[1]), last[2], max(last[3], run[3]))
        out.append(run)
    return out


def _scan(windows: ItemWindows, texts: pa.Array, before: list[dict | None]) -> list[dict]:
    """What each text shares with the items, joined with what earlier passes found."""
    out: list[dict] = []
    for block in W.blocks(texts, W.ALNUM, TEXT_BYTES):
        runs, items = defaultdict(list), defaultdict(set)
        for begin, end, item_ids in windows.hits(block):
            doc = int(np.searchsorted(block.word_at, begin, side="right")) - 1
            base, byte = int(block.word_at[doc]), int(block.doc_at[doc])
            runs[doc].append((begin - base, end - base, int(block.begins[begin]) - byte, int(block.ends[end - 1]) - byte))
            items[doc] |= item_ids
        for doc in range(len(block)):
            if old := before[block.first + doc]:
                runs[doc] += zip(old["runs"][::2], old["runs"][1::2], old["cuts"][::2], old["cuts"][1::2], strict=True)
                items[doc] |= set(old["items"])
            merged = _merge(runs[doc])
            out.append(
                {
                    "n_words": int(block.word_at[doc + 1] - block.word_at[doc]),
                    "runs": [x for run in merged for x in run[:2]],
                    "cuts": [x for run in merged for x in run[2:]],
                    "items": sorted(items[doc]),
                }
            )
    return out


def _pass(docs: DataFrame, items: DataFrame, text: str, found: str, size: int) -> DataFrame:
    windows = docs.sparkSession.sparkContext.broadcast(ItemWindows([tuple(r) for r in items.collect()], size))
    later = found in docs.columns
    schema = docs.schema if later else with_fields(docs, (found, FOUND))
    kind = pa.struct(
        [("n_words", pa.int64()), ("runs", pa.list_(pa.int64())), ("cuts", pa.list_(pa.int64())), ("items", pa.list_(pa.string()))]
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text))
            before = batch.column(batch.schema.get_field_index(found)).to_pylist() if later else [None] * len(texts)
            result = pa.array(_scan(windows.value, texts, before), type=kind)
            columns = [*(c for c, name in zip(batch.columns, batch.schema.names, strict=True) if name != found), result]
            yield pa.RecordBatch.from_arrays(columns, names=[*(n for n in batch.schema.names if n != found), found])

    return docs.mapInArrow(scan, schema)


def find_items(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    found: str = "found",
    size: int = WINDOW,
    max_item_chars: int = MAX_ITEM_CHARS,
) -> DataFrame:
    """All of ``docs`` with a column ``found``: word count, hit runs and the ids of the items behind them.

    It replaces a column of that name.
    """
    docs = docs.drop(found)
    items = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")), F.col(item_text)).where(
        F.col(item_text).isNotNull()
    )
    chars = items.agg(F.sum(F.length(item_text))).first()[0] or 0
    passes = -(-chars // max_item_chars) or 1
    for part in range(passes):
        share = items.where(F.pmod(F.xxhash64(item_text), F.lit(passes)) == part) if passes > 1 else items
        docs = _pass(docs if part == 0 else saved(docs, "scanned"), share, text, found, size)
    return docs


def n_hit(found: str = "found") -> F.Column:
    """Number of a document's words that lie in some item's window."""
    runs = F.col(f"{found}.runs")
    return F.aggregate(
        F.transform(runs, lambda x, i: F.when(i % 2 == 1, x).otherwise(-x)), F.lit(0).cast("long"), lambda a, b: a + b
    )


def is_contaminated(found: str = "found") -> F.Column:
    """True if a twentieth of the words or more come from items."""
    return (n_hit(found) > 0) & (n_hit(found) * 20 >= F.col(f"{found}.n_words"))


def remove_spans(docs: DataFrame, text: str = "text", found: str = "found") -> DataFrame:
    """``docs`` with the hit runs cut out of their texts."""

    @F.pandas_udf(T.StringType())
    def cut(texts, runs):
        return texts.combine(runs, lambda t, r: None if t is None else _without(t, r))

    return docs.withColumn(text, F.when(F.size(f"{found}.cuts") > 0, cut(text, f"{found}.cuts")).otherwise(F.col(text)))


def _without(text: str, cuts: Iterable[int]) -> str:
    data = text.encode()
    edges = [0, *map(int, cuts), len(data)]
    return b"".join(data[i:j] for i, j in zip(edges[::2], edges[1::2], strict=True)).decode()


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The documents of which less than a twentieth comes from items, unchanged."""
    found = spare_name(docs, "found")
    return find_items(docs, items, found=found, **options).where(~is_contaminated(found)).drop(found)


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, which items, and whether that is too much."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    found = find_items(docs, read(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id",
        "found.n_words",
        n_hit().alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
        F.col("found.items").alias("item_ids"),
    )
