"""Exact grouping of near-duplicate documents by the Jaccard distance of their word shingles.

The distance ``1 - |x & y| / |x | y|`` is a metric, and documents link within
``1 - similarity``. The join narrows the pairs in regions:

1. Pivots of the first level are single shingles, in one order for the whole
   corpus that puts frequent ones last. A document belongs to the region of its first
   shingle; the distance bound limits how far down its own list the first shingle of a
   linked document can stand, so the document is copied to just those regions. (Documents
   as pivots of this level would not part the corpus: nearly all distances are 1.)
2. In each region one document is the pivot. Each document is compared with the pivot of
   most of its regions. By the triangle inequality, documents whose distances to a pivot
   differ by more than the bound cannot link. Only regions that still hold several groups
   go on, pivots included. The larger ones are gone through again with another pivot, a
   central document of their largest group, as long as that finds many links.
3. What is left is compared directly, in blocks of a bounded size: a large region is
   spread over many tasks, and just the pairs that can link leave them.

Before shingle sets are compared, a sketch of 256 shingle counts bounds the
distance from below, and for large sets a finer one does, whose counts grow in number
with the set: in few counts, the differences of large sets cancel out. Pairs that are
dropped can't link, so the groups are exact.

Texts split at ASCII white space, without regard to the case of A-Z. A text with
fewer words than a shingle is one shingle. Null, empty and blank texts have no
shingles and link with nothing. Documents with equal sets are one node, so exact
copies are never compared. Sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import words as W
from orderlake.llm.components import components
from orderlake.llm.tables import key_filter, may_hold, most_frequent, read, saved, spare_name

SHINGLE = 5
PERCENT = 80
#: Text in work at a time; a task takes about 50 times as much memory for it.
TEXT_BYTES = 1 << 19
#: Shingles that are put last, the most frequent first; only the order depends on them, not the result.
FREQUENT = 1 << 18
#: Shingles among which one must be found several times to count as frequent.
COUNTED = 300_000
#: Regions with more open documents get further pivots, one after another, before they are compared directly.
SMALL_REGION = 256
PIVOTS = 8
#: Documents of a region in one block; a task compares two blocks at a time.
BLOCK = 1024
SKETCH = 256
#: Shingles a count in the finer sketch of a large set, at most.
PER_COUNT = 4


def _frequent_shingles(docs: DataFrame, text: str, size: int) -> np.ndarray:
    """The most frequent shingles of the corpus, the rarest of them first."""

    def often(shingles: list[np.ndarray]) -> pa.RecordBatch:
        keys, n = np.unique(np.concatenate(shingles), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(keys[n > 3].view(np.int64)), pa.array(n[n > 3])], ["key", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.empty(0, np.uint64)]
            for block in W.blocks(batch.column(0), W.SPACED, TEXT_BYTES):
                held.append(W.windows(block.hashes, size))
                if sum(map(len, held)) >= COUNTED:
                    yield often(held)
                    held = held[:1]
            yield often(held)

    found = saved(docs.select(text).mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), "shingle-counts")
    top = most_frequent(found, FREQUENT).toArrow()
    keys, n = top["key"].to_numpy(), top["n"].to_numpy()
    return keys[np.lexsort((keys, n))].view(np.uint64)


def _in_order(shingles: np.ndarray, frequent: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """A document's shingles in the corpus order; ``frequent`` is sorted, ``rank`` has the places."""
    if not len(frequent):
        return shingles
    at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
    known = frequent[at] == shingles
    last = np.flatnonzero(known)
    return np.concatenate([shingles[~known], shingles[last[np.argsort(rank[at[last]])]]])


def _node(shingles: np.ndarray) -> int:
    """One number for a whole set."""
    return int(W.mix(np.array([shingles.sum(dtype=np.uint64) + np.uint64(len(shingles))]))[0].view(np.int64)) if len(shingles) else 0


def _sketch(shingles: np.ndarray, size: int = SKETCH) -> bytes:
    """Shingle counts by hash; their differences never exceed those of the sets."""
    counts = np.bincount((shingles & np.uint64(size - 1)).astype(np.int64), minlength=size)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def _fine_sketch(shingles: np.ndarray) -> bytes | None:
    """A sketch that grows with the set, by powers of two; none if the usual one is as fine."""
    size = SKETCH
    while size * PER_COUNT < len(shingles):
        size *= 2
    return _sketch(shingles, size) if size > SKETCH else None


def _documents(docs: DataFrame, doc_id: str, text: str, size: int) -> DataFrame:
    """(id, row, key, node, n, sketch, fine) of every document; ``row`` and ``key`` are hashes of its text and of id and text."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(_node(s), len(s), _sketch(s), _fine_sketch(s)) for b in W.blocks(batch.column(1), W.SPACED, TEXT_BYTES) for s in W.shingle_sets(b, size)]
            nodes, n, sketches, fine = zip(*sets, strict=True) if sets else ((), (), (), ())
            found = [pa.array(nodes, pa.int64()), pa.array(n, pa.int64()), pa.array(sketches, pa.binary()), pa.array(fine, pa.binary())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:1], *batch.columns[2:], *found], ["id", "row", "key", "node", "n", "sketch", "fine"])

    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("id"), text, F.xxhash64(text).alias("row"), F.xxhash64(doc_id, text).alias("key"))
    return rows.mapInArrow(describe, f"id {kind}, row long, key long, node long, n long, sketch binary, fine binary")


def _regions(docs: DataFrame, text: str, size: int, percent: int) -> DataFrame:
    """(key, node, pivot) of every first-level region that different documents share."""
    context = docs.sparkSession.sparkContext
    order = _frequent_shingles(docs, text, size)
    by_hash = np.argsort(order)
    ranks = context.broadcast((order[by_hash], by_hash))

    def keyed(shared=None) -> DataFrame:
        def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in W.blocks(batch.column(0), W.SPACED, TEXT_BYTES):
                    found = {}
                    for shingles in W.shingle_sets(block, size):
                        node, n = _node(shingles), len(shingles)
                        if n and node not in found:
                            first = _in_order(shingles, *ranks.value)[: n - -(-percent * n // 100) + 1]
                            found[node] = first if shared is None else first[may_hold(shared.value, first)]
                    if found:
                        nodes = np.repeat(np.array([*found], dtype=np.int64), [len(x) for x in found.values()])
                        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([*found.values()]).view(np.int64)), pa.array(nodes)], ["key", "node"])

        return docs.select(text).mapInArrow(keys, "key long, node long")

    regions = keyed().groupBy("key").agg(F.min("node").alias("pivot"), F.max("node").alias("last")).where("pivot != last")
    regions = saved(regions.select("key", "pivot"), "pivots")
    return keyed(context.broadcast(key_filter(regions))).distinct().join(regions, "key")


def _may_link(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sizes and sketches allow the similarity; ``a`` and ``b`` have a sketch in each row."""
    total = n_a + n_b
    apart = np.abs(a.astype(np.int16) - b).sum(axis=1, dtype=np.int64)
    # With d items in just one of the sets, the similarity is (total - d) / (total + d).
    return 100 * (total - apart) >= percent * (total + apart)


def _sketches(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8).reshape(-1, SKETCH)


def _may_link_finely(a: pa.Scalar, b: pa.Scalar, total: int, percent: int) -> bool:
    """The same for two sketches of large sets; the longer one is folded to the length of the other."""
    if not (a.is_valid and b.is_valid):
        return True
    a, b = (np.frombuffer(x.as_buffer(), dtype=np.uint8) for x in (a, b))
    size = min(len(a), len(b))
    a, b = (x.reshape(-1, size).sum(axis=0, dtype=np.int64) for x in (a, b))
    apart = int(np.abs(a - b).sum())
    return 100 * (total - apart) >= percent * (total + apart)


def _plausible(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that their sketches don't rule out."""
    ends = pairs.select(F.col("a").alias("key")).union(pairs.select("b"))
    chosen = pairs.sparkSession.sparkContext.broadcast(key_filter(ends))

    def in_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_hold(chosen.value, batch.column(0).to_numpy())))

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                a, b, n_a, n_b, s_a, s_b, fine_a, fine_b = batch.columns
                n_a, n_b = n_a.to_numpy(), n_b.to_numpy()
                keep = _may_link(_sketches(s_a), _sketches(s_b), n_a, n_b, percent)
                for i in np.flatnonzero(keep):
                    keep[i] = _may_link_finely(fine_a[i], fine_b[i], int(n_a[i] + n_b[i]), percent)
                yield batch.select(["a", "b"]).filter(pa.array(keep))

    some = nodes.select("node", "n", "sketch", "fine").mapInArrow(in_pairs, "node long, n long, sketch binary, fine binary")
    left, right = (some.select(F.col("node").alias(x), *(F.col(c).alias(f"{c}_{x}") for c in ("n", "sketch", "fine"))) for x in "ab")
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "n_a", "n_b", "sketch_a", "sketch_b", "fine_a", "fine_b")
    return both.mapInArrow(test, "a long, b long")


def _distances(pairs: DataFrame, docs: DataFrame, known: DataFrame, doc_id: str, text: str, size: int) -> DataFrame:
    """(a, b, shared, total) of each pair, from the documents' whole shingle sets."""
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    one_of_each = known.join(wanted, "node").groupBy("node").agg(F.min("key").alias("key"))
    chosen = docs.sparkSession.sparkContext.broadcast(key_filter(one_of_each))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_hold(chosen.value, batch.column(0).to_numpy())))
            for block in W.blocks(batch.column(1), W.SPACED, TEXT_BYTES):
                found = {_node(s): s.tobytes() for s in W.shingle_sets(block, size)}
                yield pa.RecordBatch.from_arrays([pa.array([*found], pa.int64()), pa.array([*found.values()], pa.binary())], ["node", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared, total = [], []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y))
                shared.append(len(np.intersect1d(x, y, assume_unique=True)))
                total.append(len(x) + len(y) - shared[-1])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(shared, pa.int64()), pa.array(total, pa.int64())], ["a", "b", "shared", "total"])

    found = docs.select(F.xxhash64(doc_id, text).alias("key"), text).mapInArrow(sets, "node long, shingles binary")
    sized = saved(found.join(wanted, "node", "left_semi").dropDuplicates(["node"]), "shingles")
    left, right = (sized.select(F.col("node").alias(x), F.col("shingles").alias(f"s_{x}")) for x in "ab")
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "s_a", "s_b")
    return both.mapInArrow(compare, "a long, b long, shared long, total long")


def _neighbours(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs of two blocks that can link and aren't connected yet; rows come sorted by ``key``, one for each two blocks."""
    rest: pa.Table | None = None

    def pairs(table: pa.Table) -> Iterator[pa.RecordBatch]:
        key, node, root, n = (table.column(c).to_numpy() for c in ("key", "node", "root", "n"))
        far, sketch = table.column("far").to_numpy(), _sketches(table.column("sketch"))
        block, other = table.column("block").to_numpy(), table.column("other").to_numpy()
        i = np.arange(len(key))
        for step in range(1, len(key)):
            i = i[i < len(key) - step]
            i = i[key[i] == key[i + step]]
            if not len(i):
                break
            # The windows of the triangle inequality around the region's pivot.
            a = i[(root[i] != root[i + step]) & (other[i] == block[i + step]) & ~(np.abs(far[i] - far[i + step]) * 100 > 100 - percent + 1e-6)]
            a = a[_may_link(sketch[a], sketch[a + step], n[a], n[a + step], percent)]
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[a + step])], ["a", "b"])

    for batch in batches:
        table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
        if len(table):
            keys = table.column("key").to_numpy()
            whole = int(np.searchsorted(keys, keys[-1]))
            yield from pairs(table.slice(0, whole))
            rest = table.slice(whole)
    if rest is not None:
        yield from pairs(rest)


def _window(a: str, b: str, percent: int) -> F.Column:
    """The triangle inequality: linked documents lie about as far from any pivot; null is an unknown distance."""
    return F.coalesce(F.abs(F.col(a) - F.col(b)) * 100 <= 100 - percent + 1e-6, F.lit(True))


def _apart(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """The pairs (a, b) that no chain of links connects."""
    roots = components(links)
    for x in "ab":
        pairs = pairs.join(roots.select(F.col("node").alias(x), F.col("root").alias(f"root_{x}")), x, "left")
    return pairs.where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b")


def _open_rows(rows: DataFrame, links: DataFrame) -> DataFrame:
    """The rows of regions that still hold documents of several groups, with each row's group and the region's size."""
    rows = rows.join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    regions = rows.groupBy("key").agg(F.count("*").alias("members"), F.min("root").alias("r0"), F.max("root").alias("r1"))
    return saved(rows.join(regions.where("r0 != r1"), "key").select(*rows.columns, "members"), "open")


def _pivots(rows: DataFrame, former: DataFrame | None) -> DataFrame:
    """A document of each region's largest group that wasn't its pivot before.

    It is the one in most regions: shingles of its own give a document no region, so it differs least from the others.
    """
    spread = rows.groupBy("node").agg(F.count("*").alias("spread"))
    fresh = rows if former is None else rows.join(former.select("key", F.col("pivot").alias("node")), ["key", "node"], "left_anti")
    groups = fresh.join(spread, "node").groupBy("key", "root").agg(F.count("*").alias("size"), F.max(F.struct("spread", "node", "far")).alias("pivot"))
    chosen = groups.groupBy("key").agg(F.max(F.struct("size", "pivot", "root")).alias("p"))
    return chosen.select("key", F.col("p.pivot.node").alias("pivot"), F.col("p.root").alias("root_p"), F.col("p.pivot.far").alias("far_p"))


def _one_each(shared: DataFrame) -> DataFrame:
    """(a, b): each document and the pivot of most of its regions; near copies share most of theirs."""
    counts = shared.groupBy("node", "pivot").agg(F.count("*").alias("regions"))
    return counts.groupBy(F.col("node").alias("a")).agg(F.max_by("pivot", F.struct("regions", "pivot")).alias("b"))


def _in_blocks(rows: DataFrame) -> DataFrame:
    """The rows of each region once for every two of its blocks, sorted by these."""
    blocks = F.ceil(F.col("members") / BLOCK)
    rows = rows.withColumn("block", F.pmod(F.xxhash64("node"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    key = F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("key")
    rows = rows.select(key, "node", "root", "n", F.coalesce("far", F.lit(float("nan"))).alias("far"), "block", "other", "sketch")
    return rows.repartition("key").sortWithinPartitions("key")


def _groups(docs: DataFrame, known: DataFrame, doc_id: str, text: str, size: int, percent: int) -> DataFrame:
    """(node, root) of all nodes that are connected with a smaller one."""
    nodes = saved(known.where("n > 0").groupBy("node").agg(*(F.first(c).alias(c) for c in ("n", "sketch", "fine"))), "nodes")

    def linked(pairs: DataFrame) -> DataFrame:
        return _distances(saved(_plausible(saved(pairs, "candidates"), nodes, percent), "pairs"), docs, known, doc_id, text, size)

    rows = saved(_regions(docs, text, size, percent), "regions")
    stars = _one_each(rows.where("node != pivot"))
    measured = saved(linked(stars), "distances")
    is_linked = f"100 * shared >= {percent} * total"
    links = measured.where(is_linked).select("a", "b")
    far = measured.select(F.col("a").alias("node"), F.col("b").alias("pivot"), (1 - F.col("shared") / F.col("total")).alias("far"))
    # A pivot stays in its region, at no distance, as it may link with documents that were compared with other pivots.
    rows = rows.join(far, ["node", "pivot"], "left").select("key", "node", F.when(F.col("node") == F.col("pivot"), 0.0).otherwise(F.col("far")).alias("far"))
    rows = _open_rows(rows, links)
    former = None
    for _ in range(PIVOTS):
        large = rows.where(f"members > {SMALL_REGION}")
        if large.isEmpty():
            break
        pivots = saved(_pivots(large, former), "pivots")
        former = pivots if former is None else former.union(pivots)
        stars = _one_each(large.join(pivots, "key").where("root != root_p").where(_window("far", "far_p", percent)))
        more = saved(linked(stars).where(is_linked).select("a", "b"), "links")
        links = links.union(more)
        if more.count() < SMALL_REGION:
            break
        rows = _open_rows(rows.select("key", "node", "far"), links)
    close = _in_blocks(rows.join(nodes.drop("fine"), "node")).mapInArrow(lambda b: _neighbours(b, percent), "a long, b long")
    return components(links.union(linked(close.distinct()).where(is_linked).select("a", "b")))


def group_near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = SHINGLE, percent: int = PERCENT
) -> DataFrame:
    """(id, row, n_shingles, component_id) of each document; ``row`` is a hash of its text.

    ``component_id`` is the least id that links reach from the document. A document
    without shingles has its own id. Repeated rows come back as often as they came.
    """
    known = saved(_documents(docs, doc_id, text, size), "documents")
    rooted = known.drop("sketch", "fine").join(_groups(docs, known, doc_id, text, size, percent), "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = rooted.where("n > 0").groupBy("root").agg(F.min("id").alias("least"))
    return rooted.join(least, "root", "left").select(
        "id", "row", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("id")).alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` without near duplicates: of each group, the document with the least id stays.

    Of rows with that same id, the one whose text has the least hash stays; rows
    that are equal in both stay once. Documents without shingles all stay.
    """
    grouped = group_near_duplicates(docs, doc_id, text, **options).where("n_shingles > 0")
    rows = saved(grouped.groupBy("component_id", "id", "row").agg(F.count("*").alias("copies")), "groups")
    first = rows.groupBy("component_id").agg(F.min(F.struct("id", "row")).alias("first"))
    key, of_id, of_row, stays = (spare_name(docs, name) for name in ("key", "of_id", "of_row", "stays"))
    is_first = F.struct("id", "row") == F.col("first")
    marked = rows.join(first, rows["component_id"].eqNullSafe(first["component_id"])).where((F.col("copies") > 1) | ~is_first)
    marked = marked.select(F.col("id").alias(of_id), F.col("row").alias(of_row), is_first.alias(stays))
    keyed = docs.withColumn(key, F.xxhash64(text))
    joined = keyed.join(marked, keyed[doc_id].eqNullSafe(marked[of_id]) & (keyed[key] == marked[of_row]), "left")
    repeated = joined.where(F.col(stays)).dropDuplicates([of_id, of_row])
    return joined.where(F.col(stays).isNull()).union(repeated).select(*docs.columns)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's number of shingles and its group of near duplicates."""
    found = group_near_duplicates(read(spark, sf_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")
