"""A manifest of a data set as a Merkle tree: one root for all rows, and a short proof for each.

Rows are leaves. Those of one group (a language, say) form a tree in the order of their
ids, and the groups' roots form the tree above. Where a row stands among its group's is
read off bitmaps of the ids, so rows are never sorted: 64 ids share one word, a directory
holds how many ids come before each word, and the bits before a row's own do the rest.
Nodes then meet in arrays of 256 slots, each of which replaces eight levels of the tree.

Odd input: a null in a field counts as a value of its own. A row without an id can't be
addressed: it is in no manifest and never verified. Of rows that share id and group the
one with the least leaf stands in the tree; only its exact copies are verified. No rows
give an empty manifest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.tables import saved
from orderlake.operators.ranking import global_rank

#: Levels that one array of slots replaces.
HEIGHT = 8
#: Bits of an id: 6 within a word, then those of each level of the directory but the last, which has 19.
DIRECTORY = (20, 19)


def digest(*texts: Column) -> Column:
    return F.sha2(F.concat(*texts), 256)


def leaf(df: DataFrame, fields: list[str]) -> Column:
    """The digest of a row: each field as its length in bytes, a colon and the text, or ``-`` if null."""
    texts = [df[name].cast("string") for name in fields]
    return digest(*(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts))


def _leaves(df: DataFrame, key: str, group: str, fields: list[str]) -> DataFrame:
    """(id, tree, leaf); trees are named so that they sort by group, null first."""
    tree = F.coalesce(F.concat(F.lit("="), df[group].cast("string")), F.lit(""))
    return df.select(df[key].cast("long").alias("id"), tree.alias("tree"), leaf(df, fields).alias("leaf"))


# ---------------------------------------------------------------- places by bitmap


def _with_start(counts: DataFrame, widths: tuple[int, ...]) -> DataFrame:
    """``counts`` (tree, part, n, ...) with ``start``, how many ids of the tree lie in smaller parts, and its ``size``.

    Each level sums at most a million rows in one window, whatever the number of ids.
    """
    if not widths:
        before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        return counts.withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0))).withColumn("size", F.sum("n").over(Window.partitionBy("tree")))
    counts = counts.withColumn("above", F.shiftright("part", widths[0]))
    before = Window.partitionBy("tree", "above").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = counts.groupBy("tree", F.col("above").alias("part")).agg(F.sum("n").alias("n"))
    starts = _with_start(sums, widths[1:]).select("tree", F.col("part").alias("above"), F.col("start").alias("base"), "size")
    inside = counts.withColumn("inside", F.coalesce(F.sum("n").over(before), F.lit(0)))
    return inside.join(starts, ["tree", "above"]).withColumn("start", F.col("base") + F.col("inside")).drop("above", "base", "inside")


def with_places(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``place``, the number of smaller ids in the same tree, and the tree's ``size``."""
    word, bit = F.shiftright("id", 6), F.col("id").bitwiseAND(63).cast("int")
    bits = leaves.groupBy("tree", word.alias("part")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
    words = saved(bits.withColumn("n", F.bit_count("bits").cast("long")), "id-bitmaps")
    smaller = F.col("bits").bitwiseAND(F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), bit)))
    found = leaves.withColumn("part", word).join(_with_start(words, DIRECTORY), ["tree", "part"])
    return found.select("id", "tree", F.col("leaf").alias("node"), "size", (F.col("start") + F.bit_count(smaller)).alias("place"))


# ---------------------------------------------------------------- levels in arrays of slots


def _parents(nodes: Column) -> Column:
    pair = lambda i: digest(F.get(nodes, 2 * i), F.coalesce(F.get(nodes, 2 * i + 1), F.lit("")))
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / 2).cast("int")), pair)


def _blocks(nodes: DataFrame) -> DataFrame:
    """(tree, block, levels) of ``nodes`` (tree, place, node, size): the nodes of a block and their parents, up to one.

    ``size`` is how many nodes the tree has at this height. A tree of one block ends at
    its root; in larger ones each block climbs all levels, alone or not.
    """
    slots = F.array_sort(F.collect_list(F.struct("place", "node"))).alias("slots")
    blocks = nodes.groupBy("tree", F.shiftright("place", HEIGHT).alias("block")).agg(slots, F.max("size").alias("size"))
    climbs = F.when(F.col("size") > 1 << HEIGHT, HEIGHT).otherwise(F.ceil(F.log2(F.col("size").cast("double")))).cast("int")
    steps = F.slice(F.array(*map(F.lit, range(HEIGHT))), F.lit(1), climbs)
    climb = lambda levels, _: F.concat(levels, F.array(_parents(F.element_at(levels, -1))))
    return blocks.select("tree", "block", "size", F.aggregate(steps, F.array(F.col("slots.node")), climb).alias("levels"))


def _siblings(place: str) -> Column:
    """What a node of a block is hashed with, level by level: the other node, if any, and whether it comes first."""
    slot = F.col(place).bitwiseAND((1 << HEIGHT) - 1).cast("int")
    at = lambda i: F.call_function("shiftright", slot, i)
    other = lambda level, i: F.struct(F.get(level, at(i).bitwiseXOR(1)).alias("node"), (at(i).bitwiseAND(1) == 1).alias("first"))
    return F.transform(F.slice("levels", F.lit(1), F.size("levels") - 1), other)


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """The blocks of the leaves, of the blocks' upper nodes, and so on; a tree ends with the tier in which it is one block."""
    tiers, most = [], nodes.agg(F.max("size")).first()[0] or 0
    while True:
        tiers.append(saved(_blocks(nodes), "merkle-blocks"))
        if most <= 1 << HEIGHT:
            return tiers
        most = -(-most >> HEIGHT)
        upper = F.element_at("levels", -1)[0].alias("node")
        nodes = tiers[-1].where(F.col("size") > 1 << HEIGHT).select("tree", F.col("block").alias("place"), upper, F.ceil(F.col("size") / (1 << HEIGHT)).alias("size"))


def _tops(tiers: list[DataFrame]) -> DataFrame:
    """(tree, block, node) of the block at the top of each tree."""
    return reduce(DataFrame.unionByName, [_own_tops(tier) for tier in tiers])


def _own_tops(tier: DataFrame) -> DataFrame:
    return tier.where(F.col("size") <= 1 << HEIGHT).select("tree", "block", F.element_at("levels", -1)[0].alias("node"))


def _with_proofs(nodes: DataFrame, tiers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``nodes`` with ``proof``, and what ``tops`` (tree, rest, ...) says of their trees; ``rest`` ends each proof.

    It is handed down from block to block, so that the nodes of a large tree never meet in one place.
    """
    above = None
    for tier in reversed(tiers):
        ends = _own_tops(tier).drop("node").join(tops, "tree")
        hung = tier.join(ends if above is None else ends.unionByName(above), ["tree", "block"]).drop("size")
        if tier is not tiers[0]:
            slots = hung.withColumn("slot", F.explode(F.sequence(F.lit(0), F.size(F.col("levels")[0]) - 1)))
            slots = slots.withColumn("place", F.shiftleft("block", HEIGHT) + F.col("slot")).withColumn("rest", F.concat(_siblings("place"), "rest"))
            above = slots.withColumn("block", F.col("place")).drop("levels", "slot", "place")
    found = nodes.withColumn("block", F.shiftright("place", HEIGHT)).join(hung, ["tree", "block"])
    return found.withColumn("proof", F.concat(_siblings("place"), "rest")).drop("block", "levels", "rest", "size")


def manifest(df: DataFrame, key: str, group: str, fields: list[str]) -> DataFrame:
    """(id, tree, place, leaf, subroot, root, proof) for each id in ``df`` and group.

    ``proof`` lists what the leaf is hashed with on its way to the root; see ``folded``.
    """
    leaves = _leaves(df, key, group, fields).where("id IS NOT NULL").groupBy("tree", "id").agg(F.min("leaf").alias("leaf"))
    placed = saved(with_places(saved(leaves, "merkle-leaves")), "merkle-places")
    tiers = _tiers(placed)
    subroots = global_rank(_tops(tiers).select("tree", "node"), [F.col("tree")], "rank")
    groups = subroots.select(F.col("tree").alias("name"), F.lit("").alias("tree"), (F.col("rank") - 1).alias("place"), "node")
    groups = groups.withColumn("size", F.lit(groups.count()).cast("long"))
    crown = _tiers(groups)
    none = F.array().cast("array<struct<node: string, first: boolean>>")
    over = _with_proofs(groups, crown, _tops(crown).select("tree", F.col("node").alias("root"), none.alias("rest")))
    over = over.select(F.col("name").alias("tree"), F.col("node").alias("subroot"), "root", F.col("proof").alias("rest"))
    found = _with_proofs(placed, tiers, saved(over, "merkle-roots"))
    return saved(found.select("id", "tree", "place", F.col("node").alias("leaf"), "subroot", "root", "proof"), "merkle-manifest")


# ---------------------------------------------------------------- proofs


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to by ``proof``; of an unchanged row it is the manifest's."""
    up = lambda node, other: F.when(other["first"], digest(other["node"], node)).otherwise(digest(node, F.coalesce(other["node"], F.lit(""))))
    return F.aggregate(proof, leaf, up)


def verify(df: DataFrame, listed: DataFrame, key: str, group: str, fields: list[str]) -> DataFrame:
    """Hold a later copy of the rows against their manifest ``listed``.

    Returns (id, leaf, subroot, root, proof_sha256, folded_root, verified) for each row of
    ``df``: all but the last two are the manifest's, and null for a row that it doesn't list.
    """
    now = _leaves(df, key, group, fields).withColumnRenamed("leaf", "now")
    found = now.join(listed, ["tree", "id"], "left").withColumn("folded_root", folded(F.col("now"), F.col("proof")))
    proof = F.sha2(F.array_join("proof.node", ""), 256).alias("proof_sha256")
    return found.select("id", "leaf", "subroot", "root", proof, "folded_root", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"))
