"""The Merkle manifest against a plain tree built in lists."""

from __future__ import annotations

import hashlib
import random

import pytest

from orderlake.llm import merkle

SCHEMA = "doc_id long, lang string, text string, leaf string"
FIELDS = ["doc_id", "lang", "text"]


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row: tuple) -> str:
    return _digest("".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row[:3]))


def _tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for each node the siblings up to it."""
    at, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for k, i in enumerate(at):
            proofs[k] += nodes[i ^ 1 : (i ^ 1) + 1]
        nodes = [_digest("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
        at = [i // 2 for i in at]
    return nodes[0], proofs


def _expected(rows: list[tuple]) -> dict[int, tuple]:
    groups = {}
    for row in sorted(rows):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = {name: _tree([_leaf(row) for row in groups[name]]) for name in names}
    root, tops = _tree([trees[name][0] for name in names])
    return {
        row[0]: (_leaf(row), trees[name][0], root, _digest("".join(proof + top)))
        for name, top in zip(names, tops, strict=True)
        for row, proof in zip(groups[name], trees[name][1], strict=True)
    }


@pytest.mark.parametrize("height", [2, 8])
def test_tree_matches_plain_lists(spark, monkeypatch, height):
    monkeypatch.setattr(merkle, "HEIGHT", height)
    rng = random.Random(1)
    ids = rng.sample(range(-300, 300), 110) + [2**62, -(2**62), 2**40, 2**40 + 1]
    # "" and null are groups of their own, and "z" has a single row.
    rows = [(i, rng.choice(["en", "en", "en", "", None, "é"]), rng.choice(["some text", "", None, "é" * 30]), "x") for i in ids] + [(999, "z", "t", "x")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    listed = merkle.manifest(docs, "doc_id", "lang", FIELDS)
    found = merkle.verify(docs, listed, "doc_id", "lang", FIELDS).collect()
    assert {r.id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in found} == _expected(rows)
    assert all(r.verified and r.folded_root == r.root for r in found)


def test_changed_new_and_repeated_rows(spark):
    rows = [(i, "en", f"text {i}", "x") for i in range(5)]
    odd = [(None, "en", "no id", "x"), (4, "en", "a second text", "x"), *rows[:1]]
    listed = merkle.manifest(spark.createDataFrame(rows + odd, SCHEMA), "doc_id", "lang", FIELDS)
    assert sorted(r.id for r in listed.collect()) == [0, 1, 2, 3, 4]
    later = [rows[0], rows[0], (1, "en", "changed", "x"), (2, "de", "text 2", "x"), rows[3], (9, "en", "new", "x"), (None, "en", "no id", "x"), rows[4], odd[1]]
    found = merkle.verify(spark.createDataFrame(later, SCHEMA), listed, "doc_id", "lang", FIELDS).collect()
    assert sorted((r.id, r.verified) for r in found if r.id in (0, 1, 2, 3, 9)) == [(0, True), (0, True), (1, False), (2, False), (3, True), (9, False)]
    assert sorted(r.verified for r in found if r.id == 4) == [False, True]
    assert [r.verified for r in found if r.id is None] == [False]


def test_no_rows_and_one_row(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert merkle.manifest(empty, "doc_id", "lang", FIELDS).isEmpty()
    one = merkle.manifest(spark.createDataFrame([(7, None, None, None)], SCHEMA), "doc_id", "lang", FIELDS).first()
    assert one["leaf"] == one["subroot"] == one["root"] == _leaf((7, None, None)) and one["proof"] == []
