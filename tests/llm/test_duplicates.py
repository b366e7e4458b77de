"""Near duplicates, repeated lines and benchmark overlap against brute force over small made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from orderlake.llm import decontamination, jaccard_join, line_dedup

SCHEMA = "doc_id long, text string, key string"


def _lower(text):
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


def _texts() -> list[tuple]:
    """Random words with copies of several degrees, and odd rows."""
    rng = random.Random(3)
    word = lambda: rng.choice("abcdefgh") + rng.choice("éxyz") + str(rng.randrange(40))
    base = [[word() for _ in range(rng.choice([3, 20, 60, 200]))] for _ in range(25)]
    texts = []
    for words in base:
        for edits in (0, 0, 1, 2, 5):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = word()
            texts.append("\n".join(" ".join(copy[i : i + 20]) for i in range(0, len(copy), 20)))
    texts += [None, "", " \n ", "One", "one", "a b c d e", "A b c d e"]
    return [(i, text, "x") for i, text in enumerate(texts)]


def test_groups_match_all_pairs(spark):
    docs = _texts()
    sets = {}
    for i, text, _ in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
        sets[i] = {tuple(words[k : k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[r] == r for r in root.values()):
            break
    found = jaccard_join.group_near_duplicates(spark.createDataFrame(docs, SCHEMA).repartition(4)).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), root[i]) for i in sets}
    kept = jaccard_join.keep_one_of_each(spark.createDataFrame(docs + docs[:3], SCHEMA))
    assert kept.columns == ["doc_id", "text", "key"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i in root if root[i] == i)


def test_large_regions_in_many_blocks(spark, monkeypatch):
    """One crowd of near copies, some linked and some not, over several pivots and blocks."""
    monkeypatch.setattr(jaccard_join, "SMALL_REGION", 4)
    monkeypatch.setattr(jaccard_join, "PIVOTS", 2)
    monkeypatch.setattr(jaccard_join, "BLOCK", 8)
    rng = random.Random(5)
    base = [f"w{i}" for i in range(120)]
    docs = []
    for i in range(60):
        copy = list(base)
        for at in rng.sample(range(120), rng.choice([1, 2, 3, 4])):
            copy[at] = f"x{rng.randrange(10**6)}"
        docs.append((i, " ".join(copy), "x"))
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in (text.split() for _, text, _ in docs)]
    root = list(range(60))
    for _ in root:
        for a in range(60):
            for b in range(60):
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    assert 1 < len(set(root)) < 60
    found = jaccard_join.group_near_duplicates(spark.createDataFrame(docs, SCHEMA)).collect()
    assert {r.id: r.component_id for r in found} == dict(enumerate(root))


def test_links_with_a_pivot_of_few_regions(spark):
    """Texts that link with one document and share as many regions with another, which they don't link with."""
    docs, expected = [], {}
    for i in range(0, 1200, 3):
        words = [f"w{i}x{k}" for k in range(9)]
        docs += [(i, " ".join(words), "x"), (i + 1, " ".join(words[:8]), "x"), (i + 2, " ".join(words[4:] + [f"y{i}x{k}" for k in range(9)]), "x")]
        expected |= {i: i, i + 1: i, i + 2: i + 2}  # 4 of 5 shingles, and 1 of 14
    found = jaccard_join.group_near_duplicates(spark.createDataFrame(docs, SCHEMA)).collect()
    assert {r.id: r.component_id for r in found} == expected


def test_large_texts_are_told_apart_by_their_sketches(spark):
    """Whole shingle sets are only moved for large texts that may link."""
    words = [[f"{name}{i}" for i in range(6000)] for name in "ab"]
    near = [*words[0][:5000], *(f"c{i}" for i in range(400)), *words[0][5000:]]
    docs = spark.createDataFrame([(i, " ".join(w), "x") for i, w in enumerate([*words, near])], SCHEMA)
    nodes = jaccard_join._documents(docs, "doc_id", "text", 5).cache()
    node = {r.id: r.node for r in nodes.collect()}
    pairs = spark.createDataFrame([(node[0], node[1]), (node[0], node[2]), (node[1], node[2])], "a long, b long")
    assert [tuple(r) for r in jaccard_join._plausible(pairs, nodes, 80).collect()] == [(node[0], node[2])]
    found = jaccard_join.group_near_duplicates(docs).collect()
    assert {r.id: r.component_id for r in found} == {0: 0, 1: 1, 2: 0}


def test_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert jaccard_join.group_near_duplicates(empty).isEmpty()
    assert line_dedup.without_repeated_lines(empty).isEmpty()


def _near(a: tuple, b: tuple) -> bool:
    a, b = sorted((a, b), key=len)
    if a == b:
        return True
    if len(b) < line_dedup.NEAR_WORDS or len(b) - len(a) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(a == b[:k] + b[k + 1 :] for k in range(len(b)))


def test_repeated_lines_match_all_pairs(spark):
    docs = _texts()
    seen, expected = [], set()
    for i, text, _ in docs:
        for number, line in enumerate((text or "").split("\n")):
            words = tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(line)))
            if len(words) >= line_dedup.MIN_WORDS:
                if any(_near(words, other) for other in seen):
                    expected.add((i, number))
                seen.append(words)
    found = line_dedup.repeated_lines(spark.createDataFrame(docs, SCHEMA).repartition(3)).collect()
    assert {(r["at"]["id"], r["at"]["line"]) for r in found} == expected


def test_lines_are_worked_on_in_small_blocks(spark):
    """Sixteen texts of 100 kB, made up for the test; the words of a few of them are held at a time."""
    docs = spark.createDataFrame([(i, "word " * 20_000) for i in range(16)], "doc_id long, text string").coalesce(1)
    held = lambda lines: (np.arange(len(lines.start)), pa.array(np.full(len(lines.start), len(lines.total))))
    found = line_dedup._in_lines(docs, "doc_id", "text", held, "words long").agg(F.count("*"), F.max("words")).first()
    assert found[0] == 16 and found[1] <= 120_000


def test_benchmark_spans(spark):
    item = "the quick brown fox jumps over the lazy dog while seven wizards watch quietly tonight"
    texts = [f"Before, {item.upper()}! after it.", item[:40], None, "", "tiny ITEM here " + "word " * 57, "one two " + item]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    items = spark.createDataFrame([(7, item), (10, "Tiny item"), (11, None), (12, "?!"), (None, "tiny item")], "item_id long, text string")
    for limit in (decontamination.MAX_ITEM_CHARS, 40):  # in one pass and in several
        found = decontamination.find_items(docs, items, max_item_chars=limit)
        rows = {r.doc_id: r for r in found.select("doc_id", "found.*", decontamination.n_hit().alias("n"), decontamination.is_contaminated().alias("bad")).collect()}
        assert [rows[i].n for i in range(6)] == [15, 0, 0, 0, 2, 15]
        assert rows[4]["items"] == ["", "10"] and not rows[4].bad and rows[0].bad
        cut = {r.doc_id: r.text for r in decontamination.remove_spans(found).collect()}
        assert cut[0] == "Before, ! after it." and cut[1] == texts[1] and cut[2] is None
