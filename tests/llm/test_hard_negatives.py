"""Hard negatives against a search through all rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from orderlake.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def _expected(rows: list[tuple], every: int) -> set[tuple]:
    sound = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label, _ in rows if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for anchor, vector, label in sound:
        if anchor % every:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, v, other in sound if i != anchor)  # zip stops at the shorter one, as with zeros
        for score, positive, _ in [r for r in ranked if r[2] == label][:5]:
            fits = [r for r in ranked if r[2] != label and 50 * -score <= 100 * -r[0] <= 95 * -score]
            out |= {(anchor, positive, k + 1, r[1], -score, -r[0]) for k, r in enumerate(fits[:3])}
    return out


def _rows(scale: float = 1.0) -> list[tuple]:
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8))
    rows = []
    for i in range(700):
        vector = scale * (centres[i % 6] + rng.normal(size=8)) / 4
        rows.append((i, [float(x) for x in np.float32(vector)], int(rng.integers(3)), "x"))
    copies = [(1000 + i, rows[5][1], i % 2, "x") for i in range(300)]  # a vector that very many rows share
    zero = [(2000, [0.0] * 8, 1, "x"), (2001, [0.0] * 8, 2, "x"), (2010, [], 1, "x"), (2020, rows[0][1][:3], 0, "x")]
    odd = [(3000, None, 1, "x"), (3010, [1.0, None], 1, "x"), (3020, [math.nan] * 8, 1, "x"), (3030, [math.inf] * 8, 1, "x"), (3040, rows[1][1], None, "x"), (None, rows[1][1], 1, "x"), (3050, rows[2][1], 9, "x")]
    return rows + copies + zero + odd


@pytest.mark.parametrize("scale", [1.0, 3000.0, 1e6])
def test_all_rows_are_searched(spark, monkeypatch, scale):
    """Small leaves, several blocks of anchors and products beyond each kind of number."""
    monkeypatch.setattr(hard_negatives, "ANCHORS", 60)
    monkeypatch.setattr(hard_negatives, "LEAF", 16)
    monkeypatch.setattr(hard_negatives, "SLAB", 200)
    rows = _rows(scale)
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = [tuple(r) for r in hard_negatives.mine(df, "vec_id", "label", "embedding", lambda i: i % 10 == 0).collect()]
    assert len(found) == len(set(found)) and set(found) == _expected(rows, 10)


def test_no_rows_and_no_anchors(spark):
    mine = lambda rows: hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), "vec_id", "label", "embedding", lambda i: i % 10 == 0)
    assert mine([]).isEmpty() and mine([(1, [0.5], 1, "x")]).isEmpty() and mine([(10, [0.5], 1, "x")]).isEmpty()
