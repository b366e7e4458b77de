"""Document quality from labelled neighbours in a latent space.

A text's features are its words, without regard to the case of A-Z, the three-character
shapes in it (letters by case, digits, marks) and some traits of the whole. The singular vectors of labelled documents' weighted
features span the latent space. Every document is compared with all labelled ones by
cosine, in blocks, and its nearest neighbours vote with their similarity as weight.

The labelled documents are a sample of at most ``max_labelled`` rows, those with the least
hash of their id, so what tasks get as a broadcast has a fixed bound. All documents are scored from
their whole texts. A null text is empty, and empty texts have traits too. Rows without
an id or label teach nothing; without any label, scores are 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import words as W
from orderlake.llm.tables import is_held_out, read, saved

MAX_LABELLED = 3000
DIMENSIONS = 48
NEIGHBOURS = 15
THRESHOLD = 0.3
#: Columns for words and for shapes, each of which has one by its hash.
WORDS = 1024
SHAPES = 2048
TRAITS = 32
FEATURES = SHAPES + TRAITS + WORDS

#: A class for each byte: letters by case, digits, non-ASCII, and each mark by itself.
_CLASS = np.arange(256, dtype=np.int64)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[128:] = 97, 65, 48, 97


def features(block: W.Block) -> np.ndarray:
    """A row for each document: shares of shapes, traits as one of some steps each, then shares of words."""
    n, data = len(block), _CLASS[block.data]
    out = np.zeros((n, FEATURES), dtype=np.float32)
    if len(data) > 2:
        doc = np.repeat(np.arange(n), np.diff(block.doc_at))
        shape = (data[:-2] * 961 + data[1:-1] * 31 + data[2:]) * 40503 % 65521 % SHAPES
        inside = doc[:-2] == doc[2:]
        out[:, :SHAPES] = np.bincount(doc[:-2][inside] * SHAPES + shape[inside], minlength=n * SHAPES).reshape(n, SHAPES)
    out[:, :SHAPES] = np.sqrt(out[:, :SHAPES] / np.maximum(out[:, :SHAPES].sum(axis=1, keepdims=True), 1))
    n_words = np.diff(block.word_at)
    word = np.repeat(np.arange(n), n_words) * WORDS + (block.hashes % np.uint64(WORDS)).astype(np.int64)
    words = np.bincount(word, minlength=n * WORDS).reshape(n, WORDS)
    out[:, SHAPES + TRAITS :] = 0.5 * np.sqrt(words / np.maximum(n_words, 1)[:, None])
    kinds = np.array([len(W.distinct(block.hashes[i:j])) for i, j in zip(block.word_at[:-1], block.word_at[1:], strict=True)])
    length = np.minimum(np.log2(n_words + 1), 15).astype(np.int64)
    variety = (kinds / np.maximum(n_words, 1) * 15).astype(np.int64)
    out[np.arange(n), SHAPES + length] = 0.5
    out[np.arange(n), SHAPES + 16 + variety] = 0.5
    return out


class Model(NamedTuple):
    weights: np.ndarray  # of features, by how few documents have them
    axes: np.ndarray
    vectors: np.ndarray  # of labelled documents, at length 1
    labels: np.ndarray

    def project(self, rows: np.ndarray) -> np.ndarray:
        out = (rows * self.weights) @ self.axes
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)

    def score(self, rows: np.ndarray) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(rows), 0.5)
        near = self.project(rows) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(near, best, axis=1), 1e-6).astype(np.float64) ** 8
        return np.clip((weight * self.labels[best]).sum(axis=1) / weight.sum(axis=1), 0, 1)


def fit(labelled: DataFrame, text: str, label: str, dimensions: int = DIMENSIONS) -> Model:
    """The model of a bounded number of labelled texts."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in W.blocks(batch.column(0), W.SPACED):
                rows = [row.tobytes() for row in features(block).astype(np.float16)]
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)[block.first : block.first + len(block)]], ["row", "label"])

    found = labelled.select(text, F.col(label).cast("double")).mapInArrow(describe, "row binary, label double").orderBy("row", "label").toArrow()
    rows = np.frombuffer(b"".join(found["row"].to_pylist()), dtype=np.float16).astype(np.float32).reshape(-1, FEATURES)
    weights = np.log((1 + len(rows)) / (1 + (rows > 0).sum(axis=0))).astype(np.float32) + 1
    # The singular vectors of the features by way of those of the documents, of which there are fewer.
    weighted = rows * weights
    size, of_documents = np.linalg.eigh(weighted @ weighted.T)
    axes = weighted.T @ of_documents[:, -dimensions:] / np.sqrt(np.maximum(size[-dimensions:], 1e-6))
    model = Model(weights, np.ascontiguousarray(axes), np.empty((0, 0)), found["label"].to_numpy())
    return model._replace(vectors=model.project(rows))


def score(docs: DataFrame, model: Model, text: str = "text", name: str = "score") -> DataFrame:
    """All of ``docs`` with a quality score from 0 to 1, which replaces a column of that name."""
    docs = docs.drop(name)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.score(features(block)) for block in W.blocks(batch.column(batch.schema.get_field_index(text)), W.SPACED)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([np.empty(0), *found]))], [*batch.schema.names, name])

    return docs.mapInArrow(run, docs.select("*", F.lit(0.0).alias(name)).schema)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's quality by its labelled neighbours; a fifth of the ids never teaches."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    usable = read(spark, sf_dir, "labels").where("doc_id is not null and quality is not null").where(~is_held_out("doc_id", 5))
    sample = saved(usable.groupBy("doc_id").agg(F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED), "labelled")
    labelled = docs.join(F.broadcast(sample), "doc_id").dropDuplicates(["doc_id"])
    scored = score(docs, fit(labelled, "text", "quality"))
    return scored.select("doc_id", is_held_out("doc_id", 5).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
