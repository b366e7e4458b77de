"""Scoring texts with a hidden Markov model that is trained on the same corpus.

Baum-Welch runs over all training documents until the likelihood hardly rises: each task
sums the expected state changes and, for each word, how often each state gave it; Spark adds
them up, and the next pass uses the result. The first guess comes from a bounded number of
runs of words. A state gives a word with its share in all texts, times how much likelier the
state is where the word stands. The scaled forward recursion gives a text's exact likelihood.

What is learnt of frequent words is broadcast. All others share one guess at their state until the last
pass, which learns the states of each of them. That table grows with the corpus and is joined
with the texts that hold its words, so nothing that grows has to fit a task.

Words split at ASCII white space, without regard to the case of A-Z; each text ends with
an end token. A null text is empty and has just the end token. Rows without an id are never
held out; equal rows are scored alike. Without training texts every state is equally likely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import words as W
from orderlake.llm.tables import is_held_out, most_frequent, read, saved

STATES = 4
#: Words whose counts and states are broadcast; the bound holds for any corpus.
FREQUENT = 1 << 18
#: Words that train as one sequence, sequences behind the first guess, and such looked at together.
RUN = 64
FIRST_RUNS = 8000
RUNS_AT_ONCE = 4096
FIRST_PASSES = 25
#: Passes over all training texts before the one that learns each rare word: at most so many, and no more
#: once a token's log10 probability rises by less.
PASSES = 2
LEAST_GAIN = 0.01
SMOOTHING = 0.1
#: How many occurrences the states of an average rare word count for in those of every word.
PRIOR = 1.0
END = np.uint64(0xE4D)
_SUMS = [f"s{s}" for s in range(STATES)]
#: A rare word's states travel as one number: so many bits each, the first state lowest.
STATE_BITS = 15
TOP = (1 << STATE_BITS) - 1
#: Expected counts of words are rounded to such parts of one, by task, so that they take little room on their way.
COUNT_PARTS = 256


def tokens(block: W.Block) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end token after each text, and where each text begins."""
    at = block.word_at + np.arange(len(block) + 1)
    return np.insert(block.hashes, block.word_at[1:], END), at


class Vocabulary:
    """The frequent words with their counts, and the sums over all words."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, total: int, distinct: int) -> None:
        # The most frequent word has place 0: texts are mostly small numbers then, which compress well.
        by_count, by_hash = np.lexsort((words, -counts)), np.argsort(words)
        place = np.empty(len(words), dtype=np.int32)
        place[by_count] = np.arange(len(words))
        self.words, self.places, self.counts = words[by_hash], place[by_hash], counts[by_count]
        self.norm = total + SMOOTHING * (distinct + 1)
        self.shares = (self.counts + SMOOTHING) / self.norm

    def look_up(self, found: np.ndarray) -> np.ndarray:
        """The place of each token's word, or -1 if it is not frequent."""
        if not len(self.words):
            return np.full(len(found), -1, dtype=np.int32)
        at = np.minimum(np.searchsorted(self.words, found), len(self.words) - 1)
        return np.where(self.words[at] == found, self.places[at], np.int32(-1))


def runs_of(at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text in runs of at most ``RUN`` tokens: begin and end of each, and every text's first run."""
    n_runs = -(-np.diff(at) // RUN)
    run_at = np.concatenate([[0], np.cumsum(n_runs)])
    text = np.repeat(np.arange(len(n_runs)), n_runs)
    begin = at[text] + (np.arange(run_at[-1]) - run_at[text]) * RUN
    return begin, np.minimum(begin + RUN, at[text + 1]), run_at


class Model:
    """``likelier`` has a row for each frequent word and a last one for all others; ``usual`` is how likely each state is at any word."""

    def __init__(self, start: np.ndarray, moves: np.ndarray, states: np.ndarray, usual: np.ndarray) -> None:
        self.start, self.moves, self.likelier, self.usual = start, moves, states / usual, usual

    @classmethod
    def estimate(cls, start: np.ndarray, moves: np.ndarray, emits: np.ndarray, shares: np.ndarray) -> Model:
        """The likeliest model for expected counts; ``emits`` has the rows of ``likelier``, ``shares`` those of the frequent words."""
        states = cls.states(emits)
        usual = shares @ states[:-1] + (1 - shares.sum()) * states[-1]
        return cls((start + 1) / (start + 1).sum(), (moves + 1) / (moves + 1).sum(axis=1, keepdims=True), states, usual)

    @staticmethod
    def states(emits: np.ndarray) -> np.ndarray:
        """How likely each state is where a word stands, from its expected counts."""
        rare = (emits[-1] + SMOOTHING) / (emits[-1] + SMOOTHING).sum()
        return np.vstack([(emits[:-1] + PRIOR * rare) / (emits[:-1].sum(axis=1, keepdims=True) + PRIOR), rare])

    def likelier_rare(self, packed: np.ndarray) -> np.ndarray:
        """Rows like those of ``likelier`` for rare words' packed states; 0 stands for a word that no training text has."""
        found = (packed[:, None] >> (STATE_BITS * np.arange(len(self.start))) & TOP) / TOP / self.usual
        found[packed == 0] = self.likelier[-1]
        return found

    def expected(self, symbols: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, float]:
        """Over some runs: expected starts and moves, the places of all tokens, their states, and the log10-likelihood."""
        at = begin + np.arange(RUN)[:, None]  # a row for each step, so that a step's values lie together
        real = at < end
        seen = self.likelier[np.maximum(symbols[np.minimum(at, len(symbols) - 1)], -1)]
        seen[~real] = 1  # what follows a run's end tells nothing
        forward, scale = np.empty_like(seen), np.empty(at.shape)
        for t in range(RUN):
            forward[t] = seen[t] * (forward[t - 1] @ self.moves if t else self.start)
            scale[t] = forward[t] @ np.ones(len(self.start))
            forward[t] /= scale[t, :, None]
        backward, moves, state = np.ones((len(begin), len(self.start))), np.zeros_like(self.moves), np.empty_like(seen)
        for t in range(RUN - 1, -1, -1):
            state[t] = forward[t] * backward
            ahead = seen[t] * backward / scale[t, :, None]
            if t:
                moves += self.moves * (forward[t - 1].T @ (ahead * real[t, :, None]))
            backward = ahead @ self.moves.T
        return state[0].sum(axis=0), moves, at[real], state[real], float(np.log10(scale[real]).sum())

    def log10(self, symbols: np.ndarray, at: np.ndarray, rare: np.ndarray) -> np.ndarray:
        """How much likelier each text is than its words alone make it.

        A symbol below zero stands for a row of ``rare``, counted from the first as -1. Runs
        are carried as matrices side by side, then joined in order.
        """
        begin, end, run_at = runs_of(at)
        order = np.argsort(begin - end, kind="stable")
        size = (end - begin)[order]
        carry, scale = np.tile(np.eye(len(self.start)), (len(begin), 1, 1)), np.zeros(len(begin))
        is_first = np.zeros(len(begin), dtype=bool)
        is_first[run_at[:-1]] = True
        for t in range(int(size.max(initial=0))):
            live = order[: np.searchsorted(-size, -t)]
            found = symbols[begin[live] + t]
            seen = self.likelier[np.maximum(found, -1)]
            seen[found < 0] = rare[-1 - found[found < 0]]
            moved = carry[live] @ self.moves
            if t == 0:  # no move leads to a text's first word
                moved[is_first[live]] = np.eye(len(self.start))
            step = moved * seen[:, None, :]
            most = step.max(axis=(1, 2))
            carry[live], scale[live] = step / most[:, None, None], scale[live] + np.log10(most)
        n_runs = np.diff(run_at)
        now, total = np.tile(self.start, (len(n_runs), 1)), np.zeros(len(n_runs))
        for k in range(int(n_runs.max(initial=0))):
            live = np.flatnonzero(n_runs > k)
            step = (now[live, None, :] @ carry[run_at[live] + k])[:, 0]
            norm = step.sum(axis=1)
            now[live], total[live] = step / norm[:, None], total[live] + np.log10(norm) + scale[run_at[live] + k]
        return total


# ---------------------------------------------------------------- texts as symbols


def _count(texts: DataFrame) -> DataFrame:
    """(word, n) over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in W.blocks(batch.column(0), W.SPACED):
                words, n = np.unique(tokens(block)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    return saved(texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")


def _coded(docs: DataFrame, vocabulary) -> DataFrame:
    """``docs`` (id, learns, text) as (row, id, learns, symbols, rare): places in the vocabulary, or below zero those in the list ``rare``."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for block in W.blocks(batch.column(2), W.SPACED):
                words, at = tokens(block)
                symbols = vocabulary.value.look_up(words)
                rare = np.flatnonzero(symbols < 0)
                text = np.searchsorted(at, rare, side="right") - 1
                order = np.lexsort((words[rare], text))
                rare, text = rare[order], text[order]
                is_new = np.append(True, (np.diff(text) > 0) | (words[rare[1:]] != words[rare[:-1]]))[: len(rare)]
                list_at = np.searchsorted(text[is_new], np.arange(len(block) + 1)).astype(np.int32)
                symbols[rare] = list_at[text] - np.cumsum(is_new)
                columns = [
                    pa.array(np.arange(row, row + len(block))),
                    *(column[block.first : block.first + len(block)] for column in batch.columns[:2]),
                    pa.Array.from_buffers(pa.binary(), len(block), [None, pa.py_buffer((4 * at).astype(np.int32)), pa.py_buffer(symbols)]),
                    pa.ListArray.from_arrays(pa.array(list_at), pa.array(words[rare[is_new]].view(np.int64))),
                ]
                row += len(block)
                yield pa.RecordBatch.from_arrays(columns, ["row", "id", "learns", "symbols", "rare"])

    kind = docs.schema[0].dataType.simpleString()
    return saved(docs.mapInArrow(code, f"row long, id {kind}, learns boolean, symbols binary, rare array<long>"), "symbols", compression="zstd")


def _symbols(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All symbols of a batch, and where each text begins."""
    at = np.frombuffer(column.buffers()[1], dtype=np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(column.buffers()[2], dtype=np.int32, count=int(at[-1] - at[0]) // 4, offset=int(at[0])), (at - at[0]) // 4


def _in_batch(symbols: np.ndarray, at: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Symbols whose values below zero count through the lists of the whole batch."""
    begins = np.repeat(lists.offsets.to_numpy()[:-1] - lists.offsets[0].as_py(), np.diff(at))
    return np.where(symbols < 0, symbols - begins, symbols)


# ---------------------------------------------------------------- training


def _expected(coded: DataFrame, model, by_word: bool) -> DataFrame:
    """(rare, key, n, s0, ...) summed over all texts.

    Keys of rows that aren't ``rare``: the frequent words' places, then all other words, the starts,
    the moves from each state and the likelihood. ``rare`` ones, if ``by_word``, are the other words; they
    leave out the last state, which has what the others lack of ``n``.
    """

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(rare: bool, keys: np.ndarray, n: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
            columns = [pa.array([rare] * len(keys)), pa.array(keys), pa.array(n.astype(np.int64)), *(pa.array(np.ascontiguousarray(x)) for x in sums.T)]
            return pa.RecordBatch.from_arrays(columns, ["rare", "key", "n", *_SUMS])

        size, total = len(model.value.likelier), None
        for batch in batches:
            symbols, at = _symbols(batch.column(0))
            symbols, words = _in_batch(symbols, at, batch.column(1)), batch.column(1).flatten().to_numpy()
            words, place = np.unique(words, return_inverse=True) if by_word else (words[:0], None)
            begin, end, _ = runs_of(at)
            total = np.zeros((size + 2 + STATES, STATES)) if total is None else total
            of_rare, n_rare = np.zeros((len(words), STATES)), np.zeros(len(words))
            for k in range(0, len(begin), RUNS_AT_ONCE):
                start, moves, places, states, likelihood = model.value.expected(symbols, begin[k : k + RUNS_AT_ONCE], end[k : k + RUNS_AT_ONCE])
                found = symbols[places]
                for s in range(STATES):
                    total[:size, s] += np.bincount(np.where(found < 0, size - 1, found), states[:, s], size)
                total[size] += start
                total[size + 1 : -1] += moves
                total[-1, 0] += likelihood
                if by_word:
                    is_rare = found < 0
                    word = place[-1 - found[is_rare]]
                    n_rare += np.bincount(word, minlength=len(words))
                    for s in range(STATES - 1):
                        of_rare[:, s] += np.bincount(word, states[is_rare, s], len(words))
            if len(words):
                yield rows(True, words, n_rare, np.round(of_rare * COUNT_PARTS) / COUNT_PARTS)
        if total is not None:
            total[:size] = np.round(total[:size] * COUNT_PARTS) / COUNT_PARTS
            used = np.flatnonzero(total.any(axis=1))
            yield rows(False, used, np.zeros(len(used)), total[used])

    parts = coded.select("symbols", "rare").mapInArrow(expect, "rare boolean, key long, n long, " + ", ".join(f"{c} double" for c in _SUMS))
    return parts.groupBy("rare", "key").agg(*(F.sum(c).alias(c) for c in ["n", *_SUMS]))


def _first_guess(coded: DataFrame, vocabulary: Vocabulary, total: int) -> Model:
    """A model of some runs, chosen by a hash of their place so that their number stays bounded."""
    bound = np.uint64(min(1.0, FIRST_RUNS * RUN / max(total, 1)) * (2**64 - 2**12))

    def some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            symbols, at = _symbols(batch.column(1))
            begin, end, run_at = runs_of(at)
            row = np.repeat(batch.column(0).to_numpy().astype(np.uint64), np.diff(run_at))
            chosen = np.flatnonzero(W.mix(W.mix(row) + (begin - np.repeat(at[:-1], np.diff(run_at))).astype(np.uint64)) <= bound)
            yield pa.RecordBatch.from_arrays([pa.array([symbols[begin[i] : end[i]].tobytes() for i in chosen], pa.binary())], ["run"])

    runs = [np.frombuffer(x, dtype=np.int32) for x in coded.select("row", "symbols").mapInArrow(some, "run binary").toArrow()["run"].to_pylist()]
    size = len(vocabulary.words) + 1
    random = np.random.default_rng(0)
    model = Model.estimate(np.ones(STATES), np.eye(STATES) * 50, random.uniform(0.5, 1.5, (size, STATES)) * 10, vocabulary.shares)
    if not runs:
        return Model.estimate(np.ones(STATES), np.zeros((STATES, STATES)), np.zeros((size, STATES)), vocabulary.shares)
    symbols, at = np.concatenate(runs), np.concatenate([[0], np.cumsum([len(x) for x in runs])])
    for _ in range(FIRST_PASSES):
        start, moves, places, states, _ = model.expected(symbols, at[:-1], at[1:])
        found = np.where(symbols[places] < 0, size - 1, symbols[places])
        emits = np.stack([np.bincount(found, states[:, s], size) for s in range(STATES)], axis=1)
        model = Model.estimate(start, moves, emits, vocabulary.shares)
    return model


def train(coded: DataFrame, vocabulary: Vocabulary, total: int) -> tuple[Model, DataFrame]:
    """The model of all ``coded`` texts, and (word, n, states) of each word that is not frequent."""
    context, size = coded.sparkSession.sparkContext, len(vocabulary.words) + 1

    def learnt(model: Model, by_word: bool) -> tuple[np.ndarray, DataFrame]:
        found = _expected(coded, context.broadcast(model), by_word)
        if by_word:
            found = saved(found.select("rare", "key", "n", *(F.col(c).cast("float").alias(c) for c in _SUMS)), "expected-counts", compression="zstd")
        own, sums = found.where("not rare").toArrow(), np.zeros((size + 2 + STATES, STATES))
        sums[own["key"].to_numpy()] = np.stack([own[c].to_numpy() for c in _SUMS], axis=1)
        return sums, found

    estimate = lambda sums: Model.estimate(sums[size], sums[size + 1 : -1], sums[:size], vocabulary.shares)
    model, before = _first_guess(coded, vocabulary, total), -np.inf
    for _ in range(PASSES):
        sums, _ = learnt(model, by_word=False)
        model, now = estimate(sums), sums[-1, 0] / max(total, 1)
        if now - before < LEAST_GAIN:
            break
        before = now
    sums, found = learnt(model, by_word=True)
    model = estimate(sums)
    # From here on each rare word has states of its own; unseen ones keep those of the average rare word.
    states = Model.states(sums[:size])
    sums_of = [*map(F.col, _SUMS[:-1]), F.col("n") - sum(map(F.col, _SUMS[:-1]))]
    share = [(c + PRIOR * float(x)) / (F.col("n") + PRIOR) for c, x in zip(sums_of, states[-1], strict=True)]
    packed = sum(F.shiftleft(F.greatest(F.round(p * TOP), F.lit(1)).cast("long"), STATE_BITS * k) for k, p in enumerate(share))
    rare = found.where("rare").select(F.col("key").alias("word"), "n", packed.alias("states"))
    unpacked = [F.shiftright("states", STATE_BITS * k).bitwiseAND(TOP) / TOP for k in range(STATES)]
    held = rare.agg(*(F.coalesce(F.sum((F.col("n") + SMOOTHING) / vocabulary.norm * p), F.lit(0.0)) for p in unpacked)).first()
    usual = vocabulary.shares @ states[:-1] + np.array(held) + SMOOTHING / vocabulary.norm * states[-1]
    return Model(model.start, model.moves, states, usual), rare


# ---------------------------------------------------------------- scoring


def score(docs: DataFrame, learns: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score) of all ``docs``, learnt from those rows where ``learns`` is true.

    ``base_score`` is the log10 probability by the words' smoothed shares alone, ``score`` that of the model.
    """
    context = docs.sparkSession.sparkContext
    docs = docs.select(F.col(doc_id).alias("id"), F.coalesce(learns, F.lit(False)).alias("learns"), F.col(text).alias("text"))
    counts = _count(docs.where("learns").select("text"))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = most_frequent(counts, FREQUENT).toArrow()
    known = Vocabulary(top["word"].to_numpy().view(np.uint64), top["n"].to_numpy(), total, distinct)
    vocabulary = context.broadcast(known)
    coded = _coded(docs, vocabulary)
    trained, rare = train(coded.where("learns"), known, total)
    model = context.broadcast(trained)

    asked = coded.select("row", F.posexplode("rare").alias("place", "word")).join(rare, "word", "left")
    value = F.struct("place", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n", "states")))
    values = asked.groupBy("row").agg(F.array_sort(F.collect_list(value)).alias("found"))
    none = F.array().cast("array<long>")
    rows = coded.join(values, "row", "left").select("id", "symbols", *(F.coalesce(f"found.{c}", none).alias(c) for c in ("n", "states")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            symbols, at = _symbols(batch.column(1))
            symbols, n_rare = _in_batch(symbols, at, batch.column(2)), batch.column(2).flatten().to_numpy()
            counts = np.append(vocabulary.value.counts, 0)[np.maximum(symbols, -1)]
            counts[symbols < 0] = n_rare[-1 - symbols[symbols < 0]]
            sums = lambda x, at=at: np.add.reduceat(x, at[:-1]) if len(at) > 1 else x[:0]
            base = sums(np.log10((counts + SMOOTHING) / vocabulary.value.norm))
            more = model.value.log10(symbols, at, model.value.likelier_rare(batch.column(3).flatten().to_numpy()))
            columns = [batch.column(0), *map(pa.array, (np.diff(at), sums((counts > 0).astype(np.int64)), base, base + more))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_tokens", "n_known", "base_score", "score"])

    kind = docs.schema["id"].dataType.simpleString()
    scored = rows.mapInArrow(run, f"id {kind}, n_tokens long, n_known long, base_score double, score double")
    return scored.select("id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def text_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The likelihood of each document's text; a tenth of the ids is never learnt from."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    found = score(docs, ~is_held_out("doc_id", 10))
    return found.select(F.col("id").alias("doc_id"), is_held_out("id", 10).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
