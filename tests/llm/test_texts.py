"""Token files, packing, rules, personal data, licences and models over small made-up texts."""

from __future__ import annotations

import itertools
import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlake.llm import decontamination, jaccard_join, language_model, license_scan, line_dedup, packing, personal_data, quality_classifier, quality_rules, token_files
from orderlake.llm.encoding import encoded, tokenizer_file

TEXTS = [
    None, "", " ", "a  b", "a\n \nb", "é é “ é", "İ Σ ΣΑΣ", "it's 1 234 ５６ <|endoftext|> x", "x\n\n y!!\r\nZ",
    "a <|endoftext|> b", "<|startoftext|><|endoftext|>", "<|endoftext|", "> a<|endoftext|>", "<|ENDOFTEXT|>",
    "one two three " * 900, "Mixed Case, words. And\nlines of text " * 40,
]
SCHEMA = "doc_id long, text string"


@pytest.fixture
def docs(spark):
    return spark.createDataFrame([*enumerate(TEXTS)], SCHEMA).repartition(3)


def _ids(name: str, end: int) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, end] for i, t in enumerate(TEXTS)}


def test_token_files_hold_all_ids_in_order(docs):
    expected = _ids("byte_bpe_50k.json", token_files.END_ID)
    found = token_files.with_starts(token_files.write_token_files(docs, tokenizer_file("byte_bpe_50k.json"))).orderBy("start").collect()
    assert [(r.doc_id, r.ids) for r in found] == sorted(expected.items())
    assert [r.start for r in found] == [sum(len(expected[k]) for k in range(i)) for i in range(len(TEXTS))]


def test_packed_pieces_make_up_the_documents(docs):
    expected = _ids("word_bpe_49k.json", packing.END_ID)
    pieces = packing.pack(docs, tokenizer_file("word_bpe_49k.json"), length=64, n_open=3, max_padding=2).collect()
    whole, used = {i: [] for i in expected}, {}
    for r in sorted(pieces, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(whole[r.doc_id]) and r.doc_tokens == len(expected[r.doc_id])
        whole[r.doc_id] += r.ids
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
    assert whole == expected and max(used.values()) <= 64
    assert sum(64 - n for n in used.values()) < 64 + 2 * len(used)


def test_repeated_words_and_verdicts(spark):
    rng = random.Random(1)
    prose = " ".join(rng.choice(["river", "stone", "walked", "under", "the", "old"]) + str(rng.randrange(99)) for _ in range(80))
    texts = [prose, prose + "\nHome | News | Sport | Contact", "word " * 80, "A!! " * 80, None, "a b c a b c a b", prose + " ###$$$" * 40]
    found = {r.doc_id: r for r in quality_rules.assess(spark.createDataFrame([*enumerate(texts)], SCHEMA)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
        covered = {k + j for k in range(len(words) - 2) if runs[tuple(words[k : k + 3])] > 1 for j in range(3)}
        assert (found[i].quality.n_words, found[i].quality.n_repeat_words) == (len(words), len(covered))
    assert [found[i].quality.kept for i in range(7)] == [True, True, False, False, False, False, False]
    assert found[1].clean_text == prose


def test_prose_stays_and_page_furniture_goes(spark):
    prose = [
        "She saw a sign in the window and walked on.", "They lost their share on the market that year.", "He had to sign up for the army at once.",
        "Stop!", "It cost $5.", "The firm changed its privacy policy after the court had ruled against it.", "He had to sign up.", "# A heading",
    ]
    furniture = [
        "Sign in", "Share on Facebook", "All rights reserved.", "(c) 2020 Some Firm. All rights reserved.", "Click here to subscribe to our newsletter.",
        "Privacy Policy - Terms of Use", "Skip to content", "Home | News | Sport | Contact", "WIN BIG MONEY NOW", "$$$ ### $$$",
    ]
    rows = spark.createDataFrame([(i, line) for i, line in enumerate(prose + furniture)], SCHEMA)
    failed = {r.text for r in rows.where(quality_rules.line_fails(F.col("text"))).collect()}
    assert failed == set(furniture)


def test_columns_with_the_names_of_results(spark):
    """Working columns never touch those of the caller; results replace columns of their name."""
    names = ["key", "_key", "of_id", "of_row", "stays", "clean", "quality", "clean_text", "found", "_found", "removed_lines", "score", "id", "row"]
    text = "\n".join(" ".join(f"{word}{i}" for word in ("some", "words", "of", "text")) for i in range(20))
    docs = spark.createDataFrame([(i, text.replace("words", f"words{i}"), *names) for i in range(2)], ", ".join([SCHEMA, *(f"{n} string" for n in names)]))
    items = spark.createDataFrame([(1, "an item that no text has")], "item_id long, text string")
    model = quality_classifier.fit(docs.selectExpr("text", "doc_id as label"), "text", "label")
    whole = [quality_rules.keep_good(docs), jaccard_join.keep_one_of_each(docs), decontamination.drop_contaminated(docs, items)]
    added = {
        ("removed_lines",): line_dedup.without_repeated_lines(docs), ("found",): decontamination.find_items(docs, items), ("score",): quality_classifier.score(docs, model),
    }
    for replaced, result in [*(((), x) for x in whole), *added.items()]:
        assert sorted(result.columns) == sorted(docs.columns)
        rows = result.collect()
        assert len(rows) == 2 and all(r[n] == n for r in rows for n in names if n not in replaced)


def test_gnu_licences_are_told_apart(spark):
    header = "This program is free software{} you can redistribute it and/or modify\nit under the terms of the GNU {} as published by\nthe Free Software Foundation{} either version {} of the License, or\n(at your option) any later version."
    cases = {
        "GPL-2.0": header.format(";", "General Public License", ";", "2"), "GPL-3.0": header.format(":", "General Public License", ",", "3"),
        "LGPL-2.1": header.format(";", "Lesser General Public License", ";", "2.1"), "AGPL-3.0": header.format(":", "Affero General Public License", ",", "3"),
        "LGPL-3.0": "GNU LESSER GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007",
    }
    found = license_scan.scan(spark.createDataFrame([(i, f"x y z {t} x y z") for i, t in enumerate(cases.values())], SCHEMA)).orderBy("doc_id").collect()
    assert [{x.license for x in r.licenses} for r in found] == [{name} for name in cases]


def test_personal_data_spans(spark):
    # The numbers, addresses and accounts here are made up for the test.
    text = "é a@b.c_x@d.e.f 1.2.3.4 256.1.1.1 x 4111 1111 1111 1111 x 4111111111111112 +49 (30) 1234567- GB82 WEST 1234 5698 7654 32"
    rows = personal_data.find(spark.createDataFrame([(0, text), (1, None), (2, "9" * 20000)], SCHEMA)).orderBy("doc_id").collect()
    found = [(s.kind, text[s.start : s.end]) for s in rows[0].spans]
    assert found == [
        ("email", "a@b.c"), ("email", "_x@d.e.f"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"),
        ("phone", "+49 (30) 1234567"), ("iban", "GB82 WEST 1234 5698 7654 32"),
    ]
    assert rows[1].spans == rows[2].spans == []


def test_account_numbers_before_other_words(spark):
    # The account numbers are made up for the test.
    accounts = ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947"]
    after = ["", " Please pay", " BIC COBADEFF", " 2024 12", " A", ", X"]
    texts = [(f"IBAN {x}{y}", [x]) for x in accounts for y in after] + [(f"IBAN {x} {y}", [x, y]) for x in accounts for y in accounts]
    found = personal_data.find(spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], SCHEMA)).collect()
    for r in found:
        spans = [r.text[s.start : s.end] for s in r.spans if s.kind == "iban"]
        assert spans == texts[r.doc_id][1]


def test_licenses_are_found_when_slightly_changed(spark):
    words = license_scan.TEMPLATES["MIT"][1].split()
    words[20] = "other"
    padding = [f"w{i}" for i in range(37)]
    texts = [" ".join(padding + words + padding), "x\nLicensed under the APACHE license, version 2.0", "the MIT license", None, ""]
    found = license_scan.scan(spark.createDataFrame([*enumerate(texts)], SCHEMA)).orderBy("doc_id").collect()
    assert [[x.license for x in r.licenses] for r in found] == [["MIT"], ["Apache-2.0"], [], [], []]


def test_classifier_on_held_out_documents(spark, data_dir):
    found = quality_classifier.quality_scores(spark, f"{data_dir}/sf0.01")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    right, n = found.join(labels, "doc_id").where("held_out").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert n > 50 and right > 0.93


def _all_paths(model, seen: np.ndarray) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
    """Likelihood, starts, moves and states of one run, from every sequence of states that it can have."""
    n = len(model.start)
    total, starts, moves, states = 0.0, np.zeros(n), np.zeros((n, n)), np.zeros((len(seen), n))
    for path in itertools.product(range(n), repeat=len(seen)):
        p = model.start[path[0]] * math.prod(seen[t, s] for t, s in enumerate(path)) * math.prod(model.moves[a, b] for a, b in itertools.pairwise(path))
        total += p
        starts[path[0]] += p
        for a, b in itertools.pairwise(path):
            moves[a, b] += p
        for t, s in enumerate(path):
            states[t, s] += p
    return total, starts / total, moves / total, states / total


def _random_model(rng, words: int) -> language_model.Model:
    shares = rng.random(words)
    return language_model.Model.estimate(rng.random(4) * 9, rng.random((4, 4)) * 99, rng.random((words + 1, 4)) * 9, shares / shares.sum() * 0.9)


def test_expected_counts_equal_those_over_all_paths():
    rng = np.random.default_rng(2)
    model, symbols, at = _random_model(rng, 7), rng.integers(-1, 7, 13), np.array([0, 1, 6, 8, 13])
    begin, end, _ = language_model.runs_of(at)
    starts, moves, places, states, likelihood = model.expected(symbols, begin, end)
    direct = [_all_paths(model, model.likelier[symbols[i:j]]) for i, j in zip(at[:-1], at[1:], strict=True)]
    assert np.allclose(starts, sum(x[1] for x in direct)) and np.allclose(moves, sum(x[2] for x in direct))
    assert sorted(places) == [*range(13)] and np.allclose(states, np.concatenate([x[3] for x in direct])[places])
    assert math.isclose(likelihood, sum(math.log10(x[0]) for x in direct))


def test_forward_recursion_is_exact():
    rng = np.random.default_rng(2)
    model, rare = _random_model(rng, 50), rng.random((9, 4)) + 0.1
    symbols, at = rng.integers(-9, 50, 300), np.array([0, 1, 65, 129, 300])
    seen = np.array([model.likelier[x] if x >= 0 else rare[-1 - x] for x in symbols])

    def direct(seen) -> float:
        state, total = model.start * seen[0], 0.0
        for x in seen[1:]:
            total += math.log10(state.sum())
            state = (state / state.sum()) @ model.moves * x
        return total + math.log10(state.sum())

    assert np.allclose(model.log10(symbols, at, rare), [direct(seen[i:j]) for i, j in zip(at[:-1], at[1:], strict=True)])


@pytest.mark.parametrize("frequent", [5, 1 << 18])
def test_word_counts_behind_the_score(docs, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT", frequent)  # with 5, most words take the joined way
    words = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate({i: i + 32 for i in range(65, 91)})), None] for i, t in enumerate(TEXTS)}
    counts = Counter(w for i in words if i % 2 for w in words[i])
    total = sum(counts.values())
    for r in language_model.score(docs, F.col("doc_id") % 2 == 1).collect():
        expected = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words[r.id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words[r.id]), sum(w in counts for w in words[r.id]), total)
        assert math.isclose(r.base_score, expected, rel_tol=1e-9, abs_tol=1e-12) and r.score < 0


def test_states_of_all_words_add_up(spark, monkeypatch):
    """A state gives every word that it can give, unseen ones included, with probabilities that sum to 1."""
    monkeypatch.setattr(language_model, "FREQUENT", 3)
    texts = spark.createDataFrame([(i, " ".join(f"w{(i * k) % 11}" for k in range(9))) for i in range(20)], SCHEMA)
    counts = language_model._count(texts.select("text"))
    total, distinct = counts.agg(F.sum("n"), F.count("*")).first()
    top = language_model.most_frequent(counts, 3).toArrow()
    known = language_model.Vocabulary(top["word"].to_numpy().view(np.uint64), top["n"].to_numpy(), total, distinct)
    model, rare = language_model.train(language_model._coded(texts.select("doc_id", F.lit(True), "text"), spark.sparkContext.broadcast(known)), known, total)
    rows = rare.collect()
    assert len(rows) + len(known.words) == distinct and {r.word: r.n for r in rows}.items() <= {r.word: r.n for r in counts.collect()}.items()
    given = known.shares @ model.likelier[:-1] + 0.1 / known.norm * model.likelier[-1]
    assert np.allclose(given + sum((r.n + 0.1) / known.norm * model.likelier_rare(np.array([r.states]))[0] for r in rows), 1)


@pytest.mark.parametrize("texts", [[], [None, ""], ["same"] * 9, ["same " * 500]])
def test_uniform_and_missing_training_texts(spark, docs, texts):
    both = docs.union(spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], SCHEMA)).coalesce(1)
    for learns in (F.col("doc_id") >= 100, F.col("doc_id") < 100):
        found = language_model.score(both, learns).collect()
        assert len(found) == len(TEXTS) + len(texts) and all(math.isfinite(r.score) and r.score <= 1e-9 for r in found)


def test_encoding_takes_little_memory_beside_a_long_column():
    texts = pa.array([f"order {i} was delivered to the customer in time " * 20 for i in range(2_000)])
    path = tokenizer_file("word_bpe_49k.json")
    used = []
    for _ in range(2):  # the first pass fills the lasting tables
        tracemalloc.start()
        ids = sum(len(found) for _, found, _ in encoded(texts, path, 1))
        used.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert ids > 2_000 * 20 * 9
    assert used[1] < 12_000_000
