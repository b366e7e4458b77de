"""Line-first cleaning of web text, and rejection of documents that lose too much by it.

Each line is tested by itself: too many marks, navigation menus, shouting, one word
over and over, and page furniture, for which several signs must come together. Lines that fail go. A document is rejected if
less than half of its characters stay, or if it is too short or repeats itself.

Everything is a built-in expression of one row, so there is no shuffle. A null, empty
or blank text has no words and is rejected; lines without words stay in a text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.tables import let, read, spare_name

MIN_WORDS = 50
MAX_REPEATED = 0.5
MIN_KEPT = 0.5
SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Characters that part the entries of a menu.
MENU = "|\u2022\u00bb\u203a"
#: Phrases of page furniture: those that prose hardly has count twice.
FURNITURE = ("all rights reserved", "accept cookies", "cookie policy", "enable javascript", "privacy policy", "skip to content", "terms of service", "terms of use")
INVITATIONS = ("click here", "log in", "share on", "sign in", "sign up", "subscribe to")
#: Such a line has a phrase and so many signs in all.
MIN_SIGNS = 3
SHORT_LINE = 6


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def n_repeated_words(words: Column, size: int = 3) -> Column:
    """Number of words in windows of ``size`` words that the text holds twice or more."""

    def covered(at: Column) -> Column:
        """Words in the windows that begin at these places; a window adds what the next one doesn't cover."""
        added = F.transform(at, lambda x, i: F.least(F.lit(size), F.coalesce(F.get(at, i + 1) - x, F.lit(size))))
        return F.aggregate(added, F.lit(0).cast("long"), lambda total, x: total + x)

    def places(keys: Column, repeated: Column) -> Column:
        few = F.filter(F.transform(keys, lambda x, i: F.when(F.array_contains(repeated, x), i)), lambda x: x.isNotNull())
        placed = F.sort_array(F.transform(keys, lambda x, i: F.struct(x.alias("key"), i.alias("at"))))
        many = let(
            placed,
            lambda s: F.filter(s, lambda x, i: (x["key"] == F.get(s, i - 1)["key"]) | (x["key"] == F.get(s, i + 1)["key"])),
        )
        # Looking each window up in a long list would take the square of its length.
        return F.when(F.size(repeated) <= 32, few).otherwise(F.sort_array(F.transform(many, lambda x: x["at"])))

    def in_repeats(keys: Column) -> Column:
        repeated = let(F.sort_array(keys), lambda s: F.filter(s, lambda x, i: x == F.get(s, i - 1)))
        return let(repeated, lambda r: F.when(F.size(r) > 0, let(places(keys, r), covered)).otherwise(0))

    windows = let(
        words,
        lambda w: F.transform(
            F.slice(w, 1, F.greatest(F.size(w) - (size - 1), F.lit(0))),
            lambda x, i: F.xxhash64(x, *(F.get(w, i + k) for k in range(1, size))),
        ),
    )
    return let(windows, in_repeats)


def _is_furniture(line: Column, n_words: Column) -> Column:
    """Phrases as whole words, one that begins or closes the line, no end of a sentence, and few words are signs."""
    lower = F.lower(line)
    count = lambda phrases: F.regexp_count(lower, F.lit(rf"\b(?:{'|'.join(phrases)})\b"))
    edge = rf"^\W*(?:{'|'.join(FURNITURE + INVITATIONS)})\b|\b(?:{'|'.join(FURNITURE)})\W*$"
    others = (lower.rlike(edge), ~lower.rlike(r"[.!?]\W*$"), n_words <= SHORT_LINE)
    signs = reduce(Column.__add__, (x.cast("int") for x in others), 2 * count(FURNITURE) + count(INVITATIONS))
    return lower.rlike("|".join(FURNITURE + INVITATIONS)) & (count(FURNITURE + INVITATIONS) > 0) & (signs >= MIN_SIGNS)


def line_fails(line: Column) -> Column:
    """Whether a line is page furniture or noise."""

    def judge(x: Column) -> Column:
        n, size = x["n"], x["size"]
        marks = size - F.length(_without(x["words"], SYMBOLS + "!"))
        separators = size - F.length(_without(x["words"], MENU))
        first_word = F.substring_index(F.trim(line), " ", 1)
        monotone = F.length(F.replace(x["words"], first_word, F.lit(""))) * 4 < size
        capitals = F.regexp_count(x["words"], F.lit(r"\p{Lu}"))
        furniture = (n < 30) & _is_furniture(line, n)
        menu = (separators >= 3) & (separators * 4 >= n)
        return (size > 0) & ((marks >= 3) & (marks * 12 > size) | menu | (n >= 8) & monotone | (n >= 3) & (capitals * 2 > size) | furniture)

    def measure(words: Column) -> Column:
        size = F.length(words)
        return F.struct(words.alias("words"), size.alias("size"), (F.length(line) - size + 1).alias("n"))

    return let(let(_without(line, SPACE), measure), judge)


def assess(docs: DataFrame, text: str = "text", clean: str = "clean_text", quality: str = "quality") -> DataFrame:
    """All of ``docs`` with the cleaned text and the measures and verdict in ``quality``; both replace columns of those names."""
    whole = F.coalesce(F.col(text), F.lit(""))
    chars = F.length(_without(whole, SPACE))
    lines = F.filter(F.split(whole, "\n"), lambda x: F.length(_without(x, SPACE)) > 0)
    measures = let(
        words_of(whole),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.when(F.size(w) >= 4, n_repeated_words(w)).otherwise(0).alias("n_repeat_words"),
        ),
    )
    measured = docs.withColumns(
        {
            clean: F.array_join(F.filter(F.split(whole, "\n"), lambda x: ~line_fails(x)), "\n"),
            quality: F.struct(
                measures.alias("words"),
                chars.cast("long").alias("word_chars"),
                (F.length(whole) - F.length(_without(whole, SYMBOLS))).cast("long").alias("n_symbols"),
                let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"),
            ),
        }
    )
    q = F.col(quality)
    failed = (q["words"]["n_words"] < MIN_WORDS) | (q["words"]["n_repeat_words"] > MAX_REPEATED * q["words"]["n_words"])
    kept = ~failed & (F.length(_without(F.col(clean), SPACE)) >= MIN_KEPT * q["word_chars"])
    fields = (q[x].alias(x) for x in ("word_chars", "n_symbols", "n_dup_lines"))
    words = (q["words"][x].alias(x) for x in ("n_words", "n_repeat_words"))
    return measured.withColumn(quality, F.struct(*words, *fields, failed.alias("base_failed"), kept.alias("kept")))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass, with cleaned texts."""
    clean, quality = spare_name(docs, "clean"), spare_name(docs, "quality")
    found = assess(docs, text, clean, quality).where(F.col(quality)["kept"])
    return found.withColumn(text, F.col(clean)).drop(clean, quality)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The measures and verdict of each document, with the text that cleaning leaves."""
    found = assess(read(spark, sf_dir, "documents").select("doc_id", "text"))
    fields = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return found.select("doc_id", *(f"quality.{x}" for x in fields), "clean_text")
