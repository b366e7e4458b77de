"""Personal data in text: patterns propose spans, checksums confirm them, context scores them.

Each kind has a pattern, a test that a match must pass and a score; words just before
a match can raise the score. Matches of a kind are leftmost and don't overlap. Some
kinds need their context to be reported at all.

All of it is one built-in expression per row. Spans count characters from 0, with the
end outside. Null and empty texts have no spans; equal rows give equal results.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.tables import let, read

CONTEXT_CHARS = 40
THRESHOLD = 0.5


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_address(match: Column) -> Column:
    part = lambda x: F.regexp_replace(x, "^0+(?=.)", "")
    return F.forall(F.split(match, r"\."), lambda x: (F.length(part(x)) <= 3) & (F.lpad(part(x), 3, "0") <= "255"))


def luhn(digits: Column) -> Column:
    """Whether the last digit is the right check digit: from the right, each second digit counts double."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda x, i: F.coalesce(x.cast("int"), F.lit(0)) * (1 + i % 2))
    return F.aggregate(values, F.lit(0), lambda total, x: total + x - F.when(x > 9, 9).otherwise(0)) % 10 == 0


def _is_card(match: Column) -> Column:
    return F.length(_digits(match)).between(16, 19) & luhn(_digits(match))


def mod_97(account: Column) -> Column:
    """Whether an international account number, its first four characters moved last, leaves 1 divided by 97."""
    moved = F.concat(F.substring(account, 5, 40), F.substring(account, 1, 4))
    code = lambda x: F.when(x.rlike("[0-9]"), F.ascii(x) - 48).otherwise(F.ascii(x) - 55)
    step = lambda total, x: F.when(x == "", total).otherwise((total * F.when(x.rlike("[0-9]"), 10).otherwise(100) + code(x)) % 97)
    return F.aggregate(F.split(moved, ""), F.lit(0), step) == 1


#: Characters of an international account number, by country.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _account_pattern() -> str:
    """Account numbers, with or without spaces: as long as their country's are, so that words after them stay apart.

    Those of other countries end where capitals and digits do.
    """
    rest = lambda n: f"[0-9]{{2}}(?: ?[A-Z0-9]){{{n}}}"
    known = [f"(?:{countries.replace(' ', '|')}){rest(size - 4)}" for size, countries in ACCOUNT_LENGTHS.items()]
    others = f"(?!{'|'.join(ACCOUNT_LENGTHS.values()).replace(' ', '|')})[A-Z]{{2}}{rest('11,30')}+"
    return f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*known, others])})(?![A-Za-z0-9])"


class Kind(NamedTuple):
    name: str
    pattern: str
    passes: Callable[[Column], Column]
    score: float
    context: str  # words before a match that add half a point


#: Possessive repeats and checks of the character before keep matching linear in long runs.
BASE_KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda x: F.lit(True), 0.9, "mail|contact"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_address, 0.6, "ip|server|host|address"),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", _is_card, 0.8, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda x: F.length(_digits(x)).between(8, 15), 0.7, "phone|tel|call|mobile"),
)
MORE_KINDS = (
    Kind("iban", _account_pattern(), lambda x: mod_97(F.replace(x, F.lit(" "), F.lit(""))), 0.9, "iban|account|bank"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda x: ~x.rlike("^(000|666|9)|-00-|-0000"), 0.3, "ssn|social|security"),
    Kind("secret", r"(?<![A-Za-z0-9_])[A-Za-z0-9_]{24,128}+(?![A-Za-z0-9_])", lambda x: x.rlike("[0-9]") & x.rlike("[A-Za-z]"), 0.2, "token|secret|password|passwd|api.?key"),
)


def matches(text: Column, pattern: str) -> Column:
    """(start, end, match) of every match: the gaps between matches give their places."""
    gaps = lambda found: F.zip_with(F.split(text, pattern, -1), found, lambda gap, x: F.struct(F.length(gap).alias("gap"), x.alias("match")))
    none = F.array().cast("array<struct<start:int,end:int,match:string>>")

    def place(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), x["match"].alias("match"))
        return F.struct(end.alias("at"), F.when(x["match"].isNull(), state["spans"]).otherwise(F.concat(state["spans"], F.array(span))).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return let(F.regexp_extract_all(text, F.lit(pattern), 0), lambda x: F.when(F.size(x) == 0, none).otherwise(F.aggregate(gaps(x), start, place, lambda s: s["spans"])))


def _found(text: Column, kind: Kind) -> Column:
    valid = F.filter(matches(text, kind.pattern), lambda x: kind.passes(x["match"]))

    def scored(x: Column) -> Column:
        begin = F.greatest(x["start"] - CONTEXT_CHARS, F.lit(0))
        near = F.lower(F.substring(text, begin + 1, x["start"] - begin)).rlike(kind.context)
        score = F.least(F.lit(1.0), F.lit(kind.score) + F.when(near, 0.5).otherwise(0.0))
        return F.struct(F.lit(kind.name).alias("kind"), x["start"].alias("start"), x["end"].alias("end"), score.alias("score"))

    return F.transform(valid, scored)


def find(docs: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """All of ``docs`` with (kind, start, end, score) of what was found, by kind and then by place; ``spans`` replaces a column of that name."""
    whole = F.coalesce(F.col(text), F.lit(""))
    found = F.concat(*(_found(whole, kind) for kind in (*BASE_KINDS, *MORE_KINDS)))
    return docs.withColumn(spans, F.filter(found, lambda x: x["score"] >= THRESHOLD))


def _is(*kinds: str) -> Callable[[Column], Column]:
    return lambda x: x["kind"].isin(*kinds)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What personal data each document holds, and where."""
    found = find(read(spark, sf_dir, "documents").select("doc_id", "text"), spans="found")
    base = [kind.name for kind in BASE_KINDS]
    counts = (F.size(F.filter("found", _is(k))).cast("long").alias(f"n_{k}") for k in base)
    digest = F.sha2(_listed(F.filter("found", _is(*base))), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), _listed(F.col("found")).alias("spans"), F.col("found").alias("findings"))
