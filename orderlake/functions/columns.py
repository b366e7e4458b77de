"""Column expressions shared by the cleaning, star and reporting operators.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.config import Settings

# yyyy-MM-dd HH:mm:ss with a year other than 0000; the calendar check is left to the cast.
_TIMESTAMP_TEXT = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_DIGITS = r"^[0-9]+$"
# Loose number syntax accepted for money and coordinates.
_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ts(c: str | Column) -> Column:
    """Text ``yyyy-MM-dd HH:mm:ss`` (trimmed) to a zoneless timestamp; anything else to NULL."""
    t = F.trim(col(c))
    return F.when(t.rlike(_TIMESTAMP_TEXT), t.try_cast("timestamp_ntz"))


def parse_int(c: str | Column) -> Column:
    """Trimmed text made only of digits to an int; other text (and overflow) to NULL."""
    t = F.trim(col(c))
    return F.when(t.rlike(_DIGITS), t.try_cast("int"))


def parse_decimal(c: str | Column, precision: int = 18, scale: int = 2) -> Column:
    """Numeric text to a decimal rounded half-up to ``scale`` places; other text to NULL."""
    t = F.trim(col(c))
    return F.when(t.rlike(_NUMBER), t.try_cast(f"decimal({precision},{scale})"))


def pad_zip(c: str | Column) -> Column:
    """Rightmost five characters of '00000' followed by the trimmed text; NULL stays NULL."""
    return F.right(F.concat(F.lit("00000"), F.trim(col(c))), F.lit(5))


def norm_lower(c: str | Column) -> Column:
    return F.lower(F.trim(col(c)))


def norm_upper(c: str | Column) -> Column:
    return F.upper(F.trim(col(c)))


def ts_lit(value: dt.datetime) -> Column:
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def date_lit(value: dt.date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def in_scope(status: str | Column, cfg: Settings) -> Column:
    """True for a status that counts as a sale, false for others and for NULL."""
    return F.coalesce(col(status).isin(*cfg.in_scope_statuses), F.lit(False))


def in_window(ts: str | Column, cfg: Settings) -> Column:
    """True inside the half-open analysis window, false outside and for NULL."""
    t = col(ts)
    return F.coalesce((t >= ts_lit(cfg.window_start)) & (t < ts_lit(cfg.window_end)), F.lit(False))


def month_label(ts: str | Column) -> Column:
    return F.date_format(col(ts), "yyyy-MM")


def month_index(ts: str | Column) -> Column:
    """Calendar month number (year * 12 + month), so that month differences are exact."""
    t = col(ts)
    return F.year(t) * 12 + F.month(t)


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a zoneless timestamp, without time zones."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), col(ts))


def floor_days_between(start: str | Column, end: str | Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end`` (floored, so it can be negative)."""
    secs = F.timestamp_diff("SECOND", col(start), col(end))
    return F.floor(secs / F.lit(86400)).cast("int")


def distance_km(lat_a: str | Column, lng_a: str | Column, lat_b: str | Column, lng_b: str | Column) -> Column:
    """Great-circle distance of two points in degrees on a sphere of 6371 km; NULL if a coordinate is."""
    a, b = F.radians(col(lat_a)), F.radians(col(lat_b))
    half = lambda x: F.pow(F.sin(x / 2), 2)
    chord = half(b - a) + F.cos(a) * F.cos(b) * half(F.radians(col(lng_b)) - F.radians(col(lng_a)))
    # Rounding can lift the chord of opposite points just above 1.
    return F.when(chord.isNotNull(), 2 * 6371 * F.asin(F.sqrt(F.least(chord, F.lit(1.0)))))


def pct(numerator: Column, denominator: Column, scale: int = 2, precision: int = 5) -> Column:
    """100 * n / d of counts or money, rounded half-up once; NULL when the denominator is 0 or NULL."""
    n, d = ((x.cast("decimal(20,2)") * 100).cast("decimal(20,0)") for x in (numerator, denominator))
    # Whole numbers keep a quotient just below one half from being rounded twice.
    doubled = (F.abs(n) * (200 * 10**scale)).cast("decimal(38,0)") + F.abs(d)
    divisor = (F.abs(d) * 2).cast("decimal(38,0)")
    steps = F.try_divide(doubled - doubled % F.nullif(divisor, F.lit(0)), divisor)
    signed = F.when((n < 0) != (d < 0), -steps).otherwise(steps)
    return (signed.cast("decimal(20,0)") / 10**scale).cast(f"decimal({precision},{scale})")


def ratio(numerator: Column, denominator: Column) -> Column:
    """Unrounded n / d as double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def display_label(name: str | Column, acronyms: Iterable[tuple[str, str]]) -> Column:
    """Readable label of a snake_case name: words split on '_', acronyms kept, others capitalised.

    A word whose first character is a to z gets that character upper-cased; the rest of the
    word is kept as it is (the input is already lower case).
    """
    pairs = list(acronyms)
    mapping = F.create_map(*[F.lit(x) for pair in pairs for x in pair])
    words = F.split(F.regexp_replace(col(name), "_", " "), " ")

    def label_word(w: Column) -> Column:
        capitalised = F.when(
            w.rlike("^[a-z]"), F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, 2, 1 << 30))
        ).otherwise(w)
        return F.coalesce(F.try_element_at(mapping, w), capitalised)

    return F.array_join(F.transform(words, label_word), " ")


def sum_money(c: str | Column, precision: int = 28) -> Column:
    """Exact decimal sum, cast to the declared output type."""
    return F.sum(col(c)).cast(f"decimal({precision},2)")


def zero_money(c: Column, precision: int = 28) -> Column:
    return F.coalesce(c, F.lit(0)).cast(f"decimal({precision},2)")
