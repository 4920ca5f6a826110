"""Scalar column expressions: parsing, codes, units, bins and clamping.

Each function returns a native Spark ``Column`` so it runs inside whole-stage
code generation; nothing here evaluates Python per row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayframe import spec

# Decimal text as Python's float() accepts it, without nan: optional sign, then
# inf/infinity, or digits with single underscores between them, an optional
# point and fraction (or a point and digits), and an optional exponent.
_DIGITS = r"[0-9]+(_[0-9]+)*"
NUMBER_PATTERN = (
    rf"(?i)^[+-]?(inf|infinity|({_DIGITS}(\.({_DIGITS})?)?|\.{_DIGITS})(e[+-]?{_DIGITS})?)$"
)
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ascii(c: str | Column) -> Column:
    """Strip ASCII white space at both ends."""
    return F.btrim(_col(c), F.lit(" \t\n\x0b\f\r"))


def null_if_missing(c: str | Column, tokens: tuple[str, ...] = spec.MISSING_TOKENS) -> Column:
    """Null for empty text or an exact missing-value token; other text unchanged."""
    c = _col(c)
    return F.when(c.isin("", *tokens), F.lit(None).cast("string")).otherwise(c)


def parse_number(c: str | Column) -> Column:
    """Lenient decimal parse: trimmed number or infinity, anything else null."""
    trimmed = trim_ascii(c)
    return F.when(
        trimmed.rlike(NUMBER_PATTERN),
        F.translate(trimmed, "_", "").try_cast("double"),
    )


def normalize_age(c: str | Column) -> Column:
    """Age text to an int: '> 89' is 90, a trimmed whole number is itself, else -1."""
    c = _col(c)
    trimmed = trim_ascii(c)
    number = F.when(trimmed.rlike(WHOLE_NUMBER_PATTERN), trimmed.try_cast("int"))
    return (
        F.when(c == spec.AGE_OVER_89_TEXT, F.lit(spec.AGE_OVER_89))
        .otherwise(F.coalesce(number, F.lit(spec.AGE_MISSING)))
        .cast("int")
    )


def encode(c: str | Column, codes: Mapping[str, int], default: int) -> Column:
    """Exact-text code lookup; null and unlisted text take the default."""
    c = _col(c)
    out = None
    for text, code in codes.items():
        out = F.when(c == text, F.lit(code)) if out is None else out.when(c == text, F.lit(code))
    return out.otherwise(F.lit(default)).cast("int")


def encode_gender(c: str | Column) -> Column:
    return encode(c, spec.GENDER_CODES, spec.GENDER_DEFAULT)


def encode_ethnicity(c: str | Column) -> Column:
    return encode(c, spec.ETHNICITY_CODES, spec.ETHNICITY_DEFAULT)


def encode_status(c: str | Column) -> Column:
    return encode(c, spec.STATUS_CODES, spec.STATUS_DEFAULT)


def fahrenheit_to_celsius(c: str | Column) -> Column:
    """(v - 32) * (5 / 9), with the ratio computed first as the preset does."""
    return (_col(c) - F.lit(32.0)) * F.lit(5.0 / 9.0)


def bin_index(offset: str, width: int = spec.BIN_WIDTH) -> Column:
    """Offset column divided by width, truncated toward zero (bin 0 spans 2 * width - 1).

    Spark's integral ``div`` truncates like Java long division, so -59 gives 0
    and -60 gives -1; ``floor`` or time windows would split bin 0 instead.
    """
    return F.expr(f"CAST(`{offset}` DIV {int(width)} AS BIGINT)")


def clamp(c: str | Column, lo: float, hi: float) -> Column:
    """Clamp into [lo, hi]; null stays null, infinities go to the bounds."""
    c = _col(c)
    return F.when(c < F.lit(lo), F.lit(lo)).when(c > F.lit(hi), F.lit(hi)).otherwise(c)
