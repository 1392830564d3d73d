"""Column expressions for raw text: blanks, trimming, strict literals, hex."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (tabs, no-break spaces, ...), not only ASCII blanks.
_BLANK = r"(?U)^\s*\z"
_EDGE_SPACE = r"(?U)^\s+|\s+\z"
# A plain decimal or integer literal: sign, digits, optional point and
# fraction, optional exponent.  No NaN, infinity, thousands or decimal commas.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_HEX64 = r"^[0-9a-f]{64}\z"
# Common cells that need no trimming.
_ASCII_WORD = r"^[!-~]+\z"
_SHORT_WHOLE = r"^[0-9]{1,18}\z"
_PLAIN_DECIMAL = r"^[0-9]+(?:\.[0-9]+)?\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """Null, empty, or only white space."""
    c = col_of(c)
    return c.isNull() | c.rlike(_BLANK)


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def blank_to_null(c: str | Column) -> Column:
    """Trimmed text, or null when blank."""
    c = col_of(c)
    return F.when(c.rlike(_ASCII_WORD), c).when(is_blank(c), F.lit(None).cast("string")).otherwise(strip_ws(c))


def is_number_literal(c: str | Column) -> Column:
    return col_of(c).rlike(_NUMBER)


def is_short_whole(c: str | Column) -> Column:
    """At most 18 digits and nothing else: a whole number that fits a long."""
    return col_of(c).rlike(_SHORT_WHOLE)


def is_plain_decimal(c: str | Column) -> Column:
    """Digits, perhaps with a point and more digits, and nothing else."""
    return col_of(c).rlike(_PLAIN_DECIMAL)


def is_whole_literal(c: str | Column) -> Column:
    """A number literal whose value is whole, judged by its digits and exponent."""
    c = col_of(c)
    digits = F.regexp_replace(F.regexp_extract(c, r"^[+-]?([0-9.]+)", 1), r"\.", "")
    fraction = F.length(F.regexp_extract(c, r"\.([0-9]*)", 1))
    exponent = F.coalesce(F.regexp_extract(c, r"[eE]([+-]?[0-9]+)", 1).try_cast("int"), F.lit(0))
    solid = F.length(F.rtrim(digits, F.lit("0")))
    return is_number_literal(c) & ((solid == 0) | (fraction - exponent <= F.length(digits) - solid))


def is_hex64(c: str | Column) -> Column:
    """64 lower-case hexadecimal digits, nothing else."""
    return col_of(c).rlike(_HEX64)


def is_non_blank_text(c: Column) -> Column:
    """A string that is not blank."""
    return c.isNotNull() & ~c.rlike(_BLANK)


def sha256_hex(c: Column) -> Column:
    return F.sha2(c, 256)
