"""Compact JSON text of string values, built from JVM-side expressions.

Row and group identities are SHA-256 digests of compact JSON arrays, so the
JSON text must be exact: no spaces after separators, ``\\"`` and ``\\\\``,
the short escapes ``\\b \\f \\n \\r \\t``, other control characters as
``\\u00xx`` with lower-case hex, and, when ``ascii_only`` is set, every
character outside printable ASCII as ``\\uxxxx`` (surrogate pairs above
U+FFFF).  Spark's ``to_json`` differs (upper-case hex, no ASCII mode), so the
text is assembled here.  Quotes and backslashes are escaped per value with two
regex replacements; the whole array text is then split into characters only
when it holds a character that still needs escaping, which is rare, and that
character pass is one expression per array rather than one per value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_SHORT = {8: "\\b", 9: "\\t", 10: "\\n", 12: "\\f", 13: "\\r", 34: '\\"', 92: "\\\\"}


def _hex4(cp: Column) -> Column:
    return F.concat(F.lit("\\u"), F.lower(F.lpad(F.hex(cp), 4, "0")))


def _escape_char(ch: Column, ascii_only: bool, quotes: bool = True) -> Column:
    cp = F.ascii(ch)
    expr = None
    for code, text in _SHORT.items():
        if not quotes and code in (34, 92):
            continue
        cond = cp == code
        expr = F.when(cond, F.lit(text)) if expr is None else expr.when(cond, F.lit(text))
    expr = expr.when(cp < 32, _hex4(cp))
    if ascii_only:
        astral = cp - 0x10000
        pair = F.concat(
            _hex4(F.lit(0xD800) + F.shiftright(astral, 10)),
            _hex4(F.lit(0xDC00) + astral.bitwiseAND(F.lit(0x3FF))),
        )
        expr = expr.when(cp > 0xFFFF, pair).when(cp > 126, _hex4(cp))
    return expr.otherwise(ch)


def json_string(c: Column, ascii_only: bool = False) -> Column:
    """JSON text of a string column (``null`` for null)."""
    plain = r"^[\x20-\x7e]*\z" if ascii_only else r"^[^\x00-\x1f]*\z"
    fast = F.concat(
        F.lit('"'),
        F.regexp_replace(F.regexp_replace(c, r"\\", r"\\\\"), '"', r'\\"'),
        F.lit('"'),
    )
    slow = F.concat(
        F.lit('"'),
        F.array_join(F.transform(F.split(c, ""), lambda ch: _escape_char(ch, ascii_only)), ""),
        F.lit('"'),
    )
    return F.when(c.isNull(), F.lit("null")).when(c.rlike(plain), fast).otherwise(slow)


def _quoted(c: Column) -> Column:
    """``"value"`` with only quotes and backslashes escaped, or ``null``."""
    escaped = F.regexp_replace(F.regexp_replace(c, r"\\", r"\\\\"), '"', r'\\"')
    return F.when(c.isNull(), F.lit("null")).otherwise(F.concat(F.lit('"'), escaped, F.lit('"')))


def json_string_array(cols: Sequence[Column], ascii_only: bool = False) -> Column:
    """Compact JSON array of string columns, nulls as ``null``.

    Spark's ``to_json`` already writes this text for every value except
    those with control characters (it prints their hex digits in upper case)
    and, in ASCII mode, non-ASCII characters (it keeps them).  Only arrays
    holding one of those, which are rare, are assembled character by
    character.
    """
    native = F.to_json(F.array(*[c.cast("string") for c in cols]))
    needs_fix = native.rlike(r"\\u00[0-9A-F]{2}")
    if ascii_only:
        needs_fix = needs_fix | ~native.rlike(r"^[\x20-\x7e]*\z")
    text = F.concat(F.lit("["), F.concat_ws(",", *[_quoted(c) for c in cols]), F.lit("]"))
    return F.when(needs_fix, escape_rest(text, ascii_only)).otherwise(native)


def escape_rest(text: Column, ascii_only: bool) -> Column:
    """Escape control characters (and, with ``ascii_only``, every character
    outside printable ASCII) of JSON text whose quotes and backslashes are
    already escaped."""
    plain = r"^[\x20-\x7e]*\z" if ascii_only else r"^[^\x00-\x1f]*\z"
    slow = F.array_join(
        F.transform(F.split(text, ""), lambda ch: _escape_char(ch, ascii_only, quotes=False)), "")
    return F.when(text.rlike(plain), text).otherwise(slow)
