"""Parsing for the line format used by both feeds: strict UTF-8, comma-separated, unquoted."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    length,
    lit,
    split,
    substring,
    try_validate_utf8,
    when,
)

# Unicode White_Space and the four ASCII separators U+001C to U+001F, in code point order.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

INTEGER_PATTERN = r"\A[ \t]*[+-]?[0-9]+[ \t]*\z"


def clean_line(value: Column) -> Column:
    """Decode a binary or string value and trim whitespace. Return null for invalid UTF-8."""
    raw = value.cast("binary")

    def is_visible_ascii(position: int) -> Column:
        return substring(raw, position, 1).between(b"!", b"~")

    def decode_utf8(data: Column) -> Column:
        return try_validate_utf8(data.cast("string"))

    # Fast path: most lines only need CRLF removed, and dropping two bytes is much cheaper than trim.
    crlf_only = (
        (substring(raw, -2, 2) == b"\r\n") & is_visible_ascii(1) & is_visible_ascii(-3)
    )
    return when(crlf_only, decode_utf8(substring(raw, 1, length(raw) - 2))).otherwise(
        btrim(decode_utf8(raw), lit(WHITE_SPACE))
    )


def split_fields(value: Column, n_fields: int) -> Column:
    """Split a line into fields, leaving anything after the first `n_fields` in one element."""
    return split(clean_line(value), ",", n_fields + 1)


def parse_integer(field: Column) -> Column:
    """Parse a field as a 64-bit integer, returning null if it is invalid.

    The regex check is needed because a plain cast would also ignore control characters.
    """
    return when(field.rlike(INTEGER_PATTERN), field.try_cast("long"))
