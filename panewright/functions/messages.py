"""Formatting and parsing of the messages published to the result feeds."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    contains,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    substring,
    when,
)

_QUOTED_PATTERN = r"""('(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+")"""
_LABELLED_RESULT_PATTERN = (
    rf"(?s)\A\({_QUOTED_PATTERN}, (-?[0-9]+), {_QUOTED_PATTERN}\)\z"
)


def join_fields(*fields: Column | str) -> Column:
    """Join fields with commas. Nulls become empty strings to preserve field positions."""
    return concat_ws(",", *(coalesce(field, lit("")) for field in fields))


def quote_text(text: Column | str) -> Column:
    """Format text as a quoted string literal.

    Uses single quotes, or double quotes if the text contains a single quote but no double quote.
    Only backslashes and the enclosing quote character are backslash-escaped.
    """
    escaped = replace(text, lit("\\"), lit("\\\\"))
    single, double = lit("'"), lit('"')
    return when(
        contains(text, single) & ~contains(text, double),
        concat(double, escaped, double),
    ).otherwise(concat(single, replace(escaped, single, lit("\\'")), single))


def format_result(
    key: Column | str, amount_col: str, label: Column | str | None = None
) -> Column:
    """A result like `('SH-1', 35)`, or `('SH-1', 35, 'Store Profit')` with a label column."""
    parts = [quote_text(key), col(amount_col).cast("string")]
    if label is not None:
        parts.append(quote_text(label))
    return concat(lit("("), concat_ws(", ", *parts), lit(")"))


def parse_result(message: Column | str) -> Column:
    """Parse a `format_result` message into a struct of `result_key`, `amount` and `label`.

    Returns null unless the message is a labelled result with an integer amount.
    """
    key, amount_str, label = (
        regexp_extract(message, _LABELLED_RESULT_PATTERN, group) for group in (1, 2, 3)
    )
    amount = amount_str.try_cast("long")
    fields = {
        "result_key": _unquote_text(key),
        "amount": amount,
        "label": _unquote_text(label),
    }
    return when(
        amount.isNotNull(), struct(*(v.alias(name) for name, v in fields.items()))
    )


def _unquote_text(literal: Column) -> Column:
    return regexp_replace(
        substring(literal, 2, length(literal) - 2), r"(?s)\\(.)", "$1"
    )
