"""Whitespace tokens of a multi-valued text field.

A token is a maximal run of characters other than space, tab, line feed,
carriage return and form feed.  Extracting the runs (instead of splitting on
white space) never yields an empty token at the edges, so ``" 05  09 "``
gives exactly ``["05", "09"]``.  Null text gives a null array, which
``explode`` turns into no rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate tokens: space, tab, LF, CR, form feed.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"


def tokenize(text: Column | str) -> Column:
    """Array of the whitespace-separated tokens of ``text``, in order."""
    return F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), 0)


def token_number(token: Column | str) -> Column:
    """A digit token read as a base-10 ``int``: ``"05"`` and ``"5"`` both give 5.

    A token that is not a 32-bit integer fails the query (``raise_error``)
    instead of turning into null, whatever the session's ANSI setting.
    """
    c = _col(token)
    value = c.try_cast("int")
    bad = F.raise_error(F.concat(F.lit("token is not a 32-bit integer: "), c))
    return F.when(c.isNotNull() & value.isNull(), bad.cast("int")).otherwise(value)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
