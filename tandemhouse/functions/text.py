"""String expressions used when typing feeds and reading pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (Python's ``str.strip``).

    ``trim`` only removes the space character, so a regular expression with
    Unicode character classes is used instead.
    """
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def normalize_space(c: Column | str) -> Column:
    """XPath ``normalize-space``: collapse runs of space, tab, CR and LF into
    one space and drop them at both ends. Other characters, such as the
    no-break space, are kept."""
    return F.trim(F.regexp_replace(_col(c), r"[ \t\r\n]+", " "))


def null_if_empty(c: Column | str) -> Column:
    return F.nullif(_col(c), F.lit(""))


def language_items(c: Column | str, strip: bool = False) -> Column:
    """Split a comma-joined language list into its distinct non-empty items.

    Items are compared exactly unless ``strip`` is set, in which case outer
    whitespace is removed first. A NULL list gives an empty array.
    """
    items = F.split(F.coalesce(_col(c), F.lit("")), ",")
    if strip:
        items = F.transform(items, lambda x: strip_outer(x))
    return F.array_distinct(F.filter(items, lambda x: x != F.lit("")))
