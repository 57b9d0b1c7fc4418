"""Column expressions for text fields of the logs."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A text is blank when it is NULL, empty or made only of whitespace, Unicode's included.
BLANK_PATTERN = r"^\p{javaWhitespace}*\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    c = col_of(c)
    return c.isNull() | c.rlike(BLANK_PATTERN)


def split_drop_trailing(c: Column | str, separator: str) -> Column:
    """Split on a literal separator the way line-oriented log tools do.

    Empty fields at the end are dropped, other empty fields stay.  An empty
    text gives one empty field; a text made only of separators gives none.
    NULL gives NULL.
    """
    c = col_of(c)
    sep = re.escape(separator)
    if separator == " ":
        # rtrim removes exactly the trailing spaces, without a regex.
        stripped = F.rtrim(c)
    else:
        stripped = F.regexp_replace(c, f"(?:{sep})+\\z", "")
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, sep, -1))
    )


def split_on_whitespace_chars(c: Column | str) -> Column:
    """Split on every single whitespace character, keeping empty fields."""
    return F.split(col_of(c), r"\s", -1)
