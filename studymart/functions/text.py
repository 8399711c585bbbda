"""Delimited list parsing and name normalization."""

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sha2,
    split,
    struct,
    to_json,
    transform,
    trim,
    unhex,
    when,
)

LIST_SEPARATOR = ";"

# Space, tab, line feed, carriage return and no-break space.
WHITESPACE_CHARS = " \t\n\r\u00a0"

# Placeholders that exports use for missing values.
NULL_MARKERS = ("", "NA", "N/A", "NULL", "\\N")


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, passing an existing Column through unchanged."""
    return col(column) if isinstance(column, str) else column


def split_list(text: Column | str, separator: str = LIST_SEPARATOR) -> Column:
    """Split text into untrimmed items. Empty text has none, but `a;` has an empty second item."""
    text = as_column(text)
    return when(text == "", array()).otherwise(split(text, re.escape(separator)))


def list_items(text: Column | str, separator: str = LIST_SEPARATOR) -> Column:
    """Return the distinct, trimmed items of a delimited list, or an empty array for null."""
    items = transform(split_list(text, separator), lambda item: trim(item))
    return coalesce(array_distinct(items), array())


def non_empty_items(text: Column | str, separator: str = LIST_SEPARATOR) -> Column:
    """Return `list_items` with empty strings removed."""
    return array_remove(list_items(text, separator), "")


def normalize_whitespace(text: Column | str, blanks: str = WHITESPACE_CHARS) -> Column:
    """Collapse each run of `blanks` into a single space and trim the result."""
    text = as_column(text)
    # Most values are already clean, and a substring check detects that much faster than a regex.
    substrings = ["  ", *blanks.replace(" ", "")]
    needs_cleanup = reduce(or_, map(text.contains, substrings))
    return trim(
        when(needs_cleanup, regexp_replace(text, f"[{blanks}]+", " ")).otherwise(text)
    )


def fold_name(name: Column | str, blanks: str = WHITESPACE_CHARS) -> Column:
    """Build a matching key by lowercasing a name and normalizing its whitespace."""
    return lower(normalize_whitespace(name, blanks))


def words(text: Column | str) -> Column:
    """Tokenize text in any script into lowercase words, returning an empty array for null."""
    tokens = regexp_extract_all(lower(text), lit(r"\p{L}[\p{L}\p{M}\p{N}]*"), 0)
    return coalesce(tokens, array())


def fingerprint(*columns: str) -> Column:
    """Hash the columns' full values with SHA-256, distinguishing nulls from empty strings."""
    return unhex(sha2(to_json(struct(*columns)), 256))
