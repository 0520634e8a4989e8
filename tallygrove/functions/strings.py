"""Column expressions for splitting, stripping, sorting and joining strings."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    col,
    format_string,
    lit,
    lower,
    sort_array,
    split,
    struct,
    transform,
    when,
)

# Characters with the Unicode White_Space property, plus the separators U+001C to U+001F.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's `trim` removes only U+0020."""
    return btrim(text, lit(WHITESPACE))


def blank_to_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return when(text != "", text)


def split_literal(text: Column | str, separator: str) -> Column:
    """Split on a literal `separator`, keeping empty strings, including trailing ones."""
    return split(text, re.escape(separator))


def tokens(text: Column | str, multiline: bool = False) -> Column:
    """Tokenize on single spaces, keeping empty tokens and applying no normalization.

    With `multiline`, also split on line endings, as if the text were read line by line.
    """
    return split(text, r"\r\n|[\r\n ]" if multiline else " ")


def words(text: Column | str, multiline: bool = False) -> Column:
    """Return the non-empty `tokens`."""
    return array_remove(tokens(text, multiline), "")


def case_insensitive_sort_keys(text: str) -> list[Column]:
    """Return case-insensitive sort keys that break ties by code point."""
    return [lower(text), col(text)]


def sort_ignoring_case(texts: Column) -> Column:
    """Sort an array of strings in the order defined by `case_insensitive_sort_keys`."""
    keyed = transform(texts, lambda text: struct(lower(text), text.alias("text")))
    return sort_array(keyed)["text"]


def join_list(texts: Column | str) -> Column:
    """Format an array as `a, b, c`."""
    return array_join(texts, ", ")


def pad_code(number: Column, width: int = 2) -> Column:
    """Zero-pad an integer to `width`; `numbers.to_long` parses it back."""
    return when(number.isNotNull(), format_string(f"%0{width}d", number))
