"""Parsers for attributes embedded in the movie catalog's string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import array_distinct

from tallygrove.functions.numbers import first_number
from tallygrove.functions.strings import split_literal


def genre_list(genres: Column | str) -> Column:
    """Split pipe-delimited genres such as `Drama|Comedy`, keeping empty and duplicate entries."""
    return split_literal(genres, "|")


def genre_set(genres: Column | str) -> Column:
    """Return the distinct entries of `genre_list`."""
    return array_distinct(genre_list(genres))


def release_year(title: Column | str) -> Column:
    """Extract the four-digit year in parentheses at the end of a title, or null if absent."""
    return first_number(title, r"\(([0-9]{4})\) *\z")
