"""Keyword matching and text formatting."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, lower, regexp_replace, replace

from millwright.functions.rules import first_match


def is_blank(text: str | Column) -> Column:
    """Check whether the text is null or empty. Whitespace does not count as blank."""
    return coalesce(text, lit("")) == ""


def contains_any(text: Column, keywords: Iterable[str]) -> Column:
    """Check whether the text contains any of the keywords as a substring."""
    return reduce(operator.or_, (text.contains(keyword) for keyword in keywords))


def first_keyword(text: Column, keywords: Iterable[str]) -> Column:
    """Return the first entry in `keywords` that the text contains, or null."""
    return first_match((text.contains(keyword), keyword) for keyword in keywords)


def slugify(text: str | Column) -> Column:
    """Lowercase the text and replace non-alphanumeric characters with underscores, for safe file and model names."""
    return regexp_replace(lower(text), r"[^\p{L}\p{M}\p{N}]", "_")


def csv_field(text: Column) -> Column:
    """Quote and escape text as a CSV field. Null becomes an unquoted empty field, so it stays distinct from ''."""
    quote = lit('"')
    return coalesce(concat(quote, replace(text, quote, lit('""')), quote), lit(""))
