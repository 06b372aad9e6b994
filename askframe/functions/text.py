"""String helpers for whitespace, names, tokenization, matching and templates."""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_max,
    btrim,
    coalesce,
    col,
    collate,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    left,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    substr,
    transform,
    trim,
    upper,
    when,
)

# Characters with the Unicode White_Space property. Spark's trim() only removes the ASCII space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Matches any whitespace run except a single ASCII space, which is by far the most common and needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"\p{IsWhite_Space}(?:\p{IsWhite_Space}++|(?<! ))"
_WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def squeeze(text: Column | str) -> Column:
    """Collapse each run of Unicode whitespace to a single space and trim both ends."""
    return trim(regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " "))


def full_name(
    first_name: Column | str = "first_name", last_name: Column | str = "last_name"
) -> Column:
    """Join the first and last name with a space, returning null if either is null."""
    return concat(first_name, lit(" "), last_name)


def capitalize(text: Column | str) -> Column:
    """Uppercase the first character and lowercase the rest. ``initcap`` would capitalize every word."""
    return concat(upper(left(text, lit(1))), lower(substr(text, lit(2))))


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase runs of Unicode letters and decimal digits, preserving order."""
    return transform(
        regexp_extract_all(text, lit(_WORD_PATTERN), 0), lambda word: lower(word)
    )


def empty_if_null(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def concat_sorted(values: Column | str, separator: str = ", ") -> Column:
    """Sort an array's non-null elements by code point and join them, returning null if there are none."""
    return when(
        array_max(values).isNotNull(), array_join(sort_array(values), separator)
    )


def group_concat(
    text: Column | str, separator: str = ", ", distinct: bool = False
) -> Column:
    """Concatenate a group's non-null strings, sorted for deterministic output; null if there are none."""
    return concat_sorted(
        collect_set(text) if distinct else collect_list(text), separator
    )


def collate_case_insensitive(
    text: Column | str, ignore_accents: bool = False
) -> Column:
    """Apply a case-insensitive collation for comparisons, grouping and joins."""
    return collate(text, "UNICODE_CI_AI" if ignore_accents else "UTF8_LCASE")


def fill_template(template: str, values: Mapping[str, Column] | None = None) -> Column:
    """Fill each ``{name}`` from ``values``, falling back to the column of that name. Nulls render as empty strings.

    Doubled braces escape a literal brace. Braces inside substituted values are not expanded.
    """
    parts = []
    for literal, name, _, _ in string.Formatter().parse(template):
        parts.append(lit(literal))
        if name is not None:
            parts.append(
                (values[name] if values and name in values else col(name)).cast(
                    "string"
                )
            )
    return concat_ws("", *parts)
