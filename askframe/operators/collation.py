"""Grouping and joining texts as a database with a case- and accent-insensitive collation does.

Texts are equal if they are at the primary level of the Unicode Collation Algorithm, without trailing spaces. So Müller
meets MULLER and ß meets ss, while inner spaces, hyphens and apostrophes keep texts apart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collate, count, rtrim

from askframe.operators.frames import quoted
from askframe.sources.scratch import snapshot
from askframe.sources.tables import broadcast_if_small

INSENSITIVE = "UNICODE_CI_AI"


def collation_key(text: Column | str, collation: str = INSENSITIVE) -> Column:
    """A text as a key to compare, sort, group or join on."""
    return collate(rtrim(text), collation)


def collated_groups(
    df: DataFrame, column: str, collation: str = INSENSITIVE
) -> DataFrame:
    """Per group of equal non-null texts, the ``representative`` and the number of exactly distinct ``spellings``.

    The key of a collated group is whichever spelling came first. The representative is the least by code point, and so
    the same in every run. Exact copies are merged beforehand, since collating is the costly part.
    """
    spellings = (
        df.select(collate(quoted(column), "UTF8_BINARY").alias("spelling"))
        .dropna()
        .distinct()
    )
    groups = spellings.groupBy(collation_key("spelling", collation).alias("key"))
    return groups.agg(
        F.min("spelling").alias("representative"), count("*").alias("spellings")
    ).drop("key")


def collated_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[tuple[str, str]],
    how: str = "inner",
    collation: str = INSENSITIVE,
) -> DataFrame:
    """An equi-join on pairs of a left and a right text column. Both sides keep their own spellings."""
    keys = [
        (
            collation_key(left[quoted(one)], collation),
            collation_key(right[quoted(other)], collation),
        )
        for one, other in on
    ]
    return left.join(right, [one == other for one, other in keys], how)


def with_representative(
    df: DataFrame, column: str, collation: str = INSENSITIVE
) -> DataFrame:
    """Add the columns of ``collated_groups`` to each row, so that later steps can compare exactly; null for null."""
    groups = broadcast_if_small(snapshot(collated_groups(df, column, collation)))
    return collated_join(df, groups, [(column, "representative")], "left", collation)
