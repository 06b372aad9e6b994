"""Data quality checks that report violations of database-style constraints, which files do not enforce."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from askframe.operators.frames import aggregate_to_rows, quoted


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key in which a child table's ``columns`` reference ``parent_columns`` of the ``parent`` table."""

    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]
    on_delete: Literal["cascade", "set null", "restrict"] = "cascade"

    def __post_init__(self):
        if self.on_delete not in ("cascade", "set null", "restrict"):
            raise ValueError(
                f"on_delete is 'cascade', 'set null' or 'restrict', not {self.on_delete!r}"
            )

    def keys_of(self, parent: DataFrame) -> DataFrame:
        """Select the parent's key columns, renamed to match the child's."""
        return parent.select(*self.parent_columns).toDF(*self.columns)


def any_null(columns: Iterable[str]) -> Column:
    return expr(" OR ".join(f"{quoted(column)} IS NULL" for column in columns))


def required(columns: Iterable[str]) -> dict[str, Column]:
    """Return a NOT NULL rule for each column, keyed by column name."""
    return {column: isnotnull(column) for column in columns}


def get_violated_rules(rules: Mapping[str, Column]) -> Column:
    """Return the sorted names of the rules a row violates. As with SQL CHECK, a rule that evaluates to null passes."""
    return array_compact(array(*(when(~rules[name], name) for name in sorted(rules))))


def get_first_violated_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule a row violates, in the given order, or null if all rules pass."""
    return coalesce(*(when(~condition, name) for name, condition in rules.items()))


def null_columns_message(columns: Sequence[str]) -> Column:
    """Return a message listing which of ``columns`` are null, or null if none are."""
    names = concat_ws(", ", *(when(isnull(column), column) for column in columns))
    return when(any_null(columns), concat(lit("missing "), names))


def count_rule_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return the ``rows_checked`` and ``violations`` counts for each ``rule``, computed in a single scan."""
    rule_counts = [
        struct(
            lit(name).alias("rule"),
            count("*").alias("rows_checked"),
            count_if(~condition).alias("violations"),
        )
        for name, condition in rules.items()
    ]
    return aggregate_to_rows(df, rule_counts)


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return keys that are duplicated or contain a null, with their ``row_count`` and ``distinct_rows``.

    Grouping by all columns first spreads a skewed key across partitions and merges exact duplicates before the shuffle.
    """
    row_counts = df.groupBy(*df.columns).agg(count("*").alias("_n"))
    key_counts = row_counts.groupBy(*key_cols).agg(
        F.sum("_n").alias("row_count"), count("*").alias("distinct_rows")
    )
    return key_counts.filter((col("row_count") > 1) | any_null(key_cols))


def find_orphan_keys(
    child: DataFrame, parent: DataFrame, foreign_key: ForeignKey
) -> DataFrame:
    """Return child keys with no matching parent, with their ``row_count``. Keys containing a null are ignored."""
    child_keys = (
        child.filter(~any_null(foreign_key.columns))
        .groupBy(*foreign_key.columns)
        .agg(count("*").alias("row_count"))
    )
    return child_keys.join(
        foreign_key.keys_of(parent).distinct(), list(foreign_key.columns), "left_anti"
    )


def find_dependency_violations(
    df: DataFrame, determinant: Sequence[str], dependent: str
) -> DataFrame:
    """Return ``determinant`` values that map to more than one ``dependent`` value, counting null as a value."""
    pairs = df.groupBy(*determinant, dependent).agg(count("*").alias("_n"))
    counts = count("*").alias("dependent_values"), F.sum("_n").alias("row_count")
    return pairs.groupBy(*determinant).agg(*counts).filter(col("dependent_values") > 1)
