"""Discover a table's functional dependencies with a level-wise search over the number of determinant columns.

A column set is a candidate only if none of its columns is determined by the others, and only for dependents that no
proper subset determines. Two rows are enough to disprove a candidate, so candidates are first checked against samples
of increasing size, which prunes nearly all of them. Only the full table can confirm a candidate. All candidates at the
same level share these scans.

Determinant values are compared exactly. Dependent values are compared by 64-bit hash, only within their group.
"""

from __future__ import annotations

import itertools
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_or,
    bool_or,
    col,
    expr,
    from_json,
    lit,
    posexplode,
)

from askframe.functions.identity import to_canonical_string
from askframe.operators.frames import quoted
from askframe.session import shuffle_width
from askframe.sources.scratch import counted_snapshot
from askframe.sources.tables import literal_table

SMALLEST_SAMPLE = 64
_SAMPLE_GROWTH = 24
_SETS_PER_SCAN = 1024
_BYTES_PER_WORD = 8

# Maps each set of determinant columns to its candidate dependent columns.
_Candidates = dict[tuple[str, ...], list[str]]


@dataclass
class Dependencies:
    """A table's ``columns`` and its minimal functional dependencies, stored as ``dependents`` keyed by determinant."""

    columns: list[str]
    dependents: _Candidates

    def determined_by(self, columns: Iterable[str]) -> set[str]:
        """Return ``columns`` and every column they determine (the attribute closure), up to the searched width."""
        sorted_cols = sorted(columns)
        subsets = (
            subset
            for width in range(len(sorted_cols) + 1)
            for subset in itertools.combinations(sorted_cols, width)
        )
        return {
            *sorted_cols,
            *(
                column
                for subset in subsets
                for column in self.dependents.get(subset, ())
            ),
        }

    def is_key(self, columns: Iterable[str]) -> bool:
        return self.determined_by(columns) == set(self.columns)

    def is_transitive(self, determinant: tuple[str, ...], dependent: str) -> bool:
        """Return whether the dependency holds via a third column that does not determine ``determinant``, violating 3NF."""
        intermediates = self.determined_by(determinant) - {*determinant, dependent}
        closures = (self.determined_by([column]) for column in intermediates)
        return any(
            dependent in closure and not closure.issuperset(determinant)
            for closure in closures
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        rows = (
            (
                ",".join(columns),
                dependent,
                len(columns),
                self.is_key(columns),
                self.is_transitive(columns, dependent),
            )
            for columns, dependents in self.dependents.items()
            for dependent in dependents
        )
        schema = "determinant string, dependent string, width int, is_key boolean, transitive boolean"
        return literal_table(spark, rows, schema)


def find_dependencies(df: DataFrame, max_width: int = 2) -> Dependencies:
    """Find the minimal functional dependencies with at most ``max_width`` determinant columns that hold in all rows.

    Columns may be of any type. Null is treated as a single value, and duplicate rows do not affect the result. Constant
    columns, and all columns of an empty table, depend on the empty set.
    """
    if max_width < 0:
        raise ValueError("max_width must not be negative")
    found = Dependencies(sorted(df.columns), {})
    canonical_values = array(
        *(
            to_canonical_string(col(quoted(name)), df.schema[name].dataType)
            for name in found.columns
        )
    )
    # Each row is exploded once per candidate, so repartition even a small table across all tasks.
    full_df, size = counted_snapshot(
        df.select(canonical_values.alias("texts")).repartition(
            shuffle_width(df.sparkSession)
        )
    )
    samples = list(_iter_nested_samples(full_df, size))[::-1]
    for width in range(min(max_width, len(found.columns)) + 1):
        for batch in itertools.batched(
            _generate_candidates(found, width).items(), _SETS_PER_SCAN
        ):
            found.dependents |= _verify_candidates(
                dict(batch), found.columns, samples, full_df
            )
    return found


def extract_lookup_tables(
    df: DataFrame, found: Dependencies
) -> tuple[DataFrame, dict[tuple[str, ...], DataFrame]]:
    """Move columns with a non-key determinant into lookup tables. Return the remaining table and the lookups by key.

    Determinants with the fewest columns are processed first, so a chain of dependencies becomes a chain of tables.
    Among equivalent determinants, the leftmost is retained. The decomposition is lossless: joining the lookups back in
    reverse order with null-safe equality reproduces the original rows exactly.
    """

    def sort_key(columns: tuple[str, ...]) -> tuple:
        return (
            len(columns),
            len(found.determined_by(columns)),
            sorted(map(df.columns.index, columns)),
        )

    remaining_cols, lookups = df.columns, {}
    for key in sorted(found.dependents, key=sort_key):
        lookup_cols = [
            column
            for column in remaining_cols
            if column in found.determined_by(key) and column not in key
        ]
        if lookup_cols and set(key) <= set(remaining_cols) and not found.is_key(key):
            lookups[key] = df.select(*map(quoted, [*key, *lookup_cols])).distinct()
            remaining_cols = [
                column for column in remaining_cols if column not in lookup_cols
            ]
    return df.select(*map(quoted, remaining_cols)), lookups


def _iter_nested_samples(rows: DataFrame, size: int) -> Iterator[DataFrame]:
    while size >= SMALLEST_SAMPLE * _SAMPLE_GROWTH:
        rows, size = counted_snapshot(rows.sample(1 / _SAMPLE_GROWTH, seed=0))
        yield rows


def _generate_candidates(found: Dependencies, width: int) -> _Candidates:
    candidates = {}
    for columns in itertools.combinations(found.columns, width):
        if not any(
            column in found.determined_by(set(columns) - {column}) for column in columns
        ):
            candidates[columns] = sorted(
                set(found.columns) - found.determined_by(columns)
            )
    return {
        columns: dependents for columns, dependents in candidates.items() if dependents
    }


def _verify_candidates(
    candidates: _Candidates,
    columns: list[str],
    samples: list[DataFrame],
    whole: DataFrame,
) -> _Candidates:
    """Return the candidates that hold in the full table. After a full scan, only partly disproved ones are rechecked."""
    byte_indices = itertools.cycle(range(_BYTES_PER_WORD))
    confirmed = {}
    for rows in itertools.chain(samples, itertools.repeat(whole)):
        if not candidates:
            return confirmed
        valid, unresolved = _evaluate_candidates(
            rows, columns, candidates, next(byte_indices)
        )
        confirmed, candidates = (
            (confirmed | valid, unresolved)
            if rows is whole
            else (confirmed, valid | unresolved)
        )


def _evaluate_candidates(
    rows: DataFrame, columns: list[str], candidates: _Candidates, byte_index: int
) -> tuple[_Candidates, _Candidates]:
    """Return the candidates that hold in ``rows``, and the others narrowed to the dependents not yet disproved.

    A combined hash of all dependents detects whether any of them varies within a group. The byte at ``byte_index`` of
    each column's hash, packed eight to a word, identifies which ones. This has no false positives, and a column missed
    because of a collision is caught with a different byte.
    """
    exploded = _explode_by_candidate(rows, columns, candidates, byte_index)
    key_cols, word_cols = (
        [name for name in exploded.columns if name.startswith(prefix)]
        for prefix in ("key_", "word_")
    )
    diff_exprs = (
        expr(f"bit_or({word}) ^ bit_and({word}) AS {word}") for word in word_cols
    )
    groups = exploded.groupBy("number", *key_cols).agg(
        expr("min(digest) < max(digest) AS varies"), *diff_exprs
    )
    results = (
        groups.groupBy("number")
        .agg(bool_or("varies"), *map(bit_or, word_cols))
        .collect()
    )

    valid = dict(candidates)
    unresolved = {}
    determinants = list(candidates)
    for index, varies, *diff_masks in results:
        if varies:
            column_diffs = dict(
                zip(columns, struct.pack(f"<{len(diff_masks)}q", *diff_masks))
            )
            if remaining := [
                name
                for name in valid.pop(determinants[index])
                if not column_diffs[name]
            ]:
                unresolved[determinants[index]] = remaining
    return valid, unresolved


def _explode_by_candidate(
    rows: DataFrame, columns: list[str], candidates: _Candidates, byte_index: int
) -> DataFrame:
    """Emit each row once per candidate, with its ``number``, keys, dependents' ``digest`` and packed hash bytes."""
    indices = range(len(columns))
    width = len(next(iter(candidates)))
    hashes = ", ".join(f"xxhash64(texts[{i}], isnull(texts[{i}]))" for i in indices)
    byte_exprs = (
        f"shiftleft(shiftright(hashes[{i}], {8 * byte_index}) & 255, {8 * (i % _BYTES_PER_WORD)})"
        for i in indices
    )
    words = {
        f"word_{i}": expr(" | ".join(batch))
        for i, batch in enumerate(itertools.batched(byte_exprs, _BYTES_PER_WORD))
    }
    hashed = rows.withColumn("hashes", expr(f"array({hashes})")).withColumns(words)

    encoded_candidates = [
        [[*map(columns.index, names)] for names in candidate]
        for candidate in candidates.items()
    ]
    explode_expr = posexplode(
        from_json(lit(str(encoded_candidates)), "array<array<array<int>>>")
    ).alias("number", "sides")
    keys = (f"get(texts, sides[0][{i}]) AS key_{i}" for i in range(width))
    dependents = ", ".join(
        f"get(hashes, get(sides[1], {i}))"
        for i in range(max(map(len, candidates.values())))
    )
    return hashed.select("*", explode_expr).selectExpr(
        "number", *keys, f"xxhash64({dependents}) AS digest", *words
    )
