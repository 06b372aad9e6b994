"""Schemas and constraints for the university tables. All department files together form one database."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct, when

from askframe.operators.constraints import ForeignKey, any_null, get_first_violated_rule
from askframe.operators.documents import DOCUMENT, PARSED_COLUMN, parse_bundles
from askframe.operators.frames import explode_numbered
from askframe.operators.ranking import first_per_group
from askframe.session import map_concurrently
from askframe.sources.scratch import snapshot
from askframe.sources.warehouse import REJECT_REASON_COLUMN

# A record's position in the source files. Deduplication keeps the earliest record for each primary key.
LINEAGE_COLUMNS = ("file_id", "entry_no")
SECTION_KEY = ("course_id", "sec_id", "semester", "year")
_SECTION_FIELDS = "course_id string, sec_id string, semester string, year bigint"


@dataclass(frozen=True)
class Table:
    schema: str
    key: tuple[str, ...]
    check: str = "true"
    links: tuple[ForeignKey, ...] = ()


TABLES = {
    "instructor": Table(
        "id string, name string, dept_name string, salary double",
        ("id",),
        "name IS NOT NULL AND salary > 29000",
    ),
    "student": Table(
        "id string, name string, dept_name string, tot_cred bigint",
        ("id",),
        "name IS NOT NULL AND tot_cred >= 0",
    ),
    "course": Table(
        "course_id string, title string, dept_name string, credits bigint",
        ("course_id",),
        "credits > 0",
    ),
    "advisor": Table(
        "s_id string, i_id string",
        ("s_id",),
        links=(
            ForeignKey(("s_id",), "student", ("id",)),
            ForeignKey(("i_id",), "instructor", ("id",), on_delete="set null"),
        ),
    ),
    "prereq": Table(
        "course_id string, prereq_id string",
        ("course_id", "prereq_id"),
        links=(
            ForeignKey(("course_id",), "course", ("course_id",)),
            ForeignKey(("prereq_id",), "course", ("course_id",)),
        ),
    ),
    "section": Table(
        f"{_SECTION_FIELDS}, building string, room_number string",
        SECTION_KEY,
        "semester IN ('Fall', 'Winter', 'Spring', 'Summer') AND year BETWEEN 1702 AND 2099",
        links=(ForeignKey(("course_id",), "course", ("course_id",)),),
    ),
    "teaches": Table(
        f"id string, {_SECTION_FIELDS}",
        ("id", *SECTION_KEY),
        links=(
            ForeignKey(SECTION_KEY, "section", SECTION_KEY),
            ForeignKey(("id",), "instructor", ("id",)),
        ),
    ),
    "takes": Table(
        f"id string, {_SECTION_FIELDS}, grade string",
        ("id", *SECTION_KEY),
        links=(
            ForeignKey(SECTION_KEY, "section", SECTION_KEY),
            ForeignKey(("id",), "student", ("id",)),
        ),
    ),
}


def parse_campus_files(bundles: DataFrame, tables: Iterable[str]) -> DataFrame:
    """Parse the campus files once and snapshot the result, with one typed array column per table.

    Calling ``entries`` for a table then scans only that table's array column.
    """
    array_columns = [
        DOCUMENT[name].typed(f"array<struct<{TABLES[name].schema}>>").alias(name)
        for name in tables
    ]
    return snapshot(
        parse_bundles(bundles, "campus").select("*", *array_columns).drop(PARSED_COLUMN)
    )


def entries(files: DataFrame, table: str) -> DataFrame:
    """Return all records of a table, unvalidated, with their ``LINEAGE_COLUMNS``."""
    return explode_numbered(files, table, "entry_no", "entry").select(
        *LINEAGE_COLUMNS, "entry.*"
    )


def validate_in_dependency_order(
    files: DataFrame,
    tables: Iterable[str],
    materialize: Callable[[str, DataFrame], DataFrame],
    keys: Mapping[str, Column] | None = None,
) -> dict[str, DataFrame]:
    """Return each table's records that satisfy its row and foreign key constraints, keeping the first per primary key.

    ``materialize`` writes a table and returns the stored data. Child tables are validated against that, so no parent
    is recomputed and Spark can split skewed join keys. Independent tables are processed concurrently.
    ``keys`` maps table names to filters on their key columns, applied before any join or shuffle.
    """
    valid_tables: dict[str, DataFrame] = {}

    def validate_table(name: str) -> None:
        candidates = entries(files, name).filter((keys or {}).get(name, lit(True)))
        valid_tables[name] = materialize(
            name, _filter_valid_records(candidates, TABLES[name], valid_tables)
        )

    sorter = TopologicalSorter(
        {
            name: {foreign_key.parent for foreign_key in TABLES[name].links}
            for name in tables
        }
    )
    sorter.prepare()
    while ready := sorter.get_ready():
        map_concurrently(files.sparkSession, validate_table, ready)
        sorter.done(*ready)
    return valid_tables


def refused(
    candidates: DataFrame, table: str, loaded: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the records missing from the ``loaded`` table, each with its first applicable reject reason."""
    table_spec = TABLES[table]
    rejected = candidates.join(
        loaded[table], list(LINEAGE_COLUMNS), "left_anti"
    ).withColumn(REJECT_REASON_COLUMN, _get_row_violation(table_spec))
    for foreign_key in table_spec.links:
        is_orphan = isnull("_has_parent") & ~any_null(foreign_key.columns)
        rejected = _with_parent_flag(rejected, foreign_key, loaded)
        rejected = rejected.withColumn(
            REJECT_REASON_COLUMN,
            coalesce(REJECT_REASON_COLUMN, when(is_orphan, "orphan")),
        ).drop("_has_parent")
    return rejected.select(
        *candidates.columns,
        coalesce(REJECT_REASON_COLUMN, lit("duplicate")).alias(REJECT_REASON_COLUMN),
    )


def _filter_valid_records(
    candidates: DataFrame, table_spec: Table, parents: Mapping[str, DataFrame]
) -> DataFrame:
    valid = candidates.filter(_get_row_violation(table_spec).isNull())
    for foreign_key in table_spec.links:
        valid = _drop_orphans(
            valid,
            foreign_key,
            parents,
            optional=not set(foreign_key.columns) <= set(table_spec.key),
        )
    # Use a struct key: with separate key columns, Spark would reuse the last join's partitioning and inherit its skew.
    with_key = valid.withColumn("_key", struct(*table_spec.key))
    return first_per_group(with_key, ["_key"], LINEAGE_COLUMNS).select(
        *candidates.columns
    )


def _get_row_violation(table_spec: Table) -> Column:
    return get_first_violated_rule(
        {"null_key": ~any_null(table_spec.key), "bad_value": expr(table_spec.check)}
    )


def _with_parent_flag(
    df: DataFrame, foreign_key: ForeignKey, parents: Mapping[str, DataFrame]
) -> DataFrame:
    parent_keys = foreign_key.keys_of(parents[foreign_key.parent]).withColumn(
        "_has_parent", lit(True)
    )
    return df.join(parent_keys, list(foreign_key.columns), "left")


def _drop_orphans(
    df: DataFrame,
    foreign_key: ForeignKey,
    parents: Mapping[str, DataFrame],
    optional: bool,
) -> DataFrame:
    if not optional:
        return df.join(
            foreign_key.keys_of(parents[foreign_key.parent]),
            list(foreign_key.columns),
            "left_semi",
        )
    flagged = _with_parent_flag(df, foreign_key, parents)
    return flagged.filter(col("_has_parent") | any_null(foreign_key.columns)).drop(
        "_has_parent"
    )
