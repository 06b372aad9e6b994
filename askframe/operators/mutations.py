"""UPDATE and DELETE as transformations that return a table's next version for a ``Warehouse`` to publish."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from askframe.operators.closure import with_ancestors, with_descendants
from askframe.operators.constraints import ForeignKey, any_null
from askframe.operators.frames import union_all
from askframe.sources.scratch import counted_snapshot
from askframe.sources.tables import broadcast_if_small
from askframe.sources.warehouse import Draft

_MARKER_COLUMNS = ("_restricted", "_chosen", "_deleted", "_cleared")

# A table name and the columns of that table referenced by a foreign key.
_Key = tuple[str, tuple[str, ...]]


def update_where(
    df: DataFrame,
    condition: Column,
    assignments: Mapping[str, Column],
    updated_at: datetime | None = None,
    timestamp_col: str = "last_update",
) -> DataFrame:
    """Apply ``assignments`` to matching rows, and set ``timestamp_col`` if ``updated_at`` is given. Types are preserved."""
    updates = (
        {**assignments, timestamp_col: lit(updated_at)} if updated_at else assignments
    )
    return df.withColumns(
        {
            name: when(condition, value.cast(df.schema[name].dataType)).otherwise(
                col(name)
            )
            for name, value in updates.items()
        }
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Drop the rows where the condition is true. Rows where it is null are kept, as in SQL."""
    return df.filter(~condition | condition.isNull())


def classify_deletes(
    requested_df: DataFrame, child_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Check ON DELETE RESTRICT per row: ``outcome`` is 'restricted' if a child references the key, else 'deleted'."""
    referenced_keys_df = (
        child_df.select(*key_cols).distinct().withColumn("outcome", lit("restricted"))
    )
    return requested_df.join(referenced_keys_df, list(key_cols), "left").fillna(
        {"outcome": "deleted"}
    )


def cascade_key_updates(
    child_df: DataFrame,
    key_col: str,
    mapping_df: DataFrame,
    old_key_col: str,
    new_key_col: str,
) -> DataFrame:
    """Apply ON UPDATE CASCADE to child rows. Rows without a new key keep the old one and are flagged ``is_orphan``."""
    joined_df = child_df.join(
        mapping_df.select(old_key_col, new_key_col),
        col(key_col) == col(old_key_col),
        "left",
    )
    updated_df = joined_df.withColumn(key_col, coalesce(new_key_col, key_col))
    return updated_df.select(*child_df.columns, isnull(new_key_col).alias("is_orphan"))


@dataclass(frozen=True)
class Deletion:
    """A table's rows, with marker columns recording how a delete affects each one."""

    marked: DataFrame

    @property
    def deleted(self) -> DataFrame:
        return self.marked.filter("_deleted").drop(*_MARKER_COLUMNS)

    @property
    def remaining(self) -> DataFrame:
        return self.marked.filter(~col("_deleted")).drop(*_MARKER_COLUMNS)

    @property
    def outcomes(self) -> DataFrame:
        """Every row with its ``outcome``.

        Directly targeted rows are 'restricted' or 'deleted'. Others are 'cascaded', 'cleared' (SET NULL), or 'kept'.
        """
        marker_labels = zip(
            _MARKER_COLUMNS, ("restricted", "deleted", "cascaded", "cleared")
        )
        outcome = coalesce(
            *(when(col(marker), label) for marker, label in marker_labels), lit("kept")
        )
        return self.marked.withColumn("outcome", outcome).drop(*_MARKER_COLUMNS)

    def write(self, draft: Draft, table_name: str) -> tuple[int, int, int, int]:
        """Write the remaining rows and return the original, deleted, set-null and written row counts."""
        observation = Observation()
        observed_df = self.marked.observe(
            observation,
            count("*").alias("before"),
            count_if("_deleted").alias("deleted"),
            count_if(col("_cleared") & ~col("_deleted")).alias("set_null"),
        )
        written_df = draft.replace(table_name, Deletion(observed_df).remaining)
        return (
            observation.get["before"],
            observation.get["deleted"],
            observation.get["set_null"],
            written_df.count(),
        )


def cascade_deletes(
    tables: Mapping[str, DataFrame],
    conditions: Mapping[str, Column],
    foreign_keys: Mapping[str, Sequence[ForeignKey]],
) -> dict[str, Deletion]:
    """Delete by a condition per table, following foreign keys to any depth. Unresolved references are left unchanged.

    Foreign keys may form cycles, within a table or across several. A key's deleted values are recomputed whenever
    those of an upstream key grow, until a fixed point is reached. Without cycles each key is computed once, and a
    self-reference takes about log(depth) iterations. Deleting any row in a cycle deletes the whole cycle.

    ON DELETE RESTRICT is checked independently for each targeted row, against the input tables. A row is kept if its
    cascade would delete a row referenced by a restricting foreign key; the other targeted rows are still deleted.
    """
    foreign_keys = {
        name: [link for link in foreign_keys.get(name, ()) if link.parent in tables]
        for name in tables
    }
    cascade_fks = {
        name: [link for link in foreign_keys[name] if link.on_delete == "cascade"]
        for name in tables
    }
    restricted_values = _find_restricted_keys(tables, foreign_keys, cascade_fks)
    foreign_keys = {
        name: [link for link in foreign_keys[name] if link.on_delete != "restrict"]
        for name in tables
    }
    deleted_values: dict[_Key, DataFrame] = {}

    def build_deletion(table_name: str, fks_to_apply: Sequence[ForeignKey]) -> Deletion:
        is_targeted = coalesce(conditions.get(table_name, lit(False)), lit(False))
        is_restricted = col("_needed")
        markers = dict(
            zip(
                _MARKER_COLUMNS,
                (
                    is_targeted & is_restricted,
                    is_targeted,
                    is_targeted & ~is_restricted,
                    lit(False),
                ),
            )
        )
        marked_df = (
            _flag_restricted_rows(
                tables[table_name],
                table_name,
                restricted_values if table_name in conditions else {},
            )
            .withColumns(markers)
            .drop("_needed")
        )
        for link in fks_to_apply:
            marked_df = (
                _apply_on_delete(
                    marked_df, link, deleted_values[_get_referenced_key(link)]
                )
                if _get_referenced_key(link) in deleted_values
                else marked_df
            )
        return Deletion(marked_df)

    sorted_keys = _sort_keys_topologically(
        [
            _get_referenced_key(link)
            for table_fks in foreign_keys.values()
            for link in table_fks
        ],
        cascade_fks,
    )
    pending_keys, value_counts = set(sorted_keys), {}
    while pending_keys:
        pending_keys.remove(key := min(pending_keys, key=sorted_keys.index))
        table_name, columns = key
        values_df, value_count = counted_snapshot(
            build_deletion(table_name, cascade_fks[table_name])
            .deleted.select(*columns)
            .distinct()
        )
        if value_count != value_counts.get(key):
            for link in cascade_fks[table_name]:
                if value_count and _get_referenced_key(link) == key:
                    values_df, value_count = counted_snapshot(
                        _expand_self_referencing_keys(
                            values_df, tables[table_name], link, with_descendants
                        )
                    )
            deleted_values[key], value_counts[key] = values_df, value_count
            pending_keys |= {
                child_key
                for child_key in sorted_keys
                if key in map(_get_referenced_key, cascade_fks[child_key[0]])
            }
    # Apply SET NULL last, since a cascading foreign key may share the same columns.
    return {
        name: build_deletion(
            name,
            sorted(foreign_keys[name], key=lambda link: link.on_delete != "cascade"),
        )
        for name in tables
    }


def _find_restricted_keys(
    tables: Mapping[str, DataFrame],
    foreign_keys: Mapping[str, Sequence[ForeignKey]],
    cascade_fks: Mapping[str, Sequence[ForeignKey]],
) -> dict[_Key, DataFrame]:
    """Find the key values referenced by a restricting foreign key, or by a cascading foreign key of a restricted row.

    This traverses the cascade in reverse, children first, to avoid joining targeted rows to their descendants.
    """
    blocking_fks = [
        (name, link)
        for name in tables
        for link in foreign_keys[name]
        if link.on_delete != "set null"
    ]
    restricted_keys = [
        _get_referenced_key(link)
        for _, link in blocking_fks
        if link.on_delete == "restrict"
    ]
    sorted_keys = _sort_keys_topologically(restricted_keys, cascade_fks)
    pending_keys = set(restricted_keys)
    restricted_values, value_counts = {}, {}

    def get_referenced_values(child_table: str, link: ForeignKey) -> DataFrame:
        is_direct = link.on_delete == "restrict"
        blocking_df = (
            tables[child_table]
            if is_direct
            else _flag_restricted_rows(
                tables[child_table], child_table, restricted_values
            ).filter("_needed")
        )
        return (
            blocking_df.filter(~any_null(link.columns))
            .select(*link.columns)
            .toDF(*link.parent_columns)
        )

    while pending_keys:
        pending_keys.remove(key := max(pending_keys, key=sorted_keys.index))
        table_name, _ = key
        referenced_df = union_all(
            get_referenced_values(child_table, link)
            for child_table, link in blocking_fks
            if _get_referenced_key(link) == key
        )
        values_df, value_count = counted_snapshot(referenced_df.distinct())
        if value_count > value_counts.get(key, 0):
            for link in cascade_fks[table_name]:
                if _get_referenced_key(link) == key:
                    values_df, value_count = counted_snapshot(
                        _expand_self_referencing_keys(
                            values_df, tables[table_name], link, with_ancestors
                        )
                    )
            restricted_values[key], value_counts[key] = values_df, value_count
            pending_keys |= set(map(_get_referenced_key, cascade_fks[table_name]))
    return restricted_values


def _flag_restricted_rows(
    df: DataFrame, table_name: str, restricted_values: Mapping[_Key, DataFrame]
) -> DataFrame:
    """Add a ``_needed`` flag that is true for rows with a restricted value in any of their keys."""
    flagged_df = df.withColumn("_needed", lit(False))
    for (key_table, columns), values_df in restricted_values.items():
        if key_table == table_name:
            joined_df = flagged_df.join(
                broadcast_if_small(values_df.withColumn("_named", lit(True))),
                list(columns),
                "left",
            )
            flagged_df = joined_df.withColumn(
                "_needed", coalesce("_named", "_needed")
            ).select(*flagged_df.columns)
    return flagged_df


def _get_referenced_key(link: ForeignKey) -> _Key:
    return link.parent, link.parent_columns


def _sort_keys_topologically(
    keys: Sequence[_Key], cascade_fks: Mapping[str, Sequence[ForeignKey]]
) -> list[_Key]:
    """Return each key once, after the keys whose deletes cascade into its table, as far as cycles allow."""
    sorted_keys, visited = [], set()

    def visit(key: _Key) -> None:
        if key not in visited:
            visited.add(key)
            for link in cascade_fks[key[0]]:
                visit(_get_referenced_key(link))
            sorted_keys.append(key)

    for key in keys:
        visit(key)
    return sorted_keys


def _expand_self_referencing_keys(
    keys_df: DataFrame,
    table_df: DataFrame,
    link: ForeignKey,
    traverse: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Extend keys of a self-referencing table with the descendants or ancestors found by ``traverse``.

    Only one row per duplicate key is followed here; the caller's next iteration covers the others.
    """

    def build_key_struct(columns: Sequence[str]) -> Column:
        return struct(
            *(
                col(column).alias(name)
                for column, name in zip(columns, link.parent_columns)
            )
        )

    node = build_key_struct(link.parent_columns).alias("node")
    non_null_df = table_df.filter(~any_null(link.parent_columns + link.columns))
    edges_df = non_null_df.select(
        node, build_key_struct(link.columns).alias("parent")
    ).dropDuplicates(["node"])
    return traverse(keys_df.select(node), edges_df).select("node.*")


def _apply_on_delete(
    df: DataFrame, link: ForeignKey, deleted_keys_df: DataFrame
) -> DataFrame:
    deleted_parents_df = link.keys_of(deleted_keys_df).withColumn("_gone", lit(True))
    is_parent_deleted = isnotnull("_gone")
    if link.on_delete == "cascade":
        updates = {"_deleted": col("_deleted") | is_parent_deleted}
    else:
        updates = {
            column: when(~is_parent_deleted, col(column)) for column in link.columns
        }
        updates["_cleared"] = col("_cleared") | is_parent_deleted
    return (
        df.join(broadcast_if_small(deleted_parents_df), list(link.columns), "left")
        .withColumns(updates)
        .select(*df.columns)
    )
