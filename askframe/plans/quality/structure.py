"""Infer undeclared structure from table data: functional dependencies, keys, foreign keys and equivalent names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, explode, inline, isnotnull, when

from askframe.operators.collation import with_representative
from askframe.operators.dependencies import find_dependencies, extract_lookup_tables
from askframe.operators.frames import sanitize_column_names, union_labelled
from askframe.operators.relationships import find_relationships
from askframe.session import map_concurrently
from askframe.sources.tables import discover_table, literal_table, read_table
from askframe.sources.warehouse import Warehouse

RELATED_TABLES = (
    "bank_accounts",
    "bank_transactions",
    "fraud_alerts",
    "films",
    "film_copies",
    "rentals",
)


def discover_dependencies(
    spark: SparkSession, data_dir: str, table: str = "reservations", max_width: int = 2
) -> DataFrame:
    """Find minimal functional dependencies. Those marked ``transitive`` violate third normal form."""
    return find_dependencies(
        discover_table(spark, data_dir, table), max_width
    ).as_table(spark)


def normalize_table(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    table: str = "reservations",
    max_width: int = 1,
) -> DataFrame:
    """Extract dependent columns into lookup tables, write the base and lookup tables, and list the tables written."""
    denormalized_df = discover_table(spark, data_dir, table)
    base_df, lookups = extract_lookup_tables(
        denormalized_df, find_dependencies(denormalized_df, max_width)
    )
    names = sanitize_column_names(
        [table, *("_".join([table, "by", *key]) for key in lookups)]
    )
    with Warehouse(spark, target).publish() as draft:

        def write_table(
            table_spec: tuple[str, tuple[str, ...] | None, DataFrame],
        ) -> tuple:
            name, key, df = table_spec
            return name, key, df.columns, draft.replace(name, df).count()

        summaries = map_concurrently(
            spark,
            write_table,
            zip(names, [None, *lookups], [base_df, *lookups.values()]),
        )
    return literal_table(
        spark,
        summaries,
        "table_name string, key array<string>, columns array<string>, row_count bigint",
    )


def discover_relationships(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tables: Sequence[str] = RELATED_TABLES,
    min_percent: int = 90,
) -> DataFrame:
    """Infer likely foreign keys to suggest joins. All candidate keys found are written to ``discovered_keys``."""
    inferred = find_relationships(
        {name: discover_table(spark, data_dir, name) for name in tables}, min_percent
    )
    with Warehouse(spark, target).publish() as draft:
        draft.replace("discovered_keys", inferred.keys)
        return draft.replace("discovered_references", inferred.references)


def name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employees, account holders and actors per first or last name, ignoring case and accents."""

    def explode_names(people: DataFrame, id_column: str) -> DataFrame:
        spelling = explode(array("first_name", "last_name")).alias("spelling")
        return people.select(
            col(id_column).cast("string").alias("person"), spelling
        ).filter(isnotnull("spelling"))

    names_by_kind = {
        "employee": explode_names(
            read_table(spark, data_dir, "employees"), "employee_id"
        ),
        "holder": explode_names(
            read_table(spark, data_dir, "bank_accounts"), "customer_id"
        ),
        "actor": explode_names(
            read_table(spark, data_dir, "films").select(inline("actors")), "actor_id"
        ),
    }
    person_names = (
        with_representative(union_labelled(names_by_kind, "kind"), "spelling")
        .drop("spelling")
        .distinct()
    )
    return person_names.groupBy(col("representative").alias("name"), "spellings").agg(
        *(
            count(when(col("kind") == kind, col("person"))).alias(f"{kind}_count")
            for kind in names_by_kind
        )
    )
