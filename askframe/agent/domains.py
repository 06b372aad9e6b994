"""Domain configuration: SQL policies and the prompt text that describes each domain to a model."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    size,
    transform,
    when,
)

from askframe.functions.text import fill_template, group_concat, strip
from askframe.sources.tables import broadcast_if_small, read_table

DEFAULT_ROW_CAP = 10_000
OUT_OF_SCOPE = "out_of_scope"

# Optional domain configuration column that tells the model which routines its queries can call.
ROUTINE_NOTE = "routine_note"

RELATIONAL_NOTE = "Use Spark SQL."
DOCUMENT_NOTE = "The data is one collection of JSON documents named c. Reach into a list with JOIN item IN c.list."


def get_domain_policies(domains: DataFrame, for_spark: bool = False) -> DataFrame:
    """Return the ``screen`` policy per ``domain_name``: ``is_document_store``, ``row_cap`` and ``blocked_functions``.

    Set ``for_spark`` for statements that will run on Spark; the full relational rules then apply to every domain.
    """
    return domains.select(
        "domain_name",
        (col("source_kind").eqNullSafe("document") & lit(not for_spark)).alias(
            "is_document_store"
        ),
        coalesce("max_rows", lit(DEFAULT_ROW_CAP)).alias("row_cap"),
        "blocked_functions",
    )


def join_domain_by_reply(
    df: DataFrame, reply_column: str, domains: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``domains`` on an exact match between the trimmed model reply and ``domain_name``.

    Fuzzy matching could leak another domain's data.
    """
    return df.join(
        broadcast_if_small(domains), strip(reply_column) == col("domain_name"), how
    )


def join_domain_columns(routed: DataFrame, domain_lookup: DataFrame) -> DataFrame:
    """Inner join ``domain_lookup`` on ``domain_name``, dropping rows without a matching domain."""
    return routed.join(broadcast_if_small(domain_lookup), "domain_name")


def domain_menu(domains: DataFrame) -> Column:
    """Return a scalar subquery listing each domain's name and description, one per line."""
    return domains.agg(
        group_concat(fill_template("- {domain_name}: {description}"), "\n")
    ).scalar()


def schema_text(tables: Column) -> Column:
    """Render table schemas as prompt text, with one block per table and one line per column, including hints."""

    def format_column(column: Column) -> Column:
        allowed = _transform_non_null(
            column.allowed_values,
            lambda value: _fill_template_from_struct(
                "'{code}' = {meaning}", value, "code", "meaning"
            ),
        )
        return concat_ws(
            " ",
            _fill_template_from_struct(
                "  - {column_name} ({data_type}): {description}",
                column,
                "column_name",
                "data_type",
                "description",
            ),
            _format_hint("Allowed", allowed),
            _format_hint("Constraints", array_compact(column.rules)),
            _format_hint(
                "Format", when(column.formatting != "", array(column.formatting))
            ),
        )

    def format_table(table: Column) -> Column:
        return concat_ws(
            "\n",
            _fill_template_from_struct("Table: {table_name}", table, "table_name"),
            when(
                table.description != "",
                _fill_template_from_struct(
                    "Description: {description}", table, "description"
                ),
            ),
            lit("Columns:"),
            _transform_non_null(table.column_list, format_column),
        )

    return concat_ws("\n\n", _transform_non_null(tables, format_table))


def examples_text(examples: Column) -> Column:
    """Render few-shot examples as numbered prompt text."""

    def format_example(example: Column, index: Column) -> Column:
        fields = {
            "number": index + 1,
            **{name: example[name] for name in ("question", "sql_query", "answer")},
        }
        return fill_template(
            "Example {number}:\nQuestion: {question}\nSQL: {sql_query}\nAnswer: {answer}",
            fields,
        )

    return concat_ws("\n\n", transform(examples, format_example))


def render_prompt_texts(domains: DataFrame) -> DataFrame:
    """Render ``schema_text``, ``examples_text`` and ``dialect_note`` once per ``domain_name``."""
    dialect_note = when(col("source_kind") == "document", DOCUMENT_NOTE).otherwise(
        RELATIONAL_NOTE
    )
    routine_columns = [ROUTINE_NOTE] if ROUTINE_NOTE in domains.columns else []
    return domains.select(
        "domain_name",
        schema_text(col("table_schemas")).alias("schema_text"),
        examples_text(col("examples")).alias("examples_text"),
        concat_ws("\n", dialect_note, *routine_columns).alias("dialect_note"),
    )


def domain_schema_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each domain's declared table count and the schema text used in its prompts."""
    tables = col("table_schemas")
    return read_table(spark, data_dir, "agent_domains").select(
        "domain_name",
        coalesce(array_size(array_compact(tables)), lit(0)).alias("table_count"),
        schema_text(tables).alias("schema_text"),
    )


def _transform_non_null(items: Column, func: Callable[[Column], Column]) -> Column:
    return transform(F.filter(items, lambda item: item.isNotNull()), func)


def _fill_template_from_struct(template: str, struct: Column, *fields: str) -> Column:
    return fill_template(template, {field: struct[field] for field in fields})


def _format_hint(title: str, items: Column) -> Column:
    return when(
        size(items) > 0, concat(lit(f"[{title}: "), concat_ws(", ", items), lit("]"))
    )
