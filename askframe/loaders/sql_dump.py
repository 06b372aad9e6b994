"""Restore typed tables from the CREATE, INSERT and COPY statements of SQL dump scripts, without a database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    element_at,
    isnotnull,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    when,
)

from askframe.functions.text import WHITE_SPACE
from askframe.loaders.dump_rows import (
    COPY,
    INSERT,
    extract_typed_rows,
    parse_statement_values,
)
from askframe.loaders.dump_schema import (
    CREATE_TABLE,
    CREATE_TYPE,
    DeclaredColumn,
    parse_declared_columns,
    parse_declared_type,
    unquoted,
)
from askframe.loaders.report import write_load_report
from askframe.operators.frames import compute_once, sanitize_column_names, union_all
from askframe.session import map_concurrently
from askframe.sources.layout import folder_name
from askframe.sources.scratch import snapshot
from askframe.sources.sql_scripts import (
    CHUNK_CHARS,
    COPY_HEADER,
    SPANNING_POSITION,
    read_statements,
)
from askframe.sources.tables import broadcast_if_small, literal_table
from askframe.sources.warehouse import REJECT_REASON_COLUMN, Warehouse

FAILED_STATEMENTS = "failed_statements"
_RESERVED_TABLES = (FAILED_STATEMENTS, "script_load_report", "_versions")
_STATEMENT_ID = ["file", "place"]

_COMMENT_PATTERN = r"--[^\n]*+|/\*.*?\*/"
_QUOTED_OR_COMMENT_PATTERN = (
    rf"""(?s)((?:'[^']*+')++|"[^"]*+"|`[^`]*+`)|{_COMMENT_PATTERN}"""
)
_COPY_BLOCK_PATTERN = rf"(?s)\A(?:\s++|{_COMMENT_PATTERN})*+({COPY_HEADER}.*)"

# Session, transaction, key and index statements, which do not affect the rows of a restored table.
_SKIPPED_STATEMENT_PATTERN = (
    r"(?is)\A(?:SET|USE|PRAGMA|BEGIN|START|COMMIT|LOCK|UNLOCK|GRANT|REVOKE|COMMENT|DROP\s+\w+\s+IF\s+EXISTS"
    r"|CREATE\s+(?:UNIQUE|INDEX|DATABASE|SCHEMA|SEQUENCE)|ALTER\s.*?\s(?:ADD\s+CONSTRAINT|OWNER\s+TO|OWNED\s+BY)"
    r"|SELECT\s+pg_catalog\.(?:setval|set_config))\b"
)
_NAME_PATTERNS_BY_KIND = {
    "insert": INSERT,
    "copy": COPY,
    "table": CREATE_TABLE,
    "type": CREATE_TYPE,
}
_ERRORS_BY_KIND = {
    "other": "not a statement that can be restored",
    "cut": "never closed, or too long",
}


def load_sql_scripts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    chunk_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """Overwrite each table created by the scripts in ``source`` with its dumped rows and return the load report.

    Statements may appear in any order. Each INSERT of literals, or COPY block of any length, is applied atomically;
    only types and NOT NULL constraints are enforced. A failed statement does not abort the load: it is written to
    ``failed_statements`` with its text and ``problem``, with long blocks split across several rows. The report counts
    executed, skipped and failed statements, and the rows written to each table.
    """
    raw_statements = read_statements(spark, source, chunk_chars)
    statements = Warehouse(spark).replace(
        "statements", _parsed(raw_statements), ["kind", "folder"]
    )
    schemas, invalid_ddl = _parse_table_schemas(
        statements.filter("kind IN ('table', 'type')")
    )
    output_names = dict(
        zip(
            schemas,
            sanitize_column_names([*_RESERVED_TABLES, *schemas])[
                len(_RESERVED_TABLES) :
            ],
        )
    )

    dml_df = statements.filter("kind IN ('insert', 'copy')")
    unmatched_dml = dml_df.filter(~col("name").isin(list(schemas))).withColumn(
        REJECT_REASON_COLUMN, lit("no such table")
    )
    table_rows = {
        name: extract_typed_rows(
            dml_df.filter(col("folder") == folder_name(lit(name))), schemas[name]
        )
        for name in schemas
    }
    errors = _deduplicate_statement_errors(
        [statements, invalid_ddl, unmatched_dml, *table_rows.values()]
    )

    with Warehouse(spark, target).publish() as staging:
        outputs = {
            output_names[name]: table_rows[name]
            .join(errors, _STATEMENT_ID, "anti")
            .select("row.*")
            for name in schemas
        }
        outputs[FAILED_STATEMENTS] = raw_statements.join(errors, _STATEMENT_ID).drop(
            "is_cut"
        )
        map_concurrently(
            spark, lambda name: staging.replace(name, outputs[name]), outputs
        )
        return write_load_report(
            staging,
            "script",
            output_names.values(),
            _statement_counts(statements, errors.count()),
        )


def _parsed(statements: DataFrame) -> DataFrame:
    """Parse each statement's values, its ``kind`` and the lower-case ``name`` of the table or type it refers to.

    Comment-only statements are dropped, and ``code`` is retained only for CREATE TABLE and CREATE TYPE statements.
    """
    code = col("code")
    patterns = _NAME_PATTERNS_BY_KIND | {"skipped": _SKIPPED_STATEMENT_PATTERN}
    stripped = btrim(
        regexp_replace("text", _QUOTED_OR_COMMENT_PATTERN, " $1"),
        lit(WHITE_SPACE + ";"),
    )
    df = compute_once(
        statements,
        "code",
        coalesce(
            nullif(regexp_extract("text", _COPY_BLOCK_PATTERN, 1), lit("")), stripped
        ),
    )
    kinds = (when(code.rlike(pattern), kind) for kind, pattern in patterns.items())
    kind = coalesce(when(col("is_cut"), "cut"), *kinds, lit("other"))
    names = (
        when(col("kind") == kind, regexp_extract(code, pattern, 1))
        for kind, pattern in _NAME_PATTERNS_BY_KIND.items()
    )
    df = compute_once(
        compute_once(df.filter(code != ""), "kind", kind),
        "name",
        unquoted(concat_ws("", *names)),
    )
    kind_errors = (
        when(col("kind") == kind, message) for kind, message in _ERRORS_BY_KIND.items()
    )
    return (
        parse_statement_values(df)
        .drop("text", "is_cut")
        .withColumns(
            {
                "code": when(col("kind").isin("table", "type"), code),
                "folder": folder_name("name"),
                REJECT_REASON_COLUMN: coalesce(*kind_errors, col(REJECT_REASON_COLUMN)),
            }
        )
    )


def _parse_table_schemas(
    ddl_df: DataFrame,
) -> tuple[dict[str, list[DeclaredColumn]], DataFrame]:
    """Return each table's first valid schema, and the rejected CREATE statements with their ``problem``."""
    distinct_ddl = ddl_df.groupBy("kind", "name", "code").agg(
        F.min(struct(*_STATEMENT_ID)).alias("first")
    )
    types, schemas, errors = {}, {}, []
    for kind, name, code, _ in sorted(
        distinct_ddl.collect(), key=lambda row: (row.kind != "type", row["first"])
    ):
        try:
            if kind == "type":
                types.setdefault(name, parse_declared_type(code))
            elif (
                schemas.setdefault(
                    name, columns := list(parse_declared_columns(code, types))
                )
                != columns
            ):
                errors.append((code, "the table exists with other columns"))
        except ValueError as error:
            errors.append((code, str(error)))
    errors_df = literal_table(
        ddl_df.sparkSession, errors, f"code string, {REJECT_REASON_COLUMN} string"
    )
    return schemas, ddl_df.drop(REJECT_REASON_COLUMN).join(errors_df, "code")


def _deduplicate_statement_errors(validated_dfs: list[DataFrame]) -> DataFrame:
    """Return one ``problem`` for each failed statement."""
    errors = union_all(
        df.select(*_STATEMENT_ID, REJECT_REASON_COLUMN) for df in validated_dfs
    ).filter(isnotnull(REJECT_REASON_COLUMN))
    return broadcast_if_small(
        snapshot(
            errors.groupBy(*_STATEMENT_ID).agg(
                F.min(REJECT_REASON_COLUMN).alias(REJECT_REASON_COLUMN)
            )
        )
    )


def _statement_counts(statements: DataFrame, failed: int) -> DataFrame:
    may_have_duplicates = element_at("place", -1) == SPANNING_POSITION
    deduplicated = statements.filter(~may_have_duplicates).union(
        statements.filter(may_have_duplicates).dropDuplicates(_STATEMENT_ID)
    )
    total, skipped = deduplicated.agg(
        count("*"), count_if(col("kind") == "skipped")
    ).first()
    counts = {
        "executed_statements": total - skipped - failed,
        "skipped_statements": skipped,
        FAILED_STATEMENTS: failed,
    }
    return literal_table(
        statements.sparkSession, counts.items(), "measure string, row_count bigint"
    )
