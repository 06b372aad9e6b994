"""Evaluate a model's execution accuracy: generated SQL is correct if its result matches the example's reference query.

Each distinct statement runs once, with no row limit, and its distinct rows are stored as string arrays with occurrence
counts. A single aggregation then subtracts the expected rows from each reply's rows. Its grouping key is nearly unique,
so tasks on both sides of the shuffle are sized by row count rather than compressed bytes.
"""

from __future__ import annotations

import functools
import math
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnull,
    lit,
    regexp_replace,
    sha2,
    stack,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import FractionalType, StructField

from askframe.agent.data_sources import DataSources
from askframe.agent.discovery import with_discovered_schemas
from askframe.agent.domains import (
    get_domain_policies,
    render_prompt_texts,
    join_domain_columns,
)
from askframe.agent.executing import STATEMENTS_AT_ONCE, in_sandboxes
from askframe.agent.models import Model, ask_once
from askframe.agent.prompts import Prompts, with_any_history, with_sql_prompt_parts
from askframe.agent.sandbox import STATEMENT_ERRORS, Sandbox, StatementRefused
from askframe.agent.screening import screen
from askframe.functions.dates import utc_midnight
from askframe.functions.identity import to_canonical_string
from askframe.functions.numbers import zero_if_null, safe_divide
from askframe.operators.frames import explode_numbered, sanitize_column_names
from askframe.session import (
    describe_error,
    rebind_to_session,
    clone_session,
    count_task_slots,
)
from askframe.sources.scratch import scratch_path, snapshot
from askframe.sources.tables import broadcast_if_small, literal_table
from askframe.sources.warehouse import Warehouse

SCORES = "reply_scores"
DIFFERENCES = "reply_differences"
MATCH_RATES = "match_rates"
ROWS_PER_TASK = 500_000

_REPLY_KEY_COLUMNS = ["domain_name", "example_no", "reply"]
_ROWS_SCHEMA = "result_id string, cells array<string>, copies bigint"


def explode_examples(domains: DataFrame) -> DataFrame:
    """Return one row per domain example, with ``domain_name``, ``example_no``, ``question`` and ``sql_query``."""
    exploded = explode_numbered(domains, "examples", "example_no", "example")
    return exploded.select(
        "domain_name", "example_no", "example.question", "example.sql_query"
    )


def score_model(
    examples: DataFrame,
    sources: DataSources,
    model: Model,
    warehouse: Warehouse,
    as_of: date,
    prompts: Prompts = Prompts(),
) -> DataFrame:
    """Prompt the model once per example (zero-shot) and run ``score_replies`` on its replies, labeled 'model'."""
    requests = with_any_history(examples).withColumns(
        {
            "request_id": xxhash64("domain_name", "example_no", "question"),
            "asked_at": lit(utc_midnight(as_of)),
            "attempt": lit(1),
        }
    )
    prompt_texts = render_prompt_texts(
        sources.with_routine_notes(
            with_discovered_schemas(sources.domains, sources.tables)
        )
    )
    calls = with_sql_prompt_parts(
        requests.drop("sql_query"), prompt_texts.withColumn("examples_text", lit(""))
    )
    responses = ask_once(
        warehouse,
        "example_replies",
        model,
        "sql",
        calls.withColumn("prompt", prompts.fill("sql")),
    )
    replies = requests.join(responses, "request_id").withColumns(
        {"reply_text": col("reply"), "reply": lit("model")}
    )
    return score_replies(examples, replies, sources, warehouse)


def score_replies(
    examples: DataFrame,
    replies: DataFrame,
    sources: DataSources,
    warehouse: Warehouse,
    max_concurrency: int = STATEMENTS_AT_ONCE,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Score each ``reply_text``, labeled by ``reply``, against the ``explode_examples`` rows whose reference SQL runs.

    ``verdict`` is 'refused', 'failed', 'same' or 'different', alongside ``expected_rows``, ``missing_rows`` and
    ``extra_rows``. Results are compared by column position, counting duplicates. The comparison is null-safe and
    ignores column names, row order and trailing decimal zeros. ``reply_differences`` stores the ``cells`` and signed
    count difference (``surplus``) of each mismatched row, and ``match_rates`` stores the fraction of matching replies
    per domain. Each task compares at most roughly ``rows_per_task`` rows, regardless of result size.
    """
    expected = _screen_statements(
        examples, "sql_query", sources, *_REPLY_KEY_COLUMNS[:2]
    )
    actual = _screen_statements(replies, "reply_text", sources, *_REPLY_KEY_COLUMNS)
    runs, rows = _run_statements(
        _get_allowed_statements(expected, actual),
        sources,
        max_concurrency,
        rows_per_task,
    )
    row_counts = snapshot(
        rows.groupBy("result_id").agg(
            count("*").alias("stored"), F.sum("copies").alias("copies")
        )
    )

    valid_examples = expected.filter(isnull("refusal")).join(
        runs.filter(isnull("error")), "result_id"
    )
    pairs = actual.join(
        valid_examples.select(
            *_REPLY_KEY_COLUMNS[:2], col("result_id").alias("expected_id")
        ),
        _REPLY_KEY_COLUMNS[:2],
    )
    outcome_cols = {
        "outcome": coalesce("outcome", lit("refused")),
        "error": coalesce("refusal", "error"),
    }
    pairs = snapshot(pairs.join(runs, "result_id", "left").withColumns(outcome_cols))
    with warehouse.publish() as draft:
        differences = draft.replace(
            DIFFERENCES, _diff_results(pairs, rows, row_counts, rows_per_task)
        )
        scores = draft.replace(SCORES, _compute_scores(pairs, row_counts, differences))
        match_count = count_if(col("verdict") == "same")
        total_count = count("*")
        metrics = (
            total_count.alias("replies"),
            match_count.alias("matching"),
            safe_divide(match_count, total_count).alias("share"),
        )
        draft.replace(MATCH_RATES, scores.groupBy("domain_name").agg(*metrics))
    return scores


def _screen_statements(
    df: DataFrame, text_col: str, sources: DataSources, *key_cols: str
) -> DataFrame:
    screened = screen(
        join_domain_columns(
            df.select(*key_cols, text_col),
            get_domain_policies(sources.domains, for_spark=True),
        ),
        text_col,
    )
    result_id = sha2(to_json(struct("domain_name", "statement")), 256).alias(
        "result_id"
    )
    return snapshot(
        screened.select(
            *key_cols, "statement", result_id, col("error").alias("refusal")
        )
    )


def _get_allowed_statements(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return the distinct statements that passed screening, with the number of ``comparisons`` that may use each."""
    reply_counts = actual.groupBy(*_REPLY_KEY_COLUMNS[:2]).agg(
        count("*").alias("comparisons")
    )
    expected_with_counts = expected.join(reply_counts, _REPLY_KEY_COLUMNS[:2], "left")
    allowed = expected_with_counts.unionByName(actual, allowMissingColumns=True).filter(
        isnull("refusal")
    )
    comparisons = F.sum(coalesce("comparisons", lit(1))).alias("comparisons")
    return allowed.groupBy("result_id", "domain_name", "statement").agg(comparisons)


def _run_statements(
    statements: DataFrame,
    sources: DataSources,
    max_concurrency: int,
    rows_per_task: int,
) -> tuple[DataFrame, DataFrame]:
    """Run the statements and return each ``outcome`` and ``error``, plus all result rows, read one file per task."""
    spark = statements.sparkSession
    folder = scratch_path(statements.sparkSession, "scored")
    write_result = functools.partial(
        _write_statement_result, folder=folder, rows_per_task=rows_per_task
    )
    runs = [
        run
        for batch in in_sandboxes(statements, sources, write_result, max_concurrency)
        for run in batch
    ]
    file_per_task_config = {
        "spark.sql.files.openCostInBytes": spark.conf.get(
            "spark.sql.files.maxPartitionBytes"
        )
    }
    reader = clone_session(spark, file_per_task_config).read.schema(_ROWS_SCHEMA)
    rows = reader.parquet(
        *(f"{folder}/{result_id}" for result_id, _, error in runs if not error)
    )
    return literal_table(
        spark, runs, "result_id string, outcome string, error string"
    ), rebind_to_session(rows, spark)


def _write_statement_result(
    sandbox: Sandbox, request: Row, folder: str, rows_per_task: int
) -> tuple:
    try:
        result = sandbox.query(request.statement, None)
        result = result.toDF(*sanitize_column_names(result.columns))
        rows = result.groupBy(
            array(*map(_normalize_cell, result.schema)).alias("cells")
        ).agg(count("*").alias("copies"))
        # In the task that reads the file, each row fans out to one row per comparison.
        rows_per_file = math.ceil(rows_per_task / request.comparisons)
        writer = rows.withColumn("result_id", lit(request.result_id)).write.option(
            "maxRecordsPerFile", rows_per_file
        )
        writer.parquet(f"{folder}/{request.result_id}")
    except STATEMENT_ERRORS as error:
        return (
            request.result_id,
            "refused" if isinstance(error, StatementRefused) else "failed",
            describe_error(error),
        )
    return request.result_id, "ok", None


def _normalize_cell(field: StructField) -> Column:
    text = to_canonical_string(col(field.name), field.dataType)
    return (
        regexp_replace(text, r"\.0+$|(\.\d*?)0+$", "$1")
        if isinstance(field.dataType, FractionalType)
        else text
    )


def _diff_results(
    pairs: DataFrame, rows: DataFrame, row_counts: DataFrame, rows_per_task: int
) -> DataFrame:
    spark = pairs.sparkSession
    signed_ids = stack(lit(2), "result_id", lit(1), "expected_id", lit(-1))
    result_signs = (
        pairs.filter("outcome = 'ok'")
        .select(*_REPLY_KEY_COLUMNS, signed_ids)
        .toDF(*_REPLY_KEY_COLUMNS, "result_id", "sign")
    )
    total_rows = (
        result_signs.join(row_counts, "result_id").agg(F.sum("stored")).first()[0] or 0
    )
    shuffle_config = {
        "spark.sql.shuffle.partitions": str(
            max(count_task_slots(spark), math.ceil(total_rows / rows_per_task))
        ),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    signed_rows = rebind_to_session(rows, clone_session(spark, shuffle_config)).join(
        broadcast_if_small(result_signs), "result_id"
    )
    return (
        signed_rows.groupBy(*_REPLY_KEY_COLUMNS, "cells")
        .agg(expr("sum(sign * copies) AS surplus"))
        .filter("surplus <> 0")
    )


def _compute_scores(
    pairs: DataFrame, row_counts: DataFrame, differences: DataFrame
) -> DataFrame:
    row_counts = row_counts.selectExpr(
        "result_id AS expected_id", "copies AS expected_rows"
    )
    count_exprs = {"missing_rows": -col("surplus"), "extra_rows": col("surplus")}
    diff_counts = differences.groupBy(*_REPLY_KEY_COLUMNS).agg(
        *(
            F.sum(greatest(count_exprs[name], lit(0))).alias(name)
            for name in count_exprs
        )
    )
    succeeded = col("outcome") == "ok"
    verdict = (
        when(~succeeded, col("outcome"))
        .when(isnull("extra_rows"), "same")
        .otherwise("different")
    )
    return (
        pairs.join(row_counts, "expected_id", "left")
        .join(diff_counts, _REPLY_KEY_COLUMNS, "left")
        .select(
            *_REPLY_KEY_COLUMNS,
            verdict.alias("verdict"),
            zero_if_null("expected_rows").alias("expected_rows"),
            *(when(succeeded, zero_if_null(name)).alias(name) for name in count_exprs),
            "statement",
            "error",
        )
    )
