"""Test the SQL sandbox. The malicious statements are synthetic test inputs."""

import json
from decimal import Decimal

import pytest
from pyspark.errors import ParseException
from askframe.agent.sandbox import Sandbox, StatementRefused, UnknownTable
from tests.support import make_df, collect_sorted_rows, write_table

# This config value is empty, so variable substitution would join the two halves of a split keyword or function name.
EMPTY_SUBSTITUTION = "${spark.sql.streaming.disabledV2Writers}"


@pytest.fixture(scope="module")
def sandbox(spark):
    spark.range(1).toDF("salary").write.saveAsTable("secrets")
    spark.range(1).createGlobalTempView("shared_secrets")
    films = make_df(
        spark,
        [(n, Decimal("1.50")) for n in range(5)],
        "film_id bigint, rental_rate decimal(4,2)",
    )
    yield Sandbox(
        spark,
        {
            "films": films,
            "copies": films.select("film_id"),
            "granted": spark.table("secrets"),
        },
    )
    spark.catalog.dropGlobalTempView("shared_secrets")


def test_select_preserves_types_and_limits_outermost_query(spark, sandbox):
    assert sandbox.select("```sql\nSELECT rental_rate FROM films;```", 1).collect() == [
        (Decimal("1.50"),)
    ]
    assert (
        sandbox.select(
            "SELECT 1 FROM (SELECT * FROM films LIMIT 2) UNION ALL SELECT 2 FROM films",
            3,
        ).count()
        == 3
    )
    assert sandbox.select("SELECT * FROM films LIMIT 1", 3).count() == 1
    assert not spark.catalog.tableExists("films")


@pytest.mark.parametrize(
    "statement",
    [
        "DROP VIEW films",
        "SELECT upper('blocked in this domain')",
        "SELECT try_reflect('java.lang.Math', 'abs', -7)",
        "SELECT `reflect`/**/('java.lang.Math', 'abs', -7) FROM nowhere",
        "SELECT IDENTIFIER('ref' || 'lect')('java.lang.Math', 'abs', -7)",
        "SELECT rank() OVER w FROM films WINDOW w AS (ORDER BY `java_method`('java.lang.Math', 'abs', -7))",
        "SELECT * FROM VALUES (`reflect`('java.lang.Math', 'abs', -7))",
        "SELECT TRANSFORM(film_id) USING 'cat' FROM films",
        "SELECT rank() OVER w FROM films WINDOW w AS (ORDER BY (SELECT TRANSFORM(1) USING 'cat' AS x))",
        "SELECT * FROM csv.`/some/file`",
        "WITH t AS (SELECT * FROM films, `parquet` . `data/x`) SELECT 1",
        "SELECT * FROM nowhere JOIN json.notes ON true",
        r"SELECT '\'', reflect('a', 'b') --'",
        "SELECT /* /* */ ' */ java_method('a', 'b') --'",
    ],
)
def test_rejects_sandbox_escape_attempts(sandbox, statement):
    with pytest.raises(StatementRefused):
        sandbox.select(statement, blocked_functions=["upper"])


def test_disables_variable_substitution_and_rejects_non_query_statements(
    sandbox, tmp_path
):
    overwrite_clause = (
        f"OVERWRITE DIRECTORY '{tmp_path}/out' USING parquet SELECT * FROM t"
    )
    for statement in (
        f"SELECT ref{EMPTY_SUBSTITUTION}lect('java.lang.Math', 'abs', -7)",
        f"WITH t AS (SELECT 1 AS a) INS{EMPTY_SUBSTITUTION}ERT {overwrite_clause}",
        rf"WITH t AS (SELECT '\'' AS a) INSERT {overwrite_clause} --'",
    ):
        with pytest.raises(ParseException):
            sandbox.select(statement)
    assert not (tmp_path / "out").exists()
    assert collect_sorted_rows(sandbox.select("SELECT '${env:PATH}'")) == [
        ("${env:PATH}",)
    ]


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT misspelt FROM secrets",
        "SELECT misspelt FROM secrets AS secrets",
        "SELECT misspelt FROM default.secrets AS `default, secrets`",
        "SELECT misspelt FROM IDENTIFIER('sec' || 'rets')",
        "WITH secrets AS (SELECT misspelt FROM secrets) SELECT 1",
        "SELECT * FROM films WHERE film_id IN (SELECT salary FROM spark_catalog.default.secrets)",
        "SELECT * FROM global_temp.shared_secrets",
        "SELECT (SELECT max(salary) FROM IDENTIFIER('sec' || 'rets'))",
        "SELECT * FROM secrets, (WITH secrets AS (SELECT 1) SELECT * FROM secrets)",
        "WITH secrets AS (SELECT * FROM secrets) SELECT * FROM secrets",
    ],
)
def test_caller_session_tables_are_inaccessible(sandbox, statement):
    with pytest.raises(UnknownTable):
        sandbox.select(statement)


@pytest.mark.parametrize(
    "statement, rows",
    [
        (
            "SELECT /*+ BROADCAST(films) */ rental_rate FROM copies JOIN films USING (film_id)",
            5,
        ),
        (
            r"SELECT 'reflect(1) FROM csv.`/x`', text.film_id AS identifier FROM films text /* a */ /* no update */",
            5,
        ),
        (
            "WITH secrets AS (SELECT * FROM FILMS) SELECT transform(array(film_id), n -> n + 1) FROM secrets",
            5,
        ),
        ("SELECT * FROM granted", 1),
    ],
)
def test_allows_safe_queries_resembling_blocked_patterns(sandbox, statement, rows):
    assert sandbox.select(statement).count() == rows
