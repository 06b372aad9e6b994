"""An isolated Spark session that restricts model-generated SQL to reading the registered tables.

Statements are validated with Spark's own parser and analyzer, so validation and execution cannot interpret the same SQL
differently. The sandbox enforces no time or memory limits and does not replace read-only storage permissions.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping, Sequence

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession

from askframe.agent.domains import DEFAULT_ROW_CAP
from askframe.agent.routines import Routine
from askframe.agent.screening import screen
from askframe.operators.frames import quoted
from askframe.session import (
    SPARK_ERRORS,
    describe_error,
    rebind_to_session,
    clone_session,
)
from askframe.sources.tables import literal_table

# Spark built-ins that can execute code on the host or open a file path.
HOST_FUNCTIONS = (
    "reflect",
    "try_reflect",
    "java_method",
    "from_protobuf",
    "to_protobuf",
)

# Formats that let Spark SQL query a path directly instead of a table, e.g. csv.`/some/file`.
FILE_FORMATS = (
    "parquet",
    "orc",
    "avro",
    "csv",
    "json",
    "xml",
    "text",
    "binaryfile",
    "image",
    "libsvm",
    "delta",
)

_SESSION_CONFIG = {
    "spark.sql.variable.substitute": "false",
    "spark.sql.runSQLOnFiles": "false",
    "spark.sql.session.timeZone": "UTC",
}
_HOST_CODE_ERROR_MESSAGE = "The statement must not run host code."


class StatementRefused(ValueError):
    """Raised when a disallowed statement is rejected before execution."""


class UnknownTable(ValueError):
    """Raised when a statement references a table that is not registered in the sandbox."""


# Exceptions that executing a statement may raise.
STATEMENT_ERRORS = (*SPARK_ERRORS, StatementRefused, UnknownTable)


class Sandbox:
    """An isolated session exposing ``tables`` and ``routines``, with no access to the caller's tables or views."""

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, DataFrame],
        routines: Sequence[Routine] = (),
    ):
        self._spark = spark
        self._session = clone_session(spark, _SESSION_CONFIG)
        self._state = self._session._jsparkSession.sessionState()
        for name in HOST_FUNCTIONS:
            self._state.functionRegistry().dropFunction(
                self._state.sqlParser().parseFunctionIdentifier(name)
            )
        self._names: set[str] = set()
        for name, df in tables.items():
            self.register(name, df)
        for routine in routines:
            self._session.sql(routine.definition)

    def register(self, name: str, df: DataFrame) -> None:
        """Add or replace a table. Subsequent statements and the routines they call see the new data."""
        rebind_to_session(df, self._session).createOrReplaceTempView(quoted(name))
        self._names.add(name.lower())

    def unregister(self, name: str) -> None:
        self._names.discard(name.lower())
        self._session.catalog.dropTempView(name)

    def select(
        self,
        sql: str,
        max_rows: int | None = DEFAULT_ROW_CAP,
        blocked_functions: Sequence[str] = (),
    ) -> DataFrame:
        """Clean a statement, screen it against a domain policy, and return up to ``max_rows`` rows (all if None).

        Raises ``StatementRefused`` before execution if the statement fails screening.
        """
        request_df = literal_table(
            self._spark,
            [(sql, False, max_rows, list(blocked_functions))],
            "reply string, is_document_store boolean, row_cap int, blocked_functions array<string>",
        )
        screening_result = screen(request_df, "reply").first()
        if screening_result.error:
            raise StatementRefused(screening_result.error)
        return self.query(screening_result.statement, max_rows)

    def query(self, statement: str, max_rows: int | None) -> DataFrame:
        """Return a lazily evaluated DataFrame for a statement that has already passed screening."""
        external_tables = self._inspect_syntax(self._parse(statement))
        try:
            result_df = self._session.sql(statement)
        except AnalysisException as error:
            unresolved_routine = (error.getMessageParameters() or {}).get(
                "routineName", ""
            )
            if (
                unresolved_routine.rpartition(".")[2].strip("`").lower()
                in HOST_FUNCTIONS
            ):
                raise StatementRefused(_HOST_CODE_ERROR_MESSAGE) from error
            if external_tables:
                raise UnknownTable(f"There is no table {external_tables[0]}.") from None
            raise
        _validate_analyzed_plan(result_df._jdf.queryExecution().analyzed())
        # Limiting the final plan also covers set operations, and Spark merges the limit with a smaller inner one.
        return result_df if max_rows is None else result_df.limit(max_rows)

    def objection(self, statement: str) -> str | None:
        """Return the error for a malformed or disallowed statement, else None. Execution may still fail."""
        try:
            self.query(statement, 0)
        except (ParseException, StatementRefused) as error:
            return describe_error(error)
        except STATEMENT_ERRORS:
            pass
        return None

    def _parse(self, statement: str) -> list[dict]:
        """Parse a single query into AST nodes. Other statements are rejected, as ``sql`` would run them eagerly."""
        session_class = getattr(
            self._spark._jvm, "org.apache.spark.sql.classic.SparkSession"
        )
        # The parser reads its configuration from the thread's active session.
        session_class.setActiveSession(self._session._jsparkSession)
        nodes: list[dict] = []
        try:
            plan_json = self._state.sqlParser().parseQuery(statement).toJSON()
        finally:
            session_class.setActiveSession(self._spark._jsparkSession)
        json.loads(plan_json, object_hook=nodes.append)
        return nodes

    def _inspect_syntax(self, nodes: list[dict]) -> list[str]:
        """Reject forbidden constructs before name resolution, so errors cannot leak details of external tables.

        Returns the aliases defined by the statement that could resolve to an external table outside their scope.
        """

        def get_values(kind: str, field: str) -> set[str]:
            matches = (
                node
                for node in nodes
                if node.get("class", node.get("product-class", "")).endswith(f".{kind}")
            )
            return {node[field].strip("[]").lower() for node in matches}

        if get_values("ScriptTransformation", "script") or get_values(
            "UnresolvedFunction", "nameParts"
        ) & {*HOST_FUNCTIONS}:
            raise StatementRefused(_HOST_CODE_ERROR_MESSAGE)
        relations = get_values("UnresolvedRelation", "multipartIdentifier")
        if any(
            re.match(rf"(?:{'|'.join(FILE_FORMATS)}), |.*, .*/", name)
            for name in relations
        ):
            raise StatementRefused("The statement must not read a file path.")
        if (
            unknown_tables := relations
            - self._names
            - get_values("AliasIdentifier", "name")
        ):
            raise UnknownTable(
                f"There is no table {min(unknown_tables).replace(', ', '.')}."
            )
        if get_values("PlanWithUnresolvedIdentifier", "class"):
            raise UnknownTable("A table must be named, not computed.")
        return [
            name
            for name in sorted(relations - self._names)
            if self._could_be_foreign(name)
        ]

    def _could_be_foreign(self, name: str) -> bool:
        return ", " in name or self._session.catalog.tableExists(quoted(name))


def _validate_analyzed_plan(analyzed_plan) -> None:
    """Reject script transforms and unregistered tables, the only qualified relations outside the registered views."""
    for node in _walk_plan_outside_views(analyzed_plan):
        if node.nodeName() == "ScriptTransformation":
            raise StatementRefused(_HOST_CODE_ERROR_MESSAGE)
        if (
            node.nodeName() == "SubqueryAlias"
            and node.identifier().qualifier().nonEmpty()
        ):
            raise UnknownTable(f"There is no table {node.alias()}.")


def _walk_plan_outside_views(plan) -> Iterator:
    stack = [plan]
    while stack:
        yield (node := stack.pop())
        if node.nodeName() != "View":
            stack += [
                plans.apply(i)
                for plans in (node.children(), node.subqueries())
                for i in range(plans.size())
            ]
