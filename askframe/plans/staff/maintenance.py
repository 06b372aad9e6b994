"""Maintenance jobs for the employees table, where ``manager_id`` is a self-referencing foreign key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from askframe.operators.constraints import ForeignKey
from askframe.operators.frames import union_labelled
from askframe.operators.mutations import Deletion, cascade_deletes
from askframe.session import map_concurrently
from askframe.sources.tables import read_table
from askframe.sources.warehouse import Warehouse

ON_DELETE_ACTIONS = {"cascade": "cascade", "set_null": "set null"}


def delete_employees(employees: DataFrame, condition: Column, rule: str) -> Deletion:
    """Delete matching employees. 'cascade' deletes all subordinates; 'set_null' nulls direct reports' manager ID."""
    if rule not in ON_DELETE_ACTIONS:
        raise ValueError(f"The rule must be one of {', '.join(ON_DELETE_ACTIONS)}")
    manager_fk = ForeignKey(
        ("manager_id",), "employees", ("employee_id",), ON_DELETE_ACTIONS[rule]
    )
    return cascade_deletes(
        {"employees": employees}, {"employees": condition}, {"employees": [manager_fk]}
    )["employees"]


def cascade_staff_deletes(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    rules: Sequence[str] = tuple(ON_DELETE_ACTIONS),
) -> DataFrame:
    """Delete inactive employees under each rule, write the rest to ``employees_<rule>``, and return all outcomes."""
    employees = read_table(spark, data_dir, "employees")
    with Warehouse(spark, target).publish() as draft:

        def apply_delete_rule(rule: str) -> DataFrame:
            deletion = delete_employees(employees, ~col("is_active"), rule)
            stored = draft.replace(f"employees_{rule}", deletion.remaining).select(
                "employee_id", "manager_id"
            )
            return deletion.outcomes.select("employee_id", "outcome").join(
                stored, "employee_id", "left"
            )

        return union_labelled(
            dict(zip(rules, map_concurrently(spark, apply_delete_rule, rules))), "rule"
        )


def restrict_staff_deletes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Delete inactive employees and all their subordinates, except where that would drop a pending leave request.

    A pending request blocks deletion of its employee and their whole management chain, even if it contains a cycle.
    The remaining rows are written to ``employees``. Returns the ``outcome`` for each input employee.
    """
    employees = read_table(spark, data_dir, "employees")
    pending = employees.select("employee_id", inline("time_off")).filter(
        col("status") == "Pending"
    )
    foreign_keys = {
        "employees": [
            ForeignKey(("manager_id",), "employees", ("employee_id",), "cascade")
        ],
        "pending": [
            ForeignKey(("employee_id",), "employees", ("employee_id",), "restrict")
        ],
    }
    tables = {"employees": employees, "pending": pending}
    delete_conditions = {"employees": ~col("is_active")}
    deletion = cascade_deletes(tables, delete_conditions, foreign_keys)["employees"]
    Warehouse(spark, target).replace("employees", deletion.remaining)
    return deletion.outcomes.select("employee_id", "outcome")
