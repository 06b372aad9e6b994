"""Normalize staff records into department, employee, review and time-off tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, isnotnull, isnull, size, when

from askframe.loaders.report import write_load_report
from askframe.operators.constraints import get_violated_rules, required
from askframe.operators.frames import compute_once, explode_numbered, union_labelled
from askframe.session import map_concurrently
from askframe.sources.tables import read_table
from askframe.sources.warehouse import (
    REJECT_REASON_COLUMN,
    Warehouse,
    rejects_table_name,
)

# Required string columns of an employee record, with their maximum lengths.
MAX_TEXT_LENGTHS = {
    "first_name": 50,
    "last_name": 50,
    "email": 100,
    "department": 100,
    "title": 100,
}
MAX_COMMENT_LENGTH = 500
LEAVE_TYPES = ("Vacation", "Sick", "Personal", "Conference")
LEAVE_STATUSES = ("Pending", "Approved", "Denied")


def employee_rules() -> dict[str, Column]:
    text_rules = {
        name: isnotnull(name) & (F.length(name) <= length)
        for name, length in MAX_TEXT_LENGTHS.items()
    }
    return text_rules | required(["hire_date", "salary"])


def review_rules() -> dict[str, Column]:
    return required(["review_date"]) | {
        "rating": isnotnull("rating") & col("rating").between(1, 5),
        "comments": F.length("comments") <= MAX_COMMENT_LENGTH,
    }


def time_off_rules() -> dict[str, Column]:
    return required(["start_date", "end_date", "days_requested"]) | {
        "leave_type": isnotnull("leave_type") & col("leave_type").isin(*LEAVE_TYPES),
        "status": isnotnull("status") & col("status").isin(*LEAVE_STATUSES),
    }


def load_hr_tables(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load departments, employees, reviews and time off, and return each rejected record with its invalid fields.

    A rejected employee's reviews and time off are also rejected, with 'employee_id' listed in ``faults``. ``entry_no``
    is the position in the employee's nested array, or 0 for the employee record itself.
    """
    employees = _validate_records(
        read_table(spark, data_dir, "employees"), employee_rules()
    )
    child_rules = {"reviews": review_rules(), "time_off": time_off_rules()}
    with Warehouse(spark, target).publish() as staging:

        def load_child_table(name: str) -> None:
            entries = explode_numbered(employees, name, "entry_no", "entry")
            entries = entries.select(
                "employee_id",
                "entry_no",
                "entry.*",
                isnull(REJECT_REASON_COLUMN).alias("has_employee"),
            )
            validated = _validate_records(
                entries, {**child_rules[name], "employee_id": col("has_employee")}
            )
            staging.replace_checked(
                name, validated.drop("has_employee"), evidence=["faults"]
            )

        staging.replace(
            "departments",
            employees.filter(isnull(REJECT_REASON_COLUMN))
            .select("department")
            .distinct(),
        )
        staging.replace_checked(
            "employees", employees.drop(*child_rules), evidence=["faults"]
        )
        map_concurrently(spark, load_child_table, child_rules)
        write_load_report(staging, "hr", ["departments", "employees", *child_rules])
    rejected = union_labelled(
        {
            name: staging.read(rejects_table_name(name))
            for name in ("employees", *child_rules)
        }
    )
    return rejected.select("table_name", "employee_id", "entry_no", "faults").fillna(
        {"entry_no": 0}
    )


def _validate_records(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    with_violations = compute_once(df, "faults", get_violated_rules(rules))
    return with_violations.withColumn(
        REJECT_REASON_COLUMN, when(size("faults") > 0, array_join("faults", ", "))
    )
