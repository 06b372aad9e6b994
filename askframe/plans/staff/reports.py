"""Staff reports. Each employee record contains nested arrays of reviews and leave requests."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    exists,
    isnotnull,
    lit,
    when,
)

from askframe.functions.dates import boundaries_crossed, in_year, units_elapsed
from askframe.functions.numbers import mean, total
from askframe.functions.text import full_name
from askframe.operators.aggregates import (
    count_children,
    flag_above_average,
    add_percent_of_total,
)
from askframe.operators.closure import transitive_closure, find_shortest_paths
from askframe.operators.collation import collation_key, collated_join
from askframe.operators.frames import explode_numbered
from askframe.operators.ranking import deterministic_sample, top_k, top_ranks
from askframe.operators.windows import nulls_last, number_rows
from askframe.sources.scratch import snapshot
from askframe.sources.tables import broadcast_if_small, read_table

REPORT_DAY = date(2025, 12, 15)
HEAD_TITLES = ("Director", "Head of Unit", "Crew Chief")


def _read_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employees").withColumn(
        "employee_name", full_name()
    )


def department_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active headcount, salary statistics and percentage of total payroll per department."""
    active = _read_employees(spark, data_dir).filter(
        col("is_active") & isnotnull("department")
    )
    departments = active.groupBy("department").agg(
        count("*").alias("headcount"),
        total("salary", scale=4).alias("payroll"),
        mean("salary").alias("avg_salary"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
    )
    return add_percent_of_total(departments, "payroll", "payroll_pct")


def top_performers(
    spark: SparkSession, data_dir: str, year: int = REPORT_DAY.year, k: int = 10
) -> DataFrame:
    """Return a year's ``k`` top-rated reviews, breaking ties by latest date. An employee may appear more than once."""
    employees = _read_employees(spark, data_dir).filter(isnotnull("department"))
    reviews = explode_numbered(employees, "reviews", "review_no", "review").select(
        "employee_id",
        "review_no",
        "employee_name",
        "department",
        "title",
        "review.rating",
        "review.review_date",
        "review.comments",
    )
    order_by = [desc("rating"), desc("review_date"), "employee_id", "review_no"]
    return top_k(reviews.filter(in_year(col("review_date"), year)), order_by, k)


def unreviewed_employees(
    spark: SparkSession, data_dir: str, year: int = REPORT_DAY.year
) -> DataFrame:
    """Return active employees with no review in ``year``, along with their latest review date, if any."""
    dates = col("reviews.review_date")
    was_reviewed = exists(
        dates, lambda review_date: in_year(review_date, year)
    ).eqNullSafe(True)
    unreviewed = _read_employees(spark, data_dir).filter(
        col("is_active") & ~was_reviewed
    )
    return unreviewed.select(
        "employee_id",
        "employee_name",
        "department",
        array_max(dates).alias("latest_review"),
    )


def pending_time_off(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pending leave requests, numbered by start date with nulls last."""
    requests = explode_numbered(
        _read_employees(spark, data_dir), "time_off", "request_no", "request"
    )
    pending = requests.select("employee_id", "request_no", "employee_name", "request.*")
    pending = pending.filter(col("status") == "Pending")
    return number_rows(
        pending, [*nulls_last("start_date"), "employee_id", "request_no"]
    ).select(
        "employee_id",
        "request_no",
        "position",
        "employee_name",
        "leave_type",
        "start_date",
        "end_date",
        "days_requested",
    )


def above_average_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees, active or not, whose salary exceeds the overall average or their department's average."""
    salaries = _read_employees(spark, data_dir).select(
        "employee_id", "department", "salary"
    )
    flagged = flag_above_average(
        salaries.filter(isnotnull("salary")), "salary", by="department"
    )
    return flagged.filter("above_overall OR above_group").withColumnRenamed(
        "above_group", "above_department"
    )


def top_earners(spark: SparkSession, data_dir: str, ranks: int = 3) -> DataFrame:
    """Return the highest-paid active employees in each department. Ties share a rank and are all included."""
    active = (
        _read_employees(spark, data_dir)
        .filter("is_active")
        .select("employee_id", "department", "salary")
    )
    top_ranked = top_ranks(active, "department", "salary", ranks, "salary_rank")
    numbered = number_rows(
        top_ranked, ["salary_rank", "employee_id"], "row_no", by="department"
    )
    return numbered.withColumn("row_no", col("row_no").cast("int"))


def staff_directory(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return every employee with their manager, direct report count and tenure.

    Databases define a difference in years differently, so both variants are returned: ``calendar_years`` counts
    year boundaries crossed, and ``full_years`` counts completed years.
    """
    employees = _read_employees(spark, data_dir)
    managers = employees.selectExpr(
        "employee_id AS manager_id", "employee_name AS manager_name"
    )
    direct_reports = employees.selectExpr("manager_id AS employee_id")
    hire_date = col("hire_date")
    as_of_date = lit(as_of)
    directory = count_children(
        employees, direct_reports, ["employee_id"], "direct_reports"
    )
    return directory.join(managers, "manager_id", "left").select(
        "employee_id",
        "employee_name",
        "department",
        "manager_name",
        "direct_reports",
        when(col("is_active"), "active").otherwise("").alias("note"),
        boundaries_crossed("year", hire_date, as_of_date).alias("calendar_years"),
        when(hire_date > as_of_date, 0)
        .otherwise(units_elapsed("year", hire_date, as_of_date))
        .alias("full_years"),
    )


def management_chains(
    spark: SparkSession, data_dir: str, max_depth: int | None = None
) -> DataFrame:
    """Return each employee's superiors and the distance to each. Traversal stops at an unknown manager or a cycle."""
    employees = _read_employees(spark, data_dir)
    with_known_manager = employees.join(
        employees.selectExpr("employee_id AS manager_id"), "manager_id", "left_semi"
    )
    chains = transitive_closure(
        with_known_manager, "employee_id", "manager_id", max_depth
    )
    return chains.filter("employee_id <> manager_id").withColumnRenamed(
        "manager_id", "superior_id"
    )


def find_subordinates(
    managers: DataFrame, employees: DataFrame, max_depth: int | None = None
) -> DataFrame:
    """Return subordinates within ``max_depth`` of each ``employee_id`` in ``managers``, with the ``reporting_line``."""
    paths = find_shortest_paths(
        managers.select("employee_id"),
        employees,
        "manager_id",
        "employee_id",
        max_depth,
    )
    return paths.toDF("head_id", "employee_id", "depth", "reporting_line")


def manager_teams(
    spark: SparkSession,
    data_dir: str,
    titles: Sequence[str] = HEAD_TITLES,
    max_depth: int | None = 3,
) -> DataFrame:
    """Return subordinates (active or not) and reporting lines of active heads with ``titles``, up to ``max_depth``."""
    employees = _read_employees(spark, data_dir)
    return find_subordinates(
        employees.filter(col("is_active") & col("title").isin(*titles)),
        employees,
        max_depth,
    )


def match_staff_to_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match employees to bank account holders by name, ignoring case and accents, for a conflict-of-interest review.

    Holders are aggregated by name before the join, so common names cause no fan-out.
    """
    accounts = read_table(spark, data_dir, "bank_accounts").filter(
        isnotnull(full_name())
    )
    account_counts = accounts.groupBy("first_name", "last_name", "customer_id").count()
    holders = account_counts.groupBy(
        collation_key("first_name").alias("first"),
        collation_key("last_name").alias("last"),
    ).agg(
        F.min("first_name").alias("holder_first"),
        F.min("last_name").alias("holder_last"),
        count_distinct("customer_id").alias("holder_count"),
        F.sum("count").alias("account_count"),
        F.min("customer_id").alias("first_holder_id"),
    )
    join_keys = [("first_name", "holder_first"), ("last_name", "holder_last")]
    holders = broadcast_if_small(snapshot(holders.drop("first", "last")))
    matched = collated_join(_read_employees(spark, data_dir), holders, join_keys)
    return matched.select(
        "employee_id",
        "employee_name",
        "holder_count",
        "account_count",
        "first_holder_id",
    )


def salary_tenure_sample(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY, sample_size: int = 500
) -> DataFrame:
    """Return a deterministic sample of salary and tenure in days, small enough to plot."""
    service_days = datediff(lit(as_of), "hire_date").alias("service_days")
    candidates = (
        _read_employees(spark, data_dir)
        .select("employee_id", service_days, "salary")
        .dropna()
    )
    return deterministic_sample(candidates, "employee_id", sample_size)
