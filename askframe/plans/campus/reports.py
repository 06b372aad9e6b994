"""University reports and maintenance jobs that read directly from the department files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull, lit

from askframe.functions.numbers import mean
from askframe.operators.aggregates import count_children
from askframe.operators.closure import transitive_closure, find_shortest_paths
from askframe.operators.frames import union_all, union_labelled
from askframe.operators.mutations import cascade_deletes
from askframe.plans.campus.model import (
    LINEAGE_COLUMNS,
    SECTION_KEY,
    TABLES,
    validate_in_dependency_order,
    parse_campus_files,
    entries,
)
from askframe.session import map_concurrently
from askframe.sources.scratch import snapshot
from askframe.sources.tables import literal_table, read_table
from askframe.sources.warehouse import Warehouse


def _read_campus_files(
    spark: SparkSession, data_dir: str, table_names: Sequence[str]
) -> DataFrame:
    return parse_campus_files(read_table(spark, data_dir, "json_bundles"), table_names)


def _read_valid_tables(
    spark: SparkSession,
    data_dir: str,
    table_names: Sequence[str],
    filters: Mapping[str, Column] | None = None,
    keys: Mapping[str, Column] | None = None,
) -> dict[str, DataFrame]:
    """Read the given tables, keeping only the rows that pass load validation.

    ``filters`` apply to a table after validation, and so also filter its dependent tables before they are shuffled.
    ``keys`` holds filters on key columns only. These cannot affect which duplicate is kept, so they apply earlier.
    """

    def materialize(name: str, df: DataFrame) -> DataFrame:
        return snapshot(
            df.filter((filters or {}).get(name, lit(True))).drop(*LINEAGE_COLUMNS)
        )

    return validate_in_dependency_order(
        _read_campus_files(spark, data_dir, table_names), table_names, materialize, keys
    )


def course_offerings(
    spark: SparkSession, data_dir: str, semester: str = "Fall", year: int = 2025
) -> DataFrame:
    """Return room and enrollment per section and instructor for a term, including unstaffed and empty sections."""
    in_term = (col("semester") == semester) & (col("year") == year)
    table_names = ["instructor", "student", "course", "section", "teaches", "takes"]
    tables = _read_valid_tables(
        spark,
        data_dir,
        table_names,
        keys=dict.fromkeys(["section", "teaches", "takes"], in_term),
    )
    sections = count_children(
        tables["section"], tables["takes"], SECTION_KEY, "enrollment"
    )
    assignments = tables["teaches"].join(
        tables["instructor"].select("id", "name"), "id"
    )
    # Spark cannot split a skewed key on the nullable side of an outer join, so union unstaffed sections separately.
    staffed_keys = tables["teaches"].select(*SECTION_KEY).distinct()
    staffing = union_all(
        [
            assignments,
            tables["section"]
            .select(*SECTION_KEY)
            .join(staffed_keys, list(SECTION_KEY), "anti"),
        ]
    )
    return (
        sections.join(tables["course"], "course_id")
        .join(staffing, list(SECTION_KEY))
        .select(
            "course_id",
            "sec_id",
            col("id").alias("instructor_id"),
            "title",
            col("name").alias("instructor_name"),
            "building",
            "room_number",
            "enrollment",
        )
    )


def top_grade_students(
    spark: SparkSession,
    data_dir: str,
    department: str = "Computing",
    grades: Sequence[str] = ("A", "A-"),
) -> DataFrame:
    """Return distinct student name, course title and grade rows for the given grades in a department's courses."""
    filters = {"course": col("dept_name") == department}
    tables = _read_valid_tables(
        spark, data_dir, ["student", "course", "section", "takes"], filters
    )
    enrollments = tables["takes"].filter(col("grade").isin(*grades))
    enriched = enrollments.join(tables["student"], "id").join(
        tables["course"], "course_id"
    )
    return enriched.selectExpr(
        "name AS student_name", "title AS course_title", "grade"
    ).distinct()


def campus_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return instructor count, mean salary, student count and mean credits per department."""
    tables = _read_valid_tables(spark, data_dir, ["instructor", "student"])
    people = union_labelled(tables, "role").filter(isnotnull("dept_name"))
    return people.groupBy("dept_name").agg(
        count_if(col("role") == "instructor").alias("instructors"),
        mean("salary").alias("avg_salary"),
        count_if(col("role") == "student").alias("students"),
        mean("tot_cred").alias("avg_credits"),
    )


def student_advisors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student with their advisor and the advisor's department, or nulls if they have no advisor."""
    tables = _read_valid_tables(spark, data_dir, ["instructor", "student", "advisor"])
    students = tables["student"].selectExpr("id AS student_id", "name AS student_name")
    assignments = tables["advisor"].selectExpr(
        "s_id AS student_id", "i_id AS advisor_id"
    )
    advisors = tables["instructor"].selectExpr(
        "id AS advisor_id", "name AS advisor_name", "dept_name AS advisor_dept"
    )
    return students.join(assignments.join(advisors, "advisor_id"), "student_id", "left")


def direct_prerequisites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per course and direct prerequisite, with both titles."""
    tables = _read_valid_tables(spark, data_dir, ["course", "prereq"])
    titles = tables["course"].select("course_id", "title")
    with_titles = (
        tables["prereq"]
        .join(titles, "course_id")
        .join(titles.toDF("prereq_id", "prereq_title"), "prereq_id")
    )
    return with_titles.select("course_id", "title", "prereq_id", "prereq_title")


def prerequisite_closure(
    spark: SparkSession, data_dir: str, max_depth: int | None = None
) -> DataFrame:
    """Return all direct and indirect prerequisites of each course. A course that requires itself indicates a cycle."""
    edges = entries(_read_campus_files(spark, data_dir, ["prereq"]), "prereq")
    return transitive_closure(edges, "course_id", "prereq_id", max_depth)


def prerequisite_paths(
    spark: SparkSession,
    data_dir: str,
    department: str = "Computing",
    levels: int | None = 4,
) -> DataFrame:
    """Return the shortest path from each course in a department to each prerequisite, up to ``levels`` deep."""
    files = _read_campus_files(spark, data_dir, ["course", "prereq"])
    courses = (
        entries(files, "course")
        .filter(col("dept_name") == department)
        .select("course_id")
    )
    paths = find_shortest_paths(
        courses, entries(files, "prereq"), "course_id", "prereq_id", levels
    )
    return paths.toDF("course_id", "prereq_id", "depth", "chain")


def cascade_campus_deletes(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    graduation_credits: int = 120,
    closed_department: str = "Geology",
) -> DataFrame:
    """Delete graduates and a closed department's instructors, and return the affected row counts per table.

    Deletes cascade to enrollments, teaching assignments and graduates' advisor records. For remaining students, a
    deleted advisor is set to null. The five tables are published atomically, so readers never see a partial update.
    """
    table_names = ["student", "instructor", "takes", "teaches", "advisor"]
    files = _read_campus_files(spark, data_dir, table_names)
    deletions = cascade_deletes(
        {name: entries(files, name) for name in table_names},
        {
            "student": col("tot_cred") >= graduation_credits,
            "instructor": col("dept_name") == closed_department,
        },
        {name: TABLES[name].links for name in table_names},
    )
    with Warehouse(spark, target).publish() as staging:
        row_counts = map_concurrently(
            spark,
            lambda name: (name, *deletions[name].write(staging, name)),
            table_names,
        )
    schema = "table_name string, entries_before bigint, deleted bigint, set_null bigint, entries_after bigint"
    return literal_table(spark, row_counts, schema)
