"""Tests for physical plan properties that determine whether a job scales to large tables."""

import re

import pytest

from askframe.agent import conversations
from askframe.plans.banking import reports as banking
from askframe.plans.products import reports as products
from askframe.plans.sales import reports as sales
from askframe.plans.staff import reports as staff
from askframe.plans.stock import reports as stock
from tests.support import plan_of, sample_dir


def get_job_plan(spark, job) -> str:
    return plan_of(job(spark, sample_dir("sf0.01")))


@pytest.mark.parametrize(
    "job, pushed",
    [
        (sales.revenue_by_region, "EqualTo(o_orderstatus,F)"),
        (sales.orders_by_period, "GreaterThanOrEqual(o_orderdate,2001-01-01"),
        (sales.buyer_sets, "LessThan(o_orderdate,2001-01-01"),
        (
            banking.deposits_by_segment,
            "GreaterThanOrEqual(transaction_date,2025-12-01)",
        ),
        (banking.search_transactions, "In(status, [Completed,Pending])"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, job, pushed):
    assert any(
        pushed in line
        for line in get_job_plan(spark, job).splitlines()
        if line.startswith("PushedFilters")
    )


@pytest.mark.parametrize(
    "job",
    [
        banking.latest_transactions,
        conversations.recent_history,
        products.product_search,
    ],
)
def test_window_group_limit_is_applied_before_shuffle(spark, job):
    assert re.search(r"row_number\(\), \d+, Partial", get_job_plan(spark, job))


@pytest.mark.parametrize(
    "job",
    [products.product_search, products.catalog_overview, stock.stock_by_warehouse],
)
def test_each_document_is_parsed_once(spark, job):
    assert get_job_plan(spark, job).count("parseJson") == 1


@pytest.mark.parametrize(
    "job",
    [
        staff.above_average_salaries,
        staff.department_payroll,
        banking.chart_pie,
        banking.result_preview,
        banking.running_totals,
        sales.chart_histogram,
        sales.chart_line,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, job):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas", get_job_plan(spark, job)
    )


@pytest.mark.parametrize(
    "job", [sales.pending_orders, staff.pending_time_off, stock.reorder_list]
)
def test_global_row_numbering_shuffles_only_block_sizes_to_single_partition(spark, job):
    exchanges = re.findall(
        r"Input \[\d+\]: (.*)\nArguments: (SinglePartition|hashpartitioning\(\w+)",
        get_job_plan(spark, job),
    )
    single_partition_inputs = [
        re.sub(r"#\w+", "", columns)
        for columns, partitioning in exchanges
        if partitioning == "SinglePartition"
    ]
    assert single_partition_inputs == ["[_block, position]"]
    assert "hashpartitioning(_block" in [partitioning for _, partitioning in exchanges]
