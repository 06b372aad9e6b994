import bisect
import math
import re
from collections import defaultdict
from datetime import datetime

import pytest
from askframe.plans.banking.reports import approx_amount_quantiles
from askframe.plans.quality.checks import ROW_RULES, check_row_rules, verify_row_counts
from askframe.plans.quality.profiles import (
    BANK_TABLES,
    LARGEST_TABLES,
    approx_distinct_counts,
    profile_columns,
)
from askframe.sources.tables import read_table
from tests.support import collect_sorted_rows, run_sql, sample_dir, write_table


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, awkward_dir, empty_dir) -> str:
    return {"sample": sample_dir("sf0.01"), "awkward": awkward_dir, "empty": empty_dir}[
        request.param
    ]


def read_column_values(data_dir: str, tables) -> dict[tuple[str, str], list]:
    columns_by_table = {
        table: run_sql(f"FROM {table}", data_dir).to_pydict() for table in tables
    }
    return {
        (table, name): values
        for table, columns in columns_by_table.items()
        for name, values in columns.items()
    }


def test_column_profiles_match_python_reference(spark, data_dir):
    def format_value(value) -> str:
        if isinstance(value, float):
            return f"{value:.4f}".replace("nan", "NaN").replace("inf", "Infinity")
        return (
            f"{value:%Y-%m-%d %H:%M:%S}" if isinstance(value, datetime) else str(value)
        )

    expected = []
    for (table, name), values in read_column_values(data_dir, BANK_TABLES).items():
        non_null = sorted(
            (v for v in values if v is not None), key=lambda v: (v != v, v)
        )
        min_max = (
            (format_value(non_null[0]), format_value(non_null[-1]))
            if non_null
            else (None, None)
        )
        expected.append(
            (
                table,
                name,
                len(values),
                values.count(None),
                len(set(map(repr, non_null))),
                *min_max,
            )
        )
    profile_df = profile_columns(spark, data_dir)
    assert collect_sorted_rows(profile_df.drop("ordinal", "data_type")) == sorted(
        expected
    )
    assert collect_sorted_rows(
        profile_df.filter("column_name = 'amount'"), "ordinal", "data_type"
    ) == [(6, "decimal(18,2)")]


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    columns = read_column_values(data_dir, LARGEST_TABLES)
    estimates = approx_distinct_counts(spark, data_dir).collect()
    assert len(estimates) == len(columns)
    for table, name, value_count, estimate in estimates:
        non_null = [value for value in columns[table, name] if value is not None]
        assert value_count == len(non_null)
        assert math.isclose(estimate, len(set(non_null)), rel_tol=0.03)


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    amounts = defaultdict(list)
    query = """
        SELECT transaction_type, abs(amount) AS size FROM bank_transactions
        WHERE transaction_type IS NOT NULL AND amount IS NOT NULL ORDER BY size"""
    for txn_type, amount in zip(*run_sql(query, data_dir).to_pydict().values()):
        amounts[txn_type].append(amount)
    estimates = approx_amount_quantiles(spark, data_dir).collect()
    assert len(estimates) == 5 * len(amounts)
    for txn_type, percentile, n, estimate in estimates:
        lower_rank = bisect.bisect_left(amounts[txn_type], estimate)
        upper_rank = bisect.bisect_right(amounts[txn_type], estimate)
        assert n == len(amounts[txn_type]) and lower_rank < upper_rank
        assert (
            lower_rank - 0.002 * n - 1
            <= percentile / 100 * n
            <= upper_rank + 0.002 * n + 1
        )


def test_unreadable_table_fails_without_stopping_other_checks(spark, tmp_path):
    write_table(tmp_path, "region", [{"r_regionkey": 1}] * 2)
    write_table(tmp_path, "nation", [])
    # Write an intentionally corrupt Parquet file.
    (tmp_path / "orders.parquet").write_text("not Parquet")
    report_df = verify_row_counts(
        spark, str(tmp_path), {"region": 2, "nation": 1, "orders": 0, "playlists": 0}
    )
    assert [(*row[:4], bool(row[4])) for row in collect_sorted_rows(report_df)] == [
        ("nation", 1, 0, False, False),
        ("orders", 0, None, False, True),
        ("playlists", 0, None, False, True),
        ("region", 2, 2, True, False),
    ]


def test_rule_violation_counts_match_sql(spark, data_dir):
    query = " UNION ALL ".join(
        f"SELECT '{table}', '{name}', count(*), count(*) FILTER (NOT ({condition})) FROM {table}"
        for table, rules in ROW_RULES.items()
        for name, condition in rules.items()
    )
    assert collect_sorted_rows(check_row_rules(spark, data_dir)) == sorted(
        zip(*run_sql(query, data_dir).to_pydict().values())
    )
