"""Tests for the warehouse state written by loaders and maintenance jobs, beyond their returned rows."""

import json
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from askframe.loaders.banking import load_bank_tables
from askframe.loaders.campus import load_campus_tables
from askframe.loaders.csv_import import import_csv_files
from askframe.loaders.hotel import load_hotel_star
from askframe.loaders.payments import partition_payments
from askframe.loaders.products import upsert_products
from askframe.loaders.sales import load_sales_files
from askframe.loaders.staff import load_hr_tables
from askframe.plans.rental.maintenance import (
    discount_old_films,
    purge_returned_rentals,
    renumber_films,
    retire_copies,
)
from askframe.plans.rental.reports import explode_payments, rewards_report
from askframe.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    plan_of,
    collect_sorted_rows,
    run_sql,
    write_table,
)


def test_sales_load_is_idempotent(spark, tmp_path, warehouse):
    order = {
        "order_id": 1,
        "customer_id": 7,
        "order_date": "2025-01-31",
        "total_amount": 9.5,
        "status": "pending",
    }
    orders = [
        order,
        {**order, "order_id": 2, "customer_id": 8},
        {**order, "order_id": 3, "total_amount": "free"},
    ]
    customers = [
        {"customer_id": 7, "name": "Al", "region": "West"},
        {"customer_id": 8, "region": "East"},
    ]
    (tmp_path / "sales.json").write_text(
        json.dumps({"customers": customers, "orders": orders})
    )
    for _ in range(2):
        loaded_df = load_sales_files(
            spark, str(tmp_path / "sales.json"), warehouse.root
        )
    assert collect_sorted_rows(loaded_df, "order_id", "region") == [
        (1, "West"),
        (2, None),
    ]
    assert collect_sorted_rows(
        warehouse.read("orders_rejected"), "order_id", "problem"
    ) == [(3, "missing total_amount")]
    assert dict(collect_sorted_rows(warehouse.read("sales_load_report"))) == {
        "customers": 1,
        "customers in region: West": 1,
        "customers_rejected": 1,
        "orders": 2,
        "orders with status: pending": 2,
        "orders_rejected": 1,
    }


def test_malformed_csv_records_are_quarantined_with_raw_text(
    spark, tmp_path, warehouse
):
    # The malformed records are synthetic test data.
    (tmp_path / "in.csv").write_bytes(
        b'n,note\r\n1,"a\r\nb"\r\nx,"two\nlines"\r\n3,,extra\r\n4,""\r\n5,\r\n'
    )
    loaded_df = import_csv_files(
        spark,
        str(tmp_path / "in.csv"),
        "n int, note string",
        "t",
        warehouse.root,
        "\r\n",
    )
    assert collect_sorted_rows(loaded_df) == [(1, "a\r\nb"), (4, ""), (5, None)]
    assert [
        text.strip()
        for (text,) in collect_sorted_rows(warehouse.read("t_rejected"), "raw_text")
    ] == ["3,,extra", 'x,"two\nlines"']


def test_incremental_product_upserts_match_full_load(
    spark, awkward_dir, tmp_path, warehouse
):
    feed = pq.read_table(Path(awkward_dir, "product_feed.parquet"))
    for name, batch in {"late": feed[100:], "early": feed[:150], "again": feed}.items():
        write_table(tmp_path / name, "product_feed", batch)
        incremental_df = upsert_products(spark, str(tmp_path / name), warehouse.root)
    assert_same_rows(incremental_df, upsert_products(spark, awkward_dir))

    products_df = warehouse.read("products")
    counts = warehouse.version().notes["last_product_load"]
    reject_counts = Counter(
        reason
        for (reason,) in collect_sorted_rows(
            warehouse.read("products_rejected"), "problem"
        )
    )
    assert set(reject_counts) == {"not JSON", "not an object", "no id", "no category"}
    assert counts == {
        "written": feed.num_rows - reject_counts.total(),
        "failed": reject_counts.total(),
    }
    assert (
        products_df.select("category_folder").distinct().count()
        == products_df.select("category").distinct().count()
    )
    assert (
        dict(products_df.dtypes)["variants"]
        == "array<struct<sku:string,color:string,size:string>>"
    )


def test_bank_staging_preserves_row_values(spark, awkward_dir, warehouse):
    for _ in range(2):
        load_bank_tables(spark, awkward_dir, warehouse.root)
    rejected_df = warehouse.read("bank_transactions_rejected")
    stored_df = warehouse.read("bank_transactions").unionByName(
        rejected_df.drop("problem", "raw_text")
    )
    assert_same_rows(
        stored_df, run_sql("SELECT DISTINCT * FROM bank_transactions", awkward_dir)
    )
    assert ("missing account_id, amount",) in collect_sorted_rows(
        rejected_df, "problem"
    )


def test_every_staff_record_is_loaded_or_rejected(spark, awkward_dir, warehouse):
    load_hr_tables(spark, awkward_dir, warehouse.root)
    report = dict(collect_sorted_rows(warehouse.read("hr_load_report")))
    source_counts = run_sql(
        "SELECT count(*) employees, sum(len(reviews)) reviews, sum(len(time_off)) time_off FROM employees",
        awkward_dir,
    )
    for table, source_count in source_counts.to_pylist()[0].items():
        assert report[table] + report[f"{table}_rejected"] == source_count
    employees_df = warehouse.read("employees")
    assert (
        warehouse.read("reviews")
        .join(employees_df, "employee_id", "left_anti")
        .isEmpty()
    )
    assert_same_rows(
        warehouse.read("departments"), employees_df.select("department").distinct()
    )


def test_hotel_facts_exclude_dimension_labels_and_are_bucketed_by_hotel(
    spark, awkward_dir, warehouse
):
    load_hotel_star(spark, awkward_dir, warehouse.root)
    facts_df = warehouse.read("fact_reservations")
    hotels_df = warehouse.read("dim_hotel")
    assert "hotel_name" not in facts_df.columns
    assert (
        facts_df.select("hotel_key", "hotel_bucket").distinct().count()
        == hotels_df.count()
    )
    report = dict(collect_sorted_rows(warehouse.read("hotel_load_report")))
    assert (
        report["fact_reservations"]
        == read_table(spark, awkward_dir, "reservations").count()
    )


def test_campus_load_preserves_leading_zeros_and_records_unreadable_files(
    spark, awkward_dir, warehouse
):
    load_campus_tables(spark, awkward_dir, warehouse.root)
    assert {("001",), ("01",)} & set(
        collect_sorted_rows(warehouse.read("student"), "id")
    )
    reject_reasons = {
        reason
        for (reason,) in collect_sorted_rows(
            warehouse.read("campus_rejected"), "problem"
        )
    }
    assert reject_reasons == {
        "null_key",
        "bad_value",
        "orphan",
        "duplicate",
        "unreadable file",
    }


def test_payment_month_filter_prunes_partitions(spark, awkward_dir, warehouse):
    stored_df = partition_payments(spark, awkward_dir, warehouse.root)
    assert "PartitionFilters: [isnotnull(pay_month" in plan_of(
        warehouse.read("payments").filter("pay_month = '2025-09'")
    )
    source_count = explode_payments(read_table(spark, awkward_dir, "rentals")).count()
    assert (
        stored_df.count() + warehouse.read("payments_rejected").count() == source_count
    )


def test_updates_and_deletes_preserve_other_columns(spark, awkward_dir, warehouse):
    films_df, rentals_df = (
        read_table(spark, awkward_dir, name) for name in ("films", "rentals")
    )
    discount_old_films(spark, awkward_dir, warehouse.root)
    assert_same_rows(
        warehouse.read("films").drop("rental_rate", "last_update"),
        films_df.drop("rental_rate", "last_update"),
    )
    remaining_df = purge_returned_rentals(spark, awkward_dir, warehouse.root)
    assert warehouse.read("rentals").exceptAll(rentals_df).isEmpty()
    assert (
        warehouse.version().notes["purged_rentals"]
        == rentals_df.count() - remaining_df.count()
    )


def test_retiring_copies_does_not_orphan_rentals(spark, awkward_dir, warehouse):
    outcomes_df = retire_copies(spark, awkward_dir, warehouse.root)
    deleted_df = read_table(spark, awkward_dir, "film_copies").exceptAll(
        warehouse.read("film_copies")
    )
    assert collect_sorted_rows(deleted_df, "inventory_id") == collect_sorted_rows(
        outcomes_df.filter("outcome = 'deleted'"), "inventory_id"
    )
    assert deleted_df.join(
        read_table(spark, awkward_dir, "rentals"), "inventory_id"
    ).isEmpty()


def test_renumbering_films_cascades_to_copies(spark, tmp_path, warehouse):
    write_table(
        tmp_path,
        "films",
        [
            {"film_id": 1, "title": "b"},
            {"film_id": 2, "title": "B"},
            {"film_id": 9, "title": "c"},
        ],
    )
    write_table(
        tmp_path,
        "film_copies",
        [{"inventory_id": 10 * film_id, "film_id": film_id} for film_id in (1, 2, 3)],
    )
    renumber_films(spark, str(tmp_path), warehouse.root)
    joined_df = warehouse.read("film_copies").join(warehouse.read("films"), "film_id")
    assert collect_sorted_rows(joined_df, "inventory_id", "film_id", "title") == [
        (10, 2, "b"),
        (20, 1, "B"),
    ]
    assert collect_sorted_rows(
        warehouse.read("film_copies_rejected"), "inventory_id", "film_id"
    ) == [(30, 3)]


@pytest.mark.parametrize("threshold", [{"min_payments": 0}, {"min_amount": Decimal(0)}])
def test_rewards_report_rejects_zero_threshold(spark, empty_dir, threshold):
    with pytest.raises(ValueError):
        rewards_report(spark, empty_dir, **threshold)
