"""Test reports on small datasets against hand-calculated expected values."""

import json
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal as D

import pytest

from askframe.plans.banking import reports as banking
from askframe.plans.campus.reports import course_offerings
from askframe.plans.hotel import reports as hotel
from askframe.plans.products.reports import catalog_overview
from askframe.plans.rental.reports import (
    copy_availability,
    customer_balance,
    most_rented_films,
    overdue_rentals,
    sales_by_store,
)
from askframe.plans.sales.reports import (
    best_selling_brands,
    pending_orders,
    revenue_by_part_type,
    revenue_by_region,
    top_customers,
)
from askframe.plans.staff.reports import department_payroll, staff_directory
from tests.support import collect_sorted_rows, write_table

CUT_OFF = datetime(2025, 12, 15, tzinfo=timezone.utc)
DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)


@pytest.fixture
def table(tmp_path):
    def write(name: str, columns: str, *rows: tuple) -> None:
        write_table(
            tmp_path,
            name,
            [dict(zip(columns.split(), row, strict=True)) for row in rows],
        )

    return write


@pytest.fixture
def report(spark, tmp_path):
    return lambda job, *columns: collect_sorted_rows(
        job(spark, str(tmp_path)), *columns
    )


def test_revenue_by_region_includes_null_prices_in_count_but_not_average(table, report):
    table("region", "r_regionkey r_name", (1, "EAST"), (2, "WEST"), (3, "IDLE"))
    table("nation", "n_nationkey n_regionkey", (1, 1), (2, 2), (3, 3), (4, 9))
    table("customer", "c_custkey c_nationkey", (1, 1), (2, 2), (3, 3), (4, 4))
    orders = [(1, "F", 10.125), (1, "F", 20.0), (1, "F", None), (1, "f", 5.0)]
    orders += [(2, "F", 1e16), (3, "O", 1.0), (4, "F", 7.0)]
    table(
        "orders",
        "o_orderkey o_custkey o_orderstatus o_totalprice",
        *((n, *order) for n, order in enumerate(orders)),
    )
    assert report(revenue_by_region) == [
        ("EAST", 3, D("30.13"), pytest.approx(15.065)),
        ("WEST", 1, None, None),
    ]


def test_monthly_summary_derives_historical_balances_from_current_balance(
    table, report
):
    table("bank_accounts", "account_id current_balance", ("A", D(100)), ("B", None))
    january = date(2025, 1, 31)
    march = date(2025, 3, 1)
    table(
        "bank_transactions",
        "transaction_id account_id transaction_date amount status",
        *[("1", "A", january, D(50), "Completed")] * 2,
        ("2", "A", january, D(-70), "Completed"),
        ("3", "A", january, D(0), "Completed"),
        ("4", "A", march, D(30), "Completed"),
        ("5", "A", march, D(999), "Pending"),
        ("6", "A", None, D(999), "Completed"),
        ("7", "B", march, D(-5), "Completed"),
        ("8", "unknown", march, D(1), "Completed"),
    )
    assert report(banking.monthly_summary) == [
        ("A", "2025-01", 90, 70, 50, 70, 3, 40, 70),
        ("A", "2025-03", 70, 100, 30, 0, 1, 30, 30),
        ("B", "2025-03", None, None, 0, 5, 1, 5, 5),
    ]


@pytest.fixture
def rentals(table):
    table(
        "films", "film_id title rental_duration rental_rate", (1, "ONE", 3, D("2.50"))
    )
    table("film_copies", "inventory_id film_id", (1, 1), (2, 404))
    return lambda *rows: table(
        "rentals",
        "rental_id customer_id inventory_id rental_date return_date payments",
        *rows,
    )


def test_customer_balance_charges_only_full_late_days(rentals, report):
    start = CUT_OFF - 10 * DAY
    payments = [
        {"amount": D(4), "payment_date": CUT_OFF},
        {"amount": D(9), "payment_date": CUT_OFF + TICK},
    ]
    rentals(
        (1, 1, 1, start, start + 5 * DAY - TICK, None),
        (
            2,
            1,
            1,
            CUT_OFF,
            CUT_OFF + 7 * DAY,
            [{"amount": None, "payment_date": start}],
        ),
        (3, 1, 1, start, None, payments),
        (4, 2, 1, CUT_OFF + TICK, None, []),
        (5, 3, 2, start, CUT_OFF, payments),
    )
    assert report(customer_balance) == [
        (1, D("7.50"), 5, 4, D("8.50")),
        (2, 0, 0, 0, 0),
        (3, 0, 0, 4, -4),
    ]


def test_overdue_rentals_are_due_strictly_before_cutoff(rentals, report):
    barely_overdue_start = CUT_OFF - 3 * DAY - TICK
    rentals(
        (1, 1, 1, CUT_OFF - 3 * DAY, None, None),
        (3, 1, 1, barely_overdue_start, None, None),
        (2, 1, 1, barely_overdue_start, None, None),
        (4, 1, 1, CUT_OFF - 9 * DAY, None, None),
        (5, 1, 1, CUT_OFF - 9 * DAY, CUT_OFF + DAY, None),
        (6, 1, 2, CUT_OFF - 9 * DAY, None, None),
    )
    assert report(overdue_rentals, "position", "rental_id", "title", "due_date") == [
        (1, 4, "ONE", CUT_OFF - 6 * DAY),
        (2, 2, "ONE", CUT_OFF - TICK),
        (3, 3, "ONE", CUT_OFF - TICK),
    ]


def test_course_offerings_counts_distinct_students_regardless_of_instructor_count(
    table, report
):
    def make_section(section_id: str, year: int = 2025, **extra_fields) -> dict:
        return {
            "course_id": "C",
            "sec_id": section_id,
            "semester": "Fall",
            "year": year,
            **extra_fields,
        }

    low_salary_instructor = {"id": "03", "name": "Cy", "salary": 1}
    export = {
        "instructor": [
            {"id": "01", "name": "Ann"},
            {"id": "02", "name": "Bo"},
            low_salary_instructor,
        ],
        "student": [{"id": "s", "name": "S"}, {"id": "t", "name": "T"}],
        "course": [{"course_id": "C", "title": "Logic"}],
        "section": [
            make_section("1", building="Hall"),
            make_section("2"),
            make_section("1", 2024),
        ],
        "teaches": [
            make_section("1", id="01"),
            make_section("1", id="02"),
            make_section("2", id="03"),
        ],
        "takes": [
            *(
                make_section("1", id=student_id)
                for student_id in ("s", "s", "t", "nobody")
            ),
            make_section("1", 2024, id="s"),
        ],
    }
    table("json_bundles", "file_id dataset body", (1, "campus", json.dumps(export)))
    assert report(course_offerings) == [
        ("C", "1", "01", "Logic", "Ann", "Hall", None, 2),
        ("C", "1", "02", "Logic", "Bo", "Hall", None, 2),
        ("C", "2", None, "Logic", None, None, None, 0),
    ]


def test_staff_directory_distinguishes_completed_years_from_calendar_years(
    table, report
):
    table(
        "employees",
        "employee_id first_name last_name manager_id is_active hire_date",
        (1, "Ann", "Ash", 1, True, date(2020, 12, 15)),
        (2, "Bo", None, 1, False, date(2020, 12, 16)),
        (3, "Cy", "Cox", 2, None, date(2026, 1, 1)),
        (4, "Di", "Day", 404, True, None),
    )
    assert report(staff_directory) == [
        (1, "Ann Ash", None, "Ann Ash", 2, "active", 5, 5),
        (2, None, None, "Ann Ash", 1, "", 5, 4),
        (3, "Cy Cox", None, None, 0, "", -1, 0),
        (4, "Di Day", None, None, 0, "active", None, None),
    ]


def test_catalog_overview_uses_latest_version_of_active_items(table, report):
    feed_records = [
        {
            "id": "a",
            "category": "toys",
            "is_active": True,
            "price": 99,
            "tags": ["superseded"],
        },
        {
            "id": "a",
            "category": "toys",
            "is_active": True,
            "price": 5,
            "tags": ["b", 7, "B"],
        },
        {"id": "Z", "category": "toys", "is_active": True, "price": 5, "tags": ["b"]},
        {
            "id": "c",
            "category": "toys",
            "is_active": "true",
            "price": 50,
            "tags": ["inactive"],
        },
        {"id": "a", "category": "home", "is_active": True, "price": "9"},
        {"id": "", "category": "none"},
    ]
    table("product_feed", "feed_seq body", *enumerate(map(json.dumps, feed_records)))
    assert report(catalog_overview) == [
        ("home", 1, 1, None, None, []),
        ("toys", 3, 2, 5, "Z", ["B", "b"]),
    ]


def test_hotel_reports_group_by_key_not_name_and_exclude_cancellations(
    tmp_path, report
):
    def make_booking(
        key: int, nights: int, rate: str, total: str, is_cancelled: bool = False
    ) -> dict:
        return {
            **dict.fromkeys(
                ["hotel_key", "guest_key", "channel_key", "room_type_key"], key
            ),
            **dict.fromkeys(
                ["hotel_name", "guest_name", "channel_name", "room_type_name"], "Same"
            ),
            "reservation_key": 1,
            "commission_rate": D("0.15") if key == 1 else D(0),
            "nights_stayed": nights,
            "room_rate": D(rate),
            "total_room_revenue": nights * D(rate),
            "food_bev_revenue": D(1),
            "total_revenue": D(total),
            "is_cancelled": is_cancelled,
        }

    active_bookings = [
        make_booking(1, 1, "100", "100.01"),
        make_booking(1, 9, "50", "209.99"),
        *[make_booking(2, 1, "10", "10")] * 31,
    ]
    write_table(
        tmp_path,
        "reservations",
        [
            *active_bookings,
            *(make_booking(key, 1, "999", "999", True) for key in (1, 2, 3)),
        ],
    )
    metric_columns = ["bookings", "total_revenue"]
    assert report(
        hotel.revenue_by_hotel,
        "hotel_key",
        *metric_columns,
        "room_revenue",
        "food_revenue",
    ) == [
        (1, 2, 310, 550, 2),
        (2, 31, 310, 310, 31),
    ]
    assert report(hotel.channel_commission, *metric_columns, "commission_paid") == [
        (2, 310, D("46.5")),
        (31, 310, 0),
    ]
    assert report(
        hotel.guest_lifetime_value, "position", "guest_key", "stays", "nights"
    ) == [
        (1, 1, 2, 10),
        (2, 2, 31, 31),
    ]
    assert report(hotel.average_daily_rate, "room_type_key", "avg_daily_rate") == [
        (1, 75),
        (2, 10),
    ]
    assert report(hotel.cancellation_rate, "bookings", "cancellation_pct") == [
        (1, 100),
        (3, D("33.33")),
        (32, D("3.13")),
    ]


@pytest.fixture
def bank(table):
    table(
        "bank_accounts",
        "account_id customer_id first_name last_name customer_segment account_status account_type current_balance",
        ("A1", "C1", "Al", "Ames", "VIP", "Active", "Credit", D(-30)),
        ("A2", "C1", "Al", "Zorn", None, "Active", "Credit", None),
        ("A3", "C2", None, "Bell", "VIP", "active", "Credit", D(9)),
    )
    month_start = date(2025, 12, 1)
    prev_month_end = date(2025, 11, 30)
    table(
        "bank_transactions",
        "transaction_id account_id transaction_type transaction_date transaction_timestamp amount status merchant_name",
        *[("T1", "A2", "Deposit", month_start, CUT_OFF, D(10), "Completed", "CAFÉ")]
        * 2,
        ("T2", "A2", "Deposit", prev_month_end, CUT_OFF, D(-7), "Completed", "Café"),
        ("T3", "A2", "deposit", month_start, None, D(100), "Pending", "Cafe"),
        ("T4", "A2", "Deposit", month_start, CUT_OFF - DAY, None, "Completed", None),
        ("T5", "A3", "Deposit", date(2026, 3, 1), None, D(5), "Completed", None),
        ("T6", "A1", "Deposit", month_start, None, D(-1), "Failed", None),
        ("T7", "unknown", "Deposit", month_start, None, D(999), "Completed", None),
    )


def test_deposits_by_segment_includes_all_statuses_from_month_start(bank, report):
    assert report(banking.deposits_by_segment) == [
        (None, 1, D(10), 10.0),
        ("VIP", 2, D(4), 2.0),
    ]


def test_top_by_volume_uses_absolute_amounts_and_first_account_attributes(bank, report):
    assert report(banking.top_by_volume) == [
        (1, "C1", "Al Ames", "VIP", 3, D(17)),
        (2, "C2", None, "VIP", 1, D(5)),
    ]


def test_recent_alerts_uses_inclusive_seven_day_lookback_and_requires_matching_account(
    bank, table, report
):
    start = CUT_OFF - 7 * DAY
    alerts = [("F1", "T1", start, "High", "Open")] * 2 + [
        ("F1", "T1", start, "High", "Resolved")
    ]
    alerts += [
        ("F2", "T1", start - TICK, "High", None),
        ("F3", "T5", CUT_OFF + DAY, "Critical", None),
    ]
    alerts += [("F4", "T1", start, "HIGH", None), ("F5", "T7", start, "High", None)]
    table(
        "fraud_alerts",
        "alert_id transaction_id alert_timestamp severity status",
        *alerts,
    )
    assert report(
        banking.recent_alerts, "alert_id", "status", "amount", "customer_name"
    ) == [
        ("F1", "Open", D(10), "Al Zorn"),
        ("F1", "Resolved", D(10), "Al Zorn"),
        ("F3", None, D(5), None),
    ]


def test_balance_by_account_type_includes_null_balances_in_count_but_not_average(
    bank, report
):
    assert report(banking.balance_by_account_type) == [
        ("Credit", 2, -30.0, D(-30), D(-30))
    ]


def test_latest_transactions_sorts_null_timestamps_last(bank, report):
    latest = report(
        banking.latest_transactions, "account_id", "recency", "transaction_id"
    )
    assert latest == [
        ("A1", 1, "T6"),
        ("A2", 1, "T2"),
        ("A2", 2, "T1"),
        ("A2", 3, "T4"),
    ]


def test_merchant_grouping_is_case_insensitive_and_accent_sensitive(bank, report):
    assert report(banking.merchant_totals) == [
        ("cafe", 1, 1, D(100)),
        ("café", 2, 2, D(3)),
    ]


@pytest.fixture
def shop(table):
    table("region", "r_regionkey r_name", (1, "ASIA"))
    table("nation", "n_nationkey n_regionkey", (1, 1))
    table(
        "customer",
        "c_custkey c_name c_nationkey",
        (1, "Kim", 1),
        (2, "Kim", 9),
        (3, "Lee", 1),
    )
    noon = datetime(2001, 1, 1, 12)
    morning = datetime(2001, 1, 1, 8)
    orders = [
        (2, "F", 5.005, None),
        (2, "F", None, None),
        (1, "F", 5.01, None),
        (3, "F", None, None),
    ]
    orders += [
        (9, "F", 99.0, None),
        (1, "P", 1.0, None),
        (3, "P", 2.0, noon),
        (2, "P", 3.0, morning),
    ]
    table(
        "orders",
        "o_orderkey o_custkey o_orderstatus o_totalprice o_orderdate",
        *((n, *order) for n, order in enumerate(orders)),
    )
    table("supplier", "s_suppkey s_nationkey", (1, 1), (2, 9))
    table(
        "part",
        "p_partkey p_type p_brand p_retailprice",
        (1, "TIN", "b", 0.05),
        (2, None, "B", 2.0),
        (3, "X", None, None),
    )
    line_items = [(1, 1, 0.1)] * 3 + [
        (1, 2, 1.0),
        (2, 7, 1.005),
        (2, 1, None),
        (3, 1, 1.0),
        (4, 1, 1.0),
    ]
    table(
        "lineitem",
        "l_orderkey l_partkey l_suppkey l_quantity",
        *((1, *item) for item in line_items),
    )


def test_top_customers_groups_and_breaks_ties_by_customer_id(shop, report):
    total_spent = D("5.01")
    assert report(top_customers) == [
        (1, 1, "Kim", "ASIA", 1, total_spent),
        (2, 2, "Kim", None, 2, total_spent),
        (3, 3, "Lee", "ASIA", 1, None),
    ]


def test_pending_orders_sorts_by_date_then_id(shop, report):
    assert report(pending_orders, "position", "order_id") == [(1, 6), (2, 7), (3, 5)]


def test_revenue_by_part_type_rounds_after_aggregation(shop, report):
    revenues = report(revenue_by_part_type, "part_type", "revenue", "asia", "europe")
    assert revenues == [
        (None, D("2.02"), None, None),
        ("TIN", D("0.07"), D("0.02"), None),
    ]


def test_best_selling_brands_counts_line_items_not_quantities(shop, report):
    assert report(best_selling_brands) == [(1, "b", 4), (2, "B", 2)]


@pytest.fixture
def video_stores(table):
    table("films", "film_id title", (1, "Same"), (2, "Same"))
    copies = [
        (1, 1, 1, "Oslo", "NO", "Ann"),
        (2, 1, 1, "Bergen", "NO", "Bo"),
        (3, 2, 2, "Oslo", "NO", "Ann"),
    ]
    table(
        "film_copies",
        "inventory_id film_id store_id store_city store_country store_manager",
        *copies,
    )
    table(
        "rentals",
        "rental_id inventory_id customer_id rental_date return_date payments",
        (9, 2, 10, CUT_OFF - DAY, None, [{"amount": D(2)}, {"amount": D("0.50")}]),
        (2, 2, 11, CUT_OFF, None, None),
        (3, 2, 12, CUT_OFF, None, []),
        (4, 2, 13, CUT_OFF + DAY, CUT_OFF + 2 * DAY, [{"amount": D(1)}]),
        (5, 3, 10, CUT_OFF, CUT_OFF, [{"amount": None}]),
        (6, 99, 10, CUT_OFF, None, [{"amount": D(50)}]),
    )


def test_copy_availability_reports_customer_of_latest_open_rental(video_stores, report):
    assert report(copy_availability) == [
        (1, True, 0, None),
        (2, False, 3, 12),
        (3, True, 0, None),
    ]


def test_sales_by_store_uses_first_copy_attributes_even_if_never_rented(
    video_stores, report
):
    assert report(sales_by_store) == [(1, "Oslo,NO", "Ann", D("3.50"))]


def test_most_rented_films_ranks_films_with_same_title_separately(video_stores, report):
    assert report(most_rented_films) == [(1, 1, "Same", 4), (2, 2, "Same", 1)]


def test_department_payroll_excludes_inactive_employees(table, report):
    staff = [
        ("A", True, D(10)),
        ("A", True, D(20)),
        ("A", True, None),
        ("B", True, D(90)),
        ("C", None, D(5)),
    ]
    table(
        "employees",
        "employee_id department is_active salary",
        *((n, *row) for n, row in enumerate(staff)),
    )
    assert report(department_payroll) == [
        ("A", 3, 30, 15.0, 10, 20, 25.0),
        ("B", 1, 90, 90.0, 90, 90, 75.0),
    ]
