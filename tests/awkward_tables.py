"""Small edge-case tables with nulls, ties, duplicates, orphaned foreign keys and boundary values.

All test data is synthetic, including the people, chat turns, SQL and malformed JSON.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

from askframe.sources.schemas import TABLE_SCHEMAS
from tests.support import write_table

ABSENT = object()
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "a",
    "A",
    "b ",
    "Zoë",
    "ZOË",
    "😀",
    "～",
    "o'neil-de la",
    "x" * 51,
    "tab\tline\nbreak",
]
SQL_FRAGMENTS = [
    *[
        "SELECT",
        "select",
        "SELECT",
        "WITH",
        "DISTINCT",
        "TOP",
        "LIMIT",
        "OFFSET",
        "FROM t",
        "x",
        "é",
        "(",
        ")",
    ],
    *[
        "5",
        "007",
        "99999",
        "9" * 19,
        ";",
        ";;",
        "'",
        "'a'",
        '"',
        "`",
        "```",
        "```sql",
        "```SQL",
        "/*",
        "*/",
        "--",
    ],
    *[
        "DROP",
        "update",
        "updated_at",
        "sleep(",
        "a.Reflect (",
        "unmask(",
        "xsleep(",
        "LIMIT 7",
        "LIMIT 7 OFFSET 2",
    ],
]
SPACES = [" ", " ", " ", "", "\n", "\xa0", " \t"]


def write_empty_tables(folder: Path) -> None:
    for name in TABLE_SCHEMAS:
        write_table(folder, name, [])


def write_edge_case_tables(folder: Path, seed: int = 0) -> None:
    generator = _RowGenerator(seed)
    for name in TABLE_SCHEMAS:
        rows = getattr(generator, name)()
        generator.shuffle(rows)
        write_table(folder, name, rows[::2], "part-0")
        write_table(folder, name, rows[1::2], "part-1")


def _utc_datetime(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


class _RowGenerator(random.Random):
    def pick(self, *options):
        return self.choice(options)

    def text(self):
        return self.choice(EDGE_CASE_STRINGS)

    def money(self, *amounts):
        amount = self.choice(amounts)
        return None if amount is None else Decimal(amount)

    def some(self, make_element, max_size: int = 4):
        """Generate an array value that may be null, be empty or contain nulls."""
        if self.random() < 0.1:
            return None
        return [
            None if self.random() < 0.1 else make_element()
            for _ in range(self.randrange(max_size + 1))
        ]

    def instant(self) -> datetime:
        day = self.pick(
            (2025, 1, 1),
            (2025, 7, 1),
            (2025, 9, 1),
            (2025, 10, 1),
            (2025, 12, 8),
            (2025, 12, 15),
        )
        offset = timedelta(
            days=self.pick(0, 0, 0, 3, -7, 17), microseconds=self.pick(0, 0, 1, -1)
        )
        return _utc_datetime(*day) + offset

    def with_copies(self, rows: list) -> list:
        return (
            rows + self.choices(rows, k=len(rows) // 5) + [rows[0]] * (len(rows) // 2)
        )

    def mostly(self, *valid_values):
        """Return a JSON value that is usually valid, but occasionally missing, null or of an arbitrary type."""
        return (
            self.choice(valid_values)
            if self.random() < 0.88
            else self.pick(ABSENT, None, "", "7", 7, 2.5, True, [], {})
        )

    def document(self, **fields):
        return {name: value for name, value in fields.items() if value is not ABSENT}

    def body(self, document) -> str:
        text = json.dumps(document, ensure_ascii=self.random() < 0.5)
        return (
            text
            if self.random() < 0.88
            else self.pick(text[:-3], text + " x", text + "}", "", "42", "[1]", "null")
        )

    def region(self):
        names = ["AFRICA", "AMERICA", "ASIA", "EUROPE", "MIDDLE EAST"]
        return [{"r_regionkey": key, "r_name": name} for key, name in enumerate(names)]

    def nation(self):
        return [
            {"n_nationkey": key, "n_name": f"N{key}", "n_regionkey": key % 5}
            for key in range(7)
        ]

    def customer(self):
        make_nation_key = lambda: self.pick(None, 99, *range(7))
        return [
            {"c_custkey": key, "c_name": self.text(), "c_nationkey": make_nation_key()}
            for key in range(-2, 20)
        ]

    def supplier(self):
        return [
            {
                "s_suppkey": k,
                "s_name": self.text(),
                "s_nationkey": self.pick(None, 99, 0, 1, 4),
            }
            for k in range(9)
        ]

    def part(self):
        prices = (None, 0.005, 2.675, 999.9, -1.0, 1e10, float("nan"))
        return [
            {
                "p_partkey": key,
                "p_brand": self.text(),
                "p_type": self.text(),
                "p_retailprice": self.choice(prices),
            }
            for key in range(40)
        ]

    def orders(self):
        days = [
            (1999, 1, 1),
            (1999, 12, 31, 23, 59),
            (2000, 1, 1),
            (2001, 6, 1),
            (2001, 7, 1),
            (2001, 7, 8),
            (2002, 1, 1),
        ]
        prices = (
            None,
            0.0,
            1.005,
            2.675,
            -3.125,
            100.0,
            99999999.995,
            5e15,
            1e16,
            float("nan"),
            float("inf"),
        )
        return [
            {
                "o_orderkey": key * 10**12,
                "o_custkey": self.pick(None, 77, *range(-2, 15)),
                "o_orderstatus": self.pick("F", "F", "P", "P", "O", "f", "P ", None),
                "o_totalprice": self.choice(prices),
                "o_orderdate": self.pick(None, *(datetime(*day) for day in days)),
                "o_orderpriority": self.pick(None, "1-URGENT", "5-LOW"),
            }
            for key in range(150)
        ]

    def lineitem(self):
        rows = [
            {
                "l_orderkey": self.randrange(60) * 10**12,
                "l_linenumber": self.pick(None, 1, 2, 3),
                "l_partkey": self.pick(None, *range(44)),
                "l_suppkey": self.pick(None, *range(10)),
                "l_quantity": self.pick(None, 1.0, 0.125, 7.5, -2.0, 1e10),
                "l_extendedprice": price,
            }
            for price in [None, 1.005, -2.675, 1e16, float("nan")] * 40
        ]
        return self.with_copies(rows)

    def conversations(self):
        rows = [
            {
                "conv_id": self.pick(1, 1, 1, 2, 3, 2**62, self.randrange(30)),
                "turn": self.pick(None, 0, 1, 2, 3),
                "role": self.pick(
                    None, "user", "user", "assistant", "system", "User", ""
                ),
                "text": self.pick(self.text(), "😀" * 501),
            }
            for _ in range(150)
        ]
        return self.with_copies(rows)

    def agent_domains(self):
        def make_column():
            return {
                "column_name": self.text(),
                "data_type": self.text(),
                "description": self.text(),
                "allowed_values": self.some(
                    lambda: {"code": self.text(), "meaning": self.text()}, 2
                ),
                "rules": self.some(lambda: self.pick("NOT NULL", "> 0"), 2),
                "formatting": self.text(),
            }

        def make_table():
            return {
                "table_name": self.text(),
                "description": self.text(),
                "column_list": self.some(make_column),
            }

        def make_example():
            return {
                "question": self.text(),
                "sql_query": self.pick(None, "SELECT 1 AS one", "{x}"),
                "answer": self.text(),
            }

        source_kinds = {
            "bank": "relational",
            "docs": "document",
            "": "relational",
            "none": None,
            "Bank": "relational",
        }
        return [
            {
                "domain_name": name,
                "description": self.text(),
                "source_kind": kind,
                "max_rows": self.pick(None, 0, 6, 7),
                "blocked_functions": self.pick(None, [], ["UNMASK", None, ""]),
                "table_schemas": self.some(make_table),
                "examples": self.some(make_example),
            }
            for name, kind in source_kinds.items()
        ]

    draft_domains = agent_domains

    def agent_requests(self):
        def make_sql_reply():
            prefix = self.pick(
                [],
                ["SELECT"],
                ["SELECT"],
                ["```sql", "SELECT"],
                ["```", "```"],
                ["SELECT", "TOP", "8"],
            )
            fragments = (
                prefix
                + self.choices(SQL_FRAGMENTS, k=self.randrange(5))
                + self.pick([], [], ["```"], ["```"] * 2)
            )
            return "".join(
                self.choice(SPACES) + fragment for fragment in fragments
            ) + self.choice(SPACES)

        def make_chart_reply():
            return "".join(
                self.choices(
                    ["```", "```python\n", "```\n", "\r\n", "import ", "plt", "x"],
                    k=self.randrange(6),
                )
            )

        def make_answer_reply():
            return self.body(
                self.document(
                    response=self.mostly('say "é"\n', ""),
                    confidence=self.mostly(0, 1, 0.5, 1.01, -0.1),
                )
            )

        rows = [
            {
                "request_id": key - 5,
                "thread_id": self.pick("hot", "hot", "", str(self.randrange(60))),
                "asked_at": self.pick(
                    self.instant(), _utc_datetime(2025, 12, 31, 23, 59)
                ),
                "question": self.pick(
                    "Why?", " why?\xa0", "", "ÉTÉ  été", f"question {key}"
                ),
                "route_reply": self.pick(
                    "bank",
                    "bank",
                    "\xa0bank\n",
                    "docs",
                    "docs ",
                    " ",
                    "none",
                    "BANK",
                    None,
                ),
                "sql_replies": self.some(make_sql_reply, 6),
                "chart_reply": self.pick(None, make_chart_reply()),
                "answer_reply": self.pick(
                    None, make_answer_reply(), make_answer_reply(), make_answer_reply()
                ),
            }
            for key in range(600)
        ]
        return self.with_copies(rows)

    def bank_accounts(self):
        return [
            {
                "account_id": f"A{key}",
                "currency": (None, "USD", "usd")[key % 3],
                "customer_id": f"C{self.randrange(12)}",
                "first_name": self.text(),
                "last_name": self.text(),
                "customer_segment": self.pick(None, "VIP", "vip", "Standard"),
                "account_type": self.pick(None, "Credit", "Savings"),
                "account_status": self.pick(
                    "Active", "Active", "Active", "active", None
                ),
                "opened_date": self.pick(None, date(2025, 12, 6), date(1999, 5, 31)),
                "current_balance": self.money(
                    None, "0", "-0.50", "1234.56", "1234.56", "-9999999999999999.99"
                ),
                "interest_rate": self.pick(
                    None,
                    0.0,
                    0.04,
                    0.0125,
                    0.01249951,
                    -0.0205,
                    12.5,
                    float("nan"),
                    float("inf"),
                ),
            }
            for key in range(40)
        ]

    def bank_transactions(self):
        descriptions = [
            'a,"b"',
            "back\\slash\\",
            "cr\r\nlf",
            "\r",
            "\n",
            " pad ",
            "",
            None,
            "NULL",
            "n/a",
            '""',
            "#x",
            "Card",
            "an INVOICE",
        ]
        rows = [
            {
                "transaction_id": f"T{key}",
                "currency": (None, "USD")[key % 2],
                "account_id": self.pick(
                    "A1", "A1", "A2", "ghost", None, f"A{self.randrange(40)}"
                ),
                "transaction_timestamp": (
                    None if self.random() < 0.1 else self.instant()
                ),
                "transaction_date": (
                    None if self.random() < 0.1 else self.instant().date()
                ),
                "transaction_type": self.pick(
                    "Deposit",
                    "Deposit",
                    "deposit",
                    "Other",
                    "Fee",
                    "",
                    "a/b",
                    "Payment",
                    None,
                ),
                "amount": self.money(
                    None,
                    "0",
                    "-10",
                    "-10",
                    "-500",
                    "-500",
                    "-9.99",
                    "12.34",
                    "9999999999999999.99",
                ),
                "merchant_name": self.pick(
                    None,
                    "",
                    "Café",
                    "CAFÉ",
                    "Cafe",
                    "Café ",
                    "Big Market",
                    "Big Market",
                ),
                "channel": self.pick("ATM", "POS", "POS", "Online", None),
                "status": self.pick(
                    "Completed", "Completed", "Completed", "Pending", "completed", None
                ),
                "reference_id": self.pick(None, "", "R", "R"),
                "description": self.choice(descriptions),
            }
            for key in range(1500)
        ]
        return self.with_copies(rows)

    def fraud_alerts(self):
        rows = [
            {
                "alert_id": f"F{self.randrange(80)}",
                "transaction_id": self.pick(
                    "T0",
                    None,
                    "ghost",
                    f"T{self.randrange(700)}",
                    f"T{self.randrange(700)}",
                ),
                "alert_timestamp": None if self.random() < 0.1 else self.instant(),
                "alert_type": self.pick(None, "Velocity", "Velocity"),
                "severity": self.pick("High", "Critical", "HIGH", None),
                "status": self.pick("Open", "Resolved", None),
                "risk_score": self.pick(None, 0.1, 1.0, float("nan")),
                "notes": self.pick(None, "", "seen"),
            }
            for _ in range(150)
        ]
        return self.with_copies(rows + [{**rows[1], "notes": "differs only here"}])

    def product_feed(self):
        def make_variant():
            return self.mostly(
                self.document(
                    sku=self.mostly("S"),
                    color=self.mostly("Écru"),
                    size=self.mostly("M"),
                )
            )

        def make_product():
            return self.document(
                id=self.mostly(*"abcdefghijklmnop", "A"),
                category=self.mostly(
                    "electronics",
                    "Electronics",
                    "toys/games",
                    "é =%",
                    "01",
                    "..",
                    "x" * 300,
                ),
                name=self.mostly("Lamp"),
                price=self.mostly(49.99, 50, 50.0, -1, 1e30),
                inventory_count=self.mostly(9, 10, -1, 2**40),
                is_active=self.mostly(True, True, False),
                created_at=self.mostly(
                    "2025-03-01T23:59:59Z",
                    "2025-02-30T00:00:00Z",
                    "2025-03-01T10:00:00",
                ),
                tags=self.mostly(
                    self.choices(
                        ["sale", "Sale", "", 1, None, ["sale"]], k=self.randrange(4)
                    )
                ),
                variants=self.mostly(
                    [
                        entry
                        for _ in range(self.randrange(3))
                        if (entry := make_variant()) is not ABSENT
                    ]
                ),
                dimensions=self.mostly(self.document(weight_g=self.mostly(5))),
                **{
                    self.pick(
                        "Price", "a.b", "feed_seq", "value", "", "`", "other_cells"
                    ): self.mostly("extra")
                },
            )

        return [
            {
                "feed_seq": key - 9,
                "body": None if key % 50 == 0 else self.body(make_product()),
            }
            for key in range(300)
        ]

    def json_bundles(self):
        def make_records(max_records: int, **field_values):
            records = [
                self.document(
                    **{
                        name: self.mostly(*values)
                        for name, values in field_values.items()
                    }
                )
                for _ in range(max_records)
            ]
            return self.mostly(
                records[: self.randrange(max_records + 1)]
                + self.pick([], [], [], [None], [3])
            )

        def make_stock_bundle():
            dates = (
                "2025-02-28",
                "2025-02-28",
                "2024-02-29",
                "2025-02-29",
                "2025-2-3",
                "",
            )
            timestamps = (
                "2025-01-01T10:00:00",
                "2025-06-01T23:59:59Z",
                "2025-13-01T00:00:00",
                "2025-01-01",
                ABSENT,
            )
            return self.document(
                warehouses=make_records(
                    4, name=["Hub"], is_active=[True, True, False, ABSENT]
                ),
                inventory=make_records(
                    12,
                    product_id=["p", ""],
                    warehouse_id=[1, 1, 2, 3, 0, 2**40],
                    quantity=[0, 9, 10, -(2**31), 2**31, ABSENT],
                    reorder_level=[10, 2**31 - 1, ABSENT],
                    last_updated=timestamps,
                ),
                shipments=make_records(
                    12,
                    warehouse_id=[1, 1, 3, -1],
                    shipment_type=["inbound", "outbound", "Inbound"],
                    status=["pending", "in_transit", "lost"],
                    scheduled_date=dates,
                    actual_date=dates,
                ),
            )

        def make_campus_bundle():
            person_ids = ["001", "01", "1", "2", "3", "4"]
            course_ids = ["a", "b", "c", "d", "e", "A"]
            departments = ["Computing", "Computing", "Geology", "Art"]
            section_keys = {
                "course_id": course_ids,
                "sec_id": ["1"],
                "semester": ["Fall", "Fall", "fall"],
                "year": [2025, 2025, 1701],
            }
            return self.document(
                instructor=make_records(
                    2,
                    id=person_ids,
                    name=["Ada"],
                    dept_name=departments,
                    salary=[29000, 29000.5, 70000],
                ),
                student=make_records(
                    2, id=person_ids, name=["Bo", "Cy"], tot_cred=[0, 0, 119, 120, -1]
                ),
                advisor=make_records(3, s_id=person_ids, i_id=person_ids),
                course=make_records(
                    2,
                    course_id=course_ids,
                    title=["T", "U"],
                    dept_name=departments,
                    credits=[0, 3, 4],
                ),
                prereq=make_records(2, course_id=course_ids, prereq_id=course_ids),
                section=make_records(
                    4, building=["Hall"], room_number=["1"], **section_keys
                ),
                teaches=make_records(10, id=person_ids, **section_keys),
                takes=make_records(
                    40, id=person_ids, grade=["A", "A-", "a"], **section_keys
                ),
            )

        factories = {
            "stock": make_stock_bundle,
            "campus": make_campus_bundle,
            "Stock": make_stock_bundle,
        }
        return [
            {
                "file_id": key * 7 - 20,
                "dataset": dataset,
                "body": self.body(factories[dataset]()),
            }
            for key, dataset in enumerate(["stock", "campus"] * 25 + ["Stock"])
        ]

    def employees(self):
        def make_date():
            return self.pick(
                None,
                date(2025, 1, 1),
                date(2024, 12, 15),
                date(2024, 12, 16),
                date(2020, 2, 29),
                date(2027, 3, 1),
            )

        def make_review():
            return {
                "review_date": make_date(),
                "rating": self.pick(None, 0, 5, 5, 6),
                "comments": self.pick(None, "😀" * 500, "x" * 501),
            }

        def make_leave_request():
            return {
                "start_date": make_date(),
                "end_date": make_date(),
                "leave_type": self.pick(None, "Sick", "Sick", "sick"),
                "status": self.pick(None, "Pending", "Pending", "pending", "Denied"),
                "days_requested": self.pick(None, 0, 3),
            }

        return [
            {
                "employee_id": key,
                "first_name": self.text(),
                "last_name": self.text(),
                "email": self.pick("e" * 100, "e" * 101, "e", "e"),
                "department": self.pick(
                    None, "", "Ops", "Ops", "Ops", "ops", f"alone {key}"
                ),
                "title": (self.text(), "Director")[key % 3 == 0],
                "hire_date": make_date(),
                "salary": self.money(None, "0", "100", "100", "100.0001", "300", "-5"),
                "manager_id": self.pick(
                    None, 999, key, key - 1, key - 1, key - 1, key - 1, key + 3, 0
                ),
                "is_active": self.pick(True, True, True, False, None),
                "reviews": self.some(make_review),
                "time_off": self.some(make_leave_request),
            }
            for key in range(-3, 80)
        ]

    def reservations(self):
        def make_date_key():
            return self.pick(
                20250101,
                20250331,
                20250399,
                20250401,
                20250630,
                20250631,
                20241230,
                0,
                -1,
                2025011,
                18991231,
            )

        amount_columns = (
            "total_revenue",
            "total_room_revenue",
            "food_bev_revenue",
            "spa_revenue",
            "other_revenue",
            "room_rate",
        )
        rows = [
            {
                "reservation_key": self.randrange(20),
                **{
                    name: make_date_key()
                    for name in (
                        "check_in_date_key",
                        "check_out_date_key",
                        "booking_date_key",
                    )
                },
                **{
                    name: self.money("0", "10.01", "10.01", "-5", "99999999.99")
                    for name in amount_columns
                },
                **{
                    name: self.pick("a", "B", "é")
                    for name in (
                        "hotel_name",
                        "hotel_city",
                        "guest_name",
                        "room_type_name",
                    )
                },
                **{
                    name: self.randrange(2)
                    for name in (
                        "star_rating",
                        "room_type_key",
                        "channel_key",
                        "adults",
                        "children",
                    )
                },
                **{
                    name: "same"
                    for name in ("loyalty_tier", "channel_name", "channel_type")
                },
                "hotel_key": self.randrange(14),
                "guest_key": self.randrange(8),
                "commission_rate": self.money("0", "0.15", "999.99"),
                "nights_stayed": self.pick(0, 3, 2**31 - 1),
                "is_cancelled": self.random() < 0.3,
            }
            for _ in range(200)
        ]
        return self.with_copies(rows)

    def films(self):
        def make_actor():
            return {
                "actor_id": self.pick(None, 1, 1, 2),
                "first_name": self.pick(None, "ÉVA-LI", ""),
                "last_name": self.pick("DE LA", None, "o"),
            }

        words = [
            "Secret",
            "HARBOR",
            "harbors",
            "night-ferry",
            "CAFÉ",
            "cafe",
            "café's",
            "night_",
            "ferry2",
            "",
        ]
        return [
            {
                "film_id": key,
                "title": self.pick("Secret", "a", "B", "a ", "😀", "～", "Night"),
                "description": self.pick(
                    None,
                    " ".join(self.choices(words, k=4)),
                    " ".join(self.choices(words, k=30)),
                ),
                "release_year": self.pick(None, 2009, 2010, 2019, 2020),
                "rental_duration": self.pick(0, 3, 7, -1),
                "rental_rate": self.money("0.05", "-0.05", "0.01", "99.99", "2.95"),
                "length_minutes": self.pick(None, 90, 90, 185),
                "replacement_cost": self.money("19.99"),
                "rating": self.pick(None, "G", "PG-13", "R", "unrated"),
                "special_features": self.some(
                    lambda: self.pick("Trailers", "Commentaries")
                ),
                "categories": self.some(lambda: self.pick("Sci", "Sci-Fi", "sci", "")),
                "actors": self.some(make_actor),
                "last_update": self.instant(),
            }
            for key in range(40)
        ]

    def film_copies(self):
        return [
            {
                "inventory_id": key,
                "film_id": self.pick(1, self.randrange(-3, 45)),
                "store_id": self.randrange(4),
                **{
                    name: self.pick("a", "b", "")
                    for name in ("store_city", "store_country", "store_manager")
                },
            }
            for key in range(120)
        ]

    def rentals(self):
        def make_payment():
            return {
                "payment_id": self.pick(None, 1, 1, 2, 3),
                "amount": self.money(None, "0", "2.50", "2.50", "999.99", "-1"),
                "payment_date": self.pick(
                    None,
                    _utc_datetime(2026, 1, 1),
                    self.instant(),
                    self.instant(),
                    self.instant(),
                ),
            }

        return [
            {
                "rental_id": key,
                "rental_date": self.instant(),
                "inventory_id": self.pick(
                    5, 500, self.randrange(100), self.randrange(100)
                ),
                "customer_id": self.pick(1, self.randrange(60)),
                "customer_name": self.pick("Al", "Bea"),
                "customer_email": self.pick(None, "al@example.com"),
                "return_date": self.pick(None, self.instant()),
                "staff_id": self.randrange(3),
                "payments": self.some(make_payment),
            }
            for key in range(300)
        ]
