"""Explicit schemas for the input tables. They avoid schema inference on each read and are required for streaming."""

_DOMAIN_SCHEMA = """
    domain_name string, description string, source_kind string, max_rows int,
    blocked_functions array<string>,
    table_schemas array<struct<
        table_name: string, description: string,
        column_list: array<struct<
            column_name: string, data_type: string, description: string,
            allowed_values: array<struct<code: string, meaning: string>>,
            rules: array<string>, formatting: string>>>>,
    examples array<struct<question: string, sql_query: string, answer: string>>"""

TABLE_SCHEMAS = {
    "agent_domains": _DOMAIN_SCHEMA,
    "draft_domains": _DOMAIN_SCHEMA,
    "agent_requests": """
        request_id bigint, thread_id string, asked_at timestamp, question string, route_reply string,
        sql_replies array<string>, chart_reply string, answer_reply string""",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "bank_accounts": """
        account_id string, customer_id string, first_name string, last_name string, customer_segment string,
        account_type string, account_status string, opened_date date, currency string,
        current_balance decimal(18,2), credit_limit decimal(18,2), interest_rate double""",
    "bank_transactions": """
        transaction_id string, account_id string, transaction_timestamp timestamp, transaction_date date,
        transaction_type string, amount decimal(18,2), currency string, merchant_name string,
        merchant_category string, channel string, status string, reference_id string, description string""",
    "fraud_alerts": """
        alert_id string, transaction_id string, alert_timestamp timestamp, alert_type string,
        severity string, status string, risk_score double, notes string""",
    "product_feed": "feed_seq bigint, body string",
    "json_bundles": "file_id bigint, dataset string, body string",
    "employees": """
        employee_id bigint, first_name string, last_name string, email string, department string,
        title string, hire_date date, salary decimal(19,4), manager_id bigint, is_active boolean,
        reviews array<struct<review_date: date, rating: int, comments: string>>,
        time_off array<struct<
            start_date: date, end_date: date, leave_type: string, status: string, days_requested: int>>""",
    "reservations": """
        reservation_key bigint, check_in_date_key int, check_out_date_key int, booking_date_key int,
        hotel_key bigint, hotel_name string, hotel_city string, star_rating int,
        room_type_key bigint, room_type_name string, guest_key bigint, guest_name string, loyalty_tier string,
        channel_key bigint, channel_name string, channel_type string, commission_rate decimal(5,2),
        nights_stayed int, room_rate decimal(10,2), total_room_revenue decimal(10,2),
        food_bev_revenue decimal(10,2), spa_revenue decimal(10,2), other_revenue decimal(10,2),
        total_revenue decimal(10,2), adults int, children int, is_cancelled boolean,
        cancellation_reason string""",
    "films": """
        film_id bigint, title string, description string, release_year int, rental_duration int,
        rental_rate decimal(4,2), length_minutes int, replacement_cost decimal(5,2), rating string,
        special_features array<string>, categories array<string>,
        actors array<struct<actor_id: bigint, first_name: string, last_name: string>>,
        last_update timestamp""",
    "film_copies": """
        inventory_id bigint, film_id bigint, store_id bigint, store_city string, store_country string,
        store_manager string""",
    "rentals": """
        rental_id bigint, rental_date timestamp, inventory_id bigint, customer_id bigint,
        customer_name string, customer_email string, return_date timestamp, staff_id bigint,
        payments array<struct<payment_id: bigint, amount: decimal(5,2), payment_date: timestamp>>""",
    "region": "r_regionkey int, r_name string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "part": """
        p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, p_retailprice double""",
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string""",
    "lineitem": """
        l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double,
        l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_linestatus string,
        l_shipdate timestamp_ntz""",
}
