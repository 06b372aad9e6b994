"""Test SQL dump parsing and loading. All scripts, including the malformed statements, are synthetic."""

import random
import re
from datetime import date
from decimal import Decimal

import pytest

from askframe.loaders.sql_dump import load_sql_scripts
from askframe.sources.sql_scripts import read_statements
from tests.support import plan_of, collect_sorted_rows

SCHEMA_SCRIPT = """
-- It's the schema; nothing more
SET NAMES utf8;
CREATE TABLE shop."Items" (
    id INTEGER NOT NULL, /* the "key"; don't touch */
    label VARCHAR(20) DEFAULT 'NOT NULL, (really',
    price NUMERIC(6, 2) CHECK (price IS NOT NULL OR id IN (1, 2)),
    `problem` DATE,
    PRIMARY KEY (id)
) ENGINE=InnoDB;
CREATE TABLE items (other TEXT);
CREATE TABLE shapes (outline POLYGON);
"""
DATA_SCRIPT = r"""
INSERT INTO items VALUES (1, 'it''s; -- (a), /* b */ \', -1.5e1, '2025-01-31'), (2, '', NULL, null);
insert/**/into ITEMS (price, [id]) values (3, 3);
INSERT INTO items VALUES (4, 'fine', 1, NULL), (NULL, 'no id', 1, NULL);
INSERT INTO items VALUES (5, 'dear', 12345, NULL);
INSERT INTO items VALUES (6);
INSERT INTO items (id, colour) VALUES (7, 'red');
INSERT INTO items VALUES (8, now(), 1, NULL);
INSERT INTO shapes VALUES (1);
DELETE FROM items;;
INSERT INTO items (id, label) VALUES (9, N'NULL'), (9, ' é
') -- the last one has no semicolon"""


@pytest.mark.parametrize("chunk_chars", [1, 70, 100_000])
def test_splits_statements_regardless_of_chunk_boundaries(spark, tmp_path, chunk_chars):
    rng = random.Random(0)
    fragments = ["a", " ", "\r\n", "- ", "/ ", "';'", "'é;;''--;'", '";\'"', "`;`"]
    fragments += ["--;';\n", "/*;';--;*/", "/*/;*/", "'\\'"]
    statements = [
        "".join(rng.choices(fragments, k=rng.randrange(8))) + ";" for _ in range(300)
    ]
    (tmp_path / "script.sql").write_bytes("".join(statements).encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    parsed_rows = (
        read_statements(session, str(tmp_path), chunk_chars).orderBy("place").collect()
    )
    assert [row.text for row in parsed_rows] == statements


@pytest.mark.parametrize("out_of_step", [0, 3, 20])
def test_reuses_stored_statements_unless_chunk_starts_inside_comment(
    spark, tmp_path, out_of_step
):
    # When parsing starts on the comment's second line, the backtick opens a quoted identifier
    # that masks the terminators of the following statements.
    masked_statements = ["\nSELECT 2;"] * out_of_step
    statements = [
        f"\nSELECT 1 /*\n{' ' * 400}; ` */;",
        *masked_statements,
        "\nSELECT 3 /* ` */;",
        "\nSELECT 'é';",
    ] * 5
    (tmp_path / "script.sql").write_bytes("".join(statements).encode())
    parsed_df = read_statements(spark, str(tmp_path), chunk_chars=400)
    read_schemas = " ".join(re.findall(r"ReadSchema: (.*)", plan_of(parsed_df)))
    assert (
        "statements:array<string>" in read_schemas and "text:string" not in read_schemas
    )
    assert [row.text for row in parsed_df.orderBy("place").collect()] == statements


def test_loads_valid_statements_atomically_and_quarantines_invalid_ones(
    spark, tmp_path, warehouse
):
    (scripts_dir := tmp_path / "scripts").mkdir()
    (scripts_dir / "data.sql").write_text(DATA_SCRIPT, encoding="utf-8")
    (scripts_dir / "schema.sql").write_text(SCHEMA_SCRIPT)
    for _ in range(2):
        report = load_sql_scripts(spark, str(scripts_dir), warehouse.root)

    items = warehouse.read("items")
    assert items.dtypes == [
        ("id", "int"),
        ("label", "string"),
        ("price", "decimal(6,2)"),
        ("problem", "date"),
    ]
    assert collect_sorted_rows(items) == [
        (1, "it's; -- (a), /* b */ \\", Decimal(-15), date(2025, 1, 31)),
        (2, "", None, None),
        (3, "NOT NULL, (really", Decimal(3), None),
        (9, " é\n", None, None),
        (9, "NULL", None, None),
    ]
    failed_rows = collect_sorted_rows(
        warehouse.read("failed_statements"), "text", "problem"
    )
    assert {text.strip()[:30]: error for text, error in failed_rows} == {
        "CREATE TABLE items (other TEXT": "the table exists with other columns",
        "CREATE TABLE shapes (outline P": "Unknown column type 'POLYGON'",
        "INSERT INTO items VALUES (4, '": "id must not be null",
        "INSERT INTO items VALUES (5, '": "price is no NUMERIC(6, 2)",
        "INSERT INTO items VALUES (6);": "wrong number of values",
        "INSERT INTO items (id, colour)": "unknown or repeated column",
        "INSERT INTO items VALUES (8, n": "the values are not rows of literals",
        "INSERT INTO shapes VALUES (1);": "no such table",
        "DELETE FROM items;": "not a statement that can be restored",
    }
    statement_counts = {
        "executed_statements": 4,
        "skipped_statements": 1,
        "failed_statements": 9,
    }
    assert dict(collect_sorted_rows(report)) == {"items": 5, **statement_counts}


def load(spark, tmp_path, warehouse, script, chunk_chars=100_000):
    """Load a script and return the load report and the error messages for failed statements."""
    (tmp_path / "dump.sql").write_bytes(script.encode())
    report = dict(
        collect_sorted_rows(
            load_sql_scripts(
                spark, str(tmp_path / "dump.sql"), warehouse.root, chunk_chars
            )
        )
    )
    failed_df = (
        warehouse.read("failed_statements").select("place", "problem").distinct()
    )
    return report, [row.problem for row in failed_df.orderBy("place").collect()]


def test_values_clause_requires_comma_separated_literal_rows(
    spark, tmp_path, warehouse
):
    values_clauses = [
        "( 1 ) ,\n(2),(3)",
        "",
        ", (4)",
        "(5),",
        "(6) (7)",
        "(8),, (9)",
        "((10))",
        "(11), (1 + 1), (12)",
    ]
    script = "CREATE TABLE t (id INT);" + "".join(
        f"INSERT INTO t VALUES {clause};" for clause in values_clauses
    )
    _, errors = load(spark, tmp_path, warehouse, script)
    assert collect_sorted_rows(warehouse.read("t")) == [(1,), (2,), (3,)]
    assert errors == ["the values are not rows of literals"] * 7


def test_allows_constraint_keywords_as_column_names(spark, tmp_path, warehouse):
    columns = "key TEXT, index VARCHAR(9), check INT, fulltext NVARCHAR(MAX), date DATE"
    constraints = "KEY date (date), INDEX (key(5)), UNIQUE KEY `k` USING BTREE (key), CHECK (1 < 2), PRIMARY KEY (key)"
    load(
        spark,
        tmp_path,
        warehouse,
        f"CREATE TABLE kv ({columns}, {constraints}); INSERT INTO kv (key) VALUES ('a');",
    )
    assert warehouse.read("kv").columns == ["key", "index", "check", "fulltext", "date"]
    assert collect_sorted_rows(warehouse.read("kv"), "key") == [("a",)]


@pytest.mark.parametrize("chunk_chars", [1, 150, 100_000])
def test_unbalanced_quote_does_not_affect_other_statements(
    spark, tmp_path, chunk_chars
):
    quoted_sql = "'x;\nINSERT INTO t VALUES (0, ''y'');\nCOPY t FROM stdin;\n'"
    literals = [
        "'a'",
        "'O'Brien'",
        "'b'",
        "'open",
        "7",
        "'c'",
        quoted_sql,
        "'it\\'s'",
        "'d'",
        "'last",
        *"12345678",
    ]
    statements = [
        f"\nINSERT INTO t VALUES ({row_id}, {literal});"
        for row_id, literal in enumerate(literals)
    ]
    (tmp_path / "script.sql").write_text("".join(statements))
    parsed_rows = (
        read_statements(spark, str(tmp_path), chunk_chars).orderBy("place").collect()
    )
    assert [row.text for row in parsed_rows] == statements


@pytest.mark.parametrize(
    "opening", ["/* never closed", '"never closed', "'never closed", ""]
)
def test_splits_unterminated_statements_exceeding_max_chars(spark, tmp_path, opening):
    (tmp_path / "script.sql").write_text(
        f"SELECT 1;\nSELECT {opening}\n" + "more words\n" * 300
    )
    first, *rest = (
        read_statements(spark, str(tmp_path), chunk_chars=50, max_chars=200)
        .orderBy("place")
        .collect()
    )
    assert (first.text, first.is_cut, rest[0].is_cut) == ("SELECT 1;", False, True)
    assert (
        max(len(row.text) for row in rest) < 300
        and sum(row.text.count("more") for row in rest) == 300
    )


@pytest.mark.parametrize("chunk_chars", [1, 90, 100_000])
def test_loads_copy_blocks_atomically(spark, tmp_path, warehouse, chunk_chars):
    script = r"""CREATE TYPE public.rating AS ENUM ('G', 'R');
CREATE DOMAIN public.year AS integer CONSTRAINT recent CHECK (VALUE > 1900);
CREATE FUNCTION f() RETURNS void AS $_$ BEGIN
INSERT INTO film (id) VALUES (98);
INSERT INTO film (id) VALUES (99); END $_$;
CREATE TABLE public.film (
    id integer DEFAULT nextval('ids'::regclass) NOT NULL, note text, made public.year,
    rated public.rating DEFAULT 'G'::public.rating, extras text[], poster bytea, is_out boolean
);
-- Data for film; it's next
COPY public.film (note, id) FROM stdin;
it's; -- /* "open|1
\N|2
\\N\t\\n\n\\.|3
|4
COPY film FROM stdin;|5
\.
INSERT INTO film (id) VALUES (6);
COPY nowhere (id) FROM stdin;
7
\.
COPY film (id, made) FROM stdin;
8|2001
9|soon
10|2003
\.
COPY film (id) FROM stdin;
\.
COPY film FROM stdin;
11|é|1999|R|{a,"b, \\"c",NULL}|\\x00ff|t
\.
COPY film (id) FROM stdin WITH (FORMAT csv);
'12
\.
COPY film (id) FROM stdin;
13
14
""".replace("|", "\t")
    report, errors = load(spark, tmp_path, warehouse, script, chunk_chars)
    *partial_rows, full_row = collect_sorted_rows(warehouse.read("film"))
    notes = [
        "it's; -- /* \"open",
        None,
        "\\N\t\\n\n\\.",
        "",
        "COPY film FROM stdin;",
        None,
    ]
    assert partial_rows == [
        (film_id, note, None, "G", None, None, None)
        for film_id, note in enumerate(notes, 1)
    ]
    assert full_row == (11, "é", 1999, "R", ["a", 'b, "c', None], b"\x00\xff", True)
    unsupported_error = "not a statement that can be restored"
    assert errors == [
        unsupported_error,
        "no such table",
        "made is no integer",
        unsupported_error,
        "never closed, or too long",
    ]
    assert report == {
        "film": 7,
        "executed_statements": 7,
        "skipped_statements": 0,
        "failed_statements": 5,
    }
