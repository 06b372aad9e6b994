"""Tests for the jobs that read a data directory and the pipeline that chains them."""

import re
import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from askframe.jobs import load_equivalent_sql
from askframe.llm import queries
from askframe.sources import tables
from askframe.sources.scratch import snapshot
from tests.llm.corpora import (
    replace_random_words,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    run_sql,
    sample_dir,
    settings,
    write_table,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
JOBS = [
    queries.source_mixture,
    queries.benchmark_leaks,
    queries.near_duplicate_classes,
    queries.document_shards,
    queries.embedding_neighbours,
    queries.language_model_scores,
    queries.document_token_counts,
    queries.repeated_passages,
    queries.url_verdicts,
    queries.document_languages,
    queries.fingerprint_components,
    queries.importance_sample,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("job", JOBS)
def test_empty_tables_give_empty_results(spark, tmp_path, job):
    for name in ("documents", "benchmark", "embeddings", "pages"):
        write_table(
            tmp_path,
            name,
            pq.read_table(Path(sample_dir("sf0.001"), f"{name}.parquet"))[:0],
        )
    assert job(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "job", [queries.near_duplicate_classes, queries.repeated_passages]
)
def test_job_matches_equivalent_sql(spark, job):
    assert_same_rows(
        job(spark, sample_dir("sf0.01")),
        run_sql(load_equivalent_sql(job), sample_dir("sf0.01")),
    )


@pytest.mark.parametrize("job", [corpus_pipeline.run, queries.embedding_neighbours])
def test_results_are_unchanged_with_broadcast_joins_disabled(spark, monkeypatch, job):
    expected = job(spark, sample_dir("sf0.01")).toArrow()
    monkeypatch.setattr(tables, "MAX_LOOKUP_BYTES", -1)
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "5",
        },
    ):
        assert_same_rows(job(spark, sample_dir("sf0.01")), expected)


def test_document_shards_include_text_size_and_checksum(spark):
    encoded = [
        (row["doc_id"], row["text"].encode()) for row in read_sample_table("documents")
    ]
    actual = collect_sorted_rows(
        queries.document_shards(spark, sample_dir("sf0.001")),
        "doc_id",
        "size",
        "text_crc32",
        "shard",
    )
    assert [row[:3] for row in actual] == [
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded
    ]
    assert Counter(row[3] for row in actual) == dict.fromkeys(range(8), 25)


def test_each_stage_drops_its_injected_bad_rows(spark):
    data_dir = sample_dir("sf0.001")
    rows = [tuple(row.values()) for row in read_sample_table("documents")]
    _, longest_text, lang, *_ = max(rows, key=lambda row: row[4])
    benchmark_text = read_sample_table("benchmark")[0]["text"]
    bad_rows_by_stage = {
        "language_id": [
            (1000, None, None, None, None),
            (1001, "12 + 34", "en", "src0", 7),
        ],
        "near_dedup": [
            (1002, longest_text, lang, "src0", 0),
            (1003, replace_random_words(longest_text, 0, 3), lang, None, 0),
        ],
        "decontamination": [
            (
                1004,
                " ".join([*reversed(longest_text.split()), benchmark_text]),
                None,
                "src1",
                0,
            )
        ],
    }
    docs = with_conflicting_columns(
        make_df(
            spark,
            [*rows, rows[0], *sum(bad_rows_by_stage.values(), [])],
            DOCUMENTS_SCHEMA,
        )
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = snapshot(stage(spark, docs, data_dir))
        before, after = (
            set(collect_sorted_rows(df, "doc_id", "text")) for df in (docs, filtered_df)
        )
        assert (
            filtered_df.dtypes == docs.dtypes
            and after < before
            and len(after) > 0.75 * len(before)
        )
        assert {row[:2] for row in bad_rows_by_stage.get(name, [])} <= before - after
        docs = filtered_df

    sharded_df = corpus_pipeline.shard(spark, docs, data_dir)
    assert collect_sorted_rows(sharded_df, "doc_id", "text") == sorted(after)
    assert len(set(collect_sorted_rows(sharded_df, "shard", "slot"))) == len(after)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, name, stage):
    rows = [tuple(row.values()) for row in read_sample_table("documents")]
    _, longest_text, lang, *_ = max(rows, key=lambda row: row[4])
    words = longest_text.split()
    texts = {
        None: " ".join(words[::2]),
        1000: None,
        1001: "",
        1002: " ".join(words[::3]),
        1003: " ".join(words[::-1] * 30),
    }
    edge_case_rows = [
        (doc_id, text, lang if text else None, None, None)
        for doc_id, text in texts.items()
    ]
    docs = with_conflicting_columns(
        make_df(spark, [*rows, *edge_case_rows, edge_case_rows[3]], DOCUMENTS_SCHEMA)
    )
    actual = collect_sorted_rows(
        stage(spark, docs, sample_dir("sf0.001")).filter(
            "doc_id IS NULL OR doc_id >= 1000"
        ),
        "doc_id",
        "text",
    )
    row_counts = [actual.count(row) for row in texts.items()]
    assert sum(row_counts) == len(actual)
    if name == "mixing":
        assert row_counts[1:3] == [0, 0] and row_counts[3] in (0, 2)
    else:
        assert row_counts == {
            "language_id": [1, 0, 0, 2, 1],
            "near_dedup": [1, 1, 0, 1, 1],
        }.get(name, [1, 1, 1, 2, 1])


def test_source_mixture_meets_token_budgets_on_sample_corpus(spark):
    token_counts = {
        row["doc_id"]: len(row["text"].encode().split())
        for row in read_sample_table("documents")
    }
    sampled_tokens, budgets = Counter(), {}
    for row in queries.source_mixture(spark, sample_dir("sf0.001")).collect():
        assert row.n_tokens == token_counts[row.doc_id] and row.epoch < 2
        sampled_tokens[row.lang, row.source] += row.taken_tokens
        budgets[row.lang, row.source] = row.leaf_budget
    assert sampled_tokens == budgets and sampled_tokens.total() == pytest.approx(
        0.8 * sum(token_counts.values()), abs=1
    )


def test_url_verdicts_use_longest_matching_rule(spark):
    verdicts = {
        "net/": "block",
        "example.net/en/": "allow",
        "example.com/de/": "block",
        "org/fr/": "allow",
    }
    rows_by_page_id = {
        row.page_id: row
        for row in queries.url_verdicts(spark, sample_dir("sf0.01")).collect()
    }
    for page in read_sample_table("pages", "sf0.01"):
        host, path = re.search("://([^/?#]*)([^?#]*)", page["url"]).groups()
        rule_parts = {rule: rule.split("/", 1) for rule in verdicts}
        matching_rules = [
            rule
            for rule, (host_suffix, path_prefix) in rule_parts.items()
            if f".{host.lower()}".endswith(f".{host_suffix}")
            and path.startswith(f"/{path_prefix}")
        ]
        rule, row = max(matching_rules, key=len, default=None), rows_by_page_id.pop(
            page["page_id"]
        )
        assert (row.host, row.path, row.rule, row.verdict) == (
            host.lower(),
            path,
            rule,
            verdicts.get(rule, row.verdict),
        )
    assert not rows_by_page_id


def test_language_model_holds_out_one_fifth_of_documents(spark):
    expected = [
        (row["doc_id"], zlib.crc32(str(row["doc_id"]).encode()) % 5 == 1)
        for row in read_sample_table("documents")
    ]
    assert (
        collect_sorted_rows(
            queries.language_model_scores(spark, sample_dir("sf0.001")),
            "doc_id",
            "held_out",
        )
        == expected
    )
