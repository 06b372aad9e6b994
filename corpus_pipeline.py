"""Training corpus pipeline: language filtering, near-deduplication, decontamination, source mixing and sharding.

Each stage takes the session, the previous stage's output and the data directory. All stages except the last preserve
the input columns, including extra columns of any name. Every stage processes texts without truncation and returns
an empty DataFrame for empty input.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from askframe.llm.columns import unpack_row, pack_row
from askframe.llm.decontamination import drop_contaminated
from askframe.llm.language_id import filter_by_language_score, train_language_classifier
from askframe.llm.mixing import mix_sources
from askframe.llm.near_duplicates import drop_near_duplicates
from askframe.llm.queries import SHARDS, TRAINING_MIXTURE, source_domain
from askframe.llm.sharding import assign_shards
from askframe.sources.scratch import snapshot
from askframe.sources.tables import read_table

# Low enough to keep a document that is half in one language and half in another.
MIN_LANGUAGE_SCORE = 0.4

# A text's share of known spellings must be at least half the typical share for its language.
MIN_FAMILIARITY = 0.5

# Each document appears in the shards at most once; upsampling is left to the training run.
SINGLE_EPOCH_MIXTURE = replace(TRAINING_MIXTURE, max_epochs=1)


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and drop texts with no letters or in an unknown language.

    This drops null and empty texts. Documents without a ``lang`` are scored normally; duplicate rows get the same result.
    """
    return filter_by_language_score(
        docs, train_language_classifier(docs), MIN_LANGUAGE_SCORE, MIN_FAMILIARITY
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Identical rows are deduplicated, null and empty texts count as duplicates of each other, and all rows with a null id
    are kept. If different rows share an id, the one whose text sorts first is kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table, verbatim or with different parameters.

    Null and empty texts and rows with a null id are kept. Duplicate rows get the same result.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents according to the training mixture weights, limited by the data available per source.

    A null language or source forms its own group. Texts with no words are dropped; duplicate rows get the same result.
    """
    packed_docs = docs.select(
        pack_row(docs),
        "doc_id",
        "text",
        "lang",
        "source",
        source_domain().alias("domain"),
    )
    return unpack_row(mix_sources(packed_docs, SINGLE_EPOCH_MIXTURE), {})


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a ``shard`` and ``slot``, with shard row counts differing by at most one.

    Existing columns with these names are overwritten. Duplicate rows and rows with a null id each get their own slot.
    """
    return assign_shards(docs, SHARDS)


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = snapshot(stage(spark, docs, sf_dir))
    return docs
