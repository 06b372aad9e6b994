"""Jobs that run the corpus operators on the tables in a data directory, using production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    when,
    xxhash64,
)

from askframe.functions.text import empty_if_null
from askframe.llm.decontamination import count_leaks
from askframe.llm.language_id import identify_languages, train_language_classifier
from askframe.llm.lm_scoring import score_texts
from askframe.llm.mixing import WILDCARD, MixtureConfig, mix_sources
from askframe.llm.near_duplicates import cluster_near_duplicates
from askframe.llm.neighbours import nearest_neighbours
from askframe.llm.repeats import remove_duplicate_substrings
from askframe.llm.resampling import rank_by_importance
from askframe.llm.sharding import assign_shards
from askframe.llm.simhash import simhash_components
from askframe.llm.token_counts import count_tokens
from askframe.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from askframe.sources.tables import read_table

SHARDS = 8
CONTEXT_TOKENS = 2048

# The sources of each curated domain. Any other source counts as web.
DOMAIN_SOURCES = {
    "books": ("src12", "src13", "src14"),
    "news": ("src15", "src16", "src17"),
    "science": ("src18", "src19"),
}
TRAINING_MIXTURE = MixtureConfig(
    levels=("domain", "lang", "source"),
    weights={
        ("web",): 55,
        ("books",): 20,
        ("news",): 10,
        ("science",): 15,
        (WILDCARD, "en"): 50,
        (WILDCARD, "de"): 17,
        (WILDCARD, "fr"): 17,
        (WILDCARD, "es"): 16,
        ("web", "en", "src0"): 3,
    },
    corpus_share=0.8,
    max_epochs=2,
)
URL_RULES = (
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def source_domain() -> Column:
    """Map a document's ``source`` to its domain."""
    curated_cases = (
        when(col("source").isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    return coalesce(*curated_cases, lit("web"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether a document belongs to ``fold``, based only on a hash of its id."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training mixture: one row per selected document and epoch, with the number of tokens sampled."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "domain", source_domain()
    )
    return mix_sources(docs, TRAINING_MIXTURE).select(
        "doc_id",
        *TRAINING_MIXTURE.levels,
        "epoch",
        "n_tokens",
        "taken_tokens",
        "leaf_budget",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of leaked benchmark items and maximum item coverage."""
    docs = read_table(spark, data_dir, "documents")
    leaks = count_leaks(docs, read_table(spark, data_dir, "benchmark"))
    leak_stats = (
        docs.select("doc_id")
        .join(leaks, "doc_id", "left")
        .fillna(0, ["n_items", "coverage"])
    )
    return leak_stats.select(
        "doc_id", (col("n_items") > 0).alias("contaminated"), "n_items", "coverage"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents and flag all but the lowest id in each cluster as duplicates."""
    clusters = cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn("is_duplicate", col("class_id") < col("doc_id"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot. Shard row counts differ by at most one, and identical texts stay together.

    ``size`` is the text's byte length plus 1. Null text is treated as empty, so it has size 1 and checksum 0.
    """
    text_bytes = empty_if_null("text").cast("binary")
    digests = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        xxhash64(text_bytes).alias("text_hash"),
        lit("rows").alias("law"),
    )
    sharded = assign_shards(digests, SHARDS, key="text_hash")
    return sharded.drop("text_hash").withColumn("grown_shard", lit(None).cast("int"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(col("vec_id") % 100 == 0))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram language model trained on 80% of the documents."""
    return score_texts(read_table(spark, data_dir, "documents"), held_out=in_fold(1, 5))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    token_counts = count_tokens(
        read_table(spark, data_dir, "documents"), "word_bpe_49k.json", by_word=True
    )
    return token_counts.select(
        "doc_id",
        octet_length(empty_if_null("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        "n_chunks",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings duplicated from earlier documents; return removal counts and a hash of the remaining text."""
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule or terms."""
    return classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    ).drop("url")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from classifier training."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", in_fold(2, 4).alias("held_out")
    )
    classifier = train_language_classifier(docs.filter(~col("held_out")))
    return identify_languages(docs, classifier).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def fingerprint_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and its component's minimum id, linking pairs within Hamming distance 4."""
    components = simhash_components(read_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to the benchmark texts and rank the 10% selected by importance resampling."""
    return rank_by_importance(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
