"""A persisted inverted index for keyword search with partition pruning."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, concat_ws, count, explode, size

from askframe.functions.text import words
from askframe.session import count_task_slots
from askframe.sources.layout import repartition_for_write, hash_bucket
from askframe.sources.tables import literal_table
from askframe.sources.warehouse import Warehouse

BUCKET_COLUMN = "bucket"


@dataclass(frozen=True)
class WordIndex:
    """An inverted index with one posting per word occurrence, stored as the table ``name``. Words are not stemmed."""

    warehouse: Warehouse
    name: str

    def build(self, df: DataFrame, key_col: str, text_cols: Sequence[str]) -> None:
        """Build the full index from ``text_cols``, partitioned by word hash and sorted by word within each file."""
        num_buckets = count_task_slots(df.sparkSession)
        postings_df = df.select(
            explode(words(concat_ws(" ", *text_cols))).alias("word"), key_col
        )
        postings_df = postings_df.withColumn(
            BUCKET_COLUMN, hash_bucket("word", num_buckets)
        )
        with self.warehouse.publish() as draft:
            draft.replace(
                self.name,
                repartition_for_write(postings_df, [BUCKET_COLUMN], ["word", key_col]),
                [BUCKET_COLUMN],
            )
            draft.notes[self.name] = {"buckets": num_buckets, "key": key_col}

    def search(self, queries: Sequence[str]) -> DataFrame:
        """For each ``search``, return the keys whose text contains all its words, with total occurrences as ``hits``."""
        spark = self.warehouse.spark
        version = self.warehouse.version()
        index_df = version.read(self.name)
        num_buckets = version.notes[self.name]["buckets"]
        key_col = version.notes[self.name]["key"]

        queries_df = literal_table(
            spark, [(query,) for query in dict.fromkeys(queries)], "search string"
        )
        query_terms = array_distinct(words("search"))
        terms_df = queries_df.select(
            "search",
            size(query_terms).alias("needed"),
            explode(query_terms).alias("word"),
        )
        word_buckets = terms_df.select(
            "word", hash_bucket("word", num_buckets)
        ).collect()
        postings_df = index_df.filter(
            col("word").isin([word for word, _ in word_buckets])
            & col(BUCKET_COLUMN).isin([bucket for _, bucket in word_buckets])
        )
        term_counts_df = (
            postings_df.groupBy("word", key_col).count().join(terms_df, "word")
        )
        agg_exprs = count("*").alias("found"), F.sum("count").cast("int").alias("hits")
        matches_df = term_counts_df.groupBy("search", "needed", key_col).agg(*agg_exprs)
        return matches_df.filter(col("found") == col("needed")).select(
            "search", key_col, "hits"
        )
