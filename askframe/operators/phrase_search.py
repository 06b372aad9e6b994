"""A persisted positional inverted index of English stems, with phrase search and incremental updates."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, sha2, size, unhex

from askframe.functions.stemming import english_stem
from askframe.functions.text import words
from askframe.operators.frames import explode_numbered, quoted
from askframe.operators.windows import number_rows
from askframe.session import count_task_slots
from askframe.sources.layout import (
    repartition_for_write,
    hash_bucket,
    merge_small_writes,
    upsert,
)
from askframe.sources.scratch import snapshot
from askframe.sources.tables import broadcast_if_small, literal_table
from askframe.sources.warehouse import Warehouse

# Words too common to distinguish documents. In a query, each acts as a single-word wildcard.
STOP_WORDS = frozenset(
    "a an and are as at be by for from in is it of on or that the to was with".split()
)

_BUCKET_COLUMN = "bucket"
_VERSION_COLUMNS = ["key", "revision"]


@dataclass(frozen=True)
class PhraseIndex:
    """A positional index on the ``texts`` columns of a table with a unique ``key``. Positions continue across columns.

    The table ``name`` stores each word's stem and position, partitioned by stem hash and sorted within each file.
    ``<name>_texts`` tracks the current revision of each key, so an update only writes postings for changed documents.
    """

    warehouse: Warehouse
    name: str
    key: str
    texts: Sequence[str]

    def update(self, df: DataFrame, is_whole_table: bool = False) -> None:
        """Index new rows and rows whose text has changed. If ``is_whole_table``, treat keys not in ``df`` as deleted."""
        documents_df = df.select(
            col(quoted(self.key)).alias("key"),
            concat_ws(" ", *self.texts).alias("text"),
        )
        with self.warehouse.publish() as draft:
            num_buckets = draft.notes.setdefault(
                self.name, {"buckets": count_task_slots(draft.spark)}
            )["buckets"]
            indexed_df = draft.read(self._register) if self._register in draft else None
            if indexed_df is not None and is_whole_table:
                documents_df = documents_df.union(
                    indexed_df.join(documents_df, "key", "anti").select("key", lit(""))
                )
            changed_df = documents_df.withColumn("digest", unhex(sha2("text", 256)))
            if indexed_df is not None:
                changed_df = snapshot(
                    changed_df.join(indexed_df, ["key", "digest"], "anti")
                )
            changed_df = changed_df.withColumns(
                {"revision": lit(draft.number), "words": words("text")}
            )

            tokens_df = explode_numbered(
                changed_df, "words", "position", "word"
            ).select("word", *_VERSION_COLUMNS, "position")
            stems_df = snapshot(
                tokens_df.select("word")
                .distinct()
                .withColumn("stem", english_stem("word"))
            )
            postings_df = tokens_df.join(
                broadcast_if_small(stems_df), "word"
            ).withColumn(_BUCKET_COLUMN, hash_bucket("stem", num_buckets))
            draft.append(self.name, _cluster_postings(postings_df), [_BUCKET_COLUMN])
            merge_small_writes(draft, self.name)
            revisions_df = changed_df.select(
                *_VERSION_COLUMNS, "digest", size("words").alias("n_words")
            )
            upsert(draft, self._register, revisions_df, ["key"], "revision")

    def purge(self) -> None:
        """Rewrite the index without postings from superseded revisions. Search results are unaffected."""
        with self.warehouse.publish() as draft:
            current_df = draft.read(self.name).join(
                draft.read(self._register), _VERSION_COLUMNS, "semi"
            )
            draft.replace(self.name, _cluster_postings(current_df), [_BUCKET_COLUMN])

    def search(
        self, phrases: Sequence[str], stop_words: Collection[str] = STOP_WORDS
    ) -> DataFrame:
        """Return ``hits`` (including overlapping ones) and ``first_position`` for each ``search`` and matching key.

        ``rank`` orders each search's results by most hits, earliest position and key. Only the partitions and row
        groups for the queried stems are read. A phrase containing only stop words matches nothing.
        """
        version = self.warehouse.version()
        queries_df = literal_table(
            version.spark, zip(dict.fromkeys(phrases)), "search string"
        )
        terms_df = explode_numbered(
            queries_df.withColumn("words", words("search")), "words", "offset", "word"
        )
        stop_word_list = list(stop_words)
        terms_df = terms_df.filter(~col("word").isin(stop_word_list)).select(
            "search",
            "offset",
            english_stem("word").alias("stem"),
            size("words").alias("span"),
            size(F.filter("words", lambda word: ~word.isin(stop_word_list))).alias(
                "needed"
            ),
        )
        terms_df = snapshot(terms_df)
        stem_buckets = terms_df.select(
            "stem", hash_bucket("stem", version.notes[self.name]["buckets"])
        ).collect()
        is_query_term = col("stem").isin([row[0] for row in stem_buckets]) & col(
            _BUCKET_COLUMN
        ).isin([row[1] for row in stem_buckets])

        # Group postings by the phrase start position they imply. A match needs all terms to imply the same start.
        postings_df = (
            version.read(self.name)
            .filter(is_query_term)
            .join(broadcast_if_small(terms_df), "stem")
        )
        phrase_start = (col("position") - col("offset") + 1).alias("start")
        candidates_df = (
            postings_df.groupBy(
                "search", "span", "needed", *_VERSION_COLUMNS, phrase_start
            )
            .count()
            .filter("count = needed")
        )
        hits_df = candidates_df.join(
            version.read(self._register), _VERSION_COLUMNS
        ).filter("start >= 1 AND start + span - 1 <= n_words")
        agg_exprs = count("*").cast("int").alias("hits"), F.min("start").alias(
            "first_position"
        )
        matches_df = snapshot(hits_df.groupBy("search", "key").agg(*agg_exprs))
        ranked_df = number_rows(
            matches_df, [-col("hits"), "first_position", "key"], "rank", by="search"
        )
        return ranked_df.withColumnRenamed("key", self.key)

    @property
    def _register(self) -> str:
        return f"{self.name}_texts"


def _cluster_postings(postings_df: DataFrame) -> DataFrame:
    sort_cols = ["stem", *_VERSION_COLUMNS, "position"]
    return repartition_for_write(
        postings_df.select(*sort_cols, _BUCKET_COLUMN), [_BUCKET_COLUMN], sort_cols
    )
