"""Reports and full-text search over the film catalogue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    inline,
    isnotnull,
    lit,
    nullifzero,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from askframe.functions.numbers import mean
from askframe.functions.text import capitalize, full_name, group_concat, concat_sorted
from askframe.operators.phrase_search import PhraseIndex
from askframe.operators.ranking import top_k
from askframe.operators.search import WordIndex
from askframe.sources.tables import read_table
from askframe.sources.warehouse import Warehouse

RATINGS = ("G", "PG", "PG-13", "R", "NC-17")
ACTOR_COLUMNS = ("actor_id", "first_name", "last_name")
SAVED_PHRASES = (
    "secret harbors",
    "guarding the secret",
    "night ferries",
    "flooding towns",
    "secret",
)


def _explode_film_actors(films: DataFrame) -> DataFrame:
    """Return one row per film and distinct actor, dropping actors with a null ID."""
    return films.select("*", inline(array_distinct("actors"))).filter(
        isnotnull("actor_id")
    )


def film_search(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    searches: Sequence[str] = ("secret harbor", "night ferry", "café"),
) -> DataFrame:
    """Index titles and descriptions as ``film_words``, and return the films matching all terms of each search.

    Later searches can reuse the index with ``WordIndex(Warehouse(spark, target), "film_words").search(...)``.
    """
    films = read_table(spark, data_dir, "films")
    index = WordIndex(Warehouse(spark, target), "film_words")
    index.build(
        read_table(spark, data_dir, "films"), "film_id", ["title", "description"]
    )
    return (
        index.search(searches)
        .join(films, "film_id")
        .select("search", "film_id", "title", "hits")
    )


def get_film_phrase_index(warehouse: Warehouse) -> PhraseIndex:
    """Return the ``film_stems`` index of titles and descriptions, for searches or incremental updates."""
    return PhraseIndex(warehouse, "film_stems", "film_id", ("title", "description"))


def film_phrase_search(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    searches: Sequence[str] = SAVED_PHRASES,
) -> DataFrame:
    """Refresh the phrase index and rank the films that match each phrase after stemming."""
    films = read_table(spark, data_dir, "films")
    index = get_film_phrase_index(Warehouse(spark, target))
    index.update(films, is_whole_table=True)
    matches = index.search(searches).join(films, "film_id")
    return matches.select(
        "search", "film_id", "title", "hits", "first_position", "rank"
    )


def actor_filmography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each actor's film count and titles by category, formatted as 'Action: A, B, Drama: B, C'."""
    categories = posexplode_outer(array_distinct("categories")).alias(
        "category_no", "category"
    )
    exploded_df = _explode_film_actors(read_table(spark, data_dir, "films")).select(
        *ACTOR_COLUMNS, "title", categories
    )
    # Count each film only under its first category, so the counts can be summed without a second pass.
    per_category = exploded_df.groupBy(*ACTOR_COLUMNS, "category").agg(
        count_if(coalesce("category_no", lit(0)) == 0).alias("films"),
        group_concat(when(isnotnull("category"), col("title"))).alias("titles"),
    )
    category_entry = struct(
        "category", concat("category", lit(": "), "titles").alias("text")
    )
    sorted_entries = sort_array(collect_list(category_entry))["text"]
    return per_category.groupBy(*ACTOR_COLUMNS).agg(
        F.sum("films").alias("film_count"),
        when(count("category") > 0, array_join(sorted_entries, ", ")).alias(
            "film_info"
        ),
    )


def film_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actor names per film and category, both as stored and as 'FirstLast'. Skips films with no actors."""
    raw_names = transform(
        "actors", lambda actor: full_name(actor.first_name, actor.last_name)
    )
    capitalized_names = transform(
        "actors",
        lambda actor: concat(capitalize(actor.first_name), capitalize(actor.last_name)),
    )
    name_columns = {
        "actor_names": concat_sorted(raw_names),
        "actor_names_capitalized": concat_sorted(capitalized_names),
    }
    films = (
        read_table(spark, data_dir, "films")
        .filter(size("actors") > 0)
        .withColumns(name_columns)
    )
    exploded_df = films.withColumn(
        "category", explode(array_distinct("categories"))
    ).filter(isnotnull("category"))
    return exploded_df.select(
        "film_id",
        "category",
        "title",
        col("rental_rate").alias("price"),
        "rating",
        *name_columns,
    )


def busiest_actors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` actors by film count."""
    actors = (
        _explode_film_actors(read_table(spark, data_dir, "films"))
        .groupBy(*ACTOR_COLUMNS)
        .agg(count("*").alias("film_count"))
    )
    return top_k(actors, [desc("film_count"), *ACTOR_COLUMNS], k)


def longest_films(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` longest films, with their running time in minutes and hours."""
    hours = (
        F.round(col("length_minutes").cast("decimal(10,0)") / 60, 2)
        .cast("decimal(10,2)")
        .alias("hours")
    )
    films = read_table(spark, data_dir, "films").filter(isnotnull("length_minutes"))
    return top_k(
        films.select("film_id", "title", "length_minutes", hours),
        [desc("length_minutes"), "film_id"],
        k,
    )


def terms_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the film count and average rental duration and rate per rating. ``strictness`` ranks known ratings."""
    by_rating = read_table(spark, data_dir, "films").groupBy("rating")
    return by_rating.agg(
        nullifzero(array_position(lit(list(RATINGS)), col("rating")))
        .cast("int")
        .alias("strictness"),
        count("*").alias("film_count"),
        mean("rental_duration").alias("avg_rental_days"),
        mean("rental_rate").alias("avg_rental_rate"),
    )
