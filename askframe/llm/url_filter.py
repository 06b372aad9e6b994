"""Classify URLs using host rules and a weighted vocabulary, matched in a single pass with an Aho-Corasick automaton."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    expr,
    get,
    isnotnull,
    least,
    left,
    length,
    lit,
    nvl,
    regexp_count,
    regexp_extract,
    sequence,
    struct,
    translate,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from askframe.llm.columns import unpack_row, sanitize_utf8, pack_row
from askframe.operators.outer_joins import outer_join
from askframe.sources.scratch import snapshot

ALLOW, BLOCK = "allow", "block"

# Terms for which a single match flags a URL as adult, gambling, pharmaceutical spam or piracy content.
STRICT_TERMS = (
    "casino",
    "cialis",
    "hentai",
    "keygen",
    "porn",
    "porno",
    "sportsbook",
    "viagra",
    "warez",
    "xxx",
)

# Terms that are harmless on their own, weighted by how strongly they indicate such content or link spam.
SOFT_TERMS = {
    "ads": 0.5,
    "adult": 0.8,
    "bet": 0.7,
    "bets": 0.7,
    "betting": 0.8,
    "bonus": 0.5,
    "cams": 0.6,
    "cheap": 0.5,
    "crack": 0.6,
    "dating": 0.5,
    "escort": 0.8,
    "farm": 0.2,
    "free": 0.4,
    "jackpot": 0.8,
    "loans": 0.5,
    "nude": 0.8,
    "payday": 0.6,
    "pills": 0.7,
    "poker": 0.7,
    "replica": 0.6,
    "sex": 0.8,
    "slots": 0.7,
    "spam": 0.8,
    "torrent": 0.6,
    "track": 0.5,
    "win": 0.4,
}

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_HITS_TYPE = pa.struct(
    {
        "strict_hits": pa.int32(),
        "soft_hits": pa.int32(),
        "soft_terms": pa.int32(),
        "soft_weight": pa.float64(),
        "terms": pa.string(),
    }
)


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, applied to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is '{ALLOW}' or '{BLOCK}', not {self.verdict!r}"
            )


@dataclass(frozen=True)
class Vocabulary:
    """Terms and thresholds for blocking URLs.

    A URL is blocked if it matches any ``strict`` term, or at least ``min_soft_terms`` distinct ``soft`` terms whose
    weights sum to at least ``min_soft_weight``.
    """

    strict: Sequence[str]
    soft: Mapping[str, float]
    min_soft_terms: int = 2
    min_soft_weight: float = 1.0

    @classmethod
    def from_table(
        cls, terms: DataFrame, max_terms: int = 100_000, **thresholds: float
    ) -> Vocabulary:
        """Build a vocabulary from a DataFrame with ``term``, ``is_strict`` and ``weight`` columns.

        Null and empty terms are ignored, and null weights default to 0. A duplicated term is strict if any of its rows
        is, and takes its maximum weight. Every task holds the full vocabulary in memory, so exceeding ``max_terms``
        raises ``ValueError``.
        """
        by_term = terms.where(col("term") != "").groupBy("term")
        rows = by_term.agg(
            bool_or("is_strict"), F.max(col("weight").cast("double"))
        ).take(max_terms + 1)
        if len(rows) > max_terms:
            raise ValueError(f"The vocabulary has more than {max_terms} terms")
        strict = sorted(term for term, is_strict, _ in rows if is_strict)
        soft_by_weight = sorted(
            (weight or 0.0, term.casefold())
            for term, is_strict, weight in rows
            if not is_strict
        )
        return cls(
            strict, {term: weight for weight, term in soft_by_weight}, **thresholds
        )


DEFAULT_VOCABULARY = Vocabulary(STRICT_TERMS, SOFT_TERMS)


def classify_urls(
    df: DataFrame,
    rules: Sequence[Rule] | DataFrame = (),
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    url: str = "url",
) -> DataFrame:
    """Add each URL's ``host``, ``path``, longest matching ``rule`` and ``verdict``. Rules override the vocabulary.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends at ``?`` or ``#``. Terms are matched
    case-insensitively against the full percent-decoded URL and must not be adjacent to a letter, so "sex" does not
    match "essex". Match details are also added: the ``strict_hits`` and ``soft_hits`` counts, the number of distinct
    ``soft_terms``, their total ``soft_weight``, and the matched ``terms``. Block wins ties between equally long rules.

    A list of ``rules`` is evaluated on every row without a shuffle. A DataFrame of rules (``verdict``, ``host``,
    ``path``) can be any size and is matched using joins. In that case a null path defaults to "/", and a null host or
    unknown verdict raises ``ValueError``.

    URLs that are null or lack ``://`` get an empty host and path, and null URLs are allowed. Rows are classified
    independently, so duplicates are preserved and empty input returns an empty result. URLs are never truncated.
    Existing columns with the same names as the output columns are overwritten.
    """
    host, path = (
        regexp_extract("url", _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    parsed = df.select(pack_row(df), sanitize_utf8(url).alias("url")).withColumns(
        {"host": _lowercase_ascii(host), "path": path}
    )
    if isinstance(rules, DataFrame):
        with_rule = _join_longest_rule(parsed, rules)
    else:
        with_rule = parsed.withColumn(
            "best", _match_longest_rule(rules, col("host"), col("path"))
        )
    meets_min_terms = col("hits.soft_terms") >= vocabulary.min_soft_terms
    meets_min_weight = col("hits.soft_weight") >= vocabulary.min_soft_weight
    vocabulary_verdict = when(
        (col("hits.strict_hits") > 0) | (meets_min_terms & meets_min_weight), BLOCK
    ).otherwise(ALLOW)
    return unpack_row(
        with_rule.withColumn("hits", _count_vocabulary_hits(col("url"), vocabulary)),
        {
            "host": col("host"),
            "path": col("path"),
            "rule": concat("best.host", "best.path"),
            "verdict": coalesce("best.verdict", vocabulary_verdict),
            **{name: col("hits")[name] for name in _HITS_TYPE.names},
        },
    )


def _lowercase_ascii(host: Column) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)


def _match_longest_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    def matches_url(rule: Column) -> Column:
        host_matches = concat(lit("."), host).endswith(concat(lit("."), rule["host"]))
        return host_matches & path.startswith(rule["path"])

    longest_first = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            rule.verdict != BLOCK,
            rule.host,
        ),
    )
    rule_structs = (
        struct(lit(rule.verdict), _lowercase_ascii(lit(rule.host)), lit(rule.path))
        for rule in longest_first
    )
    return get(
        F.filter(
            array(*rule_structs).cast(
                "array<struct<verdict: string, host: string, path: string>>"
            ),
            matches_url,
        ),
        0,
    )


def _join_longest_rule(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add each page's longest matching rule as ``best``, avoiding a many-to-many join on host.

    For each distinct host and path, look up the rule prefix lengths for the host and its parent domains, then join
    only on path prefixes of those lengths. Each join has unique keys on the right and splits skewed keys on the left.
    """
    rules = rules.select(
        "verdict",
        _lowercase_ascii(col("host")).alias("domain"),
        nvl("path", lit("/")).alias("prefix"),
    )
    is_valid = coalesce(
        col("verdict").isin(ALLOW, BLOCK) & isnotnull("domain"), lit(False)
    )
    invalid_count, max_labels = rules.agg(
        count_if(~is_valid), F.max(_label_count("domain"))
    ).first()
    if invalid_count:
        raise ValueError(
            f"{invalid_count} rules lack a host, or a verdict of '{ALLOW}' or '{BLOCK}'"
        )
    rules = snapshot(
        rules.groupBy("domain", "prefix").agg(
            bool_and(col("verdict") == ALLOW).alias("allows")
        )
    )
    prefix_lengths = snapshot(
        rules.groupBy("domain").agg(collect_set(length("prefix")).alias("lengths"))
    )

    host_paths = snapshot(pages.select("host", "path").distinct())
    num_labels = explode(
        sequence(lit(1), least(_label_count("host"), lit(max_labels or 1)))
    )
    domains = host_paths.withColumn("labels", num_labels).withColumn(
        "domain", expr("substring_index(host, '.', -labels)")
    )
    with_lengths = outer_join(domains, prefix_lengths, ["domain"], "left").select(
        "left.*", explode("right.lengths").alias("cut")
    )
    candidates = snapshot(
        with_lengths.where(col("cut") <= length("path")).withColumn(
            "prefix", left("path", "cut")
        )
    )

    matches = (
        outer_join(candidates, rules, ["domain", "prefix"], "left")
        .select("left.*", "right.allows")
        .dropna()
    )
    precedence = struct(
        (-length("domain") - col("cut")).alias("shortness"),
        "allows",
        "domain",
        "prefix",
    )
    longest_matches = matches.groupBy("host", "path").agg(
        F.min(precedence).alias("rule")
    )
    verdict = when(col("rule.allows"), ALLOW).otherwise(BLOCK).alias("verdict")
    best_rule = struct(
        verdict, col("rule.domain").alias("host"), col("rule.prefix").alias("path")
    ).alias("best")
    rule_lookup = snapshot(longest_matches.select("host", "path", best_rule))
    return outer_join(pages, rule_lookup, ["host", "path"], "left").select(
        "left.*", "right.best"
    )


def _label_count(host: str) -> Column:
    return regexp_count(host, lit(r"\.")) + 1


def _count_vocabulary_hits(url: Column, vocabulary: Vocabulary) -> Column:
    strict_terms = {term.casefold() for term in vocabulary.strict}
    weights = {term.casefold(): weight for term, weight in vocabulary.soft.items()}

    def summarize(hits: list[str]) -> tuple:
        soft_hits = [term for term in hits if term not in strict_terms]
        weight = round(sum(weights[term] for term in set(soft_hits)), 9)
        return (
            len(hits) - len(soft_hits),
            len(soft_hits),
            len(set(soft_hits)),
            weight,
            " ".join(sorted(set(hits))),
        )

    @arrow_udf(from_arrow_type(_HITS_TYPE))
    def count_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for term in {*strict_terms, *weights}:
            automaton.add_word(term, term)
        automaton.make_automaton()
        for urls in batches:
            yield pa.array(
                [
                    summarize(_find_whole_word_matches(automaton, value))
                    for value in urls.to_pylist()
                ],
                _HITS_TYPE,
            )

    return count_terms(url)


def _find_whole_word_matches(automaton: ahocorasick.Automaton, url: str) -> list[str]:
    """Return every term occurrence that is not adjacent to a letter."""
    padded = f" {unquote(url).casefold()} "
    matches = automaton.iter(padded, 1, len(padded) - 1) if len(automaton) else ()
    return [
        term
        for end, term in matches
        if not (padded[end - len(term)].isalpha() or padded[end + 1].isalpha())
    ]
