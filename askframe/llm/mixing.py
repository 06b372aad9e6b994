"""Mix sources to target weights with hierarchical token budgets, using only DataFrame functions.

Documents are grouped into a hierarchy, such as domain, language and source. A node's capacity is its token count times
the maximum number of epochs. The token budget is allocated top-down by weight, and any amount above a node's capacity
is redistributed to its siblings, so a shortfall only propagates upward when all siblings are at capacity. Each leaf
then samples its documents epoch by epoch, with a separate seeded order per epoch, until its budget is spent.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_min,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    from_json,
    greatest,
    lag,
    least,
    lit,
    map_from_entries,
    regexp_count,
    sequence,
    shiftright,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from askframe.llm.columns import unpack_row, pack_row
from askframe.operators.frames import compute_once
from askframe.sources.scratch import brief_snapshot, snapshot
from askframe.sources.tables import broadcast_if_small, literal_table

WILDCARD = "*"

# Sampling key prefix lengths, in bits, used to progressively narrow the range that contains a leaf's budget cutoff.
_SAMPLING_KEY_BITS = (8, 18, 64)


@dataclass(frozen=True)
class MixtureConfig:
    """Weights and token budget for sampling a corpus.

    ``levels`` lists the hierarchy columns, root first. ``weights`` maps a node's path to its weight relative to its
    siblings: ``("web", "en")`` is a single node, and ``(WILDCARD, "en")`` matches English under any parent without an
    explicit entry for it. All other nodes, including null labels, use ``default_weight``; a weight of 0 excludes a
    node. The budget is ``total_tokens`` if set, otherwise ``corpus_share`` times the corpus token count.
    """

    levels: tuple[str, ...]
    weights: Mapping[tuple[str, ...], float] = field(default_factory=dict)
    default_weight: float = 1.0
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        amounts = [
            *self.weights.values(),
            self.default_weight,
            self.corpus_share,
            self.total_tokens or 0,
        ]
        if (
            not self.levels
            or self.max_epochs < 1
            or not all(0 <= amount < math.inf for amount in amounts)
        ):
            raise ValueError(
                "A mixture needs a level, an epoch, and finite weights and budget that aren't negative"
            )
        for path in self.weights:
            if not 0 < len(path) <= len(self.levels) or (
                WILDCARD in path[:-1] and set(path[:-1]) != {WILDCARD}
            ):
                raise ValueError(
                    f"{path} must name a node by all of its ancestors, or by none"
                )


def word_count(text: Column | str = "text") -> Column:
    """Count whitespace-separated words, as a fallback when no tokenizer count is available."""
    return regexp_count(text, lit(r"\S+"))


def mix_sources(
    docs: DataFrame, mixture: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """Return the sampled documents, with one row for each zero-based ``epoch`` in which they are selected.

    ``tokens`` is the document's token count (``word_count`` by default) and is added as ``n_tokens``. ``taken_tokens``
    equals it except in the document at a leaf's budget cutoff, so it sums to ``leaf_budget``. If the corpus cannot
    fill the budget, every document with a nonzero weight is selected ``max_epochs`` times.

    Documents without tokens (null or empty text) are never selected. Null labels form their own nodes, and rows with
    null ids are ordered by their text. Duplicate rows each count and are selected together; at the cutoff, they split
    the remaining budget, rounded up. Added columns overwrite existing ones of the same name, and empty input gives an
    empty result. Text of any length is counted and returned in full, even if only some of its tokens are taken.
    """
    token_count = greatest(
        (word_count() if tokens is None else tokens).cast("long"), lit(0)
    )
    path = array(*(col(level).cast("string") for level in mixture.levels))
    rows = docs.select(
        pack_row(docs),
        to_json(path).alias("leaf"),
        xxhash64("doc_id", "text").alias("key"),
        token_count.alias("size"),
    )
    rows = compute_once(rows, "tokens", col("size")).filter(col("tokens") > 0)

    with brief_snapshot(rows.select("leaf", "key", "tokens")) as token_counts:
        budgets = snapshot(_compute_leaf_budgets(token_counts, mixture))
        plan = snapshot(
            budgets.join(
                _find_partial_epoch_cutoffs(token_counts, budgets, mixture.seed),
                "leaf",
                "left",
            )
        )

    planned = rows.join(broadcast_if_small(plan), "leaf").withColumn(
        "turn", _sampling_key(mixture.seed)
    )
    epochs = col("full_epochs") + when(col("turn") <= col("last_turn"), 1).otherwise(0)
    selected = planned.filter(epochs > 0).withColumn(
        "epoch", explode(sequence(lit(0), epochs.cast("int") - 1))
    )
    is_cutoff = (col("epoch") == col("full_epochs")) & (col("turn") == col("last_turn"))
    return unpack_row(
        selected,
        {
            "epoch": col("epoch"),
            "n_tokens": col("tokens"),
            "taken_tokens": when(is_cutoff, col("last_tokens")).otherwise(
                col("tokens")
            ),
            "leaf_budget": col("budget"),
        },
    )


def _compute_leaf_budgets(token_counts: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Compute each leaf's ``budget`` and split it into ``full_epochs`` and a token ``remainder``."""
    leaves = token_counts.groupBy("leaf").agg(F.sum("tokens").alias("supply"))
    leaves = snapshot(
        _with_weights(
            leaves.withColumn("path", from_json("leaf", "array<string>")), mixture
        )
    )
    included_leaves = leaves.filter(array_min("weights") > 0)

    total = mixture.total_tokens
    if total is None:
        total = math.floor(
            mixture.corpus_share * (leaves.agg(F.sum("supply")).first()[0] or 0)
        )
    budgets = literal_table(
        token_counts.sparkSession, [([], total)], "path array<string>, budget long"
    )
    for depth in range(len(mixture.levels)):
        nodes = included_leaves.groupBy(
            F.slice("path", 1, depth + 1).alias("path")
        ).agg(
            F.max(col("weights")[depth]).alias("weight"),
            (F.sum("supply") * mixture.max_epochs).alias("capacity"),
        )
        parents = budgets.select(
            col("path").alias("parent"), col("budget").alias("parent_budget")
        )
        budgets = _allocate_sibling_budgets(
            nodes.withColumn("parent", F.slice("path", 1, depth)).join(
                parents, "parent"
            )
        )
    return included_leaves.join(budgets, "path").selectExpr(
        "leaf",
        "budget",
        "budget div supply AS full_epochs",
        "budget % supply AS remainder",
    )


def _with_weights(leaves: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Add a ``weights`` array with the weight of each node on the leaf's path."""
    entries = [(path, float(weight)) for path, weight in mixture.weights.items()]
    configured_weights = literal_table(
        leaves.sparkSession, entries, "node array<string>, weight double"
    )
    lookup = configured_weights.agg(
        map_from_entries(collect_list(struct("node", "weight")))
    ).scalar()

    def resolve_weight(label: Column, depth: Column) -> Column:
        exact_path = F.slice("path", 1, depth + 1)
        wildcard_path = array_append(array_repeat(lit(WILDCARD), depth), label)
        matches = (
            try_element_at("stated", node) for node in (exact_path, wildcard_path)
        )
        return coalesce(*matches, lit(float(mixture.default_weight)))

    return (
        leaves.withColumn("stated", lookup)
        .withColumn("weights", transform("path", resolve_weight))
        .drop("stated")
    )


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Split each parent's budget among its children by weight, in whole tokens, capped at each child's capacity.

    Siblings are sorted by capacity-to-weight ratio. A node is capped if it cannot fill its share of the budget left by
    the preceding nodes. The uncapped nodes split the rest; rounding their running total keeps the sum exact.
    """
    siblings = Window.partitionBy("parent")
    by_ratio_asc = siblings.orderBy(col("capacity") / col("weight"), "path")
    by_ratio_desc = siblings.orderBy(
        (col("capacity") / col("weight")).desc(), desc("path")
    )
    nodes = nodes.withColumns(
        {
            "left": col("parent_budget")
            - F.sum("capacity").over(by_ratio_asc)
            + col("capacity"),
            "weight_left": F.sum("weight").over(by_ratio_desc),
        }
    )
    has_capacity = col("capacity") > col("left") * (col("weight") / col("weight_left"))
    remaining_budget, remaining_weight = (
        F.max(when(has_capacity, col(name))).over(siblings)
        for name in ("left", "weight_left")
    )
    nodes = nodes.withColumn(
        "running", F.round(remaining_budget * (col("weight_left") / remaining_weight))
    )
    share = col("running") - lag("running", default=0.0).over(by_ratio_desc)
    return nodes.select(
        "path",
        least(when(has_capacity, share.cast("long")), col("capacity")).alias("budget"),
    )


def _sampling_key(seed: int) -> Column:
    """Return the seeded hash that orders documents within a leaf's final, partial epoch."""
    return xxhash64(lit(seed), "full_epochs", "key")


def _find_partial_epoch_cutoffs(
    token_counts: DataFrame, budgets: DataFrame, seed: int
) -> DataFrame:
    """Find the cutoff sampling key, and the tokens taken at that key, for each leaf with a partial epoch.

    To avoid sorting a whole leaf, tokens are summed per key range and only the range containing the cutoff is refined.
    """
    partial = token_counts.join(broadcast_if_small(budgets), "leaf").filter(
        "remainder > 0"
    )
    candidates = partial.select(
        "leaf",
        "tokens",
        _sampling_key(seed).alias("turn"),
        col("remainder").alias("missing"),
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("leaf").orderBy("range")
    ) - col("tokens")
    for bits in _SAMPLING_KEY_BITS:
        bucketed = candidates.withColumn("range", shiftright("turn", 64 - bits))
        by_range = bucketed.groupBy("leaf", "missing", "range")
        totals = by_range.agg(F.sum("tokens").alias("tokens"), count("*").alias("n"))
        cutoffs = totals.withColumn(
            "missing", col("missing") - preceding_tokens
        ).filter("missing BETWEEN 1 AND tokens")
        cutoffs = snapshot(cutoffs.drop("tokens"))
        candidates = bucketed.drop("missing", "n").join(
            broadcast_if_small(cutoffs), ["leaf", "range"]
        )
    return cutoffs.selectExpr(
        "leaf", "range AS last_turn", "ceil(missing / n) AS last_tokens"
    )
