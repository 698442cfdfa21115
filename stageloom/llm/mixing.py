"""Mix sources to target weights using hierarchical token budget allocation.

Documents are grouped into the leaves of a hierarchy such as domain, language, source. Each node
allocates its budget to its children by weight. A child's shortfall is redistributed to its
siblings, and only the shortfall of an entire subtree goes to the siblings of an ancestor. Each leaf
then samples its documents epoch by epoch, in a seeded order per epoch, until its budget is met.
Only built-in DataFrame operations are used, and document text is never sorted.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stageloom.columns import column
from stageloom.llm.frames import WORD_PATTERN, unique_column_name, stored, text_or_empty
from stageloom.operators.skew import salted_join
from stageloom.session import ScratchSpace
from stageloom.sources.small import MAX_BROADCAST_ROWS

ANY = "*"

# Each pass narrows the budget cutoff to one of 256 buckets of the remaining order key range.
_CELL_BITS = 8


@dataclass(frozen=True)
class Mixture:
    """Target composition of a training set.

    ``weights`` maps a node's path to its weight relative to its siblings, e.g. ``("web",): 3`` or
    ``(ANY, "en"): 2``. The first matching path applies. Unmatched nodes, including null ones, use
    ``default_weight``, and a weight of zero excludes a subtree. The budget is ``total_tokens`` if
    set, otherwise ``corpus_share`` of all tokens. A document is used at most ``max_epochs`` times.
    """

    weights: Mapping[tuple[str, ...], float] = field(default_factory=dict)
    levels: tuple[str, ...] = ("domain", "lang", "source")
    default_weight: float = 1.0
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        amounts = [
            self.default_weight,
            self.total_tokens or 0,
            self.corpus_share,
            self.max_epochs,
        ]
        if min(*amounts, *self.weights.values()) < 0:
            raise ValueError("weights, budgets and epochs cannot be negative")
        if not self.levels or any(
            not 0 < len(path) <= len(self.levels) for path in self.weights
        ):
            raise ValueError(f"each weighted path must follow the levels {self.levels}")

    def weight_at(self, depth: int) -> Column:
        """Return the weight of the node at ``depth`` along the ``path`` column."""
        weight = F.when(F.lit(False), None)
        for path, value in self.weights.items():
            if len(path) == depth:
                matches = F.lit(True)
                for level, name in enumerate(path):
                    if name != ANY:
                        matches &= F.col("path")[level] == name
                weight = weight.when(matches, float(value))
        return weight.otherwise(float(self.default_weight))


def allocate_budgets(leaves: DataFrame, mixture: Mixture) -> DataFrame:
    """Add a ``budget`` column to ``leaves``, which has one ``path`` and ``tokens`` row per leaf.

    Budgets are integers that sum to the mixture's budget or to the total capacity of the leaves,
    whichever is smaller.
    """
    depths = range(1, len(mixture.levels) + 1)
    is_included = F.array_min(F.array(*map(mixture.weight_at, depths))) > 0
    supply = F.when(is_included, F.col("tokens") * mixture.max_epochs).otherwise(0)

    def aggregate_nodes(depth: int) -> DataFrame:
        by_node = leaves.withColumn("supply", supply).groupBy(
            F.slice("path", 1, depth).alias("path")
        )
        return by_node.agg(
            F.sum("tokens").alias("tokens"), F.sum("supply").alias("supply")
        )

    default_budget = F.round(F.col("tokens") * mixture.corpus_share)
    total_budget = F.coalesce(
        F.lit(mixture.total_tokens), default_budget.cast("bigint")
    )
    nodes = aggregate_nodes(0).withColumn("budget", F.least(total_budget, "supply"))
    for depth in depths:
        parents = nodes.select(
            F.col("path").alias("parent"), F.col("budget").alias("to_divide")
        )
        children = aggregate_nodes(depth).withColumns(
            {
                "parent": F.slice("path", 1, depth - 1),
                "weight": mixture.weight_at(depth),
            }
        )
        nodes = _allocate_sibling_budgets(children.join(parents, "parent"))
    return nodes.select("path", "tokens", "budget")


def _allocate_sibling_budgets(children: DataFrame) -> DataFrame:
    """Split each parent's budget by weighted water-filling, capping each child at its supply."""
    supply = F.col("supply")
    weight = F.col("weight")
    parent_budget = F.col("to_divide")
    by_parent = Window.partitionBy("parent")
    by_ratio_asc = by_parent.orderBy(F.try_divide(supply, weight), "path")
    by_ratio_desc = by_parent.orderBy(
        F.try_divide(supply, weight).desc(), F.desc("path")
    )

    # Tokens per unit weight if only the preceding siblings are capped. The true level is the max.
    remaining_budget = parent_budget - F.sum(supply).over(by_ratio_asc) + supply
    level = F.try_divide(remaining_budget, F.sum(weight).over(by_ratio_desc))
    exact_budget = F.least(supply, F.max("level").over(by_parent) * weight)

    floored = F.floor("exact")
    by_remainder = by_parent.orderBy(
        floored >= supply, floored - F.col("exact"), "path"
    )
    rounds_up = F.row_number().over(by_remainder) <= parent_budget - F.sum(
        floored
    ).over(by_parent)
    return (
        children.withColumn("level", level)
        .withColumn("exact", exact_budget)
        .withColumn("budget", F.least(supply, floored + rounds_up.cast("int")))
    )


def mix_sources(
    docs: DataFrame,
    mixture: Mixture,
    id_column: str = "doc_id",
    text_column: str = "text",
    token_column: str | None = None,
    epoch_column: str = "epoch",
    order_column: str = "order_key",
) -> DataFrame:
    """Return one row per sampled document and epoch, with epoch and order key columns added.

    Token counts come from ``token_column`` if set, otherwise from word counts; null and negative
    counts are treated as 0. Each leaf contributes the shortest prefix, by epoch and order key, that
    meets its budget, so documents are never truncated. The order depends only on seed, epoch, id
    and text. Duplicate rows share an order key and are included or excluded together. A null level
    value is treated as a regular node. An empty table or a leaf with no tokens produces no rows.
    """
    text = text_or_empty(text_column)
    path = F.array(*(column(level).cast("string") for level in mixture.levels))
    doc_hash = F.xxhash64(column(id_column), text)
    tokens = (
        column(token_column)
        if token_column
        else F.regexp_count(text, F.lit(WORD_PATTERN))
    )

    with ScratchSpace() as scratch:
        sizes = scratch.materialize(
            docs.select(
                path.alias("path"),
                doc_hash.alias("identity"),
                F.greatest(tokens.cast("bigint"), F.lit(0)).alias("tokens"),
            )
        )
        aggregations = F.sum("tokens").alias("tokens"), F.count("*").alias("n_docs")
        leaves = scratch.materialize(sizes.groupBy("path").agg(*aggregations))
        n_leaves, max_docs = leaves.agg(F.count("*"), F.max("n_docs")).first()
        can_broadcast = n_leaves <= MAX_BROADCAST_ROWS
        cutoffs = _find_budget_cutoffs(
            sizes, leaves, max_docs or 0, mixture, can_broadcast, scratch
        )
        cutoffs = stored(cutoffs, "mixture")

    path_column = unique_column_name(docs, "path")
    cutoff_column = unique_column_name(docs, "end")
    cutoffs = cutoffs.select(
        F.col("path").alias(path_column), F.struct("epoch", "cell").alias(cutoff_column)
    )
    cutoff = F.col(cutoff_column)
    in_last_epoch = _order_key(doc_hash, cutoff["epoch"], mixture) <= cutoff["cell"]
    epochs = F.slice(
        F.sequence(F.lit(0), cutoff["epoch"]),
        1,
        cutoff["epoch"] + in_last_epoch.cast("int"),
    )
    return (
        _join_leaves(
            docs.withColumn(path_column, path),
            cutoffs,
            path_column,
            can_broadcast,
            id_column,
        )
        .withColumn(epoch_column, F.explode(epochs))
        .withColumn(order_column, _order_key(doc_hash, column(epoch_column), mixture))
        .drop(path_column, cutoff_column)
    )


def _order_key(doc_hash: Column, epoch: Column, mixture: Mixture) -> Column:
    return F.xxhash64(F.lit(mixture.seed).cast("bigint"), epoch, doc_hash)


def _find_budget_cutoffs(
    sizes: DataFrame,
    leaves: DataFrame,
    max_docs: int,
    mixture: Mixture,
    can_broadcast: bool,
    scratch: ScratchSpace,
) -> DataFrame:
    """Find the ``epoch`` and order key (``cell``) at which each leaf meets its nonzero budget.

    Tokens are summed over progressively finer key buckets to locate the cutoff document, so a
    skewed leaf is never sorted or moved to a single partition. Once a bucket has few documents,
    the final pass groups by individual key.
    """
    shifts = [
        64 - bits for bits in range(_CELL_BITS, max_docs.bit_length(), _CELL_BITS)
    ]
    budgets = allocate_budgets(leaves, mixture).filter(F.col("budget") > 0)
    cutoffs = budgets.selectExpr(
        "path",
        "int((budget - 1) div tokens) AS epoch",
        "(budget - 1) % tokens + 1 AS missing",
    )
    key = _order_key(F.col("identity"), F.col("epoch"), mixture)
    remaining = F.col("missing")
    prior_tokens = F.sum("tokens").over(
        Window.partitionBy("path").orderBy("cell")
    ) - F.col("tokens")
    in_cutoff_bucket = F.lit(True)
    for shift in [*shifts, 0]:
        cutoffs = (
            _join_leaves(
                sizes, scratch.materialize(cutoffs), "path", can_broadcast, "identity"
            )
            .filter(in_cutoff_bucket)
            .groupBy("path", "epoch", "missing", F.shiftright(key, shift).alias("cell"))
            .agg(F.sum("tokens").alias("tokens"))
            .withColumn("missing", remaining - prior_tokens)
            .filter(remaining.between(1, F.col("tokens")))
            .drop("tokens")
        )
        in_cutoff_bucket = F.shiftright(key, shift) == F.col("cell")
    return cutoffs


def _join_leaves(
    df: DataFrame, leaves: DataFrame, join_key: str, can_broadcast: bool, spread_by: str
) -> DataFrame:
    """Broadcast-join the leaves if their row count is known to be small, else salt skewed keys."""
    if can_broadcast:
        return df.join(F.broadcast(leaves), join_key)
    return salted_join(df, leaves, [join_key], "inner", [spread_by])
