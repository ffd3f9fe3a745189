"""Mix sources to target weights by allocating token budgets over a tree and sampling each leaf in seeded epochs.

A node's budget is split among its children by weight. A child's capacity is its token count times the maximum number
of epochs, and any shortfall is redistributed to its siblings, also by weight. A node's capacity is the sum of its
children's, so a shortfall propagates to the level above only when all siblings are exhausted.

The tree is kept in a DataFrame because a corpus may have millions of sources. Texts are never shuffled or sorted: one
cutoff per leaf is computed on a narrow projection, and each document's hash then determines how often it is sampled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    ceil,
    coalesce,
    col,
    count,
    create_map,
    desc,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    sequence,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from barlake.llm.frames import pack_row, unpack_row, split_words
from barlake.operators.skew import broadcast_or_salted_join
from barlake.workspace import stage_table


@dataclass(frozen=True)
class MixtureConfig:
    """Hierarchy, weights and target size of a data mixture.

    ``levels`` lists the columns that define the tree, from the top down; null is treated as a regular value.
    ``weights`` maps each level and value to that node's weight relative to its siblings. Weights default to 1, and a
    weight of 0 excludes the node. The target size is ``total_tokens`` or, if that is unset, the fraction ``share`` of
    the corpus's tokens. No document is sampled more than ``max_epochs`` times, even if the target is not reached.
    """

    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    levels: Sequence[str] = ("domain", "lang", "source")
    total_tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 4
    seed: int = 0

    def __post_init__(self):
        weights = [
            weight for level in self.weights.values() for weight in level.values()
        ]
        if not self.levels or not set(self.weights) <= set(self.levels):
            raise ValueError("there must be a level, and weights must belong to one")
        if not all(
            0 <= number < float("inf")
            for number in [*weights, self.share, self.total_tokens or 0]
        ):
            raise ValueError("weights and sizes must be finite and not negative")
        if self.max_epochs < 1:
            raise ValueError("max_epochs must be at least 1")


def plan_budgets(
    documents: DataFrame, config: MixtureConfig, token_count: Column | None = None
) -> DataFrame:
    """Return each leaf's levels, ``n_documents``, ``n_tokens`` and the token ``budget`` for :func:`mix_documents`."""
    budgets = _compute_leaf_budgets(
        _get_token_counts(documents, config, token_count), config
    )
    path = [
        col(column).alias(level)
        for column, level in zip(_path(config), config.levels, strict=True)
    ]
    return budgets.select(
        *path, "n_documents", col("supply").alias("n_tokens"), "budget"
    )


def mix_documents(
    documents: DataFrame, config: MixtureConfig, token_count: Column | None = None
) -> DataFrame:
    """Return one row per sampled document and epoch, adding ``epoch``, ``n_tokens``, ``tokens_taken`` and ``lot``.

    Within each leaf, documents are ordered by epoch and then by the seeded sampling key ``lot``, and the first
    ``budget`` tokens are selected. Texts are never truncated; only the document at the budget cutoff can have
    ``tokens_taken`` below ``n_tokens``. ``token_count`` gives each document's size and defaults to its word count.

    Documents with no tokens, including null and empty texts, are never sampled. Ids may be null. Duplicate rows are
    each counted and share a sampling key; if the cutoff falls on them, they split the remaining budget evenly,
    rounded up.
    """
    doc_sizes = stage_table(_get_token_counts(documents, config, token_count), "sizes")
    cutoffs = stage_table(
        _find_cutoffs(
            doc_sizes,
            stage_table(_compute_leaf_budgets(doc_sizes, config), "budgets"),
            config.seed,
        ),
        "cuts",
    )

    joined = broadcast_or_salted_join(
        pack_row(documents, **_working_columns(config, token_count)),
        cutoffs,
        ["leaf"],
        spread_by=["identity"],
    )
    n_tokens = col("n_tokens")
    last_epoch = col("last_epoch")
    n_epochs = last_epoch + (_sampling_key(config.seed, last_epoch) <= col("cut")).cast(
        "int"
    )

    def build_sample(epoch: Column) -> Column:
        sampling_key = _sampling_key(config.seed, epoch)
        tokens_taken = when(
            (epoch == last_epoch) & (sampling_key == col("cut")), col("cut_tokens")
        ).otherwise(n_tokens)
        return struct(
            epoch.alias("epoch"),
            n_tokens,
            tokens_taken.alias("tokens_taken"),
            sampling_key.alias("lot"),
        )

    samples = when(
        (n_epochs > 0) & (n_tokens > 0),
        transform(sequence(lit(0), n_epochs - 1), build_sample),
    )
    with_samples = unpack_row(joined, epoch=samples).drop(
        "n_tokens", "tokens_taken", "lot"
    )
    return with_samples.select("*", inline("epoch")).drop(with_samples["epoch"])


def _path(config: MixtureConfig) -> list[str]:
    return [f"level_{depth}" for depth in range(len(config.levels))]


def _working_columns(
    config: MixtureConfig, token_count: Column | None
) -> dict[str, Column]:
    path = {
        column: col(level).cast("string")
        for column, level in zip(_path(config), config.levels, strict=True)
    }
    identity_columns = [col("doc_id"), col("text")] + (
        [] if token_count is None else [token_count]
    )
    n_words = array_size(split_words(col("text").cast("string")))
    return {
        **path,
        "leaf": xxhash64(to_json(array(*path.values()))),
        "identity": xxhash64(*identity_columns),
        "n_tokens": greatest(
            n_words if token_count is None else token_count, lit(0)
        ).cast("long"),
    }


def _get_token_counts(
    documents: DataFrame, config: MixtureConfig, token_count: Column | None
) -> DataFrame:
    return pack_row(documents, **_working_columns(config, token_count)).drop("row")


def _sampling_key(seed: int, epoch: Column) -> Column:
    return xxhash64(lit(seed), epoch, "identity")


def _compute_leaf_budgets(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each leaf's available tokens (``supply``) and its ``budget``, rounded to a whole token."""
    path = _path(config)
    weights = [
        _lookup_weight(path[depth], config.weights.get(level, {}))
        for depth, level in enumerate(config.levels)
    ]
    leaves = doc_sizes.groupBy(*path, "leaf").agg(
        count("*").alias("n_documents"), F.sum("n_tokens").alias("supply")
    )
    capacity = when(
        least(lit(1), *weights) > 0, col("supply") * config.max_epochs
    ).otherwise(0)
    leaves = stage_table(leaves.withColumn("capacity", capacity), "leaves")

    def build_node_key(depth: int) -> Column:
        return to_json(array(lit("root"), *path[:depth]))

    def get_children(depth: int) -> DataFrame:
        nodes = leaves.filter(col("capacity") > 0).groupBy(
            build_node_key(depth).alias("parent"),
            build_node_key(depth + 1).alias("node"),
        )
        return nodes.agg(
            F.sum("capacity").alias("capacity"), F.max(weights[depth]).alias("weight")
        )

    total_tokens = config.total_tokens
    if total_tokens is None:
        total_tokens = (leaves.agg(F.sum("supply")).first()[0] or 0) * config.share
    budgets = _allocate_budget(
        get_children(0).withColumn("budget", lit(float(total_tokens)))
    )
    for depth in range(1, len(path)):
        budgets = _allocate_budget(
            get_children(depth).join(budgets.toDF("parent", "budget"), "parent")
        )
    leaf_budgets = leaves.withColumn("node", build_node_key(len(path))).join(
        budgets, "node", "left"
    )
    return leaf_budgets.withColumn(
        "budget", coalesce(F.round("budget").cast("long"), lit(0))
    ).drop("node", "capacity")


def _lookup_weight(column: str, weights: Mapping[str, float]) -> Column:
    if not weights:
        return lit(1.0)
    weight_map = create_map(
        *[
            lit(item)
            for value, weight in weights.items()
            for item in (value, float(weight))
        ]
    )
    return coalesce(try_element_at(weight_map, col(column)), lit(1.0))


def _allocate_budget(children: DataFrame) -> DataFrame:
    """Allocate each parent's ``budget`` by weighted water-filling: each child gets ``min(capacity, rate * weight)``.

    Children saturate in order of capacity per unit weight. Each child yields a candidate rate by assuming that exactly
    the preceding children are saturated. No candidate exceeds the rate that uses the full budget and one equals it,
    so taking the maximum finds that rate without iterating.
    """
    ascending_window = Window.partitionBy("parent").orderBy(
        col("capacity") / col("weight"), "node"
    )
    descending_window = Window.partitionBy("parent").orderBy(
        desc(col("capacity") / col("weight")), desc("node")
    )
    remaining_budget = (
        col("budget") - F.sum("capacity").over(ascending_window) + col("capacity")
    )
    candidate_rates = children.withColumn(
        "rate", remaining_budget / F.sum("weight").over(descending_window)
    )
    rate = F.max("rate").over(Window.partitionBy("parent"))
    return candidate_rates.select(
        "node", least("capacity", rate * col("weight")).alias("budget")
    )


def _find_cutoffs(doc_sizes: DataFrame, budgets: DataFrame, seed: int) -> DataFrame:
    """Find the last epoch, the cutoff sampling key and the tokens taken at that key for each leaf with a budget.

    A leaf of n documents is bucketed into about sqrt(n) ranges of sampling keys. A running total over the ranges finds
    the one containing the cutoff, and a second running total within that range finds the document. This keeps window
    partitions small even for very large leaves.
    """
    last_epoch = expr("(budget - 1) div supply")
    leaf_plans = budgets.filter(col("budget") > 0).select(
        "leaf",
        last_epoch.cast("int").alias("last_epoch"),
        (col("budget") - last_epoch * col("supply")).alias("wanted"),
        (63 - floor(log2("n_documents") / 2)).cast("int").alias("range_bits"),
    )
    candidates = broadcast_or_salted_join(
        doc_sizes.filter(col("n_tokens") > 0),
        leaf_plans,
        ["leaf"],
        "inner",
        spread_by=["identity"],
    )
    candidates = candidates.withColumn("lot", _sampling_key(seed, col("last_epoch")))
    candidates = candidates.withColumn("range", expr("shiftright(lot, range_bits)"))

    cutoff_ranges = stage_table(
        _find_budget_boundary(candidates, "range").select("leaf", "range", "wanted"),
        "ranges",
    )
    in_cutoff_range = broadcast_or_salted_join(
        candidates.drop("wanted"),
        cutoff_ranges,
        ["leaf", "range"],
        "inner",
        spread_by=["identity"],
    )
    cutoff_tokens = ceil(col("wanted") / col("n_rows")).alias("cut_tokens")
    return _find_budget_boundary(in_cutoff_range, "lot").select(
        "leaf", "last_epoch", col("lot").alias("cut"), cutoff_tokens
    )


def _find_budget_boundary(candidates: DataFrame, order_column: str) -> DataFrame:
    """Find the ``order_column`` value at which each leaf's running token total reaches ``wanted``.

    In the result, ``wanted`` is the number of tokens still needed from the rows with that value.
    """
    grouped = candidates.groupBy("leaf", "last_epoch", "wanted", order_column)
    totals = grouped.agg(
        F.sum("n_tokens").alias("n_tokens"), count("*").alias("n_rows")
    )
    preceding_tokens = F.sum("n_tokens").over(
        Window.partitionBy("leaf").orderBy(order_column)
    ) - col("n_tokens")
    return totals.withColumn("wanted", col("wanted") - preceding_tokens).filter(
        col("wanted").between(1, col("n_tokens"))
    )
