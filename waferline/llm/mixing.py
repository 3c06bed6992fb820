"""Source mixing with temperature sampling.

A source's weight is its share of the tokens raised to an exponent, then normalised. An exponent of
1 preserves the corpus distribution and 0 weights all sources equally; bisection finds the exponent
that meets the target. The token budget is then allocated to the sources by weight.

To sample a source, its documents are hashed into blocks. Each epoch visits the blocks in its own
permutation, and the last epoch is cut off when the budget is exhausted. Only that cutoff has to be
computed. Each document's samples can then be derived row by row, so no text is sorted or shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waferline.functions.numbers import integer_divide
from waferline.llm.rows import as_id, wrap_rows, unwrap_rows
from waferline.operators.running import with_running_columns
from waferline.scratch import materialize

BISECTION_STEPS = 60
DEFAULT_ENTROPY_INTERPOLATION = 0.75
# Block numbers and multipliers stay below 2 ** BLOCK_BITS so that their product fits in a bigint.
BLOCK_BITS = 31
RANKS_PER_WINDOW = 1 << 16


@dataclass(frozen=True)
class MixConfig:
    """Targets and limits for source mixing.

    - `entropy_bits`: the target entropy of the weights. Defaults to three quarters of the way from
      the corpus entropy to that of uniform weights; values outside that range are clamped.
    - `max_epochs`: the maximum number of passes over a source. Takes precedence over the entropy.
    - `budget`: the total number of tokens in the mix. Defaults to the corpus token count.
    """

    entropy_bits: float | None = None
    max_epochs: float = 4.0
    budget: int | None = None
    block_tokens: int = 1 << 18
    seed: int = 0

    def __post_init__(self) -> None:
        if self.max_epochs <= 0 or self.block_tokens < 1 or (self.budget or 0) < 0:
            raise ValueError(
                "max_epochs and block_tokens must be positive, budget not negative"
            )


def mix_sources(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Sample `docs`, which has doc_id, source and n_tokens, returning one row per sample.

    All columns are kept, followed by the source's `weight`, the sample's zero-based `epoch`, and
    its block's `position` from 0 to 1; these three replace columns of the same name. Ordering by
    position interleaves the sources evenly. No source exceeds its budget, and any shortfall is
    smaller than the token count of the next row.

    A null source is treated as a separate source. A null token count is treated as 0; such rows are
    sampled with their block, but a source with no tokens is skipped. Rows with the same source,
    doc_id and n_tokens (null-safe) are sampled together. The result depends on the seed but not on
    partitioning. Empty input gives an empty result. `docs` is scanned four times; materialize it
    first if it is expensive to compute.
    """
    wrapped = wrap_rows(docs, *_input_columns(config))
    budgets = _compute_source_budgets(wrapped, config)
    with_cutoffs = wrapped.join(
        materialize(
            budgets.join(_find_last_epoch_cutoffs(wrapped, budgets, config), "origin")
        ),
        "origin",
    )

    sort_key = F.struct(_block_rank(F.col("full_epochs"), config).alias("rank"), "lot")
    num_samples = F.col("full_epochs") + (sort_key < F.col("stop")).cast("int")
    sampled = with_cutoffs.filter(num_samples > 0).withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), num_samples - 1))
    )
    step = F.col("epoch") * F.col("blocks") + _block_rank(F.col("epoch"), config)
    total_steps = F.col("full_epochs") * F.col("blocks") + F.col("stop.rank") + 1
    with_position = sampled.withColumn("position", (step + 0.5) / total_steps)
    return unwrap_rows(with_position, "weight", "epoch", "position")


def source_weights(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return `tokens`, `exponent`, `weight` and `budget` for each source that has tokens."""
    budgets = _compute_source_budgets(docs.select(*_input_columns(config)), config)
    return budgets.select("origin.source", "tokens", "exponent", "weight", "budget")


def choose_exponent(
    sizes: np.ndarray, counts: np.ndarray, budget: float, config: MixConfig
) -> float:
    """Return the sampling exponent for a corpus with `counts[i]` sources of `sizes[i]` tokens each.

    Both the entropy and the epoch count of the smallest source decrease as the exponent increases.
    """

    def weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (counts @ sizes**exponent)

    def entropy(exponent: float) -> float:
        return -counts @ (weights(exponent) * np.log2(weights(exponent)))

    def required_epochs(exponent: float) -> float:
        return (weights(exponent) * budget / sizes).max()

    if budget > config.max_epochs * (counts @ sizes):
        raise ValueError(
            f"{budget} tokens need more than {config.max_epochs} epochs of the corpus"
        )
    target_entropy = config.entropy_bits
    if target_entropy is None:
        target_entropy = entropy(1) + DEFAULT_ENTROPY_INTERPOLATION * (
            entropy(0) - entropy(1)
        )
    return _bisect_min_exponent(
        lambda x: entropy(x) <= target_entropy
        and required_epochs(x) <= config.max_epochs
    )


def _bisect_min_exponent(predicate: Callable[[float], bool]) -> float:
    """Return the smallest exponent in [0, 1] above which `predicate` holds, or 1 if none exists."""
    low, high = 0.0, 0.0 if predicate(0.0) else 1.0
    for _ in range(BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def _input_columns(config: MixConfig) -> list[Column]:
    """Return the source key (`origin`), token count (`size`) and row hash (`lot`) columns.

    The source is wrapped in a struct to make it a null-safe join key.
    """
    n_tokens = F.greatest(as_id("n_tokens"), F.lit(0))
    return [
        F.struct(F.col("source").cast("string").alias("source")).alias("origin"),
        n_tokens.alias("size"),
        F.xxhash64(F.lit(config.seed), as_id("doc_id"), n_tokens).alias("lot"),
    ]


def _compute_source_budgets(docs: DataFrame, config: MixConfig) -> DataFrame:
    totals = docs.groupBy("origin").agg(F.sum("size").alias("tokens"))
    totals = materialize(totals.filter(F.col("tokens") > 0))
    # Safe to collect for any number of sources: n tokens give fewer than sqrt(2n) distinct sizes.
    histogram = totals.groupBy("tokens").count().toArrow().sort_by("tokens")
    sizes, counts = [np.asarray(column, float) for column in histogram.columns]
    total_budget = counts @ sizes if config.budget is None else config.budget
    exponent = (
        choose_exponent(sizes, counts, total_budget, config) if len(sizes) else 1.0
    )

    weight = F.pow("tokens", exponent) / max(1.0, float(counts @ sizes**exponent))
    source_budget = F.least(
        F.round(weight * float(total_budget)), F.col("tokens") * config.max_epochs
    )
    block_bits = F.greatest(
        F.ceil(F.log2(F.col("tokens") / config.block_tokens)), F.lit(0)
    )
    return totals.select(
        "origin",
        "tokens",
        F.lit(exponent).alias("exponent"),
        weight.alias("weight"),
        source_budget.cast("bigint").alias("budget"),
        integer_divide(source_budget.cast("bigint"), F.col("tokens")).alias(
            "full_epochs"
        ),
        F.pow(2, F.least(block_bits, F.lit(BLOCK_BITS))).cast("bigint").alias("blocks"),
    )


def _block_rank(epoch: Column, config: MixConfig) -> Column:
    """Return the rank of the row's block in the epoch's permutation.

    The block count is a power of two, so an odd multiplier and any offset define a permutation.
    """
    epoch_hash = F.xxhash64(F.lit(config.seed), "origin", epoch.cast("bigint"))
    multiplier = F.pmod(epoch_hash, 1 << BLOCK_BITS).bitwiseOR(1)
    offset = F.shiftrightunsigned(epoch_hash, 64 - BLOCK_BITS)
    return F.pmod(multiplier * F.pmod("lot", "blocks") + offset, "blocks")


def _find_last_epoch_cutoffs(
    docs: DataFrame, budgets: DataFrame, config: MixConfig
) -> DataFrame:
    """Return the block rank and hash of the first row excluded from each source's last epoch.

    Running totals over blocks locate the block where the budget is exhausted, so only the rows in
    that block need to be sorted.
    """
    ranked = docs.filter(F.col("size") > 0).join(budgets, "origin")
    ranked = ranked.select(
        "origin",
        "size",
        "lot",
        _block_rank(F.col("full_epochs"), config).alias("rank"),
        (F.col("budget") % F.col("tokens")).alias("remainder"),
    )
    total_size = F.sum("size").alias("size")
    blocks = materialize(ranked.groupBy("origin", "remainder", "rank").agg(total_size))
    rank_bucket = integer_divide("rank", RANKS_PER_WINDOW)
    running_totals = with_running_columns(
        blocks, ["origin"], ["rank"], rank_bucket, totals={"through": F.col("size")}
    )
    remaining_budget = F.col("remainder") - (F.col("through") - F.col("size"))
    is_cutoff_block = (remaining_budget >= 0) & (remaining_budget < F.col("size"))
    cutoff_blocks = materialize(
        running_totals.filter(is_cutoff_block).select(
            "origin", "rank", remaining_budget.alias("left")
        )
    )

    by_row_hash = ranked.join(cutoff_blocks, ["origin", "rank"]).groupBy(
        "origin", "rank", "left", "lot"
    )
    cumulative_size = F.sum("size").over(Window.partitionBy("origin").orderBy("lot"))
    return (
        by_row_hash.agg(total_size)
        .withColumn("through", cumulative_size)
        .filter(F.col("through") > F.col("left"))
        .groupBy("origin")
        .agg(F.min(F.struct("rank", "lot")).alias("stop"))
    )
