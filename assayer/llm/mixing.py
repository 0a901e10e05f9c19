"""Temperature-sample a token budget from the sources of a corpus, using only built-in Spark functions.

A source's weight is its token share raised to an exponent: 1 keeps the natural proportions, 0 is uniform. Each
source is then read in *epochs*, each a new permutation of its document blocks, until its quota is met.
Blocks stay small regardless of source size, so no task has to hold an entire source.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayer.llm.batches import text_or_empty
from assayer.operators.ordering import range_partition_sorted, with_earlier_sum
from assayer.session import materialize, materialize_with_metric

_BLOCK_KEYS = ["source_key", "block"]
_BLOCK_SORT_KEYS = ["epoch", "turn", "block"]
_BISECTION_PASSES = 4
_BISECTIONS_PER_PASS = 6


@dataclass(frozen=True)
class MixtureConfig:
    """Mixture settings. The highest exponent that reaches the target entropy is used, subject to ``max_epochs``.

    ``target_entropy``: entropy of the weights relative to uniform weights; 1 flattens them as far as allowed.
    ``max_epochs``: maximum number of passes over any one source. It also bounds the budget.
    ``budget``: number of tokens to sample, as a multiple of the corpus token count.
    ``block_documents``: average number of documents in the largest blocks.
    """

    target_entropy: float = 0.98
    max_epochs: float = 4.0
    budget: float = 1.0
    block_documents: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 <= self.target_entropy <= 1
            and 0 < self.budget <= self.max_epochs
            and self.block_documents > 0
        ):
            raise ValueError(
                "A mixture needs an entropy from 0 to 1, and a positive budget within max_epochs."
            )


def plan_mixture(
    docs: DataFrame,
    mixture: MixtureConfig = MixtureConfig(),
    token_count: Column | None = None,
) -> DataFrame:
    """Return one row per sample: ``doc_id``, ``source``, ``n_tokens``, ``epoch``, ``progress``, ``weight``, ``exponent``.

    Every source meets its quota to within half a document. ``progress`` runs from 0 to 1 over each source's samples,
    so sorting by it interleaves the sources evenly. ``token_count`` counts a row's tokens and defaults to its word count.

    A null source is treated as a separate source. Rows without tokens, such as null and empty texts, are never
    sampled, and texts are never truncated. Duplicate rows and null ids are treated like any other row, and sources
    of equal size get equal weights. An empty input returns an empty result.
    """
    rows = _assign_blocks(docs, F.struct("doc_id", "source"), mixture, token_count)
    samples = _select_draws(rows, _schedule_blocks(rows, mixture))
    return samples.select(
        "row.*", "n_tokens", "epoch", "progress", "weight", "exponent"
    )


def mix_documents(
    docs: DataFrame,
    mixture: MixtureConfig = MixtureConfig(),
    token_count: Column | None = None,
) -> DataFrame:
    """Return the rows sampled by :func:`plan_mixture` with all their columns, once per sample.

    A block's position in each epoch can be computed from the row itself, so only each source's cutoff is joined in.
    As long as Spark can broadcast that one row per source, only the texts in the cutoff blocks are shuffled.
    """
    rows = _assign_blocks(docs, F.struct("*"), mixture, token_count)
    block_read = F.struct(*_BLOCK_SORT_KEYS, "block_start", "quota")
    cutoffs = materialize(
        _schedule_blocks(rows, mixture)
        .groupBy("source_key")
        .agg(F.max(block_read).alias("stop"))
    )
    full_block_rows = (
        rows.join(cutoffs, "source_key")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), "stop.epoch")))
        .withColumn("turn", _block_position(mixture.seed))
        .where(
            F.struct(*_BLOCK_SORT_KEYS)
            < F.col("stop").dropFields("block_start", "quota")
        )
        .where("has_tokens")
    )
    cutoff_blocks = cutoffs.select("source_key", "stop.*")
    cutoff_block_rows = _select_draws(
        rows.join(cutoff_blocks, _BLOCK_KEYS, "left_semi"), cutoff_blocks
    )
    return full_block_rows.select("row.*").union(cutoff_block_rows.select("row.*"))


def _assign_blocks(
    docs: DataFrame, row: Column, mixture: MixtureConfig, token_count: Column | None
) -> DataFrame:
    """Return each ``row`` with its ``n_tokens``, its block, and a hash sort key within the block (``lot``)."""
    # Checking for a single word is much cheaper than counting all words.
    has_tokens = (
        text_or_empty().rlike(r"\S")
        if token_count is None
        else token_count.cast("long") > 0
    )
    token_count = (
        F.regexp_count(text_or_empty(), F.lit(r"\S+"))
        if token_count is None
        else token_count
    )
    return docs.select(
        row.alias("row"),
        F.coalesce(
            F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
        ).alias("source_key"),
        F.xxhash64(F.lit(mixture.seed), "doc_id", "text").alias("lot"),
        F.greatest(token_count.cast("long"), F.lit(0)).alias("n_tokens"),
        has_tokens.alias("has_tokens"),
    ).withColumn(
        "block", F.pmod("lot", F.lit(docs.count() // mixture.block_documents + 1))
    )


def _select_draws(rows: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return each row once per scheduled read of its block in which more than half its tokens fit in the quota."""
    window = (
        Window.partitionBy(*_BLOCK_KEYS)
        .orderBy("lot", "n_tokens")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    midpoint = F.col("block_start") + F.col("end_in_block") - F.col("n_tokens") / 2
    return (
        rows.withColumn("end_in_block", F.sum("n_tokens").over(window))
        .where("n_tokens > 0")
        .join(schedule, _BLOCK_KEYS)
        .where(midpoint < F.col("quota"))
        .withColumn("progress", midpoint / F.col("quota"))
    )


def _compute_quotas(blocks: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Compute each source's ``size`` in tokens, ``exponent``, ``weight`` and token ``quota``."""
    sources = blocks.groupBy("source_key").agg(F.sum("tokens").alias("size"))
    sources, total_tokens = materialize_with_metric(sources, F.sum("size"))
    exponent, normaliser = (
        _bisect_exponent(sources, mixture) if total_tokens else (1.0, 1.0)
    )
    weight = F.pow("size", F.lit(exponent)) / normaliser
    quota = F.round(weight * mixture.budget * (total_tokens or 0)).cast("long")
    return sources.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "quota": quota}
    )


def _bisect_exponent(sources: DataFrame, mixture: MixtureConfig) -> tuple[float, float]:
    """Find the exponent by bisection and return it with the sum of the source sizes raised to it.

    Entropy and repetition both decrease as the exponent increases. Each aggregation evaluates all midpoints of
    several bisection steps and only those results are collected, so this scales to any number of sources.
    """
    raw_weight = F.pow("size", "exponent")
    entropy = F.log(F.sum(raw_weight)) - F.sum(raw_weight * F.log(raw_weight)) / F.sum(
        raw_weight
    )
    epochs = (
        mixture.budget
        * F.sum("size")
        * F.max(raw_weight / F.col("size"))
        / F.sum(raw_weight)
    )
    too_flat = (entropy > mixture.target_entropy * F.log(F.count("*")) + 1e-12) | (
        epochs > mixture.max_epochs
    )

    low, high, steps = 0.0, 1.0, 2**_BISECTIONS_PER_PASS
    for _ in range(_BISECTION_PASSES):
        midpoints = [low + (high - low) * step / steps for step in range(steps + 1)]
        by_exponent = sources.select(
            "size", F.explode(F.lit(midpoints)).alias("exponent")
        ).groupBy("exponent")
        trials = sorted(
            by_exponent.agg(
                too_flat.alias("too_flat"), F.sum(raw_weight).alias("normaliser")
            ).collect()
        )
        best = next((trial for trial in trials if not trial.too_flat), trials[-1])
        if best.too_flat or best.exponent == low:
            break
        low, high = best.exponent - (high - low) / steps, best.exponent
    return best.exponent, best.normaliser


def _schedule_blocks(rows: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Return one row per block and ``epoch`` that reads it, with the source's cumulative token count before it."""
    blocks = materialize(
        rows.groupBy(*_BLOCK_KEYS)
        .agg(F.sum("n_tokens").alias("tokens"))
        .where("tokens > 0")
    )
    epochs = F.sequence(
        F.lit(0), (F.ceil(F.col("quota") / F.col("size")) - 1).cast("int")
    )
    block_reads = (
        blocks.join(_compute_quotas(blocks, mixture).where("quota > 0"), "source_key")
        .withColumn("epoch", F.explode(epochs))
        .withColumn("turn", _block_position(mixture.seed))
    )
    sorted_reads = range_partition_sorted(
        block_reads, ["source_key", *_BLOCK_SORT_KEYS]
    )
    with_offsets = with_earlier_sum(
        sorted_reads, "block_start", F.col("tokens"), ["source_key"], _BLOCK_SORT_KEYS
    )
    schedule = with_offsets.where(F.col("block_start") < F.col("quota"))
    return materialize(
        schedule.select(
            "source_key",
            *_BLOCK_SORT_KEYS,
            "block_start",
            "quota",
            "weight",
            "exponent",
        )
    )


def _block_position(seed: int) -> Column:
    """Return a block's pseudorandom sort key within an ``epoch``."""
    return F.xxhash64(F.lit(seed), "epoch", *_BLOCK_KEYS)
