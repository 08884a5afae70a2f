"""Mixing sources to target weights by temperature.

Each source's share of all tokens is raised to an exponent (1: as stored, 0: all sources alike), and the results are scaled to sum to one. The exponent is the smallest at which no source is repeated more than
``max_repeats`` times; with a target entropy (in bits) it is the one that meets the entropy, if the limit allows it.

The weights are then realised within a token budget. Every source is split into ``BLOCKS`` blocks by a hash.
An epoch goes through the blocks in an order of its own; whole epochs are taken as often
as a source's budget allows, then blocks of one more epoch until it is used up, and the last
block is cut at a document. A draw's ``position`` between 0 and 1 interleaves the sources at their weights.

Everything runs inside the JVM. Only totals per source and per block are shuffled; a hot source is summed in each
partition first.

Defined results: a null source is a source of its own; texts without a word (or null) have no tokens and are never
drawn, as they are in no budget; rows that agree in ``doc_id`` and text are drawn together; a corpus without tokens
gives an empty mixture.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostline.llm.common import SPACE_CLASS, broadcast_if_small, checkpointed, stored

BLOCKS = 4096
#: Exponents tried at once, and how often the interval between two of them is searched again.
TRIED = 32
ROUNDS = 4
#: The largest exponent tried for a target entropy; above 1, large sources gain.
STEEPEST = 16.0


@dataclass(frozen=True)
class Mixture:
    """What to aim at. ``budget`` is in tokens; None takes as many as the corpus has."""

    max_repeats: float = 4.0
    entropy: float | None = None
    budget: int | None = None
    seed: int = 0


def _exponent(totals: DataFrame, mixture: Mixture, tokens: int, budget: int) -> float:
    """Bisect for the exponent; each pass over the sources tries ``TRIED`` of them."""
    share = F.col("tokens") / F.lit(float(tokens))
    low, high = 0.0, 1.0 if mixture.entropy is None else STEEPEST
    for _ in range(ROUNDS):
        tried = [low + (high - low) * i / TRIED for i in range(TRIED + 1)]
        sums = []
        for a in tried:
            power = F.pow(share, F.lit(a))
            sums += [F.sum(power), F.sum(power * F.log2(share)), F.max(power / share)]
        row = totals.agg(*(s.alias(f"s{i}") for i, s in enumerate(sums))).first()

        sums = [row[3 * i : 3 * i + 3] for i in range(TRIED + 1)]
        allowed = [i for i, (z, _, most) in enumerate(sums) if most / z * budget / tokens <= mixture.max_repeats]
        entropy = [log2(z) - a * logs / z for a, (z, logs, _) in zip(tried, sums)]
        met = [i for i in allowed if mixture.entropy is None or entropy[i] <= mixture.entropy]
        if not met:
            return tried[allowed[-1]] if allowed else 1.0
        first = met[0]
        if first == 0:
            return tried[0]
        low, high = tried[first - 1], tried[first]
    return high


def source_plan(rows: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Per source: its ``weight``, whole ``epochs``, and where the last epoch ends (``last_rank``, ``last_key``).

    ``rows`` have ``source``, ``n_tokens`` and the hash ``_key``.
    """
    rows = rows.where("n_tokens > 0")
    blocks = checkpointed(
        rows.groupBy("source", _block(F.col("_key")).alias("block")).agg(F.sum("n_tokens").alias("tokens"))
    )
    totals = checkpointed(blocks.groupBy("source").agg(F.sum("tokens").alias("tokens")))
    tokens = totals.agg(F.sum("tokens")).first()[0] or 0
    budget = mixture.budget or tokens
    exponent = _exponent(totals, mixture, tokens, budget) if tokens else 1.0
    power = F.pow(F.col("tokens") / F.lit(float(max(tokens, 1))), F.lit(exponent))
    scale = totals.agg(F.sum(power).alias("scale"))
    weighted = totals.join(F.broadcast(scale)).withColumn("weight", power / F.col("scale"))
    target = F.col("weight") * F.lit(float(budget))
    plan = (
        weighted.withColumn("epochs", F.floor(target / F.col("tokens")).cast("int"))
        .withColumn("rest", F.greatest(F.lit(0.0), F.least(target - F.col("epochs") * F.col("tokens"), F.col("tokens") - 0.5)))
        .select("source", "weight", "epochs", "rest")
    )
    order = Window.partitionBy("source").orderBy("rank", "block")
    ranked = (
        blocks.join(plan, blocks["source"].eqNullSafe(plan["source"]))
        .select(blocks["source"], "weight", "epochs", "rest", "block", "tokens")
        .withColumn("rank", _rank(F.col("source"), F.col("epochs"), F.col("block"), mixture.seed))
        .withColumn("before", F.sum("tokens").over(order) - F.col("tokens"))
    )
    cut = ranked.where("before <= rest AND rest < before + tokens").select(
        "source", "weight", "epochs", F.col("rank").alias("last_rank"), F.col("block").alias("last_block"), (F.col("rest") - F.col("before")).alias("left")
    )
    cut = broadcast_if_small(cut)
    inside = rows.select(F.col("source").alias("_source"), "_key", "n_tokens").join(
        cut, F.col("_source").eqNullSafe(F.col("source")) & (_block(F.col("_key")) == F.col("last_block"))
    )
    within = Window.partitionBy("source").orderBy("_key")
    inside = inside.withColumn("sum", F.sum("n_tokens").over(within)).where(F.col("sum") <= F.col("left"))
    last = inside.groupBy("source").agg(F.max("_key").alias("last_key"))
    return (
        cut.join(last.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")), "left")
        .drop("_source", "left", "last_block")
    )


def _block(key: Column) -> Column:
    return F.pmod(key, F.lit(BLOCKS))


def _rank(source: Column, epoch: Column, block: Column, seed: int) -> Column:
    """Where a block stands in an epoch of its source."""
    return F.xxhash64(F.lit(seed), source, epoch, block)


def draw(rows: DataFrame, plan: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """One row per draw of a document: ``rows`` with ``weight``, ``epoch`` and ``position``."""
    plan = broadcast_if_small(plan.withColumnRenamed("source", "_source"))
    rank, key = F.col("_rank"), F.col("_key")
    within = (F.col("epoch") < F.col("epochs")) | (rank < F.col("last_rank")) | (
        (rank == F.col("last_rank")) & (key <= F.col("last_key"))
    )
    spread = (rank / F.lit(2.0**64)) + 0.5
    # the last epoch is only begun: its blocks have the lowest ranks
    length = F.col("epochs") + F.col("last_rank") / F.lit(2.0**64) + 0.5
    return (
        rows.where("n_tokens > 0")
        .join(plan, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("epochs"))))
        .withColumn("_rank", _rank(F.col("source"), F.col("epoch"), _block(key), mixture.seed))
        .where(within)
        .withColumn("position", F.least(F.lit(1.0), (F.col("epoch") + spread) / F.greatest(length, F.lit(1e-9))))
        .drop("_source", "_rank", "_key", "epochs", "last_rank", "last_key")
    )


def mix_sources(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """The mixture of ``docs``: one row per draw, with all columns of the document and its ``n_tokens``."""
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), f"{SPACE_CLASS}+"), "")
    keyed = docs.withColumn("n_tokens", F.size(words).cast("long")).withColumn("_key", F.xxhash64("doc_id", "text"))
    slim = stored(keyed.select("source", "n_tokens", "_key"), "source-tokens")
    return draw(keyed, source_plan(slim, mixture), mixture)


def mixture_manifest(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """The draws of the mixture without the texts: which document comes when, and how often."""
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), f"{SPACE_CLASS}+"), "")
    slim = docs.select("doc_id", "source", F.size(words).cast("long").alias("n_tokens"), F.xxhash64("doc_id", "text").alias("_key"))
    slim = stored(slim, "source-tokens")
    return draw(slim, source_plan(slim, mixture), mixture)
