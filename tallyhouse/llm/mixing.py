"""Mix sources to target weights by Poisson resampling, using only built-in Spark expressions."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    create_map,
    exp,
    explode,
    expr,
    floor,
    least,
    lit,
    log,
    octet_length,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.llm.corpus import unwrap, wrap
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.wide_rows import compute_once

# Copies are generated in chunks of this size. If any rate exceeds it, the chunks are repartitioned first to avoid skew.
_CHUNK_SIZE = 64


@dataclass(frozen=True)
class Mixture:
    """Each source's target share of the output text, and the total output size.

    ``weights`` need not sum to one. Each unlisted source gets ``other_weight``, and rows with a null source count as
    one such source. ``epochs`` is the expected amount of output text, as a multiple of the input.
    """

    weights: Mapping[str, float] = field(default_factory=dict)
    other_weight: float = 1.0
    epochs: float = 1.0
    seed: int = 0

    def __post_init__(self):
        if not all(
            0 <= value < math.inf
            for value in (*self.weights.values(), self.other_weight, self.epochs)
        ):
            raise ValueError("Weights and epochs must be finite and not negative")


def compute_sampling_rates(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return one row per ``source`` with its ``n_bytes`` of text, ``target_share`` and required sampling ``rate``.

    If a source is missing or has only null and empty texts, its share is redistributed among the others.
    """
    n_bytes = F.sum(coalesce(octet_length(col("text").cast("string")), lit(0))).alias(
        "n_bytes"
    )
    weights = create_map(
        *[
            lit(item)
            for name, weight in mixture.weights.items()
            for item in (name, float(weight))
        ]
    )
    weight = coalesce(
        weights.cast("map<string, double>")[col("source")],
        lit(float(mixture.other_weight)),
    )
    sizes = docs.groupBy(col("source").cast("string").alias("source")).agg(n_bytes)
    sources = materialize(
        sizes.withColumn("weight", when(col("n_bytes") > 0, weight).otherwise(0.0)),
        "sources",
    )

    total_bytes, total_weight = sources.agg(F.sum("n_bytes"), F.sum("weight")).first()
    share = col("weight") / (total_weight or 1.0)
    rate = coalesce(
        try_divide(share * (mixture.epochs * (total_bytes or 0)), col("n_bytes")),
        lit(0.0),
    )
    return sources.select(
        "source", "n_bytes", share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(docs: DataFrame, mixture: Mixture, annotate: bool = False) -> DataFrame:
    """Replicate each row by a Poisson-distributed count whose mean is its source's rate, and shuffle the copies.

    Counts and order are deterministic in the seed, id and text, so they are stable across executor loss and
    repartitioning. Rows with the same id and text get the same count. With ``annotate``, the output also includes
    ``copy_no`` (1-based) and the source's ``target_share`` and ``rate``.
    """
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rates = compute_sampling_rates(docs, mixture)
    with_rate = wrap(docs, col("source").cast("string").alias("origin")).join(
        rates, expr("origin <=> source")
    )
    with_hash = compute_once(
        with_rate, "draw", xxhash64(lit(mixture.seed), "doc_id", "text")
    )
    with_count = compute_once(
        with_hash,
        "copies",
        poisson_quantile(_hash_to_uniform(col("draw")), col("rate")),
    )

    chunk_starts = sequence(lit(1), col("copies"), lit(_CHUNK_SIZE))
    chunks = with_count.where("copies > 0").withColumn(
        "first_copy", explode(chunk_starts)
    )
    if not rates.where(col("rate") > _CHUNK_SIZE).isEmpty():
        chunks = chunks.repartition(n_partitions, "draw", "first_copy")
    last_copy = least(col("first_copy") + (_CHUNK_SIZE - 1), col("copies"))
    copies = chunks.withColumn("copy_no", explode(sequence("first_copy", last_copy)))

    # The keys are uniform, so equal-width range partitions give a global sort without an extra sampling pass.
    keyed = copies.withColumn("key", _hash_to_uniform(xxhash64("draw", "copy_no")))
    partitioned = keyed.repartitionById(
        n_partitions, (col("key") * n_partitions).cast("int")
    )
    extra_cols = {
        name: col(name) for name in ("copy_no", "target_share", "rate") if annotate
    }
    return unwrap(partitioned.sortWithinPartitions("key"), docs, **extra_cols)


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count whose cumulative Poisson probability exceeds ``probability``.

    The sum starts nine standard deviations below the mean, since earlier terms are lost to rounding and
    ``exp(-mean)`` itself underflows for a mean above 745.
    """
    margin = 9 * sqrt(mean) + 20
    lower = when(mean - margin >= 20, floor(mean - margin)).otherwise(0)
    log_term = (
        when(
            lower > 0, lower * log(mean) - _log_factorial(lower.cast("double"))
        ).otherwise(0.0)
        - mean
    )

    def make_state(term: Column, total: Column, count: Column) -> Column:
        return struct(term.alias("term"), total.alias("total"), count.alias("count"))

    def add_term(acc: Column, count: Column) -> Column:
        term = acc["term"] * mean / count
        return when(acc["total"] > probability, acc).otherwise(
            make_state(term, acc["total"] + term, count)
        )

    initial_state = make_state(exp(log_term), exp(log_term), lower)
    return aggregate(sequence(lower + 1, ceil(mean + margin)), initial_state, add_term)[
        "count"
    ]


def _log_factorial(n: Column) -> Column:
    """Approximate ``log(n!)`` with Stirling's series, accurate to nine decimal places for ``n >= 20``."""
    return n * log(n) - n + log(2 * math.pi * n) / 2 + 1 / (12 * n) - 1 / (360 * n**3)


def _hash_to_uniform(hash_col: Column) -> Column:
    return shiftrightunsigned(hash_col, 11) / float(2**53)
