"""Temperature-based sampling of data sources.

A source's weight is its share of the tokens raised to an exponent, then normalised. An exponent of
1 keeps the original distribution and 0 weights all sources equally. The exponent is lowered until
the mix reaches the target entropy, or until the smallest source would exceed the epoch limit.

Each source then fills its token quota epoch by epoch. Its documents are hashed into fixed blocks,
the block order is reshuffled every epoch, and the last epoch is truncated at the quota.
"""

import math
from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.llm.documents import DOC_KEY, key_columns, join_results, words
from jobtide.operators.frames import null_safe_join
from jobtide.operators.scans import with_running_aggregates, sum_before
from jobtide.sources.storage import materialize, scratch_tables

_BISECTIONS_PER_PASS = 5
_PASSES = 5


@dataclass(frozen=True)
class MixTarget:
    """Target entropy, epoch limit and token budget for a source mix.

    ``entropy`` is the entropy of the source weights as a fraction of the maximum for that number
    of sources. No source is read more than ``max_epochs`` times. ``token_budget`` defaults to the
    total token count of the corpus.
    """

    entropy: float = 0.95
    max_epochs: float = 2.0
    token_budget: int | None = None

    def __post_init__(self):
        if (
            not 0 <= self.entropy <= 1
            or self.max_epochs <= 0
            or (self.token_budget or 0) < 0
        ):
            raise ValueError(
                "entropy must lie in [0, 1]; epochs and budget must be positive"
            )


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    source_col: str = "source",
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample the sources and return one row per selected document and zero-based ``epoch``.

    Also adds ``n_tokens`` (the word count by default), ``source_weight`` and ``mix_position`` in
    [0, 1). Sorting by position interleaves the sources in proportion to their weights. Each source
    meets its token quota to within half a document.

    Null is treated as a separate source. Documents without tokens are dropped. Duplicate rows each
    count toward the quota and are sampled together. IDs may be null.

    Long texts are not truncated, other columns are preserved unless an output column has the same
    name, and empty input returns no rows.
    """
    tokens = F.zeroifnull(F.size(words()) if tokens is None else tokens).cast("long")
    key_exprs = {**key_columns(), "source": F.col(source_col)}
    doc_sizes = docs.select(
        *[expr.alias(name) for name, expr in key_exprs.items()], tokens.alias("size")
    )
    with scratch_tables(docs.sparkSession) as store:
        token_aggs = [F.sum("size").alias("tokens"), F.max("size").alias("n_tokens")]
        doc_tokens = store(doc_sizes.groupBy(*key_exprs).agg(*token_aggs)).filter(
            "tokens > 0"
        )
        # Use sqrt(n) blocks so that block count and block size stay small for the largest source.
        num_blocks = F.ceil(F.sqrt(F.count("*"))).alias("blocks")
        sources = store(
            doc_tokens.groupBy("source").agg(
                F.sum("tokens").alias("source_tokens"), num_blocks
            )
        )
        sampled = _sample_documents(
            null_safe_join(doc_tokens, source_weights(sources, target), ["source"]),
            seed,
        )
        return join_results(docs, materialize(sampled), key_exprs, "inner")


def source_weights(sources: DataFrame, target: MixTarget) -> DataFrame:
    """Add ``source_weight`` and a token ``quota`` per source. ``source_tokens`` must be positive.

    Raises ``ValueError`` if even the original mix cannot fill the budget within ``max_epochs``.
    """
    source_tokens = F.col("source_tokens")
    num_sources, total_tokens, min_tokens = sources.agg(
        F.count("*"), F.sum(source_tokens), F.min(source_tokens)
    ).first()
    if not num_sources:
        return sources.withColumns({"source_weight": F.lit(0.0), "quota": F.lit(0.0)})
    budget = total_tokens if target.token_budget is None else target.token_budget
    if budget > target.max_epochs * total_tokens:
        raise ValueError(
            f"{total_tokens} tokens cannot fill {budget} in {target.max_epochs} epochs"
        )

    def meets_constraints(point) -> bool:
        entropy = math.log(point.mass) - point.exponent * point.log_mass / point.mass
        required_epochs = (
            budget
            * (min_tokens / total_tokens) ** point.exponent
            / point.mass
            / min_tokens
        )
        return (
            entropy <= target.entropy * math.log(num_sources)
            and required_epochs <= target.max_epochs
        )

    low, high = 0.0, 1.0
    for _ in range(_PASSES):
        points = _evaluate_bisection_midpoints(
            sources, source_tokens / total_tokens, low, high
        )
        index = bisect_left(points, True, 1, len(points) - 1, key=meets_constraints)
        low = points[index - 1].exponent
        high = points[index].exponent
        mass = points[index].mass
    weight = F.pow(source_tokens / total_tokens, high) / mass
    return sources.withColumns({"source_weight": weight, "quota": weight * budget})


def _evaluate_bisection_midpoints(
    sources: DataFrame, share: Column, low: float, high: float
) -> list:
    """Compute the weight sums in one pass for every exponent the next bisections can reach."""
    num_steps = 2**_BISECTIONS_PER_PASS
    step = F.explode(F.sequence(F.lit(0), F.lit(num_steps))).alias("step")
    exponent = low + (high - low) * F.col("step") / num_steps
    raw_weight = F.pow("share", exponent)
    by_exponent = sources.select(share.alias("share"), step).groupBy(
        exponent.alias("exponent")
    )
    mass_aggs = [
        F.sum(raw_weight).alias("mass"),
        F.sum(raw_weight * F.log("share")).alias("log_mass"),
    ]
    return sorted(by_exponent.agg(*mass_aggs).collect())


def _sample_documents(doc_tokens: DataFrame, seed: int) -> DataFrame:
    last_epoch = F.floor(F.col("quota") / F.col("source_tokens")).cast("int")
    doc_hash = F.xxhash64(F.lit(seed), *DOC_KEY)
    candidates = doc_tokens.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), last_epoch))
    )
    candidates = candidates.withColumn(
        "order", F.struct(F.xxhash64(doc_hash, "epoch"), *DOC_KEY)
    )
    block_order = F.xxhash64(F.lit(seed), "source", "epoch", F.pmod(doc_hash, "blocks"))
    preceding_tokens = sum_before(F.col("tokens"))
    ordered = with_running_aggregates(
        candidates, ["source", "epoch"], "order", block_order, before=preceding_tokens
    )
    midpoint = (
        F.col("epoch") * F.col("source_tokens") + F.col("before") + F.col("tokens") / 2
    )
    position = (midpoint / F.col("quota")).alias("mix_position")
    sampled = ordered.filter(midpoint < F.col("quota"))
    return sampled.select(
        *DOC_KEY, "source", "epoch", "n_tokens", "source_weight", position
    )
