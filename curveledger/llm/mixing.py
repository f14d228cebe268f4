"""Mix sources to target weights with entropy balancing, using only DataFrame expressions.

A document can be sampled up to ``max_copies`` times. Among all sampling distributions that meet each source's word
target in expectation, the maximum-entropy one gives every copy the odds ``exp(multiplier * size)``, with one Lagrange
multiplier per source (Hainmueller, "Entropy Balancing for Causal Effects", 2012). The multipliers minimise the convex
dual ``max_copies * sum(log(1 + exp(multiplier * size))) - multiplier * target``. Each Newton step is one distributed
aggregation. The resulting sampling rates are then rounded to integer copy counts.

Sampling rates depend on document length: an upsampled source repeats its long documents first, and a downsampled
source drops them first, because that affects the fewest documents.

Each rate is rounded using a hash of the document, and a few documents per source are corrected to offset the rounding
error. The mix is therefore defined by a sources table and a corrections table, and neither grows with the number of
documents in a source.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    exp,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from curveledger.llm.frames import (
    broadcast_if_small,
    materialize_with_count,
    materialize_with_metrics,
)
from curveledger.session import materialize

# Maps the source column to a weight expression, evaluated on a table with one row per source.
Weights = Callable[[Column], Column]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Newton's method stops when every source's expected word count is within this fraction of its target, or half a word.
_TOLERANCE = 1e-5
_MAX_ITERATIONS = 100

# Each source's rounding error is offset using a pool of documents: about this many sampled uniformly, plus as many
# sampled in proportion to word count.
ROUNDING_POOL_SIZE = 1024


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Assign weights by source name. The key None matches documents with a null source."""

    def get_weight(source: Column) -> Column:
        cases = [
            when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return coalesce(*cases, lit(float(default)))

    return get_weight


def cyclic_weights(cycle: Sequence[float]) -> Weights:
    """Assign weights round-robin to sources sorted in code point order, with the null source last."""

    def get_weight(source: Column) -> Column:
        index = row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return array(*[lit(float(weight)) for weight in cycle])[index % len(cycle)]

    return get_weight


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times to sample each row of ``documents`` (``doc_id``, ``source``, ``text``).

    A budget of ``budget_share`` times the corpus word count is split across sources by weight. Each ``target`` is
    capped at ``max_copies`` times its ``source_size``, and the excess is redistributed to the other sources by weight.
    Each output row has its word count (``size``), its expected copy count (``rate``), its integer copy count
    (``copies``, which differs from ``rate`` by less than one) and the total words in those copies (``taken``).

    A null source is treated as a separate source. Zero-weight sources and null or empty texts get no copies. IDs may
    be null or duplicated; rows equal in all three columns get the same copy count. Ties are broken by a seeded hash,
    so results are deterministic. Other columns are ignored, and empty input produces an empty plan.
    """
    solution = _solve_mix(documents, weights, budget_share, max_copies, seed)
    sampled_words = (col("copies") * col("size")).alias("taken")
    columns = [
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    ]
    return _replicate_rows(
        solution.with_copies(solution.distinct_rows), col("repeats")
    ).select(*columns)


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row of ``documents`` according to ``plan_mix``, preserving all columns, including ``doc_id``.

    Texts are replicated within their input partitions. They are shuffled only if the sources or corrections table is
    too large to broadcast.
    """
    solution = _solve_mix(documents, weights, budget_share, max_copies, seed)
    sampled_df = solution.with_copies(
        _add_document_sizes(documents, struct("*").alias("row"))
    ).filter("copies > 0")
    return _replicate_rows(sampled_df, col("copies")).select("row.*")


class _MixSolution(NamedTuple):
    """Deduplicated rows with ``size`` and ``repeats``, and a transform adding ``rate`` and ``copies`` to sized rows."""

    distinct_rows: DataFrame
    with_copies: Callable[[DataFrame], DataFrame]


def _add_document_sizes(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    content_hash = xxhash64(col("source").isNull(), "source", "text")
    word_count = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast(
        "bigint"
    )
    return documents.select(
        "doc_id",
        "source",
        content_hash.alias("content"),
        word_count.alias("size"),
        *extra_cols,
    )


def _replicate_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    """Repeat each row ``num_copies`` times (must be at least 1). A two-stage explode keeps the arrays small."""
    chunk_size = 1 << 16
    chunks_df = df.withColumn(
        "first", explode(sequence(lit(1), num_copies, lit(chunk_size)))
    )
    copy_indices = sequence("first", least(col("first") + chunk_size - 1, num_copies))
    return chunks_df.withColumn("copy", explode(copy_indices)).drop("first", "copy")


def _solve_mix(
    documents: DataFrame,
    weights: Weights,
    budget_share: float,
    max_copies: int,
    seed: int,
) -> _MixSolution:
    if budget_share < 0 or max_copies < 1:
        raise ValueError(
            "The budget cannot be negative, and a document must be allowed one copy."
        )
    sizes_df = _add_document_sizes(documents)
    sizes_df = materialize(
        sizes_df.groupBy(*sizes_df.columns).agg(count(lit(1)).alias("repeats")),
        "mix-sizes",
    )
    histogram = materialize(
        sizes_df.groupBy("source", "size").agg(F.sum("repeats").alias("rows")),
        "mix-histogram",
    )

    sources = histogram.groupBy("source").agg(
        F.sum(col("rows") * col("size")).alias("source_size"),
        F.sum("rows").alias("source_rows"),
    )
    sources = sources.withColumn("weight", weights(col("source")))
    sources, source_count = materialize_with_count(
        _allocate_source_targets(sources, budget_share, max_copies), "mix-targets"
    )
    sources = _fit_multipliers(sources, source_count, histogram, max_copies)

    def sample_copies(df: DataFrame) -> DataFrame:
        rates_df = _join_sources(df, sources, source_count).withColumns(
            {
                "rate": max_copies * _sampling_probability(max_copies),
                "draw": xxhash64("doc_id", "content", lit(seed)),
            }
        )
        return rates_df.withColumn(
            "copies",
            floor("rate")
            + (_hash_to_uniform(col("draw")) < col("rate") % 1).cast("int"),
        )

    corrections_df = broadcast_if_small(
        *materialize_with_count(
            _compute_rounding_corrections(sample_copies(sizes_df)), "mix-corrections"
        )
    )

    def with_copies(df: DataFrame) -> DataFrame:
        corrected_df = sample_copies(df).join(
            corrections_df, ["content", "draw"], "left"
        )
        return corrected_df.withColumn("copies", coalesce("corrected", "copies"))

    return _MixSolution(sizes_df, with_copies)


def _join_sources(df: DataFrame, sources: DataFrame, source_count: int) -> DataFrame:
    lookup_df = broadcast_if_small(
        sources.withColumnRenamed("source", "name"), source_count
    )
    return df.join(lookup_df, col("source").eqNullSafe(col("name"))).drop("name")


def _allocate_source_targets(
    sources: DataFrame, budget_share: float, max_copies: int
) -> DataFrame:
    """Allocate the word budget with the water-filling algorithm, given one row per source.

    Sources saturate in order of their capacity-to-weight ratio. Each source gives a candidate level: the remaining
    budget per unit of remaining weight, assuming all earlier sources are saturated. The final level is the maximum.
    """
    weight = greatest(col("weight"), lit(0.0))
    capacity = when(weight > 0, col("source_size") * max_copies).otherwise(0)
    saturation_level = try_divide(capacity, weight)
    asc_window = Window.orderBy(saturation_level, "source")
    desc_window = Window.orderBy(saturation_level.desc(), desc("source"))
    full_window = asc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    budget = F.sum("source_size").over(full_window) * float(budget_share)
    allocated = coalesce(
        F.sum(capacity).over(asc_window.rowsBetween(Window.unboundedPreceding, -1)),
        lit(0),
    )
    # Use a running sum in reverse order, because Spark recomputes an unbounded-following frame for every row.
    remaining_weight = F.sum(weight).over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    levels_df = sources.withColumn(
        "level", coalesce(try_divide(budget - allocated, remaining_weight), lit(0.0))
    )
    target = least(capacity.cast("double"), weight * F.max("level").over(full_window))
    return levels_df.select(
        "source", "source_size", "source_rows", target.alias("target")
    )


def _sampling_probability(max_copies: int) -> Column:
    """Return the probability of sampling one copy of a document. Zero and saturated targets need no multiplier."""
    return (
        when((col("size") == 0) | (col("target") <= 0), 0.0)
        .when(col("target") >= col("source_size") * max_copies, 1.0)
        .otherwise(1 / (1 + exp(-col("multiplier") * col("size"))))
    )


def _fit_multipliers(
    sources: DataFrame, source_count: int, histogram: DataFrame, max_copies: int
) -> DataFrame:
    """Fit the multipliers of all sources at once by minimising the dual with Newton's method.

    The curvature peaks at 0 and decreases on both sides, so steps from 0 never overshoot and need no line search.
    """
    columns = sources.columns
    probability = _sampling_probability(max_copies)
    max_words = col("rows") * col("size").cast("double") * max_copies
    is_unconverged = F.abs("gradient") > greatest(col("target") * _TOLERANCE, lit(0.5))
    next_multiplier = col("multiplier") - when(
        is_unconverged, col("gradient") / col("curvature")
    ).otherwise(0.0)
    sources = sources.withColumn("multiplier", lit(0.0))
    for _ in range(_MAX_ITERATIONS):
        derivatives_df = (
            _join_sources(histogram, sources, source_count)
            .groupBy(*columns, "multiplier")
            .agg(
                (F.sum(max_words * probability) - col("target")).alias("gradient"),
                F.sum(max_words * col("size") * probability * (1 - probability)).alias(
                    "curvature"
                ),
            )
        )
        derivatives_df, metrics = materialize_with_metrics(
            derivatives_df, "mix-newton", open=count_if(is_unconverged)
        )
        # Round to single precision to mask differences in summation order and keep reruns deterministic.
        sources = derivatives_df.select(
            *columns, next_multiplier.cast("float").cast("double").alias("multiplier")
        )
        if not metrics["open"]:
            return sources
    raise RuntimeError(
        f"The source multipliers did not converge in {_MAX_ITERATIONS} Newton steps."
    )


def _hash_to_uniform(hash_col: Column) -> Column:
    """Map a 64-bit hash to a uniform value in [0, 1)."""
    return shiftrightunsigned(hash_col, 11) / float(1 << 53)


def _compute_rounding_corrections(sampled_df: DataFrame) -> DataFrame:
    """Return the ``corrected`` copy counts of documents whose rounding is flipped to meet their source's target.

    Each source's rounding pool is re-rounded by error diffusion, from the largest document to the smallest. The pool
    size is bounded regardless of source size. It includes all of a small source and every document that makes up a
    significant share of a large one, so hash-based rounding of the remaining documents adds little error.
    """
    word_count = col("size") * col("repeats")
    fraction = col("rate") % 1
    uniform_draw = _hash_to_uniform(xxhash64("draw"))
    is_sampled = (uniform_draw * col("source_rows") < ROUNDING_POOL_SIZE) | (
        uniform_draw * col("source_size") < ROUNDING_POOL_SIZE * word_count
    )
    in_pool = (fraction > 0) & is_sampled
    member = struct(
        word_count.alias("words"),
        "draw",
        "content",
        (fraction * word_count).alias("expected"),
        "rate",
        "copies",
    )
    pools_df = sampled_df.groupBy("source", "target").agg(
        sort_array(collect_list(when(in_pool, member)), asc=False).alias("members"),
        F.sum(when(in_pool, word_count)).alias("most"),
        F.sum(when(in_pool, floor("rate")).otherwise(col("copies")) * word_count).alias(
            "settled"
        ),
    )
    initial_state = struct(
        (col("target") - col("settled")).alias("missing"),
        "most",
        aggregate("members.expected", lit(0.0), lambda acc, x: acc + x).alias(
            "expected"
        ),
        array().cast("array<int>").alias("extras"),
    )
    rounded_df = pools_df.select(
        "members",
        aggregate("members", initial_state, _round_next_document)["extras"].alias(
            "extra"
        ),
    )
    members_df = rounded_df.select(inline(arrays_zip("members", "extra"))).select(
        "members.*", "extra"
    )
    members_df = members_df.withColumn("corrected", floor("rate") + col("extra"))
    return members_df.filter("corrected != copies").select(
        "content", "draw", "corrected"
    )


def _round_next_document(lot: Column, document: Column) -> Column:
    """Round the next document in the pool and return the updated accumulator ``lot``.

    ``missing`` is the word count that the unrounded documents must still contribute. The documents after this one can
    contribute between 0 and ``most`` words, with an expected value of ``expected``. Choose the rounding direction
    that leaves the shortfall closest to that range, breaking ties by distance from the expected value.
    """
    max_remaining = lot["most"] - document["words"]
    expected_remaining = lot["expected"] - document["expected"]

    def compute_errors(shortfall: Column) -> Column:
        return array(
            greatest(-shortfall, shortfall - max_remaining, lit(0.0)),
            F.abs(shortfall - expected_remaining),
        )

    round_up = (
        compute_errors(lot["missing"] - document["words"])
        <= compute_errors(lot["missing"])
    ).cast("int")
    return struct(
        (lot["missing"] - round_up * document["words"]).alias("missing"),
        max_remaining.alias("most"),
        expected_remaining.alias("expected"),
        array_append(lot["extras"], round_up).alias("extras"),
    )
