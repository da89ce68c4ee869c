"""Resampling of sources to target mixture weights by entropy balancing, using only DataFrame operations.

Among all document sampling rates that give each source its target word count, entropy balancing (Hainmueller, Political
Analysis 2012) picks those closest in relative entropy to sampling every document once. The rates are
``min(max_copies, exp(tilt * size))``, with one ``tilt`` per source from the convex dual. A downsampled source therefore
drops its long documents first and an upsampled source repeats them first, which affects the fewest documents.

The dual is separable by source, so a single aggregation performs a Newton step for any number of sources.
Per-source state stays in DataFrames, and only scalars are collected to the driver. Texts are scanned twice, and are
shuffled only if the source table is too large to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    nvl,
    sqrt,
    struct,
    when,
)

from sparkmine.functions.reuse import with_pushdown_barrier
from sparkmine.llm.frames import attach, fields, store, hash_uniform
from sparkmine.llm.words import text_or_empty, split_words
from sparkmine.operators.joins import (
    broadcast_if_small,
    materialize_lookup_table,
    total_bytes,
)
from sparkmine.operators.ordering import number_rows
from sparkmine.workspace import materialize, measure

MAX_NEWTON_STEPS = 60
RELATIVE_TOLERANCE = 1e-4


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    ranked = number_rows(
        docs.select("source").distinct(),
        [col("source").asc_nulls_last()],
        "rank",
        start=0,
    )
    weight = lit([float(value) for value in cycle])[
        (col("rank") % len(cycle)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Add ``size`` (in words), ``source_size``, ``target``, ``rate`` and an integer ``copies`` column to ``docs``.

    ``weights`` has one non-negative ``weight`` per ``source``. Null is treated as a regular source, and unlisted
    sources have weight 0. A total of ``budget`` times the corpus word count is allocated by weight. Each target is
    capped at ``max_copies`` times its source's size, and the excess is redistributed to the other sources.

    ``copies`` is the document's rate rounded up or down so that each source is within half a document of its target.
    Rows with the same id and text are rounded together as one document. Documents with no words get zero copies.
    """
    if budget < 0 or max_copies < 1:
        raise ValueError(
            "The budget must not be negative, and max_copies must be at least 1"
        )
    size = with_pushdown_barrier(F.size(split_words(text_or_empty())).cast("bigint"))
    draw = hash_uniform(lit(seed), col("doc_id"), text_or_empty())
    doc_sizes = store(
        docs.select("source", size.alias("size"), draw.alias("draw")), "document-sizes"
    )
    histogram = materialize(doc_sizes.groupBy("source", "size").count())
    sources = _solve_tilts(
        histogram, _compute_targets(histogram, weights, budget, max_copies), max_copies
    )
    plan = attach(
        sources,
        _compute_cutoffs(doc_sizes, sources, max_copies),
        _source_join_key(),
        fields("cutoff"),
    )

    def build_plan_columns(source: Column) -> dict[str, Column]:
        rate = _sampling_rate(source, max_copies)
        rounds_up = coalesce(
            (rate % 1 > 0) & (_pareto_rank(source, rate, draw) <= source["cutoff"]),
            lit(False),
        )
        copies = floor(rate).cast("int") + rounds_up.cast("int")
        return {
            "source_size": source["source_size"],
            "target": source["target"],
            "rate": rate,
            "copies": copies,
        }

    return attach(
        docs.withColumn("size", size),
        materialize_lookup_table(plan),
        _source_join_key(),
        build_plan_columns,
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Resample ``docs``, emitting each row unchanged once per copy assigned by ``plan_mix``."""
    rows = docs.select(struct("*").alias("row"), "doc_id", "text", "source")
    planned = plan_mix(rows, weights, budget, max_copies, seed)
    return planned.select("row", explode(array_repeat(lit(0), "copies"))).select(
        "row.*"
    )


def _source_join_key() -> dict[str, Column]:
    return {"source": col("source")}


def _sampling_rate(source: Column, max_copies: int) -> Column:
    tilted_rate = least(exp(source["tilt"] * col("size")), lit(float(max_copies)))
    is_capped = source["target"] >= max_copies * source["source_size"]
    return (
        when((col("size") == 0) | (source["target"] == 0), 0.0)
        .when(is_capped, max_copies)
        .otherwise(tilted_rate)
    )


def _compute_targets(
    histogram: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute each source's ``target`` by water-filling: raise the words per unit weight until no new source is capped."""
    sources = histogram.groupBy("source").agg(
        expr("sum(size * count) AS source_size"),
        F.sum("count").alias("docs"),
        F.max("size").alias("longest"),
    )
    weighted = attach(
        sources,
        weights,
        _source_join_key(),
        lambda match: {"weight": nvl(match["weight"], lit(0.0))},
    )
    sources, metrics = measure(
        weighted, words=expr("nvl(sum(source_size), 0)"), lightest=F.min("weight")
    )
    if (metrics["lightest"] or 0) < 0:
        raise ValueError("Weights must not be negative")

    cap = col("source_size") * max_copies
    weight = col("weight")
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap <= words_per_weight * weight
        num_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(cap.cast("double"), words_per_weight * weight)
            ).drop("weight")
        words_per_weight = (budget * metrics["words"] - capped_words) / uncapped_weight
        prev_num_capped = num_capped


def _solve_tilts(
    histogram: DataFrame, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Solve for each source's ``tilt`` and add the word ``shortfall`` that remains when all its rates are rounded down.

    The dual's gradient is the expected word count minus the target, and ``curvature`` is its second derivative. Newton
    steps use the log of the expected word count, which is nearly linear in the tilt. A step that would leave the
    bracket from ``low`` to ``high`` falls back to bisection, so the rate caps cannot make the iteration cycle.
    """
    log_ratio = expr("nvl(ln(try_divide(target, source_size)), 0)")
    initial_tilt = log_ratio / greatest("longest", lit(1))
    bracket = {
        "low": least(initial_tilt, log_ratio),
        "high": greatest(initial_tilt, log_ratio),
        "tilt": initial_tilt,
    }
    sources = materialize_lookup_table(targets.withColumns(bracket))
    state_columns = sources.columns

    is_converged = expr(f"abs(expected - target) <= {RELATIVE_TOLERANCE} * target")
    next_bracket = {
        "low": expr("if(expected < target, tilt, low)"),
        "high": expr("if(expected > target, tilt, high)"),
    }
    newton = expr(
        "tilt + ln(try_divide(target, expected)) * try_divide(expected, curvature)"
    )
    bisection = expr("sign(high) * sqrt(low * high)")
    next_tilt = when((col("low") < newton) & (newton < col("high")), newton).otherwise(
        bisection
    )
    for _ in range(MAX_NEWTON_STEPS):
        rates = attach(
            histogram,
            sources,
            _source_join_key(),
            lambda state: {"old": state, "rate": _sampling_rate(state, max_copies)},
        )
        sums = rates.groupBy("old").agg(
            expr("sum(count * size * rate) AS expected"),
            expr(
                f"sum(if(rate < {max_copies}, rate * count * size * size, 0)) AS curvature"
            ),
            expr("sum(count * size * floor(rate)) AS certain"),
        )
        updated = (
            sums.selectExpr(
                "old.*", "expected", "curvature", "old.target - certain AS shortfall"
            )
            .withColumns(next_bracket)
            .withColumns(
                {
                    "tilt": when(is_converged, col("tilt")).otherwise(next_tilt),
                    "solved": is_converged,
                }
            )
        )
        updated, metrics = measure(
            updated, unsolved=count_if(~col("solved")), bytes=total_bytes(updated)
        )
        if not metrics["unsolved"]:
            return updated.select(
                "source", "source_size", "docs", "target", "tilt", "shortfall"
            )
        sources = broadcast_if_small(updated.select(*state_columns), metrics["bytes"])
    raise ArithmeticError(
        f"{metrics['unsolved']} sources miss their targets after {MAX_NEWTON_STEPS} Newton steps"
    )


def _pareto_rank(source: Column, rate: Column, draw: Column) -> Column:
    """Return the sort key for rounding up documents within a source, as a coarse ``bin`` and an exact ``rank``.

    Uses Pareto order sampling (Rosén, 1997): the probability of a rank below 0.5 equals the rate's fractional part.
    """
    odds_numerator = draw * (1 - rate % 1)
    odds_denominator = (1 - draw) * (rate % 1)
    rank = odds_numerator / (odds_numerator + odds_denominator)
    return struct(floor(rank * sqrt(source["docs"])).alias("bin"), rank.alias("rank"))


def _compute_cutoffs(
    doc_sizes: DataFrame, sources: DataFrame, max_copies: int
) -> DataFrame:
    """Find the highest Pareto rank to round up in each source, chosen to best match the source's shortfall.

    Cumulative sums run first over the bins, then within the bin where the shortfall is reached. For a source with
    ``n`` documents, each window partition holds about ``sqrt(n)`` rows.
    """

    def build_rank_columns(source: Column) -> dict[str, Column]:
        rate = _sampling_rate(source, max_copies)
        return {
            "rate": rate,
            "turn": _pareto_rank(source, rate, col("draw")),
            "shortfall": source["shortfall"],
        }

    def remaining_shortfall(order_col: str) -> Column:
        return (
            col("shortfall")
            - F.sum("size").over(Window.partitionBy("source").orderBy(order_col))
            + col("size")
        )

    ranked = (
        attach(
            doc_sizes,
            materialize_lookup_table(sources),
            _source_join_key(),
            build_rank_columns,
        )
        .filter("rate % 1 > 0")
        .select("*", "turn.*")
    )
    last_bins = (
        ranked.groupBy("source", "shortfall", "bin")
        .agg(F.sum("size").alias("size"))
        .withColumn("shortfall", remaining_shortfall("bin"))
        .filter("shortfall > 0")
        .groupBy("source")
        .agg(F.max("bin").alias("last_bin"), F.min("shortfall").alias("shortfall"))
    )
    return (
        attach(
            ranked,
            materialize_lookup_table(last_bins),
            _source_join_key(),
            fields("last_bin", "shortfall"),
        )
        .filter("bin = last_bin")
        .groupBy("source", "shortfall", "bin", "rank")
        .agg(F.sum("size").alias("size"))
        .withColumn("shortfall", remaining_shortfall("rank"))
        .groupBy("source")
        .agg(
            expr(
                "max(struct(bin, if(2 * shortfall >= size, rank, -1) AS rank)) AS cutoff"
            )
        )
    )
