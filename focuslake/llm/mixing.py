"""Mix sources to target weights by hash-based sampling, using only DataFrame operations.

Every document has a deterministic sampling hash, ``draw``. A source meets its target with a number
of full passes over its documents, plus one extra copy of those whose hash is below a threshold. The
threshold is computed from word count histograms by source and hash prefix, refining only the
boundary bucket. Documents are never sorted, and large sources only need sum aggregations.

Hashes don't depend on the budget, so the mix for a smaller budget is a subset of every larger one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from focuslake.llm.steps import checkpoint_step
from focuslake.llm.words import WORD_PATTERN

_BITS_PER_LEVEL, _LEVELS = 14, 3


def _sampling_hash(id_col: str, text_col: str) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(id_col, text_col), 64 - _BITS_PER_LEVEL * _LEVELS
    )


def _join_on_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``source`` using null-safe equality."""
    renamed = right.withColumnRenamed("source", "same_source")
    return left.join(
        renamed, F.col("source").eqNullSafe(F.col("same_source")), how
    ).drop("same_source")


def measure_documents(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``draw`` and word count ``size`` (0 for null text).

    This is the only step that counts words. Other columns are ignored, and null ids are allowed.
    """
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    sampling_hash = _sampling_hash("doc_id", "text")
    return checkpoint_step(
        docs.select(
            "doc_id", "source", sampling_hash.alias("draw"), word_count.alias("size")
        )
    )


def cyclic_weights(doc_sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign weights to sources round-robin, in code point order with nulls last."""
    source_index = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    weight = F.lit([float(value) for value in weights])[source_index % len(weights)]
    return (
        doc_sizes.select("source").distinct().select("source", weight.alias("weight"))
    )


def _allocate_budgets(
    doc_sizes: DataFrame, weights: DataFrame, budgets: Sequence[float], max_repeats: int
) -> DataFrame:
    """Allocate each budget by weight, redistributing any excess over a source's capacity.

    Uses water-filling: sources saturate in order of capacity per unit weight. For each source,
    assuming all earlier ones are saturated gives a candidate allocation per unit weight for the
    rest. The maximum of these candidates is the actual fill level.
    """
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.greatest("weight", F.lit(0.0))
    capacity = F.col("source_size") * max_repeats
    budget_window = Window.partitionBy("budget")
    saturation_window = budget_window.orderBy(
        F.try_divide(capacity, weight).asc_nulls_last(), "source"
    )
    remaining_budget = (
        F.col("budget") * F.sum("source_size").over(budget_window)
        - F.sum(capacity).over(saturation_window)
        + capacity
    )
    remaining_weight = (
        F.sum(weight).over(budget_window)
        - F.sum(weight).over(saturation_window)
        + weight
    )
    fill_level = F.coalesce(F.max("level").over(budget_window), F.lit(0.0))
    return (
        _join_on_source(source_sizes, weights.select("source", "weight"), "left")
        .withColumn(
            "budget", F.explode(F.lit(sorted({float(budget) for budget in budgets})))
        )
        .withColumn(
            "level",
            F.when(weight > 0, F.try_divide(remaining_budget, remaining_weight)),
        )
        .select(
            "source",
            "budget",
            "source_size",
            F.least(capacity, fill_level * weight).alias("target"),
        )
    )


def _refine_threshold_prefix(
    doc_sizes: DataFrame, search_state: DataFrame, remaining_bits: int
) -> DataFrame:
    """Extend each ``prefix`` to the bucket where the cumulative word count reaches ``missing``."""
    histogram = (
        _join_on_source(doc_sizes, search_state)
        .filter(
            F.shiftright("draw", remaining_bits + _BITS_PER_LEVEL) == F.col("prefix")
        )
        .groupBy(
            "source",
            "budget",
            "missing",
            F.shiftright("draw", remaining_bits).alias("prefix"),
        )
        .agg(F.sum("size").alias("words"))
    )
    cumulative_words = F.sum("words").over(
        Window.partitionBy("source", "budget").orderBy("prefix")
    )
    return checkpoint_step(
        histogram.withColumn(
            "missing", F.col("missing") - cumulative_words + F.col("words")
        ).filter(F.col("missing").between(1, F.col("words")))
    )


def plan_mix(
    doc_sizes: DataFrame, weights: DataFrame, budgets: Sequence[float], max_repeats: int
) -> DataFrame:
    """Compute ``source_size``, ``target``, ``passes`` and ``threshold`` per source and budget.

    ``doc_sizes`` comes from ``measure_documents``, and ``weights`` has one ``weight`` per
    ``source``. A budget is a multiple of the total word count. Targets are capped at
    ``max_repeats`` times the source size; the excess is redistributed to the other sources by
    weight. A source with no words or without a positive weight gets a target of zero.

    Documents are never split, so a source deviates from its target by at most half the size of the
    boundary document. Rows with the same id and text have the same hash and count as one document
    for this bound. Empty input produces an empty plan.
    """
    full_passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = checkpoint_step(
        _allocate_budgets(doc_sizes, weights, budgets, max_repeats).withColumn(
            "passes", full_passes
        )
    )
    remaining_words = F.round("target").cast("long") - F.col("passes") * F.col(
        "source_size"
    )
    search_state = targets.select(
        "source", "budget", F.lit(0).alias("prefix"), remaining_words.alias("missing")
    )
    for level in reversed(range(_LEVELS)):
        search_state = _refine_threshold_prefix(
            doc_sizes,
            search_state.filter(F.col("missing") > 0),
            level * _BITS_PER_LEVEL,
        )
    include_boundary = (2 * F.col("missing") >= F.col("words")).cast("long")
    thresholds = search_state.select(
        "source", "budget", (F.col("prefix") + include_boundary).alias("threshold")
    )
    plan_cols = ("source_size", "target", "passes", "threshold")
    return checkpoint_step(
        targets.withColumn("threshold", F.lit(0))
        .unionByName(thresholds, allowMissingColumns=True)
        .groupBy("source", "budget")
        .agg(*(F.max(name).alias(name) for name in plan_cols))
    )


def count_copies(doc_sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Join each row to its source's plan, once per budget, and add its number of ``copies``."""
    copies = F.col("passes") + (F.col("draw") < F.col("threshold")).cast("long")
    return _join_on_source(doc_sizes, plan).withColumn("copies", copies)


def sample_mix(docs: DataFrame, plan: DataFrame, budget: float) -> DataFrame:
    """Return the mix for one of the plan's budgets, with one row per copy and all input columns."""
    is_below_threshold = _sampling_hash("doc.doc_id", "doc.text") < F.col(
        "plan.threshold"
    )
    copies = F.col("plan.passes").cast("int") + is_below_threshold.cast("int")
    budget_plan = plan.filter(F.col("budget") == budget).alias("plan")
    return (
        docs.alias("doc")
        .join(budget_plan, F.col("doc.source").eqNullSafe(F.col("plan.source")))
        .select(F.inline(F.array_repeat(F.struct("doc.*"), copies)))
    )
