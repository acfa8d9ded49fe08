"""Mix sources into a single training order whose proportions vary over the course of training.

A source's ``weight`` sets how many words it contributes, and its ``schedule`` sets when.
Integrating the schedule gives the source's cumulative word demand over time. Inverting the integral
at a document's offset in its shuffled source gives its scheduled time, and a range sort on that
time gives the order. Only sizes and keys are sorted, in balanced partitions regardless of skew.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, xxhash64

from covermart.llm.documents import (
    WORDS,
    document_key,
    with_document_key,
    let,
    read_table,
)
from covermart.llm.passes import checkpoint
from covermart.operators.joins import lookup_join
from covermart.operators.ordering import add_running_columns

# Wrap the source in a struct to get a null-safe grouping and join key.
_ORIGIN = "struct(source) AS origin"


@dataclass(frozen=True)
class MixPlan:
    """The result of ``plan_mix``.

    Attributes:
        documents: One row per document: ``key``, ``size``, ``source_size``, the source's word
            ``target``, ``origin`` (its source) and ``turn`` (its position within that source).
        order: One row per sampled occurrence: ``key``, ``origin``, ``turn``, ``size``, ``epoch``,
            ``moment`` (scheduled time, 0 to 1), 1-based ``position`` and ``first_word`` offset.
    """

    documents: DataFrame
    order: DataFrame


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan how many times and where each document appears in the training order.

    Args:
        docs: Documents with ``doc_id``, ``text`` and ``source``. Size is measured in words.
        weights: One row per ``source`` with its ``weight`` and ``schedule``: two or more
            non-negative sampling rates, not all 0, evenly spaced from start to end of training.
        budget: The number of words to sample, as a fraction of the corpus.
        max_epochs: Caps each source's contribution at this multiple of its size. Any shortfall is
            redistributed among the other sources by weight.

    Documents are never split, so each source is within half a document of its target. Null is a
    valid source, and sources without a positive weight are excluded. Null or empty texts have size
    0 and are never sampled. Duplicate rows and rows with null IDs count as separate documents. Ties
    in scheduled time are broken by source, and the result is deterministic. Empty input produces
    an empty plan.
    """
    doc_sizes = checkpoint(
        docs.selectExpr(
            document_key("source"), _ORIGIN, f"bigint(size({WORDS})) AS size"
        )
    )
    hashed_docs = doc_sizes.withColumn("draw", xxhash64(lit(seed), "key"))
    ranked_docs = add_running_columns(
        hashed_docs, "origin", ["draw", "key"], ["size"]
    ).selectExpr(
        "key", "origin", "size", "position AS turn", "running_size - size / 2 AS middle"
    )
    targets = _allocate_word_targets(doc_sizes, weights, budget, max_epochs)
    documents = checkpoint(
        lookup_join(ranked_docs, targets, ["origin"], like=doc_sizes)
    )
    samples = (
        documents.filter("size > 0")
        .withColumn("epoch", expr(f"explode(sequence(0, {max_epochs - 1}))"))
        .withColumn("demand", expr("epoch * source_size + middle"))
        .filter("demand < target")
        .selectExpr(
            "key",
            "origin",
            "turn",
            "size",
            "epoch",
            f"{_schedule_time_sql()} AS moment",
        )
    )
    order = add_running_columns(
        samples, None, ["moment", "origin", "epoch", "turn"], ["size"]
    )
    return MixPlan(
        documents.drop("middle", "schedule"),
        order.selectExpr(
            *samples.columns, "position", "running_size - size AS first_word"
        ),
    )


def apply_mix(docs: DataFrame, mix: MixPlan) -> DataFrame:
    """Return the sampled rows of ``docs``, one per occurrence, range-sorted into training order.

    Input rows are deduplicated on ``doc_id``, ``text`` and ``source``, keeping an arbitrary one.
    """
    samples = checkpoint(mix.order.select("key", "position"))
    distinct_docs = with_document_key(docs, "source").dropDuplicates(["key"])
    return (
        lookup_join(samples, distinct_docs, ["key"], "inner")
        .orderBy("position")
        .select("doc.*")
    )


def rotating_weights(docs: DataFrame) -> DataFrame:
    """Weight sources 1, 2, 3, 1, ... by name, nulls last; weight 1 ramps down and 3 ramps up."""
    sources = checkpoint(
        docs.selectExpr("source", "source IS NULL AS unnamed").distinct()
    )
    return (
        add_running_columns(sources, None, ["unnamed", "source"])
        .selectExpr("source", "double((position - 1) % 3 + 1) AS weight")
        .withColumn("schedule", expr("array(4 - weight, weight)"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and positions in a corpus-sized mix."""
    docs = read_table(spark, data_dir, "documents")
    mix = plan_mix(docs, rotating_weights(docs))
    sample_stats = mix.order.groupBy("origin", "turn").agg(
        expr("sum(size) AS taken"),
        expr("sort_array(collect_list(position)) AS positions"),
    )
    return mix.documents.join(sample_stats, ["origin", "turn"], "left").selectExpr(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        "nvl(taken, 0) AS taken",
        "nvl(positions, array()) AS positions",
    )


def _allocate_word_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate words per source by water-filling: weight times a shared level, capped at capacity.

    Sources saturate in order of capacity per unit weight. Assuming any prefix of them is saturated
    gives a lower bound on the level, so the maximum over all prefixes is the true level.
    """
    positive_weights = weights.selectExpr(_ORIGIN, "weight", "schedule").filter(
        "weight > 0"
    )
    sources = checkpoint(
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(positive_weights, "origin", "left")
        .withColumn("capacity", expr(f"{max_epochs} * source_size"))
    )
    word_budget = budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    weighted_sources = sources.filter("weight > 0").withColumn(
        "full_at", expr("capacity / weight")
    )
    running_totals = add_running_columns(
        weighted_sources, None, ["full_at", "origin"], ["capacity", "weight"]
    )
    level_sql = f"({word_budget}D - running_capacity + capacity) / (total_weight - running_weight + weight)"
    level = running_totals.selectExpr(f"nvl(max({level_sql}), 0D)").first()[0]
    return sources.selectExpr(
        "origin",
        "source_size",
        "schedule",
        f"least(capacity, {level}D * nvl(weight, 0)) AS target",
    )


def _schedule_time_sql() -> str:
    """Return SQL for the time at which ``schedule`` reaches ``demand`` out of ``target`` words.

    The schedule is piecewise linear, so its integral is quadratic within each step.
    """
    return let(
        "(step + nvl(try_divide(2 * rest, low + reached), 0)) / steps",
        steps="size(schedule) - 1",
        areas="transform(sequence(1, steps), n ->"
        " aggregate(sequence(1, n), 0D, (area, m) -> area + (schedule[m - 1] + schedule[m]) / 2))",
        wanted="demand / target * areas[steps - 1]",
        step="least(size(filter(areas, area -> area <= wanted)), steps - 1)",
        rest="wanted - nvl(get(areas, step - 1), 0)",
        low="schedule[step]",
        rise="schedule[step + 1] - low",
        reached="sqrt(greatest(low * low + 2 * rise * rest, 0))",
    )
