"""Mix sources according to target weights with exact token budgets, entirely in Spark SQL.

Each document gets a pseudorandom sort key by hashing its id. Each source is sampled in key order, over multiple
epochs if needed, and truncated where the cumulative size reaches its budget. Cumulative sums use range
partitioning, so neither a very large source nor a very large number of sources ends up in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    spark_partition_id,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from roadtally.llm.corpus import NOT_SPACE, SPACE, WORD, repartition_small_input
from roadtally.runtime import broadcast_if_small, snapshot


def _null_safe_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a materialised ``lookup`` on ``keys`` using null-safe equality."""
    renamed = broadcast_if_small(
        lookup.withColumnsRenamed({key: f"lookup_{key}" for key in keys})
    )
    joined = df.join(
        renamed, [col(key).eqNullSafe(col(f"lookup_{key}")) for key in keys], how
    )
    return joined.drop(*(f"lookup_{key}" for key in keys))


def prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``<name>_before``, the exclusive prefix sum within each group, for each of ``value_cols``.

    Rows are range-partitioned and materialised to keep partition boundaries stable. Each row's result is an offset,
    computed from the totals of preceding partitions, plus the sum of the preceding rows in its own partition.
    """
    partitioned = snapshot(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "range", spark_partition_id()
        )
    )

    def sum_preceding(
        name: str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(name).over(window), lit(0))

    keys = [*group_cols, "range"]
    totals = partitioned.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets = totals.select(
        *keys,
        *(
            sum_preceding(name, group_cols, ["range"]).alias(f"{name}_before")
            for name in value_cols
        ),
    )
    sums = {
        f"{name}_before": col(f"{name}_before") + sum_preceding(name, keys, order_cols)
        for name in value_cols
    }
    return _null_safe_join(partitioned, offsets, keys).withColumns(sums).drop("range")


def document_word_counts(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``source`` and ``size`` in words (0 for null text), materialised for reuse."""
    size = coalesce(regexp_count("text", lit(WORD)), lit(0)).cast("long")
    return snapshot(
        repartition_small_input(docs.select("doc_id", "source", "text")).select(
            "doc_id", "source", size.alias("size")
        )
    )


def cyclic_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weights``, in code point order with nulls last."""
    sources = (
        sizes.select("source")
        .distinct()
        .withColumns({"unnamed": isnull("source"), "sources": lit(1)})
    )
    indexed = prefix_sums(sources, [], ["unnamed", "source"], ["sources"])
    weight = get(
        lit(list(map(float, weights))),
        (col("sources_before") % len(weights)).cast("int"),
    )
    return snapshot(indexed.select("source", weight.alias("weight")))


def source_targets(
    sizes: DataFrame, weights: DataFrame, share: float = 1.0, max_epochs: int = 3
) -> DataFrame:
    """Allocate ``share`` of the total size by weight, returning ``source``, ``source_size`` and ``target``.

    Each target is capped at ``max_epochs`` times its source's size, and the excess is redistributed to the other
    sources by weight. Sources without a positive weight get a target of 0.
    """
    totals = snapshot(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    weighted = _null_safe_join(
        totals,
        weights.groupBy("source").agg(F.max("weight").alias("weight")),
        ["source"],
        "left",
    )
    weighted = weighted.withColumn(
        "weight", greatest(col("weight").cast("double"), lit(0.0))
    )
    weighted = weighted.withColumn(
        "cap", when(col("weight") > 0, max_epochs * col("source_size")).otherwise(0)
    )
    total_size, total_weight = weighted.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()

    # Water-filling: sources saturate in order of cap / weight. Capping any prefix and splitting the rest by weight gives
    # a lower bound on the allocation per unit of weight. The bound is exact for the correct prefix, so take the maximum.
    ordered = weighted.withColumn("fills_at", try_divide("cap", "weight")).filter(
        "weight > 0"
    )
    ordered = prefix_sums(ordered, [], ["fills_at", "source"], ["cap", "weight"])
    remaining_budget = share * (total_size or 0) - col("cap_before")
    remaining_weight = (total_weight or 0.0) - col("weight_before")
    tokens_per_weight = (
        ordered.agg(
            F.max(remaining_budget / greatest(remaining_weight, "weight"))
        ).first()[0]
        or 0.0
    )
    return weighted.select(
        "source",
        "source_size",
        least("cap", tokens_per_weight * col("weight")).alias("target"),
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add ``source_targets`` and the sampled token count ``taken`` to ``sizes`` (``doc_id``, ``source``, ``size``).

    Each source contributes exactly its rounded target: all documents for each full epoch, then documents in key
    order, with the last one truncated. Null sources form their own group, null sizes count as 0, and duplicate rows
    are counted separately. Ties are broken by id, so the mix is deterministic for a given ``seed``. Other columns
    are ignored.
    """
    sizes = sizes.select(
        "doc_id", "source", coalesce(col("size").cast("long"), lit(0)).alias("size")
    )
    targets = snapshot(source_targets(sizes, weights, share, max_epochs))
    keyed = sizes.withColumn("key", xxhash64("doc_id", lit(seed)))
    ordered = prefix_sums(keyed, ["source"], ["key", "doc_id", "size"], ["size"])
    budget = "CAST(round(target) AS BIGINT)"
    epoch_size = "greatest(source_size, 1)"
    taken_expr = f"({budget} DIV {epoch_size}) * size + least(size, greatest(0, {budget} % {epoch_size} - size_before)) AS taken"
    return _null_safe_join(ordered, targets, ["source"]).selectExpr(
        "doc_id", "size", "source_size", "target", taken_expr, "source"
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Apply a word-based ``plan``, emitting each document with all its columns once per epoch that samples it.

    The copy that exhausts a source's budget is truncated at that word. Documents with no words or a null id
    are never sampled. ``docs`` must have one row per id, as returned by ``corpus.deduplicate_by_doc_id``.
    """
    sampled = plan.filter("taken > 0").select(
        struct("doc_id", "size", "taken").alias("plan")
    )
    joined = docs.select(struct("*").alias("doc")).join(
        broadcast_if_small(snapshot(sampled)), col("doc.doc_id") == col("plan.doc_id")
    )
    copies = joined.withColumn(
        "words_left", expr("explode(sequence(plan.taken, 1, -plan.size))")
    )
    words_with_whitespace = split("doc.text", f"(?<={NOT_SPACE})(?={SPACE})")
    truncated_text = concat_ws(
        "", F.slice(words_with_whitespace, 1, col("words_left").cast("int"))
    )
    text = when(col("words_left") < col("plan.size"), truncated_text).otherwise(
        col("doc.text")
    )
    return copies.select(col("doc").withField("text", text).alias("doc")).select(
        "doc.*"
    )
