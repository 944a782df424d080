"""Quality filters with adaptive thresholds per language and source, implemented entirely in Spark SQL.

Typical word lengths and symbol ratios vary by language and source, so each signal is summarised per group with a
mergeable quantile sketch. Outlier thresholds are set a multiple of the interquantile range beyond the group's lower
and upper quantiles, then joined back to evaluate its documents. Only the narrow statistics rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    percentile_approx,
    regexp_count,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from roadtally.llm.corpus import (
    NOT_SPACE,
    WORD,
    bind_once,
    repartition_small_input,
    unique_column_name,
)
from roadtally.runtime import broadcast_if_small, snapshot

GROUP_COLUMNS = ("lang", "source")
MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30


class Signal(NamedTuple):
    """A quality signal, defined by the SQL expression ``value`` over the text statistics.

    ``least_spread`` is a floor on the interquantile range, so noise is not flagged in low-variance groups.
    """

    name: str
    value: str
    least_spread: float
    two_sided: bool = False


# Smoothing constants in the denominators keep one repeated line or phrase from dominating a short text.
SIGNALS = (
    Signal("word_length", "word_chars / n_words", 0.3, two_sided=True),
    Signal("symbols", "n_symbols / n_words", 0.03),
    Signal("capitals", "n_capitals / word_chars", 0.04),
    Signal("duplicate_lines", "n_dup_lines / (n_lines + 10)", 0.1),
    Signal("repeated_words", "n_repeat_words / (n_words + 50)", 0.08),
    Signal("doubled_words", "n_doubled_words / n_words", 0.05),
)


def _count_duplicates(items: Column) -> Column:
    return bind_once(items, lambda array: size(array) - size(array_distinct(array)))


def _words_in_repeated_windows(words: Column) -> Column:
    """Count words covered by duplicate n-grams, found by sorting and comparing neighbours. Worst case ``O(n log n)``."""
    starts = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start, REPEAT_WINDOW)

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                get(sorted_ngrams, i - 1)["words"], get(sorted_ngrams, i + 1)["words"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        lengths = transform(
            dup_starts,
            lambda start, i: least(get(dup_starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(lengths, lit(0), lambda acc, x: acc + x)

    ngrams = transform(
        starts,
        lambda start: struct(
            concat_ws(" ", get_ngram(start)).alias("words"), start.alias("start")
        ),
    )
    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        # Fast path: distinct hashes imply distinct n-grams, so most texts skip the sort.
        .when(
            _count_duplicates(
                transform(starts, lambda start: xxhash64(get_ngram(start)))
            )
            == 0,
            0,
        ).otherwise(
            bind_once(
                bind_once(sort_array(ngrams), find_duplicate_starts),
                count_covered_words,
            )
        )
    )


def text_statistics(
    docs: DataFrame, group_cols: Sequence[str] = GROUP_COLUMNS
) -> DataFrame:
    """Return each row's ``doc_id``, ``group_cols``, text statistics and ``base_failed`` flag for the fixed base rules."""
    text = coalesce("text", lit(""))

    def compute_word_stats(words: Column) -> Column:
        return struct(
            size(words).alias("n_words"),
            length(concat_ws("", words)).alias("word_chars"),
            _words_in_repeated_windows(words).alias("n_repeat_words"),
            size(F.filter(words, lambda word, i: word == get(words, i - 1))).alias(
                "n_doubled_words"
            ),
        )

    parsed = repartition_small_input(
        docs.select("doc_id", "text", *group_cols)
    ).withColumns(
        {
            "words": bind_once(
                regexp_extract_all(text, lit(WORD), 0), compute_word_stats
            ),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(NOT_SPACE)),
        }
    )
    counts = {
        "n_words": col("words.n_words"),
        "word_chars": col("words.word_chars"),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": _count_duplicates(col("lines")),
        "n_repeat_words": col("words.n_repeat_words"),
        "n_doubled_words": col("words.n_doubled_words"),
        "n_lines": size("lines"),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
    }
    too_repetitive = f"100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return parsed.select(
        "doc_id",
        *group_cols,
        *(count.cast("long").alias(name) for name, count in counts.items()),
    ).withColumn("base_failed", F.expr(f"n_words < {MIN_WORDS} OR {too_repetitive}"))


def _group_join_conditions(group_cols: Sequence[str], prefix: str) -> list[Column]:
    return [col(name).eqNullSafe(col(f"{prefix}{name}")) for name in group_cols]


def adaptive_thresholds(
    statistics: DataFrame,
    group_cols: Sequence[str] = GROUP_COLUMNS,
    signals: Sequence[Signal] = SIGNALS,
    quantile_range: tuple[float, float] = (0.2, 0.8),
    spread_multiplier: float = 3.0,
    min_documents: int = 50,
) -> DataFrame:
    """Compute each signal's ``low`` and ``high`` outlier thresholds per group.

    Thresholds lie ``spread_multiplier`` times the interquantile range beyond the quantiles in ``quantile_range``.
    The sketches cover all documents that pass the base rules and are merged across tasks, so large groups do not
    cause skew. A group with fewer than ``min_documents`` falls back to the quantiles for its first grouping column
    (language). If that group is also too small, the thresholds are null.
    """

    def compute_quantiles(keys: Sequence[str], name: str) -> DataFrame:
        quantiles = (
            percentile_approx(F.expr(signal.value), quantile_range, 2000).alias(
                signal.name
            )
            for signal in signals
        )
        quantiles_or_null = when(F.count("*") >= min_documents, struct(*quantiles))
        return (
            statistics.filter(~col("base_failed"))
            .groupBy(*keys)
            .agg(quantiles_or_null.alias(name))
        )

    def compute_thresholds(signal: Signal) -> Column:
        lower, upper = (
            coalesce("own", "wider")[signal.name][index] for index in (0, 1)
        )
        margin = spread_multiplier * greatest(upper - lower, lit(signal.least_spread))
        low = when(lit(signal.two_sided), lower - margin)
        return struct(low.alias("low"), (upper + margin).alias("high")).alias(
            signal.name
        )

    fallback = compute_quantiles(group_cols[:1], "wider").withColumnRenamed(
        group_cols[0], f"wider_{group_cols[0]}"
    )
    joined = compute_quantiles(group_cols, "own").join(
        fallback, _group_join_conditions(group_cols[:1], "wider_")
    )
    return joined.select(*group_cols, *map(compute_thresholds, signals))


def apply_thresholds(
    statistics: DataFrame,
    thresholds: DataFrame,
    group_cols: Sequence[str] = GROUP_COLUMNS,
    signals: Sequence[Signal] = SIGNALS,
) -> DataFrame:
    """Add ``outliers``, listing the signals outside their group's thresholds, and the ``kept`` flag."""
    lookup = broadcast_if_small(
        thresholds.withColumnsRenamed({name: f"fence_{name}" for name in group_cols})
    )
    outlier_exprs = (
        when(F.expr(f"{expr} < {name}.low OR {expr} > {name}.high"), name)
        for name, expr, *_ in signals
    )
    outliers = when(col("base_failed"), F.array()).otherwise(
        array_compact(F.array(*outlier_exprs))
    )
    return (
        statistics.join(lookup, _group_join_conditions(group_cols, "fence_"), "left")
        .select(*statistics.columns, outliers.alias("outliers"))
        .withColumn("kept", ~col("base_failed") & (size("outliers") == 0))
    )


def evaluate_quality(
    docs: DataFrame,
    group_cols: Sequence[str] = GROUP_COLUMNS,
    signals: Sequence[Signal] = SIGNALS,
) -> DataFrame:
    """Return each row's statistics and quality result, using thresholds fitted on all rows. Other columns are ignored.

    Null text has no words, so it fails the base rules. A null language or source forms its own group. Values
    exactly on a threshold pass. Duplicate rows are counted and evaluated separately.
    """
    statistics = snapshot(text_statistics(docs, group_cols))
    return apply_thresholds(
        statistics,
        snapshot(adaptive_thresholds(statistics, group_cols, signals)),
        group_cols,
        signals,
    )


def filter_quality(
    docs: DataFrame,
    group_cols: Sequence[str] = GROUP_COLUMNS,
    signals: Sequence[Signal] = SIGNALS,
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all columns.

    The join key is a digest of the evaluated columns, so ids may be null or shared by different texts.
    """
    digest = unhex(sha2(to_json(struct("doc_id", sha2("text", 256), *group_cols)), 256))
    evaluated = evaluate_quality(docs.withColumn("doc_id", digest), group_cols, signals)
    key_col = unique_column_name(docs, "rejected")
    rejected = snapshot(
        evaluated.filter("NOT kept").select(col("doc_id").alias(key_col)).distinct()
    )
    return docs.join(broadcast_if_small(rejected), digest == col(key_col), "left_anti")
