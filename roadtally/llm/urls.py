"""Rule-based URL filtering with a logistic regression fallback. Everything runs in Spark SQL.

The model's features are hashed character n-grams of the host and path. Its weights are a fixed-size array
embedded in the query plan, so classifying URLs requires no join or shuffle.
"""

from __future__ import annotations

import csv
import json
from collections.abc import Callable, Sequence
from importlib.resources import files
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    expr,
    from_json,
    get,
    inline,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    tanh,
    transform,
    translate,
    when,
)

from roadtally.llm.corpus import balanced_sample, bind_once
from roadtally.runtime import cached

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = (3, 4, 5)
_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    """A ``verdict`` for URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


class UrlModel(NamedTuple):
    """A logistic regression model with one weight per hash bucket. Positive weights favour blocking."""

    weights: list[float]
    bias: float


def split_urls(pages: DataFrame) -> DataFrame:
    """Add ``host`` (ASCII-lowercased) and ``path`` columns; both are empty if ``url`` is null or lacks ``://``."""
    url = coalesce("url", lit(""))
    host = translate(
        regexp_extract(url, _HOST_PATH_PATTERN, 1),
        _ASCII_UPPERCASE,
        _ASCII_UPPERCASE.lower(),
    )
    return pages.withColumns(
        {"host": host, "path": regexp_extract(url, _HOST_PATH_PATTERN, 2)}
    )


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply ``split_urls`` and add the longest matching ``rule`` and its ``verdict``, or nulls if none matches.

    Ties are broken by the order of ``rules``.
    """
    host, path = col("host"), col("path")
    matched_rule = coalesce(
        *(
            when(
                ((host == rule.host) | host.endswith(f".{rule.host}"))
                & path.startswith(rule.path),
                array(lit(rule.name), lit(rule.verdict)),
            )
            for rule in sorted(rules, key=lambda rule: -len(rule.name))
        ),
        lit(None).cast("array<string>"),
    )
    return split_urls(pages).withColumns(
        {"rule": matched_rule[0], "verdict": matched_rule[1]}
    )


def hashed_ngrams(n_buckets: int) -> Column:
    """Return the distinct hash buckets of the ``host`` and ``path`` n-grams, including start and end markers."""

    def hash_column(col_name: str, size: int) -> Column:
        # A lookahead finds all overlapping n-grams in one pass; substring would rescan the text for each.
        ngrams = regexp_extract_all(
            concat(lit("^"), col_name, lit("$")), lit(f"(?s)(?=(.{{{size}}})).")
        )
        return transform(
            ngrams, lambda ngram: pmod(F.hash(lit(col_name), ngram), lit(n_buckets))
        )

    return array_distinct(
        concat(
            *(
                hash_column(col_name, size)
                for col_name in ("host", "path")
                for size in NGRAM_SIZES
            )
        )
    )


def _l2_scale_factor() -> Column:
    """Return the factor that scales a URL's binary feature vector to unit L2 norm."""
    return expr("1 / sqrt(greatest(size(url_features), 1))")


def _log_odds(model: UrlModel) -> Column:
    def sum_weights(weights: Column) -> Column:
        return aggregate(
            "url_features", lit(0.0), lambda acc, bucket: acc + get(weights, bucket)
        )

    return (
        bind_once(
            from_json(lit(json.dumps(model.weights)), "array<double>"), sum_weights
        )
        * _l2_scale_factor()
        + model.bias
    )


def _sigmoid(log_odds: Column) -> Column:
    return 0.5 + 0.5 * tanh(log_odds / 2)


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_params: int,
    max_evals: int,
) -> np.ndarray:
    """Run L-BFGS from zero with at most ``max_evals`` calls to ``objective``, which returns the loss and gradient."""
    params = np.zeros(n_params)
    history = []
    step_size = 1.0
    loss, gradient = objective(params)
    for _ in range(max_evals - 1):
        if np.abs(gradient).max() < 1e-6:
            break
        direction, alphas = gradient.copy(), []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction -= alphas[-1] * grad_diff
        for step, grad_diff in history[-1:]:
            direction *= (step @ grad_diff) / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        step = -step_size * direction
        new_loss, new_gradient = objective(params + step)
        if new_loss < loss:
            history = [*history[-9:], (step, new_gradient - gradient)]
            params = params + step
            loss = new_loss
            gradient = new_gradient
            step_size = 1.0
        else:
            step_size /= 4
    return params


def seed_labels(spark: SparkSession) -> DataFrame:
    """Load a small ``url`` and ``verdict`` dataset covering common spam site types, to extend with your own labels."""
    lines = (
        (files(__package__) / "labelled_urls.csv")
        .read_text(encoding="utf-8")
        .splitlines()
    )
    rows = list(
        csv.DictReader(
            (line for line in lines if not line.startswith("#")), ("url", "verdict")
        )
    )
    records = from_json(
        lit(json.dumps(rows)), "array<struct<url: string, verdict: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(records))


def train_url_model(
    labels: DataFrame,
    max_urls: int = 20_000,
    n_buckets: int = 1 << 14,
    max_passes: int = 14,
    l2_penalty: float = 1e-4,
    prior: float = 0.2,
) -> UrlModel:
    """Fit a logistic regression to a balanced sample of at most ``max_urls`` rows of ``url`` and ``verdict``.

    Each pass, up to ``max_passes``, aggregates the loss and gradient and collects one row per bucket. The class
    balance of hand-picked labels is not representative of a crawl, so the bias is fixed: a URL with no known
    n-grams gets the block probability ``prior``. Rows with a verdict other than allow or block are ignored.
    """
    sample = balanced_sample(
        labels.filter(col("verdict").isin(ALLOW, BLOCK)), "verdict", "url", max_urls
    )
    is_blocked = (col("verdict") == BLOCK).cast("double")
    examples = split_urls(sample).select(
        is_blocked.alias("blocked"), hashed_ngrams(n_buckets).alias("url_features")
    )
    bias = float(np.log(prior / (1 - prior)))

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_loss = expr(
            "greatest(log_odds, 0) - log_odds * blocked + log1p(exp(-abs(log_odds)))"
        )
        error = _sigmoid(col("log_odds")) - col("blocked")
        contributions = {
            "loss": log_loss * _l2_scale_factor() ** 2 / n_examples,
            "slope": error * _l2_scale_factor() / n_examples,
        }
        scored = examples.withColumn(
            "log_odds", _log_odds(UrlModel(weights.tolist(), bias))
        ).withColumns(contributions)
        by_bucket = (
            scored.withColumn("bucket", explode("url_features"))
            .groupBy("bucket")
            .sum(*contributions)
        )
        loss = l2_penalty / 2 * weights @ weights
        gradient = l2_penalty * weights
        for bucket, bucket_loss, bucket_gradient in by_bucket.collect():
            loss += bucket_loss
            gradient[bucket] += bucket_gradient
        return loss, gradient

    with cached(examples):
        n_examples = max(1, examples.count())
        return UrlModel(
            _minimise_lbfgs(compute_loss_and_gradient, n_buckets, max_passes).tolist(),
            bias,
        )


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Run ``apply_rules`` and add the model's ``block_probability``, which sets the verdict if no rule matches.

    A probability equal to ``threshold`` is allowed. Null or malformed URLs are treated as an empty host and path,
    and long URLs are not truncated. Rows are classified independently, including duplicates. Existing output
    columns are overwritten, and any ``url_features`` column is dropped.
    """
    featurised = apply_rules(pages, rules).withColumn(
        "url_features", hashed_ngrams(len(model.weights))
    )
    model_verdict = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    return (
        featurised.withColumn("block_probability", _sigmoid(_log_odds(model)))
        .withColumn("verdict", coalesce("verdict", model_verdict))
        .drop("url_features")
    )
