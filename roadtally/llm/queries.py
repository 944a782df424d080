"""Queries that run each corpus operator on a full table in ``data_dir`` with production settings."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, octet_length, sha2, size

from roadtally.llm import (
    bpe,
    language,
    mixing,
    packing,
    quality,
    repeats,
    search,
    simhash,
    toxicity,
    urls,
)
from roadtally.runtime import new_scratch_path

SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = (
    urls.Rule(urls.ALLOW, "org"),
    urls.Rule(urls.BLOCK, "example.org", "/es/"),
    urls.Rule(urls.BLOCK, "example.org", "/en/1"),
    urls.Rule(urls.ALLOW, "com", "/fr/"),
    urls.Rule(urls.BLOCK, "com", "/de/"),
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def reference_sql(name: str) -> str:
    """Load the DuckDB reference SQL for a query's result, excluding any model-dependent output."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def _in_fold(n_folds: int, fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def token_digests(encoded: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        *extra_cols,
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, returning each document's removal counts and a digest of the remaining text."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs, length=100, as_bytes=True).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("text")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("text", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filters for its language and source."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = quality.evaluate_quality(read(spark, data_dir, "documents"))
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "outliers")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using URL rules, falling back to a model trained on labelled URLs."""
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    classified = urls.classify_urls(
        pages, URL_RULES, urls.train_url_model(urls.seed_labels(spark))
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, with 20% of the labels held out from training."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _in_fold(5, 0)
    model = toxicity.train_toxicity_model(
        docs, read(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int")
    scored = toxicity.score_toxicity(docs, model)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "spans",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with 25% of the documents held out from training."""
    docs = read(spark, data_dir, "documents")
    held_out = _in_fold(4, 2)
    model = language.train_language_model(docs.filter(~held_out))
    predictions = language.identify_language(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over four-word shingles and its near-duplicate group (Hamming distance <= 4)."""
    return simhash.near_duplicate_groups(
        read(spark, data_dir, "documents"), shingle_words=4, radius=4
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents as packed 2,048-token sequences and return the index mapping sequences to documents."""
    docs = read(spark, data_dir, "documents")
    return packing.write_packed(
        docs,
        out_dir or new_scratch_path(spark, "packed"),
        bpe.read_ranks(),
        length=2048,
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth vector, ranked by inner product after quantisation."""
    vectors = search.quantize(
        read(spark, data_dir, "embeddings"), "vec_id", "embedding", scale=1024
    )
    return search.top_k(
        vectors.filter("id % 100 = 0"), vectors, k=10
    ).withColumnRenamed("id", "vec_id")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded bytes."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return token_digests(
        bpe.encode(docs, bpe.Vocabulary(bpe.read_ranks()), with_decoded=True)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count for a mix as large as the corpus, using up to three epochs."""
    sizes = mixing.document_word_counts(read(spark, data_dir, "documents"))
    return mixing.plan_mix(
        sizes, mixing.cyclic_weights(sizes, SOURCE_WEIGHTS), share=1.0, max_epochs=3
    )
