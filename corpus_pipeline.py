"""Corpus preprocessing pipeline: language filtering, near and substring deduplication, source mixing, tokenization.

Each stage consumes the output of the previous one. Its result is written as Parquet to the session's shared
directory and read back, so executor loss only causes recomputation within one stage. All stages but the last return
the columns of the documents table; extra columns are dropped. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from roadtally.llm import bpe, language, mixing, repeats, simhash
from roadtally.llm.corpus import deduplicate_by_doc_id
from roadtally.llm.queries import SOURCE_WEIGHTS, read, token_digests
from roadtally.runtime import snapshot

OUTPUT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# A single known language must account for at least half of a document's text.
MIN_LANGUAGE_SCORE = 0.5


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long")).select(
        *OUTPUT_COLUMNS
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no labelled language; fill in null ``lang``.

    If the corpus has no labels to train on, all documents containing a letter are kept.
    """
    docs = docs.select(*OUTPUT_COLUMNS)
    model = language.train_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    accepted_df = language.identify_language(docs, model).filter(
        col("score") >= MIN_LANGUAGE_SCORE
    )
    return accepted_df.withColumn("lang", coalesce("lang", "lang_pred")).select(
        *OUTPUT_COLUMNS
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row for the first document in each SimHash near-duplicate cluster. Rows with a null id are dropped."""
    return simhash.drop_near_duplicates(
        docs.select(*OUTPUT_COLUMNS), shingle_words=4, radius=4
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of any 100-byte substring and drop documents that become empty as a result."""
    deduplicated_df = repeats.remove_repeats(docs.select(*OUTPUT_COLUMNS), length=100)
    return _recompute_n_chars(deduplicated_df.filter("size(removed) = 0 OR text != ''"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight. A document keeps its id and appears once per epoch in which it is sampled."""
    docs = deduplicate_by_doc_id(docs.select(*OUTPUT_COLUMNS))
    word_counts = mixing.document_word_counts(docs)
    plan = mixing.plan_mix(
        word_counts,
        mixing.cyclic_weights(word_counts, SOURCE_WEIGHTS),
        share=1.0,
        max_epochs=3,
    )
    return _recompute_n_chars(mixing.apply_mix(docs, plan))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's BPE token ids, with digests of the ids and the decoded text."""
    encoded_df = bpe.encode(
        docs.select(*OUTPUT_COLUMNS),
        bpe.Vocabulary(bpe.read_ranks()),
        with_decoded=True,
    )
    return token_digests(encoded_df, "lang", "source", "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = snapshot(stage(spark, docs, sf_dir))
    return docs
