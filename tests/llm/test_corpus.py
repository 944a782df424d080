"""Tests for deduplicating by document id and repartitioning small inputs across all cores."""

from roadtally.llm import corpus
from tests.compare import assert_rows
from tests.llm.corpora import documents, write_corpus_tables, generate_text, table


def test_deduplication_is_independent_of_row_order(spark):
    rows = [
        (1, "a", "ka"),
        (1, "b", "ka"),
        (1, None, "ka"),
        (2, "c", "ka"),
        (2, "c", "vö"),
        (3, None),
        (None, "d"),
    ]
    for ordered_rows in (rows, rows[::-1]):
        docs = (
            documents(spark, ordered_rows, "count", "row")
            .select("text", "doc_id", "lang", "count", "row")
            .coalesce(1)
        )
        expected = [("b", 1, "ka"), ("c", 2, "vö"), (None, 3, None)]
        assert_rows(
            corpus.deduplicate_by_doc_id(docs),
            [(*row, "extra", "extra") for row in expected],
        )


def test_input_with_many_splits_is_not_repartitioned(spark, tmp_path, monkeypatch):
    corpus_dir = tmp_path / "with space"
    corpus_dir.mkdir()
    docs = spark.read.parquet(
        write_corpus_tables(
            corpus_dir, documents=table([(n, generate_text(50, n)) for n in range(50)])
        )
    )
    assert (
        corpus.repartition_small_input(docs).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr(corpus, "SPLIT_BYTES", 1)
    assert corpus.repartition_small_input(docs) is docs
