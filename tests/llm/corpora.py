"""Helpers for generating synthetic documents and running the operators' SQL specs."""

from __future__ import annotations

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from roadtally.llm.queries import reference_sql

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "ka": "ka ki ku ta ti tu na ni nu ma mi mu".split(),
    "vö": "vö sch berg ün ed rol ßo wel orf ech".split(),
    "ру": "ро ва ст ни ко ль пе ду жи".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12 34",
    "\0\0 \0",
    "É\u00a0é\u3000𠮷\x0b\x1c😀",
    "<|endoftext|>",
]


def generate_text(n_words: int, seed: object, lang: str = "ka") -> str:
    """Generate lines of random words in a synthetic language."""
    rng = random.Random(repr(seed))
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(word + rng.choice([" "] * 14 + [".\n"]) for word in words).rstrip()


def table(rows: list[tuple]) -> pa.Table:
    """Build an Arrow table of documents from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded = ((*row, None, None)[:4] for row in rows)
    return pa.Table.from_pylist(
        [
            dict(zip(DOCUMENTS_SCHEMA.names, (*row, len(row[1] or ""))))
            for row in padded
        ],
        DOCUMENTS_SCHEMA,
    )


def documents(
    spark: SparkSession, rows: list[tuple], *conflicting_columns: str
) -> DataFrame:
    """Build a documents DataFrame, with extra string columns that may collide with an operator's own columns."""
    return spark.createDataFrame(table(rows)).withColumns(
        {name: lit("extra") for name in conflicting_columns}
    )


def write_corpus_tables(path: Path, **tables: pa.Table) -> str:
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, path / f"{name}.parquet")
    return str(path)


def run_sql_spec(data_dir: str, name: str) -> pa.Table:
    """Run the named SQL spec in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(reference_sql(name)).to_arrow_table()


def write_edge_case_corpus(data_dir: str, path: Path, *texts: str) -> str:
    """Write the documents in ``data_dir`` plus ``EDGE_CASE_TEXTS`` and ``texts``, and return the output directory."""
    base_docs = pq.read_table(f"{data_dir}/documents.parquet").cast(DOCUMENTS_SCHEMA)
    extra_docs = table(
        [(-1 - index, text) for index, text in enumerate([*EDGE_CASE_TEXTS, *texts])]
    )
    return write_corpus_tables(
        path, documents=pa.concat_tables([base_docs, extra_docs])
    )
