"""Corpus builders and edge-case data for the text operator tests."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.functions.literals import create_local_df
from ridegrid.llm.jobs import load_reference_sql
from tests.support import assert_same_rows, collect_rows

_SYLLABLES = "ka lo mi ter an so vel ri tu nes ba dor".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic sentences in which some words are common and most are rare."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + rng.choice([""] * 9 + [",", "."]) for word in words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "Alpha BETA",
    "alpha  beta",
    "Ünï code 😀 ΟΔΟΣ İ é\x00\x1f one,two",
    "line\n\nline\nline\r\n \n \n<a|b> #*$%&",
    "spam " * 5000,
    "z" * 100_000,
    generate_text(1, 40),
    generate_text(1, 40),
    f"{generate_text(2, 20_000)} {generate_text(1, 40)} {generate_text(1, 40)}",
]


def make_docs_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_local_df(spark, enumerate(texts), "doc_id BIGINT, text STRING")


def with_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add columns whose names collide with an operator's own, plus one with a dot in its name."""
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in [*names.split(), "a.b"])
    )


def write_corpus(
    output_dir: Path, texts: Sequence[str | None], benchmark_items: Sequence[tuple]
) -> str:
    ids = pa.array(range(len(texts)), pa.int64())
    strings = pa.array(texts, pa.string())
    labels = pa.array([(0, 1, None)[i % 3] for i in range(len(texts))], pa.int32())
    item_schema = pa.schema([("item_id", pa.int64()), ("text", pa.string())])
    nulls = pa.nulls(len(texts), pa.string())
    tables = {
        "documents": pa.table(
            {
                "doc_id": ids,
                "text": strings,
                "lang": nulls,
                "source": nulls,
                "n_chars": ids,
            }
        ),
        "pages": pa.table({"page_id": ids, "url": nulls, "html": strings}),
        "labels": pa.table({"doc_id": ids, "quality": labels, "toxic": labels}),
        "benchmark": pa.table(
            [[item[i] for item in benchmark_items] for i in (0, 1)], schema=item_schema
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def read(data_dir: str, table_name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{table_name}.parquet")


def read_texts_by_id(data_dir: str) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in read(data_dir, "documents").to_pylist()
    }


def assert_matches_sql(result: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that the leading columns of ``result`` match the reference SQL's schema and rows."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.register(table, read(data_dir, table))
        expected = connection.sql(load_reference_sql(query_name)).to_arrow_table()
    actual = result.toArrow().select(range(expected.num_columns))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(collect_rows(actual), collect_rows(expected))
