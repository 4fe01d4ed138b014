"""Helpers for building small test corpora. All text, insults and credentials in this directory are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "12 345 !?",
    "ÀÉÎ İstanbul ΟΔΟΣ \u212aelvin \u017f e\u0301 \U0001f600 中文 no\xa0break\u2003wide \x00 \x1c end",
    "same line\nsame line\r\n\n \nsame line",
    "x" * 3000,
)

SYLLABLES = {
    "north": ("ka", "ri", "tu", "sk", "öl", "ny"),
    "south": ("la", "mé", "zo", "qui", "ba", "ón"),
    "east": ("ши", "ва", "ро", "не", "ту", "ля"),
}


def words(seed: int, n_words: int, language: str = "north") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def generate_text(seed: int, n_words: int, language: str = "north") -> str:
    return " ".join(words(seed, n_words, language))


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame from ``texts``, using each text's index as its ``doc_id``."""
    return create_df(spark, enumerate(texts), "doc_id bigint, text string")


def in_order(df: DataFrame, key: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(key).to_pylist()


def collect_column(df: DataFrame, column: str) -> list:
    """Collect the values of a column, ordered by ``doc_id``."""
    return [row[column] for row in in_order(df.select("doc_id", df[column]))]


def read_sample_rows(sample_dir: str, table: str = "documents") -> list[dict]:
    rows = pq.read_table(f"{sample_dir}/{table}.parquet")
    return rows.sort_by(rows.column_names[0]).to_pylist()


def write_documents(data_dir, texts: Sequence[str | None]) -> str:
    """Write ``texts`` as the ``documents`` table in ``data_dir`` and return the directory path."""
    table = pa.table(
        {
            "doc_id": pa.array(range(len(texts)), pa.int64()),
            "text": pa.array(texts, pa.string()),
        }
    )
    pq.write_table(table, data_dir / "documents.parquet")
    return str(data_dir)
