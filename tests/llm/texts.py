"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.session import create_local_dataframe

SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "?!",
    "x",
    "İß 🎁\u00a0\x00 ١٢",
    "x",
    "word " * 30_000,
]


def random_words(rng: random.Random, count: int) -> list[str]:
    """Generate random lowercase words with a low probability of duplicates."""
    return [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(4, 8))) for _ in range(count)
    ]


def make_documents_df(
    spark: SparkSession, texts: Iterable[str | None], *extra_columns: str
) -> DataFrame:
    """Create documents with IDs starting at 0, plus the named constant string columns."""
    return with_extra_columns(
        create_local_dataframe(spark, enumerate(texts), SCHEMA).coalesce(2),
        *extra_columns,
    )


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in names})


def collect_sorted(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)
