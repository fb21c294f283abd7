"""Helpers for building small test corpora. All texts, addresses and credentials are synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.builders import frame
from tremorlake.expected import expected_sql

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row fingerprint least bucket word n symbols score quality grade spans signature paragraph"
    " grams words section part split_id host path rule action node start length item_id held_out"
).split()
SYLLABLES = "ka lo mi ne su ra ti po ve da ul en".split()


def prose(num_words: int, seed: int) -> str:
    """Generate seeded random text from pronounceable pseudo-words, stop words and punctuation."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "in", "a"])
        syllables = rng.choices(SYLLABLES, k=rng.randint(2, 4))
        return "".join(syllables) + rng.choice([""] * 10 + [",", "."])

    return " ".join(generate_word() for _ in range(num_words))


def edge_case_rows(long_doc_words: int = 70_000) -> list[tuple]:
    """Return rows with nulls, empty and long texts, duplicate rows and IDs, and unusual Unicode."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\n\x0b\x0c\r"),
        (None, prose(30, 904)),
        (905, prose(40, 905)),
        (905, prose(40, 905)),
        (905, prose(40, 906)),
        (907, prose(long_doc_words, 907)),
        (908, "x" * 20_000),
        (
            909,
            "İstanbul ÄÖÜ Straße\u00a0no\u2028split \U0001f30b e\u0301 \x00 \x1c ΣΑΣ",
        ),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with the operators' internal names, plus one that needs quoting."""
    extra_columns = [
        name for name in (*CONFLICTING_COLUMNS, "odd.name") if name not in df.columns
    ]
    return df.select("*", *(lit("mine").alias(name) for name in extra_columns))


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_conflicting_columns(
        frame(spark, "doc_id long, text string", rows).coalesce(2)
    )


def run_reference_sql(name: str, **tables: pa.Table) -> list[tuple]:
    """Run the named DuckDB reference query against the given tables and return its rows."""
    with duckdb.connect() as connection:
        for table_name, table in tables.items():
            connection.register(table_name, table)
        return connection.sql(expected_sql(name)).fetchall()
