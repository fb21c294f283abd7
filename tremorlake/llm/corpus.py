"""Read text corpus tables and draw bounded samples from them for model fitting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read ``<table_name>.parquet``, selecting and casting the columns in :data:`SCHEMAS`."""
    fields = (field.split() for field in SCHEMAS[table_name].split(","))
    df = spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    return df.select(*(col(column).cast(data_type) for column, data_type in fields))


def sample_by_id(df: DataFrame, max_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` rows by hashing ``doc_id``.

    A pre-filter keeps about twice that many rows, so the sort input stays bounded as the table
    grows.
    """
    fraction = min(1.0, (2 * max_rows + 20) / max(df.count(), 1))
    id_hash = xxhash64("doc_id")
    return (
        df.filter(id_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(id_hash, *df.columns)
        .limit(max_rows)
    )
