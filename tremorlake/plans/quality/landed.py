"""Scans and checks of the raw landed data, flattened but not yet cleaned."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tremorlake.plans.loads.catalog import catalog_candidates
from tremorlake.plans.loads.feed import feed_candidates
from tremorlake.sources.exports import parse_exports
from tremorlake.sources.feed import audit_documents, feed_features
from tremorlake.sources.listing import CELL_NAMES
from tremorlake.sources.pages import page_cells, page_listings
from tremorlake.sources.tables import read_table


def count_rejected_rows(
    documents: DataFrame, pages: DataFrame, exports: DataFrame
) -> DataFrame:
    """Return the count and share of rows a load would reject, per landed table and reason."""
    candidates = {
        "feed_documents": feed_candidates(documents),
        "catalog_pages": catalog_candidates(page_listings(pages)),
        "catalog_exports": catalog_candidates(parse_exports(exports)),
    }
    reject_reasons = (
        df.select(lit(name).alias("table_name"), "reject.problem")
        for name, df in candidates.items()
    )
    total = F.sum("row_count").over(Window.partitionBy("table_name"))
    return (
        reduce(DataFrame.union, reject_reasons)
        .groupBy("table_name", "problem")
        .agg(count("*").alias("row_count"))
        .withColumn("row_share", col("row_count") / total)
        .filter("problem IS NOT NULL")
    )


def unusable_input_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows by source and reason. A spike means that the source format changed."""
    tables = ("feed_documents", "catalog_pages", "catalog_exports")
    return count_rejected_rows(*(read_table(spark, data_dir, name) for name in tables))


def geojson_feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every GeoJSON feature in the parseable feed documents."""
    return feed_features(read_table(spark, data_dir, "feed_documents"))


def feed_document_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit feed responses for failures, malformed or empty bodies and record count mismatches."""
    return audit_documents(read_table(spark, data_dir, "feed_documents"))


def html_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell of the result tables on the saved catalog pages."""
    return page_cells(read_table(spark, data_dir, "catalog_pages"))


def csv_catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six string fields that a load reads from each record of the saved CSV files."""
    listings = parse_exports(read_table(spark, data_dir, "catalog_exports"))
    return listings.select("origin.file_id", "origin.row_no", *CELL_NAMES.values())
