"""Sanity checks on the stored tables after a load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    try_divide,
    year,
)
from pyspark.sql.types import DoubleType, FloatType

from tremorlake.functions.numbers import is_finite_at_least
from tremorlake.functions.planar import point
from tremorlake.operators.ranking import top_n_with_row_number
from tremorlake.plans.inputs import read_all_events, read_catalogs
from tremorlake.settings import REPORT_MIN_MAG
from tremorlake.sources.tables import read_table
from tremorlake.storage.warehouse import EVENT_TABLES, FEED, LOCAL

_OPTIONAL_COLUMNS = ("mag", "mag_type", "lon", "depth", "region")


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Return each column's data type and non-null count in a single scan. NaN counts as null."""
    count_exprs, stack_rows = [], []
    for position, field in enumerate(df.schema, start=1):
        value_expr = f"`{field.name}`"
        if isinstance(field.dataType, DoubleType | FloatType):
            value_expr = f"nanvl({value_expr}, NULL)"
        count_exprs.append(f"count({value_expr}) AS filled_{position}")
        data_type = field.dataType.simpleString()
        stack_rows.append(
            f"'{field.name}', {position}, '{data_type}', total, filled_{position}"
        )
    stacked = expr(f"stack({len(stack_rows)}, {', '.join(stack_rows)})")
    return df.selectExpr("count(*) AS total", *count_exprs).select(
        lit(table_name).alias("table_name"),
        stacked.alias(
            "column_name", "column_no", "data_type", "row_count", "non_null_count"
        ),
    )


def compute_yearly_coverage(
    events: DataFrame, min_mag: float = REPORT_MIN_MAG
) -> DataFrame:
    """Return event and null counts per catalog and year, including years with no events."""
    yearly_counts = events.groupBy(
        "catalog_name", year("date_time").alias("event_year")
    ).agg(
        count("*").alias("event_count"),
        *(
            expr(f"count_if({name} IS NULL) AS null_{name}")
            for name in _OPTIONAL_COLUMNS
        ),
        count_if(is_finite_at_least("mag", min_mag)).alias("report_count"),
    )
    year_spine = (
        events.selectExpr(
            "sequence(year(min(date_time)), year(max(date_time))) AS years"
        )
        .select(explode(lit([FEED, LOCAL])).alias("catalog_name"), "years")
        .select("catalog_name", explode("years").alias("event_year"))
    )
    return (
        year_spine.join(yearly_counts, ["catalog_name", "event_year"], "left")
        .fillna(0)
        .withColumn("null_mag_share", try_divide("null_mag", "event_count"))
    )


def preview_untagged(events: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first events by id that have no region, as points, with the total such count."""
    untagged = events.filter("region IS NULL").select("id", point().alias("epicenter"))
    total = untagged.agg(count("*")).scalar()
    return top_n_with_row_number(untagged, ["id"], limit).withColumn(
        "untagged_count", total
    )


def get_latest_events(events: DataFrame, limit: int = 50) -> DataFrame:
    return top_n_with_row_number(events, [desc("date_time"), "id"], limit)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns of both stored event tables."""
    feed, local = read_catalogs(spark, data_dir)
    return profile_columns(feed, EVENT_TABLES[FEED]).unionByName(
        profile_columns(local, EVENT_TABLES[LOCAL])
    )


def coverage_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly coverage, showing where a catalog is sparse or has missing values."""
    return compute_yearly_coverage(read_all_events(spark, data_dir))


def untagged_events_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the stored feed events that have no region yet."""
    return preview_untagged(read_table(spark, data_dir, "feed_events"))


def latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recent stored feed events."""
    return get_latest_events(read_table(spark, data_dir, "feed_events"))
