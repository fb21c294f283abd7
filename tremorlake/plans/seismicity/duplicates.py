"""Match and deduplicate earthquakes that both agencies report.

Duplicate records have unrelated ids and slightly different values.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tremorlake.functions.numbers import is_finite
from tremorlake.functions.sphere import AXES, ProximityThreshold
from tremorlake.functions.text import lower_case
from tremorlake.operators.matching import find_mutual_best_matches
from tremorlake.operators.proximity import proximity_join
from tremorlake.plans.inputs import (
    union_catalogs,
    with_spherical_position,
    read_catalogs,
)
from tremorlake.storage.warehouse import Warehouse

DUPLICATE_TOLERANCE = ProximityThreshold(seconds=10, km=25)


def match_catalogs(
    feed: DataFrame,
    local: DataFrame,
    tolerance: ProximityThreshold = DUPLICATE_TOLERANCE,
) -> DataFrame:
    """Return the pairs of feed and local events that are mutual nearest neighbors."""
    matches = find_mutual_best_matches(
        with_spherical_position(feed),
        with_spherical_position(local),
        tolerance,
        ["mag", "mag_type"],
    )
    return matches.selectExpr(
        "left.id AS feed_id",
        "right.id AS local_id",
        "time_gap_s",
        "distance_m",
        "left.mag AS feed_mag",
        "right.mag AS local_mag",
        "left.mag_type",
        "is_exclusive",
    )


def unify_catalogs(
    feed: DataFrame,
    local: DataFrame,
    tolerance: ProximityThreshold = DUPLICATE_TOLERANCE,
) -> DataFrame:
    """Union both catalogs' finite-magnitude events, dropping feed duplicates of local events."""
    columns = ("id", "date_time", "lat", "lon", "depth", "mag", "region")
    feed, local = (
        events.filter(is_finite("mag")).select(*columns) for events in (feed, local)
    )
    local_positions = with_spherical_position(local).select(*AXES).distinct()
    duplicates = proximity_join(
        with_spherical_position(feed).select("id", *AXES),
        local_positions,
        tolerance,
        "left_semi",
    )
    return union_catalogs(feed.join(duplicates.select("id"), "id", "left_anti"), local)


def fit_magnitude_conversions(matches: DataFrame, min_pairs: int = 5) -> DataFrame:
    """Fit a least-squares regression of local on feed magnitude for each feed magnitude type.

    Only pairs with no other candidate are used, since false matches bias the slope toward zero.
    """
    return (
        matches.filter(is_finite("feed_mag") & is_finite("local_mag"))
        .filter("is_exclusive AND mag_type IS NOT NULL")
        .groupBy(lower_case("mag_type").alias("mag_type"))
        .agg(
            expr("count(*) AS pair_count"),
            expr("regr_slope(local_mag, feed_mag) AS slope"),
            expr("regr_intercept(local_mag, feed_mag) AS intercept"),
            expr("var_pop(local_mag) AS variance"),
            expr("covar_pop(local_mag, feed_mag) AS covariance"),
            expr("max(feed_mag) > min(feed_mag) AS has_spread"),
        )
        .filter(f"has_spread AND pair_count >= {min_pairs}")
        .withColumn("rmse", expr("sqrt(greatest(0, variance - slope * covariance))"))
        .drop("variance", "covariance", "has_spread")
    )


def cross_catalog_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match stored feed events to the local catalog's records of the same earthquakes."""
    return match_catalogs(*read_catalogs(spark, data_dir)).drop(
        "mag_type", "is_exclusive"
    )


def unified_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the deduplicated event table, preferring local catalog records."""
    table_options = {"key": ("catalog_name", "id"), "by_time": "date_time"}
    table = Warehouse.fresh(spark).table("unified_events", **table_options)
    return table.replace(unify_catalogs(*read_catalogs(spark, data_dir)))


def magnitude_conversion_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the conversion from each feed magnitude type to the local catalog's magnitude."""
    return fit_magnitude_conversions(match_catalogs(*read_catalogs(spark, data_dir)))
