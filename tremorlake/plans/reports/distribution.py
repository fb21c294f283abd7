"""Magnitude and depth distributions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, percentile_approx

from tremorlake.functions.numbers import is_finite
from tremorlake.operators.quantiles import quantile, with_cumulative_weights
from tremorlake.plans.inputs import read_report_events, filter_region_tagged
from tremorlake.plans.reports.measures import event_count, event_year
from tremorlake.storage.scratch import materialize

MAGNITUDE_BAND_WIDTH = 1 / 64

# Prevents rounding error from pushing a value on a bin edge into the lower bin.
_EDGE_TOLERANCE = 1e-9
_MIN_DENSITY = 1e-12


def count_by_magnitude(events: DataFrame, period: Column) -> DataFrame:
    """Count events per period and magnitude in one scan, which is all that a distribution needs."""
    return materialize(
        events.groupBy(period, "mag").agg(F.sum("weight").alias("weight"))
    )


def histogram(counts: DataFrame, max_bins: int = 50) -> DataFrame:
    """Compute yearly density histograms from :func:`count_by_magnitude`, including empty bins.

    The number of bins follows Freedman and Diaconis (1981), falling back to the square root of the
    event count when the interquartile range is zero.
    """
    fd_bin_count = (
        f"ceil((high - low) / (2 * iqr * pow(total, -1 / 3D)) - {_EDGE_TOLERANCE}D)"
    )
    target_bin_count = f"if(iqr > 0, {fd_bin_count}, floor(sqrt(total)))"
    bin_params = (
        with_cumulative_weights(counts, "event_year", "mag", MAGNITUDE_BAND_WIDTH)
        .groupBy("event_year")
        .agg(
            F.sum("weight").alias("total"),
            F.min("mag").alias("low"),
            F.max("mag").alias("high"),
            (quantile("mag", 0.75) - quantile("mag", 0.25)).alias("iqr"),
        )
        .selectExpr(
            "event_year",
            "total",
            f"int(greatest(1, least({max_bins}, {target_bin_count}))) AS bins",
            "if(high > low, low, low - 0.5D) AS start",
            "if(high > low, high - low, 1D) / bins AS width",
        )
    )
    bin_no = f"int(least(bins, 1 + floor((mag - start + {_EDGE_TOLERANCE}D) / width))) AS bin_no"
    # Every year has a non-empty bin, so its bin parameters remain available to generate all bins.
    binned = (
        counts.join(bin_params, "event_year")
        .groupBy(*bin_params.columns, expr(bin_no))
        .agg(event_count())
        .groupBy(*bin_params.columns)
        .agg(
            expr(
                "map_from_entries(collect_list(struct(bin_no, event_count))) AS per_bin"
            )
        )
    )
    return binned.selectExpr("*", "explode(sequence(1, bins)) AS bin_no").selectExpr(
        "event_year",
        "bin_no",
        "start + (bin_no - 1) * width AS bin_low",
        "start + bin_no * width AS bin_high",
        "coalesce(per_bin[bin_no], 0) AS event_count",
        "event_count / (total * width) AS density",
    )


def estimate_kernel_density(counts: DataFrame, num_points: int = 200) -> DataFrame:
    """Compute yearly Gaussian kernel density estimates from :func:`count_by_magnitude`.

    The bandwidth follows Scott (1992), and the curve extends three bandwidths beyond the data.
    Years with only one distinct magnitude are omitted.
    """
    means = counts.groupBy("event_year").agg(
        expr("sum(mag * weight) / sum(weight) AS mean")
    )
    kde_params = (
        counts.join(means, "event_year")
        .groupBy("event_year")
        .agg(
            F.sum("weight").alias("total"),
            F.min("mag").alias("low"),
            F.max("mag").alias("high"),
            expr("sum(weight * pow(mag - mean, 2)) AS squares"),
        )
        .filter("high > low")
        .selectExpr(
            "event_year",
            "sqrt(squares / (total - 1)) * pow(total, -0.2D) AS bandwidth",
            "total * bandwidth * sqrt(2 * pi()) AS scale",
            "low - 3 * bandwidth AS start",
            f"(high - low + 6 * bandwidth) / {num_points - 1} AS step",
        )
    )
    kernel = "weight * exp(-0.5D * pow((at - mag) / bandwidth, 2)) / scale"
    return (
        counts.join(kde_params, "event_year")
        .selectExpr("*", f"explode(sequence(1, {num_points})) AS point_no")
        .withColumn("at", expr("start + (point_no - 1) * step"))
        .groupBy("event_year", "point_no")
        .agg(F.max("at").alias("mag"), expr(f"sum({kernel}) AS density"))
        .withColumn("density", expr(f"if(density < {_MIN_DENSITY}D, 0D, density)"))
    )


def approximate_quantiles(events: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate p50, p90 and p99 of magnitude and depth per region, using mergeable sketches."""
    percentiles = percentile_approx("value", [0.5, 0.9, 0.99], round(1 / rank_error))
    return (
        filter_region_tagged(events)
        .unpivot("region", ["mag", "depth"], "measure_name", "value")
        .filter(is_finite("value"))
        .groupBy("region", "measure_name")
        .agg(count("*").alias("value_count"), percentiles.alias("p"))
        .selectExpr(
            "region", "measure_name", "value_count", "p[0] p50", "p[1] p90", "p[2] p99"
        )
    )


def magnitude_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the density histogram of magnitudes for each year."""
    return histogram(
        count_by_magnitude(read_report_events(spark, data_dir), event_year())
    )


def magnitude_kde(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the kernel density estimate of magnitudes for each year."""
    return estimate_kernel_density(
        count_by_magnitude(read_report_events(spark, data_dir), event_year())
    )


def approx_region_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles per region over the full history."""
    return approximate_quantiles(read_report_events(spark, data_dir))
