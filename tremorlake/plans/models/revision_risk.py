"""Predict from an event's first report whether its magnitude will be substantially revised."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr

from tremorlake.functions.numbers import is_finite
from tremorlake.functions.text import lower_case
from tremorlake.functions.time import seconds_since_epoch
from tremorlake.sources.tables import read_table
from tremorlake.storage.scratch import materialize

REVISION_THRESHOLD = 0.255
TRAINING_CUTOFF = datetime(2020, 10, 1)

# Categorical features derived from the first report. A depth of exactly 10 km is the default
# value in an automatic solution.
_FEATURE_EXPRS = {
    "agencies": "sources",
    "scale": "trim(mag_type)",
    "size": "floor(mag)",
    "has_stock_depth": "depth = 10",
    "depth_band": "floor(log2(greatest(1, depth)))",
    "delay_band": "floor(log(4, greatest(1, updated_ms - time_ms)))",
}
_BASE_RATE = "base_rate"
_PRIOR_WEIGHT = 100


def extract_first_report_features(
    records: DataFrame, revision_threshold: float = REVISION_THRESHOLD
) -> DataFrame:
    """Return one row per event with its first report's features and the ``was_revised`` label."""
    report_struct = (
        "struct(updated_ms, record_id, mag, mag_type, sources, depth, time_ms)"
    )
    return (
        records.dropna(subset=["id", "updated_ms"])
        .filter(is_finite("mag"))
        .groupBy("id")
        .agg(
            expr(f"min({report_struct}) AS first"),
            expr("max(struct(updated_ms, record_id, mag)).mag AS last_mag"),
        )
        .select("id", "first.*", "last_mag")
        .withColumn("mag_type", lower_case("mag_type"))
        .selectExpr(
            "id",
            "updated_ms",
            "mag AS first_mag",
            f"abs(last_mag - mag) > {revision_threshold}D AS was_revised",
            *(
                f"string({feature_expr}) AS {name}"
                for name, feature_expr in _FEATURE_EXPRS.items()
            ),
        )
    )


def _unpivot_features(reports: DataFrame) -> DataFrame:
    feature_pairs = ", ".join(
        f"'{name}', coalesce({name}, 'unknown')" for name in _FEATURE_EXPRS
    )
    stack_expr = f"stack({len(_FEATURE_EXPRS) + 1}, {feature_pairs}, '{_BASE_RATE}', '') AS (trait, value)"
    return reports.selectExpr("id", "first_mag", "was_revised", stack_expr)


def fit_scorecard(reports: DataFrame) -> DataFrame:
    """Fit a naive Bayes scorecard with each feature value's log-odds weight in ``evidence``.

    Each value's revision rate is smoothed towards the overall rate, so rare values carry little
    weight. The 'base_rate' row holds the prior log-odds.
    """
    overall_rate = reports.selectExpr(
        "(count_if(was_revised) + 1) / (count(*) + 2)"
    ).scalar()
    return (
        _unpivot_features(reports)
        .groupBy("trait", "value")
        .agg(count("*").alias("events"), count_if("was_revised").alias("revised"))
        .withColumn("overall", overall_rate)
        .selectExpr(
            "trait",
            "value",
            "events",
            f"(revised + {_PRIOR_WEIGHT} * overall) / (events + {_PRIOR_WEIGHT}) AS rate",
            f"""ln(rate / (1 - rate))
                - if(trait = '{_BASE_RATE}', 0, ln(overall / (1 - overall))) AS evidence""",
        )
    )


def score_reports(reports: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Predict each first report's ``risk``. Feature values unseen in training have zero weight."""
    return (
        _unpivot_features(reports)
        .join(scorecard, ["trait", "value"], "left")
        .groupBy("id", "first_mag", "was_revised")
        .agg(expr("1 / (1 + exp(-coalesce(sum(evidence), 0))) AS risk"))
    )


def predict_revision_risk(
    records: DataFrame, training_cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on events first reported before ``training_cutoff`` and score the rest."""
    reports = materialize(extract_first_report_features(records))
    is_training = col("updated_ms") < 1000 * seconds_since_epoch(training_cutoff)
    # Materialize the scorecard so Spark knows its size and can choose a broadcast join.
    scorecard = materialize(fit_scorecard(reports.filter(is_training)))
    return score_reports(reports.filter(~is_training), scorecard)


def magnitude_revision_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability of a substantial revision for events first reported since the cutoff."""
    return predict_revision_risk(read_table(spark, data_dir, "feed_records"))
