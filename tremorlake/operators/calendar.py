"""Gap filling for daily time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, date_sub, explode, lead, sequence, when


def fill_missing_days(daily: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add a row for every ``event_day`` missing between the first and last day of each series.

    Added rows have an ``event_count`` of 0 and nulls for other metrics. The input already has one
    row per day, so window size is bounded by the date range regardless of event volume.
    """
    next_day = lead("event_day").over(
        Window.partitionBy(*group_cols).orderBy("event_day")
    )
    has_events = col("_day") == col("event_day")
    filled_cols = {
        name: when(has_events, col(name))
        for name in daily.columns
        if name not in group_cols
    }
    filled_cols["event_count"] = filled_cols["event_count"].otherwise(0)
    filled_cols["event_day"] = col("_day")
    return (
        daily.withColumn("_until", coalesce(date_sub(next_day, 1), "event_day"))
        .withColumn("_day", explode(sequence("event_day", "_until")))
        .withColumns(filled_cols)
        .drop("_until", "_day")
    )
