import math
from datetime import datetime

import pytest
from pyspark.sql.functions import array, col

from tests.support.builders import frame
from tests.support.comparison import assert_same_rows
from tremorlake.extents import Period, calendar_periods, in_any_period
from tremorlake.functions import numbers, planar, text, time
from tremorlake.operators.polygons import parse_polygon_layer
from tremorlake.plans.geography.layers import describe_polygons

# This local time does not exist in the test session's time zone (DST gap).
DST_GAP_TIME = datetime(2020, 3, 8, 2, 30, 15)


def assert_maps_to_expected(spark, data_type, function, cases):
    input_df = frame(spark, f"value {data_type}", [(value,) for value in cases])
    results = [row[0] for row in input_df.select(function(col("value"))).collect()]
    assert results == list(cases.values())


def test_epoch_milliseconds_are_floored_to_the_second(spark):
    cases = {
        1578385465999: datetime(2020, 1, 7, 8, 24, 25),
        -1500: datetime(1969, 12, 31, 23, 59, 58),
        1583634615000: DST_GAP_TIME,
        -62135596800000: datetime(1, 1, 1),
        253402300799999: datetime(9999, 12, 31, 23, 59, 59),
        None: None,
    }
    assert_maps_to_expected(spark, "long", time.from_epoch_millis, cases)


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (time.epoch_seconds, 1583634615),
        (time.floor_to_minute, datetime(2020, 3, 8, 2, 30)),
        (time.iso_text, "2020-03-08T02:30:15"),
        (time.date_parts, ["2020", "3", "8", "2", "30"]),
        (
            lambda timestamp: time.utc_to_local(timestamp, "-04:00"),
            datetime(2020, 3, 7, 22, 30, 15),
        ),
    ],
)
def test_time_functions_ignore_session_time_zone(spark, function, expected):
    assert_maps_to_expected(spark, "timestamp_ntz", function, {DST_GAP_TIME: expected})


def test_plain_decimal_rejects_other_number_formats(spark):
    valid = {"18.2": 18.2, " +7\t": 7.0, "-66.750": -66.75, "\u00a0.5\n": 0.5}
    invalid = [
        "",
        "-",
        "NaN",
        "Infinity",
        "1e3",
        "18,204",
        "25f",
        "2.4Md",
        "1 2",
        "\u0661",
        None,
    ]
    assert_maps_to_expected(
        spark, "string", text.plain_decimal, valid | dict.fromkeys(invalid)
    )


def test_parses_only_valid_timestamps_in_catalog_format(spark):
    valid = {
        " 2020-03-08 02:30:15.99 ": DST_GAP_TIME,
        "2020-02-29 00:00:00": datetime(2020, 2, 29),
    }
    invalid = [
        "2019-02-29 00:00:00",
        "2020-01-01 24:00:00",
        "2020-01-01T00:00:00",
        "2020-01-01",
        None,
    ]
    cases = valid | dict.fromkeys(invalid)
    assert_maps_to_expected(
        spark,
        "string",
        lambda cell: text.parse_time(text.extract_time_text(cell)),
        cases,
    )


def test_time_digits_keeps_fractional_seconds(spark):
    assert_maps_to_expected(
        spark,
        "string",
        text.time_digits,
        {"2020-01-07 08:24:25.30": "2020010708242530"},
    )


def test_case_conversion_handles_non_ascii(spark):
    cases = {" Mb_Lg": [" mb_lg", " MB_LG"], "Mñ": ["mñ", "MÑ"], None: [None, None]}
    lower_and_upper = array(text.lower_case("value"), text.upper_case("value"))
    assert_maps_to_expected(spark, "string", lambda _: lower_and_upper, cases)


def test_nan_is_not_positive(spark):
    magnitudes_df = frame(
        spark, "mag double", [(v,) for v in (None, math.nan, -0.5, 0.0, 0.25)]
    )
    assert_same_rows(magnitudes_df.filter(numbers.is_positive("mag")), [(0.25,)])


def test_rounds_half_to_even(spark):
    cases = {2.125: 2.12, 2.375: 2.38, 1.015: 1.02, 2.345 + 1e-14: 2.34, 2.34501: 2.35}
    assert_maps_to_expected(
        spark, "double", lambda value: numbers.round_half_even(value, 2), cases
    )


def test_centroid_is_area_weighted_for_all_wkt_variants(spark):
    wkt_variants = {
        "spaced": "POLYGON((10 0 , 14 0 , 14 2 , 12 2 , 12 2 , 12 4 , 10 4 , 10 0 ))",
        "with z": "POLYGON Z ((10 0 0, 10 4 0, 12 4 0, 12 2 0, 14 2 0, 14 0 0, 10 0 0))",
        "lines": "polygon (\n( 1.2e1\t4,10 4,10 0,14 0,14 2,12 2,12 4 ) )",
    }
    metrics_df = describe_polygons(
        parse_polygon_layer(frame(spark, "region_polygons", wkt_variants.items()))
    )
    assert_same_rows(
        metrics_df.select("area", "lon", "lat"), [(12.0, 35 / 3, 5 / 3)] * 3
    )


def test_wkt_round_trip_preserves_precision(spark):
    ring = [
        {"x": -66.1 / 3, "y": 1e-7},
        {"x": 0.1 + 0.2, "y": 2.0},
        {"x": 1e21, "y": -0.5},
    ]
    rings_df = frame(spark, "ring array<struct<x: double, y: double>>", [(ring,)])
    round_tripped = planar.rings_from_wkt(planar.rings_to_wkt("rings"))[0]
    row = (
        rings_df.selectExpr("ring", "array(ring) AS rings")
        .select("ring", round_tripped)
        .first()
    )
    assert row[0] == row[1]


def test_periods_are_calendar_aligned_and_end_exclusive(spark):
    periods = calendar_periods([2019], [(2020, 1), (2020, 12)])
    cases = {
        datetime(2019, 1, 1): True,
        datetime(2020, 1, 31, 23, 59, 59): True,
        datetime(2020, 2, 1): False,
        datetime(2020, 12, 31): True,
        datetime(2021, 1, 1): False,
    }
    assert_maps_to_expected(
        spark, "timestamp_ntz", lambda _: in_any_period(periods, "value"), cases
    )
    with pytest.raises(ValueError, match="must end after"):
        Period(DST_GAP_TIME, DST_GAP_TIME)
