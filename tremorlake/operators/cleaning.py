"""Validate feed records and catalog cells, and normalize them to the common event schema."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact, col, expr, get, struct, to_json, when

from tremorlake.functions.numbers import nan_to_null
from tremorlake.functions.text import (
    empty_to_null,
    lower_case,
    parse_time,
    plain_decimal,
    time_digits,
    extract_time_text,
    trim_whitespace,
    words,
)
from tremorlake.functions.time import from_epoch_millis

# Required-field checks for stored events. Each maps a violation name to the SQL that detects it.
FEED_REQUIRED_RULES = {
    "id_null": "id IS NULL",
    "time_null": "time_ms IS NULL",
    "updated_null": "updated_ms IS NULL",
    "lat_null": "lat IS NULL OR isnan(lat)",
}
CATALOG_REQUIRED_RULES = {
    "time_unusable": "date_time IS NULL",
    "lat_unusable": "lat IS NULL",
}

# Maximum length, in characters, of each text column in the stored tables.
MAX_TEXT_LENGTHS = {"id": 45, "title": 100, "mag_type": 10, "sources": 45, "url": 100}
_LENGTH_RULES = {
    f"{name}_long": f"length({name}) > {limit}"
    for name, limit in MAX_TEXT_LENGTHS.items()
}
FEED_TABLE_RULES = FEED_REQUIRED_RULES | _LENGTH_RULES
CATALOG_TABLE_RULES = {"time_null": "date_time IS NULL", "lat_null": "lat IS NULL"} | {
    rule: _LENGTH_RULES[rule] for rule in ("id_long", "mag_type_long", "sources_long")
}


def violations(rules: Mapping[str, str]) -> Column:
    """Return the names of all rules that a row violates, in rule order."""
    checks = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in rules.items()
    )
    return array_compact(expr(f"array({checks})"))


def first_violation(rules: Mapping[str, str]) -> Column:
    """Return the name of the first rule that a row violates, or null."""
    cases = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in rules.items()
    )
    return expr(f"CASE {cases} END")


def replace_nan_with_null(records: DataFrame) -> DataFrame:
    return records.withColumns(
        {name: nan_to_null(name) for name in ("mag", "lat", "lon", "depth")}
    )


def filter_complete_records(records: DataFrame) -> DataFrame:
    """Keep feed records that have all required fields, replacing NaN with null."""
    return replace_nan_with_null(
        records.filter(first_violation(FEED_REQUIRED_RULES).isNull())
    )


def normalize_feed_records(
    records: DataFrame, case: Callable[[str], Column] = lower_case
) -> DataFrame:
    """Add event and update timestamps at second precision, and apply ``case`` to ``mag_type``."""
    return records.withColumns(
        {
            "date_time": from_epoch_millis(col("time_ms")),
            "updated_datetime": from_epoch_millis(col("updated_ms")),
            "mag_type": case("mag_type"),
        }
    )


def parse_catalog_cells(cells: DataFrame) -> DataFrame:
    """Parse the catalog's text cells into event columns, preserving other columns.

    The catalog has no IDs, so ``id`` is derived from the digits of the time string. The ``mag``
    cell contains the magnitude followed by its type.
    """
    return (
        cells.withColumns(
            {"_time": extract_time_text(col("utc_time")), "_mag": words(col("mag"))}
        )
        .withColumns(
            {
                "id": time_digits(col("_time")),
                "date_time": parse_time(col("_time")),
                "lat": plain_decimal(col("lat")),
                "lon": plain_decimal(col("lon")),
                "mag": plain_decimal(get("_mag", 0)),
                "mag_type": get("_mag", 1),
                "sources": empty_to_null(trim_whitespace(col("network"))),
                "depth": plain_decimal(col("depth")),
            }
        )
        .drop("_time", "_mag", "utc_time", "network")
    )


def build_reject_struct(reason: Column, row: Column) -> Column:
    """Build a struct of the reject reason and the row as JSON, or null if ``reason`` is null."""
    reject = struct(reason.alias("problem"), to_json(row).alias("record"))
    return when(reason.isNotNull(), reject)


def flag_rejects(
    raw: DataFrame, transform: Callable[[DataFrame], DataFrame], reason: Column
) -> DataFrame:
    """Apply ``transform`` and add a ``reject`` column preserving the raw values of invalid rows."""
    transformed = transform(raw.withColumn("_raw", struct("*")))
    return transformed.withColumn(
        "reject", build_reject_struct(reason, col("_raw"))
    ).drop("_raw")
