"""Parser for CSV exports of the local catalog.

Spark's CSV reader applies one column order to all files, but each export has its own header. The
files are therefore split with regular expressions following RFC 4180, and fields are selected by
header name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    get,
    lit,
    ltrim,
    posexplode,
    regexp_extract,
    replace,
    size,
    struct,
    transform,
    when,
)

from tremorlake.functions.text import matches, trim_whitespace
from tremorlake.operators.execution import ensure_parallelism
from tremorlake.sources.listing import header_positions, listed_cells

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# An escaped quote ("") matches as two adjacent quoted segments. A record starts at its first
# non-whitespace character, which skips blank lines.
_CSV_RECORD_PATTERN = r'(?=\S)(?:[^"\n]++|"[^"]*+")++'
_CSV_FIELD_PATTERN = r'((?:[^",]++|"[^"]*+")*+),'


def _fields(record: Column) -> Column:
    return matches(concat(record, lit(",")), _CSV_FIELD_PATTERN)


def _unquote_field(field: Column) -> Column:
    inside_quotes = regexp_extract(field, r'(?s)"(.*)"', 1)
    unescaped = replace(inside_quotes, lit('""'), lit('"'))
    return trim_whitespace(when(field.contains('"'), unescaped).otherwise(field))


def parse_exports(exports: DataFrame) -> DataFrame:
    """Parse CSV exports into string fields, one row per record. ``origin`` gives arrival order."""
    text = ltrim("csv_text", lit(_BYTE_ORDER_MARK))
    header = transform(_fields(get("records", 0)), _unquote_field)
    data_records = F.slice("records", 2, size("records"))
    origin = struct("saved_at", "file_id", (col("index") + 1).alias("row_no"))
    rows = (
        ensure_parallelism(exports.select("saved_at", "file_id", "csv_text"))
        .select(
            "saved_at",
            "file_id",
            matches(text, _CSV_RECORD_PATTERN, 0).alias("records"),
        )
        .withColumn("header", header)
        .withColumn("positions", header_positions("header"))
        .select(
            "saved_at",
            "file_id",
            "positions",
            posexplode(data_records).alias("index", "record"),
        )
        .withColumn("cells", _fields(col("record")))
    )
    return listed_cells(rows, origin, _unquote_field)
