"""Default settings for the study. Jobs take the values they need as arguments."""

from datetime import date, datetime, timedelta

from tremorlake.extents import BoundingBox

# Bounding box used to query both sources.
STUDY_BOX = BoundingBox(min_lat=17, max_lat=20, min_lon=-69, max_lon=-63.5)
LOCAL_ZONE = "-04:00"

# Maximum records per feed response, and the lookback window from the feed's latest revision.
FEED_REQUEST_LIMIT = 20_000
REVISION_OVERLAP = timedelta(days=7)

# Time ranges for the initial backfill of each source.
FEED_SLICE_BOUNDS = (
    datetime(1600, 1, 1),
    datetime(2014, 1, 2),
    datetime(2019, 1, 2),
    datetime(2020, 9, 11),
)
CATALOG_YEARS = tuple(range(1986, 2020))
CATALOG_MONTHS = tuple((2020, month) for month in range(1, 10))

# Feed documents fetched before this time belong to the backfill.
HISTORY_FETCHED_BEFORE = datetime(2020, 9, 14)

# Last day included in the built-in incremental loads.
AS_OF = date(2020, 10, 20)

# Parameters of the built-in reports.
REPORT_MIN_MAG = 1.0
REPORT_YEAR = 2020
REPORT_MONTH = 1
SWARM_START = date(2019, 12, 28)
STRONG_MAG = 4.0
