"""Spatiotemporal proximity on a spherical Earth.

An event's *position* is the columns ``t`` (epoch seconds) and ``x``, ``y``, ``z`` (Earth-centred
Cartesian coordinates in kilometres). Chord distance has the same ordering as great-circle distance
and needs no trigonometry per pair. A Cartesian grid also has no discontinuity at the poles or the
antimeridian.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from tremorlake.functions.time import epoch_seconds

EARTH_RADIUS_KM = 6371.0
SPACE_AXES = ("x", "y", "z")
AXES = ("t", *SPACE_AXES)


def position() -> dict[str, Column]:
    """Derive the position columns from ``date_time``, ``lat`` and ``lon``."""
    return {
        "t": epoch_seconds(col("date_time")),
        "x": expr(f"{EARTH_RADIUS_KM}D * cos(radians(lat)) * cos(radians(lon))"),
        "y": expr(f"{EARTH_RADIUS_KM}D * cos(radians(lat)) * sin(radians(lon))"),
        "z": expr(f"{EARTH_RADIUS_KM}D * sin(radians(lat))"),
    }


def _squared_chord_sql(a: str, b: str) -> str:
    return " + ".join(
        f"({a}.{axis} - {b}.{axis}) * ({a}.{axis} - {b}.{axis})" for axis in SPACE_AXES
    )


def great_circle_km(a: str = "a", b: str = "b") -> Column:
    """Return the great-circle distance between the positions in table aliases ``a`` and ``b``."""
    diameter = f"{2 * EARTH_RADIUS_KM}D"
    return expr(
        f"{diameter} * asin(least(1D, sqrt({_squared_chord_sql(a, b)}) / {diameter}))"
    )


@dataclass(frozen=True)
class ProximityThreshold:
    """The maximum time difference and great-circle distance between two neighbouring events."""

    seconds: int
    km: float

    @property
    def chord(self) -> float:
        """The distance threshold as a chord length in kilometres."""
        return (
            2 * EARTH_RADIUS_KM * math.sin(min(self.km / EARTH_RADIUS_KM, math.pi) / 2)
        )

    def along(self, axis: str) -> float:
        return self.seconds if axis == "t" else self.chord

    def doubled(self) -> ProximityThreshold:
        """Return a threshold with twice the time difference and twice the chord length."""
        half_angle = math.asin(min(1, self.chord / EARTH_RADIUS_KM))
        return ProximityThreshold(2 * self.seconds, 2 * EARTH_RADIUS_KM * half_angle)

    def links(self, a: str = "a", b: str = "b") -> Column:
        """Return the join condition that aliases ``a`` and ``b`` are within both limits, inclusive."""
        time_condition = f"abs({a}.t - {b}.t) <= {self.seconds}"
        return expr(
            f"{time_condition} AND {_squared_chord_sql(a, b)} <= {self.chord**2}D"
        )

    def cell(self) -> Column:
        """Return the key of a grid cell sized so that any two positions in it are neighbours.

        The key starts with the time bucket, so cells that are close in time mostly sort together.
        """
        cell_size = self.chord / 1.75
        spatial_buckets = ", ".join(
            f"string(floor({axis} / {cell_size}D))" for axis in SPACE_AXES
        )
        return expr(
            f"concat_ws(' ', string(floor(t / {self.seconds + 1})), {spatial_buckets})"
        )
