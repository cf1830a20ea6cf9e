"""Per-shot metrics as Column expressions (all JVM-side, codegen friendly)."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

#: The pi approximation the angle has always been computed with.  Kept as the
#: literal so stored angles stay comparable with earlier runs.
PI_LITERAL = 3.14159265359

#: Distance zone thresholds in feet, measured from the court origin.
PAINT_LIMIT = 10.0
THREE_POINT_LIMIT = 23.75

#: Shot types counted as valid, and the one worth three points.
VALID_SHOT_TYPES = ("2pt", "3pt")
THREE = "3pt"
TWO = "2pt"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def shot_distance(x="x", y="y") -> Column:
    """Distance from the origin (0, 0): sqrt(x^2 + y^2)."""
    x, y = _c(x), _c(y)
    return F.sqrt(x * x + y * y)


def is_three_pointer(shot_type="shot_type") -> Column:
    """1 when the type is exactly '3pt', else 0 (NULL and unknown types too)."""
    return F.when(_c(shot_type) == F.lit(THREE), F.lit(1)).otherwise(F.lit(0))


def shot_angle_degrees(x="x", y="y") -> Column:
    """atan2(y, x) in degrees, using :data:`PI_LITERAL`."""
    return F.atan2(_c(y), _c(x)) * F.lit(180.0) / F.lit(PI_LITERAL)


def shot_made(result="result") -> Column:
    """The result as an int, unchecked: a result of 2 stays 2 (a value
    beyond the int range reads NULL instead of failing the job)."""
    return _c(result).try_cast("int")


def shot_value(shot_type="shot_type") -> Column:
    """3 for '3pt', otherwise 2 (unknown and NULL types are worth 2)."""
    return F.when(_c(shot_type) == F.lit(THREE), F.lit(3)).otherwise(F.lit(2))


def points_scored(made="shot_made", value="shot_value") -> Column:
    return _c(made) * _c(value)


def shot_zone(distance="shot_distance", paint: float = PAINT_LIMIT,
              three: float = THREE_POINT_LIMIT) -> Column:
    """'paint' below ``paint``, 'mid_range' below ``three``, else 'three_point'."""
    d = _c(distance)
    return (F.when(d < F.lit(paint), F.lit("paint"))
            .when(d < F.lit(three), F.lit("mid_range"))
            .otherwise(F.lit("three_point")))


def is_valid_coordinates(x="x", y="y") -> Column:
    """Both coordinates within [0, 100]; a flag, not a filter."""
    return _c(x).between(0.0, 100.0) & _c(y).between(0.0, 100.0)


def is_valid_shot_type(shot_type="shot_type") -> Column:
    """True for '2pt' or '3pt', False for other text, NULL for NULL."""
    return _c(shot_type).isin(*VALID_SHOT_TYPES)


def enrichment_columns(now_ts: Column) -> dict[str, Column]:
    """The eleven derived silver columns, in table order.

    Each refers only to payload columns so that Catalyst can fold them into
    one projection over the scan.
    """
    dist = shot_distance()
    made = shot_made()
    value = shot_value()
    return {
        "shot_distance": dist,
        "is_three_pointer": is_three_pointer(),
        "shot_angle_degrees": shot_angle_degrees(),
        "shot_made": made,
        "shot_value": value,
        "points_scored": made * value,
        "processing_timestamp": now_ts,
        "shot_zone": shot_zone(dist),
        "quarter": F.col("period"),
        "is_valid_coordinates": is_valid_coordinates(),
        "is_valid_shot_type": is_valid_shot_type(),
    }
