"""Court geometry as Column expressions: arcs, hoop distance, regions.

Court dimensions are in feet on a 50 x 94 court; the hoop of the near half is
at (25, 4.25) and 10 feet up, and the far half mirrors the near one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, functions as F

# Court and hoop dimensions (feet).
COURT_WIDTH = 50.0
COURT_LENGTH = 94.0
HALF_COURT = 47.0
HOOP_X = 25.0
HOOP_Y = 4.25
HOOP_Z = 10.0
RELEASE_Z = 7.0
# Three-point arc radius and the corner line's distance from the centre line.
ARC_RADIUS = 22.15
CORNER_OFFSET = 21.65
# The key spans x 17-33 up to the free-throw line at 19; the circle has radius 6.
KEY_LEFT = 17.0
KEY_RIGHT = 33.0
FREE_THROW_LINE = 19.0
FREE_THROW_RADIUS = 6.0

#: Peak heights the shot chart offers.
MIN_PEAK, MAX_PEAK = 10.0, 20.0
DEFAULT_PEAK = 17.0
DEFAULT_STEPS = 100


def check_peak(peak: float) -> float:
    """Arcs need a peak of at least hoop height; the chart offers 10-20 feet."""
    if not (MIN_PEAK <= peak <= MAX_PEAK):
        raise ValueError(f"peak height must be within {MIN_PEAK}-{MAX_PEAK} feet, got {peak}")
    return float(peak)


def arc_constants(peak: float) -> tuple[float, float]:
    """p = sqrt(peak - release height), q = sqrt(peak - hoop height)."""
    peak = check_peak(peak)
    return math.sqrt(peak - RELEASE_Z), math.sqrt(peak - HOOP_Z)


def arc_vertex(x0: Column, peak: float) -> Column:
    """Horizontal position h of the arc's vertex; 25 for a shot from x = 25."""
    p, q = arc_constants(peak)
    return F.when(x0 == F.lit(HOOP_X), F.lit(HOOP_X)).otherwise(
        x0 + (F.lit(HOOP_X) - x0) * F.lit(p) / F.lit(p + q))


def arc_curvature(x0: Column, peak: float) -> Column:
    """Curvature a of z = a (x - h)^2 + peak; -0.1 for a shot from x = 25."""
    p, q = arc_constants(peak)
    ratio = F.lit(p + q) / (F.lit(HOOP_X) - x0)
    return F.when(x0 == F.lit(HOOP_X), F.lit(-0.1)).otherwise(-(ratio * ratio))


def arc_point(x0: Column, y0: Column, index: Column, peak: float, steps: int) -> dict[str, Column]:
    """Point ``index`` (0..steps+1) of a shot's arc.

    Point 0 is the shot spot on the floor; point i + 1 is at fraction
    t = i / steps of the way to the hoop, at height
    z = peak - ((p + q) t - p)^2, which is 7 at t = 0 and 10 at t = 1.
    """
    p, q = arc_constants(peak)
    t = (index - F.lit(1)).cast("double") / F.lit(float(steps))
    s = F.lit(p + q) * t - F.lit(p)
    floor = index == F.lit(0)
    return {
        "x": F.when(floor, x0).otherwise(x0 + (F.lit(HOOP_X) - x0) * t),
        "y": F.when(floor, y0).otherwise(y0 + (F.lit(HOOP_Y) - y0) * t),
        "z": F.when(floor, F.lit(0.0)).otherwise(F.lit(peak) - s * s),
    }


def hoop_distance(x: Column, y: Column) -> Column:
    """Distance from the near hoop at (25, 4.25)."""
    dx, dy = x - F.lit(HOOP_X), y - F.lit(HOOP_Y)
    return F.sqrt(dx * dx + dy * dy)


def describe(shot_type: Column, distance: Column) -> Column:
    """'<type> - <distance to one decimal>ft'; a missing type reads 'None'."""
    return F.concat(F.coalesce(shot_type, F.lit("None")), F.lit(" - "),
                    F.format_string("%.1f", F.round(distance, 1)), F.lit("ft"))


def in_bounds(x: Column, y: Column) -> Column:
    return x.between(0.0, COURT_WIDTH) & y.between(0.0, COURT_LENGTH)


def folded_y(y: Column) -> Column:
    """Distance from the nearer baseline: the far half folded onto the near."""
    return F.least(y, F.lit(COURT_LENGTH) - y)


def court_half(x: Column, y: Column) -> Column:
    return F.when(in_bounds(x, y), F.when(y <= F.lit(HALF_COURT), F.lit("near")).otherwise(F.lit("far")))


#: Height of the corner three line's end: where the straight corner line
#: meets the arc.
CORNER_LINE_END = HOOP_Y + math.sqrt(ARC_RADIUS ** 2 - CORNER_OFFSET ** 2)


def court_region(x: Column, y: Column) -> Column:
    """Marked region of the court holding (x, y); the first rule that matches wins."""
    yf = folded_y(y)
    dx, dy = x - F.lit(HOOP_X), yf - F.lit(HOOP_Y)
    from_hoop = F.sqrt(dx * dx + dy * dy)
    fx, fy = x - F.lit(HOOP_X), yf - F.lit(FREE_THROW_LINE)
    from_ft = F.sqrt(fx * fx + fy * fy)
    return (F.when(~in_bounds(x, y), F.lit("out_of_bounds"))
             .when(x.between(KEY_LEFT, KEY_RIGHT) & (yf <= F.lit(FREE_THROW_LINE)), F.lit("key"))
             .when((yf <= F.lit(CORNER_LINE_END)) & (F.abs(x - F.lit(HOOP_X)) > F.lit(CORNER_OFFSET)),
                   F.lit("corner_three"))
             .when(from_hoop > F.lit(ARC_RADIUS), F.lit("arc_three"))
             .when(from_ft <= F.lit(FREE_THROW_RADIUS), F.lit("free_throw_circle"))
             .otherwise(F.lit("inside_arc")))
