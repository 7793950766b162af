"""Null-safe arithmetic, ratios, histogram buckets, unit conversion and
great-circle distance, as column expressions."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius used for great-circle distances, in miles, and miles per kilometre factor.
EARTH_RADIUS_MILES = 3961.0
KM_PER_MILE = 1.60934


def safe_add(cols: Sequence[Column]) -> Column:
    """Left-to-right sum with NULL as 0; all NULL gives 0."""
    out = F.coalesce(cols[0], F.lit(0))
    for c in cols[1:]:
        out = out + F.coalesce(c, F.lit(0))
    return out


def safe_subtract(cols: Sequence[Column]) -> Column:
    """Left-to-right difference with NULL as 0; all NULL gives 0."""
    out = F.coalesce(cols[0], F.lit(0))
    for c in cols[1:]:
        out = out - F.coalesce(c, F.lit(0))
    return out


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """NULL for a zero or NULL denominator; never fails."""
    return F.try_divide(numerator, F.nullif(denominator, F.lit(0)))


def width_bucket(x: Column, min_value: float, max_value: float, num_buckets: int) -> Column:
    """Equal-width bucket: lower edge included; 0 below the range, n + 1 at or above its top."""
    return F.width_bucket(x, F.lit(min_value), F.lit(max_value), F.lit(num_buckets)).cast("int")


def convert_units(x: Column, factor: float, scale: int = 2) -> Column:
    """A measure converted by a factor and rounded half away from zero.

    The measure is read as decimal with 10 places and the factor as its exact
    decimal; both are sized so that their product fits 38 digits without the
    scale reduction Spark applies to wider products, so the value is rounded
    once, at ``scale``."""
    f = Decimal(repr(factor)).normalize()
    f_scale = max(-f.as_tuple().exponent, 0)
    f_prec = max(len(f.as_tuple().digits), f_scale) + 1
    x_prec = 38 - f_prec - 1
    exact = x.cast(f"decimal({x_prec},10)") * F.lit(f).cast(f"decimal({f_prec},{f_scale})")
    return F.round(exact, scale)


def haversine_distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column, unit: str = "mi") -> Column:
    """Great-circle distance between two points in miles or kilometres."""
    if unit not in ("mi", "km"):
        raise ValueError("unit must be 'mi' or 'km'")
    a = (F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2))
    miles = 2 * EARTH_RADIUS_MILES * F.asin(F.sqrt(a))
    return miles * KM_PER_MILE if unit == "km" else miles
