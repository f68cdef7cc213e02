"""Compass wind directions as degrees and as east-west / north-south vectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationflow.schemas import COMPASS_POINTS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def compass_map() -> Column:
    """Literal map from each of the 16 compass points to degrees (N = 0, step 22.5)."""
    pairs = []
    for i, name in enumerate(COMPASS_POINTS):
        pairs += [F.lit(name), F.lit(22.5 * i)]
    return F.create_map(*pairs)


def wind_degrees(wd) -> Column:
    """Degrees of an exact upper-case compass name; null for any other text or null."""
    return F.try_element_at(compass_map(), _col(wd))


def wind_components(wspm, degrees) -> tuple[Column, Column]:
    """(u, v) = (speed * cos, speed * sin) of the direction in degrees."""
    rad = F.radians(_col(degrees))
    s = _col(wspm)
    return s * F.cos(rad), s * F.sin(rad)
