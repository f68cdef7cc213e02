"""Calendar parts, seasons, cyclical encodings and document keys as Column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO layout of a reading time in documents and JSON: 2017-03-09T00:00:00.
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of_week(ts) -> Column:
    """Weekday with Monday = 0 and Sunday = 6."""
    return F.weekday(_col(ts))


def day_name(ts) -> Column:
    """English weekday name, Monday to Sunday."""
    return F.date_format(_col(ts), "EEEE")


def season_of(month) -> Column:
    """Winter for December to February, Spring March to May, Summer June to August, else Autumn."""
    m = _col(month)
    return (F.when(m.isin(12, 1, 2), "Winter")
            .when(m.isin(3, 4, 5), "Spring")
            .when(m.isin(6, 7, 8), "Summer")
            .otherwise("Autumn"))


def iso_time(ts) -> Column:
    """Zone-less timestamp as ISO text yyyy-MM-ddTHH:mm:ss."""
    return F.date_format(_col(ts), ISO_FORMAT)


def document_key(station, ts) -> Column:
    """The document key ``<station>_<ISO time>``."""
    return F.concat(_col(station), F.lit("_"), iso_time(ts))


def cyclical(value, period: float) -> tuple[Column, Column]:
    """Sine and cosine of ``2 pi value / period``."""
    angle = _col(value).cast("double") * F.lit(2.0 * math.pi / period)
    return F.sin(angle), F.cos(angle)


def calendar_columns(ts="observed_at") -> dict[str, Column]:
    """Year, month, day, hour, weekday and season of a timestamp column."""
    t = _col(ts)
    return {
        "year": F.year(t), "month": F.month(t), "day": F.dayofmonth(t),
        "hour": F.hour(t), "day_of_week": day_of_week(t),
        "season": season_of(F.month(t)),
    }
