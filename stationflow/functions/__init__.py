"""Column-level expressions: raw-text parsing, calendar parts and wind vectors."""

from stationflow.functions.calendar import (calendar_columns, cyclical, day_name,
                                            day_of_week, document_key, iso_time,
                                            season_of)
from stationflow.functions.parsing import (assemble_timestamp, is_junk_measure,
                                           is_null_token, is_number_text,
                                           parse_decimal, parse_double,
                                           parse_local_time, parse_text)
from stationflow.functions.wind import wind_components, wind_degrees

__all__ = [
    "assemble_timestamp", "calendar_columns", "cyclical", "day_name", "day_of_week",
    "document_key", "is_junk_measure", "is_null_token", "is_number_text", "iso_time",
    "parse_decimal", "parse_double", "parse_local_time", "parse_text", "season_of",
    "wind_components", "wind_degrees",
]
