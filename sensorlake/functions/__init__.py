"""Column-level functions: time parsing, value cleaning and validation checks."""

from sensorlake.functions.cleaning import nan_to_null, trimmed_or_null
from sensorlake.functions.times import (
    arrival_time_from_name,
    date_key,
    days_since_epoch,
    parse_time,
)

__all__ = [
    "arrival_time_from_name",
    "date_key",
    "days_since_epoch",
    "nan_to_null",
    "parse_time",
    "trimmed_or_null",
]
