"""Reading-time parsing and formatting, all in UTC.

Times arrive as text in several shapes: ``yyyy-MM-dd HH:mm:ss``, ISO 8601
with ``T`` and ``Z`` or an offset, with a fraction, date only, or padded with
spaces.  Spark's own string-to-timestamp cast accepts exactly this family, so
parsing is a ``try_cast`` that yields NULL for impossible dates and junk
instead of failing the job.  Zone-less text is read in the session zone,
which the jobs pin to UTC (see :func:`sensorlake.session.use_utc`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Landing file names carry their arrival stamp: sensor_ping_<yyyyMMdd>_<HHmmss>_<micros>.json
LANDING_NAME_PATTERN = r"^sensor_ping_(\d{4})(\d{2})(\d{2})_(\d{2})(\d{2})(\d{2})_(\d{6})\.json$"

WHOLE_DATE = r"^\d{4}-\d{2}-\d{2}"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(text: str | Column) -> Column:
    """Parse reading-time text to a UTC timestamp; NULL when it does not parse.

    Text without a whole date is not a reading time; the cast alone would read
    ``14:10`` as that time today.
    """
    trimmed = F.trim(_col(text))
    return F.when(trimmed.rlike(WHOLE_DATE), trimmed.try_cast("timestamp"))


def strict_time(text: str | Column) -> Column:
    """Like :func:`parse_time`, but a non-NULL text that does not parse fails the job."""
    raw = _col(text)
    parsed = parse_time(raw)
    return F.when(raw.isNotNull() & parsed.isNull(), F.raise_error(
        F.concat(F.lit("unparseable event_time: "), raw)
    ).cast("timestamp")).otherwise(parsed)


def date_key(ts: str | Column) -> Column:
    """The UTC day of a timestamp as an eight-character ``yyyyMMdd`` string."""
    return F.date_format(_col(ts), "yyyyMMdd")


def days_since_epoch(d: str | Column) -> Column:
    """Whole days from 1970-01-01 to a date, as a double for regression."""
    return F.datediff(_col(d), F.lit("1970-01-01").cast("date")).cast("double")


def arrival_time_from_name(name: str | Column) -> Column:
    """Arrival time stamped in a landing file name, to the microsecond, else NULL."""
    n = _col(name)
    iso = F.regexp_replace(n, LANDING_NAME_PATTERN, "$1-$2-$3 $4:$5:$6.$7")
    return F.when(n.rlike(LANDING_NAME_PATTERN), iso.try_cast("timestamp"))
