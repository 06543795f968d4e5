"""Input that looks right at first sight: times without a date, lines with more than one object, values with line breaks."""

import datetime as dt
import json

import pytest

from sensorlake.functions.times import parse_time

READING = "sensor_id string, reading_timestamp timestamp_ntz, temperature double, humidity double, soil_moisture double, location string, ingestion_date date"
DAY = dt.date(2026, 6, 30)


def test_a_time_without_a_date_is_no_reading_time(spark):
    texts = ["14:10:08", "T14:10", "12:30", " 2026-04-01 10:00:00 ", "2026-04-01"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_time("t").isNotNull().alias("ok")).collect()
    assert [r.ok for r in rows] == [False, False, False, True, True]


# Deliberately broken lines, made up for the test.
LINES = {
    '{"sensor_id":"A","event_time":"2026-04-01","pH":1.5}': ("A", 1.5, []),
    '{"sensor_id":"A","event_time":"2026-04-01","pH":1.5} more': (None, None, ["not_json_object"]),
    '{"sensor_id":"A"}{"sensor_id":"B"}': (None, None, ["not_json_object"]),
    '{"sensor_id":"A"},{"sensor_id":"B"}': (None, None, ["not_json_object"]),
    "{'sensor_id':'A','event_time':'2026-04-01'}": (None, None, ["not_json_object"]),
    '[{"sensor_id":"A"}]': (None, None, ["not_json_object"]),
    '{"sensor_id":"A","event_time":"2026-04-01","pH":"NaN"}': ("A", None, ["bad_type:pH"]),
    '{"sensor_id":"NaN","event_time":"2026-04-01","pH": "Infinity"}': ("NaN", None, ["bad_type:pH"]),
    '{"sensor_id":"A","event_time":2026,"pH":"7.5"}': ("A", None, ["bad_time"]),
}
