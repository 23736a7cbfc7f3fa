"""File readers: delay-log CSV exports and keyed JSON lookup files."""

import datetime as dt
import os
import tempfile
from delayscope.sources.lookups import read_json_lookup, write_json_lookup
from delayscope.sources.calendar import calendar_lookup


def test_json_lookup_round_trip_and_missing_file(spark):
    folder = tempfile.mkdtemp(prefix="lookup-")
    missing = read_json_lookup(spark, os.path.join(folder, "absent"), "day_key", "event_name")
    assert missing.count() == 0 and missing.columns == ["day_key", "event_name"]
    path = os.path.join(folder, "calendar")
    with open(path, "w") as fh:
        fh.write('{"2024-01-01": "New Year", "2024-02-30": "Bad", "2024-07-01": "Canada Day"}')
    cal = read_json_lookup(spark, path, "day_key", "event_name")
    got = sorted((r.day, r.event_name) for r in calendar_lookup(cal).collect())
    assert got == [(dt.date(2024, 1, 1), "New Year"), (dt.date(2024, 7, 1), "Canada Day")]
    out = os.path.join(folder, "copy")
    write_json_lookup(cal, out, "day_key", "event_name")
    back = read_json_lookup(spark, out, "day_key", "event_name")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, cal.collect()))
