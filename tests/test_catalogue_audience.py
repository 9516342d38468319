"""Catalogue history and audience figures: reference SQL over the tables, and
brute force on small made-up rows where SQL can't state the result."""

from __future__ import annotations

import random
from datetime import date, datetime

import pytest
from playmart.plans import audience
from playmart.session import read_table
from playmart.sources import event_log
from tests.conftest import  sf_dir


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_overlapping_plays_of_a_user_count_once(spark):
    # Made-up plays around a midnight: user 1 listens without a break.
    day = 86_400_000
    rows = [(1, day - 10_000, 15.0), (1, day - 5_000, 8.2), (1, day + 4_000, 3.0), (2, day + 5_000, 1.0),
            (3, day + 6_000, 1.0), (4, 3 * day, 2 * 86_400.0), (5, 5 * day, 1.0), (6, 2 * day, 0.0)]
    events = spark.createDataFrame([("NextSong", *r) for r in rows], "page string, user_id int, ts long, length double")
    got = {tuple(r) for r in audience.peak_concurrent_listeners(events).collect()}
    assert got == {(date(1970, 1, 1), 1, day - 10_000), (date(1970, 1, 2), 2, day + 5_000),
                   (date(1970, 1, 4), 1, 3 * day), (date(1970, 1, 6), 1, 5 * day)}


def test_day_completeness(spark):
    paths = event_log.jsonpaths(read_table(spark, sf_dir("sf0.001"), "log_paths"))
    # Made-up log files: 99 events land at once, one the next day, one days later.
    lines = [("a", i, '{"ts": %d}' % i) for i in range(99)] + [("b", 1, '{"ts": 5}'), ("c", 1, '{"ts": "86400000"}'),
                                                              ("c", 2, '{"ts": 7}{"page": "Home"}'), ("none", 1, '{"ts": 1}')]
    landings = spark.createDataFrame([("a", datetime(1970, 1, 2)), ("b", datetime(1970, 1, 3)),
                                      ("c", datetime(1970, 1, 3, 0, 0, 1))], "path string, landed_at timestamp_ntz")
    frame = spark.createDataFrame(lines, "path string, line_no int, body string")
    got = {tuple(r) for r in audience.day_completeness(frame, paths, landings).collect()}
    assert got == {(date(1970, 1, 1), 101, datetime(1970, 1, 3), datetime(1970, 1, 3, 0, 0, 1), 1),
                   (date(1970, 1, 2), 1, datetime(1970, 1, 3, 0, 0, 1), datetime(1970, 1, 3, 0, 0, 1), 0)}
    bad = spark.createDataFrame([("none", 1, '{"ts": 1, "userId": "x"}')], frame.schema)
    with pytest.raises(Exception, match="bad_value in none line 1"):
        audience.day_completeness(frame.unionByName(bad), paths, landings).collect()
