"""Loaders checked against a brute-force reading with Python's json module,
plus hand-built edge cases."""

from __future__ import annotations

import json
import math
import re
from collections import Counter

import pytest
from pyspark.sql import Row

from playmart import specs
from playmart.session import read_table
from playmart.sources import event_log, song_files
from tests.conftest import sf_dir

DECODER = json.JSONDecoder()


def objects_of(text):
    """(start, end, obj) of each top-level value in text."""
    out, i = [], 0
    while True:
        while i < len(text) and text[i].isspace():
            i += 1
        if i >= len(text):
            return out
        obj, end = DECODER.raw_decode(text, i)
        out.append((i, end, obj))
        i = end


def key_of(path):
    m = re.fullmatch(r"\$\['(.*)'\]", path) or re.fullmatch(r"\$\.(.*)", path)
    return m.group(1)


def convert(value, type_name):
    if value is None:
        return None
    if type_name == "string":
        return value if isinstance(value, str) else json.dumps(value)
    if isinstance(value, str):
        if value == "":
            return None
        value = float(value) if type_name == "double" else int(value)
    return float(value) if type_name == "double" else int(value)


def cut(s, width):
    if s is None:
        return None
    return s.encode("utf-8")[:width].decode("utf-8", errors="ignore")


def norm(row):
    return tuple(round(v, 6) if isinstance(v, float) and not math.isnan(v) else v for v in row)


def brute_events(lines, paths):
    spec = specs.STAGING_EVENTS
    out = Counter()
    for line in lines:
        if not line["body"].strip():
            continue
        for _, _, obj in objects_of(line["body"]):
            out[norm(tuple(convert(obj.get(key_of(p)), c.type)
                           for c, p in zip(spec.columns, paths)))] += 1
    return out


def brute_songs(files, prefix):
    spec = specs.STAGING_SONGS
    out = Counter()
    for f in files:
        if not f["path"].startswith(prefix):
            continue
        for _, _, obj in objects_of(f["body"]):
            row = []
            for c in spec.columns:
                v = convert(obj.get(c.name), c.type)
                row.append(cut(v, c.width) if c.type == "string" else v)
            out[norm(tuple(row))] += 1
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_event_loader_matches_brute_force(spark, sf):
    folder = sf_dir(sf)
    lines = read_table(spark, folder, "log_lines")
    paths = event_log.jsonpaths(read_table(spark, folder, "log_paths"))
    got = Counter(norm(tuple(r)) for r in event_log.load_event_staging(lines, paths).collect())
    assert got == brute_events(lines.collect(), paths)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_song_loader_matches_brute_force(spark, sf):
    folder = sf_dir(sf)
    files = read_table(spark, folder, "song_files")
    got = Counter(norm(tuple(r)) for r in song_files.load_song_staging(files).collect())
    assert got == brute_songs(files.collect(), "song_data/A/A")


def test_explode_objects_keeps_text(spark):
    files = read_table(spark, sf_dir("sf0.01"), "song_files")
    got = Counter((r.path, r.ordinal, r.object) for r in song_files.explode_objects(files).collect())
    want = Counter()
    for f in files.collect():
        for i, (start, end, _) in enumerate(objects_of(f["body"]), 1):
            want[(f["path"], i, f["body"][start:end])] += 1
    assert got == want


EVENT_PATHS = ["$['artist']", "$['auth']", "$['firstName']", "$.gender", "$['itemInSession']",
               "$['lastName']", "$.length", "$['level']", "$['location']", "$.method", "$['page']",
               "$['registration']", "$['sessionId']", "$.song", "$['status']", "$['ts']",
               "$['userAgent']", "$['userId']"]


def lines_df(spark, bodies):
    return spark.createDataFrame([Row(path="log_data/2020/01/2020-01-02-events-a.json",
                                      line_no=i + 1, body=b) for i, b in enumerate(bodies)],
                                 "path string, line_no int, body string")


def test_event_values_quoted_empty_null_missing(spark):
    # Made-up event lines for the test.
    bodies = ['{"userId": "39", "ts": 1}', '{"userId": 39, "ts": "2"}{"userId": "", "ts": 3}',
              '   ', '{"userId": null, "ts": 4}\n', '{"ts": 5, "song": "a}{b", "extra": 1}']
    rows = event_log.load_event_staging(lines_df(spark, bodies), EVENT_PATHS).collect()
    got = sorted((r.ts, r.user_id, r.song) for r in rows)
    assert got == [(1, 39, None), (2, 39, None), (3, None, None), (4, None, None), (5, None, "a}{b")]


@pytest.mark.parametrize("body", ['{"userId": "abc"}', '{"userId": 3000000000}',
                                  '{"userId": 1', 'not json', '{"level": "premium"}'])
def test_event_load_fails_on_bad_line(spark, body):
    df = event_log.load_event_staging(lines_df(spark, ['{"userId": 1}', body]), EVENT_PATHS)
    with pytest.raises(Exception):
        df.collect()


def test_quarantine_reasons(spark):
    bodies = ['{"userId": 1}', '{"userId": "abc"}', '{"level": "premium"}', '{oops', '[1]']
    good, bad = event_log.quarantine_split(lines_df(spark, bodies), EVENT_PATHS)
    assert [r.user_id for r in good.collect()] == [1]
    assert sorted((r.line_no, r.reason) for r in bad.collect()) == [
        (2, "bad_value"), (3, "too_wide"), (4, "malformed"), (5, "malformed")]


def test_mapping_of_wrong_length_is_rejected(spark):
    mapping = spark.createDataFrame([(i + 1, p) for i, p in enumerate(EVENT_PATHS[:17])],
                                    "position bigint, path string")
    with pytest.raises(ValueError):
        event_log.jsonpaths(mapping)


def test_bracket_and_dot_paths_agree(spark):
    df = lines_df(spark, ['{"a": {"b": [0, "x"]}}'])
    parsed = df.selectExpr("parse_json(body) AS v").selectExpr(
        "variant_get(v, '$[\\'a\\'][\\'b\\'][1]', 'string') AS p", "variant_get(v, '$.a.b[1]', 'string') AS q")
    r = parsed.first()
    assert r.p == r.q == "x"


def test_song_files_prefix_title_and_truncation(spark):
    long_name = "aé€😀" * 100
    files = spark.createDataFrame([
        ("song_data/A/A/x/1.json", json.dumps({"song_id": "S" * 30, "Title": "no", "year": "",
                                               "artist_name": long_name, "duration": "12.5"})),
        ("song_data/A/AB/2.json", '{"song_id": "S2", "title": "t"}\n{"song_id": "S3"}'),
        ("song_data/A/B/3.json", '{"song_id": "S4"}'),
    ], "path string, body string")
    rows = song_files.load_song_staging(files, "song_data/A/A").collect()
    by_id = {r.song_id: r for r in rows}
    assert sorted(by_id) == ["S2", "S3", "S" * 25]
    first = by_id["S" * 25]
    assert first.title is None and first.year is None and first.duration == 12.5
    assert first.artist_name == cut(long_name, 256) and len(first.artist_name.encode()) <= 256
    assert [r.path for r in song_files.scan_prefix(files, "song_data/A/A").orderBy("path").collect()] == [
        "song_data/A/A/x/1.json", "song_data/A/AB/2.json"]


@pytest.mark.parametrize("width,expected", [(2, "a"), (5, "aé"), (9, "aé€"), (10, "aé€😀")])
def test_truncate_keeps_whole_characters(spark, width, expected):
    from playmart.functions.text import truncate_utf8
    df = spark.createDataFrame([("aé€😀",)], "s string")
    assert df.select(truncate_utf8("s", width).alias("c")).first().c == expected


def test_song_load_fails_on_bad_number(spark):
    files = spark.createDataFrame([("song_data/A/A/1.json", '{"year": "soon"}')], "path string, body string")
    with pytest.raises(Exception):
        song_files.load_song_staging(files).collect()


def test_a_filter_on_events_does_not_parse_them_again(spark):
    lines = spark.createDataFrame([("a.json", 1, "{}")], "path string, line_no int, body string")
    rows = event_log.load_event_staging(lines, [f"$.{name}" for name in specs.STAGING_EVENTS.names])
    plays = rows.where("page = 'NextSong' AND ts IS NOT NULL").select("ts")
    assert plays._jdf.queryExecution().optimizedPlan().toString().lower().count("parsejson(") == 1
