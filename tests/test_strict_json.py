"""Texts that only start with a JSON object must not load as one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from playmart.operators.sequences import running_count
from playmart.sources.json_text import is_one_object, parse_enclosed, to_number

#: Deliberately broken and sound texts, made up for the test.
TEXTS = [('{"userId":1}', True), ('{"a":{"b":"}, {"}}', True), ('{"userId":1}, {"userId":2}', False),
         ('{"userId":1}}', False), ('{"userId":1} x {"userId":2}', False), ('{"a":1},"~end~",{"b":2}', False),
         ('{"a":', False), ("[1]", False)]


def test_only_whole_objects_pass(spark):
    df = spark.createDataFrame(TEXTS, "text string, good boolean")
    found = df.withColumn("v", parse_enclosed(F.col("text"))).select(
        "good", is_one_object(F.col("text"), F.col("v")).alias("found")).collect()
    assert [r.found for r in found] == [good for _, good in TEXTS]


@pytest.mark.parametrize("text,kind,value", [("12", "int", 12), ("12d", "int", None), ("12d", "double", None), ("1e2", "int", 100),
                                             ("1.5", "int", None), ("1.5e0", "int", None), ("1.5", "double", 1.5)])
def test_numbers(spark, text, kind, value):
    assert spark.createDataFrame([(text,)], "t string").select(to_number(F.col("t"), kind).alias("n")).first().n == value


def test_equal_times_share_a_running_count(spark):
    df = spark.createDataFrame([(1, 5, i == 7) for i in range(50)] + [(1, 9, True)], "k int, ts long, flag boolean")
    got = running_count(df, ["k"], "ts", ["ts"], "flag", "n").select("ts", "n").distinct().collect()
    assert sorted((r.ts, r.n) for r in got) == [(5, 1), (9, 2)]
