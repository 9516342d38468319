"""Stored tables across programs and stops."""

from __future__ import annotations

import json
import os
import shutil
import subprocess
import sys
import uuid

import pytest
from pyspark.sql import functions as F

from playmart import folders, specs
from playmart.warehouse import Warehouse
from tests.conftest import rows_of_spark


class Stopped(Exception):
    """Stands for a program that ends at this point."""


@pytest.fixture()
def stop_at(monkeypatch):
    """Lets so many files or folders move, then stops the program."""
    move = folders.move

    def limit(moves):
        left = iter(range(moves or 0))

        def counted(spark, source, target):
            if next(left, None) is None:
                raise Stopped
            move(spark, source, target)
        monkeypatch.setattr(folders, "move", counted if moves is not None else move)
    return limit


def opened(spark, folder):
    """The warehouse as a new program finds it: no catalog entry, only its folder."""
    wh = Warehouse(spark, f"opened_{uuid.uuid4().hex}", folder)
    wh.open()
    return wh


@pytest.mark.parametrize("moves", [0, 1])
def test_a_stop_while_rows_are_added_loses_and_repeats_none(spark, stop_at, moves):
    users = spark.range(100).select(F.col("id").cast("int").alias("user_id"), *[
        F.lit("x").alias(c) for c in specs.USERS.names[1:]])
    wh = Warehouse.fresh(spark, "stops")
    wh.append(users.where("user_id < 10"), specs.USERS, load_id="first")
    stop_at(moves)
    with pytest.raises(Stopped):
        wh.append(users.where("user_id >= 10"), specs.USERS, load_id="second")
    stop_at(None)
    again = opened(spark, wh.folder())
    again.append(users.where("user_id >= 10"), specs.USERS, load_id="second")
    again.append(users.where("user_id < 10"), specs.USERS, load_id="first")
    assert rows_of_spark(again.table("users")) == rows_of_spark(users)


def test_a_stop_before_all_rows_are_written_adds_nothing(spark):
    rows = spark.createDataFrame([(1, "x" * 9, "b", "c", "d"), (2, "x" * 99, "b", "c", "d")], specs.USERS.schema())
    wh = Warehouse.fresh(spark, "partial")
    with pytest.raises(Exception, match="value wider than"):
        wh.append(rows, specs.USERS, load_id="one")
    assert opened(spark, wh.folder()).table("users").isEmpty()
    wh.append(rows.where("user_id = 1"), specs.USERS, load_id="one")
    assert wh.table("users").count() == 1
    wh.reset()
    wh.append(rows.where("user_id = 1"), specs.USERS, load_id="one")
    assert wh.table("users").count() == 1
