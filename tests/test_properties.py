"""Properties: results do not depend on the session time zone or on the
number of shuffle partitions; a reset leaves seven empty tables with the
declared schemas."""

from __future__ import annotations

from collections import Counter

import pytest

from playmart import specs
from playmart.plans import reports, star
from playmart.warehouse import Warehouse
from tests.conftest import sf_dir


def rows(df):
    """All rows, without fact ids: those are unique, but their values are free."""
    return Counter(tuple(r) for r in df.drop("songplay_id").collect())


@pytest.mark.parametrize("build", [star.songplays_from_dir, star.time_from_dir,
                                   reports.daily_active_users_from_dir,
                                   reports.sessionize_by_inactivity_from_dir,
                                   reports.skipped_plays_from_dir,
                                   reports.session_paths_from_dir,
                                   reports.listening_streaks_from_dir])
def test_zone_and_partitions_do_not_change_results(spark, build):
    folder = sf_dir("sf0.01")
    base = rows(build(spark, folder))
    zone = spark.conf.get("spark.sql.session.timeZone")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert rows(build(spark, folder)) == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.shuffle.partitions", parts)


def test_reset_leaves_empty_declared_tables(spark):
    wh = Warehouse.fresh(spark, "reset")
    wh.create_tables()
    wh.append(star.users_from_dir(spark, sf_dir("sf0.001")), specs.USERS)
    assert wh.table("users").count() > 0
    wh.reset()
    for spec in specs.ALL_TABLES:
        table = wh.table(spec.name)
        assert table.count() == 0
        assert [(f.name, f.dataType) for f in table.schema.fields] == [
            (f.name, f.dataType) for f in spec.schema().fields]
    wh.drop_tables()
    assert not any(wh.exists(spec.name) for spec in specs.ALL_TABLES)
