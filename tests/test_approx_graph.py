"""Approximate, sampled and graph queries checked against exact answers
computed by brute force over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from playmart.plans import approx, graphs, reference_sql
from tests.conftest import duck, sf_dir

SF = "sf0.01"


def test_daily_active_users_within_five_percent(spark):
    folder = sf_dir(SF)
    got = {r.day: r.approx_users for r in approx.approx_daily_active_users_from_dir(spark, folder).collect()}
    exact = dict(duck(folder).sql(
        "SELECT DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER), count(DISTINCT user_id) "
        "FROM listen_events WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        if n < 100:
            assert got[day] == n
        assert abs(got[day] - n) <= 0.05 * n


def test_heavy_hitters_exact_enough(spark):
    folder = sf_dir(SF)
    got = {(r.song, r.artist): r.approx_plays
           for r in approx.approx_heavy_hitter_songs_from_dir(spark, folder).collect()}
    rows = duck(folder).sql("SELECT song, artist, count(*) FROM listen_events WHERE page = 'NextSong' "
                            "AND song IS NOT NULL AND artist IS NOT NULL GROUP BY 1, 2").fetchall()
    counts = {(s, a): n for s, a, n in rows}
    total = sum(counts.values())
    must = {k for k, n in counts.items() if n >= 0.01 * total}
    assert must <= set(got)
    for k, v in got.items():
        assert counts[k] >= 0.005 * total and abs(v - counts[k]) <= 0.001 * total


def test_quantiles_rank_within_one_percent(spark):
    folder = sf_dir(SF)
    rows = duck(folder).sql("SELECT level, length FROM listen_events WHERE page = 'NextSong' "
                            "AND length IS NOT NULL").fetchall()
    groups = defaultdict(list)
    for level, length in rows:
        groups[(False, level)].append(length)
        groups[(True, None)].append(length)
    got = approx.approx_play_length_quantiles_from_dir(spark, folder).collect()
    assert {(r.overall, r.level) for r in got} == set(groups)
    for r in got:
        values = sorted(groups[(r.overall, r.level)])
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_sample_per_page_bounds(spark):
    folder = sf_dir(SF)
    events = duck(folder).sql("SELECT * FROM listen_events").fetchall()
    cols = [c for c in duck(folder).sql("SELECT * FROM listen_events").columns]
    page_idx = cols.index("page")
    per_page = Counter(e[page_idx] for e in events)
    all_rows = Counter(events)
    first = approx.sample_events_by_page_from_dir(spark, folder).collect()
    again = approx.sample_events_by_page_from_dir(spark, folder).collect()
    assert Counter(map(tuple, first)) == Counter(map(tuple, again))
    kept = Counter(tuple(r) for r in first)
    assert all(kept[row] <= all_rows[row] for row in kept)
    kept_pages = Counter(r.page for r in first)
    for page, n in per_page.items():
        assert kept_pages[page] >= 1
        assert abs(kept_pages[page] - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1


def test_components_match_union_find(spark):
    folder = sf_dir(SF)
    con = duck(folder)
    pairs = con.sql(reference_sql("co_played_artists")).fetchall()
    nodes = {r[0] for r in con.sql(
        "SELECT DISTINCT s.artist_id FROM listen_events e JOIN catalog_songs s "
        "ON e.song = s.title AND e.artist = s.artist_name WHERE e.page = 'NextSong' "
        "AND s.artist_id IS NOT NULL").fetchall()}
    parent = {v: v for v in nodes}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v
    for a, b, _ in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for v in nodes:
        members[find(v)].append(v)
    want = {v: min(group) for group in members.values() for v in group}
    got = {r.artist_id: r.component for r in graphs.artist_coplay_components_from_dir(spark, folder).collect()}
    assert got == want


def test_pagerank_matches_power_iteration(spark):
    folder = sf_dir(SF)
    con = duck(folder)
    rows = con.sql("SELECT DISTINCT * FROM listen_events WHERE page = 'NextSong' AND song IS NOT NULL "
                   "AND artist IS NOT NULL AND user_id IS NOT NULL AND session_id IS NOT NULL "
                   "AND ts IS NOT NULL").df()
    rows = rows.sort_values(["user_id", "session_id", "ts", "item_in_session", "song", "artist"])
    nodes = sorted(set(zip(rows.song, rows.artist)))
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    weights = np.zeros((n, n))
    for _, g in rows.groupby(["user_id", "session_id"], sort=False):
        seq = list(zip(g.song, g.artist))
        for a, b in zip(seq, seq[1:]):
            weights[index[a], index[b]] += 1
    out = weights.sum(axis=1)
    rank = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = rank[out == 0].sum()
        flow = np.divide(weights, out[:, None], out=np.zeros_like(weights), where=out[:, None] > 0)
        new = 0.15 / n + 0.85 * (rank @ flow + dangling / n)
        if np.abs(new - rank).sum() < 1e-15:
            rank = new
            break
        rank = new
    got = {(r.song, r.artist): r.rank for r in graphs.song_transition_rank_from_dir(spark, folder).collect()}
    assert len(got) == n
    for v, i in index.items():
        assert got[v] == pytest.approx(rank[i], rel=1e-6)


def test_pagerank_settles_soon_where_groups_of_vertices_keep_their_rank(spark, monkeypatch):
    from playmart.operators import graph

    links = [(0, 0), (1, 2), (2, 3), (3, 1), (2, 1), (4, 0), (4, 5)]
    rounds = []
    real = graph._cut
    monkeypatch.setattr(graph, "_cut", lambda df, number: rounds.append(number) or real(df, number))
    ranks = graph.pagerank(spark.range(6), spark.createDataFrame([(a, b, 1.0) for a, b in links],
                                                                  "src long, dst long, weight double"))
    flow = np.zeros((6, 6))
    for a, b in links:
        flow[b, a] = 1 / sum(a == x for x, _ in links)
    flow[:, 5] = 1 / 6
    want = np.linalg.solve(np.eye(6) - 0.85 * flow, np.full(6, 0.15 / 6))
    assert {r.id: r.rank for r in ranks.collect()} == pytest.approx(dict(enumerate(want)), rel=1e-6)
    assert len(rounds) < 70


def test_graph_jobs_remove_their_edge_tables(spark):
    from playmart.operators import graph

    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "c", 2.0), ("d", "d", 1.0)],
                                  "src string, dst string, weight double")
    vertices = edges.selectExpr("src AS id").union(edges.selectExpr("dst AS id"))
    made = []
    real = graph.BucketedCopy

    class Recording(real):
        def __init__(self, *args, **kwargs):
            super().__init__(*args, **kwargs)
            made.append((self.name, self.path))

    graph.BucketedCopy = Recording
    try:
        comps = {r.id: r.component for r in graph.connected_components(vertices, edges).collect()}
        ranks = {r.id: r.rank for r in graph.pagerank(vertices, edges).collect()}
    finally:
        graph.BucketedCopy = real
    assert comps == {"a": "a", "b": "a", "c": "a", "d": "d"}
    assert sum(ranks.values()) == pytest.approx(1.0)
    assert len(made) == 1
    for name, path in made:
        assert not spark.catalog.tableExists(name.replace("`", ""))
        assert not os.path.exists(path.removeprefix("file:"))


def test_long_chain_is_one_component(spark):
    from playmart.operators import graph

    edges = spark.range(2000).selectExpr("id AS src", "id + 1 AS dst")
    got = graph.connected_components(spark.range(2002), edges)
    assert {r.component: r["count"] for r in got.groupBy("component").count().collect()} == {0: 2001, 2001: 1}
