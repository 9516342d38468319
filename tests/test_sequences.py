"""Session sequence reports on hand-sized rows, with outputs worked out by
hand: a session spread over several hours (some hours holding a single
event, so predecessors come from earlier hour buckets), a resend 1 ms later,
an exact copy, a play without a length and a logged-out session. The users,
songs and artists are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from playmart import specs
from playmart.plans import reports

H = 3_600_000
T0 = 1_600_000_000_000 - 1_600_000_000_000 % H  # the start of an hour

# (user_id, session_id, ts, item_in_session, page, song, artist, length)
EVENTS = [
    # User 1, session 10: play A (200 s), next event 60 s later -> skip.
    (1, 10, T0, 0, "NextSong", "A", "X", 200.0),
    (1, 10, T0 + 60_000, 1, "NextSong", "B", "X", 100.0),
    # The resend of B one millisecond later is dropped, not a skip.
    (1, 10, T0 + 60_001, 1, "NextSong", "B", "X", 100.0),
    # B is followed two hours later (one event in this hour): not a skip.
    (1, 10, T0 + 2 * H, 2, "Home", None, None, None),
    # Three hours later, alone in its hour; its two predecessors lie in
    # earlier hours.
    (1, 10, T0 + 3 * H, 3, "NextSong", "A", "X", 200.0),
    # An exact copy of the row above.
    (1, 10, T0 + 3 * H, 3, "NextSong", "A", "X", 200.0),
    # A again 10 s later -> the previous A is skipped; this A has no length.
    (1, 10, T0 + 3 * H + 10_000, 4, "NextSong", "A", "X", None),
    (1, 10, T0 + 3 * H + 20_000, 5, "Logout", None, None, None),
    # User 2, session 20: B then the end of the session.
    (2, 20, T0, 0, "NextSong", "B", "X", 100.0),
    (2, 20, T0 + 100_000, 1, "Home", None, None, None),
    # A logged-out session 30 (no user): its pages still form paths.
    (None, 30, T0, 0, "Home", None, None, None),
    (None, 30, T0 + 1_000, 1, "About", None, None, None),
    (None, 30, T0 + 2_000, 2, "Home", None, None, None),
]


@pytest.fixture
def events(spark):
    rows = []
    for uid, sid, ts, item, page, song, artist, length in EVENTS:
        row = {c: None for c in specs.STAGING_EVENTS.names}
        row.update(user_id=uid, session_id=sid, ts=ts, item_in_session=item, page=page,
                   song=song, artist=artist, length=length, auth="Logged In", level="free")
        rows.append(Row(**row))
    return spark.createDataFrame(rows, specs.STAGING_EVENTS.schema())


def test_skipped_plays(events):
    got = {(r.song, r.artist): (r.plays, r.timed_plays, r.skips, r.skip_rate)
           for r in reports.skipped_plays(events).collect()}
    # A: three plays; the first two have a length and a follower, both came
    # early. The third has no length. B: two plays, both followed in time.
    assert got == {("A", "X"): (3, 2, 2, 1.0), ("B", "X"): (2, 2, 0, 0.0)}


def test_session_paths(events):
    got = [(r["rank"], r.page_1, r.page_2, r.page_3, r.occurrences, r.sessions)
           for r in reports.session_paths(events, k=10).collect()]
    # Session 10 pages: NextSong NextSong Home NextSong NextSong Logout;
    # session 30: Home About Home; session 20 has only two events.
    assert sorted(got) == [
        (1, "Home", "About", "Home", 1, 1),
        (2, "Home", "NextSong", "NextSong", 1, 1),
        (3, "NextSong", "Home", "NextSong", 1, 1),
        (4, "NextSong", "NextSong", "Home", 1, 1),
        (5, "NextSong", "NextSong", "Logout", 1, 1),
    ]


def test_session_paths_keeps_only_k(events):
    got = reports.session_paths(events, k=2).collect()
    assert sorted((r["rank"], r.page_1) for r in got) == [(1, "Home"), (2, "Home")]


@pytest.mark.parametrize("bucket_ms", [1, 2, 3, 1000])
def test_two_previous_match_brute_force(spark, bucket_ms):
    import random

    from playmart.operators.sequences import with_two_previous

    rng = random.Random(bucket_ms)
    # Made-up rows: three keys, distinct times, so most tiny buckets hold
    # zero, one or two rows.
    rows = [(k, t, f"v{k}-{t}") for k in range(3) for t in rng.sample(range(60), 25)]
    df = spark.createDataFrame(rows, "k int, ts bigint, v string")
    got = {(r.k, r.ts): (r.prev.v if r.prev else None, r.prev2.v if r.prev2 else None)
           for r in with_two_previous(df, ["k"], "ts", ["ts"], ["v"], bucket_ms=bucket_ms).collect()}
    want = {}
    for k in range(3):
        seq = sorted((t, v) for kk, t, v in rows if kk == k)
        for i, (t, _) in enumerate(seq):
            want[(k, t)] = (seq[i - 1][1] if i >= 1 else None, seq[i - 2][1] if i >= 2 else None)
    assert got == want


@pytest.mark.parametrize("bucket_ms", [1, 3, 1000])
def test_previous_and_running_count_match_brute_force(spark, bucket_ms):
    import random

    from pyspark.sql import functions as F

    from playmart.operators.sequences import running_count, with_previous

    rng = random.Random(7 + bucket_ms)
    # Made-up rows with distinct times per key and a random flag.
    rows = [(k, t, rng.random() < 0.4) for k in range(3) for t in rng.sample(range(50), 20)]
    df = spark.createDataFrame(rows, "k int, ts bigint, flag boolean")
    linked = with_previous(df, ["k"], "ts", ["ts"], ["ts"], bucket_ms=bucket_ms)
    counted = running_count(linked, ["k"], "ts", ["ts"], "flag", "n", bucket_ms=bucket_ms)
    got = {(r.k, r.ts): (r.prev.ts if r.prev else None, r.n)
           for r in counted.select("k", "ts", "prev", F.col("n").cast("int").alias("n")).collect()}
    want = {}
    for k in range(3):
        seq = sorted((t, f) for kk, t, f in rows if kk == k)
        total = 0
        for i, (t, f) in enumerate(seq):
            total += int(f)
            want[(k, t)] = (seq[i - 1][0] if i else None, total)
    assert got == want
