"""Token alignment, secrets and phrases against brute force and round trips."""

from __future__ import annotations

import base64
import bz2
import gzip
import hashlib
import lzma
import os
import random
import re
import urllib.parse
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from playmart.llm import phrases, secret_scan, token_alignment
from tests.llm.test_texts import ODD, long_text, none, odd


def brute_alignment(pair: token_alignment.TokenizerPair, text: str | None) -> tuple:
    nothing = (0, 0, 0, 0, b"", "")
    if not text:
        return nothing
    a = pair.a.encode(" " + text, add_special_tokens=False).ids
    b = pair.b.encode([text], num_threads=1)[0]
    if any(b"".join(map(own.__getitem__, ids)) != f" {text}".encode() for own, ids in ((pair.bytes_a, a), (pair.bytes_b, b))):
        return nothing
    ends = [np.cumsum([len(own[i]) for i in ids]).tolist() for own, ids in ((pair.bytes_a, a), (pair.bytes_b, b))]
    written, links, at = [], [], [0, 0]
    for cut in sorted(set(ends[0]) & set(ends[1])):
        after = [side.index(cut, i) + 1 for side, i in zip(ends, at)]
        own = [ids[i:j] for ids, i, j in zip((a, b), at, after)]
        written.append("|".join(",".join(map(str, ids)) for ids in own))
        links.append(own[0][-1] * len(pair.bytes_b) + own[1][-1])
        at = after
    return (len(a), len(b), len(links), len(links), np.array(links, pair.link_type).tobytes(),
            hashlib.sha256(";".join(written).encode()).hexdigest())


def test_alignment_equals_brute_force(spark):
    vocabularies = token_alignment.read_vocabularies()
    pair = token_alignment.TokenizerPair(*vocabularies)
    draw = random.Random(1)
    # Made-up texts of word parts, odd white space, special tokens and characters that one side changes.
    parts = ["th", "e ", " ", "é", "中", "\U0001f600", "\n", "ing", "\x1c", "\x85", " \t", "'s ", "12", "<s>", "<|endoftext|>"]
    texts = ["", "a", " a", "▁", "x▁y", long_text()] + ["".join(draw.choices(parts, k=20)) for _ in range(800)]
    assert list(pair.align_texts(texts)) == [brute_alignment(pair, text) for text in texts]

    docs = odd(spark).withColumnRenamed("score", "links")
    aligned = token_alignment.align_documents(docs, *vocabularies)
    counts = token_alignment.link_counts(aligned, pair.link_type)
    rows = token_alignment.with_link_counts(aligned, counts, len(pair.bytes_b), pair.link_type).collect()
    per_text = {text: [(link // 32000, link % 32000) for link in np.frombuffer(brute_alignment(pair, text)[4], pair.link_type).tolist()]
                for _, text in ODD}
    all_links = Counter(link for _, text in ODD for link in per_text[text])
    best = Counter()
    for (_, b), n in all_links.items():
        best[b] = max(best[b], n)
    want = sorted((i or 0, len(per_text[t]), sum(all_links[link] == best[link[1]] for link in per_text[t]),
                   sum(all_links[link] for link in per_text[t])) for i, t in ODD)
    assert sorted((r.doc_id or 0, r.n_links, r.n_best, r.count_sum) for r in rows) == want
    nothing = token_alignment.align_documents(none(spark), *vocabularies)
    counts = token_alignment.link_counts(nothing, pair.link_type)
    assert token_alignment.with_link_counts(nothing, counts, len(pair.bytes_b), pair.link_type).count() == 0


def test_overlaps_of_adjacent_ranges():
    draw = np.random.default_rng(3)
    for _ in range(200):
        ends = [np.unique(np.append(draw.integers(1, 30, draw.integers(1, 9)), 30)) for _ in range(2)]
        (a, b), starts = ends, [np.append(0, own[:-1]) for own in ends]
        got = token_alignment.align(*(np.diff(own, prepend=0) for own in ends))
        pairs = [(i, j) for i in range(len(a)) for j in range(len(b)) if starts[0][i] < b[j] and starts[1][j] < a[i]]
        assert list(zip(got.pair_a.tolist(), got.pair_b.tolist())) == pairs
        assert got.n_groups == len(np.intersect1d(a, b)) and got.ends_together.sum() == got.n_groups
        assert all(got.group_a[i] == got.group_b[j] for i, j in pairs)


#: A made-up secret.
SECRET = "token=abcdEFGH1234"


def url(text: str) -> str:
    return "".join(f"%{b:02X}" for b in text.encode())


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


@pytest.mark.parametrize("wrap", [
    url, lambda s: url(url(s)), lambda s: urllib.parse.quote("é " + s, safe=""),
    lambda s: "".join(f"\\u{ord(c):04x}" for c in s), lambda s: "".join(f"&#{ord(c)};" for c in s),
    lambda s: b64(s.encode()), lambda s: base64.urlsafe_b64encode(("߿?~" + s).encode()).decode(),
    lambda s: b64(b64(s.encode()).encode()), lambda s: url(b64(s.encode())),
    lambda s: b64(gzip.compress(s.encode())), lambda s: b64(zlib.compress(3 * s.encode())),
    lambda s: b64(bz2.compress(s.encode())), lambda s: b64(lzma.compress(s.encode())),
    lambda s: b64(gzip.compress(b64(gzip.compress(s.encode())).encode())),
    lambda s: base64.encodebytes(100 * b"hello " + s.encode()).decode(),
])
def test_wrapped_secrets_are_found_in_their_place(wrap):
    before, wrapped = "Some é text, then ", wrap(SECRET)
    found, complete = secret_scan.secrets_of(f"{before}{wrapped} and more text")
    assert found and complete
    for kind, start, end, depth in found:
        assert kind == "assign" and depth > 0
        assert len(before) <= start < end <= len(before + wrapped)


def test_spans_of_unwrapped_secrets_are_exact():
    text = "go " + url("x") + SECRET.replace("=", "%3D") + " " + SECRET  # the name, an escape, the value
    assert [s[1:3] for s in secret_scan.secrets_of(text)[0]] == [(6, 26), (27, 45)]
    assert [text[a:b] for _, a, b, _ in secret_scan.secrets_of(text)[0]] == [SECRET.replace("=", "%3D"), SECRET]


def test_data_that_unpacks_to_itself_ends(monkeypatch):
    data = b"\x1f\x8b\x08 made up to unpack to itself"
    monkeypatch.setattr(secret_scan, "unpack", lambda _: (data, True))
    assert secret_scan.secrets_of(b64(data)) == ([], True)


def test_unpacking_stops_at_its_limit(monkeypatch):
    monkeypatch.setattr(secret_scan, "MAX_UNPACKED", 10_000)
    assert secret_scan.secrets_of(b64(zlib.compress(b"a " * 50_000))) == ([], False)
    assert secret_scan.secrets_of(b64(zlib.compress(b"a " * 5_000)))[1]
    damaged = b64(gzip.compress((SECRET + " ").encode() + random.Random(1).randbytes(20_000))[:9_000])
    assert {s[0] for s in secret_scan.secrets_of(damaged)[0]} == {"assign"}


def test_plain_secrets_equal_the_patterns(spark):
    draw = random.Random(2)
    parts = ["Token", "api_key", "apikey", "PASSWORD", '"', "'", " ", ":", "=", "=", "abcd1234", "xy", "AKIA", "ABCDEFGH1234",
             "0123456789abcdef", "é", "\n", "ſecret", "ﬀ"]  # made up, like the rows below
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=12))
        want = [(m.start(), 0, m.end()) for m in re.finditer(
            r"""((?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd])|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"""
            r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m.group(2)) >= 8]
        want += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m.group()) >= 16]
        want += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m.group()) >= 32]
        kinds = list(secret_scan.KINDS)
        plain = [(start, kinds.index(kind), end) for kind, start, end, depth in secret_scan.secrets_of(text)[0] if not depth]
        assert plain == sorted(want)
    rows = secret_scan.find_secrets(odd(spark).withColumnRenamed("score", "secrets")).collect()
    assert len(rows) == len(ODD) and not any(r.secrets for r in rows) and all(r.secrets_complete for r in rows)
    assert secret_scan.find_secrets(none(spark)).count() == 0


def brute_phrases(rows: list[tuple], top: int, least: int) -> list[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    total: Counter[str] = Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + m]) for m in range(1, 6) for i in range(len(words) - m + 1))
    found = []
    for lang, f in counts.items():
        long = [p for p in f if len(p) > 1 and f[p] >= least]
        inside = {p[i:j] for p in long for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and f[p] >= f[p[i:j]]}
        own = []
        for p in set(long) - inside:
            score, k = min((1000 * f[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            own.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, rank, text.decode(), -a, left, right, total[lang], -score)
                  for rank, (score, a, text, left, right) in enumerate(sorted(own)[:top], 1)]
    return sorted(found)


def test_phrases_equal_brute_force(spark):
    draw = random.Random(5)
    # Made-up texts: common and rare words, fixed phrases, marks, odd white space, nulls and repeated rows.
    words = ["the", "The", "of", "of", *[f"w{i}" for i in range(40)], "é", "\x1f", "New York", "a b c d e f", "x.y", ", ", "\t", "\n"]
    weights = [90, 9, 50, 50, *[40 / (i + 1) for i in range(40)], 3, 1, 4, 3, 2, 20, 3, 3]
    rows = [(draw.choice(["en", "en", "de", None, "und"]), " ".join(draw.choices(words, weights, k=40))) for _ in range(150)]
    rows += [("en", None), (None, ""), ("xx", "a b c d e f"), *rows[:5]]
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "lang string, text string, n string")
    for top in (5, 2000):
        assert sorted(map(tuple, phrases.mine_phrases(docs, top, least_count=3).collect())) == brute_phrases(rows, top, 3)
    assert phrases.mine_phrases(docs.where("false")).count() == 0


def test_document_queries_keep_every_row(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = sorted(r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect())
    for query in (secret_scan.document_secrets, token_alignment.document_alignments):
        assert sorted(r.doc_id for r in query(spark, folder).collect()) == docs
    digests = {r.doc_id: r for r in secret_scan.document_secrets(spark, folder).collect()}
    assert all(r.spans.count(",") + 1 >= r.n_assign + r.n_access + r.n_hex for r in digests.values() if r.spans)
