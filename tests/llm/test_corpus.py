"""Corpus-wide operators: the language model, URL verdicts, toxicity and the pipeline."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from playmart.llm import decontaminate, exact_dedup, language, language_model, simhash, toxicity, url_filter

#: Made-up texts with nulls, repeats and an id that is missing.
TEXTS = [(1, "a b c a b"), (2, "A b d"), (3, None), (4, "x y a b c"), (5, "a b a b"), (6, ""), (None, "c c q"), (5, "a b a b")]
WORDS = "the same few words stand in both of these texts"


def test_language_model_equals_a_plain_one(spark):
    docs = spark.createDataFrame([(*r, 1) for r in TEXTS], "doc_id long, text string, score int")
    got = language_model.score_documents(docs, F.col("doc_id") != 4).collect()
    split = [(i, [*(t or "").lower().split(), "."]) for i, t in TEXTS]
    train = [w for i, w in split if i not in (4, None)]
    words = Counter(w for text in train for w in text)
    pairs = Counter(p for text in train for p in zip(["^", *text], text))
    n, v = words.total(), len(words)

    def kept(counts):
        return language_model.discounts(language_model.tally(np.array(list(counts.values())))[2:])

    def share(count, keep):
        return count * (keep[count] if count <= language_model.DISCOUNTED else 1.0)

    one, two = kept(words), kept(pairs)
    freed = sum(c - share(c, one) for c in words.values())

    def p1(w):
        return (share(words[w], one) if words[w] else freed) / n

    def p2(h, w):
        after = {b: c for (a, b), c in pairs.items() if a == h}
        if not after:
            return p1(w)
        left = sum(c - share(c, two) for c in after.values())
        total = sum(after.values()) + (left == 0)  # something always stays for unseen words
        if w in after:
            return share(after[w], two) / total
        return (left or 1) / total * p1(w) / (1 - sum(map(p1, after)))

    for h in ["^", *words]:
        assert sum(p2(h, w) for w in [*words, "never seen"]) == pytest.approx(1)
    want = sorted((i or 0, len(t), sum(words[w] > 0 for w in t),
                   round(sum(math.log10((words[w] + 1) / (n + v + 1)) for w in t), 8),
                   round(sum(math.log10(p2(h, w)) for h, w in zip(["^", *t], t)), 8)) for i, t in split)
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known, round(r.base_score, 8), round(r.score, 8)) for r in got) == want
    assert language_model.score_documents(docs.where("false"), F.lit(True)).count() == 0
    assert all(r.score == 0 for r in language_model.score_documents(docs, F.lit(False)).collect())


def test_url_rules_and_trust(spark):
    link = '<a href="https://bad.test/x">'
    # Made-up pages: rules of every kind, odd urls, and hosts judged by their links only.
    pages = [(1, "http://Shop.example.COM/en/a?q", None), (2, "http://www.example.com/en/a", ""), (3, None, ""),
             (4, "no scheme", ""), (5, "https://a.net/es/1", ""), (6, "https://a.net", ""), (7, "http://other.com", ""),
             (8, "http://bad.test/x", ""), (9, "http://friend.test/", link), (10, "http://lone.test/", "")]
    rules = [*url_filter.RULES, url_filter.Rule("block", "bad.test", "/")]
    df = spark.createDataFrame([(*p, "old") for p in pages], "page_id long, url string, html string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(df, rules).collect()}
    assert got[1] == ("shop.example.com", "/en/a", "example.com/en/", "block")
    assert got[2][2:] == ("www.example.com/en/", "allow") and got[3] == got[4] == ("", "", None, "allow")
    assert got[5][2:] == ("net/es/", "block") and got[7] == ("other.com", "", None, "allow")
    assert got[8][3] == "block" and got[9][2:] == (None, "block") and got[10][3] == "allow"
    assert url_filter.judge_urls(df.where("false")).count() == 0


def test_toxicity_chain(spark):
    # Made-up remarks: 'zorg' stands for an insult, '%%%' for junk.
    rows = [(i, f"word{i % 7} plain text {'zorg you' if i % 4 == 0 else 'for you'} {'buyy now' if i % 6 == 0 else ''}",
             int(i % 6 == 0), int(i % 4 == 0)) for i in range(400)]
    labels = spark.createDataFrame(rows, "doc_id long, text string, junk int, toxic int")
    chain = toxicity.fit_chain(labels.select("doc_id", "text"), labels.drop("text"), ["junk", "toxic"])
    # Made-up texts, among them a null and an empty one.
    new = spark.createDataFrame([(1, "zorg you"), (2, "plain text for you"), (3, None), (4, "")], "doc_id long, text string")
    got = {r.doc_id: r.p_toxic for r in toxicity.with_probabilities(new, chain, ["junk", "toxic"]).collect()}
    assert got[1] > 0.5 > max(got[2], got[3], got[4])
    assert toxicity.fit_chain(new, labels.where("false").drop("text"), ["junk", "toxic"]) == []
    assert toxicity.with_probabilities(new, [], ["toxic"]).where("p_toxic is null").count() == 4


def test_pipeline_on_odd_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert 0 < result.count() < docs.count() and "token_ids" in result.columns
    empty = docs.where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0


def test_stages_leave_clashing_columns_alone(spark):
    # Made-up texts, one of them twice; every extra column has a name that some operator uses.
    texts = [(1, f"{WORDS} one"), (2, f"{WORDS} one"), (3, "quite another text about nothing much"), (4, "123"), (5, None)]
    extra = ["score", "lang_pred", "ambiguous", "_language", "_id", "_hash", "_routed", "_text", "_row", "benchmark_matches"]
    docs = spark.createDataFrame([(*t, None, *[f"own {c}" for c in extra]) for t in texts],
                                 "doc_id long, text string, lang string, " + ", ".join(f"{c} string" for c in extra))
    labelled = spark.createDataFrame([("plain words in one tongue", "en"), ("palabras en otra lengua", "es")], "text string, lang string")
    benchmark = spark.createDataFrame([(1, "another text about nothing much")], "item_id long, text string")
    named = language.keep_known_languages(docs, language.fit_language_model(labelled))
    assert {r.lang for r in named.collect()} <= {"en", "es"}
    for kept, ids in [(named, [1, 2, 3]), (language.keep_known_languages(docs, None), [1, 2, 3]),
                      (exact_dedup.drop_exact_copies(docs), [2, 3, 4, 5]), (simhash.drop_near_duplicates(docs.where("doc_id < 5")), [1, 3, 4]),
                      (decontaminate.drop_contaminated(docs, benchmark), [1, 2, 4, 5])]:
        rows = kept.collect()
        assert kept.columns == docs.columns and sorted(r.doc_id for r in rows) == ids
        assert all(r[c] == f"own {c}" for r in rows for c in extra)
