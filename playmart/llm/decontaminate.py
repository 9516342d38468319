"""Benchmark passages in documents, found under word edits.

A document is contaminated by a benchmark item if some stretch of it turns
into the item with few word edits (``similarity`` 0.8 allows edits of a fifth
of the item's words). Every such stretch is found:

1. Runs of a few words that a document shares with an item are looked up. An
   edit breaks at most as many of an item's runs as a run has words, so a match
   keeps a known number of them. With e edits in n words and runs of
   (n - e) / (e + 1) words, rounded up, that is at least one.
2. A run says where in the text the item would start. Each word put in or left
   out moves that place by one, so the runs of one match lie at most e places
   apart. A window is laid only where enough runs lie that close together.
3. Windows are verified by their exact edit distance.

The benchmark is read in blocks of bounded size, each held by every task while
it passes over the documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.batches import in_short_batches
from playmart.llm.names import free_name
from playmart.session import read_table

SIMILARITY = 0.8
#: Items with fewer words than this are too common as phrases to prove anything.
MIN_WORDS = 5
#: Characters of benchmark text searched for in one pass.
BLOCK_CHARS = 8_000_000

MATCHES = "array<struct<item_id:long,distance:int,start_word:int>>"

_WORD = re.compile(r"\w+")
#: Letters of scripts written without spaces: Thai, Lao, Myanmar, Khmer, kana and Han.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff"
                       "\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")
_PRIME = np.uint64(0x9E3779B97F4A7C15)
_SLOTS = 1 << 22
_BATCH_WORDS = 1 << 20
_BATCH_CELLS = 1 << 20  # words of windows verified at a time


def words_of(text: str) -> list[str]:
    """Words in lower case; in scripts without spaces, each letter is one."""
    return _WORD.findall((text if text.isascii() else _UNSPACED.sub(r" \g<0> ", text)).lower())


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words."""
    n = max(len(words) - size + 1, 0)
    code = np.zeros(n, np.uint64)
    for k in range(size):
        code = (code + words[k:n + k].astype(np.uint64)) * _PRIME
    return code ^ code >> np.uint64(29)


def edit_distances(items: np.ndarray, lengths: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """For each row, the fewest word edits between the item (its first
    ``lengths`` words) and any stretch of the text. Word 0 equals nothing."""
    across = np.arange(texts.shape[1] + 1, dtype=np.int32)
    row = np.zeros((len(items), len(across)), np.int32)
    best = np.zeros(len(items), np.int32)
    for i in range(items.shape[1]):
        word = items[:, i:i + 1]
        new = np.empty_like(row)
        new[:, 0] = i + 1
        np.minimum(row[:, :-1] + ((texts != word) | (word == 0)), row[:, 1:] + 1, out=new[:, 1:])
        row = np.minimum.accumulate(new - across, axis=1) + across
        done = lengths == i + 1
        best[done] = row[done].min(1)
    return best


class BenchmarkIndex:
    """What a task needs to search texts for the items of one block."""

    def __init__(self, items: list[tuple[int | None, str | None]], similarity: float = SIMILARITY) -> None:
        split = [(item_id, words) for item_id, text in items if len(words := words_of(text or "")) >= MIN_WORDS]
        self.ids = [item_id for item_id, _ in split]
        self.vocabulary: dict[str, int] = {}
        for _, words in split:
            for word in words:
                self.vocabulary.setdefault(word, len(self.vocabulary) + 1)
        self.lengths = np.array([len(words) for _, words in split], np.int64)
        self.edits = np.floor((1 - similarity) * self.lengths + 1e-9).astype(np.int64)
        # All items' words in one row, as a few long items would widen a table of them for all.
        self.words = np.array([self.vocabulary[w] for _, words in split for w in words], np.int32)
        self.ends = np.cumsum(self.lengths)
        untouched = -(-(self.lengths - self.edits) // (self.edits + 1))
        self.kept_runs = self.lengths - untouched + 1 - untouched * self.edits
        self.runs = []
        for size in np.unique(untouched):
            own = np.flatnonzero(untouched == size)
            codes = [_runs(self.words[self.ends[i] - self.lengths[i]:self.ends[i]], size) for i in own]
            item = np.repeat(own, [len(c) for c in codes])
            offset = np.concatenate([np.arange(len(c)) for c in codes])
            codes = np.concatenate(codes)
            order = np.argsort(codes, kind="stable")
            taken = np.zeros(_SLOTS, bool)
            taken[codes & np.uint64(_SLOTS - 1)] = True
            self.runs.append((int(size), taken, codes[order], item[order], offset[order]))

    def search(self, texts: list[str | None]) -> list[list[dict]]:
        """The items found in each text, each with its distance and the word
        of the text at which its window starts."""
        found: list[list[dict]] = [[] for _ in texts]
        batch, size = [], 0
        for i, text in enumerate(texts):
            words = words_of(text or "")
            ids = np.fromiter(map(self.vocabulary.get, words, iter(lambda: 0, 1)), np.int32, len(words))
            batch.append((i, ids))
            size += len(ids)
            if size >= _BATCH_WORDS or i == len(texts) - 1:
                for doc, match in self._search(batch):
                    found[doc].append(match)
                batch, size = [], 0
        return found

    def _search(self, batch: list[tuple[int, np.ndarray]]) -> Iterator[tuple[int, dict]]:
        ends = np.cumsum([len(ids) + 1 for _, ids in batch])
        words = np.concatenate([part for _, ids in batch for part in (ids, np.zeros(1, np.int32))])
        windows = [np.zeros((0, 3), np.int64)]
        longest = int(self.lengths.max(initial=0))
        for size, taken, codes, item, offset in self.runs:
            own = _runs(words, size)
            at = np.flatnonzero(taken[own & np.uint64(_SLOTS - 1)])
            first, last = np.searchsorted(codes, own[at]), np.searchsorted(codes, own[at], "right")
            count = last - first
            entry = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            at = np.repeat(at, count)
            # Runs by item and by where the item would start, which may be before its text does.
            place = item[entry] * (len(words) + 2 * longest) + at - offset[entry] + longest
            order = np.argsort(place)
            place, own = place[order], item[entry[order]]
            final = np.arange(len(place)) + self.kept_runs[own] - 1
            near = np.flatnonzero(final < len(place))
            near = near[place[final[near]] - place[near] <= self.edits[own[near]]]
            at, entry = at[order[near]], entry[order[near]]
            windows.append(np.stack([item[entry], at - offset[entry], np.searchsorted(ends, at, "right")], 1))
        found = np.unique(np.concatenate(windows), axis=0)
        found = found[np.argsort(-self.lengths[found[:, 0]], kind="stable")]
        shorter = -self.lengths[found[:, 0]]
        best: dict[tuple[int, int], tuple[int, int]] = {}
        at = 0
        while at < len(found):
            width = int(self.lengths[found[at, 0]] + 2 * self.edits[found[at, 0]])  # the longest item comes first
            similar = np.searchsorted(shorter, shorter[at] // 2, "right")  # at least half as long
            item, start, doc = found[at:min(at + max(_BATCH_CELLS // width, 1), similar)].T
            at += len(item)
            length, slack, begin = self.lengths[item], self.edits[item], np.where(doc > 0, ends[doc - 1], 0)
            stretch = self._cut(words, start - slack, width, begin, ends[doc] - 1, length + 2 * slack)
            own = self._cut(self.words, self.ends[item] - length, int(length[0]), self.ends[item] - length,
                            self.ends[item], length)
            distance = edit_distances(own, length, stretch)
            for k in np.flatnonzero(distance <= slack):
                key = (int(doc[k]), int(item[k]))
                best[key] = min(best.get(key, (1 << 30, 0)), (int(distance[k]), int(max(start[k] - begin[k], 0))))
        for (d, i), (edits, word) in best.items():
            yield batch[d][0], {"item_id": self.ids[i], "distance": edits, "start_word": word}

    @staticmethod
    def _cut(words: np.ndarray, start: np.ndarray, width: int, begin: np.ndarray, end: np.ndarray,
             length: np.ndarray) -> np.ndarray:
        """Rows of words from ``start``; 0 beyond ``length`` and outside the text."""
        across = np.arange(width)
        at = start[:, None] + across
        inside = (at >= begin[:, None]) & (at < end[:, None]) & (across < length[:, None])
        return np.where(inside, words[np.clip(at, 0, len(words) - 1)], 0)


def benchmark_blocks(benchmark: DataFrame, block_chars: int = BLOCK_CHARS, similarity: float = SIMILARITY
                     ) -> Iterator[BenchmarkIndex]:
    """Indexes over the whole benchmark, each of about ``block_chars`` characters."""
    items = benchmark.select("item_id", "text").where("text is not null")
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield BenchmarkIndex([(r["item_id"], r["text"]) for r in rows], similarity)


def with_benchmark_matches(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY,
                           block_chars: int = BLOCK_CHARS, column: str = "benchmark_matches") -> DataFrame:
    """``docs`` with a new ``column``: per item found, its id, the word edits
    and where in the text its window starts.

    Words are compared in lower case without punctuation; in scripts without
    spaces (Chinese, Japanese, Thai and the like) each letter counts as a word.
    Items of fewer than ``MIN_WORDS`` words are not searched for, not even as
    exact copies, as such short phrases occur in many texts by chance. Null and empty texts
    and texts without an item have an empty list, as have all for an empty
    benchmark; null item texts are left out. An item row that repeats is
    reported for each of its rows. A column of the same name is replaced, all
    others pass unchanged.
    """
    spark = docs.sparkSession

    def matches(index: BenchmarkIndex) -> F.Column:
        shared = spark.sparkContext.broadcast(index)

        @F.pandas_udf(MATCHES)
        def search(texts: pd.Series) -> pd.Series:
            return pd.Series(shared.value.search(texts.tolist()), index=texts.index, dtype=object)

        return search("text")

    found = [matches(index) for index in benchmark_blocks(benchmark, block_chars, similarity)]
    return in_short_batches(docs).withColumn(
        column, reduce(F.concat, found) if found else F.array().cast(MATCHES))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options: float) -> DataFrame:
    """``docs`` without those that hold a benchmark item; all columns stay as they were."""
    matches = free_name(docs, "benchmark_matches")
    return (with_benchmark_matches(docs, benchmark, column=matches, **options)
            .where(F.size(matches) == 0).drop(matches))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the word edits between them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = with_benchmark_matches(docs, read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.inline("benchmark_matches")).distinct()
