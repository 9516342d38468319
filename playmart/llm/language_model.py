"""A Katz back-off bigram model of a corpus, and every document's probability.

A word after a known history has its Good-Turing discounted share of what
followed there; words never seen there share the rest in proportion to their
unigram probability, which is built the same way, one order down, with one
class for all unknown words. Back-off weights are exact: after every history,
all probabilities add up to 1.

The corpus is never moved word by word. Each task turns its documents into
blocks of word numbers and asks only for what is distinct in a block:

1. ``blocks``: documents as numbers into the block's own word list, stored.
2. ``words``: the lists of all blocks meet by a hash of the word and are
   answered with corpus-wide ids and counts, stored.
3. ``bigrams``: distinct pairs of each block meet by history and are answered
   with corpus-wide counts and what the history's back-off weight needs, stored.
4. Each block looks up its pairs and adds up its documents.

A frequent word or pair costs one entry per block, however often it occurs.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.batches import in_short_batches
from playmart.session import fresh_dir, read_table

#: Counts up to this one are discounted.
DISCOUNTED = 5
#: Words per block: memory per task, and how far repeated words are gathered.
BLOCK_WORDS = 1_500_000

UNKNOWN, BEGIN, FIRST_WORD = 0, 1, 2  # word ids; BEGIN is the history of a text's first word

BLOCKS = ("block string, doc_ids array<long>, trained binary, lengths binary, codes binary, places binary, "
          "words binary, counts binary")
WORD_LISTS = "bucket int, block string, words binary, counts binary"
WORD_ANSWERS = "bucket int, block string, ids binary, counts binary, tally array<long>"
PAIR_LISTS = "bucket int, block string, histories binary, words binary, word_counts binary, counts binary"
PAIR_ANSWERS = "bucket int, block string, counts binary, history binary, tally array<long>"
SCORES = "doc_id long, trained boolean, n_tokens long, n_known long, base_score double, score double"


def _bytes(values: np.ndarray) -> bytes:
    """Integers compressed plane by plane: all lowest bytes first, and so on,
    so that the zeros of small numbers take no room."""
    planes = values.astype("<i8").view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(planes.tobytes(), 1)


def _longs(values: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(values), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<i8").ravel()


def tally(counts: np.ndarray) -> list[int]:
    """The sum of all counts, how many there are, and how many are 1, 2, ..."""
    return [int(counts.sum()), int((counts > 0).sum()),
            *np.bincount(counts[counts <= DISCOUNTED + 1], minlength=DISCOUNTED + 2)[1:].tolist()]


def discounts(count_of_counts: list[int]) -> np.ndarray:
    """The share of each count 0, 1, ..., DISCOUNTED that is kept (Katz's
    Good-Turing ratios). Where too few counts give no ratio between 0 and 1,
    r / (r + 1) is taken."""
    n = np.array([0, *count_of_counts], np.float64)
    r = np.arange(1, DISCOUNTED + 1)
    with np.errstate(all="ignore"):
        beyond = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1]
        kept = ((r + 1) * n[r + 1] / (r * n[r]) - beyond) / (1 - beyond)
    valid = np.isfinite(kept) & (kept > 0) & (kept < 1)
    return np.concatenate([[0.0], np.where(valid, kept, r / (r + 1))])


def discounted(counts: np.ndarray, kept: np.ndarray) -> np.ndarray:
    return np.where(counts <= DISCOUNTED, kept[np.minimum(counts, DISCOUNTED)], 1.0) * counts


class Unigrams:
    """Probabilities of known words by their count, and of the unknown class."""

    def __init__(self, totals: list[int]) -> None:
        self.tokens, self.types, *of_counts = totals
        self.kept = discounts(of_counts)
        low = np.arange(1, DISCOUNTED + 1)
        freed = float(((1 - self.kept[1:]) * low * of_counts[:DISCOUNTED]).sum())
        # If no count is discounted, one more observation stands for the unknown.
        self.total = self.tokens + (freed == 0)
        self.unknown = (freed or 1.0) / self.total

    def __call__(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, discounted(counts, self.kept) / self.total, self.unknown)


def _by_bucket(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts keys of a bucket together, and where each bucket starts."""
    bucket = keys % buckets
    order = np.argsort(bucket, kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1))


def _make_blocks(buckets: int):
    """Documents (doc_id, trained, text) to rows of BLOCKS. The words' hashes and
    counts are in bucket order; ``places`` has the number of each in ``codes``."""
    def closed(ids: list, trained: list, docs: list, numbers: dict) -> pd.DataFrame:
        lengths = np.array([len(d) for d in docs], np.int64)
        codes = np.concatenate(docs)
        counts = np.bincount(codes[np.repeat(trained, lengths)], minlength=len(numbers))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, numbers), np.uint64, len(numbers)).view(np.int64)
        places, _ = _by_bucket(hashes, buckets)
        return pd.DataFrame([(uuid.uuid4().hex, ids, np.array(trained).tobytes(), _bytes(lengths), _bytes(codes),
                              _bytes(places), _bytes(hashes[places]), _bytes(counts[places]))],
                            columns=["block", "doc_ids", "trained", "lengths", "codes", "places", "words", "counts"])

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, trained, docs, size = [], [], [], 0
        numbers: defaultdict[bytes, int] = defaultdict()
        numbers.default_factory = numbers.__len__
        for batch in batches:
            for doc_id, learn, text in zip(batch["doc_id"].astype("Int64"), batch["trained"], batch["text"]):
                words = text.encode("utf-8", "replace").lower().split()
                words.append(b"")  # the end of the text
                ids.append(None if doc_id is pd.NA else int(doc_id))
                trained.append(bool(learn))
                docs.append(np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words)))
                size += len(words)
                if size >= BLOCK_WORDS:
                    yield closed(ids, trained, docs, numbers)
                    ids, trained, docs, size = [], [], [], 0
                    numbers.clear()
        if docs:
            yield closed(ids, trained, docs, numbers)
    return blocks


def _put_back(answers: list, field: str, order: np.ndarray) -> np.ndarray:
    """The values of all buckets' answers, in the order in which the block asked."""
    out = np.empty(len(order), np.int64)
    out[order] = np.concatenate([_longs(a[field]) for a in sorted(answers, key=lambda a: a["bucket"])])
    return out


def _word_lists(buckets: int):
    def lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples():
                words, counts = _longs(b.words), _longs(b.counts)
                at = np.searchsorted(words % buckets, np.arange(buckets + 1))
                yield pd.DataFrame([(k, b.block, _bytes(words[at[k]:at[k + 1]]), _bytes(counts[at[k]:at[k + 1]]))
                                    for k in range(buckets) if at[k] < at[k + 1]],
                                   columns=["bucket", "block", "words", "counts"])
    return lists


def _answer_words(buckets: int):
    def answer(key: tuple, lists: pd.DataFrame) -> pd.DataFrame:
        parts = [_longs(w) for w in lists["words"]]
        words = np.concatenate(parts)
        distinct, where = np.unique(words, return_inverse=True)
        counts = np.zeros(len(distinct), np.int64)
        np.add.at(counts, where, np.concatenate([_longs(c) for c in lists["counts"]]))
        ids = np.where(counts > 0, np.arange(len(distinct)) * buckets + key[0] + FIRST_WORD, UNKNOWN)
        ends = np.cumsum([len(part) for part in parts])
        return pd.DataFrame({
            "bucket": key[0], "block": lists["block"],
            "ids": [_bytes(ids[w]) for w in np.split(where, ends[:-1])],
            "counts": [_bytes(counts[w]) for w in np.split(where, ends[:-1])],
            "tally": [tally(counts)] + [None] * (len(lists) - 1)})
    return answer


class _Block:
    """A block with its words' ids and counts filled in, and its distinct pairs."""

    def __init__(self, row, buckets: int) -> None:
        self.lengths = _longs(row.lengths)
        self.trained = np.frombuffer(row.trained, bool)
        self.codes = _longs(row.codes)
        places = _longs(row.places)
        self.ids, self.counts = (_put_back(row.word_answers, f, places) for f in ("ids", "counts"))
        self.starts = np.cumsum(self.lengths) - self.lengths
        # Code 0 as a history is the begin: no word follows the end of a text.
        before = np.concatenate([self.codes[:1] * 0, self.codes[:-1]])
        before[self.starts] = len(self.ids)
        pairs, self.pair_of_token = np.unique(before << 32 | self.codes, return_inverse=True)
        self.histories = np.append(self.ids, BEGIN)[pairs >> 32]
        self.words = pairs & 0xFFFFFFFF
        self.order, self.at = _by_bucket(self.histories, buckets)


def _pair_lists(buckets: int):
    def lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                b = _Block(row, buckets)
                counts = np.bincount(b.pair_of_token[np.repeat(b.trained, b.lengths)], minlength=len(b.words))
                yield pd.DataFrame([(k, row.block, _bytes(b.histories[own]), _bytes(b.ids[b.words[own]]),
                                     _bytes(b.counts[b.words[own]]), _bytes(counts[own]))
                                    for k in range(buckets) if len(own := b.order[b.at[k]:b.at[k + 1]])],
                                   columns=[c.split()[0] for c in PAIR_LISTS.split(", ")])
    return lists


def _answer_pairs(unigrams: Unigrams):
    def answer(key: tuple, lists: pd.DataFrame) -> pd.DataFrame:
        parts = [_longs(c) for c in lists["counts"]]
        count = np.concatenate(parts)
        history, word, word_count = (np.concatenate([_longs(v) for v in lists[c]])
                                     for c in ("histories", "words", "word_counts"))
        order = np.lexsort((word, history))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(history[order]) != 0) | (np.diff(word[order]) != 0)
        first = np.flatnonzero(new)
        pair = np.empty(len(order), np.int64)
        pair[order] = np.cumsum(new) - 1
        counts = np.add.reduceat(count[order], first)
        known, history_of = np.unique(history[order][first], return_inverse=True)
        # What a back-off weight needs: all counts, how many are 1, 2, ..., and
        # the unigram mass of what was seen (as the bits of a double).
        seen = counts > 0
        facts = np.stack([np.bincount(history_of, counts, len(known)).astype(np.int64),
                          *(np.bincount(history_of, counts == r, len(known)).astype(np.int64)
                            for r in range(1, DISCOUNTED + 1)),
                          np.bincount(history_of, np.where(seen, unigrams(word_count[order][first]), 0.0),
                                      len(known)).view(np.int64)], 1)
        answers, at = [], 0
        for part in parts:
            own = pair[at:at + len(part)]
            asked = np.unique(history_of[own])
            answers.append((_bytes(counts[own]), _bytes(np.column_stack([known[asked], facts[asked]]).T.ravel())))
            at += len(part)
        return pd.DataFrame({"bucket": key[0], "block": lists["block"], "counts": [c for c, _ in answers],
                             "history": [h for _, h in answers],
                             "tally": [tally(np.where(known[history_of] == UNKNOWN, 0, counts))]
                             + [None] * (len(lists) - 1)})
    return answer


def pair_probabilities(counts: np.ndarray, words: np.ndarray, totals: np.ndarray, low: np.ndarray,
                       seen: np.ndarray, kept: np.ndarray) -> np.ndarray:
    """P(word | history) from the pair's count, the word's unigram probability
    and the history's facts: its total, counts of counts and seen unigram mass."""
    freed = low @ ((1 - kept[1:]) * np.arange(1, DISCOUNTED + 1))
    total = totals + (freed == 0)
    back_off = np.where(freed == 0, 1.0, freed) / total / np.maximum(1 - seen, 1e-300)
    return np.where(totals == 0, words, np.where(counts > 0, discounted(counts, kept) / total, back_off * words))


def _score(buckets: int, unigrams: Unigrams, kept: np.ndarray):
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                b = _Block(row, buckets)
                counts = _put_back(row.pair_answers, "counts", b.order)
                facts = np.concatenate([_longs(a["history"]).reshape(DISCOUNTED + 3, -1).T for a in row.pair_answers])
                facts = facts[np.argsort(facts[:, 0])]
                facts = facts[np.searchsorted(facts[:, 0], b.histories)]
                unknown = b.histories == UNKNOWN
                chances = pair_probabilities(
                    counts, unigrams(b.counts)[b.words], np.where(unknown, 0, facts[:, 1]), facts[:, 2:-1],
                    np.ascontiguousarray(facts[:, -1]).view(np.float64), kept)
                base = np.log10((b.counts + 1) / (unigrams.tokens + unigrams.types + 1))
                yield pd.DataFrame({
                    "doc_id": pd.array(row.doc_ids, "Int64"), "trained": b.trained, "n_tokens": b.lengths,
                    "n_known": np.add.reduceat((b.counts > 0).astype(np.int64)[b.codes], b.starts),
                    "base_score": np.add.reduceat(base[b.codes], b.starts),
                    "score": np.add.reduceat(np.log10(chances)[b.pair_of_token], b.starts)})
    return score


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _totals(answers: DataFrame) -> list[int]:
    size = DISCOUNTED + 3
    found = answers.where("tally is not null").agg(*[F.sum(F.col("tally")[i]) for i in range(size)]).first()
    return [n or 0 for n in found]


def score_documents(docs: DataFrame, trained: F.Column) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) by a model learned from those
    where ``trained`` is true.

    Words are split at ASCII white space with A-Z in lower case, and the end of
    a text counts as a word; a null text is just an end. Returns doc_id,
    trained, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (log10 by add-one unigrams) and score (log10 by the model).
    Without training rows every word is unknown and has probability 1. Other
    columns are ignored; repeated rows are scored each.
    """
    spark, path = docs.sparkSession, fresh_dir(docs.sparkSession, "language-model")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = _stored(in_short_batches(docs).select("doc_id", F.coalesce(trained, F.lit(False)).alias("trained"),
                                 F.coalesce("text", F.lit("")).alias("text")).mapInPandas(_make_blocks(buckets), BLOCKS),
                     f"{path}/blocks")
    words = _stored(blocks.select("block", "words", "counts").mapInPandas(_word_lists(buckets), WORD_LISTS)
                    .groupBy("bucket").applyInPandas(_answer_words(buckets), WORD_ANSWERS), f"{path}/words")
    unigrams = Unigrams(_totals(words))
    known = blocks.drop("words", "counts").join(
        words.groupBy("block").agg(F.collect_list(F.struct("bucket", "ids", "counts")).alias("word_answers")), "block")
    bigrams = _stored(known.mapInPandas(_pair_lists(buckets), PAIR_LISTS)
                      .groupBy("bucket").applyInPandas(_answer_pairs(unigrams), PAIR_ANSWERS), f"{path}/bigrams")
    kept = discounts(_totals(bigrams)[2:])
    answered = known.join(
        bigrams.groupBy("block").agg(F.collect_list(F.struct("bucket", "counts", "history")).alias("pair_answers")),
        "block")
    return (answered.mapInPandas(_score(buckets, unigrams, kept), SCORES)
            .withColumn("train_tokens", F.lit(unigrams.tokens).cast("long")))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability; one seventh of the documents, by a
    checksum of the id, is held out of training."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    scores = score_documents(read_table(spark, data_dir, "documents"), ~held_out)
    return scores.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
