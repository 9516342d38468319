"""Phrases whose words stand together far more often than chance would have it.

A phrase of two to five words is cut in two in every way; with a, l and r for
how often it and its two parts occur among n words, the cut scores
1000 * a * n / (l * r), and the lowest cut counts. A phrase that never occurs
outside one longer phrase is left out in its favour.

The search goes from the rarest words on. Of a phrase's words, the first and the
last each occur at least as often as the phrase, and what is left after a cut
at either end does too, so no phrase scores above 1000 * n / (count of its first
or last word). Each round takes the next rarest words of a language, grows
phrases from them one word at a time on either side, counting only what extends
a frequent phrase, and stops once enough phrases score above all that the
remaining words could still give.

Texts are stored once as 64-bit codes of their words, which every round reads.
Which words and phrases to grow is passed on as a bitmap of fixed size: a phrase
let through by mistake is counted like the others and does no harm.
"""

from __future__ import annotations

import itertools
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, reduce
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from playmart.llm.batches import in_short_batches
from playmart.session import fresh_dir, read_table

LONGEST, LEAST_COUNT, TOP = 5, 100, 2000

#: The first round takes words that occur up to this many times as often as the
#: rarest, each later one goes on by this factor.
ROUND_FACTOR = 16

#: What ends a piece of text becomes a line feed, a tab a space.
SIMPLER = bytes.maketrans((ascii_uppercase + ".,;:!?\v\f\r\t").encode(), (ascii_lowercase + "\n" * 9 + " ").encode())
#: Stands between pieces; no UTF-8 text holds this byte.
BREAK = b"\xff"

BITMAP_BITS = 25
KNOWN_WORDS = 150_000
#: Multiplier that joins word codes to a phrase code.
STEP = np.uint64(0x9E3779B97F4A7C15)

#: Groups that a language's phrases are ranked in first, so that no task ranks all.
RANK_GROUPS = 200


def words_of(text: str) -> list[bytes]:
    """The text's words, A-Z in lower case, with BREAK where a piece ends."""
    return text.encode().translate(SIMPLER).replace(b"\n", b" " + BREAK + b" ").split()


class WordCodes(dict):
    """Codes of words; a break is 0."""

    def __init__(self, seed: int) -> None:
        super().__init__({BREAK: 0})
        self.seed = seed

    def __missing__(self, word: bytes) -> int:
        if len(self) > KNOWN_WORDS:
            self.clear()
            self[BREAK] = 0
        code = self[word] = xxh64_intdigest(word, self.seed) or 1
        return code


@lru_cache(maxsize=1)
def _codes(seed: int) -> WordCodes:
    return WordCodes(seed)


def phrase_codes(words: np.ndarray, length: int) -> np.ndarray:
    """The code of the phrase of ``length`` words from each place on."""
    n = max(len(words) - length + 1, 0)
    code = words[:n].copy()
    for i in range(1, length):
        code *= STEP
        code += words[i:i + n]
    return code


def holds(bitmap: np.ndarray, codes: np.ndarray) -> np.ndarray:
    at = codes & np.uint64((1 << BITMAP_BITS) - 1)
    return (bitmap[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def bitmap_of(codes: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that marks the values of column ``code``."""
    at = F.col("code").bitwiseAND(F.lit((1 << BITMAP_BITS) - 1))
    rows = (codes.groupBy(F.shiftright(at, 6).alias("place"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(code & 63 AS int))")).alias("bits")).toArrow())
    bitmap = np.zeros(1 << BITMAP_BITS - 6, np.uint64)
    bitmap[rows["place"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return bitmap


def pack_bitmap(bitmap: np.ndarray) -> bytes:
    return zlib.compress(bitmap.tobytes(), 1)


@lru_cache(maxsize=4)
def read_bitmap(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), np.uint64)


def by_language(docs: DataFrame) -> DataFrame:
    """(lang, text) without nulls: no language counts as ``und``, no text as empty."""
    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))


def count_words(docs: DataFrame, seed: int) -> DataFrame:
    """(lang, word, code, n) of every word."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = _codes(seed)
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                words: Counter[bytes] = Counter()
                for text in texts:
                    words.update(words_of(text))
                del words[BREAK]
                code = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
                yield pd.DataFrame({"lang": lang, "word": [w.decode() for w in words], "code": code.view(np.int64),
                                    "n": np.fromiter(words.values(), np.int64, len(words))})

    return (docs.mapInPandas(counted, "lang string, word string, code long, n long")
            .groupBy("lang", "word", "code").agg(F.sum("n").alias("n")))


def encode_words(docs: DataFrame, seed: int) -> DataFrame:
    """(lang, words): every text's word codes as unsigned 64-bit integers."""
    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        codes = _codes(seed)
        return texts.map(lambda text: np.array(list(map(codes.__getitem__, words_of(text))), np.uint64).tobytes())

    return docs.select("lang", encode("text").alias("words"))


class Frontier(NamedTuple):
    """What a round grows: phrases that begin or end with a word in ``ends`` and
    with none of earlier rounds (``taken``), as long as each of their ends is
    ``frequent`` and what they extend from there is in ``shorter``."""

    frequent: np.ndarray
    taken: np.ndarray
    ends: np.ndarray
    shorter: np.ndarray | None = None

    def phrases(self, words: np.ndarray, length: int) -> np.ndarray:
        """The phrases of ``length`` words to count, a row each time they occur."""
        n = max(len(words) - length + 1, 0)
        usable = holds(self.frequent, words) & ~holds(self.taken, words) & (words > 0)
        is_end = holds(self.ends, words) & usable
        places = np.flatnonzero((is_end[:n] | is_end[length - 1:]) & usable[:n] & usable[length - 1:])
        for i in range(1, length - 1):
            places = places[words[places + i] > 0]
        if self.shorter is not None:
            known = holds(self.shorter, phrase_codes(words, length - 1))
            places = places[(known[places] | ~is_end[places]) & (known[places + 1] | ~is_end[places + length - 1])]
        return words[places[:, None] + np.arange(length)]


def codes_of(phrases: np.ndarray) -> np.ndarray:
    """The code of each row of words, as ``phrase_codes`` gives it."""
    return reduce(lambda code, i: code * STEP + phrases[:, i], range(1, phrases.shape[1]), phrases[:, 0])


def with_code(phrases: DataFrame, length: int) -> DataFrame:
    @F.pandas_udf("long")
    def code(own: pd.Series) -> pd.Series:
        words = np.frombuffer(b"".join(own), ">u8").astype(np.uint64).reshape(-1, length)
        return pd.Series(codes_of(words).view(np.int64))

    return phrases.withColumn("code", code("phrase"))


def count_phrases(encoded: DataFrame, length: int, frontier: Frontier, least_count: int = LEAST_COUNT) -> DataFrame:
    """(lang, phrase, n) of the frontier's phrases of ``length`` words that occur
    ``least_count`` times."""
    packed = [bitmap is not None and pack_bitmap(bitmap) for bitmap in frontier]
    shared = encoded.sparkSession.sparkContext.broadcast(packed)

    def distinct(phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        code = codes_of(phrases)
        _, at, group, n = np.unique(code, return_index=True, return_inverse=True, return_counts=True)
        if (phrases[at][group] == phrases).all():
            return phrases[at], n
        return phrases, np.ones(len(code), np.int64)  # two phrases share a code: leave the sum to Spark

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _codes.cache_clear()  # the worker may have coded words before
        own = Frontier(*[read_bitmap(bitmap) if bitmap else None for bitmap in shared.value])
        for batch in batches:
            for lang, texts in batch.to_pandas().groupby("lang")["words"]:
                phrases, n = distinct(own.phrases(np.frombuffer(bytes(8).join(texts), np.uint64), length))
                data = pa.py_buffer(phrases.astype(">u8").tobytes())
                keys = pa.FixedSizeBinaryArray.from_buffers(pa.binary(8 * length), len(n), [None, data])
                columns = [pa.repeat(lang, len(n)), keys.cast(pa.binary()), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n"])

    return (encoded.mapInArrow(counted, "lang string, phrase binary, n long")
            .groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def part(first: Column, words: Column) -> Column:
    """``words`` words of column ``phrase`` from number ``first`` on."""
    return F.substring("phrase", 8 * first + 1, 8 * words)


def scored_phrases(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, n, score) of every phrase all of whose parts were
    counted, without those that a longer phrase stands for."""
    length = (F.length("phrase") / 8).cast("int")
    phrases = counts.where(length > 1)
    cuts = (phrases.select("lang", "phrase", F.col("n").alias("a"), length.alias("length"),
                           F.explode(F.sequence(F.lit(1), length - 1)).alias("k"))
            .withColumns({"left": part(F.lit(0), F.col("k")), "right": part(F.col("k"), F.col("length") - F.col("k"))}))
    parts = counts.select("lang", "phrase", "n")
    wide = "decimal(38,0)"  # products may pass 64 bits
    cut = (cuts.join(parts.toDF("lang", "left", "l"), ["lang", "left"])
           .join(parts.toDF("lang", "right", "r"), ["lang", "right"]).join(totals, "lang")
           .withColumn("score", F.expr(f"(1000 * cast(a AS {wide}) * n) div (cast(l AS {wide}) * r)")))
    lowest = (cut.groupBy("lang", "phrase", "a", "length", "n")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"), F.count("*").alias("cuts"))
              .where(F.col("cuts") == F.col("length") - 1)
              .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
    # If a longer phrase is as frequent, so is the one between them with one word more.
    longer = phrases.where(length > 2).select("lang", F.col("n").alias("a"), F.explode(F.array(
        part(F.lit(0), length - 1), part(F.lit(1), length - 1))).alias("phrase"))
    return lowest.join(longer, ["lang", "phrase", "a"], "left_anti")


def top_phrases(phrases: DataFrame, words: DataFrame, top: int) -> DataFrame:
    """Each language's first phrases, as text, with their rank."""
    length = (F.length("phrase") / 8).cast("int")
    spelt = (phrases.withColumn("at", F.explode(F.sequence(F.lit(0), length - 1)))
             .withColumn("part", part(F.col("at"), F.lit(1)))
             .join(words.select("lang", F.col("phrase").alias("part"), "word"), ["lang", "part"])
             .groupBy(*phrases.columns).agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
             .withColumn("phrase", F.array_join("words.word", " ")))
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    group = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANK_GROUPS))).orderBy(*order)
    first = spelt.withColumn("rank", F.row_number().over(group)).where(F.col("rank") <= top)
    return (first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
            .where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def mine_phrases(docs: DataFrame, top: int = TOP, least_count: int = LEAST_COUNT) -> DataFrame:
    """Each language's ``top`` phrases of ``docs`` (lang, text) by score, of those
    that occur ``least_count`` times, with the counts behind it (see the module's
    top).

    A null text counts as empty, a null language as ``und``; repeated rows count
    each time and further columns are ignored. A language without such phrases
    gives no rows.
    """
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "phrases")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    docs = in_short_batches(by_language(docs))
    for seed in itertools.count():
        all_words = stored(count_words(docs, seed), f"words-{seed}")
        if all_words.groupBy("lang", "code").count().where("count > 1").isEmpty():
            break  # else two words share a code: take other codes
    encoded = stored(encode_words(docs, seed), "texts")
    words = all_words.where(F.col("n") >= least_count).withColumn("phrase", F.unhex(F.lpad(F.hex("code"), 16, "0")))
    searched = totals = all_words.groupBy("lang").agg(F.sum("n").alias("n"))
    counts, settled, least = words.select("lang", "phrase", "n"), [], least_count
    frequent = bitmap_of(words)
    taken, known = np.zeros_like(frequent), {length: np.zeros_like(frequent) for length in range(2, LONGEST)}
    for number in itertools.count(1):
        below = least * ROUND_FACTOR
        # One row per language: a shuffled join would put a language's texts into one task.
        texts = encoded.join(F.broadcast(searched), "lang", "left_semi")
        ends = bitmap_of(words.where((F.col("n") >= least) & (F.col("n") < below)).join(searched, "lang", "left_semi"))
        for length in range(2, LONGEST + 1):
            frontier = Frontier(frequent, taken, ends, known.get(length - 1))
            found = stored(count_phrases(texts, length, frontier, least_count), f"round-{number}-length-{length}")
            counts = counts.union(found)
            if length < LONGEST:
                known[length] = known[length] | bitmap_of(with_code(found, length))
        taken = taken | ends
        # What the words still to come can score at most; nothing once all have been taken.
        bound = words.where(F.col("n") >= below).groupBy("lang").agg(F.min("n").alias("next"))
        limit = F.coalesce(F.expr("1000 * n div next"), F.lit(-1))
        phrases = stored(scored_phrases(counts.join(searched, "lang", "left_semi"), totals)
                         .join(bound, "lang", "left").where(F.col("score") > limit), f"round-{number}-scored")
        enough = (searched.join(bound, "lang", "left").join(phrases.groupBy("lang").count(), "lang", "left")
                  .withColumn("settled", F.col("next").isNull() | (F.coalesce("count", F.lit(0)) >= top)))
        enough = stored(enough.select("lang", "settled"), f"round-{number}-settled")
        settled.append(phrases.drop("next").join(enough.where("settled"), "lang", "left_semi"))
        searched, least = enough.where("not settled"), below
        if searched.isEmpty():
            return top_phrases(reduce(DataFrame.union, settled), words, top)


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases that mark each language of the documents."""
    return mine_phrases(read_table(spark, data_dir, "documents"))
