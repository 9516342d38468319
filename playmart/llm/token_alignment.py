"""How the tokens of two tokenizers line up over the same texts.

Both tokenizers cut a text's bytes into ranges. All ranges are sorted by where
they start, with the furthest end so far kept as a running maximum: a range that
starts at that maximum opens a new group, as no token of either side reaches
across. Within a group, every pair of ranges that overlap is formed; the pairs
that end together are links. Counted over a whole corpus, links tell which token
of one vocabulary stands for which of the other.

The ids of a link end on the same bytes, so one token's bytes are the end of the
other's. That leaves at most as many different links as the two vocabularies
have bytes, half a million or so, however large the corpus is: their counts fit
in one small table that every task can hold.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from playmart.llm.batches import in_short_batches
from playmart.session import fresh_dir, read_table

BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"

#: Characters of text aligned at a time; a longer text is aligned by itself.
SLICE_CHARS = 1 << 19

#: The vocabulary never joins tokens across these pieces of a text. A task
#: remembers the ids of so many.
PIECES = regex.compile(r" ?\S+|\s+(?!\S)|\s+")
KNOWN_PIECES = 500_000

RESULTS = {"n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "links": "binary",
           "groups_sha256": "string"}


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary:
    printable Latin-1 characters for themselves, the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Alignment(NamedTuple):
    """Tokens of both sides by group, and the pairs of tokens that overlap."""

    group_a: np.ndarray
    group_b: np.ndarray
    n_groups: int
    pair_a: np.ndarray
    pair_b: np.ndarray
    ends_together: np.ndarray


def align(lengths_a: np.ndarray, lengths_b: np.ndarray) -> Alignment:
    """Align two sequences of adjacent ranges that cover the same bytes."""
    ends_a, ends_b = np.cumsum(lengths_a), np.cumsum(lengths_b)
    ends = np.concatenate([ends_a, ends_b])
    starts = ends - np.concatenate([lengths_a, lengths_b])
    order = np.lexsort((ends, starts))
    furthest = np.maximum.accumulate(ends[order])
    opens = starts[order] >= np.concatenate([[0], furthest])[:-1]
    group = np.empty(len(ends), np.int64)
    group[order] = np.cumsum(opens) - 1
    # The ranges of b that overlap one of a follow each other.
    first = np.searchsorted(ends_b, ends_a - lengths_a, "right")
    last = np.searchsorted(ends_b, ends_a, "left")
    sizes = last - first + 1
    pair_a = np.repeat(np.arange(len(ends_a)), sizes)
    pair_b = np.arange(len(pair_a)) + np.repeat(first - (np.cumsum(sizes) - sizes), sizes)
    return Alignment(group[:len(ends_a)], group[len(ends_a):], int(opens.sum()), pair_a, pair_b,
                     ends_a[pair_a] == ends_b[pair_b])


class TokenizerPair:
    """A byte-level tokenizer (a) and a piece tokenizer (b) that puts a space
    before each text, so that a gets the text with that space."""

    def __init__(self, byte_vocabulary: str, piece_vocabulary: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        self.a = Tokenizer.from_str(byte_vocabulary)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.known: dict[str, bytes] = {}
        self.b = SentencePieceProcessor(model_proto=piece_vocabulary)
        byte_of = byte_characters()
        self.bytes_a = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.bytes_a[i] = bytes(map(byte_of.__getitem__, token))
        size = self.b.get_piece_size()
        self.bytes_b = [bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(self.b.id_to_piece(list(range(size))))]
        self.length_a, self.length_b = (np.array(list(map(len, own)), np.int64) for own in (self.bytes_a, self.bytes_b))
        self.link_type = np.min_scalar_type(len(self.bytes_a) * size)
        # How an id is written: after a token of its own side, or as the first of a group's side.
        self.written = [mark + str(i) for n, first in ((len(self.bytes_a), ";"), (size, "|"))
                        for i in range(n) for mark in (",", first)]

    def learn(self, pieces: list[str]) -> None:
        """Find the ids of new pieces of text in one call. A piece whose tokens
        hold other bytes gets none."""
        encoding = self.a.encode(pieces, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(encoding.ids, "<u4")
        ends = np.cumsum(np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(pieces))).tolist()
        for piece, start, end in zip(pieces, [0, *ends], ends):
            same = b"".join(map(self.bytes_a.__getitem__, ids[start:end].tolist())) == piece.encode()
            self.known[piece] = ids[start:end].tobytes() if same else b""

    def tokens(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Each text's ids of both sides; none where either side changes the text."""
        if len(self.known) > KNOWN_PIECES:
            self.known = {}
        spaced = [" " + text if text else "" for text in texts]
        split = list(map(PIECES.findall, spaced))
        self.learn(list({piece for own in split for piece in own}.difference(self.known)))
        for text, pieces, b in zip(spaced, split, self.b.encode(texts, num_threads=1)):
            raw, a = text.encode(), np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), "<u4")
            same = self.length_a[a].sum() == len(raw) and b"".join(map(self.bytes_b.__getitem__, b)) == raw
            yield (a, np.array(b, np.int64)) if same else (a[:0], a[:0])

    def align_texts(self, texts: list[str]) -> Iterator[tuple[int, int, int, int, bytes, str]]:
        """The RESULTS of each text. Texts lie end to end, so their groups never mix."""
        found = list(self.tokens(texts))
        sizes_a, sizes_b = (np.array([len(own[side]) for own in found], np.int64) for side in (0, 1))
        a, b = (np.concatenate([own[side] for own in found]).astype(np.int64) for side in (0, 1))
        aligned = align(self.length_a[a], self.length_b[b])
        links_a, links_b = aligned.pair_a[aligned.ends_together], aligned.pair_b[aligned.ends_together]
        links = (a[links_a] * len(self.bytes_b) + b[links_b]).astype(self.link_type)
        # In the written form, a group's tokens of side a come before those of b.
        in_a, in_b = (np.bincount(own, minlength=aligned.n_groups) for own in (aligned.group_a, aligned.group_b))
        codes = np.empty(len(a) + len(b), np.int64)
        for ids, group, offset, other in ((a, aligned.group_a, 0, np.cumsum(in_b) - in_b),
                                          (b, aligned.group_b, 2 * len(self.bytes_a), np.cumsum(in_a))):
            first = np.diff(group, prepend=-1) > 0
            codes[np.arange(len(ids)) + other[group]] = offset + 2 * ids + first
        written = list(map(self.written.__getitem__, codes.tolist()))
        ends_a, ends = np.cumsum(sizes_a), np.cumsum(sizes_a + sizes_b)
        link_ends = np.searchsorted(links_a, ends_a)
        start = link_start = 0
        for n_a, n_b, end_a, end, link_end in zip(sizes_a.tolist(), sizes_b.tolist(), ends_a.tolist(), ends.tolist(),
                                                  link_ends.tolist()):
            groups = int(aligned.group_a[end_a - 1] - aligned.group_a[end_a - n_a] + 1) if n_a else 0
            text = "".join(written[start:end])[1:]
            yield (n_a, n_b, groups, link_end - link_start, links[link_start:link_end].tobytes(),
                   hashlib.sha256(text.encode()).hexdigest() if n_a else "")
            start, link_start = end, link_end


def slices(texts: list[str]) -> Iterator[list[str]]:
    """The texts in order, a bounded number of characters at a time."""
    own: list[str] = []
    size = 0
    for text in texts:
        if own and size + len(text) > SLICE_CHARS:
            yield own
            own, size = [], 0
        own.append(text)
        size += len(text)
    if own:
        yield own


@lru_cache(maxsize=1)
def _pair(byte_vocabulary: str, piece_vocabulary: bytes) -> TokenizerPair:
    return TokenizerPair(byte_vocabulary, piece_vocabulary)


def read_vocabularies(folder: str | None = None) -> tuple[str, bytes]:
    """Both tokenizer files, by default from the folder that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_VOCABULARY), encoding="utf-8") as a, \
            open(os.path.join(folder, PIECE_VOCABULARY), "rb") as b:
        return a.read(), b.read()


def align_documents(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: bytes) -> DataFrame:
    """``docs`` with the RESULTS columns: tokens of both sides, groups and links
    of each text, the links as ids (a times the size of b's vocabulary, plus b)
    in little-endian integers, and a digest of the groups written as
    ``a1,a2|b1;a3|b2,b3``.

    A null or empty text, or one that a tokenizer does not give back byte for
    byte, has no tokens: counts are 0 and the digest is empty. Existing columns
    of these names are replaced; repeated rows are aligned each by itself.
    """
    shared = docs.sparkSession.sparkContext.broadcast((byte_vocabulary, piece_vocabulary))

    @F.pandas_udf(", ".join(map(" ".join, RESULTS.items())))
    def aligned(texts: pd.Series) -> pd.DataFrame:
        pair = _pair(*shared.value)
        rows = [row for own in slices(texts.fillna("").tolist()) for row in pair.align_texts(own)]
        return pd.DataFrame(rows, columns=list(RESULTS))

    rest = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in RESULTS]
    nested = "__aligned"
    return (in_short_batches(docs).select(*rest, aligned("text").alias(nested))
            .select(*rest, *[F.col(f"{nested}.{c}").alias(c) for c in RESULTS]))


def link_counts(aligned: DataFrame, link_type: np.dtype) -> DataFrame:
    """(link, n): how many times each id pair is linked in all texts."""
    name = np.dtype(link_type).str

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            link, n = np.unique(np.frombuffer(b"".join(batch["links"]), name), return_counts=True)
            yield pd.DataFrame({"link": link.astype(np.int64), "n": n})

    return aligned.select("links").mapInPandas(count, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))


def with_link_counts(aligned: DataFrame, counts: DataFrame, pieces: int, link_type: np.dtype) -> DataFrame:
    """``aligned`` with ``n_best``, the links whose count is the highest of all
    links of their b id (ties included), and ``count_sum``, the sum of the links'
    counts. ``counts`` is bounded by the vocabularies (see the module's top)."""
    name = np.dtype(link_type).str
    table = counts.toArrow().sort_by("link")
    link, n = table["link"].to_numpy(), table["n"].to_numpy()
    highest = np.zeros(pieces, np.int64)
    np.maximum.at(highest, link % pieces, n)
    shared = aligned.sparkSession.sparkContext.broadcast((link, n, n == highest[link % pieces]))

    @F.pandas_udf("n_best long, count_sum long")
    def scored(links: pd.Series) -> pd.DataFrame:
        link, n, best = shared.value
        places = [np.searchsorted(link, np.frombuffer(own, name).astype(np.int64)) for own in links]
        return pd.DataFrame({"n_best": [int(best[at].sum()) for at in places],
                             "count_sum": [int(n[at].sum()) for at in places]})

    rest = [f"`{c}`" for c in aligned.columns if c.lower() not in ("n_best", "count_sum")]
    return (aligned.select(*rest, scored("links").alias("__scored"))
            .select(*rest, "__scored.n_best", "__scored.count_sum"))


def document_alignments(spark: SparkSession, data_dir: str, vocabularies: str | None = None) -> DataFrame:
    """How every document's tokens of both vocabularies line up, and how usual
    its links are in the whole corpus. The aligned texts are stored once below
    the shared folder, then read to count the links and to look them up."""
    byte_vocabulary, piece_vocabulary = read_vocabularies(vocabularies)
    pair, path = _pair(byte_vocabulary, piece_vocabulary), fresh_dir(spark, "token-alignment")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    align_documents(docs, byte_vocabulary, piece_vocabulary).drop("text").write.parquet(path)
    aligned = spark.read.parquet(path)
    return with_link_counts(aligned, link_counts(aligned, pair.link_type), len(pair.bytes_b), pair.link_type).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
