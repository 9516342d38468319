"""Byte-level BPE encoding and decoding of whole texts.

The vocabulary is a rank file: one base64 token and its rank per line. A text
is cut into pieces by a pattern and each piece starts as single bytes; the
adjacent pair whose joined bytes have the lowest rank is merged, leftmost
first, until no pair is in the vocabulary.

The next pair comes from a queue with one bucket per rank. Buckets hold
positions in a linked list of tokens, and a two-level bitmap marks the buckets
in use, so finding the lowest rank is two find-first-set steps however long
the piece is. Merging leaves old queue entries in place; they are skipped when
they come up. A piece of n bytes takes about n log n steps, which matters for
pieces of many thousand bytes.
"""

from __future__ import annotations

import base64
import os
from array import array
from functools import lru_cache
from heapq import heappop, heappush

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.batches import in_short_batches
from playmart.session import read_table

VOCABULARY = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Encoded pieces a task remembers: the newest ones, and as many from before
#: that; and the longest piece worth remembering.
CACHED_PIECES, CACHED_LENGTH = 300_000, 64


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of one piece."""
    if piece in ranks:
        return [ranks[piece]]
    n, rank_of = len(piece), ranks.get
    # Token at i covers piece[i:after[i]]; before[i] is where the token left of it starts.
    after, before = list(range(1, n + 2)), list(range(-1, n))
    # Rank of the token at i joined with the next one.
    joined = [*[rank_of(piece[i:i + 2]) for i in range(n - 1)], None]
    merged = {}
    # The queue: positions by rank, a bit per rank in words of 256, and a bit per word in use.
    buckets: dict[int, list[int]] = {}
    for i, rank in enumerate(joined):
        if rank in buckets:
            buckets[rank].append(i)
        elif rank is not None:
            buckets[rank] = [i]
    words: dict[int, int] = {}
    for rank in buckets:
        words[rank >> 8] = words.get(rank >> 8, 0) | 1 << (rank & 255)
    used = sum([1 << word for word in words])
    while used:
        word = (used & -used).bit_length() - 1
        bits = words[word]
        rank = word << 8 | (bits & -bits).bit_length() - 1
        bucket = buckets[rank]
        if len(bucket) > 1:
            i = heappop(bucket)
        else:
            i = bucket[0]
            del buckets[rank]
            words[word] = bits = bits & bits - 1
            if not bits:
                del words[word]
                used &= used - 1
        if joined[i] != rank:
            continue  # one of the two tokens has been merged since
        merged[i], gone, left = rank, after[i], before[i]
        end = after[i] = after[gone]
        joined[gone] = joined[i] = None
        if end < n:
            before[end] = i
            joined[i] = rank_of(piece[i:after[end]])
        if left >= 0:
            joined[left] = rank_of(piece[left:end])
        for at in (i, left) if left >= 0 else (i,):
            rank = joined[at]
            if rank is None:
                continue
            if rank in buckets:
                heappush(buckets[rank], at)
                continue
            buckets[rank] = [at]
            word = rank >> 8
            if word in words:
                words[word] |= 1 << (rank & 255)
            else:
                words[word] = 1 << (rank & 255)
                used |= 1 << word
    ids, i = [], 0
    while i < n:
        ids.append(merged[i] if i in merged else ranks[piece[i:i + 1]])
        i = after[i]
    return ids


class Codec(dict):
    """Encodes and decodes; as a dict, it remembers pieces with their ids as bytes."""

    def __init__(self, rank_file: bytes, pattern: str = PATTERN) -> None:
        super().__init__()
        self.earlier: dict[str, bytes] = {}
        pairs = [line.split() for line in rank_file.splitlines() if line.strip()]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = [b""] * (max(self.ranks.values(), default=-1) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.pieces = regex.compile(pattern)

    def __missing__(self, piece: str) -> bytes:
        ids = self.earlier.get(piece)
        if ids is None:
            ids = array("I", merge_piece(piece.encode("utf-8"), self.ranks)).tobytes()
        if len(piece) <= CACHED_LENGTH:
            if len(self) >= CACHED_PIECES:
                self.earlier = dict(self)
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.__getitem__, self.pieces.findall(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, array("I", ids)))


@lru_cache(maxsize=2)
def _codec(rank_file: bytes, pattern: str) -> Codec:
    return Codec(rank_file, pattern)


def read_vocabulary(path: str | None = None) -> bytes:
    """The rank file, by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, rank_file: bytes, pattern: str = PATTERN) -> DataFrame:
    """``docs`` with ``token_ids``, the text's ids as little-endian unsigned
    32-bit integers (binary), and ``n_tokens``. A null text counts as empty and
    has no ids; existing columns of these names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return texts.fillna("").map(_codec(shared.value, pattern).encode)

    return (in_short_batches(docs).withColumn("token_ids", encode("text"))
            .withColumn("n_tokens", (F.length("token_ids") / 4).cast("long")))


def decode_ids(encoded: DataFrame, rank_file: bytes, pattern: str = PATTERN) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that ``token_ids`` stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(rank_file)

    @F.pandas_udf("binary")
    def decode(ids: pd.Series) -> pd.Series:
        return ids.map(_codec(shared.value, pattern).decode)

    return encoded.withColumn("decoded", decode("token_ids"))


def round_trip(docs: DataFrame, rank_file: bytes, pattern: str = PATTERN) -> DataFrame:
    """``docs`` with the columns of both ``encode_texts`` and ``decode_ids``. Used
    one after the other, they would have Spark encode every text twice."""
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)

    @F.pandas_udf("token_ids binary, decoded binary")
    def both(texts: pd.Series) -> pd.DataFrame:
        codec = _codec(shared.value, pattern)
        ids = list(map(codec.encode, texts.fillna("")))
        return pd.DataFrame({"token_ids": ids, "decoded": list(map(codec.decode, ids))})

    rest = [f"`{c}`" for c in docs.columns if c.lower() not in ("token_ids", "decoded", "n_tokens")]
    return (in_short_batches(docs).select(*rest, both("text").alias("__both"))
            .select(*rest, "__both.token_ids", "__both.decoded")
            .withColumn("n_tokens", (F.length("token_ids") / 4).cast("long")))


def encoding_digests(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and SHA-256 digests of every document's ids and of the text
    decoded from them, which equals the digest of the source text."""
    rank_file = read_vocabulary(vocabulary)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return round_trip(docs, rank_file).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
