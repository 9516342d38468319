"""Tokenized documents in files of word-aligned packed ids.

Texts are tokenized, put in doc_id order and packed with Simple-8b: a 64-bit
word holds a 4-bit selector and 60 bits shared by as many ids as fit at one
width, from 60 ids of one bit to one id of 60 bits. For an id that needs more,
an escape word holds its place in a list of full-width ids.

The files are Parquet, so Spark commits them as a whole and any engine opens
them. A row is a chunk of whole documents: their ids and lengths, the packed
words, and for every block of ``BLOCK_IDS`` ids the word it starts at. A
block is packed by itself, so readers decode from any block on, all words of a
width at once.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from playmart.llm.batches import in_short_batches
from playmart.session import fresh_dir, read_table

VOCABULARY = "word_bpe_49k.json"
END_ID = 1

#: Ids per word by selector, each taking 60 // count bits. Selector 0 is the escape.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
BLOCK_IDS = 1024
#: A chunk is closed once it holds this many ids.
CHUNK_IDS = 1 << 17

CHUNK_SCHEMA = ("part int, chunk_start long, n_ids long, doc_ids array<long>, doc_lengths array<long>, "
                "words binary, block_offsets binary, wide_ids binary")

#: Pieces of text between blanks whose ids a task remembers: the newest ones,
#: and as many from before that.
CACHED_PIECES = 600_000
CACHED_MARKS = 10_000
TEXTS_PER_CALL = 500
#: Letters with one lower case and no other way to write them, then ASCII punctuation.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed words, the word each block starts at, and the ids too wide to pack."""
    n = len(ids)
    at = np.arange(n)
    block_end = np.minimum((at // BLOCK_IDS + 1) * BLOCK_IDS, n)
    # A row per block. A word may reach past its block's end: what is missing there is zero.
    rows = np.zeros((-(-n // BLOCK_IDS), BLOCK_IDS + COUNTS.max()), ids.dtype)
    rows[:, :BLOCK_IDS] = np.pad(ids, (0, -n % BLOCK_IDS)).reshape(-1, BLOCK_IDS)
    selector, widest = np.zeros((len(rows), BLOCK_IDS), np.int8), int(ids.max(initial=0)).bit_length()
    for s in range(len(COUNTS) - 1, 0, -1):  # the fullest word that fits is set last
        if s > 1 and WIDTHS[s - 1] >= widest:
            continue  # then all fit the next, fuller one
        # Whether the next ``held`` ids all fit, for more and more of them.
        fits, held = rows <= (1 << int(WIDTHS[s])) - 1, 1
        while held < COUNTS[s]:
            more = min(held, int(COUNTS[s]) - held)
            fits, held = fits[:, :-more] & fits[:, more:], held + more
        np.copyto(selector, np.int8(s), where=fits[:, :BLOCK_IDS])
    selector = selector.ravel()
    # Go through all blocks from word to word side by side.
    next_word, end, starts = at[::BLOCK_IDS], block_end[::BLOCK_IDS], [at[:0]]
    while len(next_word):
        starts.append(next_word)
        next_word = next_word + COUNTS[selector[next_word]]
        next_word, end = next_word[next_word < end], end[next_word < end]
    starts = np.sort(np.concatenate(starts))
    chosen = selector[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    wide = chosen == 0
    words[wide] = np.arange(wide.sum(), dtype=np.uint64)
    for s in np.unique(chosen[~wide]):
        rows = np.flatnonzero(chosen == s)
        for k in range(COUNTS[s]):
            inside = rows[starts[rows] + k < block_end[starts[rows]]]
            words[inside] |= ids[starts[inside] + k].astype(np.uint64) << np.uint64(k * WIDTHS[s])
    return words, np.searchsorted(starts, at[::BLOCK_IDS]).astype(np.uint32), ids[starts[wide]].astype(np.uint64)


def unpack(words: np.ndarray, block_offsets: np.ndarray, wide_ids: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` packed ids."""
    ids = np.zeros(len(block_offsets) * BLOCK_IDS, np.uint64)
    selector = (words >> np.uint64(60)).astype(np.int64)
    block = np.searchsorted(block_offsets, np.arange(len(words)), "right") - 1
    before = np.cumsum(COUNTS[selector]) - COUNTS[selector]
    place = before - before[block_offsets][block] + block * BLOCK_IDS
    ids[place[selector == 0]] = wide_ids[words[selector == 0].astype(np.int64)]
    for s in np.unique(selector[selector > 0]):
        rows, mask = np.flatnonzero(selector == s), np.uint64((1 << int(WIDTHS[s])) - 1)
        for k in range(COUNTS[s]):
            inside = rows[place[rows] + k < (block[rows] + 1) * BLOCK_IDS]
            ids[place[inside] + k] = words[inside] >> np.uint64(k * WIDTHS[s]) & mask
    return ids[:n]


class Pieces:
    """Ids (little-endian uint32) of the pieces of text between blanks.

    The vocabulary drops white space and never joins tokens across it, so a
    text's ids are those of its pieces one after another. It also ignores case
    and keeps letters and punctuation apart, so ``Word,`` has the ids of ``word``
    and then those of the comma. Such plain words of Western European letters
    need no normalizing or splitting and go straight to the tokenizer's model.
    """

    def __init__(self, vocabulary: str) -> None:
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.model = self.tokenizer.model
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {ord(c): as_bytes.pre_tokenize_str(c)[0][0] for c in map(chr, range(0xDF, 0x100)) if c.isalpha()}
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {"": b""}

    def word_ids(self, word: str) -> bytes:
        """The ids of a plain word in lower case."""
        ids = self.known.get(word) or self.earlier.get(word)
        if ids is None:
            tokens = self.model.tokenize(word if word.isascii() else word.translate(self.letters))
            ids = array("I", [token.id for token in tokens]).tobytes()
        self.known[word] = ids
        return ids

    def learn(self, pieces: list[str]) -> None:
        """Find the ids of pieces not known yet, with one call for all that are not plain."""
        known, earlier, marks, other = self.known, self.earlier, self.marks, []
        for piece in pieces:
            if piece in earlier:
                known[piece] = earlier[piece]
            elif plain := PLAIN_WORD.fullmatch(piece):
                word, mark = plain.groups()
                if mark not in marks:
                    if len(marks) > CACHED_MARKS:
                        marks.clear()
                    marks[mark] = array("I", self.tokenizer.encode(mark, add_special_tokens=False).ids).tobytes()
                known[piece] = self.word_ids(word.lower()) + marks[mark]
            else:
                other.append(piece)
        encoding = self.tokenizer.encode(other, is_pretokenized=True, add_special_tokens=False)
        ids = array("I", encoding.ids).tobytes()
        ends = (4 * np.cumsum(np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(other)))).tolist()
        known.update(zip(other, map(ids.__getitem__, map(slice, [0, *ends], ends))))

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text; each piece is looked up once for some texts at a time."""
        for at in range(0, len(texts), TEXTS_PER_CALL):
            if len(self.known) > CACHED_PIECES:
                self.earlier, self.known = self.known, {}
            some = pa.array(texts[at:at + TEXTS_PER_CALL], pa.large_string())
            split = pc.split_pattern(pc.replace_substring(some, "\n", " "), " ")
            pieces = split.values.dictionary_encode()
            different = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
            ids = list(map(self.known.get, different))
            new = [i for i, known in enumerate(ids) if known is None]
            self.learn([different[i] for i in new])
            for i in new:
                ids[i] = self.known[different[i]]
            ids = pa.array(ids, pa.large_binary()).take(pieces.indices)
            ends = np.frombuffer(ids.buffers()[1], np.int64, len(ids) + 1)[split.offsets.to_numpy()] // 4
            joined = np.frombuffer(ids.buffers()[2] or b"", "<u4", ends[-1])
            for start, end in pairwise(ends.tolist()):
                yield joined[start:end]


@lru_cache(maxsize=1)
def _pieces(vocabulary: str) -> Pieces:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
    return Pieces(vocabulary)


def read_vocabulary(path: str | None = None) -> str:
    """The tokenizer file, by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = END_ID) -> None:
    """Tokenize ``docs`` (doc_id, text) and write them to the new folder ``path``.

    Documents come in ascending doc_id order, null ids first and rows that
    share an id ordered by text. Each is followed by ``end_id``; a null text
    counts as empty and gives just that. An empty table gives files without rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces, part, start = _pieces(shared.value), TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        held: list[np.ndarray] = []
        size = 0

        def closed() -> pd.DataFrame:
            words, offsets, wide = pack(np.concatenate(held))
            return pd.DataFrame([(part, start, size, doc_ids, [len(h) for h in held], words.astype("<u8").tobytes(),
                                  offsets.astype("<u4").tobytes(), wide.astype("<u8").tobytes())],
                                columns=[c.split()[0] for c in CHUNK_SCHEMA.split(", ")])

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].astype("Int64"), pieces.encode(batch["text"].tolist())):
                doc_ids.append(None if doc_id is pd.NA else int(doc_id))
                held.append(np.append(ids, np.uint32(end_id)))
                size += len(held[-1])
                if size >= CHUNK_IDS:
                    yield closed()
                    start, size, doc_ids, held = start + size, 0, [], []
        if held:
            yield closed()

    (in_short_batches(docs).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInPandas(chunks, CHUNK_SCHEMA).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, token_ids) of every document in the files: how many ids
    come before it, and its own as little-endian unsigned 32-bit integers."""
    stored = spark.read.parquet(path)
    # One row per written part, far fewer than documents: order them to sum up.
    parts = (stored.groupBy("part").agg(F.sum("n_ids").alias("n"))
             .withColumn("part_start", F.sum("n").over(Window.orderBy("part")) - F.col("n")))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for c in batch.itertuples():
                ids = unpack(np.frombuffer(c.words, "<u8"), np.frombuffer(c.block_offsets, "<u4"),
                             np.frombuffer(c.wide_ids, "<u8"), c.n_ids).astype("<u4")
                ends = np.cumsum(c.doc_lengths)
                starts = ends - c.doc_lengths
                yield pd.DataFrame({"doc_id": pd.array(c.doc_ids, "Int64"), "start": c.chunk_start + starts,
                                    "token_ids": [ids[a:b].tobytes() for a, b in zip(starts, ends)]})

    return (stored.join(parts.select("part", "part_start"), "part")
            .withColumn("chunk_start", F.col("chunk_start") + F.col("part_start"))
            .mapInPandas(documents, "doc_id long, start long, token_ids binary"))


def token_file_index(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Write all documents' token files below the shared folder and read them
    back: where each document starts, its length and a checksum of its ids."""
    path = fresh_dir(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path, read_vocabulary(vocabulary))
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"))
