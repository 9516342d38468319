"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is the bitwise majority of the hashes of a text's word shingles;
texts whose fingerprints differ in few bits are near-duplicates. To find such
pairs without comparing everything, a fingerprint is embedded as the vector of
its segments' bit counts. Flipping one bit moves one count by one, so the
Manhattan distance of two vectors never exceeds the bits that differ. The
coordinates are dealt into ``max_distance + 3`` groups: within the allowed
distance at least three groups agree entirely, so every fingerprint enters one
grid cell for each choice of three groups, and near ones meet in some cell.
Within a cell, the Manhattan bound rules out most pairs and the exact number
of differing bits decides.

Only links that connect new fingerprints are kept, so a cell of n alike
fingerprints gives about n links and not n * n. Connected components over the
links give the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.graph import connected_components
from playmart.llm.batches import in_short_batches
from playmart.llm.names import free_name
from playmart.session import read_table, shared_dir

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_LOW_BITS = 0x5555555555555555
#: bits of every byte value, lowest first
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
_LANES = np.arange(8) * 256
_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text, A-Z in lower case, words split at ASCII
    white space. Fewer words than a shingle count as one; none give 0."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    ends = ends[min(shingle_words, len(words)) - 1:].tolist()
    starts = [0]
    at = -1
    for word in words[:len(ends) - 1]:
        at += len(word) + 1
        starts.append(at + 1)
    ones = np.zeros(2048, np.int64)
    digest = xxhash.xxh64_intdigest
    for block in range(0, len(ends), _BLOCK):
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in
                           zip(starts[block:block + _BLOCK], ends[block:block + _BLOCK])], "<u8")
        ones += np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _LANES).ravel(), minlength=2048)
    counts = (ones.reshape(8, 256) @ _BYTE_BITS).ravel()
    return int(np.packbits(2 * counts > len(ends), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with a long column ``simhash`` (the 64 bits as a signed number)."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return in_short_batches(docs).withColumn("simhash", simhash("text"))


def unary_counts(bits: np.ndarray) -> np.ndarray:
    """The embedding: bit counts of the 32 two-bit segments, written in unary
    (00, 01, 11) in place, so that differing bits add up to the Manhattan distance."""
    low, high = bits & np.uint64(_LOW_BITS), (bits >> np.uint64(1)) & np.uint64(_LOW_BITS)
    return (low | high) | ((low & high) << np.uint64(1))


def _cell_masks(max_distance: int) -> list[int]:
    """Bit masks over the embedding, one per choice of three coordinate groups."""
    groups = [sum(3 << (2 * s) for s in range(g, 32, max_distance + 3)) for g in range(max_distance + 3)]
    return [a | b | c for a, b, c in combinations(groups, 3)]


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _near(a: np.ndarray, b: np.ndarray, max_distance: int) -> np.ndarray:
    """Whether fingerprints differ in at most max_distance bits: first by the
    Manhattan distance of the embedding, then exactly."""
    near = np.bitwise_count(unary_counts(a) ^ unary_counts(b)) <= max_distance
    at = np.flatnonzero(near)
    a, b = np.broadcast_arrays(a, b)
    near[at] = np.bitwise_count(a[at] ^ b[at]) <= max_distance
    return near


def links_within(members: np.ndarray, max_distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links from the first fingerprint of each connected part of a cell to the rest of it."""
    links, rest = [], members
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        frontier = [root]
        while frontier and len(rest):
            near = _near(rest, frontier.pop(), max_distance)
            if near.any():
                found, rest = rest[near], rest[~near]
                links.append((np.full(len(found), root), found))
                frontier.extend(found)
    return links


def _link_cells(cells: np.ndarray, prints: np.ndarray, max_distance: int
                ) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links within whole cells; ``cells`` is in order."""
    starts = np.flatnonzero(np.diff(cells, prepend=~cells[:1]))
    sizes = np.diff(starts, append=len(cells))
    # Most shared cells hold two fingerprints: compare all of those at once.
    pairs = starts[sizes == 2]
    near = _near(prints[pairs], prints[pairs + 1], max_distance)
    links = [(prints[pairs[near]], prints[pairs[near] + 1])]
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
        links += links_within(prints[start:start + size], max_distance)
    return links


def near_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(src, dst) links between distinct fingerprints (column ``simhash``) that
    connect exactly those that chains of near pairs connect."""
    # Bit arithmetic on the signed column: the same embedding as unary_counts.
    low = F.col("simhash").bitwiseAND(F.lit(_LOW_BITS))
    high = F.shiftrightunsigned("simhash", 1).bitwiseAND(F.lit(_LOW_BITS))
    unary = low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))
    cells = F.array(*[F.xxhash64(F.lit(i), F.col("_unary").bitwiseAND(F.lit(_signed(mask))))
                      for i, mask in enumerate(_cell_masks(max_distance))])

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_cells, open_prints = [], []
        for batch in batches:
            cell = batch["cell"].to_numpy(np.int64)
            prints = batch["simhash"].to_numpy(np.int64).view(np.uint64)
            last = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0
            # The last cell of a batch may go on in the next.
            if last:
                yield frame(_link_cells(np.concatenate([*open_cells, cell[:last]]),
                                        np.concatenate([*open_prints, prints[:last]]), max_distance))
                open_cells, open_prints = [], []
            open_cells.append(cell[last:])
            open_prints.append(prints[last:])
        if open_cells:
            yield frame(_link_cells(np.concatenate(open_cells), np.concatenate(open_prints), max_distance))

    def frame(links: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
        return pd.DataFrame({"src": np.concatenate([a for a, _ in links]).view(np.int64),
                             "dst": np.concatenate([b for _, b in links]).view(np.int64)})

    return (prints.select("simhash", unary.alias("_unary"))
            .select("simhash", F.explode(cells).alias("cell"))
            .repartition("cell").sortWithinPartitions("cell")
            .mapInPandas(link, "src long, dst long").distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, text_hash, simhash, component_id, component_size), one row per row of ``docs``.

    component_id is the smallest doc_id that chains of near fingerprints
    reach, null only if no member has an id. A null or empty text has
    fingerprint 0 and links like any other. text_hash tells rows apart that
    share an id. Other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    rows = (with_fingerprints(docs.select("doc_id", "text"), shingle_words)
            .select("doc_id", F.xxhash64("text").alias("text_hash"), "simhash").checkpoint(eager=True))
    # Copies share a fingerprint, so a group of copies is one row from here on.
    prints = (rows.groupBy("simhash").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
              .checkpoint(eager=True))
    parts = connected_components(prints.select(F.col("simhash").alias("id")), near_links(prints, max_distance))
    members = prints.join(parts.withColumnRenamed("id", "simhash"), "simhash")
    sizes = members.groupBy("component").agg(F.min("first_id").alias("component_id"),
                                             F.sum("n").alias("component_size"))
    labels = members.join(sizes, "component").select("simhash", "component_id", "component_size")
    return rows.join(labels, "simhash").select("doc_id", "text_hash", "simhash", "component_id", "component_size")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, its smallest
    doc_id; all columns stay. Of rows that share this id, the one whose text
    hashes lowest stays, and of identical rows one."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance).where("component_size > 1")
    # One row per (id, text) with the number of such rows; the first of its group stays.
    rows = (groups.groupBy(F.col("component_id").alias("_group"), F.col("doc_id").alias("_id"),
                           F.col("text_hash").alias("_hash"))
            .agg(F.count("*").alias("_rows")).checkpoint(eager=True))
    first = rows.groupBy(F.col("_group").alias("_of")).agg(
        F.min(F.struct(F.col("_id").isNull(), "_id", "_hash")).alias("_first"))
    judged = rows.join(first, F.col("_group").eqNullSafe(F.col("_of"))).withColumn(
        "_stays", F.col("_id").eqNullSafe(F.col("_first._id")) & F.col("_hash").eqNullSafe(F.col("_first._hash")))
    own_id, own_hash = free_name(docs, "_id"), free_name(docs, "_hash")
    same = F.col("doc_id").eqNullSafe(F.col(own_id)) & F.xxhash64("text").eqNullSafe(F.col(own_hash))
    keys = [F.col("_id").alias(own_id), F.col("_hash").alias(own_hash)]
    kept = docs.join(judged.where("not _stays or _rows > 1").select(*keys), same, "left_anti")
    repeated = judged.where("_stays and _rows > 1").select(*keys)
    if repeated.isEmpty():
        return kept
    return kept.unionByName(docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the near-duplicate group it belongs to."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id",
        "component_size")
