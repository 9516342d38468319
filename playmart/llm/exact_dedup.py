"""Exact duplicates found with counting quotient filters.

Every task summarises its rows in a counting quotient filter: 64-bit text
fingerprints cut into a quotient (the bucket) and a remainder, kept sorted,
with a count for each. Filters are cut into segments by their leading bits, so
segments from all tasks meet in a shuffle and merge without loss by their
sorted remainders. Only texts whose fingerprint was counted more than once
are then compared byte by byte; all others are known to be unique and are
never moved.

The merged result reaches the tasks as a bitmap of fixed size
(``ROUTE_BITS``), one bit per leading-bits value that holds a repeated
fingerprint. A unique text that happens to share such a bit is compared too
and found unique, so the bitmap's size affects speed only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.names import free_name
from playmart.session import read_table

#: The bitmap of repeated fingerprints has 2 ** ROUTE_BITS bits (4 MB).
ROUTE_BITS = 25

FILTER_SCHEMA = "segment int, quotient_bits int, runs binary, remainders binary, counts binary"


def build_filter(fingerprints: np.ndarray, counts: np.ndarray, segment_bits: int) -> pd.DataFrame:
    """The filter's segments, from distinct ascending fingerprints and their counts.

    A segment keeps, per bucket, how many remainders it holds (``runs``), then
    all remainders in order with their counts. There are about as many buckets
    as fingerprints.
    """
    segments = (fingerprints >> np.uint64(64 - segment_bits)).astype(np.int64)
    starts = np.flatnonzero(np.diff(segments, prepend=-1))
    rows = []
    for start, end in zip(starts, [*starts[1:], len(segments)]):
        quotient_bits = int(end - start).bit_length()
        own = fingerprints[start:end] << np.uint64(segment_bits)
        quotients = (own >> np.uint64(64 - quotient_bits)).astype(np.int64)
        remainders = own << np.uint64(quotient_bits)
        rows.append((int(segments[start]), quotient_bits,
                     np.bincount(quotients, minlength=1 << quotient_bits).astype("<u4").tobytes(),
                     remainders.astype("<u8").tobytes(), counts[start:end].astype("<u8").tobytes()))
    return pd.DataFrame(rows, columns=["segment", "quotient_bits", "runs", "remainders", "counts"])


def read_filter(rows: pd.DataFrame, segment_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints and counts of a segment's filters merged by sorted remainders."""
    parts, counts = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
    for r in rows.itertuples():
        runs = np.frombuffer(r.runs, "<u4")
        quotients = np.repeat(np.arange(len(runs), dtype=np.uint64), runs)
        own = ((quotients << np.uint64(64 - r.quotient_bits))
               | (np.frombuffer(r.remainders, "<u8") >> np.uint64(r.quotient_bits)))
        parts.append((own >> np.uint64(segment_bits)) | (np.uint64(r.segment) << np.uint64(64 - segment_bits)))
        counts.append(np.frombuffer(r.counts, "<u8"))
    merged = np.concatenate(parts)
    order = np.argsort(merged, kind="stable")
    merged, counts = merged[order], np.concatenate(counts)[order]
    starts = np.flatnonzero(np.diff(merged, prepend=~merged[:1]))
    return merged[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def _same_text() -> F.Column:
    return F.coalesce("text", F.lit(""))


def repeated_bitmap(docs: DataFrame, route_bits: int = ROUTE_BITS) -> bytes:
    """A bit for each leading-bits value of the fingerprints counted more than once."""
    spark = docs.sparkSession
    # About two segments per shuffle task, so hot leading bits cannot gather in one.
    segment_bits = min(route_bits - 3, int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length() + 1)

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = [np.unique(b["fingerprint"].to_numpy(np.int64).view(np.uint64), return_counts=True)
                for b in batches]
        if seen:
            merged, where = np.unique(np.concatenate([s[0] for s in seen]), return_inverse=True)
            counts = np.bincount(where, weights=np.concatenate([s[1] for s in seen]), minlength=len(merged))
            yield build_filter(merged, counts, segment_bits)

    def repeated(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        fingerprints, counts = read_filter(rows, segment_bits)
        slots = (fingerprints[counts > 1] >> np.uint64(64 - route_bits)).astype(np.int64)
        bits = np.zeros(1 << (route_bits - segment_bits), np.uint8)
        bits[slots & (len(bits) - 1)] = 1
        return pd.DataFrame({"segment": [key[0]], "bits": [np.packbits(bits).tobytes()]})

    slices = (docs.select(F.xxhash64(_same_text()).alias("fingerprint"))
              .mapInPandas(summarise, FILTER_SCHEMA)
              .groupBy("segment").applyInPandas(repeated, "segment int, bits binary"))
    bitmap = bytearray(1 << (route_bits - 3))
    size = len(bitmap) >> segment_bits
    for r in slices.toLocalIterator():
        bitmap[r["segment"] * size:(r["segment"] + 1) * size] = r["bits"]
    return bytes(bitmap)


def _may_repeat(spark: SparkSession, bitmap: bytes) -> F.Column:
    shared = spark.sparkContext.broadcast(bitmap)
    shift = np.uint64(64 - (len(bitmap) * 8).bit_length() + 1)

    @F.pandas_udf("boolean")
    def routed(fingerprints: pd.Series) -> pd.Series:
        slots = (fingerprints.to_numpy(np.int64).view(np.uint64) >> shift).astype(np.int64)
        table = np.frombuffer(shared.value, np.uint8)
        return pd.Series((table[slots >> 3] >> (7 - (slots & 7))) & 1 == 1)

    return routed(F.xxhash64(_same_text()))


def find_exact_copies(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256), one row per row of ``docs``.

    Texts are equal when all their bytes are; null counts as empty. Of equal
    texts the row with the largest doc_id stays; null ids count as smallest,
    and of rows that share text and id one stays. Other columns are ignored.
    """
    routed = docs.select("doc_id", _same_text().alias("text")).where(
        _may_repeat(docs.sparkSession, repeated_bitmap(docs)))
    # Grouping by the text itself compares bytes; copies within a task
    # collapse before the shuffle, so a hot text costs one row per task.
    groups = (routed.groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .where("group_size > 1").select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    rows = (docs.select("doc_id", F.sha2(_same_text(), 256).alias("text_sha256"))
            .groupBy("doc_id", "text_sha256").agg(F.count("*").cast("int").alias("repeats")))
    return (rows.join(groups, "text_sha256", "left")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "repeats")))
            .select("doc_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
                    .alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    ((F.col("_copy") == 1)
                     & (F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id")))).alias("kept"),
                    "text_sha256"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row per distinct text, the one with the largest doc_id,
    all columns as they were. Rows whose text is unique are not shuffled."""
    route = free_name(docs, "_routed")
    routed = docs.withColumn(route, _may_repeat(docs.sparkSession, repeated_bitmap(docs)))
    best = (routed.where(F.col(route)).groupBy(_same_text().alias("_text"))
            .agg(F.max_by(F.struct(*[F.col(f"`{c}`") for c in docs.columns]), F.struct("doc_id")).alias("_row")))
    return routed.where(~F.col(route)).drop(route).unionByName(best.select("_row.*"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another's whole text, and which copy to keep."""
    return find_exact_copies(read_table(spark, data_dir, "documents"))
