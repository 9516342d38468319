"""Song-file loading: raw catalogue JSON files to typed staging song rows.

Files are selected by a plain, case-sensitive path prefix (pushed to the
Parquet scan as a starts-with filter). Each file holds one or more JSON
objects, possibly pretty-printed or back to back; each object gives a row.
Top-level keys must equal the column names exactly; other keys are ignored.
Over-wide strings are cut to their longest whole-character prefix within the
column's byte width; a value that does not convert fails the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart import specs
from playmart.functions.text import nullif_blank, truncate_utf8
from playmart.operators.partitioning import spread_for_cpu
from playmart.sources.json_text import (
    enclosed_text,
    is_one_object,
    key_path,
    parse_enclosed,
    split_objects,
    to_number,
)

DEFAULT_PREFIX = "song_data/A/A"
NUMERIC = {"int", "bigint", "double", "smallint"}


def under_prefix(song_files: DataFrame, prefix: str) -> DataFrame:
    """Files whose path starts with ``prefix`` as plain text, at any depth."""
    return song_files.where(F.col("path").startswith(prefix))


def scan_prefix(song_files: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Paths a load under ``prefix`` reads, with the number of '/' after it."""
    rest = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    depth = F.length(rest) - F.length(F.regexp_replace(rest, "/", ""))
    return under_prefix(song_files, prefix).select("path", depth.cast("int").alias("depth"))


def explode_objects(song_files: DataFrame) -> DataFrame:
    """One row per top-level object: path, 1-based ordinal, object text."""
    # posexplode_outer keeps the optimizer from adding a non-empty filter
    # that would split every file a second time; empty files give no row.
    return song_files.select(
        "path", F.posexplode_outer(split_objects(F.col("body"))).alias("pos", "object")
    ).where(F.col("object").isNotNull()).select(
        "path", (F.col("pos") + 1).cast("int").alias("ordinal"), "object")


def _converted(obj: Column, spec: specs.TableSpec) -> list[Column]:
    out = []
    for c in spec.columns:
        raw = enclosed_text(obj, key_path(c.name))
        if c.type in NUMERIC:
            text = nullif_blank(raw)
            value = F.when(text.isNotNull() & to_number(text, c.type).isNull(), F.raise_error(
                F.concat(F.lit(f"{spec.name}.{c.name}: cannot convert "), text)
            )).otherwise(to_number(text, c.type))
        elif c.width is not None and spec.truncate_strings:
            value = truncate_utf8(raw, c.width)
        else:
            value = raw
        out.append(value.cast(c.type).alias(c.name))
    return out


def load_song_staging(song_files: DataFrame, prefix: str = DEFAULT_PREFIX,
                      spec: specs.TableSpec = specs.STAGING_SONGS) -> DataFrame:
    """Typed staging song rows from every file under ``prefix``."""
    objects = explode_objects(spread_for_cpu(under_prefix(song_files, prefix)))
    obj = F.col("object")
    tried = objects.select("path", "object", parse_enclosed(obj).alias("tried"))
    parsed = tried.select(
        F.when(~is_one_object(obj, F.col("tried")),
               F.raise_error(F.concat(F.lit("malformed JSON: not one object in "), F.col("path"))))
        .otherwise(F.col("tried")).alias("v"))
    return parsed.select(*_converted(F.col("v"), spec))
