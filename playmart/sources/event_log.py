"""Event-log loading: raw JSON lines to typed staging event rows.

Each non-blank line holds one or more JSON objects. Column *i* of the staging
spec takes the value at the mapping's JSON path for position *i*. Numbers may
arrive quoted; an empty string in a numeric column is NULL. A value that does
not convert, or a string wider than its column, fails the whole load (or, in
the quarantine variant, sets the line aside with a reason).

Every line is parsed once, inside one map-side stage: the line's objects are
turned into an array of structs holding each column's raw text and the
object's faults, and flags for the line are read off that array.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart import specs
from playmart.functions.text import nullif_blank, utf8_bytes
from playmart.functions.time import utc_date_of_ms
from playmart.operators.constraints import checked_through, guarded
from playmart.operators.partitioning import spread_for_cpu
from playmart.sources.json_text import (
    enclosed_text,
    is_one_object,
    parse_enclosed,
    split_objects,
    to_number,
)

NUMERIC = {"int", "bigint", "double", "smallint"}


def jsonpaths(log_paths: DataFrame, spec: specs.TableSpec = specs.STAGING_EVENTS) -> list[str]:
    """The mapping's JSON paths in column order. The mapping has one row per
    column (a fixed, tiny table), so it is read on the driver; a mapping of
    the wrong length is an error before any line is read."""
    rows = log_paths.select("position", "path").collect()
    by_pos = {int(r["position"]): r["path"] for r in rows}
    if sorted(by_pos) != list(range(1, len(spec.columns) + 1)):
        raise ValueError(f"the mapping names positions {sorted(by_pos)}, "
                         f"but {spec.name} has {len(spec.columns)} columns")
    return [by_pos[i] for i in range(1, len(spec.columns) + 1)]


def _any(flags: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, flags) if flags else F.lit(False)


def _parse_stages(lines: DataFrame, paths: list[str], spec: specs.TableSpec,
                  keep: list[str]) -> DataFrame:
    """Adds ``objs``: array<struct> with, per object, malformed, bad_value,
    too_wide and the raw text of every column. Each stage is its own
    projection so every object is parsed once and every value read once
    (expressions inside lambdas are not shared between uses)."""
    step1 = lines.select(*keep, F.transform(split_objects(F.col("body")), lambda p: F.struct(
        p.alias("text"), parse_enclosed(p).alias("v"))).alias("objs"))
    step2 = step1.select(*keep, F.transform("objs", lambda o: F.struct(
        (~is_one_object(o["text"], o["v"])).alias("malformed"),
        *[enclosed_text(o["v"], p).alias(c.name) for c, p in zip(spec.columns, paths)],
    )).alias("objs"))

    def faults(o: Column) -> Column:
        bad = _any([nullif_blank(o[c.name]).isNotNull()
                    & to_number(nullif_blank(o[c.name]), c.type).isNull()
                    for c in spec.columns if c.type in NUMERIC])
        wide = _any([F.coalesce(utf8_bytes(o[c.name]) > c.width, F.lit(False))
                     for c in spec.columns if c.type == "string" and c.width is not None])
        return F.struct(o["malformed"].alias("malformed"),
                        F.coalesce(bad, F.lit(False)).alias("bad_value"), wide.alias("too_wide"),
                        *[o[c.name].alias(c.name) for c in spec.columns])
    return step2.select(*keep, F.transform("objs", faults).alias("objs"))


def _typed(obj: str, spec: specs.TableSpec) -> list[Column]:
    out = []
    for c in spec.columns:
        raw = F.col(f"{obj}.{c.name}")
        value = to_number(nullif_blank(raw), c.type) if c.type in NUMERIC else raw
        out.append(value.alias(c.name))
    return out


def _exploded(lines: DataFrame, keep: list[str], spec: specs.TableSpec) -> DataFrame:
    """One typed row per object. ``explode_outer`` is used because a plain
    explode makes the optimizer add a non-empty-array filter below the
    parsing projection, which would parse every line a second time."""
    objs = lines.select(*keep, F.explode_outer("objs").alias("o")).where(F.col("o").isNotNull())
    return objs.select(*keep, *_typed("o", spec))


def blank(body: Column) -> Column:
    return body.rlike(r"^\s*$")


def parsed_lines(log_lines: DataFrame, paths: list[str],
                 spec: specs.TableSpec = specs.STAGING_EVENTS) -> DataFrame:
    """Non-blank lines with their parsed objects and line-level faults."""
    lines = spread_for_cpu(log_lines.where(~blank(F.col("body"))))
    parsed = _parse_stages(lines, paths, spec, ["path", "line_no", "body"])
    return parsed.select(
        "*",
        F.exists("objs", lambda o: o["malformed"]).alias("malformed"),
        F.exists("objs", lambda o: o["bad_value"]).alias("bad_value"),
        F.exists("objs", lambda o: o["too_wide"]).alias("too_wide"),
    )


def object_rows(log_lines: DataFrame, keep: list[str]) -> DataFrame:
    """One row per JSON object of every non-blank line, with its text and its
    place within the line, from 1."""
    lines = spread_for_cpu(log_lines.where(~blank(F.col("body"))))
    # posexplode_outer: see _exploded; lines always hold at least one piece.
    pieces = lines.select(*keep, F.posexplode_outer(split_objects(F.col("body"))).alias("pos", "text"))
    return pieces.where(F.col("text").isNotNull()).select(*keep, (F.col("pos") + 1).alias("object_no"), "text")


def _strict_columns(spec: specs.TableSpec, where: Column) -> list[Column]:
    """Typed columns of rows that hold each value's text, each failing the job
    on a value that does not convert to its type."""
    out = []
    for c in spec.columns:
        value = F.col(c.name)
        if c.type in NUMERIC:
            text = nullif_blank(value)
            value = F.coalesce(to_number(text, c.type), F.when(text.isNotNull(), F.raise_error(
                F.concat(F.lit(f"value of the wrong type for {c.name} in "), where)).cast(c.type)))
        out.append(value.alias(c.name))
    return out


def load_event_staging(log_lines: DataFrame, paths: list[str],
                       spec: specs.TableSpec = specs.STAGING_EVENTS) -> DataFrame:
    """Typed staging rows, one per object; any malformed line, unconvertible
    value or over-wide string makes the job fail with no output. Objects are
    exploded first, so parsing, conversion and checks are plain projections
    compiled by whole-stage code generation."""
    return guarded(_strict_rows(log_lines, paths, spec, []), spec)


def _strict_rows(log_lines: DataFrame, paths: list[str], spec: specs.TableSpec,
                 keep: list[str]) -> DataFrame:
    """Typed rows, one per object, behind the columns in ``keep``.

    The values' texts come out of a generator, as filters don't move below one:
    a caller's filter would otherwise parse every object again, several times."""
    objs = object_rows(log_lines, ["path", "line_no"])
    text = F.col("text")
    where = F.concat(F.col("path"), F.lit(" line "), F.col("line_no").cast("string"))
    tried = objs.select("*", parse_enclosed(text).alias("v"))
    v = F.col("v")
    parsed = tried.select("*", F.when(
        ~is_one_object(text, v),
        F.raise_error(F.concat(F.lit("malformed JSON in "), where))).otherwise(v).alias("checked"))
    texts = F.struct(*[enclosed_text(F.col("checked"), p).alias(c.name) for c, p in zip(spec.columns, paths)])
    values = parsed.select("path", "line_no", "object_no", F.inline_outer(F.array(texts)))
    return values.select(*keep, *_strict_columns(spec, where))


def load_events_by_line(log_lines: DataFrame, paths: list[str],
                        spec: specs.TableSpec = specs.STAGING_EVENTS) -> DataFrame:
    """Like ``load_event_staging``, with each event's line and its place within
    the line in front (file_line, object_no)."""
    rows = _strict_rows(log_lines, paths, spec, ["line_no", "object_no"])
    return checked_through(rows, spec, "line_no").select(
        F.col("line_no").cast("bigint").alias("file_line"), "object_no", *spec.names)


def flag_lines(log_lines: DataFrame, paths: list[str],
               spec: specs.TableSpec = specs.STAGING_EVENTS) -> DataFrame:
    """Parsed lines with ``reason``: 'malformed' when a line is not one or
    more JSON objects, else 'bad_value' when a value does not convert, else
    'too_wide' when a string exceeds its width; NULL for a good line."""
    lines = parsed_lines(log_lines, paths, spec)
    reason = (F.when(F.col("malformed"), F.lit("malformed"))
              .when(F.col("bad_value"), F.lit("bad_value"))
              .when(F.col("too_wide"), F.lit("too_wide")))
    return lines.withColumn("reason", reason)


def split_flagged(flagged: DataFrame,
                  spec: specs.TableSpec = specs.STAGING_EVENTS) -> tuple[DataFrame, DataFrame]:
    """(good rows, quarantined lines) of lines from ``flag_lines``. Good
    lines load exactly as the strict loader loads them."""
    good = _exploded(flagged.where(F.col("reason").isNull()), [], spec)
    bad = flagged.where(F.col("reason").isNotNull()).select("path", "line_no", "reason", "body")
    return good, bad


def quarantine_split(log_lines: DataFrame, paths: list[str],
                     spec: specs.TableSpec = specs.STAGING_EVENTS) -> tuple[DataFrame, DataFrame]:
    """(good rows, quarantined lines with a reason); see ``flag_lines``."""
    return split_flagged(flag_lines(log_lines, paths, spec), spec)


def late_objects(log_lines: DataFrame, paths: list[str]) -> DataFrame:
    """Objects filed under a date later than their own UTC day: per
    (file_date, event_date), the objects and the largest lag in ms."""
    rows = load_event_staging_with_path(log_lines, paths)
    file_date = F.to_date(F.regexp_extract("path", r"(\d{4}-\d{2}-\d{2})[^/]*$", 1))
    dated = rows.where(F.col("ts").isNotNull()).select(
        file_date.alias("file_date"), utc_date_of_ms("ts").alias("event_date"), "ts")
    midnight_ms = F.unix_date("file_date").cast("bigint") * F.lit(86_400_000)
    return (dated.where(F.col("event_date") < F.col("file_date"))
            .groupBy("file_date", "event_date")
            .agg(F.count(F.lit(1)).alias("objects"),
                 F.max(midnight_ms - F.col("ts")).alias("max_lag_ms")))


def load_event_staging_with_path(log_lines: DataFrame, paths: list[str],
                                 spec: specs.TableSpec = specs.STAGING_EVENTS) -> DataFrame:
    """Like ``load_event_staging`` but keeping each row's source path."""
    return _strict_rows(log_lines, paths, spec, ["path"])


def file_summary(log_lines: DataFrame, paths: list[str],
                 spec: specs.TableSpec = specs.STAGING_EVENTS) -> DataFrame:
    """Per log file: lines, blank lines, objects, lines with several
    objects, the objects' ts range and objects with no user id. Lines are
    summarised in place (a blank line has no objects) and then aggregated
    per file; no object is exploded."""
    user_col = spec.columns[-1].name
    marked = spread_for_cpu(log_lines).select("path", "body", blank(F.col("body")).alias("is_blank"))
    per_line = _parse_stages(marked, paths, spec, ["path", "is_blank"])
    ts = F.transform("objs", lambda o: nullif_blank(o["ts"]).try_cast("bigint"))
    lines = per_line.select(
        "path", "is_blank", F.size("objs").alias("n_objs"),
        F.array_min(ts).alias("min_ts"), F.array_max(ts).alias("max_ts"),
        F.size(F.filter("objs", lambda o: F.coalesce(o[user_col], F.lit("")) == "")).alias("no_user"))
    return (lines.groupBy("path")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if("is_blank").alias("blank_lines"),
                 F.sum("n_objs").cast("bigint").alias("objects"),
                 F.count_if(F.col("n_objs") >= 2).alias("multi_object_lines"),
                 F.min("min_ts").alias("min_ts"), F.max("max_ts").alias("max_ts"),
                 F.sum("no_user").cast("bigint").alias("missing_user")))
