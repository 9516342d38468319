"""Constraints: enforce required columns and widths on write, and report
violations, repeated primary keys and dangling foreign keys.

Enforcement puts a ``raise_error`` guard inside each written column, so the
check runs in the same pass as the write and cannot be pruned away. A write
whose task fails this way commits no files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.text import utf8_bytes
from playmart.specs import TableSpec


REQUIRED_MESSAGE = "NULL in a required column"
WIDTH_MESSAGE = "value wider than"


def is_constraint_violation(error: BaseException) -> bool:
    """True when a failed Spark job was stopped by one of the guards below."""
    text = str(error)
    return REQUIRED_MESSAGE in text or WIDTH_MESSAGE in text


def guarded(df: DataFrame, spec: TableSpec, enforce_widths: bool = True) -> DataFrame:
    """Select the spec's columns, failing at run time on a NULL in a required
    column or on a string wider than its declared width (UTF-8 bytes)."""
    out = []
    for c in spec.columns:
        col = F.col(c.name)
        expr = col
        if enforce_widths and c.width is not None:
            expr = F.when(utf8_bytes(col) > c.width, F.raise_error(F.lit(
                f"{spec.name}.{c.name}: {WIDTH_MESSAGE} {c.width} bytes"))).otherwise(expr)
        if c.required:
            expr = F.when(col.isNull(), F.raise_error(F.lit(
                f"{spec.name}.{c.name}: {REQUIRED_MESSAGE}"))).otherwise(expr)
        out.append(expr.cast(c.type).alias(c.name))
    return df.select(*out)


def checked_through(df: DataFrame, spec: TableSpec, column: str) -> DataFrame:
    """``df``, failing at run time where ``guarded`` would, as soon as ``column``
    is read: a guard inside a column that nothing reads is never run."""
    faults = []
    for c in spec.columns:
        if c.name not in df.columns:
            continue
        if c.required:
            faults.append(F.when(F.col(c.name).isNull(), f"{spec.name}.{c.name}: {REQUIRED_MESSAGE}"))
        if c.width is not None:
            fault = f"{spec.name}.{c.name}: {WIDTH_MESSAGE} {c.width} bytes"
            faults.append(F.when(utf8_bytes(c.name) > c.width, fault))
    fault = F.coalesce(*faults)
    return df.withColumn(column, F.when(fault.isNotNull(), F.raise_error(fault)).otherwise(F.col(column)))


def null_counts(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per required column: table_name, column_name, null_rows and
    total_rows. One aggregation pass, with map-side partial counts."""
    aggs = [F.count(F.lit(1)).alias("__total")]
    aggs += [F.count_if(F.col(c).isNull()).alias(c) for c in spec.required]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}`" for c in spec.required)
    return wide.selectExpr(
        f"'{spec.name}' AS table_name",
        f"stack({len(spec.required)}, {stack}) AS (column_name, null_rows)",
        "__total AS total_rows",
    )


def width_report(df: DataFrame, table_name: str, widths: dict[str, int]) -> DataFrame:
    """One row per listed column: width, too_wide (rows over it) and
    max_bytes (largest byte length, NULL without values)."""
    aggs = []
    for name, width in widths.items():
        n = utf8_bytes(F.col(name))
        aggs += [F.count_if(n > width).alias(f"{name}__over"),
                 F.max(n).alias(f"{name}__max")]
    wide = df.agg(*aggs)
    rows = ", ".join(f"'{name}', {width}, `{name}__over`, `{name}__max`"
                     for name, width in widths.items())
    return wide.selectExpr(
        f"'{table_name}' AS table_name",
        f"stack({len(widths)}, {rows}) AS (column_name, width, too_wide, max_bytes)",
    ).select("table_name", "column_name", F.col("width").cast("int"),
             F.col("too_wide").cast("bigint"), F.col("max_bytes").cast("int"))


def repeated_keys(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Primary-key values that occur more than once: table_name, key_value
    (timestamps as yyyy-MM-dd HH:mm:ss) and n. NULL keys are not reported.
    The count is a hash aggregation with map-side partial counts, so a hot
    key costs one partial row per task before the shuffle."""
    k = F.col(key)
    dtype = dict(df.dtypes)[key]
    # Formatting a zoneless time would pass it through the session's zone.
    text = (F.substring(k.cast("string"), 1, 19) if dtype == "timestamp_ntz"
            else F.date_format(k, "yyyy-MM-dd HH:mm:ss") if dtype == "timestamp" else k.cast("string"))
    return (df.where(k.isNotNull())
            .groupBy(text.alias("key_value")).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
            .select(F.lit(table_name).alias("table_name"), "key_value", "n"))


def dangling_references(fact: DataFrame, dim: DataFrame, fact_key: str,
                        dim_key: str, reference: str) -> DataFrame:
    """Fact values with no dimension row: reference, key_value and n, the
    fact rows carrying it. The fact is first counted per key (partial
    aggregation), so the anti join only sees one row per distinct value."""
    counted = (fact.where(F.col(fact_key).isNotNull())
               .groupBy(F.col(fact_key).alias("__k")).agg(F.count(F.lit(1)).alias("n")))
    keys = dim.select(F.col(dim_key).alias("__k")).where(F.col("__k").isNotNull()).distinct()
    missing = counted.join(keys, "__k", "left_anti")
    return missing.select(F.lit(reference).alias("reference"),
                          F.col("__k").cast("string").alias("key_value"), "n")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
