"""The warehouse: staging and star tables in one folder and catalog database.

Every table is a Parquet table with a folder of its own below the warehouse's.
The folder is all that lasts: a program that finds no catalog entry registers
the stored tables again, so each command can run by itself. The fact table is
bucketed and sorted on its distribution key (start_time), so later aggregations
and joins on that key need no shuffle; dimensions are written sorted on their
sort keys. Rows go through the spec's guards (required columns, byte widths).

An append has two steps. First the rows are written to a folder of the load's
own, whose success mark appears only once all of them are there. Then its files
move into the table. A load that stops in the first step has added nothing and
can be repeated; one that stops in the second is completed by the next program
that opens the warehouse. So no row is lost or added twice, provided that one
program writes at a time. Replacing tables works the same way: all new copies
are complete before the first old table is touched.

    <table>/                 the table's files
    _loading/<load>/<table>  rows being written, or on their way into the table
    _loaded/<load>/<table>   marks of finished loads
    _copying/<job>/<table>   new copies of tables, some still missing
    _replacing/<job>/<table> complete copies of tables yet to be replaced
    _discarded/              emptied folders and marks that no longer count
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import folders, specs
from playmart.operators.constraints import guarded
from playmart.session import fresh_dir

LOADING, LOADED, COPYING, REPLACING, DISCARDED = "_loading", "_loaded", "_copying", "_replacing", "_discarded"
#: Names the folder that says how many buckets the fact table has.
BUCKETS = "_fact_buckets="
#: Written by Spark once a whole write has succeeded.
SUCCESS = "_SUCCESS"


class Warehouse:
    """A catalog database holding the staging and star tables."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None,
                 fact_buckets: int | None = None):
        self.spark = spark
        self.database = database
        self.location = location
        self.wanted_buckets = fact_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "warehouse",
              fact_buckets: int | None = None) -> Warehouse:
        """A new, empty database in a new folder below the shared folder."""
        name = f"playmart_{label}_{uuid.uuid4().hex[:10]}"
        wh = cls(spark, name, fresh_dir(spark, label), fact_buckets)
        wh.open()
        return wh

    def open(self) -> None:
        """Create the database if absent, register the tables stored in its
        folder, and complete what a stopped program has left half done."""
        where = f" LOCATION '{self.location}'" if self.location else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`{where}")
        stored = folders.names(self.spark, self.folder())
        self.create_tables([spec for spec in specs.SPECS.values() if spec.name in stored])
        self.complete()

    def folder(self, *names: str) -> str:
        """A path below the warehouse's folder."""
        if self.location is None:
            self.location = self.spark.catalog.getDatabase(self.database).locationUri
        return "/".join([self.location.rstrip("/"), *names])

    @property
    def fact_buckets(self) -> int:
        """Buckets of the fact table; they stay as they were when it was created."""
        stored = [n for n in folders.names(self.spark, self.folder()) if n.startswith(BUCKETS)]
        if not stored:
            stored = [f"{BUCKETS}{self.wanted_buckets}"]
            folders.make(self.spark, self.folder(stored[0]))
        return int(stored[0].removeprefix(BUCKETS))

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    # ------------------------------------------------------------------ DDL

    def create_table(self, spec: specs.TableSpec, name: str | None = None, folder: str | None = None) -> None:
        """Create or register a table laid out by ``spec``, with the fact
        bucketed and sorted on its distribution key."""
        layout = ""
        if spec.distribution_key:
            key = spec.distribution_key
            layout = (f" CLUSTERED BY ({key}) SORTED BY ({spec.sort_key or key})"
                      f" INTO {self.fact_buckets} BUCKETS")
        folder = folder or self.folder(spec.name)
        folders.make(self.spark, folder)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(name or spec.name)} ({spec.ddl()})"
                       f" USING parquet{layout} LOCATION '{folder}'")

    def create_tables(self, table_specs=specs.ALL_TABLES) -> None:
        """Create the tables, dimensions before the fact."""
        for spec in table_specs:
            self.create_table(spec)

    def clear(self, spec: specs.TableSpec) -> None:
        """Leave a table without rows and without the files that held them."""
        self.create_table(spec)
        self.spark.createDataFrame([], spec.schema()).write.insertInto(self.name(spec.name), overwrite=True)

    def drop_tables(self, table_specs=specs.ALL_TABLES) -> None:
        """Drop the tables with their rows, the fact before its dimensions."""
        for spec in sorted(table_specs, key=lambda s: s.distribution_key is None):
            self.clear(spec)
            self.spark.sql(f"DROP TABLE {self.name(spec.name)}")

    def reset(self) -> None:
        """Drop, then create: seven empty tables, and no memory of earlier loads."""
        self.drop_tables(specs.SPECS.values())
        if folders.exists(self.spark, self.folder(LOADED)):
            folders.move(self.spark, self.folder(LOADED), self.folder(DISCARDED, uuid.uuid4().hex))
        self.clear_unfinished()
        self.create_tables()

    # ---------------------------------------------------------------- writes

    def append(self, df: DataFrame, spec: specs.TableSpec, enforce_widths: bool = True,
               load_id: str | None = None) -> None:
        """Append rows to a table after checking required columns and widths.

        A table takes the rows of each ``load_id`` once: repeating a finished
        load does nothing. Without an id the rows are always added."""
        load_id = load_id or uuid.uuid4().hex
        if self.has_loaded(load_id, spec.name):
            return
        self.create_table(spec)
        folder = self.folder(LOADING, load_id, spec.name)
        if not folders.exists(self.spark, f"{folder}/{SUCCESS}"):
            self._write(df, spec, folder, enforce_widths)
        self._publish(load_id, spec.name)

    def has_loaded(self, load_id: str, table: str) -> bool:
        return folders.exists(self.spark, self.folder(LOADED, load_id, table))

    def _write(self, df: DataFrame, spec: specs.TableSpec, folder: str, enforce_widths: bool) -> None:
        """Write checked rows, in the table's layout, in place of all that
        ``folder`` holds. Dimensions are range-sorted on their sort key so each
        file covers a narrow key range; the bucketed fact is sorted per bucket.

        The fact rows are first hash-partitioned on the bucket key into as many
        partitions as buckets (the same hash that picks a row's bucket), so each
        task writes one bucket's file instead of every task writing a file per
        bucket. Adaptive execution splits a bucket too large for one task (that
        bucket then gets several files) and merges small ones."""
        rows = guarded(df, spec, enforce_widths)
        if spec.distribution_key:
            rows = rows.hint("rebalance", self.fact_buckets, spec.distribution_key)
        elif spec.sort_key:
            # The key after it splits a value that many rows share, like an unknown year.
            rows = rows.orderBy(spec.sort_key, spec.primary_key or spec.sort_key)
        name = f"load_{uuid.uuid4().hex}"
        self.create_table(spec, name, folder)
        try:
            rows.write.insertInto(self.name(name), overwrite=True)
        finally:
            self.spark.sql(f"DROP TABLE {self.name(name)}")

    def _publish(self, load_id: str, table: str) -> None:
        """Move a written load's files into its table, then mark it as done."""
        folder = self.folder(LOADING, load_id, table)
        for file in folders.names(self.spark, folder):
            if not file.startswith(("_", ".")):
                folders.move(self.spark, f"{folder}/{file}", self.folder(table, file))
        folders.move(self.spark, folder, self.folder(LOADED, load_id, table))
        if self.exists(table):
            self.spark.catalog.refreshTable(self.name(table))

    def rewrite(self, kept: dict[str, DataFrame]) -> None:
        """Replace tables by the given rows of theirs. All new copies are
        complete before the first old table is cleared; if the program stops
        after that, the next one to open the warehouse replaces the rest."""
        job = uuid.uuid4().hex
        for table, rows in kept.items():
            self._write(rows, specs.SPECS[table], self.folder(COPYING, job, table), enforce_widths=False)
        folders.move(self.spark, self.folder(COPYING, job), self.folder(REPLACING, job))
        self.complete()

    def complete(self) -> None:
        """Do what is left of replacements and loads whose rows are written."""
        for job in folders.names(self.spark, self.folder(REPLACING)):
            for table in folders.names(self.spark, self.folder(REPLACING, job)):
                self.clear(specs.SPECS[table])
                folders.move(self.spark, self.folder(REPLACING, job, table), self.folder(LOADING, job, table))
                self._publish(job, table)
        for load_id in folders.names(self.spark, self.folder(LOADING)):
            for table in folders.names(self.spark, self.folder(LOADING, load_id)):
                if folders.exists(self.spark, self.folder(LOADING, load_id, table, SUCCESS)):
                    self._publish(load_id, table)

    def clear_unfinished(self) -> None:
        """Empty the folders of writes that stopped before all rows were there."""
        for state in (LOADING, COPYING):
            for load_id in folders.names(self.spark, self.folder(state)):
                for table in folders.names(self.spark, self.folder(state, load_id)):
                    folder = self.folder(state, load_id, table)
                    self.spark.createDataFrame([], specs.SPECS[table].schema()).write.mode("overwrite").parquet(folder)
                    folders.move(self.spark, folder, self.folder(DISCARDED, uuid.uuid4().hex))

    # ----------------------------------------------------------------- reads

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.name(name))

    def max_value(self, table: str, column: str):
        return self.table(table).agg(F.max(column)).first()[0]

    def counts(self, tables: list[str]) -> DataFrame:
        """table_name and row_count of stored tables, read when collected."""
        frames = [self.table(t).agg(F.count(F.lit(1)).alias("row_count"))
                  .select(F.lit(t).alias("table_name"), "row_count") for t in tables]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out
