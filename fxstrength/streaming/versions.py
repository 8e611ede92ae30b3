"""Tables that batches update day by day, without rewriting or deleting anything.

A table holds rows by feed and day.  A batch writes the days that it changes,
whole, into a new folder, and lists them in an index; a day whose rows are all gone
is listed without rows.  The table is each day's rows in the latest version that
lists it, so reading needs one join with the small index.

Where few rows of a day change, a table may instead have a key.  A version then holds
only the rows that it adds or replaces, and the table is the latest row of each key.

A batch counts once its line is in the log, which is written last.  What a
stopped run left behind is in no line of the log and is never read, so the batch
is simply applied again.  Several batches may be written together, each as a version
of its own, so that many small ones take few passes.  Earlier versions stay readable: ``until`` gives a table
as a past batch left it.  Once rows lie in ``COMPACT_EVERY`` folders, the current ones
are written together, and reading starts there.
"""

from __future__ import annotations

import functools
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxstrength.session import path_exists

COMPACT_EVERY = 32
DAY = ["feed_id", "day"]
VERSION = "_version"
LOG_SCHEMA = "number int, batch string, folder string, tables array<string>, whole boolean"
INDEX_SCHEMA = "_table string, feed_id long, day date, _version int"


class DayVersions:
    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, str], row_keys: dict[str, list[str]] | None = None):
        """``schemas`` gives each table's columns, ``feed_id`` and ``day`` among them; ``row_keys`` the keys of tables that have one."""
        self.spark, self.root = spark, root
        self.schemas = {name: T.StructType.fromDDL(ddl) for name, ddl in schemas.items()}
        self.row_keys = row_keys or {}
        self.log = self._read_log()
        self.open: list[dict] = []
        self.open_days: dict[str, DataFrame] = {}

    def _read_log(self) -> list[dict]:
        """One line per batch, in order."""
        path = f"{self.root}/log"
        if not path_exists(self.spark, path):
            return []
        lines = [r.asDict() for r in self.spark.read.schema(LOG_SCHEMA).parquet(path).collect()]
        return sorted(lines, key=lambda line: line["number"])

    def applied(self) -> list[str]:
        """The batches that count, in order."""
        return [line["batch"] for line in self.log if line["batch"] is not None]

    def begin(self, *batches: str | None, whole: bool = False) -> int:
        """Open one version per batch; returns the number of the first."""
        first = self.log[-1]["number"] + 1 if self.log else 1
        folder = f"{first:06d}-{uuid.uuid4().hex[:8]}"
        self.open = [{"number": first + i, "batch": batch, "folder": folder, "tables": [], "whole": whole} for i, batch in enumerate(batches)]
        return first

    def replace(self, name: str, rows: DataFrame, days: DataFrame) -> DataFrame:
        """Make ``rows`` the table's rows of all ``days``; returns them as written, with their version.

        Both tell their version in ``_version`` when several are open.
        """
        written = self.add(name, rows)
        days = days if VERSION in days.columns else days.withColumn(VERSION, F.lit(self.open[-1]["number"]))
        self.open_days[name] = days.select(F.lit(name).alias("_table"), *DAY, F.col(VERSION).cast("int")).distinct()
        return written

    def add(self, name: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` into the open versions and return them; all that a table with a key needs."""
        rows = rows if VERSION in rows.columns else rows.withColumn(VERSION, F.lit(self.open[-1]["number"]))
        rows.select(*self.schemas[name].names, F.col(VERSION).cast("int")).write.parquet(f"{self.root}/{name}/{self.open[0]['folder']}")
        for line in self.open:
            line["tables"].append(name)
        return self._rows(name, self.open)

    def _rows(self, name: str, lines: list[dict]) -> DataFrame:
        """Everything that the versions in ``lines`` hold of a table."""
        schema = T.StructType([*self.schemas[name], T.StructField(VERSION, T.IntegerType())])
        folders = dict.fromkeys(line["folder"] for line in lines)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{name}/{folder}" for folder in folders])

    def history(self, name: str) -> DataFrame | None:
        """Every row of a table with a key that a version added, since rows were last written together."""
        lines = self._lines(name, None)
        return self._rows(name, lines) if lines else None

    def _lines(self, name: str, until: int | None) -> list[dict]:
        """The versions up to ``until`` that a table's rows lie in."""
        lines = [line for line in self.log + self.open if until is None or line["number"] <= until]
        start = max((line["number"] for line in lines if line["whole"] and line not in self.open), default=0)
        return [line for line in lines if line["number"] >= start and name in line["tables"]]

    def _index(self, name: str, lines: list[dict]) -> DataFrame:
        """The days that each of these versions replaced."""
        written = dict.fromkeys(line["folder"] for line in lines if line not in self.open)
        index = [self.spark.read.schema(INDEX_SCHEMA).parquet(*[f"{self.root}/index/{folder}" for folder in written])] if written else []
        index += [self.open_days[name]] if lines[-1] in self.open else []
        return (functools.reduce(DataFrame.unionByName, index)
                .where((F.col("_table") == name) & (F.col(VERSION) <= lines[-1]["number"])).select(*DAY, VERSION))

    def read(self, name: str, until: int | None = None) -> DataFrame:
        """The table's current rows, or those after version ``until``; what the open batches replaced counts."""
        lines = self._lines(name, until)
        if not lines:
            return self.spark.createDataFrame([], self.schemas[name])
        if name in self.row_keys:
            newest = Window.partitionBy(*self.row_keys[name]).orderBy(F.desc(VERSION))
            known = self._rows(name, lines).where(F.col(VERSION) <= lines[-1]["number"])
            return known.withColumn("_age", F.row_number().over(newest)).where("_age = 1").select(*self.schemas[name].names)
        latest = self._index(name, lines).groupBy(*DAY).agg(F.max(VERSION).alias(VERSION))
        return self._rows(name, lines).join(latest, [*DAY, VERSION]).select(*self.schemas[name].names)

    def read_as_of(self, name: str, wanted: DataFrame, before: bool = False) -> DataFrame:
        """The rows as each wanted version leaves them, or finds them if ``before``.

        ``wanted`` holds ``feed_id``, ``_version`` and perhaps ``day``; the rows tell for which version they stand.
        """
        lines = self._lines(name, self.open[-1]["number"] - before)
        if not lines:
            return self.spark.createDataFrame([], self.schemas[name]).withColumn(VERSION, F.lit(0))
        known = self._index(name, lines).withColumnRenamed(VERSION, "_from")
        in_time = F.col("_from") < F.col(VERSION) if before else F.col("_from") <= F.col(VERSION)
        latest = (wanted.join(known, [c for c in DAY if c in wanted.columns]).where(in_time)
                  .groupBy(*DAY, VERSION).agg(F.max("_from").alias("_from")))
        return (self._rows(name, lines).withColumnRenamed(VERSION, "_from").join(latest, [*DAY, "_from"])
                .select(*self.schemas[name].names, VERSION))

    def commit(self) -> None:
        """Let the open batches count."""
        if self.open_days:
            index = functools.reduce(DataFrame.unionByName, self.open_days.values())
            index.coalesce(1).write.parquet(f"{self.root}/index/{self.open[0]['folder']}")
        self.spark.createDataFrame([tuple(line.values()) for line in self.open], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/log")
        self.log += self.open
        whole = self.open[-1]["whole"]
        self.open, self.open_days = [], {}
        start = max((line["number"] for line in self.log if line["whole"]), default=0)
        if not whole and len({line["folder"] for line in self.log if line["number"] > start}) >= COMPACT_EVERY:
            self._compact()

    def _compact(self) -> None:
        self.begin(None, whole=True)
        for name in self.schemas:
            rows = self.read(name)
            if name in self.row_keys:
                self.add(name, rows)
            else:
                self.replace(name, rows, rows.select(*DAY))
        self.commit()
