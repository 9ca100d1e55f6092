"""Reading and writing tables with fixed schemas.

A table is a Parquet path.  A warehouse folder holds one table per name, either as
``<root>/<name>.parquet`` or as versioned folders ``<root>/<name>/<version>``: plain Parquet
cannot rewrite a path that the same plan reads, so replacing a table means writing a new
version beside the old one and reading the greatest complete version from then on.  Appended rows
are folders beside it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.schemas import CLUSTER_KEYS, PARTITION_SOURCE, TABLE_SCHEMAS

# Marker file that makes a written version visible to readers.
PUBLISHED = "_PUBLISHED"

# The same for rows added to a table, and the note of the file that a table started from.
APPENDED, ORIGIN = "_APPENDED", "_ORIGIN"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p) or not fs.getFileStatus(p).isDirectory():
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_table(spark: SparkSession, path: str | None, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with an explicit schema.  Only an absent path reads as empty;
    any other error (permissions, corrupt files) fails the job."""
    if path is None or not path_exists(spark, path):
        return empty(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def with_day(df: DataFrame, source_col: str) -> DataFrame:
    """Add the ``day`` partition column: the UTC date of ``source_col`` (NULL stays NULL)."""
    return df.withColumn("day", F.to_date(F.col(source_col)))


def write_partitioned(df: DataFrame, path: str, source_col: str, cluster: Sequence[str],
                      mode: str = "ignore") -> None:
    """Write ``df`` partitioned by day of ``source_col``, rows sorted by ``cluster`` inside.

    Range partitioning on (day, cluster keys) spreads one busy day over several tasks
    instead of sending it whole to one, and keeps each day's files few and sorted so
    Parquet min/max statistics skip by id.  ``mode='ignore'`` leaves an existing table as it is.
    """
    out = with_day(df, source_col)
    order = [F.col("day"), *[F.col(c) for c in cluster]]
    (out.repartitionByRange(*order).sortWithinPartitions(*order)
        .write.mode(mode).partitionBy("day").parquet(path))


class Warehouse:
    """Tables of one deployment under ``root``, which start from those of ``seed`` when given.

    Every write goes below ``root``; ``seed`` (for example a read-only export of the raw tables) is only
    read.  A table is its last full version, or the file it started from, plus the folders appended since.
    ``write_version(table(name), name, version)`` puts them into one again.
    """

    def __init__(self, spark: SparkSession, root: str, seed: str | None = None):
        self.spark, self.root, self.seed = spark, root.rstrip("/"), seed.rstrip("/") if seed else None

    def _marked(self, name: str, marker: str) -> list[str]:
        base = f"{self.root}/{name}"
        return [v for v in list_children(self.spark, base)
                if not v.startswith(("_", ".")) and path_exists(self.spark, f"{base}/{v}/{marker}")]

    def versions(self, name: str) -> list[str]:
        """Published full versions of a table, oldest first."""
        return self._marked(name, PUBLISHED)

    def _mark(self, path: str, text: str = "") -> None:
        fs, p = _fs(self.spark, path)
        out = fs.create(p, True)
        out.write(bytearray(text.encode()))
        out.close()

    def publish(self, name: str, version: str) -> None:
        """Make a written version the table's current one."""
        self._mark(f"{self.root}/{name}/{version}/{PUBLISHED}")

    def _origin(self, name: str) -> list[str]:
        """The file that a table without a full version started from."""
        fs, note = _fs(self.spark, f"{self.root}/{name}/{ORIGIN}")
        if fs.exists(note):
            stream = fs.open(note)
            try:
                return [self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")]
            finally:
                stream.close()
        return [f"{base}/{name}.parquet" for base in (self.root, self.seed) if base and path_exists(self.spark, f"{base}/{name}.parquet")][:1]

    def paths(self, name: str) -> list[str]:
        """All folders and files that hold the current rows of a table."""
        full = self.versions(name)[-1:]
        added = [v for v in self._marked(name, APPENDED) if v > (full or [""])[0]]
        return [*([f"{self.root}/{name}/{full[0]}"] if full else self._origin(name)), *(f"{self.root}/{name}/{v}" for v in added)]

    def exists(self, name: str) -> bool:
        return bool(self.paths(name))

    def _read(self, paths: Sequence[str], schema: T.StructType | None) -> DataFrame:
        # One scan over all folders.  Their day folders are not needed to skip files, since the files' own
        # statistics tell their times.
        reader = self.spark.read.option("recursiveFileLookup", "true")
        return reader.parquet(*paths) if schema is None else reader.schema(schema).parquet(*paths).select(*schema.names)

    def table(self, name: str, schema: T.StructType | None = None) -> DataFrame | None:
        """The current rows of a table; an absent table reads as empty.

        Tables without a declared schema (marts this library wrote) are read with the schema
        stored in their files; absent, they are ``None``.
        """
        schema, paths = schema or TABLE_SCHEMAS.get(name), self.paths(name)
        if paths:
            return self._read(paths, schema)
        return None if schema is None else empty(self.spark, schema)

    def write_version(self, df: DataFrame, name: str, version: str, publish: bool = True) -> DataFrame:
        """Write ``df`` as a new version and return it read back from there.

        Reading back cuts the lineage: callers that go on to use the result no longer
        re-run the plan that produced it, which may have read the version it replaces.
        With ``publish=False`` the version stays invisible to readers until ``publish``.
        """
        path = f"{self.root}/{name}/{version}"
        if name in PARTITION_SOURCE:
            write_partitioned(df, path, PARTITION_SOURCE[name], CLUSTER_KEYS[name], mode="error")
        else:
            df.write.mode("error").parquet(path)
        if publish:
            self.publish(name, version)
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def appended(self, name: str, key: str | None = None) -> list[str]:
        """Folders appended to a table, or only the one appended under ``key``."""
        return [f"{self.root}/{name}/{v}" for v in self._marked(name, APPENDED) if key is None or v.endswith(f"~{key}")]

    def append(self, df: DataFrame, name: str, key: str) -> DataFrame:
        """Append rows to a table, once for each ``key``, and return them.

        Only the new rows are written, to a folder of their own, which readers see once it is complete.  A key
        that was appended before is not appended again: its rows are returned as they are stored, so a run that
        was stopped can be repeated.  Columns that the table does not declare, such as provenance, stay in the
        folder and are returned too.
        """
        if not (done := self.appended(name, key)):
            if (origin := self._origin(name)) and not self.versions(name):
                self._mark(f"{self.root}/{name}/{ORIGIN}", origin[0])
            path = f"{self.root}/{name}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%fZ}~{uuid.uuid4().hex[:8]}~{key}"
            order = [PARTITION_SOURCE[name], *CLUSTER_KEYS[name]] if name in PARTITION_SOURCE else []
            (df.sortWithinPartitions(*order) if order else df).write.mode("error").parquet(path)
            self._mark(f"{path}/{APPENDED}")
            done = [path]
        return self.spark.read.schema(df.schema).parquet(*done).select(*df.columns)
