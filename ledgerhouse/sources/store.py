"""Versioned Parquet tables in a shared folder.

Parquet has no MERGE and a path must never be overwritten while it is being read, so
every rewrite of a table goes to a new version folder `<root>/<name>/v=<n>`. A version
counts only once Spark's job commit has written its `_SUCCESS` marker, so readers
never see a half-written table, and a job that died mid-write is simply redone by
writing the same version again. There is one writer per table; old versions can be
removed by the caller's retention policy.

A table can also be kept as changes: its first version is a base, and each later one holds
only the rows that a load inserted or replaced, each stamped with its batch. Reading merges
them on the table's key, so a load costs what it changes, and the table can be read as it
stood after any batch. `compact` writes the merged rows as a new base.

Working folders live under the cluster's shared checkpoint folder
(`spark.checkpoint.dir`), never on a machine-local disk.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerhouse.operators.landing import mark_value, stamp_literal

#: The column that holds the batch of each row of a table kept as changes.
STAMP = "load_timestamp"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; the warehouse needs a shared working folder")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialized(df: DataFrame, name: str) -> DataFrame:
    """df written to a fresh shared folder and read back, so that it is computed once and survives lost executors."""
    path = new_work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class TableStore:
    """Versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._Path(path)
        return p.getFileSystem(self._conf), p

    def path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v={version}"

    def committed_versions(self, name: str) -> list[int]:
        fs, p = self._fs(f"{self.root}/{name}")
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            n = st.getPath().getName()
            if n.startswith("v=") and fs.exists(self._Path(st.getPath(), "_SUCCESS")):
                out.append(int(n[2:]))
        return sorted(out)

    def latest_version(self, name: str, at_most: int | None = None) -> int | None:
        vs = [v for v in self.committed_versions(name) if at_most is None or v <= at_most]
        return vs[-1] if vs else None

    def exists(self, name: str) -> bool:
        return self.latest_version(name) is not None

    def _marks(self, name: str, mark: str) -> list[str]:
        """What the marker folders `_<mark>=<value>` of a table say."""
        fs, p = self._fs(f"{self.root}/{name}")
        names = [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []
        return [n.split("=", 1)[1] for n in names if n.startswith(f"_{mark}=")]

    def _set_mark(self, name: str, mark: str, value) -> None:
        fs, p = self._fs(f"{self.root}/{name}/_{mark}={value}")
        fs.mkdirs(p)

    def merge_key(self, name: str) -> str | None:
        """The key columns, parted by commas, of a table kept as changes; None for a table whose versions are whole."""
        return next(iter(self._marks(name, "key")), None)

    def read(self, name: str, at_most: int | None = None, until=None) -> DataFrame:
        """The table as of a version or, where it is kept as changes, as of the batch stamped `until`."""
        v = self.latest_version(name, at_most)
        if v is None:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        key = self.merge_key(name)
        if key is None:
            return self.spark.read.parquet(self.path(name, v))
        newest = Window.partitionBy(*key.split(",")).orderBy(F.col("v").desc(), F.col(STAMP).desc())
        rows = self.changes(name, at_most, until)
        return rows.withColumn("_newest", F.row_number().over(newest)).where("_newest = 1").drop("_newest", "v")

    def changes(self, name: str, at_most: int | None = None, until=None) -> DataFrame:
        """The rows of the last base that is old enough and of all loads after it, with their version `v`."""
        versions = [v for v in self.committed_versions(name) if at_most is None or v <= at_most]
        bases = sorted(v for v in map(int, self._marks(name, "base")) if v in versions)
        if until is not None:
            bases = [v for v in bases if (mark_value(self._versions(name, [v])) or until) <= until]
        rows = self._versions(name, [v for v in versions if not bases or v >= bases[-1]])
        return rows if until is None else rows.where(F.col(STAMP) <= stamp_literal(until, rows.schema[STAMP].dataType))

    def _versions(self, name: str, versions: list[int]) -> DataFrame:
        return self.spark.read.option("basePath", f"{self.root}/{name}").parquet(*[self.path(name, v) for v in versions])

    def write_changes(self, name: str, df: DataFrame, key: str, version: int | None = None) -> int:
        """Write the rows a load inserted or replaced: at most one for each key and batch. The first load makes the table."""
        self._set_mark(name, "key", key)
        versions = self.committed_versions(name)
        if versions:
            # All versions have the columns of the first, so a load lists the files of one, however many there are.
            kept = self.spark.read.parquet(self.path(name, versions[0])).schema
            df = df.select(*[F.col(f.name).cast(f.dataType) for f in kept])
        return self.write(name, df, version)

    def write_base(self, name: str, df: DataFrame) -> int:
        """Replace all rows of a table kept as changes; its state after earlier batches stays readable."""
        version = self.latest_version(name) + 1
        self._set_mark(name, "base", version)
        return self.write(name, df, version)

    def compact(self, name: str) -> int:
        """Write the merged rows of a table kept as changes as its new base."""
        return self.write_base(name, self.read(name))

    def write(self, name: str, df: DataFrame, version: int | None = None, partition_by=None) -> int:
        """Write df as a new committed version (or redo the given version); returns it."""
        if version is None:
            latest = self.latest_version(name)
            version = 1 if latest is None else latest + 1
        w = df.write.mode("overwrite").option("compression", "zstd")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(name, version))
        return version
