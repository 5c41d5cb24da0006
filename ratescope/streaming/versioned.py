"""Tables that micro-batches replace, whole or in part.

Each micro-batch writes a complete new version of the table into its own
folder ``v=<batch>/<attempt>``; the version becomes visible once Spark's
job commit has written ``_SUCCESS`` into the attempt folder.  Readers take
the highest committed version.  A replayed micro-batch (after a driver or
executor failure) finds its version already committed and skips the
write, so results are exactly-once; an attempt that died half-way is
simply never committed and never read.  Nothing is overwritten or deleted.

A :class:`BucketedTable` is dealt into buckets by its keys, and a version only
has the buckets that its micro-batch touched.  A :class:`VersionedTable` can
also serve as a log, whose versions are read together.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _committed_attempt(self, version_dir) -> str | None:
        for st in self._fs.listStatus(version_dir):
            if st.isDirectory() and self._fs.exists(self._Path(st.getPath(), "_SUCCESS")):
                return st.getPath().toString()
        return None

    def _versions(self) -> list[tuple[int, object]]:
        root = self._Path(self.root)
        if not self._fs.exists(root):
            return []
        found = []
        for st in self._fs.listStatus(root):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith("v="):
                found.append((int(name[2:]), st.getPath()))
        return sorted(found, key=lambda v: v[0])

    def latest(self, before: int | None = None) -> tuple[int, str] | None:
        """(version, folder) of the newest committed version, if any; with
        ``before``, the newest one older than that version."""
        for version, path in reversed(self._versions()):
            if before is not None and version >= before:
                continue
            attempt = self._committed_attempt(path)
            if attempt:
                return version, attempt
        return None

    def read(self, before: int | None = None) -> DataFrame | None:
        found = self.latest(before)
        return self.spark.read.parquet(found[1]) if found else None

    def read_log(self) -> DataFrame | None:
        """The rows of all committed versions."""
        attempts = [self._committed_attempt(path) for _, path in self._versions()]
        attempts = [a for a in attempts if a]
        return self.spark.read.parquet(*attempts) if attempts else None

    def is_committed(self, version: int) -> bool:
        path = self._Path(f"{self.root}/v={version:012d}")
        return self._fs.exists(path) and self._committed_attempt(path) is not None

    def commit(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as ``version`` unless that version is committed."""
        if self.is_committed(version):
            return
        df.write.mode("errorifexists").parquet(f"{self.root}/v={version:012d}/{uuid.uuid4().hex}")


class BucketedTable(VersionedTable):
    """A table whose rows are dealt into buckets by a hash of ``keys``.

    The number of buckets is chosen when the table is made and kept in its
    folder's name.  A bucket is rewritten by one task, so it should fit in one.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], buckets: int = 32):
        super().__init__(spark, root)
        folder = self._Path(self.root)
        made = [st.getPath().getName() for st in self._fs.listStatus(folder)] if self._fs.exists(folder) else []
        self.buckets = next((int(name[3:]) for name in made if name.startswith("of=")), buckets)
        self.keys = list(keys)
        self.root = f"{self.root}/of={self.buckets}"

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def folders(self, before: int | None = None) -> dict[int, str]:
        """The newest committed folder of every bucket that has rows; with ``before``, among versions older than that."""
        found: dict[int, str] = {}
        for version, path in reversed(self._versions()):
            attempt = self._committed_attempt(path) if before is None or version < before else None
            for st in self._fs.listStatus(self._Path(attempt)) if attempt else ():
                name = st.getPath().getName()
                if name.startswith("bucket="):
                    found.setdefault(int(name[7:]), st.getPath().toString())
            if len(found) == self.buckets:
                break
        return found

    def read(self, before: int | None = None, only: Sequence[int] | None = None) -> DataFrame | None:
        """The current rows, or those of some buckets; None if there are none yet."""
        paths = [path for bucket, path in self.folders(before).items() if only is None or bucket in only]
        return self.spark.read.parquet(*paths) if paths else None

    def merge(self, touched: DataFrame, change: Callable[[DataFrame | None], DataFrame], version: int) -> list[int]:
        """Commit ``version``, in which ``change`` replaces the rows of all buckets that hold a key of ``touched``.

        ``change`` takes these buckets' rows and must keep those it doesn't change.
        Returns the buckets' numbers.
        """
        buckets = [r[0] for r in touched.select(self._bucket()).distinct().collect()]
        if not self.is_committed(version):
            rows = change(self.read(before=version, only=buckets)).withColumn("bucket", self._bucket())
            path = f"{self.root}/v={version:012d}/{uuid.uuid4().hex}"
            rows.repartition("bucket").write.mode("errorifexists").partitionBy("bucket").parquet(path)
        return buckets
