"""A folder of versioned Parquet tables, replaced all or nothing.

Plain Parquet has no transactions, and a table cannot be overwritten while the same job reads
it. Each write therefore goes to a fresh version folder; only after it has fully succeeded is a
one-row commit written to its own folder under ``_commits``, and readers take the newest
committed version. Commits never share a folder, so jobs may write concurrently. A job
that fails mid-write leaves the previous version current. Old versions are kept, so a reader
that started earlier is never cut off.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

_COMMITS = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("version", LongType(), False),
        StructField("path", StringType(), False),
    ]
)


class Warehouse:
    """Versioned tables under ``root`` (any path Spark can write: HDFS, object store, local)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _commits_path(self) -> str:
        return f"{self.root}/_commits"

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_COMMITS).parquet(f"{self._commits_path}/*")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None  # nothing committed yet

    def current_path(self, name: str) -> str | None:
        """Folder of the newest committed version of ``name``, or None."""
        commits = self._commits()
        if commits is None:
            return None
        latest = (
            commits.filter(F.col("table_name") == name).orderBy(F.col("version").desc()).select("path").limit(1).collect()
        )
        return latest[0]["path"] if latest else None

    def table(self, name: str) -> DataFrame | None:
        path = self.current_path(name)
        return None if path is None else self.spark.read.parquet(path)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the new version of ``name`` and return it read back.

        A table has one writer at a time: of two that start from the same version, the later
        commit wins whole.
        """
        version, path = self._new_version(name)
        df.write.mode("errorifexists").parquet(path)
        self._commit(name, version, path)
        # The schema is the one just written, so reading back needs no footer scan.
        return self.spark.read.schema(df.schema).parquet(path)

    def _new_version(self, name: str) -> tuple[int, str]:
        version = time.time_ns()
        return version, f"{self.root}/{name}/v{version}-{uuid.uuid4().hex[:8]}"

    def _commit(self, name: str, version: int, path: str) -> None:
        commit = self.spark.createDataFrame([(name, version, path)], _COMMITS)
        commit.coalesce(1).write.mode("errorifexists").parquet(f"{self._commits_path}/{path.rsplit('/', 1)[-1]}-{name}")

    def add(self, name: str, df: DataFrame) -> bool:
        """Add rows to a table that only grows, read by :meth:`parts`; without rows nothing is committed."""
        version, path = self._new_version(name)
        df.write.mode("errorifexists").parquet(path)
        if self.spark.read.schema(df.schema).parquet(path).isEmpty() and self.current_path(name):
            return False
        self._commit(name, version, path)
        return True

    def parts(self, name: str) -> DataFrame | None:
        """All rows ever added to ``name``, or None."""
        commits = self._commits()
        paths = [] if commits is None else [r.path for r in commits.filter(F.col("table_name") == name).select("path").collect()]
        return self.spark.read.parquet(*paths) if paths else None

    def register(self, *names: str) -> None:
        """Publish the current version of each table as a temporary view for ``spark.sql``."""
        for name in names:
            df = self.table(name)
            if df is not None:
                df.createOrReplaceTempView(name)

    def create_if_absent(self, name: str, initial: DataFrame) -> DataFrame:
        """The current version of ``name``, first writing ``initial`` when there is none."""
        current = self.table(name)
        return current if current is not None else self.replace(name, initial)
