"""A table replaced atomically by publishing whole new versions.

Each version is a folder ``v<number>-<run id>`` under the table path. Spark's
file committer writes ``_SUCCESS`` only after every file of a write is in
place, so a version becomes visible to readers all at once, and readers
always take the newest committed version. Replacing the table is therefore
atomic without renaming or deleting anything; older versions stay readable
for rollback.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from storewarden.sources import files


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> list[tuple[int, str]]:
        out = []
        for name in files.list_names(self.spark, self.path):
            if name.startswith("v") and files.exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                out.append((int(name[1:].split("-", 1)[0]), name))
        return sorted(out)

    def current_version(self) -> int | None:
        v = self.versions()
        return v[-1][0] if v else None

    def read(self, version: int | None = None) -> DataFrame:
        """The newest committed version, or a given one."""
        v = self.versions()
        if not v:
            raise FileNotFoundError(f"table has no committed version: {self.path}")
        chosen = v[-1][1] if version is None else dict(v)[version]
        return self.spark.read.parquet(f"{self.path}/{chosen}")

    def publish(self, df: DataFrame) -> int:
        """Write ``df`` as the next version and return its number."""
        current = self.current_version()
        number = 0 if current is None else current + 1
        df.write.mode("errorifexists").parquet(f"{self.path}/v{number:09d}-{uuid.uuid4().hex}")
        return number
