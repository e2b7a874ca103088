"""Versioned tables: replace state without ever exposing a half-written one.

Plain Parquet has no MERGE or atomic overwrite, so each new state is written
as a new version folder, `<root>/version=<n>-<attempt>/<table>`, and becomes
visible only when a `_COMMITTED` marker is written after all of its tables are
complete.  Readers take the highest committed version, so they see the old
state or the new one, never a mix.  Nothing is deleted: a failed attempt is an
uncommitted folder that readers ignore, and a version already committed is
never rewritten, which makes replaying a stream batch idempotent.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from lanewatch.sinks import fs

MARKER = "_COMMITTED"
_PREFIX = "version="


class VersionedTables:
    """A set of tables published together under numbered versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _attempts(self) -> dict[int, list[str]]:
        """Folders by version, committed or not, from one listing."""
        found: dict[int, list[str]] = {}
        for name in fs.list_names(self.spark, self.root):
            if name.startswith(_PREFIX):
                found.setdefault(int(name[len(_PREFIX):].split("-", 1)[0]), []).append(name)
        return found

    def _committed(self, names: list[str]) -> str | None:
        """The committed folder of one version; of two, which hold equal data, always the same."""
        return next((name for name in sorted(names)
                     if fs.exists(self.spark, f"{self.root}/{name}/{MARKER}")), None)

    def versions(self) -> list[int]:
        return sorted(v for v, names in self._attempts().items() if self._committed(names))

    def latest(self, before: int | None = None) -> int | None:
        """The highest committed version (below `before`), looking from the newest down."""
        attempts = self._attempts()
        return next((v for v in sorted(attempts, reverse=True)
                     if (before is None or v < before) and self._committed(attempts[v])), None)

    def path(self, table: str, version: int | None = None) -> str:
        attempts = self._attempts()
        newest_first = sorted(attempts, reverse=True) if version is None else [version]
        for number in newest_first:
            folder = self._committed(attempts.get(number, []))
            if folder:
                return f"{self.root}/{folder}/{table}"
        raise LookupError(f"no committed version of {table} under {self.root}")

    def read(self, table: str, version: int | None = None) -> DataFrame:
        return self.spark.read.parquet(self.path(table, version))

    def is_committed(self, version: int) -> bool:
        return self._committed(self._attempts().get(version, [])) is not None

    def begin(self, version: int) -> "Attempt":
        """Start writing `version`; nothing is visible until Attempt.commit()."""
        return Attempt(self, version)

    def publish(self, version: int, tables: Mapping[str, DataFrame],
                partition_by: Mapping[str, list[str]] | None = None) -> str:
        """Write all `tables` under a new attempt of `version`, then commit them together.

        A version already committed is left as it is (idempotent replay).
        Returns the folder of the committed attempt.
        """
        committed = self._committed(self._attempts().get(version, []))
        if committed:
            return f"{self.root}/{committed}"
        attempt = self.begin(version)
        for name, df in tables.items():
            attempt.write(name, df, (partition_by or {}).get(name))
        attempt.commit()
        return attempt.folder

    def next_version(self) -> int:
        latest = self.latest()
        return 1 if latest is None else latest + 1


class Attempt:
    """One attempt at writing a version: tables written one by one, then committed."""

    def __init__(self, store: VersionedTables, version: int):
        self.store = store
        self.version = version
        self.folder = f"{store.root}/{_PREFIX}{version:010d}-{uuid.uuid4().hex[:12]}"

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write one table of this attempt and return it read back from storage.

        Reading back cuts the lineage: later steps (such as lookups of newly
        numbered ids) use exactly what was written.
        """
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.folder}/{name}")
        return self.store.spark.read.parquet(f"{self.folder}/{name}")

    def commit(self) -> None:
        fs.write_marker(self.store.spark, f"{self.folder}/{MARKER}", str(self.version))
