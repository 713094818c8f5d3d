"""Parquet tables that change by writing a new version, never in place.

Overwriting a Parquet path that the same plan reads destroys the data, and
plain Parquet has no MERGE or DELETE. A versioned table is a folder of
immutable version folders plus a commit folder of empty marker files. A
write lands in a new version folder and becomes current only when its
marker is created, so readers always see a complete version. Replaying the
same version number (a streaming batch id) writes a fresh folder whose newer
marker supersedes the earlier attempt, so replays are idempotent. Old
versions stay readable. Markers are listed and created on the driver through
the Hadoop FileSystem of the table's path (HDFS, object stores, local), so
looking up the current version runs no Spark job.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_COMMITS = "_commits"


@dataclass(frozen=True)
class Version:
    """One committed version: its number, folder, written rows and written blocks."""

    version: int
    path: str
    rows: int | None = None
    blocks: tuple[int, ...] = ()


class VersionedTable:
    """A table under ``root`` whose every change is a new version folder, in Parquet unless ``fmt`` names another format."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def versions(self) -> list[Version]:
        """Committed versions, oldest first; the latest attempt wins per number."""
        fs, log = self._fs_path(f"{self.root}/{_COMMITS}")
        if not fs.exists(log):
            return []
        latest: dict[int, tuple[int, str]] = {}
        for status in fs.listStatus(log):
            name = status.getPath().getName()
            parts = name.split("-")
            if len(parts) != 3 or not parts[0].isdigit():
                continue
            version, millis, token = int(parts[0]), int(parts[1]), parts[2]
            if version not in latest or (millis, token) > latest[version]:
                latest[version] = (millis, token)
        return [
            Version(v, f"{self.root}/v={v:012d}-{latest[v][1]}") for v in sorted(latest)
        ]

    def current(self, before: int | None = None) -> Version | None:
        """The newest committed version, or the newest below ``before``."""
        vs = [v for v in self.versions() if before is None or v.version < before]
        return vs[-1] if vs else None

    def read(self, before: int | None = None) -> DataFrame | None:
        v = self.current(before)
        return self.spark.read.format(self.fmt).load(v.path) if v else None

    def read_all(self) -> DataFrame | None:
        """Union of every committed version: the table used as an append log.

        Each streaming batch commits its rows as version ``batch_id``; a
        replayed batch supersedes its earlier attempt, so every batch's rows
        are visible exactly once.
        """
        vs = self.versions()
        return self.spark.read.format(self.fmt).load([v.path for v in vs]) if vs else None

    def exists(self) -> bool:
        return self.current() is not None

    def write(self, df: DataFrame, version: int | None = None, partition_by: list[str] | None = None) -> Version:
        """Write ``df`` to a version folder that no reader sees before it is published.

        The written row count is observed during the write itself, so no
        second pass over the data is needed to report it.
        """
        if version is None:
            cur = self.current()
            version = 0 if cur is None else cur.version + 1
        path = f"{self.root}/v={version:012d}-{uuid.uuid4().hex[:12]}"
        observation = Observation()
        observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
        writer = observed.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.format(self.fmt).save(path)
        return Version(int(version), path, int(observation.get.get("rows", 0)))

    def publish(self, written: Version) -> Version:
        """Make a written version current by its commit marker."""
        token = written.path.rsplit("-", 1)[1]
        fs, marker = self._fs_path(f"{self.root}/{_COMMITS}/{written.version:012d}-{int(time.time() * 1000):015d}-{token}")
        fs.create(marker, False).close()
        return written

    def commit(self, df: DataFrame, version: int | None = None, partition_by: list[str] | None = None) -> Version:
        """Write ``df`` as a new version folder, then create its commit marker."""
        return self.publish(self.write(df, version, partition_by))


def _read_text(spark: SparkSession, fs, hpath) -> str:
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


class BlockedTable(VersionedTable):
    """A versioned table split into blocks; a commit rewrites only the blocks it touches.

    Rows carry an integer block number (for the serving event table, a range
    of match ids, so new matches land in the newest blocks). A commit writes
    the touched blocks, partitioned by block, into a fresh folder, and its
    marker holds the manifest of every block's current folder. Reading the
    table reads the folders in the manifest; a merge reads only the blocks it
    touches, so its cost follows the batch, not the table.
    """

    def __init__(self, spark: SparkSession, root: str, block_col: str = "block"):
        super().__init__(spark, root)
        self.block_col = block_col

    def _markers(self) -> list[tuple[int, int, str, object]]:
        fs, log = self._fs_path(f"{self.root}/{_COMMITS}")
        if not fs.exists(log):
            return []
        found = []
        for status in fs.listStatus(log):
            parts = status.getPath().getName().split("-")
            if len(parts) == 3 and parts[0].isdigit():
                found.append((int(parts[0]), int(parts[1]), parts[2], status.getPath()))
        return found

    def _folder(self, token: str) -> str:
        return f"{self.root}/data/{token}"

    def manifest(self, before: int | None = None) -> tuple[int, dict[int, str]] | None:
        """``(version, {block: folder})`` of the newest commit (below ``before``).

        A marker stores each block's folder token only (a few bytes per
        block), so its size follows the number of blocks, not the rows.
        """
        markers = [m for m in self._markers() if before is None or m[0] < before]
        if not markers:
            return None
        version, _, _, hpath = max(markers, key=lambda m: (m[0], m[1], m[2]))
        fs, _ = self._fs_path(f"{self.root}/{_COMMITS}")
        tokens = json.loads(_read_text(self.spark, fs, hpath))
        return version, {int(k): self._folder(t) for k, t in tokens.items()}

    def versions(self) -> list[Version]:
        latest: dict[int, tuple[int, str]] = {}
        for version, millis, token, _ in self._markers():
            if version not in latest or (millis, token) > latest[version]:
                latest[version] = (millis, token)
        return [Version(v, self._folder(latest[v][1])) for v in sorted(latest)]

    def read(self, before: int | None = None) -> DataFrame | None:
        """Every row of the current version (without the block column)."""
        found = self.manifest(before)
        if found is None or not found[1]:
            return None
        paths = [f"{folder}/{self.block_col}={b}" for b, folder in sorted(found[1].items())]
        return self.spark.read.parquet(*paths)

    def read_blocks(self, blocks: set[int], before: int | None = None) -> DataFrame | None:
        """Rows of the given blocks only, with their block column restored.

        One scan over all the blocks' folders; the block number is read back
        from each file's path, so the plan stays one scan however many blocks
        a batch touches.
        """
        found = self.manifest(before)
        if found is None:
            return None
        _, mapping = found
        paths = [f"{mapping[b]}/{self.block_col}={b}" for b in sorted(blocks) if b in mapping]
        if not paths:
            return None
        block = F.regexp_extract(F.col("_metadata.file_path"), f"/{self.block_col}=(-?[0-9]+)/", 1)
        return self.spark.read.parquet(*paths).withColumn(self.block_col, block.cast("bigint"))

    def commit_blocks(
        self,
        df: DataFrame,
        version: int | None = None,
        before: int | None = None,
        touched: set[int] | None = None,
    ) -> Version:
        """Write the rows of the blocks present in ``df``; other blocks keep their folders.

        ``df`` must hold every row of each block it contains (the merged
        block), since a written block replaces the stored one whole. Blocks in
        ``touched`` that ``df`` leaves empty are dropped from the table.
        """
        prior = self.manifest(before if before is not None else version)
        mapping = {b: folder.rsplit("/", 1)[1] for b, folder in prior[1].items()} if prior else {}
        if version is None:
            version = 0 if prior is None else prior[0] + 1
        token = uuid.uuid4().hex[:12]
        folder = self._folder(token)
        observation = Observation()
        # Rows arrive dealt out by key; by block, each block gets few files and a large one several tasks.
        observed = df.hint("rebalance", self.block_col).observe(observation, F.count(F.lit(1)).alias("rows"))
        observed.write.mode("errorifexists").partitionBy(self.block_col).parquet(folder)
        rows = int(observation.get.get("rows", 0))
        fs, hfolder = self._fs_path(folder)
        written = [st.getPath().getName() for st in fs.listStatus(hfolder)] if fs.exists(hfolder) else []
        blocks = []
        for name in written:
            if name.startswith(f"{self.block_col}="):
                blocks.append(int(name.split("=", 1)[1]))
                mapping[blocks[-1]] = token
        for emptied in (touched or set()) - set(blocks):
            mapping.pop(emptied, None)
        fs, marker = self._fs_path(f"{self.root}/{_COMMITS}/{version:012d}-{int(time.time() * 1000):015d}-{token}")
        out = fs.create(marker, False)
        out.write(bytearray(json.dumps({str(k): t for k, t in sorted(mapping.items())}).encode("utf-8")))
        out.close()
        return Version(int(version), folder, rows, tuple(sorted(blocks)))
