"""Helpers for Hadoop-compatible file systems, and shared scratch storage for intermediate tables."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from dataclasses import dataclass
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


@dataclass(frozen=True)
class Folder:
    """A folder accessed through the session's Hadoop FileSystem API. Deletion is not supported."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._location)

    def holds(self, name: str) -> bool:
        """Return whether the folder contains an entry called `name`."""
        return self._files.exists((self / name)._location)

    def names(self) -> list[str]:
        """Return the entry names in code point order, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        entries = self._files.listStatus(self._location)
        return sorted(
            entries[index].getPath().getName() for index in range(len(entries))
        )

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder."""
        return self._files.getContentSummary(self._location).getLength()

    def move_to(self, target: Folder) -> None:
        """Rename this path to `target`, which must not already exist."""
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")

    def write_note(self, name: str, text: str) -> None:
        """Write a small text file atomically."""
        temp_file = self / f"_pending-{uuid.uuid4().hex}"
        stream = self._files.create(temp_file._location, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def read_note(self, name: str) -> str:
        """Read a small text file."""
        stream = self._files.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


@cache
def _get_local_scratch_dir() -> str:
    """Return a per-process temporary directory that is removed on exit."""
    path = tempfile.mkdtemp(prefix="panelcast-")
    atexit.register(shutil.rmtree, path, ignore_errors=True)
    return f"file:{path}"


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return _get_local_scratch_dir()


def create_scratch_folder(spark: SparkSession, label: str) -> Folder:
    """A fresh folder under `spark.checkpoint.dir`. Only a local session may leave that setting out.

    All of an application's folders lie in one that bears its id, which may be removed once it has ended.
    """
    app_folder = (
        Folder(spark, _get_scratch_root(spark))
        / f"panelcast-{spark.sparkContext.applicationId}"
    )
    return app_folder / f"{label}-{uuid.uuid4().hex}"


def materialize(
    table: DataFrame, label: str, compression: str | None = None
) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back, so it is computed only once.

    Unlike caching, this survives executor loss, and downstream steps benefit from column pruning.
    """
    spark = table.sparkSession
    path = create_scratch_folder(spark, label).path
    table.write.options(
        **({"compression": compression} if compression else {})
    ).parquet(path)
    return spark.read.schema(table.schema).parquet(path)
