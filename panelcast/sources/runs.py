"""Store the output tables of named runs and publish each run atomically.

    <root>/run-001/attempt-0001/predictions/part-*.csv
    <root>/run-001/attempt-0001/_published.json

Each execution of a run writes to a new attempt folder and commits by writing a manifest of its tables.
Readers see only the latest attempt with a manifest, so a rerun replaces the output atomically and an
interruption at any point leaves the previous output intact. Nothing is ever deleted.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from itertools import count
from typing import Literal

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import url_encode
from pyspark.sql.types import StructType

from panelcast.sources.csv_files import read_csv_strict, write_csv
from panelcast.sources.folders import Folder, create_scratch_folder

log = logging.getLogger(__name__)

FileFormat = Literal["csv", "parquet"]
TableSource = DataFrame | Callable[[], DataFrame]

_RUN_PATTERN = re.compile(r"run-([\w.-]+)")
_ATTEMPT_PATTERN = re.compile(r"attempt-([0-9]+)")
_BASIS_FILE = "_basis.json"
_PUBLISHED_FILE = "_published.json"
_MAX_PARALLEL_WRITES = 4


def _read(attempt: Folder, entry: dict) -> DataFrame:
    path = (attempt / entry["folder"]).path
    schema = StructType.fromJson(entry["schema"])
    if entry["format"] == "csv":
        return read_csv_strict(attempt.spark, path, schema)
    return attempt.spark.read.schema(schema).parquet(path)


class RunStore:
    """A file-based store of run outputs. Each run supports only one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = Folder(spark, root)

    def _run_folder(self, run_name: str) -> Folder:
        if not _RUN_PATTERN.fullmatch(f"run-{run_name}"):
            raise ValueError(
                f"a run name may hold letters, digits, '_', '.' and '-', unlike {run_name!r}"
            )
        return self.root / f"run-{run_name}"

    def _attempts(self, run_name: str) -> dict[int, Folder]:
        """Return a run's attempt folders keyed by attempt number, latest first."""
        run = self._run_folder(run_name)
        attempts = {
            int(match[1]): run / match[0]
            for match in map(_ATTEMPT_PATTERN.fullmatch, run.names())
            if match
        }
        return dict(sorted(attempts.items(), reverse=True))

    def _published(self, run_name: str) -> tuple[Folder | None, dict]:
        for attempt in self._attempts(run_name).values():
            if attempt.holds(_PUBLISHED_FILE):
                return attempt, json.loads(attempt.read_note(_PUBLISHED_FILE))
        return None, {}

    def begin(
        self,
        run_name: str,
        file_format: FileFormat = "csv",
        resume: bool = False,
        **inputs: str,
    ) -> RunDraft:
        """Start an attempt, for use as a context manager. `inputs` identifies what its tables are derived from.

        With `resume`, continue an interrupted attempt and reuse its completed tables.
        Raises ValueError if that attempt was started with different inputs.
        """
        latest_number, attempt = next(iter(self._attempts(run_name).items()), (0, None))
        if (
            resume
            and attempt
            and attempt.holds(_BASIS_FILE)
            and not attempt.holds(_PUBLISHED_FILE)
        ):
            saved_inputs = json.loads(attempt.read_note(_BASIS_FILE))
            if changed := [
                name
                for name in saved_inputs | inputs
                if saved_inputs.get(name) != inputs.get(name)
            ]:
                raise ValueError(
                    f"cannot resume {attempt.path}: it was started with other {' and '.join(changed)}"
                )
        else:
            attempt = self._run_folder(run_name) / f"attempt-{latest_number + 1:04d}"
            attempt.write_note(_BASIS_FILE, json.dumps(inputs))
        return RunDraft(attempt, file_format)

    def tables(self, run_name: str) -> list[str]:
        """Return the names of a run's published tables, or an empty list if it never completed."""
        return sorted(self._published(run_name)[1])

    def read(self, run_name: str, table_name: str) -> DataFrame:
        """Read a published table using the schema it was saved with."""
        attempt, manifest = self._published(run_name)
        if table_name not in manifest:
            raise FileNotFoundError(
                f"run {run_name} in {self.root.path} has published no table {table_name}"
            )
        return _read(attempt, manifest[table_name])

    def latest_run(self, table_name: str) -> str | None:
        """Return the lexicographically last name among the runs that published `table_name`, or None."""
        run_names = [
            match[1]
            for match in map(_RUN_PATTERN.fullmatch, self.root.names())
            if match
        ]
        return next(
            (name for name in reversed(run_names) if table_name in self.tables(name)),
            None,
        )

    def superseded(self, run_name: str) -> list[str]:
        """Return the paths of attempts older than the published one, which a retention job can delete."""
        attempts, (published, _) = list(
            self._attempts(run_name).values()
        ), self._published(run_name)
        return (
            [attempt.path for attempt in attempts[attempts.index(published) + 1 :]]
            if published
            else []
        )


class RunDraft:
    """Context manager for an in-progress attempt that publishes the saved tables on successful exit.

    A table can be passed as a callable that builds it; the call is skipped if the table already exists.
    """

    def __init__(self, folder: Folder, file_format: FileFormat):
        self._folder = folder
        self._format = file_format
        self._entries: dict[str, dict] = {}
        self._pending: list[Future] = []
        self._threads = ThreadPoolExecutor(_MAX_PARALLEL_WRITES)

    def __enter__(self) -> RunDraft:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        self._threads.shutdown(cancel_futures=exc_value is not None)
        if exc_value is None:
            for future in self._pending:
                future.result()
            self._folder.write_note(
                _PUBLISHED_FILE, json.dumps(self._entries, indent=1, sort_keys=True)
            )
            log.info("published %s", self._folder.path)

    def _write_once(
        self,
        source: TableSource,
        name: str,
        file_format: FileFormat,
        gzip: bool = False,
    ) -> dict:
        """Write a table unless this attempt already committed it. Partially written folders are not reused."""
        commit_marker = f"_{name}.json"
        if self._folder.holds(commit_marker):
            log.info("keeping %s from before the stop", name)
            return json.loads(self._folder.read_note(commit_marker))
        candidates = (f"{name}.{retry}" if retry else name for retry in count())
        folder = next(
            candidate for candidate in candidates if not self._folder.holds(candidate)
        )
        df = source if isinstance(source, DataFrame) else source()
        if file_format == "csv":
            write_csv(df, (self._folder / folder).path, gzip)
        else:
            df.write.option("compression", "zstd").parquet((self._folder / folder).path)
        entry = {
            "folder": folder,
            "format": file_format,
            "schema": df.schema.jsonValue(),
        }
        self._folder.write_note(commit_marker, json.dumps(entry))
        log.info("saved %s", name)
        return entry

    def keep(self, source: TableSource, name: str) -> DataFrame:
        """Save an intermediate table as Parquet and return the saved copy. It is not published."""
        return _read(self._folder, self._write_once(source, f"work-{name}", "parquet"))

    def save(self, source: TableSource, name: str, gzip: bool = False) -> None:
        """Save an output table asynchronously. Writes run concurrently so small ones do not leave the cluster idle.

        Set `gzip` to write `.csv.gz` for tables with a row per series and week, whose CSV is far larger than the input.
        """

        def write() -> None:
            self._entries[name] = self._write_once(source, name, self._format, gzip)

        self._pending.append(
            self._threads.submit(inheritable_thread_target(self._folder.spark)(write))
        )

    def save_now(self, source: TableSource, name: str) -> DataFrame:
        """Save an output table synchronously and return the saved copy for downstream steps."""
        self._entries[name] = self._write_once(source, name, self._format)
        return _read(self._folder, self._entries[name])

    def save_findings(self, df: DataFrame, name: str) -> None:
        """Rebalance and `save` a small filtered subset of a large table, to avoid one small file per scan task."""
        self.save(df.hint("rebalance"), name)


def create_scratch_store(spark: SparkSession, label: str) -> RunStore:
    """Create an empty run store in the shared scratch directory."""
    return RunStore(spark, create_scratch_folder(spark, label).path)


def save_partitioned_by_run(df: DataFrame, path: str) -> DataFrame:
    """Write a multi-run table to a new folder, partitioned by `run_name`, and return the saved copy.

    `run_name` is also kept in the data files because an empty string does not round-trip as a partition value.
    """
    output_df = df.withColumn("run", url_encode("run_name"))
    output_df.write.partitionBy("run").parquet(path)
    return df.sparkSession.read.schema(output_df.schema).parquet(path).drop("run")
