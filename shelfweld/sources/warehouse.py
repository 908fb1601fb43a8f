"""Output tables with atomic commits, so an interrupted job never exposes partial writes.

A table is a directory of numbered commits. A job writes a new commit directory and then adds a marker file;
readers see only marked commits. A commit is either an append or a *snapshot*, which supersedes
all earlier commits; replace, truncate and drop are snapshots. A commit may contain several named
parts, which become visible atomically. Nothing is overwritten or deleted, so readers of an
earlier commit are unaffected. Each table supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from fnmatch import fnmatchcase
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfweld.operators.fusion import CompactMatches
from shelfweld.session import run_concurrently
from shelfweld.sources import files
from shelfweld.sources.scratch import new_scratch_path

COMMIT_MARKER = "_COMMITTED"
ROWS_PART = "rows"
# A commit whose label ends with this suffix supersedes all earlier commits.
SNAPSHOT = "snapshot"
_DROPPED_SNAPSHOT = f"dropped-{SNAPSHOT}"


class Table:
    """A table stored as a directory of commits."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._remembered: tuple[int, list[str]] | None = None

    def history(self) -> list[str]:
        """Return the directories of all completed commits, including superseded ones, oldest first."""
        markers = files.glob(self.spark, self.path, f"[0-9]*/{COMMIT_MARKER}")
        return [marker.removesuffix(f"/{COMMIT_MARKER}") for marker in markers]

    def commits(self, label_pattern: str = "*") -> list[str]:
        """Return the directories of visible commits, oldest first, optionally filtered by a label glob."""
        visible = (
            self._remembered[1]
            if self._remembered
            else _get_visible_commits(self.history())
        )
        return [
            path
            for path in visible
            if fnmatchcase(_basename(path).partition(".")[2], label_pattern)
        ]

    def exists(self) -> bool:
        return bool(self.commits())

    def current(self) -> str:
        """Return the directory of the latest commit."""
        return self._required_commits()[-1]

    def read(self, part: str = ROWS_PART) -> DataFrame:
        """Read one part of the table from the latest snapshot and all subsequent appends."""
        return self.spark.read.parquet(
            *(f"{commit_dir}/{part}" for commit_dir in self._required_commits())
        )

    def read_last(self, part: str = ROWS_PART) -> DataFrame:
        """Read one part from the latest commit only."""
        return self.spark.read.parquet(f"{self.current()}/{part}")

    def read_parts(self) -> dict[str, DataFrame]:
        """Return all parts of the latest commit by name, or an empty dict if the table does not exist."""
        part_dirs = (
            files.glob(self.spark, self.current(), "[a-z]*") if self.exists() else []
        )
        return {
            _basename(part_dir): self.spark.read.parquet(part_dir)
            for part_dir in part_dirs
        }

    @contextmanager
    def new_commit(self, label: str = SNAPSHOT) -> Iterator[str]:
        """Yield a new commit directory, which becomes visible only if the block exits without an error."""
        commit_number = self._last_number() + 1
        commit_dir = f"{self.path}/{commit_number:010d}.{label}"
        yield commit_dir
        files.create_marker(self.spark, f"{commit_dir}/{COMMIT_MARKER}")
        if self._remembered:
            self._remembered = commit_number, _get_visible_commits(
                [*self.commits(), commit_dir]
            )

    def commit(
        self, label: str = "append", /, **parts: DataFrame
    ) -> dict[str, DataFrame]:
        """Write the named parts in a single commit and return them read back from storage."""
        with self.new_commit(label) as commit_dir:
            return self._store(commit_dir, parts)

    def replace(
        self,
        rows: DataFrame,
        check: Callable[[DataFrame], None] | None = None,
        **parts: DataFrame,
    ) -> DataFrame:
        """Replace the table with ``rows`` and any additional parts, and return the rows read back from storage.

        ``check`` validates the written rows before the commit; if it raises, the table is left unchanged.
        """
        with self.new_commit() as commit_dir:
            stored = self._store(commit_dir, {ROWS_PART: rows, **parts})[ROWS_PART]
            if check:
                check(stored)
            return stored

    def empty(self) -> None:
        """Truncate an existing table, preserving the schema of each part."""
        self._required_commits()
        self.commit(
            SNAPSHOT,
            **{name: part.limit(0) for name, part in self.read_parts().items()},
        )

    def drop(self) -> None:
        """Mark the table as dropped if it exists. It can be recreated afterwards."""
        if self.exists():
            with self.new_commit(_DROPPED_SNAPSHOT):
                pass

    @contextmanager
    def sole_writer(self) -> Iterator[None]:
        """Cache the commit listing. The block must commit only through this object and exit if a commit fails."""
        self._remembered = self._last_number(), self.commits()
        try:
            yield
        finally:
            self._remembered = None

    def _last_number(self) -> int:
        """Return the highest commit number, including incomplete commits."""
        if self._remembered:
            return self._remembered[0]
        commit_dirs = files.glob(self.spark, self.path, "[0-9]*")
        return int(_basename(commit_dirs[-1]).partition(".")[0]) if commit_dirs else 0

    def _required_commits(self) -> list[str]:
        commits = self.commits()
        if not commits:
            raise FileNotFoundError(f"There is no table at {self.path}")
        return commits

    def _store(
        self, commit_dir: str, parts: dict[str, DataFrame]
    ) -> dict[str, DataFrame]:
        def write_part(name: str) -> DataFrame:
            parts[name].write.parquet(f"{commit_dir}/{name}")
            return self.spark.read.schema(parts[name].schema).parquet(
                f"{commit_dir}/{name}"
            )

        return dict(
            zip(
                parts,
                run_concurrently(
                    self.spark, *(partial(write_part, name) for name in parts)
                ),
                strict=True,
            )
        )


class MatchTable(Table):
    """The match table, stored as the parts of ``CompactMatches`` and expanded into rows on read."""

    def read(self, part: str = ROWS_PART) -> DataFrame:
        return self.matches().rows() if part == ROWS_PART else super().read(part)

    def matches(self) -> CompactMatches:
        self._required_commits()
        return CompactMatches(**self.read_parts())

    def replace_matches(
        self, matches: CompactMatches, check: Callable[[CompactMatches], None]
    ) -> CompactMatches:
        """Replace the table with ``matches``, validating them with ``check`` before the commit."""
        with self.new_commit() as commit_dir:
            stored = CompactMatches(**self._store(commit_dir, matches._asdict()))
            check(stored)
            return stored


class Warehouse:
    """The output directory of a job. Defaults to a new directory in the shared scratch space."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder) if folder else new_scratch_path(spark, "output")
        self.matches = MatchTable(spark, f"{self.folder}/matches")

    def table(self, name: str) -> Table:
        return (
            self.matches
            if name == "matches"
            else Table(self.spark, f"{self.folder}/{name}")
        )


def _basename(path: str) -> str:
    return path.rpartition("/")[2]


def _get_visible_commits(commits: list[str]) -> list[str]:
    snapshot_index = max(
        (index for index, path in enumerate(commits) if path.endswith(SNAPSHOT)),
        default=0,
    )
    return [
        path
        for path in commits[snapshot_index:]
        if not path.endswith(_DROPPED_SNAPSHOT)
    ]
