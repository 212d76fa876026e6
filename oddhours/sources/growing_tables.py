"""Parquet tables that support appends and upserts, one commit at a time.

Tables are compacted automatically. When the latest ``COMMITS_PER_FOLD`` commits share a generation, the next write
first compacts them into one commit of the next generation. Read and write amplification therefore grow only
logarithmically with the number of writes. Superseded commits stay in place until the next compaction, so that
in-flight readers can finish.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oddhours.sources.commits import (
    COMMIT_COLUMN,
    CommitLog,
    parse_commit_name,
    read_layout,
    write_layout,
)
from oddhours.sources.files import Location
from oddhours.sources.tables import MAX_BROADCAST_BYTES, measure_size_bytes

COMMITS_PER_FOLD = 8

# Tag of a compaction that supersedes the commits from ``first`` up to itself. ``compacted`` covers all earlier commits.
_COMPACTION_TAG_PATTERN = re.compile(
    r"folded\.(?P<generation>\d+)\.from\.(?P<first>\d+)|compacted"
)


class AppendTable:
    """An append-only table holding the union of its commits. ``combine`` may reduce rows during compaction."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        combine: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ):
        self.spark = spark
        self.commits = CommitLog(spark, path)
        self.partition_by = tuple(partition_by)
        self.combine = combine

    def has(self, tag: str | None = None) -> bool:
        """Return whether the write with this tag has been committed, or any write if no tag is given."""
        return (
            self.commits.find() is not None
            if tag is None
            else self.commits.ever_finished(tag)
        )

    def write(self, rows: DataFrame, tag: str | None = None) -> None:
        """Append ``rows`` as one commit. Already committed tags are skipped, so replays are idempotent."""
        if _COMPACTION_TAG_PATTERN.fullmatch(tag or ""):
            raise ValueError(f"The tag {tag!r} is reserved.")
        if tag is None or not self.has(tag):
            while commits_to_compact := self._due_for_folding():
                self._fold(commits_to_compact)
            self._commit(rows, tag)

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._scan(self._live_commits()).drop(COMMIT_COLUMN)

    def read_commit(self, tag: str) -> DataFrame:
        """Read only the rows written under ``tag``. The commit must be recent enough not to have been archived."""
        return self._scan([self.commits.latest(tag)]).drop(COMMIT_COLUMN)

    def compact(self) -> None:
        """Rewrite all current rows as one commit."""
        self._fold(self._live_commits())

    def _due_for_folding(self) -> list[Location]:
        candidates = self._needed_commits()[:COMMITS_PER_FOLD]
        should_compact = (
            len(candidates) == COMMITS_PER_FOLD
            and len({_parse_compaction_info(commit)[0] for commit in candidates}) == 1
        )
        return candidates if should_compact else []

    def _fold(self, commits: list[Location]) -> None:
        generation, first_commit_number = _parse_compaction_info(commits[-1])
        # Skip archiving in later steps of a cascading compaction: the pending write may read the first step's inputs.
        if not _parse_compaction_info(commits[0])[0]:
            self.commits.retire_all_but(self._needed_commits())
        rows = self.combine(self._scan(commits)).drop(COMMIT_COLUMN)
        self._commit(rows, f"folded.{generation + 1}.from.{first_commit_number}")

    def _commit(self, rows: DataFrame, tag: str | None) -> None:
        with self.commits.commit(tag) as commit:
            rows.write.parquet(commit.path, partitionBy=list(self.partition_by) or None)
            write_layout(commit, rows.schema)

    def _needed_commits(self) -> list[Location]:
        """Return the completed commits not superseded by a later compaction, newest first."""
        active_commits = []
        for commit in self.commits.newest_first():
            if (
                not active_commits
                or parse_commit_name(commit)[0]
                < _parse_compaction_info(active_commits[-1])[1]
            ):
                active_commits.append(commit)
        return active_commits

    def _live_commits(self) -> list[Location]:
        return self._needed_commits() or [self.commits.latest()]

    def _scan(self, commits: Sequence[Location]) -> DataFrame:
        schema, _ = read_layout(commits[0])
        schema.add(COMMIT_COLUMN, "string")
        reader = self.spark.read.schema(schema).option(
            "basePath", self.commits.root.path
        )
        return reader.parquet(*[commit.path for commit in commits]).select(
            *schema.names
        )


class UpsertTable(AppendTable):
    """A table with one row per key: a written row replaces the earlier one with the same key.

    The key must determine the partition columns. Filters and semi-joins on either are pushed down to the scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, partition_by, self._newest_per_key)
        self.key = tuple(key)

    def read(self) -> DataFrame:
        """Read the latest row for each key.

        The oldest commit holds most of the data and is not shuffled if the changed keys are small enough to broadcast.
        """
        *delta_commits, base_commit = self._live_commits()
        rows = self._scan([base_commit])
        if delta_commits:
            changes = self._scan(delta_commits)
            keys = changes.select(*self.key)
            keys = keys.hint(
                "broadcast"
                if measure_size_bytes(keys) <= MAX_BROADCAST_BYTES
                else "merge"
            )
            unchanged = rows.join(
                keys,
                [rows[name].eqNullSafe(keys[name]) for name in self.key],
                "left_anti",
            )
            rows = unchanged.unionByName(
                self._newest_per_key(changes) if len(delta_commits) > 1 else changes
            )
        return rows.drop(COMMIT_COLUMN)

    def keys(self) -> DataFrame:
        """Return the stored keys without deduplicating them. This is cheaper than :meth:`read`."""
        return super().read().select(*self.key)

    def _newest_per_key(self, rows: DataFrame) -> DataFrame:
        key_window = Window.partitionBy(*self.key, *self.partition_by).orderBy(
            F.desc(COMMIT_COLUMN)
        )
        return (
            rows.withColumn("_age", F.row_number().over(key_window))
            .filter("_age = 1")
            .drop("_age")
        )


def _parse_compaction_info(commit: Location) -> tuple[int, int]:
    """Return a commit's compaction generation and the sequence number of the earliest commit it covers."""
    number, tag = parse_commit_name(commit)
    match = _COMPACTION_TAG_PATTERN.fullmatch(tag or "")
    return (
        (int(match["generation"] or 1), int(match["first"] or 1))
        if match
        else (0, number)
    )
