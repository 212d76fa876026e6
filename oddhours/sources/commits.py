"""Atomic commits for output directories, so jobs can be safely interrupted and rerun.

Every write goes to a new, numbered subdirectory and is committed only once its marker file exists::

    top_users/commit=00000003/part-....csv, _COMMITTED               current result
    top_users/_superseded/commit=00000001/part-....csv, _COMMITTED   previous result
    top_users/_superseded/commit=00000002/                           interrupted write

Readers never see a partial result, and a failed rerun leaves the previous one in place. Once a new result is
committed, earlier commits move to ``_superseded``, which Spark's readers skip, so reading the directory directly
returns one copy. Nothing is deleted, and other files in the directory are untouched. A commit may have a tag, such as
a batch ID, which lets a restarted job detect completed writes. Each directory supports one writer at a time.
"""

import json
import logging
import re
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from oddhours.sources.csv_files import read_written_csv, write_csv
from oddhours.sources.files import Location

logger = logging.getLogger(__name__)

COMMIT_COLUMN = "commit"
_COMMIT_NAME_PATTERN = re.compile(
    rf"{COMMIT_COLUMN}=(?P<number>\d{{8}})(?:-(?P<tag>[\w.-]+))?", re.ASCII
)
_COMMIT_MARKER = "_COMMITTED"
_LAYOUT_FILE = "_layout.json"
_SUPERSEDED = "_superseded"


class CommitLog:
    """The sequence of commits under one path."""

    def __init__(self, spark: SparkSession, path: str):
        self.root = Location(spark, path)

    def _names(self) -> list[re.Match]:
        return [
            match
            for name in self.root.child_names()
            if (match := _COMMIT_NAME_PATTERN.fullmatch(name))
        ]

    def newest_first(self, tag: str | None = None) -> Iterator[Location]:
        """Iterate over completed commits, newest first, optionally filtered by tag."""
        candidates = (
            self.root / match.string
            for match in reversed(self._names())
            if tag in (None, match["tag"])
        )
        return (commit for commit in candidates if (commit / _COMMIT_MARKER).exists())

    def find(self, tag: str | None = None) -> Location | None:
        """Return the latest completed commit, or ``None`` if there is none."""
        return next(self.newest_first(tag), None)

    def latest(self, tag: str | None = None) -> Location:
        """Return the latest completed commit, or raise ``FileNotFoundError`` if there is none."""
        commit = self.find(tag)
        if commit is None:
            raise FileNotFoundError(f"Nothing has been committed to {self.root.path}.")
        return commit

    @contextmanager
    def commit(self, tag: str | None = None) -> Iterator[Location]:
        """Yield a new commit directory and write its commit marker if the block succeeds."""
        number = max((int(match["number"]) for match in self._names()), default=0) + 1
        name = f"{COMMIT_COLUMN}={number:08d}" + ("" if tag is None else f"-{tag}")
        if not _COMMIT_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"A tag may hold only letters, digits, '_', '.' and '-', not {tag!r}."
            )
        yield self.root / name
        (self.root / name / _COMMIT_MARKER).create()

    def retire_all_but(self, active_commits: Collection[Location]) -> None:
        """Move all other commits, complete or not, to ``_superseded``. Completed commits are grouped by tag."""
        for match in self._names():
            commit = self.root / match.string
            if commit not in active_commits:
                archive_by_tag = match["tag"] and (commit / _COMMIT_MARKER).exists()
                commit.move_into(
                    self._shelf(match["tag"])
                    if archive_by_tag
                    else self.root / _SUPERSEDED
                )

    def ever_finished(self, tag: str) -> bool:
        """Return whether a commit with this tag completed, even if it has since been superseded."""
        return self.find(tag) is not None or self._shelf(tag).exists()

    def _shelf(self, tag: str) -> Location:
        return self.root / _SUPERSEDED / f"tag-{tag}"


def parse_commit_name(commit: Location) -> tuple[int, str | None]:
    """Return a commit's sequence number and tag."""
    match = _COMMIT_NAME_PATTERN.fullmatch(commit.name)
    return int(match["number"]), match["tag"]


def write_layout(
    commit: Location, schema: StructType, file_format: str = "parquet"
) -> None:
    """Store the format and schema alongside the data, so CSV and empty results keep their types when read."""
    (commit / _LAYOUT_FILE).create(
        json.dumps({"format": file_format, "schema": schema.jsonValue()})
    )


def read_layout(commit: Location) -> tuple[StructType, str]:
    """Read the schema and format stored by :func:`write_layout`."""
    layout = json.loads((commit / _LAYOUT_FILE).read_text())
    return StructType.fromJson(layout["schema"]), layout["format"]


def publish(
    df: DataFrame, path: str, file_format: str = "parquet", tag: str | None = None
) -> str:
    """Commit ``df`` as the current result at ``path``, superseding earlier commits, and return the commit path."""
    commit_log = CommitLog(df.sparkSession, path)
    with commit_log.commit(tag) as commit:
        if file_format == "csv":
            write_csv(df, commit.path)
        else:
            df.write.format(file_format).save(commit.path)
        write_layout(commit, df.schema, file_format)
    commit_log.retire_all_but([commit])
    logger.info("Published %s", commit.path)
    return commit.path


def read_published(spark: SparkSession, path: str, tag: str | None = None) -> DataFrame:
    """Read the current result at ``path``, or the one that was published under ``tag``."""
    commit = CommitLog(spark, path).latest(tag)
    schema, file_format = read_layout(commit)
    if file_format == "csv":
        return read_written_csv(spark, commit.path, schema)
    return spark.read.schema(schema).format(file_format).load(commit.path)
