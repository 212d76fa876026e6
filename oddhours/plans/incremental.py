"""Incrementally maintained tables, where the cost of a load is proportional to the data it affects.

Every store can be interrupted at any point: its tables stay readable, and loads are idempotent, so
retrying one completes it without double counting.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddhours.functions.sums import alias_columns
from oddhours.operators.baselines import (
    AVERAGES,
    add_deltas,
    attach_baselines,
    baseline_sums,
    means_from_sums,
)
from oddhours.operators.events import (
    coerce_measures,
    flag_failed_logins,
    standardize_log,
    filter_events_with_file_counts,
)
from oddhours.operators.joins import join_lookup
from oddhours.operators.normalize import (
    LogFormat,
    to_finite_double,
    resolve_source_columns,
)
from oddhours.operators.rollup import (
    SUM_COLUMNS,
    merge_partial_aggregates,
    round_hours,
    finalize_partial_aggregates,
    build_partial_aggregates,
)
from oddhours.schema import BASELINE_FEATURES, CANONICAL_COLUMNS, USER_DAY_KEY
from oddhours.sources.commits import CommitLog
from oddhours.sources.growing_tables import AppendTable, UpsertTable
from oddhours.sources.scratch import materialize, scratch_scope

_MONTH, _DAY = "month_no", "day_no"
_SUM_COLUMNS = (*SUM_COLUMNS, "attachments")


class UserDayStore:
    """An incremental user-day table that accepts late and out-of-order events and always matches their batch rollup.

    Each load appends its partial aggregates. The affected user-days are then recomputed from all their
    partial aggregates, which gives the exact median and most frequent device, and upserted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.tallies = AppendTable(
            spark, f"{path}/tallies", [_MONTH], _compact_partial_aggregates
        )
        self.days = UpsertTable(spark, f"{path}/user_days", USER_DAY_KEY, [_MONTH])
        self._first_file_count = CommitLog(spark, f"{path}/first_file_count")

    def add_log(
        self, log: DataFrame, load_id: str, log_format: LogFormat = LogFormat()
    ) -> None:
        """Apply one load of a raw event log, skipping it if ``load_id`` has already been applied."""
        if not set(USER_DAY_KEY) <= set(resolve_source_columns(log.columns)):
            raise ValueError(
                "The log needs a user and a date column, since invented ones mean nothing across loads."
            )
        if self.days.has(load_id):
            return
        events = standardize_log(log, log_format)
        self._note_file_counts(events)
        events = events.withColumn(
            "attachments", to_finite_double(events, "attachments")
        )
        self._apply(coerce_measures(flag_failed_logins(events)), load_id)

    def add_user_days(self, partial_days: DataFrame, load_id: str) -> None:
        """Apply pre-aggregated user-days, weighting each as a single event."""
        if not self.days.has(load_id):
            self._note_file_counts(partial_days)
            self._apply(partial_days.withColumn("attachments", F.lit(0.0)), load_id)

    def read(self) -> DataFrame:
        """Return the current user-days, each with its ``event_count`` and the ``last_load`` that updated it."""
        user_days = self.days.read()
        if not self._first_file_count.find():
            user_days = user_days.withColumn("file_access_count", F.col("attachments"))
        return user_days.select(*CANONICAL_COLUMNS, "event_count", "last_load")

    def compact(self) -> None:
        """Compact all loads into one commit. The tables also compact recent commits automatically as they grow."""
        self.tallies.compact()
        self.days.compact()

    def _note_file_counts(self, events: DataFrame) -> None:
        """Commit a marker on the first file count. Attachments are the fallback until then, so both sums are kept."""
        if (
            not self._first_file_count.find()
            and not filter_events_with_file_counts(events).isEmpty()
        ):
            with self._first_file_count.commit():
                pass

    def _apply(self, events: DataFrame, load_id: str) -> None:
        is_first_load = not self.tallies.has()
        self.tallies.write(
            _cluster_by_day(build_partial_aggregates(events, summed=_SUM_COLUMNS)),
            load_id,
        )
        new_aggregates = self.tallies.read_commit(load_id)
        user_days = round_hours(
            finalize_partial_aggregates(
                new_aggregates if is_first_load else self._with_earlier(new_aggregates),
                summed=_SUM_COLUMNS,
            )
        )
        self.days.write(
            _cluster_by_day(user_days.withColumn("last_load", F.lit(load_id))), load_id
        )

    def _with_earlier(self, new_aggregates: DataFrame) -> DataFrame:
        """Merge the partial aggregates from all loads for the user-days in ``new_aggregates``."""
        join_key = F.concat_ws(" ", *USER_DAY_KEY).alias("user_day")
        stored_aggregates = (
            self.tallies.read()
            .filter(_build_day_filter(new_aggregates))
            .select("*", join_key)
        )
        return merge_partial_aggregates(
            join_lookup(
                stored_aggregates,
                new_aggregates.select(join_key).distinct(),
                "user_day",
                "left_semi",
            ),
            _SUM_COLUMNS,
        )


class BaselineStore:
    """Per-user baselines, maintained incrementally across loads.

    Means are stored as sums and counts. Distinct counts are not additive, so each user's timestamps are
    stored as well, and a load is deduplicated only against those on the days it covers.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.times = AppendTable(spark, f"{path}/seen_times", [_MONTH], _cluster_by_day)
        self.totals = UpsertTable(spark, f"{path}/baselines", ["user_id"])

    def add(self, records: DataFrame, load_id: str) -> None:
        """Apply one load of canonical records."""
        if self.totals.has(load_id):
            return
        records = records.filter(F.col("user_id").isNotNull())
        timestamps = records.select(*USER_DAY_KEY).dropna().distinct()
        if self.times.has():
            seen_timestamps = self.times.read().filter(_build_day_filter(records))
            timestamps = timestamps.join(
                seen_timestamps.hint("merge"), list(USER_DAY_KEY), "left_anti"
            )
        self.times.write(_cluster_by_day(timestamps), load_id)

        sums = records.groupBy("user_id").agg(
            *alias_columns(baseline_sums()), F.lit(0).alias("user_activity_days")
        )
        count_increments = self.times.read_commit(load_id).select(
            "user_id", F.lit(1).alias("user_activity_days")
        )
        partial_sums = sums.unionByName(count_increments, allowMissingColumns=True)
        if self.totals.has():
            partial_sums = partial_sums.unionByName(
                join_lookup(
                    self.totals.read(), sums.select("user_id"), "user_id", "left_semi"
                )
            )
        self.totals.write(
            partial_sums.groupBy("user_id").agg(
                *[F.sum(name).alias(name) for name in sums.columns[1:]]
            ),
            load_id,
        )

    def read(self) -> DataFrame:
        """Return the current baseline for every user."""
        return means_from_sums(self.totals.read()).select("user_id", *BASELINE_FEATURES)

    def compact(self) -> None:
        """Compact all loads into one commit. The tables also compact recent commits automatically as they grow."""
        self.times.compact()
        self.totals.compact()


class DeltaStore:
    """Records with their user's baseline and their deltas from it, recomputed whenever that baseline changes."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        self.key = list(key)
        # A record's user never changes. Including it in the key lets user filters be pushed down to the scan.
        self.table = UpsertTable(spark, path, [*key, "user_id"])

    def merge(self, records: DataFrame) -> None:
        """Insert new records and recompute all rows for the affected users in a single commit."""
        columns = [*self.key, *USER_DAY_KEY, *AVERAGES.values()]
        updates = records.select(*columns)
        with scratch_scope():
            if self.table.has():
                new_records = materialize(
                    updates.join(self.table.keys().hint("merge"), self.key, "left_anti")
                )
                if new_records.isEmpty():
                    return
                affected_users = materialize(
                    new_records.select("user_id").dropna().distinct()
                )
                updates = join_lookup(
                    self.table.read().select(*columns),
                    affected_users,
                    "user_id",
                    "left_semi",
                ).unionByName(new_records)
            self.table.write(add_deltas(attach_baselines(updates)))

    def read(self) -> DataFrame:
        """Return all records with their deltas from the user's current baseline."""
        return self.table.read()


def split_into_monthly_loads(
    log: DataFrame, arrival_column: str = "received_at"
) -> dict[str, DataFrame]:
    """Split a log by arrival month, oldest first. Each load is keyed by the first day of its month."""
    month = F.trunc(F.col(arrival_column).cast("date"), "month")
    month_ranges = (
        log.select(month.cast("string"), F.add_months(month, 1).cast("string"))
        .distinct()
        .collect()
    )
    return {
        start: log.filter(
            f"{arrival_column} >= '{start}' AND {arrival_column} < '{stop}'"
        )
        for start, stop in sorted(month_ranges)
    }


def _date_key() -> Column:
    """Return ``activity_date`` as a yyyymmdd integer."""
    return F.expr(
        "year(activity_date) * 10000 + month(activity_date) * 100 + day(activity_date)"
    )


def _cluster_by_day(rows: DataFrame) -> DataFrame:
    """Add month and day keys and sort by them, so that day filters can prune partitions and skip Parquet pages."""
    with_date_keys = rows.withColumn(_DAY, _date_key()).withColumn(
        _MONTH, (F.col(_DAY) / 100).cast("int")
    )
    return with_date_keys.sortWithinPartitions(_MONTH, _DAY)


def _compact_partial_aggregates(tallies: DataFrame) -> DataFrame:
    return _cluster_by_day(merge_partial_aggregates(tallies, _SUM_COLUMNS))


def _build_day_filter(rows: DataFrame) -> str:
    """Build a SQL predicate matching the days in ``rows``. Distinct days are few enough to collect to the driver."""
    days = {day for [day] in rows.select(_date_key()).dropna().distinct().collect()}
    if not days:
        return "false"
    months = {day // 100 for day in days}
    return f"{_MONTH} IN ({', '.join(map(str, months))}) AND {_DAY} IN ({', '.join(map(str, days))})"
