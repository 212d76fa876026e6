"""All reports on one scored table, built on demand and published side by side."""

from collections.abc import Callable, Sequence
from functools import partial, wraps
from threading import Lock

from pyspark.sql import DataFrame

from oddhours.functions.cells import named
from oddhours.functions.draws import DEFAULT_SEED, Draws
from oddhours.operators import charts, evaluation, importance, summaries, users
from oddhours.operators.risk import (
    Cutoffs,
    filter_records,
    rank_records,
    score_rank_order,
)
from oddhours.schema import RISK_LEVELS, USER_DAY_KEY, PREDICTION_COLUMNS
from oddhours.session import run_concurrently
from oddhours.sources.commits import CommitLog, publish
from oddhours.sources.scratch import materialize
from oddhours.sources.tables import create_small_dataframe

EXPORTS = ("scored_records", "top_suspicious_users")
CHARTS = ("score_histogram", "scatter_sample", "daily_anomaly_trend", "trend_spikes")
# The reports that people open in a spreadsheet. All others are published as Parquet.
_CSV_REPORTS = (*EXPORTS, "rank_scored_rows")


def to_single_sorted_partition(ranking: DataFrame) -> DataFrame:
    """Lay out a short user list so that it is written as one file, in rank order."""
    return ranking.coalesce(1).sortWithinPartitions("user_rank")


def _computed_once[T](compute: Callable[["Reports"], T]) -> Callable[["Reports"], T]:
    """Remember a small result that reports are built on, even when they ask for it at the same time."""

    @wraps(compute)
    def remembered(self: "Reports") -> T:
        with self._locks.setdefault(compute.__name__, Lock()):
            if compute.__name__ not in self._remembered:
                self._remembered[compute.__name__] = compute(self)
        return self._remembered[compute.__name__]

    return remembered


class Reports:
    """Reports on a stored table of features and verdicts. They all share one threshold.

    Each method without arguments is a report, and its name is the folder that it is published to.
    """

    def __init__(
        self,
        judged: DataFrame,
        cutoffs: Cutoffs,
        key: Sequence[str],
        seed: int = DEFAULT_SEED,
    ):
        self.judged = judged
        self.cutoffs = cutoffs
        self.key = tuple(key)
        self.seed = seed
        self._remembered: dict[str, object] = {}
        self._locks: dict[str, Lock] = {}

    def publish(
        self, output: str, names: Sequence[str], run: str | None = None
    ) -> dict[str, str]:
        """Publish the named reports under ``output``, replacing earlier ones, and return their folders.

        Each report appears whole or not at all. When a job that was stopped is started again with the
        same ``run`` name, it skips the reports that it had finished.
        """
        steps = [
            partial(self._publish_one, f"{output}/{name}", name, run) for name in names
        ]
        return dict(zip(names, run_concurrently(self.judged.sparkSession, *steps)))

    def _publish_one(self, path: str, name: str, run: str | None) -> str:
        commits = CommitLog(self.judged.sparkSession, path)
        finished = commits.find(run) if run else None
        if finished and finished == commits.latest():
            commits.retire_all_but([finished])
            return finished.path
        return publish(
            getattr(self, name)(),
            path,
            "csv" if name in _CSV_REPORTS else "parquet",
            run,
        )

    def scored_records(self) -> DataFrame:
        """Every record with its features and verdict, most anomalous first."""
        inputs = map(named, self.judged.drop(*PREDICTION_COLUMNS).columns)
        return self.judged.select(*inputs, *PREDICTION_COLUMNS).orderBy(
            *score_rank_order(self.key)
        )

    def rank_scored_rows(self) -> DataFrame:
        """The numbered review queue."""
        details = [
            name
            for name in (*USER_DAY_KEY, *PREDICTION_COLUMNS)
            if name not in self.key
        ]
        queue = rank_records(self.judged.select(*self.key, *details), self.key)
        return queue.select(*self.key, "score_rank", *details).orderBy("score_rank")

    def top_suspicious_users(self) -> DataFrame:
        """The ten users with the most flagged records."""
        return to_single_sorted_partition(self._top_users())

    def user_risk_table(self) -> DataFrame:
        """Every user's risk tier, from their worst record."""
        return users.user_risk_table(self.judged)

    def top_risk_users(
        self,
        tiers: Sequence[str] = RISK_LEVELS,
        flagged_only: bool = True,
        high_only: bool = False,
    ) -> DataFrame:
        """The users to look at first, among the records that pass an analyst's filters."""
        return users.get_top_risk_users(
            filter_records(self.judged, tiers, flagged_only), high_only=high_only
        )

    def metrics(self) -> DataFrame:
        """Metrics over the labelled records or, if there are none, the flag count and score statistics."""
        if self._totals()["labelled_records"]:
            return evaluation.metrics_from_totals(self.totals())
        return evaluation.score_summary(self.judged)

    def totals(self) -> DataFrame:
        """The numbers of records, labels, flags and outcomes, and the range of scores."""
        return create_small_dataframe(
            self.judged.sparkSession,
            [self._totals().values()],
            self._totals_query().schema.toDDL(),
        )

    def classification_report(self) -> DataFrame:
        """Precision, recall, F1 and support of each class."""
        return evaluation.report_from_totals(self.totals())

    @_computed_once
    def feature_importance(self) -> DataFrame:
        """The features, ranked by how closely the score follows them."""
        return materialize(importance.feature_importance(self.judged))

    def score_histogram(self) -> DataFrame:
        """The distribution of scores, with the threshold to draw across it."""
        score_range = (
            self._totals()["min_anomaly_score"],
            self._totals()["max_anomaly_score"],
        )
        return charts.score_histogram(
            self.judged, self.cutoffs.threshold, score_range=score_range
        )

    def scatter_sample(self) -> DataFrame:
        """A random sample of records, for plotting the sign-in hour against file access."""
        return charts.scatter_sample(
            self.judged,
            Draws(self.key, self.seed),
            rows=self._totals()["total_records"],
        )

    @_computed_once
    def daily_anomaly_trend(self) -> DataFrame:
        """The number of flagged records on each day."""
        return materialize(charts.daily_trend(self.judged))

    def trend_spikes(self) -> DataFrame:
        """The days with unusually many flagged records."""
        return charts.trend_spikes(self.daily_anomaly_trend())

    def overview_kpis(self) -> DataFrame:
        """The headline figures in one row."""
        return summaries.compute_overview_kpis(
            self.judged, self.cutoffs.threshold, self._top_users()
        )

    def key_findings(self) -> DataFrame:
        """The number of anomalies, their off-hours percentage, the strongest feature and the riskiest user."""
        return summaries.key_findings(
            self.judged, self.feature_importance(), self._top_users()
        )

    def risk_insights(self) -> DataFrame:
        """How many users have a High record, and what marks the anomalies."""
        return summaries.risk_insights(self.judged, self.feature_importance())

    @_computed_once
    def _top_users(self) -> DataFrame:
        return materialize(
            users.get_top_suspicious_users(users.aggregate_user_totals(self.judged))
        )

    @_computed_once
    def _totals_query(self) -> DataFrame:
        return evaluation.totals(self.judged)

    @_computed_once
    def _totals(self) -> dict:
        return self._totals_query().first().asDict()
