"""Generate labelled benchmark datasets: synthetic activity, hard negatives, missing values and mixed populations."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddhours.functions.draws import DEFAULT_SEED, Draws
from oddhours.operators.normalize import SYNTHETIC_START_TIME
from oddhours.operators.ordering import add_row_numbers
from oddhours.operators.risk import DEFAULT_CONTAMINATION
from oddhours.schema import CANONICAL_COLUMNS

# Default size of the sample dataset.
SAMPLE_ROWS = 2500
SAMPLE_USERS = 349
SAMPLE_DAYS = 90

# Normal behaviour: (mean, stddev, min, max) of clipped Gaussians, Poisson means, and device probabilities.
NORMAL_HOUR = (9.5, 2.0, 0, 23)
NORMAL_SESSION = (180, 45, 10, 600)
NORMAL_COUNTS = {
    "file_access_count": 22,
    "email_sent_count": 14,
    "failed_login_attempts": 0.4,
}
NORMAL_DEVICES = {"laptop": 0.55, "desktop": 0.35, "vpn": 0.10}

# Anomalous behaviour: hour and device probabilities, and ranges for the other measures.
ANOMALOUS_HOURS = {
    5: 0.13,
    6: 0.14,
    7: 0.14,
    9: 0.04,
    10: 0.04,
    11: 0.04,
    16: 0.04,
    19: 0.17,
    20: 0.17,
    21: 0.09,
}
ANOMALOUS_DEVICES = {
    "laptop": 0.24,
    "desktop": 0.12,
    "vpn": 0.32,
    "usb": 0.23,
    "unknown": 0.09,
}
ANOMALOUS_RANGES = {
    "file_access_count": (44, 91),
    "email_sent_count": (26, 69),
    "session_duration_minutes": (260, 619),
    "failed_login_attempts": (1, 6),
}

# Hard negatives (high but benign activity): probability, login hours, and the range of noise added to each measure.
NOISE_PROBABILITY = 0.14
NOISY_HOURS = (5, 6, 7, 18, 19, 20, 21)
NOISE_RANGES = {
    "file_access_count": (12, 41),
    "email_sent_count": (6, 29),
    "session_duration_minutes": (50, 209),
    "failed_login_attempts": (0, 4),
}

# Null injection: the probability per value and the affected columns.
NULL_PROBABILITY = 0.02
NULLABLE_COLUMNS = ("device_used", "email_sent_count", "session_duration_minutes")


def inject_noise(
    records: DataFrame, rng: Draws, probability: float = NOISE_PROBABILITY
) -> DataFrame:
    """Add noise to a random subset of normal records and flag them as ``noisy``, leaving their labels unchanged."""
    is_noisy = (F.col("anomaly_label") == 0) & (rng.uniform("noisy") < probability)
    noisy_values = {
        name: F.col(name) + rng.integer(f"more {name}", *bounds)
        for name, bounds in NOISE_RANGES.items()
    }
    noisy_values["login_hour"] = F.get(
        F.lit(list(NOISY_HOURS)), rng.integer("noisy hour", 0, len(NOISY_HOURS) - 1)
    )
    return records.withColumn("noisy", F.when(is_noisy, 1).otherwise(0)).withColumns(
        {
            name: F.when(F.col("noisy") == 1, value).otherwise(F.col(name))
            for name, value in noisy_values.items()
        }
    )


def inject_nulls(
    table: DataFrame,
    rng: Draws,
    probability: float = NULL_PROBABILITY,
    columns: Sequence[str] = NULLABLE_COLUMNS,
) -> DataFrame:
    """Set each value in ``columns`` to null independently with the given probability."""
    return table.withColumns(
        {
            name: F.when(rng.uniform(f"gap in {name}") >= probability, F.col(name))
            for name in columns
        }
    )


def mix_populations(
    populations: Mapping[str, DataFrame],
    key_columns: Sequence[str],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Union labelled tables, tag each row with its ``source_table``, and number the rows in random order."""
    combined = reduce(
        DataFrame.unionByName,
        [
            table.select(F.lit(name).alias("source_table"), "*")
            for name, table in populations.items()
        ],
    )
    rng = Draws(["source_table", *key_columns], seed)
    labelled = combined.withColumn("is_anomaly", F.col("anomaly_label"))
    return add_row_numbers(
        labelled, [rng.bits("shuffle"), *rng.key], "shuffle_position"
    )


def population_sizes(mixed: DataFrame) -> DataFrame:
    """Return one row with the total and anomalous row counts of a :func:`mix_populations` result."""
    return mixed.agg(
        F.count("*").alias("total_rows"),
        F.count_if(F.col("is_anomaly") == 1).alias("anomalous_rows"),
    )


def draw_activity(labelled: DataFrame, rng: Draws) -> DataFrame:
    """Sample measures by label, then inject noise and nulls. Rows must have a user, timestamp and label."""

    def sample_clipped_normal(
        purpose: str, mean: float, stddev: float, lower: float, upper: float
    ) -> Column:
        return F.least(
            F.greatest(rng.normal(purpose, mean, stddev), F.lit(lower)), F.lit(upper)
        )

    normal = {name: rng.poisson(name, mean) for name, mean in NORMAL_COUNTS.items()} | {
        "login_hour": F.rint(sample_clipped_normal("login_hour", *NORMAL_HOUR)).cast(
            "int"
        ),
        "device_used": rng.choice("device_used", NORMAL_DEVICES),
        "session_duration_minutes": F.rint(
            10 * sample_clipped_normal("session_duration_minutes", *NORMAL_SESSION)
        )
        / 10,
    }
    anomalous = {
        name: rng.integer(name, *bounds) for name, bounds in ANOMALOUS_RANGES.items()
    } | {
        "login_hour": rng.choice("login_hour", ANOMALOUS_HOURS),
        "device_used": rng.choice("device_used", ANOMALOUS_DEVICES),
    }
    is_anomalous = F.col("anomaly_label") == 1
    measures = {
        name: F.when(is_anomalous, anomalous[name]).otherwise(normal[name])
        for name in normal
    }
    activity = labelled.withColumns(measures)
    return inject_nulls(inject_noise(activity, rng), rng).select(
        *rng.key, *CANONICAL_COLUMNS
    )


def generate_sample_activity(
    spark: SparkSession,
    rows: int = SAMPLE_ROWS,
    anomaly_fraction: float = DEFAULT_CONTAMINATION,
    users: int = SAMPLE_USERS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate a labelled activity table, keyed by ``record_id``, with exactly the given fraction of anomalies."""
    rng = Draws(["record_id"], seed)
    first_day = F.lit(SYNTHETIC_START_TIME).cast("timestamp_ntz")
    labelled = (
        spark.range(rows)
        .toDF("record_id")
        .withColumns(
            {
                "user_id": F.format_string("U%04d", rng.integer("user", 1, users)),
                "activity_date": F.timestamp_add(
                    "DAY", rng.integer("day", 0, SAMPLE_DAYS - 1), first_day
                ),
                "anomaly_label": (
                    F.col("record_id") < round(rows * anomaly_fraction)
                ).cast("int"),
            }
        )
    )
    return draw_activity(labelled, rng).withColumn("is_anomaly", F.col("anomaly_label"))
