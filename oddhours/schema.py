"""Column names and defaults shared by every job."""

# Canonical activity columns mapped to their aliases, in priority order.
ALIASES = {
    "user_id": ("user", "username", "employee", "employee_id", "actor"),
    "activity_date": ("date", "day", "timestamp", "datetime", "event_date"),
    "login_hour": ("hour", "logon_hour", "login_time_hour"),
    "file_access_count": ("file_count", "files_accessed", "file_accesses"),
    "email_sent_count": ("emails_sent", "email_count", "email_activity"),
    "device_used": ("device", "pc", "machine", "device_type"),
    "session_duration_minutes": (),
    "failed_login_attempts": (),
    "anomaly_label": ("label", "malicious", "insider_threat", "is_malicious", "target"),
}
CANONICAL_COLUMNS = tuple(ALIASES)
USER_DAY_KEY = ("user_id", "activity_date")

# Non-canonical log columns that are also read.
AUXILIARY_COLUMNS = ("attachments", "size", "content_length", "activity")
RECOGNIZED_COLUMNS = (
    *ALIASES,
    *(alias for aliases in ALIASES.values() for alias in aliases),
    *AUXILIARY_COLUMNS,
)
# Log columns that a pruned scan parses as numbers, and how many columns it keeps when none are recognized.
NUMERIC_COLUMNS = ("attachments", "size", "label", "target", "malicious")
FALLBACK_COLUMN_COUNT = 12

# Numeric features, in feature vector order.
MEASURES = (
    "login_hour",
    "file_access_count",
    "email_sent_count",
    "session_duration_minutes",
    "failed_login_attempts",
)
TIME_FEATURES = ("is_weekend", "off_hours_activity", "login_hour_deviation")
VOLUME_FEATURES = ("daily_activity_volume", "files_per_email_ratio")
BASELINE_FEATURES = (
    "user_avg_file_access",
    "user_avg_email_sent",
    "user_avg_login_hour",
    "user_activity_days",
)
DELTA_FEATURES = (
    "file_access_user_delta",
    "email_sent_user_delta",
    "login_hour_user_delta",
)
DERIVED_FEATURES = TIME_FEATURES + VOLUME_FEATURES + BASELINE_FEATURES + DELTA_FEATURES
NUMERIC_FEATURES = MEASURES + DERIVED_FEATURES

# Columns that a detection run adds to each record.
PREDICTION_COLUMNS = ("anomaly_score", "predicted_anomaly", "risk_level")
ADDED_COLUMNS = (*DERIVED_FEATURES, "device_group", *PREDICTION_COLUMNS)
RISK_LEVELS = ("High", "Medium", "Low")

# Defaults for missing values.
UNKNOWN_DEVICE = "unknown"
OTHER_DEVICE = "other_device"
MIDDAY = 12.0
