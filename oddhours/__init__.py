"""Detect anomalous behaviour in user activity logs with Spark."""

from oddhours.errors import NoUsableRowsError, UnreadableFileError
from oddhours.operators.forest import ForestSettings
from oddhours.operators.normalize import LogFormat, normalize
from oddhours.plans.detection import Detection, Settings, detect
from oddhours.plans.model import Model
from oddhours.plans.reporting import Reports
from oddhours.session import build_session
from oddhours.sources.commits import read_published
from oddhours.sources.csv_files import read_csv
from oddhours.sources.scratch import scratch_scope

__all__ = [
    "Detection",
    "ForestSettings",
    "LogFormat",
    "Model",
    "NoUsableRowsError",
    "Reports",
    "Settings",
    "UnreadableFileError",
    "build_session",
    "detect",
    "normalize",
    "read_csv",
    "read_published",
    "scratch_scope",
]
