"""Embed fitted constants in a query plan as literals, without precision loss."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_sql(value: float) -> str:
    """Return a SQL expression that represents a double exactly, including infinities."""
    return f"CAST('{float(value)!r}' AS DOUBLE)"


def double_literal(value: float | None) -> Column:
    """Return a literal typed as double, even when the value is ``None``."""
    return F.lit(value).cast("double")


def array_literal(values: Sequence, data_type: str) -> Column:
    """Encode a possibly large or nested array as a single literal to avoid one plan node per element."""
    return F.from_json(F.lit(json.dumps(list(values))), data_type)
