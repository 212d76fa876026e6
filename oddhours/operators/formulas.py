"""Derive columns from SQL expressions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from oddhours.functions.cells import quote_identifier


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Append a column for each named SQL expression, dropping any existing column with the same name."""
    passthrough_columns = [
        quote_identifier(name) for name in df.columns if name not in expressions
    ]
    return df.selectExpr(
        *passthrough_columns,
        *[f"{expr} AS {name}" for name, expr in expressions.items()],
    )
