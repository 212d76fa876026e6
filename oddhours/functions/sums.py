"""Order-independent sums and means of doubles.

The low-order bits of a plain floating-point sum vary with partitioning, which is enough to break a
ranking tie or shift a tree split. These functions split each value into a coarse part (a multiple
of 2**-20) and a remainder. For values of typical magnitude, both parts sum without rounding error,
so the result is deterministic and partial aggregates can be stored and merged.

The functions take column names or SQL expression strings because they are applied to many columns at once.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Adding and subtracting this number rounds a double to a multiple of 2**-20.
_SPLITTER = f"{1.5 * 2**32}D"


def _split_coarse_fine(expr: str) -> tuple[str, str]:
    coarse = f"(({expr}) + {_SPLITTER} - {_SPLITTER})"
    return coarse, f"(({expr}) - {coarse})"


def stable_sum(expr: str) -> Column:
    """Return an aggregate for the sum of the non-null values, or 0 if there are none."""
    coarse, fine = _split_coarse_fine(expr)
    return F.expr(f"coalesce(sum({coarse}) + sum({fine}), 0D)")


def stable_mean(expr: str) -> Column:
    """Return an aggregate for the mean of the non-null values, or null if there are none."""
    coarse, fine = _split_coarse_fine(expr)
    return F.expr(f"try_divide(sum({coarse}) + sum({fine}), count({expr}))")


def partial_sums(*names: str) -> dict[str, Column]:
    """Return coarse and fine partial sum aggregates for each column. Partials can be merged by addition."""
    partials = {}
    for name in names:
        coarse, fine = _split_coarse_fine(name)
        partials[f"{name}_coarse"] = F.expr(f"sum({coarse})")
        partials[f"{name}_fine"] = F.expr(f"sum({fine})")
    return partials


def partial_means(*names: str) -> dict[str, Column]:
    """Return :func:`partial_sums` plus the non-null counts needed to compute means."""
    return partial_sums(*names) | {
        f"{name}_values": F.expr(f"count({name})") for name in names
    }


def sum_from_partials(name: str) -> Column:
    """Compute the sum of ``name`` from its :func:`partial_sums` columns, or 0 if there are no values."""
    return F.expr(f"coalesce({name}_coarse + {name}_fine, 0D)")


def mean_from_partials(name: str) -> Column:
    """Compute the mean of ``name`` from its :func:`partial_means` columns, or null if there are no values."""
    return F.expr(f"try_divide({name}_coarse + {name}_fine, {name}_values)")


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]
