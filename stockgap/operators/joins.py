"""Join helpers that broadcast only sides of a proven size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a lookup side may have to be broadcast to every task.
BROADCAST_MAX_ROWS = 200_000


def bounded_broadcast(side: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                      bound: DataFrame | None = None) -> DataFrame:
    """``side`` with a broadcast hint when it has at most ``max_rows`` rows.

    The bound is proven by counting at most ``max_rows + 1`` rows of
    ``bound`` (default ``side`` itself), a frame known to have at least as
    many rows as ``side``, such as the raw list ``side`` is derived from by
    filtering and de-duplication, which counts without a shuffle. A list that
    grows beyond the bound falls back to a shuffled join instead of swamping
    executor memory.
    """
    n = (bound if bound is not None else side).limit(max_rows + 1).count()
    return F.broadcast(side) if n <= max_rows else side


def join_lookup(left: DataFrame, side: DataFrame, on, how: str,
                max_rows: int = BROADCAST_MAX_ROWS, bound: DataFrame | None = None) -> DataFrame:
    """Join a (usually small) lookup side, broadcasting it only within its bound."""
    return left.join(bounded_broadcast(side, max_rows, bound), on, how)
