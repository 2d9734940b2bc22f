"""Row-level operators shared by the reports: copies, checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast to every task.
# The fixed dimensions hold at most a few thousand rows; anything that grows
# with the business (customers, leads) is checked against this bound and is
# shuffle-joined when it exceeds it.
BROADCAST_ROW_LIMIT = 250_000


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows.

    A plain count merges one number per task; a limit first would send its
    rows to a single task.
    """
    return df.count() <= limit


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is proven small."""
    return F.broadcast(df) if row_count_at_most(df, limit) else df


# Size decisions for stored tables, keyed by the exact set of files read.  A
# table rewritten with new files is checked again; an unchanged one is not
# recounted by every job that joins it.
_SMALL_TABLES: dict[tuple, bool] = {}


def table_is_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when a frame with the rows of a stored table has at most ``limit`` rows.

    ``df`` must have one row per row of the files it reads (a projection, or a
    row numbering); the answer is remembered per file set.  A frame derived
    from it with no more rows (a grouping, say) inherits the bound.
    """
    files = tuple(sorted(df.inputFiles()))
    if not files:
        return row_count_at_most(df, limit)
    key = (files, limit)
    if key not in _SMALL_TABLES:
        _SMALL_TABLES[key] = row_count_at_most(df, limit)
    return _SMALL_TABLES[key]


def broadcast_table_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """:func:`broadcast_if_small` for a frame read straight from files, remembering the answer."""
    return F.broadcast(df) if table_is_small(df, limit) else df


def drop_copies(df: DataFrame, key: str, by: str | None = None) -> DataFrame:
    """Keep one row of each set of identical re-sent rows.

    Re-sent rows are identical in every column and share ``key``, so keeping
    one row per ``key`` equals ``distinct()`` while shuffling only on one
    column.  Column pruning still applies: only columns used downstream travel
    through the exchange.

    ``by`` names the column on which the rows are joined or grouped next.  The
    rows are then dealt out by it once, copies are removed where they meet, and
    the next step needs no further exchange.
    """
    return df.repartition(by).dropDuplicates([by, key]) if by else df.dropDuplicates([key])
