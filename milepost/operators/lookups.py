"""Lookup tables, read once and broadcast after a check of their size.

Only lookup tables (terms, course versions, catalog, code tables) are read this way. Up to a limit of rows, the
driver holds the table, so plans contain its rows and Spark knows its true size, and that of every table derived
from it, when it chooses between a broadcast and a shuffle. A lookup that outgrows the limit stays where it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a broadcast side may hold. Lookup tables have tens of rows; the limit
# keeps a broadcast well under executor memory even for wide catalog rows.
MAX_BROADCAST_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Read df and hint it for broadcast if it holds at most max_rows rows, else return it as it is.

    At most max_rows + 1 rows are read, so this is cheap for a small table and bounded for a large one.
    """
    rows = df.limit(max_rows + 1).toArrow()
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema)) if rows.num_rows <= max_rows else df
