"""Join helpers that keep hot keys from landing in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.storage import materialize

# A side is broadcast only when its measured rows and text are at most this.
BROADCAST_MAX_ROWS = 200_000
BROADCAST_MAX_TEXT_BYTES = 32_000_000


def broadcast_if_small(written: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """A written table, marked for broadcast if its measured size allows it.

    Beyond the bound the table is returned as is and the join shuffles;
    adaptive query execution then splits skewed partitions of the other side.
    """
    text = F.lit(0)
    for name, kind in written.dtypes:
        if kind == "string":
            text = text + F.coalesce(F.octet_length(F.col(f"`{name}`")), F.lit(0))
    rows, size = written.agg(F.count(F.lit(1)), F.coalesce(F.sum(text.cast("long")), F.lit(0))).first()
    return F.broadcast(written) if rows <= max_rows and size <= BROADCAST_MAX_TEXT_BYTES else written


def bounded_side(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Write a side that is expected to be small under the shared checkpoint
    folder, so that neither measuring nor joining it computes it again, and
    broadcast it if its size allows it."""
    return broadcast_if_small(materialize(small, "join-side"), max_rows)
