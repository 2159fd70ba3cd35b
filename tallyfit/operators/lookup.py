"""Enriching a large DataFrame from a lookup table, using a broadcast join when it is safe."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, to_json, zeroifnull

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 64


def fits_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Check whether ``df`` fits in ``max_bytes``, reading at most one row more than could fit."""
    row_bytes = octet_length(to_json(struct("*"))) + _ROW_OVERHEAD_BYTES
    limited_df = df.limit(max_bytes // _ROW_OVERHEAD_BYTES + 1)
    return limited_df.agg(zeroifnull(F.sum(row_bytes))).first()[0] <= max_bytes


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left join ``df`` to ``lookup_df``; the lookup columns are null for unmatched keys.

    A lookup table measured to be small is broadcast to avoid shuffling ``df``. A larger one uses a
    sort-merge join, in which adaptive query execution splits skewed partitions.
    """
    if fits_broadcast(lookup_df, max_broadcast_bytes):
        return df.join(broadcast(lookup_df), list(join_keys), "left")
    return df.join(lookup_df.hint("merge"), list(join_keys), "left")
