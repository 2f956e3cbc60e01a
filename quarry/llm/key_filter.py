"""A set of hashed keys in a fixed number of bits, small enough for every worker.

It answers "maybe" or "no". Whoever uses it drops rows early that a later join or
count would not need; no result depends on its size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 8 MB. Ten bits for each key let one other key in a hundred through.
FILTER_BITS = 2**26


def key_filter(keys: DataFrame, bits: int = FILTER_BITS) -> np.ndarray:
    """The filter of the hashes in the only column of ``keys``. Its words are put together
    on the cluster, so at most one row for each 64 bits reaches the driver."""
    key = F.col(keys.columns[0])
    rows = keys.groupBy(F.shiftright(key.bitwiseAND(bits - 1), 6).alias("at")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), key.bitwiseAND(63).cast("int"))).alias("word")).toArrow()
    found = np.zeros(bits // 64, np.uint64)
    found[rows.column("at").to_numpy()] = rows.column("word").to_numpy().view(np.uint64)
    return found


def maybe_in(found: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys.view(np.uint64) & np.uint64(len(found) * 64 - 1)
    return (found[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1
