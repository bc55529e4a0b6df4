"""A many-to-one join for lookup tables that grow with the data and join keys that may be heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode, lit, sequence, spark_partition_id

from wardclock.functions.columns import unique_column_name
from wardclock.operators.tuning import fits_broadcast, estimate_input_bytes

_MAX_SALTS = 16
_ROW_BYTES_PER_REPLICATED_BYTE = 8
_LEAST_COPIED_BYTES = 4 << 20
_MOST_COPIED_BYTES = 256 << 20
_HASHED_BYTES_PER_TASK = 8 << 20


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    broadcast_bytes: int | None = None,
) -> DataFrame:
    """Join `df` to a `lookup` table with one row per key; `how` is left, inner, left_semi or left_anti.

    A lookup table of at most `broadcast_bytes` (default: the session's threshold) is broadcast. Larger tables use a
    salted shuffle join, with the number of salts limited to keep replication cheap relative to the size of `df`.
    Both sides then come directly from a shuffle, so adaptive query execution can split any partition that
    is still skewed. In both cases, each side is read once.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup, broadcast_bytes):
        return df.join(broadcast(lookup), join_keys, how)

    lookup_bytes = max(estimate_input_bytes(lookup), 1)
    salt_col = unique_column_name("salt", df, lookup)
    budget_bytes = min(
        max(
            estimate_input_bytes(df) // _ROW_BYTES_PER_REPLICATED_BYTE,
            _LEAST_COPIED_BYTES,
        ),
        _MOST_COPIED_BYTES,
    )
    num_salts = min(max(budget_bytes // lookup_bytes, 1), _MAX_SALTS)
    # Salting by input partition ID also spreads exact duplicates, and is stable across task retries.
    salted = df.withColumn(salt_col, spark_partition_id() % num_salts)
    replicated = lookup.withColumn(
        salt_col, explode(sequence(lit(0), lit(num_salts - 1)))
    )
    if (
        lookup_bytes * num_salts
        <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        * _HASHED_BYTES_PER_TASK
    ):
        # Each lookup partition fits in memory, so use a shuffle hash join to avoid sorting.
        replicated = replicated.hint("shuffle_hash")
    return salted.join(replicated, [*join_keys, salt_col], how).drop(salt_col)
