"""Null-safe and skew-resistant joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.session import estimated_bytes, fits_broadcast, materialize

_KEY_HASH = "_key_hash"
_SALT = "_salt"
_SALTS = "_salts"

# A hot key gets one salt value, and so one more task, for every this many rows it may match.
_MATCHES_PER_SALT = 1000
_MAX_SALTED_TASKS = 10_000

# A Spark bitmap has 2 ** 15 bits. Allocate one per _KEY_BYTES_PER_BITMAP bytes of keys, up to 32 MB of bitmaps.
_BUCKET = "_bucket"
_BITMAP = "_bitmap"
_MAY_MATCH = "_may_match"
_BITMAP_BITS = 15
_KEY_BYTES_PER_BITMAP = 4096
_MAX_BITMAPS = 8192


def lookup(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join ``df``, whose keys may be skewed, to a lookup table with few rows per key.

    Spark broadcasts the table if it is small enough, and otherwise splits the skewed partitions of ``df``.
    That optimization requires both sides to come directly from a shuffle, which is not the case for a table
    just aggregated on the same keys. Adding a hash of the keys to the join keys forces a separate shuffle for
    such a table. The hash also sorts faster than ids with a common prefix.
    """
    _require_same_types(df, table, keys)
    key_hash = F.hash(*keys)
    hashed_df = df.withColumn(_KEY_HASH, key_hash)
    hashed_table = table.withColumn(_KEY_HASH, key_hash)
    return hashed_df.join(hashed_table, [_KEY_HASH, *keys], how).drop(_KEY_HASH)


def skew_join(
    df: DataFrame, table: DataFrame, key: str, key_source: DataFrame | None = None
) -> DataFrame:
    """Left-join ``df`` to a table that may also have very many rows per key.

    Spark splits a join by input size, so a key with a huge output can end up in a single task. To avoid this, hot
    keys are salted in ``df`` and replicated in ``table``. ``key_source`` is an optional, cheaper input for detecting
    hot keys. It should contain each key at least as often as ``table``, and affects only the query plan.
    """
    counts = (
        (table if key_source is None else key_source)
        .dropna(subset=key)
        .groupBy(key)
        .count()
    )
    num_salts = F.least(
        F.ceil(F.col("count") / _MATCHES_PER_SALT), F.lit(_MAX_SALTED_TASKS)
    ).alias(_SALTS)
    hot_keys = counts.filter(F.col("count") > _MATCHES_PER_SALT).select(key, num_salts)
    tasks = hot_keys.agg(F.sum(_SALTS)).first()[0]
    if tasks is None:
        return lookup(df, table, [key])

    hot_keys = materialize(hot_keys)
    unsalted = lookup(
        *(side.join(hot_keys, key, "left_anti") for side in (df, table)), [key]
    )
    salted = df.join(hot_keys, key).withColumn(
        _SALT, F.pmod(F.xxhash64(*df.columns), _SALTS)
    )
    replicated = table.join(hot_keys, key).withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), F.col(_SALTS) - 1))
    )
    # An explicit partition count prevents adaptive query execution from coalescing these small partitions.
    left, right = (
        s.drop(_SALTS).repartition(min(tasks, _MAX_SALTED_TASKS), key, _SALT)
        for s in (salted, replicated)
    )
    return unsalted.unionByName(left.join(right, [key, _SALT], "left").drop(_SALT))


def join_null_safe(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join in which null keys match each other."""
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(other.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key is in ``other``. Few unmatched rows are shuffled, and none if the keys are broadcast."""
    if not fits_broadcast(other.select(*keys)):
        df, _ = split_by_bloom_filter(df, other, keys)
    return join_null_safe(df, other.select(*keys).distinct(), keys, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key is not in ``other``, the complement of ``semi_join``."""
    return join_null_safe(df, other.select(*keys).distinct(), keys, "left_anti")


def split_by_bloom_filter(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key may be in ``other`` and rows whose key is not.

    Only one bit per key hash is broadcast, so the first result may contain false positives. If the key types differ,
    their hashes are not comparable and every row is treated as a possible match.
    """
    keys_df = other.select(*keys)
    if df.select(*keys).dtypes != keys_df.dtypes:
        return df, df.limit(0)
    probed = _probe_bloom_filter(df, keys_df, _MAY_MATCH)
    return probed.filter(_MAY_MATCH).drop(_MAY_MATCH), probed.filter(
        ~F.col(_MAY_MATCH)
    ).drop(_MAY_MATCH)


def prefilter_by_keys(df: DataFrame, key_sets: Sequence[DataFrame]) -> DataFrame:
    """Keep rows that may match any of ``key_sets`` on all of that set's columns, in one pass without shuffling ``df``.

    A key set that is too large to broadcast may produce a few false positives, as in ``split_by_bloom_filter``.
    """
    if any(df.select(keys_df.columns).dtypes != keys_df.dtypes for keys_df in key_sets):
        return df
    flag_cols = [f"{_MAY_MATCH}_{i}" for i in range(len(key_sets))]
    for keys_df, flag_col in zip(key_sets, flag_cols):
        if fits_broadcast(keys_df):
            flagged_keys = F.broadcast(
                keys_df.distinct().withColumn(flag_col, F.lit(True))
            )
            df = join_null_safe(df, flagged_keys, keys_df.columns, "left")
        else:
            df = _probe_bloom_filter(df, keys_df, flag_col)
    return df.filter(" OR ".join(flag_cols)).drop(*flag_cols)


def _probe_bloom_filter(df: DataFrame, keys_df: DataFrame, flag_col: str) -> DataFrame:
    """Add ``flag_col``, which is true if the row's key passes a single-hash Bloom filter built from ``keys_df``."""
    keys = keys_df.columns
    key_hash = F.xxhash64(*keys)
    buckets = min(estimated_bytes(keys_df) // _KEY_BYTES_PER_BITMAP + 1, _MAX_BITMAPS)
    bucket = F.pmod(F.shiftright(key_hash, _BITMAP_BITS), F.lit(buckets))
    bit = key_hash.bitwiseAND(2**_BITMAP_BITS - 1)
    bits = keys_df.select(bucket.alias(_BUCKET), bit.alias("bit"))
    bitmaps = bits.groupBy(_BUCKET).agg(F.bitmap_construct_agg("bit").alias(_BITMAP))

    byte = F.conv(
        F.hex(F.substring(_BITMAP, F.shiftright(bit, 3).cast("int") + 1, 1)), 16, 10
    ).cast("int")
    is_set = F.bit_get(byte, bit.bitwiseAND(7).cast("int")).eqNullSafe(1)
    probed = df.join(F.broadcast(bitmaps), bucket == F.col(_BUCKET), "left")
    return probed.withColumn(flag_col, is_set).drop(_BUCKET, _BITMAP)


def _require_same_types(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``TypeError`` if the join key types differ, since equal values would hash differently and not match."""
    for key in keys:
        left_type, right_type = (
            side.schema[key].dataType.simpleString() for side in (df, other)
        )
        if left_type != right_type:
            raise TypeError(
                f"The key {key} is {left_type} on one side and {right_type} on the other"
            )
