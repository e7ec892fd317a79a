"""Join and running-sum helpers that reduce shuffling and handle skewed keys."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ratehouse.functions.columns import ColumnOrName, all_of

# Bloom filter size in 64-bit words, which also caps the number of rows broadcast.
_FILTER_WORDS = 1 << 19

_BROADCAST_BELOW = "spark.sql.autoBroadcastJoinThreshold"


@contextmanager
def shuffled_joins(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable automatic broadcast joins. Explicit broadcast hints still apply.

    Each broadcast holds megabytes until it is garbage-collected, which adds up over many joins.
    """
    original_threshold = spark.conf.get(_BROADCAST_BELOW)
    spark.conf.set(_BROADCAST_BELOW, "-1")
    try:
        yield
    finally:
        spark.conf.set(_BROADCAST_BELOW, original_threshold)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on identically named key columns using null-safe equality.

    A null-safe join does not share its shuffles with an adjacent aggregation, which lets adaptive
    query execution (AQE) split skewed partitions.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def bloom_filter_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, semi, left or anti ``null_safe_join``, prefiltered with a Bloom filter.

    Intended for a large or wide ``left`` with few matches. A fixed-size Bloom filter built from
    the keys of ``right`` keeps most unmatched rows out of the shuffle. With very many keys the
    filter saturates and passes every row, but the result is unchanged. ``right`` is read twice, so
    materialize it if it is expensive to compute. Join keys must have the same types on both sides.
    """
    joined_df = null_safe_join(bloom_prefilter(left, right, keys), right, keys, how)
    if how in ("inner", "semi"):
        return joined_df
    unmatched_df = (
        _probe_bloom_filter(left, right, keys)
        .where("_possible IS NOT TRUE")
        .drop("_possible")
    )
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def bloom_prefilter(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` that pass the Bloom filter: all matches plus false positives."""
    # Make the key depend on the filter so Spark cannot push a semi or anti join below it.
    guarded_key = when(col("_possible"), col(keys[0]))
    candidates_df = _probe_bloom_filter(left, right, keys).where("_possible")
    return candidates_df.withColumn(keys[0], guarded_key).drop("_possible")


def deduplicate_and_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Deduplicate ``left`` by key and null-safe join it to ``right``, shuffling ``left`` once."""
    join_key = struct(*keys).cast(left.select(*keys).schema.toNullable())
    keyed_left, keyed_right = (
        df.withColumn("_key", join_key).drop(*keys) for df in (left, right)
    )
    return (
        keyed_left.dropDuplicates(["_key"])
        .join(keyed_right, "_key")
        .select("_key.*", "*")
        .drop("_key")
    )


def add_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    slice_id: Column,
    **values: Column,
) -> DataFrame:
    """Add an inclusive running sum of each value per group, scaling to groups of any size.

    ``slice_id`` must be non-decreasing along ``order``. Each slice is sorted independently and
    offset by the totals of the preceding slices, so each window holds at most one slice or one
    group's slice totals. ``df`` is read twice.
    """
    sliced_df = df.withColumn("_slice", slice_id)
    slice_keys = [*keys, "_slice"]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_cols = [
        zeroifnull(F.sum(name).over(preceding_window)).alias(name) for name in values
    ]
    offsets_df = (
        sliced_df.groupBy(*slice_keys)
        .agg(*(F.sum(value).alias(name) for name, value in values.items()))
        .select(*slice_keys, struct(*offset_cols).alias("_before"))
    )
    running_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: col("_before")[name] + F.sum(value).over(running_window)
        for name, value in values.items()
    }
    return (
        null_safe_join(sliced_df, offsets_df, slice_keys)
        .withColumns(running_sums)
        .drop("_slice", "_before")
    )


def _probe_bloom_filter(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    key_hash = xxhash64(*keys)
    word_index = shiftright(key_hash, 6).bitwiseAND(_FILTER_WORDS - 1)
    bit_index = key_hash.bitwiseAND(63).cast("int")
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    bloom_df = right.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    probed_df = left.join(broadcast(bloom_df), word_index == col("_word"), "left")
    might_match = col("_bits").bitwiseAND(mask) != 0
    return probed_df.withColumn("_possible", might_match).drop("_word", "_bits")
