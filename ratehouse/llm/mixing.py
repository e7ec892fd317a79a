"""Weighted mixing of data sources, implemented entirely in Spark SQL.

Each source contributes as many full epochs as fit in its target. The remainder is a weighted sample
without replacement (Efraimidis and Spirakis, 2006): each document gets an exponential random key
divided by its quality, and documents are selected in key order while their cumulative size fits.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    floor,
    get,
    greatest,
    inline,
    isnan,
    isnotnull,
    least,
    lit,
    log,
    log2,
    nanvl,
    octet_length,
    regexp_count,
    row_number,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from ratehouse.llm.documents import DOC_KEY, doc_key_columns, text_or_empty, word_count
from ratehouse.llm.joins import null_safe_join, add_running_sums
from ratehouse.sources.scratch import materialize

# Slices per doubling of the sampling key. This limits each slice to 0.1% of its source,
# regardless of the quality distribution.
_SLICES_PER_DOUBLING = 256

_SAMPLING_ORDER = ("key", *DOC_KEY)
_QUALITY_RANGE = (1e-12, 1e12)
_RANDOM_BITS = 52


def heuristic_quality_score() -> Column:
    """Score quality without a model: 1 for plain prose, decreasing with symbols per 10 bytes."""
    symbol_count = regexp_count(text_or_empty(), lit(r"[!#$%&*+<=>@\\^_{|}~]"))
    return 1 / (1 + 10.0 * symbol_count / (octet_length(text_or_empty()) + 1.0))


def assign_cyclic_weights(docs: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    rank = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = get(lit([float(value) for value in weights]), rank % len(weights))
    return docs.select("source").distinct().select("source", weight.alias("weight"))


@dataclass(frozen=True)
class Mixture:
    """A mix of ``volume`` times the corpus word count, capped at ``max_epochs`` per source.

    A capped source's shortfall is redistributed to the others by weight. A null source is treated
    like any other, and sources without a positive weight are excluded. Documents with a null, NaN
    or non-positive quality are sampled last. Identical rows share a key and are sampled together.
    Sampling is deterministic: it depends only on ``seed``, ids, texts and quality scores.
    """

    volume: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if self.volume < 0 or self.max_epochs < 0:
            raise ValueError("the volume and the epochs cannot be negative")

    def plan(
        self, docs: DataFrame, weights_df: DataFrame, quality: Column
    ) -> DataFrame:
        """Compute how many copies of each row to include, given a ``weight`` per ``source``.

        Returns each row's key, ``source``, ``size``, ``source_size``, the source's ``target``, and
        ``copies``. Each source's total is within half a document of its target.
        """
        keyed_df = self._draw(docs, quality)
        plan_df = _add_copy_counts(keyed_df, self._shares(keyed_df, weights_df))
        return plan_df.select(
            *DOC_KEY, "source", "size", "source_size", "target", "copies"
        )

    def apply(
        self, docs: DataFrame, weights_df: DataFrame, quality: Column
    ) -> DataFrame:
        """Return the mixed dataset: each row, with all its columns, repeated as ``plan`` specifies.

        Sampling keys are recomputed and rows are joined to per-source quotas, so no text is sorted.
        """
        quotas_df = self._shares(self._draw(docs, quality), weights_df)
        keyed_df = docs.select(
            *doc_key_columns(), "source", self._key(quality), struct("*").alias("row")
        )
        repeated_rows = array_repeat("row", col("copies").cast("int"))
        return _add_copy_counts(keyed_df, quotas_df).select(inline(repeated_rows))

    def _draw(self, docs: DataFrame, quality: Column) -> DataFrame:
        size = word_count(text_or_empty()).alias("size")
        return materialize(
            docs.select(*doc_key_columns(), "source", size, self._key(quality)), "keys"
        )

    def _shares(self, keyed_df: DataFrame, weights_df: DataFrame) -> DataFrame:
        """Compute each source's quota: its target, full ``epochs`` and sample cutoff (``last``)."""
        epochs = zeroifnull(floor(try_divide("target", "source_size")))
        targets_df = self._targets(keyed_df, weights_df).withColumn("epochs", epochs)
        targets_df = materialize(targets_df, "targets")

        word_counts_df = keyed_df.groupBy("source", *_SAMPLING_ORDER).agg(
            F.sum("size").alias("words")
        )
        slice_id = floor(log2("key") * _SLICES_PER_DOUBLING)
        cumulative_df = add_running_sums(
            word_counts_df, ["source"], _SAMPLING_ORDER, slice_id, so_far=col("words")
        )
        cutoffs_df = (
            null_safe_join(cumulative_df, targets_df, ["source"])
            .where("so_far - words / 2 < target - epochs * source_size")
            .groupBy("source")
            .agg(F.max(struct(*_SAMPLING_ORDER)).alias("last"))
        )
        return materialize(
            null_safe_join(targets_df, cutoffs_df, ["source"], "left"), "shares"
        )

    def _key(self, quality: Column) -> Column:
        row_hash = xxhash64(
            lit(self.seed), col("doc_id").cast("bigint"), text_or_empty()
        )
        uniform = (
            shiftrightunsigned(row_hash, 64 - _RANDOM_BITS) + 0.5
        ) / 2**_RANDOM_BITS
        min_quality, max_quality = map(lit, _QUALITY_RANGE)
        rate = least(
            greatest(nanvl(quality.cast("double"), min_quality), min_quality),
            max_quality,
        )
        return (-log(uniform) / rate).alias("key")

    def _targets(self, keyed_df: DataFrame, weights_df: DataFrame) -> DataFrame:
        """Allocate the word budget by water-filling. The windows process only one row per source.

        Sources are exhausted in order of capacity per unit of weight. Assuming the first k are
        exhausted gives a candidate level (words per unit of weight) for the rest, and the true
        level is the maximum candidate.
        """
        valid_weights_df = weights_df.where((col("weight") > 0) & ~isnan("weight"))
        sources_df = null_safe_join(
            keyed_df.groupBy("source").agg(F.sum("size").alias("source_size")),
            valid_weights_df.groupBy("source").agg(
                F.max(col("weight").cast("double")).alias("weight")
            ),
            ["source"],
            "left",
        )
        capacity = col("source_size") * float(self.max_epochs)
        ordered_window = Window.orderBy(capacity / col("weight"), "source")
        full_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)

        budget = F.sum("source_size").over(full_window) * self.volume
        allocated = zeroifnull(
            F.sum(when(isnotnull("weight"), capacity)).over(preceding_window)
        )
        remaining_weight = F.sum("weight").over(full_window) - zeroifnull(
            F.sum("weight").over(preceding_window)
        )
        uncapped_target = zeroifnull(F.max("level").over(full_window) * col("weight"))
        return sources_df.withColumn(
            "level", try_divide(budget - allocated, remaining_weight)
        ).select(
            "source", "source_size", least(capacity, uncapped_target).alias("target")
        )


def _add_copy_counts(keyed_df: DataFrame, quotas_df: DataFrame) -> DataFrame:
    is_sampled = (struct(*_SAMPLING_ORDER) <= col("last")).eqNullSafe(True)
    copies = col("epochs") + is_sampled.cast("bigint")
    return null_safe_join(keyed_df, quotas_df, ["source"]).withColumn("copies", copies)
