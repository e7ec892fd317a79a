"""Detect benchmark contamination in training documents using only Spark SQL.

A short item in a long document has a Jaccard similarity near 0, so standard MinHash would miss it.
This module uses containment: the fraction of the item's shingles found in the document. As in LSH
Ensemble (Zhu et al., 2016), sets are partitioned by size and each partition is tuned separately.

* An item's sketch is its ``k`` smallest shingle hashes. To avoid false negatives, ``k`` is just
  above the number of missing shingles allowed at the upper size bound of the item's partition.
* A document's sketch holds its hashes up to the largest sketch hash of any partition whose items it
  is long enough to contain. The sketch therefore grows with the document.
* Candidate pairs that share enough sketch hashes are verified against the actual shingles.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    ceil,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    explode,
    get,
    greatest,
    lit,
    log2,
    lower,
    regexp_extract_all,
    sequence,
    sort_array,
    transform,
    when,
    xxhash64,
)

from ratehouse.functions.columns import pushdown_barrier
from ratehouse.llm.documents import (
    DOC_KEY,
    to_fraction,
    select_keyed_rows,
    select_keyed_texts,
    meets_threshold,
    text_or_empty,
)
from ratehouse.llm.joins import null_safe_join, bloom_filter_join
from ratehouse.sources.scratch import materialize

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_ITEM_KEY = ("item_id", "item_hash")

# Sketches are sized so that a true match shares this many hashes, since one could match by chance.
_SHARED_MINIMA = 2


@dataclass(frozen=True)
class Decontaminator:
    """Finds documents that contain at least ``threshold`` of an item's distinct word shingles.

    Words are lowercased runs of letters and digits, so matching ignores case, punctuation and
    whitespace. A text with fewer than ``shingle_words`` words is a single shingle, so such an item
    only matches a document with exactly those words. A text with no words never matches. Duplicate
    document or item rows are counted once.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        to_fraction(self.threshold)
        if self.shingle_words < 1:
            raise ValueError("a shingle needs at least one word")

    def matches(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return one row per document and benchmark item (``item_id``, ``text``) that it contains.

        The columns are the document key, ``item_id``, ``item_shingles``, ``shared_shingles`` and
        their ratio, ``containment``.
        """
        texts = select_keyed_texts(docs)
        items = materialize(self._items(benchmark), "benchmark-items")
        item_hashes_df = items.select(
            *_ITEM_KEY, "needed", explode("sketch").alias("minimum")
        )
        candidates = (
            bloom_filter_join(
                self._document_minima(texts, items), item_hashes_df, ["minimum"]
            )
            .groupBy(*DOC_KEY, *_ITEM_KEY, "needed")
            .agg(count_distinct("minimum").alias("found"))
            .where("found >= needed")
            .select(*DOC_KEY, *_ITEM_KEY)
        )
        return self._verify(
            materialize(candidates, "benchmark-candidates"), texts, items
        )

    def clean(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop documents that contain a benchmark item, preserving all columns."""
        contaminated_df = materialize(
            self.matches(docs, benchmark).select(*DOC_KEY).distinct(), "leaks"
        )
        return bloom_filter_join(
            select_keyed_rows(docs), contaminated_df, DOC_KEY, "anti"
        ).select("row.*")

    def _items(self, benchmark: DataFrame) -> DataFrame:
        """Compute each item's shingles, size partition, sketch and required sketch overlap."""
        tokenised_df = benchmark.select(
            "item_id",
            xxhash64(text_or_empty()).alias("item_hash"),
            _words().alias("words"),
        )
        word_hashes = [
            when(word.isNotNull(), xxhash64(word)) for word in self._members()
        ]
        shingle_sets_df = (
            self._places(tokenised_df)
            .groupBy(*_ITEM_KEY)
            .agg(
                collect_set(concat_ws(" ", *self._members())).alias("shingles"),
                sort_array(collect_set(xxhash64(*word_hashes))).alias("hashes"),
            )
        )
        size = F.size("shingles").cast("bigint")
        upper_size = F.pow(lit(2), ceil(log2(size))).cast("bigint")
        sketch = F.slice(
            "hashes", 1, (self._may_lack(upper_size) + _SHARED_MINIMA).cast("int")
        )
        return shingle_sets_df.select(
            *_ITEM_KEY,
            "shingles",
            size.alias("item_shingles"),
            upper_size.alias("partition"),
            sketch.alias("sketch"),
            (F.size(sketch) - self._may_lack(size)).alias("needed"),
        )

    def _document_minima(self, texts: DataFrame, items: DataFrame) -> DataFrame:
        """Return each document's sketch, one row per hash.

        Collects one row per size partition to the driver, so at most 32 rows.
        """
        partition_stats = (
            items.groupBy("partition")
            .agg(
                F.min("item_shingles").alias("least"),
                F.max(array_max("sketch")).alias("top"),
            )
            .collect()
        )
        hash_cutoffs = [
            when(
                meets_threshold(self._count(), lit(min_size), self.threshold),
                lit(max_hash).cast("bigint"),
            )
            for _, min_size, max_hash in sorted(partition_stats)
        ]
        word_hashes_df = texts.select(
            *DOC_KEY, transform(_words(), _hash_word).alias("words")
        )
        return (
            self._places(
                word_hashes_df,
                ceiling=array_max(array(lit(None).cast("bigint"), *hash_cutoffs)),
            )
            .withColumn("minimum", xxhash64(*self._members()))
            .where("minimum <= ceiling")
            .select(*DOC_KEY, "minimum")
        )

    def _verify(
        self, candidates: DataFrame, texts: DataFrame, items: DataFrame
    ) -> DataFrame:
        """Filter candidate pairs by exact containment, comparing shingle text instead of hashes."""
        item_shingles_df = items.select(
            *_ITEM_KEY, "item_shingles", explode("shingles").alias("shingle")
        )
        candidate_docs_df = bloom_filter_join(
            texts, candidates.select(*DOC_KEY).distinct(), DOC_KEY, "semi"
        )
        doc_shingles_df = self._places(
            candidate_docs_df.select(*DOC_KEY, _words().alias("words"))
        ).select(*DOC_KEY, concat_ws(" ", *self._members()).alias("shingle"))
        matched_df = bloom_filter_join(
            doc_shingles_df,
            item_shingles_df.select("shingle").distinct(),
            ["shingle"],
            "semi",
        )
        pair_shingles_df = null_safe_join(candidates, item_shingles_df, _ITEM_KEY)
        shared = col("shared_shingles")
        size = col("item_shingles")
        return (
            null_safe_join(
                pair_shingles_df, matched_df.distinct(), [*DOC_KEY, "shingle"], "semi"
            )
            .groupBy(*DOC_KEY, *_ITEM_KEY, "item_shingles")
            .agg(count("*").alias("shared_shingles"))
            .where(meets_threshold(shared, size, self.threshold))
            .select(
                *DOC_KEY, "item_id", size, shared, (shared / size).alias("containment")
            )
        )

    def _places(self, df: DataFrame, **per_text_columns: Column) -> DataFrame:
        """Explode to one row per shingle, with its ``start`` index in ``words``."""
        return (
            df.withColumn("words", pushdown_barrier(col("words")))
            .where(F.size("words") > 0)
            .withColumns(per_text_columns)
            .withColumn("start", explode(sequence(lit(0), self._count() - 1)))
        )

    def _count(self) -> Column:
        return greatest(F.size("words") - self.shingle_words + 1, lit(1))

    def _members(self) -> list[Column]:
        """Return the words of the shingle at ``start``, padded with nulls for a short text."""
        return [
            get("words", col("start") + offset) for offset in range(self.shingle_words)
        ]

    def _may_lack(self, size: Column) -> Column:
        """Return how many of an item's ``size`` shingles may be absent from a matching document."""
        tolerance = 1 - to_fraction(self.threshold)
        return call_function(
            "div", size * tolerance.numerator, lit(tolerance.denominator)
        )


def _words() -> Column:
    return regexp_extract_all(lower(text_or_empty()), lit(_WORD_PATTERN), 0)


def _hash_word(word: Column) -> Column:
    return xxhash64(word)
