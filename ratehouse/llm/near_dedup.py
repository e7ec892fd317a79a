"""Near-duplicate detection: MinHash LSH candidates are verified by signature, then by exact Jaccard.

Documents with identical shingle sets are deduplicated first. Instead of comparing all pairs in an
LSH bucket, each member is compared only with the bucket's hub (its most central member), which
resolves a near-duplicate cluster of any size in linear time. Members of a bucket that are still in
different components then go through an exact second pass. Bucket sizes are therefore never capped,
and no match found by banding is lost.
"""

from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_remove,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_128_digest

from ratehouse.llm.arrays import (
    RaggedArray,
    distinct,
    hash_tuples,
    hash_shingles,
    hash_words,
)
from ratehouse.llm.components import find_connected_components
from ratehouse.llm.documents import (
    DOC_KEY,
    to_fraction,
    select_keyed_texts,
    meets_threshold,
    survivors,
)
from ratehouse.llm.joins import (
    deduplicate_and_join,
    null_safe_join,
    bloom_prefilter,
    bloom_filter_join,
)
from ratehouse.llm.tasks import (
    Batches,
    split_batches,
    map_batches,
    limit_arrow_batch_size,
)
from ratehouse.sources.scratch import materialize, materialize_with_cleanup

_SIGNATURE_SCHEMA = "doc_id bigint, text_hash bigint, n_shingles bigint, digest binary, signature array<int>"
_SIGNATURE_WITH_SHINGLES_SCHEMA = f"{_SIGNATURE_SCHEMA}, shingles array<bigint>"

_TEXT_BATCH_BYTES = 1 << 18
_MEMBERS_PER_TILE = 1024

# A 1,024-bit sketch of a set, where each bit is the parity of the shingles that hash to it. The
# Hamming distance between two bitmaps is a lower bound on the size of the symmetric difference.
_BITMAP_COLUMNS = [f"fold_{word}" for word in range(16)]

# Probability that the signature filter rejects a pair whose similarity is exactly the threshold.
_SIGNATURE_FALSE_NEGATIVE_RATE = 1e-7


@dataclass(frozen=True)
class NearDuplicates:
    """Matches documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. There are no false positives. A pair with
    similarity ``s`` is missed with probability ``(1 - s ** band_rows) ** bands``: with the
    defaults, 3e-6 at 0.8 and 7e-9 at 0.85.

    Texts with no words and rows with a null id never match. Rows that share an id form a single
    graph node with the edges of all their texts.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        to_fraction(self.threshold)
        if min(self.shingle_words, self.bands, self.band_rows) < 1:
            raise ValueError("shingles, bands and their rows need a size of at least 1")

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return the key, ``n_shingles``, ``component_id`` and ``kept`` flag of every row.

        ``component_id`` is the smallest id in the connected component, and that document is kept.
        """
        texts = select_keyed_texts(docs)
        with limit_arrow_batch_size(docs.sparkSession):
            return materialize_with_cleanup(
                docs.sparkSession, "groups", lambda: self._group(texts)
            )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Return one document per group, with all its columns. Identical rows are deduplicated."""
        return survivors(docs, self.groups(docs))

    def _group(self, texts: DataFrame) -> DataFrame:
        signatures = materialize(
            map_batches(texts, self._sign, _SIGNATURE_SCHEMA), "signatures"
        )
        eligible = signatures.where("doc_id IS NOT NULL AND n_shingles > 0")
        duplicates = materialize(_copies(eligible), "identical-sets")
        originals = bloom_filter_join(eligible, duplicates, DOC_KEY, "anti")
        members = materialize(self._bucket_members(originals), "bucket-members")

        # Full shingle sets are only needed for documents that share a bucket.
        sign_fn = partial(self._sign, with_sets=True)
        shingle_sets = materialize(
            map_batches(
                _fetch_member_texts(members, texts),
                sign_fn,
                _SIGNATURE_WITH_SHINGLES_SCHEMA,
            ),
            "shingle-sets",
        )

        spokes = materialize(_assign_bucket_hubs(members), "spokes")
        pairs = spokes.select(
            col("doc_id").alias("one"), col("hub").alias("other")
        ).distinct()
        components = find_connected_components(
            self._confirm(pairs, shingle_sets).union(duplicates.drop("text_hash"))
        )
        extra_edges = self._confirm(
            self._open_pairs(spokes, components, shingle_sets), shingle_sets
        )
        extra_edges = materialize(extra_edges, "further-links")
        if not extra_edges.isEmpty():
            components = find_connected_components(components.union(extra_edges))
        grouped = _with_component(signatures.select(*DOC_KEY, "n_shingles"), components)
        return grouped.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))

    def _sign(self, batches: Batches, with_sets: bool = False) -> Batches:
        """Compute MinHash signatures using multiply-add-shift hashes, a strongly universal family."""
        num_hashes = self.bands * self.band_rows
        indices = np.arange(2 * num_hashes, dtype=np.uint64)
        multipliers, increments = hash_tuples(
            [indices, np.full_like(indices, self.seed)]
        ).reshape(2, -1)
        for batch in split_batches(batches, _TEXT_BATCH_BYTES):
            words = hash_words(RaggedArray.of_bytes(batch["text"]))
            shingle_sets, _ = distinct(hash_shingles(words, self.shingle_words))
            keys = shingle_sets.values >> 32
            non_empty = shingle_sets.sizes > 0
            starts = shingle_sets.offsets[:-1][non_empty]
            hashed = np.empty_like(keys)
            min_hashes = np.empty((num_hashes, len(starts)), np.uint64)
            for multiplier, increment, min_hash_row in zip(
                multipliers, increments, min_hashes
            ):
                np.multiply(keys, multiplier, out=hashed)
                hashed += increment
                np.minimum.reduceat(hashed, starts, out=min_hash_row)
            signatures = RaggedArray.of_sizes(
                (min_hashes.T >> 32).astype(np.int32).ravel(), non_empty * num_hashes
            )
            result = (
                batch.select(DOC_KEY)
                .append_column("n_shingles", pa.array(shingle_sets.sizes))
                .append_column(
                    "digest",
                    pa.array(map(xxh3_128_digest, shingle_sets.rows()), pa.binary()),
                )
                .append_column("signature", signatures.to_arrow())
            )
            shingles = RaggedArray(
                shingle_sets.values.view(np.int64), shingle_sets.offsets
            )
            yield (
                result.append_column("shingles", shingles.to_arrow())
                if with_sets
                else result
            )

    def _bucket_members(self, signatures: DataFrame) -> DataFrame:
        """Return the documents in each non-singleton LSH bucket, with its size as ``members``."""
        band_hashes = [
            xxhash64(
                lit(band),
                F.slice("signature", band * self.band_rows + 1, self.band_rows),
            )
            for band in range(self.bands)
        ]
        bucketed = signatures.select(
            *DOC_KEY, explode(array(*band_hashes)).alias("bucket")
        )
        shared_buckets = (
            bucketed.groupBy("bucket")
            .agg(count("*").alias("members"))
            .where("members > 1")
        )
        return bloom_filter_join(
            bucketed, materialize(shared_buckets, "shared-buckets"), ["bucket"]
        )

    def _confirm(self, pairs: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        """Filter pairs (``one``, ``other``) by set size and signature, then by exact Jaccard."""
        size_cols = ("a.n_shingles", "b.n_shingles")
        match_flags = zip_with("a.signature", "b.signature", lambda a, b: a == b)
        matches = array_remove(match_flags, False)
        candidates = _join_pair_documents(
            pairs, shingle_sets, "n_shingles", "signature"
        ).where(
            meets_threshold(least(*size_cols), greatest(*size_cols), self.threshold)
            & (F.size(matches) >= self._least_agreement())
        )
        overlap = F.size(array_intersect("a.shingles", "b.shingles"))
        return (
            _join_pair_documents(
                candidates.select("one", "other"), shingle_sets, "shingles"
            )
            .where(self._similar(overlap, F.size("a.shingles"), F.size("b.shingles")))
            .select("one", "other")
        )

    def _open_pairs(
        self, spokes: DataFrame, components: DataFrame, shingle_sets: DataFrame
    ) -> DataFrame:
        """Return the candidate pairs within each bucket that could still merge two components.

        At least one document in such a pair is outside the hub's component. Both must also have
        enough shingles that occur in another component, which prunes in linear time the many
        documents that only share a passage. The rest are joined by bucket and tile, where parity
        bitmaps of those shingles bound the overlap tightly enough to leave few false positives.
        """
        labeled = _with_component(spokes, components)
        mixed_buckets = _find_cross_component_keys(labeled, "bucket")
        unresolved = materialize(
            null_safe_join(labeled, mixed_buckets, ["bucket"], "semi"),
            "unsettled-members",
        )

        sketches = _summarize_shared_shingles(unresolved, shingle_sets)
        sketches = sketches.where(
            meets_threshold(col("common"), col("n_shingles"), self.threshold)
        )
        candidates = null_safe_join(unresolved, sketches, DOC_KEY)
        candidates = materialize(
            _with_component(candidates, components, "hub", "home"), "contenders"
        )

        num_tiles = ceil(col("members") / _MEMBERS_PER_TILE)
        outside_hub_component = col("component_id") != col("home")
        member = struct(
            *sketches.columns, "component_id", outside_hub_component.alias("outside")
        )
        replicated = candidates.where(outside_hub_component).select(
            "bucket",
            explode(sequence(lit(0), num_tiles - 1)).alias("tile"),
            member.alias("a"),
        )
        salted = candidates.select(
            "bucket",
            pmod(xxhash64("doc_id"), num_tiles).alias("tile"),
            member.alias("b"),
        )
        hamming_distance = sum(
            expr(f"bit_count(a.{word} ^ b.{word})") for word in _BITMAP_COLUMNS
        )
        max_overlap = least(
            "a.common", "b.common", (expr("a.common + b.common") - hamming_distance) / 2
        )
        return (
            null_safe_join(replicated, salted, ["bucket", "tile"])
            .where(
                "a.component_id != b.component_id AND (a.doc_id > b.doc_id OR NOT b.outside)"
            )
            .where(self._similar(max_overlap, col("a.n_shingles"), col("b.n_shingles")))
            .selectExpr("b.doc_id AS one", "a.doc_id AS other")
            .distinct()
        )

    def _similar(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether ``overlap / (size + other_size - overlap)`` meets the Jaccard threshold."""
        numerator, denominator = to_fraction(self.threshold).as_integer_ratio()
        return (
            overlap.cast("bigint") * (numerator + denominator)
            >= (size.cast("bigint") + other_size) * numerator
        )

    def _least_agreement(self) -> int:
        """Return how many MinHash values must match, given the allowed false negative rate."""
        num_hashes = self.bands * self.band_rows
        p = to_fraction(self.threshold)
        pmf = (
            comb(num_hashes, k) * p**k * (1 - p) ** (num_hashes - k)
            for k in range(num_hashes)
        )
        return sum(cdf <= _SIGNATURE_FALSE_NEGATIVE_RATE for cdf in accumulate(pmf))


def _copies(signatures: DataFrame) -> DataFrame:
    """Return documents whose shingle set is identical to that of an ``original`` with a smaller id."""
    duplicate_digests = (
        signatures.groupBy("digest")
        .agg(F.min("doc_id").alias("original"), count("*").alias("rows"))
        .where("rows > 1")
    )
    duplicates = null_safe_join(signatures, duplicate_digests, ["digest"]).where(
        "doc_id != original"
    )
    return duplicates.select(*DOC_KEY, "original")


def _fetch_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    member_keys = members.select(*DOC_KEY).distinct()
    return deduplicate_and_join(
        bloom_prefilter(texts, members, DOC_KEY), member_keys, DOC_KEY
    )


def _assign_bucket_hubs(members: DataFrame) -> DataFrame:
    """Pair non-hub members with their bucket's ``hub``, the member with the largest total bucket size."""
    sort_key = struct(-col("centrality"), "doc_id")
    centrality = members.groupBy("doc_id").agg(F.sum("members").alias("centrality"))
    scored = null_safe_join(members, centrality, ["doc_id"])
    hubs = scored.groupBy("bucket").agg(F.min(sort_key).doc_id.alias("hub"))
    return null_safe_join(members, hubs, ["bucket"]).where("doc_id != hub")


def _summarize_shared_shingles(
    members: DataFrame, shingle_sets: DataFrame
) -> DataFrame:
    """Compute the count and parity bitmap of each member's shingles that occur in another component."""
    labeled = members.select(*DOC_KEY, "component_id").distinct()
    member_sets = bloom_filter_join(
        shingle_sets.select(*DOC_KEY, "n_shingles", "shingles"), labeled, DOC_KEY
    )
    shingles = materialize(member_sets, "unsettled-sets").withColumn(
        "shingle", explode("shingles")
    )
    word_index = expr(f"pmod(shingle >> 6, {len(_BITMAP_COLUMNS)})")
    bit_mask = expr("shiftleft(1L, int(shingle & 63))")
    bitmap_aggs = [
        bit_xor(when(word_index == i, bit_mask).otherwise(0)).alias(name)
        for i, name in enumerate(_BITMAP_COLUMNS)
    ]
    return (
        null_safe_join(
            shingles,
            _find_cross_component_keys(shingles, "shingle"),
            ["shingle"],
            "semi",
        )
        .groupBy(*DOC_KEY, "n_shingles")
        .agg(count("*").alias("common"), *bitmap_aggs)
    )


def _join_pair_documents(
    pairs: DataFrame, documents: DataFrame, *columns: str
) -> DataFrame:
    """Add both documents' columns as ``a`` and ``b``. ``b`` is joined last, so it is not reshuffled."""
    for join_key, alias in (("one", "a"), ("other", "b")):
        side_docs = documents.select(
            col("doc_id").alias(join_key), struct(*columns).alias(alias)
        )
        pairs = null_safe_join(pairs, side_docs, [join_key])
    return pairs


def _with_component(
    df: DataFrame,
    components: DataFrame,
    node_col: str = "doc_id",
    output_col: str = "component_id",
) -> DataFrame:
    joined = null_safe_join(
        df, components.toDF(node_col, output_col), [node_col], "left"
    )
    return joined.withColumn(output_col, coalesce(output_col, node_col))


def _find_cross_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` that occur in more than one component."""
    is_cross_component = F.min("component_id") != F.max("component_id")
    return (
        df.groupBy(key)
        .agg(is_cross_component.alias("several"))
        .where("several")
        .select(key)
    )
