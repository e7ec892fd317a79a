"""Sort-based exact deduplication.

Normalised texts are range-partitioned and sorted with Spark's external sort, so duplicates end up
adjacent. Each text is then compared in full with the previous row; equality never relies on a hash.

The partition key is the text's prefix, its digest and the row's rank. This keeps the boundary
sample small regardless of text length and spreads large duplicate groups over many partitions.
Groups that span partitions are merged by comparing the first and last text of each partition.
"""

from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc_nulls_last,
    lit,
    lower,
    min_by,
    regexp_replace,
    sha2,
    spark_partition_id,
    struct,
    substring,
    unhex,
    when,
)

from ratehouse.llm.documents import (
    DOC_KEY,
    WHITESPACE,
    doc_key_columns,
    survivors,
    text_or_empty,
)
from ratehouse.llm.joins import null_safe_join
from ratehouse.llm.tasks import Batches, map_batches
from ratehouse.sources.scratch import materialize

_SPLITTER_BYTES = 32

_RUN_KEY = ("range", "run")
_COMPARED_SCHEMA = (
    "doc_id bigint, text_hash bigint, digest binary, range int, run bigint, first boolean, "
    "edge binary"
)


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    return regexp_replace(text, f"[{WHITESPACE}]+", "")


def find_exact_duplicates(
    docs: DataFrame, content: Column | None = None, preference: Column | None = None
) -> DataFrame:
    """Group rows with equal ``content``, which defaults to the text with whitespace removed.

    Each group keeps the row with the highest ``preference``, breaking ties by smallest id (nulls
    last). Only one of several identical rows is kept. Null and empty content are treated as equal.
    Returns each row's key, ``keep_id``, ``group_size``, ``kept`` and the ``text_sha256`` of its
    content.
    """
    content = remove_whitespace(text_or_empty()) if content is None else content
    keyed_df = docs.select(
        *doc_key_columns(),
        coalesce(content, lit("")).cast("binary").alias("content"),
        (lit(0) if preference is None else preference).alias("preference"),
    ).withColumns(
        {
            "lead": substring("content", 1, _SPLITTER_BYTES),
            "digest": unhex(sha2("content", 256)),
        }
    )
    rank_order = [
        desc_nulls_last("preference"),
        asc_nulls_last("doc_id"),
        asc("text_hash"),
    ]
    sorted_df = (
        keyed_df.repartitionByRange("lead", "digest", *rank_order)
        .sortWithinPartitions("lead", "digest", "content", *rank_order)
        .select(*DOC_KEY, "digest", spark_partition_id().alias("range"), "content")
    )
    compared_df = materialize(
        map_batches(sorted_df, _compare_adjacent_rows, _COMPARED_SCHEMA), "sorted-runs"
    )
    return null_safe_join(
        compared_df, _assign_run_groups(compared_df), _RUN_KEY
    ).select(
        *DOC_KEY,
        "keep_id",
        "group_size",
        (col("first") & col("opens_group")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, content: Column | None = None, preference: Column | None = None
) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, with all their original columns."""
    return survivors(docs, find_exact_duplicates(docs, content, preference))


def _compare_adjacent_rows(batches: Batches) -> Batches:
    """Number a partition's runs of equal content. Only its first and last rows retain content."""
    prev_content, run_count = None, 0
    for batch, next_batch in pairwise(chain(filter(len, batches), [None])):
        contents = batch["content"]
        is_changed = pc.not_equal(contents[1:], contents[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_run_start = np.concatenate(
            [[contents[0].as_py() != prev_content], is_changed]
        )
        run_ids = run_count + np.cumsum(is_run_start)
        boundary_contents = [None] * len(batch)
        if prev_content is None:
            boundary_contents[0] = contents[0].as_py()
        prev_content = contents[-1].as_py()
        run_count = run_ids[-1]
        if next_batch is None:
            boundary_contents[-1] = prev_content
        yield (
            batch.drop_columns("content")
            .append_column("run", pa.array(run_ids))
            .append_column("first", pa.array(is_run_start))
            .append_column("edge", pa.array(boundary_contents, pa.binary()))
        )


def _assign_run_groups(compared_df: DataFrame) -> DataFrame:
    """Assign each run to a duplicate group, merging runs that span adjacent partitions."""
    runs_df = compared_df.groupBy(*_RUN_KEY).agg(
        count("*").alias("size"), F.max(when(col("first"), col("doc_id"))).alias("best")
    )
    boundaries_df = (
        compared_df.where("edge IS NOT NULL").select(*_RUN_KEY, "edge").distinct()
    )
    first_run = F.min(struct(*_RUN_KEY)).over(Window.partitionBy("edge"))
    runs_df = null_safe_join(
        runs_df,
        boundaries_df.select(*_RUN_KEY, first_run.alias("opening")),
        _RUN_KEY,
        "left",
    )
    runs_df = runs_df.withColumn("opening", coalesce("opening", struct(*_RUN_KEY)))
    group_window = Window.partitionBy("opening")
    return runs_df.select(
        *_RUN_KEY,
        min_by("best", "range").over(group_window).alias("keep_id"),
        F.sum("size").over(group_window).alias("group_size"),
        (col("opening.range") == col("range")).alias("opens_group"),
    )
