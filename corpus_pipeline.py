"""Five-stage pipeline that turns raw documents into compressed token ids for training.

Each stage is called as ``stage(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the
input tables. All but the last preserve their input columns, including any extra ones. Null text is
treated as empty, and empty input produces empty output.

Run it with ``spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER``.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from ratehouse.llm import jobs
from ratehouse.llm.decontamination import Decontaminator
from ratehouse.llm.joins import shuffled_joins
from ratehouse.llm.mixing import assign_cyclic_weights, heuristic_quality_score
from ratehouse.llm.near_dedup import NearDuplicates
from ratehouse.session import build_session
from ratehouse.sources.lake import read_table
from ratehouse.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on ``labels``. No-op without labels."""
    return jobs.fit_quality_classifier(docs, sf_dir).keep(docs, jobs.QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row (lowest id) per near-duplicate cluster. Documents with no words are all kept."""
    with shuffled_joins(spark):
        return NearDuplicates().drop(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. No-op if the benchmark is empty."""
    return Decontaminator().clean(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to match their target weights. Each row is emitted 0 to 2 times."""
    return jobs.MIXTURE.apply(
        docs,
        assign_cyclic_weights(docs, jobs.SOURCE_WEIGHTS),
        heuristic_quality_score(),
    )


def export_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token files; return their locations and checksums."""
    return jobs.write_and_summarize_tokens(docs, out, tokenizer_dir=None)


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("tokens", export_tokens),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet.

    Token files are written to ``<out>/tokens``, or by default to a new directory under
    ``spark.checkpoint.dir``.
    """
    docs = read_table(spark, sf_dir, "documents")
    *selection_stages, (export_name, export_stage) = STAGES
    for name, stage in selection_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return materialize(export_stage(spark, docs, sf_dir, out), export_name)


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    exported = run(build_session(), *sys.argv[1:])
    exported.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()
