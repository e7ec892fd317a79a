"""Job entry points. Each runs one operator over full input tables and returns a report.

Every job is called as ``job(spark, data_dir)``. The folder contains ``documents`` (doc_id, text,
source), ``labels`` (doc_id, quality), ``benchmark`` (item_id, text) and ``conversations`` (conv_id,
turn, role, text). ``jobs_sql`` provides equivalent DuckDB queries where possible.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from ratehouse.llm.chat import format_conversations
from ratehouse.llm.decontamination import Decontaminator
from ratehouse.llm.documents import assign_fold, text_or_empty
from ratehouse.llm.exact_dedup import find_exact_duplicates
from ratehouse.llm.language_model import KneserNey
from ratehouse.llm.line_dedup import remove_repeated_lines
from ratehouse.llm.mixing import Mixture, assign_cyclic_weights, heuristic_quality_score
from ratehouse.llm.near_dedup import NearDuplicates
from ratehouse.llm.quality import QualityClassifier
from ratehouse.llm.substring_dedup import remove_repeated_substrings
from ratehouse.llm.token_files import read_tokens, write_tokens
from ratehouse.llm.tokenization import Vocabulary
from ratehouse.sources.lake import read_table
from ratehouse.sources.scratch import output_folder

MIXTURE = Mixture(volume=1.5, max_epochs=2)
SOURCE_WEIGHTS = (3, 1, 2)
QUALITY_THRESHOLD = 0.3
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 1


def is_quality_holdout() -> Column:
    """Flag the 20% of ids that are held out from quality classifier training."""
    return assign_fold(5).eqNullSafe(0)


def fit_quality_classifier(docs: DataFrame, data_dir: str) -> QualityClassifier:
    """Fit a classifier on ``docs`` using the labels in ``data_dir``, excluding the holdout set."""
    labels_df = read_table(docs.sparkSession, data_dir, "labels")
    return QualityClassifier.fit(docs, labels_df.where(~is_quality_holdout()))


def write_and_summarize_tokens(
    docs: DataFrame, out: str | None, tokenizer_dir: str | None
) -> DataFrame:
    """Write documents as token files, then read them back and summarize each document."""
    spark = docs.sparkSession
    output_dir = output_folder(spark, out, "tokens")
    vocabulary = Vocabulary.load(
        TOKENIZER_FILE, END_ID, by_word=True, folder=tokenizer_dir
    )
    write_tokens(docs, output_dir, vocabulary)
    return (
        read_tokens(spark, output_dir).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (document, benchmark item) pairs sharing at least 80% of the item's 5-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return Decontaminator().matches(docs, benchmark_df).drop("text_hash")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate three-line windows from the documents, keeping the first occurrence."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents"))


def export_tokens(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as compressed token ids and return each one's location and checksum."""
    return write_and_summarize_tokens(
        read_table(spark, data_dir, "documents"), out, tokenizer_dir
    )


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its thresholded prediction."""
    docs = read_table(spark, data_dir, "documents")
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    scored_df = fit_quality_classifier(docs, data_dir).score(docs)
    return scored_df.select(
        "doc_id", is_quality_holdout().alias("held_out"), "score", predicted
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and return per-document removal statistics."""
    span_lengths = transform("removed_spans", lambda span: span.end - span.start)
    return remove_repeated_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        aggregate(span_lengths, lit(0).cast("bigint"), lambda acc, x: acc + x).alias(
            "n_removed"
        ),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def perplexity_scores(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train a trigram model on 6/7 of the corpus and return every document's log10 probability."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = assign_fold(7).eqNullSafe(2)
    model = KneserNey.train(
        docs.where(~is_holdout), output_folder(spark, out, "language-model")
    )
    return model.score(docs).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.words.total).cast("bigint").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a mix of 150% of the corpus, capped at 2 epochs."""
    docs = read_table(spark, data_dir, "documents")
    plan_df = MIXTURE.plan(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), heuristic_quality_score()
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and mark each group's longest text as kept."""
    docs = read_table(spark, data_dir, "documents")
    return find_exact_duplicates(docs, preference=length(text_or_empty())).drop(
        "text_hash"
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents with a similarity of at least 0.8 on 4-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return NearDuplicates(shingle_words=4).groups(docs).drop("text_hash")


def chat_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with training spans, dropping prefixes of other chats."""
    return format_conversations(read_table(spark, data_dir, "conversations"))
