"""Tests for Kneser-Ney scoring against a dictionary-based reference implementation."""

import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from ratehouse.llm import jobs, jobs_sql, language_model
from ratehouse.llm.hash_arrays import MappedTable
from ratehouse.llm.language_model import KneserNey, discounts
from tests.helpers import assert_matches_sql, assert_rows, to_sorted_tuples
from tests.llm.corpus import edge_case_rows, generate_text, table, words_of

START, END = object(), object()


class ReferenceNgramModel:
    """Reference Kneser-Ney model that represents each n-gram as a tuple of words."""

    def __init__(self, texts: list[str | None], order: int):
        ngram_counts = Counter(
            tuple(tokens[start : start + size])
            for tokens in ([START, *words_of(text), END] for text in texts)
            for size in range(1, order + 1)
            for start in range(len(tokens) - size + 1)
        )
        del ngram_counts[(START,)]
        continuation_counts = Counter(ngram[1:] for ngram in ngram_counts)
        self.order = order
        self.after = defaultdict(dict)
        counts_of_counts = Counter()
        for ngram, count in ngram_counts.items():
            count = (
                count
                if len(ngram) == order or ngram[0] is START
                else continuation_counts[ngram]
            )
            self.after[ngram[:-1]][ngram[-1]] = count
            counts_of_counts[len(ngram), count] += 1
        self.discounts = [
            (
                0,
                *discounts(
                    tuple(counts_of_counts[size, count] for count in (1, 2, 3, 4))
                ),
            )
            for size in range(1, order + 1)
        ]
        self.totals = {
            context: (
                sum(counts.values()),
                sum(self.discount(context, n) for n in counts.values()),
            )
            for context, counts in self.after.items()
        }

    def discount(self, context: tuple, count: int) -> float:
        return self.discounts[len(context)][min(count, 3)]

    def chance(self, context: tuple, word: object) -> float:
        lower_order_prob = (
            self.chance(context[1:], word) if context else 1 / (len(self.after[()]) + 1)
        )
        if context not in self.totals:
            return lower_order_prob
        count, (total, discount_mass) = (
            self.after[context].get(word, 0),
            self.totals[context],
        )
        return (
            count - self.discount(context, count) + discount_mass * lower_order_prob
        ) / total

    def score(self, text: str | None) -> float:
        tokens = [START, *words_of(text), END]
        return sum(
            math.log10(
                self.chance(tuple(tokens[max(i - self.order + 1, 0) : i]), tokens[i])
            )
            for i in range(1, len(tokens))
        )


def test_discounts_are_estimated_from_counts_of_counts():
    assert discounts((100, 50, 20, 10)) == pytest.approx((0.5, 1.4, 2.0))
    assert discounts((100, 0, 0, 0)) == discounts((1, 1, 100, 1)) == (0.5, 1.0, 1.5)


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceNgramModel([generate_text(seed, 30) for seed in range(30)], 3)
    for context in [*list(model.after)[:50], ("never", "seen")]:
        words = [*model.after[()], "unknown"]
        assert sum(model.chance(context, word) for word in words) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 3, 5])
def test_scores_match_reference_model(spark, tmp_path, order):
    train_rows = [
        (n, generate_text(n % 150, n % 40)) for n in range(300)
    ] + edge_case_rows()
    unseen_rows = [
        (1000 + n, f"{generate_text(n, 9).title()} </s> novel {generate_text(-n, n)}")
        for n in range(30)
    ]
    KneserNey.train(table(spark, train_rows), str(tmp_path), order)
    scored_df = KneserNey.load(spark, str(tmp_path)).score(
        table(spark, train_rows + unseen_rows)
    )

    reference_model = ReferenceNgramModel([text for _, text in train_rows], order)
    expected = [
        (doc_id, len(words_of(text)) + 1, reference_model.score(text))
        for doc_id, text in train_rows + unseen_rows
    ]
    assert_rows(
        scored_df.select("doc_id", "n_tokens", "score", "perplexity"),
        [
            (doc_id, n_tokens, score, 10 ** (-score / n_tokens))
            for doc_id, n_tokens, score in expected
        ],
    )


def test_model_on_unmounted_storage_is_copied_to_executors(
    spark, tmp_path, monkeypatch
):
    docs_df = table(spark, [(n, generate_text(n, 20)) for n in range(20)])
    model = KneserNey.train(docs_df, str(tmp_path), order=2)
    expected = to_sorted_tuples(model.score(docs_df))
    monkeypatch.setattr(language_model, "mounted_path", lambda uri: None)
    assert_rows(model.score(docs_df), expected)
    with pytest.raises(FileExistsError):
        KneserNey.train(docs_df, str(tmp_path))


def test_repeated_words_are_looked_up_once_per_batch(spark, tmp_path, monkeypatch):
    # Each word occurs 255 times, the largest count that fits in one byte.
    rows = [(1, "to and fro " * 255)]
    model = KneserNey.train(table(spark, rows), str(tmp_path))
    lookup_counts = Counter()

    class SpyMappedTable(MappedTable):
        def lookup(self, hashes):
            lookup_counts[self._layout.name] += len(hashes)
            return super().lookup(hashes)

    def map_batches_on_driver(df, func, schema):
        batches = func(df.toArrow().to_batches())
        return spark.createDataFrame(pa.Table.from_batches(batches), schema)

    monkeypatch.setattr(language_model, "MappedTable", SpyMappedTable)
    monkeypatch.setattr(language_model, "map_batches", map_batches_on_driver)
    baseline = 765 * math.log10(256 / 771) + math.log10(2 / 771)
    assert_rows(
        model.score(table(spark, rows)).drop("perplexity"),
        [
            (1, 766, 766, baseline, ReferenceNgramModel([text], 3).score(text))
            for _, text in rows
        ],
    )
    assert (lookup_counts["words"], lookup_counts["order-1"]) == (4, 5)


def test_model_trained_on_empty_corpus_has_perplexity_one(spark, tmp_path):
    model = KneserNey.train(table(spark, []), str(tmp_path))
    assert_rows(model.score(table(spark, [(1, "a b")])), [(1, 3, 0, 0.0, 0.0, 1.0)])


def test_job_counts_and_baseline_match_reference_sql(spark, sample_dir):
    result_df = jobs.perplexity_scores(spark, sample_dir).drop("score", "perplexity")
    assert_matches_sql(result_df, jobs_sql.UNIGRAM_BASELINE, sample_dir)
