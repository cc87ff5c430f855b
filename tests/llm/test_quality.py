"""Tests for the Kneser-Ney language model and the quality classifier."""

import math
import random
import string
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.accumulators import AddingAccumulatorParam

from stockwire.llm import language_model
from stockwire.llm.documents import among
from stockwire.llm.language_model import KneserNey, estimate_discounts
from stockwire.llm.quality import QualityConfig, drop_low_quality, score_quality
from stockwire.llm.queries import read_table, trusted_documents
from stockwire.llm.vocabulary import END, START, tokenize_texts
from stockwire.operators.lookups import BROADCAST_LIMIT_KEY
from stockwire.operators.staging import stage
from stockwire.session import override_conf
from tests.llm.corpus import collect_by_id, create_documents, random_text, table
from tests.support import measure_shuffle_bytes

LANGUAGE_DOCUMENT_SCHEMA = "doc_id long, text string, lang string"
LANGUAGES = ["de", "en", "es", "fr"]


class ReferenceKneserNey:
    """Recursive reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str]):
        self.followers = defaultdict(Counter)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.trigrams(text))
        for order in (3, 2, 1):
            counts_of_counts = Counter(counts.values())
            self.discounts[order] = estimate_discounts(
                np.array([counts_of_counts[n] for n in (1, 2, 3, 4)])
            )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def trigrams(self, text: str) -> list[tuple]:
        tokens = tokenize_texts(pa.array([text]))[0].tolist()
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        counts = self.followers[ngram[:-1]]
        lower_order_prob = self.probability(ngram[1:])
        if not counts:
            return lower_order_prob
        discounts = {
            word: self.discounts[len(ngram)][min(count, 3)]
            for word, count in counts.items()
        }
        discounted_count = counts[ngram[-1]] - discounts.get(ngram[-1], 0)
        return (
            discounted_count + sum(discounts.values()) * lower_order_prob
        ) / counts.total()

    def perplexity(self, text: str) -> float:
        return math.exp(
            -np.mean([math.log(self.probability(g)) for g in self.trigrams(text)])
        )


def zipf_text(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        f"w{int(rng.paretovariate(0.4))}" for _ in range(rng.randrange(150))
    )


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts(np.array([100, 50, 20, 10])) == pytest.approx(
        [0, 0.5, 1.4, 2.0]
    )
    assert estimate_discounts(np.array([9, 0, 0, 0])) == pytest.approx(
        [0, 0.5, 1.0, 1.5]
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_sharded_perplexities_match_reference(spark, monkeypatch):
    texts = [zipf_text(seed) for seed in range(60)] + ["", "Never seen! ### é"]
    trusted = create_documents(spark, enumerate(texts[:40]))
    reference = ReferenceKneserNey(texts[:40])
    words = [*reference.followers[()], reference.trigrams("unknown")[0][2]]
    for context in [(START, START), reference.trigrams(texts[0])[5][:2], (END, END)]:
        probabilities = [reference.probability((*context, word)) for word in words]
        assert sum(probabilities) == pytest.approx(1)

    monkeypatch.setattr(KneserNey, "_lanes", lambda *_: np.array([1, 3, 1, 2]))
    actual = KneserNey.train(trusted).perplexities(
        create_documents(spark, enumerate(texts))
    )
    expected = dict(enumerate(map(reference.perplexity, texts)))
    assert collect_by_id(actual, "perplexity") == pytest.approx(expected, rel=1e-4)


def test_word_ranking_and_partitioning_do_not_change_perplexity(spark, monkeypatch):
    texts = [zipf_text(seed) for seed in range(60)]
    docs, trusted = (
        create_documents(spark, enumerate(corpus, -9)) for corpus in (texts, texts[:40])
    )
    expected = dict(
        enumerate(map(ReferenceKneserNey(texts[:40]).perplexity, texts), -9)
    )
    ranked_words = language_model.ranked_words
    monkeypatch.setattr(language_model, "ranked_words", lambda df: ranked_words(df)[:9])
    with override_conf(spark, {BROADCAST_LIMIT_KEY: "0"}):
        actual = KneserNey.train(trusted, parts=2).perplexities(docs, parts=2)
    assert collect_by_id(actual, "perplexity") == pytest.approx(expected, rel=1e-4)


def test_scoring_shuffle_bytes_per_token_are_bounded(spark):
    docs = stage(
        create_documents(spark, {i: random_text(i, 1000, 3000) for i in range(300)})
    )
    model = KneserNey.train(docs.where("doc_id < 20"))
    assert (
        measure_shuffle_bytes(spark, lambda: model.perplexities(docs).collect())
        < 9 * 300 * 1000
    )


@pytest.fixture(scope="module")
def task_peaks(spark):
    """Score a 14 MB partition and return each task's max batch size and peak memory, in bytes."""
    rows = [(i, random_text(i, 1000), "en") for i in range(2500)]
    docs = stage(table(spark, rows, LANGUAGE_DOCUMENT_SCHEMA)).coalesce(1)
    peaks = spark.sparkContext.accumulator([], AddingAccumulatorParam([]))
    map_in_arrow = type(docs).mapInArrow

    def traced_map_in_arrow(df, func, schema):
        def run_traced(batches):
            sizes = [0]
            tracemalloc.start()
            try:
                yield from func(
                    sizes.append(batch.nbytes) or batch for batch in batches
                )
                peaks.add([(max(sizes), tracemalloc.get_traced_memory()[1])])
            finally:
                tracemalloc.stop()

        return map_in_arrow(df, run_traced, schema)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(docs), "mapInArrow", traced_map_in_arrow)
        assert score_quality(docs, docs).where(
            "kept AND n_tokens = 1000"
        ).count() == len(rows)
    return peaks.value


def test_large_partition_is_split_into_small_arrow_batches(task_peaks):
    assert max(batch_bytes for batch_bytes, _ in task_peaks) < 7 << 20


def test_task_peak_memory_is_bounded(task_peaks):
    assert max(peak_bytes for _, peak_bytes in task_peaks) < 90 << 20


def test_held_out_predictions_match_labels(spark, sample):
    docs, labels = (read_table(spark, sample, name) for name in ("documents", "labels"))
    scores = score_quality(
        docs, among(docs, labels.where("quality = 1 AND doc_id % 2 = 0"))
    )
    held_out = scores.join(labels.where("doc_id % 2 = 1"), "doc_id")
    keep_rates = collect_by_id(
        held_out.selectExpr("quality", "int(kept) k").groupBy("quality").avg("k"),
        "avg(k)",
    )
    assert keep_rates[1] > 0.98
    assert keep_rates[0] < 0.1


def test_every_trusted_word_has_lower_perplexity_than_unseen_word(spark):
    words = [f"w{i}" for i in range(100_000, 170_000)]
    docs = table(
        spark,
        [(*row, "en") for row in enumerate(["w999999", *words])],
        LANGUAGE_DOCUMENT_SCHEMA,
    )
    trusted = create_documents(spark, enumerate(words))
    perplexities = collect_by_id(score_quality(docs, trusted), "perplexity")
    unseen_perplexity = perplexities.pop(0)
    assert len(perplexities) == len(words)
    assert max(perplexities.values()) < unseen_perplexity


def test_random_letters_are_rejected(spark, sample):
    # Synthetic gibberish with realistic word lengths.
    rng = random.Random(1)
    words = [
        "".join(rng.choices(string.ascii_lowercase, k=4 + i % 6)) for i in range(4000)
    ]
    rows = [
        (-1 - i, " ".join(words[i::40]), lang) for i, lang in enumerate(LANGUAGES * 10)
    ]
    docs = read_table(spark, sample, "documents").select("doc_id", "text", "lang")
    docs = docs.union(spark.createDataFrame(rows, LANGUAGE_DOCUMENT_SCHEMA))
    gibberish = score_quality(docs, trusted_documents(spark, sample)).where(
        "doc_id < 0"
    )
    assert list(collect_by_id(gibberish, "kept").values()) == [False] * 40


def test_perplexity_quantile_is_computed_per_language(spark):
    vocab_sizes = {"plain": 30, None: 300}
    rows = [
        (n + i, random_text(i, 30, n), lang)
        for lang, n in vocab_sizes.items()
        for i in range(5, 25)
    ]
    trusted = create_documents(
        spark, {0: random_text(0, 3000, 30), 1: random_text(1, 9000, 300)}
    )
    config = QualityConfig(percentile=50, tolerance=1, slack=0)
    scores = score_quality(
        table(spark, rows, LANGUAGE_DOCUMENT_SCHEMA), trusted, config
    ).collect()
    for lang in vocab_sizes:
        lang_scores = sorted(
            (row for row in scores if row.lang == lang), key=lambda row: row.perplexity
        )
        assert lang_scores[0].perplexity_limit == pytest.approx(
            lang_scores[9].perplexity, rel=1.1e-3
        )
        assert lang_scores[9].kept and not lang_scores[-1].kept


def test_trusted_near_duplicates_do_not_lower_perplexity_limit(spark):
    clean = [(i, random_text(i, 200, 300), "en") for i in range(60)]
    near_duplicates = [
        (i, f"{random_text(99, 200, 300)} w{i % 300}", "en") for i in range(100, 700)
    ]
    docs = table(spark, clean + near_duplicates, LANGUAGE_DOCUMENT_SCHEMA)
    assert drop_low_quality(docs, docs.where("doc_id >= 40")).count() == 660


def test_edge_case_rows_without_trusted_text(spark):
    rows = [
        (1, None, "en"),
        (2, " ", None),
        *[(3, "a b", None)] * 2,
        (4, random_text(1, 200_000), "de"),
    ]
    docs = table(spark, [*rows, (None, "a", "en")], LANGUAGE_DOCUMENT_SCHEMA)
    actual = collect_by_id(score_quality(docs, docs.limit(0)), "n_tokens", "kept")
    assert actual == {1: (0, False), 2: (0, False), 3: (2, True), 4: (200_000, True)}


def test_empty_input(spark):
    docs = table(spark, [], LANGUAGE_DOCUMENT_SCHEMA)
    assert drop_low_quality(docs, docs).isEmpty()
