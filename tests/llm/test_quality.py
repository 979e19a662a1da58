import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, length, lit

from airtally.llm import kneser_ney, queries
from airtally.llm.kneser_ney import WORD_ID_SPACE, NgramOrder, encode_words
from airtally.llm.quality import assign_fold, score_quality
from airtally.llm.shuffles import workspace
from tests.llm.support import create_docs_df, generate_words, with_conflicting_columns
from tests.support.compare import collect_sorted_rows

DOCS_SCHEMA = "doc_id long, text string, lang string"


def extract_trigrams(texts: list[str]) -> list[list[tuple]]:
    padded = [
        ["start", "start", *text.encode().lower().split(), "end"] for text in texts
    ]
    return [list(zip(words, words[1:], words[2:])) for words in padded]


def reference_cross_entropies(train_texts: list[str], texts: list[str]) -> list[float]:
    counts = Counter(
        ngram for trigrams in extract_trigrams(train_texts) for ngram in trigrams
    )
    uniform_prob = 1 / (len({ngram[-1] for ngram in counts}) + 1)
    discounted_probs = {}
    backoff_weights = defaultdict(float)
    for _ in range(3):
        n = Counter(counts.values())
        discounts = [
            k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k] for k in (1, 2, 3)
        ]
        context_counts = Counter(ngram[:-1] for ngram in counts.elements())
        for ngram, count in counts.items():
            discounted_probs[ngram] = (
                count - discounts[min(count, 3) - 1]
            ) / context_counts[ngram[:-1]]
            backoff_weights[ngram[:-1]] += (
                discounts[min(count, 3) - 1] / context_counts[ngram[:-1]]
            )
        counts = Counter(ngram[1:] for ngram in counts)

    def probability(ngram: tuple) -> float:
        return (
            discounted_probs.get(ngram, 0)
            + backoff_weights.get(ngram[:-1], 1) * probability(ngram[1:])
            if ngram
            else uniform_prob
        )

    return [
        -sum(math.log(probability(ngram)) for ngram in trigrams) / len(trigrams)
        for trigrams in extract_trigrams(texts)
    ]


def test_sharded_scores_match_reference_kneser_ney_model(spark):
    train_texts = [" ".join(generate_words(seed, 300)) for seed in range(100)]
    texts = [train_texts[0], "", "never seen words", "we we we we we"]
    texts += [" ".join(generate_words(seed, 80)) for seed in range(200, 240)]
    with workspace(spark, "test") as materialize:
        model = kneser_ney.train(
            create_docs_df(spark, train_texts), materialize, shard_words=500
        )
        scores = collect_sorted_rows(
            kneser_ney.compute_cross_entropies(
                model,
                create_docs_df(spark, texts).toDF("doc", "text"),
                materialize,
                passes=2,
            )
        )
    assert np.diff(model.layout.borders).max() > 3
    assert [score for _, score in scores] == pytest.approx(
        reference_cross_entropies(train_texts, texts)
    )


def test_word_ids_are_unique_for_over_a_million_words():
    _, ids = encode_words(
        pa.array([" ".join(f"w{index}" for index in range(1_100_000))])
    )
    assert len(np.unique(ids)) == len(ids) == 1_100_001


def test_unseen_words_do_not_collide_with_training_vocabulary(spark):
    train_texts = [
        " ".join(f"seen{doc_index}x{word_index}" for word_index in range(1000))
        for doc_index in range(50)
    ]
    texts = ["seen7x0", *(f"unseen{index}" for index in range(1000))]
    with workspace(spark, "test") as materialize:
        model = kneser_ney.train(create_docs_df(spark, train_texts), materialize)
        scores = dict(
            collect_sorted_rows(
                kneser_ney.compute_cross_entropies(
                    model, create_docs_df(spark, texts).toDF("doc", "text"), materialize
                )
            )
        )
    seen_word_score = scores.pop(0)
    assert seen_word_score < min(scores.values()) == max(scores.values())


def test_common_word_ngrams_average_under_five_bytes(spark):
    train_texts = [" ".join(generate_words(seed, 300, 5000)) for seed in range(200)]
    with workspace(spark, "test") as materialize:
        packets = kneser_ney.train(
            create_docs_df(spark, train_texts), materialize
        ).packets
        total_bytes, entry_count = packets.agg(
            F.sum(length("table")), F.sum("entries")
        ).first()
    assert total_bytes / entry_count < 5


def test_probabilities_sum_to_one_for_any_context():
    ngrams = np.array([[0, 0, 0, 1], [5, 6, 9, 5]])
    word_ids = np.arange(2**20)
    order = NgramOrder(
        ngrams,
        np.array([1, 2, 7, 3]),
        kneser_ney.estimate_discounts(np.array([90, 30, 15, 9])),
    )
    for context in range(3):
        continuations = np.vstack([np.full_like(word_ids, context), word_ids])
        assert order.interpolate(
            continuations, 1 / len(word_ids)
        ).sum() == pytest.approx(1)


def test_applies_per_language_cutoffs_and_scores_edge_case_rows(spark):
    rows = [
        (seed, " ".join(generate_words(seed, 150, 300)), "plain") for seed in range(100)
    ]
    rows += [
        (seed, " ".join(generate_words(seed, 150, 50_000)), "rich")
        for seed in range(100, 200)
    ]
    rows += [
        (200, " ".join(generate_words(200, 150, 5000)), language)
        for language in ("plain", "plain", "rich")
    ]
    rows += [
        (None, None, None),
        (201, "", None),
        (202, " ".join(generate_words(1, 60_000)), None),
    ]
    docs = spark.createDataFrame(rows, DOCS_SCHEMA)
    trusted_ids = spark.createDataFrame(
        [(doc_id,) for doc_id in (*range(200), 0, None, 999)], "doc_id long"
    )
    scored_rows = score_quality(
        with_conflicting_columns(docs, "trusted", "doc", "kept"),
        trusted_ids,
        keep_quantile=0.9,
    ).collect()

    folds = dict(
        docs.select("doc_id", assign_fold(coalesce("text", lit("")))).collect()
    )
    texts = {doc_id: text or "" for doc_id, text, _ in rows}
    assert len(scored_rows) == len(rows)
    for fold in (0, 1):
        group_rows = [row for row in scored_rows if folds[row.doc_id] == fold]
        train_texts = [texts[doc_id] for doc_id in range(200) if folds[doc_id] != fold]
        expected = reference_cross_entropies(
            train_texts, [texts[row.doc_id] for row in group_rows]
        )
        assert [math.log(row.perplexity) for row in group_rows] == pytest.approx(
            expected
        )
    for language in ("plain", "rich"):
        group_rows = [
            row for row in scored_rows if row.lang == language and row.doc_id < 200
        ]
        group_rows.sort(key=lambda row: row.perplexity)
        assert group_rows[0].cutoff == pytest.approx(
            group_rows[89].perplexity, rel=0.001
        )
        assert [group_rows[rank].bucket for rank in (20, 50, 80)] == [
            "head",
            "middle",
            "tail",
        ]
    assert all(row.kept == (row.perplexity <= row.cutoff) for row in scored_rows)
    mid_perplexity_results = sorted(
        (row.lang, row.kept) for row in scored_rows if row.doc_id == 200
    )
    assert mid_perplexity_results == [
        ("plain", False),
        ("plain", False),
        ("rich", True),
    ]


def test_handles_empty_inputs(spark):
    docs = spark.createDataFrame([(1, "a b c", "en"), (2, "d", "en")], DOCS_SCHEMA)
    assert (
        collect_sorted_rows(score_quality(docs, docs.limit(0)), "perplexity", "kept")
        == [(pytest.approx(WORD_ID_SPACE), True)] * 2
    )
    assert score_quality(docs.limit(0), docs).collect() == []


def test_keeps_high_quality_and_drops_most_low_quality_held_out_documents(
    spark, sample_dir
):
    docs, labels = (
        queries.read_corpus_table(spark, sample_dir, name)
        for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 3 == 0
    scored = score_quality(
        docs, labels.filter((col("quality") == 1) & ~is_held_out), passes=1
    )
    by_label = scored.join(labels.filter(is_held_out), "doc_id").groupBy("quality")
    retention_rates = dict(by_label.agg(avg(col("kept").cast("int"))).collect())
    assert retention_rates[1] > 0.9 and retention_rates[0] < 0.5
