# The insults and threats in this file are nonsense words made up for the tests.
import os
import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from airtally.llm import queries
from airtally.llm.toxicity import TrainingConfig, classify, fit_chain
from tests.llm.support import (
    DOCS_SCHEMA,
    create_docs_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows

LABELS_SCHEMA = "doc_id long, insult int, threat int, abusive int"
CATEGORIES = ["insult", "threat", "abusive"]


def example(seed: int) -> tuple[str, int, int, int]:
    rng = random.Random(-seed)
    insult, threat = (int(rng.random() < 0.15) for _ in range(2))
    words = generate_words(10_000 + seed, rng.randrange(5, 120))
    words += rng.choices(["Blargh!", "snorkwit", "«glümp»"], k=insult)
    words += rng.choices(["zap", "thwack"], k=threat)
    return " ".join(rng.sample(words, len(words))), insult, threat, insult | threat


@pytest.fixture(scope="module")
def chain(spark):
    examples = [example(seed) for seed in range(900)]
    labels = [(doc_id, *row[1:]) for doc_id, row in enumerate(examples)]
    labels += [*labels[:50], (None, 1, 1, 1), (5, None, None, None), (99_999, 1, 1, 1)]
    docs = create_docs_df(spark, [row[0] for row in examples] + [None])
    docs = with_conflicting_columns(docs.union(docs.limit(20)), "fold")
    return fit_chain(docs, spark.createDataFrame(labels, LABELS_SCHEMA), CATEGORIES)


def test_per_category_accuracy_on_unseen_texts(chain):
    unseen_examples = [example(seed) for seed in range(1000, 1600)]
    predictions = chain.predict(pa.array([row[0] for row in unseen_examples])) > 0.5
    assert (
        (predictions == [row[1:] for row in unseen_examples]).mean(axis=0) >= 0.99
    ).all()


def test_chained_models_use_upstream_probabilities_as_features(chain):
    assert [len(model.earlier_weights) for model in chain.links] == [0, 1, 2]
    assert (chain.links[2].earlier_weights > 2).all()


def test_overfit_upstream_model_gets_low_weight(spark):
    random_labels = random.Random(1).choices([0, 1], k=400)
    texts = [" ".join(generate_words(seed, 400)) for seed in range(400)]
    labels = spark.createDataFrame(
        [(doc_id, label, label, 0) for doc_id, label in enumerate(random_labels)],
        LABELS_SCHEMA,
    )
    chain = fit_chain(create_docs_df(spark, texts), labels, CATEGORIES)
    train_probs = chain.predict(pa.array(texts))
    assert ((train_probs[:, 0] > 0.5) == random_labels).mean() > 0.75
    assert chain.links[1].earlier_weights[0] < 1
    assert train_probs[:, 2].max() < 1e-6


def test_handles_edge_case_rows(spark, chain):
    long_text = " ".join(generate_words(1, 500_000))
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{long_text} GLÜMP"),
        (None, "thwack"),
        (None, "thwack"),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA), "rejected"
    )
    predictions = collect_sorted_rows(classify(docs, chain), "doc_id", "rejected")
    assert predictions == [
        (None, True),
        (None, True),
        (1, False),
        (2, False),
        (3, False),
        (4, True),
    ]
    assert collect_sorted_rows(
        classify(docs, chain, reject=["insult"]).filter("rejected"), "doc_id", "row"
    ) == [(4, "my row")]


def test_handles_empty_inputs(spark):
    untrained_chain = fit_chain(
        create_docs_df(spark, []),
        spark.createDataFrame([], LABELS_SCHEMA),
        CATEGORIES,
        TrainingConfig(max_examples=5),
    )
    assert collect_sorted_rows(
        classify(create_docs_df(spark, ["thwack"]), untrained_chain), "rejected"
    ) == [(False,)]
    assert classify(create_docs_df(spark, []), untrained_chain).collect() == []


def test_held_out_accuracy_on_sample_documents(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (
        queries.read_corpus_table(spark, data_dir, name)
        for name in ("documents", "labels")
    )
    is_held_out = pmod(xxhash64("text", lit("test")), lit(4)) == 0
    classified = queries.classify_toxicity(
        docs, labels.join(docs.filter(~is_held_out), "doc_id", "left_semi")
    )
    outcomes = collect_sorted_rows(
        classified.filter(is_held_out).join(labels.filter("quality = 1"), "doc_id"),
        "toxic",
        "rejected",
    )
    assert outcomes.count((1, True)) >= 9 * outcomes.count((1, False))
    assert outcomes.count((0, False)) >= 199 * outcomes.count((0, True))
