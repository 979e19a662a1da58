"""Multi-label toxicity classification with a chain of sparse logistic regression models.

Each model uses term presence and the probabilities predicted by earlier models as features. Training uses
out-of-fold probabilities, so the weights given to earlier models reflect their accuracy on unseen texts.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    log,
    pmod,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
)

from airtally.llm.arrays import distinct, build_list_array, lengths_to_offsets
from airtally.llm.columns import named, to_valid_utf8
from airtally.llm.logistic import SparseFeature, fit_logistic, predict_logistic, sigmoid
from airtally.llm.shuffles import workspace
from airtally.llm.tasks import add_columns
from airtally.llm.words import NON_ALPHANUMERIC, split_words

_TYPOGRAPHIC_MARKS = "“”„‘’«»‹›…¡¿–—"
_STEM_LENGTH = 5
# Critical value of the G-test of independence between a term and a category at p = 0.01.
_MIN_G_STATISTIC = 6.63


@dataclass(frozen=True)
class CategoryModel:
    """Logistic model for one category, with a weight per vocabulary term and per earlier category in the chain."""

    intercept: float
    term_weights: np.ndarray
    earlier_weights: np.ndarray

    def predict(
        self, row_ids: np.ndarray, term_ids: np.ndarray, earlier_probs: np.ndarray
    ) -> np.ndarray:
        """Return a probability per row of `earlier_probs`, where text `row_ids[i]` contains term `term_ids[i]`."""
        has_weight = self.term_weights.astype(bool)[term_ids]
        term_scores = np.bincount(
            row_ids[has_weight],
            self.term_weights[term_ids[has_weight]],
            len(earlier_probs),
        )
        return sigmoid(
            self.intercept + term_scores + earlier_probs @ self.earlier_weights
        )


@dataclass(frozen=True)
class ClassifierChain:
    """A chain of one model per category, sharing a vocabulary of lowercased words and word stems."""

    categories: tuple[str, ...]
    terms: pa.StringArray
    links: tuple[CategoryModel, ...]

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per category."""
        row_ids, term_ids, _ = _compute_term_presence(texts, self.terms)
        probabilities = np.empty((len(texts), len(self.links)))
        for index, model in enumerate(self.links):
            probabilities[:, index] = model.predict(
                row_ids, term_ids, probabilities[:, :index]
            )
        return probabilities


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. `max_examples` and `max_terms` (per model) limit the data collected to the driver."""

    max_examples: int = 50_000
    max_terms: int = 1000
    folds: int = 3
    l1_penalty: float = 0.5


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ClassifierChain:
    """Fit a chain to the 0/1 `categories` columns of `labels`, in that order, on a random sample of labelled ids.

    A null label excludes the example for that category. Labels with a null id or no matching document are ignored.
    Duplicate ids are reduced to the maximum label and a single text. A category with no positive examples is never
    predicted.
    """
    targets = [f"label_{index}" for index in range(len(categories))]
    label_aggs = [
        F.max(named(name).cast("int")).alias(target)
        for name, target in zip(categories, targets)
    ]
    deduped_labels = (
        labels.groupBy(named(id_column).alias("id"))
        .agg(*label_aggs)
        .dropna(subset="id")
    )
    sampled_labels = deduped_labels.orderBy(xxhash64("id"), "id").limit(
        config.max_examples
    )
    examples = docs.select(
        named(id_column).alias("id"), to_valid_utf8(text_column).alias("text")
    )
    examples = (
        examples.join(broadcast(sampled_labels), "id")
        .groupBy("id", *targets)
        .agg(F.max("text").alias("text"))
    )
    with workspace(docs.sparkSession, "toxicity") as checkpoint:
        # Assign folds by text hash so that duplicate texts cannot leak from training into the held-out fold.
        sample = checkpoint(
            examples.withColumn("fold", pmod(xxhash64("text"), lit(config.folds)))
        )
        selected_terms = _select_terms(sample, targets, config).toArrow()
        terms = pc.unique(selected_terms["term"]).sort()
        encoded = add_columns(
            sample, partial(_extract_term_ids, terms), [col("text")], "terms array<int>"
        )
        table = encoded.drop("id", "text").toArrow()
    selected_terms = selected_terms.append_column(
        "number", pc.index_in(selected_terms["term"], terms)
    ).sort_by("number")
    return ClassifierChain(
        tuple(categories),
        terms,
        _fit_category_models(table, targets, selected_terms, len(terms), config),
    )


def classify(
    docs: DataFrame,
    chain: ClassifierChain,
    reject: Sequence[str] | None = None,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add a `probabilities` map by category and a `rejected` flag, set if any `reject` category exceeds `threshold`.

    `reject` defaults to all categories. Existing columns with these names are replaced. Every row, including
    duplicates, is scored on its full text without a shuffle. Null text is treated as empty, and empty input returns
    an empty result.
    """
    reject_indices = [
        chain.categories.index(name)
        for name in (chain.categories if reject is None else reject)
    ]

    def classify_batch(texts: pa.Array) -> tuple:
        probabilities = chain.predict(texts)
        by_category = [
            list(zip(chain.categories, row)) for row in probabilities.tolist()
        ]
        return by_category, (probabilities[:, reject_indices] > threshold).any(axis=1)

    return add_columns(
        docs,
        classify_batch,
        [to_valid_utf8(text_column)],
        "probabilities map<string, double>, rejected boolean",
    )


def _compute_term_presence(
    texts: pa.Array, terms: pa.Array | None = None
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the row ids and term ids of distinct (text, term) pairs, sorted by row, along with the vocabulary.

    `terms` defaults to all terms found in `texts`.
    """
    tokens = split_words(texts, NON_ALPHANUMERIC)
    words = pc.utf8_trim(pc.utf8_lower(tokens.vocabulary), _TYPOGRAPHIC_MARKS)
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, _STEM_LENGTH), "-", ""
    )
    stems = pc.if_else(pc.greater(pc.utf8_length(words), _STEM_LENGTH), stems, words)
    if terms is None:
        terms = pc.unique(pa.concat_arrays([words, stems]))
    row_keys, pairs = tokens.rows << 32, []
    for word_forms in (words, stems):
        term_ids = pc.index_in(word_forms, terms).fill_null(-1).to_numpy()[tokens.codes]
        pairs.append((row_keys + term_ids)[term_ids >= 0])
    keys = distinct(np.concatenate(pairs))
    return keys >> 32, keys.astype(np.int32), terms


def _extract_terms(texts: pa.Array) -> list[pa.Array]:
    row_ids, term_ids, terms = _compute_term_presence(texts)
    return [
        build_list_array(
            lengths_to_offsets(np.bincount(row_ids, minlength=len(texts))),
            terms.take(term_ids),
        )
    ]


def _extract_term_ids(terms: pa.Array, texts: pa.Array) -> list[pa.Array]:
    row_ids, term_ids, _ = _compute_term_presence(texts, terms)
    return [
        build_list_array(
            lengths_to_offsets(np.bincount(row_ids, minlength=len(texts))), term_ids
        )
    ]


def _select_terms(
    sample: DataFrame, targets: Sequence[str], config: TrainingConfig
) -> DataFrame:
    """Select the top terms by G statistic for each `target` and `held_out` fold, using only the other folds.

    `held_out == config.folds` means that no fold is held out.
    """
    cells = [
        (target, fold, label)
        for target in targets
        for fold in range(config.folds)
        for label in (0, 1)
    ]
    count_aggs = [
        count_if((col(target) == label) & (col("fold") == fold)).alias(
            f"{target}_{fold}_{label}"
        )
        for target, fold, label in cells
    ]
    totals = sample.agg(*count_aggs).first()

    def build_contingency_table(target: str, held_out: int) -> Column:
        train_folds = [fold for fold in range(config.folds) if fold != held_out]
        count_columns = [
            [f"{target}_{fold}_{label}" for fold in train_folds] for label in (0, 1)
        ]
        doc_freqs = array(*(sum(map(col, group)) for group in count_columns))
        label_totals = lit(
            [sum(totals[name] for name in group) for group in count_columns]
        )
        return struct(lit(target), lit(held_out), doc_freqs, label_totals)

    tokenized = add_columns(
        sample, _extract_terms, [col("text")], "terms array<string>"
    )
    by_term = tokenized.select(
        "fold", *targets, explode("terms").alias("term")
    ).groupBy("term")
    # Drop terms that appear in only one text, since a model could only overfit to them.
    counts = by_term.agg(count("*").alias("texts"), *count_aggs).filter(
        col("texts") > 1
    )
    tables = array(
        *(
            build_contingency_table(target, held_out)
            for target in targets
            for held_out in range(config.folds + 1)
        )
    )
    term_stats = counts.select(
        "term", inline(tables).alias("target", "held_out", "holding", "overall")
    )
    scored = term_stats.withColumn(
        "evidence", _g_statistic(col("holding"), col("overall"))
    )
    rank = row_number().over(
        Window.partitionBy("target", "held_out").orderBy(desc("evidence"), "term")
    )
    ranked = scored.filter(col("evidence") >= _MIN_G_STATISTIC).withColumn("rank", rank)
    return ranked.filter(col("rank") <= config.max_terms).select(
        "target", "held_out", "term"
    )


def _g_statistic(doc_freqs: Column, label_totals: Column) -> Column:
    """Compute the likelihood-ratio (G) statistic from a term's document frequency and the text count per label."""
    term_rate = try_divide(
        doc_freqs[0] + doc_freqs[1], label_totals[0] + label_totals[1]
    )
    cells = [(doc_freqs[label], label_totals[label] * term_rate) for label in (0, 1)]
    cells += [
        (label_totals[label] - doc_freqs[label], label_totals[label] * (1 - term_rate))
        for label in (0, 1)
    ]
    return 2 * sum(
        when(observed > 0, observed * log(try_divide(observed, expected))).otherwise(0)
        for observed, expected in cells
    )


def _fit_category_models(
    examples: pa.Table,
    targets: Sequence[str],
    selected_terms: pa.Table,
    term_count: int,
    config: TrainingConfig,
) -> tuple[CategoryModel, ...]:
    inverted_index = _build_inverted_index(examples["terms"], term_count)
    all_row_ids = np.arange(examples.num_rows)
    folds = examples["fold"].to_numpy()
    out_of_fold_probs = np.empty((examples.num_rows, len(targets)))

    def fit_model(index: int, held_out: int) -> CategoryModel:
        """Fit one category's model without the `held_out` fold and store its predictions for that fold."""
        labels = examples[targets[index]].fill_null(-1).to_numpy()
        model_terms = selected_terms.filter(
            (pc.field("target") == targets[index]) & (pc.field("held_out") == held_out)
        )
        term_ids = model_terms["number"].to_numpy()
        features = [
            SparseFeature(all_row_ids, earlier_probs)
            for earlier_probs in out_of_fold_probs.T[:index]
        ]
        features += [SparseFeature(inverted_index[term_id]) for term_id in term_ids]
        is_held_out = folds == held_out
        intercept, weights = fit_logistic(
            features, labels == 1, (labels >= 0) & ~is_held_out, config.l1_penalty
        )
        out_of_fold_probs[is_held_out, index] = predict_logistic(
            features, intercept, weights, len(folds)
        )[is_held_out]
        term_weights = np.zeros(term_count)
        term_weights[term_ids] = weights[index:]
        return CategoryModel(intercept, term_weights, weights[:index])

    for index, fold in product(range(len(targets) - 1), range(config.folds)):
        fit_model(index, fold)
    return tuple(fit_model(index, config.folds) for index in range(len(targets)))


def _build_inverted_index(
    term_lists: pa.ChunkedArray, term_count: int
) -> list[np.ndarray]:
    """Return the ids of the rows containing each term. Uses counting sort to avoid needing memory beyond the result."""
    counts = np.zeros(term_count, np.int64)
    for terms in term_lists:
        counts[terms.values.to_numpy()] += 1
    offsets = lengths_to_offsets(counts)
    write_positions = offsets[:-1].copy()
    row_ids = np.empty(offsets[-1], np.min_scalar_type(len(term_lists)))
    for row_id, terms in enumerate(term_lists):
        term_ids = terms.values.to_numpy()
        row_ids[write_positions[term_ids]] = row_id
        write_positions[term_ids] += 1
    return np.split(row_ids, offsets[1:-1])
