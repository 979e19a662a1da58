"""Document quality scoring by perplexity under a language model trained on trusted text."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    exp,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from airtally.llm import kneser_ney
from airtally.llm.columns import named, to_valid_utf8
from airtally.llm.shuffles import workspace
from airtally.operators.lookup import lookup, salted_join
from airtally.storage.scratch import materialize

# Quantiles are computed exactly over binned log perplexities. Each bin spans about 0.1% in perplexity.
_STEPS_PER_NAT = 1000


def assign_fold(text: Column) -> Column:
    """Assign a text to fold 0 or 1 by hash, so duplicates are in the same fold."""
    return pmod(xxhash64(text), lit(2))


def score_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    keep_quantile: float = 0.98,
    passes: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Return each row's id, language, `perplexity`, per-language `cutoff`, `bucket` and `kept` flag.

    `trusted_ids` lists the training documents. Each of two folds is scored by a model trained on the other fold's
    trusted documents, which prevents data leakage. A language's cutoff is the `keep_quantile` of its trusted
    documents, or of all its documents if it has none; documents at the cutoff are kept. `bucket` is the document's
    tercile within its language: `head`, `middle` or `tail`. More `passes` take longer but use less shuffle space.

    Texts are never truncated. Null text is treated as empty and scored by the probability of an empty document.
    Null languages form their own group. Duplicate rows get identical results, and a null id is never trusted. Other
    columns are ignored, and empty input returns an empty result. Without trusted text, all documents tie and are kept.
    """
    spark = docs.sparkSession
    corpus = docs.select(
        named(id_column).alias("id"),
        named(language_column).alias("language"),
        to_valid_utf8(text_column).alias("text"),
    ).withColumn("doc", xxhash64("text"))
    with workspace(spark, "quality") as checkpoint:
        trusted_flags = checkpoint(
            trusted_ids.select(
                named(id_column).alias("id"), lit(True).alias("trusted")
            ).distinct()
        )
        labeled = lookup(corpus, trusted_flags, ["id"], "doc")
        fold_scores = []
        for fold in (0, 1):
            in_fold = assign_fold(col("text")) == fold
            with workspace(spark, "model") as checkpoint_fold:
                model = kneser_ney.train(
                    labeled.filter(col("trusted") & ~in_fold), checkpoint_fold
                )
                fold_scores.append(
                    checkpoint(
                        kneser_ney.compute_cross_entropies(
                            model, corpus.filter(in_fold), checkpoint_fold, passes
                        )
                    )
                )
        metadata = checkpoint(
            labeled.drop("text").withColumn("row", monotonically_increasing_id())
        )
        scored = materialize(
            salted_join(metadata, reduce(DataFrame.union, fold_scores), ["doc"], "row")
        )
    scored = scored.withColumns(
        {
            "step": ceil(col("cross_entropy") * _STEPS_PER_NAT),
            "group": array("language"),
        }
    )
    step = col("step")
    return lookup(
        scored,
        materialize(_compute_quantile_cutoffs(scored, keep_quantile)),
        ["group"],
        "row",
    ).select(
        col("id").alias(id_column),
        col("language").alias(language_column),
        exp("cross_entropy").alias("perplexity"),
        exp(col("cutoff") / _STEPS_PER_NAT).alias("cutoff"),
        when(step <= col("head"), "head")
        .when(step <= col("middle"), "middle")
        .otherwise("tail")
        .alias("bucket"),
        (step <= col("cutoff")).alias("kept"),
    )


def _compute_quantile_cutoffs(scored: DataFrame, keep_quantile: float) -> DataFrame:
    """Compute `step` quantiles per language. Spark keeps one count per bin, so state does not grow with the corpus."""

    def quantile(fraction: float, condition: str = "true") -> Column:
        return expr(
            f"percentile_disc({float(fraction)}D) WITHIN GROUP (ORDER BY step) FILTER (WHERE {condition})"
        )

    return scored.groupBy("group").agg(
        coalesce(quantile(keep_quantile, "trusted"), quantile(keep_quantile)).alias(
            "cutoff"
        ),
        quantile(1 / 3).alias("head"),
        quantile(2 / 3).alias("middle"),
    )
