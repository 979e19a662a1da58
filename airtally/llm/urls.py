"""Filtering URLs by rules and, where no rule fits, by a ratio of character language models.

The URLs that the rules allow and those that they block each train a variable-order Markov model with Witten-Bell
smoothing. Only built-in functions are used.
"""

import math
import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    explode,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    regexp_extract_all,
    right,
    struct,
    substring,
    translate,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from airtally.llm.columns import to_valid_utf8, unpack_row, pack_row
from airtally.llm.shuffles import workspace
from airtally.operators.lookup import lookup, salted_join
from airtally.storage.scratch import materialize

VERDICTS = ("allow", "block")

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_START, _END = "\x02", "\x03"
_UNSEEN_CHAR_PROBABILITY = 1 / 256
_MIN_VARIANCE = 1e-4
_OUTPUT_COLUMNS = ("host", "path", "rule", "score", "block_probability", "verdict")


def filter_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    order: int = 4,
    block_above: float = 0.5,
    calibration_folds: int = 5,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Add `host`, `path`, `rule`, `score`, `block_probability` and `verdict`, in place of columns of those names.

    `rules` maps a host and path, such as `example.org/es/`, to `allow` or `block`. A rule fits its host and all
    subdomains if the URL's path starts with its own. The longest rule wins, and of equally long ones a block.

    `score` is the log-likelihood per character under the model of blocked URLs less that under the model of allowed
    ones, with n-grams of up to `order` characters. One in `calibration_folds` of the URLs that rules decide is kept
    out of the models and turns scores into probabilities. A URL without a rule is blocked if its probability is
    above `block_above`; while there are no held-out examples of both verdicts, it has none and is allowed.

    A null URL counts as empty, and without `://` host and path are empty. URLs of any length are scored whole.
    Repeated URLs count once in the models and get equal results. An empty table gives an empty result.
    """
    if unknown := set(rules.values()) - set(VERDICTS):
        raise ValueError(f"unknown verdicts: {sorted(unknown)}")
    rows = pages.select(pack_row(pages), to_valid_utf8(url_column).alias("url"))
    held_out = pmod(xxhash64("url"), lit(calibration_folds)) == 0
    with workspace(pages.sparkSession, "urls") as keep:
        urls = _apply_rules(rows.select("url").distinct(), rules).withColumn(
            "held_out", held_out
        )
        urls = keep(urls.withColumn("url_no", monotonically_increasing_id()))
        grams = urls.select(
            "url_no",
            "verdict",
            "held_out",
            explode(_char_ngrams(col("url"), order)).alias("gram"),
        )
        taught = [
            count_if((col("verdict") == name) & ~col("held_out")).alias(name)
            for name in VERDICTS
        ]
        ratios = keep(
            _compute_log_ratios(
                keep(
                    _compute_witten_bell_weights(
                        grams.groupBy("gram").agg(*taught), order
                    )
                ),
                order,
            )
        )
        scores = (
            lookup(grams, ratios, ["gram"], "url_no")
            .groupBy("url_no")
            .agg(avg("log_ratio").alias("score"))
        )
        scored = materialize(urls.join(scores, "url_no"))
    by_model = when(col("block_probability") > block_above, "block").otherwise("allow")
    judged = scored.withColumn(
        "block_probability", _fit_calibration(scored.filter("held_out"))
    )
    judged = judged.withColumn("verdict", coalesce("verdict", by_model))
    return unpack_row(
        salted_join(rows, judged, ["url"], col("row")[id_column]), _OUTPUT_COLUMNS
    )


def _compute_witten_bell_weights(counts: DataFrame, order: int) -> DataFrame:
    """Per `gram` of every length and per verdict, its `own` probability and the share `left` for the next lower order.

    `counts` has a column per verdict with the count, possibly zero, of each longest gram. An unseen context leaves
    everything to the lower order. No context has more rows than there are characters.
    """
    endings = array(*(right("gram", lit(length)) for length in range(1, order + 1)))
    grams = counts.withColumn("gram", explode(endings)).groupBy("gram")
    context = Window.partitionBy(substring("gram", 1, F.length("gram") - 1))

    def weights(verdict: str) -> Column:
        followers = count_if(col(verdict) > 0).over(context)
        total = F.sum(verdict).over(context) + followers
        own = try_divide(verdict, total)
        left = try_divide(followers, total)
        return struct(
            coalesce(own, lit(0)).alias("own"), coalesce(left, lit(1)).alias("left")
        ).alias(verdict)

    return grams.agg(*(F.sum(name).alias(name) for name in VERDICTS)).select(
        "gram", *map(weights, VERDICTS)
    )


def _compute_log_ratios(weights: DataFrame, order: int) -> DataFrame:
    """Per longest `gram`, the `log_ratio` of its last character's probability in blocked and in allowed URLs."""
    uniform = {f"p_{name}": lit(_UNSEEN_CHAR_PROBABILITY) for name in VERDICTS}
    mixed = [
        (col(name).own + col(name).left * col(f"p_{name}")).alias(f"p_{name}")
        for name in VERDICTS
    ]
    lower = (
        weights.filter(F.length("gram") == 1)
        .withColumns(uniform)
        .select(col("gram").alias("ending"), *mixed)
    )
    for length in range(2, order + 1):
        level = weights.filter(F.length("gram") == length)
        level = level.join(lower, right("gram", lit(length - 1)) == col("ending"))
        lower = level.select(col("gram").alias("ending"), *mixed)
    return lower.select(
        col("ending").alias("gram"),
        log(col("p_block") / col("p_allow")).alias("log_ratio"),
    )


def _apply_rules(urls: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    def outcome(rule: str) -> Column:
        domain, slash, rest = rule.partition("/")
        in_domain = concat(lit("."), col("host")).endswith(f".{domain.lower()}")
        return when(
            in_domain & col("path").startswith(slash + rest),
            array(lit(rule), lit(rules[rule])),
        )

    ranked = sorted(rules, key=lambda rule: (-len(rule), rules[rule] != "block", rule))
    first = coalesce(*map(outcome, ranked), lit(None).cast("array<string>"))
    host = translate(
        regexp_extract("url", _HOST_AND_PATH, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    parsed = urls.withColumns(
        {"host": host, "path": regexp_extract("url", _HOST_AND_PATH, 2)}
    )
    return parsed.withColumns({"rule": first[0], "verdict": first[1]})


def _char_ngrams(url: Column, order: int) -> Column:
    """Every character of a URL, and its end, each with the characters before it."""
    padded = concat(lit(_START * (order - 1)), url, lit(_END))
    return regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order}}}))."), 1)


def _fit_calibration(held_out: DataFrame) -> Column:
    """The probability of a block given `score`, if each verdict's scores are normal with a common variance."""
    moments = held_out.groupBy("verdict").agg(
        count("*").alias("size"),
        avg("score").alias("mean"),
        var_pop("score").alias("variance"),
    )
    by_verdict = {row.verdict: row for row in moments.collect()}
    if not all(name in by_verdict for name in VERDICTS):
        return lit(None).cast("double")
    allow, block = (by_verdict[name] for name in VERDICTS)
    variance = (allow.size * allow.variance + block.size * block.variance) / (
        allow.size + block.size
    )
    slope = max(block.mean - allow.mean, 0.0) / max(variance, _MIN_VARIANCE)
    log_odds = slope * (col("score") - (allow.mean + block.mean) / 2) + math.log(
        block.size / allow.size
    )
    return 1 / (1 + exp(-log_odds))
