import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from airtally.llm import queries
from airtally.llm.urls import filter_urls
from tests.llm.support import with_conflicting_columns
from tests.support.compare import collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string"
RULES = {"good.test/": "allow", "bad.test/": "block"}


def extract_char_ngrams(url: str) -> list[tuple[str, str]]:
    padded = f"\x02\x02\x02{url}\x03"
    return [
        (padded[index - 3 : index], padded[index]) for index in range(3, len(padded))
    ]


def reference_log_likelihoods(train_urls: list[str], urls: list[str]) -> list[float]:
    counts_by_context = defaultdict(Counter)
    for url in train_urls:
        for context, char in extract_char_ngrams(url):
            for start in range(4):
                counts_by_context[context[start:]][char] += 1

    def probability(context: str, char: str) -> float:
        backoff_prob = probability(context[1:], char) if context else 1 / 256
        counts = counts_by_context[context]
        return (
            (counts[char] + len(counts) * backoff_prob) / (counts.total() + len(counts))
            if counts
            else backoff_prob
        )

    return [
        sum(math.log(probability(*ngram)) for ngram in extract_char_ngrams(url))
        / (len(url) + 1)
        for url in urls
    ]


@pytest.fixture(scope="module")
def judged(spark):
    """Return filter results for synthetic URLs with two path styles, some on hosts that match no rule."""
    rng = random.Random(2)
    words_by_label = {
        "good": ["news", "science", "recipe", "article"],
        "bad": ["casino", "jackpot", "pills", "xxx"],
    }
    urls = [
        f"https://{host}.test/{'-'.join(rng.choices(words, k=3))}/{rng.randrange(10**6)}"
        for label, words in words_by_label.items()
        for host in [label] * 200 + ["new"] * 50
    ]
    result = filter_urls(
        spark.createDataFrame(list(enumerate(urls)), PAGES_SCHEMA), RULES
    )
    return sorted(
        result.withColumn("held_out", pmod(xxhash64("url"), lit(5)) == 0).collect()
    )


def test_scores_match_reference_witten_bell_model(judged):
    urls = [row.url for row in judged]
    allow_scores, block_scores = (
        reference_log_likelihoods(
            [row.url for row in judged if row.rule == rule and not row.held_out], urls
        )
        for rule in RULES
    )
    assert [row.score for row in judged] == pytest.approx(
        [block - allow for allow, block in zip(allow_scores, block_scores)]
    )


def test_classifies_unknown_hosts_by_url_similarity(judged):
    assert [row.verdict for row in judged if row.rule is None] == ["allow"] * 50 + [
        "block"
    ] * 50
    assert all(0 <= row.block_probability <= 1 for row in judged)


def test_matches_rules_and_handles_edge_case_rows(spark):
    long_path = "/es/" + "😀x" * 100_000
    matched_cases = [
        (
            "HTTP://WWW.Example.ORG/es/A?x=/#y",
            "www.example.org",
            "/es/A",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/10",
            "example.org",
            "/en/10",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        (
            "x://com/fr/\nhttp://example.org/es/",
            "com",
            "/fr/\nhttp://example.org/es/",
            "com/fr/",
            "allow",
        ),
        (
            f"http://example.org{long_path}",
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
    ]
    unmatched_cases = [
        ("http://É.org?/es/", "É.org", ""),
        ("http://cyborg/", "cyborg", "/"),
        ("example.org/es/", "", ""),
    ]
    unmatched_cases += [("", "", ""), (None, "", "")]
    rows = [(None, url) for url, *_ in (matched_cases + unmatched_cases) * 2]
    result = filter_urls(
        with_conflicting_columns(
            spark.createDataFrame(rows, PAGES_SCHEMA), "host", "gram"
        ),
        queries.URL_RULES,
    )
    actual = collect_sorted_rows(
        result, "url", "host", "path", "rule", "verdict", "gram"
    )
    assert Counter(row[:5] for row in actual if row[3]) == Counter(matched_cases * 2)
    assert Counter(row[:3] for row in actual if not row[3]) == Counter(
        unmatched_cases * 2
    )
    assert {row[4:] for row in actual} == {("allow", "my gram"), ("block", "my gram")}


def test_allows_all_urls_without_training_examples(spark):
    pages = spark.createDataFrame([(1, "http://a.test/")], PAGES_SCHEMA)
    assert collect_sorted_rows(
        filter_urls(pages, {}), "rule", "block_probability", "verdict"
    ) == [(None, None, "allow")]
    assert filter_urls(pages.limit(0), RULES).collect() == []


def test_query_classifies_every_page_without_python_udfs(
    spark, sample_dir, stored_plans, tmp_path
):
    queries.url_verdicts(spark, sample_dir).write.parquet(str(tmp_path / "verdicts"))
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", "".join(stored_plans)
    )
    verdicts = spark.read.parquet(str(tmp_path / "verdicts"))
    assert collect_sorted_rows(verdicts, "page_id") == collect_sorted_rows(
        queries.read_corpus_table(spark, sample_dir, "pages"), "page_id"
    )
    assert set(collect_sorted_rows(verdicts.where("rule is null"), "verdict")) == {
        ("allow",),
        ("block",),
    }
