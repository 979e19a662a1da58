# All names, addresses and numbers in this file are synthetic test data.
import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from airtally.llm import queries
from airtally.llm.pii import (
    DETECTORS,
    Detector,
    Policy,
    find_entities,
    find_revealing_terms,
    sanitize,
)
from airtally.llm.spans import format_spans
from tests.llm.support import (
    DOCS_SCHEMA,
    create_docs_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value: str) -> bool:
    return (
        sum(
            sum(divmod(digit << index % 2, 10))
            for index, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = (
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    (
        "ip",
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    (
        "card",
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    (
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
)


def plain_listing(text: str) -> str:
    return ",".join(
        f"{kind}:{match.start()}:{match.end()}"
        for kind, pattern, is_valid in REFERENCE_DETECTORS
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )


def reference_term_spans(texts: dict[int, str]) -> dict[int, list[str]]:
    """Return revealing-term spans per document, using corpus-wide term and entity co-occurrence counts."""
    word_pattern = re.compile(r"[^\W_]+")
    term_counts = Counter(
        term.lower() for text in texts.values() for term in word_pattern.findall(text)
    )
    cooccurrences = Counter()
    context_sizes = Counter()
    masked_texts = {}
    for doc_id, text in texts.items():
        spans = [
            (kind, int(a), int(b))
            for kind, a, b in re.findall(r"(\w+):(\d+):(\d+)", plain_listing(text))
        ]
        masked = text
        for _, start, end in spans:
            masked = masked[:start] + "\0" * (end - start) + masked[end:]
        masked_texts[doc_id] = masked
        for kind, start, end in spans:
            left_context = masked[:start].split("\0")[-1]
            right_context = masked[end:].split("\0")[0]
            for term in (
                word_pattern.findall(left_context)[-10:]
                + word_pattern.findall(right_context)[:10]
            ):
                cooccurrences[(kind, text[start:end].lower()), term.lower()] += 1
                context_sizes[kind, text[start:end].lower()] += 1
    revealing_terms = set()
    total_words = term_counts.total()
    for (entity, term), count in cooccurrences.items():
        prior = context_sizes[entity] / total_words
        posterior = (min(count, term_counts[term]) + prior) / (term_counts[term] + 1)
        if math.log(posterior / prior) / -math.log(prior) >= 0.9:
            revealing_terms.add(term)
    return {
        doc_id: [
            f"term:{match.start()}:{match.end()}"
            for match in word_pattern.finditer(text)
            if match[0].lower() in revealing_terms
        ]
        for doc_id, text in masked_texts.items()
    }


def make_rare_term_corpus() -> list[str]:
    """Build a corpus where two rare terms co-occur with one email; only the first shares a prefix with common words."""
    entity_texts = [
        f"the Marlinspike and Xylander {letter} at ann@example.org and the end"
        for letter in "abcdefghi"
    ]
    background_texts = [
        f"the market and many a man at the end {' '.join(generate_words(seed, 20))}"
        for seed in range(60)
    ]
    return [
        *entity_texts,
        "Xylander alone",
        "once Quillfeather bob@example.org",
        "once Quillfeather bob@example.org",
        *background_texts,
    ]


def test_entities_match_reference_detectors(spark):
    fragments = [
        "a",
        "@",
        "@b.c",
        ".",
        "+",
        "-",
        " ",
        "_",
        "(",
        "😀",
        "\n",
        "1.2",
        "0255",
        "256",
        "+1 23",
        "4242 4242",
    ]
    rng = random.Random(5)
    texts = [
        "".join(rng.choices(fragments, k=rng.choice([8, 40, 4000]))) for _ in range(300)
    ]
    expected = list(enumerate(map(plain_listing, texts)))
    assert all(
        any(kind in spans for _, spans in expected)
        for kind, _, _ in REFERENCE_DETECTORS
    )
    assert (
        collect_sorted_rows(
            create_docs_df(spark, texts).select(
                "doc_id", format_spans(find_entities(col("text")))
            )
        )
        == expected
    )


def test_disclosure_is_mutual_information_over_information_content(spark):
    docs = create_docs_df(spark, make_rare_term_corpus())
    terms = find_revealing_terms(
        docs, docs.withColumn("pii", find_entities(col("text"))), Policy()
    )
    total_words = sum(len(re.findall(r"\w+", text)) for text in make_rare_term_corpus())

    def compute_disclosure(
        cooccurrences: int, term_count: int, context_size: int
    ) -> float:
        prior = context_size / total_words
        return math.log((cooccurrences + prior) / (term_count + 1) / prior) / -math.log(
            prior
        )

    assert collect_sorted_rows(terms) == [
        ("marlinspike", pytest.approx(compute_disclosure(9, 9, 81)), "ma*"),
        ("once", pytest.approx(compute_disclosure(2, 2, 4)), "[REMOVED]"),
        ("quillfeather", pytest.approx(compute_disclosure(2, 2, 4)), "[REMOVED]"),
        ("xylander", pytest.approx(compute_disclosure(9, 10, 81)), "[REMOVED]"),
    ]


def test_finds_revealing_terms_for_single_document_entity(spark):
    texts = [
        "the Quillfeather at bob@example.org",
        *(f"at the {' '.join(generate_words(seed, 200))}" for seed in range(50)),
    ]
    result = collect_sorted_rows(
        sanitize(create_docs_df(spark, texts)), "doc_id", "sanitized"
    )
    assert result == list(enumerate(["the [REMOVED] at [EMAIL]", *texts[1:]]))


@pytest.mark.parametrize(
    "everywhere, lone_mention", [(False, "Xylander alone"), (True, "[REMOVED] alone")]
)
def test_revealing_terms_are_generalized_or_removed(spark, everywhere, lone_mention):
    result = collect_sorted_rows(
        sanitize(create_docs_df(spark, make_rare_term_corpus()), everywhere=everywhere),
        "doc_id",
        "sanitized",
        "pii.value",
    )
    assert result[0][1:] == (
        "the ma* and [REMOVED] a at [EMAIL] and the end",
        ["ann@example.org", "Marlinspike", "Xylander"],
    )
    assert [row[1] for row in result[9:]] == [
        lone_mention,
        *["[REMOVED] [REMOVED] [EMAIL]"] * 2,
        *make_rare_term_corpus()[12:],
    ]


def test_query_and_pipeline_find_revealing_terms_in_all_documents(spark, tmp_path):
    docs = create_docs_df(spark, [*make_rare_term_corpus(), "Xylander10.0.0.1"])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spans = dict(
        collect_sorted_rows(
            queries.personal_data_spans(spark, str(tmp_path)), "doc_id", "spans"
        )
    )
    texts = dict(
        collect_sorted_rows(
            corpus_pipeline.sanitize_personal_data(spark, docs, str(tmp_path)),
            "doc_id",
            "text",
        )
    )
    no_entity_doc_id = make_rare_term_corpus().index("Xylander alone")
    adjacent_ip_doc_id = len(make_rare_term_corpus())
    assert (spans[no_entity_doc_id], texts[no_entity_doc_id]) == (
        "term:0:8",
        "[REMOVED] alone",
    )
    assert (spans[adjacent_ip_doc_id], texts[adjacent_ip_doc_id]) == (
        "ip:8:16,term:0:8",
        "[REMOVED][IP]",
    )


def test_handles_edge_case_rows(spark):
    repetitive_text = (
        "x" * 300_000 + " @ " + "1" * 300_000 + " 1.2 +" + " a@b" + ".c" * 100_000
    )
    rows = [
        (None, "1.2.3.4\ufeff😀 +4242 4242@example.org, 4242-4242-4242-4242."),
        (1, None),
        (2, ""),
        *[(3, "Ann Example, +1 (555) 010-0000")] * 2,
        (4, repetitive_text),
        (5, "é 10.0.0.1; " * 20_000),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA), "pii", "term", "row_no"
    )
    result = sanitize(docs, Policy([*DETECTORS, Detector("name", "Ann Example")]))
    assert collect_sorted_rows(result, "doc_id", "sanitized", "term") == [
        (None, "[IP]\ufeff😀 [PHONE], [CARD].", "my term"),
        (1, None, "my term"),
        (2, "", "my term"),
        *[(3, "[NAME], [PHONE]", "my term")] * 2,
        (4, "[REMOVED] @ [REMOVED] 1.2 + [EMAIL]", "my term"),
        (5, "[REMOVED] [IP]; " * 20_000, "my term"),
    ]


def test_handles_empty_input(spark):
    assert sanitize(create_docs_df(spark, [])).collect() == []


def test_query_matches_reference_spans_without_python_udfs(
    spark, sample_dir, stored_plans, tmp_path
):
    texts = dict(
        collect_sorted_rows(
            queries.read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    queries.personal_data_spans(spark, sample_dir).write.parquet(
        str(tmp_path / "report")
    )
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", "".join(stored_plans)
    )
    report = spark.read.parquet(str(tmp_path / "report")).collect()
    assert sorted(row.doc_id for row in report) == sorted(texts)
    term_spans = reference_term_spans(texts)
    assert any(term_spans.values())
    for row in report:
        entity_spans = plain_listing(texts[row.doc_id])
        assert row[1:5] == tuple(
            entity_spans.count(kind) for kind, _, _ in REFERENCE_DETECTORS
        )
        assert row.base_sha256 == hashlib.sha256(entity_spans.encode()).hexdigest()
        assert row.spans == ",".join(
            filter(None, [entity_spans, *term_spans[row.doc_id]])
        )
