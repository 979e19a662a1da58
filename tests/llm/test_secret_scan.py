# All credentials in this file are synthetic test data.
import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airtally.llm import queries
from airtally.llm.secret_scan import find_secrets, scan_secrets
from tests.llm.support import DOCS_SCHEMA, create_docs_df, with_conflicting_columns
from tests.support.compare import collect_sorted_rows

SECRET_VALUE = "Zq7!vB2#xL9w"
TEXT_FRAGMENTS = [
    "token",
    "Token=",
    "ſecret",
    "ApiKey",
    " ",
    ":",
    "'",
    "AKIA",
    "12345678",
    "abcdef" * 3,
]
ASSIGNMENT_PATTERN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def reference_secret_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        ("assign", *match.span())
        for match in ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= 8
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def literals(text: str) -> list[str]:
    return [
        text[secret.start : secret.end]
        for secret in find_secrets(text)
        if secret.kind == "literal"
    ]


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS)))
def test_pattern_based_secrets_match_reference_spans(fragments):
    text = "".join(fragments)
    assert [
        secret[:3] for secret in find_secrets(text) if secret.kind != "literal"
    ] == reference_secret_spans(text)


def test_too_short_value_still_consumes_matched_text():
    assert [
        secret
        for secret in find_secrets("token=secret: abcdefgh")
        if secret.kind == "assign"
    ] == []


@pytest.mark.parametrize(
    "template",
    [
        'db_password: str = "%s"',
        "const clientSecret = `%s`;",
        'pwd := "%s"',
        "$config['auth_token'] = '%s';",
        "'passphrase' => '%s',",
        '{"user": "ann", "privateKey": "%s"}',
        "export AWS_SECRET_ACCESS_KEY=%s",
        "run --db-pass=%s --verbose",
        "database:\n  credentials: %s\n",
        "- name: DB_PASSWORD\n  value: %s",
        '<add key="ApiKey" value="%s"/>',
        "<password>%s</password>",
        'link = "Server=db;Pwd=%s;Timeout=30"',
        "It's Ann's, so don't tell: signing_key = r'''%s'''",
        'a = b = password = "%s"',
        "define('DB_PASSWORD', '%s');",
        'client = connect(os.getenv("API_KEY", "%s"))',
        "DATABASE=postgres://ann:%s@db.example.org/app",
    ],
)
def test_detects_secret_literal_in_each_syntax(template):
    assert literals(template % SECRET_VALUE) == [SECRET_VALUE]


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            f'a = "{SECRET_VALUE}"\nb = a\nc = "unrelated-9Xk2#pQ"\nlogin(password=b)',
            [SECRET_VALUE],
        ),
        ('x = "Zq7!vB"; y = "2#xL9w"; apiKey = x + y', ["Zq7!vB", "2#xL9w"]),
        ("HEAD=Zq7!vB\nTAIL=2#xL9w\nSECRET=${HEAD}${TAIL}", ["Zq7!vB", "2#xL9w"]),
        (
            f'v = "{SECRET_VALUE}"\nauthorization = f"Bearer {{v}}"',
            [SECRET_VALUE, "Bearer "],
        ),
        ('pwd = "Zq7!vB"\npwd += "2#xL9w"', ["Zq7!vB", "2#xL9w"]),
        (
            f'a = "overwritten-9Xk2#pQ"\na = "{SECRET_VALUE}"\nsecret = a\na = "later-9Xk2#pQ"',
            [SECRET_VALUE],
        ),
        ("pwd=WnE3IXZCMiN4TA==", ["WnE3IXZCMiN4TA=="]),
    ],
)
def test_constant_propagation_finds_source_literals(text, expected):
    assert literals(text) == expected


@pytest.mark.parametrize(
    "text",
    [
        f'title = "{SECRET_VALUE}"',
        f'if password == "{SECRET_VALUE}":',
        'password_file = "/etc/app/db-01.conf"',
        'tokenizer = "byte-level-v2-50k"',
        'password = os.environ["DB_PASSWORD_1"]',
        "password = read_secret_v2(path)",
        "password = settings.database_password",
        'api_key = "<your key goes here>"',
        'secret = "${FROM_THE_VAULT_01}"',
        "The secret: uncopyrightable patience.",
    ],
)
def test_ignores_benign_assignments(text):
    assert literals(text) == []


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "a=",
        "a:",
        'a="',
        "a='''x",
        "<a>",
        "x = x + x\n",
        'a="a="+',
        "token ",
        "a=$a",
        "://a:b",
        "('a',",
    ],
)
def test_runs_in_linear_time_on_adversarial_input(unit):
    start_time = time.process_time()
    find_secrets('x = "seed"\n' + unit * 30_000)
    assert time.process_time() - start_time < 3


def test_handles_edge_case_rows(spark):
    filler = "😀 word " * 400_000
    rows = [
        (1, None),
        (2, ""),
        (None, f"{filler}pwd='{SECRET_VALUE}'"),
        *[(3, f'token = "{"5f" * 20}" ok')] * 2,
    ]
    scanned = scan_secrets(
        with_conflicting_columns(spark.createDataFrame(rows, DOCS_SCHEMA), "Secrets")
    )
    assert collect_sorted_rows(
        scanned, "doc_id", "secrets.kind", "secrets.start", "redacted", "row"
    ) == [
        (None, ["literal"], [len(filler) + 5], f"{filler}pwd='[SECRET]'", "my row"),
        (1, [], [], "", "my row"),
        (2, [], [], "", "my row"),
        *[(3, ["assign", "hex", "literal"], [0, 9, 9], '[SECRET]" ok', "my row")] * 2,
    ]
    assert scan_secrets(create_docs_df(spark, [])).collect() == []


def test_query_reports_reference_spans_for_every_document(spark, sample_dir):
    texts = dict(
        collect_sorted_rows(
            queries.read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    report = queries.secret_spans(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in report) == sorted(texts)
    for row in report:
        spans = reference_secret_spans(texts[row.doc_id])
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(","))
    assert any("literal" in row.spans for row in report)
