"""All credentials in this file are fake test data."""

import hashlib
import random
import re

from beatbook.llm.queries import secret_findings
from beatbook.llm.secret_scan import find_secrets, redact_secrets
from tests.compare import assert_rows_equal, to_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, add_conflicting_columns
from tests.plans import assert_scalable, plan_of, recorded_writes

_FAKE_ACCESS_KEY = "AKIA" + "TEST" * 4
_FAKE_OPAQUE_TOKEN = "madeUpForTest/0123456789xyz"
_FAKE_HEX_TOKEN = "0123456789abcdef" * 2
_BASELINE_RULES = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}


def _find_baseline_spans(text):
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, min_length)) in enumerate(
            _BASELINE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def _generate_fuzz_texts():
    rng = random.Random(1)
    fragments = [
        "token",
        "API_KEY",
        "paſſword",
        "Secret=",
        " = ",
        ":",
        '"',
        " ",
        "é😀",
        "\n",
        "\n\n",
    ]
    fragments += [
        "abc",
        "user=x",
        "AKIA",
        "ZZ12ZZ12",
        "0123456789ab",
        _FAKE_OPAQUE_TOKEN,
        "db://u:p@h",
        _FAKE_ACCESS_KEY,
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(400)]


def test_baseline_findings_match_brute_force(spark, strained, tmp_path):
    long_text = f"é user=x token={_FAKE_HEX_TOKEN} {'filler ' * 20}" * 3000
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *_generate_fuzz_texts(), long_text]),
        *[(None, _FAKE_HEX_TOKEN)] * 300,
        (7, _FAKE_ACCESS_KEY),
    ]
    add_conflicting_columns(documents(spark, rows), "spans").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    with recorded_writes() as writes:
        report_df = secret_findings(spark, str(tmp_path))
    expected = []
    for doc_id, text in rows:
        spans = _find_baseline_spans(text)
        counts = [
            sum(span.startswith(kind) for span in spans) for kind in _BASELINE_RULES
        ]
        expected.append(
            (doc_id, *counts, hashlib.sha256(",".join(spans).encode()).hexdigest())
        )
    actual = report_df.toArrow()
    assert_rows_equal(actual.drop_columns("spans"), expected)
    for *_, checksum, spans in to_sorted_rows(actual):
        baseline_spans = ",".join(
            span for span in spans.split(",") if span.split(":")[0] in _BASELINE_RULES
        )
        assert hashlib.sha256(baseline_spans.encode()).hexdigest() == checksum
    assert_scalable(report_df, *writes)
    assert not any(
        re.search("Python|Arrow|Pandas", plan_of(df)) for df in (report_df, *writes)
    )


def test_weak_matches_are_reported_only_with_complementary_matches(spark):
    cases = {
        _FAKE_OPAQUE_TOKEN: [],
        "user: ann at https://example.org": [],
        f"https://example.org {_FAKE_OPAQUE_TOKEN}": [],
        "pin=1234": [],
        f"{_FAKE_ACCESS_KEY}\n{_FAKE_OPAQUE_TOKEN}": [
            ("access", _FAKE_ACCESS_KEY),
            ("opaque", _FAKE_OPAQUE_TOKEN),
        ],
        f"{_FAKE_ACCESS_KEY}\n \n{_FAKE_OPAQUE_TOKEN}": [("access", _FAKE_ACCESS_KEY)],
        f"{_FAKE_ACCESS_KEY}\n[other]\n{_FAKE_OPAQUE_TOKEN}": [
            ("access", _FAKE_ACCESS_KEY)
        ],
        f"{_FAKE_ACCESS_KEY}{' ' * 200}{_FAKE_OPAQUE_TOKEN}": [
            ("access", _FAKE_ACCESS_KEY),
            ("opaque", _FAKE_OPAQUE_TOKEN),
        ],
        f"{_FAKE_ACCESS_KEY}{' ' * 201}{_FAKE_OPAQUE_TOKEN}": [
            ("access", _FAKE_ACCESS_KEY)
        ],
        f"😀 host=db.test user=ann {_FAKE_OPAQUE_TOKEN}": [
            ("endpoint", "db.test"),
            ("login", "ann"),
            ("opaque", _FAKE_OPAQUE_TOKEN),
        ],
        "pg://ann:pw1@db.test:5432/x": [
            ("login", "ann"),
            ("passphrase", "pw1"),
            ("endpoint", "db.test:5432"),
        ],
        "login: a@b.test password=abcdef": [
            ("login", "a@b.test"),
            ("assign", "password=abcdef"),
        ],
        f"see https://example.org, commit {_FAKE_HEX_TOKEN}": [
            ("hex", _FAKE_HEX_TOKEN)
        ],
    }
    docs_df = add_conflicting_columns(
        documents(spark, [(1, text) for text in cases]), "findings"
    )
    actual = {
        text: [
            (finding.kind, text[finding.start : finding.end]) for finding in findings
        ]
        for text, findings in find_secrets(docs_df).select("text", "findings").collect()
    }
    assert actual == cases


def test_redaction_replaces_exactly_the_detected_spans(spark):
    docs_df = add_conflicting_columns(
        documents(
            spark,
            list(
                enumerate(
                    [
                        *EDGE_CASE_TEXTS,
                        *_generate_fuzz_texts(),
                        _FAKE_HEX_TOKEN,
                        _FAKE_HEX_TOKEN,
                    ]
                )
            ),
        )
    )
    expected = []
    for doc_id, text, findings in (
        find_secrets(docs_df).select("doc_id", "text", "findings").collect()
    ):
        secret_offsets = {
            i for finding in findings for i in range(finding.start, finding.end)
        }
        masked = text and "".join(
            "█" if i in secret_offsets else text[i] for i in range(len(text))
        )
        expected.append((doc_id, masked and re.sub("█+", "[REDACTED]", masked), "mine"))
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    assert_rows_equal(redacted_df.select("doc_id", "text", "digest"), expected)


def test_empty_input_returns_no_findings(spark):
    assert find_secrets(documents(spark, [])).isEmpty()
