import random
import re
from collections import Counter
from dataclasses import replace

from almoner.llm.secret_scan import BASE_RULES, RULES, ScanLedger, scan_secrets
from tests.llm.corpus import documents, edge_case_rows, sha256

# All credentials in this file are fake test data.
FRAGMENTS = [
    *(
        "password",
        "PassWD",
        "secret",
        "Token",
        "api_key",
        "APIKEY",
        "toKen",
        " = ",
        ":",
        "='",
        '":"',
        " ",
        "\n",
    ),
    *(
        "abc",
        "hunter2!",
        "AKIA",
        "ABCDEFGH",
        "0123456789ab",
        "deadbeef",
        "é",
        "\U0001f600",
    ),
]
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def find_secrets_reference(text):
    rules = [
        ("assign", ASSIGNMENT_PATTERN, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def findings(result):
    return Counter(
        (row.doc_id, tuple(map(tuple, row.findings))) for row in result.collect()
    )


def test_findings_match_reference_search_with_code_point_offsets(shuffling):
    rng = random.Random(3)
    rows = [(i, "".join(rng.choices(FRAGMENTS, k=400))) for i in range(60)]
    rows += [(60, "token=abcdef " * 5000), (61, "AKIA" + "A" * 15 + " AKIA" + "B" * 16)]
    rows += [(62, "f" * 24)] * 5 + edge_case_rows()
    result = scan_secrets(documents(shuffling, rows), rules=BASE_RULES)
    assert findings(result) == Counter(
        (row[0], find_secrets_reference(row[1])) for row in rows
    )
    assert all(
        row.blob == sha256(row.text or "") and row.size == "clash"
        for row in result.collect()
    )


def test_additional_rules_detect_private_keys_jwts_and_url_credentials(spark):
    key = "-----BEGIN RSA PRIVATE KEY-----\nTWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    rows = [
        (1, f"x {key} y"),
        (2, "eyJtYWRlIjoi.eyJ1cCI6MX0x.bm90cmVhbA"),
        (3, "db://user:madeup@host, db://host:80/"),
    ]
    expected = [
        (1, (("private_key", 2, 2 + len(key)),)),
        (2, (("web_token", 0, 36),)),
        (3, (("url_login", 2, 17),)),
    ]
    assert findings(scan_secrets(documents(spark, rows))) == Counter(expected)


def test_detects_tokens_by_prefix_or_header_and_ignores_placeholders(spark):
    rows = [
        (1, f"use ghp_{'x' * 36}."),
        (2, f"Authorization: Bearer {'y' * 12}"),
        (3, f"ghp_short Authorization: Bearer <token> task_live_{'z' * 30}"),
    ]
    expected = [
        (1, (("service_token", 4, 44),)),
        (2, (("auth_header", 0, 34),)),
        (3, ()),
    ]
    assert findings(scan_secrets(documents(spark, rows))) == Counter(expected)


def test_incremental_scan_skips_known_blob_rule_pairs_and_reports_findings_for_all_documents(
    spark, tmp_path
):
    old_rows = [(1, "token=abcdefg"), (2, "token=abcdefg"), (3, "clean")]
    new_rows = [(4, "token=abcdefg"), (5, "secret: abcdefgh")]
    ledger = ScanLedger(spark, str(tmp_path))
    all_docs = documents(spark, old_rows + new_rows)
    assert ledger.update(documents(spark, old_rows)).count() == 2
    assert [len(row.rule_versions) for row in ledger.update(all_docs).collect()] == [
        len(RULES)
    ]
    assert ledger.update(all_docs).isEmpty()

    stricter_rules = (replace(RULES[0], min_length=8), *RULES[1:])
    assert [
        row.rule_versions for row in ledger.update(all_docs, stricter_rules).collect()
    ] == [[stricter_rules[0].version]] * 3
    assert {
        doc_id
        for doc_id, spans in findings(
            scan_secrets(all_docs, str(tmp_path), stricter_rules)
        )
        if spans
    } == {5}
    assert {
        doc_id
        for doc_id, spans in findings(scan_secrets(all_docs, str(tmp_path)))
        if spans
    } == {1, 2, 4, 5}


def test_ledger_ignores_incomplete_runs(spark, tmp_path):
    (tmp_path / "scans" / "run-stopped").mkdir(parents=True)
    (tmp_path / "scans" / "run-stopped" / "part-0.parquet").write_text("cut short")
    assert ScanLedger(spark, str(tmp_path)).scans() is None
