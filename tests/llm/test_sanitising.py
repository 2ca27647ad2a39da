import math
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from almoner.llm.identifiers import find_identifiers
from almoner.llm.sanitising import PrivacyPolicy, disclosure_risks, sanitise
from tests.llm.corpus import row_multiset, documents, edge_case_rows

# All addresses, numbers and diagnoses in this file are fake test data.
FRAGMENTS = [*"a_@.- +(01é٣", "b.c", "25", "1.2.", "256", "4111 1111", "11111111"]


def find_identifiers_reference(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(digits):
        return (
            sum(digits[-1::-2])
            + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        ) % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=10, max_size=60).map("".join))
def test_identifiers_match_reference_search(text):
    assert [span[:3] for span in find_identifiers(text)] == find_identifiers_reference(
        text
    )


def test_long_character_runs_do_not_cause_excessive_backtracking():
    assert (
        find_identifiers(
            "a" * 500_000 + " @ " + "9" * 500_000 + " " + "7" * 5000 + ".1.1.1"
        )
        == []
    )


def test_redacts_identifiers_and_preserves_edge_case_rows(spark):
    text = "\U0001f600 a@example.org, 10.0.0.256, 10.0.0.1; 4111-1111-1111-1111 or +1 (555) 010-0000 x 1.2.3.4@a.test"
    redacted = "\U0001f600 [EMAIL], 10.0.0.256, [IP]; [CARD] or [PHONE] x [EMAIL]"
    result = sanitise(documents(spark, [*[(1, text)] * 4, *edge_case_rows()]))
    expected = [(1, redacted)] * 4 + [
        (row[0], row[1] or "") for row in edge_case_rows()
    ]
    assert row_multiset(result, "doc_id", "sanitised_text") == Counter(expected)


ROWS = [
    *[
        (i, f"the patient{i} has Gout and takes colchicine in ward 4711")
        for i in range(4)
    ],
    (4, "the colchicine was sent to 4711"),
    *[(i, f"the patient{i} has and takes a drug in ward 47{i}") for i in range(20, 50)],
    *[(i, f"the keeper{i} Zelda, zz@example.org") for i in range(50, 53)],
    *[(i, "the colchicine was sent to 4711") for i in range(60, 70)],
]
BROADER_TERMS = {"colchicine": "alkaloid", "alkaloid": "drug"}
POLICY = PrivacyPolicy(
    max_disclosure=0.8, protected_terms={"gout"}, broader_terms=BROADER_TERMS
)


def test_disclosure_risk_is_pmi_divided_by_entity_information_content(spark):
    result = disclosure_risks(documents(spark, ROWS), POLICY).collect()
    risks = {(row.entity, row.term): row.disclosure for row in result}
    assert risks["protected:gout", "colchicine"] == pytest.approx(
        math.log((4 / 5) / (4 / 38)) / -math.log(4 / 38)
    )
    assert risks["protected:gout", "the"] == pytest.approx(0)
    assert risks["email:zz@example.org", "zelda"] == 1
    assert ("protected:gout", "patient1") not in risks


def test_risky_terms_are_generalized_to_the_nearest_safe_term_or_redacted(shuffling):
    texts = dict(
        sanitise(documents(shuffling, ROWS), POLICY)
        .select("doc_id", "sanitised_text")
        .collect()
    )
    assert texts[0] == "the patient0 has [REDACTED] and takes drug in ward 47##"
    assert texts[4] == texts[60] == "the drug was sent to 47##"
    assert texts[50] == "the keeper50 [REDACTED], [EMAIL]"
    assert all(texts[doc_id] == text for doc_id, text in ROWS if 20 <= doc_id < 50)


def test_single_document_can_trigger_redaction_within_the_context_window(spark):
    rows = [
        (1, "Unheard of: write to Quuxley at q@example.org"),
        (2, "write to us at home"),
    ]
    result = sanitise(documents(spark, rows), PrivacyPolicy(min_texts=1, reach=3))
    assert row_multiset(result, "sanitised_text") == {
        ("Unheard of: write to [REDACTED] at [EMAIL]",): 1,
        (rows[1][1],): 1,
    }


def test_cooccurrence_is_document_wide_for_entities_in_multiple_distinct_texts(
    shuffling,
):
    filler = "and so on " * 10
    rows = [
        *[(1, f"Quuxley {filler}Zorbin q@example.org")] * 2,
        (2, f"q@example.org {filler}Zorbin Quuxley"),
        *[(3, f"Farley {filler}Nearly n@example.org and n@example.org")] * 2,
        *[(i, f"{filler}note{i}") for i in range(10, 20)],
    ]
    docs = documents(shuffling, rows)
    policy = PrivacyPolicy(min_texts=1, reach=8)
    risks = {
        row.term: (row.with_both, row.disclosure)
        for row in disclosure_risks(docs, policy).collect()
    }
    assert risks["zorbin"] == risks["quuxley"] == (2, 1)
    assert risks["nearly"] == (1, 1)
    assert dict(
        sanitise(docs, policy).select("doc_id", "sanitised_text").collect()
    ) == dict(rows) | {
        1: f"[REDACTED] {filler}[REDACTED] [EMAIL]",
        2: f"[EMAIL] {filler}[REDACTED] [REDACTED]",
        3: f"Farley {filler}[REDACTED] [EMAIL] and [EMAIL]",
    }
