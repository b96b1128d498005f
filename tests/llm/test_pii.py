"""PII detection and redaction tests. All addresses, numbers and credentials are synthetic."""

import random
import re

from tagtide.llm.pii import detect_pii, redact
from tests.llm.corpus import EDGE_CASE_TEXTS, make_docs_df, with_conflicting_columns


def extract_digits(match):
    return [int(char) for char in match if char.isdigit()]


def is_card(match):
    luhn_sum = sum(
        sum(divmod(digit << i % 2, 10))
        for i, digit in enumerate(reversed(extract_digits(match)))
    )
    return 13 <= len(extract_digits(match)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RECOGNIZERS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def collect_pii_matches(spark, *texts):
    rows = detect_pii(make_docs_df(spark, enumerate(texts))).orderBy("doc_id").collect()
    return [
        [(span.kind, row.text[span.start : span.end], span.score) for span in row.spans]
        for row in rows
    ]


def test_common_pii_types_match_reference_recognizers(spark):
    rng = random.Random(1)
    fragments = [
        *"..@@+- \n()_😀a7",
        "b.c",
        "256",
        "0001",
        "1.2.3.4",
        "4111 1111 1111 1111",
        "+49 30 1234567",
        "order",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)
    ] + EDGE_CASE_TEXTS
    for row in detect_pii(make_docs_df(spark, enumerate(texts))).collect():
        for kind, (pattern, is_valid) in REFERENCE_RECOGNIZERS.items():
            expected = [
                match.span()
                for match in re.finditer(pattern, row.text or "")
                if is_valid(match[0])
            ]
            assert [
                (span.start, span.end) for span in row.spans if span.kind == kind
            ] == expected, row.text


def test_validates_checksums_and_adjusts_scores_for_context_words(spark):
    cases = {
        "pay DE89 3704 0044 0532 0130 00 now": [
            ("iban", "DE89 3704 0044 0532 0130 00", 0.85)
        ],
        "pay DE88 3704 0044 0532 0130 00 now": [],
        "4111111111111112": [],
        "4111111111111111": [("card", "4111111111111111", 0.8)],
        "Visa 4111111111111111": [("card", "4111111111111111", 1.0)],
        "invoice 4111111111111111": [("card", "4111111111111111", 0.55)],
        "see 123-45-6789": [],
        "SSN: 123-45-6789": [("ssn", "123-45-6789", 0.65)],
        "SSN: 000-45-6789": [],
        "030 1234 5678 (mobile)": [("local_phone", "030 1234 5678", 0.55)],
        "at 2001:db8::8a2e:370:7334.": [("ipv6", "2001:db8::8a2e:370:7334", 0.6)],
        f"api_key={'a1' * 16}": [("credential", "a1" * 16, 0.55)],
        f"commit {'a1' * 16}": [],
        "4111111111111111 5500005555555559": [
            ("embedded_card", "4111111111111111", 0.6),
            ("embedded_card", "5500005555555559", 0.6),
        ],
    }
    assert collect_pii_matches(spark, *cases) == list(cases.values())


def test_handles_long_character_runs_and_many_matches(spark):
    texts = [
        "7" * 300_000,
        "a" * 300_000 + " @",
        "1 " * 100_000,
        "x@" + "y." * 100_000 + "z",
        "é a@b.c " * 30_000,
    ]
    assert [len(spans) for spans in collect_pii_matches(spark, *texts)] == [
        0,
        0,
        0,
        1,
        30_000,
    ]


def test_redaction_masks_overlapping_spans_once_and_preserves_other_text(spark):
    cases = {
        "😀 ann@example.org,\n10.0.0.1!": "😀 [EMAIL],\n[IP]!",
        "root@10.0.0.1 end": "[EMAIL] end",
        "a@b.co_x@y.zz": "[EMAIL][EMAIL]",
        "version 2.0  of 1999": "version 2.0  of 1999",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    assert [
        row.text
        for row in redact(make_docs_df(spark, enumerate(cases)))
        .orderBy("doc_id")
        .collect()
    ] == [*cases.values()]


def test_handles_edge_cases_column_conflicts_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        make_docs_df(spark, [(None, "a@b.c"), (1, "a@b.c"), (1, "a@b.c")]),
        "spans kind start x",
    )
    rows = detect_pii(docs_df).collect()
    assert [(len(row.spans), row.kind, row.start) for row in rows] == [
        (1, "mine", "mine")
    ] * 3
    assert detect_pii(make_docs_df(spark, [])).count() == 0
