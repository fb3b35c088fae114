import random

import pytest

from feedgauge.llm.pii import find_pii, passes_luhn, passes_mod97
from tests.llm import plain
from tests.llm.corpus import make_docs_df

# All numbers and addresses are synthetic or well-known examples from the relevant standards.
CARD = "4111 1111 1111 1111"
ACCOUNT = "GB82 WEST 1234 5698 7654 32"
REDACTIONS = {
    f"😀 pay {CARD} now": "😀 pay [CARD] now",
    "pay 4111 1111 1111 1112 now": "pay 4111 1111 1111 1112 now",
    f"to {ACCOUNT} or BE68 5390 0754 7034 EUR": "to [IBAN] or [IBAN] EUR",
    "to GB82WEST1234569876543X": "to GB82WEST1234569876543X",
    "ann@mail.example.org, 10.0.0.255, 10.0.0.256": "[EMAIL], [IP], 10.0.0.256",
    "SSN 078-05-1120": "SSN [SSN]",
    "part 078-05-1120": "part 078-05-1120",
    "call (212) 555-0123": "call [LOCAL_PHONE]",
    "call +1 (212) 555-0123": "call [PHONE]",
    "call about order 212-555-0123": "call about order 212-555-0123",
    "10.0.0.1@example.org": "[EMAIL]",
    "9" * 300_000
    + " "
    + "a" * 300_000
    + "@ +"
    + "1." * 9: "9" * 300_000
    + " "
    + "a" * 300_000
    + "@ +[IP].[IP].1.",
    None: "",
}


def scan_for_pii(spark, texts, **options):
    return (
        find_pii(make_docs_df(spark, list(enumerate(texts))), **options)
        .orderBy("doc_id")
        .collect()
    )


def test_redacts_only_validated_spans(spark):
    assert [row.redacted for row in scan_for_pii(spark, REDACTIONS)] == list(
        REDACTIONS.values()
    )


def test_context_words_adjust_score_and_min_score_filters_spans(spark):
    texts = ["é server 10.1.2.3", "é 10.1.2.3", "version 10.1.2.3"]
    expected = [[("ip", 9, 17, 1.0)], [("ip", 2, 10, 0.7)], [("ip", 8, 16, 0.5)]]
    assert [row.spans for row in scan_for_pii(spark, texts)] == expected
    assert [len(row.spans) for row in scan_for_pii(spark, texts, min_score=0.7)] == [
        1,
        1,
        0,
    ]


def test_spans_match_reference_patterns_on_random_strings(spark):
    parts = [
        "a",
        "@",
        ".",
        "-",
        " ",
        "+",
        "(",
        "0",
        "1",
        "25",
        "256",
        "é",
        "x.y",
        "1.2.",
        "0000000",
        "4242",
    ]
    texts = ["".join(random.Random(seed).choices(parts, k=30)) for seed in range(3000)]
    serialized_spans = (
        ",".join(
            f"{kind}:{start}:{end}"
            for kind, start, end, _ in row.spans
            if kind in plain.PII_RULES
        )
        for row in scan_for_pii(spark, texts)
    )
    assert list(map(plain.sha256, serialized_spans)) == [
        row[-1] for row in plain.personal_data(enumerate(texts))
    ]


@pytest.mark.parametrize(
    "check, valid",
    [(passes_luhn, "79927398713"), (passes_mod97, "DE89370400440532013000")],
)
def test_checksum_detects_all_single_digit_errors(check, valid):
    digit_positions = (i for i, character in enumerate(valid) if character.isdigit())
    variants = {
        valid[:i] + digit + valid[i + 1 :]
        for i in digit_positions
        for digit in "0123456789"
    }
    assert set(filter(check, variants)) == {valid}
