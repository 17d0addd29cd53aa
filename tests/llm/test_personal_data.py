"""Spans of personal data; all addresses and numbers here are made up for the test."""

import re

import pytest

from ludex.llm.personal_data import find_personal_data, luhn, mod_97, redact, redact_personal_data, spans

TEXTS = [
    "mail é.bo-s+t.42@mail8.example.com. or a@b@c.de", "at 42.144.35.254 and 1.2.3.4.5.6.7.8 or 256.1.1.1, 1.2.3",
    "4041894974608795 4041 8949 7460 8795 4041894974608796 0", "+1 (755) 555-9729 and +1 2, +12345678901234567", "@@ +++ 1 . 2", "x" * 200_000 + "@", "1" * 100_000,
]


def brute_force(text):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    for kind, pattern in patterns.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in m[0].split(".")),
                "card": lambda: 13 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 9 <= len(digits) <= 15}[kind]():
                yield kind, m.start(), m.end()


@pytest.mark.parametrize("text", TEXTS[:5])
def test_main_kinds_equal_plain_patterns(text):
    assert [s[:3] for s in spans(text) if s[0] in ("email", "ip", "card", "phone")] == list(brute_force(text))


def test_long_runs_take_linear_time():
    assert [spans(t) for t in TEXTS[5:]] == [[], []]


def test_checksums_and_context():
    assert luhn("4041894974608795") and not luhn("4041894974608796")
    assert mod_97("GB82WEST12345698765432") and not mod_97("GB83WEST12345698765432")
    assert [s[0] for s in spans("IBAN GB82 WEST 1234 5698 7654 32 here")] == ["iban"]
    assert spans("call 555-123-4567 now") and not spans("part 555-123-4567 now")


@pytest.mark.parametrize("number", ["AT61 1904 3002 3457 3201", "AT611904300234573201", "ES91 2100 0418 4502 0005 1332", "GB82 WEST 1234 5698 7654 32"])
@pytest.mark.parametrize("after", ["", " BIC BKAUATWW", " EUR 300", " BANK ABCD, BIC"])
def test_account_numbers_end_before_the_next_word(number, after):
    text = f"IBAN {number}{after}"
    assert [s[:3] for s in spans(text) if s[0] == "iban"] == [("iban", 5, 5 + len(number))]


def test_rows_keep_their_columns(spark):
    rows = spark.createDataFrame([(1, "a@b.de, 1.2.3.4", "x", 3), (2, None, None, None), (3, "", "y", 1)], "doc_id int, text string, spans string, kind int")
    found = {r.doc_id: [s.kind for s in r.spans] for r in find_personal_data(rows).collect()}
    assert found == {1: ["email", "ip"], 2: [], 3: []}
    assert sorted(map(tuple, redact_personal_data(rows).collect())) == [(1, "[email], [ip]", "x", 3), (2, None, None, None), (3, "", "y", 1)]
    assert redact("abcdef", [("a", 0, 4, 1.0), ("b", 2, 5, 1.0)]) == "[a]f"
