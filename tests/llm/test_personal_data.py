"""The parsers against plain regular expressions, on texts made up of pieces that look like
personal data; none of it is real."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm.personal_data import find_personal_data, mask_personal_data, personal_data, personal_data_report
from tests.llm.rows import ODD_TEXTS, documents

PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def luhn(digits):
    values = [int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))]
    return sum(values) % 10 == 0


def valid(kind, text):
    digits = re.sub(r"[^0-9]", "", text)
    return (True, all(int(p) <= 255 for p in text.split(".")) if kind == 1 else True, 14 <= len(digits) <= 19 and luhn(digits), 10 <= len(digits) <= 15)[kind]


def by_patterns(text):
    found = [(m.start(), m.end(), k) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text) if valid(k, m[0])]
    return sorted(found, key=lambda s: (s[0], s[2]))


PIECES = st.sampled_from(["a", "b.c", "@", "@x.yz", "x@y", ".", "..", "+", "+49 ", "(0)", "-", " ", "1", "12", "255", "256", "4111111111111111", "4111 1111 1111 1111", "10.0.0.1", "1.2.3.4.5", "é", "٣", "\n", "0" * 9, "http://", "IBAN "])


@settings(max_examples=1500, deadline=None)
@given(st.lists(PIECES, max_size=14).map("".join))
def test_base_kinds_equal_the_patterns(text):
    assert [s for s in find_personal_data(text) if s[2] < 4] == by_patterns(text)


def test_long_runs_take_linear_time():
    for text in ("1" * 300_000, "1." * 150_000, "a" * 300_000 + "@", "+1" * 150_000, "@" * 300_000):
        assert find_personal_data(text) is not None


def test_links_and_accounts():
    text = "see https://example.com/user/jo. Account number: DE89 3704 0044 0532 0130 00 ok"
    assert mask_personal_data(text) == "see [link]. Account number: [account] ok"


def test_accounts_are_validated_and_end_in_time():
    """The international numbers are the published specimens."""
    for number in ("DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947", "12-345-678", "123456"):
        for after in ("", " BIC COBADEFFXXX", ", 12", "\n1"):
            text = f"IBAN {number}{after}"
            assert [text[s:e] for s, e, k in find_personal_data(text) if k == 5] == [number]
    for number in ("DE88370400440532013000", "DE00000000000000000000", "DE8937040044053201300", "DE893704004405320130001", "ZZ89370400440532013000", "12345", "0000000", "1234567x", "1" + "23" * 9):
        assert not [s for s in find_personal_data(f"IBAN {number}") if s[2] == 5]


def test_report_over_odd_rows(spark):
    texts = [*ODD_TEXTS, "é a@b.co é", "é a@b.co é"]
    rows = {r["doc_id"]: r for r in personal_data_report(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    assert rows[0]["spans"] == "" and rows[0]["n_email"] == 0
    assert rows[9]["spans"] == "email:2:8" and rows[9]["n_email"] == 1
    assert personal_data(documents(spark, [])).count() == 0
