"""Personal data against the plain patterns.  All data here is invented."""

import re

from telegrid.llm.personal_data import CERTAIN, confirmed, find_personal_data, luhn, mod97

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    None, "", " \n", "é ann@mail.example.org, bob@x and @b.c@d.e@f.g or a.b@c.d.e@f.g@h.i",
    "hosts 10.0.0.255 and 10.0.0.256, 1.2.3.4.5.6.7.8, 00010.1.1.1, 1.2.3", "cards 4111 1111 1111 1111, 4111-1111-1111-1112 and 4111111111111111 77",
    "+1 (017) 555-7713 +44 20 +1-2 ++4930123456789 +123456789012345678", "IBAN GB82 WEST 1234 5698 7654 32 AND MORE, GB83WEST12345698765432",
    "amex card 378282246310005" + " -" * 30 + " serial 378282246310005", "call 030 1234567" + " -" * 30 + " part 123-45-6789" + " -" * 30 + " ssn 123-45-6789", "٣٣٣.1.1.1 x@é.com 1.1.1.1٣",
    "a" * 200_000 + " " + "1" * 100_000 + "." * 1000 + "+(" * 10_000 + "9 " * 50_000 + "@" * 10_000,
]


def plain(text, kind):
    number = lambda m: re.sub("[^0-9]", "", m[0])
    fits = {"email": lambda m: True, "ip": lambda m: all(len(p) < 9 and int(p) <= 255 for p in m[0].split(".")),
            "card": lambda m: 16 <= len(number(m)) <= 19 and luhn(number(m)), "phone": lambda m: 8 <= len(number(m)) <= 15}[kind]
    return [m.span() for m in re.finditer(PLAIN[kind], text) if fits(m)]


def test_check_digits():
    assert luhn("4111111111111111") and not luhn("4111111111111112") and luhn("79927398713")
    assert mod97("GB82WEST12345698765432") and not mod97("GB28WEST12345698765432")


def test_certain_kinds_equal_the_plain_patterns():
    for text in TEXTS[1:-1]:
        assert {k: confirmed(text)[k] for k in CERTAIN} == {k: plain(text, k) for k in CERTAIN}


def test_spans_and_scores(spark):
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(TEXTS)], "doc_id long, text string, personal_data string")
    found = {r.doc_id: [(s.kind, s.start, s.end, s.score) for s in r.personal_data] for r in find_personal_data(docs).collect()}
    assert found[0] == found[1] == found[2] == []
    text = TEXTS[7]
    assert found[7] == [("iban", 5, text.index(" AND"), 1.0)]
    assert found[8] == [("short_card", 10, 25, 0.6)]
    assert found[9] == [("local_phone", 5, 16, 0.6), ("us_ssn", len(TEXTS[9]) - 11, len(TEXTS[9]), 0.7)]
    assert find_personal_data(docs.limit(0)).count() == 0
