"""Personal data in texts: patterns propose, checksums confirm, context weighs.

Regular expressions propose spans.  Luhn's check digit confirms card numbers,
the remainder by 97 confirms bank accounts, and number ranges confirm the
rest.  Words near a span then raise or lower its score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import spread

#: Kinds whose form is proof enough.  They are reported whatever their score.
CERTAIN = ("email", "ip", "card", "phone")
#: Kinds that ordinary numbers resemble.  They need a score of `least_score`.
LIKELY = ("iban", "short_card", "local_phone", "us_ssn")

#: Score of a confirmed span without any context.
START = {"email": 0.9, "ip": 0.6, "card": 0.7, "phone": 0.7, "iban": 0.8, "short_card": 0.3, "local_phone": 0.3, "us_ssn": 0.4}
#: Words that speak for a kind, and words that speak against it.
FOR = {
    "email": "contact email mail write", "ip": "address client host ip login server", "card": "amex card credit debit mastercard pay visa",
    "phone": "call cell fax mobile phone tel telephone", "iban": "account bank iban transfer", "short_card": "amex card credit debit pay",
    "local_phone": "call cell fax mobile phone tel telephone", "us_ssn": "security social ssn",
}
AGAINST = {
    "ip": "release section version", "card": "invoice isbn order serial tracking", "phone": "invoice order serial",
    "short_card": "imei invoice isbn order serial tracking", "local_phone": "invoice isbn order serial", "us_ssn": "invoice order part serial",
}
SHIFT = 0.3

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does: what follows is the same
# from every digit of the run.  Saying so keeps long runs from being retried.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_LOCAL_PHONE = re.compile(r"(?<![0-9A-Za-z+.-])\(?0[0-9]{1,4}\)?[ /-]?[0-9]{2,4}(?:[ -]?[0-9]{2,4}){1,3}(?![0-9])")
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
_WORD = re.compile(r"[a-z]+")


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(number: str) -> bool:
    """Whether the last digit is the check digit of those before it."""
    back = number[::-1]
    return (sum(map(int, back[::2])) + sum(sum(divmod(2 * int(d), 10)) for d in back[1::2])) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an account number's two check digits fit it."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their @ signs: the name is what precedes one.
    Long texts without addresses are then read once."""
    free = 0
    for found in _DOMAIN.finditer(text):
        at = found.start()
        before = text[free:at]
        name = len(before) - len(before.rstrip(_LOCAL))
        free = at + 1
        if name:
            yield at - name, found.end()
            free = found.end()


def _ips(text: str) -> Iterator[tuple[int, int]]:
    for found in _IP.finditer(text):
        parts = [p.lstrip("0") for p in found[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            yield found.span()


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """A following word in capitals may look like one more group: ends are
    tried from the last."""
    for found in _IBAN.finditer(text):
        groups = found[0].split(" ")
        for n in range(len(groups), 0, -1):
            account = "".join(groups[:n])
            if 15 <= len(account) <= 34 and mod97(account):
                yield found.start(), found.start() + len(" ".join(groups[:n]))
                break


def confirmed(text: str) -> dict[str, list[tuple[int, int]]]:
    """Per kind, the spans that pass its check, from left to right."""
    runs = [(m.span(), digits(m[0])) for m in _CARD.finditer(text) if m.end() - m.start() >= 13]
    return {
        "email": list(emails(text)),
        "ip": list(_ips(text)),
        "card": [span for span, d in runs if 16 <= len(d) <= 19 and luhn(d)],
        "phone": [m.span() for m in _PHONE.finditer(text) if 8 <= len(digits(m[0])) <= 15],
        "iban": list(_ibans(text)),
        "short_card": [span for span, d in runs if 13 <= len(d) <= 15 and luhn(d)],
        "local_phone": [m.span() for m in _LOCAL_PHONE.finditer(text) if 7 <= len(digits(m[0])) <= 13],
        "us_ssn": [m.span() for m in _SSN.finditer(text)],
    }


_FOR = {kind: frozenset(words.split()) for kind, words in FOR.items()}
_AGAINST = {kind: frozenset(words.split()) for kind, words in AGAINST.items()}


def score(text: str, kind: str, start: int, end: int, reach: int) -> float:
    """0 to 1: a span's own score, moved by the words within `reach` characters."""
    near = set(_WORD.findall(f"{text[max(0, start - reach):start]} {text[end:end + reach]}".lower()))
    shift = SHIFT * (bool(near & _FOR[kind]) - bool(near & _AGAINST.get(kind, frozenset())))
    return round(min(1.0, max(0.0, START[kind] + shift)), 2)


def spans_of(text: str | None, least_score: float, reach: int) -> list[dict]:
    """The personal data of one text, by kind, then start."""
    if not text:
        return []
    found = confirmed(text)
    certain = [span for kind in CERTAIN for span in found[kind]]
    out = []
    for kind in (*CERTAIN, *LIKELY):
        for start, end in found[kind]:
            points = score(text, kind, start, end, reach)
            if kind in CERTAIN or points >= least_score and not any(start < e and s < end for s, e in certain):
                out.append({"kind": kind, "start": start, "end": end, "score": points})
    return out


def find_personal_data(docs: DataFrame, text_col: str = "text", least_score: float = 0.5, reach: int = 40) -> DataFrame:
    """docs with the column personal_data: an array of (kind, start, end, score).

    start and end count code points, end exclusive.  Spans come in the order
    of CERTAIN and LIKELY, then by start.  Those of one certain kind never
    overlap, those of two may; a likely kind gives way to any certain one.
    Words within `reach` characters move a span's score.

    Texts are read whole.  A null or empty text has an empty array.  Repeated
    rows get the same spans.  An existing column personal_data is replaced.
    """
    @F.pandas_udf("array<struct<kind string, start int, end int, score double>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([spans_of(t, least_score, reach) for t in texts], dtype=object)

    return spread(docs).withColumn("personal_data", find(F.col(text_col).cast("string")))
