"""Personal data in text: emails, IP addresses, card and phone numbers, profile links, accounts.

One Aho-Corasick pass over a text finds anchors: at-signs, plus-signs, digits, URL schemes
and words that announce an account number. A small parser per kind then expands an anchor to
the boundaries of the item and validates it. Each parser remembers where its last match
ended, so a text is read in linear time however its anchors are packed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "link", "account")
BASE_KINDS = KINDS[:4]

SCHEMES = ("http://", "https://", "ftp://")
ACCOUNT_CUES = ("IBAN", "Iban", "iban", "Account", "account", "Acct", "acct", "Konto", "konto", "Compte", "compte", "Cuenta", "cuenta")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMBERS = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])*")
_DIALLED = re.compile(r"\+[0-9][ ().0-9-]+")
_LINK = re.compile(r"[^\s\"'<>]+")
_PERSONAL_LINK = re.compile(r"//[^/?#]*@|/~\w|/(?:user|users|u|profile|member|people|in)/[^/?#]")
#: Countries with international account numbers, and how long these are there.
IBAN_LENGTHS = {
    w[:2]: int(w[2:])
    for w in (
        "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DK18 DO28 EE20 EG29 ES24 FI18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 "
        "KW30 KZ20 LB28 LC32 LI21 LT20 LU20 LV21 MC27 MD24 ME22 MK19 MR27 MT31 MU30 NL18 NO15 PK24 PL28 PS29 PT25 QA29 RO24 RS22 SA24 SE24 SI19 SK24 SM27 TN24 TR26 UA29 VA22 VG24 XK20"
    ).split()
}
_CUE_END = re.compile(r"(?: ?(?:number|no\.?|nr\.?|#))?[ :#=]{1,3}")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?:[ -]?[A-Za-z0-9]){11,30}")
_LOCAL_ACCOUNT = re.compile(r"[0-9](?:[ -]?[0-9]){5,17}(?![ -]?[0-9]|[A-Za-z])")


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word, kind in [("@", "@"), ("+", "+"), *((d, "0") for d in "0123456789"), *((s, "link") for s in SCHEMES), *((c, "account") for c in ACCOUNT_CUES)]:
        found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def _luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _account_end(text: str, start: int) -> int | None:
    """Where the account number at ``start`` ends. An international one has its country's length and a
    right checksum; any other has 6 to 18 digits, not all equal."""
    if run := _IBAN.match(text, start):
        left, end = IBAN_LENGTHS.get(run.group()[:2], 0), start
        while left and end < run.end():
            left -= text[end].isalnum()
            end += 1
        number = re.sub("[ -]", "", text[start:end])
        whole = not left and number.isupper() and not text[end : end + 1].isalnum()
        return end if whole and int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1 else None
    run = _LOCAL_ACCOUNT.match(text, start)
    return run.end() if run and len(set(run.group()) - {" ", "-"}) > 1 else None


def find_personal_data(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, end, index of the kind in ``KINDS``) in code points, end exclusive,
    sorted by start and kind. Spans of one kind never overlap."""
    spans = []
    email_from = ip_from = card_from = link_from = 0
    for last, (cue, length) in _anchors().iter(text):
        if cue == "0":
            if last >= card_from:
                run = _DIGIT_GROUPS.match(text, last)
                card_from = run.end()
                digits = run.group().replace(" ", "").replace("-", "")
                if 14 <= len(digits) <= 19 and _luhn(digits):
                    spans.append((last, card_from, 2))
            if last >= ip_from:
                run = _NUMBERS.match(text, last)
                ip_from = run.end()
                parts, start = run.group().split("."), last
                for i in range(0, len(parts) - 3, 4):
                    end = start + sum(map(len, parts[i : i + 4])) + 3
                    if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts[i : i + 4]):
                        spans.append((start, end, 1))
                    start = end + 1
        elif cue == "@":
            start = last
            while start > email_from and text[start - 1] in _LOCAL:
                start -= 1
            if start < last and (domain := _DOMAIN.match(text, last + 1)):
                email_from = domain.end()
                spans.append((start, email_from, 0))
        elif cue == "+":
            if run := _DIALLED.match(text, last):
                number = run.group().rstrip(" ().-")
                if len(number) >= 4 and 10 <= sum(c.isdigit() for c in number) <= 15:
                    spans.append((last, last + len(number), 3))
        elif cue == "link":
            start = last - length + 1
            if start >= link_from:
                link_from = _LINK.match(text, start).end()
                link = text[start:link_from].rstrip(".,;:!?)")
                if _PERSONAL_LINK.search(link):
                    spans.append((start, start + len(link), 4))
        elif (cue_end := _CUE_END.match(text, last + 1)) and (end := _account_end(text, cue_end.end())):
            spans.append((cue_end.end(), end, 5))
    return sorted(set(spans), key=lambda s: (s[0], s[2], s[1]))


_RESULT = "array<struct<kind:string,start:int,end:int>>"


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    for batch in batches:
        found = [
            [{"kind": KINDS[k], "start": s, "end": e} for s, e, k in find_personal_data(t.as_py() or "")]
            for t in batch.column(1)
        ]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(kind))], ["id", "spans"])


def personal_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row of ``documents``: its id and ``spans``, the personal data in its whole text.

    A null or empty text has no spans; repeated rows give repeated results; other columns
    are ignored. Nothing is shuffled.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_find, f"id {kind}, spans {_RESULT}").withColumnRenamed("id", id_column)


def mask_personal_data(text: str) -> str:
    """``text`` with each span replaced by its kind in brackets; the earliest, then longest
    of overlapping spans counts."""
    out, at = [], 0
    for start, end, kind in sorted(find_personal_data(text), key=lambda s: (s[0], -s[1])):
        if start >= at:
            out += [text[at:start], f"[{KINDS[kind]}]"]
            at = end
    return "".join(out) + text[at:]


def personal_data_report(documents: DataFrame) -> DataFrame:
    """Per document the number of items of each base kind and digests of the spans:
    ``base_sha256`` over the base kinds and ``spans`` with all kinds, both as
    ``kind:start:end`` joined by commas."""
    found = personal_data(documents)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(number(k).alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
