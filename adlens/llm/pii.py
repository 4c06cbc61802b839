"""Personal data in texts: patterns propose spans, check sums and nearby words decide.

E-mail addresses, IPv4 addresses, payment cards and phone numbers count wherever
their form and check digits are right.  Account numbers (IBAN) need right check
digits, and identity numbers a word nearby that says what they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.common import scan_texts

# Each pattern takes a whole run of its first characters at once: where the rest does not
# follow, no later start inside the run can match either, so long runs cost linear time.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
IP = re.compile(r"[0-9]++(\.[0-9]++\.[0-9]++\.[0-9]++)?")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
# The length of an account number in each country.
IBAN_LENGTHS = {country: int(length) for length, countries in (part.split(":") for part in (
    "15:NO 16:BE 18:DK,FI,FK,FO,GL,NL,SD 19:MK,SI 20:AT,BA,EE,KZ,LT,LU,MN,XK 21:CH,HR,LI,LV 22:BG,BH,CR,DE,GB,GE,IE,ME,RS,VA "
    "23:AE,GI,IL,IQ,OM,SO,TL 24:AD,CZ,ES,MD,PK,RO,SA,SE,SK,TN,VG 25:LY,PT,ST 26:IS,TR 27:BI,DJ,FR,GR,IT,MC,MR,SM "
    "28:AL,AZ,BY,CY,DO,GT,HN,HU,LB,NI,PL,SV 29:BR,EG,PS,QA,UA 30:JO,KW,MU,YE 31:MT,SC 32:LC 33:RU").split())
    for country in countries.split(",")}
IDENTITY = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "identity")

# How sure a kind is without context, and words that make it surer when they stand nearby.
CERTAINTY = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.8, "identity": 0.3}
CONTEXT = {
    "email": re.compile(r"e-?mail|contact|write", re.I),
    "ip": re.compile(r"\bip\b|address|host|server|login", re.I),
    "card": re.compile(r"card|visa|credit|debit|payment", re.I),
    "phone": re.compile(r"phone|call|\btel|mobile|fax|contact", re.I),
    "iban": re.compile(r"iban|account|bank|konto|cuenta|compte", re.I),
    "identity": re.compile(r"\bssn\b|social security|identity|passport", re.I),
}
NEARBY = 40
THRESHOLD = 0.5


def luhn(digits: str) -> bool:
    """Whether the last digit of a card number fits the others."""
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def mod97(account: str) -> bool:
    """Whether the check digits of an account number (IBAN) fit the rest."""
    code = account.replace(" ", "")
    return 15 <= len(code) <= 34 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def accounts(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers with right check digits, each as long as its country has them.

    The pattern may take in words that follow a number, so the search goes on
    right after it.  Where a country's length is not known, the whole match counts.
    """
    at = 0
    while m := IBAN.search(text, at):
        start, end = m.span()
        ends = [i for i, c in enumerate(m[0], start + 1) if c != " "]
        length = IBAN_LENGTHS.get(m[0][:2], len(ends))
        if length <= len(ends):
            end = ends[length - 1]
        if length <= len(ends) and not text[end:end + 1].isalnum() and mod97(text[start:end]):
            yield start, end
            at = end
        else:
            at = start + 1


def small(part: str) -> bool:
    """Whether a run of digits is a number up to 255."""
    digits = part.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


def base_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans that count by form and check digits alone, by kind, then start."""
    if "@" in text:
        for m in EMAIL.finditer(text):
            if m[1]:
                yield "email", *m.span()
    for m in IP.finditer(text):
        if m[1] and all(map(small, m[0].split("."))):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                yield "card", *m.span()
    for m in PHONE.finditer(text):
        if 8 <= sum(map(str.isdigit, m[0])) <= 15:
            yield "phone", *m.span()


def score(text: str, kind: str, start: int, end: int) -> float:
    """How sure a span is: the certainty of its kind, raised by a fitting word nearby."""
    around = text[max(0, start - NEARBY):start] + " " + text[end:end + NEARBY]
    return min(1.0, CERTAINTY[kind] + 0.3 * bool(CONTEXT[kind].search(around)))


def all_spans(text: str) -> list[tuple[str, int, int, float]]:
    """Base spans, then further ones that are sure enough and overlap none found before."""
    found = [(kind, a, b, score(text, kind, a, b)) for kind, a, b in base_spans(text)]
    further = [("iban", *span) for span in accounts(text)]
    further += [("identity", *m.span()) for m in IDENTITY.finditer(text)]
    if further:
        taken = [(a, b) for _, a, b, _ in found if b - a]
        for kind, a, b in further:
            sure = score(text, kind, a, b)
            if sure >= THRESHOLD and not any(a < y and x < b for x, y in taken):
                found.append((kind, a, b, sure))
    return found


def joined(spans: list[tuple]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind, a, b, *_ in spans)


def scan(text: str) -> tuple:
    spans = all_spans(text)
    base = [s for s in spans if s[0] in BASE_KINDS]
    counts = [sum(s[0] == kind for s in base) for kind in BASE_KINDS]
    return (*counts, sha256(joined(base).encode()).hexdigest(), joined(spans), [s[3] for s in spans])


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The personal data in every text.

    Returns the row id, the counts ``n_email``, ``n_ip``, ``n_card`` and
    ``n_phone``, ``spans`` (kind:start:end of every span, comma-joined, by kind,
    then start, counted in code points, end exclusive), ``base_sha256`` (the
    digest of the spans of the four counted kinds, written alike) and
    ``scores`` (how sure each span is).  A missing or empty text has none.
    """
    return scan_texts(docs, id_col, text_col, scan,
                      "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, "
                      "scores array<double>")


def masked(text: str) -> str:
    """The text with each span replaced by its kind in angle brackets."""
    parts, at = [], 0
    for kind, start, end, _ in sorted(all_spans(text), key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += text[at:start], f"<{kind}>"
        at = max(at, end)
    return "".join(parts) + text[at:]


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows and columns, with personal data in the text replaced by its kind.

    Overlapping spans are replaced together, by the kind of the first.  A
    missing text stays missing.
    """
    @F.pandas_udf("string")
    def mask(texts):
        return texts.map(masked, na_action="ignore")

    return docs.withColumn(text_col, mask(F.col(text_col)))
