"""Find personal data: patterns propose spans, checksums confirm them, and words nearby raise or lower a score."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.llm.frames import map_texts

#: Kinds whose form alone is enough; the words around them only change the score.
PERSONAL_KINDS = ("email", "ip", "card", "phone")
#: All kinds, in the order in which a text's spans are listed.
KINDS = (*PERSONAL_KINDS, "iban", "national_id", "local_phone")
SPANS = "array<struct<kind: string, start: int, end: int, score: double>>"
#: Score that the kinds beyond the main ones need.
LEAST_SCORE = 0.6
#: Characters on either side in which context words count.
NEARBY = 40

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never ends inside a run of digits, so the next can only start where a run does.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_NATIONAL_ID = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
_LOCAL_PHONE = re.compile(r"(?<![0-9+)(.-])(?:\([0-9]{3}\) ?|[0-9]{3}[-. ])[0-9]{3}[-. ][0-9]{4}(?![0-9-])")

#: Words that make a kind likelier, and words that speak against all kinds.
_FOR = {
    "email": "mail email e-mail contact write",
    "ip": "ip address host server login client",
    "card": "card credit debit visa mastercard amex payment",
    "phone": "phone tel telephone mobile cell call fax whatsapp",
    "iban": "iban account bank konto cuenta compte transfer",
    "national_id": "ssn social security",
    "local_phone": "phone tel telephone mobile cell call fax",
}
_AGAINST = "version release isbn issn doi example sample serial invoice order tracking"
_WORD = re.compile(r"[a-z]+(?:-[a-z]+)?")
_CONTEXT = {kind: (frozenset(words.split()), frozenset(_AGAINST.split())) for kind, words in _FOR.items()}


def luhn(digits: str) -> bool:
    """Whether the last digit is right for a payment card."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether the check digits of an international bank account number are right."""
    turned = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in turned)) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of a local part and a domain, found from each @ in linear time."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at)):
            yield start, m.end()
            free = m.end()
        at = text.find("@", max(at + 1, free))


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers; capitals or digits that follow one look like its next group, so each shorter end is tried too."""
    at = 0
    while m := _IBAN.search(text, at):
        ends = [m.end(), *(m.start() + i for i in range(len(m[0]) - 1, 0, -1) if m[0][i] == " ")]
        end = next((e for e in ends if 15 <= len(a := text[m.start() : e].replace(" ", "")) <= 34 and mod_97(a)), None)
        if end:
            yield m.start(), end
        at = end or m.start() + 2


def _matches(pattern: re.Pattern, holds: Callable[[str], bool]) -> Callable[[str], Iterator[tuple[int, int]]]:
    return lambda text: (m.span() for m in pattern.finditer(text) if holds(m[0]))


_FIND = {
    "email": _emails,
    "ip": _matches(_IP, lambda m: all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.split("."))),
    "card": _matches(_CARD, lambda m: 13 <= len(d := _digits(m)) <= 19 and luhn(d)),
    "phone": _matches(_PHONE, lambda m: 9 <= len(_digits(m)) <= 15),
    "iban": _accounts,
    "national_id": _matches(_NATIONAL_ID, lambda m: True),
    "local_phone": _matches(_LOCAL_PHONE, lambda m: True),
}
#: How sure the form and the checksum of a kind make it.
_SURE = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.8, "iban": 0.9, "national_id": 0.4, "local_phone": 0.4}
_ANY = re.compile(r"[0-9@]")


def spans(text: str) -> list[tuple[str, int, int, float]]:
    """All spans of a text by kind, then place: kind, start, end (exclusive, in code points) and score.

    Kinds beyond the main ones are left out where their score is low or they overlap a span of an earlier kind.
    """
    if not _ANY.search(text):
        return []
    found: list[tuple[str, int, int, float]] = []
    for kind in KINDS:
        earlier = sorted((a, b) for _, a, b, _ in found) if kind not in PERSONAL_KINDS else []
        for start, end in _FIND[kind](text):
            near = set(_WORD.findall((text[max(0, start - NEARBY) : start] + " " + text[end : end + NEARBY]).lower()))
            good, bad = _CONTEXT[kind]
            score = min(1.0, max(0.0, _SURE[kind] + 0.3 * bool(near & good) - 0.3 * bool(near & bad)))
            if kind in PERSONAL_KINDS or score >= LEAST_SCORE and not any(a < end and start < b for a, b in earlier):
                found.append((kind, start, end, round(score, 2)))
    return found


def redact(text: str, found: list[tuple[str, int, int, float]]) -> str:
    """Put the kind in brackets in place of each span; overlapping spans become one, named for the first."""
    parts, at = [], 0
    for kind, start, end, _ in sorted(found, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def find_personal_data(documents: DataFrame, text_column: str = "text", spans_column: str = "spans") -> DataFrame:
    """Add the spans of personal data to each row; null texts have none."""
    return _with_spans(documents, text_column, spans_column, redacted=False)


def redact_personal_data(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Return the same rows and columns with personal data in the text replaced by its kind; null stays null."""
    return _with_spans(documents, text_column, None, redacted=True)


def _with_spans(documents: DataFrame, text_column: str, spans_column: str | None, redacted: bool) -> DataFrame:
    names = [c for c in documents.columns if c != spans_column]
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch[text_column].to_pylist()
            found = [spans(t or "") for t in texts]
            columns = {n: batch[n] for n in names}
            if redacted:
                columns[text_column] = pa.array([redact(t, f) if f else t for t, f in zip(texts, found, strict=True)], pa.string())
            if spans_column:
                columns[spans_column] = pa.array([[dict(zip(("kind", "start", "end", "score"), s, strict=True)) for s in f] for f in found], kind)
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    rows = documents.select(*names)
    schema = rows.schema if spans_column is None else rows.withColumn(spans_column, F.lit(None).cast(SPANS)).schema
    return map_texts(rows, add, schema)
