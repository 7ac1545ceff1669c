"""Find personal data in texts and mask it.

Regular expressions propose spans. A validator then confirms each one: number
ranges for IP addresses, the Luhn sum for payment cards, digit counts for phone
numbers, the mod-97 sum for bank accounts. Words near a span move its score, and
spans below ``KEEP_SCORE`` are dropped. A social-security number has no checksum,
so it counts only where such a word stands next to it.

Positions count code points; the end is exclusive. Spans of one kind never
overlap, spans of different kinds may.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlane.llm.common import map_texts, small_batches, table

KEEP_SCORE = 0.5
CONTEXT_BONUS = 0.4
CONTEXT_CHARS = 40

_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A failed attempt at the start of a run of digits fails anywhere inside it, hence the lookbehind.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
# Characters of an account number by country, without spaces.
_IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
        29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")


def find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost ``local@domain`` spans, found from each ``@`` outwards.

    Starting at the ``@`` keeps the time linear in texts with long unbroken runs.
    """
    free = 0
    while (at := text.find("@", free)) >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free


def matches(pattern: re.Pattern) -> Callable[[str], Iterator[tuple[int, int]]]:
    return lambda text: (found.span() for found in pattern.finditer(text))


def digits(span: str) -> str:
    return "".join(c for c in span if "0" <= c <= "9")


def is_ip(span: str) -> bool:
    return all(len(part) <= 3 and int(part or "0") <= 255 for part in (p.lstrip("0") for p in span.split(".")))


def luhn(number: str) -> bool:
    """Whether the digits, every second one from the right doubled, sum to a multiple of 10."""
    doubled = [sum(divmod(2 * int(c), 10)) for c in number[-2::-2]]
    return (sum(map(int, number[-1::-2])) + sum(doubled)) % 10 == 0


def is_card(span: str) -> bool:
    number = digits(span)
    return 12 <= len(number) <= 19 and luhn(number)


def is_phone(span: str) -> bool:
    return 9 <= len(digits(span)) <= 15


def is_iban(span: str) -> bool:
    """Mod-97 sum: country and check digits moved to the end, letters read as 10 to 35."""
    code = span.replace(" ", "")
    return 15 <= len(code) <= 34 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def find_ibans(text: str) -> Iterator[tuple[int, int]]:
    """Spans of valid account numbers, without the upper-case words and numbers that follow them.

    The search goes on right behind a number, or behind the first group of a span that is none.
    """
    at = 0
    while found := _IBAN.search(text, at):
        start, end = found.span()
        places = [i for i in range(start, end) if text[i] != " "]
        length = _IBAN_LENGTHS.get(text[start : start + 2], len(places))
        if length < len(places) and text[places[length - 1] + 1] == " ":
            end = places[length - 1] + 1
        valid = is_iban(text[start:end])
        at = end if valid else start + 4
        if valid:
            yield start, end


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: how to find it, confirm it and score it."""

    name: str
    find: Callable[[str], Iterator[tuple[int, int]]]
    valid: Callable[[str], bool]
    score: float
    context: tuple[str, ...]


# In the order in which spans that start together are listed.
KINDS = (
    Kind("email", find_emails, lambda span: True, 0.6, ("mail", "contact", "write to")),
    Kind("ip", matches(_IP), is_ip, 0.6, ("ip", "address", "host", "server")),
    Kind("card", matches(_CARD), is_card, 0.6, ("card", "visa", "credit", "payment", "karte", "carte", "tarjeta")),
    Kind("phone", matches(_PHONE), is_phone, 0.6, ("phone", "call", "tel", "mobile", "fax")),
    Kind("iban", find_ibans, lambda span: True, 0.6, ("iban", "account", "bank", "konto", "compte", "cuenta")),
    Kind("ssn", matches(_SSN), lambda span: True, 0.2, ("ssn", "social security", "social-security")),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def near(text: str, start: int, end: int, words: tuple[str, ...]) -> bool:
    """Whether one of ``words`` stands within ``CONTEXT_CHARS`` before or after the span."""
    around = f"{text[max(0, start - CONTEXT_CHARS) : start]}\n{text[end : end + CONTEXT_CHARS]}".lower()
    return any(re.search(rf"\b{re.escape(word)}", around) for word in words)


def find_spans(text: str | None) -> list[tuple[int, int, str, float]]:
    """(start, end, kind, score) of all personal data in ``text``, by start, then in the order of ``KINDS``."""
    found = []
    for order, kind in enumerate(KINDS):
        for start, end in kind.find(text or ""):
            if kind.valid(text[start:end]):
                score = kind.score + CONTEXT_BONUS * near(text, start, end, kind.context)
                if score >= KEEP_SCORE:
                    found.append((start, order, end, score))
    return [(start, end, KINDS[order].name, round(score, 2)) for start, order, end, score in sorted(found)]


def mask(text: str, spans: list[tuple[int, int, str, float]]) -> str:
    """``text`` with each span replaced by its kind, e.g. ``<EMAIL>``; overlapping spans become one."""
    parts, done = [], 0
    for start, end, kind, _ in spans:
        if start >= done:
            parts += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def listed(spans: list[tuple[int, int, str, float]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind, _ in spans)


def personal_data(docs: DataFrame, **columns: str) -> DataFrame:
    """What personal data each document holds, one row per input row.

    Returns (doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans,
    scores). ``spans`` lists ``kind:start:end`` joined by commas, ``scores``
    their scores likewise, and ``base_sha256`` is the hash of the list limited
    to the four counted kinds. Null and empty texts have no spans; repeated rows
    are each reported.
    """

    def work(texts):
        rows = []
        for text in texts:
            spans = find_spans(text)
            base = [span for span in spans if span[2] in BASE_KINDS]
            counts = [sum(span[2] == kind for span in base) for kind in BASE_KINDS]
            digest = hashlib.sha256(listed(base).encode()).hexdigest()
            rows.append((*counts, digest, listed(spans), ",".join(str(span[3]) for span in spans)))
        return list(zip(*rows))

    counts = ", ".join(f"n_{kind} long" for kind in BASE_KINDS)
    return map_texts(docs, lambda: work, f"{counts}, base_sha256 string, spans string, scores string", **columns)


def mask_personal_data(docs: DataFrame, text_column: str = "text", length_column: str = "n_chars") -> DataFrame:
    """``docs`` with the personal data in its texts masked and text lengths brought up to date.

    All rows and columns stay; null texts stay null. A table without
    ``length_column`` is fine.
    """

    def run(batches):
        for batch in small_batches(batches):
            at = batch.schema.get_field_index(text_column)
            kind = batch.schema.field(at).type
            texts = (value.as_py() for value in batch.column(at))
            masked = [None if text is None else mask(text, find_spans(text)) for text in texts]
            yield batch.set_column(at, text_column, pa.array(masked, type=kind))

    masked = docs.mapInArrow(run, docs.schema)
    if length_column not in docs.columns:
        return masked
    length = F.char_length(text_column).cast(docs.schema[length_column].dataType)
    return masked.withColumn(length_column, F.when(F.col(text_column).isNull(), F.col(length_column)).otherwise(length))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the personal data in every document of a folder."""
    return personal_data(table(spark, folder, "documents"))
