"""Quality rules and personal data against plain statements of what they count."""

from __future__ import annotations

import base64
import hashlib
import re
from collections import Counter

import pytest

from marketlane.llm.personal_data import find_spans, is_iban, luhn, mask, mask_personal_data, personal_data, personal_data_report
from marketlane.llm.quality_rules import judged_documents, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines, seen = 0, set()
    for line in text.split("\n"):
        if WORD.search(line):
            lines += line in seen
            seen.add(line)
    failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(inside), failed


# Made up for the tests.
ODD_TEXTS = [
    None, "", " \n \n", "a b c a b c", "one\none\n one\n\n\n", "a b c d " * 30, "   x　y é🙂 # $%", "x " * 60, "a\r\nb\r\na\r\n",
    "mail a@b.c, a@b@c.de x@y a.b+c@d-e.f.g. @x.y %@1.2", "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.004 1.2.3", "4111 1111 1111 1111 or 4111111111111112",
    "+49 (30) 1234-5678, +1 2, +1.234.567.8901.2345.6789 ++12345678901", "79927398713 799273987130 4 1 1 1", "card 4111-1111-1111-1111-2",
    "GB82 WEST 1234 5698 7654 32 and GB83 WEST 1234 5698 7654 32", "my ssn is 123-45-6789", "order 123-45-6789", "192.168.0.1@host.de",
]
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str | None) -> list[tuple[int, int, str]]:
    def valid(kind: str, span: str) -> bool:
        number = re.sub("[^0-9]", "", span)
        if kind == "ip":
            return all(int(part) <= 255 for part in span.split("."))
        if kind == "card":
            total = sum(int(c) if i % 2 == 0 else sum(map(int, str(2 * int(c)))) for i, c in enumerate(reversed(number)))
            return 12 <= len(number) <= 19 and total % 10 == 0
        return kind == "email" or 9 <= len(number) <= 15

    found = [
        (m.start(), order, m.end(), kind)
        for order, (kind, pattern) in enumerate(PATTERNS.items())
        for m in re.finditer(pattern, text or "")
        if valid(kind, m[0])
    ]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


@pytest.fixture(scope="module")
def texts(spark, data_root) -> dict[int, str | None]:
    return {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()}


def test_counts_of_the_sample_documents(spark, data_root, texts):
    rows = judged_documents(spark, f"{data_root}/sf0.01").collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows}
    assert got == {doc_id: plain_counts(text) for doc_id, text in texts.items()}
    assert not any(r.kept for r in rows if r.base_failed)


def test_counts_of_odd_texts(spark):
    docs = spark.createDataFrame([(i, t, True) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, kept boolean")
    for row in quality_rules(docs).collect():
        assert tuple(row)[1:7] == plain_counts(ODD_TEXTS[row.doc_id]), ODD_TEXTS[row.doc_id]
    assert quality_rules(docs.limit(0)).count() == 0


def test_compression_tells_repetition_and_noise_from_prose(spark, texts):
    prose = max((t for t in texts.values() if t and plain_counts(t)[4] == 0 and plain_counts(t)[2] == 0), key=len)
    # Random bytes, made up for the test, as base64 in groups of ten letters.
    encoded = base64.b64encode(b"".join(hashlib.sha256(str(i).encode()).digest() for i in range(1000))).decode()
    noise = " ".join(encoded[i : i + 10] for i in range(0, len(encoded), 10))
    near_repeats = " ".join(f"the offer number {i} ends on friday at noon in every shop" for i in range(300))
    docs = spark.createDataFrame(list(enumerate([prose, near_repeats, *(noise[:size] for size in (600, 700, 1100, 2000, 4000, 20_000))])), "doc_id long, text string")
    verdicts = {r.doc_id: r.kept for r in quality_rules(docs).collect()}
    assert verdicts.pop(0) and len(verdicts) == 7 and not any(verdicts.values())


def check_spans(row, text):
    base = plain_spans(text)
    listed = ",".join(f"{kind}:{start}:{end}" for start, end, kind in base)
    assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), text
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(sum(k == kind for *_, k in base) for kind in PATTERNS)
    spans = [span for span in row.spans.split(",") if span]
    assert [span for span in spans if span.split(":")[0] in PATTERNS] == [span for span in listed.split(",") if span]


def test_spans_of_the_sample_documents(spark, data_root, texts):
    rows = personal_data_report(spark, f"{data_root}/sf0.01").collect()
    assert len(rows) == len(texts)
    for row in rows:
        check_spans(row, texts[row.doc_id])


def test_spans_of_odd_texts(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, spans string")
    for row in personal_data(docs).collect():
        check_spans(row, ODD_TEXTS[row.doc_id])
    assert personal_data(docs.limit(0)).count() == 0


def test_validators_and_context():
    assert luhn("79927398713") and not luhn("79927398710")
    assert is_iban("GB82 WEST 1234 5698 7654 32") and not is_iban("GB83 WEST 1234 5698 7654 32")
    assert [kind for *_, kind, _ in find_spans("my ssn is 123-45-6789")] == ["ssn"]
    assert find_spans("order 123-45-6789") == []


@pytest.mark.parametrize("after", ["", " BIC CAIXESBB", " BANK 12", " 2100", ", BIC", " AT61 1904 3002 3457 3201 BIC"])
@pytest.mark.parametrize("before", ["", "REF AB12 3456 7890 "])
def test_account_numbers_end_where_their_country_says(before, after):
    # Example numbers from the public description of the format.
    text = f"{before}ES91 2100 0418 4502 0005 1332{after}"
    masked = f"{before}<IBAN>{after}".replace("AT61 1904 3002 3457 3201", "<IBAN>")
    assert mask(text, [span for span in find_spans(text) if span[2] == "iban"]) == masked


def test_masking_keeps_the_rest(spark):
    text = "Write to a.b@example.org or call +49 30 1234567 now"
    assert mask(text, find_spans(text)) == "Write to <EMAIL> or call <PHONE> now"
    docs = spark.createDataFrame([(1, text, 51, "x"), (2, None, None, "y"), (3, "", 0, "z")], "doc_id long, text string, n_chars long, spans string")
    masked = mask_personal_data(docs)
    assert masked.columns == docs.columns
    assert [tuple(r) for r in masked.orderBy("doc_id").collect()] == [
        (1, "Write to <EMAIL> or call <PHONE> now", 36, "x"), (2, None, None, "y"), (3, "", 0, "z")]


def test_long_runs_take_linear_time():
    for run in ("1" * 200_000, "a." * 100_000, "+1 (" * 50_000, "1." * 100_000, "a" * 200_000 + "@", "1 " * 100_000, "A1" * 100_000):
        find_spans(run)
