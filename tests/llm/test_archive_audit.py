"""Archive audit: damage done to known records is found, and nothing else."""

from __future__ import annotations

import gzip
import shutil

import pytest

from marketlane.llm.archive_audit import audit, split_records, unpacked, warc_records, write_archive


def record(number: int, body: bytes) -> bytes:
    head = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:{number}>\r\nContent-Length: {len(body)}\r\n\r\n"
    return head.encode() + body + b"\r\n\r\n"


BODIES = [b"", b"plain", b"with\r\n\r\nempty lines", b"x" * 300_000, "é🙂".encode(), b"\r\n\r\nWARC/1.0 in a body", b"last"]


@pytest.fixture
def replicas(tmp_path):
    """Two equal archives of two files, one of them compressed record by record."""
    first = tmp_path / "first"
    first.mkdir()
    (first / "a.warc").write_bytes(b"".join(record(i, body) for i, body in enumerate(BODIES)))
    (first / "b.warc.gz").write_bytes(b"".join(gzip.compress(record(i + 10, body)) for i, body in enumerate(BODIES)))
    shutil.copytree(first, tmp_path / "second")
    return first, tmp_path / "second"


def found(spark, replicas):
    return sorted((r.file, r.record_id, r.damage) for r in audit(spark, *map(str, replicas)).collect())


def test_records_are_split_by_their_length():
    content = b"".join(record(i, body) for i, body in enumerate(BODIES))
    split = list(split_records(unpacked(content)))
    assert [found for _, found in split] == [record(i, body) for i, body in enumerate(BODIES)]
    assert [offset for offset, _ in split] == [sum(len(r) for _, r in split[:i]) for i in range(len(split))]


def test_equal_replicas(spark, replicas):
    assert found(spark, replicas) == []


def test_a_changed_byte(spark, replicas):
    path = replicas[1] / "a.warc"
    path.write_bytes(path.read_bytes().replace(b"x" * 300_000, b"x" * 150_000 + b"y" + b"x" * 149_999))
    assert found(spark, replicas) == [("a.warc", "<urn:page:3>", "changed")]


def test_a_record_id_behind_a_long_address(spark, replicas):
    for replica, body in zip(replicas, (b"one", b"two")):
        address = b"WARC/1.0\r\nWARC-Target-URI: http://a/" + b"x" * 10_000
        (replica / "c.warc").write_bytes(record(20, body).replace(b"WARC/1.0", address, 1))
    assert found(spark, replicas) == [("c.warc", "<urn:page:20>", "changed")]


def test_missing_and_added_records_and_files(spark, replicas):
    path = replicas[1] / "a.warc"
    path.write_bytes(path.read_bytes().removesuffix(record(6, b"last")))
    (replicas[1] / "c.warc").write_bytes(record(99, b"new"))
    assert found(spark, replicas) == [("a.warc", "<urn:page:6>", "missing"), ("c.warc", "<urn:page:99>", "added")]


def test_a_broken_header_and_broken_compression(spark, replicas):
    plain, packed = replicas[1] / "a.warc", replicas[1] / "b.warc.gz"
    plain.write_bytes(plain.read_bytes().replace(b"Content-Length: 5\r\n", b"Content-Length: 9\r\n"))
    packed.write_bytes(packed.read_bytes()[:-4])
    damage = found(spark, replicas)
    assert ("a.warc", "<urn:page:1>", "changed") in damage
    assert all(name != "a.warc" or record_id in ("<urn:page:1>",) for name, record_id, _ in damage)
    assert [row for row in damage if row[0] == "b.warc.gz"] == [("b.warc.gz", None, "added")]


@pytest.mark.parametrize("place", [0, 2, 0.5, -6])
def test_a_flipped_byte_in_a_compressed_record(spark, replicas, place):
    """Only the damaged record differs, and damage at the same place in both replicas hides nothing behind it."""
    members = [gzip.compress(record(i + 10, body)) for i, body in enumerate(BODIES)]
    at = int(len(members[3]) * place) if place == 0.5 else place % len(members[3])

    def flipped(mask: int) -> bytes:
        return members[3][:at] + bytes([members[3][at] ^ mask]) + members[3][at + 1 :]

    def write(replica, *parts: bytes) -> None:
        (replica / "b.warc.gz").write_bytes(b"".join(parts))

    write(replicas[1], *members[:3], flipped(64), *members[4:])
    damage = audit(spark, *map(str, replicas)).collect()
    start = sum(map(len, members[:3]))
    assert damage and all(start <= r.offset <= start + len(record(13, BODIES[3])) for r in damage)
    assert {r.record_id for r in damage} <= {"<urn:page:13>", None}
    write(replicas[0], *members[:3], flipped(64), *members[4:])
    assert found(spark, replicas) == []
    changed = gzip.compress(record(16, b"LAST"))
    write(replicas[1], *members[:3], flipped(64), *members[4:6], changed)
    assert found(spark, replicas) == [("b.warc.gz", "<urn:page:16>", "changed")]


def test_archives_written_from_pages(spark, tmp_path):
    rows = [(1, "http://a", "<p>x</p>"), (2, None, None), (None, "u\r\nX: y", "z"), (1, "http://a", "<p>x</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    for name in ("one", "two"):
        write_archive(warc_records(pages), str(tmp_path / name))
    assert audit(spark, str(tmp_path / "one"), str(tmp_path / "two")).count() == 0
    write_archive(warc_records(pages.withColumn("html", pages.html.substr(1, 7))), str(tmp_path / "three"))
    damage = audit(spark, str(tmp_path / "one"), str(tmp_path / "three")).collect()
    assert {r.record_id for r in damage} >= {"<urn:page:1>"}


def test_empty_archives(spark, tmp_path):
    nothing = spark.createDataFrame([], "page_id long, url string, html string")
    for name in ("one", "two"):
        write_archive(warc_records(nothing), str(tmp_path / name))
    assert audit(spark, str(tmp_path / "one"), str(tmp_path / "two")).count() == 0
