"""Compare two replicas of a web archive and locate the records that differ.

Archives are WARC files, plain or compressed with gzip. Every record is hashed.
Hashes of the records that begin in the same range of offsets are hashed again,
in order, then those of wider ranges, whole files, groups of files and finally
the archive. Two replicas with the same root are equal. Otherwise only the
branches whose hashes differ are followed down to the damaged records.

Contents are read once per replica. All further steps work on the hashes, and
below the root only on those under a differing branch.
"""

from __future__ import annotations

import bisect
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlane.llm.common import stored

RECORD_END = "\r\n\r\n"
READ_BYTES = 1 << 16
GZIP = b"\x1f\x8b\x08"
FILE_GROUPS = 1024
# Ranges of offsets by the bits that an offset loses: 256 MB, 16 MB and 1 MB.
RANGES = {"range_256m": 28, "range_16m": 24, "range_1m": 20}
# The steps from the root of the tree down to the records of one small range.
STEPS = ["archive", "file_group", "file", *RANGES]

_LENGTH = re.compile(rb"\r\nContent-Length:[ \t]*([0-9]{1,18})[ \t]*\r\n", re.I)
_RECORD_ID = re.compile(rb"\r\nWARC-Record-ID:[ \t]*([^\r\n]*)", re.I)
_NEXT = b"\r\n\r\nWARC/1."


def warc_records(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """One WARC resource record per page, as text without its final empty lines; a null page is empty."""
    html = F.coalesce(F.col(html_column), F.lit(""))
    fields = {
        "WARC-Type": F.lit("resource"),
        "WARC-Record-ID": F.concat(F.lit("<urn:page:"), F.coalesce(F.col(id_column).cast("string"), F.lit("")), F.lit(">")),
        "WARC-Target-URI": F.regexp_replace(F.coalesce(F.col(url_column), F.lit("")), r"[\r\n]", " "),
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.octet_length(html).cast("string"),
    }
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
    return pages.select(F.concat(F.concat_ws("\r\n", F.lit("WARC/1.0"), *lines), F.lit(RECORD_END), html).alias("value"))


def write_archive(records: DataFrame, path: str) -> None:
    """Write the rows of :func:`warc_records` as gzip-compressed WARC files, one per task, to a new folder."""
    options = {"lineSep": RECORD_END, "compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
    records.write.options(**options).text(path)


def unpacked(content: bytes, at: int = 0, members: list[tuple[int, int]] | None = None) -> Iterator[bytes]:
    """The bytes of a file in parts, decompressed if it is gzip; ends early where the compressed data is broken.

    Reading begins at the gzip member at ``at``. ``members`` receives the position
    of each member, in the decompressed bytes and in the file. A last entry says
    where reading ended: at the end of the file or at the start of a broken member.
    """
    members = [] if members is None else members
    # A gzip file may be damaged in its first bytes, so other members tell it from a plain one too.
    if not at and not content.startswith(GZIP) and (content.startswith(b"WARC/") or next_member(content, 0) == len(content)):
        members.append((0, 0))
        yield content
        members.append((len(content), len(content)))
        return
    done = 0
    while at < len(content):
        members.append((done, at))
        reader, next_at, broken = zlib.decompressobj(31), at, False
        while not (reader.eof or broken) and next_at < len(content):
            packed = content[next_at : next_at + READ_BYTES]
            before = reader.copy()
            try:
                part = reader.decompress(packed)
            except zlib.error:
                part, broken = readable(before, packed), True
            next_at += len(packed) - len(reader.unused_data)
            done += len(part)
            yield part
        if broken or not reader.eof:
            break
        at = next_at  # each record may be compressed on its own
    members.append((done, at))


def readable(reader: zlib._Decompress, packed: bytes) -> bytes:
    """What ``reader`` makes of compressed bytes up to the one it fails at."""
    found = bytearray()
    try:
        for i in range(len(packed)):
            found += reader.decompress(packed[i : i + 1])
    except zlib.error:
        pass
    return bytes(found)


def next_member(content: bytes, at: int) -> int:
    """Position of the first gzip member from ``at`` on that begins with a record, or the size of the file."""
    while (at := content.find(GZIP, at)) >= 0:
        try:
            if zlib.decompressobj(31).decompress(content[at : at + READ_BYTES], 5) == b"WARC/":
                return at
        except zlib.error:
            pass
        at += 1
    return len(content)


def split_records(parts: Iterator[bytes]) -> Iterator[tuple[int, bytes]]:
    """(offset, record) of every record. One that breaks the format reaches up to the next that looks sound."""
    held, start, offset = bytearray(), 0, 0

    def fill(size: int) -> bool:
        """Hold at least ``size`` bytes from ``start`` on, if there are as many."""
        nonlocal start
        while len(held) - start < size:
            if start > 16 * READ_BYTES:
                del held[:start]
                start = 0
            part = next(parts, None)
            if part is None:
                return False
            held.extend(part)
        return True

    while fill(1):
        head = -1
        while head < 0 and len(held) - start < 16 * READ_BYTES:
            head = held.find(b"\r\n\r\n", start)
            if head < 0 and not fill(len(held) - start + 1):
                break
        length = _LENGTH.search(held, start, head + 2) if head >= 0 else None
        size = head + 4 - start + int(length[1]) + 4 if length else 0
        if not (size and held.startswith(b"WARC/1.", start) and fill(size) and held.endswith(b"\r\n\r\n", start, start + size)):
            size, found = 0, -1
            while found < 0 and fill(size + len(_NEXT)):
                found = held.find(_NEXT, start + size)
                size = len(held) - start - len(_NEXT) + 1
            size = found + 4 - start if found >= 0 else len(held) - start
        yield offset, bytes(memoryview(held)[start : start + size])
        start += size
        offset += size


def file_records(content: bytes) -> Iterator[tuple[int, int, bytes]]:
    """(member, offset, record) of every record of a file, and of every broken gzip member as it is stored.

    ``member`` is where the gzip member begins in which the record begins, 0 in a
    plain file. ``offset`` adds the record's position in the decompressed member,
    so damage to one member does not move the records of the next.
    """
    at = 0
    while at < len(content):
        members: list[tuple[int, int]] = []
        for start, record in split_records(unpacked(content, at, members)):
            begun, member = members[bisect.bisect(members, (start, len(content))) - 1]
            yield member, member + start - begun, record
        done, at = members[-1]
        if at < len(content):
            following = next_member(content, at + 1)
            yield at, at + done - members[-2][0], content[at:following]
            at = following


def record_hashes(spark: SparkSession, path: str) -> DataFrame:
    """(file, member, offset, length, record_id, hash) of every record below ``path``, placed as in :func:`file_records`.

    Files are named by their path in the archive, without the unique part that
    Spark gives to the files of one write. A file is held by one task at a time.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    names = ["path", "member", "offset", "length", "record_id", "hash"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                rows = []
                for member, offset, record in file_records(content.as_py()):
                    head = record.find(b"\r\n\r\n")
                    named = _RECORD_ID.search(record, 0, head if head >= 0 else len(record))
                    record_id = named[1].decode("utf-8", "replace") if named else None
                    rows.append((name.as_py(), member, offset, len(record), record_id, hashlib.sha256(record).digest()))
                kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
                columns = zip(*rows) if rows else [[]] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    found = files.select("path", "content").mapInArrow(
        run, "path string, member long, offset long, length long, record_id string, hash binary"
    )
    base = path.rstrip("/").rsplit("/", 1)[-1]
    inside = F.substring_index("path", f"/{base}/", -1)
    return found.select(F.regexp_replace(inside, "-[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", "").alias("file"), *names[1:])


def hash_tree(records: DataFrame) -> list[DataFrame]:
    """The levels of the tree over :func:`record_hashes`, from the root to the records.

    Each level has the columns of ``STEPS`` down to its own, which name the node,
    and a ``hash`` over the names and hashes of the node's children in order.
    """
    placed = records.select(
        "*",
        F.lit("archive").alias("archive"),
        F.pmod(F.xxhash64("file"), F.lit(FILE_GROUPS)).alias("file_group"),
        *[F.shiftright("offset", bits).alias(name) for name, bits in RANGES.items()],
    )
    levels, child = [placed], F.struct("offset", "member")
    for depth in range(len(STEPS), 0, -1):
        children = F.sort_array(F.collect_list(F.struct(child.alias("name"), F.hex("hash").alias("hash"))))
        listed = F.array_join(F.transform(children, lambda x: F.concat_ws(":", x["name"].cast("string"), x["hash"])), ",")
        level = levels[0].groupBy(STEPS[:depth]).agg(F.sha2(listed.cast("binary"), 256).cast("binary").alias("hash"))
        # The level above the records has one row per range; all others are worked out from it.
        levels.insert(0, stored(level, "archive-tree") if depth == len(STEPS) else level)
        child = F.col(STEPS[depth - 1])
    return levels


def audit(spark: SparkSession, first_path: str, second_path: str) -> DataFrame:
    """Records that differ between two replicas: (file, offset, record_id, damage, first_length, second_length).

    ``damage`` is ``changed``, or ``missing`` or ``added`` as seen from the first
    replica. Equal replicas give an empty result. An added or lost byte moves all
    later records of its file, which then differ too. A gzip member that can't be
    decompressed to its end is listed as a record of its own, besides those read
    from it before the damage; reading goes on at the next member.
    """
    trees = [hash_tree(stored(record_hashes(spark, path), "archive-hashes")) for path in (first_path, second_path)]
    branches = None
    for depth, sides in enumerate(zip(*trees)):
        if branches is not None:
            sides = [side.join(branches, STEPS[:depth], "left_semi") for side in sides]
        keys = STEPS[: depth + 1] if depth < len(STEPS) else [*STEPS, "member", "offset"]
        first, second = (
            side.select(*keys, F.struct(*[c for c in side.columns if c not in keys]).alias(name))
            for side, name in zip(sides, ("first", "second"))
        )
        differing = first.join(second, keys, "full").where(~F.col("first.hash").eqNullSafe(F.col("second.hash")))
        if depth < len(STEPS):
            branches = stored(differing.select(keys), "archive-branches")
    damage = F.when(F.col("second.hash").isNull(), "missing").when(F.col("first.hash").isNull(), "added")
    return differing.select(
        "file",
        "offset",
        F.coalesce("first.record_id", "second.record_id").alias("record_id"),
        damage.otherwise("changed").alias("damage"),
        F.col("first.length").alias("first_length"),
        F.col("second.length").alias("second_length"),
    )
