"""Draw the bounded labelled samples that the text models learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A long text is learned from this many excerpts, from its beginning to its end.
EXCERPTS = 8


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: the CRC-32 of its id, written as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def excerpts(text: Column, max_bytes: int) -> Column:
    """The UTF-8 bytes of a text in an array: whole up to ``max_bytes``, else as equally spaced excerpts of that size in all."""
    data, size, length = text.cast("binary"), F.octet_length(text), max_bytes // EXCERPTS
    starts = [((size - length) * F.lit(i / (EXCERPTS - 1))).cast("int") + 1 for i in range(EXCERPTS)]
    spread = F.array(*[F.substring(data, start, F.lit(length)) for start in starts])
    return F.when(size <= max_bytes, F.array(data)).otherwise(spread)


def labelled_texts(
    docs: DataFrame, labels: DataFrame, per_label: int, max_bytes: int, text_column: str = "text"
) -> list[tuple[str, object]]:
    """About ``per_label`` (text, label) pairs of each label, in the order of their ids.

    ``labels`` has the columns (doc_id, label). Rows are drawn by a hash of the
    id, at a rate set from the count of each label, so no label's rows ever meet
    in one task and reruns draw the same rows. Texts longer than ``max_bytes``
    are represented by excerpts, which bounds what reaches the driver.
    """
    known = labels.where(F.col("label").isNotNull() & F.col("doc_id").isNotNull())
    counts = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    if not counts:
        return []
    rate = F.create_map(*[F.lit(x) for label, n in counts.items() for x in (label, min(1.0, per_label / n))])
    draw = F.shiftrightunsigned(F.xxhash64("doc_id"), 11).cast("double") / F.lit(float(2**53))
    drawn = {row["doc_id"]: row["label"] for row in known.where(draw < rate[F.col("label")]).collect()}
    text = F.col(text_column)
    rows = (
        docs.where(F.col("doc_id").isin(list(drawn)) & text.isNotNull())
        .select("doc_id", excerpts(text, max_bytes).alias("parts"))
        .collect()
    )
    # An excerpt may begin or end inside a character, which is then left out.
    texts = sorted((row["doc_id"], " ".join(part.decode("utf-8", "ignore") for part in row["parts"])) for row in rows)
    return [(text, drawn[doc_id]) for doc_id, text in texts]
