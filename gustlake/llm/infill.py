"""Documents rearranged to teach a model to fill in a gap: what comes before it and after it, then the gap.

A document is a piece table: a list of pieces, each a stretch of an unchanging buffer. Cutting splits a
piece, an arrangement puts pieces in another order with marks between them, and restoring drops the
marks and applies the inverse order. Text is copied only where it is written out; checksums read it piece
by piece.

Where a document is cut and which arrangement it gets follow from a checksum of its id, so a run that is
repeated gives the same result on any cluster.

Defined results: null and empty texts and texts that hold a mark stay plain; documents without an id are
all treated as if they had one and the same; repeated rows get equal results; an empty table gives an
empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustlake.llm.tokens import pieces

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: For each arrangement, the marks in their order and which part of the document follows each: 0 is the
#: prefix, 1 the middle, 2 the suffix.
ARRANGEMENTS = {
    "psm": ((PREFIX, 0), (SUFFIX, 2), (MIDDLE, 1)),
    "spm": ((SUFFIX, 2), (PREFIX, 0), (MIDDLE, 1)),
}
PLAIN = "plain"
#: Shares in hundredths: documents that are rearranged at all, and those of them that begin with the suffix.
REARRANGED, SUFFIX_FIRST = 90, 20
_BLOCK = 1 << 20


class Piece(NamedTuple):
    """The characters of `buffer` from `start` up to `end`."""

    buffer: str
    start: int
    end: int

    def split(self, at: int) -> tuple[Piece, Piece]:
        """The piece in two, the first of which has `at` characters."""
        return self._replace(end=self.start + at), self._replace(start=self.start + at)


def whole(text: str) -> Piece:
    return Piece(text, 0, len(text))


def arrange(parts: list[Piece], form: str) -> list[Piece]:
    """Prefix, middle and suffix in the order of the form, with its marks."""
    return [piece for mark, part in ARRANGEMENTS[form] for piece in (whole(mark), parts[part])]


def restore(output: str, form: str) -> list[Piece]:
    """The document that `arrange` has made `output` of."""
    if form == PLAIN:
        return [whole(output)]
    parts, rest = [whole("")] * 3, whole(output)
    order = ARRANGEMENTS[form]
    for (mark, part), (following, _) in zip(order, [*order[1:], (None, None)], strict=True):
        _, rest = rest.split(len(mark))
        end = len(output) if following is None else output.index(following, rest.start)
        parts[part], rest = rest.split(end - rest.start)
    return parts


def written(document: list[Piece]) -> str:
    return "".join(piece.buffer[piece.start : piece.end] for piece in document)


def checksum(document: list[Piece]) -> str:
    """SHA-256 of the document in UTF-8, read block by block."""
    digest = hashlib.sha256()
    for piece in document:
        for at in range(piece.start, piece.end, _BLOCK):
            digest.update(piece.buffer[at : min(at + _BLOCK, piece.end)].encode())
    return digest.hexdigest()


def cut(text: str, key: str) -> tuple[str, list[Piece]]:
    """The form that the key gives the text, and its prefix, middle and suffix; a plain text is one piece."""
    digest = hashlib.sha256(key.encode()).hexdigest()
    one, other, share, kind = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or share % 100 >= REARRANGED or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return PLAIN, [whole(text)]
    first, second = sorted((one % (len(text) + 1), other % (len(text) + 1)))
    prefix, rest = whole(text).split(first)
    return "spm" if kind % 100 < SUFFIX_FIRST else "psm", [prefix, *rest.split(second - first)]


def _rearrange(seed: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            rows = []
            for key, text in zip(batch["key"].to_pylist(), batch["text"].to_pylist(), strict=True):
                text = text or ""
                form, parts = cut(text, f"{seed}:{key or ''}")
                document = parts if form == PLAIN else arrange(parts, form)
                sizes = [None, None] if form == PLAIN else [part.end - part.start for part in parts[:2]]
                rows.append((len(text), form, *sizes, written(document), checksum(document)))
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string())
            columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], *(pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True))],
                ["id", "n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"],
            )

    return run


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1) -> DataFrame:
    """(id, n, form, prefix_chars, middle_chars, output, output_sha256) of every row; n counts characters."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(id_col).cast("string").alias("key"), F.col(text_col).alias("text"))
    columns = "n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string"
    return texts.mapInArrow(_rearrange(seed), f"id {dict(docs.dtypes)[id_col]}, {columns}").withColumnRenamed("id", id_col)


def _restore(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "output"):
        documents = [restore(*row) for row in zip(batch["output"].to_pylist(), batch["form"].to_pylist(), strict=True)]
        added = [pa.array([f(d) for d in documents], pa.string()) for f in (written, checksum)]
        kept = [name for name in batch.schema.names if name != "output"]
        yield pa.RecordBatch.from_arrays([*(batch[name] for name in kept), *added], [*kept, "text", "restored_sha256"])


def restore_documents(rearranged: DataFrame) -> DataFrame:
    """The rows of `fill_in_middle` with the original text, rebuilt from output and form alone, in place of the output."""
    kept = [f"`{name}` {kind}" for name, kind in rearranged.dtypes if name != "output"]
    return rearranged.mapInArrow(_restore, ", ".join([*kept, "text string", "restored_sha256 string"]))
