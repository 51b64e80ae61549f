"""Benchmark passages in documents, found also where they were edited.

Every verbatim excerpt of EXCERPT_BYTES or more is found, wherever in an item it begins; that is about
ten words. For this, benchmark items are cut into overlapping segments that start so close to each other
that each such excerpt holds a whole one. By the q-gram lemma, a document that holds a
segment with at most k edits shares all but k * q of the segment's q-grams with it, and all of them on
nearly the same diagonal (position in the document less position in the segment). So shared q-grams are
counted per segment in overlapping bands of diagonals, only bands with enough of them are kept, and
each is verified by a banded alignment. The q-grams that most segments share are left out of both the
counts and the bound.

Texts are compared as UTF-8 bytes, with A-Z lower-cased and any white space as a space. The benchmark
goes to the tasks in blocks of bounded size, each searched in all documents.

Defined results: null texts hold nothing; a null item and items of fewer than SHORTEST_ITEM bytes are never found,
as a name or a common phrase is no sign of a leak;
rows that repeat an id are judged each by its own text; items with one text are all reported.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustlake.llm.tokens import pieces, text_bytes

Q = 8
#: The shortest excerpt that is always found.
EXCERPT_BYTES = 64
#: The shortest item that is searched for, about seven words.
SHORTEST_ITEM = 40
SEGMENT_BYTES = 48
STRIDE = EXCERPT_BYTES - SEGMENT_BYTES + 1
EDITS_PERCENT = 8
#: A q-gram in more segments than this is left out, as far as the bound allows. One place in an item is in up to three.
COMMON = 6
#: Benchmark text that a task holds at a time; its index takes about 60 times as much.
BLOCK_BYTES = 2 << 20
_TABLE_BITS = 22

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[ord("A") : ord("Z") + 1] += 32
_PLAIN[0x09:0x0E] = 0x20


def _grams(data: np.ndarray) -> np.ndarray:
    """The q-gram at each position as one integer; empty if the data is shorter."""
    data = np.ascontiguousarray(data)
    return np.ndarray(max(0, len(data) - Q + 1), "<u8", data, strides=(1,)) if len(data) >= Q else np.zeros(0, "<u8")


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _TABLE_BITS)


class Segments(NamedTuple):
    """Segments of benchmark items, and the sorted q-grams by which they are looked up."""

    item: np.ndarray
    data: np.ndarray
    length: np.ndarray
    edits: np.ndarray
    needed: np.ndarray
    grams: np.ndarray
    segment: np.ndarray
    at: np.ndarray


def cut_segments(texts: list[str | None]) -> Segments:
    """Index the items; each segment starts STRIDE bytes after the one before, the last ends its item."""
    item, parts = [], []
    for i, text in enumerate(texts):
        data = _PLAIN[np.frombuffer((text or "").encode(), np.uint8)]
        last = max(0, len(data) - SEGMENT_BYTES)
        for start in [*range(0, last, STRIDE), last] if len(data) >= SHORTEST_ITEM else []:
            item.append(i)
            parts.append(data[start : start + SEGMENT_BYTES])
    length = np.array([len(p) for p in parts], np.int64)
    data = np.zeros((len(parts), SEGMENT_BYTES), np.uint8)
    for k, part in enumerate(parts):
        data[k, : len(part)] = part
    count = length - Q + 1
    edits = np.minimum(length * EDITS_PERCENT // 100, (count - 1) // Q)
    grams = np.concatenate([_grams(p) for p in parts]) if parts else np.zeros(0, "<u8")
    segment = np.repeat(np.arange(len(parts)), count)
    at = np.arange(len(grams)) - np.repeat(np.cumsum(count) - count, count)
    order = np.argsort(grams, kind="stable")
    _, which, uses = np.unique(grams, return_inverse=True, return_counts=True)
    rarest = np.lexsort([uses[which], segment])
    rank = np.empty(len(grams), np.int64)
    rank[rarest] = at
    kept = (uses[which] <= COMMON) | (rank <= (edits * Q)[segment])
    needed = np.bincount(segment[kept], minlength=len(parts)) - edits * Q
    order = order[kept[order]]
    return Segments(np.array(item, np.int64), data, length, edits, needed, grams[order], segment[order], at[order])


def _candidates(data: np.ndarray, index: Segments, table: np.ndarray) -> tuple[np.ndarray, ...]:
    """(segment, first diagonal of a band) wherever a band holds enough shared q-grams."""
    grams = _grams(data)
    found = np.flatnonzero(table[_slot(grams)])
    low = np.searchsorted(index.grams, grams[found], "left")
    n = np.searchsorted(index.grams, grams[found], "right") - low
    entry = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
    segment = index.segment[entry]
    diagonal = np.repeat(found, n) - index.at[entry] + SEGMENT_BYTES
    width = index.edits[segment] + 1
    band = diagonal // width
    keys = np.concatenate([segment << 40 | band, segment << 40 | np.maximum(band - 1, 0)])
    keys, counts = np.unique(keys, return_counts=True)
    segment, band = keys >> 40, keys & ((1 << 40) - 1)
    enough = counts >= index.needed[segment]
    segment, band = segment[enough], band[enough]
    return segment, band * (index.edits[segment] + 1) - SEGMENT_BYTES


def _fewest_edits(segments: np.ndarray, length: np.ndarray, regions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edit distance of each segment to the best part of its region, and where that part ends."""
    columns = np.arange(regions.shape[1] + 1, dtype=np.int32)
    costs = np.zeros((len(segments), len(columns)), np.int32)
    out = costs.copy()
    for row in range(segments.shape[1]):
        step = np.empty_like(costs)
        step[:, 0] = row + 1
        step[:, 1:] = np.minimum(costs[:, :-1] + (segments[:, row, None] != regions), costs[:, 1:] + 1)
        costs = np.minimum.accumulate(step - columns, axis=1) + columns
        out[length == row + 1] = costs[length == row + 1]
    return out.min(1), out.argmin(1)


def _matches(texts: pa.Array, index: Segments) -> tuple[np.ndarray, ...]:
    """(text, item, edits, first byte) of each segment found in a batch of texts."""
    table = np.zeros(1 << _TABLE_BITS, bool)
    table[_slot(index.grams)] = True
    data, offsets = text_bytes(texts)
    data = _PLAIN[data]
    last = max(0, len(data) - 1)
    segment, diagonal = _candidates(data, index, table)
    slack = int(index.edits.max(initial=0)) + 1
    found = [np.zeros((0, 4), np.int64)]
    for part in np.array_split(np.arange(len(segment)), len(segment) // 2000 + 1) if len(segment) else ():
        s, start = segment[part], diagonal[part]
        # A region holds one text only: that of the band's middle. Zero bytes stand for what lies outside.
        text = np.searchsorted(offsets, np.clip(start + index.length[s] // 2, 0, last), "right") - 1
        at = start[:, None] - slack + np.arange(SEGMENT_BYTES + 4 * slack)
        inside = (at >= offsets[text][:, None]) & (at < offsets[text + 1][:, None])
        edits, end = _fewest_edits(index.data[s], index.length[s], np.where(inside, data[np.clip(at, 0, last)], 0))
        begin = np.maximum(at[:, 0] + end - index.length[s] - offsets[text], 0)
        found.append(np.stack([text, index.item[s], edits, begin], 1)[edits <= index.edits[s]])
    # Overlapping bands may both have led to one place.
    return tuple(np.unique(np.concatenate(found), axis=0).T)


def _blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[tuple[list, Segments]]:
    """The benchmark's ids and segments, in parts of bounded size."""
    items = benchmark.select(item_col, F.col(text_col).alias("text")).where("text is not null")
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        yield [row[0] for row in rows], cut_segments([row[1] for row in rows])


def find_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """One row per document and benchmark item of which it holds a segment.

    n_segments counts the places found, edits is the fewest edits among them, and at_byte is about where
    the first begins.
    """
    kind, item_kind = dict(docs.dtypes)[id_col], dict(benchmark.dtypes)[item_col]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def search(ids: list, index: Segments):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches, "text"):
                text, item, edits, begin = _matches(batch["text"], index)
                columns = [batch["id"].take(pa.array(text)), pa.array([ids[i] for i in item]), pa.array(edits), pa.array(begin)]
                if len(text):
                    yield pa.RecordBatch.from_arrays(columns, ["id", "item", "edits", "at_byte"])

        return texts.mapInArrow(run, f"id {kind}, item {item_kind}, edits long, at_byte long")

    found = reduce(DataFrame.union, (search(*block) for block in _blocks(benchmark, item_col, text_col)))
    return found.groupBy(F.col("id").alias(id_col), F.col("item").alias(item_col)).agg(
        F.count("*").alias("n_segments"), F.min("edits").alias("edits"), F.min("at_byte").alias("at_byte")
    )


def without_passages(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """The documents that hold no segment of the benchmark, with their columns as they were."""
    for _, index in _blocks(benchmark, item_col, item_text_col):

        def run(batches: Iterable[pa.RecordBatch], index: Segments = index) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches, text_col):
                clean = np.ones(len(batch), bool)
                clean[_matches(batch[text_col], index)[0]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
