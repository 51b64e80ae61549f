"""Packing of tokenized documents into fixed-length training sequences.

How documents are combined depends only on how many there are of each length, so the plan is made
from a table of at most `capacity` counts, whatever the corpus. A sequence starts with the longest
length left. Its gap is then looked up among the lengths left and among their sums in pairs and
triples; a combination that fills the gap exactly completes it, else the longest length that fits
goes in and the search starts again. Each combination is used as often as its counts allow. Spark
then numbers the documents of each length and gives each number its place.

Defined results: a null text is empty, and an empty text is only the separator; repeated rows are
packed as often as they occur; an empty table gives an empty result.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustlake.llm.staging import staged

CAPACITY = 2048
SEPARATOR_ID = 0
#: Documents of one length are numbered in so many groups, so that a very common length is no single task.
NUMBERING_GROUPS = 256

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG = 50_000
_LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % _LONG)


class Tokenizer(NamedTuple):
    """Encoders with one vocabulary: the first splits a text into words, the other takes it as one piece."""

    text: tiktoken.Encoding
    one_piece: tiktoken.Encoding


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> Tokenizer:
    """The byte-level BPE vocabulary of a tokenizers JSON file, with tiktoken's faster encoder.

    Both give the same ids if ids follow the order of merges, which is checked.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    vocabulary, special = spec["model"]["vocab"], {token["content"]: token["id"] for token in spec.get("added_tokens", ())}
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in spec["model"]["merges"]]
    ids = [vocabulary[token] for token in merged]
    if ids != sorted(ids):
        raise ValueError(f"{path}: ids don't follow the order of merges")
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    encoder = lambda pattern: tiktoken.Encoding(os.path.basename(path), pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)
    return Tokenizer(encoder(_SPLIT), encoder("(?s:.+)"))


def encode(tokenizer: Tokenizer, text: str) -> list[int]:
    """The ids of a text, in which special tokens count as such.

    White space before a word is merged alone, but for its last character. Very long stretches of it are
    encoded apart, as looking for their end is more than the encoder can do.
    """
    ids, at = [], 0
    for space in _LONG_SPACE.finditer(text) if len(text) > _LONG else ():
        end = space.end() - (space.end() < len(text))
        ids += tokenizer.text.encode(text[at : space.start()], allowed_special="all")
        ids += tokenizer.one_piece.encode_ordinary(text[space.start() : end])
        at = end
    return ids + tokenizer.text.encode(text[at:], allowed_special="all")


class Slots(NamedTuple):
    """Places for documents, sorted by length and number: from `first` on, each goes one sequence further."""

    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def _exact_fill(gap: int, left: list[int], have: int, mirrored: int, capacity: int) -> list[int]:
    """One, two or three lengths that are left and add up to `gap`, or none.

    Bit n of `have` says that length n is left, and bit capacity - n of `mirrored` says the same, so one
    shift and one AND look up all pairs with a given sum.
    """
    if left[gap]:
        return [gap]

    def pair(total: int) -> list[int]:
        both = have & (mirrored >> (capacity - total))
        while both:
            one = both.bit_length() - 1
            if one != total - one or left[one] > 1:
                return [one, total - one]
            both ^= 1 << one
        return []

    if found := pair(gap):
        return found
    rest = have & ((1 << gap) - 1)
    while rest:
        one = rest.bit_length() - 1
        rest ^= 1 << one
        if (found := pair(gap - one)) and left[one] > found.count(one):
            return [one, *found]
    return []


def plan_sequences(counts: Mapping[int, int], capacity: int = CAPACITY) -> Slots:
    """Where the documents of each length go."""
    left = [0] * (capacity + 1)
    for length, n in counts.items():
        left[length] = n
    have = sum(1 << length for length, n in enumerate(left) if n)
    used, slots, sequence = [0] * (capacity + 1), [], 0
    while have:
        mirrored = int(f"{have:0{capacity + 1}b}"[::-1], 2)
        taken, gap = [], capacity
        while gap:
            exact = _exact_fill(gap, left, have, mirrored, capacity) if taken else []
            fits = have & ((2 << gap) - 1)
            if not exact and not fits:
                break
            for length in exact or [fits.bit_length() - 1]:
                taken.append(length)
                gap -= length
                left[length] -= 1
                if not left[length]:
                    have ^= 1 << length
                    mirrored ^= 1 << (capacity - length)
        times = 1 + min(left[length] // taken.count(length) for length in set(taken))
        offset = 0
        for length in taken:
            slots.append((length, used[length], sequence, offset))
            used[length] += times
            left[length] -= times - 1
            if not left[length]:
                have &= ~(1 << length)
            offset += length
        sequence += times
    return Slots(*np.array(sorted(slots), np.int64).reshape(-1, 4).T)


def _cut(tokenizer: str, capacity: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_tokenizer(tokenizer)
        for batch in batches:
            rows: list[tuple] = []
            for i, text in enumerate(batch["text"]):
                ids = np.array([*encode(encoding, text.as_py() or ""), SEPARATOR_ID], "<u4")
                ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                for piece, end in enumerate(ends):
                    start = max(0, end - capacity)
                    rows.append((i, piece, start, end - start, zlib.crc32(ids[start:end])))
            row, *values = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(row)), *map(pa.array, values)], ["id", "piece", "start", "length", "ids_crc32"]
            )

    return run


def _place(slots: Slots):
    keys = slots.length << 48 | slots.first

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch[c].to_numpy() for c in ("length", "number"))
            slot = np.searchsorted(keys, length << 48 | number, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch[c] for c in batch.schema.names[:-1]),
                    pa.array(slots.sequence[slot] + number - slots.first[slot]),
                    pa.array(slots.offset[slot]),
                ],
                [*batch.schema.names[:-1], "sequence_id", "offset"],
            )

    return run


def pack(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None, capacity: int = CAPACITY
) -> DataFrame:
    """One row per piece: its tokens' range in its document, their checksum, and its place in a sequence.

    Only documents longer than a sequence are cut; all their pieces but the first are full sequences.
    `tokenizer` is a path on every machine, by default that of byte_bpe_50k.json in $TOKENIZER_DIR.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    kind = dict(docs.dtypes)[id_col]
    columns = f"id {kind}, piece long, start long, length long, ids_crc32 long"
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    pieces = staged(texts.mapInArrow(_cut(tokenizer, capacity), columns))

    grouped = pieces.withColumn("salt", F.pmod(F.xxhash64("id", "piece"), F.lit(NUMBERING_GROUPS)))
    counts = staged(grouped.groupBy("length", "salt").count())
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "salt").orderBy("id", "piece", "ids_crc32")
    numbered = grouped.join(starts, ["length", "salt"]).select(
        *pieces.columns, (F.col("before") + F.row_number().over(within) - 1).alias("number")
    )
    slots = plan_sequences({row[0]: row[1] for row in counts.groupBy("length").agg(F.sum("count")).collect()}, capacity)
    return numbered.mapInArrow(
        _place(slots), columns + ", sequence_id long, offset long"
    ).select(F.col("id").alias(id_col), F.col("piece").cast("int"), "start", "length", "ids_crc32", "sequence_id", "offset")
