"""Removal of word passages that occur more than once anywhere in the corpus.

Every window of `length` consecutive words gets a Rabin-Karp hash, and Spark counts the hashes. All
words under a window that occurs at least twice go, so overlapping windows merge into maximal removed
intervals.

To shuffle few rows, neighbouring windows travel together. All windows around the smallest hash among
the shorter runs of words within them (their minimizer) make one row. Equal windows have equal
minimizers, so they meet in one partition. Of windows that repeat within a task's input only one is
sent on, so a passage that a third of all documents share is no hot key. A phrase shorter than a window
may stand in many different surroundings, though, and all their windows would meet at its minimizer. Such
minimizers are looked for first, and their windows are dealt by their own hashes instead.

Defined results: null and blank texts have no words; texts shorter than a window lose nothing; rows that
repeat an id are judged each by its own text, and rows that repeat it too lose all of it that a window
covers; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustlake.llm.staging import staged
from gustlake.llm.tokens import as_binary, find_words, mix, pieces, rolling, text_bytes, window_starts, word_hashes

WINDOW_WORDS = 35
#: Bytes of a window's hash that are sent; windows with different minimizers are never compared.
SENT_BYTES = 6
#: Windows that a task compares at a time, unless one minimizer has more.
COMPARED_AT_ONCE = 2_000_000
#: From so many different windows on, a minimizer's windows are dealt by their own hashes.
CROWD = 20_000
#: At most so many minimizers are dealt with in this way: each has more than its share of what all of them hold.
MOST_CROWDS = 100_000


def smallest_within(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each `width` consecutive values."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[: len(values) - (width - done)], values[width - done :]) if width > done else values


def runs(*keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys begin, and the end of the last one."""
    if len(keys[0]) == 0:
        return np.zeros(1, np.int64)
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.append(np.flatnonzero(new), len(new))


def _row(batch: pa.RecordBatch, text: np.ndarray, anchor: np.ndarray, at: np.ndarray, n: np.ndarray, sent: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [*(batch[c].take(pa.array(text)) for c in ("id", "version")), pa.array(anchor.view(np.int64)), pa.array(at), pa.array(n), sent],
        ["id", "version", "anchor", "at", "n", "hashes"],
    )


def _hashed(texts: pa.Array, length: int) -> tuple[np.ndarray, ...]:
    """Each window's start, text, place in it, hash and minimizer."""
    data, offsets = text_bytes(texts)
    words = find_words(data, offsets)
    start, text = window_starts(words.first, length)
    if len(start) == 0:
        return start, text, start, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    hashes, short = word_hashes(data, words), (length + 1) // 2
    anchor = smallest_within(rolling(hashes, short), length - short + 1)
    return start, text, start - words.first[text], rolling(hashes, length)[start], anchor[start]


def _crowded(length: int):
    """(anchor, windows): minimizers in more than one surrounding here, and how many different windows have them."""
    once = length - (length + 1) // 2 + 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            _, _, _, windows, anchor = _hashed(batch["text"], length)
            found, which, count = np.unique(anchor, return_inverse=True, return_counts=True)
            often = np.flatnonzero(count[which] > once)
            _, first = np.unique(windows[often], return_index=True)
            count = np.bincount(which[often[first]], minlength=len(found))
            often = count > once
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[often].view(np.int64)), pa.array(count[often])], ["anchor", "windows"]
            )

    return run


def crowded_anchors(texts: DataFrame, length: int = WINDOW_WORDS, crowd: int = CROWD) -> np.ndarray:
    """The minimizers, in order, that too many different windows have for one task.

    Which ones are found changes only where windows are compared, never the result.
    """
    counts = texts.select("text").mapInArrow(_crowded(length), "anchor long, windows long").groupBy("anchor")
    counts = staged(counts.agg(F.sum("windows").alias("windows")).where(F.col("windows") >= crowd))
    total = counts.agg(F.sum("windows")).first()[0] or 0
    rows = counts.where(F.col("windows") > total // MOST_CROWDS).select("anchor").toArrow()
    return np.sort(rows["anchor"].to_numpy().view(np.uint64))


def _windows(length: int, crowded: np.ndarray):
    """Rows of windows to compare, and without hashes, rows of windows already known to repeat."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            start, text, at, windows, anchor = _hashed(batch["text"], length)
            if len(start) == 0:
                continue
            if len(crowded):
                near = crowded[np.minimum(np.searchsorted(crowded, anchor), len(crowded) - 1)]
                anchor = np.where(near == anchor, mix(windows), anchor)
            _, first, which, count = np.unique(windows, return_index=True, return_inverse=True, return_counts=True)
            known = count[which] > 1
            sent = ~known
            sent[first] = True

            known = np.flatnonzero(known)
            ends = runs(text[known], known - np.arange(len(known)))
            begin = known[ends[:-1]]
            nothing = pa.nulls(len(begin), pa.binary())
            yield _row(batch, text[begin], mix(start[begin].astype(np.uint64) ^ windows[begin]), at[begin], np.diff(ends), nothing)

            sent = np.flatnonzero(sent)
            ends = runs(text[sent], anchor[sent], sent - np.arange(len(sent)))
            begin = sent[ends[:-1]]
            low = np.ascontiguousarray(windows[sent].view(np.uint8).reshape(-1, 8)[:, :SENT_BYTES])
            yield _row(batch, text[begin], anchor[begin], at[begin], np.diff(ends), as_binary(low.ravel(), ends * SENT_BYTES))

    return run


def same_anchor_together(batches: Iterable[pa.RecordBatch], enough: int) -> Iterator[pa.Table]:
    """Rows sorted by anchor in tables of about `enough` items, none of which splits an anchor.

    A row counts as its n items, or as one if it has no column n.
    """
    held: list[pa.RecordBatch] = []
    items = 0
    for batch in batches:
        anchor = batch["anchor"].to_numpy()
        last = int(np.searchsorted(anchor, anchor[-1])) if len(batch) else 0
        if items >= enough and (last or (len(batch) and held[-1]["anchor"][-1].as_py() != anchor[0])):
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held, items, batch = [], 0, batch.slice(last)
        if len(batch):
            held.append(batch)
            items += int(batch["n"].to_numpy().sum()) if "n" in batch.schema.names else len(batch)
    if held:
        yield pa.Table.from_batches(held)


def _repeated(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, version, at, n) for each run of windows that occur at least twice."""
    for table in same_anchor_together(batches, COMPARED_AT_ONCE):
        result = ["id", "version", "at", "n"]
        known = table.filter(table["hashes"].is_null())
        yield from known.select(result).combine_chunks().to_batches()
        table = table.filter(table["hashes"].is_valid())
        count, anchor, at = (table[c].to_numpy() for c in ("n", "anchor", "at"))
        low = np.zeros((count.sum(), 8), np.uint8)
        low[:, :SENT_BYTES] = np.frombuffer(b"".join(table["hashes"].to_pylist()), np.uint8).reshape(-1, SENT_BYTES)
        row = np.repeat(np.arange(len(count)), count)
        keys = mix(low.view(np.uint64).ravel() ^ mix(anchor.view(np.uint64))[row])
        _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
        found = np.flatnonzero(times[which] > 1)
        ends = runs(row[found], found - np.arange(len(found)))
        begin = found[ends[:-1]]
        place = at[row[begin]] + begin - (np.cumsum(count) - count)[row[begin]]
        out = table.select(["id", "version"]).take(pa.array(row[begin])).combine_chunks()
        for batch in out.append_column("at", pa.array(place)).append_column("n", pa.array(np.diff(ends))).to_batches():
            yield batch


def covered(size: int, at: np.ndarray, n: np.ndarray, length: int) -> np.ndarray:
    """Which of `size` items lie in a window of `length` that starts in one of the runs [at, at + n)."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + n + length - 1, -1)
    return np.cumsum(change[:-1]) > 0


def _remove(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            rows = []
            for text, at, n in zip(batch["text"].to_pylist(), batch["at"], batch["n"], strict=True):
                words = (text or "").encode().split()
                size = len(words)
                if at.is_valid:
                    gone = covered(size, at.values.to_numpy(), n.values.to_numpy(), length)
                    words = list(compress(words, ~gone))
                rows.append((size, size - len(words), b" ".join(words).decode()))
            sizes, removed, kept = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(sizes), pa.array(removed), pa.array(kept, pa.large_string()).cast(pa.string())],
                ["id", "n_words", "n_removed", "text"],
            )

    return run


def without_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = WINDOW_WORDS
) -> DataFrame:
    """(id, n_words, n_removed, text) of every row; the text holds the words that stay, one space apart."""
    kind = dict(docs.dtypes)[id_col]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("version"))
    crowded = crowded_anchors(texts, length)
    windows = texts.mapInArrow(_windows(length, crowded), f"id {kind}, version long, anchor long, at long, n long, hashes binary")
    together = windows.repartition("anchor").sortWithinPartitions("anchor")
    found = together.mapInArrow(_repeated, f"id {kind}, version long, at long, n long")
    kept = join_runs(texts, found).mapInArrow(_remove(length), f"id {kind}, n_words long, n_removed long, text string")
    return kept.withColumnRenamed("id", id_col)


def join_runs(texts: DataFrame, found: DataFrame) -> DataFrame:
    """Each text (id, version, text) with its runs as the arrays at and n, which are null if it has none."""
    lists = found.groupBy("id", "version").agg(F.collect_list(F.struct("at", "n")).alias("runs"))
    lists = lists.select(F.col("id").alias("run_id"), F.col("version").alias("run_version"), "runs.at", "runs.n")
    same = texts["id"].eqNullSafe(lists["run_id"]) & (texts["version"] == lists["run_version"])
    return texts.join(lists, same, "left").select("id", "text", "at", "n")
