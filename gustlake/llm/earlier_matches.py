"""Removal of byte strings that already occur in an earlier document; the first copy stays.

A byte goes if a string of `length` bytes that covers it also starts in a document with a smaller id.
Longest-previous-factor arrays give this: in the order of a suffix array, a suffix's longest earlier match
is with the nearest earlier suffix before or after it. As only matches of `length` bytes or more count,
runs of suffixes that share so long a prefix are all that is looked at, and within a run the earliest
document is the one that keeps its copy.

No suffix array spans the corpus. The smallest hash among the 16-byte strings in a string of `length`
bytes (its minimizer) is the same wherever the string occurs. So Spark first finds the minimizers that
several documents have, and then brings the text around them together, by minimizer. Each such group of
snippets is sorted alone. A minimizer that several documents of a task's input have is sent on once, and
equal snippets of a task's input are too, so a passage in a third of all documents is no hot key.

Defined results: null texts are empty; documents without an id come before all others; rows that repeat an
id never match each other; matches don't cross from one text into the next; an empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustlake.llm.repeated_passages import covered, join_runs, runs, same_anchor_together, smallest_within
from gustlake.llm.staging import staged
from gustlake.llm.tokens import Words, as_binary, byte_values, mix, pieces, rolling, text_bytes, window_starts, word_hashes

MATCH_BYTES = 50
ANCHOR_BYTES = 16
#: Suffixes that a task sorts at a time, unless one minimizer has more.
SORTED_AT_ONCE = 1_000_000


def _anchors(texts: pa.Array, length: int) -> tuple[np.ndarray, ...]:
    """The bytes of all texts, and each string's start, text, place in it, and minimizer."""
    data, offsets = text_bytes(texts)
    start, text = window_starts(offsets, length)
    if len(start) == 0:
        return data, start, text, start, np.zeros(0, np.uint64)
    smallest = smallest_within(rolling(byte_values(data), ANCHOR_BYTES), length - ANCHOR_BYTES + 1)
    return data, start, text, start - offsets[text], smallest[start]


def _anchors_of_texts(length: int):
    """(anchor, version, known) once for each text and minimizer; known if several texts here have it."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            _, _, text, _, anchor = _anchors(batch["text"], length)
            ends = runs(anchor, text)[:-1]
            anchor, text = anchor[ends], text[ends]
            order = np.lexsort([text, anchor])
            anchor, text = anchor[order], text[order]
            ends = runs(anchor, text)[:-1]
            anchor, text = anchor[ends], text[ends]
            ends = runs(anchor)
            known = np.repeat(np.diff(ends) > 1, np.diff(ends))
            # One of them also goes where the minimizers of other tasks are compared.
            tell = ends[:-1][np.diff(ends) > 1]
            index = np.concatenate([np.arange(len(anchor)), tell])
            known = np.concatenate([known, np.zeros(len(tell), bool)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[index].view(np.int64)), batch["version"].take(pa.array(text[index])), pa.array(known)],
                ["anchor", "version", "known"],
            )

    return run


def _shared_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(version, anchor) of minimizers known to be shared, and of those that occur twice here."""
    for table in same_anchor_together(batches, SORTED_AT_ONCE):
        anchor, known = table["anchor"].to_numpy(), table["known"].to_numpy()
        counted = np.flatnonzero(~known)
        ends = runs(anchor[counted])
        shared = known.copy()
        shared[counted] = np.repeat(np.diff(ends) > 1, np.diff(ends))
        yield from table.select(["version", "anchor"]).filter(pa.array(shared)).combine_chunks().to_batches()


def _earliest_copies(anchor: np.ndarray, order: np.ndarray, data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Which snippets have no equal in a document with smaller `order`."""
    if len(anchor) == 0:
        return np.zeros(0, bool)
    content = mix(word_hashes(data, Words(edges[:-1], edges[1:], edges)) ^ mix(anchor.astype(np.uint64)))
    sorted_ = np.lexsort([order, content])
    ends = runs(content[sorted_])
    first = np.empty(len(order), order.dtype)
    first[sorted_] = np.repeat(order[sorted_[ends[:-1]]], np.diff(ends))
    return order == first


def _ranks(ids: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Numbers in the order of the ids, equal for equal ids; null comes first."""
    return pc.rank(ids, "ascending", null_placement="at_start", tiebreaker="dense").to_numpy(zero_copy_only=False).astype(np.int64)


def _take(data: np.ndarray, begin: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches of data that begin at `begin`, in a row, and where each begins there."""
    edges = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
    return data[np.arange(edges[-1]) - np.repeat(edges[:-1] - begin, size)], edges


def _snippets(length: int):
    """The text around each shared minimizer: all strings that have it, as one piece.

    A piece that a document with a smaller id has here too is known to go, and is sent without its bytes.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 2 << 20):
            data, start, text, at, anchor = _anchors(batch["text"], length)
            lists = batch["anchors"]
            owner = np.repeat(np.arange(len(batch)), lists.value_lengths().fill_null(0).to_numpy())
            wanted = mix(lists.flatten().to_numpy().view(np.uint64) ^ mix(owner.astype(np.uint64)))
            found = np.flatnonzero(np.isin(mix(anchor ^ mix(text.astype(np.uint64))), wanted))
            ends = runs(text[found], anchor[found], found - np.arange(len(found)))
            first, n = found[ends[:-1]], np.diff(ends)
            # Half of the minimizer is enough to bring snippets together; their bytes are compared in any case.
            text, anchor, start, at = text[first], (anchor[first] >> np.uint64(32)).astype(np.int32), start[first], at[first]
            sent = _earliest_copies(anchor, _ranks(batch["id"])[text], *_take(data, start, n + length - 1))
            # What is known to go has no bytes to compare, so neighbours become one piece.
            alone = np.ones(len(n), bool)
            alone[1:] = sent[1:] | sent[:-1] | (text[1:] != text[:-1]) | (start[1:] != start[:-1] + n[:-1])
            begin = np.flatnonzero(alone)
            n = np.add.reduceat(n, begin) if len(n) else n
            text, anchor, start, at, sent = (x[begin] for x in (text, anchor, start, at, sent))
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch[c].take(pa.array(text)) for c in ("id", "version")),
                    pa.array(anchor),
                    pa.array(~sent),
                    pa.array(at),
                    pa.array(n),
                    as_binary(*_take(data, start, np.where(sent, n + length - 1, 0))),
                ],
                ["id", "version", "anchor", "known", "at", "n", "snippet"],
            )

    return run


def _common_prefixes(group: np.ndarray, data: np.ndarray, start: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes that share their first `length` bytes with others of their group, in suffix order.

    Returns them and the number of the run of equal prefixes that each is in. They are sorted by eight bytes
    at a time, and whatever has no neighbour with the same bytes leaves at once.
    """
    words = np.ndarray(max(0, len(data) - 7), ">u8", np.ascontiguousarray(data), strides=(1,))
    suffixes = np.arange(len(start))
    for step in (*range(0, length - 8, 8), length - 8):
        key = words[start[suffixes] + step].astype(np.uint64)
        order = np.lexsort([key, group])
        ends = runs(group[order], key[order])
        size = np.diff(ends)
        shared = np.repeat(size > 1, size)
        suffixes, group = suffixes[order[shared]], np.repeat(np.arange(len(size)), size)[shared]
    return suffixes, group


def matched_earlier(
    anchor: np.ndarray, order: np.ndarray, data: np.ndarray, edges: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """(snippet, place) of every string of `length` bytes that a snippet with smaller `order` has too.

    Snippet i holds data[edges[i] : edges[i + 1]]; only those with one anchor can share a string.
    """
    start, snippet = window_starts(edges, length)
    suffixes, run = _common_prefixes(anchor[snippet], data, start, length)
    # The longest previous factor is as long as `length` if a suffix with smaller order comes before or
    # after in the same run. Runs are set apart by more than any order, so each begins its own minimum.
    owner = order[snippet[suffixes]].astype(np.int64)
    apart = run * (int(owner.max(initial=0)) + 1)
    previous = np.minimum.accumulate(owner - apart) + apart
    following = np.minimum.accumulate((owner + apart)[::-1])[::-1] - apart
    later = np.sort(suffixes[(previous < owner) | (following < owner)])
    return snippet[later], start[later] - edges[snippet[later]]


def _compare(length: int):
    """(id, version, at, n) for each run of strings that an earlier document has."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in same_anchor_together(batches, SORTED_AT_ONCE):
            result = ["id", "version", "at", "n"]
            yield from table.filter(table["known"]).select(result).combine_chunks().to_batches()
            table = table.filter(pc.invert(table["known"])).combine_chunks()
            anchor, at, n = (table[c].to_numpy() for c in ("anchor", "at", "n"))
            order, size = _ranks(table["id"]), n + length - 1
            data, edges = np.frombuffer(b"".join(table["snippet"].to_pylist()), np.uint8), np.concatenate([[0], np.cumsum(size)])
            # Later copies of a whole snippet go whole; only what is left has to be sorted.
            left = _earliest_copies(anchor, order, data, edges)
            whole, left = np.flatnonzero(~left), np.flatnonzero(left)
            which, place = matched_earlier(anchor[left], order[left], *_take(data, edges[left], size[left]), length)
            ends = runs(which, place - np.arange(len(place)))
            part, first = left[which[ends[:-1]]], place[ends[:-1]]
            out = table.select(["id", "version"]).take(pa.array(np.concatenate([whole, part])))
            out = out.append_column("at", pa.array(np.concatenate([at[whole], at[part] + first])))
            yield from out.append_column("n", pa.array(np.concatenate([n[whole], np.diff(ends)]))).combine_chunks().to_batches()

    return run


def _remove(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            data, offsets = text_bytes(batch["text"])
            gone = np.zeros(len(data), bool)
            for i, (at, n) in enumerate(zip(batch["at"], batch["n"], strict=True)):
                if at.is_valid:
                    begin, end = offsets[i : i + 2]
                    gone[begin:end] = covered(end - begin, at.values.to_numpy(), n.values.to_numpy(), length)
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            inner = offsets[:-1][np.diff(offsets) > 0]
            begins[inner] = gone[inner]
            count = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
            edges = np.concatenate([[0], np.cumsum(~gone)])[offsets]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], *map(pa.array, (np.diff(offsets), count(gone), count(begins))), as_binary(data[~gone], edges)],
                ["id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return run


def without_earlier_matches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = MATCH_BYTES) -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept) of every row; kept holds the bytes that stay.

    They are binary, as a match may begin or end within a character.
    """
    kind = dict(docs.dtypes)[id_col]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.hash(text_col).alias("version"))
    by_anchor = F.when(F.col("known"), F.col("version")).otherwise(F.col("anchor"))

    anchors = texts.select("text", F.xxhash64("id").alias("version")).mapInArrow(
        _anchors_of_texts(length), "anchor long, version long, known boolean"
    )
    together = anchors.repartition(by_anchor).sortWithinPartitions("anchor")
    shared = together.mapInArrow(_shared_anchors, "version long, anchor long")
    lists = staged(shared.groupBy("version").agg(F.collect_set("anchor").alias("anchors")))

    columns = f"id {kind}, version int, anchor int, known boolean, at long, n long, snippet binary"
    around = texts.join(lists.withColumnRenamed("version", "list"), F.xxhash64("id") == F.col("list")).drop("list")
    snippets = around.mapInArrow(_snippets(length), columns)
    together = snippets.repartition(by_anchor).sortWithinPartitions("anchor")
    found = staged(together.mapInArrow(_compare(length), f"id {kind}, version int, at long, n long"))
    kept = join_runs(texts, found).mapInArrow(
        _remove(length), f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"
    )
    return kept.withColumnRenamed("id", id_col)
