"""Near-duplicate documents: MinHash bands, sequential Bayesian verification and an exact last check.

A document's set holds its distinct five-word shingles, of words as they stand but for A-Z, which are
lower-cased. Two documents are linked if their sets' Jaccard similarity reaches the threshold, and a
document's component is what links reach from it.

1. Documents with equal sets form a class, and only one of each class goes on.
2. Classes that agree on all values of a MinHash band share a bucket. Each bucket's members are
   compared with one of them, its head, which joins groups of copies at a cost in proportion to their
   size. Members that this leaves outside their head's component are strays, and may still have links
   to others. In a small bucket a stray is compared with every member. Members of larger ones, which may
   hold a group of many thousand, are compared only if they share one of the rarest shingles of the one
   in the smaller component: by the prefix filter (Chaudhuri et al., 2006), no others can be similar enough.
3. A pair's signatures are compared a few values at a time. It is dropped once the posterior
   probability of a similarity at or over the threshold is below the chosen miss probability.
4. What survives is decided on the full sets.

Defined results: a null or blank text has an empty set and is linked with nothing; a text of fewer
words than a shingle is one shingle; rows that repeat an id are judged each by its own text; an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustlake.llm.graph import components
from gustlake.llm.staging import staged
from gustlake.llm.tokens import as_binary, find_words, mix, pieces, rolling, text_bytes, window_starts, word_hashes

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
BANDS, BAND_ROWS = 32, 4
#: Of all pairs at the threshold, the share that the comparison of signatures may drop.
MISS_PROBABILITY = 1e-5
#: Buckets of up to so many members are small.
SMALL_BUCKET = 16
#: About so many members of a bucket go to one task when buckets with strays are picked out.
MEMBERS_TOGETHER = 256
COMPARED_AT_ONCE = 16

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_RANDOM = np.random.Generator(np.random.PCG64(5))
_FLIPS = _RANDOM.integers(0, 1 << 32, BANDS * BAND_ROWS, np.uint32)
_FACTORS = _RANDOM.integers(0, 1 << 32, BANDS * BAND_ROWS, np.uint32) | np.uint32(1)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of all texts in a row, and where each text's begin."""
    data, offsets = text_bytes(texts)
    data = _LOWER[data]
    words = find_words(data, offsets)
    hashes, counts = word_hashes(data, words), words.counts()
    starts, text = window_starts(words.first, SHINGLE_WORDS)
    values = rolling(hashes, SHINGLE_WORDS)[starts]
    for length in range(1, SHINGLE_WORDS):
        if len(short := np.flatnonzero(counts == length)):
            at = np.searchsorted(text, short)
            values = np.insert(values, at, rolling(hashes, length)[words.first[short]])
            text = np.insert(text, at, short)
    first = np.searchsorted(text, np.arange(len(counts) + 1))
    for begin, end in zip(first[:-1], first[1:], strict=True):
        values[begin:end].sort()
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    return values[new], np.concatenate([[0], np.cumsum(new)])[first]


def signatures(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The MinHash values of each set, a row for each; those of an empty set are zero."""
    out = np.zeros((len(first) - 1, BANDS * BAND_ROWS), np.uint32)
    some = np.flatnonzero(np.diff(first))
    if len(some):
        short = (values >> np.uint64(32)).astype(np.uint32)
        for k in range(out.shape[1]):
            out[some, k] = np.minimum.reduceat((short ^ _FLIPS[k]) * _FACTORS[k], first[some])
    return out


def _print_sets(id_col: str, text_col: str):
    """Per document: the size and hash of its set, and its bucket in each band."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text_col):
            values, first = shingle_sets(batch[text_col])
            sums = np.zeros(len(values) + 1, np.uint64)
            np.cumsum(mix(values), out=sums[1:])
            minima = signatures(values, first).astype(np.uint64).reshape(len(batch), BANDS, BAND_ROWS)
            keys = np.arange(BANDS, dtype=np.uint64)[None, :] + np.uint64(1)
            for row in range(BAND_ROWS):
                keys = mix(keys ^ minima[:, :, row])
            size = np.diff(first)
            held = np.where(size[:, None] > 0, True, False).repeat(BANDS, 1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch[id_col],
                    pa.array(size),
                    pa.array((sums[first[1:]] - sums[first[:-1]]).view(np.int64)),
                    pa.ListArray.from_arrays(
                        pa.array(np.concatenate([[0], np.cumsum(held.sum(1))]), pa.int32()),
                        pa.array(keys[held].view(np.int64)),
                    ),
                ],
                ["id", "n_shingles", "set_hash", "buckets"],
            )

    return run


def _full_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: its set, and the low byte of each MinHash value."""
    for batch in pieces(batches, "text"):
        values, first = shingle_sets(batch["text"])
        low = signatures(values, first).astype(np.uint8)
        yield pa.RecordBatch.from_arrays(
            [batch["id"], as_binary(low, np.arange(len(batch) + 1) * low.shape[1]), as_binary(values, first)],
            ["id", "signature", "shingles"],
        )


def fewest_matches(similarity: float, miss: float) -> dict[int, int]:
    """After so many compared values, the fewest matches with which a pair can still be similar enough.

    The prior is uniform. Low bytes of different values agree once in 256, which counts in.
    """
    grid = (np.arange(4000) + 0.5) / 4000
    agree = grid + (1 - grid) / 256
    out = {}
    for n in range(COMPARED_AT_ONCE, BANDS * BAND_ROWS + 1, COMPARED_AT_ONCE):
        for matches in range(n + 1):
            density = matches * np.log(agree) + (n - matches) * np.log1p(-agree)
            density = np.exp(density - density.max())
            if density[grid >= similarity].sum() >= miss * density.sum():
                out[n] = matches
                break
    return out


def _may_be_similar(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sequential verification: the pairs that no comparison of signature values has ruled out."""
    needed = fewest_matches(SIMILARITY_PERCENT / 100, MISS_PROBABILITY)
    for batch in batches:
        one, other = (
            np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(len(batch), -1) for c in ("sign_a", "sign_b")
        )
        left, matches = np.arange(len(batch)), np.zeros(len(batch), int)
        for n, fewest in needed.items():
            now = slice(n - COMPARED_AT_ONCE, n)
            matches[left] += (one[left, now] == other[left, now]).sum(1)
            left = left[matches[left] >= fewest]
        yield batch.select(["a", "b"]).take(pa.array(left))


def _are_similar(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose full sets are similar enough."""
    for batch in batches:
        kept = []
        for one, other in zip(batch["set_a"], batch["set_b"], strict=True):
            one, other = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, other))
            both = np.sort(np.concatenate([one, other]))
            shared = int((both[1:] == both[:-1]).sum())
            kept.append(100 * shared >= SIMILARITY_PERCENT * (len(both) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) that are similar."""
    kind = dict(pairs.dtypes)["a"]

    def with_both(frame: DataFrame, column: str, name: str) -> DataFrame:
        for side in ("a", "b"):
            frame = frame.join(sets.select(F.col("id").alias(side), F.col(column).alias(f"{name}_{side}")), side)
        return frame

    likely = with_both(pairs, "signature", "sign").mapInArrow(_may_be_similar, f"a {kind}, b {kind}")
    return with_both(staged(likely), "shingles", "set").mapInArrow(_are_similar, f"a {kind}, b {kind}").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component) for every row; component is the smallest id that links reach."""
    kind = dict(docs.dtypes)[id_col]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    prints = staged(
        texts.mapInArrow(
            _print_sets("id", "text"), f"id {kind}, n_shingles long, set_hash long, buckets array<long>"
        )
    )
    classes = staged(prints.where("n_shingles > 0").groupBy("set_hash", "n_shingles").agg(F.min("id").alias("first_id")))

    buckets = prints.join(classes.select(F.col("first_id").alias("id")), "id", "left_semi").select(
        "id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    heads = buckets.groupBy("bucket").agg(F.min("id").alias("head"), F.max("id").alias("last"), F.count("*").alias("size"))
    members = staged(buckets.join(heads.where("head < last").drop("last"), "bucket"))
    sets = staged(
        texts.join(members.select("id").distinct(), "id", "left_semi").mapInArrow(
            _full_sets, f"id {kind}, signature binary, shingles binary"
        )
    )

    links = staged(_linked(members.where("id <> head").select(F.col("head").alias("a"), F.col("id").alias("b")).distinct(), sets))
    links = staged(links.union(_linked(_still_apart(members, components(links), sets), sets)))
    roots = components(links)
    return (
        prints.join(classes, ["set_hash", "n_shingles"], "left")
        .join(roots.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select("id", "n_shingles", F.coalesce("root", "first_id", "id").alias("component"))
    )


def _still_apart(members: DataFrame, roots: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of strays and other members of their buckets that may be similar and aren't yet joined."""
    for name in ("id", "head"):
        found = roots.select(F.col("node").alias(name), F.col("root").alias(f"{name}_root"))
        members = members.join(found, name, "left").withColumn(f"{name}_root", F.coalesce(f"{name}_root", name))
    members = staged(members.withColumn("is_stray", F.col("id_root") != F.col("head_root")))
    small, large = members.where(F.col("size") <= SMALL_BUCKET), members.where(F.col("size") > SMALL_BUCKET)

    def pairs(strays: DataFrame, others: DataFrame, key: str, bound: Column) -> DataFrame:
        strays = strays.select(key, *(F.col(c).alias(f"stray_{c}") for c in strays.columns if c != key))
        fit = 100 * F.least("stray_n_shingles", "n_shingles") >= SIMILARITY_PERCENT * F.greatest("stray_n_shingles", "n_shingles")
        return (
            strays.join(others, key)
            .where((F.col("stray_id_root") != F.col("id_root")) & fit & bound)
            .select(F.least("stray_id", "id").alias("a"), F.greatest("stray_id", "id").alias("b"))
        )

    columns = ["id", "id_root", "n_shingles"]
    near = pairs(small.where("is_stray").select("bucket", *columns), small.where("id <> head").select("bucket", *columns), "bucket", F.lit(True))

    # A bucket's members are dealt to several tasks by their ids, and its one row is repeated for each.
    parts = F.ceil(F.col("size") / MEMBERS_TOGETHER)
    with_strays = large.where("is_stray").select("bucket", "size").distinct()
    with_strays = with_strays.select("bucket", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"))
    mixed = large.withColumn("part", F.pmod(F.xxhash64("id"), parts)).join(with_strays, ["bucket", "part"], "left_semi")
    crowd = staged(mixed.select(*columns).distinct())
    # Of two components, the smaller one searches: its members have the shingles that few others hold.
    order = F.struct("members", "id_root")
    crowd = crowd.join(crowd.groupBy("id_root").agg(F.count("*").alias("members")), "id_root")
    held = staged(
        crowd.join(sets.select("id", "shingles"), "id").select(*crowd.columns, "shingles").mapInArrow(
            _one_by_one, ", ".join(f"{name} {kind}" for name, kind in crowd.dtypes) + ", shingle long"
        )
    )
    # Only shingles that several components hold can be shared by a pair that is still apart.
    holders = held.groupBy("shingle").agg(F.count("*").alias("holders"), F.min("id_root").alias("low"), F.max("id_root").alias("high"), F.max(order).alias("top"))
    shared = staged(held.join(holders.where("low < high").drop("low", "high"), "shingle"))
    own = Window.partitionBy("id")
    place = F.col("n_shingles") - F.count("*").over(own) + F.row_number().over(own.orderBy("holders", "shingle"))
    # Of n shingles, at least one of the first n - o + 1 is shared if o are.
    overlap = F.ceil(SIMILARITY_PERCENT * (F.col("stray_n_shingles") + F.col("n_shingles")) / (100 + SIMILARITY_PERCENT))
    first = F.col("stray_place") <= F.col("stray_n_shingles") - overlap + 1
    searching = (
        shared.withColumn("place", place)
        .where(F.col("place") <= F.col("n_shingles") * (100 - SIMILARITY_PERCENT) / 100 + 1)
        .where("id_root <> top.id_root")
    )
    upwards = F.struct("stray_members", "stray_id_root") < order
    columns = ["shingle", "members", *columns]
    far = pairs(searching.select("place", *columns), shared.select(*columns), "shingle", first & upwards)
    return near.union(far).distinct()


def _one_by_one(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each shingle of each document."""
    for batch in batches:
        for at in range(0, len(batch), 256):
            part = batch.slice(at, 256)
            counts = [len(x.as_buffer()) // 8 for x in part["shingles"]]
            rows = part.drop_columns(["shingles"]).take(pa.array(np.repeat(np.arange(len(part)), counts)))
            values = np.frombuffer(b"".join(part["shingles"].to_pylist()), np.int64)
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(values)], [*rows.schema.names, "shingle"])


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each component: that with its smallest id. Rows without an id all stay.

    Where ids repeat, a document is known by its id and its text's hash, and rows equal in both are one.
    """
    if docs.where(F.col(id_col).isNotNull()).groupBy(id_col).count().where("count > 1").isEmpty():
        groups = near_duplicates(docs, id_col, text_col)
        copies = groups.where(F.col("id") != F.col("component")).select(F.col("id").alias(id_col))
        return docs.join(copies, id_col, "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))
    rows = docs.where(F.col(id_col).isNotNull()).select(key.alias("key"), F.struct("*").alias("row"))
    groups = near_duplicates(rows.select("key", F.col(f"row.{text_col}").alias("text")), "key", "text")
    copies = groups.where("id <> component").select(F.col("id").alias("key")).distinct()
    kept = rows.join(copies, "key", "left_anti").dropDuplicates(["key"]).select("row.*")
    return kept.union(docs.where(F.col(id_col).isNull()))
