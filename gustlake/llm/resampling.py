"""A sample of a corpus that looks like a target: documents are drawn by how much their words favour it.

Words fall into buckets by their checksum. A bucket's gain is the logarithm of how much more common it is
in the target than in the corpus, and a document's weight is the sum of its words' gains. Gumbel noise on
the weights makes the highest scores a sample without replacement (importance resampling, Xie et al. 2023).

The highest scores are found by parallel sorting with regular sampling: each partition is sorted on its own,
samples at regular places in these runs give the splitters, and rows between two splitters are sorted
together. As counts tell how many rows come before each splitter, only rows that may be drawn are sorted
again, and each gets its exact rank.

Only the counts of the buckets and the splitters reach the driver. Their numbers don't depend on the corpus.
The noise spreads equal weights, so that no score has more than about one row in 2,500.

Defined results: null and blank texts have weight 0 and are never drawn, nor are other short ones; documents
without an id share one noise value; repeated rows are ranked one after the other; an empty table gives an
empty result, and an empty target weighs all words by their rarity in the corpus.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustlake.llm.staging import staged
from gustlake.llm.tokens import Words, find_words, pieces, text_bytes

BUCKETS = 10_000
#: Shorter documents are never drawn.
LEAST_WORDS = 20
#: Samples for each segment between two splitters.
SAMPLES = 32
#: Longer words are rare enough to be looked at one by one.
_LONG_WORD = 64

#: What counts as a letter: digits, a-z and all beyond ASCII; capitals A-Z become small, and the rest spaces.
_LETTERS = np.full(256, 0x20, np.uint8)
for _low, _high in ((0x30, 0x3A), (0x61, 0x7B), (0x80, 0x100)):
    _LETTERS[_low:_high] = np.arange(_low, _high)
_LETTERS[0x41:0x5B] = np.arange(0x61, 0x7B)

_CRC = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _CRC = np.where(_CRC & 1, _CRC >> 1 ^ np.uint32(0xEDB88320), _CRC >> 1)


def crc32(data: np.ndarray, words: Words) -> np.ndarray:
    """The CRC-32 of each word's bytes."""
    sums, size = np.full(len(words.start), 0xFFFFFFFF, np.uint32), words.end - words.start
    live = np.flatnonzero(size <= _LONG_WORD)
    for i in range(_LONG_WORD):
        live = live[size[live] > i]
        sums[live] = _CRC[(sums[live] ^ data[words.start[live] + i]) & 0xFF] ^ sums[live] >> 8
    sums ^= np.uint32(0xFFFFFFFF)
    for i in np.flatnonzero(size > _LONG_WORD):
        sums[i] = zlib.crc32(data[words.start[i] : words.end[i]])
    return sums


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word, and where each text's words begin."""
    data, offsets = text_bytes(texts)
    data = _LETTERS[data]
    words = find_words(data, offsets)
    return crc32(data, words) % BUCKETS, words.first


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in pieces(batches, "text"):
        counts += np.bincount(_buckets(batch["text"])[0], minlength=BUCKETS)
    found = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["bucket", "count"])


def bucket_counts(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many words of all texts fall into each bucket."""
    counts = texts.select(F.col(text_col).alias("text")).mapInArrow(_count, "bucket long, count long")
    found = np.zeros(BUCKETS, np.int64)
    for bucket, count in counts.groupBy("bucket").agg(F.sum("count")).collect():
        found[bucket] = count
    return found


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket, a thousand times the logarithm of its share in the target over that in the corpus."""
    all_corpus, all_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = ((target + 1.0) * all_corpus) / ((corpus + 1.0) * all_target)
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def _weigh(gain: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            bucket, first = _buckets(batch["text"])
            weight = np.diff(np.concatenate([[0], np.cumsum(gain[bucket])])[first])
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(np.diff(first)), pa.array(weight)], ["id", "n_features", "weight"]
            )

    return run


def gumbel_noise(key: Column, seed: int) -> Column:
    """A thousand times a Gumbel-distributed number that depends on the key alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(share)))


def rank_highest(rows: DataFrame, percent: int, id_col: str = "id") -> DataFrame:
    """The rows with a `rank` from 1 for the highest values of `key`, ties by id; null for all but that percentage.

    Rows whose key is null are neither counted nor ranked.
    """
    spark = rows.sparkSession
    segments = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.desc_nulls_last("key"), F.col(id_col)]
    # Within a partition, the lower bits of these ids number the rows.
    number = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    runs = staged(rows.sortWithinPartitions(*order).withColumn("place", number))
    counted = runs.agg(F.count("key")).first()[0]
    drawn = percent * counted // 100
    stride = max(1, counted // (segments * SAMPLES))
    samples = runs.where(F.col("key").isNotNull() & (F.col("place") % stride == 0)).select("key").collect()
    splitters = np.unique(np.array(sorted(row[0] for row in samples)[SAMPLES::SAMPLES], np.int64))

    @F.pandas_udf("long")
    def segment(keys: pd.Series) -> pd.Series:
        return pd.Series(len(splitters) - np.searchsorted(splitters, keys, "right"))

    dealt = runs.where("key is not null").withColumn("segment", segment("key"))
    before, bounds = 0, []
    for number, size in sorted(map(tuple, dealt.groupBy("segment").count().collect())):
        if before < drawn:
            bounds.append((number, before))
        before += size
    if not bounds:
        return runs.drop("place").withColumn("rank", F.lit(None).cast("long"))
    # The last segment that is needed begins right after this splitter.
    least = int(splitters[len(splitters) - 1 - bounds[-1][0]]) if bounds[-1][0] < len(splitters) else None
    within = F.col("key").isNotNull() & (F.lit(True) if least is None else F.col("key") >= least)
    starts = spark.createDataFrame(bounds, "segment long, before long")
    place = F.row_number().over(Window.partitionBy("segment").orderBy(*order)) + F.col("before")
    ranked = runs.where(within).withColumn("segment", segment("key")).join(F.broadcast(starts), "segment").withColumn("rank", place)
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = runs.where(~within).withColumn("rank", F.lit(None).cast("long"))
    return ranked.select(*rest.columns).union(rest).drop("place")


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, seed: int = 2024, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, n_features, weight, score, rank) of every row; those with a rank are the sample.

    `percent` of the documents that are long enough are drawn. The target has its texts in a column of the same name.
    """
    gain = gains(bucket_counts(docs, text_col), bucket_counts(target, text_col))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    weighed = texts.mapInArrow(_weigh(gain), f"id {dict(docs.dtypes)[id_col]}, n_features long, weight long")
    scored = weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("id"), seed))
    scored = scored.withColumn("key", F.when(F.col("n_features") >= LEAST_WORDS, F.col("score")))
    return rank_highest(scored, percent).select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")
