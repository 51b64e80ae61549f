"""URL filtering: listed rules first, then two character models of the URLs that the rules decide.

All URLs that rules accept are counted into one variable-order Markov model and all that they reject
into another. A URL that no rule fits is scored by the difference of its log-likelihoods per byte. The
threshold is set on a tenth of the decided URLs, which the models haven't seen, or on all decided URLs
if that tenth has none accepted or none rejected.

A gram is a byte with the ORDER bytes before it, as one integer. The models are an exact table of
grams, which grows with the corpus. Each gram's part in the score is worked out there once, and every
block of URLs gets the parts of its own grams by a join. An unseen context leaves the prediction to the
next shorter one.

Rules look at host and path, the models at the whole URL with its query and fragment.

Defined results: a null URL and one without "://" have an empty host and path and fit no rule; a null
URL is scored as empty, which is neutral; if rules accept or reject nothing at all, what they leave is
allowed; repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustlake.llm.staging import staged
from gustlake.llm.tokens import pieces, text_bytes

ORDER = 5
#: A shorter context's prediction weighs as much as so many observations.
BACK_OFF = 2.0
HELD_OUT = 10
#: URLs that are scored together, about.
BLOCK_URLS = 1000
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), CAPITALS, SMALL), part(2)


def whole_url(url: Column) -> Column:
    """The URL with scheme and host in small letters, as capitals mean nothing there."""
    start = F.regexp_extract(url, "^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", 0)
    rest = F.substring(url, F.length(start) + 1, F.length(url))
    return F.coalesce(F.concat(F.translate(start, CAPITALS, SMALL), rest), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule for this host or a domain above it with which the path begins, as (rule, verdict)."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=len):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict"))).otherwise(found)
    return found


def _grams(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of all texts: its text and its gram, with the byte itself in the lowest place."""
    data, offsets = text_bytes(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    place = np.arange(len(data)) - offsets[text]
    gram = data.astype(np.int64)
    for back in range(1, ORDER + 1):
        # A text begins as if zero bytes stood before it.
        gram |= np.where(place >= back, np.roll(data, back), 0).astype(np.int64) << (8 * back)
    return text, gram


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each block's URLs hold each gram, in those that train the models."""
    for batch in pieces(batches, "text", 1 << 20):
        text, gram = _grams(batch["text"])
        blocks, block = np.unique(batch["block"].to_numpy(), return_inverse=True)
        grams, gram = np.unique(gram, return_inverse=True)
        pairs, pair = np.unique(block[text] * len(grams) + gram, return_inverse=True)
        counts = (
            np.bincount(pair, batch[name].to_numpy(zero_copy_only=False)[text], len(pairs)).astype(np.int64)
            for name in ("rejected", "accepted")
        )
        if len(pairs):
            columns = [blocks[pairs // len(grams)], grams[pairs % len(grams)], *counts]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["block", "gram", "rejected", "accepted"])


def _gains(seen: DataFrame) -> DataFrame:
    """(gram, gain): the gram's log-likelihood under the accepted model less that under the rejected.

    No key has more than 256 rows here: grams with one context differ in the last byte only, and those
    with one shorter gram in the first.
    """
    shorter = None
    for order in range(ORDER + 1):
        last = lambda n: F.col("gram").bitwiseAND(F.lit((1 << 8 * n) - 1))
        counts = seen.groupBy(last(order + 1).alias("gram")).agg(*(F.sum(m).alias(m) for m in ("rejected", "accepted")))
        context = Window.partitionBy(F.shiftright("gram", 8))
        counts = counts.select("*", *(F.sum(m).over(context).alias(f"{m}_context") for m in ("rejected", "accepted")))
        if shorter is None:
            counts = counts.select("*", *(F.lit(1 / 256).alias(f"{m}_before") for m in ("rejected", "accepted")))
        else:
            counts = counts.withColumn("shorter", last(order)).join(shorter, "shorter")
        chance = {m: (F.col(m) + BACK_OFF * F.col(f"{m}_before")) / (F.col(f"{m}_context") + BACK_OFF) for m in ("rejected", "accepted")}
        shorter = counts.select(F.col("gram").alias("shorter"), *(c.alias(f"{m}_before") for m, c in chance.items()))
    return shorter.select(F.col("shorter").alias("gram"), (F.log("accepted_before") - F.log("rejected_before")).alias("gain"))


def _score(urls: pa.Table, gains: pa.Table) -> pa.Table:
    """A block's URLs with the mean gain of their bytes."""
    gains = gains.sort_by("gram")
    known, gain = gains["gram"].to_numpy(), gains["gain"].to_numpy()
    scores = [np.zeros(0)]
    for batch in pieces(urls.to_batches(), "text", 1 << 20):
        text, gram = _grams(batch["text"])
        length = np.bincount(text, minlength=len(batch))
        scores.append(np.bincount(text, gain[np.searchsorted(known, gram)], len(batch)) / np.maximum(length, 1))
    return urls.drop_columns(["text", "block"]).append_column("score", pa.array(np.concatenate(scores)))


def judge_urls(pages: DataFrame, rules: Mapping[str, str], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict, score) of every row; `rules` maps "domain/path" to allow or block."""
    host, path = host_and_path(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"), whole_url(F.col(url_col)).alias("text"))
    urls = urls.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    urls = urls.withColumn("held_out", F.pmod(F.xxhash64("text"), F.lit(HELD_OUT)) == 0)
    # Neighbours stay together, and so do small partitions, as URLs of one block share its grams.
    urls = staged(urls.withColumn("block", F.floor(F.monotonically_increasing_id() / BLOCK_URLS)))
    blocks = urls.count() // BLOCK_URLS + 1
    urls = urls.withColumn("block", F.pmod(F.xxhash64("block"), F.lit(blocks)))

    trains = lambda verdict: F.coalesce((F.col("fit.verdict") == verdict) & ~F.col("held_out"), F.lit(False))
    held = urls.select("block", "text", trains("block").alias("rejected"), trains("allow").alias("accepted"))
    held = held.mapInArrow(_count, "block long, gram long, rejected long, accepted long")
    held = staged(held.groupBy("block", "gram").agg(F.sum("rejected").alias("rejected"), F.sum("accepted").alias("accepted")))
    seen = staged(held.groupBy("gram").agg(F.sum("rejected").alias("rejected"), F.sum("accepted").alias("accepted")))
    gains = held.select("block", "gram").join(_gains(seen), "gram")

    columns = ", ".join(f"{name} {kind}" for name, kind in urls.drop("text", "block").dtypes)
    scored = staged(urls.groupBy("block").cogroup(gains.groupBy("block")).applyInArrow(_score, f"{columns}, score double"))
    threshold = _threshold(scored)
    verdict = F.coalesce("fit.verdict", F.when(F.col("score") < threshold, "block").otherwise("allow"))
    return scored.select(F.col("id").alias(id_col), "host", "path", "fit.rule", verdict.alias("verdict"), "score")


def _threshold(scored: DataFrame, steps: int = 100) -> float:
    """The score that best tells accepted from rejected URLs, each side weighing one half.

    Those held out are compared, or all if either side has none held out.
    """
    decided = scored.where(F.col("fit").isNotNull())
    step = F.greatest(F.lit(-10 * steps), F.least(F.lit(10 * steps), F.floor(F.col("score") * steps))).cast("int")
    accepted = (F.col("fit.verdict") == "allow").cast("int")
    counts = np.zeros((2, 2, 20 * steps + 1))
    for held_out, side, at, n in decided.groupBy(F.col("held_out").cast("int"), accepted, step).count().collect():
        counts[held_out, side, at + 10 * steps] = n
    shares = counts[1] if counts[1].sum(1).all() else counts.sum(0)
    if not shares.sum(1).all():
        return -np.inf
    below = np.cumsum(shares / shares.sum(1, keepdims=True), axis=1)
    gain = np.concatenate([[0], below[0] - below[1]])
    best = np.flatnonzero(gain >= gain.max() - 1e-12)
    return (float(best.mean()) - 10 * steps) / steps
