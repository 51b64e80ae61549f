"""Quality filtering by weak supervision.

Each rule looks at a few measurements of a text and votes good, bad or nothing. No labels are
needed: expectation-maximisation over how often the votes occur together estimates how accurate
each rule is, and a text is kept if its posterior probability of being good is high enough. One
noisy rule therefore can't reject a text alone, as it would if every rule had to pass.

Everything on the texts is a column expression. What reaches the driver is the number of texts for
each combination of votes: at most 3 to the power of the number of rules, whatever the corpus.

Defined results: a null or blank text has no words and is rejected by the base rules; repeated rows
are judged alike; an empty table gives an empty result; other columns pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from math import exp, log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
REPEAT_WINDOW = 8

GOOD, BAD = 1, -1


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of `value`, which is computed once however often and deep `body` uses it."""
    return F.transform(F.array(value), body)[0]


def _count_of(text: Column, characters: str) -> Column:
    return (F.char_length(text) - F.char_length(F.translate(text, characters, ""))).cast("long")


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window that occurs at least twice in the text."""

    def covered(hashes: Column) -> Column:
        # Sorted by hash, equal windows are neighbours; sorted by position, each adds what the one before left uncovered.
        by_hash = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        repeated = _bind(
            by_hash,
            lambda ws: F.filter(
                ws,
                lambda w, i: (w["hash"] == F.get(ws, i - 1)["hash"]).eqNullSafe(True)
                | (w["hash"] == F.get(ws, i + 1)["hash"]).eqNullSafe(True),
            ),
        )
        positions = F.sort_array(F.transform(repeated, lambda w: w["at"]))
        added = _bind(
            positions,
            lambda at: F.transform(
                at, lambda p, i: F.least(F.lit(REPEAT_WINDOW), F.coalesce(p - F.get(at, i - 1), F.lit(REPEAT_WINDOW)))
            ),
        )
        return F.aggregate(added, F.lit(0).cast("long"), lambda total, n: total + n)

    windows = F.transform(
        F.sequence(F.lit(1), F.size(words) - (REPEAT_WINDOW - 1)), lambda i: F.xxhash64(F.slice(words, i, REPEAT_WINDOW))
    )
    return F.when(F.size(words) <= REPEAT_WINDOW, F.lit(0).cast("long")).otherwise(
        _bind(
            windows,
            lambda ws: F.when(F.size(F.array_distinct(ws)) == F.size(ws), F.lit(0).cast("long")).otherwise(covered(ws)),
        )
    )


def measurements(text: Column) -> Column:
    """A struct of what the rules look at; all of a text is measured."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return _bind(
        F.struct(text.alias("text"), _words(text).alias("words"), lines.alias("lines")),
        lambda t: F.struct(
            F.size(t["words"]).cast("long").alias("n_words"),
            (F.char_length(t["text"]) - _count_of(t["text"], SPACES)).cast("long").alias("word_chars"),
            _count_of(t["text"], SYMBOLS).alias("n_symbols"),
            F.size(t["lines"]).cast("long").alias("n_lines"),
            (F.size(t["lines"]) - F.size(F.array_distinct(t["lines"]))).cast("long").alias("n_dup_lines"),
            _repeated_words(t["words"]).alias("n_repeat_words"),
            _count_of(t["text"], CAPITALS).alias("n_capitals"),
            F.size(F.filter(t["words"], lambda w: F.instr(F.lit(SYMBOLS), F.substring(w, -1, 1)) > 0)).alias("n_marked"),
        ),
    )


def base_failed(m: Column) -> Column:
    """Texts that no vote can save: very short ones, and those made mostly of repeated passages."""
    return (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])


def rules(m: Column) -> dict[str, Column]:
    """Each rule's vote on a text's measurements: 1 good, -1 bad, 0 nothing.

    A measurement that looks normal is no sign of a good text, so most rules only vote against one.
    """
    words = m["n_words"]
    against = lambda fault: F.when(fault, BAD).otherwise(0)
    return {
        "length": F.when(words < 20, BAD).when(words >= 100, GOOD).otherwise(0),
        "symbols": against(10 * m["n_symbols"] > words),
        "marked_words": against(10 * m["n_marked"] > words),
        "repeats": against(10 * m["n_repeat_words"] > 3 * words),
        "lines": against((m["n_dup_lines"] >= 3) & (10 * m["n_dup_lines"] > 3 * m["n_lines"])),
        "word_length": against((m["word_chars"] < 2 * words) | (m["word_chars"] > 15 * words)),
        "capitals": against(10 * m["n_capitals"] > 3 * m["word_chars"]),
    }


class VoteModel(NamedTuple):
    """The share of good texts and, by rule and vote, how often it is cast on good and on bad texts."""

    good: float
    rates: Mapping[tuple[str, int], tuple[float, float]]

    def weight(self, rule: str, vote: int) -> float:
        """What a vote, or none, adds to the log-odds of a good text."""
        on_good, on_bad = self.rates[rule, vote]
        return log(on_good / on_bad)

    def log_odds(self, votes: Mapping[str, int]) -> float:
        return log(self.good / (1 - self.good)) + sum(self.weight(rule, vote) for rule, vote in votes.items())

    def posterior(self, votes: Mapping[str, Column]) -> Column:
        """The probability that a text with these votes is good."""
        odds = F.lit(log(self.good / (1 - self.good)))
        for rule, vote in votes.items():
            cast = F.when(vote == GOOD, self.weight(rule, GOOD)).when(vote == BAD, self.weight(rule, BAD))
            odds += cast.otherwise(self.weight(rule, 0))
        return 1 / (1 + F.exp(-odds))


#: Before any text is seen: the share of good texts, and how often a rule votes good, bad or nothing on each kind.
PRIOR_GOOD = 0.75
PRIOR_RATES = {GOOD: (0.2, 0.1), BAD: (0.02, 0.2), 0: (0.78, 0.7)}


def fit(votes: DataFrame, iterations: int = 100, prior_texts: float = 20.0) -> VoteModel:
    """Estimate how reliable each rule is from a column of vote structs, over all rows.

    The prior rates count as much as `prior_texts` good and as many bad texts. A vote against a text
    never comes to speak for it, so good and bad can't change places.
    """
    patterns = [(row[0].asDict(), row[1]) for row in votes.groupBy(*votes.columns).count().collect()]
    names = votes.schema[0].dataType.names
    start = {(name, vote): rates for name in names for vote, rates in PRIOR_RATES.items()}
    model = VoteModel(PRIOR_GOOD, start)
    for _ in range(iterations):
        texts = [prior_texts * PRIOR_GOOD, prior_texts * (1 - PRIOR_GOOD)]
        cast = {key: [prior_texts * rate for rate in rates] for key, rates in start.items()}
        for pattern, n in patterns:
            good = 1 / (1 + exp(-model.log_odds(pattern)))
            for k, weight in enumerate((n * good, n * (1 - good))):
                texts[k] += weight
                for key in pattern.items():
                    cast[key][k] += weight
        sums = {name: [sum(cast[name, vote][k] for vote in PRIOR_RATES) for k in (0, 1)] for name in names}
        rates = {key: (on_good / sums[key[0]][0], on_bad / sums[key[0]][1]) for key, (on_good, on_bad) in cast.items()}
        rates |= {key: (min(both), both[1]) for key, both in rates.items() if key[1] == BAD}
        model = VoteModel(texts[0] / sum(texts), rates)
    return model


def votes_of(m: Column) -> Column:
    """All rules' votes as one struct."""
    return F.struct(*(vote.alias(name) for name, vote in rules(m).items()))


def is_kept(model: VoteModel, m: Column, threshold: float = 0.5) -> Column:
    """The verdict on a text's measurements."""
    return ~base_failed(m) & (model.posterior(rules(m)) >= threshold)


def keep_good(docs: DataFrame, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows whose text is judged good, with their columns as they were."""
    # Each expression holds the measurements once, so no rewrite of the plan can make Spark take them twice.
    measured = measurements(F.col(f"`{text_col}`"))
    model = fit(docs.select(_bind(measured, votes_of).alias("votes")))
    return docs.where(_bind(measured, lambda m: is_kept(model, m, threshold)))
