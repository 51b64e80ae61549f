"""Corpus operators against brute force, exact round trips and planted cases, on rows made up here.

All tables hold odd rows too: nulls, empty and blank texts, repeated rows, and further columns whose
names the operators use inside.
"""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from gustlake.llm.decontamination import EXCERPT_BYTES, find_passages, without_passages
from gustlake.llm.earlier_matches import without_earlier_matches
from gustlake.llm.graph import components
from gustlake.llm.near_duplicates import near_duplicates, without_near_duplicates
from gustlake.llm.packing import encode, load_tokenizer, pack, plan_sequences
from gustlake.llm.quality import keep_good
from gustlake.llm.repeated_passages import crowded_anchors, without_repeated_passages

SPACES = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, id string, version int, anchors string, at string, n int, known string"


def prose(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choice("aeioulnrst é") for _ in range(r.randint(2, 8))).strip() or "a" for _ in range(n))


def edited(text, seed, share):
    r = random.Random(seed)
    return " ".join(f"new{r.random()}" if r.random() < share else w for w in text.split(" "))


@pytest.fixture(scope="module")
def corpus():
    base, passage = prose(1, 200), prose(2, 60)
    texts = [base, *(edited(base, i, 0.004 * i) for i in range(1, 40)), base, prose(3, 50) + "\n" + passage]
    texts += [prose(i, 40) + "\t " + passage + " " + prose(-i, 30) for i in range(100, 130)]
    # Copies that are mostly linked only through a text that comes after them all.
    texts += [*(edited(prose(5, 200), 1000 + i, 0.022) for i in range(40)), prose(5, 200)]
    texts += [None, "", " \n\x0b", "one", "One", "two words", "\u00a0", "x" * 300, "x" * 300, "ab " * 400, prose(7, 5000), "a\x00b"]
    return [(i, t) for i, t in enumerate(texts)] + [(None, prose(8, 90)), (None, None), (3, edited(base, 3, 0.012))]


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return spark.createDataFrame([(i, t, "x", 1, "y", None, 2, "z") for i, t in corpus], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    words = SPACES.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(docs, corpus, monkeypatch):
    # Buckets of this small corpus are dealt to several tasks too.
    monkeypatch.setattr("gustlake.llm.near_duplicates.MEMBERS_TOGETHER", 4)
    rows = [(i, shingles(t)) for i, t in corpus if i is not None]
    root = {i: i for i, _ in rows}

    def find(i):
        return i if root[i] == i else find(root[i])

    for i, one in rows:
        for j, other in rows:
            if one and other and 100 * len(one & other) >= 75 * len(one | other):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    got = near_duplicates(docs).where("id is not null").collect()
    assert Counter((r["id"], r["n_shingles"], r["component"]) for r in got) == Counter((i, len(s), find(i)) for i, s in rows)
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted(i for i in root if find(i) == i) and ids.count(None) == 2


def test_rows_that_share_an_id_are_kept_or_removed_by_their_own_text(spark):
    rows = [(1, prose(1, 90)), (2, prose(1, 90)), (2, prose(2, 90)), (3, prose(3, 90)), (3, prose(4, 90)), (3, prose(4, 90)), (4, prose(4, 90))]
    kept = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept)) == sorted([rows[0], rows[2], rows[3], rows[4]])


def test_components_of_a_path_a_star_and_loops(spark):
    path = [(i, i + 1) for i in range(30)]
    star = [(100, i) for i in range(101, 160)] + [(99, 159), (99, 99)]
    got = components(spark.createDataFrame(path + star, "a long, b long")).distinct().collect()
    assert dict(map(tuple, got)) == dict.fromkeys(range(31), 0) | dict.fromkeys(range(99, 160), 99)
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_repeated_passages_match_counting_all_windows(docs, corpus):
    words = [(i, SPACES.findall(t or "")) for i, t in corpus]
    count = Counter(tuple(w[k : k + 35]) for _, w in words for k in range(len(w) - 34))
    want = Counter()
    for i, w in words:
        gone = {k + j for k in range(len(w) - 34) if count[tuple(w[k : k + 35])] > 1 for j in range(35)}
        want[i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)] += 1
    assert Counter(map(tuple, without_repeated_passages(docs).collect())) == want


def test_a_phrase_in_thousands_of_surroundings_is_dealt_to_many_tasks(spark):
    phrase, passage = " ".join(prose(70, 50).split()[:30]), prose(71, 40)
    texts = [(i, f"{prose(i, 20)} {phrase} {prose(10_000 + i, 20)}") for i in range(1, 3001)]
    # The same phrase within a longer passage that does repeat.
    texts += [(i, f"{prose(i, 20)} {passage} {phrase} {prose(10_000 + i, 20)}") for i in (4000, 4001)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    assert len(crowded_anchors(docs)) >= 1
    removed = {r["doc_id"]: r["n_removed"] for r in without_repeated_passages(docs).collect()}
    want = len(f"{passage} {phrase}".split())
    assert removed == dict.fromkeys(range(1, 3001), 0) | {4000: want, 4001: want}


def test_earlier_matches_match_a_set_of_all_strings(docs, corpus):
    texts = sorted(((-1 if i is None else i, (t or "").encode()) for i, t in corpus), key=lambda x: x[0])
    first, want = {}, Counter()
    for i, t in texts:
        for k in range(len(t) - 49):
            first.setdefault(t[k : k + 50], i)
    for i, t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for k in range(len(t) - 49):
            if first[t[k : k + 50]] < i:
                gone[k : k + 50] = True
        kept = bytes(np.frombuffer(t, np.uint8)[~gone[:-1]])
        want[i, len(t), int(gone.sum()), int((gone[:-1] & ~np.roll(gone, 1)[:-1]).sum()), hashlib.md5(kept).hexdigest()] += 1
    got = without_earlier_matches(docs).collect()
    assert Counter((-1 if r[0] is None else r[0], r[1], r[2], r[3], hashlib.md5(r[4]).hexdigest()) for r in got) == want


def test_benchmark_passages_are_found_with_edits_and_clean_texts_stay(spark, docs):
    items = [(1, prose(50, 40)), (2, prose(51, 60)), (3, "New York"), (4, None), (4, prose(52, 40))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    typo = re.sub("e", "3", items[1][1], count=6)
    leaks = {900: (1, prose(60, 500) + " " + items[0][1].upper()), 901: (2, typo + prose(61, 30)), 902: (4, items[4][1][30:190])}
    clean = "I moved to New York last year."
    more = spark.createDataFrame([(i, t, "x", 1, "y", None, 2, "z") for i, t in [*((i, t) for i, (_, t) in leaks.items()), (903, clean)]], SCHEMA)
    found = {(r["doc_id"], r["item_id"]) for r in find_passages(docs.union(more), benchmark).collect()}
    # Only A-Z is lower-cased, so each capital É counts as an edit.
    assert found == {(i, item) for i, (item, _) in leaks.items()}
    clean = without_passages(docs.union(more), benchmark)
    assert clean.columns == docs.columns and clean.count() == docs.count() + 1


def test_every_excerpt_of_the_shortest_length_is_found_wherever_it_begins(spark):
    item = "".join(random.Random(9).choices("abcdefghijklmnopqrstuvwxyz ", k=400))
    texts = [(at, f"{prose(at, 20)} {item[at : at + EXCERPT_BYTES]} {prose(-at, 20)}") for at in range(400 - EXCERPT_BYTES + 1)]
    docs = spark.createDataFrame([*texts, (1000, prose(1, 500))], "doc_id long, text string")
    found = find_passages(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert sorted(r["doc_id"] for r in found) == [at for at, _ in texts]


def test_packing_places_every_token_once(docs, corpus):
    tokenizers = pytest.importorskip("tokenizers")
    import os

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole = tokenizers.Tokenizer.from_file(path)
    ids = [(i, np.array([*whole.encode(t or "", add_special_tokens=False).ids, 0], "<u4")) for i, t in corpus]
    want = Counter()
    for i, x in ids:
        ends = [*range(len(x), 0, -2048)][::-1]
        want.update((i, k, max(0, e - 2048), zlib.crc32(x[max(0, e - 2048) : e])) for k, e in enumerate(ends))
    rows = pack(docs).collect()
    assert Counter((r["doc_id"], r["piece"], r["start"], r["ids_crc32"]) for r in rows) == want
    at = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == at[r["sequence_id"]]
        at[r["sequence_id"]] += r["length"]
    assert max(at.values()) <= 2048 and len(at) <= -(-sum(at.values()) // 2048) + 1


@pytest.mark.parametrize("text", ["a<|endoftext|> b", " " * 70_000 + "end", "x" + "\n" * 60_000 + " y " + "\u3000\t" * 30_000, " " * 99_999])
def test_ids_are_those_of_the_tokenizers_library(text):
    import os

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizers = pytest.importorskip("tokenizers")
    assert encode(load_tokenizer(path), text) == tokenizers.Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_two_million_spaces_are_packed(spark):
    docs = spark.createDataFrame([(1, "a" + " " * 2_000_000 + "b")], "doc_id long, text string")
    assert pack(docs).count() > 1


def test_sequence_plan_fills_gaps_exactly():
    assert len(np.unique(plan_sequences({60: 3, 40: 1, 30: 1, 10: 1, 20: 2}, 100).sequence)) == 3
    assert plan_sequences({}, 100).length.size == 0


def test_quality_keeps_prose_and_drops_junk(spark, empty):
    good = [(i, prose(i, 120), 1) for i in range(80)]
    symbols = [(100 + i, " ### ".join(prose(i, 80).split(" ")), 0) for i in range(10)]
    loops = [(200 + i, "BUY NOW! " * 60, 0) for i in range(5)]
    odd = [(300, None, 0), (301, "", 0), (302, "too short", 0), (1, good[1][1], 1)]
    docs = spark.createDataFrame(good + symbols + loops + odd, "doc_id long, text string, votes int")
    kept = keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted([1, *range(80)])
    assert keep_good(empty).count() == 0


@pytest.mark.parametrize("operator", [near_duplicates, without_near_duplicates, without_repeated_passages, without_earlier_matches, pack])
def test_empty_table_gives_an_empty_result(empty, operator):
    assert operator(empty).count() == 0
