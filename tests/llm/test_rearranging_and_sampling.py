"""Fill-in-the-middle, resampling and shared lines against brute force, on rows made up here.

All tables hold odd rows too: nulls, empty and very long texts, ties, repeated rows and ids, and further
columns whose names the operators use inside.
"""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from gustlake.llm import infill
from gustlake.llm.infill import fill_in_middle, restore_documents
from gustlake.llm.resampling import rank_highest, resample
from gustlake.llm.shared_lines import LineRuns, line_hashes, without_shared_lines

SCHEMA = "doc_id long, text string, id string, version int, key string, hashes string, place int, output string"
MENU = "  Home | Products | About us | Contact | Imprint \t"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def prose(seed, n):
    r = random.Random(seed)
    return " ".join(r.choice(["tree", "Éclair", "wind", "r2", "A", "żółw", "x" * 90]) + str(r.randint(0, 30)) for _ in range(n))


@pytest.fixture(scope="module")
def corpus():
    shared = [prose(900 + i, 6) for i in range(4)]
    texts = []
    for i in range(60):
        lines = [prose(100 * i + k, 7) for k in range(4)]
        lines[1:1] = [MENU.upper() if i % 3 else MENU] * (1 + i % 2)
        lines += [shared[i % 4]] if i < 19 else ["short line"]
        texts.append("\n".join(lines))
    texts += [None, "", "\n", "\n\n  \n", "a\nb\n", MENU, MENU, "\r\n".join([MENU.strip(), "end"]), "holds a <S> mark", "𝄞é" * 50]
    texts.append("\n".join(prose(i % 5000, 4) if i % 3 else shared[0] for i in range(20000)))
    return [*enumerate(texts), (None, MENU), (None, texts[0]), (5, texts[5]), (6, "other text\n" + MENU), (7, None)]


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return spark.createDataFrame([(i, t, "x", 1, "y", None, 2, "z") for i, t in corpus], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_rearranged_documents_hold_three_parts_and_can_be_restored(docs, corpus):
    want = Counter()
    for i, text in corpus:
        text = text or ""
        digest = sha(f"1:{'' if i is None else i}")
        one, other, share, kind = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
        a, b = sorted((one % (len(text) + 1), other % (len(text) + 1)))
        row = ("psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}")
        if kind % 100 < 20:
            row = ("spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}")
        if not text or "<S>" in text or share % 100 >= 90:
            row = ("plain", None, None, text)
        want[i, len(text), *row, sha(row[3])] += 1
    rearranged = fill_in_middle(docs)
    assert Counter(map(tuple, rearranged.collect())) == want
    restored = restore_documents(rearranged)
    assert Counter((r["doc_id"], r["text"]) for r in restored.collect()) == Counter((i, t or "") for i, t in corpus)
    assert restored.where(F.sha2("text", 256) != F.col("restored_sha256")).count() == 0


@pytest.mark.parametrize("form", infill.ARRANGEMENTS)
def test_restoring_undoes_every_cut(form):
    text = "<<P<S>é<M"[:4] + "é<M"
    for first in range(len(text) + 1):
        for second in range(first, len(text) + 1):
            prefix, rest = infill.whole(text).split(first)
            output = infill.written(infill.arrange([prefix, *rest.split(second - first)], form))
            assert infill.written(infill.restore(output, form)) == text


def features(text):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(LOWER))
    return [zlib.crc32(w.encode()) % 10000 for w in words]


def test_sample_matches_sorting_all_scores(spark, docs, corpus):
    target = ["Éclair wind wind", None, "", "tree7 r21 r22 " * 9]
    s = Counter(b for _, t in corpus for b in features(t))
    t = Counter(b for x in target for b in features(x))
    n, m = sum(s.values()) + 10000, sum(t.values()) + 10000
    rows = []
    for i, text in corpus:
        own = features(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * n / ((s[b] + 1) * m))) for b in own)
        share = (int(sha(f"2024:{'' if i is None else i}")[:8], 16) + 0.5) / 2**32
        rows.append((i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log(share)))))
    got = resample(docs, spark.createDataFrame([(x, 1) for x in target], "text string, id int"), percent=30).collect()
    assert Counter(tuple(r)[:4] for r in got) == Counter(rows)
    long_enough = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    drawn = sorted((r for r in got if r["rank"]), key=lambda r: r["rank"])
    assert [r["rank"] for r in drawn] == list(range(1, 30 * len(long_enough) // 100 + 1))
    assert [tuple(r)[:4] for r in drawn] == long_enough[: len(drawn)]


@pytest.mark.parametrize("percent", [0, 1, 37, 100])
def test_ranks_are_exact_whatever_share_is_drawn(spark, percent):
    r = random.Random(percent)
    rows = [(i, r.choice([None, 7, r.randint(-1000, 1000)])) for i in range(6000)]
    got = rank_highest(spark.createDataFrame(rows, "id long, key long").repartition(7), percent).collect()
    order = sorted((x for x in rows if x[1] is not None), key=lambda x: (-x[1], x[0]))
    want = {i: k + 1 for k, (i, _) in enumerate(order[: percent * len(order) // 100])}
    assert {x["id"]: x["rank"] for x in got} == {i: want.get(i) for i, _ in rows}


def key(line):
    return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)


def test_shared_lines_stay_in_the_last_document_only(docs, corpus):
    holders = defaultdict(list)
    for i, text in corpus:
        for line in {key(x) for x in (text or "").split("\n")}:
            holders[line].append(-1 if i is None else i)
    want = Counter()
    for i, text in corpus:
        lines = (text or "").split("\n")
        goes = lambda x: len(key(x)) >= 40 and len(holders[key(x)]) >= 5 and max(holders[key(x)]) != (-1 if i is None else i)
        kept = [x for x in lines if not goes(x)]
        want[i, len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    assert Counter(map(tuple, without_shared_lines(docs).collect())) == want
    assert sum(n for (_, _, dropped, _), n in want.items() if dropped) > 50


def test_runs_hold_each_line_once_and_stay_few(spark):
    runs = LineRuns(spark)
    lines = lambda batch: "\n".join(f"line {n}" for n in range(10 * batch, 10 * batch + 20))
    for batch in range(7):
        rows = spark.createDataFrame([(batch, lines(batch))], "id long, text string")
        runs.add(rows.select("id", line_hashes(F.col("text"), 1).alias("hashes")))
    names = runs._runs()
    assert len(names) == 3 and sum(spark.table(n).count() for n in names) == 80
    assert runs.shared(2).count() == 60 and runs.shared(3).count() == 0
    runs.close()
    assert not any(spark.catalog.tableExists(n) for n in names)


def test_empty_tables_give_empty_results(spark, empty, docs):
    assert fill_in_middle(empty).count() == restore_documents(fill_in_middle(empty)).count() == 0
    assert without_shared_lines(empty).count() == 0
    assert resample(empty, empty).count() == 0 and resample(empty, docs).count() == 0
    assert resample(docs, empty).where("rank is not null").count() > 0
