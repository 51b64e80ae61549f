"""URLs, personal data, licenses and archives, on rows made up here."""

import base64
import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from gustlake.llm import warc
from gustlake.llm.licenses import NOTICES, align, find_notices, notices
from gustlake.llm.pseudonyms import with_pseudonyms
from gustlake.llm.queries import SITE_RULES
from gustlake.llm.urls import judge_urls

# Invented personal data: none of it belongs to anybody.
VALUES = {
    "4111111111111111": r"\d{16}",
    "4111 1111 1111 1111": r"\d{4} \d{4} \d{4} \d{4}",
    "123-45-6789": r"\d{3}-\d{2}-\d{4}",
    "+1 (839) 555-1724": r"\+1 \(\d{3}\) \d{3}-\d{4}",
    "152.143.123.131": r"\d+(\.\d+){3}",
    "2024-02-29": r"\d{4}-\d{2}-\d{2}",
    "29.02.2024": r"\d{2}\.\d{2}\.\d{4}",
    "12/25/1980": r"(0\d|1[0-2])/\d{2}/\d{4}",
    "25/12/1980": r"(1[3-9]|[23]\d)/\d{2}/\d{4}",
    "(017) 555-7713": r"\(0\d{2}\) \d{3}-\d{4}",
    "017-555-7713": r"0\d{2}-\d{3}-\d{4}",
    "01 99 00 12 34": r"0\d( \d{2}){4}",
    "612 345 678": r"6\d{2} \d{3} \d{3}",
    "ab.34@mail.example.com": r"[a-z]{2}\.\d{2}@mail\.example\.com",
    "24be64439e3e49cf46b2d7c90f3602a3d0b907ff": r"(\d\d[a-f]{2}\d{5}[a-f]\d[a-f]\d\d[a-f]{2}\d\d[a-f]\d[a-f]\d[a-f]\d\d[a-f]\d{4}[a-f]\d[a-f]\d[a-f]\d{3}[a-f]{2})",
}
INVALID = ["4111111111111112", "666-12-3456", "999.1.1.1", "2023-02-30", "12345", "3.14", "31/02/1980", "100 200 3000 400", "(2020) 585-5920"]


def luhn(number):
    digits = [int(c) for c in re.sub(r"\D", "", number)][::-1]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def test_pseudonyms_keep_formats_and_links(spark):
    rows = [(v,) for v in [*VALUES, *INVALID, None, "", "nothing here", "Pay 4111111111111111, ab.34@mail.example.com!"]]
    hidden = F.col("text").alias("before"), with_pseudonyms("secret", F.col("text"))["text"].alias("after")
    got = {r["before"]: r["after"] for r in spark.createDataFrame(rows, "text string").select(*hidden).collect()}
    for value, pattern in VALUES.items():
        assert got[value] != value and re.fullmatch(pattern, got[value]), (value, got[value])
    assert all(got[x] == x for x in [*INVALID, None, "", "nothing here"])
    assert luhn(got["4111111111111111"]) and got["4111 1111 1111 1111"].replace(" ", "") == got["4111111111111111"]
    assert got[rows[-1][0]] == f"Pay {got['4111111111111111']}, {got['ab.34@mail.example.com']}!"
    other = spark.createDataFrame([("152.143.123.131",)], "text string").select(with_pseudonyms("other", F.col("text"))["text"]).first()[0]
    assert other != got["152.143.123.131"]


def test_licenses_are_told_apart():
    for license_id, text in {
        "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
        "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
        "Apache-1.1": "Licensed under the Apache License, Version 1.1.",
        "CC-BY-3.0": "This work is licensed under a Creative Commons Attribution 3.0 Unported License.",
        "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "CC-BY-NC-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    }.items():
        assert [name for name, *_ in notices(f"Some words. {text} Other words.")] == [license_id]


def test_very_long_domains_and_first_and_last_dates(spark):
    # Invented addresses.
    hidden = with_pseudonyms("secret", F.col("text"))["text"]
    long = spark.createDataFrame([("joe@" + "a." * 20_000 + "com",), ("joe@" + "a." * 20_000,)], "text string")
    assert [r[0].startswith("joe@") for r in long.select(hidden).collect()] == [False, True]
    day = F.when(F.col("id") < 30_000, F.col("id") - 693_595).otherwise(F.col("id") - 30_000 + 2_958_463 - 29_999)
    date = F.date_add(F.lit("1900-01-01").cast("date"), day.cast("int"))
    for form, pattern in (("yyyy-MM-dd", r"^\d{4}-\d\d-\d\d$"), ("dd/MM/yyyy", r"^\d\d/\d\d/\d{4}$")):
        dates = spark.range(60_000).select(F.date_format(date, form).alias("text")).select("text", hidden.alias("new"))
        got = dates.agg(F.count_distinct("new"), F.count_if(F.col("new").rlike(pattern)))
        assert got.first() == (60_000, 60_000)


def test_pseudonyms_of_different_values_differ(spark):
    dates = spark.range(20000).select(F.date_add(F.lit("1950-01-01").cast("date"), F.col("id").cast("int")).cast("string").alias("text"))
    assert dates.select(with_pseudonyms("secret", F.col("text"))["text"].alias("t")).distinct().count() == 20000


def test_day_first_dates_are_permuted_among_themselves(spark):
    days = spark.range(73000).select(F.date_add(F.lit("1900-01-01").cast("date"), F.col("id").cast("int")).alias("day")).where("day(day) > 12")
    texts = days.select(F.date_format("day", "dd/MM/yyyy").alias("text"))
    hidden = texts.select(with_pseudonyms("secret", F.col("text"))["text"].alias("t"))
    valid = hidden.where(F.to_date(F.try_to_timestamp("t", F.lit("dd/MM/yyyy"))).isNotNull() & (F.substring("t", 1, 2) > "12"))
    assert valid.distinct().count() == texts.count()


def test_longest_rule_decides_and_models_judge_the_rest(spark):
    urls = {
        1: ("http://www.example.com/en/1?q#f", "www.example.com/en/", "allow"),
        2: ("https://Blog.EXAMPLE.com/en/1", "example.com/en/", "block"),
        3: ("https://a.com", None, None),
        4: ("x://notcom/", None, None),
        5: (None, None, None),
        6: ("no scheme", None, None),
        7: ("http://a.net/es/x", "net/es/", "block"),
    }
    good = [(100 + i, f"http://s{i}.com/garden/rose-{i}") for i in range(200)]
    bad = [(400 + i, f"http://s{i}.net/es/casino-win-{i}") for i in range(200)]
    new = [(700, "http://t.org/garden/rose-x"), (701, "http://t.org/es/casino-win-x")]
    pages = spark.createDataFrame([(i, u[0]) for i, u in urls.items()] + good + bad + new, "page_id long, url string")
    got = {r["page_id"]: r for r in judge_urls(pages, SITE_RULES).collect()}
    assert len(got) == len(urls) + 402
    for i, (_, rule, verdict) in urls.items():
        assert got[i]["rule"] == rule and (verdict is None or got[i]["verdict"] == verdict)
    assert (got[1]["host"], got[1]["path"]) == ("www.example.com", "/en/1") and (got[5]["host"], got[6]["path"]) == ("", "")
    assert (got[700]["verdict"], got[701]["verdict"]) == ("allow", "block")
    assert judge_urls(pages.limit(0), SITE_RULES).count() == 0


def test_scores_equal_exact_counts_of_all_grams(spark):
    # Made-up paths of random letters: more different grams than a table of fixed size would tell apart.
    r = random.Random(4)
    urls = [f"http://{r.choice(['a.com', 'a.net/es', 'a.org'])}/{''.join(r.choices('abcdefghijklmnopqrstuvwxyz0123456789', k=60))}" for _ in range(3000)]
    got = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), SITE_RULES).collect()
    texts = {i: "\0" * 5 + url for i, url in enumerate(urls)}
    hashed = spark.createDataFrame([(i, t[5:]) for i, t in texts.items()], "i long, t string").select("i", F.pmod(F.xxhash64("t"), F.lit(10)))
    held_out = {i for i, h in hashed.collect() if h == 0}
    counts = {"allow": Counter(), "block": Counter()}
    for row in got:
        if row["rule"] and row["page_id"] not in held_out:
            t = texts[row["page_id"]]
            for at in range(5, len(t)):
                for k in range(6):
                    counts[row["verdict"]].update([(t[at - k : at], ""), (t[at - k : at], t[at])])

    def log_chance(model, t, at):
        chance = 1 / 256
        for k in range(6):
            chance = (model[t[at - k : at], t[at]] + 2 * chance) / (model[t[at - k : at], ""] + 2)
        return math.log(chance)

    for row in got[::50]:
        t = texts[row["page_id"]]
        gains = [log_chance(counts["allow"], t, at) - log_chance(counts["block"], t, at) for at in range(5, len(t))]
        assert row["score"] == pytest.approx(sum(gains) / len(gains), abs=1e-9)


def test_models_see_the_query_and_urls_without_a_scheme(spark):
    good = [f"http://s{i}.com/show?topic=garden-rose-{i}" for i in range(200)]
    bad = [f"http://s{i}.net/es/show?topic=casino-win-{i}" for i in range(200)]
    new = ["http://t.org/show?topic=garden-rose-x", "http://t.org/show?topic=casino-win-x", "garden-rose-x", "casino-win-x"]
    pages = spark.createDataFrame(list(enumerate(new + good + bad)), "page_id long, url string")
    got = {r["page_id"]: r["verdict"] for r in judge_urls(pages, SITE_RULES).collect()}
    assert [got[i] for i in range(4)] == ["allow", "block", "allow", "block"]


def test_models_judge_also_if_no_rejected_url_is_held_out(spark):
    good = [f"http://s{i}.com/garden/rose-{i}" for i in range(60)]
    bad = [f"http://s{i}.net/es/casino-win-{i}" for i in range(60)]
    urls = spark.createDataFrame([(u,) for u in good + bad], "url string")
    urls = urls.where(~F.col("url").contains(".net/") | (F.pmod(F.xxhash64("url"), F.lit(10)) != 0))
    new = spark.createDataFrame([("http://t.org/garden/rose-x",), ("http://t.org/es/casino-win-x",)], "url string")
    got = judge_urls(urls.union(new).withColumn("page_id", F.col("url")), SITE_RULES).where("host = 't.org'").collect()
    assert {r["path"]: r["verdict"] for r in got} == {"/garden/rose-x": "allow", "/es/casino-win-x": "block"}


def test_patience_alignment_and_notices(spark):
    assert align("a x b c".split(), "a b y c".split()) == [(0, 0), (2, 1), (3, 3)]
    texts = ["x " * 5000 + "Released under the\n# MIT License", "licensed under CC BY-NC 4.0", "a license to thrill", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r["doc_id"], r["license"], r["at_character"]) for r in find_notices(docs).collect()}
    assert found == {(0, "MIT", 10000), (1, "CC-BY-NC-4.0", 0)}


def test_notices_are_found_beside_their_own_words():
    prose = "some words of prose " * 5
    for license_id, wordings in NOTICES.items():
        for wording in wordings:
            for text in (wording, f"{wording} {wording}", f"{wording} See LICENSE.", f"License: {wording} {wording} Released under the License"):
                got = {name: (share, at) for name, share, at in notices(prose + text + " " + prose)}
                assert got[license_id] == (1, len(prose) + text.index(wording)), text
    assert notices(prose + "Released under the MIT License. See LICENSE.") == [("MIT", 1, len(prose))]


@pytest.mark.parametrize("range_bytes", [70, 1000, 1 << 24])
def test_archives_round_trip_for_any_range_size(spark, tmp_path, range_bytes):
    pages = [(i, f"http://a/{i}\r\nX: é", "same" if i % 3 == 0 else f"<p>{i}</p>" * (i * 40)) for i in range(1, 40)]
    pages += [(50, None, None), (51, "", ""), (None, "u", "same")]
    folder = f"file:{tmp_path}/archives"
    assert warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), folder) == len(pages)
    rows = warc.read_archives(spark, folder, range_bytes=range_bytes).select("*", warc.page_id("record_id").alias("id")).collect()
    got = {r["id"]: r for r in rows}
    assert len(rows) == len(got) == len(pages)
    for page, _, html in pages:
        payload, r = (html or "").encode(), got[page]
        assert r["payload_bytes"] == len(payload)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        first = {"same": 3, "": 50}.get(html or "", page)
        assert r["record_type"] == ("response" if page == first else "revisit")
        assert r["payload"] == (payload if page == first else None)
        assert r["refers_to"] == (None if page == first else f"urn:x-page:{first}")


ARCHIVED = lambda page, payload: warc._record(page, None, payload, None, "2026-01-01T00:00:00Z")


@pytest.mark.parametrize("range_bytes", [97, 1 << 24])
def test_damaged_archives_give_their_good_records(spark, tmp_path, range_bytes):
    """Archives deliberately cut off, overwritten in the middle, and with a wrong checksum."""
    noise = random.Random(1).randbytes(3000)
    whole, other = ARCHIVED("1", noise), ARCHIVED("2", b"text")
    (tmp_path / "cut.warc.gz").write_bytes(other + whole[:-20])
    (tmp_path / "middle.warc.gz").write_bytes(other + whole[:2000] + b"\0" * 50 + whole[2050:] + other)
    (tmp_path / "empty.warc.gz").write_bytes(b"")
    rows = warc.read_archives(spark, f"file:{tmp_path}", range_bytes=range_bytes).collect()
    assert Counter((r["record_type"], r["payload"]) for r in rows) == {("response", b"text"): 3, ("damaged", None): 2}


def test_an_archive_is_read_about_once(tmp_path):
    path = tmp_path / "many.warc.gz"
    path.write_bytes(b"".join(ARCHIVED(str(i), b"%d" % i * 50) for i in range(3000)))
    read = []

    class Counting:
        def __init__(self, file):
            self.seek, self._file = file.seek, file

        def read(self, size):
            read.append(self._file.read(size))
            return read[-1]

    with fs.LocalFileSystem().open_input_file(str(path)) as file:
        assert len(list(warc._records(Counting(file), 0, path.stat().st_size))) == 3000
    assert sum(map(len, read)) == path.stat().st_size


def test_false_magic_numbers_are_no_records(tmp_path):
    record = ARCHIVED("1", b"text")
    path = tmp_path / "x.warc.gz"
    path.write_bytes(b"\x1f\x8b\x08 junk" + record + record)
    with fs.LocalFileSystem().open_input_file(str(path)) as file:
        assert len(list(warc._records(file, 0, path.stat().st_size))) == 2
        assert len(list(warc._records(file, 9, path.stat().st_size))) == 1
