"""Operators on web pages, with pages that the tests make up."""

import base64
import gzip
import hashlib
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tablescrub.llm.html_text import extract_text, fit_scores, main_text
from tablescrub.llm.url_rules import ListedRule, judge_urls, mine_rules
from tablescrub.llm.warc import members, parse_record, read_archives, read_records, record, write_archives

BODY = "<p>A long payload that is stored once.</p>" * 4


def test_archives_give_the_pages_back(spark):
    rows = [(5, "http://a/x y\r\nz", BODY), (2, "http://b/", BODY), (9, None, BODY), (1, "u", None), (3, "u", ""), (4, "u", "é"), (6, "u", "é")]
    rows += [(7, "u", "long " * 200_000), (None, "u", BODY), (2, "http://b/", BODY)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(3)
    archives = write_archives(pages, file_bytes=400)
    assert archives.agg({"records": "sum"}).first()[0] == len(rows) and archives.count() > 3
    found = sorted(map(tuple, read_archives(archives).drop("url").collect()), key=str)
    expected = []
    for page_id, _, html in rows:
        data = (html or "").encode()
        refers = 2 if html == BODY and page_id != 2 else None
        kind = ("response", None) if refers is None else ("revisit", 2)
        expected.append((page_id, *kind, len(data), hashlib.sha256(data).hexdigest(), None if refers else data))
    assert [tuple(bytes(x) if isinstance(x, bytearray) else x for x in r) for r in found] == sorted(expected, key=str)
    assert write_archives(pages.limit(0)).count() == 0
    assert read_archives(write_archives(pages.limit(0))).count() == 0


def test_reader_notices_damage(tmp_path):
    data = record(1, "u", b"payload", hashlib.sha256(b"payload").hexdigest(), None, "2020-01-01T00:00:00Z")
    assert parse_record(data)["payload"] == b"payload"
    with pytest.raises(ValueError, match="digest"):
        parse_record(data.replace(b"\r\n\r\npayload", b"\r\n\r\nPayload"))
    with pytest.raises(ValueError, match="long"):
        parse_record(data + b"more")
    whole = gzip.compress(data) * 3
    (tmp_path / "a").write_bytes(whole)
    with open(tmp_path / "a", "rb") as stream:
        assert list(members(stream)) == [data] * 3
    (tmp_path / "a").write_bytes(whole[:-9])
    with open(tmp_path / "a", "rb") as stream, pytest.raises(ValueError, match="ends within"):
        list(members(stream))


def made_up_record(kind, block, **fields):
    names = "".join(f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.0\r\nWARC-Type: {kind}\r\n{names}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def test_archives_of_other_writers(spark, tmp_path):
    # Records made up in the forms that common crawlers use.
    page = b"<p>caf\xc3\xa9</p>"
    answer = b"HTTP/1.1 200 OK\r\nContent-Length: 99\r\n\r\n" + page
    sha1, sha256 = hashlib.sha1(page), hashlib.sha256(page)
    base32 = base64.b32encode(sha1.digest()).decode()
    records = [
        made_up_record("warcinfo", b"software: some crawler", Record_ID="<urn:uuid:1>"),
        made_up_record("request", b"GET / HTTP/1.1\r\n\r\n", Record_ID="<urn:uuid:2>"),
        made_up_record("response", answer, Record_ID="<urn:uuid:3>", Payload_Digest=f"sha1:{base32}", Target_URI="http://a/"),
        made_up_record("response", answer, Record_ID="<urn:uuid:4>", Payload_Digest=f"SHA-256:{sha256.hexdigest()}"),
        made_up_record("response", answer, Record_ID="<urn:uuid:5>", Block_Digest=f"sha1:{hashlib.sha1(answer).hexdigest()}"),
        made_up_record("response", answer[:-3], Record_ID="<urn:uuid:6>", Payload_Digest=f"sha1:{base32}", Truncated="length"),
        made_up_record("revisit", b"", Record_ID="<urn:uuid:7>", Payload_Digest=f"sha1:{base32}", Refers_To="<urn:uuid:3>"),
        made_up_record("metadata", b"", Record_ID="<urn:uuid:8>", Payload_Digest="other:1"),
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    archives = spark.createDataFrame([(f"file://{tmp_path}/a.warc.gz",)], "path string")
    found = {r.record_id[10:-1]: r for r in read_records(archives).collect()}
    assert [found[k].record_type for k in "12345678"] == ["warcinfo", "request", *["response"] * 4, "revisit", "metadata"]
    assert [found[k].payload for k in "345678"] == [page, page, page, page[:-3], None, b""]
    assert {found[k].payload_digest for k in "345"} == {sha256.hexdigest()} and found["3"].stated_digest == f"sha1:{base32}"
    assert (found["7"].refers_to, found["7"].payload_bytes, found["7"].payload_digest) == ("<urn:uuid:3>", None, None)
    assert found["3"].url == "http://a/" and found["1"].url is None and found["1"].payload == b"software: some crawler"
    for k in (2, 3, 4):
        with pytest.raises(ValueError, match="digest"):
            parse_record(records[k].replace(b"caf", b"Caf"))
    assert read_archives(archives).where("page_id IS NULL").count() == len(records)


RULES = [ListedRule("org", "/", "allow"), ListedRule("b.org", "/es/", "block"), ListedRule("com", "/de/", "block")]


def test_longest_listed_rule_wins_and_mined_rules_judge_the_rest(spark):
    # Pages of one host are bad in one section only.
    rows = [
        (f"http://{'bets' if k % 4 == 0 else 'shop'}.example.net/{'win' if k % 8 < 4 else 'text'}/{k}", k % 8 == 0) for k in range(400)
    ]
    labelled = spark.createDataFrame([*rows, ("http://x/", None), (None, True)], "url string, bad boolean")
    rules = mine_rules(labelled, 0.6, 20).collect()
    assert [(sorted(r.tokens), r.confidence) for r in rules] == [(["host:bets", "path:win"], 1.0)]
    urls = [
        ("HTTP://A.B.ORG/es/1", "a.b.org", "/es/1", "b.org/es/", "block"),
        ("x://b.org/en?q=/es/", "b.org", "/en", "org/", "allow"),
        ("x://bb.com/de/#a", "bb.com", "/de/", "com/de/", "block"),
        ("x://com", "com", "", None, "allow"),
        ("x://notorg/a", "notorg", "/a", None, "allow"),
        ("http://bets.example.net/win/9999", "bets.example.net", "/win/9999", None, "block"),
        ("http://bets.example.net/text/9", "bets.example.net", "/text/9", None, "allow"),
        ("no host", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(u, "old") for u, *_ in urls + urls[:1]], "url string, verdict string")
    found = judge_urls(pages, labelled, RULES).select("url", "host", "path", "rule", "verdict").collect()
    assert sorted(map(tuple, found), key=str) == sorted(urls + urls[:1], key=str)
    assert {r.verdict for r in judge_urls(pages, labelled.limit(0), []).collect()} == {"allow"}


def test_rules_equal_trying_every_combination(spark):
    rng = random.Random(4)
    rows = []
    for k in range(600):
        host, section, name = rng.choice("abc"), rng.choice("xyz"), rng.choice("pq")
        rows.append((f"http://{host}.net/{section}/{name}?{rng.choice('uv')}=1", rng.random() < (0.8 if host + section in ("ax", "by") else 0.2)))
    sets = [({f"host:{u[7]}", "host:net", f"path:{u[13]}", f"path:{u[15]}", f"name:{u[17]}"}, bad) for u, bad in rows]
    found = {}
    for size in range(1, 6):
        for tokens in map(frozenset, combinations(sorted(set.union(*(s for s, _ in sets))), size)):
            labels = [bad for s, bad in sets if tokens <= s]
            if sum(labels) >= 20 and sum(labels) >= 0.6 * len(labels) and not any(part < tokens for part in found):
                found[tokens] = sum(labels) / len(labels)
    labelled = spark.createDataFrame(rows, "url string, bad boolean")
    assert found and {frozenset(r.tokens): r.confidence for r in mine_rules(labelled, 0.6, 20).collect()} == found


def test_rules_do_not_depend_on_how_many_other_urls_there_are(spark):
    bad = spark.range(300).select(F.format_string("http://bets.net/win/%d", "id").alias("url"), F.lit(True).alias("bad"))
    for n in (2_000, 20_000):
        good = spark.range(n).select(F.format_string("http://shop%d.net/text", F.col("id") % 50).alias("url"), F.lit(False).alias("bad"))
        assert sorted(r.tokens for r in mine_rules(bad.union(good), 0.6, 20).collect()) == [["host:bets"], ["path:win"]]


PAGE = """<html><head><title>Shop news</title><script>var a = "</p>";</script></head><body><nav><ul><li><a href=/>Home</a></li>
<li><a href=/n>News and more news</a></li></ul></nav><div class="ad">Buy these nice things now and here today</div>
<{0}><h1>A &amp; B</h1><p><b>First   words,<br>next
line.<p>Second caf&eacute; <i>block</i>.</p><form><input> Your name <button>Send</button></form>
<div class="comments"><p>Great article, thank you so much</p></div></{0}><footer>&copy; all of us, and nobody else here</footer></body></html>"""
TEXT = "A & B\nFirst words, next line.\nSecond café block."


def test_main_text_with_and_without_article_mark(spark):
    pages = spark.createDataFrame([(PAGE.format("article"),)] * 5 + [(None,)], "html string")
    scores = fit_scores(pages)
    assert main_text(PAGE.format("article"), scores) == TEXT
    assert main_text(PAGE.format("section"), scores) == TEXT
    odd = spark.createDataFrame([(PAGE.format("article"),), (None,), ("",), ("<p",), ("<nav>Menu</nav>",)], "html string")
    assert [r[0] for r in odd.select(extract_text("html", scores)).collect()] == [TEXT, "", "", "", ""]
    assert fit_scores(pages.limit(0)) == {}


def test_names_of_the_page_and_its_article_hide_nothing(spark):
    scores = fit_scores(spark.createDataFrame([(PAGE.format("article"),)] * 5, "html string"))
    page = PAGE.replace("<html>", '<html class="no-banner">').replace("<body>", '<body class="has-sidebar">')
    for tag in ("article", "main"):
        marked = page.replace("<{0}>", f'<{tag} class="post comments-open">').replace("</{0}>", f"</{tag}>")
        assert main_text(marked, scores) == TEXT
    assert main_text(PAGE.format('div class="with-sidebar"').replace('/div class="with-sidebar"', "/div"), scores) == TEXT


def test_short_lists_at_the_edges_of_an_article_stay(spark):
    items = "".join(f"<li><a href=/>{word}</a></li>" for word in ("Salt", "Flour", "Water", "Yeast", "Oil"))
    body = PAGE.replace("<{0}>", f"<{{0}}><ul>{items}</ul>").replace("<form>", f"<ul>{items}</ul><form>")
    menus = spark.createDataFrame([(PAGE.format("article"),)] * 5, "html string")
    lists = spark.createDataFrame([(body.format("article"),)] * 5, "html string")
    text = "\n".join(["Salt\nFlour\nWater\nYeast\nOil"] * 2).replace("Oil\nSalt", f"Oil\n{TEXT}\nSalt")
    assert main_text(body.format("article"), fit_scores(menus)) == text
    assert main_text(body.format("section"), fit_scores(lists)) == text
    assert main_text(PAGE.format("section"), fit_scores(lists)) == TEXT
