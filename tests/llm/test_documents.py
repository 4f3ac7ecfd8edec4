"""Operators on documents against plain versions of what they compute."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tablescrub.llm import contamination, simhash
from tablescrub.llm.components import connected_components
from tablescrub.llm.contamination import benchmark_overlap
from tablescrub.llm.language import fit_language_model, ngram_buckets, predict_language
from tablescrub.llm.quality import with_quality
from tablescrub.llm.simhash import near_duplicate_links, near_duplicates
from tablescrub.llm.substrings import remove_repeats

from .conftest import prose

WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def items(spark):
    rows = [
        (1, " ".join(prose(2, 120).split()[30:55])),
        (2, "in no document at all are these words ever found together"),
        (3, "word"),
        (3, "12 34"),
        (None, " ".join(prose(5, 120).split()[:10])),
        (7, None),
        (8, "!!"),
    ]
    return spark.createDataFrame(rows, "item_id bigint, text string")


@pytest.mark.parametrize("full", [False, True])
def test_overlap_equals_search_for_every_window(spark, docs, full, monkeypatch):
    if full:  # a table of keys with all bits set rules nothing out
        monkeypatch.setattr(contamination, "listed", lambda keys, bits: np.ones(len(keys), bool))
    benchmark = items(spark)
    windows = defaultdict(set)
    for item, text in benchmark.collect():
        words = WORDS.findall(lower(text))
        for k in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[k : k + 10])].add("" if item is None else str(item))
    found = benchmark_overlap(docs.withColumn("overlap", F.lit(1)), benchmark).collect()
    assert len(found) == docs.count() and any(r.overlap.n_hit for r in found)
    for row in found:
        words, hit, ids = WORDS.findall(lower(row.text)), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if tuple(words[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    ids |= windows[tuple(words[k : k + size])]
        assert (row.overlap.n_words, row.overlap.n_hit, row.overlap["items"]) == (len(words), len(hit), sorted(ids))


def test_overlap_with_long_items_only(spark, docs):
    passages = [(k, " ".join(prose(k, 120).split()[a : a + 10])) for k, a in ((0, 0), (1, 110), (2, 57))]
    found = benchmark_overlap(docs, spark.createDataFrame(passages, "item_id bigint, text string"))
    spans = {(r.doc_id, *r.overlap["items"], *r.overlap.spans[0]) for r in found.where("overlap.n_hit > 0").collect()}
    assert spans == {(0, "0", 0, 10), (1, "1", 110, 120), (2, "2", 57, 67)}


def test_runs_end_with_their_row():
    row, chosen = np.array([0, 0, 0, 1, 1, 1, 1]), np.array([0, 1, 1, 1, 0, 1, 1], bool)
    assert contamination.in_long_runs(row, chosen, 2).tolist() == [False, True, True, False, False, True, True]
    assert not len(contamination.in_long_runs(row[:0], chosen[:0], 2))


def test_overlap_without_documents_or_items(spark, docs, no_docs):
    assert benchmark_overlap(no_docs, items(spark)).count() == 0
    assert not benchmark_overlap(docs, items(spark).limit(0)).where("overlap.n_hit > 0").count()


def test_word_bytes_match_the_word_pattern():
    text = "".join(map(chr, range(0x250)))
    assert [w.decode() for w in contamination.words_of(text.encode())] == WORDS.findall(lower(text))


def plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", lower(text))
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_comparing_all_pairs(docs):
    found = near_duplicates(docs).collect()
    assert len(found) == docs.count()
    bits = {r.doc_id: r.bits % (1 << 64) for r in found}
    assert all(bits[r.doc_id] == plain_fingerprint(r.text) for r in docs.collect())
    component = {k: k for k in bits if k is not None}
    for _ in component:
        for a in component:
            near = [component[b] for b in component if (bits[a] ^ bits[b]).bit_count() <= 3]
            component[a] = min(near)
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == component


def test_empty_table_has_no_near_duplicates(no_docs):
    assert near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("group_size", [1024, 4])
def test_links_connect_a_crowded_group(spark, monkeypatch, group_size):
    monkeypatch.setattr(simhash, "GROUP_SIZE", group_size)
    rng = np.random.default_rng(5)
    bits = {0x0123456789ABCDEF ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 6))) for _ in range(60)}
    bits |= {int(b) for b in rng.integers(0, 1 << 62, 40)}
    rows = [(b - (1 << 64) if b >> 63 else b,) for b in bits]
    links = near_duplicate_links(spark.createDataFrame(rows, "bits bigint"))
    found = {r.node % (1 << 64): r.component for r in connected_components(links).collect()}
    label = {b: b for b in bits}
    for _ in range(20):
        for a in bits:
            label[a] = min(label[b] for b in bits if (a ^ b).bit_count() <= 3)
    groups = defaultdict(set)
    for b in bits:
        groups[label[b]].add(found.get(b, ("alone", b)))
    assert all(len(g) == 1 for g in groups.values())
    assert len(set.union(*groups.values())) == len(groups)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101), (7, 7)], "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{k: 0 for k in range(41)}, 100: 100, 101: 100}


def test_repeated_passage_goes_from_later_documents_only(docs):
    before = {r.doc_id: r.text for r in docs.where("doc_id is not null").collect()}
    found = {r.doc_id: r for r in remove_repeats(docs.withColumn("removed", F.lit(1))).collect()}
    passage = prose(99, 60)
    assert found[14].text == before[14] and found[14].removed is None
    assert passage not in found[15].text and found[15].repeats_of == [14]
    assert before[15].split()[:20] == found[15].text.split()[:20]
    assert found[12].text.strip() == "" and found[12].repeats_of == [3]
    for k in (0, 1, 2, 3, 16, 17, 18, 19, 20, 21):
        assert found[k].text == before[k], k
    left, done = "", 0
    for span in found[15].removed:
        left, done = left + before[15][done : span.start], span.stop
    assert left + before[15][done:] == found[15].text


def test_passages_without_spaces_go_and_rows_without_id_come_last(spark):
    # Invented runs of ideographs and words; the rows without an id have the texts of others.
    rng = np.random.default_rng(8)
    signs = ["".join(map(chr, rng.integers(0x4E00, 0x9000, n))) for n in (2000, 300, 300, 600)]
    rows = [(1, signs[0]), (2, signs[0]), (3, signs[1] + signs[3]), (4, signs[2] + signs[3]), (5, signs[1][:30])]
    rows += [(None, prose(7, 90)), (90, prose(7, 90)), (None, prose(8, 90)), (None, prose(8, 90) + " more")]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    named = {r.doc_id: r for r in found if r.doc_id is not None}
    assert named[1].text == signs[0] and named[2].text == "" and named[2].repeats_of == [1]
    assert named[3].removed is None and named[4].text.startswith(signs[2]) and len(named[4].text) < 420
    assert named[5].text == rows[4][1] and named[90].text == prose(7, 90) and named[90].removed is None
    nameless = [r for r in found if r.doc_id is None]
    assert sorted(r.repeats_of or [] for r in nameless) == [[], [], [90]]
    assert sum(r.removed is not None for r in nameless) == 2


def test_no_documents_have_no_repeats(no_docs):
    assert remove_repeats(no_docs).columns == [*no_docs.columns, "removed", "repeats_of"]
    assert remove_repeats(no_docs).count() == 0


def plain_quality(text):
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    windows = defaultdict(list)
    for k in range(len(words) - 2):
        windows[tuple(words[k : k + 3])].append(k)
    repeated = {k + j for ks in windows.values() if len(ks) > 1 for k in ks for j in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_and_verdicts(spark, docs):
    menu = "Home | News | Sports | Contact | About\n"
    more = spark.createDataFrame(
        [(100, menu * 12), (101, "a b c a b c a\n\na b c a b c a"), (102, prose(1, 90) + "\n" + menu), (103, "buy### now$$$ " * 40)],
        "doc_id bigint, text string",
    )
    rows = with_quality(docs.select("doc_id", "text").union(more)).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    for row in rows:
        assert tuple(row.quality[n] for n in names) == plain_quality(row.text), row.doc_id
    kept = {r.doc_id for r in rows if r.quality.kept}
    assert {*range(16), 21, 102} <= kept and not kept & {16, 17, 18, 19, 20, 100, 101, 103}


def test_sentences_of_other_scripts_pass(spark):
    # Invented words of random letters, twelve to a sentence.
    rng = np.random.default_rng(6)
    texts = []
    for first, last, end in ((0x0915, 0x0939, "।"), (0x0628, 0x064A, "۔"), (0x0561, 0x0586, "։"), (0x1000, 0x1020, "။")):
        words = ["".join(map(chr, rng.integers(first, last, 5))) for _ in range(120)]
        texts.append(" ".join(w + end * (k % 12 == 11) for k, w in enumerate(words)))
    rows = with_quality(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert all(r.quality.kept and r.quality.cleaned_text == r.text for r in rows)


def test_lines_shared_by_unlike_documents_are_boilerplate(spark):
    # French and German notices in sixty unlike texts; and sixty copies of one text, each with a word of its own.
    first, last = "Tous droits réservés par la rédaction.", "Alle Rechte bei der Redaktion."
    texts = [f"{first}\n{prose(k, 60)}\n{prose(k + 500, 60)}\n {last}" for k in range(60)]
    copied = [prose(k, 30) for k in range(900, 906)]
    copies = ["\n".join([*copied[: k % 6], f"{copied[k % 6]} Word{k}.", *copied[k % 6 + 1 :]]) for k in range(60)]
    rows = [(t, -1) for t in [*texts, *copies, None, "", texts[0]]]
    table = spark.createDataFrame(rows, "text string, shared int")
    found = with_quality(table).collect()
    expected = {t: "\n".join(t.split("\n")[1:3]) for t in texts} | {t: t for t in [*copies, None, ""]}
    assert len(found) == len(rows) and all(r.quality.cleaned_text == expected[r.text] for r in found)
    assert all(r.quality.kept == bool(r.text) for r in found)
    joined = with_quality(table, sent_lines=0)
    assert joined.columns == ["text", "shared", "quality"] and sorted(joined.collect(), key=str) == sorted(found, key=str)


def test_failed_lines_go_and_all_others_stay_unchanged(spark):
    # Invented text with a menu, a notice and a line of symbols.
    first, second = prose(1, 60), f"  {prose(2, 40)} \r"
    texts = [
        f"Home | News | Sports | Contact | About\n{first}\n\n{second}\nAll rights reserved.\n### $$$ ###\nÜnï.\n",
        f"{first}\n\n{second}\n",
        "Home | News | Sports | Contact | About",
        "",
        None,
    ]
    rows = with_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    cleaned = {r.doc_id: r.quality.cleaned_text for r in rows}
    assert cleaned == {0: f"{first}\n\n{second}\nÜnï.\n", 1: texts[1], 2: "", 3: "", 4: None}
    assert [r.text for r in sorted(rows)] == texts


def test_language_equals_a_plain_naive_bayes(spark):
    rows = [(prose(k, 30), "one") for k in range(9)] + [(prose(k, 30)[::-1], "two") for k in range(20, 33)] + [("Z\u0130z", "two")]
    docs = spark.createDataFrame(rows, "text string, lang string")

    def grams(text):
        return ngram_buckets([text], 3, 512)[0][:-2].tolist()

    counts = {lang: Counter(g for t, x in rows if x == lang for g in grams(t)) for lang in ("one", "two")}
    model = fit_language_model(docs, buckets=512)
    for row in docs.withColumn("found", predict_language(docs, model)).collect():
        likely = {}
        for lang, seen in counts.items():
            total = sum(seen.values()) + 256
            likely[lang] = math.log(sum(x == lang for _, x in rows) / len(rows)) + sum(math.log((seen[g] + 0.5) / total) for g in grams(row.text))
        assert row.found.lang_pred == max(likely, key=likely.get)


def test_language_of_unseen_texts(spark, no_docs):
    # Invented sentences in two made-up languages with different letters.
    rows = [(k, prose(k, 40), "one") for k in range(30)]
    rows += [(k + 100, prose(k, 40).translate(str.maketrans("aeioubdf", "yäöåkqwz")), "two") for k in range(30)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = fit_language_model(docs.where("doc_id % 4 != 2"))
    found = docs.where("doc_id % 4 = 2").withColumn("found", predict_language(docs, model)).collect()
    assert found and all(r.found.lang_pred == r.lang and 0.9 < r.found.score <= 1 for r in found)
    one, two = (next(r.text for r in found if r.lang == lang) for lang in ("one", "two"))
    mixed = spark.createDataFrame([(one,), (one[:100] + two[:100],), (one[:3],)], "text string")
    pure, both, short = (r.found.score for r in mixed.coalesce(1).withColumn("found", predict_language(mixed, model)).collect())
    assert pure > 0.99 > max(both, short)
    odd = spark.createDataFrame([(None,), ("",), ("12 ½ !",), ("a",)], "text string")
    assert [r.found.lang_pred == "und" for r in odd.withColumn("found", predict_language(odd, model)).collect()] == [True] * 3 + [False]
    nothing = fit_language_model(no_docs)
    assert {r.found.lang_pred for r in odd.withColumn("found", predict_language(odd, nothing)).collect()} == {"und"}
