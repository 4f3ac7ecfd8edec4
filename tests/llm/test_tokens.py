"""Token ids, their files and packing: exact round trips."""

import json
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tablescrub.llm.packing import pack_documents
from tablescrub.llm.range_coder import LARGEST_ID, decode, encode
from tablescrub.llm.token_files import read_token_files, write_token_files
from tablescrub.llm.tokens import WordTokenizer

from .conftest import prose


def plain_ids(tokenizer, text):
    return np.array([*Tokenizer.from_str(tokenizer).encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()


ODD_TEXTS = ["İstanbul a\"b \"\"  x\ty\r\n \x1cz", "don't I'LL 'S ' s", "ǅ ß É e\u0301 \u0301x", "THE!! a&&&, x" * 3, "z" * 300, "  ", None]


def test_ids_equal_encoding_whole_texts(tokenizer):
    assert WordTokenizer(tokenizer, 1).encode(ODD_TEXTS) == [plain_ids(tokenizer, t) for t in ODD_TEXTS]


def test_words_in_any_case_are_remembered_once(tokenizer):
    encoder = WordTokenizer(tokenizer, 1)
    before = set(encoder.known)
    texts = ["Ein Wörterbuch", "EIN WÖRTERBUCH ein wörterbuch"]
    assert encoder.encode(texts) == [plain_ids(tokenizer, t) for t in texts]
    assert set(encoder.known) - before == {"ein", "wörterbuch"}


def test_every_latin_letter_has_the_ids_of_whole_texts(tokenizer):
    texts = [f"{chr(k)}x X{chr(k)}{chr(k)} {chr(k)} {end}" for k in range(1, 0x250) for end in ("", "ΣΑΣ")]
    assert WordTokenizer(tokenizer, 1).encode(texts) == [
        np.array([*found.ids, 1], "<u4").tobytes() for found in Tokenizer.from_str(tokenizer).encode_batch(texts, add_special_tokens=False)
    ]


def test_other_tokenizers_encode_whole_texts(tokenizer):
    assert WordTokenizer(tokenizer, 1).by_word
    cased = json.dumps(json.loads(tokenizer) | {"normalizer": None})
    other = WordTokenizer(cased, 1)
    assert not other.by_word and other.encode(["Hello World again", None]) == [plain_ids(cased, "Hello World again"), plain_ids(cased, "")]


@pytest.mark.parametrize(
    "ids",
    [[], [5], [0] * 700, np.arange(3000) % 7, np.random.default_rng(1).integers(0, 1 << 24, 2000), np.random.default_rng(2).zipf(1.3, 9000) % 49408]
    + [np.random.default_rng(3).integers(0, 1 << 18, 150_000), [LARGEST_ID, 0] * 400],
)
def test_coded_ids_come_back(ids):
    ids = np.array(ids, np.int64)
    assert np.array_equal(decode(encode(ids, side_by_side=8)), ids)


def test_repetitive_ids_take_little_space_and_damage_is_noticed():
    coded = encode(np.arange(50_000) % 100, side_by_side=4)
    assert sum(map(len, coded.blocks)) < 50_000
    coded.blocks[1] = coded.blocks[1][:40] + b"\x07\x07" + coded.blocks[1][42:]
    with pytest.raises(ValueError, match="damaged"):
        decode(coded)


def test_blocks_need_not_learn_how_often_predictions_are_right():
    coded = encode(np.arange(64 * 256) % 3, side_by_side=64)
    assert len(coded.blocks) == 64 and sum(map(len, coded.blocks)) <= 64 * 8


@pytest.mark.filterwarnings("error")
def test_any_damage_is_noticed():
    ids, random = np.random.default_rng(4).zipf(1.3, 9000) % 49408, np.random.default_rng(5)
    for _ in range(20):
        coded = encode(ids, side_by_side=8)
        coded.blocks[3] = random.bytes(len(coded.blocks[3]))  # made up in place of the block
        with pytest.raises(ValueError, match="block 3 of token ids is damaged"):
            decode(coded)


def test_coded_ids_are_smaller_than_zlib_makes_them(tokenizer):
    texts = [prose(k % 900, 200) for k in range(1000)]
    ids = b"".join(WordTokenizer(tokenizer, 1).encode(texts))
    coded = encode(np.frombuffer(ids, "<u4"))
    size = sum(map(len, coded.blocks)) + len(coded.frequencies) + 8 * len(coded.checksums)
    assert size < len(zlib.compress(np.frombuffer(ids, "<u4").astype("<u2").tobytes()))


def test_token_files_hold_all_documents_in_order(spark, docs, no_docs, tokenizer, tmp_path):
    write_token_files(docs, f"{tmp_path}/ids", tokenizer, 1)
    found = sorted(read_token_files(spark, f"{tmp_path}/ids").collect(), key=lambda r: r.start)
    expected = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id))
    start = 0
    for row, doc in zip(found, expected, strict=True):
        assert (row.doc_id, row.start, row.ids) == (doc.doc_id, start, plain_ids(tokenizer, doc.text))
        start += row.n_tokens
    write_token_files(no_docs, f"{tmp_path}/none", tokenizer, 1)
    assert read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_packed_pieces_are_the_documents(docs, no_docs, tokenizer):
    pieces = pack_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), tokenizer, 1).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for row in docs.where("doc_id is not null").collect():
        parts = sorted(by_doc[row.doc_id], key=lambda p: p.start)
        assert b"".join(p.ids for p in parts) == plain_ids(tokenizer, row.text)
        assert [p.start for p in parts] == np.cumsum([0, *(p.length for p in parts[:-1])]).tolist()
    padding = 0
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p.offset)
        ends = np.cumsum([p.length for p in parts]).tolist()
        assert [p.offset for p in parts] == [0, *ends[:-1]] and ends[-1] <= 2048
        padding += 0 if ends[-1].bit_count() == 1 else 2048 - ends[-1]
    assert padding <= 32 * len(by_sequence)
    assert pack_documents(no_docs, tokenizer, 1).count() == 0
