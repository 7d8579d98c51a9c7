"""Encoders, token files and packing against the tokenizers library and exact round trips."""

from __future__ import annotations

import gc
import json
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from riskloom.llm.bpe import TrieEncoder, decode_documents, encode_documents, round_trip
from riskloom.llm.packing import OpenSequences, cut_documents, pack
from riskloom.llm.token_files import pack_numbers, read_token_files, unpack_numbers, with_starts, write_token_files
from riskloom.llm.token_ids import PieceMemory, encoder, read_definition, tokenizer_file

# Made-up texts with white space, scripts and special tokens in awkward places.
TEXTS = ["", " ", "  ", "a", " a", "a  b", "a   b", "a \n b", "a\n \nb", "x \t\ty  ", "it's we'll don't", "the the there",
         "aaaa aaaaaaaaaa", "1234 5,6!!! ***$$$", "été où naïve größe ñandú", "日本語 テキスト", "emoji 👩‍👩‍👧 end", "a b  c",
         "mid<|endoftext|>dle", "a <|endoftext|> b", "tail <|endoftext|>", "\x1c \x85 x", "word " * 3000]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file())


@pytest.fixture(scope="module")
def texts(library):
    rng = random.Random(3)
    parts = ["th", "on", "é", "ß", " ", "  ", "\n", "ing", "'s", "!", "12", "Aa", "ion", "\t", " the", "ZZ"]
    return TEXTS + ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 60))) for _ in range(600)]


def expected(library, texts):
    return [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_piecewise_ids_equal_the_library(library, texts):
    found = encoder(read_definition(tokenizer_file()))
    assert [np.frombuffer(x, dtype="<u4").tolist() for x in found.encode(pa.array(texts)).to_pylist()] == expected(library, texts)
    assert [np.frombuffer(found.encode(pa.array([t]))[0].as_py(), dtype="<u4").tolist() for t in texts] == expected(library, texts)


def test_a_full_memory_changes_no_result(library, texts, monkeypatch):
    monkeypatch.setattr("riskloom.llm.token_ids.KNOWN_PIECES", 50)
    found = encoder.__wrapped__(read_definition(tokenizer_file()))
    for start in range(0, len(texts), 40):
        part = texts[start:start + 40]
        assert [np.frombuffer(x, dtype="<u4").tolist() for x in found.encode(pa.array(part)).to_pylist()] == expected(library, part)
    found.forget_rare()
    assert set(found.known) <= set(found.repeated)


def test_encoding_does_not_search_for_cycles():
    searches = []
    memory = PieceMemory(lambda texts: searches.append(gc.isenabled()) or [b""] * len(texts), [])
    memory.encode(pa.array(["a b", None]))
    assert searches == [False] and gc.isenabled()


def test_special_tokens_of_letters_are_cut_out(library):
    definition = json.loads(read_definition(tokenizer_file()))
    definition["added_tokens"].append({**definition["added_tokens"][0], "id": 60_000, "content": "PAD"})
    trie = TrieEncoder(json.dumps(definition))
    (found,) = trie.encode_many(["thePADon"])
    assert np.frombuffer(found, dtype="<u4").tolist() == [*expected(library, ["the"])[0], 60_000, *expected(library, ["on"])[0]]


def test_trie_encodes_every_vocabulary_entry_and_text(library, texts):
    trie = TrieEncoder(read_definition(tokenizer_file()))
    words = trie.encode_words(set(trie.ids))
    assert [w for w, ids in words.items() if ids != [trie.ids[w]]] == []
    assert [np.frombuffer(x, dtype="<u4").tolist() for x in trie.encode_many(texts)] == expected(library, texts)


def test_trie_reads_each_byte_about_once(library):
    class Counted(dict):
        lookups = 0

        def get(self, *key):
            Counted.lookups += 1
            return super().get(*key)

    trie = TrieEncoder(read_definition(tokenizer_file()))
    trie.step, trie.ids = Counted(trie.step), Counted(trie.ids)
    rng = random.Random(7)
    word = "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(20_000))
    assert trie.encode_words({word.encode()})[word.encode()] == library.encode(word, add_special_tokens=False).ids
    assert Counted.lookups < 3 * len(word)


def test_encode_and_decode_documents(spark, library, texts):
    rows = [*enumerate(texts), (None, None)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, ids string")
    found = {r.doc_id: r for r in decode_documents(encode_documents(docs, tokenizer_file()), tokenizer_file()).collect()}
    assert {r.doc_id: r for r in round_trip(docs, tokenizer_file()).collect()} == found
    assert round_trip(docs.where("false"), tokenizer_file()).count() == 0
    for (i, text), ids in zip(rows, [*expected(library, texts), []]):
        assert found[i].ids == ids and found[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_numbers_round_trip():
    numbers = np.array([0, 1, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1], dtype=np.uint32)
    for size in range(len(numbers) + 1):
        assert unpack_numbers(*pack_numbers(numbers[:size]), size).tolist() == numbers[:size].tolist()


def test_token_files_round_trip(spark, library, texts, scratch_dir, monkeypatch):
    monkeypatch.setattr("riskloom.llm.token_files.BLOCK_IDS", 500)
    docs = spark.createDataFrame([(i * 3, t) for i, t in enumerate(texts)][::-1] + [(None, None), (None, ""), (-1, "")],
                                 "doc_id long, text string")
    write_token_files(docs, f"{scratch_dir}/ids", tokenizer_file())
    found = with_starts(read_token_files(spark, f"{scratch_dir}/ids"), f"{scratch_dir}/ids").orderBy("start").collect()
    start = 0
    for row, doc_id, ids in zip(found, [None, None, -1, *range(0, 3 * len(texts), 3)],
                                [[], [], [], *expected(library, texts)], strict=True):
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids) + 1)
        assert np.frombuffer(row.ids, dtype="<u4").tolist() == [*ids, 2]
        start += len(ids) + 1


def test_open_sequences_close_the_fullest_first():
    sequences = OpenSequences(10, 2)
    assert [sequences.place(n) for n in (6, 7, 3, 10, 5, 5, 4)] == [(0, 0), (1, 0), (1, 7), (2, 0), (3, 0), (3, 5), (0, 6)]
    sequences = OpenSequences(10, 2)
    assert [sequences.place(n) for n in (6, 7, 8, 4, 2)] == [(0, 0), (1, 0), (2, 0), (0, 6), (2, 8)]


def test_packing_is_gapless_and_tight(spark, library):
    rng = random.Random(5)
    rows = [(i, "word " * rng.choice([0, 1, 5, 40, 90, 130, 300])) for i in range(800)] + [(900, None), (900, None)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, offset int")
    pieces = cut_documents(docs, tokenizer_file(), 100)
    packed = pack(pieces, 100, 32).collect()
    by_sequence, by_doc = {}, {}
    for r in packed:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
        by_doc.setdefault(r.doc_id, []).append((r.piece, r.start, r.length, bytes(r.ids)))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 100
    for doc_id, text in rows[:-2]:
        whole = np.array([*library.encode(text, add_special_tokens=False).ids, 0], dtype="<u4").tobytes()
        parts = sorted(by_doc[doc_id])
        assert b"".join(p[3] for p in parts) == whole and all(p[2] == 100 for p in parts[1:])
    assert len(by_doc[900]) == 2
    assert len(by_sequence) <= 1.1 * sum(r.length for r in packed) / 100 + 1
    assert zlib.crc32(by_doc[900][0][3]) == zlib.crc32(bytes(4))
    assert pack(pieces.where("false")).count() == 0
