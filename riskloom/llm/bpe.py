"""Byte-pair encoding of texts by walking the prefixes of their distinct words.

The last token of an encoded prefix depends on that prefix alone: it is the token that ends
there and stays next to the last token of what comes before it.  Distinct words form a trie;
a depth-first walk keeps the last token of every prefix on the path, so a prefix that many
words share is worked out once.  Walking the words in sorted order visits the trie's nodes
depth first without storing them.  The tokens that end at a byte come from an automaton over the
vocabulary, which reads each byte once however long the tokens are.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.tables import read
from riskloom.llm.token_ids import PieceMemory, read_definition, text_slices, tokenizer_file

# How byte-level tokenizers cut a text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
LETTERS = re.compile(" ?[A-Za-z]+")  # always a single word, and the most common one


def byte_characters() -> dict[str, int]:
    """Characters that stand for bytes in the vocabulary: printable ones for themselves, the rest from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TrieEncoder:
    """Encodes many words at once and decodes ids, for one tokenizer definition."""

    def __init__(self, definition: str):
        content = json.loads(definition)
        to_byte = byte_characters()
        vocabulary = content["model"]["vocab"]
        self.ids = {bytes(to_byte[c] for c in token): i for token, i in vocabulary.items()
                    if all(c in to_byte for c in token)}
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.bytes = {i: token for token, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.by_id = pa.array([self.bytes.get(i, b"") for i in range(max(self.bytes) + 1)], pa.binary())
        self.packed = {i: i.to_bytes(4, "little") for i in self.bytes}
        self.step, self.shorter, self.ending = self._automaton()
        self.rank: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(content["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            a, b = vocabulary[left], vocabulary[right]
            self.rank[a, b] = rank
            self.halves.setdefault(vocabulary[left + right], (a, b, rank))
        self.stays: dict[tuple[int, int], bool] = {}
        self.letters_stay = not any(map(LETTERS.fullmatch, self.special))  # no special token inside a run of letters
        self.cut_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def _automaton(self) -> tuple[dict[int, int], list[int], list[tuple]]:
        """States for the beginnings of tokens: steps by byte, the next shorter ending, and the tokens that end there.

        A step is found under ``state << 8 | byte``; tokens come as (length, id), longest first.
        """
        step, came_from, own = {}, [(0, 0, 0)], {}
        for token, i in self.ids.items():
            state = 0
            for depth, byte in enumerate(token, 1):
                key = state << 8 | byte
                if key not in step:
                    step[key] = len(came_from)
                    came_from.append((depth, state, byte))
                state = step[key]
            own[state] = (len(token), i)
        shorter, ending = [0] * len(came_from), [()] * len(came_from)
        for state in sorted(range(1, len(came_from)), key=lambda s: came_from[s][0]):
            depth, parent, byte = came_from[state]
            if depth > 1:
                rest = shorter[parent]
                while rest and rest << 8 | byte not in step:
                    rest = shorter[rest]
                shorter[state] = step.get(rest << 8 | byte, 0)
            ending[state] = ending[shorter[state]]
            if state in own:
                ending[state] = (own[state], *ending[state])
        return step, shorter, ending

    def _edge(self, token: int, side: int) -> Iterator[tuple[int, float]]:
        """Tokens that stood at one edge while ``token`` was built, with the rank that ended each."""
        until = float("inf")
        while True:
            yield token, until
            if token not in self.halves:
                return
            until, token = self.halves[token][2], self.halves[token][side]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging leaves the two tokens as they are when they stand side by side."""
        known = self.stays.get((left, right))
        if known is None:
            known = not any(
                (rank := self.rank.get((a, b))) is not None and rank < until_a and rank <= until_b
                for a, until_a in self._edge(left, 1) for b, until_b in self._edge(right, 0))
            self.stays[left, right] = known
        return known

    def encode_words(self, words: set[bytes]) -> dict[bytes, list[int]]:
        """Ids of every word, sharing the work on common prefixes."""
        found, before, last, states = {}, b"", [-1], [0]
        step, shorter, ending, stays = self.step, self.shorter, self.ending, self.stays
        for word in sorted(words):
            shared = 0
            for x, y in zip(before, word):
                if x != y:
                    break
                shared += 1
            del last[shared + 1:], states[shared + 1:]
            state = states[shared]
            for end, byte in enumerate(word[shared:], shared + 1):
                while (after := step.get(state << 8 | byte)) is None and state:
                    state = shorter[state]
                state = after or 0
                states.append(state)
                for length, token in ending[state]:
                    if length == end:
                        break
                    left = last[end - length]
                    apart = stays.get((left, token))
                    if self.stay_apart(left, token) if apart is None else apart:
                        break
                last.append(token)
            tokens, end = [], len(word)
            while end:
                tokens.append(last[end])
                end -= len(self.bytes[last[end]])
            found[word] = tokens[::-1]
            before = word
        return found

    def encode_many(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit bytes."""
        cut = []
        for text in texts:
            if self.letters_stay and LETTERS.fullmatch(text):
                cut.append([text.encode()])
                continue
            parts = self.cut_special.split(text) if self.cut_special else [text]
            cut.append([w for part in parts for w in
                        ([part] if part in self.special else [x.encode() for x in WORDS.findall(part)])])
        words = self.encode_words({w for text in cut for w in text if isinstance(w, bytes)})
        packed = {w: b"".join([self.packed[i] for i in ids]) for w, ids in words.items()}
        packed.update((word, self.packed[i]) for word, i in self.special.items())
        return [b"".join([packed[w] for w in text]) for text in cut]

    def decode(self, ids: pa.Array) -> str:
        """Text of ids; bytes that are no UTF-8 become replacement characters."""
        if not len(ids):
            return ""
        return pc.binary_join(pa.ListArray.from_arrays([0, len(ids)], self.by_id.take(ids)), b"")[0].as_py().decode(
            "utf-8", "replace")


@lru_cache(maxsize=2)
def _worker(definition: str) -> tuple[TrieEncoder, PieceMemory]:
    trie = TrieEncoder(definition)
    return trie, PieceMemory(trie.encode_many, list(trie.special))


def _encoding(definition: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = _worker(definition)[1]
        for batch in batches:
            for part in text_slices(batch, 1):
                found = memory.encode(part.column(1))
                ends = np.cumsum(np.append(0, pc.binary_length(found).to_numpy() // 4), dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found.to_pylist()), dtype="<i4")))
                yield pa.RecordBatch.from_arrays([part.column(0), ids], ["doc_id", "ids"])
        memory.forget_rare()
    return run


def _decoding(definition: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = _worker(definition)[0].decode
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = pa.array([decode(ids.values if ids.is_valid else []) for ids in part.column("ids")], pa.string())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("ids"), texts],
                                                 ["doc_id", "ids", "decoded"])
    return run


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every text.

    ``docs`` needs ``doc_id`` and ``text``; null and empty texts have no ids.  Repeated rows are
    encoded alike and other columns are ignored.
    """
    return _texts(docs).mapInArrow(_encoding(read_definition(tokenizer)), "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``ids`` with ``decoded``, the text that the ids of each row stand for."""
    return encoded.select("doc_id", "ids").mapInArrow(_decoding(read_definition(tokenizer)),
                                                      "doc_id long, ids array<int>, decoded string")


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``encode_documents`` and ``decode_documents`` in one task per partition, so ids stay in its worker."""
    definition = read_definition(tokenizer)
    encode, decode = _encoding(definition), _decoding(definition)
    return _texts(docs).mapInArrow(lambda batches: decode(encode(batches)), "doc_id long, ids array<int>, decoded string")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; digests of both directions."""
    return round_trip(read(spark, data_dir, "documents"), tokenizer_file()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
