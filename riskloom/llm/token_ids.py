"""Token ids of whole texts, with every distinct piece of text encoded once per worker.

Byte-level tokenizers never merge across a space that follows or precedes other text, so a
text is cut at its spaces and only pieces not seen before go to the tokenizers library.
"""

from __future__ import annotations

import gc
import os
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

KNOWN_PIECES = 300_000
BYTES_AT_ONCE = 2_000_000
# A space between white space may belong to one longer token, so such texts are encoded whole.
_UNSAFE_SPACE = re.compile(r"\s \s")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@contextmanager
def no_cycle_search() -> Iterator[None]:
    """Python does not search for reference cycles inside, for steps that make millions of objects and no cycle."""
    enabled = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if enabled:
            gc.enable()


class PieceMemory:
    """Encodes texts as little-endian 32-bit ids, asking ``encode_many`` for each piece once.

    At most ``KNOWN_PIECES`` pieces are remembered.  A full memory forgets all but the pieces that
    repeat in the latest texts, which costs time and changes no result.  Texts that hold a
    special token are not cut.
    """

    def __init__(self, encode_many: Callable[[list[str]], list[bytes]], special: list[str]):
        self.encode_many = encode_many
        self.special = special
        self.known: dict[str, bytes] = {}
        self.repeated: list[str] = []

    def forget_rare(self) -> None:
        """Keep only the pieces that repeat in the latest texts."""
        self.known = {piece: self.known[piece] for piece in self.repeated if piece in self.known}

    @no_cycle_search()
    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids of each text (null: none); new pieces of all of them are encoded together."""
        whole = texts.fill_null("").to_pylist()
        uncut = [bool(_UNSAFE_SPACE.search(t)) or any(s in t for s in self.special) for t in whole]
        cut = pc.split_pattern(pc.if_else(pa.array(uncut, pa.bool_()), "", texts.fill_null("")), " ")
        starts = cut.offsets.to_numpy()
        later = np.ones(starts[-1], dtype=bool)
        later[starts[:-1]] = False
        pieces = cut.values.filter(pa.array(later)).dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        self.repeated = list(compress(distinct, (np.bincount(pieces.indices.to_numpy()) > 1).tolist()))

        ids = list(map(self.known.get, distinct))
        new = [piece for piece, known in zip(distinct, ids) if known is None]
        if len(self.known) + len(new) > KNOWN_PIECES:
            self.forget_rare()
        alone = [t if u else t.partition(" ")[0] for t, u in zip(whole, uncut)]
        found = self.encode_many(alone + [" " + piece for piece in new])
        self.known.update(zip(new, found[len(whole):]))

        latest = iter(found[len(whole):])
        table = pa.array(found[:len(whole)] + [next(latest) if known is None else known for known in ids], pa.binary())
        places = np.empty(len(later), dtype=np.int32)
        places[~later] = np.arange(len(whole))
        places[later] = pieces.indices.to_numpy() + len(whole)
        return pc.binary_join(pa.ListArray.from_arrays(cut.offsets, table.take(pa.array(places))), b"")


def text_slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``BYTES_AT_ONCE`` bytes of text, or of one longer text."""
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // BYTES_AT_ONCE
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


class LibraryEncoder:
    """Batches of pieces through the tokenizers library.

    Pieces that begin with a single space are encoded together as one string and told apart by
    the byte lengths of their tokens, because one long call is cheaper than many short ones.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.widths = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        for token, i in vocabulary.items():
            self.widths[i] = len(token)  # byte-level tokens have one character per byte

    def encode_many(self, texts: list[str]) -> list[bytes]:
        joined = [len(texts) > 1 and t[:1] == " " and t[1:] == t.strip() != "" for t in texts]
        together = [t for t, j in zip(texts, joined) if j]
        groups = [together[i:i + 100] for i in range(0, len(together), 100)]
        alone = [t for t, j in zip(texts, joined) if not j]
        found = self.tokenizer.encode_batch_fast(["".join(g) for g in groups] + alone, add_special_tokens=False)
        apart = iter([np.array(e.ids, dtype="<u4").tobytes() for e in found[len(groups):]])
        cut = iter(self._cut(together, [i for e in found[:len(groups)] for i in e.ids]))
        return [next(cut if j else apart) for j in joined]

    def _cut(self, pieces: list[str], ids: list[int]) -> list[bytes]:
        """The ids of each piece, from the ids of all pieces in a row."""
        numbers = np.array(ids, dtype="<u4")
        ends = np.cumsum([len(piece.encode()) for piece in pieces], dtype=np.int64)
        places = 4 * (np.searchsorted(np.cumsum(self.widths[numbers]), ends) + 1)
        packed = numbers.tobytes()
        return [packed[a:b] for a, b in zip([0, *places.tolist()], places.tolist())]


@lru_cache(maxsize=2)
def encoder(definition: str) -> PieceMemory:
    """The worker's encoder for a tokenizer definition, kept between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    library = LibraryEncoder(definition)
    return PieceMemory(library.encode_many, library.special)


def read_definition(path: str) -> str:
    """The tokenizer file's content, sent to the executors with the task."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def map_token_ids(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task function from (doc_id, text) to (doc_id, ids), ids as 32-bit little-endian bytes.

    A worker that outlives the task keeps its tokenizer and the pieces that repeat.
    """
    definition = read_definition(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = encoder(definition)
        for batch in batches:
            for part in text_slices(batch, 1):
                yield pa.RecordBatch.from_arrays([part.column(0), memory.encode(part.column(1))], ["doc_id", "ids"])
        memory.forget_rare()
    return run
