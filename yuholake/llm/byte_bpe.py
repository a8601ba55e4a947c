"""Byte-level BPE encoding and decoding with forced boundaries.

Two neighbouring bytes that stand together in no entry of the vocabulary can
never end up in one token, so a text can be cut between them for certain. The
fragments are encoded independently, each distinct one only once, and their
ids concatenated.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Distinct fragments whose ids a worker remembers, and the longest it remembers. An executor keeps
# several workers, and each holds its own.
REMEMBERED = 100_000
REMEMBERED_BYTES = 64
# Last bytes of the white-space characters beyond ASCII (U+0085, U+00A0, U+1680, U+2000 to U+200A,
# U+2028, U+2029, U+202F, U+205F, U+3000).
SPACE_ENDS = (*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF)


def byte_characters() -> dict[str, int]:
    """The characters by which byte-level vocabularies write the 256 bytes.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


# By which str.translate writes bytes, read as Latin-1, in those characters.
TO_CHARACTERS = {b: c for c, b in byte_characters().items()}


class Remembered(dict[bytes, bytes]):
    """The ids of fragments, encoded when first asked for.

    Common fragments come early, so once it holds ``most`` it takes in no more.
    """

    def __init__(self, encode: Callable[[bytes], bytes], most: int):
        super().__init__()
        self.encode, self.most = encode, most

    def __missing__(self, fragment: bytes) -> bytes:
        ids = self.encode(fragment)
        if len(self) < self.most and len(fragment) <= REMEMBERED_BYTES:
            self[fragment] = ids
        return ids


@lru_cache(maxsize=1)
def byte_bpe(tokenizer_file: str) -> ByteBpe:
    """The encoder of a tokenizer file, kept with what it has seen for a worker's next task."""
    return ByteBpe(tokenizer_file)


class ByteBpe:
    """Encodes and decodes texts as the given byte-level BPE tokenizer does."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        byte_of = byte_characters()
        special = {i: t.content for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        vocabulary = {i: t for t, i in self.tokenizer.get_vocab(with_added_tokens=False).items() if i not in special}
        self.pieces = [b""] * (max(*vocabulary, *special, 0) + 1)
        for i, token in vocabulary.items():
            self.pieces[i] = bytes(byte_of[c] for c in token)
        self.forced = self._forced_pairs(self.pieces)
        for i, content in special.items():
            self.pieces[i] = content.encode()
        # Special tokens are cut out first, as the tokenizer does, and then count as fragments.
        self.special = re.compile(b"(" + b"|".join(re.escape(c.encode()) for c in special.values()) + b")"
                                  if special else b"(?!)")
        self.known = Remembered(self._fragment_ids, REMEMBERED)

    @staticmethod
    def _forced_pairs(pieces: list[bytes]) -> np.ndarray:
        """For each pair of bytes (first * 256 + second), whether a text is cut between them.

        The tokenizer's split pattern looks at what follows white space and at
        what an apostrophe begins, and a character is never cut, so these
        places are left whole.
        """
        forced = np.ones((256, 256), bool)
        for piece in pieces:
            forced[list(piece[:-1]), list(piece[1:])] = False
        forced[[*b" \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f", *SPACE_ENDS]] = False
        forced[:, [ord("'"), *range(0x80, 0xC0)]] = False
        return forced.reshape(-1)

    def fragments(self, text: bytes) -> list[bytes]:
        """The pieces of a text between its forced boundaries."""
        codes = np.frombuffer(text, np.uint8).astype(np.uint16)
        cuts = (np.flatnonzero(self.forced[codes[:-1] * 256 + codes[1:]]) + 1).tolist()
        return [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)])] if text else []

    def encode(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text as 32-bit integers."""
        parts = self.special.split(text) if self.special.search(text) else [text]
        pieces = [f for i, part in enumerate(parts) for f in ([part] if i % 2 else self.fragments(part))]
        return b"".join(map(self.known.__getitem__, pieces))

    def _fragment_ids(self, fragment: bytes) -> bytes:
        text = fragment.decode("utf-8", "replace")
        if text.removeprefix(" ").isalpha():
            # The split pattern keeps letters with one space before them whole: only merges are left to do.
            tokens = self.tokenizer.model.tokenize(fragment.decode("latin-1").translate(TO_CHARACTERS))
            return array("i", [t.id for t in tokens]).tobytes()
        return array("i", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids, special tokens included; broken characters become U+FFFD."""
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")


Batches = Iterator[pa.RecordBatch]


def _encoding(tokenizer_file: str) -> Callable[[Batches], Batches]:
    """Task function: (id, text) to (id, ids)."""

    def run(batches: Batches) -> Batches:
        bpe = byte_bpe(tokenizer_file)
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.slice(i, 500)
                coded = [bpe.encode(t.as_py() or b"") for t in part.column(1)]
                offsets = np.r_[0, np.cumsum([len(c) // 4 for c in coded])].astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(coded), np.int32)))
                yield pa.RecordBatch.from_arrays([part.column(0), ids], names=["id", "ids"])

    return run


def _decoding(tokenizer_file: str) -> Callable[[Batches], Batches]:
    """Task function: (id, ids) to (id, ids, text)."""

    def run(batches: Batches) -> Batches:
        bpe = byte_bpe(tokenizer_file)
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.slice(i, 500)
                texts = [bpe.decode(ids.values.to_pylist() if ids.is_valid else []) for ids in part.column(1)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 names=["id", "ids", "text"])

    return run


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))


def encode(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids): the token ids of each whole text. Null counts as empty and has no ids."""
    kind = docs.schema[id_col].dataType.simpleString()
    return _texts(docs, id_col, text_col).mapInArrow(_encoding(tokenizer_file), f"id {kind}, ids array<int>")


def decode(coded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add the column ``text``, decoded from the column ``ids``, to rows of (id, ids)."""
    kind = coded.schema["id"].dataType.simpleString()
    return coded.select("id", "ids").mapInArrow(_decoding(tokenizer_file), f"id {kind}, ids array<int>, text string")


def round_trip(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids, text): as :func:`encode` and then :func:`decode`, in one worker a task instead of two."""
    encoding, decoding = _encoding(tokenizer_file), _decoding(tokenizer_file)
    kind = docs.schema[id_col].dataType.simpleString()
    return _texts(docs, id_col, text_col).mapInArrow(lambda batches: decoding(encoding(batches)),
                                                     f"id {kind}, ids array<int>, text string")
