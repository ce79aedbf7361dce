"""Token ids of whole texts, with a cache of the words met so far."""

from __future__ import annotations

import os
import string
import sys
import zlib
from collections.abc import Iterator
from struct import pack
from unicodedata import is_normalized

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Executors get these functions with the task, so they need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VOCABULARY = "word_bpe_49k.json"
#: Closes every document.
END_ID = 1
#: Words kept in a task's cache before it starts afresh.
CACHED_WORDS = 600_000
_MARKS = string.punctuation.encode()
#: Byte-level vocabularies write a byte that does not print as the next free character from 256 on.
_PRINTING = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTING)}


def vocabulary_text(path: str | None = None) -> str:
    """The tokenizer file at ``path``, by default ``word_bpe_49k.json`` in the folder ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


class WordIds(dict):
    """Little-endian 32-bit ids of single words, by the word's UTF-8 bytes.

    The vocabulary lower-cases and never joins text across a space, so a text's ids are its words' ids in
    a row.  Nor does it join a letter or digit to a mark behind it, so a word's closing marks are looked up
    on their own.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.merges = self.tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(_MARKS)
        if len(stem) < len(word) and stem[-1:].isalnum() and b"<|" not in word:
            ids = self[stem] + self[word[len(stem) :]]
        else:
            found = self._encode(word.decode("utf-8", "replace"))
            ids = pack(f"<{len(found)}I", *found)
        if len(word) <= 64:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def _encode(self, word: str) -> list[int]:
        lower = word.lower()
        if lower.isalpha() and "\u03a3" not in word and is_normalized("NFC", word):
            # Letters only: the steps before the vocabulary's merges would leave the word in one piece.
            return [t.id for t in self.merges.tokenize(lower.encode().decode("latin-1").translate(_BYTE_CHARACTERS))]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def of(self, text: str | None) -> bytes:
        words = (text or "").encode("utf-8", "replace").lower().replace(b"\n", b" ").split(b" ")
        return b"".join(map(self.__getitem__, words))


def document_pieces(documents: DataFrame, capacity: int, vocabulary: str, with_ids: bool = False) -> DataFrame:
    """Tokenise ``doc_id`` and ``text`` and cut each document into pieces of ``capacity`` ids and a rest.

    Returns doc_id, start, length, ids_crc32 (of the ids as little-endian unsigned 32-bit numbers),
    doc_tokens and, if asked for, ``ids`` as bytes of that form.  A null or empty text still has its end id.
    """
    end = END_ID.to_bytes(4, "little")
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids binary" * with_ids
    kinds = [pa.int64()] * 5 + [pa.binary()] * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = words.of(text.as_py()) + end
                for at in range(0, len(ids), 4 * capacity):
                    piece = ids[at : at + 4 * capacity]
                    rows.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, piece))
            columns = list(zip(*rows)) or [()] * 6
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], names=names[: len(kinds)]
            )

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, schema)
