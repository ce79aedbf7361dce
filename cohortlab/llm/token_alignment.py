"""Align the tokens of two tokenizers, as needed to carry a model from one to the other.

Both tokenizers cut the same bytes, so wherever a token of each ends at the same byte
the text falls apart into aligned groups, and the two tokens that end there are linked.
How often each pair is linked over the whole corpus says which tokens stand for each
other.  Texts are shuffled by their full text first: each distinct one is tokenised and
aligned once, its links count as often as it occurs, and its measures go back to all
documents that have it.
"""

from __future__ import annotations

import hashlib
import os
import re
import string
import sys
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm import tokens
from cohortlab.llm.staging import stage
from cohortlab.llm.tokens import vocabulary_text
from cohortlab.plans.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(tokens)

BYTE_VOCABULARY, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Words kept in a task's cache before it starts afresh, and the longest that stay there.
CACHED_WORDS, LONGEST_CACHED = 500_000, 64
# A single space between other characters: both tokenizers start a token there.
_BREAK = re.compile(r"(?<=\S) (?=\S)")
# Marks that close a word; an apostrophe may start an ending such as 's.
_MARKS = string.punctuation.replace("'", "")


class WordAlignments:
    """Aligned tokens by word, for a byte-level vocabulary (a) and a piece model that puts a space first (b).

    A known word has its numbers of a and b tokens, its groups as text and its linked pairs as a * |b| + b;
    None stands for a word whose bytes a tokenizer changes.
    """

    def __init__(self, byte_vocabulary: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.known: dict[str, tuple[int, int, str, bytes] | None] = {}
        self.byte_tokenizer = Tokenizer.from_str(byte_vocabulary)
        self.merges = self.byte_tokenizer.model
        self.byte_tokenizer.encode_special_tokens = True  # their names inside texts are plain text
        before_merges = self.byte_tokenizer.pre_tokenizer
        self.parts_marks = (
            self.byte_tokenizer.normalizer is None
            and before_merges is not None
            and [piece for piece, _ in before_merges.pre_tokenize_str(" Ab.-#")] == ["\u0120Ab", ".-#"]
        )
        self.piece_tokenizer = SentencePieceProcessor(model_proto=piece_model)
        characters = {character: byte for byte, character in tokens._BYTE_CHARACTERS.items()}
        names = self.byte_tokenizer.get_vocab(with_added_tokens=False)
        self.bytes_a = [b""] * (max(names.values()) + 1)
        for name, i in names.items():
            self.bytes_a[i] = name.translate(characters).encode("latin-1", "replace")
        pieces = [self.piece_tokenizer.id_to_piece(i) for i in range(self.piece_tokenizer.get_piece_size())]
        self.bytes_b = [
            bytes([int(piece[3:5], 16)]) if self.piece_tokenizer.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)
        ]
        self.lengths_a, self.lengths_b = (np.array([len(token) for token in side]) for side in (self.bytes_a, self.bytes_b))
        #: Ids as text with what may follow them: row 0 inside a group, 1 before its b tokens, 2 at its end, 3 at the word's end.
        self.names = np.array([[f"{i}{mark}" for i in range(max(len(self.bytes_a), len(self.bytes_b)))] for mark in ",|;\n"], object)
        #: How a pair's number is packed, as numpy names it.
        self.code = np.dtype("I" if len(self.bytes_a) * len(self.bytes_b) < 2**32 else "Q")
        self.joins_words = any(re.search(r"\S ", token.decode("utf-8", "ignore")) for token in self.bytes_a + self.bytes_b)

    def _ids_a(self, word: str) -> list[int]:
        letters = word.rstrip(_MARKS)
        if self.parts_marks and letters.isalpha():
            # The steps before the vocabulary's merges would leave these letters and marks in one piece each.
            spaced = f" {letters}".encode().decode("latin-1").translate(tokens._BYTE_CHARACTERS)
            found = self.merges.tokenize(spaced)
            if len(letters) < len(word):
                found += self.merges.tokenize(word[len(letters) :])
            return [t.id for t in found]
        return self.byte_tokenizer.encode(f" {word}", add_special_tokens=False).ids

    def _learn(self, words: list[str]) -> None:
        """Align new words, all in one go."""
        bytes_a, bytes_b = self.bytes_a, self.bytes_b
        kept, ids_a, ids_b = [], [], []
        for word, a, b in zip(words, map(self._ids_a, words), self.piece_tokenizer.encode(words, num_threads=1)):
            self.known[word] = None
            if b"".join([bytes_a[i] for i in a]) == b"".join([bytes_b[i] for i in b]) == f" {word}".encode("utf-8", "replace"):
                kept.append(word)
                ids_a.append(a)
                ids_b.append(b)
        if not kept:
            return
        n_a, n_b = list(map(len, ids_a)), list(map(len, ids_b))
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (ids_a, ids_b))
        # Both sides have the same bytes, so groups end where the ends of tokens meet.
        ends_a, ends_b = np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b])
        meets = np.searchsorted(ends_b, ends_a)
        last_a = ends_b[meets] == ends_a
        last_b = np.zeros(len(b), bool)
        last_b[meets[last_a]] = True
        until_a, until_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        # Every group is written as its a tokens, then its b tokens.
        written = np.empty(len(a) + len(b), object)
        written[np.arange(len(a)) + np.append(0, until_b)[group_a]] = self.names[last_a.astype(int), a]
        follows = 2 * last_b
        follows[np.cumsum(n_b) - 1] = 3
        written[np.arange(len(b)) + until_a[group_b]] = self.names[follows, b]
        texts = "".join(written.tolist()).split("\n")
        links = (a[last_a] * len(bytes_b) + b[last_b]).astype(self.code).tobytes()
        stops = (np.cumsum(last_a)[np.cumsum(n_a) - 1] * self.code.itemsize).tolist()
        for word, *counts, text, start, stop in zip(kept, n_a, n_b, texts, [0, *stops], stops):
            self.known[word] = *counts, text, links[start:stop]

    def align(self, text: str) -> tuple[int, int, int, str, bytes]:
        """Numbers of tokens and groups, the digest of the groups, and the linked pairs of a text."""
        if not text:
            return 0, 0, 0, "", b""
        words = [text] if self.joins_words else _BREAK.split(text)
        new = list(set(words).difference(self.known))
        if new:
            self._learn(new)
        found = [self.known[word] for word in words]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        for word in new:
            if len(word) > LONGEST_CACHED:
                self.known.pop(word, None)
        if None in found:
            return 0, 0, 0, "", b""
        n_a, n_b, groups, links = zip(*found)
        pairs = b"".join(links)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
        return sum(n_a), sum(n_b), len(pairs) // self.code.itemsize, digest, pairs


def align_tokens(documents: DataFrame, byte_vocabulary: str, piece_model: bytes) -> DataFrame:
    """Align the tokens of both tokenizers in every row of ``documents`` (doc_id, text).

    Returns doc_id; n_a and n_b, the numbers of tokens; n_groups; n_links, the pairs of tokens that end
    together; n_best, the links to the token that their b token is most often linked to in the corpus, ties
    included; count_sum, how often the pairs of all its links are linked in the corpus; and groups_sha256.
    Texts that are null or empty, or that a tokenizer does not give back byte by byte, have no tokens.
    Repeated rows count as often as they occur.
    """
    aligner = WordAlignments(byte_vocabulary, piece_model)
    size_b, code = len(aligner.bytes_b), aligner.code

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = WordAlignments(byte_vocabulary, piece_model)
        for batch in batches:
            n_a, n_b, groups, digests, links = zip(*(aligner.align(text.as_py()) for text in batch.column(3))) if len(batch) else [()] * 5
            made = [pa.array(c, pa.int64()) for c in (n_a, n_b, groups)] + [pa.array(digests, pa.string())]
            made.append(pa.array(links, pa.binary()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *made], names=["key", "key_rest", "copies", "n_a", "n_b", "n_groups", "groups_sha256", "links"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            copies = batch.column(0).to_numpy()
            for times in np.unique(copies):
                same = b"".join(batch.column(1).filter(pa.array(copies == times)).to_pylist())
                pairs, found = np.unique(np.frombuffer(same, code), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(found * times)], names=["pair", "links"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keys = [F.xxhash64("text").alias("key"), F.xxhash64(F.lit(1), "text").alias("key_rest")]
    distinct = documents.select(text.alias("text")).groupBy("text").agg(F.count("*").alias("copies")).select(*keys, "copies", "text")
    measures = "n_a long, n_b long, n_groups long, groups_sha256 string"
    aligned = stage(distinct.mapInArrow(align, f"key long, key_rest long, copies long, {measures}, links binary"), "aligned-texts")

    # Of two linked tokens the shorter is the end of the longer, so there are at most as many pairs as both
    # vocabularies have bytes, whatever the corpus.
    counted = aligned.select("copies", "links").mapInArrow(count, "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links"))
    table = counted.orderBy("pair").toArrow()
    pairs, links = (table.column(name).to_numpy() for name in ("pair", "links"))
    best = np.zeros(size_b, np.int64)
    np.maximum.at(best, pairs % size_b, links)
    known = documents.sparkSession.sparkContext.broadcast((pairs.astype(code), links, links == best[pairs % size_b]))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, links, is_best = known.value
        for batch in batches:
            rows = []
            for found in batch.column(batch.num_columns - 1):
                places = np.searchsorted(pairs, np.sort(np.frombuffer(found.as_buffer(), code)))  # in order, neighbours are found faster
                rows.append((len(places), int(is_best[places].sum()), int(links[places].sum())))
            made = [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [()] * 3)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *made], names=[*batch.schema.names[:-1], "n_links", "n_best", "count_sum"])

    measured = aligned.drop("copies").mapInArrow(measure, f"key long, key_rest long, {measures}, n_links long, n_best long, count_sum long")
    rows = documents.select(F.col("doc_id").cast("long"), text.alias("text")).select("doc_id", *keys)
    return rows.join(measured, ["key", "key_rest"]).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def aligned_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token alignment of every document; the tokenizers are in ``tokenizer_dir``, by default ``$TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, PIECE_MODEL), "rb") as file:
        model = file.read()
    return align_tokens(read_table(spark, data_dir, "documents"), vocabulary_text(os.path.join(folder, BYTE_VOCABULARY)), model)
