"""Write token sequences to disk in a keyed random order.

The corpus is cut into sequences of equal length.  A Feistel permutation over
the sequence numbers, repeated while it leads outside their range, gives every
sequence its slot in the training order without any sorting or table.  Slots are
written in ranges, one file each, with records of one fixed size: a reader finds
slot ``s`` by seeking and can resume anywhere.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm import tokens
from cohortlab.llm.staging import running_total, stage
from cohortlab.llm.tokens import END_ID, WordIds, vocabulary_text
from cohortlab.plans.tables import read_table
from cohortlab.plans.workspace import new_version, shared_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(tokens)

SEQUENCE_TOKENS = 2048
#: Sequences in a file.
SHARD_SEQUENCES = 4096
ROUNDS = 6


def record_type(length: int = SEQUENCE_TOKENS) -> np.dtype:
    """A record of the files: ``np.memmap(file, record_type())[i]["ids"]`` are the ids of the file's slot i."""
    return np.dtype([("ids", "<u2", (length,)), ("line_feed", "u1")])


def permute(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """The slots of sequence ``numbers`` in a keyed permutation of range(size)."""
    half = max(1, (max(1, size - 1).bit_length() + 1) // 2)
    mask, slots = np.uint64((1 << half) - 1), numbers.astype(np.uint64)
    outside = np.ones(len(slots), dtype=bool)
    while outside.any():
        left, right = slots[outside] >> np.uint64(half), slots[outside] & mask
        for i in range(ROUNDS):
            mixed = (right + np.uint64((key + i * 0x9E3779B97F4A7C15) % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ (mixed ^ mixed >> np.uint64(32)) & mask
        slots[outside] = left << np.uint64(half) | right
        outside = slots >= size
    return slots.astype(np.int64)


def _cut(documents: DataFrame, length: int, vocabulary: str) -> DataFrame:
    """Join the documents of each input split and cut them into sequences, numbered within the split."""
    schema = pa.schema(
        [("split", pa.int64()), ("number", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("ids", pa.binary())]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard
        from pyspark import TaskContext

        words, pack, split = WordIds(vocabulary), zstandard.ZstdCompressor(level=1), TaskContext.get().partitionId()
        waiting, ids_of, number = np.empty(0, "<u2"), [], 0

        def row(ids: np.ndarray, documents: list[int | None]) -> dict:
            full = np.full(length, END_ID, "<u2")
            full[: len(ids)] = ids
            raw = full.tobytes()
            return {"split": split, "number": number, "n_tokens": len(ids), "ids_crc32": zlib.crc32(raw), "doc_ids": documents, "ids": pack.compress(raw)}

        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.frombuffer(words.of(text.as_py()), "<u4").astype("<u2")
                waiting = np.concatenate([waiting, ids, np.array([END_ID], "<u2")])
                ids_of.append(doc_id)
                at = 0
                while len(waiting) - at >= length:
                    rows.append(row(waiting[at : at + length], ids_of))
                    number, at = number + 1, at + length
                    ids_of = [doc_id] if len(waiting) > at else []
                waiting = waiting[at:]
            yield pa.RecordBatch.from_pylist(rows, schema=schema)
        if len(waiting):
            yield pa.RecordBatch.from_pylist([row(waiting, ids_of)], schema=schema)

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(cut, "split long, number long, n_tokens long, ids_crc32 long, doc_ids array<long>, ids binary")


def write_training_order(
    documents: DataFrame, path: str, key: int = 1, length: int = SEQUENCE_TOKENS, shard_sequences: int = SHARD_SEQUENCES, vocabulary_path: str | None = None
) -> DataFrame:
    """Write ``documents`` (doc_id, text) as shuffled token sequences to the new folder ``path``.

    Folder ``shard=k`` holds one file with slots k * shard_sequences and up, as ``record_type`` describes.
    Returns one row per sequence: slot, shard, byte_offset in the shard's file, n_tokens (ids before the
    padding at the end of an input split), ids_crc32 (of the record's ids) and doc_ids.  Null texts are
    documents of one end id; repeated rows are written each; without rows nothing is written.
    Records have two bytes an id, so vocabularies with ids from 65,536 on are refused.
    """
    from tokenizers import Tokenizer

    vocabulary = vocabulary_text(vocabulary_path)
    if max(Tokenizer.from_str(vocabulary).get_vocab().values()) >= 2**16:
        raise ValueError("the vocabulary's ids do not fit into two bytes")
    sequences = stage(_cut(documents, length, vocabulary), "sequences")
    splits = sequences.groupBy("split").agg(F.count("*").alias("sequences")).withColumn("hash", F.xxhash64("split"))
    splits = stage(running_total(stage(splits, "splits"), "hash", F.col("sequences"), "first", ties=["split"]), "split-starts")
    size = splits.agg(F.coalesce(F.sum("sequences"), F.lit(0))).first()[0]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = permute(batch.column(0).to_numpy(), size, key)
            yield pa.RecordBatch.from_arrays([pa.array(slots), *batch.columns[1:]], names=["slot", *batch.schema.names[1:]])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                raw = pa.array([unpacker.decompress(ids.as_py()) for ids in part.column(1)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), raw], names=["shard", "ids"])

    numbered = sequences.join(splits.select("split", "first"), "split").withColumn("place", F.col("first") + F.col("number"))
    shard = F.floor(F.col("slot") / shard_sequences).cast("int").alias("shard")
    shards = max(1, -(-size // shard_sequences))
    records = numbered.select("place", "ids").mapInArrow(place, "slot long, ids binary").select("slot", "ids", shard)
    (
        records.repartitionById(shards, F.col("shard"))
        .sortWithinPartitions("shard", "slot")
        .select("shard", "ids")
        .mapInArrow(unpack, "shard int, ids binary")
        .select("shard", F.col("ids").cast("string").alias("record"))
        .write.partitionBy("shard")
        .text(path)
    )
    index = numbered.select("place", "n_tokens", "ids_crc32", "doc_ids")
    index = index.mapInArrow(place, "slot long, n_tokens long, ids_crc32 long, doc_ids array<long>")
    offset = (F.col("slot") % shard_sequences) * record_type(length).itemsize
    return index.select("slot", shard, offset.alias("byte_offset"), "n_tokens", "ids_crc32", "doc_ids")


def shuffled_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus written in training order, to a new folder beside the session's checkpoints."""
    return write_training_order(read_table(spark, data_dir, "documents"), f"{shared_dir(spark)}/llm/training-order-{new_version()}")
