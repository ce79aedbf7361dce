"""Exact nearest vectors by distributed selection on score histograms.

Queries meet all vectors in blocks.  Every block pair scores everything and
reports, per query, only how many scores fall into each part of the interval
that holds the k-th best one; summing these counts over all blocks narrows the
interval until it is a single score.  A last pass then picks the vectors above
that score, and of those that tie with it the ones with the smallest ids.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.llm.staging import stage
from cohortlab.plans.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Components are scaled by this and rounded down, so scores are whole numbers.
SCALE = 256
#: Parts into which a round cuts the interval.
PARTS = 64
BLOCK_VECTORS, BLOCK_QUERIES = 4096, 1024


def _blocks(vectors: DataFrame) -> DataFrame:
    """Pack rows of (vec_id, whole components) into blocks of equal dimension."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lists = batch.column(0).to_numpy(), batch.column(1)
            sizes = np.diff(lists.offsets.to_numpy())
            values, starts = lists.values.to_numpy(), lists.offsets.to_numpy()[:-1]
            rows = []
            for size in np.unique(sizes):
                same = np.flatnonzero(sizes == size)
                for at in range(0, len(same), BLOCK_VECTORS):
                    part = same[at : at + BLOCK_VECTORS]
                    matrix = values[starts[part][:, None] + np.arange(size)]
                    rows.append({"size": int(size), "ids": ids[part].tobytes(), "vectors": matrix.astype(np.int64).tobytes()})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("size", pa.int32()), ("ids", pa.binary()), ("vectors", pa.binary())]))

    return vectors.mapInArrow(pack, "size int, ids binary, vectors binary")


def _scores(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, vector ids and scores of one block pair; a query's own row scores minus infinity."""
    ids, query_ids = np.frombuffer(row["ids"], np.int64), np.array([s["query_id"] for s in row["state"]], np.int64)
    vectors = np.frombuffer(row["vectors"], np.int64).reshape(len(ids), row["size"]).astype(np.float64)
    queries = np.array([s["vector"] for s in row["state"]], np.float64).reshape(len(query_ids), row["size"])
    scores = queries @ vectors.T
    scores[query_ids[:, None] == ids[None]] = -np.inf
    return query_ids, ids, scores


def _count_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            query_ids, _, scores = _scores(row)
            low, width, left = (np.array([s[c] for s in row["state"]], np.float64) for c in ("low", "width", "left"))
            step = np.ceil(width / PARTS)
            with np.errstate(invalid="ignore"):
                part = np.floor((scores - low[:, None]) / step[:, None])
            inside = (part >= 0) & (scores < (low + width)[:, None])  # what lies above is already counted
            query, _ = np.nonzero(inside)
            counts = np.bincount(query * PARTS + part[inside].astype(np.int64), minlength=len(query_ids) * PARTS)
            counts = counts.reshape(-1, PARTS)[:, ::-1]
            # Below its own k-th best score a block cannot hold the k-th best of all.
            needed = (counts > 0) & (np.cumsum(counts, axis=1) - counts < left[:, None])
            query, back = np.nonzero(needed)
            yield pa.RecordBatch.from_arrays(
                [pa.array(query_ids[query]), pa.array(PARTS - 1 - back), pa.array(counts[query, back])],
                names=["query_id", "part", "scores"],
            )


def _pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            query_ids, ids, scores = _scores(row)
            low = np.array([s["low"] for s in row["state"]], np.float64)
            query, vector = np.nonzero(scores > low[:, None])
            found = [(query, vector)]
            for q, s in enumerate(row["state"]):
                ties = np.flatnonzero(scores[q] == low[q])
                ties = ties[np.argsort(ids[ties], kind="stable")[: s["left"]]]
                found.append((np.full(len(ties), q), ties))
            query, vector = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [pa.array(query_ids[query]), pa.array(ids[vector]), pa.array(scores[query, vector].astype(np.int64))],
                names=["query_id", "vec_id", "score"],
            )


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For each vector that ``is_query`` selects, the ``k`` others with the highest inner product.

    ``vectors`` has vec_id and embedding.  Returns query_id, rank from 1, vec_id and score; ties go to the
    smaller vec_id, and a query with fewer than ``k`` others gets them all.  Null ids, and vectors that are
    null or hold null or non-finite components, take no part; vectors only meet others of their dimension.
    Rows that share a vec_id are candidates each, but one query, with the greatest of their vectors.  Scores
    are exact; vectors so long that a score could pass 2**53 are refused.
    """
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * SCALE))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable)
    rows = rows.select(F.col("vec_id").cast("long"), is_query.alias("is_query"), whole.alias("vector"))
    queries = rows.where("is_query").groupBy(F.col("vec_id").alias("query_id")).agg(F.max("vector").alias("vector"))
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    about = rows.agg(F.max(norm).alias("norm"), F.count_if("is_query").alias("queries")).first()
    bound = int(about["norm"] or 0) + 1
    if bound > 2**53:
        raise ValueError("the vectors are too long for exact scores")
    query_blocks = max(1, -(-about["queries"] // BLOCK_QUERIES))
    blocks = stage(_blocks(rows.select("vec_id", "vector")), "vector-blocks")
    blocks = blocks.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    state = queries.select(
        F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)).cast("int").alias("query_block"), F.size("vector").alias("size"),
        "query_id", "vector", F.lit(-bound).cast("long").alias("low"), F.lit(2 * bound + 1).cast("long").alias("width"), F.lit(k).cast("long").alias("left"),
    )

    def paired(state: DataFrame) -> DataFrame:
        packed = state.groupBy("query_block", "size").agg(F.collect_list(F.struct("query_id", "vector", "low", "width", "left")).alias("state"))
        return blocks.join(packed, ["query_block", "size"]).select("size", "ids", "vectors", "state")

    width = 2 * bound + 1
    while width > 1:
        step = -(-width // PARTS)
        state = stage(state, "search-state")
        parts = paired(state).mapInArrow(_count_parts, "query_id long, part long, scores long")
        parts = parts.groupBy("query_id", "part").agg(F.sum("scores").alias("scores"))
        parts = parts.withColumn("upto", F.sum("scores").over(Window.partitionBy("query_id").orderBy(F.desc("part"))))
        part = (
            parts.join(state.select("query_id", "left"), "query_id")
            .where("upto >= left AND upto - scores < left")
            .select("query_id", "part", (F.col("left") - F.col("upto") + F.col("scores")).alias("still"))
        )
        # A query with fewer others than k finds no such part and keeps its lowest scores.
        state = state.join(part, "query_id", "left").select(
            "query_block", "size", "query_id", "vector", (F.col("low") + F.coalesce("part", F.lit(0)) * step).alias("low"),
            F.lit(step).cast("long").alias("width"), F.coalesce("still", "left").alias("left"),
        )
        width = step
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        paired(stage(state, "search-state"))
        .mapInArrow(_pick, "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
