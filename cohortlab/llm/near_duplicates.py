"""Find near-duplicate texts with circulant MinHash and exact verification.

A text is the set of its distinct runs of five words.  All coordinates of its
signature come from two permutations: the first scatters the hashed runs, the
second is applied once per coordinate, each time shifted by one place.  Bands of
four coordinates are buckets; two texts of similarity 0.75 share one of the 40
buckets with a probability above 0.9999997.

Within a bucket every text is compared with the bucket's first text only, so the
number of comparisons follows the number of texts, however large a group of
copies is.  Links are confirmed on the full sets.  Where a bucket then still
holds texts of several components, the texts that can be linked at all are compared
in blocks of bounded size, so no link that the buckets offer is lost.  Whether a text
can be linked shows in its rarest runs: it has to share one of them early enough, so
a large group of texts that only begin alike is never compared.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.components import connected_components
from cohortlab.llm.staging import stage
from cohortlab.plans.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RUN_WORDS = 5
#: Texts are linked when 100 * |A and B| >= SIMILARITY * |A or B|.
SIMILARITY = 75
BANDS, BAND_ROWS = 40, 4
#: Hashed runs, and texts, in a block of texts that are compared with each other.
BLOCK_RUNS, BLOCK_TEXTS = 50_000, 1500
CACHED_WORDS = 600_000

_MIX = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        import xxhash

        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def text_runs(text: str | None, hashes: dict[bytes, int]) -> np.ndarray:
    """The sorted 64-bit hashes of a text's distinct runs of five words.

    A text of fewer words is one run; without words it has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    x = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(RUN_WORDS, len(words))
    n = len(words) - width + 1
    runs = x[:n] + np.uint64(width)
    for i in range(1, width):
        runs *= _MIX
        runs ^= runs >> np.uint64(32)
        runs += x[i : i + n]
    runs ^= runs >> np.uint64(29)
    runs *= np.uint64(0xBF58476D1CE4E5B9)
    runs ^= runs >> np.uint64(32)
    runs.sort()
    return runs[np.concatenate(([True], runs[1:] != runs[:-1]))]


def signature(runs: np.ndarray) -> np.ndarray:
    """Circulant MinHash: coordinate k is the least value of the second permutation, shifted by k places."""
    shifts = np.arange(BANDS * BAND_ROWS, dtype=np.uint32)[:, None]
    least = np.full(len(shifts), 0xFFFFFFFF, np.uint32)
    scattered = (runs >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(runs), 1024):
        places = scattered[None, at : at + 1024] + shifts
        places *= np.uint32(0x85EBCA6B)
        places ^= places >> np.uint32(13)
        places *= np.uint32(0xC2B2AE35)
        places ^= places >> np.uint32(16)
        np.minimum(least, places.min(axis=1), out=least)
    return least


def buckets(runs: np.ndarray) -> np.ndarray:
    """One 64-bit bucket per band; different bands never share one by design."""
    rows = signature(runs).reshape(BANDS, BAND_ROWS).astype(np.uint64)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64) * _MIX
    for row in rows.T:
        keys = (keys ^ row) * np.uint64(0xD6E8FEB86659FD93)
        keys ^= keys >> np.uint64(32)
    return keys.view(np.int64)


def _sign(documents: DataFrame) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        hashes = _WordHashes()
        for batch in batches:
            sizes, keys, found = [], [], [np.empty(0, np.int64)]
            for text in batch.column(1):
                runs = text_runs(text.as_py(), hashes)
                sizes.append(len(runs))
                keys.append(xxhash.xxh3_128_digest(runs.tobytes()))
                found.append(buckets(runs) if len(runs) else np.empty(0, np.int64))
            offsets = np.cumsum([0, *map(len, found[1:])], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), lists],
                names=["doc_id", "n_shingles", "set_key", "buckets"],
            )

    return documents.mapInArrow(sign, "doc_id long, n_shingles long, set_key binary, buckets array<long>")


def _runs_of(texts: DataFrame) -> DataFrame:
    """(node, runs as bytes) for rows of (node, text)."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            runs = [text_runs(text.as_py(), hashes).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(runs, pa.binary())], names=["node", "runs"])

    return texts.mapInArrow(collect, "node long, runs binary")


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, other in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(runs.as_buffer(), np.uint64) for runs in (one, other))
                x, y = (x, y) if len(x) <= len(y) else (y, x)
                common = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
                linked.append(100 * common >= SIMILARITY * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    both = pairs.join(sets.toDF("a", "runs_a"), "a").join(sets.toDF("b", "runs_b"), "b")
    return both.select("a", "b", "runs_a", "runs_b").mapInArrow(verify, "a long, b long")


def _compare_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between different components among the texts of one or two blocks."""
    sets = [np.frombuffer(r, np.uint64) for r in rows["runs"]]
    sizes = np.array([len(s) for s in sets])
    component, block = rows["component"].to_numpy(), rows["block"].to_numpy()
    _, run, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.cumsum(times > 1) - 1
    shared = times[run] > 1
    holds = np.zeros((len(sets), int((times > 1).sum())), np.float32)
    holds[np.repeat(np.arange(len(sets)), sizes)[shared], place[run[shared]]] = 1
    common = (holds @ holds.T).astype(np.int64)
    linked = 100 * common >= SIMILARITY * (sizes[:, None] + sizes[None] - common)
    linked &= component[:, None] < component[None]
    if rows["low"].iloc[0] != rows["high"].iloc[0]:
        linked &= block[:, None] != block[None]
    a, b = np.nonzero(linked)
    return pd.DataFrame({"a": component[a], "b": component[b]}).drop_duplicates()


def _partnered(able: DataFrame) -> DataFrame:
    """The nodes of ``able`` with a telling run that another text has early enough for a link.

    Two texts have at most as many runs in common as either has from the shared one on.
    """
    telling = able.select("node", "n_shingles", "alone", F.posexplode("shared").alias("at", "found")).select(
        "node", "found.run", "n_shingles", (F.col("n_shingles") - F.col("alone") - F.col("at")).alias("left")
    )
    kinds = stage(telling.groupBy("run", "n_shingles", "left").agg(F.count("*").alias("texts")), "telling-runs")
    others = kinds.toDF("other_run", "other_n", "other_left", "other_texts")
    common = F.least("left", "other_left")
    another = (F.col("n_shingles") != F.col("other_n")) | (F.col("left") != F.col("other_left")) | (F.col("texts") > 1)
    enough = 100 * common >= SIMILARITY * (F.col("n_shingles") + F.col("other_n") - common)
    partnered = kinds.join(others, (F.col("run") == F.col("other_run")) & another & enough, "left_semi")
    return telling.join(partnered, ["run", "n_shingles", "left"], "left_semi").select("node").distinct()


def _remaining_links(members: DataFrame, components: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between components that share a bucket, as pairs of components."""
    labelled = members.select("bucket", "node", "n_shingles").join(components, "node", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "node"))
    mixed = labelled.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    mixed = stage(mixed.where("least < most").select("bucket"), "mixed-buckets")
    unsettled = stage(labelled.join(mixed, "bucket"), "unsettled")

    # A text can only be linked to another one if enough of its runs occur in other texts, too.
    nodes = unsettled.select("node", "n_shingles", "component").distinct()

    def list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, runs in zip(batch.column(0).to_pylist(), batch.column(1)):
                short = (np.frombuffer(runs.as_buffer(), np.uint64) >> np.uint64(32)).astype(np.uint32).view(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(short), node)), pa.array(short)], names=["node", "run"])

    runs = sets.join(nodes.select("node"), "node", "left_semi").mapInArrow(list_runs, "node long, run int")
    shared = runs.groupBy("run").agg(F.min("node").alias("least"), F.max("node").alias("most"), F.count("*").alias("texts")).where("least < most")
    rarest_first = F.sort_array(F.collect_list(F.struct("texts", "run")))
    able = runs.join(shared.select("run", "texts"), "run").groupBy("node").agg(rarest_first.alias("shared"))
    able = nodes.join(able, "node").where(100 * F.size("shared") >= SIMILARITY * F.col("n_shingles"))
    # Two texts that share enough runs also share one of those with which either misses too few; runs that no
    # other text has come first in this order.
    alone = F.col("n_shingles") - F.size("shared")
    telling = (F.floor((100 - SIMILARITY) * F.col("n_shingles") / 100) + 1 - alone).cast("int")
    able = stage(able.withColumn("alone", alone).withColumn("shared", F.slice("shared", F.lit(1), telling)), "able")
    able = able.join(_partnered(able), "node", "left_semi").drop("shared", "alone")

    # Texts connected by buckets form a cluster; only texts of one cluster can be linked.
    near = unsettled.join(able.select("node"), "node")
    near = near.join(near.groupBy("bucket").agg(F.min("node").alias("first")), "bucket")
    clusters = connected_components(near.select(F.col("node").alias("a"), F.col("first").alias("b")))
    clustered = stage(able.join(clusters.toDF("node", "cluster"), "node"), "clustered")
    blocks = clustered.groupBy("cluster").agg(
        F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_RUNS, F.count("*") / BLOCK_TEXTS)).alias("blocks"), F.min("component").alias("least"), F.max("component").alias("most")
    )
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).alias("block")
    compared = (
        clustered.join(blocks.where("least < most").drop("least", "most"), "cluster")
        .select("*", block)
        .join(sets, "node")
        .select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
        .select("cluster", "component", "runs", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    return compared.groupBy("cluster", "low", "high").applyInPandas(_compare_block, "a long, b long")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Group ``documents`` (doc_id, text) into components of near-duplicate texts.

    Returns per row doc_id, n_shingles (the size of its set), component_id (the smallest doc_id that it is
    linked to, over any number of links) and kept (whether it is that document).  Texts without words are
    linked with nothing.  Rows that share a doc_id count as linked; rows without one are not linked and kept.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = stage(_sign(texts), "signatures")
    nodes = (
        signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("buckets").alias("buckets"))
    )
    nodes = stage(nodes, "distinct-texts")
    rows = nodes.select("node", "n_shingles", F.explode("buckets").alias("bucket"))
    leaders = rows.groupBy("bucket").agg(F.min(F.struct("node", "n_shingles")).alias("leader"), F.count("*").alias("texts"))
    leaders = stage(leaders.where("texts > 1").select("bucket", "leader"), "bucket-leaders")
    members = stage(rows.join(leaders, "bucket"), "bucket-members")

    chosen = members.select(F.col("node").alias("doc_id")).distinct()
    sets = stage(_runs_of(texts.join(chosen, "doc_id", "left_semi")), "runs")
    size = lambda f: f("n_shingles", "leader.n_shingles")
    pairs = members.where((F.col("node") != F.col("leader.node")) & (100 * size(F.least) >= SIMILARITY * size(F.greatest)))
    pairs = pairs.select(F.col("node").alias("a"), F.col("leader.node").alias("b")).distinct()
    first = stage(connected_components(_verified(pairs, sets)), "components")
    second = connected_components(_remaining_links(members, first, sets)).toDF("component", "joined")
    final = F.coalesce("joined", "component", "node", "doc_id")
    return (
        signed.select("doc_id", "n_shingles", "set_key")
        .join(nodes.select("set_key", "node"), "set_key", "left")
        .join(first, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
        .join(second, "component", "left")
        .select("doc_id", "n_shingles", final.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of near-duplicates of every document of the corpus."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
