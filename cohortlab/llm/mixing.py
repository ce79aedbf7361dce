"""Mix sources by temperature and lay the mixture out in blocks of equal budget.

Raising the sources' token shares to a power below one gives small sources more
weight.  The power is narrowed down until the flattest mixture is found in
which no source is repeated more often than allowed (or until the mixture
reaches a given entropy).  The largest source is read once, so every document
stays in; the others are repeated by their weight.  The copies are then shuffled
and dealt out so that each block of the training order holds every source in
proportion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortlab.llm.staging import running_total, stage
from cohortlab.plans.tables import read_table

#: Passes over a source at most.
MOST_PASSES = 2.0
#: Tokens in a block of the training order.
BLOCK_TOKENS = 1_000_000
#: The exponent's interval is cut this many times into this many parts.
ROUNDS, PARTS = 4, 16
#: Hash ranges in which a source's last, partial pass is cut off.
RANGES = 4096


def _source(column: str) -> Column:
    """A source's key: null is a source of its own."""
    return F.xxhash64(F.col(column).isNull(), F.col(column).cast("string"))


def choose_exponent(sources: DataFrame, most_passes: float = MOST_PASSES, entropy: float | None = None) -> float:
    """The smallest power in [0, 1] of the token shares that keeps to the limit.

    ``sources`` has one row per source with ``tokens``.  With ``entropy`` (as a share of the highest possible
    one) the largest power whose mixture reaches it is taken, unless that breaks the limit on passes.
    """
    low, high = 0.0, 1.0
    largest = Window.partitionBy()
    shares = sources.select(F.log(F.col("tokens") / F.sum("tokens").over(largest)).alias("share"))
    for _ in range(ROUNDS):
        width = (high - low) / PARTS
        tried = shares.select("share", F.explode(F.sequence(F.lit(0), F.lit(PARTS))).alias("part"))
        power = F.lit(low) + F.col("part") * width
        weight = F.exp(power * F.col("share"))
        spread = F.log(F.sum(weight)) - F.sum(weight * power * F.col("share")) / F.sum(weight)
        found = (
            tried.groupBy("part")
            .agg(
                F.exp((1 - F.any_value(power)) * (F.max("share") - F.min("share"))).alias("passes"),
                F.coalesce(F.try_divide(spread, F.log(F.count("*"))), F.lit(1.0)).alias("entropy"),
            )
            .agg(
                F.min(F.when(F.col("passes") <= most_passes * (1 + 1e-9), F.col("part"))).alias("limited"),
                F.max(F.when(F.col("entropy") >= (entropy or 0.0), F.col("part"))).alias("mixed"),
            )
            .first()
        )
        if found["limited"] is None:
            return 1.0
        part = found["limited"] if entropy is None else max(found["limited"], found["mixed"] or 0)
        if entropy is None or found["limited"] >= (found["mixed"] or 0):
            low, high = low + max(0, part - 1) * width, low + part * width
            answer = high
        else:
            low, high = low + part * width, min(1.0, low + (part + 1) * width)
            answer = low
    return answer


def source_passes(counted: DataFrame, most_passes: float = MOST_PASSES, entropy: float | None = None) -> DataFrame:
    """Per source: how often to read it in full, and up to which hash range once more.

    ``counted`` has source_key, hash and tokens per document.  The last, partial pass takes the documents of
    the lowest hash ranges, so its budget is met to within a range.
    """
    hash_range = F.shiftright("hash", 64 - RANGES.bit_length() + 1)
    ranges = stage(counted.groupBy("source_key", hash_range.alias("range")).agg(F.sum("tokens").alias("tokens")), "mixing-ranges")
    sources = ranges.groupBy("source_key").agg(F.sum("tokens").alias("tokens"))
    exponent = choose_exponent(sources, most_passes, entropy)
    passes = sources.withColumn(
        "passes", F.pow(F.max("tokens").over(Window.partitionBy()) / F.col("tokens"), F.lit(1 - exponent))
    ).withColumnRenamed("tokens", "source_tokens")
    upto = F.sum("tokens").over(Window.partitionBy("source_key").orderBy("range"))
    partial = (F.col("passes") - F.floor("passes")) * F.col("source_tokens")
    plan = (
        ranges.withColumn("upto", upto)
        .join(passes, "source_key")
        .groupBy("source_key", "passes")
        .agg(F.max(F.when(F.col("upto") <= partial + 0.5, F.col("range"))).alias("last_range"))
        .select("source_key", F.floor("passes").alias("full_passes"), "last_range")
    )
    return stage(plan, "mixing-plan")  # a written table has a known size, so Spark can broadcast it to the texts


def token_count(text: Column) -> Column:
    """Runs of word characters and of marks in a text, at least one."""
    return F.greatest(F.lit(1), F.regexp_count(F.coalesce(text.cast("string"), F.lit("")), F.lit(r"\w+|[^\w\s]+"))).cast("long")


def repeat_documents(documents: DataFrame, source: str = "source", most_passes: float = MOST_PASSES, entropy: float | None = None) -> DataFrame:
    """Every row of ``documents`` as often as its source's weight asks.

    Returns ``document``, a struct of the row, and ``copy`` from 1.  Null and empty texts count as one token;
    repeated rows are repeated together.  Every row occurs at least once.
    """
    rows = documents.select(
        F.struct("*").alias("document"), _source(source).alias("source_key"), F.xxhash64(F.lit(17), "doc_id").alias("hash")
    )
    counted = rows.select("source_key", "hash", token_count(F.col("document.text")).alias("tokens"))
    in_last = F.shiftright("hash", 64 - RANGES.bit_length() + 1) <= F.col("last_range")
    copies = F.col("full_passes") + F.coalesce(in_last, F.lit(False)).cast("long")
    return rows.join(source_passes(counted, most_passes, entropy), "source_key").select(
        "document", F.explode(F.sequence(F.lit(1).cast("long"), copies)).alias("copy")
    )


def training_blocks(copies: DataFrame, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """The training order of ``copies`` (doc_id, source, copy, tokens): each one's block and position there.

    Each source's shuffled copies are spread evenly over the blocks by their running token total.
    """
    keyed = copies.select(
        "doc_id", "source", "copy", "tokens", _source("source").alias("source_key"), F.xxhash64(F.lit(29), "copy", "doc_id").alias("hash")
    )
    keyed = stage(keyed, "mixing-copies")
    totals = keyed.groupBy("source_key").agg(F.sum("tokens").alias("source_tokens"))
    totals = totals.withColumn("blocks", F.ceil(F.sum("source_tokens").over(Window.partitionBy()) / block_tokens))
    totals = stage(totals, "mixing-totals")
    spread = running_total(keyed, "hash", F.col("tokens"), "before", groups=["source_key"], ties=["doc_id", "copy"])
    order = Window.partitionBy("block").orderBy(F.xxhash64(F.lit(31), "hash"), "doc_id", "copy")
    return (
        spread.join(totals, "source_key")
        .withColumn("block", F.floor(F.col("before") / F.col("source_tokens") * F.col("blocks")))
        .withColumn("position", F.row_number().over(order))
        .select("doc_id", "source", "copy", "tokens", "block", "position")
    )


def mixed_training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus in training order, its sources mixed by temperature."""
    copies = repeat_documents(read_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return training_blocks(copies.select("document.doc_id", "document.source", "copy", token_count(F.col("document.text")).alias("tokens")))
