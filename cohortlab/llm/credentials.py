"""Find credentials in texts and tell copied examples from live ones by who holds them.

Fixed patterns find named secrets, access keys and long hexadecimal runs.  The
hash of every value found is counted over the whole corpus: in how many
repositories it occurs and how many owners those have.  A value that many
owners share is an example copied from documentation; one that stays with few
looks live.  Live values are also reported where they stand bare, without the
name that gave them away elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.staging import stage
from cohortlab.plans.tables import read_table

#: kind: (pattern, the group that holds the value, the shortest value)
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
#: Runs that could be a credential written without its name: as long as a named one, with a digit.
BARE = ("bare", (r"(?<![A-Za-z0-9+/_.-])(?=[A-Za-z+/_.-]*+[0-9])[A-Za-z0-9+/_.-]{10,}={0,2}", 0, 12))
#: A value held by more owners than this is a copied example.
MOST_OWNERS = 3
#: Stands in for a live value that was taken out.
REDACTED = "[credential]"

_KINDS = [*PATTERNS, BARE[0]]


def _matches(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """The leftmost non-overlapping matches as (start, rank, end, value), in characters.

    The texts between the matches and the matches themselves add up to the position of each one.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    rank = F.lit(_KINDS.index(kind))
    none = F.expr("struct(0 AS at, CAST(array() AS array<struct<start: int, rank: int, end: int, value: string>>) AS spans)")

    def add(done: Column, match: Column) -> Column:
        start = done["at"] + match["gap"]
        end = start + F.length(match["found"])
        value = F.regexp_extract(match["found"], pattern, group) if group else match["found"]
        span = F.struct(start.alias("start"), rank.alias("rank"), end.alias("end"), value.alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(found, gaps, lambda f, g: F.struct(f.alias("found"), F.length(g).alias("gap")))
    spans = F.filter(F.aggregate(pairs, none, add, lambda done: done["spans"]), lambda s: F.length(s["value"]) >= least)
    return F.when(text.rlike(pattern), spans).otherwise(none["spans"])


def scan_secrets(documents: DataFrame, keep: tuple[str, ...] = ("doc_id",), repository: str = "source", owner: str = "source") -> DataFrame:
    """All credentials in every row's whole ``text``.

    Returns ``document``, a struct of the columns ``keep``, and ``credentials``, an array of (start, rank, end, kind, value, owners,
    live) by start and kind, positions in characters.  ``live`` values have at most ``MOST_OWNERS`` owners.
    A null or empty text has none; rows are judged one by one, so repeated ids stay apart; a null owner
    counts as one owner.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    base = F.concat(*(_matches(text, kind, *how) for kind, how in PATTERNS.items()))
    rows = documents.select(
        F.struct(*keep).alias("document"),
        F.xxhash64(repository).alias("repository"),
        F.xxhash64(owner).alias("owner"),
        base.alias("base"),
        _matches(text, BARE[0], *BARE[1]).alias("bare"),
    )
    bare = F.filter("bare", lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    rows = stage(
        rows.select("document", "repository", "owner", F.concat("base", bare).alias("spans"))
        .withColumn("row", F.monotonically_increasing_id()),
        "secret-candidates",
    )
    spans = (
        rows.where(F.size("spans") > 0)
        .select("row", "repository", "owner", F.explode("spans").alias("span"))
        .select("row", "repository", "owner", "span.*", F.xxhash64(F.rtrim("span.value", F.lit("."))).alias("value_hash"))
    )
    holders = (
        spans.groupBy("value_hash", "repository", "owner")
        .agg(F.max(F.col("rank") < len(PATTERNS)).alias("named"))
        .groupBy("value_hash")
        .agg(
            F.count_distinct("repository").alias("repositories"),
            F.count_distinct("owner").alias("owners"),
            F.max("named").alias("named"),
        )
    )
    holders = stage(holders, "secret-holders")
    live = F.col("owners") <= MOST_OWNERS
    kind = F.element_at(F.array(*map(F.lit, _KINDS)), F.col("rank") + 1)
    judged = (
        spans.drop("repository", "owner")
        .join(holders, "value_hash")
        .where((F.col("rank") < len(PATTERNS)) | (F.col("named") & live))
        .select("row", F.struct("start", "rank", "end", kind.alias("kind"), "value", "repositories", "owners", live.alias("live")).alias("span"))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list("span")).alias("credentials"))
    )
    clean = rows.where(F.size("spans") == 0).select("document", F.lit(None).cast(judged.schema["credentials"].dataType).alias("credentials"))
    found = rows.where(F.size("spans") > 0).join(judged, "row", "left").select("document", "credentials")
    return clean.unionByName(found).withColumn("credentials", F.coalesce("credentials", F.array().cast(judged.schema["credentials"].dataType)))


def redact_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with every live credential replaced in ``text``, and ``n_chars`` brought up to date.

    Only the places found are changed, and only values with a digit: a plain word behind "secret:" is prose.
    """
    scanned = scan_secrets(documents, tuple(documents.columns))
    live = F.filter("credentials", lambda c: c["live"] & c["value"].rlike("[0-9]"))
    places = F.array_sort(F.transform(live, lambda c: F.struct((c["end"] - F.length(c["value"])).alias("start"), c["end"].alias("end"))))
    old_text = F.col("document.text").cast("string")

    def cut(done: Column, place: Column) -> Column:
        before = F.substring(old_text, done["at"] + 1, place["start"] - done["at"])
        longer = F.struct(place["end"].alias("at"), F.concat(done["text"], before, F.lit(REDACTED)).alias("text"))
        inside = F.struct(F.greatest(done["at"], place["end"]).alias("at"), done["text"].alias("text"))
        return F.when(place["start"] >= done["at"], longer).otherwise(inside)

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    text = F.aggregate(places, start, cut, lambda done: F.concat(done["text"], F.substring(old_text, done["at"] + 1, F.length(old_text))))
    changed = {"text": text} | ({"n_chars": F.length(text).cast("long")} if "n_chars" in documents.columns else {})
    old = {c: F.col("document").getField(c) for c in documents.columns}
    return scanned.select(*(F.when(F.size(places) > 0, changed.get(c, old[c])).otherwise(old[c]).alias(c) for c in documents.columns))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, positions and a digest of the credentials of every document of the corpus."""
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("credentials", lambda s: s["kind"] == kind)).cast("long")
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "document.doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(joined(F.filter("credentials", lambda s: s["rank"] < len(PATTERNS))), 256).alias("base_sha256"),
        joined(F.col("credentials")).alias("spans"),
        F.size(F.filter("credentials", lambda s: s["live"])).cast("long").alias("n_live"),
    )
