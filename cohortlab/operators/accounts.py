"""People who hold several consumer accounts."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.plans.workspace import new_version, shared_dir, write_new_table

#: So many edits may lie between two phones and between two names of one person.
PHONE_EDITS, NAME_EDITS = 1, 2
#: Names this close share one of so many pairs of letters that come first in any fixed order.
TELLING_PAIRS = 2 * NAME_EDITS + 1


def plain_name(name: Column) -> Column:
    """Lower case, without accents, and with single spaces between words only."""

    @F.pandas_udf("string")
    def plain(names: pd.Series) -> pd.Series:
        def one(text: str | None) -> str | None:
            if text is None:
                return None
            letters = unicodedata.normalize("NFD", text.lower())
            return " ".join("".join(c for c in letters if unicodedata.category(c)[0] != "M").split())

        return names.map(one)

    return plain(name)


def _phone_keys(phone: Column) -> Column:
    """The phone itself and without each of its characters: phones one edit apart share one of these."""
    without = F.transform(F.sequence(F.lit(1), F.length(phone)), lambda i: F.concat(F.substring(phone, F.lit(1), i - 1), F.substring(phone, i + 1, F.length(phone))))
    return F.array_distinct(F.array_append(without, phone))


def _name_keys(name: Column) -> Column:
    """Pairs of neighbouring letters, of which two names within the allowed edits share one.

    Each edit changes two pairs at most, so among the first ``TELLING_PAIRS`` pairs of both names, in the order
    of their hashes, one is in both.  Repeated pairs are numbered.  Names too short for that share the key 0.
    """
    pairs = F.transform(F.sequence(F.lit(1), F.length(name) - 1), lambda i: F.substring(name, i, F.lit(2)))
    numbered = F.transform(pairs, lambda pair, i: F.xxhash64(pair, F.size(F.filter(F.slice(pairs, 1, i + 1), lambda other: other == pair))))
    first = F.slice(F.array_sort(numbered), 1, TELLING_PAIRS)
    none = F.array().cast("array<bigint>")
    short = F.when(F.length(name) <= TELLING_PAIRS + NAME_EDITS, F.array(F.lit(0).cast("bigint"))).otherwise(none)
    return F.concat(F.when(F.length(name) > 1, first).otherwise(none), short)


def _phones_to_compare(alike: DataFrame) -> DataFrame:
    """(phone_a, phone_b): phones within the allowed edits, and phones with several names beside themselves.

    Most phones have no such partner, so the names of their accounts need no comparison at all.
    """
    keyed = alike.select("phone").distinct().select("phone", F.explode(_phone_keys(F.col("phone"))).alias("key"))
    keyed = keyed.select("phone", F.xxhash64("key").alias("key"))
    close = F.levenshtein("phone_a", "phone_b", PHONE_EDITS) >= 0
    near = keyed.toDF("phone_a", "key").join(keyed.toDF("phone_b", "key"), "key").where((F.col("phone_a") < F.col("phone_b")) & close)
    shared = alike.groupBy("phone").agg(F.count("*").alias("names")).where("names > 1")
    return near.select("phone_a", "phone_b").distinct().unionByName(shared.select(F.col("phone").alias("phone_a"), F.col("phone").alias("phone_b")))


def smallest_linked(links: DataFrame) -> DataFrame:
    """(node, smallest): for every node of ``links`` (a, b) the smallest node that it is linked to, also through others.

    Every round moves the links of each node to the smallest of its neighbours, first those of larger neighbours,
    then those of smaller ones, so links never become more and soon all hang on one node.  Rounds are written to
    the shared folder, so a lost executor repeats one round at most.
    """
    folder = f"{shared_dir(links.sparkSession)}/cohortlab/links/{new_version()}"

    def move(edges: DataFrame) -> DataFrame:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        edges = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smallest = edges.groupBy("a").agg(F.min("b").alias("least"))
        moved = edges.join(smallest, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return moved.unionByName(smallest.toDF("a", "b")).distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = write_new_table(ordered, f"{folder}/0")
    before, now, done = None, state(edges), 0
    while now != before:
        done += 1
        edges = write_new_table(move(edges), f"{folder}/{done}")
        before, now = now, state(edges)
    roots = edges.select(F.col("b").alias("a"), "b").distinct()
    return edges.unionByName(roots).toDF("node", "smallest")


def duplicate_consumers(consumers: DataFrame) -> DataFrame:
    """The person behind each consumer account: accounts with almost the same phone and name belong together.

    Phones (area and number) may be one edit apart and names two; accounts linked through others are one
    person, known by its smallest customer_id.  An account without a name, area or number stands alone.  Rows
    that repeat a customer_id are copies.  Accounts that agree in phone and name are joined first.  Then phones are
    compared, and of the accounts with close phones only the names that share a name key, so a number that many
    people gave as theirs does not pair them all.
    """
    records = consumers.select("customer_id", "customer_name", "customer_phone_area", "customer_phone_number").dropDuplicates(["customer_id"])
    given = [F.col(c).rlike(r"\S") for c in ("customer_phone_area", "customer_phone_number")]
    phone = F.when(given[0] & given[1], F.concat("customer_phone_area", "customer_phone_number"))
    folder = f"{shared_dir(consumers.sparkSession)}/cohortlab/accounts/{new_version()}"
    records = write_new_table(records.select("customer_id", phone.alias("phone"), plain_name(F.col("customer_name")).alias("name")), f"{folder}/records")

    alike = records.where("phone IS NOT NULL AND name <> ''").groupBy("phone", "name").agg(F.min("customer_id").alias("first"))
    alike = write_new_table(alike, f"{folder}/alike")
    pairs = _phones_to_compare(alike)
    keyed = alike.withColumn("name_key", F.explode(_name_keys(F.col("name"))))
    one, other = (
        keyed.select(F.col("phone").alias(f"phone_{tag}"), "name_key", F.col("name").alias(f"name_{tag}"), F.col("first").alias(f"first_{tag}")).join(pairs, f"phone_{tag}")
        for tag in "ab"
    )
    close = F.levenshtein("name_a", "name_b", NAME_EDITS) >= 0
    links = one.join(other, ["phone_a", "phone_b", "name_key"]).where((F.col("first_a") != F.col("first_b")) & close)
    people = smallest_linked(links.select(F.col("first_a").alias("a"), F.col("first_b").alias("b")))

    known = alike.join(people, alike["first"] == people["node"], "left").select("phone", "name", F.coalesce("smallest", "first").alias("person_id"))
    found = records.join(known, ["phone", "name"], "left").select("customer_id", F.coalesce("person_id", "customer_id").alias("person_id"))
    return found.join(found.groupBy("person_id").agg(F.count("*").alias("accounts")), "person_id").select("customer_id", "person_id", "accounts")
