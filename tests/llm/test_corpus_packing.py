"""Packing, training-order files and their token ids."""

import glob
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from cohortlab.llm.packing import cutting_plan, pack_documents
from cohortlab.llm.tokens import VOCABULARY
from cohortlab.llm.training_order import permute, record_type, write_training_order

SCHEMA = "doc_id long, text string, offset string, sequence_id int"
ODD_TEXTS = [None, "", " \n ", "A b. C,d!", "Éa É ê x́ İstanbul ΣΑΣ it's don't!! <|endoftext|> 中文字 १२३ \x1c\x85 ​", "word" * 300]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def ids_of(tokenizer, text):
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")


def documents(spark):
    picks = random.Random(3)
    texts = ODD_TEXTS + [" ".join(picks.choices(["tree", "of", "Water", "runs,"], k=picks.choice([3, 40, 900, 5000]))) for _ in range(40)]
    rows = [(i, text, "x", 1) for i, text in enumerate(texts)]
    return rows, spark.createDataFrame(rows + [rows[3], (None, "no id", None, None)], SCHEMA)


def test_every_id_lies_in_one_piece_and_sequences_are_gapless(spark, tokenizer):
    rows, table = documents(spark)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(table).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text, *_ in rows:
        ids, found = ids_of(tokenizer, text), sorted(pieces[doc_id], key=lambda r: r.start)
        copies = 2 if doc_id == 3 else 1
        assert sum(r.length for r in found) == copies * len(ids) == copies * found[0].doc_tokens
        assert all(zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in found)
    assert len(pieces[None]) == 1
    for parts in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)])]
        assert [at for at, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 2048


def test_no_documents_no_sequences(spark, scratch):
    empty = spark.createDataFrame([], SCHEMA)
    assert pack_documents(empty).count() == 0
    assert write_training_order(empty, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_cutting_plan_places_each_item_once_and_finds_full_sequences(seed):
    picks, counts, needed = random.Random(seed), defaultdict(int), 0
    for _ in range(40):  # cut full sequences apart, so the fewest that can hold the items are known
        times, cuts = picks.randint(50, 400), sorted(picks.sample(range(1, 2048), picks.randint(1, 3)))
        needed += times
        for low, high in zip([0, *cuts], [*cuts, 2048]):
            counts[high - low] += times
    placed, used = defaultdict(int), 0
    for times, pattern in cutting_plan(counts, 2048):
        assert times > 0 and sum(size * n for size, n in pattern.items()) <= 2048
        used += times
        for size, n in pattern.items():
            placed[size] += times * n
    assert placed == counts
    assert needed <= used <= 1.02 * needed


def test_slots_are_a_permutation_that_depends_on_the_key():
    for size in (1, 2, 3, 17, 1000, 4097):
        assert sorted(permute(np.arange(size), size, 5)) == list(range(size))
    assert list(permute(np.arange(1000), 1000, 5)) != list(permute(np.arange(1000), 1000, 6))


def test_ids_that_do_not_fit_into_a_record_are_refused(spark, scratch):
    Tokenizer(models.WordLevel({"a": 70_000, "?": 0}, unk_token="?")).save(f"{scratch}/large.json")
    with pytest.raises(ValueError):
        write_training_order(spark.createDataFrame([], SCHEMA), f"{scratch}/none", vocabulary_path=f"{scratch}/large.json")


def test_training_order_files_read_back(spark, tokenizer, scratch):
    rows, table = documents(spark)
    index = sorted(write_training_order(table.repartition(3), f"{scratch}/order", length=64, shard_sequences=100).collect())
    assert [r.slot for r in index] == list(range(len(index)))
    tokens = 0
    for r in index:
        (file,) = glob.glob(f"{scratch}/order/shard={r.shard}/part-*")
        record = np.memmap(file, record_type(64), "r", offset=r.byte_offset, shape=1)[0]
        assert zlib.crc32(record["ids"].tobytes()) == r.ids_crc32
        tokens += r.n_tokens
    texts = [r.text for r in table.select(F.col("text")).collect()]
    assert tokens == sum(len(ids_of(tokenizer, text)) for text in texts)
    assert {i for r in index for i in r.doc_ids} == {row[0] for row in rows} | {None}
