"""Token alignment against a plain version that looks at every pair of tokens."""

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cohortlab.llm.token_alignment import BYTE_VOCABULARY, PIECE_MODEL, WordAlignments, align_tokens

SCHEMA = "doc_id long, text string, key string, links int"


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_VOCABULARY), encoding="utf-8") as vocabulary, open(os.path.join(folder, PIECE_MODEL), "rb") as model:
        return vocabulary.read(), model.read()


def tokens_of(files, text):
    """(id, bytes) of both tokenizers; the bytes of byte-level tokens are taken from the text itself."""
    tokenizer, pieces = Tokenizer.from_str(files[0]), SentencePieceProcessor(model_proto=files[1])
    tokenizer.encode_special_tokens = True
    spread = [i for i, c in enumerate(f" {text}") for _ in c.encode()]  # the character that each byte belongs to
    encoded, a, at = tokenizer.encode(f" {text}", add_special_tokens=False), [], 0
    for i, token in zip(encoded.ids, encoded.tokens):
        a.append((i, at + len(token)))  # byte-level tokens have a character for each byte
        at += len(token)
    assert at == len(spread)
    b, at = [], 0
    for i in pieces.encode(text):
        piece = pieces.id_to_piece(i)
        at += 1 if pieces.is_byte(i) else len(piece.replace("▁", " ").encode())
        b.append((i, at))
    return a, b


def test_alignment_equals_plain_version(spark, files):
    picks = random.Random(6)
    texts = [None, "", " ", "a", "Hello world, <|endoftext|> and <s> </s> <unk>", "é中文  \n\n tabs\tand\r\n👍🏽 x́ \x00", "  two  spaces  ", "▁odd"]
    texts += ["".join(picks.choices(["tion", " the", "re", " ", "é", "ing", "\n", "X", "12", ","], k=30)) for _ in range(30)]
    rows = [(i, text, "x", 1) for i, text in enumerate([*texts, *texts[3:10], texts[4]])]
    linked, want, digests = Counter(), {}, {}
    for doc_id, text, *_ in rows:
        want[doc_id], digests[doc_id] = [], ""
        if not text or "▁" in text:  # the piece model reads this mark as a space
            continue
        a, b = tokens_of(files, text)
        want[doc_id] = a, b, [(i, j) for i, end in a for j, other in b if end == other]
        linked.update(want[doc_id][2])
        groups, both = [], [[], []]
        for end in sorted({end for _, end in a} & {end for _, end in b}):
            halves = [",".join(str(i) for i, e in side if e <= end and (i, e) not in done) for side, done in zip((a, b), both)]
            both = [[t for t in side if t[1] <= end] for side in (a, b)]
            groups.append("|".join(halves))
        digests[doc_id] = hashlib.sha256(";".join(groups).encode()).hexdigest()
    highest = Counter()
    for (_, j), n in linked.items():
        highest[j] = max(highest[j], n)
    found = align_tokens(spark.createDataFrame(rows, SCHEMA).repartition(3), *files).collect()
    assert len(found) == len(rows)
    for r in found:
        if not want[r.doc_id]:
            assert tuple(r)[1:] == (0, 0, 0, 0, 0, 0, "")
            continue
        a, b, links = want[r.doc_id]
        best = sum(linked[i, j] == highest[j] for i, j in links)
        assert tuple(r)[1:] == (len(a), len(b), len(links), len(links), best, sum(linked[link] for link in links), digests[r.doc_id])
    assert align_tokens(spark.createDataFrame([], SCHEMA), *files).count() == 0


def test_words_have_the_tokens_of_whole_texts(files):
    picks = random.Random(2)
    text = "".join(picks.choices(["the ", "of,", " ", "Water.", "\n", "it's ", "é ", "42 ", " ́", "\x1c ", "中 ", " '", "’s ", "Straße.### ", "so,' ", "$_- "], k=20_000))
    words = WordAlignments(*files)
    apart = words.align(text)
    words.joins_words = True
    assert len(words.known) > 100 and words.align(text) == apart and apart[0] > 10_000
    assert words.align("x" * 1_000_000)[0] > 1000  # one very long word
