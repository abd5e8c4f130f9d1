"""Exact duplicates against grouping the texts themselves, on texts made up here."""

import hashlib
import random
from collections import defaultdict

import pytest

from plantledger.llm.naming import exact_duplicates

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def grouped(rows):
    """What the operator returns, by grouping whole texts."""
    groups = defaultdict(list)
    for key, text in rows:
        groups[(text or "").translate(LOWER)].append(key)
    out = []
    for text, keys in groups.items():
        last = max(keys, key=lambda k: (k is not None, k))
        digest = hashlib.sha256(text.encode()).hexdigest()
        out += [(key, last, len(keys), key == last, digest) for key in keys]
    return out


def by_text(rows):
    return sorted(rows, key=lambda r: (r[4], r[0] is not None, r[0] or 0, r[3]))


@pytest.mark.parametrize("block_bytes", [3, 64])
def test_names_equal_grouping_whole_texts(table, block_bytes):
    rng = random.Random(block_bytes)
    texts = [None, "", " ", "ABC", "abc", "abC", "Äbc", "äbc", "ab", "abcabc", "abcab", "\x00", "\x00\x00"]
    texts += ["".join(rng.choice("abAB") for _ in range(rng.randrange(1, 9))) for _ in range(150)]
    base = "".join(rng.choice("xyz ") for _ in range(700))
    texts += [base, base.upper(), base[:-1], base + "x", base[:350] + "!" + base[351:]]
    rows = [(i * 7 % 1009, t) for i, t in enumerate(texts * 2)]
    found = [tuple(r) for r in exact_duplicates(table(rows), "doc_id", "text", block_bytes).collect()]
    assert by_text(found) == by_text(grouped(rows))


def test_repeated_and_missing_ids_keep_one_row(table):
    rows = [(5, "same"), (5, "Same"), (None, "same"), (None, "alone"), (None, "ALONE")]
    found = exact_duplicates(table(rows), "doc_id", "text").collect()
    kept = [(r.doc_id, r.keep_id, r.group_size) for r in found if r.kept]
    assert sorted(kept, key=str) == [(5, 5, 3), (None, None, 2)]
    assert len(found) == 5


def test_empty_table_and_other_columns(spark, table):
    assert exact_duplicates(table([]), "doc_id", "text").count() == 0
    wide = spark.createDataFrame([(1, "a", "x", 2), (2, "a", "y", 3)], "doc_id long, text string, identity string, row_key long")
    assert sorted((r.doc_id, r.keep_id) for r in exact_duplicates(wide, "doc_id", "text").collect()) == [(1, 2), (2, 2)]


def test_a_text_longer_than_a_slice(table):
    long = "word " * 700_000
    found = exact_duplicates(table([(1, long), (2, long + "x"), (3, long.upper())]), "doc_id", "text").collect()
    assert {r.doc_id: r.keep_id for r in found} == {1: 3, 2: 2, 3: 3}
