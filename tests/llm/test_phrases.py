"""Phrase mining against counting all n-grams in memory, on texts made up here."""

import glob
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from plantledger.llm import phrases
from plantledger.session import checkpoint_root

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def mined(rows, least, most):
    """The same phrases from plain dictionaries."""
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        phrases = {g: a for g, a in f.items() if len(g) > 1 and a >= least}
        covered = {g[i:i + n]: 0 for g in phrases for n in range(2, len(g)) for i in range(len(g) - n + 1)}
        for g, a in phrases.items():
            for n in range(2, len(g)):
                for i in range(len(g) - n + 1):
                    covered[g[i:i + n]] = max(covered[g[i:i + n]], a)
        ranked = []
        for g, a in phrases.items():
            if 100 * covered.get(g, 0) >= 80 * a:
                continue
            score, _, l, r = min((2000000 * a // (f[g[:k]] + f[g[k:]]), k, f[g[:k]], f[g[k:]]) for k in range(1, len(g)))
            ranked.append((-score, -a, " ".join(g).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:most], 1)]
    return out


@pytest.mark.parametrize("least,most", [(3, 2000), (5, 12)])
def test_phrases_equal_counting_in_memory(spark, least, most):
    rng = random.Random(least)
    words = ["New", "york", "City", "of", "the", "stone", "Über", "über", "a-b", "|", "漢字", "x"]
    rows = [("en", None), (None, ""), ("de", " ,. "), ("xx", "only, once"), (None, "the the the the the the the")]
    for lang in ("en", "en", "de", None):
        for _ in range(60):
            text = [rng.choice(words) + rng.choice(["", "", "", "", ",", "\n", "\t"]) for _ in range(rng.randrange(1, 30))]
            rows.append((lang, " ".join(text) + rng.choice(["", " new York city", " stone of the x rare%d" % rng.randrange(99)])))
    found = phrases.mine_phrases(spark.createDataFrame(rows, "lang string, text string"), "text", "lang", least, most=most)
    assert sorted(map(tuple, found.collect())) == sorted(mined(rows, least, most))


def test_stored_words_come_in_small_row_groups(spark):
    # Made-up texts of random numbers. Readers hold a whole row group, so its size may not follow that of the file.
    number = "transform(sequence(1, 400000), i -> cast(xxhash64(i, id) % 50000 AS string))"
    texts = spark.range(24, numPartitions=1).select(F.lit("en").alias("lang"), F.concat_ws(" ", F.expr(number)).alias("text"))
    before = set(glob.glob(f"{checkpoint_root(spark).removeprefix('file:')}/plantledger/read-words-*"))
    phrases.mine_phrases(texts, "text", "lang", least=1000, longest=2)
    stored, = set(glob.glob(f"{checkpoint_root(spark).removeprefix('file:')}/plantledger/read-words-*")) - before
    held = [pq.ParquetFile(f).metadata for f in glob.glob(f"{stored}/*.parquet")]
    assert max(m.row_group(i).num_rows for m in held for i in range(m.num_row_groups)) <= 16


def test_no_words_no_phrases(spark):
    for rows in ([], [("en", None), (None, "  ")], [("en", "all different words here")]):
        assert phrases.mine_phrases(spark.createDataFrame(rows, "lang string, text string"), "text", "lang").count() == 0


@pytest.mark.parametrize("words,id_bits,quotient_bits", [(2, 1, 8), (2, 17, 8), (3, 20, 11), (4, 31, 14)])
def test_filters_lose_nothing(words, id_bits, quotient_bits):
    grams = np.random.default_rng(1).integers(0, 1 << id_bits, size=(5000, words))
    packing = phrases.Packing(words, id_bits, quotient_bits)
    quotient, upper, lower = packing.permute(grams)
    assert (packing.restore(quotient, upper, lower) == grams).all()
    columns = [quotient, upper, lower]
    assert all((a == b).all() for a, b in zip(columns, phrases.unpack_filter(phrases.pack_filter(columns), len(grams))))
