"""Token alignment against comparing every pair of tokens, on texts made up here."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from plantledger.llm.alignment import RecentSegments, align_tokenizers, group_tokens

ODD = [None, "", " ", "a", "  two  spaces ", "tab\tand\nline \n end ", "<|endoftext|> <s>x</s>", "under▁score", "\x00 nul",
       "é ﬁ Å 漢字かな 한국어", "a b  c", "don't we'll 12345 !!! ??", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa",
       " 　wide  space", "🙂🙂 ok", "-" * 700 + "=" * 300, "x = {a:1,\n    b:2}\r\n"]


def alignment(text, tokenizer, model):
    """(ids of A, ids of B, groups) straight from the definition, with whole texts tokenized."""
    letters = {}
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    for byte in range(256):
        letters[chr(byte) if byte in shown else chr(256 + sum(b not in shown for b in range(byte)))] = byte
    a = tokenizer.encode(" " + text, add_special_tokens=False).ids
    b = model.encode(text)
    a_bytes = [bytes(letters[c] for c in tokenizer.id_to_token(i)) for i in a]
    b_bytes = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
               for i, p in zip(b, map(model.id_to_piece, b))]
    if b"".join(a_bytes) != (" " + text).encode() or b"".join(b_bytes) != (" " + text).encode():
        return [], [], []
    a_ends, b_ends = np.cumsum([len(t) for t in a_bytes]).tolist(), np.cumsum([len(t) for t in b_bytes]).tolist()
    groups, low = [], 0
    for cut in sorted(set(a_ends) & set(b_ends)):
        groups.append(([i for i, e in zip(a, a_ends) if low < e <= cut], [i for i, e in zip(b, b_ends) if low < e <= cut]))
        low = cut
    return a, b, groups


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs vocabulary files")
def test_alignment_equals_the_definition(table):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    tokenizer, model = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    tokenizer.encode_special_tokens = True
    rng = random.Random(5)
    words = ["Überholspur", "the", "tokenizers,", "(lamp)", "x1", "…", "don't", "  ", "\n", "zzzz", "naïve", "2024-05-01", " "]
    texts = ODD + [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 60))) for _ in range(60)]
    texts += texts[20:30]
    parts = [alignment(t, tokenizer, model) if t else ([], [], []) for t in texts]
    pairs = [Counter((a, b) for ga, gb in groups for a in ga for b in gb) for _, _, groups in parts]
    count = Counter(p for found in pairs for p in found)
    highest = Counter()
    for (a, _), n in count.items():
        highest[a] = max(highest[a], n)
    found, counted = align_tokenizers(table(list(enumerate(texts))), "doc_id", "text", *files)
    assert {(r.a, r.b): (r["count"], r.best) for r in counted.collect()} == {p: (n, n == highest[p[0]]) for p, n in count.items()}
    rows = {r.doc_id: tuple(r)[1:] for r in found.collect()}
    for i, ((a, b, groups), linked) in enumerate(zip(parts, pairs)):
        text = ";".join(f"{','.join(map(str, ga))}|{','.join(map(str, gb))}" for ga, gb in groups)
        assert rows[i] == (
            len(a), len(b), len(groups), sum(linked.values()),
            sum(n for p, n in linked.items() if count[p] == highest[p[0]]), sum(n * count[p] for p, n in linked.items()),
            hashlib.sha256(text.encode()).hexdigest() if text else ""), texts[i]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs vocabulary files")
def test_empty_table_and_repeated_ids(table):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    assert align_tokenizers(table([]), "doc_id", "text", *files)[0].count() == 0
    assert tuple(align_tokenizers(table([(1, None)]), "doc_id", "text", *files)[0].first()) == (1, 0, 0, 0, 0, 0, 0, "")
    found = align_tokenizers(table([(1, "a b"), (1, "a b"), (None, "c")]), "doc_id", "text", *files)[0].collect()
    assert sorted((r.doc_id or 0, r.n_links, r.count_sum) for r in found) == [(0, 1, 1), (1, 2, 4), (1, 2, 4)]


def test_groups_of_chained_tokens():
    a, b = group_tokens(np.array([2, 4, 6, 7, 9, 12]), np.array([1, 3, 5, 7, 12]))
    assert a.tolist() == [0, 0, 0, 0, 1, 1] and b.tolist() == [0, 0, 0, 0, 1]
    steps = np.arange(1, 5001)
    a, b = group_tokens(np.append(2 * steps, 10_001), np.append(2 * steps - 1, 10_001))
    assert set(a) == set(b) == {0}


def test_segments_that_recur_are_tokenized_once():
    calls = Counter()

    def encode(segments):
        calls.update(segments)
        return [(s, s) for s in segments]

    recent = RecentSegments(encode, most=100)
    for i in range(50):
        part = [b" the", *(f" w{i}-{j}".encode() for j in range(20))]
        assert recent.tokens(part) == [(s, s) for s in part]
    assert set(calls.values()) == {1} and len(recent.young) + len(recent.old) < 200
