"""Each operator against a brute-force version or an exact round trip, on rows made up here."""

import gzip
import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from plantledger.llm import bpe, decontaminate, line_labels, ngram_join, passages, ppm, quality_classifier, sharding
from plantledger.llm import toxicity, warc
from plantledger.llm.components import connected_components
from plantledger.llm.sampling import draw_labelled, draw_texts
from plantledger.llm.words import runs, split_words
from pyspark.sql import functions as F

WORDS = ["river", "stone", "Über", "the", "of", "and", "lamp", "green", "walks", "seven", "glass", "cloud", "é", "ink", "paper"]
ODD = [(1001, None), (1002, ""), (1003, " \n\t "), (1004, "one"), (1005, "one"), (1006, "a b"), (1007, "x" * 5000)]


def prose(rng, count):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(count))


def tokens(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())


def test_words_match_a_regular_expression():
    texts = ["a b  A", None, "", "x\x0by z\n", " end ", "é" * 9]
    words = split_words(pa.array(texts), fold_case=False)
    found = defaultdict(list)
    for row, start, end in zip(words.row, words.start, words.end):
        found[row].append(words.data[start:end].tobytes())
    assert [found[i] for i in range(len(texts))] == [tokens(t) for t in texts]
    folded = split_words(pa.array(texts), fold_case=True)
    assert folded.key[0] == folded.key[2] and words.key[0] != words.key[2]
    assert len(runs(words, 3)[2]) == 1 + 1 + 1 + 1


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect())
    assert found == {i: 1 for i in range(2, 31)} | {i: 100 for i in range(101, 140)}


@pytest.mark.parametrize("percent,width", [(90, 3), (80, 5)])
def test_similarity_join_equals_comparing_all_pairs(spark, table, percent, width):
    rng = random.Random(percent)
    rows = list(ODD)
    for group in range(6):
        base = prose(rng, 60).split()
        for copy in range(8):
            text = list(base)
            for _ in range(copy // 2):
                text[rng.randrange(60)] = f"new{rng.randrange(1000)}"
            rows.append((group * 10 + copy, " ".join(text)))

    def grams(text):
        words = [w.lower() for w in tokens(text)]
        return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()

    sets = {i: grams(t) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    found = ngram_join.similarity_components(table(rows), "doc_id", "text", width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), root(i)) for i in sets}


def test_similarity_join_of_no_documents(table):
    assert ngram_join.similarity_components(table([]), "doc_id", "text", 3, 90).collect() == []


def test_rows_without_ids_take_no_links_from_others(table):
    rng = random.Random(11)
    text = prose(rng, 100)
    rows = table([(None, text), (1, text), (2, text + " end")]).coalesce(1)
    found = ngram_join.similarity_components(rows, "doc_id", "text", width=3, percent=90).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(None, None), (1, 1), (2, 1)}


def test_near_copies_leave_one_row_whatever_their_ids(spark, table):
    rng = random.Random(12)
    a, b, c, d = (prose(rng, 100) for _ in range(4))
    rows = [(None, a), (None, b), (None, b + " end"), (7, c), (7, c), (7, d), (9, c), (None, c), (8, None), (None, None)]
    kept = corpus_pipeline.drop_near_copies(spark, table(rows).coalesce(1), "").collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter([(None, a), (None, b), (7, c), (7, d), (8, None), (None, None)])


def test_repeated_passage_stays_in_the_first_document_only(table):
    rng = random.Random(5)
    passage = prose(rng, 60)
    rows = [(1, f"{prose(rng, 30)} {passage} {prose(rng, 30)}"), (2, f"{prose(rng, 25)} {passage}\n{prose(rng, 40)}"),
            (3, prose(rng, 80)), *ODD]
    found = {r.doc_id: r for r in passages.remove_repeats(table(rows), "doc_id", "text", least_words=20).collect()}
    assert found[1].text == rows[0][1] and found[3].text == rows[2][1] and not found[1].removed
    assert len(found[2].removed) == 1 and len(found[2].text) < len(rows[1][1]) - len(passage) / 2
    raw, span = rows[1][1].encode(), found[2].removed[0]
    assert (raw[:span.start] + raw[span.end:]).decode() == found[2].text
    assert all(found[i].text == t for i, t in ODD)


def test_common_phrases_of_different_documents_are_no_passage(table):
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choice(WORDS) for _ in range(300))) for i in range(1500)]
    found = passages.remove_repeats(table(rows), "doc_id", "text", least_words=20).collect()
    assert {r.doc_id: r.text for r in found} == dict(rows)


def test_passages_inside_lines_go_from_their_first_to_their_last_word(table):
    rng = random.Random(9)
    held = [prose(rng, rng.choice((20, 21, 50))) for _ in range(40)]
    rows = [(i, f"{prose(rng, 30)} {p} {prose(rng, 30)}") for i, p in enumerate(held)]
    rows += [(100 + i, f"{prose(rng, 9)} {p.encode().upper().decode()} {prose(rng, 9)} {held[i - 1]} {prose(rng, 9)}") for i, p in enumerate(held)]
    rows += [(200, "again " * 90), (201, f"{rows[0][1]}\n{prose(rng, 15)}\n{rows[5][1]}")]
    met, expected = {}, {}
    for i, text in rows:
        words = text.encode().upper().split()
        cut = set()
        for at in range(len(words) - 19):
            first = met.setdefault(tuple(words[at:at + 20]), (i, at))
            if first[0] != i or first[1] + 20 <= at:
                cut.update(range(at, at + 20))
        expected[i] = [w for at, w in enumerate(text.split()) if at not in cut]
    found = passages.remove_repeats(table(rows), "doc_id", "text", least_words=20).collect()
    assert {r.doc_id: r.text.split() for r in found} == expected
    assert all(len(expected[100 + i]) <= 27 for i in range(40))


def test_short_items_are_found_inside_long_documents(table):
    rng = random.Random(6)
    items = [(i, prose(rng, rng.choice((7, 20, 45)))) for i in range(12)] + [(20, None), (21, ""), (22, "two words")]
    rows = [(i, f"{prose(rng, 900)} {items[i][1].upper()}, {prose(rng, 700)}") for i in range(12)]
    rows += [(50, prose(rng, 400)), (51, "two words"), *ODD]
    found = decontaminate.contained_items(table(rows), "doc_id", "text", table(items, "item_id long, text string"),
                                          "item_id", "text").collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(12)} | {(51, 22)}


def test_items_of_a_single_shingle_are_never_missed(table):
    rng = random.Random(12)
    items = [(i, prose(rng, 5 + i % 2)) for i in range(150)]
    rows = [(i, f"{prose(rng, 60)} {text} {prose(rng, 60)}") for i, text in items]
    found = decontaminate.contained_items(table(rows), "doc_id", "text", table(items, "item_id long, text string"),
                                          "item_id", "text").collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i, _ in items}


def test_archives_round_trip_and_survive_damage(spark, table, scratch):
    rows = [(i, f"http://x/{i % 5}\n", "<p>" + "page " * (i % 7) * 10) for i in range(40)] + [(90, None, None)]
    pages = table(rows, "page_id long, url string, html string")
    warc.write_archives(warc.mark_revisits(pages, "page_id", "html", 100), f"{scratch}/w", "page_id", "url", "html")
    found = {int(r.record_id): r for r in warc.read_archives(spark, f"{scratch}/w").collect()}
    firsts = {}
    for i, _, html in rows:
        if len(html or "") >= 100:
            firsts.setdefault(html, i)
        first = firsts.get(html, i)
        assert found[i].problem is None and found[i].record_type == ("response" if first == i else "revisit")
        assert found[i].payload == ((html or "").encode() if first == i else b"")
        assert found[i].refers_to == (None if first == i else str(first))


def test_salvage_goes_on_after_damage_and_reports_the_gap():
    bodies = [b"body %d" % i for i in range(4)]
    plain = [warc.record_bytes(str(i), "u", body, hashlib.sha256(body).hexdigest(), None) for i, body in enumerate(bodies)]
    for members in ([gzip.compress(r) for r in plain], plain):
        damaged = bytearray(b"".join(members))
        at = len(members[0])
        damaged[at + 20:at + 40] = b"\0" * 20
        found = list(warc.salvage(bytes(damaged)))
        assert [r["record_id"] for r in found if "record_id" in r and "problem" not in r][-2:] == ["2", "3"]
        gaps = [r for r in found if r.get("problem")]
        assert [(g["offset"], g["length"]) for g in gaps] == [(at, len(members[1]))]
    assert list(warc.salvage(b"")) == []
    assert [r["length"] for r in warc.salvage(b"noise")] == [5]


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(1 << 62), rng.choice((10, 100, 900))) for _ in range(3000)] + [(5, 50)] * 3
    out = sharding.histogram_sort(spark.createDataFrame(rows, "k long, size long"), "k", "size", 8, range_bytes=20_000).collect()
    total = sum(s for _, s in rows)
    for shard in range(8):
        held = sorted((r.slot, r.k) for r in out if r.shard == shard)
        assert [s for s, _ in held] == list(range(len(held))) and [k for _, k in held] == sorted(k for _, k in held)
        assert abs(sum(r["size"] for r in out if r.shard == shard) - total / 8) <= 900
    assert sharding.histogram_sort(spark.createDataFrame([], "k long, size long"), "k", "size", 8).collect() == []


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_tokens_equal_those_of_the_tokenizers_library(table):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["aaaaaaa aaa aa", "It's 12 I'LL <|endoftext|>b", "\x1cx\x1fy", "ΟΔΟΣ Σ İ ½ ﬁ", "é x　y\x85z 🤗!!", None, "",
             "the\n\nthe", "<|startoftext|>", prose(random.Random(1), 400)]
    library = Tokenizer.from_file(path)
    found = bpe.encode_texts(table(list(enumerate(texts))), "text", path).collect()
    for row in found:
        wanted = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == wanted and row.decoded == library.decode(wanted, skip_special_tokens=False)


def test_byte_probabilities_sum_to_one_and_word_counts_match(table):
    codes = [(sum(b << 8 * (5 - i) for i, b in enumerate(bytes(5 - len(c)) + c)) | s) for c in (b"th", b"e ", b"zq") for s in range(256)]
    counts = np.zeros(len(codes), dtype=np.int64)
    counts[[ord("e"), ord("a"), 256 + ord("w")]] = 5, 1, 3
    pairs = np.zeros(1 << 16, dtype=np.int64)
    np.add.at(pairs, np.array(codes) & 0xFFFF, counts)
    chances = 10 ** ppm.predict(np.array(codes), counts, pairs)
    assert np.allclose(chances.reshape(3, 256).sum(1), 1)

    rng = random.Random(8)
    rows = [(i, prose(rng, 50), i % 5 != 1) for i in range(60)] + [(i, t, True) for i, t in ODD]
    found = {r.doc_id: r for r in ppm.score_texts(table(rows, "doc_id long, text string, t boolean"), "doc_id", "text", "t").collect()}
    split = {i: [w.lower() for w in tokens(t)] + [b"\n"] for i, t, _ in rows}
    seen = Counter(w for i, _, taught in rows if taught for w in split[i])
    total = sum(seen.values())
    for i, words in split.items():
        base = sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))) for w in words)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(words), sum(w in seen for w in words), total)
        assert found[i].base_score == pytest.approx(base) and found[i].score < 0


def test_line_measurements_and_decoding(table):
    text = "a b c d e f g h i\na b c d e f g h i\n\n#x# & é"
    row = line_labels.judge_lines(table([(1, text), *ODD]), "doc_id", "text", np.zeros(line_labels.FEATURES), np.zeros((2, 2)))
    found = {r.doc_id: r for r in row.collect()}
    assert (found[1].n_words, found[1].word_chars, found[1].n_symbols, found[1].n_dup_lines, found[1].n_repeat_words) == (21, 23, 3, 1, 18)
    assert all(found[i].base_failed and not found[i].kept for i, _ in ODD)
    rng = np.random.default_rng(2)
    scores, change = rng.normal(size=7), rng.normal(size=(2, 2))
    rows = np.array([0, 0, 0, 0, 2, 2, 2])

    def worth(labels, begin):
        return sum(labels[i] * scores[begin + i] for i in range(len(labels))) + sum(change[a, b] for a, b in zip(labels, labels[1:]))

    best = []
    for begin, size in ((0, 4), (4, 3)):
        ways = [tuple((n >> i) & 1 for i in range(size)) for n in range(1 << size)]
        best += max(ways, key=lambda w, b=begin: worth(w, b))
    assert line_labels.decode(rows, scores, change, 3).tolist() == best


def test_automaton_accepts_what_edit_distance_does():
    def distance(a, b):
        line = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            line, before = [i], line
            for j, y in enumerate(b, 1):
                line.append(min(before[j] + 1, line[-1] + 1, before[j - 1] + (x != y)))
        return line[-1]

    terms = ["wretch", "blockhead"]
    automaton = toxicity.build_automaton(terms, ["snarl"])
    rng = random.Random(4)
    words = []
    for _ in range(400):
        word = list(rng.choice(terms))
        for _ in range(rng.randrange(4)):
            place = rng.randrange(len(word))
            word[place:place + rng.randrange(2)] = rng.choice(["", "x", "e", "t"])
        words.append("".join(word) or "x")
    split = split_words(pa.array(words), fold_case=False)
    wanted = [min((d for t, most in zip(terms, (1, 2)) if (d := distance(w, t)) <= most), default=-1) for w in words]
    assert toxicity.distances(split, automaton).tolist() == wanted
    assert toxicity.distances(split_words(pa.array(["snarlingly snar"]), False), automaton).tolist() == [toxicity.STEM, -1]


def test_toxicity_catches_misspellings_and_spares_quotation(spark, table):
    rng = random.Random(9)
    # "wretch" and "blockhead" stand in for insults.
    rows = [(i, f"{prose(rng, 20)} {rng.choice(('wretch', 'blockhead')) if i % 3 == 0 else 'friend'} {prose(rng, 20)}", int(i % 3 == 0))
            for i in range(300)]
    tests = [(1, f"{prose(rng, 20)} blokhead {prose(rng, 9)}"), (2, prose(rng, 30)),
             (3, f'{prose(rng, 9)} he wrote the word "wretch" in a book {prose(rng, 9)}'), (4, f"you wretch {prose(rng, 9)}"), *ODD]
    found = toxicity.score_toxicity(table(tests), "doc_id", "text", table(rows, "doc_id long, text string, toxic int"), "toxic")
    predicted = {r.doc_id: r.predicted for r in found.collect()}
    assert predicted == {1: 1, 2: 0, 3: 0, 4: 1} | {i: 0 for i, _ in ODD}


def test_classifier_separates_junk_without_labels(table):
    rng = random.Random(10)
    good = [(i, ". ".join(" ".join(rng.choice(WORDS) for _ in range(9)) for _ in range(6))) for i in range(300)]
    junk = [(1000 + i, " ".join(w + rng.choice(("&&&", "***", "$$$")) for w in good[i][1].split())) for i in range(40)]
    junk += [(2000 + i, " ".join(w for w in good[i][1].split()[:5] for _ in range(12))) for i in range(40)]
    kept = {r.doc_id for r in quality_classifier.score_quality(table(good + junk), "text").where("keep").collect()}
    assert len(kept & {i for i, _ in good}) >= 295 and len(kept & {i for i, _ in junk}) <= 4
    rest = quality_classifier.score_quality(table([(1, None), (2, "")]), "text").collect()
    assert [r.keep for r in rest] == [False, False]
    assert quality_classifier.score_quality(table([]), "text").where(F.col("keep")).collect() == []


def test_classifier_learns_from_few_texts_beside_many_empty_and_equal_ones(table):
    rng = random.Random(13)
    good = [(i, ". ".join(" ".join(rng.choice(WORDS) for _ in range(9)) for _ in range(6))) for i in range(300)]
    junk = [(1000 + i, " ".join(w + rng.choice(("&&&", "***", "$$$")) for w in good[i][1].split())) for i in range(40)]
    empty = [(10_000 + i, (None, "", " ")[i % 3]) for i in range(30_000)]
    found = quality_classifier.score_quality(table(good + junk + empty), "text").where("keep").collect()
    assert len({r.doc_id for r in found} & {i for i, _ in good}) >= 295 and len(found) <= 304
    copies = table([(i, good[i % 50][1]) for i in range(5_000)]).select("text")
    assert draw_texts(copies, "text", 100).count() == 50 and draw_texts(copies, "text", 20).count() <= 35


def test_labelled_sample_joins_each_drawn_text_once(spark, table):
    docs = table([(i, f"text {i % 40}") for i in range(400)] + [(900, None), (7, "text 7"), (7, "other")])
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)] + [(900, 1), (5000, 1), (None, 0)], "doc_id long, good int")
    found = draw_labelled(docs, labels, "doc_id", "text", "good", most=100, each_label=True).collect()
    assert sorted(map(tuple, found)) == sorted([(f"text {i}", i % 2) for i in range(40)] + [("other", 1)])
    assert draw_labelled(docs, labels, "doc_id", "text", "good", most=5).count() < 20


def test_line_features_ignore_the_text_before():
    def features(*texts):
        words = split_words(pa.array(texts), False)
        return line_labels.line_features(words, *line_labels.lines(words)[1:])

    assert (features("same words here same")[0] == features("ends in same", "same words here same")[-1]).all()
