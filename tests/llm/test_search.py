"""Benchmark passages, token alignment and hard negatives against brute-force versions on small rows."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardwise.llm import alignment, bpe, hard_negatives, phrases

DOCS = "doc_id long, text string, start int, phrase_id string, n_words int, row int"
WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def words(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda c: c[0].lower(), w) for w in WORD.findall(text or "")]


def documents(spark, texts):
    """Documents with columns named like inner ones."""
    return spark.createDataFrame([(i, t, 1, "x", 2, 3) for i, t in enumerate(texts)], DOCS)


def passages(texts: list, items: list, size: int) -> dict:
    """n_words, n_hit and items of every document, by comparing each run of words with each place."""
    found = {}
    for doc_id, text in enumerate(texts):
        own, hit, seen = words(text), set(), set()
        for item_id, item in items:
            parts = words(item)
            for run in {tuple(parts[k : k + size]) for k in range(max(1, len(parts) - size + 1))} - {()}:
                for k in range(len(own) - len(run) + 1):
                    if tuple(own[k : k + len(run)]) == run:
                        hit.update(range(k, k + len(run)))
                        seen |= {str(item_id)} - {"None"}
        found[doc_id] = (len(own), len(hit), sorted(seen))
    return found


def test_benchmark_passages_equal_brute_force(spark):
    random = np.random.default_rng(5)
    some = lambda n: " ".join(random.choice(["the", "of", "a", "élan", "É", "x1", "rare"], n, p=[0.4, 0.3, 0.1, 0.1, 0.04, 0.05, 0.01]))
    texts = [None, "", " .,\n", "THE", "the-OF a", *(some(n) for n in random.integers(1, 80, 40)), "the " * 5000]
    items = [(7, some(12)), (7, some(12)), (10, "of the of"), (9, "The"), (None, "a of"), (3, None), (4, ""), (5, "absent word"), (9, "The"), (11, some(3))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for size in (1, 3, 10):
        rows = phrases.benchmark_passages(documents(spark, texts), benchmark, size).collect()
        assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in rows} == passages(texts, items, size)
    assert phrases.benchmark_passages(documents(spark, texts).limit(0), benchmark).count() == 0
    assert {r["n_hit"] for r in phrases.benchmark_passages(documents(spark, texts), benchmark.limit(0)).collect()} == {0}
    twice = documents(spark, texts[3:4]).unionAll(documents(spark, texts[3:4]))
    assert [tuple(r) for r in phrases.benchmark_passages(twice, benchmark).collect()] == [(0, 1, 1, ["9"])] * 2


def test_proximity_matches_equal_brute_force(spark):
    random = np.random.default_rng(6)
    texts = [" ".join(random.choice(list("abcdefgh"), n)) for n in random.integers(1, 40, 30)]
    wanted = [(1, "a b c"), (2, "h h"), (3, "d"), (4, "a z"), (5, "g f e d")]
    index, span = phrases.postings(documents(spark, texts)), 5
    found = phrases.proximity_matches(index, spark.createDataFrame(wanted, "phrase_id long, phrase string"), span).collect()
    counts = Counter(w for t in texts for w in t.split())
    expected = set()
    for phrase_id, phrase in wanted:
        parts = set(phrase.split())
        places = {(d, k + i) for d, t in enumerate(texts) for k in range(-span, 40) for i, w in enumerate(t.split()[max(k, 0) : k + span], max(-k, 0)) if parts <= set(t.split()[max(k, 0) : k + span]) and counts[w] == min(counts[p] for p in parts) and w in parts}
        expected |= {(phrase_id, *place) for place in places}
    assert {tuple(r) for r in found} == expected and expected


@pytest.fixture(scope="module")
def piece_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], alignment.PIECE_FILE)


#: The second text has a character that pieces use for blanks, so they cannot restore it.
TEXTS = [None, "a▁b", "", " ", "The the  the\nthe", "é中😀 ́ <0x0A>", "</s> <|endoftext|> [INST]", "q" * 700, "The the  the\nthe", "x  \r\n　y 12345 it's"]


def test_links_are_the_overlaps_of_tokens(spark, piece_path):
    vocabulary = bpe.load_vocabulary()
    pieces = alignment.Pieces(open(piece_path, "rb").read()).bytes
    expected, counts = {}, Counter()
    for row in alignment.token_links(documents(spark, TEXTS), vocabulary, piece_path).collect():
        text = f" {TEXTS[row['doc_id']]}".encode() if row["a_ids"] else b""
        sides = [[vocabulary.tokens[i] for i in row["a_ids"]], [pieces[i] for i in row["b_ids"]]]
        assert b"".join(sides[0]) == b"".join(sides[1]) == text
        spans = [list(zip(np.cumsum([0, *map(len, s)]).tolist(), np.cumsum([*map(len, s)]).tolist())) for s in sides]
        shared = {(i, j): min(a[1], b[1]) - max(a[0], b[0]) for i, a in enumerate(spans[0]) for j, b in enumerate(spans[1])}
        assert [tuple(x) for x in row["links"]] == [(i, j, n) for (i, j), n in sorted(shared.items()) if n > 0]
        cuts = sorted({a[1] for a in spans[0]} & {b[1] for b in spans[1]})
        assert [spans[0][g["a_end"] - 1][1] for g in row["groups"]] == [spans[1][g["b_end"] - 1][1] for g in row["groups"]] == cuts
        expected[row["doc_id"]] = (len(row["a_ids"]), len(row["b_ids"]), len(cuts)), [(row["a_ids"][x["a"]], row["b_ids"][x["b"]]) for x in row["links"]]
        counts.update(expected[row["doc_id"]][1])
    assert [i for i, (sizes, _) in expected.items() if not sizes[0]] == [0, 1, 2]
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    for frequent in (0, 3, alignment.FREQUENT):  # none, some and all of the counts are sent to the tasks
        rows = alignment.link_statistics(documents(spark, TEXTS), vocabulary, piece_path, frequent).collect()
        assert {r["doc_id"]: tuple(r)[1:7] for r in rows} == {
            i: (*sizes, len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links)) for i, (sizes, links) in expected.items()
        }
    assert alignment.link_statistics(documents(spark, []), vocabulary, piece_path).count() == 0


def test_shared_groups_link_all_their_tokens():
    a, b = alignment.shared_group_links(np.array([1, 3]), np.array([2, 3]))
    assert list(zip(a.tolist(), b.tolist())) == [(0, 0), (0, 1), (1, 2), (2, 2)]


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 40)
    random = np.random.default_rng(7)
    rows = [(i, random.normal(size=20).round(1).tolist() if i % 4 else [0.5] * 20, int(random.choice(3, p=[0.6, 0.2, 0.2])), 9) for i in range(300)]
    rows[8] = (8, [], 0, 9)
    rows[9] = (9, [1.0, 2.0], 1, 9)
    odd = [(None, [1.0] * 20, 1, 9), (400, None, 1, 9), (401, [1.0, None], 1, 9), (402, [math.nan], 1, 9), (403, [math.inf], 1, 9), (404, [1.0], None, 9)]
    vectors = spark.createDataFrame([*rows, *odd, rows[12]], "vec_id long, embedding array<double>, label int, block int")
    found = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()
    matrix = np.array([[math.floor(256 * x) for x in v] + [0] * (20 - len(v)) for _, v, *_ in rows])
    labels, expected = np.array([r[2] for r in rows]), set()
    for anchor in range(0, 300, 10):
        scores = matrix @ matrix[anchor]
        order = np.lexsort((np.arange(300), -scores))
        for positive in [j for j in order if labels[j] == labels[anchor] and j != anchor][:5]:
            fit = [j for j in order if labels[j] != labels[anchor] and 50 * scores[positive] <= 100 * scores[j] <= 95 * scores[positive]]
            expected |= {(anchor, int(positive), k, int(j), int(scores[positive]), int(scores[j])) for k, j in enumerate(fit[:3], 1)}
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert hard_negatives.hard_negatives(vectors.limit(0), F.lit(True)).count() == 0
