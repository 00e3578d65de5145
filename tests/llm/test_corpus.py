"""Corpus operators on small hand-built rows, against brute-force versions where there is one."""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardwise.llm import bpe, chat, fingerprints, language, lines, mixing, near_duplicates, near_vectors, quality, toxicity
from cardwise.llm.components import components
from cardwise.llm.texts import Shingler

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double, copy int"
#: Texts that trip up splitting, hashing and joining.
ODD_TEXTS = [None, "", " \n\t ", "one", "é" * 50, "A b C d E f g", "a B c D e F g", "x\n" * 40, "w" * 3000, "<|endoftext|> 'll  　 1234\r\n"]


@pytest.fixture(scope="module")
def odd(spark):
    """Documents with null columns, repeated rows and columns named like results."""
    rows = [(i, t, None if i % 3 else "en", None if i % 4 else "web", None, 0.5, 3) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[5]], DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def sentences(seed: int, count: int, words: int = 60) -> list[str]:
    random = np.random.default_rng(seed)
    return [" ".join("".join(random.choice(list("abcdefgh"), 4)) for _ in range(words)) for _ in range(count)]


def test_bpe_equals_the_tokenizers_library(spark, odd, none):
    from tokenizers import Tokenizer

    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.FILE_NAME))
    codec = bpe.Codec(bpe.load_vocabulary())
    random = np.random.default_rng(0)
    letters = [chr(c) for c in (*range(0x250), 0x2028, 0x3000, 0x85, 0x1F600, 0x4E2D, 0x301)]
    made = ["".join(random.choice(letters, 25)) for _ in range(500)] + ["ab" * 400, "".join(random.choice(list("abet"), 900))]
    for text in [t or "" for t in ODD_TEXTS] + made:
        ids = known.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == ids
        assert codec.decode(codec.encode(text)) == known.decode(ids, skip_special_tokens=False)
    rows = bpe.tokenized(odd, bpe.load_vocabulary()).collect()
    assert len(rows) == 11
    assert {r["doc_id"]: r["decoded_sha256"] for r in rows} == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(ODD_TEXTS)}
    assert bpe.tokenized(none, bpe.load_vocabulary()).count() == 0
    back = bpe.decode(bpe.encode(odd.select("doc_id", "text"), bpe.load_vocabulary()), bpe.load_vocabulary())
    assert {(r["doc_id"], r["text"]) for r in back.collect()} == {(i, t or "") for i, t in enumerate(ODD_TEXTS)}


def test_chat_marks_parts_and_restores_texts(spark):
    schema = f"conv_id long, turn long, role string, parts array<{chat.PART}>"
    text = lambda t: ("text", t, None, None)
    #: Made-up turns, some of which imitate the marks of the format.
    turns = [
        (1, 1, "assistant", [text("<|end|>\\ <\\| \\")]),
        (1, 0, "user", [text("look "), ("image", None, "a.png", 2), text("|>"), ("audio", None, "b.wav", 10), ("scent", None, "c", 5)]),
        (2, None, None, None),
        (2, None, None, None),
    ]
    made = chat.format_conversations(spark.createDataFrame(turns, schema))
    rows = {r["conv_id"]: r for r in made.collect()}
    assert [(a["type"], a["ref"], a["tokens"]) for a in rows[1]["attachments"]] == [("image", "a.png", 512), ("audio", "b.wav", 250), ("scent", "c", 0)]
    assert rows[1]["attachment_tokens"] == 762
    told = {r["conv_id"]: r for r in chat.read_back(made).collect()}
    assert told[1]["learned"] == "<|end|>\\ <\\| \\"
    assert [t["role"] for t in told[1]["turns"]] == ["user", "assistant"]
    assert told[1]["turns"][1]["text"] == "<|end|>\\ <\\| \\"
    assert [tuple(t) for t in told[2]["turns"]] == [("", ""), ("", "")]


def test_mix_meets_targets_and_never_takes_thrice(spark, none):
    rows = [(i, " ".join(["w"] * (i % 700)), None, f"s{i % 5}" if i % 6 else None, None, 0.0, 0) for i in range(600)]
    docs = spark.createDataFrame([*rows, rows[10]], DOCS)
    pieces = mixing.mix(mixing.sizes(docs))
    taken = pieces.groupBy("doc_id", "copy", "source_id", "size", "source_size", "target").agg(F.sum("n_words").alias("taken")).toPandas()
    assert len(taken) == 601
    assert (taken.taken <= 2 * taken["size"]).all()
    sources = taken.groupby("source_id").agg(target=("target", "first"), size=("source_size", "first"), taken=("taken", "sum"))
    assert (abs(sources.taken - sources.target) <= 0.5).all()
    assert abs(sources.target.sum() - 1.5 * sources["size"].sum()) < 1e-6
    weight = np.array([5, 2, 1, 5, 2, 1])
    free = sources.target < 2 * sources["size"] - 1e-6
    assert np.ptp((sources.target / weight)[free]) < 1e-6 and ((sources.target / weight)[~free] <= (sources.target / weight)[free].min()).all()
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.select(F.sum(mixing.word_count(F.col("text")))).first()[0] == taken.taken.sum()
    assert mixing.mixed_documents(none).count() == 0


def test_permutation_is_undone_backwards(spark):
    size, key = F.lit(1000).cast("long"), F.lit(9).cast("long")
    there = spark.range(1000).select("id", mixing.permuted(F.col("id"), size, key).alias("to"))
    back = there.select("id", "to", mixing.permuted(F.col("to"), size, key, backwards=True).alias("back")).collect()
    assert sorted(r["to"] for r in back) == list(range(1000)) and all(r["id"] == r["back"] for r in back)


def test_repeated_lines_stay_once(spark, odd, none):
    common, rare = "This LINE stands in very many documents " * 2, "this line stands in only four documents " * 2
    texts = [f"{i}\n  {common.upper() if i % 2 else common}\n{rare if i < 4 else 'short'}" for i in range(7)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in lines.without_repeated_lines(docs).collect()}
    assert [found[i]["n_dropped"] for i in range(7)] == [1] * 6 + [0]
    assert found[6]["text"] == texts[6] and rare in found[0]["text"]
    cleaned = lines.without_repeated_lines(odd)
    assert {(r["doc_id"], r["text"]) for r in cleaned.collect()} == {(i, t or "") for i, t in enumerate(ODD_TEXTS)}
    assert cleaned.count() == 11 and lines.without_repeated_lines(none).count() == 0


def test_fingerprints_follow_the_next_document(spark, odd, none):
    texts = sentences(1, 40)
    texts[7] = texts[8]
    found = fingerprints.fingerprints(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).toPandas().set_index("doc_id").sort_index()
    edited = [t[: len(t) - len(t) // 4] + n[: len(t) // 4] for t, n in zip(texts, texts[1:] + texts[:1])]
    assert found.edited_sha256.tolist() == [hashlib.sha256(e.encode()).hexdigest() for e in edited]
    assert found.near_next[7] == 1 and found.fingerprint[7] == found.fingerprint[8]
    assert (found.near_next.drop(7) < 0.1).all() and found.near_edited.between(0.3, 0.9).all()
    assert fingerprints.fingerprints(odd).count() == 11 and fingerprints.fingerprints(none).count() == 0
    shingles = lambda t: {t[i : i + 12] for i in range(len(t) - 11)}
    for i, (text, new) in enumerate(zip(texts, edited)):
        assert abs(found.near_edited[i] - len(shingles(text) & shingles(new)) / len(shingles(text) | shingles(new))) < 0.35


def test_fingerprints_merge_and_find_a_short_text_in_a_long_one():
    short, other = ("\n".join(sentences(seed, 20)) for seed in (3, 4))
    texts = pa.array([short, other, short + other, short, other * 30 + short], pa.string())
    one, two, both, again, long = fingerprints.Sketcher()(texts)
    joined = fingerprints.merged(one, two)
    assert set(joined) <= set(both) and len(both) - len(joined) < 12  # but for shingles across the seam
    assert fingerprints.compare(one, again) == (1.0, 1.0) and fingerprints.compare(one, long)[1] == 1 > fingerprints.compare(long, one)[1]
    part = fingerprints.Sketcher()(pa.array([short[: len(short) // 3]], pa.string()))
    assert abs(fingerprints.compare(one, next(part))[1] - 1 / 3) < 0.1


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, odd, none):
    random, texts = np.random.default_rng(4), []
    for base in sentences(2, 12, 120):
        for changes in range(12):
            words = base.split()
            for at in random.integers(0, 120, changes // 3):
                words[at] = "changed"
            texts.append(" ".join(words))
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} for w in (t.split() for t in texts)]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicates(docs, 85).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in range(len(texts))}
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(odd).collect()}
    assert found == {i: 5 if i == 6 else i for i in range(10)}
    assert near_duplicates.near_duplicates(none).count() == 0


def test_large_groups_lose_no_link(spark, monkeypatch):
    """Chains of slowly changing texts, split into tiny chunks without bridges, stay whole."""
    monkeypatch.setattr(near_duplicates, "CHUNK", 4)
    monkeypatch.setattr(near_duplicates, "BRIDGES", 0)
    texts = []
    for text, fresh in zip(sentences(8, 3, 150), sentences(9, 3, 150)):
        old, new = text.split(), fresh.split()
        texts += [" ".join(new[: 6 * step] + old[6 * step :]) for step in range(25)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(docs, 85).collect()}
    assert found == {i: i // 25 * 25 for i in range(75)}


def test_groups_that_share_bands_without_being_alike(spark, monkeypatch):
    """Texts of one origin with a quarter replaced share bands; most pairs of them must stay apart."""
    monkeypatch.setattr(near_duplicates, "CHUNK", 8)
    monkeypatch.setattr(near_duplicates, "SIDE", 16)
    monkeypatch.setattr(near_duplicates, "CHUNK_BYTES", 1 << 14)
    random, texts = np.random.default_rng(12), []
    base, fresh = sentences(13, 1, 300)[0].split(), sentences(14, 90, 300)
    for text, share in zip(fresh, random.choice([0.04, 0.15, 0.25], 90)):
        start, length = int(random.integers(0, 200)), int(300 * share)
        texts.append(" ".join([*base[:start], *text.split()[:length], *base[start + length :]]))
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found == dict(enumerate(group)) and len(set(group)) > 10 and max(map(group.count, group)) > 10


def test_pairs_just_under_the_threshold_are_not_stored(spark, monkeypatch):
    """Two texts of one origin that differ in one passage: what is stored grows with the texts, not their pairs."""
    stored, stash, count = [], near_duplicates.storage.stash, 200
    monkeypatch.setattr(near_duplicates.storage, "stash", lambda df, name, *a: stored.append(stash(df, name, *a)) or stored[-1])
    base = sentences(15, 1, 304)[0].split()
    texts = [" ".join([*base[:100], *own.split(), *base[123:]]) for own in sentences(16, count, 23)]
    docs = spark.createDataFrame([*enumerate(texts), (count, texts[7] + " more")], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(docs, 85).collect()}
    assert found == {i: i for i in range(count)} | {count: 7}
    assert max(df.count() for df in stored) <= 2 * near_duplicates.BANDS * (count + 1) < count * (count - 1) // 2


def test_shingles_do_not_depend_on_slices():
    texts = [*ODD_TEXTS, *sentences(3, 50), "long " * 100_000]
    together = list(Shingler()(pa.array(texts)))
    for text, found in zip(texts, together):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lower = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
        assert len(found) == len({tuple(lower[i : i + 5]) for i in range(max(1, len(lower) - 4))} if lower else ())
        assert (found == next(iter(Shingler()(pa.array([text], pa.string()))))).all()


def test_near_vectors_equal_a_comparison_of_all_pairs(spark):
    random = np.random.default_rng(6)
    centres = random.normal(size=(6, 16))
    vectors = [(centres[i % 6] + random.normal(size=16) * 0.25 * (i % 3)).astype(np.float32).tolist() for i in range(200)]
    vectors += [None, [0.0] * 16, [1.0, None], [float("nan")] * 16, [], vectors[0], [2 * x for x in vectors[0]], [1.0, 2.0]]
    usable = {i: np.array(v, float) for i, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all() and any(v)}
    links = defaultdict(set)
    for i, a in usable.items():
        for j, b in usable.items():
            if i != j and len(a) == len(b) and a @ b / (np.linalg.norm(a) * np.linalg.norm(b)) >= 0.95:
                links[i].add(j)
    component = list(range(len(vectors)))
    for i in links:
        for j in links[i]:
            low, high = sorted((component[i], component[j]))
            component = [low if c == high else c for c in component]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors.near_vectors(table).collect()}
    assert found == {i: (len(links[i]), component[i]) for i in range(len(vectors))}
    assert near_vectors.near_vectors(table.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    order = np.random.default_rng(8).permutation(300).tolist()
    links = spark.createDataFrame([*zip(order, order[1:]), (500, 400), (400, 500), (600, 600)], "a long, b long")
    found = {r["id"]: r["component"] for r in components(links).collect()}
    assert found == {**dict.fromkeys(range(300), 0), 400: 400, 500: 400}


def test_models_learn_small_distinctions(spark, odd, none):
    plain = sentences(9, 240, 40)
    #: Made-up labels: shouting is of bad quality, and one made-up word is toxic.
    rows = [(i, t.upper() if i % 3 == 0 else t, "up" if i % 2 else "down") for i, t in enumerate(plain)]
    rows = [(i, f"{t} {'zorkmund' if i % 4 == 0 else 'mild'} {'ixi oxo' * 5 if lang == 'up' else 'umu ama' * 5}", lang) for i, t, lang in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0), int(i % 4 == 0)) for i in range(160)], "doc_id long, quality int, toxic int")
    rest = F.col("doc_id") >= 160
    good = quality.score(docs.where(rest), quality.train(docs, labels)).collect()
    assert np.mean([(r["score"] >= 0.5) == (r["doc_id"] % 3 > 0) for r in good]) > 0.95
    model = toxicity.train(docs, labels)
    bad = toxicity.score(docs.where(rest), model).collect()
    assert np.mean([(r["score"] >= 0.3) == (r["doc_id"] % 4 == 0) for r in bad]) > 0.95
    gapped = toxicity.score(spark.createDataFrame([(1, "z.o.r.k.m.u.n.d"), (2, "z o r k m u n d"), (3, "mild")], "doc_id long, text string"), model)
    scores = {r["doc_id"]: r["score"] for r in gapped.collect()}
    assert min(scores[1], scores[2]) > scores[3]
    spoken = language.train(docs.where(~rest))
    told = language.identify(docs.where(rest), spoken).collect()
    assert np.mean([r["lang_pred"] == ("up" if r["doc_id"] % 2 else "down") for r in told]) > 0.95
    unknown = {r["doc_id"]: r["lang_pred"] for r in language.identify(odd, spoken).collect()}
    assert {i for i, lang in unknown.items() if lang == language.UNKNOWN} == {0, 1, 2}
    for scored in (quality.score(odd, quality.train(none, labels)), toxicity.score(odd, toxicity.train(none, labels)), language.identify(odd, language.train(none))):
        assert scored.count() == 11
    assert quality.score(none, quality.train(docs, labels)).count() == 0 and toxicity.score(none, model).count() == 0
