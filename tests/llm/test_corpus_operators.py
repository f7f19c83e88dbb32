"""The corpus operators against plain versions of the same computation, on small made-up rows."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from jsonstrata.llm import fingerprints, language_model, languages, near_documents, neighbours, packing, pieces
from jsonstrata.llm import substrings, toxicity
from jsonstrata.llm.components import connected_components
from tests.conftest import spark

SYLLABLES = "ka lo mi ru te sa vo ni pe du".split()


def prose(seed: int, words: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(SYLLABLES, 3)) for _ in range(words))


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


LONG = prose(1, 120)
# Made up for the tests: NULL, empty and blank texts, repeated rows, near copies, odd white space, other scripts.
ROWS = [
    (1, LONG),
    (2, LONG),
    (3, " ".join(LONG.split()[:118] + ["other", "words"])),
    (4, prose(2, 60) + "\n" + " ".join(LONG.split()[20:70]) + "\r\n" + prose(3, 40)),
    (5, None),
    (6, ""),
    (7, " \t\n"),
    (8, "short text"),
    (8, "short text"),
    (None, "a row without an id"),
    (9, "日本語のテキスト 🙂  two  spaces\n"),
    (10, prose(4, 5000)),
    (11, "la la la " * 30),
]
SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def test_repeated_passages(docs):
    places = Counter(tuple(w[i : i + 35]) for w in (words_of(t) for _, t in ROWS) for i in range(len(w) - 34))
    want = []
    for doc_id, text in ROWS:
        words = words_of(text)
        gone = {k for i in range(len(words) - 34) if places[tuple(words[i : i + 35])] > 1 for k in range(i, i + 35)}
        want.append((str(doc_id), len(words), len(gone), [w for k, w in enumerate(words) if k not in gone]))
    got = substrings.remove_repeated_passages(docs).collect()
    assert sorted((str(r[0]), r[1], r[2], words_of(r[3])) for r in got) == sorted(want)


def grams(text: str | None) -> set:
    words = words_of(text)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_documents(docs):
    want = []
    for i, (doc_id, text) in enumerate(ROWS):
        own = grams(text)
        others = [grams(t) for j, (_, t) in enumerate(ROWS) if j != i]
        want.append((str(doc_id), sum(bool(own and o) and len(own & o) / len(own | o) >= 0.8 for o in others)))
    got = near_documents.near_document_classes(docs).collect()
    assert sorted((str(r.doc_id), r.links) for r in got) == sorted(want)
    assert {r.class_id for r in got if r.doc_id in (1, 2, 3)} == {1}


def test_fingerprints_estimate_resemblance_and_merge(spark):
    a, b = prose(5, 900), prose(5, 600) + " " + prose(6, 300)
    from pyspark.sql import functions as F

    row = spark.createDataFrame([(a, b, None)], "a string, b string, none string").select(
        fingerprints.resemblance(fingerprints.sketch(F.col("a")), fingerprints.sketch(F.col("b"))).alias("near"),
        fingerprints.containment(fingerprints.sketch(F.col("a")), fingerprints.sketch(F.col("a"))).alias("whole"),
        fingerprints.distinct_shingles(fingerprints.sketch(F.col("a"))).alias("many"),
        fingerprints.sketch(F.col("none")).alias("empty"),
        (fingerprints.merged(fingerprints.sketch(F.col("a")), fingerprints.sketch(F.col("none"))) == fingerprints.sketch(F.col("a"))).alias("same"),
    ).first()
    exact = len(grams(a) & grams(b)) / len(grams(a) | grams(b))
    assert abs(row.near - exact) < 0.15 and row.whole == 1.0 and row.empty == [] and row.same
    assert abs(row.many / len(grams(a)) - 1) < 0.3


def test_pieces_equal_the_library(docs):
    import sentencepiece

    model = tokenizer("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    got = pieces.decode_texts(pieces.encode_texts(docs, model), model).collect()
    assert sorted(map(str, got)) == sorted(map(str, pieces.encode_texts(docs, model, decode=True).collect()))
    want = {str(i): (library.encode(t or "", add_eos=True), t or "") for i, t in ROWS}
    for r in got:
        ids, text = want[str(r.doc_id)]
        assert r.ids == ids and r.decoded == library.decode(ids) == text
        raw = text.encode()
        spans = sorted(set(zip(r.starts, r.ends)))
        assert b"".join(raw[a:b] for a, b in spans) == raw


def test_packing(docs):
    import tokenizers

    library = tokenizers.Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    got = packing.pack_documents(docs, tokenizer("byte_bpe_50k.json")).collect()
    sizes = Counter()
    for r in got:
        sizes[str(r.doc_id)] += r.length
    want = Counter()
    for i, t in ROWS:
        want[str(i)] += len(library.encode(t or "", add_special_tokens=False).ids) + 1
    assert sizes == want
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(sequences) <= -(-sum(want.values()) // 1024) + 1


def test_best_fit_fills_sequences():
    counts = {700: 10, 324: 10, 512: 3, 1: 5}
    placed = packing.match_classes(counts, 1024)
    assert sum(b - a for _, a, b, _, _ in placed) == sum(counts.values())
    assert max(first + b - a for _, a, b, first, _ in placed) == 12


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7), (200, 150), (200, 151)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert {got[i] for i in range(41)} == {0} and got[101] == 100 and got[151] == 150 and len(got) == 46


def test_languages_by_held_out_accuracy(spark):
    alphabets = {"xx": "ka lo mi ru".split(), "yy": "the and ing of".split()}
    rng = np.random.default_rng(0)
    rows = [(i, " ".join(rng.choice(alphabets[n], 30)), n) for i in range(80) for n in [("xx", "yy")[i % 2]]]
    schema = "doc_id long, text string, lang string"
    model = languages.fit_languages(spark.createDataFrame(rows[:40], schema))
    odd = [(90, None, None), (91, "123 !?", None)]
    got = {r.doc_id: r for r in languages.identify_languages(spark.createDataFrame(rows[40:] + odd, schema), model).collect()}
    assert all(got[i].lang_pred == n for i, _, n in rows[40:])
    assert got[90].lang_pred == got[91].lang_pred == "und"


def test_toxicity_learns_stems_and_weighs_clauses(spark):
    # The insulting stem "zorgl" is made up for this test.
    rows = [(i, prose(i, 40) + (f" zorgl{SYLLABLES[i % 10]} " if i % 2 else " ") + prose(i + 500, 20)) for i in range(120)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id long, toxic int")
    grammar = toxicity.fit_grammar(docs, labels)
    got = {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs, grammar).collect()}
    assert all(got[i] == i % 2 for i in range(80, 120))
    plain, negated, reported, aimed = map(grammar.evidence, ("an idiot.", "not an idiot.", "he said idiot.", "you idiot."))
    assert negated < plain < aimed and reported < aimed and grammar.evidence("") == 0


def test_language_model(spark):
    import math

    train = [(i, prose(i % 7, 60)) for i in range(30)]
    test = [(100, prose(3, 60)), (101, "never seen"), (102, None)]
    schema = SCHEMA
    got = {r.doc_id: r for r in language_model.score_texts(spark.createDataFrame(test, schema), spark.createDataFrame(train, schema)).collect()}
    counts = Counter(w for _, t in train for w in [*t.split(), ""])
    total = sum(counts.values())
    for doc_id, text in test:
        words = [*(text or "").split(), ""]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        r = got[doc_id]
        assert abs(r.base_score - base) < 1e-6 and r.n_tokens == len(words) and r.n_known == sum(counts[w] > 0 for w in words)
        assert r.train_tokens == total and r.score < 0
    assert got[100].score > got[100].base_score


def test_language_model_learns_the_order_of_all_words(spark):
    # Made-up words: forty frequent ones, and rarer ones that always stand in the same order.
    common = " ".join(f"common{i}" for i in range(40))
    ordered = [f"rare{i}" for i in range(60)]
    train = [(i, " ".join([common] * 3)) for i in range(10)] + [(10 + i, " ".join(ordered)) for i in range(5)]
    test = [(1, " ".join(ordered)), (2, " ".join(ordered[::-1]))]
    got = {r.doc_id: r for r in language_model.score_texts(spark.createDataFrame(test, SCHEMA), spark.createDataFrame(train, SCHEMA)).collect()}
    assert abs(got[1].base_score - got[2].base_score) < 1e-6
    assert got[1].score > got[2].score + 30


def test_language_model_asks_for_what_is_not_at_hand(spark, monkeypatch):
    train = spark.createDataFrame([(i, prose(i % 7, 60)) for i in range(30)], SCHEMA)
    test = spark.createDataFrame([(1, prose(3, 60)), (2, "never seen"), (3, None)], SCHEMA)
    want = {r.doc_id: r for r in language_model.score_texts(test, train).collect()}
    monkeypatch.setattr(language_model, "FREQUENT", 5)
    monkeypatch.setattr(language_model, "FREQUENT_PAIRS", 3)
    for r in language_model.score_texts(test, train).collect():
        assert r.n_known == want[r.doc_id].n_known and abs(r.base_score - want[r.doc_id].base_score) < 1e-6
        assert abs(r.score - want[r.doc_id].score) < 0.02 * abs(want[r.doc_id].score)


def test_language_model_probabilities_sum_to_one(spark):
    pairs, words = language_model.fit(spark.createDataFrame([(i, prose(i % 7, 20)) for i in range(30)], SCHEMA))
    p = {r.word: r for r in words.table.collect()}
    assert abs(sum(r.p for r in p.values()) + words.unseen - 1) < 1e-6
    own = Counter()
    for r in pairs.collect():
        own[r.before] += r.n - language_model.DISCOUNT * r.tables
    for word, r in p.items():
        assert abs(own[word] + r.opening - language_model.STRENGTH - r.n) < 1e-6


def test_neighbours_recall(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 16)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [1.0] * 15 + [None]), (9004, [1.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(df, df.where("vec_id % 20 = 0"), 20).collect()
    found = {}
    for r in got:
        found.setdefault(r.query_id, {})[r.rank] = r.vec_id
    hits = 0
    for q in range(0, 3000, 20):
        order = [i for i in np.lexsort((np.arange(3000), -np.round(vectors @ vectors[q], 9))) if i != q][:20]
        hits += len(set(order) & set(found[q].values()))
        assert sorted(found[q]) == list(range(1, 21))
    assert hits / (150 * 20) >= 0.9 and max(found) < 3000


def test_nearest_lists_measures_each_list_once():
    """The walk over the lists' graph ends at the nearest ones, ties by number, and repeats no distance."""
    read = []

    class Centroids(np.ndarray):
        def __getitem__(self, key):
            read.append(np.size(key))
            return np.asarray(self)[key]

    vectors = np.random.default_rng(2).normal(size=(400, 6))
    index = neighbours.ListIndex.build(vectors, 9.0, 40)
    index.centroids[7] = index.centroids[5]
    asked = neighbours._lift(np.vstack([vectors[:30], vectors[:1]]), 9.0)
    want = np.sqrt(((index.centroids[None] - asked[:, None]) ** 2).sum(axis=2))
    index.centroids = index.centroids.view(Centroids)
    lists, distance = index.nearest(asked)
    assert (lists == np.argsort(want, axis=1, kind="stable")).all()
    assert (distance == np.sort(want, axis=1)).all()
    assert 0 < sum(read) <= len(asked) * 40


def test_best_of_a_list_keeps_ties_at_the_border():
    posted = pd.DataFrame({"key": range(6), "vector": [[float(x), 0.0] for x in (3, 1, 2, 2, 5, 2)]})
    queries = pd.DataFrame({"key": [70, 71], "vector": [[1.0, 0.0], [-1.0, 0.0]]})

    def found(k):
        best = neighbours._best(k)(posted, queries)
        return {q: sorted(best[best["query"] == q]["key"]) for q in (70, 71)}

    assert found(3) == {70: [0, 2, 3, 4, 5], 71: [1, 2, 3, 5]}
    assert found(1) == {70: [4], 71: [1]}
    assert found(9) == {70: [*range(6)], 71: [*range(6)]}
