"""Trained models against held-out rows and exact sums."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter

import numpy as np

from tests.llm.rows import ODD_TEXTS, SCHEMA, documents, prose
from vitrine.llm.language_model import DISCOUNT, draw_tables, score_texts
from vitrine.llm.quality import grade_documents, grades_of, select_documents, train
from vitrine.session import shared_dir

LABELS = "doc_id long, quality int, toxic int"


def test_grades_of_unseen_documents(spark):
    # Made-up texts: plain ones, insults strewn in, and marks after every word.
    rng, texts, labels = random.Random(1), [], []
    for i in range(900):
        words = prose(i, 60).split()
        kind = i % 3
        if kind == 0:
            words.insert(rng.randrange(60), rng.choice(["idiot", "Moron,"]))
        texts.append(" ".join(w + "$$$" * (kind == 1) for w in words))
        labels.append((i, int(kind != 1), int(kind == 0)))
    docs = documents(spark, texts)
    model = train(docs, grades_of(spark.createDataFrame(labels[:600], LABELS)))
    graded = {r["doc_id"]: r for r in grade_documents(docs, model).collect()}
    right = [round(graded[i]["expected_grade"]) == (0, 1, 2)[i % 3] for i in range(600, 900)]
    assert sum(right) > 0.95 * len(right)
    assert all(0 <= r["tail_probability"] <= 1 for r in graded.values())


def test_without_labels_all_documents_stay(spark):
    docs = documents(spark, ODD_TEXTS)
    kept = select_documents(docs, spark.createDataFrame([(0, None, 1), (1, None, None)], LABELS).limit(0))
    assert kept.count() == len(ODD_TEXTS)
    assert select_documents(spark.createDataFrame([], SCHEMA), spark.createDataFrame([], LABELS)).count() == 0


def test_labels_without_a_grade_are_left_out(spark):
    labels = [(0, 1, 0), (1, 0, 0), (2, None, 1), (3, 1, None), (4, None, 0), (5, 3, 0), (6, 1, 2), (7, -4, 0)]
    labels = spark.createDataFrame(labels, LABELS)
    assert [r["grade"] for r in grades_of(labels).orderBy("doc_id").collect()] == [2, 1, 0, None, None, None, None, None]
    docs = documents(spark, [prose(i, 9) for i in range(8)])
    unusual = labels.select("doc_id", (labels.doc_id - 2).alias("grade"))
    assert grade_documents(docs, train(docs, unusual)).count() == 8


def chain(seed: int, words: int) -> str:
    """Words of which each mostly sets the next."""
    rng, word, out = random.Random(seed), 0, []
    for _ in range(words):
        word = (word * 7 + 3) % 40 if rng.random() < 0.8 else rng.randrange(40)
        out.append(f"w{word}")
    return " ".join(out)


def test_language_model_counts_and_beats_word_frequencies(spark):
    texts = [chain(i, 80) for i in range(300)] + [f"unseen{i} W1" for i in range(9)] + ODD_TEXTS
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))}
    words = {i: [*(t or "").encode().lower().split(), None] for i, t in enumerate(texts)}
    counts = Counter(w for i, ws in words.items() if not held_out[i] for w in ws)
    total = sum(counts.values())
    rows = score_texts(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        i = r["doc_id"]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words[i])
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (held_out[i], len(words[i]), total)
        assert r["n_known"] == sum(counts[w] > 0 for w in words[i])
        assert math.isclose(r["base_score"], base, rel_tol=1e-9)
        assert r["score"] < 0
    unseen = [r for r in rows if r["held_out"] and r["doc_id"] < 300]
    assert sum(r["score"] for r in unseen) > 0.8 * sum(r["base_score"] for r in unseen)
    assert score_texts(spark.createDataFrame([], SCHEMA)).count() == 0


def test_language_model_learns_what_follows_rare_words(spark):
    # Made-up pairs: each of 2,000 first words, all ending alike, has a second word of its own.
    texts = [" ".join(f"a{k}x b{k}x" for k in random.Random(i).sample(range(2000), 100)) for i in range(400)]
    rows = [r for r in score_texts(documents(spark, texts)).collect() if r["held_out"]]
    # Half of the words are certain, so a text costs little more than half of its word frequencies.
    assert sum(r["score"] for r in rows) > 0.65 * sum(r["base_score"] for r in rows)


def test_language_model_leaves_only_its_scores_on_disk(spark):
    before = set(os.listdir(shared_dir(spark)))
    rows = score_texts(documents(spark, [chain(i, 80) for i in range(30)]))
    made = set(os.listdir(shared_dir(spark))) - before
    assert len(made - {"checkpoints"}) == 1 and rows.count() == 30


def test_tables_are_drawn_from_their_exact_distribution():
    # Ways to seat four customers at one to four tables, by the sizes of the tables.
    def table(size):
        return math.prod(i - DISCOUNT for i in range(1, size))

    ways = [table(4), 4 * table(3) + 3 * table(2) ** 2, 6 * table(2), 1]
    for weight in (0.05, 0.7, 3.0):
        odds = np.array([w * weight ** (t + 1) for t, w in enumerate(ways)])
        chance = (np.arange(20_000) + 0.5) / 20_000
        drawn = draw_tables(np.full(20_000, 4), np.full(20_000, weight), chance)
        assert np.allclose(np.bincount(drawn, minlength=5)[1:] / 20_000, odds / odds.sum(), atol=1e-3)


def test_the_same_rows_give_the_same_model(spark):
    """Made-up texts, read in two orders; of a document's two grades the lowest counts."""
    words = ["calm", "sea", "buy", "now", "tree", "rude"]
    docs = [(n, " ".join(words[(n * k) % 6] for k in range(1, 9))) for n in range(300)]
    labels = [(n, n % 3) for n in range(300)] + [(2, 0)]
    models = []
    for order in (1, -1):
        texts = spark.createDataFrame(docs[::order], "doc_id long, text string").repartition(3 + order)
        models.append(train(texts, spark.createDataFrame(labels[::order], "doc_id long, grade int")))
    assert (models[0].weights == models[1].weights).all() and (models[0].thresholds == models[1].thresholds).all()
