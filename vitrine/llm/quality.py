"""Grade documents with an ordinal regression on hashed words.

People grade texts on a scale (here 0 toxic, 1 poor, 2 good).  A cumulative
link model learns one weight per hashed feature, shared by all grades, and
ordered thresholds between neighbouring grades.  It gives each document an
expected grade and the probability of reaching a wanted grade, by which
documents are selected.

The model is fitted on at most ``max_rows`` labelled documents, those with the
smallest hash of their id; every document is scored on its whole text.

Defined results for odd rows: null texts count as empty; labels that give no
grade, or one beyond the scale, are left out; without any labels every document gets the highest grade; repeated
rows are scored alike.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.joins import unused
from vitrine.llm.store import stored

BUCKETS = 1 << 20
GRADES = 3
MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
CACHED_TOKENS = 400_000


class TokenFeatures(dict):
    """Feature numbers of each token: its word, the marks around it, its case."""

    def __missing__(self, token: str) -> tuple[int, ...]:
        word = token.strip(MARKS)
        names = [f"word {word.lower()}"] if word else []
        if len(token) - len(word) > 1 or not word:
            names.append(f"marks {token[-3:] if word else token[:3]}")
        if len(word) > 1 and word.isupper():
            names.append("upper case")
        if len(self) > CACHED_TOKENS:
            self.clear()
        found = self[token] = tuple(zlib.crc32(n.encode("utf-8", "replace")) % BUCKETS for n in names)
        return found


def features(text: str, tokens: TokenFeatures) -> np.ndarray:
    """Distinct feature numbers of a text, one of them for how often it repeats itself."""
    words = text.split()
    distinct = set(words)
    variety = f"variety {10 * len(distinct) // max(1, len(words))} {len(words).bit_length() // 3}"
    found = set().union(*map(tokens.__getitem__, distinct))
    return np.array([zlib.crc32(variety.encode()) % BUCKETS, *found], np.int32)


@dataclass
class OrdinalModel:
    """``weights`` by feature number, and the ``thresholds`` between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, value: np.ndarray) -> np.ndarray:
        """Probability of a grade above each threshold."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - value[:, None], -50, 50)))


def fit(grades: np.ndarray, rows: list[np.ndarray], min_docs: int = 8) -> OrdinalModel:
    """Fit weights of features found in ``min_docs`` documents or more, by Adam."""
    epochs = max(12, 100_000 // len(rows))  # few rows need to be seen more often
    flat, lengths = np.concatenate(rows), np.array([len(r) for r in rows])
    of = np.repeat(np.arange(len(rows)), lengths)
    common = np.bincount(flat, minlength=BUCKETS) >= min_docs
    used = np.flatnonzero(common)
    of, column = of[common[flat]], np.searchsorted(used, flat[common[flat]])
    starts = np.searchsorted(of, np.arange(len(rows) + 1))
    params = np.concatenate([np.zeros(len(used)), np.linspace(-1, 1, GRADES - 1)])
    mean, square, step, rng = np.zeros_like(params), np.zeros_like(params), 0, np.random.default_rng(0)
    for _ in range(epochs):
        for docs in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // 128)):
            at = np.concatenate([np.arange(starts[d], starts[d + 1]) for d in docs])
            row = np.repeat(np.arange(len(docs)), starts[docs + 1] - starts[docs])
            value = np.bincount(row, params[column[at]], len(docs))
            limits = np.concatenate([[-50], params[len(used) :], [50]])
            y = grades[docs]
            below = 1 / (1 + np.exp(np.clip(value - limits[y], -50, 50)))
            upto = 1 / (1 + np.exp(np.clip(value - limits[y + 1], -50, 50)))
            chance = np.maximum(upto - below, 1e-9)
            gradient = np.bincount(column[at], (1 - upto - below)[row], len(params)) / len(docs)
            gradient[: len(used)] += 1e-4 * params[: len(used)]
            for k in range(GRADES - 1):
                gradient[len(used) + k] = (
                    (below * (1 - below) / chance)[y == k + 1].sum() - (upto * (1 - upto) / chance)[y == k].sum()
                ) / len(docs)
            step += 1
            mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
            params -= 0.03 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
            params[len(used) :] = np.maximum.accumulate(params[len(used) :])
    weights = np.zeros(BUCKETS, np.float32)
    weights[used] = params[: len(used)]
    return OrdinalModel(weights, params[len(used) :])


def train(docs: DataFrame, grades: DataFrame, max_rows: int = 12_000) -> OrdinalModel:
    """Fit a model on up to ``max_rows`` graded documents (doc_id, grade).

    Of several grades of one document the lowest counts.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = TokenFeatures()
        for batch in batches:
            found = [np.sort(features(t or "", tokens)) for t in batch.column(2).to_pylist()]
            found = pa.array(found, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), found], ["place", "grade", "features"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(g, np.array(f, np.int32)) for b in batches for g, f in zip(*(c.to_pylist() for c in b.columns))]
        if rows:
            model = fit(np.array([g for g, _ in rows]), [f for _, f in rows])
            yield pa.RecordBatch.from_arrays(
                [pa.array([model.weights.tobytes()]), pa.array([model.thresholds.tobytes()])], ["weights", "thresholds"]
            )

    grades = grades.select("doc_id", F.col("grade").cast("int")).where(F.col("grade").between(0, GRADES - 1))
    grades = grades.where("doc_id is not null").groupBy("doc_id").agg(F.min("grade").alias("grade"))
    sample = grades.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    # The sample is bounded by max_rows, so it can go to every task.
    rows = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(sample), "doc_id")
    rows = rows.select(F.xxhash64("doc_id").alias("place"), "grade", "text")
    rows = stored(rows.mapInArrow(extract, "place long, grade int, features array<int>"), "graded-features")
    # Training depends on the order of its rows, so it is fixed: the same input always gives the same model.
    rows = rows.repartition(1).sortWithinPartitions("place", "grade", "features").select("grade", "features")
    model = rows.mapInArrow(learn, "weights binary, thresholds binary").first()
    if model is None:
        return OrdinalModel(np.zeros(BUCKETS, np.float32), np.full(GRADES - 1, -50.0))
    return OrdinalModel(np.frombuffer(model[0], np.float32), np.frombuffer(model[1]))


def grade_documents(docs: DataFrame, model: OrdinalModel, wanted: int = GRADES - 1) -> DataFrame:
    """``docs`` with ``expected_grade`` and ``tail_probability``, that of ``wanted`` or more.

    Columns of those names are replaced.
    """

    @F.pandas_udf("expected_grade double, tail_probability double")
    def graded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tokens = TokenFeatures()
        for texts in batches:
            value = np.array([model.weights[features(t or "", tokens)].sum() for t in texts])
            above = model.above(value)
            yield pd.DataFrame({"expected_grade": above.sum(axis=1), "tail_probability": above[:, wanted - 1]})

    docs = docs.drop("expected_grade", "tail_probability")
    result = unused("graded_text", docs)
    return docs.select("*", graded(F.col("text").cast("string")).alias(result)).select(
        *docs.columns, f"{result}.expected_grade", f"{result}.tail_probability"
    )


def grades_of(labels: DataFrame) -> DataFrame:
    """(doc_id, grade) from 0/1 labels: toxic 0, otherwise poor 1 or good 2; null where they don't tell."""
    grade = F.when(F.col("toxic") == 1, 0).when((F.col("toxic") == 0) & F.col("quality").isin(0, 1), 1 + F.col("quality"))
    return labels.select("doc_id", grade.alias("grade"))


def select_documents(docs: DataFrame, labels: DataFrame, min_probability: float = 0.5) -> DataFrame:
    """The graded documents that are good with ``min_probability`` or more."""
    model = train(docs, grades_of(labels))
    return grade_documents(docs, model).where(F.col("tail_probability") >= min_probability)
