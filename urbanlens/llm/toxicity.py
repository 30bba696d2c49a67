"""Toxicity scores by weak supervision: many voters, a label model, a linear classifier.

1. Voters are words (lexicon) and beginnings of words (patterns) that labelled
   toxic documents have and clean ones mostly lack. Each votes "toxic" or abstains.
2. A generative label model estimates by expectation maximisation how often each
   voter fires on toxic and on clean documents. Voters that fire together more
   than that explains are correlated, and share their weight.
3. A linear classifier over the presence of the voters' terms learns the label
   model's posteriors, and scores every document on the executors.

Fitting uses at most ``TRAINING_ROWS`` labelled documents, chosen by a hash of the
id; scoring covers every document. The fold crc32(doc_id) mod 5 = 0 is held out
and never read for fitting. Null texts count as empty and get the score of a text
without any voter. Without toxic labels all scores are 0.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanlens.llm.common import small_batches

TRAINING_ROWS = 8000
MAX_VOTERS = 600
#: A voter fires on this many toxic training documents at least, and this share of its documents is toxic.
MIN_SUPPORT, MIN_PRECISION = 3, 0.75
BEGINNINGS = (4, 5, 6, 7)
FOLDS = 5

_WORD = regex.compile(r"\w+")


class _Terms(dict):
    """From a space-separated token to the terms it has, or to those a model knows."""

    def __init__(self, known: dict[str, int] | None = None):
        self.known = known

    def __missing__(self, token: str):
        terms = []
        for word in (token,) if token.isalpha() else _WORD.findall(token):
            terms.append(word)
            terms += [word[:n] + "*" for n in BEGINNINGS if len(word) > n]
        if self.known is not None:
            terms = [self.known[t] for t in terms if t in self.known]
        if len(self) > 100_000:
            self.clear()
        self[token] = terms
        return terms


def _present(text: str | None, terms: _Terms) -> set:
    found: set = set()
    for own in map(terms.__getitem__, set((text or "").lower().split())):
        if own:
            found.update(own)
    return found


@dataclass
class Model:
    """Terms with their column, a weight for each, and the score's intercept."""

    columns: dict[str, int]
    weights: np.ndarray
    intercept: float

    def score(self, present: set[int]) -> float:
        if not self.columns:
            return 0.0
        return float(1 / (1 + np.exp(-(self.intercept + sum(self.weights[i] for i in present)))))


def find_voters(texts: list[str], toxic: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Terms that mark toxic documents, the best supported first, and the votes (texts x voters, 0 or 1)."""
    terms, counts = _Terms(), Counter()
    for text, label in zip(texts, toxic.tolist()):
        if label:
            counts.update(_present(text, terms))
    frequent = {t: i for i, t in enumerate(t for t, n in counts.items() if n >= MIN_SUPPORT)}
    names, terms = list(frequent), _Terms(frequent)
    present = [np.array([*_present(text, terms)], np.int32) for text in texts]
    clean = np.zeros(len(frequent), np.int64)
    for found, label in zip(present, toxic.tolist()):
        if not label:
            clean[found] += 1
    good = [(counts[t], t) for t, c in zip(names, clean.tolist()) if counts[t] >= MIN_PRECISION * (counts[t] + c + 1)]
    voters = [t for _, t in sorted(good, key=lambda x: (-x[0], x[1]))[:MAX_VOTERS]]
    column = np.full(len(frequent), -1)
    column[[frequent[t] for t in voters]] = np.arange(len(voters))
    votes = np.zeros((len(texts), len(voters)), np.float32)
    for row, found in enumerate(present):
        own = column[found]
        votes[row, own[own >= 0]] = 1
    return voters, votes


def label_posteriors(votes: np.ndarray, prior: float, rounds: int = 25) -> np.ndarray:
    """Probability that each row is toxic, from votes (rows x voters, 0 or 1) alone.

    A voter that abstains says nothing: most terms belong to one language. A row on
    which all abstain gets one vote for "clean", whose accuracy is estimated like
    the others. No voter is taken for less precise than ``MIN_PRECISION``.
    """
    votes = np.hstack([votes, votes.sum(1, keepdims=True) == 0]).astype(np.float64)
    share, posterior, fired = np.clip(prior, 0.01, 0.5), np.where(votes[:, -1] > 0, 0.02, 0.9), votes.mean(0)
    for _ in range(rounds):
        on_toxic = (posterior @ votes + 0.1) / (posterior.sum() + 1)
        on_clean = ((1 - posterior) @ votes + 0.02) / ((1 - posterior).sum() + 1)
        on_toxic[:-1] = np.maximum(on_toxic[:-1], MIN_PRECISION * fired[:-1] / share)
        on_clean[:-1] = np.minimum(on_clean[:-1], (1 - MIN_PRECISION) * fired[:-1] / (1 - share))
        # Correlation that the label doesn't explain: voters that go together count as one.
        rest = votes - posterior[:, None] * on_toxic - (1 - posterior)[:, None] * on_clean
        scale = np.sqrt((rest**2).sum(0)) + 1e-9
        together = (rest.T @ rest) / np.outer(scale, scale)
        weight = 1 / np.where(together > 0.5, together, 0).sum(1).clip(1)
        odds = np.log(share / (1 - share)) + votes @ (weight * np.log(on_toxic / on_clean))
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        share = np.clip(posterior.mean(), 0.005, 0.5)
    return posterior


def fit_linear(votes: np.ndarray, target: np.ndarray, rounds: int = 400, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression on soft targets, by accelerated gradient steps."""
    x = np.hstack([votes, np.ones((len(votes), 1))]).astype(np.float32)
    target = target.astype(np.float32)
    step = np.float32(4 / max(float(np.linalg.norm(x.T @ x, 2)) / len(x), 1e-6))
    w = ahead = np.zeros(x.shape[1], np.float32)
    for i in range(rounds):
        error = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - target
        new = ahead - step * (x.T @ error / len(x) + penalty * ahead)
        ahead = new + np.float32(i / (i + 3)) * (new - w)
        w = new
    return w[:-1], float(w[-1])


def fit(texts: list[str], toxic: np.ndarray) -> Model:
    voters, votes = find_voters(texts, toxic)
    if not voters:
        return Model({}, np.zeros(0), 0.0)
    return Model({t: i for i, t in enumerate(voters)}, *fit_linear(votes, label_posteriors(votes, float(toxic.mean()))))


def held_out(doc_id: str = "doc_id") -> F.Column:
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def fit_on_labels(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> Model:
    """Fit on at most ``most`` labelled documents outside the held-out fold."""
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~held_out())
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    )
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").toArrow()
    rows = rows.sort_by("doc_id")
    return fit(rows["text"].to_pylist(), np.asarray(rows["toxic"]) > 0)


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) of every document."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = _Terms(model.columns)
        for batch in small_batches(batches):
            scores = [model.score(_present(t, terms)) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(rows, f"doc_id {kind}, score double")


def toxicity_scores(spark, data_dir: str) -> DataFrame:
    """Every document with its toxicity score, the verdict at 0.5, and whether its fold was held out."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    scored = score_documents(docs, fit_on_labels(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score under 0.5, in the columns they came with."""
    model = fit_on_labels(docs, labels)
    if not model.columns:
        return docs
    place = docs.columns.index("text")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = _Terms(model.columns)
        for batch in small_batches(batches):
            yield batch.filter(pa.array([model.score(_present(t, terms)) < 0.5 for t in batch.column(place).to_pylist()], pa.bool_()))

    return docs.mapInArrow(rows, docs.schema)
