"""Toxic documents by a chain of linear classifiers.

The categories are predicted one after another. Each classifier sees the
text's words and the probabilities of all categories before it, so it can use
how categories go together. For training, earlier probabilities come from
models that did not see the row (out-of-fold), as they will for new texts.

A classifier is a logistic regression over the distinct words of a text, each
weighing 1 / sqrt(number of words), so two insults tell more in a short remark
than in a long report. An L1 penalty leaves only words that tell something. Training uses a bounded sample (``sample_rows``) of the labelled
documents; predictions cover every whole text.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.batches import in_short_batches
from playmart.session import read_table

#: Most labelled documents used for training (as an expected number).
SAMPLE_ROWS = 7500
FOLDS = 3
#: A word enters the model if this many training documents contain it.
MIN_DOCUMENTS = 5
PENALTY = 1e-4
THRESHOLD = 0.5

_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


@dataclass
class ChainLink:
    """One category's classifier: word weights, weights of earlier categories, intercept."""

    words: dict[str, float]
    earlier: np.ndarray
    intercept: float

    def probability(self, words: set[str], earlier: list[float]) -> float:
        get = self.words.get
        said = sum(get(w, 0.0) for w in words) / max(len(words), 1) ** 0.5
        margin = self.intercept + said + float(np.dot(self.earlier, earlier))
        return float(1.0 / (1.0 + np.exp(-np.clip(margin, -60, 60))))


@dataclass
class _Rows:
    """Training rows as flat lists of word columns; column 0 stands for all
    words outside the vocabulary and has no weight."""

    columns: np.ndarray
    starts: np.ndarray
    scale: np.ndarray
    width: int

    def take(self, rows: np.ndarray) -> _Rows:
        ends = np.append(self.starts[1:], len(self.columns))
        parts = [self.columns[self.starts[r]:ends[r]] for r in rows]
        return _Rows(np.concatenate(parts), np.cumsum([0, *map(len, parts[:-1])]), self.scale[rows], self.width)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(weights[self.columns], self.starts) * self.scale

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        sizes = np.diff(self.starts, append=len(self.columns))
        sums = np.bincount(self.columns, np.repeat(values * self.scale, sizes), self.width)
        sums[0] = 0.0
        return sums


def fit_sparse(rows: _Rows, earlier: np.ndarray, target: np.ndarray, penalty: float = PENALTY,
               rounds: int = 300) -> tuple[np.ndarray, np.ndarray]:
    """Logistic regression by accelerated proximal steps: weights of the words,
    which the L1 penalty shrinks, and of the columns of ``earlier``, which it spares."""
    n = len(target)
    # The largest curvature bounds the step.
    w, e = np.ones(rows.width), np.ones(earlier.shape[1])
    for _ in range(20):
        seen = rows.times(w) + earlier @ e
        w, e = rows.transposed_times(seen) / n, earlier.T @ seen / n
        largest = float(np.sqrt(w @ w + e @ e))
        w, e = w / largest, e / largest
    step = 4.0 / (1.05 * largest)
    w = ahead_w = np.zeros(rows.width)
    e = ahead_e = np.zeros(earlier.shape[1])
    for k in range(rounds):
        margin = np.clip(rows.times(ahead_w) + earlier @ ahead_e, -60, 60)
        slope = (1.0 / (1.0 + np.exp(-margin)) - target) / n
        new_w = ahead_w - step * rows.transposed_times(slope)
        new_w = np.sign(new_w) * np.maximum(np.abs(new_w) - step * penalty, 0.0)
        new_e = ahead_e - step * (earlier.T @ slope)
        pace = k / (k + 3.0)
        ahead_w, ahead_e = new_w + pace * (new_w - w), new_e + pace * (new_e - e)
        w, e = new_w, new_e
    return w, e


def fit_chain(docs: DataFrame, labels: DataFrame, categories: list[str],
              sample_rows: int = SAMPLE_ROWS) -> list[ChainLink]:
    """A classifier per category, in order. ``docs`` has doc_id and text,
    ``labels`` doc_id and a 0/1 column per category; rows with a null id or
    label are left out. No labelled documents give an empty chain."""
    usable = labels.select("doc_id", *categories).dropna()
    # Every combination of labels gives about as many rows, so rare ones are learned.
    key = F.concat_ws(",", *[F.col(c).cast("string") for c in categories])
    sizes = {r["key"]: r["count"] for r in usable.groupBy(key.alias("key")).count().collect()}
    if not sizes:
        return []
    share = F.create_map(*[F.lit(v) for k, n in sizes.items() for v in (k, min(1.0, sample_rows / len(sizes) / n))])
    # The sampled labels are few by construction, so they go to the texts.
    drawn = F.broadcast(usable.where(F.rand(seed=13) < share[key]))

    @F.pandas_udf("array<string>")
    def words(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted(words_of(t)))

    sample = (docs.select("doc_id", "text").join(drawn, "doc_id")
              .select(*categories, words("text").alias("words")).toPandas())
    if sample.empty:
        return []
    sample = sample.iloc[np.random.default_rng(3).permutation(len(sample))]
    documents = Counter(w for row in sample["words"] for w in row)
    vocabulary = {w: i for i, w in enumerate(sorted(w for w, n in documents.items() if n >= MIN_DOCUMENTS), 1)}
    found = [[0, *(vocabulary[w] for w in row if w in vocabulary)] for row in sample["words"]]
    scale = np.array([max(len(row), 1) ** -0.5 for row in sample["words"]])
    rows = _Rows(np.array([c for row in found for c in row]), np.cumsum([0, *map(len, found[:-1])]),
                 scale, len(vocabulary) + 1)
    fold = np.arange(len(found)) % FOLDS
    earlier, chain = np.ones((len(found), 1)), []  # the first column gives the intercept
    for category in categories:
        target = sample[category].to_numpy(np.float64)
        weights, of_earlier = fit_sparse(rows, earlier, target)
        chain.append(ChainLink({w: float(weights[i]) for w, i in vocabulary.items() if weights[i]},
                               of_earlier[1:], float(of_earlier[0])))
        if len(chain) == len(categories):
            break
        unseen = np.full(len(found), target.mean())
        for k in range(FOLDS):
            rest, own = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
            if len(rest) and len(own):
                w, e = fit_sparse(rows.take(rest), earlier[rest], target[rest])
                unseen[own] = 1.0 / (1.0 + np.exp(-np.clip(rows.take(own).times(w) + earlier[own] @ e, -60, 60)))
        earlier = np.column_stack([earlier, unseen])
    return chain


def with_probabilities(docs: DataFrame, chain: list[ChainLink], categories: list[str]) -> DataFrame:
    """``docs`` with a column ``p_<category>`` for each; existing ones are replaced.

    Null and empty texts are judged as texts without words. An empty chain
    gives null probabilities.
    """
    names = [f"p_{c}" for c in categories]
    if not chain:
        return docs.withColumns({n: F.lit(None).cast("double") for n in names})

    @F.pandas_udf(", ".join(f"`{n}` double" for n in names))
    def predict(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            words, known = words_of(text), []
            for link in chain:
                known.append(link.probability(words, known))
            out.append(known)
        return pd.DataFrame(out, columns=names, index=texts.index, dtype="float64")

    return (in_short_batches(docs).withColumn("_chain", predict("text"))
            .withColumns({n: F.col("_chain")[n] for n in names}).drop("_chain"))


def toxic_documents(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """Documents found toxic, most of which carry no label: the chain first
    predicts junk (low quality), then toxicity."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", (1 - F.col("quality")).alias("junk"), F.col("toxic"))
    chain = fit_chain(docs, labels, ["junk", "toxic"])
    return (with_probabilities(docs, chain, ["junk", "toxic"]).where(F.col("p_toxic") >= threshold)
            .select("doc_id", "p_junk", "p_toxic"))
