"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. One linear classifier per bit, over
hashed byte n-grams, predicts on which side of the bit a text's language
lies; the text takes the language whose codeword loses least against all
predictions together, each bit weighted by how reliable its classifier was.
A wrong bit or two is thereby corrected, and a text whose best two codewords
lie close together is flagged as ambiguous.

The classifiers are fitted on a bounded sample of the labelled texts
(``sample_rows``); predictions cover every whole text.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.batches import in_short_batches
from playmart.llm.names import free_name
from playmart.session import read_table

DIMENSIONS = 2048
#: Most labelled texts the classifiers are fitted on (as an expected number).
SAMPLE_ROWS = 3000
UNDETERMINED = "und"
#: Below this probability lead over the second language a text is ambiguous.
AMBIGUOUS_LEAD = 0.2

_LETTER = regex.compile(r"\p{L}")
# Everything in ASCII that is no letter separates words.
_WORDS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
_BLOCK = 1 << 20


def has_letter(text: str | None) -> bool:
    return text is not None and _LETTER.search(text) is not None


def ngram_profile(text: str) -> np.ndarray:
    """Square roots of a text's hashed byte 2- and 3-gram counts, scaled to length 1."""
    raw = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace").translate(_WORDS_ONLY), np.uint8)
    counts = np.zeros(DIMENSIONS)
    for at in range(0, len(raw) - 2, _BLOCK):
        b = raw[at:at + _BLOCK + 2].astype(np.uint32)
        pairs = b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA6B)
        for grams in (pairs, pairs + b[2:] * np.uint32(0xC2B2AE35) + np.uint32(0x27D4EB2F)):
            grams ^= grams >> np.uint32(15)
            counts += np.bincount((grams * np.uint32(0x2C1B3C6D)) >> np.uint32(21), minlength=DIMENSIONS)
    profile = np.sqrt(counts)
    return (profile / max(np.linalg.norm(profile), 1e-9)).astype(np.float32)


def codewords(classes: int) -> np.ndarray:
    """One row of +1/-1 bits per class. Up to seven classes use every way of
    splitting them in two; more use random splits, several per doubling."""
    if classes <= 7:
        splits = range(1, 1 << max(classes - 1, 0))
        bits = [[(s >> c) & 1 for s in splits] for c in range(classes)]
        return 2.0 * np.array(bits, dtype=np.float64).reshape(classes, len(splits)) - 1.0
    random = np.random.default_rng(7)
    width = 15 * math.ceil(math.log2(classes))
    while True:
        bits = random.integers(0, 2, (classes, width))
        uneven = np.abs(bits.mean(0) - 0.5) < 0.5
        if uneven.all() and len(np.unique(bits, axis=0)) == classes:
            return 2.0 * bits - 1.0


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray  # one column per bit, the last row is the intercept
    trust: np.ndarray  # per bit

    def probabilities(self, profiles: np.ndarray) -> np.ndarray:
        margins = profiles @ self.weights[:-1] + self.weights[-1]
        # Logistic loss of every codeword against the predicted margins.
        loss = np.stack([(np.logaddexp(0.0, -margins * code) * self.trust).sum(1) for code in self.codes], 1)
        odds = np.exp(loss.min(1, keepdims=True) - loss)
        return odds / odds.sum(1, keepdims=True)


def fit_bits(profiles: np.ndarray, signs: np.ndarray, rounds: int = 300, decay: float = 1e-4) -> np.ndarray:
    """Logistic regressions of every column of ``signs`` by accelerated gradient steps."""
    x = np.hstack([profiles, np.ones((len(profiles), 1), np.float32)])
    weights = np.zeros((x.shape[1], signs.shape[1]))
    ahead, step = weights, 2.0  # rows have squared length 2, so curvature is at most 1/2
    for k in range(rounds):
        slope = -signs / (1.0 + np.exp(np.clip(signs * (x @ ahead), -60, 60)))
        new = ahead - step * (x.T @ slope / len(x) + decay * ahead)
        ahead = new + k / (k + 3.0) * (new - weights)
        weights = new
    return weights


def fit_language_model(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel | None:
    """Fit on ``labelled`` (text, lang); rows without a letter or a language
    are left out. None if no row is left."""
    usable = labelled.select("text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return None
    # Each language gives about the same number of texts, picked by a hash.
    share = F.create_map(*[F.lit(v) for lang, n in counts.items()
                           for v in (lang, min(1.0, sample_rows / len(counts) / n))])
    draw = F.rand(seed=11)

    @F.pandas_udf("binary")
    def profile(texts: pd.Series) -> pd.Series:
        return pd.Series([ngram_profile(t).astype(np.float16).tobytes() if has_letter(t) else None
                          for t in texts])

    sample = (usable.where(draw < share[F.col("lang")]).select("lang", profile("text").alias("profile"))
              .where("profile is not null").toPandas().sort_values(["lang", "profile"]))
    if sample.empty:
        return None
    languages = sorted(sample["lang"].unique())
    codes = codewords(len(languages))
    profiles = np.stack([np.frombuffer(p, np.float16) for p in sample["profile"]]).astype(np.float32)
    signs = codes[np.searchsorted(languages, sample["lang"].to_numpy())]
    weights = fit_bits(profiles, signs)
    right = ((profiles @ weights[:-1] + weights[-1]) * signs > 0).mean(0)
    return LanguageModel(languages, codes, weights, np.maximum(2.0 * right - 1.0, 0.0))


def language_of(text: str, model: LanguageModel | None) -> Column:
    """lang_pred, score (0 to 1) and ambiguous of column ``text``, as one struct.

    A text that is null, empty or without any letter gets ``und`` with score
    0, and so does every text when there is no model.
    """

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0, "ambiguous": False}, index=texts.index)
        known = [i for i, t in enumerate(texts) if model is not None and has_letter(t)]
        for at in range(0, len(known), 512):
            rows = known[at:at + 512]
            p = model.probabilities(np.stack([ngram_profile(texts.iloc[i]) for i in rows]))
            order = np.sort(p, 1)
            second = order[:, -2] if p.shape[1] > 1 else 0.0
            out.iloc[rows, 0] = np.array(model.languages, dtype=object)[p.argmax(1)]
            out.iloc[rows, 1] = order[:, -1]
            out.iloc[rows, 2] = order[:, -1] - second < AMBIGUOUS_LEAD
        return out

    return predict(text)


def identify_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with the fields of ``language_of`` added as columns; existing
    columns of these names are replaced, all others pass unchanged."""
    found = free_name(docs, "_language")
    return (in_short_batches(docs).withColumn(found, language_of("text", model))
            .withColumns({c: F.col(f"{found}.{c}") for c in ("lang_pred", "score", "ambiguous")})
            .drop(found))


def keep_known_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` without texts whose language cannot be told: null, empty or
    without a letter. Where ``lang`` is null it becomes the predicted language;
    without a model it stays null. All other columns pass unchanged."""
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = free_name(docs, "_language")
    return (in_short_batches(docs).withColumn(found, language_of("text", model))
            .where(F.col(f"{found}.lang_pred") != UNDETERMINED)
            .withColumn("lang", F.coalesce("lang", f"{found}.lang_pred")).drop(found))


def held_out(doc_id: str = "doc_id", parts: int = 5, part: int = 0):
    """True for the share of documents kept out of training, by a checksum of
    the id; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % parts == part


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from four fifths of
    them; ``held_out`` marks the rest, on which accuracy can be measured."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.where(~held_out()))
    return (identify_language(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous"))
