"""Language identification from hashed subwords.

A text is the average of the embeddings of its subwords (1 to 4 characters of
a word, with its borders), hashed into a fixed number of buckets; a linear
softmax over that average gives the language.  The model is fitted by
stochastic gradient descent in numpy on a bounded number of documents for each
language, then applied to whole texts inside Spark tasks.  Scores are
calibrated on documents left out of the fit, and so is the score below which a
prediction should be rejected.
"""

from __future__ import annotations

import re
import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.text import in_small_lists

UNDETERMINED = "und"
SEGMENT = 1 << 20  # characters worked on at once; longer texts are cut at white space and summed up
SPACE = re.compile(r"\s")


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def subwords(text: str, bits: int) -> np.ndarray:
    """Bucket of every subword of ``text`` among ``2 ** bits``; empty if it has no letter."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), "<u4")
    letter = _letters()[codes]
    codes = codes * letter  # everything but letters counts as one border
    one = codes * np.uint32(0x9E3779B1)
    two = (one[:-1] ^ (codes[1:] + np.uint32(0x7F4A7C15))) * np.uint32(0x85EBCA6B)
    three = (two[:-1] ^ codes[2:]) * np.uint32(0xC2B2AE35)
    four = (three[:-1] ^ codes[3:]) * np.uint32(0x27D4EB2F)
    # A subword may begin and end at a border but not cross one.
    inner = letter[1:-1]
    return np.concatenate([one[letter], two[letter[:-1] | letter[1:]], three[inner],
                           four[inner[:-1] & inner[1:]]]) >> np.uint32(32 - bits)


@dataclass
class LanguageModel:
    """``weights`` holds each bucket's embedding times the softmax weights, which is all that scoring needs."""

    languages: list[str]
    weights: np.ndarray  # buckets x languages
    bias: np.ndarray
    temperature: float = 1.0
    reject_below: float = 0.0

    def logits(self, text: str) -> np.ndarray | None:
        total, n = np.zeros(len(self.languages)), 0
        at = 0
        while at < len(text):
            space = SPACE.search(text, at + SEGMENT)
            to = space.start() if space else len(text)
            ids = subwords(text[at:to], len(self.weights).bit_length() - 1)
            at = to
            total += np.ones(len(ids), np.float32) @ self.weights.take(ids, 0)
            n += len(ids)
        return total / n + self.bias if n else None

    def predict(self, text: str | None) -> tuple[str, float]:
        logits = self.logits(text) if text and self.languages else None
        if logits is None:
            return UNDETERMINED, 0.0
        p = _softmax(logits / self.temperature)
        return self.languages[int(p.argmax())], float(min(1.0, p.max()))


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def fit(texts: list[str], langs: list[str], *, bits: int = 17, dim: int = 12, epochs: int = 3,
        rate: float = 2.0, max_error: float = 0.01, seed: int = 0) -> LanguageModel:
    """Fit, then calibrate on every fifth text.  Besides each whole text, a short passage of it is learnt from."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(langs))
    if not languages:
        return LanguageModel([], np.zeros((1, 0), np.float32), np.zeros(0))
    order = rng.permutation(len(texts))
    left_out, used = order[::5], (order if len(order) < 5 else np.setdiff1d(order, order[::5]))

    def example(text: str, lang: str):
        ids, n = np.unique(subwords(text, bits), return_counts=True)
        return ids, (n / max(1, n.sum())).astype(np.float32), languages.index(lang)

    examples = []
    for i in used:
        examples.append(example(texts[i], langs[i]))
        ws = texts[i].split()
        at = int(rng.integers(max(1, len(ws) - 7)))
        examples.append(example(" ".join(ws[at : at + 8]), langs[i]))
    emb = rng.normal(0, 0.1, (1 << bits, dim)).astype(np.float32)
    out, bias = np.zeros((dim, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    steps, done = epochs * len(examples), 0
    for _ in range(epochs):
        for k in rng.permutation(len(examples)):
            ids, share, y = examples[k]
            step = rate * (1 - done / steps)
            done += 1
            if not len(ids):
                continue
            mean = share @ emb[ids]
            error = _softmax(mean @ out + bias)
            error[y] -= 1
            back = out @ error
            out -= 0.1 * step * np.outer(mean, error)
            bias -= 0.01 * step * error
            emb[ids] -= step * 10 * share[:, None] * back
    model = LanguageModel(languages, emb @ out, bias.astype(float))
    _calibrate(model, [texts[i] for i in left_out], [langs[i] for i in left_out], max_error)
    return model


def _calibrate(model: LanguageModel, texts: list[str], langs: list[str], max_error: float) -> None:
    """Set the temperature that makes scores most likely, and the lowest score at which few enough are wrong."""
    known = [(x, model.languages.index(y)) for t, y in zip(texts, langs) if (x := model.logits(t)) is not None]
    if not known:
        return
    x, y = np.array([k[0] for k in known]), np.array([k[1] for k in known])
    grid = np.geomspace(0.1, 10, 41)
    loss = [-np.log(_softmax(x / t)[np.arange(len(y)), y] + 1e-12).mean() for t in grid]
    model.temperature = float(grid[int(np.argmin(loss))])
    p = _softmax(x / model.temperature)
    score, wrong = p.max(1), p.argmax(1) != y
    order = np.argsort(-score, kind="stable")
    fine = np.cumsum(wrong[order]) <= max_error * np.arange(1, len(y) + 1)
    model.reject_below = float(score[order][np.flatnonzero(fine)[-1]]) if fine.any() else 1.0


def learn(labelled: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          per_language: int = 400, **options) -> LanguageModel:
    """Fit on about ``per_language`` documents of every language that occurs.

    Rows are chosen by a hash of their id, so the same table gives the same model.  Rows without text or language
    are left out.
    """
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    counts = rows.groupBy("lang").count()
    chance = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) * F.col("count") < per_language * 1_000_000
    sample = rows.join(counts, "lang").where(chance).select("id", "lang", "text")
    found = sorted(sample.collect(),
                   key=lambda r: (r.id is None, r.id, r.lang, r.text))
    return fit([r.text for r in found], [r.lang for r in found], **options)


def identify(docs: DataFrame, model: LanguageModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``lang_pred``, ``score`` (0 to 1) and ``accepted``.

    A null text, or one without a letter, is ``und`` with score 0 and never accepted.  ``accepted`` is false where the
    calibrated score is too low to trust the prediction.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches):
        model = shared.value
        for batch in batches:
            found = [model.predict(t) for texts in in_small_lists(batch.column(1)) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64()),
                 pa.array([f[0] != UNDETERMINED and f[1] >= model.reject_below for f in found], pa.bool_())],
                ["id", "lang_pred", "score", "accepted"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {id_type}, lang_pred string, score double, accepted boolean").withColumnRenamed("id", id_col)
