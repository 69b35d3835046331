"""Toxicity scores by weak supervision.

Many lexicon words and word-stem patterns act as voters. A generative label model estimates how accurate
each voter is and how strongly voters repeat each other, and turns their votes into posterior labels. A
linear classifier learned on these labels scores every text.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytrail.storage import stored

#: Labelled documents used to fit the model, taken in the order of a hash of their id.
LABELLED_SAMPLE = 16_000
#: Most voters of the model, the best first; the sample holds fewer.
VOTERS = 1000
STEM_LETTERS = (4, 5, 6, 7, 8)
_WORD = re.compile(r"[^\W\d_]+")


def terms(text: str | None) -> set[str]:
    """The distinct lower-case words of a text, and the stems of its longer words, marked by a star."""
    words = set(_WORD.findall((text or "").lower()))
    return words | {w[:n] + "*" for n in STEM_LETTERS for w in words if len(w) > n}


def label_model(votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Posterior probability of a true label for each row of 0/1 votes.

    A voter's accuracy is how often it votes on rows of either label. Its log odds are divided by how much its votes
    go along with those of others among rows of the same label, so that repeated evidence counts once. A voter that
    is silent has no vote: most texts of a language lack the words of the others.
    """
    true = labels == 1
    share = (true.sum() + 1) / (len(votes) + 2)
    hit = (votes[true].sum(axis=0) + 0.1) / (true.sum() + 1)
    false_hit = (votes[~true].sum(axis=0) + 0.1) / ((~true).sum() + 1)
    rest = (votes - np.where(true[:, None], hit, false_hit)).astype(np.float32)
    spread = np.sqrt((rest ** 2).sum(axis=0)) + 1e-6
    weight = 1 / np.clip((rest.T @ rest) / np.outer(spread, spread), 0, 1).sum(axis=1).clip(1)
    return 1 / (1 + np.exp(-np.clip(votes @ (np.log(hit / false_hit) * weight) + math.log(share / (1 - share)), -30, 30)))


def linear_classifier(votes: np.ndarray, target: np.ndarray, rounds: int = 400, rate: float = 2.0, decay: float = 1e-5) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by gradient steps scaled to how often each feature occurs."""
    weights, bias = np.zeros(votes.shape[1]), math.log((target.mean() + 1e-3) / (1 - target.mean() + 1e-3))
    scale = votes.sum(axis=0) + 1
    for _ in range(rounds):
        error = target - 1 / (1 + np.exp(-np.clip(votes @ weights + bias, -30, 30)))
        weights += rate * (votes.T @ error / scale - decay * weights)
        bias += rate * error.mean()
    return weights, bias


def find_voters(labelled: DataFrame, voters: int) -> list[str]:
    """Terms that occur mainly in toxic documents, by likelihood ratio; families of copies count once."""
    families = labelled.groupBy("toxic").agg(F.countDistinct("family").alias("n")).collect()
    toxic, clean = (max(1, sum(r.n for r in families if r.toxic == k)) for k in (1, 0))
    counts = (labelled.select("toxic", "family", F.explode("terms").alias("term")).groupBy("term")
              .agg(F.countDistinct(F.when(F.col("toxic") == 1, F.col("family"))).alias("a"),
                   F.countDistinct(F.when(F.col("toxic") == 0, F.col("family"))).alias("b")))
    a, b = F.col("a").cast("double"), F.col("b").cast("double")
    expected = (a + b) * toxic / (toxic + clean)
    gain = 2 * (a * F.log(a / expected) + F.when(b > 0, b * F.log(b / (a + b - expected))).otherwise(0.0))
    best = (counts.where((a >= 3) & (a / toxic > 5 * b / clean)).withColumn("gain", gain).where("gain > 12")
            .orderBy(F.desc("gain"), "term").limit(voters))
    return [r.term for r in best.collect()]


def learn_weights(docs: DataFrame, labels: DataFrame, sample: int = LABELLED_SAMPLE, voters: int = VOTERS) -> tuple[dict[str, float], float]:
    """Term weights and bias, from docs (doc_id, text) and labels (doc_id, toxic)."""

    def collect_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [sorted(terms(t)) for t in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "terms": found,
                                "family": [min((zlib.crc32(t.encode()) for t in f), default=0) for f in found]})

    chosen = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    labelled = stored(docs.join(F.broadcast(chosen), "doc_id").select("toxic", "text").mapInPandas(
        collect_terms, "toxic int, terms array<string>, family long"), "labelled-terms")
    names = find_voters(labelled, voters)
    place = {name: i for i, name in enumerate(names)}
    hits = labelled.select("toxic", F.array_intersect("terms", F.array(*map(F.lit, names)) if names else F.array().cast("array<string>")).alias("hits")).collect()
    votes = np.zeros((len(hits), len(names)), np.float32)
    for row, (_, found) in enumerate(hits):
        votes[row, [place[t] for t in found]] = 1
    if not names:
        return {}, -3.0
    weights, bias = linear_classifier(votes, label_model(votes, np.array([r.toxic for r in hits])))
    return dict(zip(names, weights.tolist())), float(bias)


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", folds: int = 4,
                   held_out_fold: int = 2, cut: float = 0.3, sample: int = LABELLED_SAMPLE) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from ``cut`` on) of every document.

    Labels of held-out documents, whose crc32(id) leaves ``held_out_fold`` modulo ``folds``, are never read.
    At most ``sample`` of the others are. Missing and empty texts get the score of a text without votes.
    """
    fold = lambda c: F.coalesce(F.pmod(F.crc32(c.cast("string").cast("binary")), F.lit(folds)) == held_out_fold, F.lit(False))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    weights, bias = learn_weights(texts, labels.where(~fold(F.col("doc_id"))).select("doc_id", "toxic"), sample)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = weights.keys()
        for batch in batches:
            sums = np.array([bias + sum(weights[t] for t in terms(text) & known) for text in batch["text"]], float)
            yield batch.assign(doc_id=batch["doc_id"].astype("Int64"), score=1 / (1 + np.exp(-np.clip(sums, -30, 30)))).drop(columns="text")

    return (texts.withColumn("held_out", fold(F.col("doc_id"))).mapInPandas(score, "doc_id long, held_out boolean, score double")
            .withColumn("predicted", (F.col("score") >= cut).cast("int")))
