"""Language identification by the nearest centroid.

Texts become TF-IDF vectors of their short byte strings, of length one. Each language has several centroids, found by
clustering a sample of its texts. A text gets the language of the centroid with the largest cosine, and is an outlier
if it lies further from that centroid than nearly all texts of its cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytrail.storage import stored

UNKNOWN = "und"
#: Labelled texts of each language used to fit its centroids, taken in the order of a hash of their id.
SAMPLE_PER_LANGUAGE = 2000
CENTROIDS = 4
DIMENSIONS = 1 << 13
#: Bytes of text counted at once.
STEP = 1 << 20
#: Share of a cluster's texts that lie within its radius.
INSIDE = 0.995
_LETTERS = np.full(256, 32, np.uint32)
_LETTERS[list(range(97, 123)) + list(range(128, 256)) + [39]] = list(range(97, 123)) + list(range(128, 256)) + [39]


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def gram_counts(text: str | None) -> np.ndarray:
    """How often the byte strings of two and three letters or gaps fall into each dimension."""
    data = _LETTERS[np.frombuffer(f" {text or ''} ".lower().encode("utf-8", "replace"), np.uint8)]
    data = data[np.append(True, (data[1:] != 32) | (data[:-1] != 32))]
    counts = np.zeros(DIMENSIONS, np.int64)
    for low in range(0, len(data), STEP):
        part = data[low:low + STEP + 2]
        pairs = part[:-1] << np.uint32(8) | part[1:]
        for grams in (pairs[:STEP], (pairs[:-1] << np.uint32(8) | part[2:])[:STEP]):
            counts += np.bincount((grams * np.uint32(2654435761)) >> np.uint32(19), minlength=DIMENSIONS)
    return counts


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; rows of zeros stay."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def vectors_of(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """TF-IDF vectors; roots of the counts keep the direction of a text that is repeated many times."""
    return unit(np.sqrt(counts).astype(np.float32) * rarity)


def cluster(vectors: np.ndarray, centroids: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of length one by k-means on cosines, and the radius of each cluster."""
    chosen = [int(np.argmax(vectors @ vectors.mean(axis=0)))]
    near = vectors @ vectors[chosen[0]]
    while len(chosen) < min(centroids, len(vectors)):
        chosen.append(int(np.argmin(near)))
        near = np.maximum(near, vectors @ vectors[chosen[-1]])
    centers = vectors[chosen]
    for _ in range(rounds):
        own = np.argmax(vectors @ centers.T, axis=1)
        centers = unit(np.stack([vectors[own == k].sum(axis=0) if (own == k).any() else centers[k] for k in range(len(centers))]))
    cosines = vectors @ centers.T
    own = np.argmax(cosines, axis=1)
    radius = [1 - np.quantile(cosines[own == k, k], 1 - INSIDE) if (own == k).any() else 0.0 for k in range(len(centers))]
    return centers.astype(np.float32), np.array(radius)


def fit_centroids(labelled: DataFrame, sample: int = SAMPLE_PER_LANGUAGE, centroids: int = CENTROIDS) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
    """Rarity of each dimension, and language, centroid and radius of every cluster, from doc_id, text and lang.

    At most ``sample`` texts of each language are read, so one task can cluster a language.
    """

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[batch["text"].map(has_letter).astype(bool)]
            counts = [gram_counts(t) for t in batch["text"]]
            places = [np.flatnonzero(c) for c in counts]
            if counts:
                yield pd.DataFrame({"lang": batch["lang"], "places": places, "counts": [c[p] for c, p in zip(counts, places)]})

    order = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = labelled.select("doc_id", "lang").withColumn("n", order).where(F.col("n") <= sample).select("doc_id", "lang").distinct()
    texts = stored(labelled.join(F.broadcast(chosen), ["doc_id", "lang"]).select("lang", "text")
                   .mapInPandas(measure, "lang string, places array<long>, counts array<long>"), "language-sample")
    held = texts.select(F.explode("places").alias("place")).groupBy("place").count().toPandas()
    spread = np.zeros(DIMENSIONS)
    spread[held["place"].to_numpy(np.int64)] = held["count"].to_numpy(np.float64)
    rarity = np.log((1 + texts.count()) / (1 + spread)).astype(np.float32) + 1

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((len(group), DIMENSIONS), np.float32)
        for row, (places, values) in enumerate(zip(group["places"], group["counts"])):
            counts[row, places] = values
        centers, radius = cluster(vectors_of(counts, rarity), centroids)
        return pd.DataFrame({"lang": group["lang"].iloc[0], "center": [c.tobytes() for c in centers], "radius": radius})

    found = texts.groupBy("lang").applyInPandas(fit, "lang string, center binary, radius double").orderBy("lang", "center").collect()
    centers = np.frombuffer(b"".join(r.center for r in found), np.float32).reshape(-1, DIMENSIONS)
    return rarity, [r.lang for r in found], centers, np.array([r.radius for r in found])


def identify_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", folds: int = 5,
                       held_out_fold: int = 0, sample: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """doc_id, held_out, lang_pred, score (cosine, 0 to 1) and outlier of every document; repeated rows are scored each.

    Languages are learned from documents with a text and a language whose crc32(id) does not leave ``held_out_fold``
    modulo ``folds``. Texts that are missing or without a letter get "und" and 0, as do all if there is nothing to
    learn from. ``outlier`` marks texts that are far from every language seen.
    """
    fold = F.coalesce(F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds)) == held_out_fold, F.lit(False))
    texts = docs.select(F.col(id_col).alias("doc_id"), fold.alias("held_out"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    labelled = texts.where("not held_out and text is not null and lang is not null and doc_id is not null")
    rarity, langs, centers, radius = fit_centroids(labelled, sample)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, scores, far = [], [], []
            for text in batch["text"]:
                if not langs or not has_letter(text):
                    names.append(UNKNOWN), scores.append(0.0), far.append(True)
                    continue
                cosines = centers @ vectors_of(gram_counts(text), rarity)
                best = int(np.argmax(cosines))
                names.append(langs[best]), scores.append(float(np.clip(cosines[best], 0, 1))), far.append(bool(1 - cosines[best] > radius[best]))
            yield batch[["doc_id", "held_out"]].assign(lang_pred=names, score=scores, outlier=far)

    kind = dict(texts.dtypes)["doc_id"]
    return texts.select("doc_id", "held_out", "text").mapInPandas(
        predict, f"doc_id {kind}, held_out boolean, lang_pred string, score double, outlier boolean")
