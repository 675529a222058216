"""BM25 relevance scoring (Robertson and Zaragoza 2009) with a non-negative IDF."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

K1 = 1.2
B = 0.75

# Scores are quantized to millionths for ranking, so floating-point summation order cannot break ties.
SCORE_SCALE = 1_000_000


def idf(doc_freq: Column, n_documents: Column | int) -> Column:
    """Compute a term's inverse document frequency from the number of documents that contain it."""
    return F.log(1 + (n_documents - doc_freq + 0.5) / (doc_freq + 0.5))


def saturation(tf: Column, dl: Column, avgdl: float) -> Column:
    """Compute the term-frequency saturation factor, normalized by document length."""
    return tf * (K1 + 1) / (tf + K1 * (1 - B + B * dl / avgdl))


def quantize_score(score: Column) -> Column:
    """Scale a score by ``SCORE_SCALE`` and round to the nearest integer for ranking."""
    return F.floor(score * SCORE_SCALE + 0.5)
