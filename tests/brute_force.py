"""Brute-force BM25 reference implementation for validating search results."""

import math
import re
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple


class Document(NamedTuple):
    doc_id: str
    seq: int
    title: str | None
    shelf: str = ""


def terms(title: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (title or "").lower())


class BruteForceSearch:
    """Exhaustive BM25 search. ``uncounted`` documents are searchable but excluded from corpus statistics."""

    def __init__(self, documents: list[Document], uncounted: Sequence[Document] = ()):
        self._counts = {
            document: Counter(terms(document.title))
            for document in documents
            if terms(document.title)
        }
        self._df = Counter(term for counts in self._counts.values() for term in counts)
        self._avgdl = sum(counts.total() for counts in self._counts.values()) / len(
            self._counts
        )
        self._n_documents = len(self._counts)
        self._counts |= {
            document: Counter(terms(document.title)) for document in uncounted
        }

    def _weight(self, term: str, counts: Counter, doc_length: int) -> float:
        idf = math.log(
            1 + (self._n_documents - self._df[term] + 0.5) / (self._df[term] + 0.5)
        )
        return (
            idf
            * counts[term]
            * 2.2
            / (counts[term] + 1.2 * (0.25 + 0.75 * doc_length / self._avgdl))
        )

    def _score(self, query_terms: list[str], counts: Counter) -> float:
        doc_length = counts.total()
        return sum(
            self._weight(term, counts, doc_length)
            for term in query_terms
            if term in counts
        )

    def hits(self, title: str | None) -> list[tuple[Document, float]]:
        query_terms = terms(title)
        scored = [
            (document, self._score(query_terms, counts))
            for document, counts in self._counts.items()
            if not counts.keys().isdisjoint(query_terms)
        ]
        return sorted(
            scored, key=lambda hit: (-round(hit[1], 6), hit[0].seq, hit[0].doc_id)
        )
