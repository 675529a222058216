"""Text tokenisation helpers.

Body text and headlines intentionally use different rules. Body tokens, used by the models, preserve
case and merge hyphenated words. Headline terms, used for search, are lowercased and keep numbers.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delimiter used to serialize an article's bigrams as a single string in the topics store.
BIGRAM_SEPARATOR = ", "


def is_non_empty(text: Column | str) -> Column:
    """Check that a string is neither null nor empty. Whitespace counts as content."""
    return F.coalesce(F.octet_length(text) > 0, F.lit(False))


def null_if_empty(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def digest(text: Column | str) -> Column:
    """Hash ``text`` with SHA-256, giving a grouping or join key that avoids shuffling the full text."""
    return F.unhex(F.sha2(text, 256))


def _extract_matches(text: Column | str, pattern: str) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def raw_tokens(text: Column | str) -> Column:
    """Split on ASCII whitespace. Null input yields an empty array."""
    return _extract_matches(text, r"\S+")


def letter_tokens(text: Column | str) -> Column:
    """Return the raw tokens with non-letter characters removed, dropping any that become empty."""
    return raw_tokens(F.regexp_replace(text, r"[^\p{L}\s]+", ""))


def _sql_text(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def remove_stop_words(tokens: Column | str, stop_words: Collection[str]) -> Column:
    """Remove stop words case-insensitively. ``stop_words`` must already be lowercase."""
    if not stop_words:
        return F.col(tokens) if isinstance(tokens, str) else tokens
    # Build the list as SQL so it reaches the JVM in one Py4J call instead of several per word.
    stop_words_sql = ", ".join(map(_sql_text, sorted(stop_words)))
    return F.call_function(
        "filter", tokens, F.expr(f"token -> lower(token) NOT IN ({stop_words_sql})")
    )


def ngrams(tokens_col: str, n: int = 2) -> Column:
    """Return the space-joined n-grams of an array column, in order; empty if it has fewer than ``n`` tokens."""
    concat_args = ", ' ', ".join(
        ["word", *(f"{tokens_col}[place + {offset}]" for offset in range(1, n))]
    )
    start_tokens = f"slice({tokens_col}, 1, greatest(size({tokens_col}) - {n - 1}, 0))"
    return F.expr(f"transform({start_tokens}, (word, place) -> concat({concat_args}))")


def join_bigrams(bigrams: Column | str) -> Column:
    """Serialize bigrams as a delimited string. Null input yields an empty string."""
    return F.concat_ws(BIGRAM_SEPARATOR, bigrams)


def split_bigrams(serialized: Column | str) -> Column:
    """Split serialized bigrams, dropping empty entries. Null input yields an empty array."""
    return F.array_remove(
        F.split(F.coalesce(serialized, F.lit("")), BIGRAM_SEPARATOR), ""
    )


def title_terms(title: Column | str) -> Column:
    """Tokenise a headline into lowercase alphanumeric search terms."""
    return _extract_matches(F.lower(title), r"[\p{L}\p{N}]+")


def shared_terms(title: Column | str, other_title: Column | str) -> Column:
    """Return the sorted, distinct terms common to both headlines."""
    return F.sort_array(F.array_intersect(title_terms(title), title_terms(other_title)))
