"""Parse, audit and convert search exports: JSON files that list documents as hits with array-valued fields.

Each file is an input row with ``file_id`` and ``body``, so a malformed file gets an error status
instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsvet.functions import json
from newsvet.functions.arrays import pushdown_barrier
from newsvet.operators.parsing import with_json_object
from newsvet.operators.partitioning import skew_join
from newsvet.scratch import materialize

EXPORT_SCHEMA = "is_partial variant, start_time_in_millis variant, response variant"
HITS_SCHEMA = "array<struct<_index variant, _id variant, _version variant, fields map<string,variant>>>"

# Default values for text fields that are missing from a hit during conversion.
TEXT_DEFAULTS = {
    "title": "No Title",
    "content": "No Content",
    "fake_news_rating": "Unknown",
    "bigrams": "",
}

FIELD_SHAPES = ("n_single", "n_multi", "n_empty", "n_null", "n_lone")


def _needs_raw_json(hit: Column) -> Column:
    first_values = (json.first_value(hit["fields"][name]) for name in TEXT_DEFAULTS)
    return F.exists(
        F.array(hit["_index"], hit["_id"], *first_values), json.is_rewritten
    )


def parse_exports(files: DataFrame) -> DataFrame:
    """Parse each file and add ``status``, ``hits``, ``hit_sources``, ``incomplete`` and ``started_at``.

    The status is ``invalid`` if the file is not a single JSON object, ``bad_hits`` if its hits are not
    an array, ``no_hits`` if it has none, and ``ok`` otherwise. If any hit has a value that must be read
    from raw JSON, ``hit_sources`` holds every hit's raw JSON to avoid reparsing the file per hit.
    """
    parsed = with_json_object(files, F.col("body"), EXPORT_SCHEMA, "export")
    response = F.col("export.response")
    with_hits = parsed.withColumn(
        "hits",
        pushdown_barrier(F.try_variant_get(response, "$.hits.hits", HITS_SCHEMA)),
    )
    raw_hits = json.raw_json_elements(
        json.raw_json_at(F.col("body"), "response", "hits", "hits")
    )
    with_hits = with_hits.withColumn(
        "hit_sources",
        pushdown_barrier(F.when(F.exists("hits", _needs_raw_json), raw_hits)),
    )
    status = (
        F.when(F.isnull("export"), "invalid")
        .when(F.size("hits") > 0, "ok")
        .when(
            F.isnull("hits") & json.text_at(response, "$.hits.hits").isNotNull(),
            "bad_hits",
        )
        .otherwise("no_hits")
    )
    is_incomplete = json.is_true(F.col("export.is_partial")) | json.is_true(
        json.value_at(response, "$.timed_out")
    )
    started_micros = F.try_multiply(
        json.as_integer(F.col("export.start_time_in_millis")), F.lit(1_000)
    )
    return with_hits.select(
        *files.columns,
        status.alias("status"),
        F.coalesce("hits", F.array()).alias("hits"),
        "hit_sources",
        is_incomplete.alias("incomplete"),
        F.timestamp_micros(started_micros).alias("started_at"),
    )


def _extract_raw_hit_json(position: Column, *path: str) -> Column:
    return json.raw_json_at(F.get("hit_sources", position), *path)


def _hit_key(hit: Column, position: Column) -> list[Column]:
    """Return a hit's ``index_name`` and ``doc_id`` columns, each null if missing."""
    return [
        json.original_text(hit[field], _extract_raw_hit_json(position, field)).alias(
            name
        )
        for field, name in (("_index", "index_name"), ("_id", "doc_id"))
    ]


def _transform_hits(extract: Callable[[Column, Column], list[Column]]) -> Column:
    """Map each hit to a struct of its 1-based number, its key and the columns from ``extract``, ready to explode."""
    return F.transform(
        "hits",
        lambda hit, position: F.struct(
            (position + 1).alias("hit_no"),
            *_hit_key(hit, position),
            *extract(hit, position),
        ),
    )


def explode_hits(exports: DataFrame) -> DataFrame:
    """Explode parsed exports into one row per hit with its ``version`` and ``fields``, without applying defaults."""
    hits = _transform_hits(
        lambda hit, _: [
            json.as_integer(hit["_version"]).alias("version"),
            hit["fields"].alias("fields"),
        ]
    )
    return exports.select("file_id", F.inline(hits))


def audit_exports(exports: DataFrame) -> DataFrame:
    """Add per-file counts of total hits, hits with a missing key and hits with a duplicate key."""
    all_keys = F.transform(
        "hits", lambda hit, position: F.array(*_hit_key(hit, position))
    )
    valid_keys = F.transform(
        F.filter(all_keys, lambda key: F.forall(key, F.isnotnull)),
        lambda key: F.to_json(key),
    )
    counts = {
        "n_hits": F.size("hits"),
        "n_unkeyed": F.size("hits") - F.size("keys"),
        "n_repeats": F.size("keys") - F.size(F.array_distinct("keys")),
    }
    return exports.withColumn("keys", valid_keys).withColumns(counts).drop("keys")


def flag_latest_versions(hits: DataFrame) -> DataFrame:
    """Count each hit's fields and flag the highest-version hit per document as ``newest``."""
    hits = materialize(
        hits.withColumn("n_fields", F.greatest(F.size("fields"), F.lit(0))).drop(
            "fields"
        )
    )
    latest_hits = (
        hits.dropna(subset=["index_name", "doc_id"])
        .groupBy("index_name", "doc_id")
        .agg(F.max(F.struct("version", "file_id", "hit_no")).alias("copy"))
        .select("copy.file_id", "copy.hit_no", F.lit(True).alias("newest"))
    )
    return hits.join(latest_hits, ["file_id", "hit_no"], "left").fillna(
        {"newest": False}
    )


def profile_fields(hits: DataFrame) -> DataFrame:
    """For each index and field, count the hits with each value shape and the hits missing the field."""
    fields = hits.select(
        F.coalesce("index_name", F.lit("unknown_index")).alias("index_name"),
        F.posexplode_outer("fields").alias("position", "field_name", "value"),
    )
    length = F.array_size(json.array_elements(F.col("value")))
    shape = (
        F.when(F.col("length") == 1, "n_single")
        .when(F.col("length") > 1, "n_multi")
        .when(F.col("length") == 0, "n_empty")
        .when(F.is_variant_null("value"), "n_null")
        .otherwise("n_lone")
    )
    # Count each hit once: at its first field, or at the null row from the outer explode if it has no fields.
    is_first_row = F.coalesce("position", F.lit(0)) == 0
    counts = materialize(
        fields.withColumn("length", length)
        .withColumn("shape", shape)
        .groupBy("index_name", "field_name")
        .agg(
            F.count_if(is_first_row).alias("n_started"),
            *(F.count_if(F.col("shape") == name).alias(name) for name in FIELD_SHAPES),
        )
    )
    hits_per_index = counts.groupBy("index_name").agg(
        F.sum("n_started").alias("n_hits")
    )
    n_absent = F.col("n_hits") - sum(map(F.col, FIELD_SHAPES))
    field_stats = skew_join(
        counts.where(F.isnotnull("field_name")), hits_per_index, "index_name"
    )
    return field_stats.select(
        "index_name", "field_name", *FIELD_SHAPES, n_absent.alias("n_absent")
    )


def _first_weight(weights: Column) -> Column:
    return F.coalesce(json.as_number(json.first_value(weights)), F.lit(0.0))


def _all_weights(weights: Column) -> Column:
    return F.coalesce(json.as_numbers(weights), F.lit([0.0]))


@dataclass(frozen=True)
class Converter:
    """Converts one type of export into documents for a bulk-load file."""

    text_fields: tuple[str, ...]
    """The fields whose first value is kept."""
    default_key: tuple[str, str] | None
    """Defaults for a missing index or id. If None, hits missing either are rejected."""
    read_weights: Callable[[Column], Column] | None = None
    """Extracts the output value from the ``topicDistribution`` field."""

    def _document(self, hit: Column, position: Column) -> list[Column]:
        values = []
        for name in self.text_fields:
            text = json.first_text(
                hit["fields"][name], _extract_raw_hit_json(position, "fields", name)
            )
            values.append(F.coalesce(text, F.lit(TEXT_DEFAULTS[name])).alias(name))
        if self.read_weights:
            values.append(
                self.read_weights(hit["fields"]["topicDistribution"]).alias(
                    "topicDistribution"
                )
            )
        return [F.struct(*values).alias("document")]

    def convert(self, exports: DataFrame) -> DataFrame:
        """Return one row per hit with its ``document``, and one per rejected file or hit with a ``reason``."""
        documents = F.inline_outer(_transform_hits(self._document))
        hits = exports.where("status <> 'no_hits'").select(
            "file_id", "status", documents
        )
        if self.default_key:
            hits = hits.fillna(dict(zip(("index_name", "doc_id"), self.default_key)))
        reason = "CASE WHEN status <> 'ok' THEN status WHEN index_name IS NULL OR doc_id IS NULL THEN 'no_key' END"
        return hits.withColumn("reason", F.expr(reason)).drop("status")


# The topics converter keeps the weight of topic 0, not the maximum weight. The mixed converter drops ratings.
CONVERTERS = {
    "ratings": Converter(
        ("title", "content", "fake_news_rating"), ("unknown_index", "unknown_id")
    ),
    "topics": Converter(("title", "content", "bigrams"), None, _first_weight),
    "mixed": Converter(
        ("title", "content", "bigrams"), ("unknown-index", "unknown-id"), _all_weights
    ),
}
