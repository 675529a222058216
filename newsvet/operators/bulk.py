"""Serialize and parse bulk-load files. Each record is an action line (index and id) followed by a document line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsvet.functions import json
from newsvet.functions.arrays import let, pushdown_barrier
from newsvet.operators.ordering import latest_by_key
from newsvet.operators.parsing import with_json_object

ACTION_SCHEMA = "index variant"
DOCUMENT_SCHEMA = "title string, content string, fake_news_rating string, bigrams string, topicDistribution variant"
TEXT_FIELDS = ("title", "content", "fake_news_rating", "bigrams")

_NOT_BLANK = r"[^ \t\r]"


def bulk_record(index_name: Column, doc_id: Column, document: Column) -> Column:
    """Serialize the action and document lines as one string so they are never split across files or partitions."""
    action = json.json_object(
        F.struct(index_name.alias("_index"), doc_id.alias("_id")).alias("index")
    )
    return F.concat_ws("\n", action, F.to_json(document, {"ignoreNullFields": "false"}))


def pair_lines(files: DataFrame) -> DataFrame:
    """Group the non-blank lines of each file's ``body`` into action/document pairs without a shuffle.

    ``pair_no`` is 1-based and ``line_no`` is the action's line number. A missing line misaligns the rest
    of its file. Pairs are not resynchronized, as that could assign a document to the wrong id.
    """
    numbered_lines = F.transform(
        F.split("body", "\n"),
        lambda line, idx: F.struct((idx + 1).alias("number"), line.alias("text")),
    )
    non_blank_lines = F.filter(
        numbered_lines, lambda line: line["text"].rlike(_NOT_BLANK)
    )

    def build_pairs(lines: Column) -> Column:
        return F.transform(
            F.filter(lines, lambda _, idx: idx.bitwiseAND(1) == 0),
            lambda action, pair_idx: F.struct(
                (pair_idx + 1).alias("pair_no"),
                action["number"].alias("line_no"),
                action["text"].alias("action_line"),
                F.get(lines, 2 * pair_idx + 1)["text"].alias("document_line"),
            ),
        )

    return files.select("file_id", F.inline(let(non_blank_lines, build_pairs)))


def pair_split_lines(lines: DataFrame) -> DataFrame:
    """Pair lines like ``pair_lines``, for files read in splits because they are too large for one task.

    ``lines`` has ``file_id``, ``split`` (position in the file), ``row`` (position in the split)
    and ``text``. Each split is paired independently, using one row of metadata about the other splits.
    """
    lines = lines.withColumn(
        "text", F.when(F.col("text").rlike(_NOT_BLANK), F.col("text"))
    )
    split_stats = lines.groupBy("file_id", "split").agg(
        F.count("*").alias("n_lines"),
        F.count("text").alias("n_filled"),
        F.min_by("text", F.when(F.isnotnull("text"), F.col("row"))).alias("opening"),
    )
    file_window = Window.partitionBy("file_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_window = file_window.orderBy("split")
    following_window = file_window.orderBy(F.desc("split"))
    split_boundaries = split_stats.select(
        "file_id",
        "split",
        F.coalesce(F.sum("n_lines").over(preceding_window), F.lit(0)).alias(
            "lines_before"
        ),
        F.coalesce(F.sum("n_filled").over(preceding_window), F.lit(0)).alias(
            "filled_before"
        ),
        F.last("opening", ignorenulls=True)
        .over(following_window)
        .alias("next_opening"),
    )
    split_window = Window.partitionBy("file_id", "split").orderBy("row")
    numbered_lines = lines.join(split_boundaries, ["file_id", "split"]).select(
        "file_id",
        (F.col("filled_before") + F.count("text").over(split_window)).alias("place"),
        (F.col("lines_before") + F.row_number().over(split_window)).alias("line_no"),
        F.col("text").alias("action_line"),
        F.coalesce(
            F.expr("lead(text) IGNORE NULLS").over(split_window), "next_opening"
        ).alias("document_line"),
    )
    actions = numbered_lines.where("action_line IS NOT NULL AND place & 1 = 1")
    return actions.selectExpr(
        "file_id",
        "(place + 1) div 2 AS pair_no",
        "line_no",
        "action_line",
        "document_line",
    )


def parse_pairs(pairs: DataFrame) -> DataFrame:
    """Parse each pair into a key and document. Invalid pairs keep their raw lines and get a rejection ``reason``."""
    parsed = with_json_object(pairs, F.col("action_line"), ACTION_SCHEMA, "action")
    parsed = with_json_object(
        parsed, F.col("document_line"), DOCUMENT_SCHEMA, "document"
    )
    parsed = parsed.withColumn(
        "key", pushdown_barrier(json.object_members(F.col("action.index")))
    )
    index_name = json.as_string(F.col("key")["_index"])
    doc_id = json.as_string(F.col("key")["_id"])
    reason = (
        F.when(F.isnull("document_line"), "no_document")
        .when(F.isnull("key"), "bad_action")
        .when(F.isnull("index_name") | F.isnull("doc_id"), "no_key")
        .when(F.isnull("document"), "bad_document")
    )
    validated = parsed.withColumns(
        {"index_name": index_name, "doc_id": doc_id}
    ).withColumn("reason", reason)
    return validated.select(
        "file_id",
        "pair_no",
        "line_no",
        "reason",
        *(
            F.when(F.isnotnull("reason"), F.col(name)).alias(name)
            for name in ("action_line", "document_line")
        ),
        "index_name",
        "doc_id",
        *(f"document.{name}" for name in TEXT_FIELDS),
        json.as_numbers(F.col("document.topicDistribution")).alias(
            "topic_distribution"
        ),
    )


def rejected_pairs(pairs: DataFrame) -> DataFrame:
    """Return the invalid pairs with their position, rejection reason and raw lines."""
    rejected = pairs.where(F.isnotnull("reason"))
    return rejected.select(
        "file_id", "pair_no", "line_no", "reason", "action_line", "document_line"
    )


def load_documents(pairs: DataFrame) -> DataFrame:
    """Return the latest valid document per index and id, with its write count as ``version``."""
    valid_pairs = pairs.where(F.isnull("reason"))
    writes = valid_pairs.select(
        "index_name", "doc_id", "file_id", "pair_no", *TEXT_FIELDS, "topic_distribution"
    )
    return latest_by_key(
        writes, ["index_name", "doc_id"], ["file_id", "pair_no"], version=F.count("*")
    )
