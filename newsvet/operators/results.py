"""Results from external fact-checkers: JSON objects with an open schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsvet.functions.json import drop_members
from newsvet.operators.ordering import forward_fill
from newsvet.operators.parsing import with_json_object

RESULT_SCHEMA = "title string, content string, fake_news_rating string"

# Top-level metadata fields added by the transport layer; they are not part of the result.
TRANSPORT_FIELDS = ("@version", "host")


def decode_results(
    messages: DataFrame, excluded_fields: Sequence[str] = TRANSPORT_FIELDS
) -> DataFrame:
    """Add the ``RESULT_SCHEMA`` fields and ``doc``, the full JSON object without ``excluded_fields``.

    ``doc`` is null for messages that are not a single JSON object.
    """
    payload = F.col("value").cast("string")
    return with_json_object(messages, payload, RESULT_SCHEMA, "result").select(
        *messages.columns,
        "result.title",
        "result.content",
        "result.fake_news_rating",
        F.when(F.isnotnull("result"), drop_members(payload, excluded_fields)).alias(
            "doc"
        ),
    )


def match_first_results(events: DataFrame, max_wait_micros: int) -> DataFrame:
    """Match each request to the first result with the same title within ``max_wait_micros``.

    ``events`` holds requests and results as ``title``, ``at`` (microseconds), ``is_request`` and
    ``seq``. Each headline's events are scanned once in reverse order, which avoids a range join
    between requests and results. Unmatched requests are dropped.
    """
    timeline = events.withColumns(
        {
            "rewound_at": F.bitwise_not("at"),
            "rewound_seq": F.bitwise_not("seq"),
            "result": F.when(~F.col("is_request"), F.struct("at", "seq")),
        }
    )
    with_next_result = forward_fill(
        timeline, "title", ["rewound_at", "is_request", "rewound_seq"], "result", "next"
    )
    wait_times = with_next_result.where("is_request").select(
        "seq",
        F.col("next.seq").alias("result_seq"),
        (F.col("next.at") - F.col("at")).alias("wait_micros"),
    )
    return wait_times.where(F.col("wait_micros") <= max_wait_micros)
