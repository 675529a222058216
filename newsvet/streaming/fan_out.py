"""Run the service's jobs concurrently: ratings and topics on one request stream, plus the result relay."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql.streaming import StreamingQuery

from newsvet.operators.factchecks import FactCheckSource
from newsvet.operators.text import TextPreparation
from newsvet.sources.batch_table import BatchTable
from newsvet.sources.channels import Position, Source
from newsvet.sources.stores import RatingsStore
from newsvet.streaming.intake import start_relay_job
from newsvet.streaming.rating import start_rating_job
from newsvet.streaming.runner import StreamOptions
from newsvet.streaming.topics import start_topic_job


@dataclass(frozen=True)
class FanOut:
    """Independent streaming queries, each with its own filter and directory under ``options.progress``."""

    requests: Source
    checker: FactCheckSource
    text: TextPreparation
    ratings: RatingsStore
    topics: BatchTable
    rejects_path: str
    options: StreamOptions
    results: Source | None = None
    """If set, the ``relay`` job runs alongside ``ratings`` and ``topics``."""
    starts: Mapping[str, Position] = field(default_factory=dict)
    """Per-job overrides of ``options.start``, used only on a job's first run."""

    def start(self, jobs: Collection[str] | None = None) -> dict[str, StreamingQuery]:
        """Start or resume the named jobs (all by default), independently of the others."""
        launchers = {
            "ratings": lambda opts: start_rating_job(
                self.requests, self.checker, self.ratings, self.rejects_path, opts
            ),
            "topics": lambda opts: start_topic_job(
                self.requests, self.text, self.topics, opts
            ),
        }
        if self.results:
            launchers["relay"] = lambda opts: start_relay_job(
                self.results, self.ratings, self.rejects_path, opts
            )
        return {job: launchers[job](self._options_of(job)) for job in jobs or launchers}

    def _options_of(self, job: str) -> StreamOptions:
        start = self.starts.get(job, self.options.start)
        return replace(
            self.options, progress=f"{self.options.progress}/{job}", start=start
        )
