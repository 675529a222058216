"""Tests that queries return correct results under repeated, simulated executor loss."""

import threading
from contextlib import contextmanager

from newsvet.parallel import run_concurrently
from newsvet.plans import (
    ratings,
    ratings_sql,
    requests,
    requests_sql,
    search,
    search_sql,
    topics,
    topics_sql,
)
from tests.support import assert_same_rows, run_sql

STATEMENTS = {
    search.content_lineage: search_sql.CONTENT_LINEAGE,
    ratings.rating_as_of_request: ratings_sql.RATING_AS_OF_REQUEST,
    requests.headline_families: requests_sql.HEADLINE_FAMILIES,
    topics.request_fan_out: topics_sql.STORES_BY_TITLE,
}


@contextmanager
def losing_executors(spark):
    """Repeatedly drop all shuffle output and cached RDDs, backing off so that jobs can finish."""
    spark_env = spark._jsc.sc().env()
    stop_event = threading.Event()
    injected_failures = []

    def simulate_executor_loss():
        while not stop_event.wait(0.5 + 0.05 * len(injected_failures)):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in spark._jsc.getPersistentRDDs():
                spark_env.blockManager().removeRdd(rdd_id)
            injected_failures.append(True)

    fault_injector = threading.Thread(target=simulate_executor_loss)
    fault_injector.start()
    try:
        yield injected_failures
    finally:
        stop_event.set()
        fault_injector.join()


def test_queries_recover_from_executor_loss(spark, sample_dir):
    with losing_executors(spark) as injected_failures:
        results = run_concurrently(
            *(
                lambda query=query: query(spark, sample_dir).toArrow()
                for query in STATEMENTS
            )
        )
    assert injected_failures
    for result, statement in zip(results, STATEMENTS.values()):
        assert_same_rows(result, run_sql(sample_dir, statement))
