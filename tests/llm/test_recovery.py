"""Tests that operators return the same rows when Spark recomputes lost shuffle map output."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event, Thread

import pytest

from ledger_lake.llm import queries


@contextmanager
def losing_map_output(spark) -> Iterator[set[int]]:
    """Repeatedly simulate losing the worker that holds the map output, at most once per job.

    Yields the ids of the shuffles that have lost output so far.
    """
    sc = spark.sparkContext._jsc.sc()
    tracker = sc.env().mapOutputTracker()
    host = sc.env().blockManager().blockManagerId().host()
    get_active_job_ids = spark.sparkContext.statusTracker().getActiveJobsIds

    def get_shuffle_ids() -> set[int]:
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    def inject_worker_loss() -> None:
        affected_jobs = set()
        while not stop_event.wait(0.02):
            written_shuffles = set(
                filter(
                    tracker.getNumAvailableOutputs,
                    get_shuffle_ids() - existing_shuffles - lost_shuffles,
                )
            )
            if written_shuffles and affected_jobs.isdisjoint(get_active_job_ids()):
                sc.dagScheduler().workerRemoved("worker", host, "made-up outage")
                affected_jobs = set(get_active_job_ids())
                lost_shuffles.update(written_shuffles)

    existing_shuffles = get_shuffle_ids()
    lost_shuffles = set()
    stop_event = Event()
    injector_thread = Thread(target=inject_worker_loss)
    injector_thread.start()
    try:
        yield lost_shuffles
    finally:
        stop_event.set()
        injector_thread.join()


def count_rounded_rows(df) -> Counter:
    return Counter(
        tuple(round(value, 6) if isinstance(value, float) else value for value in row)
        for row in df.collect()
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.token_round_trip,
        queries.language_model_scores,
        queries.repeated_passages,
        queries.shingle_duplicates,
    ],
)
def test_results_are_unchanged_after_map_output_loss(spark, data_root, query):
    data_dir = str(data_root / "sf0.001")
    expected = count_rounded_rows(query(spark, data_dir))
    with losing_map_output(spark) as lost_shuffles:
        assert count_rounded_rows(query(spark, data_dir)) == expected
    assert lost_shuffles
