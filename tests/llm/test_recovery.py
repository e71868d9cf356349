"""Tests that operators return the same results after repeated shuffle output loss, as caused by executor failures."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest

from barflow.llm import html_extraction, linking, queries, repeats
from tests.helpers import NO_COALESCE_CONF, rows, settings

# Size limits low enough that the sample is partitioned like a large corpus.
SMALL_PARTITION_CONF = {
    linking.TILE_LOAD.key: 4,
    repeats.BUCKET_SUFFIXES.key: 500,
    html_extraction.SHARD_PAGES.key: 8,
}


@contextmanager
def losing_shuffles(spark):
    """Simulate executor loss by unregistering all shuffle output as jobs start; assert on exit that a stage retried."""
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark._jsc.sc().env().mapOutputTracker()
    stop_event, affected_job_ids = Event(), set()

    def inject_shuffle_loss():
        while not stop_event.wait(0.002):
            active_job_ids = set(status_tracker.getActiveJobsIds())
            if active_job_ids and active_job_ids.isdisjoint(affected_job_ids):
                affected_job_ids.update(active_job_ids)
                map_output_tracker.removeOutputsOnExecutor(
                    spark.conf.get("spark.executor.id")
                )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield
        finally:
            stop_event.set()
    future.result()
    jobs = filter(None, map(status_tracker.getJobInfo, affected_job_ids))
    stages = filter(
        None,
        (
            status_tracker.getStageInfo(stage_id)
            for job in jobs
            for stage_id in job.stageIds
        ),
    )
    assert any(stage.currentAttemptId > 0 for stage in stages)


@pytest.mark.parametrize(
    "name",
    [
        "near_duplicate_groups",
        "removed_repeats",
        "packed_pieces",
        "source_mix",
        "page_texts",
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, data_dir, as_if_huge, name
):
    query = getattr(queries, name)
    with settings(spark, {**NO_COALESCE_CONF, **SMALL_PARTITION_CONF}):
        expected = rows(query(spark, data_dir))
        with losing_shuffles(spark):
            assert rows(query(spark, data_dir)) == expected
