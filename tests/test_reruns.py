"""Tests that streaming and ingestion jobs are idempotent, since schedulers may retry them."""

import threading
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from rollbook.catalog import QUERIES
from rollbook.plans.recovery import InjectedFailure
from rollbook.storage.warehouse import Warehouse
from rollbook.streaming.runner import StreamJob

STREAM_QUERIES = [name for name in QUERIES if name.startswith("stream_")]
INGEST_QUERIES = [name for name in QUERIES if name.startswith("ingest_")]
AUDIT_TIMESTAMP_COLUMNS = {
    "_created_at",
    "_erased_at",
    "_loaded_at",
    "_processed_at",
    "_undone_at",
    "_updated_at",
}


def collect_all_tables(spark, warehouse_dir):
    """Collect all tables' rows, including audit and quarantine tables, without audit timestamps."""
    return Counter(
        (
            name,
            repr(
                [
                    item
                    for item in sorted(row.items())
                    if item[0] not in AUDIT_TIMESTAMP_COLUMNS
                ]
            ),
        )
        for name, parts in Warehouse(spark, warehouse_dir).snapshot().tables.items()
        for part in parts
        for path in (warehouse_dir / part).glob("*.parquet")
        for row in pq.ParquetFile(path).read().to_pylist()
    )


@pytest.fixture(scope="module")
def outcomes(spark, awkward_data, tmp_path_factory, request):
    """Run the selected jobs concurrently and yield a future for each, keyed by job name.

    Each future returns the table contents after a baseline run and after each rerun.
    """
    original_catch_up = StreamJob.catch_up
    thread_state = threading.local()

    def catch_up_with_fault_injection(job):
        original_catch_up(job)
        if vars(thread_state).pop("stops", False):
            raise InjectedFailure("after the first delivery")

    def run_job(name, warehouse_dir, **options):
        QUERIES[name](spark, awkward_data, str(warehouse_dir), **options)
        return collect_all_tables(spark, warehouse_dir)

    def run_baseline_and_reruns(name, base_dir):
        if name in INGEST_QUERIES:
            return run_job(name, base_dir), run_job(name, base_dir)
        baseline = run_job(name, base_dir / "plain", batches=2)
        thread_state.stops = True
        with pytest.raises(InjectedFailure):
            run_job(name, base_dir / "stopped", batches=2)
        return baseline, *(
            run_job(name, base_dir / "stopped", batches=2) for _ in range(2)
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    with pytest.MonkeyPatch.context() as monkeypatch, ThreadPoolExecutor(
        max_workers=7
    ) as pool:
        monkeypatch.setattr(StreamJob, "catch_up", catch_up_with_fault_injection)
        yield {
            name: pool.submit(
                run_baseline_and_reruns, name, tmp_path_factory.mktemp(name)
            )
            for name in (item.callspec.params["name"] for item in selected_tests)
        }


@pytest.mark.parametrize("name", STREAM_QUERIES)
def test_stream_is_idempotent_after_restart_and_rerun(outcomes, name):
    baseline, resumed, rerun = outcomes[name].result()
    assert baseline
    assert resumed == baseline
    assert rerun == baseline


@pytest.mark.parametrize("name", INGEST_QUERIES)
def test_ingestion_is_idempotent(outcomes, name):
    first, second = outcomes[name].result()
    assert first
    assert second == first
