"""Tests that every job with reference SQL matches it on standard, edge-case, sparse and empty datasets.

Automatic broadcast joins are disabled for the edge-case dataset to exercise the join plans used for large tables.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from playmart.jobs import JOBS
from playmart.streaming.sql import STREAMED_PLAYS_WITHOUT_IDS, STREAMED_STAR_WITHOUT_IDS
from tests.awkward import write_edge_case_dataset, write_sparse_dataset
from tests.support import (
    assert_matches_sql,
    settings,
    statement_for,
    values,
    write_dataset,
)

DATASET_BUILDERS = {
    "awkward": lambda folder: write_edge_case_dataset(folder, seed=1),
    "sparse": lambda folder: write_sparse_dataset(folder, seed=3),
    "empty": write_dataset,
}


@pytest.fixture(scope="module", params=["ordinary", *DATASET_BUILDERS])
def dataset(request, spark, data_root, tmp_path_factory):
    builder = DATASET_BUILDERS.get(request.param)
    with settings(
        spark,
        (
            {"spark.sql.autoBroadcastJoinThreshold": "-1"}
            if request.param == "awkward"
            else {}
        ),
    ):
        yield (
            builder(tmp_path_factory.mktemp(request.param))
            if builder
            else str(data_root / "sf0.01")
        )


@pytest.fixture(scope="module")
def comparisons(request, spark, dataset):
    """Yield a comparison future per selected job. They run concurrently, as one small job leaves most cores idle."""

    def compare_with_sql(name: str) -> None:
        assert_matches_sql(JOBS[name](spark, dataset), dataset, statement_for(name))

    selected_jobs = [
        test.callspec.params["name"]
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(compare_with_sql, name)
        for name in dict.fromkeys(selected_jobs)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list(filter(statement_for, JOBS)))
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()


def test_streamed_fact_matches_reference_sql_with_sequential_ids(spark, dataset):
    fact_df = JOBS["stream_songplays"](spark, dataset)
    assert_matches_sql(fact_df.drop("songplay_id"), dataset, STREAMED_PLAYS_WITHOUT_IDS)
    assert values(fact_df, "songplay_id") == list(range(1, fact_df.count() + 1))


def test_streamed_star_schema_matches_reference_sql_with_sequential_ids(spark, dataset):
    plays_df = JOBS["stream_warehouse_load"](spark, dataset)
    assert_matches_sql(plays_df.drop("songplay_id"), dataset, STREAMED_STAR_WITHOUT_IDS)
    assert values(plays_df, "songplay_id") == list(range(1, plays_df.count() + 1))
