"""Job-level tests covering empty inputs, extreme timestamps and query plans."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import market
from tickloom import scratch
from tickloom.catalog import JOBS

STREAMED_TABLES = ("feed_messages", "socket_frames", "bar_messages", "news_responses")

# Streaming jobs that accept arbitrarily late messages.
UNWATERMARKED_STREAMS = [
    "feed_bridge_publish",
    "stream_live_bar_view",
    "stream_latest_quotes",
    "stream_tick_ratio",
    "stream_feed_sessions",
    "stream_feed_health",
    "stream_headline_panel",
    "stream_article_upsert",
]
# Streaming jobs with a five-minute watermark for late ticks.
WATERMARKED_STREAMS = [
    "market_app_run",
    "socket_to_dashboard",
    "stream_bar_store",
    "stream_bar_push",
    "stream_closed_bars",
    "stream_pair_ratio",
    "stream_trade_volume",
    "stream_move_alerts",
]
REPLAYED_STREAMS = ["stream_bar_revisions", "stream_late_tick_quarantine"]
# Streaming jobs whose result depends on when they were first started.
ANCHORED_STREAMS = ["live_start_backfill", "stream_clocked_ratio_polls"]
STREAMS = [
    *UNWATERMARKED_STREAMS,
    *WATERMARKED_STREAMS,
    *REPLAYED_STREAMS,
    *ANCHORED_STREAMS,
]


@pytest.fixture(scope="module")
def outcomes() -> dict:
    return {}


@pytest.fixture
def side_by_side(request, outcomes):
    """Return a function that runs a check for the current test's job.

    Small jobs spend most of their time waiting, so a test's first case runs all its selected cases concurrently.
    """
    test_name = request.node.originalname

    def run(name: str, check) -> None:
        if test_name not in outcomes:
            job_names = [
                item.callspec.params["job"]
                for item in request.session.items
                if item.originalname == test_name
            ]
            with ThreadPoolExecutor(6) as pool:
                outcomes[test_name] = {
                    job_name: pool.submit(scratch.scope()(check), job_name)
                    for job_name in job_names
                }
        outcomes[test_name][name].result()

    return run


def check_plan(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin|EvalPython", plan)
    return df


@pytest.mark.parametrize("job", JOBS)
def test_returns_no_rows_for_empty_tables(spark, empty_dir, side_by_side, job):
    def check(name: str) -> None:
        assert JOBS[name](spark, empty_dir).collect() == []

    side_by_side(job, check)


# Expected row count per job when each leg has five ticks, all in different minutes.
ROWS_AT_EXTREME_DATES = {
    "stream_tick_ratio": 5,
    "market_app_run": 16,
    "socket_to_dashboard": 8,
}


@pytest.mark.parametrize("job", ROWS_AT_EXTREME_DATES)
def test_completes_and_resumes_with_extreme_timestamps(
    spark, tmp_path, side_by_side, job
):
    times = [
        "0001-01-01T00:00:00Z",
        "2024-03-10T00:00:00Z",
        "9999-12-31T23:59:59Z",
        "9999-12-31T23:59:59-05:00",
    ]

    def check(name: str) -> None:
        data_dir = market.write_tables(
            tmp_path / name, market.make_tables_with_times(times)
        )
        JOBS[name](spark, data_dir, f"{data_dir}/out")
        next_batch = market.make_tables_with_times(
            ["9999-12-31T23:59:59-06:00"], first_id=100
        )
        market.write_tables(tmp_path / name, next_batch | {"product_pairs": []})
        assert (
            JOBS[name](spark, data_dir, f"{data_dir}/out").count()
            == ROWS_AT_EXTREME_DATES[name]
        )

    side_by_side(job, check)


@pytest.mark.parametrize("job", ["ratio_chart_view"])
def test_selects_latest_rows_before_shuffle(spark, sample_dir, job):
    plan = JOBS[job](spark, sample_dir)._jdf.queryExecution().executedPlan().toString()
    scan_stages = [
        stage
        for stage in plan.split("Exchange")
        if re.search(r"FileScan.*batch_id", stage)
    ]
    assert scan_stages and all("WindowGroupLimit" in stage for stage in scan_stages)
