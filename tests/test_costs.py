"""Tests for Spark read and shuffle volume in jobs whose cost must scale with the request, not the table size."""

import random
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from almoner import open_database, read_requests
from almoner.changes.differences import diff_table
from almoner.changes.entries import run_add_donations
from almoner.changes.loading import run_load_database
from almoner.changes.replay.stages import replay_requests
from almoner.changes.replay.timeline import Timeline
from almoner.learning.recommendations import run_recommend_campaigns
from almoner.model.tables import TABLES
from almoner.operators.skew import HOT_KEY_ROWS
from almoner.plans.campaigns.network import run_similar_campaigns
from almoner.plans.finance.balances import run_campaign_daily_ledger
from almoner.plans.finance.giving import run_giving_cube
from almoner.plans.views import register_report_views
from almoner.plans.volunteers.schedules import run_available_volunteers
from almoner.sources.sizes import TASK_BYTES
from almoner.sources.warehouse import Update, Warehouse
from almoner.streaming import alerts, intake
from tests.support import (
    LARGE_SCALE_CONF,
    EXPORTED_TABLES,
    add_file,
    request_log,
    settings,
    statuses,
    sorted_tuples,
)

LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "16k"}


@contextmanager
def measured(spark):
    """Collect Spark metrics for the block: the number of ``jobs`` run and of rows ``read`` and ``shuffled``.

    ``widest`` is the maximum task count of any shuffle-read stage; ``shuffled_bytes`` is the total shuffle write size.
    """
    sc, metrics = spark.sparkContext, Counter()

    def run_marker_job() -> int:
        group_id = uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", group_id)
        spark.range(1).collect()
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return sc.statusTracker().getJobIdsForGroup(group_id)[0]

    start_job_id = run_marker_job()
    yield metrics
    jobs = [
        sc.statusTracker().getJobInfo(job_id)
        for job_id in range(start_job_id + 1, run_marker_job())
    ]
    store = sc._jsc.sc().statusStore()
    evicted_stages = set()
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        try:
            stage_data = store.lastStageAttempt(stage_id)
        except Py4JJavaError:
            evicted_stages.add(stage_id)
            continue
        metrics.update(
            read=stage_data.inputRecords(), shuffled=stage_data.shuffleWriteRecords()
        )
        metrics.update(shuffled_bytes=stage_data.shuffleWriteBytes())
        if stage_data.shuffleReadRecords():
            metrics["widest"] = max(metrics["widest"], stage_data.numTasks())
    # In a long session, the status store evicts skipped stages first. They did no work, so only they may be missing.
    assert all(
        len(evicted_stages & set(job.stageIds))
        <= store.job(job.jobId).numSkippedStages()
        for job in jobs
    )
    metrics["jobs"] = len(jobs)


def test_registering_views_triggers_no_spark_jobs(spark, small_sample):
    with settings(spark, LARGE_SCALE_CONF), measured(spark) as metrics:
        register_report_views(open_database(spark, small_sample))
    assert metrics["jobs"] == 0 and spark.table("Q11").count() > 0


def test_load_reads_at_most_three_times_its_input(spark, sample, output):
    row_count = sum(
        pq.read_metadata(Path(sample, f"{name}.parquet")).num_rows
        for name in EXPORTED_TABLES
        if name != "requests"
    )
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF), measured(spark) as metrics:
        run_load_database(spark, sample, output)
    assert metrics["read"] <= 3 * row_count


def test_donors_shared_by_all_campaigns_do_not_cause_quadratic_shuffle(spark, export):
    def count_shuffled_rows(num_campaigns: int) -> int:
        gifts = [
            (c, donor)
            for c in range(num_campaigns)
            for donor in (-1, -2, -3, -4, *range(6 * c, 6 * c + 7))
        ]
        folder = export(
            campaigns=[(c,) for c in range(num_campaigns)],
            funds=[(n, *gift) for n, gift in enumerate(gifts)],
        )
        with settings(spark, LOW_BROADCAST_THRESHOLD_CONF), measured(spark) as metrics:
            assert sorted_tuples(run_similar_campaigns(spark, folder)) == []
        return metrics["shuffled"]

    assert count_shuffled_rows(1000) < 100_000 and count_shuffled_rows(2000) < 200_000


def test_event_volunteer_cross_product_is_not_shuffled(spark, export):
    volunteer_ids = range(600)
    link_tables = {
        "holds": [(1, event) for event in range(500)],
        "participates_in": [(1, n) for n in volunteer_ids],
    }
    folder = export(
        volunteers=[(n,) for n in volunteer_ids],
        scheduled_for=[(n, n) for n in volunteer_ids],
        **link_tables,
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), measured(
        spark
    ) as metrics:
        assert run_available_volunteers(spark, folder).count() == 500 * 599
    assert metrics["shuffled"] < 15_000


@pytest.mark.parametrize(
    "job", [alerts.run_stream_giving_bursts, alerts.run_stream_cost_covered_alerts]
)
def test_incremental_deposit_avoids_full_history_scan(spark, export, output, job):
    folder = export(
        campaigns=[(7, 5)], funds=[(n, n, n, 5, "2025-01-01") for n in range(60_000)]
    )
    job(spark, folder, output)
    add_file(folder, "funds", [(-1, 7, 7, 5, "2025-01-02")])
    with measured(spark) as metrics:
        job(spark, folder, output)
    assert metrics["read"] < 10_000


def test_initial_deposit_batch_is_sessionized_without_intermediate_copies(
    spark, export
):
    num_deposits = 20_000
    folder = export(
        funds=[
            (n, None, n // 4, 5, f"2025-01-{1 + 3 * (n % 4):02}")
            for n in range(num_deposits)
        ]
    )
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF), measured(spark) as metrics:
        assert sorted_tuples(alerts.run_stream_giving_bursts(spark, folder)) == []
    # Hot key detection and sessionization each scan the deposits; burst detection reads stored sessions at most once.
    assert (
        metrics["read"] <= 3 * num_deposits and metrics["shuffled"] < 2.1 * num_deposits
    )


def test_incremental_setup_step_avoids_full_history_scan(spark, export, output):
    *create_requests, step = request_log(
        *[("create_campaign", {})] * 40_000, ("setup_event", {"parent_request_id": 7})
    )
    folder = export(requests=create_requests)
    intake.run_stream_setup_steps(spark, folder, output)
    add_file(folder, "requests", [step])
    with measured(spark) as metrics:
        intake.run_stream_setup_steps(spark, folder, output)
    assert metrics["read"] < 10_000


def test_add_donations_rescans_for_max_id_only_after_another_job_changes_deposits(
    spark, export, output
):
    first, second, third = request_log(*[("add_donation", {"amount": "5"})] * 3)
    run_add_donations(
        spark, export(funds=[(n,) for n in range(1, 20_001)], requests=[first]), output
    )
    with measured(spark) as metrics:
        run_add_donations(spark, export(requests=[second]), output)
    assert metrics["read"] < 100

    Warehouse(spark, output).publish(
        Update(append={"funds": open_database(spark, export(funds=[(50_000,)])).funds})
    )
    outcomes_df = run_add_donations(spark, export(requests=[third]), output)
    assert sorted_tuples(outcomes_df, "request_id", "deposit_id") == [
        (1, 20_001),
        (2, 20_002),
        (3, 50_001),
    ]


def test_table_diff_shuffles_few_unchanged_rows(spark, database):
    donors = [(n, f"Donor {n}") for n in range(-100, 20_000)]
    old_df = database(donors=[*donors, (30_000, "Ann"), (30_001, "Bob")]).donors
    new_df = database(
        donors=[*donors[1:], (30_000, "Bob"), (30_001, "Ann"), (2**40, "New")]
    ).donors
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF), measured(spark) as metrics:
        changes = {
            row.record_key[0]: row.change
            for row in diff_table(TABLES["donors"], old_df, new_df).collect()
        }
    assert changes == {
        "-100": "deleted",
        "30000": "updated",
        "30001": "updated",
        str(2**40): "inserted",
    }
    assert metrics["shuffled"] < 2000


def test_daily_ledger_shuffle_bytes_per_row_are_bounded(spark, export):
    rng = random.Random(0)
    campaign_days = [
        (campaign, f"2025-01-{day:02}")
        for campaign in range(1000)
        for day in range(1, 31)
    ]
    rng.shuffle(campaign_days)
    funds = [
        (n, campaign, None, rng.randint(1, 50_000) / 100, day)
        for n, (campaign, day) in enumerate(campaign_days)
    ]
    folder = export(campaigns=[(n,) for n in range(1000)], funds=funds)
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF), measured(spark) as metrics:
        assert len(sorted_tuples(run_campaign_daily_ledger(spark, folder))) == len(
            campaign_days
        )
    assert metrics["shuffled_bytes"] < 35 * len(campaign_days)


def test_replay_avoids_shuffling_stored_deposits_and_resolves_simple_requests_once(
    spark, export
):
    volunteer_ids = range(1, 41)
    simple_requests = [
        *[("add_donation", {"campaign_id": 1, "amount": "5"})] * 20,
        *(("save_volunteer", {"volunteer_id": n}) for n in volunteer_ids),
        *(
            ("enroll_volunteer", {"volunteer_id": n, "campaign_id": 1})
            for n in volunteer_ids[30:]
        ),
        *(
            ("schedule_volunteer", {"volunteer_id": n, "event_id": 1})
            for n in volunteer_ids[:20]
        ),
    ]
    edge_cases = [
        ("renumber_campaign", {"campaign_id": 1, "new_campaign_id": 9}, "blocked"),
        ("delete_campaign", {"campaign_id": 0}, "deleted"),
        ("enroll_volunteer", {"volunteer_id": 5, "campaign_id": 1}, "duplicate"),
        ("schedule_volunteer", {"volunteer_id": 1, "event_id": 1}, "duplicate"),
        ("schedule_volunteer", {"volunteer_id": 25, "event_id": 1}, "duplicate"),
        ("schedule_volunteer", {"volunteer_id": 2, "event_id": 2}, "accepted"),
        ("schedule_volunteer", {"volunteer_id": 3, "event_id": 2}, "nobody_available"),
    ]
    folder = export(
        campaigns=[(0,), (1,), (2,)],
        org_events=[(1,), (2,)],
        volunteers=[(n,) for n in volunteer_ids],
        funds=[(n, n % 2) for n in range(60_000)],
        holds=[(1, 1), (2, 2)],
        participates_in=[(2, 1), (2, 2), *((1, n) for n in volunteer_ids[:30])],
        scheduled_for=[(25, 1), (1, 2)],
        requests=request_log(
            *simple_requests, *((kind, fields) for kind, fields, _ in edge_cases)
        ),
    )
    original_resolve = Timeline.resolve
    request_counts = []

    def resolve_spy(timeline, requests, mentioned):
        request_counts.append(requests.count())
        return original_resolve(timeline, requests, mentioned)

    large_deposits_conf = {"spark.sql.autoBroadcastJoinThreshold": "128k"}
    with settings(spark, large_deposits_conf), patch.object(
        Timeline, "resolve", resolve_spy
    ):
        change = replay_requests(
            open_database(spark, folder), read_requests(spark, folder)
        )
        with measured(spark) as metrics:
            assert len(change.update.replace["funds"].collect()) == 30_000
    assert statuses(change.outcomes) == [
        *(
            "updated" if kind == "save_volunteer" else "accepted"
            for kind, _ in simple_requests
        ),
        *(status for _, _, status in edge_cases),
    ]
    assert metrics["shuffled"] < 1000 and max(request_counts) < 10


def assert_tasks_scale_with_deposits(spark, export, job):
    """Assert that task count grows with deposit count despite few shuffle partitions, without changing the results."""

    def measure_parallelism(num_deposits: int) -> tuple[str, list, int]:
        funds = [
            (
                n,
                n % 17,
                n // 5 if n % 5 else 0,
                n % 90,
                f"2024-03-0{1 + n % 3}",
                "Card" if n % 2 else " card",
            )
            for n in range(num_deposits)
        ]
        campaigns = [
            {"campaign_id": n, "start_date": "2024-01-01", "end_date": "2026-01-01"}
            for n in range(17)
        ]
        folder = export(
            funds=funds,
            campaigns=campaigns,
            donors=[(n,) for n in range(num_deposits // 5)],
        )
        small_tasks_conf = {
            TASK_BYTES: "16384",
            HOT_KEY_ROWS: "100",
            "spark.sql.shuffle.partitions": "3",
        }
        with settings(spark, LOW_BROADCAST_THRESHOLD_CONF | small_tasks_conf), measured(
            spark
        ) as metrics:
            rows = sorted_tuples(job(spark, folder))
        return folder, rows, metrics["widest"]

    (folder, rows, base_tasks), (_, _, scaled_tasks) = measure_parallelism(
        5000
    ), measure_parallelism(20_000)
    assert rows and rows == sorted_tuples(job(spark, folder))
    assert scaled_tasks >= 2 * base_tasks and scaled_tasks > 6


def test_giving_cube_parallelism_scales_with_deposits(spark, export):
    assert_tasks_scale_with_deposits(spark, export, run_giving_cube)


def test_giving_bursts_parallelism_scales_with_deposits(spark, export):
    assert_tasks_scale_with_deposits(spark, export, alerts.run_stream_giving_bursts)


def test_recommendations_parallelism_scales_with_deposits(spark, export):
    assert_tasks_scale_with_deposits(spark, export, run_recommend_campaigns)
