"""Test that streaming jobs produce the same final tables regardless of micro-batch boundaries and restarts."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from almoner import Warehouse, open_database
from almoner.changes.entries import run_add_donations
from almoner.changes.volunteers import run_enroll_volunteers
from almoner.jobs import find_jobs
from almoner.streaming import alerts, intake
from tests.support import (
    add_file,
    assert_same_rows,
    records,
    request_log,
    sql_file,
    sql_rows,
    stopping_at_publication,
    sorted_tuples,
)

STREAMING_JOBS = {
    name: job
    for name, job in find_jobs().items()
    if name.startswith("stream_") and sql_file(job).exists()
}


@pytest.fixture
def run_with_stops(spark, export, messy_rows, output):
    """Return a runner that feeds a job in three parts, failing once just after a commit and once just before."""

    def run(job):
        export_dir = export(
            **{**messy_rows, "requests": messy_rows["requests"][::3], "funds": []}
        )
        streams_deposits = job.__module__ != intake.__name__
        add_file(
            export_dir, "funds", messy_rows["funds"][:: 3 if streams_deposits else 1]
        )
        for part, after_commit in ((1, True), (2, False)):
            with stopping_at_publication(after_commit), pytest.raises(
                StreamingQueryException, match="Stopped"
            ):
                job(spark, export_dir, output)
            table = "funds" if streams_deposits else "requests"
            add_file(export_dir, table, messy_rows[table][part::3])
        return job(spark, export_dir, output, files_per_batch=1)

    return run


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_results_are_independent_of_restarts_and_batching(run_with_stops, messy, name):
    job = STREAMING_JOBS[name]
    assert_same_rows(
        records(run_with_stops(job)),
        sql_rows(messy, sql_file(job).read_text(encoding="utf-8")),
    )


def test_each_donation_is_appended_exactly_once(spark, run_with_stops, messy, output):
    ingested = records(run_with_stops(intake.run_stream_donation_intake))
    expected_outcomes = sql_rows(
        messy, sql_file(run_add_donations).read_text(encoding="utf-8")
    )
    rejected = sorted(
        (row["request_id"], row["status"])
        for row in expected_outcomes
        if row["status"] != "accepted"
    )

    def drop_columns(rows, *columns):
        return [
            {name: value for name, value in row.items() if name not in columns}
            for row in rows
        ]

    expected = drop_columns(
        [row for row in expected_outcomes if row["status"] == "accepted"],
        "status",
        "deposit_id",
    )
    assert_same_rows(drop_columns(ingested, "deposit_id"), expected)
    source_db = open_database(spark, messy)
    warehouse = Warehouse(spark, output)
    new_ids = {row["deposit_id"] for row in ingested}
    assert len(new_ids) == len(ingested) and min(new_ids) > source_db.last_id("funds")
    assert_same_rows(
        records(warehouse.table("funds")),
        records(source_db.funds) + drop_columns(ingested, "request_id"),
    )
    assert (
        sorted_tuples(warehouse.table("quarantined_requests"), "request_id", "reason")
        == rejected
    )


def test_streaming_enrolments_match_batch_job(
    spark, run_with_stops, messy, output, tmp_path
):
    run_with_stops(intake.run_stream_volunteer_counters)
    outcomes_df = run_enroll_volunteers(spark, messy, str(tmp_path / "batch"))
    stream_db = open_database(spark, output)
    batch_db = open_database(spark, str(tmp_path / "batch"))
    assert_same_rows(
        *(records(db.volunteers.drop("tier")) for db in (stream_db, batch_db))
    )

    # The batch job rejects enrolments that overflow a counter; the stream accepts them and records them as uncounted.
    overflow_df = (
        outcomes_df.where("status = 'counter_overflow'")
        .select("campaign_id", "volunteer_id")
        .distinct()
    )
    assert_same_rows(
        *(
            records(db.volunteers.join(overflow_df, "volunteer_id", "left_anti"))
            for db in (stream_db, batch_db)
        )
    )
    assert_same_rows(
        records(stream_db.participates_in),
        records(batch_db.participates_in) + records(overflow_df),
    )
    assert (
        sum(
            uncounted
            for _, uncounted in sorted_tuples(
                Warehouse(spark, output).table("counter_overflows")
            )
        )
        == overflow_df.count()
    )


def test_late_refund_retracts_alert_and_later_donation_restores_it(
    spark, export, output
):
    export_dir = export(campaigns=[(1, 100)])
    for deposit, expected_dates in [
        ((1, 1, None, 100, "2025-03-02"), ["2025-03-02"]),
        ((2, 1, None, -30, "2025-03-01"), []),
        ((3, 1, None, 30, "2025-03-09"), ["2025-03-09"]),
    ]:
        add_file(export_dir, "funds", [deposit])
        alerts_df = alerts.run_stream_cost_covered_alerts(spark, export_dir, output)
        assert [
            str(day) for (day,) in sorted_tuples(alerts_df, "covered_on")
        ] == expected_dates


def test_late_deposit_merges_two_bursts(spark, export, output):
    export_dir = export(
        funds=[
            (i, None, 1, 5, "2025-03-01" if i < 3 else "2025-03-04") for i in range(6)
        ]
    )
    assert sorted_tuples(
        alerts.run_stream_giving_bursts(spark, export_dir, output), "deposit_count"
    ) == [(3,), (3,)]
    add_file(export_dir, "funds", [(6, None, 1, 5, "2025-03-02 12:00")])
    assert sorted_tuples(
        alerts.run_stream_giving_bursts(spark, export_dir, output), "deposit_count"
    ) == [(7,)]


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_burst_totals_handle_edge_case_deposits(
    spark, export, output, any_size, files_per_batch
):
    deposits = [
        *[(1, 1, 7, "2025-03-01")] * 2,
        (2, 1, None, "2025-03-02 12:00"),
        (3, 1, 100, "2025-03-04 00:00:00.000001"),
        *((deposit_id, 1, None, "2025-04-01") for deposit_id in (4, 5, 6)),
        *(
            (deposit_id, 1, -2, f"2025-05-{deposit_id:02}")
            for deposit_id in (7, 8, 9, 10, 11)
        ),
        *[(12, 1, 50, None), (13, None, 50, "2025-03-01"), (14, 2, 50, "2025-05-11")]
        * 2,
        *[(15, 3, "9999999999999.99", "2025-03-01")] * 3,
    ]
    export_dir = export(
        files=2, funds=[(deposit_id, None, *rest) for deposit_id, *rest in deposits]
    )
    bursts = sorted_tuples(
        alerts.run_stream_giving_bursts(spark, export_dir, output, files_per_batch)
    )
    assert [(*row[:4], str(row[4])) for row in bursts] == [
        (1, datetime(2025, 3, 1), datetime(2025, 3, 2, 12), 3, "14.00"),
        (1, datetime(2025, 4, 1), datetime(2025, 4, 1), 3, "0.00"),
        (1, datetime(2025, 5, 7), datetime(2025, 5, 11), 5, "-10.00"),
        (3, datetime(2025, 3, 1), datetime(2025, 3, 1), 3, "29999999999999.97"),
    ]


def test_late_setup_step_retracts_unmatched_campaign_row(spark, export, output):
    create_request, step_request = request_log(
        ("create_campaign", {}), ("setup_event", {"parent_request_id": 1})
    )
    export_dir = export(requests=[create_request])
    assert sorted_tuples(intake.run_stream_setup_steps(spark, export_dir, output)) == [
        (1, None, None, None)
    ]
    add_file(export_dir, "requests", [step_request, create_request])
    assert sorted_tuples(intake.run_stream_setup_steps(spark, export_dir, output)) == [
        (1, 2, "setup_event", 0)
    ]


def test_stream_starts_with_empty_source_directory(spark, tmp_path, output):
    export_dir = tmp_path / "export"
    (export_dir / "funds.parquet").mkdir(parents=True)
    assert alerts.run_stream_giving_bursts(spark, str(export_dir), output).count() == 0
    add_file(
        export_dir,
        "funds",
        [(deposit_id, None, 1, 5, "2025-03-01") for deposit_id in range(3)],
    )
    assert alerts.run_stream_giving_bursts(spark, str(export_dir), output).count() == 1


def test_stream_raises_when_source_table_is_missing(spark, tmp_path, output):
    with pytest.raises(FileNotFoundError, match="funds.parquet"):
        alerts.run_stream_giving_bursts(spark, str(tmp_path / "mistyped"), output)
