"""Tests for constraint enforcement during table loads and for CSV round trips."""

import random
from pathlib import Path

import pytest

from almoner import Warehouse, open_database
from almoner.changes.change import RefusedInput
from almoner.changes.loading import run_append_folder, run_load_database
from almoner.quality import integrity
from almoner.sources import csv_files
from tests.support import (
    EXPORTED_TABLES,
    as_records,
    assert_same_rows,
    records,
    sorted_tuples,
)

AUDITS = [audit for name, audit in vars(integrity).items() if name.startswith("check_")]


def test_loaded_tables_pass_integrity_checks_without_data_loss(spark, messy, output):
    summary = sorted_tuples(run_load_database(spark, messy, output))
    raw_db = open_database(spark, messy)
    warehouse = Warehouse(spark, output)
    assert [
        audit.__name__ for audit in AUDITS if not audit(warehouse.database).isEmpty()
    ] == []
    for name, _, rows_loaded, _ in summary:
        loaded, rejected = records(warehouse.table(name)), records(
            warehouse.table(f"quarantined_{name}")
        )
        assert len(loaded) == rows_loaded and all(row.pop("reason") for row in rejected)
        if name != "volunteers":
            assert_same_rows(
                loaded + [row for row in rejected for _ in range(row.pop("copies"))],
                records(raw_db[name]),
            )


def test_load_keeps_one_valid_row_per_duplicate_key(spark, export, output):
    donors = [
        (1, "B"),
        (1, "B"),
        (1, "C"),
        (1, "A", None, "gold"),
        (None, "D"),
        (2, "E"),
    ]
    run_load_database(spark, export(donors=donors), output)
    warehouse = Warehouse(spark, output)
    assert sorted_tuples(warehouse.table("donors"), "donor_id", "name") == [
        (1, "B"),
        (2, "E"),
    ]
    assert sorted_tuples(warehouse.table("quarantined_donors"), "name", "reason") == [
        ("A", "invalid_tier"),
        ("B", "repeated_key"),
        ("C", "repeated_key"),
        ("D", "null_donor_id"),
    ]


def test_append_assigns_ids_and_validates_against_existing_rows(
    spark, export, output, tmp_path
):
    run_load_database(
        spark,
        export(campaigns=[(1,)], volunteers=[(7, "Old", 0)], participates_in=[(1, 7)]),
        output,
    )
    queries_by_table = {
        "volunteers": "VALUES ('Zed', 2), ('Amy', 0) AS t(name, num_participated_in)",
        "participates_in": "VALUES (7, 1), (9, 1), (10, 1) AS t(volunteer_id, campaign_id)",
        "annotations": "VALUES ('campaigns', 1, 'Ask about permits') AS t(entity_type, entity_id, annotation)",
    }
    folder = str(tmp_path / "delivery")
    for name, query in queries_by_table.items():
        spark.sql(query).write.parquet(f"{folder}/{name}.parquet")

    with pytest.raises(RefusedInput, match="2 rows of participates_in"):
        run_append_folder(spark, folder, output, strict=True)
    for _ in range(2):
        run_append_folder(spark, folder, output)
    db = open_database(spark, output)
    assert sorted_tuples(db.volunteers.drop("contact_info")) == [
        (7, "Old", 1, "Beginner"),
        (8, "Amy", 0, "Beginner"),
        (9, "Zed", 3, "Experienced"),
    ]
    assert sorted_tuples(db.participates_in) == [(1, 7), (1, 9)]
    assert sorted_tuples(db.annotations) == [(1, "campaigns", 1, "Ask about permits")]


def test_csv_round_trip_preserves_all_tables(spark, messy, messy_rows, output):
    csv_files.run_restore_csv_export(spark, messy, output)
    warehouse = Warehouse(spark, output)
    for name in set(EXPORTED_TABLES) - {"requests"}:
        assert name in warehouse
        assert_same_rows(
            records(warehouse.table(name)), as_records(name, messy_rows[name])
        )
    assert warehouse.table("unreadable_lines").count() == 0


def test_csv_round_trip_preserves_special_characters(spark, export, output):
    # Generate random strings from characters that CSV readers treat specially.
    special_chars, rng = [
        *"\"',\\N%0A#; \t\r\n\0\x1a\x85\u2028\ufeff\uffff🌱",
        '""',
    ], random.Random(0)
    texts = [
        "".join(rng.choices(special_chars, k=rng.randint(0, 5))) for _ in range(6000)
    ]
    offices = [
        (location, None, phone) for location, phone in zip(texts[::2], texts[1::2])
    ]
    csv_files.run_restore_csv_export(spark, export(offices=offices), output)
    assert_same_rows(
        records(open_database(spark, output).offices), as_records("offices", offices)
    )


def test_malformed_csv_lines_are_reported_without_affecting_valid_rows(
    spark, export, output, tmp_path
):
    events = [
        (1, "", None, "x" * 30_000, "0001-01-01 00:00:00.000001"),
        (2, None, "", "\n", "9999-12-31 23:59:59"),
    ]
    csv_dir = str(tmp_path / "csv")
    csv_files.run_export_csv(spark, export(org_events=events, holds=[(1, 2)]), csv_dir)
    # Inject malformed lines: a non-numeric ID, a missing field and an unclosed quote.
    bad_lines = ["one,Ann,\\N", "2,Bob", '3,"Cy,\\N']
    Path(csv_dir, "members", "extra.csv").write_text(
        "\n".join(["member_id,name,contact_info", *bad_lines, "4,Di,\\N"])
    )

    assert sorted_tuples(csv_files.run_restore_csv(spark, csv_dir, output)) == sorted(
        ("members", line) for line in bad_lines
    )
    db = open_database(spark, output)
    assert sorted_tuples(db.members) == [(4, "Di", None)] and sorted_tuples(
        db.holds
    ) == [(1, 2)]
    assert_same_rows(records(db.org_events), as_records("org_events", events))
