"""Tests for warehouse table publishing and scratch storage."""

from pathlib import Path
from unittest.mock import MagicMock
from urllib.parse import urlparse

import pytest

from almoner import Database, Warehouse, open_database
from almoner.plans.donors.statements import run_donor_annual_statements
from almoner.sources import warehouse as warehouses
from almoner.sources.scratch import materialize, scratch_scope, shared_folder
from almoner.sources.warehouse import Update, Upsert
from almoner.streaming.alerts import run_stream_giving_bursts
from tests.support import add_file, sorted_tuples


@pytest.fixture
def warehouse(spark, export, output):
    return Warehouse(spark, output, start_from=export(members=[(1, "Ann"), (2, "Bob")]))


def member(spark, member_id, name):
    return spark.sql(
        "SELECT CAST(:number AS BIGINT) AS member_id, :name AS name",
        {"number": member_id, "name": name},
    )


def names(db):
    return [name for (name,) in sorted_tuples(db.members, "name")]


def test_append_writes_only_new_rows_and_preserves_reader_snapshots(
    spark, warehouse, output
):
    snapshot = warehouse.database
    warehouse.publish(Update(append={"members": member(spark, 3, "Cy")}))
    assert names(snapshot) == ["Ann", "Bob"]
    assert names(open_database(spark, output)) == ["Ann", "Bob", "Cy"]
    assert warehouse.read(warehouse.version.tables["members"]).count() == 1


def test_failed_write_publishes_no_tables(spark, warehouse, output):
    failing_df = spark.range(1).selectExpr(
        "CAST(raise_error('disk full') AS BIGINT) AS donor_id"
    )
    with pytest.raises(Exception, match="disk full"):
        warehouse.publish(
            Update(append={"members": member(spark, 3, "Cy"), "donors": failing_df})
        )
    assert Warehouse(spark, output).version.number == 0


def test_second_concurrent_writer_is_rejected(spark, warehouse, output):
    concurrent_writer = Warehouse(spark, output, start_from=warehouse.version.export)
    warehouse.publish(Update(append={"members": member(spark, 3, "Cy")}))
    with pytest.raises(FileExistsError):
        concurrent_writer.publish(Update(append={"members": member(spark, 3, "Di")}))
    assert names(open_database(spark, output)) == ["Ann", "Bob", "Cy"]


def test_writes_to_export_directory_are_rejected(spark, export):
    export_dir = export(members=[(1, "Ann")])
    paths_before = set(Path(export_dir).rglob("*"))
    with pytest.raises(ValueError, match="export"):
        warehouses.run_compact_warehouse(spark, export_dir)
    with pytest.raises(ValueError, match="export"):
        run_donor_annual_statements(spark, export_dir, output_dir=export_dir)
    with pytest.raises(ValueError, match="export"):
        run_stream_giving_bursts(spark, export_dir, output_dir=export_dir)
    assert set(Path(export_dir).rglob("*")) == paths_before


def test_upserts_update_and_delete_rows_across_layer_compaction(
    spark, warehouse, output, monkeypatch
):
    monkeypatch.setattr(warehouses, "MAX_UPSERT_LAYERS", 2)
    for upserts_df, deletes_df, expected in [
        (member(spark, None, "Nobody"), member(spark, 2, ""), ["Ann", "Nobody"]),
        (member(spark, 1, "Anna"), None, ["Anna", "Nobody"]),
        (member(spark, None, "Somebody"), None, ["Anna", "Somebody"]),
        (member(spark, 2, "Bea"), member(spark, 1, ""), ["Bea", "Somebody"]),
    ]:
        warehouse.publish(
            Update(upsert={"members": Upsert(upserts_df, ["member_id"], deletes_df)})
        )
        assert names(open_database(spark, output)) == expected
        assert len(warehouse.version.tables["members"].layers) <= 2


def test_compaction_preserves_rows(spark, warehouse, output):
    for member_id, name in ((3, "Cy"), (4, "Di")):
        warehouse.publish(Update(append={"members": member(spark, member_id, name)}))
    warehouses.run_compact_warehouse(spark, output)
    assert len(Warehouse(spark, output).version.tables["members"].folders) == 1
    assert names(open_database(spark, output)) == ["Ann", "Bob", "Cy", "Di"]


def test_reissuing_statements_overwrites_only_requested_year_partition(
    spark, export, output
):
    export_dir = export(
        donors=[(1,)],
        funds=[
            (1, None, 1, 5, "2023-12-31 23:59:59.999999"),
            (2, None, 1, 7, "2024-01-01"),
        ],
    )
    initial_df = run_donor_annual_statements(spark, export_dir, output)
    warehouses.run_compact_warehouse(spark, output)
    add_file(
        export_dir,
        "funds",
        [(3, None, 1, 10, "2023-01-01"), (4, None, 1, 10, "2024-06-01")],
    )
    rerun_df = run_donor_annual_statements(spark, export_dir, output, year=2023)
    assert sorted_tuples(rerun_df, "statement_year", "net_given") == [
        (2023, 15),
        (2024, 7),
    ]
    assert {
        Path(file).parent.name
        for file in set(initial_df.inputFiles()) & set(rerun_df.inputFiles())
    } == {"year=2024"}


def test_unknown_table_error_includes_table_name(warehouse):
    with pytest.raises(LookupError, match="no table 'menbers'"):
        warehouse.table("menbers")


def test_relationships_load_from_standalone_tables(spark, tmp_path):
    add_file(tmp_path, "holds", [(1, 2)])
    assert sorted_tuples(open_database(spark, str(tmp_path)).holds) == [(1, 2)]


def test_database_from_dataframes_conforms_to_schema(spark):
    db = Database.of(
        spark, members=spark.sql("SELECT 'Ann' AS name, 1 AS member_id, true AS extra")
    )
    assert sorted_tuples(db.members) == [(1, "Ann", None)] and db.funds.isEmpty()


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_path = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert (
            scoped_path.is_relative_to(urlparse(shared_folder(spark)).path)
            and scoped_path.exists()
        )
    assert not scoped_path.exists() and outer_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_spark = MagicMock()
    cluster_spark.sparkContext.master = "yarn"
    cluster_spark.conf.get.return_value = (
        cluster_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_spark)
