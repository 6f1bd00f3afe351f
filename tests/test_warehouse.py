from pathlib import Path

import pytest

from tests.support.compare import (
    assert_same_rows,
    get_physical_plan,
    query,
    collect_rows,
)
from tillstar import loading
from tillstar.operators.reshape import create_literal_df
from tillstar.plans.shop import SHOP_STAR
from tillstar.session import map_concurrently
from tillstar.warehouse import ConcurrentWriteError, ReadOnlyError, SqlView, Warehouse
from tillstar.warehouse.dropping import drop_relations
from tillstar.warehouse.inspection import inspect_location, sql_names
from tillstar.warehouse.partitioning import BY_MONTH

MONTHLY_SCHEMA = "year int, value string, month int"


def get_file_mtimes(location: str) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in Path(location).rglob("*")}


def test_table_can_be_overwritten_from_its_own_data(spark, location):
    warehouse = Warehouse(spark, location)
    original_df = warehouse.save("numbers", spark.range(3))
    warehouse.save("numbers", original_df.selectExpr("string(id * 2) AS doubled"))
    assert_same_rows(Warehouse(spark, location)["numbers"], [("0",), ("2",), ("4",)])
    assert spark.read.parquet(*warehouse.paths("numbers")).count() == 3
    (unused_folder,) = warehouse.unused_folders()
    assert all(Path(unused_folder).name in path for path in original_df.inputFiles())


def test_interrupted_transaction_rolls_back(spark, location):
    warehouse = Warehouse(spark, location)
    warehouse.save("numbers", spark.range(3))
    with pytest.raises(InterruptedError), warehouse.transaction() as txn:
        txn.replace("numbers", spark.range(10))
        txn.replace("others", spark.range(10))
        raise InterruptedError
    reopened = Warehouse(spark, location)
    assert list(reopened) == ["numbers"]
    assert reopened["numbers"].count() == 3


def test_partitions_are_overwritten_and_pruned_individually(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "a b=c" / "šop")
    rows = [(2024, "a", 1), (2024, "b", 2), (None, "c", None), (2024, "d", None)]
    warehouse.save("monthly", create_literal_df(spark, rows, MONTHLY_SCHEMA), BY_MONTH)
    with warehouse.transaction() as txn:
        replacement_df = create_literal_df(spark, [(None, "C", None)], MONTHLY_SCHEMA)
        txn.replace_partitions("monthly", {(None, None), (2024, 2)}, replacement_df)
    assert_same_rows(warehouse["monthly"], [rows[0], (None, "C", None), rows[3]])
    assert warehouse.partitions("monthly") == {(2024, 1), (None, None), (2024, None)}
    unused_months = {
        folder.rpartition("month=")[2] for folder in warehouse.unused_folders()
    }
    assert unused_months == {"2", "__HIVE_DEFAULT_PARTITION__"}
    assert "PartitionFilters: [isnotnull(month" in get_physical_plan(
        warehouse["monthly"].filter("month = 1")
    )


@pytest.mark.parametrize("partitioning", [None, BY_MONTH])
def test_compaction_merges_appends_into_one_file(spark, location, partitioning):
    warehouse = Warehouse(spark, location)
    rows = [(2024, value, 1) for value in "aab"]
    for row in rows:
        with warehouse.transaction() as txn:
            txn.append(
                "monthly", create_literal_df(spark, [row], MONTHLY_SCHEMA), partitioning
            )
    warehouse.compact("monthly")
    assert_same_rows(warehouse["monthly"], rows)
    assert len(warehouse["monthly"].inputFiles()) == 1


def test_concurrent_writers_conflict_only_on_same_table(spark, location):
    first_writer = Warehouse(spark, location)
    second_writer = Warehouse(spark, location)
    first_writer.save("shared", spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        second_writer.save("shared", spark.range(2))
    second_writer.save("own", spark.range(3))
    counts = {name: df.count() for name, df in Warehouse(spark, location).items()}
    assert counts == {"own": 3, "shared": 1}


def test_concurrent_commits_from_one_application_all_persist(spark, location):
    warehouse = Warehouse(spark, location)
    names = [f"table_{index}" for index in range(8)]
    map_concurrently(spark, lambda name: warehouse.save(name, spark.range(1)), names)
    assert list(warehouse) == list(Warehouse(spark, location)) == names


def test_view_requires_base_tables_and_reflects_updates(spark, location):
    warehouse = Warehouse(spark, location)
    with warehouse.transaction() as txn:
        txn.replace("numbers", spark.range(3))
        txn.define_view("total", SqlView("SELECT sum(id) FROM {numbers}"))
        with pytest.raises(ValueError, match="needs absent"):
            txn.define_view("broken", SqlView("SELECT * FROM {absent}"))
    warehouse.save("numbers", spark.range(5))
    assert collect_rows(Warehouse(spark, location)["total"]) == [(10,)]


@pytest.mark.parametrize("name", ["../outside", "_catalog", ""])
def test_unsafe_table_names_are_rejected(spark, location, name):
    with pytest.raises(ValueError, match="not a valid name"):
        Warehouse(spark, location).save(name, spark.range(1))


def test_missing_warehouse_cannot_be_opened_read_only(spark, location):
    with pytest.raises(FileNotFoundError):
        inspect_location(spark, location)
    assert not Path(location).exists()


@pytest.mark.parametrize(
    "job",
    [
        loading.list_tables,
        loading.stored_facts,
        loading.inspect_warehouse,
        loading.query_warehouse,
    ],
)
def test_read_only_jobs_do_not_modify_warehouse(
    spark, awkward_shop, empty_shop, location, job
):
    loading.star_view(spark, awkward_shop, location)
    mtimes_before = get_file_mtimes(location)
    assert not job(spark.newSession(), empty_shop, location).isEmpty()
    assert get_file_mtimes(location) == mtimes_before


def test_table_can_be_dropped_and_recreated(spark, location):
    with Warehouse(spark, location).transaction() as txn:
        txn.replace("numbers", spark.range(3))
        txn.replace("others", spark.range(4))
        txn.define_view("total", SqlView("SELECT sum(id) FROM {numbers}"))
    with pytest.raises(ReadOnlyError):
        Warehouse(spark, location, read_only=True).drop("numbers")
    expected_report = [
        ("numbers", False, 3, None),
        ("others", False, 4, 4),
        ("total", True, 1, None),
    ]
    assert_same_rows(
        drop_relations(spark, location, ["numbers", "absent"]), expected_report
    )
    drop_relations(spark, location, ["numbers"])
    relations = inspect_location(spark, location).relations
    assert_same_rows(relations, [("others", False), ("total", True)])
    with Warehouse(spark, location).transaction() as txn:
        txn.append("numbers", spark.range(10, 11))
    assert collect_rows(Warehouse(spark, location)["total"]) == [(10,)]


def test_sql_names_drops_temp_views_on_exit(spark):
    with sql_names(spark, {"numbers": spark.range(4)}):
        total_df = spark.sql("SELECT sum(id) FROM numbers")
    assert not spark.catalog.tableExists("numbers")
    assert collect_rows(total_df) == [(6,)]
