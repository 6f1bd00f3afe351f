"""What the loading and cleaning jobs store, and how they behave when repeated or stopped."""

import re

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import (
    assert_matches_reference_sql,
    assert_same_rows,
    run_reference_sql,
    query,
    collect_rows,
    settings,
    written_plans,
)
from tests.support.tables import (
    make_change_record,
    create_table_df,
    make_records,
    write_source_tables,
)
from tillstar import loading, quality
from tillstar.files import HadoopFileSystem
from tillstar.loading import export, incremental, tracking
from tillstar.loading.monthly import MONTHLY_TABLE
from tillstar.operators.joins import Salting, rows_with_ids
from tillstar.plans.shop import SHOP_STAR, STAR_VIEW
from tillstar.quality import cleaning, conform
from tillstar.schema import FACT_COLUMNS, SchemaError
from tillstar.sources import open_tables
from tillstar.warehouse import Warehouse
from tillstar.warehouse.partitioning import repartition_for_write

CHANGE_LOG_JOBS = [
    loading.merge_fact_changes,
    loading.incremental_monthly_kpis,
    loading.incremental_star_refresh,
    loading.upsert_customers,
]


@pytest.fixture
def tables(spark, awkward_shop):
    return dict(open_tables(spark, awkward_shop))


@pytest.fixture(scope="module")
def other_shop(tmp_path_factory):
    return write_source_tables(
        tmp_path_factory.mktemp("other"), **generate_edge_case_tables(seed=1)
    )


def run_until_commit(job, *arguments) -> None:
    """Run a job that is stopped after writing its rows, just before it would commit them."""

    def stop(*_) -> None:
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopFileSystem, "publish_text", stop)
        job(*arguments)


def test_ingest_replaces_all_tables_or_none(spark, tables, other_shop, location):
    earlier = collect_rows(loading.ingest_tables(spark, other_shop, location))
    run_until_commit(loading.ingest_tables, spark, tables, location)
    stopped = Warehouse(spark, location)
    assert_same_rows(loading.source_row_counts(spark, stopped), earlier)
    assert_same_rows(
        stopped["fact_sales"], open_tables(spark, other_shop)["fact_sales"]
    )

    loading.ingest_tables(spark, tables, location)
    warehouse = Warehouse(spark, location)
    assert set(warehouse) == set(SHOP_STAR.tables)
    for name, stored in warehouse.items():
        assert stored.dtypes == tables[name].dtypes
        assert_same_rows(stored, tables[name])


def test_a_missing_column_stops_a_refresh_before_it_writes(spark, tables, location):
    tables["dim_socio"] = tables["dim_socio"].drop("education")
    with pytest.raises(SchemaError, match="dim_socio: column education is missing"):
        loading.warehouse_refresh(spark, tables, location)
    assert not HadoopFileSystem(spark).exists(location)


def test_an_export_is_divided_and_loaded_only_once(spark, awkward_shop, location):
    for _ in range(2):
        lines = loading.load_fact_export(spark, awkward_shop, location)
    warehouse = Warehouse(spark, location)
    loaded = lines.filter("status = 'loaded'").select(*FACT_COLUMNS)
    assert_same_rows(warehouse[export.LOADED_TABLE], loaded)
    rejected = "SELECT line_id, raw_line, status FROM lines NATURAL JOIN fact_export"
    assert_same_rows(
        warehouse[export.QUARANTINE_TABLE].drop("export_id"),
        query(awkward_shop, f"{rejected} WHERE status <> 'loaded'", lines=lines),
    )
    another = create_table_df(
        spark, "fact_export", [{"line_id": 1, "raw_line": ",".join("1" * 17)}]
    )
    export.load_export(another, warehouse)
    assert warehouse[export.LOADED_TABLE].count() == loaded.count() + 1


def test_masses_of_identical_rows_are_written_by_several_tasks(
    spark, location, as_if_large
):
    copies = spark.range(0, 30_000, numPartitions=16).selectExpr(
        "id div 30000 AS fact_id"
    )
    warehouse = Warehouse(spark, location)
    buckets = {"bucket": "fact_id % 16"}
    salting = Salting.for_rows(copies, ["fact_id"])
    with warehouse.transaction() as changes:
        changes.replace(
            "fact_sales",
            repartition_for_write(copies, buckets, salting),
            buckets,
            shuffle=False,
        )
    assert warehouse["fact_sales"].count() == 30_000
    assert len(warehouse["fact_sales"].inputFiles()) > 4


def test_a_stopped_merge_keeps_the_old_table_until_rerun(
    spark, awkward_shop, tables, location
):
    loading.ingest_tables(spark, tables, location)
    run_until_commit(loading.merge_fact_changes, spark, tables, location)
    assert_same_rows(Warehouse(spark, location)["fact_sales"], tables["fact_sales"])
    assert_matches_reference_sql(
        loading.merge_fact_changes, spark, awkward_shop, location=location
    )


@pytest.mark.parametrize("job", CHANGE_LOG_JOBS)
def test_a_log_can_be_applied_in_part_in_full_and_again(
    spark, awkward_shop, tables, location, job
):
    for log in ("fact_changes", "customer_changes"):
        tables[log] = tables[log].filter("change_id < 200")
    job(spark, tables, location)
    for _ in range(2):
        assert_matches_reference_sql(job, spark, awkward_shop, location=location)


@pytest.mark.parametrize("job", CHANGE_LOG_JOBS)
def test_an_older_log_undoes_nothing(spark, awkward_shop, tables, location, job):
    job(spark, tables, location)
    for log in ("fact_changes", "customer_changes"):
        tables[log] = tables[log].filter("change_id < 200")
    assert_same_rows(job(spark, tables, location), run_reference_sql(job, awkward_shop))


def test_one_new_purchase_rewrites_one_month(spark, tables, location):
    log = tables["fact_changes"]
    files = []
    for part in (log.filter("false"), log.filter("change_id = 500")):
        loading.incremental_monthly_kpis(
            spark, tables | {"fact_changes": part}, location
        )
        files.append(set(Warehouse(spark, location)[MONTHLY_TABLE].inputFiles()))
    assert len(files[0]) > 20
    assert len(files[1] - files[0]) == 1


def test_a_log_in_parts_merges_alike_in_any_order(
    spark, awkward_shop, tables, location
):
    for part in (3, 0, 2, 3, 1, 0):
        log = tables["fact_changes"].filter(f"change_id % 4 = {part}")
        merged = loading.merge_fact_changes(
            spark, tables | {"fact_changes": log}, location
        )
    assert_same_rows(
        merged, run_reference_sql(loading.merge_fact_changes, awkward_shop)
    )


def test_a_reload_forgets_which_changes_were_merged(spark, awkward_shop, location):
    loading.merge_fact_changes(spark, awkward_shop, location)
    loading.replace_table(spark, awkward_shop, location)
    assert list(Warehouse(spark, location)) == ["fact_sales"]
    assert_matches_reference_sql(
        loading.merge_fact_changes, spark, awkward_shop, location=location
    )


def test_one_change_rewrites_one_file_of_an_ingested_table(spark, tables, location):
    facts = create_table_df(
        spark, "fact_sales", [{"fact_id": key} for key in range(80)]
    )
    tables["fact_sales"] = facts.repartitionByRange(8, "fact_id")
    loading.ingest_tables(spark, tables, location)
    ingested = set(Warehouse(spark, location)["fact_sales"].inputFiles())
    for count, key in enumerate((3, 77), start=1):
        tables["fact_changes"] = create_table_df(
            spark, "fact_changes", [make_change_record(key, "D", fact_id=key)]
        )
        merged = loading.merge_fact_changes(spark, tables, location)
        assert merged.count() == 80 - count
        assert len(ingested - set(merged.inputFiles())) == count
    unused = {
        path.rpartition("/")[2] for path in Warehouse(spark, location).unused_folders()
    }
    assert unused == {
        path.rpartition("/")[2] for path in ingested - set(merged.inputFiles())
    }


def test_merging_into_an_attached_table_copies_it(spark, awkward_shop, location):
    loading.star_view(spark, awkward_shop, location)
    before = HadoopFileSystem(spark).stamps(awkward_shop)
    assert_matches_reference_sql(
        loading.merge_fact_changes, spark, awkward_shop, location=location
    )
    assert HadoopFileSystem(spark).stamps(awkward_shop) == before


def test_monthly_kpis_know_their_snapshot_by_its_rows(spark, tmp_path, location):
    def stored_files() -> set[str]:
        assert_matches_reference_sql(
            loading.incremental_monthly_kpis, spark, shop, location=location
        )
        return set(Warehouse(spark, location)[MONTHLY_TABLE].inputFiles())

    shop = write_source_tables(tmp_path, **generate_edge_case_tables())
    path = tmp_path / "fact_sales.parquet"
    facts, first = pq.read_table(path), stored_files()
    plain = {"compression": "none", "use_dictionary": False}
    pq.write_table(facts, path, **plain)
    size = path.stat().st_size
    assert stored_files() == first
    doubled = pc.multiply(facts["visits"], 2)
    pq.write_table(
        facts.set_column(FACT_COLUMNS.index("visits"), "visits", doubled), path, **plain
    )
    assert path.stat().st_size == size
    assert stored_files().isdisjoint(first)


def test_the_wide_table_catches_up_in_the_affected_month_only(spark, tables, location):
    nothing = {
        log: tables[log].filter("false") for log in ("fact_changes", "customer_changes")
    }
    before = set(
        loading.incremental_star_refresh(spark, tables | nothing, location).inputFiles()
    )
    one = nothing | {"fact_changes": tables["fact_changes"].filter("change_id = 500")}
    loading.merge_fact_changes(spark, tables | one, location)
    run_until_commit(loading.incremental_star_refresh, spark, tables | one, location)
    wide = loading.incremental_star_refresh(spark, tables | one, location)
    assert_same_rows(wide, Warehouse(spark, location)[STAR_VIEW])
    assert len(before) > 20 and len(before - set(wide.inputFiles())) == 1


def test_many_new_purchases_do_not_shuffle_the_stored_ones(spark, tables, location):
    tables["fact_sales"] = create_table_df(
        spark, "fact_sales", [{"fact_id": key} for key in (1, 2, 2, 3, 3)]
    )
    log = [
        make_change_record(key, "I", fact_id=key, visits=7) for key in range(3, 40_000)
    ]
    tables["fact_changes"] = create_table_df(
        spark, "fact_changes", [*log, make_change_record(1, "D", fact_id=1)]
    )
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}
    ), written_plans() as plans:
        wide = loading.incremental_star_refresh(spark, tables, location)
    expected = [(2, None), (2, None), *[(key, 7) for key in range(3, 40_000)]]
    assert_same_rows(wide.select("fact_id", "visits"), expected)
    assert re.findall(r"(\w+) \[fact_id.*LeftAnti", "".join(plans)) == [
        "BroadcastHashJoin"
    ]


def test_a_refresh_ranks_each_log_and_searches_each_table_once(
    spark, awkward_shop, as_if_large, monkeypatch
):
    def recording(rows, ids, key):
        searched.extend(
            set(re.findall(r"(\w+)/write_id=", " ".join(rows.inputFiles())))
        )
        return rows_with_ids(rows, ids, key)

    searched = []
    for module in (incremental, tracking):
        monkeypatch.setattr(module, "rows_with_ids", recording)
    with written_plans() as plans:
        assert_matches_reference_sql(
            loading.incremental_star_refresh, spark, awkward_shop
        )
    assert (searched.count("fact_sales"), searched.count("dim_customer")) == (1, 1)
    assert sum("row_number" in plan for plan in plans) == 2


@pytest.mark.parametrize("shop", ["null_shop", "empty_shop"])
def test_a_large_refresh_takes_null_and_empty_tables(spark, request, shop, as_if_large):
    assert_matches_reference_sql(
        loading.incremental_star_refresh, spark, request.getfixturevalue(shop)
    )


def test_an_overtaken_change_leads_to_the_month_that_the_purchase_is_in(
    spark, tables, location
):
    days = make_records(
        "date_id year month", *[(month, 2024, month) for month in (1, 2, 3)]
    )
    older = make_change_record(1, "U", fact_id=7, date_id=2)
    later = make_change_record(2, "U", fact_id=7, date_id=3)
    tables["dim_date"] = create_table_df(spark, "dim_date", days)
    tables["fact_sales"] = create_table_df(
        spark, "fact_sales", make_records("fact_id date_id", (7, 1), (7, 1))
    )
    for job, log in (
        (loading.incremental_star_refresh, []),
        (loading.merge_fact_changes, [later]),
        (
            loading.incremental_star_refresh,
            [older, make_change_record(3, "I", fact_id=8)],
        ),
    ):
        result = job(
            spark,
            tables | {"fact_changes": create_table_df(spark, "fact_changes", log)},
            location,
        )
    assert_same_rows(result.select("fact_id", "month"), [(7, 3), (8, None)])


def test_a_large_merge_rewrites_just_the_files_with_its_keys(
    spark, tables, location, as_if_large
):
    warehouse, files = Warehouse(spark, location), []
    for keys in ([2, 4], [1, 3, 3], [3, 6], [5]):
        with warehouse.transaction() as changes:
            facts = create_table_df(
                spark, "fact_sales", [{"fact_id": key} for key in keys]
            )
            changes.append("fact_sales", facts.coalesce(1))
        files += set(warehouse["fact_sales"].inputFiles()) - set(files)
    log = [
        make_change_record(1, "U", fact_id=3),
        make_change_record(2, "D", fact_id=5),
        make_change_record(3, "I", fact_id=9),
    ]
    tables["fact_changes"] = create_table_df(spark, "fact_changes", log)
    merged = loading.merge_fact_changes(spark, tables, location)
    assert_same_rows(merged.select("fact_id"), [(key,) for key in (1, 2, 3, 4, 6, 9)])
    assert set(files) & set(merged.inputFiles()) == {files[0]}


def test_stored_files_can_be_split_among_readers(spark, location):
    warehouse = Warehouse(spark, location)
    warehouse.save("numbers", spark.range(1_200_000, numPartitions=1))
    (file,) = pq.ParquetDataset(*warehouse.paths("numbers")).fragments
    assert [group.num_rows for group in file.row_groups] == [500_000, 500_000, 200_000]


def test_the_clean_star_lies_beside_the_raw_one(spark, tables, location):
    loading.ingest_tables(spark, tables, location)
    raw = Warehouse(spark, location, read_only=True)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="more than once"
    ):
        patch.setattr(conform, "_conformed", lambda rows, *_: rows)
        quality.conform_star(spark, raw, location)
    assert Warehouse(spark, location).catalog == raw.catalog

    quality.conform_star(spark, raw, location)
    both = Warehouse(spark, location)
    assert all(both.version(name) == raw.version(name) for name in raw)
    removed = {
        row.table_name: row.removed_rows
        for row in both[conform.REMOVED_ROWS_TABLE].collect()
    }
    assert removed["dim_discount"] == 2
    assert (
        both[conform.CLEAN_VIEW].count()
        == raw["fact_sales"].count() - removed["fact_sales"]
    )


def test_validation_divides_the_facts_without_loss(spark, tables, location):
    quality.validate_facts(spark, tables, location)
    warehouse = Warehouse(spark, location)
    quarantined = warehouse[cleaning.QUARANTINE_TABLE].drop("reasons")
    assert_same_rows(
        warehouse[cleaning.CLEAN_TABLE].union(quarantined), tables["fact_sales"]
    )


def test_validation_names_a_column_of_the_wrong_type(spark, tables):
    facts = tables["fact_sales"]
    tables["fact_sales"] = facts.withColumn("visits", facts["visits"].cast("string"))
    with pytest.raises(
        SchemaError, match="fact_sales: column visits is string, expected bigint"
    ):
        quality.validate_facts(spark, tables)
