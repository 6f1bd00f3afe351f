"""Test that streaming output is unaffected by out-of-order events and restarts."""

from datetime import timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import (
    BASE_TIMESTAMP,
    create_arrow_table,
    make_change_record,
    create_table_df,
    write_source_tables,
)
from tillstar import loading
from tillstar.loading.merge import get_tracked_facts
from tillstar.plans.shop import SHOP_STAR, STAR_VIEW
from tillstar.plans.star import Dimension
from tillstar.schema import SCHEMAS
from tillstar.sources import open_tables
from tillstar.streaming import corrections, kpis, mirror, sessions, wide_table
from tillstar.streaming.inputs import (
    read_parquet_stream,
    replay_as_stream,
    deduplicate_within_blocks,
)
from tillstar.warehouse import Warehouse


class StreamInputDir:
    """A streaming source directory that receives one file of change records per micro-batch."""

    def __init__(self, spark, folder):
        folder.mkdir()
        self._paths = (folder / f"{index}.parquet" for index in count())
        self.stream = read_parquet_stream(
            spark, str(folder), SCHEMAS["fact_changes"], batch_bytes=1
        )

    def deliver(self, *changes: dict) -> None:
        """Write a change file atomically, as a running stream may list the directory at any time."""
        path = next(self._paths)
        pq.write_table(
            create_arrow_table("fact_changes", changes),
            staging_path := path.with_name("_draft"),
        )
        staging_path.rename(path)


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInputDir(spark, tmp_path / "fact_changes.parquet")


@pytest.fixture
def warehouse(spark, location):
    return Warehouse(spark, location)


def test_late_purchase_merges_sessions_across_week_boundary(inbox, warehouse):
    # Weekly partitions start on Thursdays; the first boundary falls on day two of this year.
    midnight = 24 * 60
    inbox.deliver(
        make_change_record(1, "I", midnight - 10, fact_id=1, customer_id=7, revenue=5),
        make_change_record(3, "I", midnight + 50, fact_id=3, customer_id=7),
    )
    sessions.start_sessions(inbox.stream, warehouse).awaitTermination()
    assert warehouse[sessions.SESSIONS_TABLE].count() == 2

    inbox.deliver(
        make_change_record(2, "I", midnight + 20, fact_id=2, customer_id=7, revenue=1)
    )
    sessions.start_sessions(inbox.stream, warehouse).awaitTermination()
    start, end = (
        BASE_TIMESTAMP + timedelta(minutes=midnight + minute) for minute in (-10, 50)
    )
    assert collect_rows(warehouse[sessions.SESSIONS_TABLE]) == [(7, start, end, 3, 6)]


def test_correction_arriving_before_insert_is_matched_exactly_once(inbox, warehouse):
    insert = make_change_record(1, "I", 60, fact_id=9, revenue=10)
    within_window = make_change_record(2, "D", 25 * 60, fact_id=9, revenue=99)
    outside_window = make_change_record(3, "U", 25 * 60 + 0.001, fact_id=9, revenue=4)
    query = corrections.start_quick_corrections(
        inbox.stream, warehouse, every="0 seconds"
    )
    for batch in ([within_window, outside_window], [insert], [insert, within_window]):
        inbox.deliver(*batch)
        query.processAllAvailable()
    query.stop()
    assert collect_rows(warehouse[corrections.CORRECTIONS_TABLE]) == [
        (1, 2, 9, "D", insert["changed_at"], within_window["changed_at"], -10)
    ]


def test_stale_changes_are_ignored_after_compaction(spark, inbox, warehouse):
    def sync_and_read_mirror():
        mirror.start_mirror(inbox.stream, warehouse).awaitTermination()
        df = get_tracked_facts(warehouse).with_last_change()
        return df.select("fact_id", "visits", "last_change_id")

    snapshot = [{"fact_id": key, "visits": 0} for key in (1, 2, 2, 3, 3)]
    warehouse.save("fact_sales", create_table_df(spark, "fact_sales", snapshot))
    inbox.deliver(
        make_change_record(10, "D", fact_id=1),
        make_change_record(11, "U", fact_id=2, visits=11),
    )
    expected = [(2, 11, 11), (3, 0, None), (3, 0, None)]
    assert_same_rows(sync_and_read_mirror(), expected)

    mirror.compact_mirror(warehouse)
    assert spark.read.parquet(*warehouse.paths("fact_sales")).count() == 3
    inbox.deliver(
        make_change_record(5, "U", fact_id=1, visits=5),
        make_change_record(6, "D", fact_id=2),
    )
    assert_same_rows(sync_and_read_mirror(), expected)
    inbox.deliver(make_change_record(12, "I", fact_id=1, visits=12))
    assert_same_rows(sync_and_read_mirror(), [*expected, (1, 12, 12)])


def test_changes_are_deduplicated_within_partitions_before_shuffle(spark):
    changes_df = spark.range(0, 9000, numPartitions=3).selectExpr(
        "IF(id % 3 = 0, 0, id) AS change_id"
    )
    expected = [(0,)] * 3 + [(key,) for key in range(9000) if key % 3]
    assert_same_rows(deduplicate_within_blocks(changes_df), expected)


def test_stream_with_committed_batches_cannot_restart_without_checkpoint(
    inbox, warehouse
):
    with warehouse.transaction() as txn:
        txn.marks[f"stream:{sessions.SESSIONS_TABLE}"] = 4
    with pytest.raises(RuntimeError, match="checkpoint"):
        sessions.start_sessions(inbox.stream, warehouse)


def test_star_view_reflects_streamed_changes_immediately(
    spark, empty_shop, inbox, warehouse
):
    for _ in range(2):
        # A reload resets the mirror, so the same changes are applied again.
        loading.star_view(spark, empty_shop, warehouse.location)
        warehouse.refresh()
        inbox.deliver(make_change_record(1, "I", fact_id=7, visits=3))
        mirror.start_mirror(inbox.stream, warehouse).awaitTermination()
        view_df = Warehouse(spark, warehouse.location)[STAR_VIEW]
        assert collect_rows(view_df.select("fact_id", "visits")) == [(7, 3)]


def test_late_purchase_rewrites_only_affected_week_partition(inbox, warehouse):
    def run_and_list_files() -> set[str]:
        sessions.start_sessions(inbox.stream, warehouse).awaitTermination()
        return set(warehouse[sessions.SESSIONS_TABLE].inputFiles())

    week_minutes = 7 * 24 * 60
    inbox.deliver(
        *[
            make_change_record(n, "I", n * week_minutes, fact_id=n, customer_id=n % 2)
            for n in range(6)
        ]
    )
    files_before = run_and_list_files()
    inbox.deliver(
        make_change_record(9, "I", week_minutes + 5, fact_id=9, customer_id=0)
    )
    assert len(files_before - run_and_list_files()) == 1
    assert warehouse[sessions.SESSIONS_TABLE].count() == 7


def test_running_stream_joins_newly_added_customer(spark, empty_shop, inbox, tmp_path):
    shop = str(tmp_path / "shop")
    sink = Warehouse(spark, tmp_path / "live")
    loading.star_view(spark, empty_shop, shop)
    dimensions = Warehouse(spark, shop, read_only=True)
    query = wide_table.start_star_append(
        inbox.stream, dimensions, sink, every="0 seconds"
    )
    inbox.deliver(make_change_record(1, "I", fact_id=1, customer_id=7))
    query.processAllAvailable()
    new_customer_df = create_table_df(
        spark, "dim_customer", [{"customer_id": 7, "customer_status": "Nov"}]
    )
    Warehouse(spark, shop).save("dim_customer", new_customer_df)
    inbox.deliver(make_change_record(2, "I", fact_id=2, customer_id=7))
    query.processAllAvailable()
    query.stop()
    statuses_df = sink[wide_table.APPENDED_TABLE].select("fact_id", "customer_status")
    assert_same_rows(statuses_df, [(1, None), (2, "Nov")])


def test_only_changed_dimensions_are_recounted(
    spark, inbox, warehouse, tmp_path, monkeypatch
):
    def spy_counted_rows(dimension: Dimension, *args):
        counted_tables.append(dimension.table)
        return original_counted_rows(dimension, *args)

    counted_tables = []
    original_counted_rows = Dimension.counted_rows
    shop = write_source_tables(tmp_path / "shop")
    monkeypatch.setattr(Dimension, "counted_rows", spy_counted_rows)
    query = kpis.start_monthly_kpis(
        inbox.stream, open_tables(spark, shop), warehouse, "0 seconds"
    )
    for batch_index in range(3):
        if batch_index == 2:
            dim_date = create_arrow_table("dim_date", [{"date_id": 1, "year": 2025}])
            pq.write_table(dim_date, f"{shop}/dim_date.parquet")
        inbox.deliver(
            make_change_record(batch_index, "I", fact_id=batch_index, date_id=1)
        )
        query.processAllAvailable()
    query.stop()
    assert sorted(counted_tables) == sorted([*SHOP_STAR.tables[1:], "dim_date"])
    purchases_by_year_df = warehouse[kpis.MONTHLY_TABLE].select("year", "purchases")
    assert_same_rows(purchases_by_year_df, [(None, 2), (2025, 1)])


@pytest.mark.parametrize("files", [1, 3, 4])
def test_replay_resumes_incrementally_for_any_file_count(
    spark, inbox, warehouse, tmp_path, files
):
    def run_and_get_batch_sizes() -> list[int]:
        stream = replay_as_stream(
            open_tables(spark, tmp_path), "fact_changes", warehouse, batches=2
        )
        query = sessions.start_sessions(stream, warehouse)
        query.awaitTermination()
        return [batch.numInputRows for batch in query.recentProgress]

    purchases = [
        make_change_record(n, "I", 20 * n, fact_id=n, customer_id=1) for n in range(13)
    ]
    for file_index in range(files):
        inbox.deliver(*purchases[file_index:12:files])
    initial_sizes = run_and_get_batch_sizes()
    assert len(initial_sizes) > 1 and sum(initial_sizes) == 12
    inbox.deliver(purchases[12])
    assert sum(run_and_get_batch_sizes()) == 1
    assert collect_rows(warehouse[sessions.SESSIONS_TABLE].select("purchases")) == [
        (13,)
    ]


@pytest.mark.parametrize(
    "later", [(1, 6), (0, 4), (1, 9)], ids=["equal", "shorter", "longer"]
)
def test_replay_fails_if_previously_replayed_rows_changed(spark, warehouse, later):
    replay_as_stream({"log": spark.range(5)}, "log", warehouse, batches=2)
    with pytest.raises(RuntimeError, match="has changed"):
        replay_as_stream({"log": spark.range(*later)}, "log", warehouse, batches=2)
