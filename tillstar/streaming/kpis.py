"""Incrementally maintained KPI tables that handle out-of-order and arbitrarily late purchases."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.functions.measures import TOTAL_COLUMNS, kpi_totals, percentage, sums
from tillstar.functions.time import WEEK
from tillstar.loading.monthly import (
    MONTH_COLUMNS,
    MONTHLY_KPI_COLUMNS,
    apply_monthly_delta,
    with_kpis,
)
from tillstar.operators.joins import lookup
from tillstar.operators.reshape import roll_up, union_all
from tillstar.plans.shop import FOREIGN_KEYS, SHOP_STAR
from tillstar.scratch import materialize
from tillstar.sources import Source, Tables, open_tables
from tillstar.streaming.dimensions import StreamingStarJoin
from tillstar.streaming.inputs import (
    REPLAY_BATCHES,
    get_distinct_inserts,
    replay_as_stream,
)
from tillstar.streaming.runner import start_stream
from tillstar.warehouse import (
    SqlView,
    Transaction,
    Warehouse,
    companion,
    open_warehouse,
)
from tillstar.warehouse.partitioning import WHOLE_TABLE, by_period

MONTHLY_TABLE = "live_monthly_kpis"
CUSTOMER_COUNTS_TABLE = "live_customer_counts"
COUNTED_CUSTOMERS_TABLE = companion(CUSTOMER_COUNTS_TABLE, "members")
SHARE_VIEW = "live_customer_share"
WINDOWS_TABLE = "live_sliding_kpis"

_WINDOW_KEY = ("window_start", "discount_used")
_EDUCATION_SHARES_VIEW = SqlView(
    f"SELECT education, customers, pct_of_customers FROM {{{CUSTOMER_COUNTS_TABLE}}} "
    "WHERE scope = 'education'"
)


def start_monthly_kpis(
    facts_df: DataFrame,
    dimensions: Tables,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Aggregate each micro-batch of ``facts_df`` by month and add it to the stored totals."""
    star_join = StreamingStarJoin(
        SHOP_STAR, dimensions, [*MONTH_COLUMNS, "spend_per_txn", "visits"]
    )

    def update_totals(batch_df: DataFrame, txn: Transaction) -> None:
        delta_df = (
            star_join.weighted(batch_df).groupBy(*MONTH_COLUMNS).agg(*kpi_totals())
        )
        existing_df = warehouse.get(MONTHLY_TABLE)
        monthly_df = (
            with_kpis(delta_df)
            if existing_df is None
            else apply_monthly_delta(existing_df, delta_df)
        )
        txn.replace(MONTHLY_TABLE, monthly_df)

    input_df = facts_df.select(*FOREIGN_KEYS, "spend_per_txn", "visits")
    return start_stream(
        input_df, warehouse, MONTHLY_TABLE, update_totals, stateful=False, every=every
    )


def start_customer_share(
    facts_df: DataFrame,
    dimensions: Tables,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Publish the share of distinct customers by education after each micro-batch.

    An append-only table tracks which customers were counted in each group. Group membership
    therefore reflects the dimension at the time a purchase is processed.
    """
    star_join = StreamingStarJoin(
        SHOP_STAR.providing("education"), dimensions, ["customer_id", "education"]
    )

    def get_new_members(batch_df: DataFrame) -> DataFrame:
        members_df = materialize(
            star_join.weighted(batch_df)
            .select(
                "customer_id",
                roll_up({"education": ["education"], "everyone": []}, "scope"),
            )
            .filter("scope = 'education' OR customer_id IS NOT NULL")
            .distinct()
            .select(F.struct("*").alias("member")),
            warehouse.spark,
        )
        if COUNTED_CUSTOMERS_TABLE not in warehouse:
            return members_df
        counted_df = lookup(
            warehouse[COUNTED_CUSTOMERS_TABLE], members_df, "member", "left_semi"
        )
        return materialize(members_df.join(counted_df, "member", "left_anti"))

    def update_counts(batch_df: DataFrame, txn: Transaction) -> None:
        new_members_df = get_new_members(batch_df)
        existing_dfs = (
            [warehouse[CUSTOMER_COUNTS_TABLE]]
            if CUSTOMER_COUNTS_TABLE in warehouse
            else []
        )
        total_customers = F.expr("max(IF(scope = 'everyone', customers, NULL))").over(
            Window.partitionBy()
        )
        counts_df = (
            union_all(
                [
                    new_members_df.selectExpr("member.*", "1L AS customers"),
                    *existing_dfs,
                ]
            )
            .groupBy("scope", "education")
            .agg(*sums("customers"))
            .withColumn("pct_of_customers", percentage("customers", total_customers))
        )
        if existing_dfs:
            txn.replace_partitions(CUSTOMER_COUNTS_TABLE, WHOLE_TABLE, counts_df)
        else:
            txn.replace(CUSTOMER_COUNTS_TABLE, counts_df)
        txn.append(COUNTED_CUSTOMERS_TABLE, new_members_df)
        txn.define_view(SHARE_VIEW, _EDUCATION_SHARES_VIEW)

    input_df = facts_df.select("customer_id", "socio_id")
    return start_stream(
        input_df,
        warehouse,
        CUSTOMER_COUNTS_TABLE,
        update_counts,
        stateful=False,
        every=every,
    )


def start_sliding_kpis(
    change_log_df: DataFrame,
    dimensions: Tables,
    warehouse: Warehouse,
    every: str | None = None,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
) -> StreamingQuery:
    """Track spend and conversion of new purchases by discount use over sliding UTC windows."""
    fact_columns = ["changed_at", "spend_per_txn", "visits"]
    star_join = StreamingStarJoin(
        SHOP_STAR.providing("discount_used"),
        dimensions,
        ["discount_used", *fact_columns],
    )

    def upsert_windows(batch_df: DataFrame, txn: Transaction) -> None:
        delta_df = materialize(
            star_join.weighted(batch_df)
            .withColumn(
                "window_start",
                F.window("changed_at", window_duration, slide_duration)["start"],
            )
            .groupBy(*_WINDOW_KEY)
            .agg(*kpi_totals())
        )

        def apply_delta(existing_df: DataFrame) -> DataFrame:
            return with_kpis(
                union_all([existing_df, delta_df])
                .groupBy(*_WINDOW_KEY)
                .agg(*sums(*TOTAL_COLUMNS))
            )

        if WINDOWS_TABLE in warehouse:
            txn.rewrite(WINDOWS_TABLE, delta_df, apply_delta)
        else:
            txn.replace(
                WINDOWS_TABLE, with_kpis(delta_df), by_period("window_start", WEEK)
            )

    inserts_df = get_distinct_inserts(change_log_df, ["discount_id", *fact_columns])
    return start_stream(
        inserts_df, warehouse, WINDOWS_TABLE, upsert_windows, stateful=True, every=every
    )


def stream_conversion_by_month(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream the source's purchases into the live monthly KPI table and return that table."""
    tables = open_tables(spark, source)
    warehouse = open_warehouse(spark, location)
    facts_df = replay_as_stream(tables, "fact_sales", warehouse, batches)
    start_monthly_kpis(facts_df, tables, warehouse).awaitTermination()
    return warehouse[MONTHLY_TABLE].select(*MONTHLY_KPI_COLUMNS)


def stream_customer_share(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream the source's purchases into the live customer share and return the final shares."""
    tables = open_tables(spark, source)
    warehouse = open_warehouse(spark, location)
    facts_df = replay_as_stream(tables, "fact_sales", warehouse, batches)
    start_customer_share(facts_df, tables, warehouse).awaitTermination()
    return warehouse[SHARE_VIEW]


def stream_sliding_kpis(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream the source's change log and return KPIs for 24-hour windows with a 6-hour slide."""
    tables = open_tables(spark, source)
    warehouse = open_warehouse(spark, location)
    change_log_df = replay_as_stream(tables, "fact_changes", warehouse, batches)
    start_sliding_kpis(change_log_df, tables, warehouse).awaitTermination()
    return warehouse[WINDOWS_TABLE].select(
        *_WINDOW_KEY, "purchases", "avg_spend", "conv_rate_percent"
    )
