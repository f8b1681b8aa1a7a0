"""Tests for the physical plan properties that determine whether a job scales to large data."""

import re
from datetime import timedelta

import pytest

from tests.compare import assert_matches_reference_sql
from tests.samples import Line, at, write_rows
from tillhouse.jobs.incremental_scores import CustomerState
from tillhouse.models.recommend import Recommender
from tillhouse.operators.cooccurrence import find_frequent_pairs
from tillhouse.operators.joins import BROADCAST_BYTES_CONF, lookup_join
from tillhouse.operators.ordering import TOP_LIST_ROWS, add_row_numbers_to_table
from tillhouse.plans import quality, star
from tillhouse.queries import dashboard
from tillhouse.queries.common import RUN_DATE, read_sales, create_silver_warehouse
from tillhouse.queries.sales import top_products_per_segment
from tillhouse.schemas import LINE_SCHEMA
from tillhouse.scratch import checkpoint
from tillhouse.sources.inputs import read_input
from tillhouse.sources.tables import CLEANED_TRANSACTIONS


@pytest.fixture
def data_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def with_checkpointed_plans(spark, monkeypatch) -> None:
    """Print each plan before a checkpoint truncates its lineage, so `plan_of` captures it too."""
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def explain_and_checkpoint(df):
        df.explain("formatted")
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", explain_and_checkpoint)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir, plan_of):
    plan = plan_of(dashboard.sales_by_month(spark, data_dir))
    assert "GreaterThan(quantity,0)" in plan and "GreaterThan(price,0.0)" in plan
    assert "description" not in plan and "Python" not in plan


def test_order_line_fact_is_built_without_shuffle(spark, data_dir, plan_of):
    assert "Exchange" not in plan_of(read_sales(spark, data_dir))
    sales = create_silver_warehouse(spark, data_dir).read(CLEANED_TRANSACTIONS)
    dim_date = checkpoint(star.dim_date(sales, RUN_DATE))
    fact = star.build_order_lines(
        add_row_numbers_to_table(sales, "id"),
        star.build_dim_product(sales),
        dim_date,
        "id",
    )
    assert ") Exchange" not in plan_of(fact)


def test_order_line_ids_are_assigned_without_materializing_input(
    spark, data_dir, plan_of
):
    plan = plan_of(star.fact_order_line(read_sales(spark, data_dir), RUN_DATE))
    assert "invoice_lines.parquet" in plan and ") Exchange" not in plan


@pytest.mark.usefixtures("with_checkpointed_plans")
def test_small_incremental_load_does_not_shuffle_invoice_history(
    spark, warehouse, data_dir, capsys
):
    state = CustomerState(warehouse)
    state.start(read_sales(spark, data_dir))
    capsys.readouterr()
    state.apply(read_input(spark, data_dir, "line_feed"))
    plans = capsys.readouterr().out.split("== Physical Plan ==")
    (plan,) = (plan for plan in plans if "scored_invoices" in plan)
    assert re.search(
        r"BroadcastHashJoin LeftSemi.*\n(?:.*Filter.*\n)?.*Scan parquet", plan
    )


@pytest.mark.usefixtures("with_checkpointed_plans")
def test_top_n_limit_is_applied_before_shuffle(spark, data_dir, plan_of):
    assert "TakeOrderedAndProject" in plan_of(dashboard.top_products(spark, data_dir))
    assert "row_number(), 15, Partial" in plan_of(
        top_products_per_segment(spark, data_dir)
    )


@pytest.mark.usefixtures("with_checkpointed_plans")
def test_scoring_avoids_single_partition_shuffle(spark, tmp_path, plan_of):
    timestamps = (
        at("2024-01-01") + timedelta(hours=hours) for hours in range(2 * TOP_LIST_ROWS)
    )
    lines = [
        Line(invoicedate=ts, price=n + 1.0, customer_id=n)
        for n, ts in enumerate(timestamps)
    ]
    write_rows(tmp_path / "invoice_lines.parquet", lines, LINE_SCHEMA)
    plans = plan_of(dashboard.segment_counts(spark, str(tmp_path)))
    assert "rangepartitioning(column" in plans
    for operator in ("SinglePartition", "Window", "Cartesian", "NestedLoop", "Python"):
        assert operator not in plans


def test_lookup_is_broadcast_only_when_measured_size_is_below_threshold(
    spark, configure, plan_of
):
    configure(BROADCAST_BYTES_CONF, 100_000)
    configure("spark.sql.autoBroadcastJoinThreshold", 1)
    small_df, large_df = (
        spark.range(100).selectExpr("id", f"repeat('x', {n}) text") for n in (1, 5_000)
    )
    assert "SortMergeJoin" not in plan_of(
        lookup_join(spark.range(1_000), small_df, "id")
    )
    assert "SortMergeJoin" in plan_of(lookup_join(spark.range(1_000), large_df, "id"))


def test_duplicate_detection_partition_count_scales_with_input(
    spark, tmp_path, configure, plan_of
):
    configure("spark.tillhouse.partitionBytes", 10_000)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 70)
    partition_counts = []
    for size in (500, 2_000):
        lines = [Line(str(n % (size - 100)), description=None) for n in range(size)]
        write_rows(tmp_path / "invoice_lines.parquet", lines, LINE_SCHEMA)
        duplicates = quality.repeated_lines(read_sales(spark, str(tmp_path)))
        plan = plan_of(duplicates)
        pre_shuffle_plan = plan.split("\n\n")[0].split("Exchange")[1]
        assert "Aggregate" not in pre_shuffle_plan
        partition_counts += map(int, re.findall(r"hashpartitioning\(.*, (\d+)\)", plan))
        assert_matches_reference_sql(duplicates, "repeated_lines", tmp_path)
    small_input_partitions, large_input_partitions = partition_counts
    assert large_input_partitions > 3 * small_input_partitions


def test_recommender_does_not_shuffle_individual_product_scores(
    spark, data_dir, plan_of
):
    plan = plan_of(Recommender(read_sales(spark, data_dir)).recommend())
    shuffle_keys = re.findall(r"hashpartitioning\((.*)\)", plan)
    assert shuffle_keys and not any(
        "customer_id" in key and "popularity" in key for key in shuffle_keys
    )


@pytest.mark.usefixtures("with_checkpointed_plans")
def test_frequent_pairs_partition_count_scales_with_input(spark, configure, plan_of):
    configure("spark.tillhouse.partitionBytes", 10_000)
    partition_counts = []
    for size in (800, 3_200):
        basket_items = spark.range(size).selectExpr(
            "id div 10 AS basket", "id % 50 AS item"
        )
        plans = plan_of(find_frequent_pairs(basket_items, min_count=3))
        partition_counts += map(
            int, re.findall(r"hashpartitioning\(id#\w+, part#\w+, (\d+)\)", plans)
        )
    small_input_partitions, large_input_partitions = partition_counts
    assert large_input_partitions > 3 * small_input_partitions
