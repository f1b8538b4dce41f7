"""Tests for physical plan properties that affect cluster performance but are not visible in query results."""

import re
from types import SimpleNamespace

import pytest

from tests.support.compare import assert_same_rows
from tests.support.rows import values
from tickloom.operators.joins import cross_join_runs
from tickloom.plans.catalog import QUERIES
from tickloom.workspace import (
    BROADCAST_ROWS_SETTING,
    SHARED_FOLDER_SETTING,
    broadcast_if_small,
    new_temp_path,
    get_shared_folder,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def query_plan(spark, odd_tables, plan_of):
    return lambda name: plan_of(QUERIES[name](spark, odd_tables))


def extract_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_ticks_are_hash_aggregated_before_any_shuffle_or_sort(query_plan):
    plan = query_plan("multi_timeframe_bars")
    operators = extract_plan_operators(plan)
    assert operators.index("HashAggregate") < operators.index("Exchange")
    assert "Sort" not in operators
    assert operators.count("Scan") == 1
    assert "ingest_ts" not in plan


def test_indicators_use_one_shuffle_one_sort_and_one_python_eval(query_plan):
    operators = extract_plan_operators(query_plan("indicators_per_load"))
    assert [
        operators.count(operator)
        for operator in ("Exchange", "Sort", "ArrowEvalPython")
    ] == [1, 1, 1]


def test_range_scan_pushes_down_timeframe_and_timestamp_filters(query_plan):
    filters = " ".join(re.findall(r"PushedFilters: .*", query_plan("bar_range_scan")))
    assert all(
        expr in filters
        for expr in (
            "In(timeframe",
            "GreaterThanOrEqual(bar_ts",
            "LessThanOrEqual(bar_ts",
        )
    )


def test_each_payload_and_tick_is_parsed_once(query_plan):
    assert query_plan("subscribed_ticks").count("from_json(") == 2


@pytest.mark.parametrize(
    "name",
    ["request_grid", "indicators_as_of", "rollup_reconcile", "live_batch_reconcile"],
)
def test_time_based_joins_are_equi_joins(query_plan, name):
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        extract_plan_operators(query_plan(name))
    )


@pytest.mark.parametrize(
    ("max_rows", "join"), [(10, "BroadcastHashJoin"), (9, "SortMergeJoin")]
)
def test_broadcast_if_small_respects_row_threshold(spark, plan_of, max_rows, join):
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS_SETTING, max_rows)
    assert join in extract_plan_operators(
        plan_of(session.range(100).join(broadcast_if_small(session.range(10)), "id"))
    )


@pytest.mark.parametrize("name", ["subscribed_ticks", "tick_unit_repair"])
def test_token_join_key_is_salted_when_broadcast_is_disabled(
    spark, odd_tables, plan_of, name
):
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS_SETTING, 0)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    salted_df = QUERIES[name](session, odd_tables)
    token_shuffles = re.findall(r"hashpartitioning\(.*token.*", plan_of(salted_df))
    # The only unsalted exchange deduplicates the subscription tokens.
    assert token_shuffles and sum("_salt" not in keys for keys in token_shuffles) == (
        name == "subscribed_ticks"
    )
    assert_same_rows(salted_df, QUERIES[name](spark, odd_tables))


@pytest.mark.parametrize("name", ["indicators_as_of", "tick_indicator_join"])
def test_as_of_queries_scan_ticks_once_after_building_bars(query_plan, name):
    assert len(re.findall(r"ReadSchema: .*\bts:timestamp", query_plan(name))) == 1


@pytest.mark.parametrize("name", ["trend_screener", "market_breadth"])
def test_unlisted_symbols_are_filtered_before_window_functions(query_plan, name):
    operators = extract_plan_operators(query_plan(name))
    assert operators.index("BroadcastHashJoin") < operators.index("Window")


@pytest.mark.parametrize("inline_runs", [3, 2])
def test_cross_join_runs_returns_all_pairs_regardless_of_inline_limit(
    spark, inline_runs
):
    joined_df = cross_join_runs(
        spark.range(20), spark.range(3).toDF("run_id"), "id", inline_runs
    )
    assert values(joined_df, by="id run_id") == [
        (row_id, run_id) for row_id in range(20) for run_id in range(3)
    ]


def test_temp_path_is_under_the_session_shared_folder(spark):
    assert new_temp_path(spark, "trial").startswith(
        f"{get_shared_folder(spark)}/trial-"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_a_local_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
