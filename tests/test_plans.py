"""Physical plans keep the properties the jobs rely on at scale."""

import pytest

from netlens.plans.catalog import QUERIES


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def test_latest_sample_is_a_hash_aggregate(spark, root):
    plan = plan_of(QUERIES["latest_samples"](spark, root))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_session_pipeline_shuffles_captures_once(spark, root):
    df = QUERIES["assemble_sessions"](spark, root)
    plan = plan_of(df)
    assert plan.count("captures.parquet") == 1
    assert plan.count("REPARTITION_BY_COL") == 1
    formatted = df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "StringStartsWith(device_id,hw-)" in formatted
    assert "In(command," in formatted


def test_replay_reads_captures_once(spark, root):
    plan = plan_of(QUERIES["huawei_presence_replay"](spark, root))
    assert plan.count("captures.parquet") == 1


def test_alert_history_joins_on_item_and_time_bucket(spark, root):
    plan = plan_of(QUERIES["alert_history"](spark, root))
    assert "_bucket" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_duplicates_need_no_table_of_all_rows(spark, root):
    plan = plan_of(QUERIES["history_duplicates"](spark, root))
    assert not [line for line in plan.splitlines() if "HashAggregate" in line and "clock" in line]
