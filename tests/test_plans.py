"""Tests for the physical plan properties needed to handle daily data volumes."""

import re
from types import SimpleNamespace

import pytest

from waferline import scratch
from waferline.cli import named_queries
from waferline.sources import files

CORE_QUERIES = [
    "interval_join_readings",
    "sensor_step_stats",
    "fact_process_measurements",
    "etch_yield_view",
    "yield_over_time",
    "unmatched_readings",
    "scan_yield_csv",
    "running_yield",
    "trace_shape_summary",
    "align_sensor_traces",
]


@pytest.fixture
def plan_of(spark, settings, sample_dir, monkeypatch):
    """Provide the physical plans of a query and its materialised steps, with auto-broadcast disabled."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )
    captured_dfs, original_copy = [], scratch._copy
    monkeypatch.setattr(
        scratch,
        "_copy",
        lambda *args: captured_dfs.append(args[1]) or original_copy(*args),
    )

    def get_plan(query_name: str) -> str:
        captured_dfs.append(named_queries()[query_name](spark, sample_dir))
        return "".join(
            df._jdf.queryExecution().executedPlan().toString() for df in captured_dfs
        )

    return get_plan


@pytest.mark.parametrize("name", CORE_QUERIES)
def test_core_plans_use_partitioned_equi_joins_without_python_udfs(plan_of, name):
    assert not re.search(
        "Cartesian|Broadcast|SinglePartition|Python|Pandas", plan_of(name)
    )


def test_readings_are_shuffled_once_by_time_bucket(plan_of):
    exchanges = re.findall(
        r"Exchange hashpartitioning\((.*?)\)", plan_of("interval_join_readings")
    )
    assert len(exchanges) == 2
    assert all("slot" in keys for keys in exchanges)


def test_dashboard_pushes_down_pressure_filter(plan_of):
    pushdown_pattern = r"PushedFilters:.*EqualTo\(sensor_name,Pressure_Torr\)"
    assert re.search(pushdown_pattern, plan_of("etch_yield_view"))


def test_dashboard_filters_steps_before_joining_readings(plan_of):
    lines = plan_of("etch_yield_view").splitlines()
    depths = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    (join_index,) = [
        i for i, line in enumerate(lines) if re.search("Join .*slot", line)
    ]
    subtree_end = next(
        i for i in range(join_index + 1, len(lines)) if depths[i] <= depths[join_index]
    )
    assert re.search(r"step_name#\d+ = Etch", "".join(lines[join_index:subtree_end]))


def test_process_fact_aggregates_readings_once(plan_of):
    assert (
        len(
            re.findall(
                r"HashAggregate.*partial_max", plan_of("fact_process_measurements")
            )
        )
        == 1
    )


def test_traces_are_joined_to_passes_once(plan_of):
    assert len(re.findall("Join .*slot", plan_of("align_sensor_traces"))) == 1


@pytest.mark.parametrize("name", ["running_yield", "step_timeline"])
def test_typical_routes_use_one_shuffle_and_no_joins(plan_of, name):
    plan = plan_of(name)
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_iteration_checkpointer_retains_only_latest_checkpoint(spark):
    checkpointer = scratch.IterationCheckpointer()
    first_df = checkpointer.store(spark.range(3))
    second_df = checkpointer.store(first_df.selectExpr("id + 1 AS id"))
    assert not any(files.exists(spark, file) for file in first_df.inputFiles())
    assert second_df.count() == 3


def test_releasing_copies_deletes_only_files_created_in_its_scope(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.releasing_copies(spark):
        inner_df = scratch.materialize(outer_df)
    assert not any(files.exists(spark, file) for file in inner_df.inputFiles())
    assert outer_df.count() == 3


def test_delete_temp_dir_ignores_non_temporary_directories(spark, tmp_path):
    files.delete_temp_dir(spark, str(tmp_path))
    assert tmp_path.exists()


def test_average_yield_prunes_unused_columns(plan_of):
    assert "ReadSchema: struct<final_yield_percentage:double>" in plan_of(
        "average_yield"
    )


def test_intermediate_results_are_written_under_scratch_root(spark):
    root = scratch.get_scratch_root(spark).removeprefix("file:")
    assert all(
        root in file for file in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
