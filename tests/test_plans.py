"""Test physical plan properties and checkpoint settings that matter on a cluster."""

import re
from types import SimpleNamespace

import pytest

from deedlens.named_queries import QUERIES
from deedlens.runtime import (
    CHECKPOINT_DIR_KEY,
    checkpoint,
    new_work_dir,
    get_shared_dir,
)
from tests.physical_plans import iter_plan_nodes, get_plan_text, count_shuffled_rows


@pytest.mark.parametrize("name", ["clean_sales", "staged_sales", "canonicalize_region"])
def test_cleaning_avoids_python_udfs_and_does_not_shuffle_sales(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    assert result_df.toArrow().num_rows > 20_000
    assert count_shuffled_rows(result_df) < 100
    assert not re.search("Python|Arrow|SortMergeJoin", get_plan_text(result_df))


def test_filter_on_parsed_column_does_not_repeat_parsing(spark, data_dir):
    nodes = iter_plan_nodes(QUERIES["clean_sales"](spark, data_dir))
    filters = [node.simpleString(999) for node in nodes if node.nodeName() == "Filter"]
    assert filters and not any("regexp" in condition for condition in filters)


def test_mart_scan_uses_column_pruning_and_predicate_pushdown(spark, data_dir):
    nodes = iter_plan_nodes(QUERIES["seasonal_patterns"](spark, data_dir))
    [scan] = [node for node in nodes if node.nodeName().startswith("Scan")]
    assert "GreaterThan(price,0.0)" in scan.metadata().apply("PushedFilters")
    columns = list(scan.requiredSchema().names())
    assert columns == ["region_ar", "region_en", "year", "quarter", "area", "price"]


def test_checkpoints_and_work_dirs_use_configured_directory(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY)
    assert checkpoint(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert new_work_dir(spark, "test").startswith(checkpoint_dir)


def test_cluster_without_shared_directory_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
