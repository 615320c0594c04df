"""Test that the per-row cost of publishing a delivery stays low."""

from hashlib import md5
from unittest.mock import patch

from deedlens.jobs.reload import SalesByFile
from deedlens.operators import quantiles
from deedlens.plans.marts.definitions import SEASONAL_MART
from deedlens.plans.marts.together import build_together
from tests.builders import (
    record,
    records,
    regions,
    sale,
    sales,
    make_staged_sales,
    values,
)


def test_mart_median_search_uses_only_numeric_columns(spark):
    staged_df = make_staged_sales(
        spark, [sale(price=1.0), sale(price=4.0), sale(region_ar=None, city=None)]
    )
    with patch.object(quantiles, "_Summary", wraps=quantiles._Summary) as summary_spy:
        seasonal_df = build_together(staged_df).marts[SEASONAL_MART.name]
    assert values(seasonal_df, "median_price") == {2.5: 1, 1000.0: 1}
    [input_df] = [
        call.args[0]
        for call in summary_spy.call_args_list
        if "median_price" in call.args[2]
    ]
    assert {dtype for _, dtype in input_df.dtypes} == {"bigint", "double"}


def test_partition_key_is_file_name_hash_for_listed_and_unlisted_files(
    spark, tmp_path, at_both_sizes
):
    table = SalesByFile(spark, str(tmp_path))
    table.load(sales(spark, [sale(source_file="a")]))
    delivery_df = records(spark, [record(source_file="b"), record(source_file="c")])
    table.reload(delivery_df, regions(spark), delivery_df.filter("source_file = 'b'"))
    expected = {f"file_key={md5(name.encode()).hexdigest()}" for name in "abc"}
    assert {
        partition_dir.name for partition_dir in tmp_path.glob("file_key=*")
    } == expected
