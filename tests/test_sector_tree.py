"""Tests for reconciling sector totals with their sub-sectors, regardless of data skew across states."""

from flowlens.plans.quality.jobs import sector_tree_check
from tests.support import (
    assert_rows_equal,
    append_rows,
    get_physical_plan,
    write_tables,
)


def test_sector_tree_check_uses_one_shuffle_and_includes_all_rows_of_skewed_quarter(
    spark, tmp_path
):
    gdp_rows = [
        ("abs", "2023-01-01", code, "2", f"State {n}")
        for n in range(40)
        for code in ("p0", "p1")
    ]
    catalog_rows = [("p0", "production"), ("p1", "production")]
    data_dir = write_tables(
        tmp_path, {"gdp_quarterly": gdp_rows, "sector_catalog": catalog_rows}
    )
    _, *shuffle_subplans = get_physical_plan(sector_tree_check(spark, data_dir)).split(
        "Exchange hashpartitioning"
    )
    assert len(shuffle_subplans) == 1 and "Aggregate" not in shuffle_subplans[0]

    append_rows(
        tmp_path, "gdp_quarterly", [("abs", "2023-03-31", "p1", "1", "State 0")] * 100
    )
    result_df = sector_tree_check(spark, data_dir).select(
        "state", "children", "residual"
    )
    assert_rows_equal(
        result_df, [(f"State {n}", 1, 0 if n else -100) for n in range(40)]
    )
