"""Tests that sketch-based approximate aggregates are within tolerance of exact results."""

from math import ceil, floor

import pytest
from pyspark.sql import functions as F

from ordercast.operators import estimates
from ordercast.queries import orders
from ordercast.queries.orders_sql import TYPED_LINES
from tests.support import run_sql


@pytest.fixture(params=["data", "awkward_data"])
def tables(request):
    return request.getfixturevalue(request.param)


def is_within_rank_tolerance(estimate, values, quantile):
    """Return whether ``estimate`` is within 1% rank error of the given ``quantile`` of ``values``."""
    values, n = sorted(values), len(values)
    return (
        values[max(floor((quantile - 0.01) * n), 1) - 1]
        <= estimate
        <= values[min(ceil((quantile + 0.01) * n), n - 1)]
    )


def test_approx_distinct_counts_are_within_tolerance(spark, tables):
    _, exact = run_sql(
        tables,
        f"""SELECT supplier, year(order_date), count(*), count(DISTINCT product_id), count(DISTINCT order_number)
            FROM ({TYPED_LINES}) WHERE supplier IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2""",
    )
    estimated = {
        row[:3]: row[3:] for row in orders.approx_item_counts(spark, tables).collect()
    }
    assert estimated == {row[:3]: pytest.approx(row[3:], rel=0.04) for row in exact}


def test_approx_quartiles_and_iqr_fences(spark, tables):
    _, exact = run_sql(
        tables,
        f"""SELECT product_id, list(quantity) FROM ({TYPED_LINES})
            WHERE product_id IS NOT NULL AND quantity IS NOT NULL GROUP BY 1""",
    )
    estimated = {
        row[0]: row[1:] for row in orders.approx_iqr_fences(spark, tables).collect()
    }
    assert len(estimated) == len(exact)
    for product_id, values in exact:
        n_lines, q1, median, q3, *fences = estimated[product_id]
        assert n_lines == len(values) and fences == [
            q1 - 1.5 * (q3 - q1),
            q3 + 1.5 * (q3 - q1),
        ]
        assert all(
            is_within_rank_tolerance(estimate, values, quantile)
            for estimate, quantile in ((q1, 0.25), (median, 0.5), (q3, 0.75))
        )


def test_approx_audit_profile_is_within_tolerance(spark, tables):
    from_clause = (
        f"FROM ({TYPED_LINES}) WHERE product_id IS NOT NULL AND order_date IS NOT NULL"
    )
    quantities = [
        row[0] for row in run_sql(tables, f"SELECT quantity {from_clause}")[1]
    ]
    day_counts = [
        row[0]
        for row in run_sql(
            tables,
            f"SELECT count(DISTINCT order_date) {from_clause} GROUP BY product_id",
        )[1]
    ]
    valid_quantities = [quantity for quantity in quantities if quantity is not None]
    profile = orders.approx_audit_profile(spark, tables).first()
    exact = (
        len(quantities),
        1 - len(valid_quantities) / len(quantities),
        sum(quantity < 0 for quantity in valid_quantities),
        len(day_counts),
    )
    assert profile[:4] == pytest.approx(exact)
    assert is_within_rank_tolerance(
        profile["days_p25"], day_counts, 0.25
    ) and is_within_rank_tolerance(profile["days_median"], day_counts, 0.5)
    assert is_within_rank_tolerance(profile["median_quantity"], valid_quantities, 0.5)


def test_approx_audit_profile_handles_empty_input(spark, empty_data):
    assert orders.approx_audit_profile(spark, empty_data).first() == (
        0,
        None,
        0,
        0,
        None,
        None,
        None,
    )


def test_estimates_are_accurate_for_large_group_across_many_partitions(spark):
    lines = spark.range(0, 1_000_000, 1, 64).select(
        F.lit(None).cast("string").alias("product_id"),
        F.lit("s").alias("supplier"),
        F.current_date().alias("order_date"),
        F.col("id").cast("string").alias("order_number"),
        F.col("id").cast("double").alias("quantity"),
    )
    assert estimates.estimate_supplier_item_counts(lines).first()[3:] == (
        0,
        pytest.approx(1_000_000, rel=0.04),
    )
    quartiles = estimates.estimate_quantity_fences(
        lines.fillna({"product_id": "a"})
    ).first()[2:5]
    assert quartiles == pytest.approx((250_000, 500_000, 750_000), abs=2_000)
