"""Sketches and samples stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tablekeeper.plans.invoices.queries import approx_rolling_buyers
from tablekeeper.plans.merchants.queries import approx_merchant_spend_quantiles
from tablekeeper.plans.merchants.sql import ROLLING_SPEND
from tablekeeper.plans.operations.queries import MONITORED_KEYS, approx_hot_keys
from tablekeeper.plans.promotions.audits import draw_audit_sample
from tablekeeper.plans.promotions.queries import (
    approx_promo_item_reach,
    promo_history_audit_sample,
)
from tablekeeper.sources.tables import read_table
from tests.comparing import assert_same_rows, fetch


@pytest.fixture(params=["sample", "odd"])
def folder(request, data, odd_tables):
    return odd_tables if request.param == "odd" else str(data / "sf0.1")


def assert_close(actual, expected, rel_tol):
    actual, expected = (
        {key: counts for key, *counts in rows} for rows in (actual, expected)
    )
    assert actual.keys() == expected.keys()
    for key in expected:
        for estimate, count in zip(actual[key], expected[key], strict=True):
            assert abs(estimate - count) <= (
                max(count * rel_tol, 2) if count else 0
            ), key


def test_approx_rolling_buyers_within_tolerance(spark, folder):
    exact_sql = """
        WITH seen AS (SELECT DISTINCT CAST(invoice_date AS DATE) AS day, customer_number AS buyer FROM invoices)
        SELECT d.day, count(buyer) FILTER (seen.day = d.day), count(DISTINCT buyer)
        FROM (SELECT DISTINCT day FROM seen WHERE buyer IS NOT NULL) d
        JOIN seen ON seen.day BETWEEN d.day - 29 AND d.day GROUP BY 1"""
    assert_close(
        approx_rolling_buyers(spark, folder).collect(), fetch(folder, exact_sql), 0.05
    )


def test_approx_item_reach_within_tolerance(spark, folder):
    expected = fetch(
        folder,
        """
        SELECT promotion_code, count(DISTINCT item_number) FILTER (live), count(DISTINCT item_number) FILTER (NOT live),
          count(DISTINCT item_number), count(*)
        FROM (SELECT *, true AS live FROM promo_items UNION ALL SELECT *, false FROM promo_items_history)
        WHERE promotion_code IS NOT NULL AND item_number IS NOT NULL GROUP BY 1""",
    )
    actual = approx_promo_item_reach(spark, folder).collect()
    assert_close(actual, expected, 0.1)
    assert {row[0]: row[-1] for row in actual} == {row[0]: row[-1] for row in expected}


def test_approx_spend_quantiles_within_rank_tolerance(spark, folder):
    month = "CAST(date_trunc('month', invoice_day) AS DATE)"
    spend_by_month = dict(
        fetch(
            folder,
            f"SELECT {month}, list(spend ORDER BY spend) FROM ({ROLLING_SPEND}) GROUP BY 1",
        )
    )
    actual = approx_merchant_spend_quantiles(spark, folder).collect()
    assert sorted(row[:2] for row in actual) == [
        (month, pct) for month in sorted(spend_by_month) for pct in (25, 50, 75, 90, 99)
    ]
    for month, percentile, count, spend in actual:
        min_rank = bisect_left(spend_by_month[month], spend) + 1
        max_rank = bisect_right(spend_by_month[month], spend)
        tolerance = 0.005 * count + 1
        assert count == len(spend_by_month[month]) and min_rank <= max_rank
        assert min_rank - tolerance <= percentile * count / 100 <= max_rank + tolerance


def test_approx_hot_keys_reports_frequent_keys_within_tolerance(spark, folder):
    actual = approx_hot_keys(spark, folder).collect()
    for table, key in MONITORED_KEYS.items():
        counts = dict(
            fetch(
                folder,
                f"SELECT CAST({key} AS VARCHAR), count(*) FROM {table} WHERE {key} IS NOT NULL GROUP BY 1",
            )
        )
        total, reported = sum(counts.values()), {
            row.key_value: row for row in actual if row.source == table
        }
        assert {
            value for value, count in counts.items() if count >= 0.01 * total
        } <= reported.keys()
        for value, row in reported.items():
            assert (
                row.source_rows == total
                and abs(row.estimated_rows - counts[value])
                <= 0.005 * total
                <= counts[value]
            )


def test_stratified_audit_sample_is_uniform_and_deterministic(spark, folder):
    strata_sql = "SELECT promotion_code, list_sort(list(DISTINCT transaction_number)) FROM promo_items_history GROUP BY 1"
    strata = dict(fetch(folder, strata_sql))
    sample = promo_history_audit_sample(spark, folder).collect()
    sample_sizes = Counter(row.promotion_code for row in set(sample))
    assert sample_sizes == {
        code: min(len(txn_numbers), 5) for code, txn_numbers in strata.items()
    }
    assert all(
        (size, weight) == (len(strata[code]), size / sample_sizes[code])
        for code, _, size, weight in sample
    )
    relative_ranks = [
        (strata[code].index(txn_number) + 0.5) / size
        for code, txn_number, size, _ in sample
    ]
    assert (
        abs(sum(relative_ranks) / len(relative_ranks) - 0.5)
        <= 1.5 / len(relative_ranks) ** 0.5
    )

    history_df = read_table(spark, folder, "promo_items_history")
    assert_same_rows(
        draw_audit_sample(history_df.union(history_df).repartition(5)), sample
    )
