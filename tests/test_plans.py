"""Checks on physical plans: pruned scans, map-side aggregation, no single-partition windows."""

import re

from monthcast.operators.distribution import _ranked_values
from monthcast.operators.features import feature_table
from monthcast.plans.common import category_panel
from monthcast.plans import panel_jobs
from monthcast.plans.seasonal_jobs import strict_records


def _executed(df) -> str:
    df.collect()  # let adaptive execution settle the final plan
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(spark, df) -> str:
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_panel_reads_three_columns_and_sums_before_the_shuffle(spark, sf_small):
    df = panel_jobs.monthly_sales_by_category(spark, sf_small)
    plan = _formatted(spark, df)
    assert re.findall(r"ReadSchema: (struct<[^\n]*>)", plan) == ["struct<Category:string,Sales:string,YearMonth:string>"]
    assert "partial_sum" in plan
    assert plan.count("Exchange hashpartitioning") + plan.count("Exchange (") >= 1
    assert "SinglePartition" not in plan


def test_no_window_runs_in_a_single_partition(spark, sf_small):
    plans = [
        # where box statistics rank values; the table they return is read from what was written
        _executed(_ranked_values(strict_records(spark, sf_small, keep=()), ["month"], "sales", None)),
        _executed(_ranked_values(strict_records(spark, sf_small, keep=()), ["month"], "sales", 4)),
        _executed(feature_table(category_panel(spark, sf_small))[0]),
        _executed(panel_jobs.series_gaps(spark, sf_small)),
    ]
    for plan in plans:
        windows = [line for line in plan.splitlines() if re.search(r"\bWindow \[", line)]
        assert windows
        for line in windows:
            assert not re.search(r"\], \[\], \[", line), line
        assert "SinglePartition" not in plan
