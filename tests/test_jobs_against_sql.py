"""Every job that has an equivalent SQL statement must return the same rows as it does on DuckDB.

Run on the smallest scale factor and on the tables with nulls, repeated rows
and repeated keys when that folder is present.
"""

import os

import pytest

from monthcast.plans import cleaning_jobs as C
from monthcast.plans import forecast_jobs as FJ
from monthcast.plans import incremental_jobs as I
from monthcast.plans import panel_jobs as P
from monthcast.plans import seasonal_jobs as S

from monthcast.streaming.panel_stream import MONTHLY_SALES_STREAM_SQL, monthly_sales_stream

from conftest import data_root, duck_for
from helpers import assert_same_rows, spark_rows

CASES = [
    (P.monthly_sales_by_category, P.MONTHLY_SALES_BY_CATEGORY_SQL),
    (P.overall_monthly_sales, P.OVERALL_MONTHLY_SALES_SQL),
    (P.series_lengths, P.SERIES_LENGTHS_SQL),
    (P.rolling_window_choice, P.ROLLING_WINDOW_CHOICE_SQL),
    (P.holdout_months, P.HOLDOUT_MONTHS_SQL),
    (P.lag_features, P.LAG_FEATURES_SQL),
    (P.trailing_means, P.TRAILING_MEANS_SQL),
    (P.series_gaps, P.SERIES_GAPS_SQL),
    (P.top_category_series, P.TOP_CATEGORY_SERIES_SQL),
    (P.panel_preview, P.PANEL_PREVIEW_SQL),
    (P.segment_monthly_sales, P.SEGMENT_MONTHLY_SALES_SQL),
    (P.monthly_sales_by_order_date, P.MONTHLY_SALES_BY_ORDER_DATE_SQL),
    (P.monthly_quantity_by_category, P.MONTHLY_QUANTITY_BY_CATEGORY_SQL),
    (P.feature_table_job, P.FEATURE_TABLE_SQL),
    (P.product_feature_table, P.PRODUCT_FEATURE_TABLE_SQL),
    (P.train_test_split, P.TRAIN_TEST_SPLIT_SQL),
    (P.split_summary, P.SPLIT_SUMMARY_SQL),
    (P.one_hot_categories, P.ONE_HOT_CATEGORIES_SQL),
    (P.naive_baseline_rmse, P.NAIVE_BASELINE_RMSE_SQL),
    (P.late_arrivals_by_month, P.LATE_ARRIVALS_BY_MONTH_SQL),
    (FJ.holdout_set_export, P.HOLDOUT_SET_EXPORT_SQL),
    (S.seasonal_totals_by_year, S.SEASONAL_TOTALS_BY_YEAR_SQL),
    (S.seasonal_totals_by_category, S.SEASONAL_TOTALS_BY_CATEGORY_SQL),
    (S.monthly_sales_distribution, S.MONTHLY_SALES_DISTRIBUTION_SQL),
    (S.monthly_category_distribution, S.MONTHLY_CATEGORY_DISTRIBUTION_SQL),
    (S.distribution_outliers, S.DISTRIBUTION_OUTLIERS_SQL),
    (C.clean_order_lines, C.CLEAN_ORDER_LINES_SQL),
    (C.clean_store_ledger, C.CLEAN_STORE_LEDGER_SQL),
    (C.ledger_monthly_units, C.LEDGER_MONTHLY_UNITS_SQL),
    (C.ledger_feature_table, C.LEDGER_FEATURE_TABLE_SQL),
    (C.sales_text_coercion, C.SALES_TEXT_COERCION_SQL),
    (C.lenient_date_parse, C.LENIENT_DATE_PARSE_SQL),
    (C.year_month_strict_parse, C.YEAR_MONTH_STRICT_PARSE_SQL),
    (C.cleaning_loss_summary, C.CLEANING_LOSS_SUMMARY_SQL),
    (C.date_column_detection, C.DATE_COLUMN_DETECTION_SQL),
    (C.duplicate_delivery_report, C.DUPLICATE_DELIVERY_REPORT_SQL),
    (monthly_sales_stream, MONTHLY_SALES_STREAM_SQL),
    (I.monthly_panel_upsert, I.MONTHLY_PANEL_UPSERT_SQL),
    (C.category_label_variants, C.CATEGORY_LABEL_VARIANTS_SQL),
    (P.model_matrix, P.MODEL_MATRIX_SQL),
    (FJ.align_requests_to_model, FJ.ALIGN_REQUESTS_TO_MODEL_SQL),
    (FJ.scoring_schema_report, FJ.SCORING_SCHEMA_REPORT_SQL),
    (FJ.empty_input_guard, FJ.EMPTY_INPUT_GUARD_SQL),
    (C.ledger_order_reconciliation, C.LEDGER_ORDER_RECONCILIATION_SQL),
]


def _folders():
    root = data_root()
    out = [f"{root}/sf0.001"]
    odd = os.path.join(os.path.dirname(root), "odd") if not os.path.isdir(f"{root}/odd") else f"{root}/odd"
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("folder", _folders(), ids=lambda f: os.path.basename(f))
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_sql(spark, job, sql, folder):
    df = job(spark, folder)
    con = duck_for(folder)
    cur = con.execute(sql)
    assert [d[0] for d in cur.description] == df.columns
    # An average of squares depends, in its last bits, on the order of the rows.
    assert_same_rows(spark_rows(df), cur.fetchall(), rel=1e-12 if job is P.naive_baseline_rmse else 0.0)
