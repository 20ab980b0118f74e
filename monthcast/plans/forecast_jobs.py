"""Train, evaluate, save, load and apply the boosted-tree forecaster.

Training data is the category-month feature table: at most one row per category
and month, whatever the size of the raw export. Raw rows are reduced by the
panel aggregation before anything else happens, so the cost of a run at scale
is dominated by that one scan and aggregation. MLlib then fits on a frame of
known, small size.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthcast.model.forecaster import (
    GBT_PARAMS,
    Forecaster,
    ForecasterSpec,
    align,
    fit_classifier,
    fit_regressor,
    model_feature_names,
    model_names,
    predict,
    training_frame,
)
from monthcast.operators import evaluate
from monthcast.operators import panel as P
from monthcast.operators import split as S
from monthcast.operators.features import FeatureSpec, feature_table
from monthcast.operators.ordering import with_row_index
from monthcast.plans import sql_parts
from monthcast.plans.common import category_features, order_line_records
from monthcast.session import checkpointed, new_run_dir
from monthcast.sources.csvio import read_csv, write_csv
from monthcast.sources.tables import SCORING_REQUESTS_SCHEMA, scoring_requests, table_path

FEATURE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("period", T.DateType()),
        T.StructField("sales", T.DoubleType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        *[T.StructField(c, T.DoubleType()) for c in ("lag_1", "lag_2", "lag_3", "roll_2", "roll_3", "roll_6")],
    ]
)


@dataclass
class Prepared:
    """The inputs of a training run, all derived from one checkpointed feature table."""

    table: DataFrame
    feature_spec: FeatureSpec
    labelled: DataFrame
    holdout: list[date]
    levels: list[str]
    matrix: DataFrame
    spec: ForecasterSpec


def prepare_table(table: DataFrame, fspec: FeatureSpec, params: dict | None = None) -> Prepared:
    """Split, levels, model matrix and model spec of a (checkpointed) category feature table."""
    labelled, holdout = S.label_split(table)
    levels = S.category_levels(table)
    matrix, kept = S.model_matrix(labelled, fspec.numeric_features, levels)
    spec = ForecasterSpec(
        features=model_names(kept), windows=list(fspec.windows), levels=levels, key="category", params=dict(params or GBT_PARAMS)
    )
    return Prepared(table, fspec, labelled, holdout, levels, matrix, spec)


def prepare(spark: SparkSession, data_dir: str, params: dict | None = None) -> Prepared:
    """Feature table, split, levels and model matrix of the order lines, and the model spec."""
    table, fspec = category_features(spark, data_dir)
    return prepare_table(table, fspec, params)


def model_spec(spark: SparkSession, data_dir: str) -> ForecasterSpec:
    """The feature list, windows and levels a forecaster trained on these order lines uses."""
    table, fspec = category_features(spark, data_dir)
    levels = S.category_levels(table)
    return ForecasterSpec(features=model_feature_names(fspec.numeric_features, levels), windows=list(fspec.windows), levels=levels)


@dataclass
class TrainingRun:
    forecaster: Forecaster
    prepared: Prepared
    out_dir: str
    model_path: str
    predictions_path: str
    holdout_path: str
    features_path: str


_RUNS: dict[tuple, TrainingRun] = {}


def train(spark: SparkSession, data_dir: str, out_dir: str | None = None, params: dict | None = None, estimator=None) -> TrainingRun:
    """Run the whole training job on the order lines in ``data_dir``; see ``train_table``."""
    table, fspec = category_features(spark, data_dir)
    return train_table(spark, table, fspec, out_dir, params, estimator)


def train_table(
    spark: SparkSession,
    table: DataFrame,
    fspec: FeatureSpec,
    out_dir: str | None = None,
    params: dict | None = None,
    estimator=None,
) -> TrainingRun:
    """Train and evaluate the forecaster on a category feature table; write its outputs under ``out_dir``.

    Outputs: ``features`` (feature table with indicators, CSV with header),
    ``holdout`` (complete holdout rows, CSV), ``model`` (the saved forecaster) and
    ``predictions`` (category, period, y_true, y_pred per holdout row, CSV).
    Fails, before anything is trained, when the feature table has no months or
    either split is empty. ``estimator`` replaces the boosted trees with any
    Spark ML regressor reading ``features`` and ``label``.
    """
    out_dir = out_dir or new_run_dir(spark, "train_forecaster")
    prep = prepare_table(table, fspec, params)
    matrix = checkpointed(prep.matrix)
    S.require_rows(matrix.where(F.col("split") == "train"), "train_rows")
    S.require_rows(matrix.where(F.col("split") == "test"), "test_rows")

    features_path = write_csv(S.with_indicator_columns(prep.table, prep.levels).orderBy("category", "period"), f"{out_dir}/features")
    holdout_path = write_csv(
        prep.table.where(F.col("period") >= F.lit(prep.holdout[-1])).orderBy("category", "period"), f"{out_dir}/holdout"
    )

    model = fit_regressor(training_frame(matrix), prep.spec.params, estimator)
    forecaster = Forecaster(prep.spec, model)
    model_path = forecaster.save(f"{out_dir}/model", spark)

    test = matrix.where(F.col("split") == "test").select(
        "category", "period", F.col("label").alias("y_true"), array_to_vector("features").alias("features")
    )
    preds = model.transform(test).select("category", "period", "y_true", F.col("prediction").alias("y_pred"))
    predictions_path = write_csv(preds.orderBy("category", "period"), f"{out_dir}/predictions")
    return TrainingRun(forecaster, prep, out_dir, model_path, predictions_path, holdout_path, features_path)


def predictions_schema(key: str = "category") -> T.StructType:
    return T.StructType([
        T.StructField(key, T.StringType()),
        T.StructField("period", T.DateType()),
        T.StructField("y_true", T.DoubleType()),
        T.StructField("y_pred", T.DoubleType()),
    ])


def run_key(spark: SparkSession, data_dir: str) -> tuple:
    """Tells training runs apart: the application, and the order lines' files with their sizes and times."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, "order_lines"))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    return (spark.sparkContext.applicationId, data_dir, *sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files))


def trained(spark: SparkSession, data_dir: str) -> TrainingRun:
    """The training run for ``data_dir`` in this process, trained on first use and when the order lines have changed."""
    key = run_key(spark, data_dir)
    if key not in _RUNS:
        _RUNS[key] = train(spark, data_dir)
    return _RUNS[key]


def train_and_evaluate_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSE per category and overall (NULL category), recomputed from the written predictions."""
    run = trained(spark, data_dir)
    written = read_csv(spark, run.predictions_path, predictions_schema("category"))
    return evaluate.rmse_by(written, "category", "y_true", "y_pred")


def holdout_set_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the complete holdout rows (keys, label, features) as CSV and return what was written."""
    out_dir = out_dir or new_run_dir(spark, "holdout_set_export")
    table, _ = category_features(spark, data_dir)
    latest, _ = S.holdout_periods(table)
    path = write_csv(table.where(F.col("period") >= F.lit(latest[-1])).orderBy("category", "period"), f"{out_dir}/holdout")
    return read_csv(spark, path, FEATURE_TABLE_SCHEMA)


def model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout predictions of the trained forecaster and of the same forecaster saved and loaded.

    Fails when the loaded forecaster's feature names, windows or levels differ,
    or when any of its predictions differs from the trained model's.
    """
    run = trained(spark, data_dir)
    loaded = Forecaster.load(spark, run.model_path)
    if loaded.spec.features != run.forecaster.spec.features or loaded.spec.windows != run.forecaster.spec.windows \
            or loaded.spec.levels != run.forecaster.spec.levels:
        raise RuntimeError("the loaded forecaster's spec differs from the trained one")
    holdout = read_csv(spark, run.holdout_path, FEATURE_TABLE_SCHEMA)
    fitted = predict(holdout, run.forecaster, warn=False).withColumnRenamed("prediction", "y_pred_fitted")
    both = checkpointed(
        predict(fitted, loaded, warn=False)
        .withColumnRenamed("prediction", "y_pred_loaded")
        .select("category", "period", "sales", "y_pred_fitted", "y_pred_loaded")
    )
    differing = both.where(~F.col("y_pred_fitted").eqNullSafe(F.col("y_pred_loaded"))).count()
    if differing:
        raise RuntimeError(f"the loaded forecaster predicts {differing} holdout rows differently")
    return both


SCORED_COLUMNS = [f.name for f in SCORING_REQUESTS_SCHEMA.fields] + ["prediction", "row_index"]


def score_requests(spark: SparkSession, requests: DataFrame, model_path: str, out_path: str, order_by: str | list[str] = "RequestID") -> DataFrame:
    """Score a request table with a saved forecaster and write it with a leading row index.

    Missing model features are scored as 0 (with one warning naming them);
    category indicators come from the Category column; other input columns are
    kept unchanged. A classifier's class probabilities follow the prediction. Empty input and a missing or unreadable model are errors.
    """
    forecaster = Forecaster.load(spark, model_path)
    S.require_rows(requests, "scoring_rows")
    # The index depends on the key only: number the requests first, so the jobs
    # that find the index ranges do not run the model.
    indexed = with_row_index(requests, order_by, "row_index")
    scored = predict(indexed, forecaster, warn=True, probabilities=True)
    added = [c for c in scored.columns if c not in indexed.columns]
    scored = scored.select("row_index", *requests.columns, *added)
    write_csv(scored, out_path)
    return read_csv(spark, out_path, scored.schema)


def batch_score_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every scoring request with the saved forecaster's prediction and its row index."""
    run = trained(spark, data_dir)
    out_dir = out_dir or new_run_dir(spark, "batch_score_requests")
    written = score_requests(spark, scoring_requests(spark, data_dir), run.model_path, f"{out_dir}/scored")
    return written.select(*SCORED_COLUMNS)


def align_requests_to_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring requests shaped to the forecaster's feature list, with the indicator level and zero-filled names."""
    spec = model_spec(spark, data_dir)
    req = scoring_requests(spark, data_dir)
    a = align(req, spec)
    by_name = dict(zip(spec.features, a.values))
    cols = [F.col("RequestID")]
    for name, out in (("Year", "Year"), ("Month", "Month")):
        cols.append(by_name[name].cast("int").alias(out) if name in by_name else F.lit(None).cast("int").alias(out))
    for f in ("lag_1", "lag_2", "lag_3", "roll_2", "roll_3", "roll_6"):
        cols.append((by_name[f] if f in by_name else F.lit(None).cast("double")).alias(f))
    levels = spec.levels[1:]
    cols.append(F.when(F.col("Category").isin(levels), F.col("Category")).alias("indicator_level") if levels
                else F.lit(None).cast("string").alias("indicator_level"))
    cols.append(F.array(*[F.lit(m) for m in a.missing]).cast("array<string>").alias("missing_features"))
    return req.select(*cols)


def scoring_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model feature: position, whether the request table has it, its NULL rows, whether it is zero-filled."""
    spec = model_spec(spark, data_dir)
    req = scoring_requests(spark, data_dir)
    has_cat = "Category" in req.columns
    sources = []
    for f in spec.features:
        if f.startswith("Category_"):
            sources.append("Category" if has_cat else None)
        else:
            sources.append(f if f in req.columns else None)
    present = sorted({s for s in sources if s})
    nulls = req.agg(*[F.count_if(F.col(s).isNull()).alias(s) for s in present]).first() if present else None
    rows = [
        (f, i, s is not None, int(nulls[s]) if s else 0, s is None)
        for i, (f, s) in enumerate(zip(spec.features, sources))
    ]
    return spark.createDataFrame(rows, "feature string, position int, present boolean, null_rows bigint, zero_filled boolean")


def empty_input_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the inputs training and scoring need, and whether each is non-empty."""
    table, fspec = category_features(spark, data_dir)
    months = table.select("period").distinct().count()
    train_rows = test_rows = 0
    if months:
        labelled, _ = S.label_split(table)
        matrix, _ = S.model_matrix(labelled, fspec.numeric_features, S.category_levels(table))
        counts = {r["split"]: r["count"] for r in matrix.groupBy("split").count().collect()}
        train_rows, test_rows = counts.get("train", 0), counts.get("test", 0)
    scoring_rows = scoring_requests(spark, data_dir).count()
    rows = [(c, n, n >= 1) for c, n in (("feature_months", months), ("train_rows", train_rows),
                                         ("test_rows", test_rows), ("scoring_rows", scoring_rows))]
    return spark.createDataFrame(rows, "check string, rows bigint, passed boolean")


def class_probabilities(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the requests with a saved classifier of month-over-month growth and add class probabilities.

    The classifier learns, from the order lines' feature table, whether a
    category's sales rise above the previous month (class 1) or not (class 0).
    It is saved and loaded like the forecaster, and the requests get
    ``prediction`` plus ``prob_0`` and ``prob_1``.
    """
    out_dir = out_dir or new_run_dir(spark, "class_probabilities")
    prep = prepare(spark, data_dir)
    rising = prep.labelled.select("category", "period", (F.col("sales") > F.col("lag_1")).cast("double").alias("_rise"))
    matrix = prep.matrix.join(rising, ["category", "period"]).withColumn("label", F.col("_rise")).drop("_rise")
    S.require_rows(matrix, "train_rows")
    model = fit_classifier(training_frame(matrix.withColumn("split", F.lit("train"))))
    path = Forecaster(prep.spec, model).save(f"{out_dir}/classifier")
    loaded = Forecaster.load(spark, path)
    req = scoring_requests(spark, data_dir)
    S.require_rows(req, "scoring_rows")
    scored = predict(req, loaded, warn=True, probabilities=True)
    return scored.select("RequestID", "Category", "Period", "prediction", "prob_0", "prob_1")


def sales_rise_probabilities(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every scoring request with the class and probabilities of a rise in sales on the month before.

    The classifier is a random forest: its probabilities are finite for any feature value. It learns from
    the training months, is saved, and scores the requests as the forecaster does.
    """
    out_dir = out_dir or new_run_dir(spark, "sales_rise_probabilities")
    prep = prepare(spark, data_dir)
    rise = F.col("label") > F.col("features")[prep.spec.features.index("lag_1")]
    # Named classes, so that months of nothing but rises still give a classifier of two classes.
    matrix = prep.matrix.withColumn("label", rise.cast("double")).withMetadata("label", {"ml_attr": {"type": "nominal", "vals": ["0", "1"]}})
    model = fit_regressor(training_frame(matrix), estimator=RandomForestClassifier(numTrees=50, maxDepth=5, seed=42))
    path = Forecaster(prep.spec, model).save(f"{out_dir}/classifier", spark)
    written = score_requests(spark, scoring_requests(spark, data_dir), path, f"{out_dir}/scored")
    return written.select(*(f.name for f in SCORING_REQUESTS_SCHEMA.fields), "prediction", "prob_0", "prob_1", "row_index")


@dataclass
class ProductRun:
    """A forecaster shared by all products: its model matrix, spec and written outputs."""

    matrix: DataFrame
    spec: ForecasterSpec
    model_path: str
    predictions_path: str


def train_by_product(spark: SparkSession, data_dir: str, out_dir: str, params: dict | None = None) -> ProductRun:
    """Train one forecaster on all product series (no indicators); write it and its holdout predictions under ``out_dir``."""
    records = order_line_records(spark, data_dir, keep=("ProductID",)).withColumnRenamed("ProductID", "product_id")
    panel = checkpointed(P.monthly_panel(records, "product_id", "sales"))
    table, fspec = feature_table(panel, "product_id")
    table = checkpointed(table)
    labelled, _ = S.label_split(table)
    matrix, kept = S.model_matrix(labelled, fspec.numeric_features, [], key="product_id")
    matrix = checkpointed(matrix)
    S.require_rows(matrix.where(F.col("split") == "train"), "train_rows")
    S.require_rows(matrix.where(F.col("split") == "test"), "test_rows")
    model = fit_regressor(training_frame(matrix, key="product_id"), params or GBT_PARAMS)
    spec = ForecasterSpec(features=model_names(kept), windows=list(fspec.windows), levels=[], key="product_id",
                          params=dict(params or GBT_PARAMS))
    model_path = Forecaster(spec, model).save(f"{out_dir}/model")
    test = matrix.where(F.col("split") == "test").select(
        "product_id", "period", F.col("label").alias("y_true"), array_to_vector("features").alias("features")
    )
    preds = model.transform(test).select("product_id", "period", "y_true", F.col("prediction").alias("y_pred"))
    return ProductRun(matrix, spec, model_path, write_csv(preds, f"{out_dir}/predictions"))


def train_and_evaluate_by_product(spark: SparkSession, data_dir: str, out_dir: str | None = None, params: dict | None = None) -> DataFrame:
    """The same forecaster per product series: holdout RMSE per product and overall.

    The RMSE table is recomputed from the written holdout predictions (product_id, period, y_true, y_pred).
    """
    run = train_by_product(spark, data_dir, out_dir or new_run_dir(spark, "train_by_product"), params)
    written = read_csv(spark, run.predictions_path, predictions_schema("product_id"))
    return evaluate.rmse_by(written, "product_id", "y_true", "y_pred")


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecaster's prediction for every holdout row: category, its own period, y_true, y_pred.

    This is the table the RMSE report is recomputed from; each row keeps the
    period it predicts.
    """
    run = trained(spark, data_dir)
    return read_csv(spark, run.predictions_path, predictions_schema("category"))


_FEATURE_CTES = sql_parts.with_ctes(
    sql_parts.order_line_records_cte(), sql_parts.PANEL_CTE, sql_parts.features_cte(), sql_parts.SPLIT_CTE,
    "levels AS (SELECT list(category ORDER BY category) AS lv FROM (SELECT DISTINCT category FROM feat))",
)

ALIGN_REQUESTS_TO_MODEL_SQL = _FEATURE_CTES + """SELECT RequestID, Year, Month, lag_1, lag_2, 0.0 AS lag_3,
  CASE WHEN use2 THEN 0.0 END AS roll_2, CASE WHEN use3 THEN r.roll_3 END AS roll_3, CASE WHEN use6 THEN r.roll_6 END AS roll_6,
  CASE WHEN list_contains(lv[2:], Category) THEN Category END AS indicator_level,
  list_concat(['lag_3'], CASE WHEN use2 THEN ['roll_2'] ELSE CAST([] AS VARCHAR[]) END) AS missing_features
FROM scoring_requests r, win, levels"""

SCORING_SCHEMA_REPORT_SQL = _FEATURE_CTES + """, feats AS (
  SELECT list_concat(['Year', 'Month', 'lag_1', 'lag_2', 'lag_3'],
                     CASE WHEN use2 THEN ['roll_2'] ELSE CAST([] AS VARCHAR[]) END,
                     CASE WHEN use3 THEN ['roll_3'] ELSE CAST([] AS VARCHAR[]) END,
                     CASE WHEN use6 THEN ['roll_6'] ELSE CAST([] AS VARCHAR[]) END,
                     list_transform(lv[2:], lambda x: 'Category_' || x)) AS f FROM win, levels),
nulls AS (
  SELECT count(*) FILTER (WHERE Year IS NULL) AS year_n, count(*) FILTER (WHERE Month IS NULL) AS month_n,
         count(*) FILTER (WHERE lag_1 IS NULL) AS lag_1_n, count(*) FILTER (WHERE lag_2 IS NULL) AS lag_2_n,
         count(*) FILTER (WHERE roll_3 IS NULL) AS roll_3_n, count(*) FILTER (WHERE roll_6 IS NULL) AS roll_6_n,
         count(*) FILTER (WHERE Category IS NULL) AS cat_n FROM scoring_requests),
listed AS (SELECT unnest(f) AS feature, CAST(generate_subscripts(f, 1) - 1 AS INTEGER) AS position FROM feats)
SELECT feature, position, feature NOT IN ('lag_3', 'roll_2') AS present,
  CAST(CASE feature WHEN 'Year' THEN year_n WHEN 'Month' THEN month_n WHEN 'lag_1' THEN lag_1_n WHEN 'lag_2' THEN lag_2_n
       WHEN 'roll_3' THEN roll_3_n WHEN 'roll_6' THEN roll_6_n WHEN 'lag_3' THEN 0 WHEN 'roll_2' THEN 0 ELSE cat_n END AS BIGINT) AS null_rows,
  feature IN ('lag_3', 'roll_2') AS zero_filled
FROM listed, nulls"""

EMPTY_INPUT_GUARD_SQL = _FEATURE_CTES + """, c AS (
  SELECT 'feature_months' AS "check", (SELECT count(*) FROM months) AS rows
  UNION ALL SELECT 'train_rows', (SELECT count(*) FROM labelled WHERE split = 'train')
  UNION ALL SELECT 'test_rows', (SELECT count(*) FROM labelled WHERE split = 'test')
  UNION ALL SELECT 'scoring_rows', (SELECT count(*) FROM scoring_requests))
SELECT "check", rows, rows >= 1 AS passed FROM c"""
