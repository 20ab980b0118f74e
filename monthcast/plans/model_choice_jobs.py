"""Jobs that choose between models: settings tried out on past months, and a retrained model that replaces
the one in use only if it predicts the latest months better."""

from __future__ import annotations

from datetime import date, datetime
from itertools import product
from multiprocessing.pool import ThreadPool
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.functions.parsing import timestamp_ntz_literal
from monthcast.model.forecaster import GBT_PARAMS, Forecaster, ForecasterSpec, fit_regressor, model_names, predict, training_frame
from monthcast.model.in_use import SavedModel, model_in_use, promote
from monthcast.operators import split as S
from monthcast.operators.evaluate import rmse
from monthcast.operators.features import FeatureSpec, feature_table
from monthcast.operators.panel import monthly_panel
from monthcast.operators.records import sales_records
from monthcast.plans.common import category_features
from monthcast.session import checkpointed, new_run_dir
from monthcast.sources.csvio import read_csv, write_csv
from monthcast.sources.roles import resolve_roles
from monthcast.sources.tables import order_lines

# Settings tried out: number of trees, depth and learning rate, the simplest first.
CANDIDATES = list(product((100, 400), (3, 6), (0.05, 0.1)))
SETTINGS = ["trees", "max_depth", "learning_rate"]
VALIDATED = "trees int, max_depth int, learning_rate double, category string, period date, y_true double, y_pred double"
HOLDOUT = "category string, period date, y_true double, y_pred double"
COMPARED = "model string, category string, period date, y_true double, y_pred double"
# Order lines loaded before this time are those that the stored model knows.
RETRAIN_CUTOFF = datetime(2019, 1, 1)


def _settings(candidate: tuple[int, int, float]) -> dict:
    return GBT_PARAMS | dict(zip(("maxIter", "maxDepth", "stepSize"), candidate))


def _predictions(model: PipelineModel, rows: DataFrame) -> DataFrame:
    found = model.transform(rows.withColumn("features", array_to_vector("features")))
    return found.select("category", "period", F.col("label").alias("y_true"), F.col("prediction").alias("y_pred"))


def _read(spark: SparkSession, path, columns: str) -> DataFrame:
    return read_csv(spark, path, spark.createDataFrame([], columns).schema)


def tune(spark: SparkSession, table: DataFrame, features: FeatureSpec, out_dir: str, candidates: list[tuple[int, int, float]] = CANDIDATES) -> DataFrame:
    """Error of every candidate on the latest training months, and of the best one on the holdout.

    As many months as are held out are set aside from the end of the training months; each candidate learns
    from those before. Equal errors go to the simpler settings. The holdout has no part in the choice: even
    the category levels are those of the training rows. The winner is trained again on all training rows.
    Writes ``validation`` and ``holdout`` predictions and the winning ``model`` with its settings.
    """
    labelled, held_out = S.label_split(table)
    levels = S.category_levels(labelled.where(F.col("split") == "train"))
    matrix, names = S.model_matrix(labelled, features.numeric_features, levels)
    matrix = checkpointed(matrix)
    past, holdout = (matrix.where(F.col("split") == part) for part in ("train", "test"))
    S.require_rows(holdout, "test_rows")
    months = [r["period"] for r in S.distinct_periods(past).orderBy(F.desc("period")).limit(len(held_out) + 1).collect()]
    if len(months) <= len(held_out):
        raise S.EmptyInput("train_rows", "no training month is earlier than the validation months")

    cut = past.withColumn("split", S.split_label(months[-2]))
    earlier, validation = training_frame(cut), cut.where(F.col("split") == "test")

    def validate(candidate: tuple[int, int, float]) -> str:
        found = _predictions(fit_regressor(earlier, _settings(candidate)), validation)
        named = found.select(*(F.lit(v).alias(name) for name, v in zip(SETTINGS, candidate)), *found.columns)
        return write_csv(named, f"{out_dir}/validation/" + "-".join(map(str, candidate)))

    # Side by side: a fit is many small jobs, which alone would leave most of a cluster idle.
    with ThreadPool(len(candidates)) as pool:
        paths = pool.map(inheritable_thread_target(spark)(validate), candidates)
    errors = {tuple(r[name] for name in SETTINGS): r["rmse"] for r in _read(spark, paths, VALIDATED).groupBy(*SETTINGS).agg(rmse("y_true", "y_pred").alias("rmse")).collect()}
    best = min(errors, key=lambda candidate: (errors[candidate], candidate))

    model = fit_regressor(training_frame(matrix), _settings(best))
    Forecaster(ForecasterSpec(model_names(names), list(features.windows), levels, params=_settings(best)), model).save(f"{out_dir}/model", spark)
    written = _read(spark, write_csv(_predictions(model, holdout), f"{out_dir}/holdout"), HOLDOUT)
    final = written.agg(rmse("y_true", "y_pred")).first()[0]
    rows = [(*c, errors[c], c == best, final if c == best else None) for c in sorted(errors)]
    return spark.createDataFrame(rows, "trees int, max_depth int, learning_rate double, validation_rmse double, chosen boolean, holdout_rmse double")


def tune_forecaster(spark: SparkSession, data_dir: str, out_dir: str | None = None, candidates: list[tuple[int, int, float]] = CANDIDATES) -> DataFrame:
    """The forecaster's best settings for the order lines; see ``tune``."""
    table, features = category_features(spark, data_dir)
    return tune(spark, table, features, out_dir or new_run_dir(spark, "tune_forecaster"), candidates)


def train_before(spark: SparkSession, panel: DataFrame, first_test: date, models: str, params: dict | None = None) -> SavedModel | None:
    """Train a forecaster on the panel's feature rows before ``first_test`` and save it; None without such rows."""
    table, features = feature_table(panel)
    rows = checkpointed(table.where(F.col("period") < F.lit(first_test)).withColumn("split", F.lit("train")))
    known = rows.agg(F.count("*").alias("n"), F.max("period").alias("last")).first()
    if not known["n"]:
        return None
    levels = S.category_levels(rows)
    matrix, names = S.model_matrix(rows, features.numeric_features, levels)
    params = dict(params or GBT_PARAMS)
    spec = ForecasterSpec(model_names(names), list(features.windows), levels, params=params)
    path = Forecaster(spec, fit_regressor(training_frame(checkpointed(matrix)), params)).save(f"{models}/model-{uuid4().hex}", spark)
    return SavedModel(path, known["n"], known["last"])


def retrain(spark: SparkSession, panel: DataFrame, models: str, out_dir: str, params: dict | None = None) -> DataFrame:
    """Train a new forecaster on ``panel`` and put it in use if it predicts the latest months better.

    Both models predict the same rows, each with its own features taken from ``panel``; a row that lacks a
    feature of either is left out for both. ``models`` is the folder whose model scoring loads (see
    ``model_in_use``). Without a model in use the new one takes its place at once. Predictions are written
    to ``<out_dir>/predictions``.
    """
    first_test = S.holdout_periods(feature_table(panel)[0])[0][-1]
    stored = model_in_use(spark, models)
    new = train_before(spark, panel, first_test, models, params)
    if new is None:
        raise S.EmptyInput("train_rows")
    compared = {"stored": stored, "new": new} if stored else {"new": new}
    loaded = {name: Forecaster.load(spark, model.path) for name, model in compared.items()}

    windows = sorted({w for forecaster in loaded.values() for w in forecaster.spec.windows})
    tested = checkpointed(feature_table(panel, windows=windows)[0].where(F.col("period") >= F.lit(first_test)))
    S.require_rows(tested, "test_rows")
    paths = []
    for name, forecaster in loaded.items():
        found = predict(tested, forecaster).select(F.lit(name).alias("model"), "category", "period", F.col("sales").alias("y_true"), F.col("prediction").alias("y_pred"))
        paths.append(write_csv(found, f"{out_dir}/predictions/{name}"))
    errors = {r["model"]: r for r in _read(spark, paths, COMPARED).groupBy("model").agg(F.count("*").alias("n"), rmse("y_true", "y_pred").alias("rmse")).collect()}

    better = stored is None or errors["new"]["rmse"] < errors["stored"]["rmse"]
    if better:
        promote(spark, models, new)
    rows = [(name, m.train_rows, m.last_train_period, errors[name]["n"], errors[name]["rmse"], (name == "new") == better) for name, m in compared.items()]
    return spark.createDataFrame(rows, "model string, train_rows bigint, last_train_period date, test_rows bigint, rmse double, in_use boolean")


def retrain_and_promote(spark: SparkSession, data_dir: str, cutoff: datetime = RETRAIN_CUTOFF, out_dir: str | None = None, params: dict | None = None) -> DataFrame:
    """A model of the order lines loaded before ``cutoff`` against one of all order lines; the better one stays in use.

    Neither learns from the months that both are tested on.
    """
    out_dir = out_dir or new_run_dir(spark, "retrain_and_promote")
    raw = order_lines(spark, data_dir)
    panels = [
        checkpointed(monthly_panel(sales_records(lines, resolve_roles(lines), layout="year_month", exact=True)))
        for lines in (raw.where(F.col("LoadedAt") < timestamp_ntz_literal(cutoff)), raw)
    ]
    first_test = S.holdout_periods(feature_table(panels[1])[0])[0][-1]
    stored = train_before(spark, panels[0], first_test, f"{out_dir}/models", params)
    if stored:
        promote(spark, f"{out_dir}/models", stored)
    return retrain(spark, panels[1], f"{out_dir}/models", out_dir, params)
