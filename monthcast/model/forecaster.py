"""The boosted-tree forecaster: training, saved form, alignment and batch scoring.

One regressor serves every series; the series identity enters as 0/1 category
indicators. A saved forecaster is a folder holding the fitted Spark ML
``PipelineModel`` and a one-row spec table with the ordered feature names, the
trailing-mean windows and the category levels, so scoring never re-derives them
from data. Both parts are written and read by Spark, so any Hadoop file system
works.
"""

from __future__ import annotations

import json
import warnings
from dataclasses import asdict, dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.model.boosted_trees import BoostedTrees
from monthcast.operators.split import EmptyInput

# Boosted-tree settings: 400 trees of depth 6, learning rate 0.05, 80% row and
# 90% feature sampling, seed 42.
GBT_PARAMS = dict(
    maxIter=400,
    stepSize=0.05,
    maxDepth=6,
    subsamplingRate=0.8,
    featureSubsetStrategy="0.9",
    maxBins=256,
    seed=42,
)

INDICATOR_PREFIX = "Category_"
# Rows per partition of the training frame. The partition count is fixed by the
# data size, so a given table always trains the same model; a category table (one
# row per category and month) stays in one partition, while a product table with
# hundreds of thousands of rows spreads each tree level over several tasks.
TRAIN_ROWS_PER_PARTITION = 50_000


class ModelLoadError(RuntimeError):
    """A saved forecaster is missing or cannot be read."""


@dataclass(frozen=True)
class ForecasterSpec:
    """Everything scoring needs to rebuild a model's input rows."""

    features: list[str]
    windows: list[int]
    levels: list[str]
    key: str = "category"
    params: dict = field(default_factory=dict)
    upper_factor: float | None = None  # an upper level of each forecast, as a multiple of it

    @property
    def indicators(self) -> list[str]:
        return [f for f in self.features if f.startswith(INDICATOR_PREFIX)]

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "ForecasterSpec":
        d = json.loads(text)
        return cls(features=d["features"], windows=d["windows"], levels=d["levels"], key=d["key"], params=d.get("params", {}), upper_factor=d.get("upper_factor"))


def model_names(matrix_names: list[str]) -> list[str]:
    """Model-facing feature names: the calendar fields are 'Year' and 'Month', the rest keep their names."""
    rename = {"year": "Year", "month": "Month"}
    return [rename.get(c, c) for c in matrix_names]


def model_feature_names(numeric_features: list[str], levels: list[str]) -> list[str]:
    """Model-facing names: 'Year', 'Month', lags, rolls, then 'Category_<level>' per non-first level."""
    return model_names(numeric_features) + [f"{INDICATOR_PREFIX}{lv}" for lv in levels[1:]]


@dataclass
class Forecaster:
    spec: ForecasterSpec
    model: PipelineModel

    def save(self, path: str, spark: SparkSession | None = None) -> str:
        """Write the model and its spec under ``path``, which must not exist yet."""
        spark = spark or SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
        self.model.write().save(f"{path}/model")
        spark.createDataFrame([(self.spec.to_json(),)], "spec string").coalesce(1).write.mode("errorifexists").json(f"{path}/spec")
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forecaster":
        try:
            row = spark.read.schema("spec string").json(f"{path}/spec").first()
            if row is None or row["spec"] is None:
                raise ModelLoadError(f"saved forecaster at {path} has no spec")
            spec = ForecasterSpec.from_json(row["spec"])
            model = PipelineModel.load(f"{path}/model")
        except ModelLoadError:
            raise
        except Exception as e:  # missing folder, corrupt files, wrong format
            raise ModelLoadError(f"cannot load the forecaster saved at {path}: {e}") from e
        return cls(spec, model)


def training_frame(matrix: DataFrame, key: str = "category") -> DataFrame:
    """Train rows as (features vector, label), laid out deterministically.

    A fixed seed alone does not make MLlib's sampling repeatable across layouts,
    so rows are hash-partitioned on their keys into a count set by the data size
    and sorted inside each partition.
    """
    train = matrix.where(F.col("split") == "train")
    n = train.count()
    if n == 0:
        raise EmptyInput("train_rows")
    parts = max(1, -(-n // TRAIN_ROWS_PER_PARTITION))
    return (
        train.repartition(parts, key, "period")
        .sortWithinPartitions(key, "period")
        .select(array_to_vector("features").alias("features"), "label")
    )


def fit_regressor(train: DataFrame, params: dict | None = None, estimator=None) -> PipelineModel:
    """Fit the boosted-tree regressor (or any given Spark estimator) on (features, label)."""
    if estimator is None:
        estimator = BoostedTrees(**(params or GBT_PARAMS))
    return Pipeline(stages=[estimator]).fit(train)


def fit_classifier(train: DataFrame) -> PipelineModel:
    """A probabilistic classifier on the same feature vectors (label 0/1)."""
    return Pipeline(stages=[LogisticRegression(featuresCol="features", labelCol="label", maxIter=100)]).fit(train)


def _source_column(df: DataFrame, feature: str) -> str | None:
    for name in (feature, feature.lower()):
        if name in df.columns:
            return name
    return None


def _category_column(df: DataFrame, spec: ForecasterSpec) -> str | None:
    for name in (spec.key, "Category"):
        if name in df.columns:
            return name
    return None


@dataclass(frozen=True)
class Alignment:
    values: list[Column]  # one double per model feature, in order
    present: list[Column]  # the present features as numbers (NULL there means no prediction)
    missing: list[str]  # model features absent from the table, scored as 0


def align(df: DataFrame, spec: ForecasterSpec) -> Alignment:
    """Map a table's columns onto the model's features.

    A feature with a column of its name is read as a number; text that is not a
    number becomes NULL, and NULLs are kept. Category indicators are derived from
    the table's category column: 1.0 iff it equals the level exactly. A feature
    with no source is 0.0 in every row.
    """
    values, present, missing = [], [], []
    cat = _category_column(df, spec)
    for f in spec.features:
        if f.startswith(INDICATOR_PREFIX) and f[len(INDICATOR_PREFIX):] in spec.levels:
            level = f[len(INDICATOR_PREFIX):]
            if cat is not None:
                values.append(F.when(F.col(cat) == F.lit(level), 1.0).otherwise(0.0))
                continue
        src = _source_column(df, f)
        if src is None:
            missing.append(f)
            values.append(F.lit(0.0))
        else:
            value = F.col(src).try_cast("double")
            values.append(value)
            present.append(value)
    return Alignment(values, present, sorted(missing))


def aligned_features(df: DataFrame, spec: ForecasterSpec, warn: bool = True) -> tuple[DataFrame, list[str]]:
    """``df`` plus ``_features`` (vector, zeros where a present feature is NULL) and ``_complete``."""
    a = align(df, spec)
    if warn and a.missing:
        warnings.warn(f"features missing from the input, scored as 0: {a.missing}", stacklevel=2)
    complete = F.lit(True)
    for c in a.present:
        complete = complete & c.isNotNull()
    zeros = F.array(*[F.lit(0.0) for _ in a.values])
    vec = array_to_vector(F.when(complete, F.array(*a.values)).otherwise(zeros))
    return df.select("*", vec.alias("_features"), complete.alias("_complete")), a.missing


def predict(df: DataFrame, forecaster: Forecaster, warn: bool = True, probabilities: bool = False) -> DataFrame:
    """``df`` with ``prediction`` (NULL where a present feature is NULL).

    With ``probabilities``, a classifier's class probabilities are added as
    ``prob_0`` ... ``prob_{k-1}``.
    """
    prepared, _ = aligned_features(df, forecaster.spec, warn)
    stage = forecaster.model.stages[-1]
    stage = stage.copy({stage.featuresCol: "_features"}) if hasattr(stage, "featuresCol") else stage
    model = PipelineModel(forecaster.model.stages[:-1] + [stage])
    scored = model.transform(prepared)
    out = [F.col(c) for c in df.columns]
    if "probability" in scored.columns:  # a class is no answer to a feature that isn't a number
        nan = F.exists(vector_to_array("_features"), F.isnan)
        scored = scored.withColumn("_complete", F.col("_complete") & ~nan)
    out.append(F.when(F.col("_complete"), F.col("prediction").cast("double")).alias("prediction"))
    if probabilities and "probability" in scored.columns:
        n_classes = getattr(stage, "numClasses", 2)
        probs = vector_to_array("probability")
        out += [F.when(F.col("_complete"), probs[i]).alias(f"prob_{i}") for i in range(n_classes)]
    return scored.select(*out)
