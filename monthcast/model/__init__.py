"""The MLlib forecaster, its saved form and batch scoring."""

from monthcast.model.forecaster import (
    GBT_PARAMS,
    Forecaster,
    ForecasterSpec,
    ModelLoadError,
    align,
    fit_classifier,
    fit_regressor,
    model_feature_names,
    model_names,
    predict,
    training_frame,
)

__all__ = [
    "GBT_PARAMS",
    "Forecaster",
    "ForecasterSpec",
    "ModelLoadError",
    "align",
    "fit_classifier",
    "fit_regressor",
    "model_feature_names",
    "model_names",
    "predict",
    "training_frame",
]
