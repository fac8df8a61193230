"""Persist fitted models so new data can be scored without refitting."""

from __future__ import annotations

from tallywell.operators.regression import LinearModel
from tallywell.sources import files
from tallywell.sources.store import ResultStore


def save_model(store: ResultStore, name: str, model: LinearModel) -> None:
    """Save a model's categorical levels as tables and its weights as human-readable JSON."""
    for feature, levels_df in model.levels.items():
        store.save(f"{name}/levels/{feature}", levels_df)
    params = {"intercept": model.intercept, "weights": dict(model.weights)}
    params["levels"] = list(model.levels)
    files.write_json(store.spark, store.path(f"{name}/weights.json"), params)


def load_model(store: ResultStore, name: str) -> LinearModel:
    """Load a model written by :func:`save_model`."""
    params = files.read_json(store.spark, store.path(f"{name}/weights.json"))
    if params is None:
        raise FileNotFoundError(f"No model in {store.path(name)}")
    levels = {
        feature: store.load(f"{name}/levels/{feature}") for feature in params["levels"]
    }
    return LinearModel(params["intercept"], params["weights"], levels)
