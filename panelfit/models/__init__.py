"""The model interface used for fitting, two built-in growth models, and adapters for custom models."""

from panelfit.models.base import ChainFailure, Draws, Model, Simulator

__all__ = [
    "ChainFailure",
    "Draws",
    "Model",
    "Simulator",
]
