"""Interfaces that a model implements for fitting and simulation."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Protocol, runtime_checkable

import numpy as np
from pyspark.sql import Column, DataFrame

from panelfit.settings import SamplingConfig

# Exit codes recorded in the run log. They follow sysexits.h; a killed chain uses the negated signal number.
EXIT_BAD_INPUT = 65
EXIT_NO_INPUT = 66
EXIT_CRASHED = 70
EXIT_BAD_OUTPUT = 76
EXIT_KILLED = -9

WorkItem = Mapping[str, Any]
InputFolderProvider = Callable[[], str]
# Maps a label to a standard normal variate. Deterministic: the same label always gives the same value.
RandomDraw = Callable[[Column], Column]


class ChainFailure(Exception):
    """Raised by a model to fail a single chain with a specific exit code."""

    def __init__(self, message: str, exit_code: int = EXIT_CRASHED) -> None:
        super().__init__(message)
        self.exit_code = exit_code


@dataclass(frozen=True)
class Draws:
    """A contiguous block of one chain's output columns. ``values`` has a row per name and a column per retained draw.

    For a partial block, ``first_pos`` is the 1-based header position of the first name and ``n_columns`` is the
    total number of output columns. A block that contains all columns of its products can also provide the
    brand-level draws in ``shared``, keyed by name, so that it can be evaluated independently of the other blocks.
    """

    names: Sequence[str]
    values: np.ndarray
    first_pos: int = 1
    n_columns: int | None = None
    shared: Mapping[str, np.ndarray] | None = None


class Model(Protocol):
    """A model that aggregates its inputs once with Spark and then generates draws inside tasks.

    Parameters named ``brand...`` are summarized per brand, and ``upc....<i>`` for the input's i-th product. A model
    whose draws depend on files should also implement ``digest_files()``, which returns their digest as a string.
    A model that can run all chains of a work item more cheaply in one batch may implement
    ``draw_chains(work, sampling)``, which returns the ``draw`` result for each chain, or ``None`` to opt out.
    """

    fields: Sequence[str]
    """The input fields that the model reads from slices."""

    chains_apart: bool
    """Whether chains are slow enough to run in separate tasks, unless the work item's ``size`` is small."""

    def prepare(
        self, slices: DataFrame, get_input_folder: InputFolderProvider
    ) -> DataFrame:
        """Return work items with ``path``, ``block`` and any other columns. A large input may span many blocks.

        ``get_input_folder()`` returns a folder that contains the unmodified inputs as files. If work items
        vary widely in cost, add a ``size`` column, which is used to bin-pack them into tasks.
        """

    def draw(self, work: WorkItem, chain: int, sampling: SamplingConfig) -> Draws:
        """Return one chain's draws. ``work`` also includes ``attempt`` and ``rng_key``; lists are passed as arrays.

        The result must depend only on the arguments, because failed tasks are retried.
        """


@runtime_checkable
class Simulator(Protocol):
    """A model's data-generating process for sales, as column expressions. Required for calibration."""

    brand_params: Sequence[str]
    product_params: Sequence[str]

    def prior_draw(self, name: Column, normal: RandomDraw) -> Column:
        """Sample the named parameter from its prior. Labels passed to ``normal`` are scoped to one simulated input."""

    def simulate(
        self,
        observation: Mapping[str, Column],
        true_value: Callable[[str], Column],
        normal: RandomDraw,
    ) -> Column:
        """Simulate an observation's dollars from its fields and brand/product parameters. Labels are per observation."""
