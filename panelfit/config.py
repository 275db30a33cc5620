"""A study's settings file. ``examples/study.toml`` shows every section."""

from __future__ import annotations

import os
import tomllib
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from panelfit.models import HierarchicalGrowth, LinearGrowth, Model, ProgramModel
from panelfit.models.external import example_program
from panelfit.operators.categories import Renames
from panelfit.operators.panel import SalesTables
from panelfit.plans.study import Study
from panelfit.queries.standard import ReportSettings
from panelfit.settings import SamplingConfig, ScreeningConfig
from panelfit.sources.bucketed import (
    read_bucketed_renames,
    is_bucketed,
    read_bucketed_sales,
)
from panelfit.sources.database import Database, snapshot_database_sales
from panelfit.sources.folders import Folder
from panelfit.sources.tables import read_renames, read_sales

MODELS = {
    "linear": LinearGrowth,
    "hierarchical": HierarchicalGrowth,
    "program": ProgramModel,
    "example": example_program,
}
SECTIONS = {"renames", "screening", "sampling", "model", "database"}

# Special job source that selects the configured database instead of a folder.
DATABASE = "database"


@dataclass(frozen=True)
class StudyConfig:
    sections: Mapping[str, Any] = field(default_factory=dict, repr=False)

    @classmethod
    def load(cls, path: str) -> StudyConfig:
        with open(path, "rb") as config_file:
            sections = tomllib.load(config_file)
        if unknown := set(sections) - SECTIONS:
            raise ValueError(f"{path}: unknown sections {sorted(unknown)}")
        return cls(sections)

    def screening(self) -> ScreeningConfig:
        return _build_from_section(
            ScreeningConfig, "screening", self.sections.get("screening", {})
        )

    def sampling(self) -> SamplingConfig:
        return _build_from_section(
            SamplingConfig, "sampling", self.sections.get("sampling", {})
        )

    def model(self) -> Model:
        settings = dict(self.sections.get("model", {}))
        name = settings.pop("name", "linear")
        if name not in MODELS:
            raise ValueError(
                f"[model]: name must be one of {sorted(MODELS)}, not {name!r}"
            )
        return _build_from_section(MODELS[name], "model", settings)

    def database(self) -> Database:
        """Build the database config, reading the password from the environment variable in ``password_variable``."""
        settings = dict(self.sections.get("database", {}))
        if "password_variable" in settings:
            settings["password"] = os.environ[settings.pop("password_variable")]
        return _build_from_section(Database, "database", settings)

    def sales(self, spark: SparkSession, source: str) -> SalesTables:
        if source == DATABASE:
            return snapshot_database_sales(
                spark, self.database(), self.screening().categories
            )
        return (
            read_bucketed_sales(spark, source)
            if is_bucketed(source)
            else read_sales(spark, source)
        )

    def study(self, spark: SparkSession, source: str, folder: str) -> Study:
        source_id = (
            self.database().identity() if source == DATABASE else Folder(source).uri
        )
        return Study(
            folder,
            self.screening(),
            self.renames(spark, source),
            self.model(),
            self.sampling(),
            source_id,
        )

    def report_settings(self) -> ReportSettings:
        """Return the default report settings, overridden by any sections present in the config file."""
        readers = {
            "screening": self.screening,
            "sampling": self.sampling,
            "model": self.model,
        }
        overrides = {
            name: read() for name, read in readers.items() if name in self.sections
        }
        return ReportSettings(**overrides, renames=self.sections.get("renames"))

    def renames(self, spark: SparkSession, source: str) -> Renames:
        """Return the configured category renames, falling back to the source folder's ``regroup_rules``, if any."""
        if "renames" not in self.sections and source != DATABASE:
            if is_bucketed(source):
                return read_bucketed_renames(source)
            if Folder(source).exists("regroup_rules.parquet"):
                return read_renames(spark, source)
        return [(old, new) for old, new in self.sections.get("renames", [])]


def _build_from_section(
    factory: Callable[..., Any], section: str, settings: Mapping[str, Any]
) -> Any:
    try:
        return factory(**settings)
    except TypeError as error:
        raise ValueError(f"[{section}]: {error}") from None
