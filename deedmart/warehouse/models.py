"""User-defined models: warehouse tables derived from the star schema and from other models."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame

from deedmart.storage.database import Database
from deedmart.warehouse.declared import STAR_TABLES


@dataclass(frozen=True)
class Model:
    """A derived table called ``name``. ``build`` receives the upstream tables in the order listed in ``reads``."""

    name: str
    reads: Sequence[str]
    build: Callable[..., DataFrame]


def resolve_build_order(models: Sequence[Model]) -> list[list[Model]]:
    """Topologically sort models into layers that depend only on the star schema and earlier layers.

    Raises:
        ValueError: If a table name is duplicated, or a dependency is unknown or circular.
    """
    models_by_name = {model.name: model for model in models}
    if len(models_by_name) < len(models) or models_by_name.keys() & set(STAR_TABLES):
        raise ValueError("every model needs a name of its own")
    if unknown_tables := {table for model in models for table in model.reads} - {
        *models_by_name,
        *STAR_TABLES,
    }:
        raise ValueError(
            f"models read unknown tables: {', '.join(sorted(unknown_tables))}"
        )
    sorter = TopologicalSorter(
        {model.name: models_by_name.keys() & set(model.reads) for model in models}
    )
    sorter.prepare()
    layers = []
    while ready := sorter.get_ready():
        layers.append([models_by_name[name] for name in ready])
        sorter.done(*ready)
    return layers


def build_models(database: Database, models: Sequence[Model]) -> None:
    """Build the models in dependency order, overwriting their tables."""
    for layer in resolve_build_order(models):
        database.replace_all(
            {
                model.name: model.build(*map(database.read, model.reads))
                for model in layer
            }
        )
