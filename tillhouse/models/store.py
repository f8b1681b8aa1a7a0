"""Model persistence: each model is a small name/value table in the warehouse's `models` layer."""

import logging
from collections.abc import Mapping

from tillhouse.session import create_local_dataframe
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ModelValues = Mapping[str, float | None]


def save_model_values(warehouse: Warehouse, name: str, values: ModelValues) -> None:
    """Overwrite the model parameters or evaluation metrics stored under `name`."""
    table = _table(name)
    rows = [
        (key, None if value is None else float(value)) for key, value in values.items()
    ]
    warehouse.replace(
        table, create_local_dataframe(warehouse.spark, rows, table.schema).coalesce(1)
    )
    log.info("%s: %s", table, dict(rows))


def load_model_values(warehouse: Warehouse, name: str) -> dict[str, float | None]:
    """Load the values that `save_model_values` stored under `name`."""
    return dict(warehouse.read(_table(name)).collect())


def _table(name: str) -> Table:
    return Table("models", name, "name string, value double")
