"""Named projections of typed ticks, as the feed's jobs key them."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Column sets the feed's jobs project ticks to, by name.
PROJECTIONS = {
    "name": ("name",),
    "symbol_name": ("symbol", "name"),
    "symbol_volume": ("symbol", "volume"),
    "name_volume": ("name", "volume"),
    "symbol_price": ("symbol", "price"),
}


def project_ticks(ticks: DataFrame, shape: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project ticks to one of the named column sets, plus any ``keep`` columns (e.g. times)."""
    if shape not in PROJECTIONS:
        raise ValueError(f"unknown projection {shape}; expected one of {sorted(PROJECTIONS)}")
    return ticks.select(*keep, *PROJECTIONS[shape])
