"""Where ticks come from: stored tables, message streams and the synthetic generator."""

from tickflow.sources.tables import read_table

__all__ = ["read_table"]
