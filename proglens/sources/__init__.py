"""Declared schemas, table readers and the output table store."""

from proglens.sources.schemas import SCHEMAS
from proglens.sources.tables import read_table

__all__ = ["SCHEMAS", "read_table"]
