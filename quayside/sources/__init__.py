"""Declared schemas, landing readers and table sinks."""

from quayside.sources.landing import Landing
from quayside.sources.schemas import BRONZE_PARTITIONS, CHANGING_ENTITIES, ENTITIES, SCHEMAS
from quayside.sources.sinks import TableStore

__all__ = ["BRONZE_PARTITIONS", "CHANGING_ENTITIES", "ENTITIES", "Landing", "SCHEMAS", "TableStore"]
