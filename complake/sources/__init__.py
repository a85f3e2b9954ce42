"""Readers for landed tables and the paged feeds they come from."""

from complake.sources.tables import MissingTableError, read_bronze_json, read_gold, read_optional, read_table

__all__ = ["MissingTableError", "read_bronze_json", "read_gold", "read_optional", "read_table"]
