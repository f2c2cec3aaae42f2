"""Typed reads of the source extracts and the load calendar."""

from vaultforge.sources.extracts import (
    EXTRACT_SCHEMAS,
    LOAD_BATCHES_SCHEMA,
    SchemaMismatch,
    apply_defaults,
    read_extract,
    read_load_batches,
    read_raw,
    stage,
)

__all__ = [
    "EXTRACT_SCHEMAS", "LOAD_BATCHES_SCHEMA", "SchemaMismatch", "apply_defaults",
    "read_extract", "read_load_batches", "read_raw", "stage",
]
