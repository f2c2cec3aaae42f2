"""The vault as its load journal describes it: table schemas and committed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from vaultforge.functions.hashing import packed, unpacked
from vaultforge.model import EntitySpec, Model
from vaultforge.operators import vault as ops
from vaultforge.plans.store import VaultStore
from vaultforge.sources.extracts import EXTRACT_SCHEMAS

_S, _TS = T.StringType(), T.TimestampNTZType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def hub_schema(spec: EntitySpec) -> T.StructType:
    return struct((spec.hk, _S), (spec.bk, _S), ("load_date", _TS), ("record_source", _S))


def attribute_types(spec: EntitySpec) -> list[tuple[str, T.DataType]]:
    src = EXTRACT_SCHEMAS[spec.extract]
    return [(a, src[a].dataType) for a in spec.attributes]


def versions_schema(spec: EntitySpec) -> T.StructType:
    return struct((spec.hk, _S), ("load_date", _TS), ("record_source", _S), ("hash_diff", _S), *attribute_types(spec))


def deleted_schema(spec: EntitySpec) -> T.StructType:
    return struct((spec.hk, _S), ("load_date", _TS), ("load_end_date", _TS), ("record_source", _S),
                   ("is_deleted", T.BooleanType()))


def closes_schema(spec: EntitySpec) -> T.StructType:
    return struct((spec.hk, _S), ("load_date", _TS), ("load_end_date", _TS))


def details_schema(spec: EntitySpec) -> T.StructType:
    return struct((spec.hk, _S), ("load_date", _TS), ("load_end_date", _TS), ("record_source", _S), ("hash_diff", _S),
                  *attribute_types(spec))


def pit_schema(spec: EntitySpec) -> T.StructType:
    return struct((spec.hk, _S), ("snapshot_date", T.DateType()), (f"{spec.details}_ldts", _TS),
                  (f"{spec.deleted}_ldts", _TS))


def link_schema(model: Model) -> T.StructType:
    return struct((model.link.hk, _S), *[(m.hk, _S) for m in model.link.members], ("load_date", _TS), ("record_source", _S))


class JournalState:
    """The vault as the committed journal describes it.

    Journal reads keep the ``batch_id`` that added each row; the published
    tables drop it.
    """

    def __init__(self, store: VaultStore, model: Model):
        self.store, self.model = store, model

    def hub(self, spec: EntitySpec) -> DataFrame:
        return self.store.read(spec.hub, hub_schema(spec))

    def versions(self, spec: EntitySpec) -> DataFrame:
        return self.store.read(spec.details, versions_schema(spec))

    def deletion_rows(self, spec: EntitySpec) -> DataFrame:
        return self.store.read(spec.deleted, deleted_schema(spec))

    def closes(self, spec: EntitySpec) -> DataFrame:
        return self.store.read(f"{spec.deleted}_closes", closes_schema(spec))

    def deleted(self, spec: EntitySpec) -> DataFrame:
        return ops.apply_closes(self.deletion_rows(spec), self.closes(spec), spec)

    def details(self, spec: EntitySpec) -> DataFrame:
        return unpacked(ops.end_date(packed(self.versions(spec).drop("batch_id")), spec))

    def link(self) -> DataFrame:
        return self.store.read(self.model.link.name, link_schema(self.model))


def table_schemas(model: Model) -> dict[str, T.StructType]:
    """The schema of each of the vault's tables."""
    out = {}
    for spec in model.entities:
        out |= {spec.hub: hub_schema(spec), spec.details: details_schema(spec), spec.deleted: deleted_schema(spec),
                spec.pit: pit_schema(spec)}
    return out | {model.link.name: link_schema(model)}
