"""The JSON catalog of a warehouse's tables and views."""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql.types import StructType

from tillstar.plans.star import Dimension, Star
from tillstar.warehouse.partitioning import Partitioning
from tillstar.warehouse.views import Overlay, SqlView, View


@dataclass(frozen=True)
class Table:
    """Parquet table metadata. ``folders`` are warehouse-relative, or absolute if ``attached``.

    If a merge has partially rewritten a folder, its remaining files are listed instead.
    """

    schema: StructType
    folders: tuple[str, ...] = ()
    partitioning: Partitioning = field(default_factory=dict)
    attached: bool = False


Relation = Table | View

_RELATION_TYPES = {"table": Table, "star": Star, "sql": SqlView, "overlay": Overlay}


@dataclass(frozen=True)
class Catalog:
    """A warehouse metadata snapshot. ``marks`` track progress, such as a stream's last batch id."""

    version: int = 0
    relations: Mapping[str, Relation] = field(default_factory=dict)
    marks: Mapping[str, int | str] = field(default_factory=dict)

    def to_json(self) -> str:
        relations = {
            name: _serialize_relation(relation)
            for name, relation in self.relations.items()
        }
        return json.dumps(
            {"version": self.version, "relations": relations, "marks": self.marks}
        )

    @classmethod
    def from_json(cls, text: str) -> "Catalog":
        document = json.loads(text)
        relations = {
            name: _deserialize_relation(**entry)
            for name, entry in document["relations"].items()
        }
        return cls(document["version"], relations, document["marks"])


def _serialize_relation(relation: Relation) -> dict:
    (kind,) = [
        name for name, cls in _RELATION_TYPES.items() if isinstance(relation, cls)
    ]
    if isinstance(relation, Table):
        return {"kind": kind, **vars(relation), "schema": relation.schema.jsonValue()}
    return {"kind": kind, **asdict(relation)}


def _deserialize_relation(kind: str, **entry) -> Relation:
    if "schema" in entry:
        entry["schema"] = StructType.fromJson(entry["schema"])
    if "dimensions" in entry:
        entry["dimensions"] = [
            Dimension(**_convert_lists_to_tuples(dim)) for dim in entry["dimensions"]
        ]
    return _RELATION_TYPES[kind](**_convert_lists_to_tuples(entry))


def _convert_lists_to_tuples(entry: dict) -> dict:
    return {
        key: tuple(value) if isinstance(value, list) else value
        for key, value in entry.items()
    }
