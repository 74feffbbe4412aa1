"""Dataset specifications: what a curated table looks like and what makes a row bad."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import DataType, LongType, StructField, StructType, TimestampNTZType

from quarry.functions.rules import Rule


#: Columns that stored rows carry besides the declared ones: the upload that supplied the row.  Uploads
#: apply in the order of these columns.
ORIGIN = (StructField("_modified_at", TimestampNTZType()), StructField("_file_id", LongType()))
ORIGIN_NAMES = tuple(f.name for f in ORIGIN)


@dataclass(frozen=True)
class ForeignKey:
    """``column`` must exist as ``parent_column`` of the stored ``parent`` table."""

    column: str
    parent: str
    parent_column: str
    reason: str


@dataclass(frozen=True)
class DatasetSpec:
    """One dataset: typed columns in declared order, a key, rules and foreign keys.

    ``row_column`` names the position of a row inside its upload (line or
    sheet row); with ``file_id`` it identifies every landed row.  Rules are
    checked in order and the first that fires names the rejection reason;
    foreign keys are checked after all rules, in order.
    """

    name: str
    columns: tuple[tuple[str, DataType], ...]
    key: str
    row_column: str
    file_suffixes: tuple[str, ...]
    partition_by: tuple[str, ...] = ()
    rules: tuple[Rule, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = field(default_factory=tuple)

    @property
    def column_names(self) -> list[str]:
        return [name for name, _ in self.columns]

    @property
    def schema(self) -> StructType:
        return StructType([StructField(n, t, True) for n, t in self.columns])

    @property
    def stored_schema(self) -> StructType:
        """The declared columns and the upload each stored row came from."""
        return StructType([*self.schema.fields, *ORIGIN])

    @property
    def non_key_columns(self) -> list[str]:
        return [n for n in self.column_names if n != self.key]

    @property
    def reasons(self) -> list[str]:
        seen: list[str] = []
        for reason in [r.reason for r in self.rules] + [fk.reason for fk in self.foreign_keys]:
            if reason not in seen:
                seen.append(reason)
        return seen
