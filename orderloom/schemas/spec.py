"""Specifications for published tables: column names, labels, types, source fields and keys."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import StructField, StructType

from orderloom.functions.conversion import SHEET_TIME, TEXT, TIME, ColumnType


@dataclass(frozen=True)
class Field:
    """A column of a published table.

    ``label`` is its header in spreadsheets and CSV files; ``source`` is the input field it is
    mapped from. Both default to the column name.
    """

    name: str
    label: str | None = None
    type: ColumnType = TEXT
    source: str | None = None


@dataclass(frozen=True)
class TableSpec:
    """Specification of a published table. ``key`` is empty if duplicate rows are allowed.

    A file must contain the ``required`` columns to be a valid export of this table.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()

    @classmethod
    def from_schema(cls, name: str, schema: StructType) -> TableSpec:
        return cls(
            name, tuple(Field(f.name, type=ColumnType(f.dataType)) for f in schema)
        )

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType([StructField(f.name, f.type.data_type) for f in self.fields])

    @property
    def types(self) -> dict[str, ColumnType]:
        return {field.name: field.type for field in self.fields}

    @property
    def labels(self) -> dict[str, str]:
        """Mapping of column name to label."""
        return {field.name: field.label or field.name for field in self.fields}

    @property
    def renames(self) -> dict[str, str]:
        """Mapping of source field to column name, for fields with an explicit source."""
        return {field.source: field.name for field in self.fields if field.source}

    def extended(self, *fields: Field) -> TableSpec:
        return replace(self, fields=(*self.fields, *fields))

    def in_sheets(self) -> TableSpec:
        """Return the spec for workbooks, where timestamps may be Excel serial dates."""
        fields = (
            replace(f, type=SHEET_TIME) if f.type == TIME else f for f in self.fields
        )
        return replace(self, fields=tuple(fields))

    def narrowed(self, *names: str) -> TableSpec:
        fields_by_name = {field.name: field for field in self.fields}
        return replace(self, fields=tuple(fields_by_name[name] for name in names))
