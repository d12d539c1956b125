"""Declarative description of an entity: its stage text fields, how each
becomes a typed clean column, which rules reject a batch, how the clean
table is upserted and which columns the versioned dimension tracks.

The seven entities in :mod:`dimflow.entities` are plain instances of these
classes; every operator in the library is written once against them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame

AUDIT_COLUMNS = ("_stg_file_name", "_stg_file_load_ts", "_stg_file_md5", "_copy_data_ts")
BATCH = "_copy_data_ts"


@dataclass(frozen=True)
class Field:
    """One clean column.

    ``stage`` names the stage text column it comes from (None for a column
    derived by the entity's ``enrich`` step). ``parse`` turns that text into
    the typed value. ``strict``: present text that fails to parse rejects the
    batch. ``lenient``: present text that fails to parse becomes NULL (and is
    counted by the lenient-cast report). ``default``: the value an insert gives
    the column when it does not list it.
    """

    name: str
    dtype: str
    stage: str | None = None
    parse: Callable[[Column], Column] | None = None
    strict: bool = False
    lenient: bool = False
    required: bool = False
    max_len: int | None = None
    tag: str | None = None
    default: object = None


@dataclass(frozen=True)
class Dimension:
    """Versioned (SCD type 2) dimension fed by the clean table's changes."""

    table: str
    hash_key: str
    tracked: tuple[str, ...]
    columns: tuple[str, ...]
    start: str = "eff_start_date"
    end: str = "eff_end_date"
    current: str = "is_current"
    validity_type: str = "timestamp"
    casts: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Entity:
    """A warehouse entity loaded stage -> clean -> dimension."""

    name: str
    stage_table: str
    clean_table: str
    surrogate_key: str
    fields: tuple[Field, ...]
    keys: tuple[str, ...]
    modified: str
    enrich: Callable[[DataFrame], DataFrame] | None = None
    compare: tuple[str, ...] | None = None
    insert_only: tuple[str, ...] = ()
    keep_first_copy_ts: bool = False
    dimension: Dimension | None = None

    @property
    def stage_columns(self) -> list[str]:
        return [f.stage for f in self.fields if f.stage is not None]

    @property
    def business_columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def clean_columns(self) -> list[str]:
        return [self.surrogate_key, *self.business_columns, *AUDIT_COLUMNS]

    @property
    def tags(self) -> dict[str, str]:
        """Column tags of the clean and dimension layers."""
        return {f.name: f.tag for f in self.fields if f.tag}

    @property
    def stage_tags(self) -> dict[str, str]:
        """Column tags of the stage layer."""
        return {f.stage: f.tag for f in self.fields if f.tag and f.stage}

    def field(self, name: str) -> Field:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)

    @property
    def first_stage_column(self) -> str:
        return self.fields[0].stage
