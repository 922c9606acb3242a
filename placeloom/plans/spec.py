"""A spec says which entities to extract, with which columns, and how to write them.

A ``Spec`` checks itself when it is made, so a wrong one fails before any data is read.
"""

import hashlib
import logging
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

from placeloom import vocabulary
from placeloom.errors import SpecError
from placeloom.functions.columns import quoted
from placeloom.functions.values import Form
from placeloom.operators.ordering import ROW_NO
from placeloom.operators.records import EXPORT_DATE, level_column
from placeloom.sinks.csv import DEFAULT_CSV, CsvFormat

log = logging.getLogger(__name__)

# The values of ``data_type`` that select a form. Any other leaves the choice to the property.
DECLARED_FORMS = (Form.INTEGER, Form.NUMBER, Form.YEAR)
_SQL_TYPES = {Form.INTEGER: "bigint", Form.NUMBER: "double", Form.YEAR: "int"}


def _is_number(value: object) -> bool:
    return (
        isinstance(value, (int, float))
        and not isinstance(value, bool)
        and math.isfinite(value)
    )


def _is_entity_id(value: str) -> bool:
    return re.fullmatch(vocabulary.ENTITY_ID_PATTERN, value) is not None


def _find_duplicates(names: Sequence[str]) -> list[str]:
    return [name for name, count in Counter(names).items() if count > 1]


@dataclass(frozen=True)
class Country:
    """The country whose entities are wanted, and the language to name them in."""

    id: str
    language: str
    name: str = ""
    iso_code: str = ""


@dataclass(frozen=True)
class Level:
    """An administrative level: the direct instances of ``classes`` reached over ``link``."""

    number: int
    classes: tuple[str, ...] = ()
    name: str = ""
    link: str = vocabulary.LOCATED_IN

    @property
    def column(self) -> str:
        """The output column that names the level's unit."""
        return level_column(self.number)


@dataclass(frozen=True)
class Field:
    """One wanted value. ``source`` is a property id, or asks for the entity's id or label.

    ``columns`` defaults to the field's name. Coordinates take two, latitude and longitude, or one
    for the text ``Point(LON LAT)``; the same values are valid and the same one is picked.
    """

    name: str
    source: str
    columns: tuple[str, ...] = ()
    required: bool = False
    data_type: str | None = None
    language: str | None = None

    def __post_init__(self) -> None:
        names = [self.columns] if isinstance(self.columns, str) else self.columns
        object.__setattr__(self, "columns", tuple(names) or (self.name,))
        is_position = (
            self.source == vocabulary.COORDINATES or self.name == "coordinates"
        )
        if len(self.columns) > (2 if is_position and self.is_value else 1):
            raise SpecError(
                f"field {self.name!r} cannot fill the columns {list(self.columns)}"
            )

    @property
    def is_value(self) -> bool:
        """Whether the field is read from a fact's value; ids, names and types are not."""
        return self.source not in (
            vocabulary.SUBJECT,
            vocabulary.LABEL,
            vocabulary.INSTANCE_OF,
        )

    @property
    def is_pair(self) -> bool:
        """Whether the field is a position spread over two columns."""
        return len(self.columns) == 2

    @property
    def sql_type(self) -> str:
        """The type of each of the field's columns."""
        return "double" if self.is_pair else _SQL_TYPES.get(self.form, "string")

    @property
    def is_population(self) -> bool:
        """Whether population bounds apply to this field."""
        return self.is_value and (
            self.source == vocabulary.POPULATION or self.name == "population"
        )

    @property
    def form(self) -> Form:
        """The form that the field's values must have to count."""
        if not self.is_value:
            return Form.TEXT
        if self.source == vocabulary.COORDINATES or self.is_pair:
            return Form.POINT
        if self.data_type in DECLARED_FORMS:
            return Form(self.data_type)
        return Form.URL if self.source in vocabulary.URL_PROPERTIES else Form.TEXT


@dataclass(frozen=True)
class Filters:
    """Conditions on entities. Bounds are inclusive; the box is south, west, north, east."""

    min_population: int | None = None
    max_population: int | None = None
    bounding_box: tuple[float, ...] | None = None
    include_types: tuple[str, ...] = ()
    exclude_historical: bool = True

    def __post_init__(self) -> None:
        for bound in (self.min_population, self.max_population):
            if bound is not None and not _is_number(bound):
                raise SpecError(f"a population bound must be a number, got {bound!r}")
        box = self.bounding_box
        if box is not None and not (len(box) == 4 and all(map(_is_number, box))):
            raise SpecError(f"a bounding box must be four numbers, got {box!r}")

    @property
    def bounds_population(self) -> bool:
        """Whether either population bound is set."""
        return self.min_population is not None or self.max_population is not None


@dataclass(frozen=True)
class Spec:
    """One extraction.

    ``root_types`` are in order of preference; with none, entities of any class qualify. With a
    ``batch_level``, only entities inside one of the country's units of that level do. An export
    is ordered by name: by code point, or by the rules of the language that ``collation`` names.
    """

    country: Country
    fields: tuple[Field, ...]
    root_types: tuple[str, ...] = ()
    levels: tuple[Level, ...] = ()
    filters: Filters = Filters()
    batch_level: int | None = None
    output_name: str = "settlements.csv"
    csv: CsvFormat = DEFAULT_CSV
    collation: str | None = None

    def __post_init__(self) -> None:
        if problems := list(self._problems()):
            raise SpecError("; ".join(problems))
        if self.batch_level is not None:
            self.level(self.batch_level)

    def _problems(self) -> Iterator[str]:
        if not self.fields:
            yield "a spec needs at least one field"
        for value in (self.country.id, *self.root_types):
            if not _is_entity_id(value):
                yield f"{value!r} is not an entity id"
        for name in _find_duplicates([field.name for field in self.fields]):
            yield f"field {name!r} is declared twice"
        for name in _find_duplicates(
            [name.lower() for name in (*self.columns, EXPORT_DATE, ROW_NO)]
        ):
            yield f"column {name!r} is filled twice"
        for name in self.columns:
            if not name or name.startswith("_"):
                yield f"column name {name!r} is empty or starts with an underscore"
        if {"", ".", ".."} & set(self.output_name.removeprefix("./").split("/")):
            yield f"{self.output_name!r} does not name a file inside the output folder"
        if self.filters.bounds_population and not any(
            f.is_population for f in self.fields
        ):
            yield "a population bound needs a population field"
        if self.filters.bounding_box and not any(
            f.form is Form.POINT for f in self.fields
        ):
            yield "a bounding box needs a coordinates field"

    @property
    def columns(self) -> list[str]:
        """The record's columns in output order: fields, then levels."""
        of_fields = [name for field in self.fields for name in field.columns]
        return of_fields + [level.column for level in self.levels]

    @property
    def schema(self) -> str:
        """The record's columns with their types, known before any data is read."""
        types = {name: f.sql_type for f in self.fields for name in f.columns}
        return ", ".join(
            f"{quoted(name)} {types.get(name, 'string')}" for name in self.columns
        )

    @property
    def required_columns(self) -> list[str]:
        """The columns without which a record is dropped."""
        return [
            name for field in self.fields if field.required for name in field.columns
        ]

    @property
    def allowed_roots(self) -> list[str]:
        """The root types that the include list leaves, in order of preference."""
        included = self.filters.include_types or self.root_types
        return [root for root in dict.fromkeys(self.root_types) if root in included]

    @property
    def fingerprint(self) -> str:
        """A short digest of all that decides the records, but not of how they are written."""
        selection = self.country.id, self.root_types, self.filters, self.batch_level
        deciding = (
            selection,
            self.country.language,
            self.fields,
            self.levels,
            self.csv.null_text,
        )
        return hashlib.sha256(repr(deciding).encode()).hexdigest()[:16]

    def level(self, number: int) -> Level:
        """The level of that number, which must be configured and have a class."""
        for level in self.levels:
            if level.number == number and level.classes:
                return level
        raise SpecError(
            f"administrative level {number} is not configured or has no class"
        )

    def is_condition(self, field: Field) -> bool:
        """Whether an entity needs a value of this field: it is required, or a filter tests it."""
        return (
            field.required
            or (field.is_population and self.filters.bounds_population)
            or (field.form is Form.POINT and self.filters.bounding_box is not None)
        )

    def narrowed(self, field_names: Sequence[str]) -> tuple["Spec", list[str]]:
        """A cheaper spec for just these fields and the id, and the columns to show of it.

        Fields that decide whether an entity qualifies are still read, so narrowing changes the
        columns of an export and never its rows.
        """
        if unknown := sorted(set(field_names) - {field.name for field in self.fields}):
            raise SpecError(f"the spec has no field named {', '.join(unknown)}")
        picked = [
            f
            for f in self.fields
            if f.name in field_names or f.source == vocabulary.SUBJECT
        ]
        needed = tuple(f for f in self.fields if f in picked or self.is_condition(f))
        shown = [name for field in picked for name in field.columns]
        return replace(self, fields=needed), shown + [
            level.column for level in self.levels
        ]

    def required_only(self) -> "Spec":
        """The spec without levels and without the fields that cannot exclude an entity."""
        deciding = tuple(filter(self.is_condition, self.fields))
        return replace(self, fields=deciding, levels=(), batch_level=None)

    def reserve_columns(self, names: Sequence[str]) -> None:
        """Refuse the spec if it fills one of the columns that a job adds itself."""
        if taken := sorted({name.lower() for name in self.columns} & set(names)):
            raise SpecError(
                f"this job adds the column {taken[0]!r} itself; rename the spec's"
            )

    def warn_of_oddities(self) -> None:
        """Log what is allowed but probably a mistake."""
        for level in self.levels:
            for value in level.classes:
                if not _is_entity_id(value):
                    log.warning(
                        "level %d: malformed class %r matches nothing",
                        level.number,
                        value,
                    )
        for field in self.fields:
            if field.is_value and not re.fullmatch(
                vocabulary.PROPERTY_ID_PATTERN, field.source
            ):
                log.warning(
                    "field %s: %r is not a property id", field.name, field.source
                )
        for value in self.filters.include_types:
            if value not in self.root_types:
                log.warning("included type %r is not among the root types", value)
        if not self.required_columns:
            log.warning("no field is required")
