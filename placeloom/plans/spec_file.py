"""Load a spec from a YAML or JSON file. See the README for the file format."""

from collections.abc import Mapping
from pathlib import Path
from typing import Any

import yaml

from placeloom.errors import SpecError
from placeloom.plans.spec import Country, Field, Filters, Level, Spec
from placeloom.sinks.csv import DEFAULT_CSV, CsvFormat
from placeloom.vocabulary import LOCATED_IN

# Config keys that hold graph ids. They may be prefixed with the graph's name, as in ``kg_qid``;
# a prefixed key is used only if the unprefixed one is absent.
ID_KEY, PROPERTY_KEY, CLASSES_KEY = _GRAPH_KEYS = ("qid", "property", "instance_of")

# Values of ``query_settings.strategy``.
SINGLE_QUERY_STRATEGY = "single_query"
BY_ADMIN_LEVEL_STRATEGY = "by_admin_level"

_REQUIRED = object()


class _Section:
    """A mapping in the spec file that tracks its key path for error messages."""

    def __init__(self, content: Any, key_path: str):
        if not isinstance(content, Mapping):
            raise SpecError(f"{key_path} must be a mapping")
        self._content, self._place = content, key_path

    def _spelling(self, key: str) -> str:
        if key in self._content or key not in _GRAPH_KEYS:
            return key
        prefixed_keys = [
            name for name in self._content if str(name).endswith(f"_{key}")
        ]
        if len(prefixed_keys) > 1:
            raise SpecError(
                f"{self._place} gives its {key} under two keys: {', '.join(prefixed_keys)}"
            )
        return prefixed_keys[0] if prefixed_keys else key

    def value(
        self, key: str, expected_type: type | tuple[type, ...], default: Any = _REQUIRED
    ) -> Any:
        raw_value = self._content.get(self._spelling(key))
        if raw_value is None:
            if default is _REQUIRED:
                raise SpecError(f"{self._place}.{key} is not set")
            return default
        if not isinstance(raw_value, expected_type) or (
            isinstance(raw_value, bool) and expected_type is not bool
        ):
            raise SpecError(f"{self._place}.{key} cannot be {raw_value!r}")
        return raw_value

    def texts(self, key: str) -> tuple[str, ...]:
        raw_value = self.value(key, (str, list), [])
        items = (raw_value,) if isinstance(raw_value, str) else tuple(raw_value)
        if not all(isinstance(item, str) for item in items):
            raise SpecError(f"{self._place}.{key} must hold text only")
        return items

    def section(self, key: str, default: Any = _REQUIRED) -> "_Section":
        return _Section(self.value(key, Mapping, default), f"{self._place}.{key}")

    def sections(self, key: str) -> list["_Section"]:
        entries = enumerate(self.value(key, list, []))
        return [
            _Section(entry, f"{self._place}.{key}[{index}]") for index, entry in entries
        ]


def _parse_country(section: _Section) -> Country:
    return Country(
        id=section.value(ID_KEY, str),
        language=section.value("language", str),
        name=section.value("name", str, ""),
        iso_code=section.value("iso_code", str, ""),
    )


def _parse_field(section: _Section) -> Field:
    return Field(
        name=section.value("field_name", str),
        source=section.value(PROPERTY_KEY, str),
        columns=section.texts("output_column"),
        required=section.value("required", bool, False),
        data_type=section.value("data_type", str, None),
        language=section.value("language_filter", str, None),
    )


def _parse_level(section: _Section) -> Level:
    return Level(
        number=section.value("level", int),
        classes=section.texts(CLASSES_KEY),
        name=section.value("name", str, ""),
        link=section.value(PROPERTY_KEY, str, LOCATED_IN),
    )


def _parse_filters(section: _Section) -> Filters:
    bbox = section.value("bounding_box", list, None)
    return Filters(
        min_population=section.value("min_population", int, None),
        max_population=section.value("max_population", int, None),
        bounding_box=None if bbox is None else tuple(bbox),
        include_types=section.texts("settlement_types_include"),
        exclude_historical=section.value("exclude_historical", bool, True),
    )


def _parse_csv_format(section: _Section) -> CsvFormat:
    return CsvFormat(
        separator=section.value("delimiter", str, DEFAULT_CSV.separator),
        encoding=section.value("encoding", str, DEFAULT_CSV.encoding),
        header=section.value("include_header", bool, DEFAULT_CSV.header),
        date_format=section.value("date_format", str, DEFAULT_CSV.date_format),
        null_text=section.value("null_value", str, DEFAULT_CSV.null_text),
        compression=section.value("compression", str, DEFAULT_CSV.compression),
    )


def _parse_batch_level(section: _Section) -> int | None:
    strategy = section.value("strategy", str, SINGLE_QUERY_STRATEGY)
    if strategy not in (SINGLE_QUERY_STRATEGY, BY_ADMIN_LEVEL_STRATEGY):
        raise SpecError(f"unknown strategy {strategy!r}")
    return (
        section.value("batch_by_admin_level", int)
        if strategy == BY_ADMIN_LEVEL_STRATEGY
        else None
    )


def parse_spec(content: Mapping) -> Spec:
    """Build a spec from the parsed contents of a spec file. Unknown keys are ignored."""
    root = _Section(content, "spec")
    output = root.section("output")
    return Spec(
        country=_parse_country(root.section("country")),
        fields=tuple(map(_parse_field, root.sections("data_fields"))),
        root_types=tuple(
            entry.value(ID_KEY, str) for entry in root.sections("settlement_types")
        ),
        levels=tuple(map(_parse_level, root.sections("administrative_hierarchy"))),
        filters=_parse_filters(root.section("filters", {})),
        batch_level=_parse_batch_level(root.section("query_settings", {})),
        output_name=output.value("file_path", str),
        csv=_parse_csv_format(output),
        collation=output.value("collation", str, None),
    )


def load_spec(path: str | Path) -> Spec:
    """Load and validate a spec file from the local filesystem of the submitting machine."""
    try:
        content = yaml.safe_load(Path(path).read_text(encoding="utf-8"))
    except (OSError, UnicodeError, yaml.YAMLError) as error:
        raise SpecError(f"cannot read the spec {path}: {error}") from error
    return parse_spec(content)
