"""Normalize the bindings in saved query responses into typed records and compute audit metrics.

Responses bind the entity to ``settlement``, its class to ``type``, its coordinates to ``lat`` and
``lon``, its administrative units to ``adminN`` and every other field to the field's name.
``<variable>Label`` holds the variable's label.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    format_string,
    isnotnull,
    lit,
    map_from_arrays,
    min_by,
    struct,
    trim,
    when,
)

from placeloom.functions.columns import quoted, with_columns_evaluated_once
from placeloom.functions.values import Form, coerce, short_id, to_number, to_text
from placeloom.operators.ordering import keep_first
from placeloom.operators.records import missing_required_columns
from placeloom.plans.extraction import ENTITY
from placeloom.plans.spec import Field, Spec
from placeloom.sources.documents import parse_bindings
from placeloom.sources.responses import (
    PART_NO,
    parse_responses,
    term_value,
    explode_bindings,
    with_documents,
)
from placeloom.sources.tables import BODY_PART
from placeloom.storage.scratch import checkpoint
from placeloom.vocabulary import INSTANCE_OF, LABEL, SUBJECT

ENTITY_VARIABLE = "settlement"
FAILED_COLUMNS = "failed_columns"
BINDING_ORDER = ("response_id", "binding_no")
_IS_VALID = f"binding_no IS NOT NULL AND {FAILED_COLUMNS} = ''"
_IS_REJECTED = f"binding_no IS NOT NULL AND {FAILED_COLUMNS} != ''"


def _field_variables(field: Field) -> list[str]:
    if field.source == SUBJECT:
        return [ENTITY_VARIABLE]
    if field.source == LABEL:
        return [f"{ENTITY_VARIABLE}Label"]
    if field.source == INSTANCE_OF:
        return ["typeLabel", "type"]
    return ["lat", "lon"] if field.form is Form.POINT else [field.name]


def _level_variable(level_no: int) -> str:
    return f"admin{level_no}Label"


def entity_id() -> Column:
    """Return the entity id from the row's binding, or null if it has none."""
    return short_id(to_text(term_value(ENTITY_VARIABLE)))


def _field_values(field: Field) -> list[Column]:
    variables = _field_variables(field)
    values = [term_value(name) for name in variables]
    if field.source == SUBJECT:
        return [entity_id()]
    if field.source == INSTANCE_OF:
        return [to_text(coalesce(values[0], short_id(values[1])))]
    if field.is_pair:
        has_lat, has_lon = (isnotnull(f"binding.{name}") for name in variables)
        return [when(has_lat & has_lon, to_number(value)) for value in values]
    if field.form is Form.POINT:
        point_wkt = format_string("Point(%s %s)", *map(trim, reversed(values)))
        return [when(coerce(point_wkt, Form.POINT).isNotNull(), point_wkt)]
    return [coerce(values[0], field.form)]


def build_candidates(
    responses: DataFrame, spec: Spec, raw_variables: Sequence[str] = ()
) -> DataFrame:
    """Explode the bindings, add the spec's columns and list each row's missing required columns.

    Downstream functions reuse this DataFrame so that a job parses the response bodies only once.
    The raw ``binding`` column is retained and also includes the ``raw_variables``.
    """
    variables = [ENTITY_VARIABLE, *raw_variables]
    variables += [name for field in spec.fields for name in _field_variables(field)]
    variables += [_level_variable(level.number) for level in spec.levels]
    columns = {ENTITY: entity_id()}
    for field in spec.fields:
        columns.update(zip(field.columns, _field_values(field), strict=True))
    for level in spec.levels:
        columns[level.column] = to_text(term_value(_level_variable(level.number)))

    bindings = explode_bindings(
        parse_responses(responses, list(dict.fromkeys(variables)))
    )
    spec.reserve_columns([*bindings.columns, FAILED_COLUMNS])
    candidates = with_columns_evaluated_once(bindings, columns)
    requires_id = any(
        field.source == SUBJECT and field.required for field in spec.fields
    )
    required = (
        spec.required_columns if requires_id else [ENTITY, *spec.required_columns]
    )
    return candidates.withColumn(
        FAILED_COLUMNS,
        missing_required_columns(candidates, required, spec.csv.null_text),
    )


def filter_valid_bindings(candidates: DataFrame) -> DataFrame:
    """Return the candidates that have a value in every required column."""
    return candidates.filter(_IS_VALID)


def rejected_bindings(candidates: DataFrame) -> DataFrame:
    """Return the identifiers and missing required columns of each rejected binding."""
    return candidates.filter(_IS_REJECTED).selectExpr(
        *BINDING_ORDER, "run_id", f"{ENTITY} AS entity_id", FAILED_COLUMNS
    )


def unusable_responses(candidates: DataFrame) -> DataFrame:
    """Return the raw responses whose body is unusable."""
    metadata_columns = (
        "response_id",
        "run_id",
        "region_id",
        "attempt",
        "http_status",
        "fetched_at",
    )
    return candidates.filter("NOT is_usable").select(
        *metadata_columns, "body_text", BODY_PART
    )


def select_first_valid_records(candidates: DataFrame, spec: Spec) -> DataFrame:
    """Deduplicate by run and entity, keeping the entire first valid binding.

    Invalid bindings are ignored, even if they come earlier.
    """
    valid = filter_valid_bindings(candidates).select(
        "run_id", ENTITY, *BINDING_ORDER, *map(quoted, spec.columns)
    )
    return keep_first(valid, ["run_id", ENTITY], BINDING_ORDER)


def stage_counts(candidates: DataFrame) -> DataFrame:
    """Count the responses and the fetched, skipped, duplicate and exported rows for each run."""
    counts = candidates.groupBy("run_id").agg(
        expr(
            f"count_if({PART_NO} = 1 AND coalesce(binding_no, 1) = 1) AS response_count"
        ),
        expr(f"count_if({PART_NO} = 1 AND NOT is_usable) AS unusable_count"),
        expr("count(binding_no) AS fetched_rows"),
        expr(f"count_if({_IS_REJECTED}) AS skipped_rows"),
        expr(f"count(DISTINCT IF({_IS_VALID}, {ENTITY}, NULL)) AS exported_rows"),
    )
    return counts.selectExpr(
        "* EXCEPT (exported_rows)",
        "fetched_rows - skipped_rows - exported_rows AS duplicate_rows",
        "exported_rows",
    )


def dedupe_conflicts(
    responses: DataFrame, spec: Spec, variables: Sequence[str]
) -> DataFrame:
    """Return the variables that conflict across an entity's valid bindings, with the kept value."""
    raw_values = map_from_arrays(
        lit(list(variables)), array(*map(term_value, variables))
    )
    candidate_values = filter_valid_bindings(
        build_candidates(responses, spec, variables)
    ).select(
        "run_id",
        col(ENTITY).alias("entity_id"),
        struct(*BINDING_ORDER).alias("place"),
        explode(raw_values).alias("variable_name", "value"),
    )
    group_keys = ["run_id", "entity_id", "variable_name"]
    return (
        candidate_values.groupBy(*group_keys, "value")
        .agg(F.min("place").alias("place"))
        .groupBy(*group_keys)
        .agg(
            count("value").alias("value_count"),
            min_by("value", "place").alias("kept_value"),
        )
        .filter("value_count > 1")
    )


def region_counts(responses: DataFrame) -> DataFrame:
    """Count bindings, distinct entities and cross-region entities for each run and region."""
    regional_responses = responses.filter("region_id IS NOT NULL")
    bindings = explode_bindings(
        parse_responses(regional_responses, [ENTITY_VARIABLE])
    ).filter("binding_no IS NOT NULL")
    by_entity = bindings.groupBy("run_id", "region_id", entity_id().alias(ENTITY))
    binding_counts = checkpoint(by_entity.count())
    # Derive the shared count from single-region entities to avoid a self-join on the entity.
    single_region_entities = (
        binding_counts.filter(isnotnull(ENTITY))
        .groupBy("run_id", ENTITY)
        .agg(F.min("region_id").alias("region_id"), count("*").alias("regions"))
        .filter("regions = 1")
        .selectExpr("run_id", "region_id", "true AS unshared")
    )
    return (
        binding_counts.unionByName(single_region_entities, allowMissingColumns=True)
        .groupBy("run_id", "region_id")
        .agg(
            F.sum("count").alias("binding_count"),
            count(ENTITY).alias("entity_count"),
            (count(ENTITY) - count("unshared")).alias("shared_count"),
        )
    )


def unfetched_regions(responses: DataFrame) -> DataFrame:
    """Return each run's requested regions that have no usable response, with the last attempt."""
    is_usable = (
        parse_bindings(col("document"), [ENTITY_VARIABLE])
        .isNotNull()
        .alias("is_usable")
    )
    regional_responses = with_documents(responses).filter(
        f"region_id IS NOT NULL AND {PART_NO} = 1"
    )
    metadata_columns = (
        "run_id",
        "region_id",
        "response_id",
        "http_status",
        "fetched_at",
    )
    attempts = regional_responses.select(*metadata_columns, is_usable).distinct()
    regions = attempts.groupBy("run_id", "region_id").agg(
        bool_or("is_usable").alias("received"),
        count("*").alias("response_count"),
        expr("max(struct(response_id, http_status, fetched_at)) AS last"),
    )
    return regions.filter("NOT received").selectExpr(
        "run_id",
        "region_id",
        "response_count",
        "last.response_id AS last_response_id",
        "last.http_status AS last_status",
        "last.fetched_at AS last_fetched_at",
    )
