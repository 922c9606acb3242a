"""Profile a graph to help choose a spec's types, fields and filters."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    expr,
    isnotnull,
    lit,
    nullif,
    posexplode,
    sort_array,
    try_multiply,
    when,
)

from placeloom import vocabulary as v
from placeloom.functions.columns import any_of
from placeloom.functions.values import (
    Form,
    coerce,
    matches,
    to_number,
    to_point,
    to_year,
    within_bounds,
    within_box,
)
from placeloom.operators.graph import (
    entity_classes_under,
    facts,
    filter_facts,
    property_values,
)
from placeloom.operators.joins import filter_by_values, skew_join
from placeloom.plans.spec import Spec
from placeloom.sources.tables import FACT_COLUMNS, Graph
from placeloom.storage.sizing import save_measured

# Expected value format for each literal-valued property.
LITERAL_FORMS = {
    v.COORDINATES: Form.POINT,
    v.POPULATION: Form.INTEGER,
    v.ELEVATION: Form.NUMBER,
    v.AREA: Form.NUMBER,
    v.INCEPTION: Form.YEAR,
    **dict.fromkeys(v.URL_PROPERTIES, Form.URL),
}


def property_catalog(triples: DataFrame) -> DataFrame:
    """Compute entity coverage and multi-value counts per country and property."""
    value_counts = triples.distinct().groupBy(col("s").alias("entity_id"), "p").count()
    with_country = skew_join(
        value_counts, property_values(triples, v.COUNTRY, "country_id"), "entity_id"
    )
    catalog = save_measured(
        with_country.groupBy("country_id", col("p").alias("property")).agg(
            expr("count(*) AS entity_count"),
            expr("sum(count) AS fact_count"),
            expr("count_if(count > 1) AS multi_valued_count"),
            expr("max(count) AS max_values"),
        )
    )
    # Every entity in a country has the country property, so that row gives the country's total.
    country_totals = catalog.reduced(
        lambda df: df.filter(col("property") == v.COUNTRY).selectExpr(
            "country_id", "entity_count AS members"
        )
    )
    return skew_join(catalog.frame, country_totals, "country_id").selectExpr(
        "* EXCEPT (members)", "entity_count / members AS coverage"
    )


def label_coverage(graph: Graph) -> DataFrame:
    """Count labelled entities, English fallbacks and ID fallbacks per country and language."""
    labelled = (
        graph.labels.filter("label != ''")
        .selectExpr("id AS entity_id", "lang")
        .distinct()
    )
    english = labelled.filter(col("lang") == v.FALLBACK_LANGUAGE).withColumnRenamed(
        "lang", "english"
    )
    countries = property_values(graph.triples, v.COUNTRY, "country_id")
    members = save_measured(skew_join(countries, english, "entity_id", "left"))
    totals = members.frame.groupBy("country_id").agg(
        expr("count(*) AS members"), expr("count(english) AS in_english")
    )
    by_language = (
        skew_join(labelled, members, "entity_id")
        .groupBy("country_id", "lang")
        .agg(expr("count(*) AS labelled_count"), expr("count(english) AS in_both"))
    )
    return skew_join(by_language, totals, "country_id").selectExpr(
        "country_id",
        "lang",
        "labelled_count",
        "in_english - in_both AS english_fallback_count",
        "members - labelled_count - in_english + in_both AS id_fallback_count",
    )


def fanout_profile(triples: DataFrame, properties: Sequence[str]) -> DataFrame:
    """Return the entities that fan out to multiple rows when joined on these properties.

    ``solution_count`` is null if the product of the value counts overflows 64 bits.
    """
    count_exprs = {name: count_if(col("p") == name) for name in sorted(properties)}
    by_entity = (
        facts(triples, *count_exprs).distinct().groupBy(col("s").alias("entity_id"))
    )
    value_counts = by_entity.agg(array(*count_exprs.values()).alias("counts"))
    factors = [expr(f"greatest(counts[{i}], 1)") for i in range(len(count_exprs))]
    max_count = array_max("counts")
    max_position = expr("int(array_position(counts, array_max(counts)))")
    return value_counts.filter(max_count > 1).select(
        "entity_id",
        reduce(try_multiply, factors).alias("solution_count"),
        element_at(lit(list(count_exprs)), max_position).alias("widest_property"),
        max_count.alias("widest_count"),
    )


def _coerce_to_form(forms: Mapping[str, Form], form: Form) -> Column:
    properties = [name for name, expected in forms.items() if expected is form]
    return when(col("p").isin(properties), coerce(col("o"), form))


def coerce_values(
    triples: DataFrame, forms: Mapping[str, Form] = LITERAL_FORMS
) -> DataFrame:
    """Parse each distinct literal fact. Invalid values get nulls and ``is_valid`` set to false."""
    output_forms = {
        "point": Form.POINT,
        "integer_value": Form.INTEGER,
        "float_value": Form.NUMBER,
        "year_value": Form.YEAR,
        "url_value": Form.URL,
    }
    parsed_columns = {
        name: _coerce_to_form(forms, form) for name, form in output_forms.items()
    }
    signed_year = when(isnotnull("year_value"), to_year(col("o"), signed=True))
    return (
        facts(triples, *forms)
        .distinct()
        .withColumns(parsed_columns)
        .select(
            *FACT_COLUMNS,
            any_of(map(isnotnull, output_forms)).alias("is_valid"),
            "point.latitude",
            "point.longitude",
            "integer_value",
            "float_value",
            "year_value",
            signed_year.alias("signed_year"),
            "url_value",
        )
    )


def multi_valued_fields(triples: DataFrame, separator: str = "|") -> DataFrame:
    """Aggregate each entity's valid postal codes, websites and population range.

    Values are deduplicated first, so a task collects no more data than its output row needs.
    """
    forms = {v.POSTAL_CODE: Form.TEXT, v.WEBSITE: Form.URL, v.POPULATION: Form.INTEGER}
    values = facts(triples, *forms).select(
        col("s").alias("entity_id"),
        _coerce_to_form(forms, Form.TEXT).alias("postal_code"),
        _coerce_to_form(forms, Form.URL).alias("website"),
        _coerce_to_form(forms, Form.INTEGER).alias("population"),
    )

    def concat_and_count(name: str) -> list[Column]:
        joined = array_join(sort_array(collect_list(name)), separator)
        return [
            nullif(joined, lit("")).alias(f"{name}s"),
            count(name).alias(f"{name}_count"),
        ]

    return (
        values.distinct()
        .groupBy("entity_id")
        .agg(
            *concat_and_count("postal_code"),
            *concat_and_count("website"),
            count("population").alias("population_count"),
            F.min("population").alias("population_min"),
            F.max("population").alias("population_max"),
        )
        .filter("postal_code_count + website_count + population_count > 0")
    )


def filter_funnel(triples: DataFrame, spec: Spec) -> DataFrame:
    """Count the entities remaining after each of a spec's main filters, in one aggregation.

    A filter that the spec does not set removes no entities.
    """
    filters = spec.filters
    point = to_point(col("o"))
    in_box = (
        within_box(point, filters.bounding_box)
        if filters.bounding_box
        else point.isNotNull()
    )
    in_bounds = within_bounds(
        to_number(col("o")), filters.min_population, filters.max_population
    )
    ids_by_flag = {
        "member": filter_facts(triples, v.COUNTRY, [spec.country.id]).select("s"),
        "typed": entity_classes_under(triples, spec.allowed_roots).select("entity_id"),
        "dissolved": filter_facts(triples, v.INSTANCE_OF, [v.DISSOLVED_PLACE]).select(
            "s"
        ),
        "placed": facts(triples, v.COORDINATES).filter(in_box).select("s"),
        "peopled": facts(triples, v.POPULATION).filter(in_bounds).select("s"),
    }
    filter_fields = [field for field in spec.fields if spec.is_condition(field)]
    stages = {
        "country": "member",
        "type": "typed" if spec.root_types else "true",
        "not_historical": "NOT dissolved" if filters.exclude_historical else "true",
        "coordinates": (
            "placed" if any(f.form is Form.POINT for f in filter_fields) else "true"
        ),
        "population": (
            "peopled" if any(f.is_population for f in filter_fields) else "true"
        ),
    }
    tagged_dfs = [
        df.withColumn("sign", lit(i)) for i, df in enumerate(ids_by_flag.values())
    ]
    entity_flags = (
        reduce(lambda left, right: left.union(right), tagged_dfs)
        .groupBy("s")
        .agg(
            *[
                expr(f"bool_or(sign = {i}) AS {name}")
                for i, name in enumerate(ids_by_flag)
            ]
        )
    )
    predicates = list(stages.values())
    remaining = [
        expr(f"count_if({' AND '.join(predicates[: i + 1])})")
        for i in range(len(predicates))
    ]
    return (
        entity_flags.agg(array(*remaining).alias("remaining"))
        .select("remaining", posexplode(lit(list(stages))).alias("place", "stage_name"))
        .selectExpr(
            "place + 1 AS stage_no",
            "stage_name",
            "remaining[place] AS entity_count",
            "remaining[greatest(place - 1, 0)] - remaining[place] AS removed_count",
        )
    )


def check_ids(triples: DataFrame, specs: DataFrame) -> DataFrame:
    """Validate the format of each ID in the specs and count the facts that use it in that role."""
    id_lists = specs.selectExpr(
        "spec_name",
        """explode(map(
               'country', array(country_id),
               'root', root_types,
               'level_class', flatten(array_compact(admin_levels.classes)),
               'field_property', data_fields.property
           )) AS (used_as, ids)""",
    )
    references = save_measured(
        id_lists.selectExpr(
            "spec_name", "used_as", "explode(array_distinct(ids)) AS ref_id"
        ).dropna()
    )
    is_property = col("used_as") == "field_property"
    ref_id = col("ref_id")
    link_properties = lit([v.COUNTRY, v.INSTANCE_OF, v.SUBCLASS_OF])
    required_properties = when(is_property, array(ref_id)).otherwise(link_properties)
    properties_df = references.frame.select(explode(required_properties))
    usages = (
        filter_by_values(triples, "p", properties_df)
        .selectExpr(
            "*",
            f"""stack(4,
                'country', IF(p = '{v.COUNTRY}', o, NULL),
                'root', IF(p IN ('{v.INSTANCE_OF}', '{v.SUBCLASS_OF}'), o, NULL),
                'level_class', IF(p = '{v.INSTANCE_OF}', o, NULL),
                'field_property', p
            ) AS (used_as, ref_id)""",
        )
        .filter("ref_id IS NOT NULL")
    )
    join_keys = ["used_as", "ref_id"]
    reference_keys = references.reduced(lambda df: df.select(*join_keys))
    counts = (
        skew_join(usages, reference_keys, join_keys, "left_semi")
        .distinct()
        .groupBy(*join_keys)
        .count()
    )
    well_formed = when(is_property, matches(ref_id, v.PROPERTY_ID_PATTERN)).otherwise(
        matches(ref_id, v.ENTITY_ID_PATTERN)
    )
    return references.frame.join(counts, join_keys, "left").select(
        "spec_name",
        *join_keys,
        well_formed.alias("well_formed"),
        expr("coalesce(count, 0) AS fact_count"),
    )
