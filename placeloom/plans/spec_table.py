"""Run every spec in a spec table in a single plan.

The specs are joined to the graph as data, so the number of graph scans and traversals does not
depend on the number of specs. The plan mirrors a single extraction: attributes inherited from
classes and administrative units are resolved first, then one aggregation evaluates each entity.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    when,
)

from placeloom import vocabulary as v
from placeloom.errors import SpecError
from placeloom.functions.columns import with_columns_evaluated_once
from placeloom.functions.values import Form, coerce, to_number, within_box
from placeloom.operators.graph import facts
from placeloom.operators.joins import ValueLists, prefilter, skew_join
from placeloom.operators.records import level_column
from placeloom.operators.traversal import SMALLEST_VALUE, inner_edges, spread
from placeloom.plans.inheritance import (
    LEVEL_PREFIX,
    RANK_DIGITS,
    REGION,
    TYPE,
    level_column_name,
    type_name_column,
)
from placeloom.plans.spec import DECLARED_FORMS
from placeloom.storage.scratch import materialize
from placeloom.storage.sizing import Measured, save_measured

MEMBER_KEY = ["spec_name", "s"]
# Rules are joined to triples by country, so a triple fans out only to the specs that need it.
_SPEC_KEY = ("spec_name", "country_id")
# Levels that always get an output column, even if no spec declares them.
DEFAULT_LEVELS = (1, 2, 3)
_IS_UNIT, _DISSOLVED = "_is_unit_", "_dissolved"
# Rule numbers for filter conditions. Field rules use the field's 1-based position.
_POPULATION_RULE, _BOX_RULE = -1, -2


def with_defaults(specs: DataFrame) -> DataFrame:
    """Apply defaults to unset spec columns and filter the root types to the allowed ones."""
    return specs.selectExpr(
        "spec_name",
        "country_id",
        "lang",
        "coalesce(size(root_types), 0) > 0 AS has_roots",
        """filter(root_types, root -> root IS NOT NULL AND (
               coalesce(size(include_types), 0) <= 0 OR array_contains(include_types, root)
           )) AS allowed_roots""",
        "coalesce(exclude_historical, true) AS exclude_historical",
        "min_population",
        "max_population",
        """IF(size(bounding_box) = 4 AND forall(bounding_box, x -> x IS NOT NULL AND NOT isnan(x)),
              bounding_box, NULL) AS box""",
        "batch_level",
        "admin_levels",
        "data_fields",
    )


def _stacked(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _levels(specs: DataFrame) -> DataFrame:
    """Explode the specs into one row per spec, level and level class ``o``."""
    return specs.select("*", inline("admin_levels")).selectExpr(
        "spec_name",
        "country_id",
        "lang",
        "level_no",
        "coalesce(level_no = batch_level, false) AS is_batch_level",
        "coalesce(property, '') AS link",
        "explode(classes) AS o",
    )


def _fields(specs: DataFrame) -> DataFrame:
    """Explode the specs into one row per spec and field, with its form and applicable filters."""
    source = col("field.property")
    declared_type = col("field.data_type")
    form = (
        when(source == v.COORDINATES, Form.POINT.value)
        .when(
            declared_type.isin([form.value for form in DECLARED_FORMS]), declared_type
        )
        .when(source.isin(*v.URL_PROPERTIES), Form.URL.value)
        .otherwise(Form.TEXT.value)
    )
    return specs.select("*", posexplode("data_fields").alias("place", "field")).select(
        *_SPEC_KEY,
        source.alias("p"),
        expr("place + 1 AS rule_no"),
        form.alias("form"),
        "field.field_name",
        "field.required",
        expr(
            f"IF(field.property = '{v.POPULATION}', min_population, NULL) AS min_population"
        ),
        expr(
            f"IF(field.property = '{v.POPULATION}', max_population, NULL) AS max_population"
        ),
        expr(f"IF(field.property = '{v.COORDINATES}', box, NULL) AS box"),
    )


def _build_value_conditions(specs: DataFrame) -> DataFrame:
    """Return one row per condition, using the same rule columns as ``_fields``.

    An entity must have at least one value that satisfies each condition.
    """

    def build_filter_rule(
        source: str, rule_no: int, form: Form, *filter_columns: str
    ) -> DataFrame:
        rule_exprs = (f"'{source}' AS p", f"{rule_no} AS rule_no", f"'{form}' AS form")
        is_set = coalesce(*filter_columns).isNotNull()
        return specs.filter(is_set).selectExpr(*_SPEC_KEY, *rule_exprs, *filter_columns)

    return _stacked(
        _fields(specs).filter("required").select(*_SPEC_KEY, "p", "rule_no", "form"),
        build_filter_rule(
            v.POPULATION,
            _POPULATION_RULE,
            Form.NUMBER,
            "min_population",
            "max_population",
        ),
        build_filter_rule(v.COORDINATES, _BOX_RULE, Form.POINT, "box"),
    )


def _value_for_forms(*forms: Form) -> Column:
    """Coerce ``o`` to the row's form if it is in ``forms``; all numeric forms widen to double."""
    return coalesce(*[when(col("form") == f.value, coerce(col("o"), f)) for f in forms])


def _select_valid_values(
    triples: DataFrame, members: Measured, rules: DataFrame
) -> DataFrame:
    """Join member triples to their country's rules and keep valid values that pass the filters."""
    candidates = skew_join(skew_join(triples, members, "s"), rules, ["country_id", "p"])
    value_columns = {
        "text_value": _value_for_forms(Form.URL, Form.TEXT),
        "number_value": _value_for_forms(*DECLARED_FORMS),
        "point": _value_for_forms(Form.POINT),
    }
    number = to_number(col("o"))
    return (
        with_columns_evaluated_once(candidates, value_columns)
        .filter(
            "text_value IS NOT NULL OR number_value IS NOT NULL OR point IS NOT NULL"
        )
        .filter(isnull("min_population") | (number >= col("min_population")))
        .filter(isnull("max_population") | (number <= col("max_population")))
        .filter(isnull("box") | within_box(col("point"), col("box")))
    )


def _collect_referenced_values(specs: DataFrame) -> ValueLists:
    """Collect the values that the specs reference, used to filter the graph scans."""
    return ValueLists(
        countries=specs.select("country_id"),
        languages=specs.selectExpr(f"explode(array(lang, '{v.FALLBACK_LANGUAGE}'))"),
        level_numbers=specs.selectExpr("explode(admin_levels.level_no)"),
        links=_levels(specs).select("link"),
        unit_classes=_levels(specs).select("o"),
        tested=_build_value_conditions(specs).select("p"),
        shown=_fields(specs).select("p"),
    )


def _entity_name_sql(id_column: str) -> str:
    """Return SQL that looks up the row's ``lang`` in ``names``, falling back to English, then the id."""
    return f"coalesce(names[lang], names['{v.FALLBACK_LANGUAGE}'], {id_column})"


class SpecTablePlan:
    """The extraction plan for a spec table over one graph. Without labels, names fall back to ids."""

    def __init__(
        self, specs: DataFrame, triples: DataFrame, labels: DataFrame | None = None
    ):
        self._triples, self._labels = triples, labels
        self._specs = with_defaults(specs)
        self._used = _collect_referenced_values(self._specs)
        country_triples = self._used.keep(facts(triples, v.COUNTRY), "o", "countries")
        members = country_triples.selectExpr("o AS country_id", "s").distinct()
        self._members = save_measured(members, materialize)

    def entities(self) -> DataFrame:
        """Return each spec's entities with their name, type and administrative unit names.

        The result has a column for each of ``DEFAULT_LEVELS`` and any other level a spec declares.
        """
        if (declared_levels := self._used.short_list("level_numbers")) is None:
            raise SpecError(
                "the specs declare too many different levels to give each a column"
            )
        level_numbers = sorted({*DEFAULT_LEVELS, *declared_levels})
        name = expr(_entity_name_sql("s"))
        unit_names = [
            least(
                level_column_name(level_no),
                when(isnotnull(f"{_IS_UNIT}{level_no}"), name),
            )
            for level_no in level_numbers
        ]
        named_entities = self._with_names(
            self._selected(level_numbers), "s", self._members
        )
        return named_entities.select(
            *MEMBER_KEY, name, type_name_column(), *unit_names
        ).toDF(
            "spec_name",
            "entity_id",
            "name_local",
            "settlement_type",
            *map(level_column, level_numbers),
        )

    def cells(self) -> DataFrame:
        """Return the minimum valid value for each spec, entity and declared field that has one."""
        selected_keys = save_measured(
            self._selected(()).select(*MEMBER_KEY), materialize
        )
        field_triples = self._used.keep(self._triples, "p", "shown")
        valid_values = _select_valid_values(
            field_triples, self._members, _fields(self._specs)
        )
        selected_values = skew_join(
            valid_values, selected_keys, MEMBER_KEY, "left_semi"
        )
        min_values = selected_values.groupBy(*MEMBER_KEY, "rule_no", "field_name").agg(
            expr("min(struct(text_value, number_value, point)) AS cell")
        )
        return min_values.selectExpr(
            "spec_name",
            "s AS entity_id",
            "rule_no AS field_no",
            "field_name",
            "cell.text_value",
            "cell.number_value",
            "cell.point.latitude",
            "cell.point.longitude",
        )

    def _with_names(
        self, df: DataFrame, id_column: str, entities: Measured
    ) -> DataFrame:
        """Add ``names``, a map with at most one label per language that the specs use.

        Labels are prefiltered by ``entities``, since only those ids need a name.
        """
        if self._labels is None:
            return df.withColumn("names", expr("CAST(NULL AS MAP<STRING, STRING>)"))
        labels = prefilter(
            self._labels,
            "id",
            entities.reduced(lambda entity_df: entity_df.select(id_column)),
        )
        names = (
            self._used.keep(labels.filter("label != ''"), "lang", "languages")
            .groupBy("id", "lang")
            .agg(F.min("label").alias("label"))
            .groupBy(col("id").alias(id_column))
            .agg(expr("map_from_entries(collect_list(struct(lang, label))) AS names"))
        )
        return df.join(names, id_column, "left")

    def _type_seeds(self) -> DataFrame:
        """Return each spec's ranked allowed roots, or its members' direct classes if it has no roots."""
        roots = self._specs.selectExpr("*", "posexplode(allowed_roots) AS (rank, node)")
        specs_without_roots = self._specs.filter("NOT has_roots").select(
            *_SPEC_KEY, "lang"
        )
        member_classes = skew_join(
            facts(self._triples, v.INSTANCE_OF), self._members, "s"
        )
        direct_classes = skew_join(member_classes, specs_without_roots, "country_id")
        rank_prefix = f"lpad(string(rank), {RANK_DIGITS}, '0') AS prefix"
        # Only roots propagate along class edges; direct classes are not inherited by subclasses.
        return _stacked(
            roots.selectExpr(*_SPEC_KEY, "lang", f"'{TYPE}' AS p", "node", "rank"),
            direct_classes.selectExpr(
                *_SPEC_KEY, "lang", "'' AS p", "o AS node", "0 AS rank"
            ),
        ).selectExpr("* EXCEPT (rank)", f"'{TYPE}' AS mark", rank_prefix)

    def _unit_seeds(self, levels: DataFrame) -> DataFrame:
        """Return each spec's units by level, plus its country's batch-level units as regions."""
        instances = self._used.keep(
            facts(self._triples, v.INSTANCE_OF), "o", "unit_classes"
        )
        units = skew_join(instances, levels, "o")
        batch_units = units.filter("is_batch_level")
        regions = skew_join(
            batch_units, self._members, ["country_id", "s"], "left_semi"
        )
        seed_exprs = (*_SPEC_KEY, "lang", "link AS p", "s AS node", "'' AS prefix")
        return _stacked(
            units.selectExpr(
                *seed_exprs, f"concat('{LEVEL_PREFIX}', level_no) AS mark"
            ),
            regions.selectExpr(*seed_exprs, f"'{REGION}' AS mark"),
        )

    def _conveyed(
        self, levels: DataFrame, links: DataFrame, attribute_columns: Sequence[str]
    ) -> Measured:
        """Return the attributes a triple's subject inherits, keyed by spec and ``(p, o)``."""
        seeds = save_measured(
            _stacked(self._type_seeds(), self._unit_seeds(levels)).distinct()
        )
        named_seeds = self._with_names(seeds.frame, "node", seeds)
        value_expr = f"concat(prefix, {_entity_name_sql('node')}) AS value"
        class_edges = facts(self._triples, v.SUBCLASS_OF).selectExpr(
            "s", f"'{TYPE}' AS p", "o"
        )
        propagated = spread(
            class_edges.unionByName(inner_edges(links)),
            named_seeds.selectExpr(*_SPEC_KEY, "p", "node", "mark", value_expr),
            SMALLEST_VALUE,
        )
        link_expr = f"IF(mark = '{TYPE}', '{v.INSTANCE_OF}', p) AS p"
        class_exprs = (*_SPEC_KEY, f"'{v.INSTANCE_OF}' AS p", "o", "o AS value")
        dissolved = self._specs.withColumn("o", lit(v.DISSOLVED_PLACE))
        attributes = _stacked(
            propagated.frame.selectExpr(
                *_SPEC_KEY, link_expr, "node AS o", "mark", "value"
            ),
            levels.selectExpr(*class_exprs, f"concat('{_IS_UNIT}', level_no) AS mark"),
            levels.filter("is_batch_level").selectExpr(
                *class_exprs, f"'{REGION}' AS mark"
            ),
            dissolved.filter("exclude_historical").selectExpr(
                *class_exprs, f"'{_DISSOLVED}' AS mark"
            ),
        )
        pivot_exprs = [
            expr(f"min(IF(mark = '{name}', value, NULL)) AS `{name}`")
            for name in attribute_columns
        ]
        return save_measured(
            attributes.groupBy(*_SPEC_KEY, "p", "o").agg(*pivot_exprs), materialize
        )

    def _selected(self, level_numbers: Sequence[int]) -> DataFrame:
        """Return the members that meet all conditions of their spec, with inherited attributes."""
        is_needed_level = col("level_no").isin(list(level_numbers)) | col(
            "is_batch_level"
        )
        levels = _levels(self._specs).filter(is_needed_level)
        attribute_columns = [TYPE, REGION, _DISSOLVED]
        attribute_columns += [
            f"{prefix}{level_no}"
            for prefix in (LEVEL_PREFIX, _IS_UNIT)
            for level_no in level_numbers
        ]
        links = self._used.keep(self._triples, "p", "links")
        inherited = self._conveyed(levels, links, attribute_columns)
        member_links = skew_join(
            links.union(facts(self._triples, v.INSTANCE_OF)), self._members, "s"
        )

        condition_triples = self._used.keep(self._triples, "p", "tested")
        conditions = _build_value_conditions(self._specs)
        met_conditions = _select_valid_values(
            condition_triples, self._members, conditions
        ).select(*MEMBER_KEY, "rule_no")
        member_rows = _stacked(
            skew_join(self._members.frame, self._specs, "country_id").select(
                *MEMBER_KEY
            ),
            skew_join(member_links, inherited, ["country_id", "p", "o"]).select(
                *MEMBER_KEY, *attribute_columns
            ),
            met_conditions.distinct(),
        )
        entities = member_rows.groupBy(*MEMBER_KEY).agg(
            count("rule_no").alias("conditions_met"),
            *[F.min(name).alias(name) for name in attribute_columns],
        )
        spec_requirements = self._specs.selectExpr(
            "*",
            """size(filter(data_fields, field -> field.required))
               + int(coalesce(min_population, max_population) IS NOT NULL)
               + int(box IS NOT NULL) AS conditions""",
        )
        return skew_join(entities, spec_requirements, "spec_name").filter(
            f"""conditions_met >= conditions AND {_DISSOLVED} IS NULL
                AND ({TYPE} IS NOT NULL OR NOT has_roots)
                AND ({REGION} IS NOT NULL OR batch_level IS NULL)"""
        )
