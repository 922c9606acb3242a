"""Compute the full history of a spec's records in one pass over a graph and its edits.

Every fact and label is assigned validity periods. Joins and graph traversals intersect these
periods, so each candidate attribute value of an entity has its own validity period. A record is
the column-wise minimum of the values valid at a point in time, exactly as in ``plans.extraction``.
The cost scales with the graph size plus the number of edits, not their product, and an entity with
very many edits is distributed across tasks to avoid skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    element_at,
    expr,
    greatest,
    inline,
    lit,
    nullif,
    size,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

from placeloom.functions.columns import quoted
from placeloom.operators.changes import filter_fact_edits, filter_label_edits
from placeloom.operators.graph import facts, filter_facts
from placeloom.operators.joins import prefilter, skew_join
from placeloom.operators.labels import language_fallback_chain
from placeloom.operators.periods import (
    PERIOD,
    SINCE,
    UNTIL,
    Clock,
    to_versions,
    join_while,
    merge_periods,
    min_between_boundaries,
    propagate_over_periods,
    to_positions,
    with_periods,
)
from placeloom.operators.ranges import POSITION, min_at_positions
from placeloom.operators.records import EXPORT_DATE
from placeloom.operators.traversal import distinct_parents
from placeloom.plans import inheritance
from placeloom.plans.extraction import (
    ENTITY,
    NAME,
    finalize_records,
    gather_evidence,
    required_languages,
    required_properties,
)
from placeloom.plans.hierarchy import units
from placeloom.plans.spec import Spec
from placeloom.session import run_concurrently
from placeloom.sources.tables import FACT_COLUMNS, Graph
from placeloom.storage.scratch import materialize
from placeloom.storage.sizing import KeySkew, Measured, estimate_key_skew, save_measured
from placeloom.vocabulary import COUNTRY, INSTANCE_OF

VERSION_COLUMNS = ("version_no", "valid_from", "valid_to")
# An entity with up to this many time-bounded attribute rows is processed in a single task.
PERIOD_COUNT_THRESHOLD = 64

# Sentinel for open-ended periods, in microseconds; negated for the lower bound.
_MAX_TIME = 2**63 - 1


@dataclass(frozen=True)
class GraphHistory:
    """An initial graph snapshot and the subsequent edits to its facts and labels."""

    graph: Graph
    changes: DataFrame
    label_changes: DataFrame

    def ever(self) -> DataFrame:
        """Return the facts in the initial snapshot plus those added by any edit."""
        return self.graph.triples.union(
            self.changes.filter("change_kind = 'add'").select(*FACT_COLUMNS)
        )


def _find_relevant_entities(history: GraphHistory, spec: Spec) -> Measured:
    """Find each ``s`` that is ever in the country (``is_member``) or is ever inherited from."""
    link_properties = [
        *inheritance.inheritance_properties(spec),
        *inheritance.transitive_properties(spec),
    ]
    is_in_country = (col("p") == COUNTRY) & (col("o") == spec.country.id)
    is_link = col("p").isin(link_properties)
    roles = array(
        when(is_in_country, expr("(s, true)")), when(is_link, expr("(o AS s, false)"))
    )
    entities = (
        history.ever()
        .filter(is_in_country | is_link)
        .select(inline(roles))
        .toDF("s", "is_member")
    )
    return save_measured(
        entities.dropna().groupBy("s").agg(F.max("is_member").alias("is_member"))
    )


def _measure_subject_load(history: GraphHistory, spec: Spec) -> KeySkew:
    """Estimate key skew by entity over the spec's facts, their edits and all label edits."""
    all_facts = history.graph.triples.select(*FACT_COLUMNS).union(
        history.changes.select(*FACT_COLUMNS)
    )
    subjects = facts(all_facts, *required_properties(spec)).select("s")
    return estimate_key_skew(subjects.union(history.label_changes.select("id")))


def _build_temporal_graph(
    history: GraphHistory,
    spec: Spec,
    relevant_entities: Measured,
    load: KeySkew | None,
    clock: Clock,
) -> Graph:
    """Build the spec's subgraph for the relevant entities, with periods. Labels may be null."""
    filter_relevant = partial(
        prefilter,
        wanted=relevant_entities.reduced(lambda df: df.select("s")),
        load=load,
    )

    def prepare_labels(df: DataFrame) -> DataFrame:
        required_labels = df.filter(col("lang").isin(*required_languages(spec)))
        return required_labels.withColumn("state", expr("nullif(label, '')"))

    def build_temporal_facts() -> DataFrame:
        base = facts(history.graph.triples, *required_properties(spec)).withColumn(
            "state", lit(True)
        )
        edits = facts(filter_fact_edits(history.changes), *required_properties(spec))
        state_changes = edits.withColumn("state", expr("change_kind = 'add'"))
        periods = with_periods(
            base,
            state_changes,
            FACT_COLUMNS,
            clock,
            partial(filter_relevant, column="s"),
            ["p"],
        )
        return periods.filter("state").drop("state")

    def build_temporal_labels() -> DataFrame:
        base, edits = map(
            prepare_labels,
            (history.graph.labels, filter_label_edits(history.label_changes)),
        )
        periods = with_periods(
            base, edits, ["id", "lang"], clock, partial(filter_relevant, column="id")
        )
        return periods.withColumnRenamed("state", "label")

    return Graph(
        *run_concurrently(
            history.changes.sparkSession, build_temporal_facts, build_temporal_labels
        )
    )


def _build_temporal_seeds(graph: Graph, spec: Spec, clock: Clock) -> DataFrame:
    """Build class, unit and region seeds, each valid while its role and name are unchanged."""
    seeds = clock.always(inheritance.build_type_seeds(graph.triples, spec))
    if inheritance.containment_properties(spec):
        seeds = seeds.union(
            inheritance.build_unit_seeds(units(graph.triples, spec.levels, PERIOD))
        )
    seeds = seeds.withColumn("name", lit(None).cast("string"))
    for language in language_fallback_chain(spec.country.language):
        names = graph.labels.filter(col("lang") == language).withColumnRenamed(
            "id", "node"
        )
        seeds = join_while(seeds, names.drop("lang"), "node", "left")
        seeds = seeds.withColumn("name", coalesce("name", "label")).drop("label")
    value_expr = "concat(rank, coalesce(name, node)) AS value"
    named_seeds = seeds.selectExpr("p", "node", "mark", value_expr, *PERIOD)
    if spec.batch_level is None:
        return named_seeds
    type_facts = filter_facts(
        graph.triples, INSTANCE_OF, spec.level(spec.batch_level).classes
    )
    country_facts = filter_facts(graph.triples, COUNTRY, [spec.country.id])
    regions = join_while(
        type_facts.select("s", *PERIOD), country_facts.select("s", *PERIOD), "s"
    )
    return named_seeds.unionByName(
        inheritance.build_region_seeds(regions.withColumnRenamed("s", "region_id"))
    )


@dataclass(frozen=True)
class _TemporalAttributes:
    """Attribute values per entity ``s`` from facts, labels and inheritance, with their periods."""

    rows: DataFrame
    members: Measured
    load: KeySkew | None

    @property
    def is_by_entity(self) -> bool:
        """Whether ``least`` leaves all rows of an entity in one partition."""
        return self.load is not None and not self.load.parts

    def least(self) -> DataFrame:
        """Return the minimum of each attribute, with one row per member and period."""
        min_exprs = [
            F.min(name).alias(name)
            for name in self.rows.columns
            if name not in ("s", *PERIOD)
        ]
        return (
            prefilter(self.rows, "s", self.members, self.load)
            .groupBy("s", *PERIOD)
            .agg(*min_exprs)
        )


def _build_temporal_attributes(
    history: GraphHistory, spec: Spec, clock: Clock
) -> _TemporalAttributes:
    """Collect attributes for all entities that ever belong to the country, and possibly others."""
    relevant_entities = _find_relevant_entities(history, spec)
    load = None if relevant_entities.is_small else _measure_subject_load(history, spec)
    graph = _build_temporal_graph(history, spec, relevant_entities, load, clock)
    containment_edges = facts(graph.triples, *inheritance.containment_properties(spec))
    non_leaf_edges = skew_join(
        containment_edges,
        distinct_parents(containment_edges).toDF("p", "s"),
        ["p", "s"],
        "left_semi",
    )
    edges = inheritance.build_class_edges(graph.triples, spec).unionByName(
        non_leaf_edges
    )
    propagated = propagate_over_periods(
        edges, _build_temporal_seeds(graph, spec, clock), clock
    )
    inherited = propagated.widened(len(inheritance.inherited_columns(spec))).reduced(
        lambda df: inheritance.aggregate_inherited_values(df, spec, PERIOD)
    )
    inherited_attributes = inheritance.join_inherited_values(
        graph.triples, spec, inherited, join_while
    )
    members = relevant_entities.reduced(lambda df: df.filter("is_member").select("s"))
    return _TemporalAttributes(
        gather_evidence(graph, spec, inherited_attributes, PERIOD), members, load
    )


def _build_low_churn_versions(attributes: _TemporalAttributes, spec: Spec) -> DataFrame:
    """Build versions of rarely changing entities, processing each entity in a single task."""
    states = finalize_records(
        min_between_boundaries(attributes.least(), "s"), spec, PERIOD
    )
    return merge_periods(states.drop(NAME), ENTITY)


def _build_high_churn_versions(
    attributes: _TemporalAttributes, spec: Spec
) -> DataFrame:
    """Build versions of frequently changing entities, distributing each across many tasks."""
    positioned, calendar = to_positions(materialize(attributes.least()), "s")
    states = finalize_records(
        min_at_positions(positioned, ["s"], *PERIOD), spec, [POSITION]
    )
    return to_versions(states.drop(NAME), ENTITY, calendar)


def build_record_versions(history: GraphHistory, spec: Spec) -> DataFrame:
    """Return one row per entity and maximal period with an unchanged record (SCD Type 2).

    An edit takes effect at its ``changed_at``, even if it arrived late. ``valid_from`` is inclusive
    and ``valid_to`` exclusive; each is null where the period is open-ended. ``version_no`` numbers
    an entity's periods from 1. A period ends when the entity drops out of the result, and
    intermediate states between simultaneous edits are never emitted.
    """
    spec.reserve_columns(VERSION_COLUMNS)
    clock = Clock(unix_micros("changed_at"), -_MAX_TIME, _MAX_TIME)
    attributes = _build_temporal_attributes(history, spec, clock)
    bounded_rows = attributes.rows.filter(
        (col(SINCE) > clock.start) | (col(UNTIL) < clock.end)
    )
    hot_keys = save_measured(
        bounded_rows.groupBy("s")
        .count()
        .filter(f"count > {PERIOD_COUNT_THRESHOLD}")
        .select("s")
    )
    low_churn_rows = (
        skew_join(attributes.rows, hot_keys, "s", "left_anti")
        if hot_keys.rows
        else attributes.rows
    )
    versions = _build_low_churn_versions(replace(attributes, rows=low_churn_rows), spec)
    if hot_keys.rows:
        versions = versions.unionByName(
            _build_high_churn_versions(
                _TemporalAttributes(attributes.rows, hot_keys, None), spec
            )
        )
    return versions.select(
        ENTITY,
        "version_no",
        timestamp_micros(nullif(SINCE, lit(clock.start))).alias("valid_from"),
        timestamp_micros(nullif(UNTIL, lit(clock.end))).alias("valid_to"),
        *map(quoted, spec.columns),
    )


def build_daily_snapshots(
    history: GraphHistory, spec: Spec, days: Sequence[date]
) -> DataFrame:
    """Return the records as of midnight UTC on each ``export_date``, before edits at that instant.

    Time is bucketed by the given days, so all edits between two consecutive ones are collapsed.
    """
    days = sorted(set(days))
    midnights = [
        int(datetime(d.year, d.month, d.day, tzinfo=UTC).timestamp()) for d in days
    ]
    edit_time = unix_seconds("changed_at")
    elapsed_midnights = F.filter(
        lit(midnights).cast("array<bigint>"), lambda midnight: midnight <= edit_time
    )
    clock = Clock((size(elapsed_midnights) + 1).cast("bigint"), 0, len(days) + 1)
    attributes = _build_temporal_attributes(history, spec, clock)
    # Clamp period starts to 1: tick 0 is the initial graph and maps to no requested day.
    clamped = attributes.least().withColumn(SINCE, greatest(SINCE, lit(1)))
    daily = min_at_positions(clamped, ["s"], *PERIOD, in_place=attributes.is_by_entity)
    states = finalize_records(daily, spec, [POSITION])
    day = element_at(lit(days).cast("array<date>"), col(POSITION).cast("int"))
    return states.withColumn(EXPORT_DATE, day).drop(POSITION)
