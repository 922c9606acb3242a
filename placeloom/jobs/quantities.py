"""Export quantities derived from ranked, dated statements instead of plain facts."""

import logging
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from placeloom.jobs.export import Export, companion_path, write_export
from placeloom.operators.joins import skew_join
from placeloom.operators.quantities import (
    QUANTITIES,
    latest_quantities,
    population_series,
    unconvertible_statements,
)
from placeloom.operators.sieve import filter_by_keys
from placeloom.plans.extraction import ENTITY, country_records
from placeloom.plans.hierarchy import select_settlements
from placeloom.plans.spec import Field, Spec
from placeloom.sinks.tables import write_table
from placeloom.sources.tables import Graph
from placeloom.storage.scratch import materialize
from placeloom.storage.sizing import save_measured
from placeloom.vocabulary import POPULATION

log = logging.getLogger(__name__)


def export_with_units(
    graph: Graph,
    spec: Spec,
    statements: DataFrame,
    units: DataFrame,
    output_dir: str,
    run_time: date,
) -> Export:
    """Export the spec's entities with their latest best-ranked populations, elevations and areas.

    Elevations are in metres and areas in square kilometres, and each population column is followed
    by its as-of date. Entities are still selected from the graph. Their candidate statements with
    unconvertible units are counted in the log and written to ``<export>.unconverted.parquet``.
    """
    records = save_measured(country_records(graph, spec)[0], materialize)
    matched_df = filter_by_keys(
        statements, "s", records.reduced(lambda df: df.select(ENTITY)).exact()
    )
    quantities_df = latest_quantities(matched_df, units).selectExpr(
        f"s AS {ENTITY}", "struct(*) AS _figures"
    )

    fields, column_exprs = [], {}
    for field in spec.fields:
        fields.append(field)
        if field.source in QUANTITIES:
            column_exprs[field.columns[0]] = col("_figures")[field.source]["value"]
        if field.source == POPULATION:
            fields.append(Field(f"{field.columns[0]}_as_of", POPULATION))
            column_exprs[fields[-1].name] = col("_figures")[POPULATION]["as_of"]
    enriched_df = records.frame.join(quantities_df, ENTITY, "left").withColumns(
        column_exprs
    )
    output_spec = replace(spec, fields=tuple(fields))
    export = write_export(enriched_df, output_spec, output_dir, run_time)

    report_path = companion_path(export.path, "unconverted.parquet")
    if unconvertible_count := write_table(
        unconvertible_statements(matched_df, units), report_path
    ).count():
        log.warning(
            "figures whose unit cannot be converted: %d; see %s",
            unconvertible_count,
            report_path,
        )
    return export


def export_population_trends(
    triples: DataFrame, spec: Spec, statements: DataFrame, path: str
) -> DataFrame:
    """Write the population time series for all entities of the spec's types, in any country."""
    settlement_ids = select_settlements(triples, spec, anywhere=True).toDF("s")
    return write_table(
        population_series(skew_join(statements, settlement_ids, "s", "left_semi")), path
    )
