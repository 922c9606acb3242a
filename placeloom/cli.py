"""Run the library's jobs from a shell or from ``spark-submit``."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from placeloom import __version__
from placeloom.errors import PlaceloomError
from placeloom.indexes.entities import EntityStore
from placeloom.indexes.excerpts import IndexedGraph
from placeloom.indexes.names import NameIndex
from placeloom.indexes.points import PointIndex
from placeloom.indexes.terms import EncodedGraph
from placeloom.jobs.all_specs import export_all_specs
from placeloom.jobs.archive import ExportArchive, backfill, extract_and_publish
from placeloom.jobs.compare import derive_edits
from placeloom.jobs.export import export_entities, write_export, write_report
from placeloom.jobs.load import (
    export_from_dump,
    load_dump,
    load_exports,
    load_responses,
)
from placeloom.jobs.normalize import normalize_responses
from placeloom.jobs.publish import FORMATS, publish_formats
from placeloom.jobs.quantities import export_population_trends, export_with_units
from placeloom.jobs.refresh import MaintainedExport
from placeloom.jobs.regions import RegionalExport
from placeloom.jobs.register import SettlementRegister
from placeloom.jobs.sample import sample_graph
from placeloom.jobs.search import index_graph, match_names, update_indexes
from placeloom.jobs.timeline import Timeline
from placeloom.operators.records import get_latest_records
from placeloom.plans.presets import PRESETS
from placeloom.plans.spec import Spec
from placeloom.plans.spec_file import load_spec
from placeloom.plans.timeline import GraphHistory
from placeloom.queries.catalog import all_queries
from placeloom.session import build_session
from placeloom.sinks.tables import write_table
from placeloom.sources.export_files import split_folder, validate_files
from placeloom.sources.graph_store import write_facts
from placeloom.sources.ntriples import DEFAULT_NAMESPACES, Namespaces, audit_dump
from placeloom.sources.responses import read_response_files
from placeloom.sources.tables import read_graph, read_table_or_empty, read_table
from placeloom.storage.scratch import cleanup_scratch
from placeloom.streaming.activity import EditActivity
from placeloom.streaming.dumps import IncrementalGraphStore
from placeloom.streaming.edits import LiveGraph
from placeloom.streaming.exports import LiveExport
from placeloom.streaming.membership import UnitMembership
from placeloom.streaming.responses import LatestRecords
from placeloom.streaming.runner import (
    FILES_PER_BATCH,
    read_dump_stream,
    read_table_stream,
)

log = logging.getLogger(__name__)

Options = argparse.Namespace


def _export(spark: SparkSession, options: Options) -> None:
    """Export a spec's entities from a graph to CSV."""
    graph = read_graph(spark, options.input)
    export_kwargs = {"fields": options.fields, "limit": options.limit}
    export = export_entities(
        graph, options.spec, options.output, options.run_time, **export_kwargs
    )
    if options.report:
        write_report(export)


def _export_regions(spark: SparkSession, options: Options) -> None:
    """Export region by region; run it again to resume."""
    export = RegionalExport(spark, options.spec, options.output)
    export.run(read_graph(spark, options.input), waves=options.waves)


def _export_all(spark: SparkSession, options: Options) -> None:
    """Export every spec in the data folder's spec table."""
    specs = read_table(spark, options.input, "extract_specs")
    export_all_specs(read_graph(spark, options.input), specs, options.output)


def _namespaces(options: Options) -> Namespaces:
    return Namespaces(options.entity_iri, options.fact_iri, options.label_iri)


def _export_dump(spark: SparkSession, options: Options) -> None:
    """Export a spec directly from a folder of N-Triples files."""
    export_from_dump(
        spark,
        options.input,
        options.spec,
        options.output,
        options.run_time,
        _namespaces(options),
    )


def _load_dump(spark: SparkSession, options: Options) -> None:
    """Load a folder of N-Triples files into a graph store."""
    load_dump(spark, options.input, options.output, _namespaces(options))


def _load_exports(spark: SparkSession, options: Options) -> None:
    """Combine a folder of historical CSV exports into one typed table."""
    records = split_folder(spark, options.input, options.separator, options.null_text)
    load_exports(records, options.output)


def _audit_dump(spark: SparkSession, options: Options) -> None:
    """Write a per-file audit of all lines in a folder of N-Triples files."""
    write_table(audit_dump(spark, options.input, _namespaces(options)), options.output)


def _audit_exports(spark: SparkSession, options: Options) -> None:
    """Validate each file in a folder of historical CSV exports."""
    records = split_folder(spark, options.input, options.separator, options.null_text)
    write_table(validate_files(records), options.output)


def _load_answers(spark: SparkSession, options: Options) -> None:
    """Load folders of saved SPARQL JSON responses into a response table."""
    load_responses(spark, options.input, options.output, options.run_id)


def _normalize(spark: SparkSession, options: Options) -> None:
    """Normalize folders of saved SPARQL JSON responses into one CSV export per run."""
    responses = read_response_files(spark, options.input, options.run_id)
    normalize_responses(responses, options.spec, options.output, options.run_time)


def _read_change_tables(spark: SparkSession, options: Options) -> list[DataFrame]:
    return [
        read_table_or_empty(spark, options.input, f"{prefix}_changes")
        for prefix in ("graph", "label")
    ]


def _load_history(spark: SparkSession, options: Options) -> GraphHistory:
    return GraphHistory(
        read_graph(spark, options.input), *_read_change_tables(spark, options)
    )


def _refresh(spark: SparkSession, options: Options) -> None:
    """Apply the data folder's fact and label edits to a stored export and write it as CSV."""
    history = _load_history(spark, options)
    export = MaintainedExport(spark, options.spec, options.output)
    export.create(history.graph)
    export.apply_changes(history.graph, history.changes, history.label_changes)
    export.publish(options.output, options.run_time)


def _release(spark: SparkSession, options: Options) -> None:
    """Extract a spec, publish it in several formats, and add the run to an archive."""
    graph = read_graph(spark, options.input)
    archive_path = options.archive or options.output
    publish_args = options.formats, options.output, ExportArchive(spark, archive_path)
    extract_and_publish(graph, options.spec, *publish_args, options.run_time)


def _backfill(spark: SparkSession, options: Options) -> None:
    """Backfill an archive with a spec's exports for past dates, using the data folder's edits."""
    archive = ExportArchive(spark, options.output)
    backfill(_load_history(spark, options), options.spec, options.dates, archive)


def _build_timeline(spark: SparkSession, options: Options) -> None:
    """Build a spec's record history, with validity periods, from the data folder's edits."""
    Timeline(spark, options.output).build(_load_history(spark, options), options.spec)


def _as_of(spark: SparkSession, options: Options) -> None:
    """Read records from a stored timeline as of the given timestamps."""
    write_table(Timeline(spark, options.input).at(options.moments), options.output)


def _compare(spark: SparkSession, options: Options) -> None:
    """Diff an earlier graph against the input graph and write the fact and label edits."""
    graphs = read_graph(spark, options.earlier), read_graph(spark, options.input)
    derive_edits(*graphs, options.run_time, options.output, options.first_id)


def _build_index(spark: SparkSession, options: Options) -> None:
    """Index a graph for lookups by entity, name and coordinates."""
    index_graph(read_graph(spark, options.input), options.output)


def _update_index(spark: SparkSession, options: Options) -> None:
    """Apply the data folder's fact and label edits to its graph's index."""
    update_indexes(*_read_change_tables(spark, options), options.output)


def _find_ids(spark: SparkSession, options: Options) -> None:
    """Look up all facts and labels for the given entity IDs in an index."""
    ids = spark.read.text(options.list)
    write_table(EntityStore(spark, options.input).describe(ids), options.output)


def _find_names(spark: SparkSession, options: Options) -> None:
    """Look up candidate entities for each of the given names in an index."""
    match_names(
        NameIndex(spark, options.input), spark.read.text(options.list), options.output
    )


def _find_box(spark: SparkSession, options: Options) -> None:
    """Look up the points inside a bounding box in an index."""
    write_table(PointIndex(spark, options.input).within(options.box), options.output)


def _export_box(spark: SparkSession, options: Options) -> None:
    """Export a spec's entities in a bounding box from an index, reading only the required data."""
    filters = replace(options.spec.filters, bounding_box=tuple(options.box))
    spec = replace(options.spec, filters=filters)
    graph = IndexedGraph(spark, options.input).for_spec(spec)
    export_entities(graph, spec, options.output, options.run_time, limit=options.limit)


def _export_ids(spark: SparkSession, options: Options) -> None:
    """Export a spec's records for the given IDs from an index, reading only the required data."""
    ids = spark.read.text(options.list)
    records = IndexedGraph(spark, options.input).records_of(options.spec, ids)
    write_export(records, options.spec, options.output, options.run_time)


def _encode(spark: SparkSession, options: Options) -> None:
    """Load a graph's facts into a dictionary-encoded store with 64-bit term IDs."""
    EncodedGraph(spark, options.output).load(
        read_table(spark, options.input, "triples")
    )


def _decode(spark: SparkSession, options: Options) -> None:
    """Decode a dictionary-encoded store into a table of facts."""
    store = EncodedGraph(spark, options.input)
    write_facts(store.decode(store.facts()), options.output)


def _export_figures(spark: SparkSession, options: Options) -> None:
    """Export a spec with its latest populations, and elevations and areas in common units."""
    graph = read_graph(spark, options.input)
    tables = [
        read_table(spark, options.input, n)
        for n in ("quantity_statements", "measure_units")
    ]
    export_with_units(graph, options.spec, *tables, options.output, options.run_time)


def _trends(spark: SparkSession, options: Options) -> None:
    """Write the population history and annual change for all places of a spec's types."""
    triples = read_table(spark, options.input, "triples")
    statements = read_table(spark, options.input, "quantity_statements")
    export_population_trends(triples, options.spec, statements, options.output)


def _publish(spark: SparkSession, options: Options) -> None:
    """Write each country's latest records in several formats."""
    records = get_latest_records(read_table(spark, options.input, "place_records"))
    publish_formats(records, options.output, options.formats)


def _register(spark: SparkSession, options: Options) -> None:
    """Merge new exports into the table of all settlements."""
    records = read_table(spark, options.input, "place_records")
    merged_dates = SettlementRegister(spark, options.output).merge(records)
    log.info("merged %d export dates", len(merged_dates))


def _sample(spark: SparkSession, options: Options) -> None:
    """Write a small, self-contained sample of a graph."""
    sample_graph(read_graph(spark, options.input), options.output, options.fraction)


def _stream_dump(spark: SparkSession, options: Options) -> None:
    """Stream incoming N-Triples files into a graph store."""
    store = IncrementalGraphStore(spark, options.output, _namespaces(options))
    lines = read_dump_stream(spark, options.input, options.files_per_batch)
    store.follow(lines, options.interval).awaitTermination()


def _stream_responses(spark: SparkSession, options: Options) -> None:
    """Maintain each entity's latest record from a Parquet stream of query responses."""
    responses = read_table_stream(
        spark, options.input, "query_responses", options.files_per_batch
    )
    records = LatestRecords(spark, options.spec, options.output)
    records.follow(responses, options.interval).awaitTermination()


def _stream_graph(spark: SparkSession, options: Options) -> None:
    """Update a stored graph from a Parquet stream of edits."""
    triples = read_table(spark, options.graph, "triples")
    edits = _edits(spark, options)
    LiveGraph(spark, options.output).follow(
        triples, edits, options.interval
    ).awaitTermination()


def _stream_export(spark: SparkSession, options: Options) -> None:
    """Update a spec's records from a Parquet stream of edits."""
    export = LiveExport(read_graph(spark, options.graph), options.spec, options.output)
    export.follow(_edits(spark, options), options.interval).awaitTermination()


def _stream_units(spark: SparkSession, options: Options) -> None:
    """Update each entity's admin units at a spec's levels from a Parquet stream of edits."""
    membership = UnitMembership(spark, options.spec.levels, options.output)
    triples = read_table(spark, options.graph, "triples")
    edits = _edits(spark, options)
    membership.follow(triples, edits, options.interval).awaitTermination()


def _stream_activity(spark: SparkSession, options: Options) -> None:
    """Count edits per country and hour from a Parquet stream of edits."""
    activity = EditActivity(read_table(spark, options.graph, "triples"), options.output)
    activity.follow(_edits(spark, options), options.interval).awaitTermination()


def _edits(spark: SparkSession, options: Options) -> DataFrame:
    return read_table_stream(
        spark, options.input, "graph_changes", options.files_per_batch
    )


def _query(spark: SparkSession, options: Options) -> None:
    """Run a predefined query and write its result as Parquet."""
    write_table(all_queries()[options.name].run(spark, options.input), options.output)


def _print_listing() -> None:
    print("presets:", *PRESETS, sep="\n  ")
    descriptions = (f"{name}: {query.purpose}" for name, query in all_queries().items())
    print("queries:", *descriptions, sep="\n  ")


def _spec(name_or_path: str) -> Spec:
    return PRESETS.get(name_or_path) or load_spec(name_or_path)


def _parse_names(text: str) -> list[str]:
    return [name.strip() for name in text.split(",")]


def _parse_dates(text: str) -> list[date]:
    return [date.fromisoformat(day) for day in _parse_names(text)]


def _parse_timestamps(text: str) -> list[datetime]:
    return [datetime.fromisoformat(timestamp) for timestamp in _parse_names(text)]


def _parse_numbers(text: str) -> list[float]:
    return [float(number) for number in _parse_names(text)]


_IRI_OPTIONS = ("--entity-iri", "--fact-iri", "--label-iri")
_STREAMING_OPTIONS = ("--interval", "--files-per-batch")
_JOBS: dict[str, tuple[Callable[[SparkSession, Options], None], Sequence[str]]] = {
    "export": (
        _export,
        ("--spec", "--run-time", "--fields", "--limit", "--report", "--collation"),
    ),
    "export-regions": (_export_regions, ("--spec", "--waves")),
    "export-all": (_export_all, ()),
    "export-dump": (_export_dump, ("--spec", "--run-time", *_IRI_OPTIONS)),
    "export-figures": (_export_figures, ("--spec", "--run-time")),
    "trends": (_trends, ("--spec",)),
    "release": (_release, ("--spec", "--run-time", "--formats", "--archive")),
    "backfill": (_backfill, ("--spec", "--dates")),
    "timeline": (_build_timeline, ("--spec",)),
    "as-of": (_as_of, ("--moments",)),
    "compare": (_compare, ("--earlier", "--run-time", "--first-id")),
    "index": (_build_index, ()),
    "update-index": (_update_index, ()),
    "find-ids": (_find_ids, ("--list",)),
    "find-names": (_find_names, ("--list",)),
    "find-box": (_find_box, ("--box",)),
    "export-box": (
        _export_box,
        ("--spec", "--box", "--run-time", "--limit", "--collation"),
    ),
    "export-ids": (_export_ids, ("--spec", "--list", "--run-time")),
    "encode": (_encode, ()),
    "decode": (_decode, ()),
    "load-answers": (_load_answers, ("--run-id",)),
    "load-dump": (_load_dump, _IRI_OPTIONS),
    "load-exports": (_load_exports, ("--separator", "--null-text")),
    "audit-dump": (_audit_dump, _IRI_OPTIONS),
    "audit-exports": (_audit_exports, ("--separator", "--null-text")),
    "normalize": (_normalize, ("--spec", "--run-time", "--run-id")),
    "refresh": (_refresh, ("--spec", "--run-time")),
    "publish": (_publish, ("--formats",)),
    "register": (_register, ()),
    "sample": (_sample, ("--fraction",)),
    "follow-dump": (_stream_dump, (*_STREAMING_OPTIONS, *_IRI_OPTIONS)),
    "follow-responses": (_stream_responses, (*_STREAMING_OPTIONS, "--spec")),
    "follow-graph": (_stream_graph, (*_STREAMING_OPTIONS, "--graph")),
    "follow-export": (_stream_export, (*_STREAMING_OPTIONS, "--graph", "--spec")),
    "follow-units": (_stream_units, (*_STREAMING_OPTIONS, "--graph", "--spec")),
    "follow-activity": (_stream_activity, (*_STREAMING_OPTIONS, "--graph")),
    "query": (_query, ("--name",)),
}


def _option_settings() -> dict[str, dict]:
    return {
        "--spec": {
            "required": True,
            "help": "a preset's name or the path of a spec file",
        },
        "--run-time": {
            "type": datetime.fromisoformat,
            "default": datetime.now(UTC),
            "help": "the ISO date or time to stamp on the rows (default: now)",
        },
        "--fields": {
            "type": _parse_names,
            "help": "only these fields of the spec, separated by commas",
        },
        "--limit": {"type": int, "help": "only the first entities by name"},
        "--report": {
            "action": "store_true",
            "help": "save a summary beside the export",
        },
        "--waves": {
            "type": int,
            "default": 4,
            "help": "how many commits to divide the work into",
        },
        "--entity-iri": {
            "default": DEFAULT_NAMESPACES.entity,
            "help": "prefix of entity IRIs",
        },
        "--fact-iri": {
            "default": DEFAULT_NAMESPACES.fact,
            "help": "prefix of fact predicates",
        },
        "--label-iri": {
            "default": DEFAULT_NAMESPACES.label,
            "help": "the label predicate",
        },
        "--separator": {
            "default": ",",
            "choices": [",", ";"],
            "help": "the files' separator",
        },
        "--null-text": {"default": "", "help": "the files' mark for a missing value"},
        "--formats": {
            "type": _parse_names,
            "default": ["csv"],
            "help": f"any of {','.join(FORMATS)}",
        },
        "--archive": {
            "help": "the data folder of all exports (default: the output folder)"
        },
        "--dates": {
            "type": _parse_dates,
            "required": True,
            "help": "ISO dates, separated by commas",
        },
        "--run-id": {
            "type": int,
            "default": 1,
            "help": "the run of files outside a run's folder",
        },
        "--collation": {"help": "order the names as this language does, such as cs"},
        "--moments": {
            "type": _parse_timestamps,
            "required": True,
            "help": "ISO times, separated by commas",
        },
        "--earlier": {
            "required": True,
            "help": "the data folder with the graph to compare with",
        },
        "--first-id": {"type": int, "default": 1, "help": "the id of the first edit"},
        "--list": {
            "required": True,
            "help": "a text file or folder with one entry per line",
        },
        "--box": {
            "type": _parse_numbers,
            "required": True,
            "help": "south,west,north,east in degrees",
        },
        "--fraction": {
            "type": float,
            "default": 0.1,
            "help": "the share of entities to draw",
        },
        "--graph": {
            "required": True,
            "help": "the data folder with the graph before any edit",
        },
        "--interval": {
            "help": "keep running, with a batch this often (default: stop when done)"
        },
        "--files-per-batch": {
            "type": int,
            "default": FILES_PER_BATCH,
            "help": "bounds a batch",
        },
        "--name": {"required": True, "choices": all_queries(), "metavar": "QUERY"},
    }


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="placeloom", description=__doc__)
    parser.add_argument("--version", action="version", version=__version__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser(
        "list", help="List the preset specs and the ready-made queries."
    )
    settings = _option_settings()
    check_parser = subparsers.add_parser(
        "check", help="Check a spec without reading any data."
    )
    check_parser.add_argument("--spec", **settings["--spec"])
    for name, (job, flags) in _JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        job_parser.add_argument("input", help="the folder to read")
        job_parser.add_argument("output", help="the folder to write to")
        for flag in flags:
            job_parser.add_argument(flag, **settings[flag])
    return parser


def _run_job(options: Options) -> None:
    job, _ = _JOBS[options.command]
    # Skip cleanup for a caller-owned session, which may still need its scratch tables.
    if active_session := SparkSession.getActiveSession():
        job(active_session, options)
        return
    with build_session() as spark:
        try:
            job(spark, options)
        finally:
            cleanup_scratch(spark)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return 1 on a library error, such as an invalid spec or an empty export."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s", stream=sys.stderr)
    logging.getLogger("placeloom").setLevel(logging.INFO)
    try:
        if "spec" in options:
            options.spec = _spec(options.spec)
        if vars(options).get("collation"):
            options.spec = replace(options.spec, collation=options.collation)
        if options.command == "list":
            _print_listing()
        elif options.command == "check":
            options.spec.warn_of_oddities()
            print(options.spec.schema)
        else:
            _run_job(options)
    except PlaceloomError as error:
        log.error("%s", error)
        return 1
    return 0
