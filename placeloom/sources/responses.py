"""Read saved graph query service responses in the SPARQL JSON results format.

A body is *usable* if it is one complete JSON object with an array at ``results.bindings``,
regardless of HTTP status. Each element is a *binding*: an object mapping variables to *terms*.
"""

import logging
import posixpath
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    isnotnull,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    nvl,
    posexplode_outer,
    regexp_extract,
    when,
    zeroifnull,
)

from placeloom.functions.columns import quoted
from placeloom.operators.joins import skew_join
from placeloom.operators.ordering import ROW_NO, number_rows
from placeloom.sources.document_parts import FRAGMENT_SEPARATOR, split_documents
from placeloom.sources.documents import (
    after_first_comma,
    wrap_as_document,
    parse_bindings,
    parse_binding_array,
)
from placeloom.sources.tables import BODY_PART, BODY_PART_TYPE
from placeloom.storage.files import (
    decode_file_uri,
    list_input_files,
    relative_file_path,
    qualify_path,
)
from placeloom.storage.scratch import materialize
from placeloom.storage.sizing import Measured, save_measured

log = logging.getLogger(__name__)

# Larger files are read in parallel and split into rows of roughly this size.
PART_BYTES = 16 << 20
PART_NO = "body_part_no"

# If several directories in a path match, the innermost one is used.
_RUN_FOLDER_PATTERN = r"(?s)\A(?:.*/)?run(?:_id)?[=_-](-?[0-9]+)/"
_REGION_FOLDER_PATTERN = r"(?s)\A.*/region(?:_id)?[=_-]([^/]*)/"
# Matches a file name with exactly one number. A dash is a minus sign only at the start of the name.
_FILE_NUMBER_PATTERN = r"(?:\A|/)[^/0-9]*?((?<![^/])-?[0-9]+|[0-9]+)[^/0-9]*\z"


def _parse_request_paths(files_df: DataFrame, run_id: int) -> Measured:
    """Derive ``run_id``, ``region_id`` and ``response_id`` from each ``file_name`` path."""

    def extract_from_path(pattern: str) -> Column:
        return when(
            col("file_name").rlike(pattern), regexp_extract("file_name", pattern, 1)
        )

    path_run_id = extract_from_path(_RUN_FOLDER_PATTERN).try_cast("bigint")
    path_region_id = extract_from_path(_REGION_FOLDER_PATTERN)
    parsed_df = files_df.select(
        "file_name",
        coalesce(path_run_id, lit(run_id)).alias("run_id"),
        coalesce(decode_file_uri(path_region_id), path_region_id).alias("region_id"),
        extract_from_path(_FILE_NUMBER_PATTERN).try_cast("bigint").alias("number"),
    )
    run_counts_df = parsed_df.groupBy("run_id").agg(
        count("number").alias("numbered"), count_distinct("number").alias("numbers")
    )
    ranked_df = number_rows(
        parsed_df, [asc_nulls_last("number"), "file_name"], ["run_id"]
    )
    response_id_sql = f"""CASE WHEN numbered = 0 THEN {ROW_NO}
        WHEN numbers = numbered OR number IS NULL THEN number ELSE {ROW_NO} END AS response_id"""
    requests_df = skew_join(ranked_df, run_counts_df, "run_id").selectExpr(
        "file_name", response_id_sql, "run_id", "region_id"
    )
    skipped_file_sql = "IF(response_id IS NULL, file_name, NULL)"
    measured = save_measured(
        requests_df,
        strays=f"count({skipped_file_sql})",
        example=f"min({skipped_file_sql})",
    )
    if measured.metrics["strays"]:
        log.warning(
            "left out %(strays)d files without a number, like %(example)s",
            measured.metrics,
        )
    return measured.reduced(lambda df: df.filter("response_id IS NOT NULL"))


def _read_fragments(
    spark: SparkSession, folder: str, base_dir: str, min_bytes: int
) -> DataFrame:
    """Read files of at least ``min_bytes`` as input fragments for ``split_documents``."""
    source_df = spark.read.text(
        folder, lineSep=FRAGMENT_SEPARATOR, recursiveFileLookup=True
    )
    return source_df.filter(col("_metadata.file_size") >= min_bytes).select(
        relative_file_path(spark, base_dir).alias("file_name"),
        col("_metadata.file_size").alias("file_size"),
        col("_metadata.file_modification_time").alias("fetched_at"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line"),
        col("value").alias("text"),
    )


class ResponseFiles(NamedTuple):
    """A directory's responses and distinct ``run_id`` values. Reading ``runs`` opens no response file."""

    responses: DataFrame
    runs: DataFrame


def read_response_files(
    spark: SparkSession, folder: str, run_id: int = 1, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Recursively read the result documents in a directory as responses, including empty files.

    Paths look like ``run=7/region=Q1/answer-12.json``, and ``folder`` may itself be a run
    directory. Files outside a run directory default to ``run_id``; files outside a region directory
    cover the whole country. The number in the file name is the ``response_id``. If a run has
    duplicate numbers or none at all, IDs are assigned sequentially by number and path instead. In
    a run that has numbered files, unnumbered files are skipped with a warning.

    Files may be of any size. Those larger than ``part_bytes`` are split into several rows with a
    ``body_part``, which together hold the full body. Downstream jobs treat them as one response.
    """
    return open_response_files(spark, folder, run_id, part_bytes).responses


def open_response_files(
    spark: SparkSession, folder: str, run_id: int = 1, part_bytes: int = PART_BYTES
) -> ResponseFiles:
    """Return the responses described in ``read_response_files`` and their distinct run IDs."""
    source_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    parent_dir = posixpath.dirname(qualify_path(spark, folder)) + "/"
    files_df = source_df.withColumn("file_name", relative_file_path(spark, parent_dir))
    bodies_df = files_df.filter(col("length") <= part_bytes).select(
        "file_name",
        col("modificationTime").alias("fetched_at"),
        make_valid_utf8(col("content").cast("string")).alias("body_text"),
        lit(None).cast(BODY_PART_TYPE).alias(BODY_PART),
    )
    non_empty_files = save_measured(
        files_df.select("file_name", "length"),
        materialize,
        large=f"count_if(length > {part_bytes})",
    )
    if non_empty_files.metrics["large"]:
        fragments_df = _read_fragments(spark, folder, parent_dir, part_bytes + 1)
        bodies_df = bodies_df.unionByName(split_documents(fragments_df, part_bytes))
    requests = _parse_request_paths(list_input_files(source_df, parent_dir), run_id)
    empty_files_df = requests.frame.join(
        non_empty_files.frame.select("file_name"), "file_name", "left_anti"
    )
    responses = skew_join(bodies_df, requests, "file_name")
    responses = responses.unionByName(empty_files_df, allowMissingColumns=True).select(
        "response_id",
        "run_id",
        "region_id",
        lit(1).alias("attempt"),
        lit(None).cast("int").alias("http_status"),
        *bodies_df.columns[1:],
    )
    return ResponseFiles(responses, requests.frame.select("run_id").distinct())


def with_documents(responses: DataFrame) -> DataFrame:
    """Add ``document`` (the JSON holding the row's bindings) and ``body_part_no`` (1 if unsplit)."""
    if BODY_PART not in responses.columns:
        responses = responses.withColumn(BODY_PART, lit(None).cast(BODY_PART_TYPE))
    part, body = col(BODY_PART), col("body_text")
    elements = coalesce(part["elements"], after_first_comma(body))
    part_document = when(
        part["bindings_before"].isNotNull(), wrap_as_document(elements)
    )
    document = when(part.isNull(), body).otherwise(part_document)
    return responses.withColumns(
        {"document": document, PART_NO: nvl(part["number"], lit(1))}
    )


def parse_responses(
    responses: DataFrame, variables: Sequence[str] | None = None
) -> DataFrame:
    """Parse ``bindings`` and deduplicate by response and part. Only unusable rows keep ``body_text``.

    Deduplication runs after parsing to avoid shuffling the large response bodies.
    """
    bindings = parse_bindings(col("document"), variables)
    parsed_df = (
        with_documents(responses).withColumn("bindings", bindings).drop("document")
    )
    pruned_df = parsed_df.withColumn(
        "body_text", expr("IF(bindings IS NULL, body_text, NULL)")
    )
    return pruned_df.dropDuplicates(["run_id", "response_id", PART_NO])


def explode_bindings(parsed_df: DataFrame) -> DataFrame:
    """Explode to one row per ``binding``, with a 1-based ``binding_no`` and an ``is_usable`` flag.

    A response or part without bindings produces a single row with a null ``binding_no``.
    """
    offset = zeroifnull(col(BODY_PART)["bindings_before"])
    flagged_df = parsed_df.withColumns(
        {"is_usable": isnotnull("bindings"), "_before": offset}
    )
    pruned_df = flagged_df.withColumn(
        BODY_PART, when(~col("is_usable"), col(BODY_PART))
    )
    exploded_df = pruned_df.select(
        "*", posexplode_outer("bindings").alias("binding_no", "binding")
    )
    numbered_df = exploded_df.withColumn("binding_no", expr("_before + binding_no + 1"))
    return numbered_df.drop("bindings", "_before")


def term_value(variable: str) -> Column:
    """Return a variable's value in the row's ``binding``, or null if it is unbound."""
    return col(f"binding.{quoted(variable)}.value")


def scan_bindings(responses: DataFrame) -> DataFrame:
    """Return one row per term of each usable response, with its binding's position."""
    terms_df = explode_bindings(parse_responses(responses)).select(
        "response_id", "binding_no", explode("binding").alias("variable_name", "term")
    )
    return terms_df.selectExpr(
        "response_id",
        "binding_no",
        "variable_name",
        "term.type AS term_type",
        "term.value AS term_value",
        "term.datatype AS term_datatype",
        "term.`xml:lang` AS term_lang",
    )


def describe_responses(responses: DataFrame) -> DataFrame:
    """Summarize each response: run, region, body length and, if usable, binding count."""
    parts_df = with_documents(responses).select(
        "response_id",
        "run_id",
        "region_id",
        PART_NO,
        zeroifnull(length("body_text")).alias("chars"),
        array_size(parse_binding_array(col("document"))).alias("count"),
    )
    return (
        parts_df.distinct()
        .groupBy("response_id", "run_id", "region_id")
        .agg(
            F.sum("chars").alias("body_chars"),
            isnotnull(F.sum("count")).alias("is_usable"),
            F.sum("count").alias("binding_count"),
        )
    )
