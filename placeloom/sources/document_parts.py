"""Split result documents of any size into independently parsable parts, reading each in parallel.

Spark reads each input split (byte range) as *fragments* delimited by closing braces. Whether a
brace is inside a string, and its nesting depth, depend on all preceding text. Each split is
therefore aggregated for both starting states, outside and inside a string, and a prefix scan over
those aggregates resolves its actual starting state.

That state identifies *runs*: consecutive array objects at the nesting depth of the bindings.
Everything else is the *envelope*: the start and end of the document, plus the binding that spans
each split boundary. The envelope is parsed with a placeholder for each run, which validates that
the document is complete, identifies the runs that contain its bindings, and numbers them.
"""

import uuid

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    format_string,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    posexplode,
    regexp_extract,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    translate,
    when,
    zeroifnull,
)

from placeloom.errors import StorageError
from placeloom.functions.columns import with_columns_evaluated_once
from placeloom.operators.joins import skew_join
from placeloom.sources.documents import (
    after_first_comma,
    wrap_as_document,
    parse_binding_array,
)
from placeloom.sources.tables import BODY_PART
from placeloom.storage.scratch import materialize
from placeloom.storage.sizing import Measured, save_measured

FRAGMENT_SEPARATOR = "}"
# The envelope is parsed as a single value, and Spark cannot hold values much larger than this.
MAX_FRAME_BYTES = 1 << 30

_BINDINGS_DEPTH = 3
_SPLIT_KEY = ("file_name", "split")
# Random, so it cannot collide with document content.
_RUN_PLACEHOLDER = uuid.uuid4().hex


def _split_window() -> WindowSpec:
    return Window.partitionBy(*_SPLIT_KEY).orderBy("line")


def _sum_preceding(value: Column | str, window: WindowSpec) -> Column:
    return zeroifnull(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )


def _depth_change(brackets: Column) -> Column:
    return 2 * length(translate(brackets, "]}", "")) - length(brackets)


def _min_depth(brackets: Column) -> Column:
    """Return the minimum nesting depth reached by a bracket sequence, relative to its start."""

    def update_depth(acc: Column, bracket: Column) -> Column:
        return array(
            acc[0] + _depth_change(bracket),
            least(acc[1], acc[0] + _depth_change(bracket)),
        )

    exact_min = aggregate(split(brackets, ""), lit([0, 0]), update_depth)[1]
    return when(brackets.contains("]"), exact_min).otherwise(
        least(_depth_change(brackets), lit(0))
    )


def _unquoted_brackets(starts_in_string: Column) -> Column:
    """Return the fragment's brackets that are outside string literals."""
    delimiters = concat(when(starts_in_string, '"').otherwise(""), col("marks"))
    return regexp_replace(delimiters, '"[^"]*+"?', "")


def _with_quotes_and_brackets(fragments: DataFrame) -> DataFrame:
    """Add each fragment's quotes and brackets, and the parity of preceding quotes in its split."""
    terminated_text = concat("text", lit(FRAGMENT_SEPARATOR))
    delimiters = regexp_replace(terminated_text, r'(?s)\\.|[^"\\\[\]{}]++', "")
    marked = with_columns_evaluated_once(
        fragments, {"marks": delimiters, "bytes": octet_length(terminated_text)}
    )
    counted_df = marked.withColumn(
        "quotes", expr("""length(marks) - length(replace(marks, '"'))""")
    )
    return counted_df.withColumn(
        "is_odd", _sum_preceding("quotes", _split_window()) % 2 == 1
    )


def _compute_split_states(marked: DataFrame) -> Measured:
    """Compute each split's initial parser state and infer any BOM or final brace the reader dropped."""
    split_totals = marked.groupBy(*_SPLIT_KEY, "file_size").agg(
        F.sum("bytes").alias("bytes"),
        F.sum("quotes").alias("quotes"),
        F.sum(_depth_change(_unquoted_brackets(col("is_odd")))).alias(
            "rise_from_outside"
        ),
        F.sum(_depth_change(_unquoted_brackets(~col("is_odd")))).alias(
            "rise_from_inside"
        ),
    )
    file_window = Window.partitionBy("file_name")
    ordered_window = file_window.orderBy("split")
    quote_state_df = split_totals.withColumn(
        "in_string", _sum_preceding("quotes", ordered_window) % 2 == 1
    )
    depth_delta = expr("IF(in_string, rise_from_inside, rise_from_outside)")
    # The reader strips the three-byte BOM and does not report whether the file ends with a brace.
    size_diff = F.sum("bytes").over(file_window) - col("file_size")
    added_braces = pmod(size_diff, 3)
    is_balanced = (F.sum("quotes").over(file_window) % 2 == 0) & (
        F.sum(depth_delta).over(file_window) == -added_braces
    )
    split_states = quote_state_df.select(
        *_SPLIT_KEY,
        "in_string",
        _sum_preceding(depth_delta, ordered_window).alias("depth"),
        (isnull(lag("split").over(ordered_window)) & (size_diff < 0)).alias(
            "had_order_mark"
        ),
        (isnull(lead("split").over(ordered_window)) & (added_braces == 1)).alias(
            "ends_open"
        ),
        is_balanced.alias("is_balanced"),
    )
    return save_measured(split_states, materialize)


def _with_binding_runs(marked: DataFrame) -> DataFrame:
    """Restore each fragment's original ``text``; add ``is_run`` and the ``offset`` used to assign parts."""
    joined_df = skew_join(marked, _compute_split_states(marked), _SPLIT_KEY)
    brackets_df = joined_df.withColumn(
        "brackets", _unquoted_brackets(col("in_string") != col("is_odd"))
    )
    is_first, is_last = (
        isnull(window_fn("line").over(_split_window())) for window_fn in (lag, lead)
    )
    bom = when(col("had_order_mark") & is_first, "\N{BYTE ORDER MARK}")
    closing_brace = when(~(col("ends_open") & is_last), FRAGMENT_SEPARATOR)
    depth = col("depth") + _sum_preceding(
        _depth_change(col("brackets")), _split_window()
    )
    closes_object = col("brackets").endswith(FRAGMENT_SEPARATOR) & isnotnull(
        closing_brace
    )
    annotated_df = brackets_df.withColumns(
        {
            "text": concat_ws("", bom, "text", closing_brace),
            "offset": _sum_preceding("bytes", _split_window()),
            "lowest": depth + _min_depth(col("brackets")),
            "ends_element": closes_object
            & (depth + _depth_change(col("brackets")) == _BINDINGS_DEPTH),
        }
    )
    numbered_df = annotated_df.withColumn(
        "element", _sum_preceding(expr("int(ends_element)"), _split_window())
    )
    element_window = Window.partitionBy(*_SPLIT_KEY, "element")
    object_start_line = when(
        col("text").rlike(r"\A[ \t\r\n]*+,[ \t\r\n]*+\{"), col("line")
    )
    is_run = (
        (col("element") > 0)
        & F.min(object_start_line)
        .over(element_window)
        .eqNullSafe(F.min("line").over(element_window))
        & F.max("ends_element").over(element_window)
        & (F.min("lowest").over(element_window) >= _BINDINGS_DEPTH)
    )
    offset = when(is_run, F.min("offset").over(element_window)).otherwise(col("offset"))
    return numbered_df.withColumns({"is_run": is_run, "offset": offset})


def _assemble_parts(fragments: DataFrame, part_bytes: int) -> DataFrame:
    """Concatenate adjacent run or envelope fragments into parts and count each valid run's objects."""
    classified_df = _with_binding_runs(_with_quotes_and_brackets(fragments))
    is_boundary = col("is_run") != lead("is_run").over(_split_window())
    segmented_df = classified_df.withColumn(
        "turns", is_boundary.cast("int")
    ).withColumn("stretch", _sum_preceding("turns", _split_window()))
    sorted_texts = sort_array(collect_list(struct("line", "text")))["text"]
    group_keys = (*_SPLIT_KEY, "fetched_at", "is_balanced", "is_run")
    parts = segmented_df.groupBy(
        *group_keys, "stretch", expr(f"offset DIV {part_bytes}")
    ).agg(
        F.min("line").alias("line"),
        make_valid_utf8(array_join(sorted_texts, "")).alias("body_text"),
    )
    object_count = array_size(
        parse_binding_array(wrap_as_document(after_first_comma(col("body_text"))))
    )
    run_size = when(col("is_run"), object_count).alias("size")
    return materialize(parts.select(*group_keys, "line", "body_text", run_size))


def _check_envelope_size(parts: DataFrame) -> None:
    envelopes = parts.filter("is_balanced AND NOT is_run").groupBy("file_name")
    sizes = envelopes.agg(F.sum(octet_length("body_text")).alias("bytes"))
    if oversized := sizes.filter(col("bytes") > MAX_FRAME_BYTES).first():
        raise StorageError(
            f"{oversized.file_name} has {oversized.bytes} bytes that are no list of bindings"
        )


def _parse_envelope_elements(parts: DataFrame) -> DataFrame:
    """Parse the bindings of each usable file, substituting a placeholder for each run."""
    placeholder = format_string(f',{{"{_RUN_PLACEHOLDER}":[%d,%d]}}', "number", "size")
    text = when(col("is_run"), placeholder).otherwise(col("body_text")).alias("text")
    envelopes = (
        parts.filter("is_balanced")
        .groupBy("file_name")
        .agg(
            sort_array(collect_list(struct("number", text)))["text"].alias("texts"),
            expr("bool_and(size IS NOT NULL OR NOT is_run) AS is_sound"),
        )
    )
    elements = {"elements": parse_binding_array(array_join("texts", ""))}
    parsed_df = with_columns_evaluated_once(
        envelopes.filter("is_sound"), elements
    ).filter("elements IS NOT NULL")
    return parsed_df.select("file_name", "elements")


def _locate_part_bindings(envelopes: DataFrame) -> DataFrame:
    """For each part with bindings, return the preceding binding count and its envelope bindings as text."""
    exploded_df = envelopes.select(
        "file_name", posexplode("elements").alias("place", "element")
    )
    run_number, run_size = (
        regexp_extract(
            "element", rf'\A\{{"{_RUN_PLACEHOLDER}":\[(\d+),(\d+)]', group
        ).try_cast("int")
        for group in (1, 2)
    )
    is_object = col("element").startswith("{") & (
        array_size(parse_binding_array(wrap_as_document(col("element")))) == 1
    )
    ordered_window = Window.partitionBy("file_name").orderBy("place")
    indexed_df = exploded_df.select(
        "file_name",
        "place",
        coalesce(run_number, F.max(run_number).over(ordered_window) + 1, lit(1)).alias(
            "number"
        ),
        _sum_preceding(coalesce(run_size, lit(1)), ordered_window)
        .cast("int")
        .alias("before"),
        when(is_object, col("element")).otherwise("null").alias("element"),
    )
    sorted_elements = sort_array(collect_list(struct("place", "element")))["element"]
    return indexed_df.groupBy("file_name", "number").agg(
        F.min("before").alias("before"), array_join(sorted_elements, ",").alias("own")
    )


def split_documents(fragments: DataFrame, part_bytes: int) -> DataFrame:
    """Return ``file_name``, ``fetched_at``, ``body_text`` and ``body_part`` for each document part.

    ``fragments`` contains each file's ``file_size`` and its ``text`` split on closing braces, with
    the order given by ``split`` and ``line``. Concatenating a file's parts by ``number`` reproduces
    it exactly. ``bindings_before`` is null for every part of an unusable file. A part's bindings are
    in ``elements`` or, if that is null, in its text after the first comma.
    """
    assembled_df = _assemble_parts(fragments, part_bytes)
    _check_envelope_size(assembled_df)
    ordered_window = Window.partitionBy("file_name").orderBy("split", "line")
    part_numbers = assembled_df.select(
        *_SPLIT_KEY, "line", row_number().over(ordered_window).alias("number")
    )
    parts = skew_join(assembled_df, save_measured(part_numbers), [*_SPLIT_KEY, "line"])
    envelopes = save_measured(_parse_envelope_elements(parts), materialize)
    usable_files = envelopes.reduced(
        lambda df: df.selectExpr("file_name", "true AS is_usable")
    )
    part_bindings = save_measured(_locate_part_bindings(envelopes.frame))
    flagged_df = skew_join(parts, usable_files, "file_name", "left")
    part_expr = """named_struct('number', number,
        'bindings_before', IF(is_usable, coalesce(before, 0), NULL),
        'elements', IF(before IS NULL, '', IF(is_run, NULL, own)))"""
    return skew_join(
        flagged_df, part_bindings, ["file_name", "number"], "left"
    ).selectExpr("file_name", "fetched_at", "body_text", f"{part_expr} AS {BODY_PART}")
