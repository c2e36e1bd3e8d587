"""CSV parsing that resolves field positions from each file's header.

Field positions are joined to the lines as data, so a single query plan handles any number of
different headers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    bool_or,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    elt,
    explode,
    from_csv,
    isnull,
    lead,
    left,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from skylattice.plans.checkpoints import SavedFrame, save
from skylattice.plans.joins import lookup_join

_CSV_OPTIONS = {
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "misshapen",
}

# Spark's CSV parser fails the whole job on a line with more fields than this.
_PARSER_FIELD_LIMIT = 20_480
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_QUOTED_FIELD = rf'(?<![^,])"{_QUOTED_CONTENT}'

# A line is treated as truncated if its open quote is not closed within this many lines.
MAX_LINES_PER_RECORD = 10_000


def parse_header_names(text: Column) -> Column:
    """Return a header's lowercase column names, or null if it exceeds the parser's field limit."""
    line = when(_within_parser_field_limit(text), concat(lit(","), text))
    fields = regexp_extract_all(line, lit(f',("{_QUOTED_CONTENT}"|[^,]*)'), 1)
    return transform(fields, lambda field: lower(btrim(field, lit('" '))))


def read_headers(first_lines: DataFrame, fields: Sequence[str]) -> SavedFrame:
    """Return the ``header``, ``width`` and ``places`` for each ``file_name``.

    ``width`` is the field count and ``places`` holds the 1-based positions of ``fields``.
    ``stats["fields"]`` indicates whether each of ``fields`` is present in any file.
    """
    headers = first_lines.groupBy("file_name").agg(F.min("line_text").alias("header"))
    positions = array(*(array_position("names", field) for field in fields))
    layouts = headers.withColumn("names", parse_header_names(col("header"))).select(
        "file_name", "header", size("names").alias("width"), positions.alias("places")
    )
    presence_flags = array(*(bool_or(col("places")[i] > 0) for i in range(len(fields))))
    return save(layouts, widest=F.max("width"), fields=presence_flags)


def split_fields(
    lines: DataFrame,
    fields: Sequence[str],
    headers: SavedFrame | None,
    default_fields: Sequence[str] = (),
) -> DataFrame:
    """Add the file's ``header`` and a ``fields`` struct of strings, with null for missing fields.

    Files not in ``headers`` use the ``default_fields`` layout and get a null ``header``.
    ``fields.misshapen`` flags lines whose field count does not match their file's layout.
    """
    text, max_width = col("line_text"), len(default_fields)
    positions = [
        lit(default_fields.index(name) + 1 if name in default_fields else None)
        for name in fields
    ]
    if headers is not None and headers.rows:
        # Left-pad lines with empty fields to match the widest file, so one parser handles them all.
        max_width = max(max_width, headers.stats["widest"])
        padding = max_width - coalesce("width", lit(len(default_fields)))
        text = concat(repeat(lit(","), padding), text)
        header_positions = (
            nullif(col("places")[i], lit(0)) for i in range(len(fields))
        )
        positions = [
            when(isnull("header"), a).otherwise(b) + padding
            for a, b in zip(positions, header_positions)
        ]
        lines = lookup_join(lines, headers, ["file_name"], "left")
    else:
        lines = lines.withColumn("header", lit(None).cast("string"))

    def to_named_struct(row: Column) -> Column:
        values = [row[f"field_{i}"] for i in range(max_width)]
        columns = (
            elt(pos.cast("int"), *values).alias(name)
            for name, pos in zip(fields, positions)
        )
        return struct(
            *columns, (row.isNull() | row["misshapen"].isNotNull()).alias("misshapen")
        )

    schema = (
        "".join(f"field_{i} string, " for i in range(max_width)) + "misshapen string"
    )
    parsed = from_csv(
        when(_within_parser_field_limit(text), text), schema, _CSV_OPTIONS
    )
    # The generator blocks predicate pushdown, so each line is parsed once, not once per predicate.
    fields_col = explode(transform(array(parsed), to_named_struct)).alias("fields")
    return lines.select("*", fields_col).drop("width", "places")


def merge_multiline_records(lines: DataFrame, headers: SavedFrame) -> DataFrame:
    """Merge numbered lines, split on line feeds only, into one row per CSV record.

    Lines are merged only if a quoted field spans them and the result is a well-formed record with
    the file's field count. This prevents a truncated line from consuming subsequent records.
    """
    text = col("line_text")
    join_keys = ["file_name", "line_no"]
    quote_count = octet_length(text) - octet_length(replace(text, lit('"')))
    unbalanced_lines = save(lines.filter(quote_count % 2 == 1))
    if unbalanced_lines.rows > 1:
        multiline_records = save(
            _find_multiline_record_lines(lines, unbalanced_lines.frame, headers)
        )
        line_numbers = explode(sequence("line_no", "last_no")).alias("line_no")
        merged_line_keys = save(
            multiline_records.frame.select("file_name", line_numbers)
        )
        single_line_records = lines.join(
            merged_line_keys.hinted, join_keys, "left_anti"
        )
        lines = single_line_records.unionByName(
            multiline_records.frame.select(*lines.columns)
        )
    return lines.withColumn("line_text", strip_carriage_return(text))


def strip_carriage_return(text: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def _find_multiline_record_lines(
    lines: DataFrame, unbalanced_lines: DataFrame, headers: SavedFrame
) -> DataFrame:
    file_window = Window.partitionBy("file_name").orderBy("line_no")
    has_closing_quote = col("line_text").rlike(rf'\A{_QUOTED_CONTENT}"(,|\r?\z)')
    spans = unbalanced_lines.select(
        "file_name",
        "line_no",
        row_number().over(file_window).alias("span"),
        lead(when(has_closing_quote, col("line_no")))
        .over(file_window)
        .alias("last_no"),
    ).filter(col("last_no") - col("line_no") < MAX_LINES_PER_RECORD)
    span_lines = save(
        spans.withColumn("line_no", explode(sequence("line_no", "last_no")))
    )
    ordered_texts = sort_array(collect_list(struct("line_no", "line_text")))[
        "line_text"
    ]
    candidates = (
        lines.join(span_lines.hinted, ["file_name", "line_no"])
        .groupBy("file_name", "span", "last_no")
        .agg(
            *(F.min(name).alias(name) for name in ("line_id", "line_no")),
            ordered_texts.alias("pieces"),
        )
        .withColumn("line_text", array_join("pieces", "\n"))
    )
    unquoted_text = regexp_replace(
        strip_carriage_return(col("line_text")), f'{_QUOTED_FIELD}"(?![^,])', ""
    )
    is_well_formed = ~unquoted_text.rlike('["\n]') & (
        regexp_count(unquoted_text, lit(",")) + 1 == col("width")
    )
    valid_df = lookup_join(candidates, headers, ["file_name"]).filter(is_well_formed)
    # The span from the end of one record to the start of the next can also look well-formed,
    # so keep every other span in each consecutive run.
    run_id = col("span") - row_number().over(file_window)
    run_position = row_number().over(
        Window.partitionBy("file_name", "run").orderBy("line_no")
    )
    return (
        valid_df.withColumn("run", run_id)
        .withColumn("in_run", run_position)
        .filter("in_run % 2 = 1")
    )


def _within_parser_field_limit(text: Column) -> Column:
    delimiter_count = regexp_count(regexp_replace(text, _QUOTED_FIELD, ""), lit(","))
    return (octet_length(text) < _PARSER_FIELD_LIMIT) | (
        delimiter_count < _PARSER_FIELD_LIMIT
    )
