"""Line-level CSV parsing: detect file headers and reassemble multiline records.

Spark's built-in multiline mode reads a whole file in one task, and a single unclosed quote consumes
all subsequent rows. This module concatenates lines, including their terminators, only if the result
is a well-formed record with as many fields as the header. Every other line is a separate record.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_remove,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    isnull,
    lag,
    last,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    regexp_extract_all,
    row_number,
    rtrim,
    sequence,
    sort_array,
    struct,
    trim,
    when,
    xxhash64,
)

from shelfcast.operators.joins import join_lookup
from shelfcast.session import pin_partitions, materialize_to_parquet

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# RFC 4180 field syntax, except that a quote inside an unquoted field is literal.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"[ \t]*+|(?!")[^,\r\n]*+)'
_OPENS_QUOTE_PATTERN = rf'^(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'
_CLOSING_LINE_PATTERN = (
    rf'^{_QUOTED_CONTENT_PATTERN}"[ \t]*+(?:,{_FIELD_PATTERN})*+[\r\n]*+\z'
)
_FILE = "_metadata.file_path"
_BLOCK = "_metadata.file_block_start"
_SMALL_FILE_MAX_BYTES = 16 << 20


def file_layouts(text_df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Group the ``files`` of a text scan by ``header`` line and whether they may be ``multiline``.

    Both are detected in a single distributed pass. The header is the first non-blank line, or null
    if that line lacks a required column name. Blank files are excluded, and ``long_files`` lists
    the files large enough to need splitting.
    """
    line, is_header = col("value"), lit(True)
    for name in required:
        is_header &= line.contains(name)
    # Grouping by the candidate header keeps the aggregates fixed-width, which avoids a sort.
    candidates_df = (
        _add_line_numbers(text_df.select(_FILE, _BLOCK, line))
        .filter(trim(line) != "")
        .groupBy("file", "block", when(is_header, line).alias("header"))
        .agg(
            F.min("serial").alias("serial"),
            F.sum(octet_length(line)).alias("bytes"),
            bool_or(line.contains('"') & line.rlike(_OPENS_QUOTE_PATTERN)).alias(
                "opens"
            ),
            bool_or(line.contains('"') & line.rlike(_CLOSING_LINE_PATTERN)).alias(
                "closes"
            ),
        )
    )
    files_df = candidates_df.groupBy("file").agg(
        min_by("header", struct("block", "serial")).alias("header"),
        (bool_or("opens") & bool_or("closes")).alias("multiline"),
        ((F.max("block") > 0) | (F.sum("bytes") > _SMALL_FILE_MAX_BYTES)).alias(
            "is_long"
        ),
    )
    all_files = sort_array(collect_list("file")).alias("files")
    long_files = collect_list(when(col("is_long"), col("file"))).alias("long_files")
    return files_df.groupBy("header", "multiline").agg(all_files, long_files)


def read_records(
    spark: SparkSession, files: list[str], num_fields: int, separator: str
) -> DataFrame:
    """Return each record after its file's header as one ``value``.

    Multiline records are detected eagerly. Only their lines are shuffled; all other lines stay in
    their input splits. Files are split on ``separator`` (CR or LF), but may use any line endings.
    """
    lines_df = _read_lines(spark, files, separator)
    span_lines_df = _find_multiline_spans(
        _classify_quoted_lines(lines_df), num_fields
    ).select(
        "file",
        col("first").alias("record"),
        explode(sequence("first", "last")).alias("line"),
    )
    tagged_df = join_lookup(
        lines_df,
        materialize_to_parquet(span_lines_df, "multiline-records"),
        ["file", "line"],
    )
    record_text = array_join(
        sort_array(collect_list(struct("line", "value")))["value"], ""
    )
    multiline_df = (
        tagged_df.dropna(subset="record")
        .groupBy("file", "record")
        .agg(record_text.alias("value"))
    )
    single_line_df = tagged_df.filter(isnull("record") & _is_non_blank(col("value")))
    records_df = single_line_df.select("value").union(multiline_df.select("value"))
    return records_df.select(rtrim("value", lit("\r\n")).alias("value"))


def read_ordered_records(
    spark: SparkSession, files: list[str], num_fields: int
) -> DataFrame:
    """Like ``read_records``, but for small files: read each one whole to preserve record order."""
    record_pattern = rf"(?:{_FIELD_PATTERN},){{{num_fields - 1}}}+{_FIELD_PATTERN}(?![^\r\n])|[^\r\n]++"
    matches = regexp_extract_all(
        "value", lit(rf"\G(?:^{BYTE_ORDER_MARK})?+[\r\n]*+({record_pattern})")
    )
    data_records = F.filter(
        F.filter(matches, _is_non_blank), lambda _, index: index > 0
    )
    return spark.read.text(files, wholetext=True).select(
        explode(data_records).alias("value")
    )


def _read_lines(spark: SparkSession, files: list[str], separator: str) -> DataFrame:
    """Read the lines after each ``file``'s header, with terminators and a ``line`` number."""
    terminated_line = concat("value", lit(separator))
    has_mixed_endings = col("value").contains("\r\n".replace(separator, ""))
    split_lines = when(
        has_mixed_endings,
        regexp_extract_all(terminated_line, lit(r"([^\r\n]*+[\r\n]++)")),
    )
    text_df = spark.read.text(files, lineSep=separator)
    exploded_df = text_df.select(
        xxhash64(_FILE), _BLOCK, explode(split_lines.otherwise(array(terminated_line)))
    )
    lines_df = pin_partitions(_add_line_numbers(exploded_df))
    line_id = col("serial")
    line_count = count("*")

    file_window = Window.partitionBy("file")
    splits_df = lines_df.groupBy("file", "block").agg(
        (
            F.sum(line_count).over(file_window.orderBy("block"))
            - line_count
            - F.min(line_id)
        ).alias("shift"),
        F.min(when(_is_non_blank(col("value")), line_id)).alias("first_filled"),
    )
    header_index = F.min(col("first_filled") + col("shift")).over(file_window)
    offsets_df = splits_df.select(
        "file", "block", (col("shift") - header_index).alias("shift")
    )
    joined_df = join_lookup(
        lines_df, materialize_to_parquet(offsets_df, "splits"), ["file", "block"]
    )
    return joined_df.withColumn("line", line_id + col("shift")).filter(col("line") > 0)


def _classify_quoted_lines(lines_df: DataFrame) -> DataFrame:
    """Classify each line that contains a quote and assign its window partition key, ``lane``.

    If the line would leave a quote open when starting a record, ``opened`` is the number of
    delimiters before that quote. When continuing a quoted field, the line contributes ``adds``
    delimiters, and the record either ``stays`` open, ``closes``, or neither, which resets parsing.
    No record spans a reset, so lines between a split's first and last reset are resolved within
    that split. Only the few remaining lines share a file-level partition (null ``lane``).
    """
    text = col("value")
    continuation = concat(lit('"'), "value")
    delimiter_pattern = lit(rf"\G{_FIELD_PATTERN},")
    line, opened, stays, closes = map(col, ("line", "opened", "stays", "closes"))
    quote_state_columns = {
        "opened": when(
            text.rlike(_OPENS_QUOTE_PATTERN), regexp_count(text, delimiter_pattern)
        ),
        "stays": continuation.rlike(_OPENS_QUOTE_PATTERN),
        "closes": text.rlike(_CLOSING_LINE_PATTERN),
    }
    split_window = Window.partitionBy("file", "block")
    reset_line = when(~stays & ~closes, line)
    may_be_open = lag(stays | opened.isNotNull(), default=True).over(
        split_window.orderBy(line)
    )
    is_split_local = (line >= F.min(reset_line).over(split_window)) & (
        line < F.max(reset_line).over(split_window)
    )
    return (
        lines_df.filter(text.contains('"'))
        .withColumns(quote_state_columns)
        .withColumn(
            "adds",
            when(
                stays | closes, regexp_count(continuation, delimiter_pattern)
            ).otherwise(0),
        )
        .withColumn("reached", may_be_open)
        .withColumns({name: col(name) & col("reached") for name in ("stays", "closes")})
        .withColumn("lane", when(is_split_local, col("block")))
        .filter(col("reached") | opened.isNotNull() | isnull("lane"))
    )


def _find_multiline_spans(quoted_df: DataFrame, num_fields: int) -> DataFrame:
    """Return each multiline record's ``first`` and ``last`` line. On overlap, keep the earliest."""
    lane_window = Window.partitionBy("file", "lane")
    asc_window = lane_window.orderBy("line")
    desc_window = lane_window.orderBy(desc("line"))
    stop_marker = when(~col("stays"), struct("line", "commas", "closes"))
    next_stop = last(stop_marker, True).over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    delimiter_count = col("opened") + col("stop.commas") - col("commas")
    candidates_df = (
        quoted_df.withColumn("commas", F.sum("adds").over(asc_window))
        .withColumn("stop", next_stop)
        .filter(col("stop.closes") & (delimiter_count == num_fields - 1))
        .groupBy("file", "lane", col("stop.line").alias("last"))
        .agg(sort_array(collect_list("line")).alias("firsts"))
    )
    # When each candidate can only start on the previous one's last line, keep every second one.
    span_window = lane_window.orderBy("last")
    start_lines = col("firsts")
    row_num = col("place")
    previous_end = lag("last", default=0).over(span_window)
    can_start_after_previous = array_max(start_lines) > previous_end
    return (
        candidates_df.withColumns(
            {"place": row_number().over(span_window), "free": can_start_after_previous}
        )
        .withColumn(
            "depth", row_num - F.max(when(col("free"), row_num)).over(span_window)
        )
        .filter(col("depth") % 2 == 0)
        .select(
            "file", array_remove(start_lines, previous_end)[0].alias("first"), "last"
        )
    )


def _add_line_numbers(lines_df: DataFrame) -> DataFrame:
    numbered_df = lines_df.select("*", monotonically_increasing_id())
    return numbered_df.toDF("file", "block", "value", "serial")


def _is_non_blank(line: Column) -> Column:
    return line.rlike(r"\S")
