"""Render multi-party conversations from each participant's perspective, without UDFs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    explode_outer,
    floor,
    isnull,
    least,
    lit,
    nullif,
    regexp_replace,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from shelfcast.llm.words import text_or_empty
from shelfcast.operators.joins import join_null_safe, max_salt_buckets
from shelfcast.operators.ordering import with_position
from shelfcast.schema import require_positive
from shelfcast.session import shuffle_partitions, materialize_to_parquet

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"
# ChatML message delimiters.
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
# Conversations with more participants than this are split across several tasks.
PARTICIPANTS_PER_TASK = 8
_ASSISTANT = "assistant"
_MARKER_PATTERN = r"<\|(im_start|im_end)\|>"
_TURN_SORT_KEYS = ("unnumbered", "turn", "speaker", "content")


def rotate_perspectives(
    turns_df: DataFrame,
    speaker_col: str = "role",
    turns_per_part: int | None = None,
    context_turns: int = 8,
) -> DataFrame:
    """Build one training example per conversation and participant from ``conv_id, turn, text``.

    The participant is rendered as ``assistant`` and every other speaker as a named ``user``;
    ``system`` turns are unchanged. The result has ``conv_id, part, participant, n_turns, text,
    loss_mask, n_loss_chars``. The mask lists the ``start`` and ``end`` (0-based code points, end
    exclusive) of each of the participant's messages, including the closing marker.

    By default each conversation is rendered in full as part 0, and large participant lists are
    distributed across tasks. Set ``turns_per_part`` to split conversations that are too long for one
    example into parts, each rendered for all participants of the conversation. Later parts start
    with all earlier system turns and the preceding ``context_turns`` turns, which are excluded from
    both the mask and ``n_turns``.

    Null turn numbers sort last, ties are broken by speaker and text, and duplicate rows are kept.
    Null text becomes empty, a null speaker becomes ``unknown``, and null IDs form one conversation.
    A system-only conversation yields one example with a null participant and an empty mask. Pipes
    are stripped from markers in texts and names to prevent turn injection. Other columns are ignored.
    """
    normalized_df = turns_df.select(
        "conv_id",
        isnull("turn").alias("unnumbered"),
        "turn",
        coalesce(col(speaker_col).cast("string"), lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        _escape_markers(text_or_empty()).alias("content"),
    )
    if turns_per_part is None:
        unsplit_df = normalized_df.withColumns(
            {"part": lit(0).cast("bigint"), "is_context": lit(False)}
        )
        # Explode by participant only after the shuffle, so each text is shuffled once.
        participants = array_remove(array_distinct("turns.speaker"), SYSTEM)
        dialogues_df = _collect_dialogues(unsplit_df).withColumn(
            "participants", participants
        )
    else:
        require_positive(turns_per_part=turns_per_part, context_turns=context_turns)
        distinct_speakers = collect_set(nullif("speaker", lit(SYSTEM)))
        speakers_df = normalized_df.groupBy("conv_id").agg(
            sort_array(distinct_speakers).alias("participants")
        )
        parts_df = _collect_dialogues(
            _split_into_parts(normalized_df, turns_per_part, context_turns)
        )
        dialogues_df = join_null_safe(parts_df, speakers_df, ["conv_id"], "inner")
    non_context_turns = F.filter("turns", lambda turn: ~turn["is_context"])
    assistant_turns = F.filter(
        non_context_turns, lambda turn: turn["speaker"] == col("participant")
    )
    n_loss_chars = aggregate(
        "loss_mask", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return (
        _explode_participants(dialogues_df)
        .withColumn("loss_mask", assistant_turns["span"])
        .select(
            "conv_id",
            "part",
            "participant",
            size(non_context_turns).alias("n_turns"),
            array_join(transform("turns", _render_turn), "").alias("text"),
            "loss_mask",
            n_loss_chars.alias("n_loss_chars"),
        )
    )


def _explode_participants(dialogues_df: DataFrame) -> DataFrame:
    """Explode to one row per ``participant``. Only dialogues with many are salted and reshuffled."""
    spark = dialogues_df.sparkSession
    num_participants = size("participants")
    num_buckets = least(
        ceil(num_participants / PARTICIPANTS_PER_TASK), lit(max_salt_buckets(spark))
    )
    bucket_participants = F.filter(
        "participants", lambda _, index: index % num_buckets == col("lane")
    )
    salted_df = (
        dialogues_df.filter(num_participants > PARTICIPANTS_PER_TASK)
        .withColumn("lane", explode(sequence(lit(0), num_buckets - 1)))
        .withColumn("participants", bucket_participants)
        .repartition(shuffle_partitions(spark), "conv_id", "part", "lane")
    )
    combined_df = dialogues_df.filter(num_participants <= PARTICIPANTS_PER_TASK).union(
        salted_df.drop("lane")
    )
    return combined_df.withColumn("participant", explode_outer("participants"))


def _collect_dialogues(turns_df: DataFrame) -> DataFrame:
    """Collect each part's ordered ``turns``, each with its ``span`` in its speaker's rendering."""
    part_window = Window.partitionBy("conv_id", "part").orderBy(*_TURN_SORT_KEYS)
    speaker_window = Window.partitionBy("conv_id", "part", "speaker").orderBy("after")
    role = _speaker_role(col("speaker"))
    length = F.length(_render_message(role, col("content")))
    cumulative_length = F.sum(length).over(
        part_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Offsets assume no assistant, so adjust for the role length of each of the speaker's turns so far.
    shift = row_number().over(speaker_window) * (len(_ASSISTANT) - F.length(role))
    end = (col("after") + shift - len("\n")).cast("int")
    start = col("end") - F.length("content") - len(CLOSE)
    span = struct(start.alias("start"), "end").alias("span")
    offsets_df = turns_df.withColumn("after", cumulative_length).withColumn("end", end)
    turn = struct("after", "speaker", "content", "is_context", span)
    return offsets_df.groupBy("conv_id", "part").agg(
        sort_array(collect_list(turn)).alias("turns")
    )


def _split_into_parts(
    turns_df: DataFrame, turns_per_part: int, context_turns: int
) -> DataFrame:
    """Assign each turn a 0-based ``part`` and copy it into later parts where it ``is_context``.

    Only long conversations need the range sort used to number the turns.
    """
    turn_counts_df = turns_df.groupBy(col("conv_id").alias("long_id")).count()
    long_convs_df = materialize_to_parquet(
        turn_counts_df.filter(col("count") > turns_per_part), "long-conversations"
    )
    first_part_cols = {"part": lit(0).cast("bigint"), "is_context": lit(False)}
    if long_convs_df.isEmpty():
        return turns_df.withColumns(first_part_cols)
    join_condition = col("conv_id").eqNullSafe(col("long_id"))
    sort_cols = [col(name) for name in _TURN_SORT_KEYS]
    numbered_df = with_position(
        turns_df.join(long_convs_df, join_condition, "left_semi"),
        sort_cols,
        ["conv_id"],
    )

    def get_part_index(position: Column) -> Column:
        return floor((position - 1) / turns_per_part)

    position = col("position")
    last_position = col("count")
    context_end = when(col("speaker") == SYSTEM, last_position).otherwise(
        position + context_turns
    )
    part_indices = sequence(
        get_part_index(position), get_part_index(least(context_end, last_position))
    )
    split_df = (
        numbered_df.join(long_convs_df, join_condition)
        .withColumn("part", explode(part_indices))
        .withColumn("is_context", col("part") > get_part_index(position))
    )
    unsplit_df = turns_df.join(long_convs_df, join_condition, "left_anti").withColumns(
        first_part_cols
    )
    return unsplit_df.unionByName(split_df.select(unsplit_df.columns))


def _escape_markers(text: Column) -> Column:
    return regexp_replace(text, _MARKER_PATTERN, "<$1>")


def _speaker_role(speaker: Column) -> Column:
    """Return the role header for a speaker who is not the assistant."""
    name = _escape_markers(regexp_replace(speaker, r"\s", "_"))
    return when(speaker == SYSTEM, SYSTEM).otherwise(concat(lit("user name="), name))


def _render_message(role: Column, content: Column) -> Column:
    return concat(lit(OPEN), role, lit("\n"), content, lit(f"{CLOSE}\n"))


def _render_turn(turn: Column) -> Column:
    is_assistant = turn["speaker"].eqNullSafe(col("participant"))
    return _render_message(
        when(is_assistant, _ASSISTANT).otherwise(_speaker_role(turn["speaker"])),
        turn["content"],
    )
