"""Format conversations as training transcripts with a loss mask, using only Spark expressions.

A transcript has one ``<turn>ROLE<say>TEXT</turn>`` line per message. Consecutive turns with the
same role are merged into one message, each keeping its own ``<say>``. Markers inside a role or text
are escaped with a backslash after the ``<``, even if they already have backslashes there. Content
can therefore never be mistaken for a marker, and turns round-trip exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    call_function,
    coalesce,
    collect_list,
    concat,
    concat_ws,
    count,
    flatten,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.functions import col

from evenstep.operators.joins import join_stored
from evenstep.sources.files import WorkTables

OPEN, SAY, CLOSE = "<turn>", "<say>", "</turn>\n"

_MARKER_LOOKAHEAD = r"(?=\\*(?:turn|say|/turn)>)"
_SPANS_TYPE = "array<struct<start: int, length: int>>"
_ADJACENT_ROLE_COLUMNS = ("role_before", "role_after")


def format_chats(
    turns: DataFrame, target_role: str = "assistant", turns_per_part: int = 256
) -> DataFrame:
    """Convert ``(conv_id, turn, role, text)`` rows to ``(conv_id, part, text, loss_spans)``.

    ``loss_spans`` holds the zero-based ``start`` and the ``length``, in code points, of each text
    from ``target_role``. Conversations are split every ``turns_per_part`` turns to distribute large
    ones across tasks. Concatenating the parts in order gives the same transcript regardless of the
    split points. Each part has two more columns: ``open_role`` is the role of the message continued
    from the previous part, if any, and ``is_whole`` is true for single-part conversations.

    Turns are ordered by number, then role, then text. Turn numbers may have gaps and ties, and
    nulls sort last. A null role or text is treated as empty, duplicate rows are kept, and null ids
    are grouped into one conversation.
    """
    if turns_per_part < 1:
        raise ValueError(f"turns_per_part must be positive, not {turns_per_part}")
    turn_number = coalesce(col("turn").cast("bigint"), lit(2**63 - 1))
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    keyed_df = turns.select(
        "conv_id",
        xxhash64("conv_id").alias("key"),
        struct(
            turn_number.alias("number"), role.alias("role"), text.alias("text")
        ).alias("turn"),
    )
    parts = (
        _with_parts(keyed_df, turns_per_part)
        .groupBy("conv_id", "part", "is_whole")
        .agg(
            sort_array(collect_list("turn")).alias("turns"),
            *(F.max(name).alias(name) for name in _ADJACENT_ROLE_COLUMNS),
        )
    )
    first_role, last_role = (
        try_element_at("turns.role", lit(index)) for index in (1, -1)
    )
    merged_df = parts.select(
        "conv_id",
        "part",
        "is_whole",
        _merge_consecutive_turns(col("turns")).alias("messages"),
        when(col("role_before") == first_role, first_role).alias("open_role"),
        col("role_after").eqNullSafe(last_role).alias("ends_open"),
    )
    messages = col("messages")
    starts_mid_message = col("open_role").isNotNull()
    return merged_df.select(
        "conv_id",
        "part",
        _render_messages(messages, starts_mid_message, col("ends_open")).alias("text"),
        _loss_spans(messages, starts_mid_message, target_role).alias("loss_spans"),
        "open_role",
        "is_whole",
    )


def parse_turns(transcript: Column, open_role: Column | None = None) -> Column:
    """Parse a full or partial transcript into its original array of ``(role, text)`` turns."""

    def parse_message(fields: Column) -> Column:
        header_role = unescape(substr(fields[0], lit(len(OPEN) + 1)))
        role = when(fields[0] != "", header_role).otherwise(open_role).alias("role")
        texts = F.slice(fields, 2, size(fields))
        return transform(texts, lambda text: struct(role, unescape(text).alias("text")))

    lines = F.filter(split(transcript, CLOSE), lambda line: line != "")
    fields = transform(lines, lambda line: split(line, SAY))
    return flatten(transform(fields, parse_message))


def extract_loss_text(transcript: Column, loss_spans: Column) -> Column:
    """Concatenate the unescaped text of all loss spans, with no separator."""
    span_texts = transform(
        loss_spans,
        lambda span: unescape(substr(transcript, span["start"] + 1, span["length"])),
    )
    return array_join(span_texts, "")


def audit_chats(transcripts: DataFrame) -> DataFrame:
    """Parse transcripts and checksum each conversation for comparison with its source.

    ``turns_sha256`` hashes the role, newline, text and newline of every turn, and ``loss_sha256``
    hashes the output of ``extract_loss_text``. Hashing is sequential, so a conversation's parts are
    collected into one row. Single-part conversations skip this shuffle.
    """
    lines = transform(
        parse_turns(col("text"), col("open_role")),
        lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n")),
    )
    loss_text = extract_loss_text(col("text"), col("loss_spans"))
    part = struct("part", lines.alias("lines"), loss_text.alias("loss"))
    char_count = length("text").cast("bigint")
    single_part_df = transcripts.filter("is_whole").select(
        "conv_id", array(part), char_count
    )
    grouped_parts = transcripts.filter(~col("is_whole")).groupBy("conv_id")
    multipart_df = grouped_parts.agg(sort_array(collect_list(part)), F.sum(char_count))
    conversations = single_part_df.union(multipart_df).toDF(
        "conv_id", "parts", "formatted_chars"
    )
    all_lines = flatten("parts.lines")
    all_loss_text = array_join("parts.loss", "")
    return conversations.select(
        "conv_id",
        size(all_lines).cast("bigint").alias("n_turns"),
        sha2(array_join(all_lines, ""), 256).alias("turns_sha256"),
        length(all_loss_text).cast("bigint").alias("loss_chars"),
        sha2(all_loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def escape(text: Column) -> Column:
    return regexp_replace(text, "<" + _MARKER_LOOKAHEAD, r"<\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\" + _MARKER_LOOKAHEAD, "<")


def _with_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add ``part`` and ``is_whole`` to each turn. Only multipart conversations are sorted.

    The sort distributes a conversation across partitions, each of which numbers its rows locally.
    An offset per partition and conversation converts those numbers to turn indexes. Extra rows with
    a null turn give each part the adjacent roles in the neighbouring parts.
    """
    with WorkTables(turns.sparkSession, "chats") as work:
        turn_counts = turns.groupBy("key").count()
        multipart_keys = work.store(
            turn_counts.filter(col("count") > turns_per_part).select("key")
        )
        null_roles = dict.fromkeys(_ADJACENT_ROLE_COLUMNS, lit(None).cast("string"))
        unsplit_df = turns.withColumns(
            {"part": lit(0).cast("long"), "is_whole": lit(True), **null_roles}
        )
        if multipart_keys.isEmpty():
            return unsplit_df
        sorted_df = join_stored(
            turns, work.keep(multipart_keys), ["key"], "left_semi"
        ).orderBy("key", "turn")
        index_cols = {
            "task": spark_partition_id(),
            "place": monotonically_increasing_id(),
        }
        indexed_df = work.keep(work.store(sorted_df.withColumns(index_cols)))
        partition_stats = indexed_df.groupBy("key", "task").agg(
            count("*").alias("size"), F.min("place").alias("first")
        )
        conv_window = Window.partitionBy("key")
        preceding_count = F.sum("size").over(conv_window.orderBy("task")) - col("size")
        offset = (preceding_count - col("first")).alias("shift")
        total_turns = F.sum("size").over(conv_window).alias("total")
        offsets = work.keep(
            work.store(partition_stats.select("key", "task", offset, total_turns))
        )
    multipart_df = _split_into_parts(
        join_stored(indexed_df, offsets, ["key", "task"]), turns_per_part
    )
    single_part_df = join_stored(unsplit_df, multipart_keys, ["key"], "left_anti")
    return single_part_df.select(multipart_df.columns).unionByName(multipart_df)


def _split_into_parts(indexed_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign each turn to a part, and copy the role of each boundary turn to the adjacent part."""
    turn_index = col("place") + col("shift")
    role = col("turn.role")
    part = call_function("div", turn_index, lit(turns_per_part))

    def build_row(part_offset: int, **values: Column) -> Column:
        fields = (
            values.get(name, lit(None)).alias(name)
            for name in ("turn", *_ADJACENT_ROLE_COLUMNS)
        )
        return struct((part + part_offset).alias("part"), *fields)

    follows_boundary = (turn_index % turns_per_part == 0) & (turn_index > 0)
    precedes_boundary = ((turn_index + 1) % turns_per_part == 0) & (
        turn_index + 1 < col("total")
    )
    rows = array(
        build_row(0, turn=col("turn")),
        when(follows_boundary, build_row(-1, role_after=role)),
        when(precedes_boundary, build_row(1, role_before=role)),
    )
    return indexed_df.select(
        "conv_id", lit(False).alias("is_whole"), inline(array_compact(rows))
    )


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into escaped ``(role, texts)`` messages."""

    def merge_turn(messages: Column, turn: Column) -> Column:
        last_message = try_element_at(messages, lit(-1))
        merged = turn.withField("texts", concat(last_message["texts"], turn["texts"]))
        return when(
            last_message["role"] == turn["role"],
            array_append(F.slice(messages, 1, size(messages) - 1), merged),
        ).otherwise(array_append(messages, turn))

    def to_message(turn: Column) -> Column:
        role = escape(turn["role"])
        text = escape(turn["text"])
        return struct(role.alias("role"), array(text).alias("texts"))

    empty_array = array().cast("array<struct<role: string, texts: array<string>>>")
    return aggregate(transform(turns, to_message), empty_array, merge_turn)


def _render_messages(
    messages: Column, starts_mid_message: Column, ends_mid_message: Column
) -> Column:
    """Concatenate messages, omitting the markers written by adjacent parts."""

    def render_message(message: Column, index: Column) -> Column:
        prefix = concat(lit(OPEN), message["role"])
        prefix = when(starts_mid_message & (index == 0), "").otherwise(prefix)
        suffix = when(ends_mid_message & (index == size(messages) - 1), "").otherwise(
            CLOSE
        )
        return concat(concat_ws(SAY, prefix, message["texts"]), suffix)

    return array_join(transform(messages, render_message), "")


def _loss_spans(
    messages: Column, starts_mid_message: Column, target_role: str
) -> Column:
    """Compute the ``(start, length)`` span of each ``target_role`` text in the rendered messages."""

    def make_accumulator(position: Column, spans: Column) -> Column:
        return struct(position.alias("position"), spans.alias("spans"))

    def scan_message(acc: Column, message: Column) -> Column:
        def scan_text(acc: Column, text: Column) -> Column:
            start = acc["position"] + len(SAY)
            span = struct(start.alias("start"), length(text).alias("length"))
            is_target = message["role"] == escape(lit(target_role))
            spans = when(is_target, array_append(acc["spans"], span))
            return make_accumulator(start + length(text), spans.otherwise(acc["spans"]))

        return aggregate(
            message["texts"],
            make_accumulator(
                acc["position"] + len(OPEN) + length(message["role"]), acc["spans"]
            ),
            scan_text,
            lambda result: make_accumulator(
                result["position"] + len(CLOSE), result["spans"]
            ),
        )

    omitted_chars = when(
        starts_mid_message, len(OPEN) + length(messages[0]["role"])
    ).otherwise(0)
    return aggregate(
        messages,
        make_accumulator(-omitted_chars, array().cast(_SPANS_TYPE)),
        scan_message,
    )["spans"]
