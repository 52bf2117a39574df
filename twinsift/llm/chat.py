"""Convert conversations with any number of speakers into training examples, one per speaker's perspective."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_join,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    get,
    lit,
    log2,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from twinsift.functions.evaluation import named
from twinsift.llm.frames import text_bytes, with_computed_columns
from twinsift.llm.piece_model import PieceModel
from twinsift.llm.pieces import PieceEncoder
from twinsift.operators.ordering import with_row_number
from twinsift.workspace import store, store_with_count

SYSTEM, UNNAMED = "system", "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders a message as ``begin``, a role line, the text, ``end`` and a newline.

    ``reserved`` is the prefix of both markers. It is replaced with ``escaped`` in names and texts, so that no
    speaker can forge a message.
    """

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>"
    reserved: str = "<|"
    escaped: str = "< |"

    def header(self, speaker: Column, assistant: Column) -> Column:
        """Render the begin marker and role line, where ``assistant`` is the speaker to train on."""
        name = self._escape(
            regexp_replace(coalesce(speaker, lit(UNNAMED)), r"(?U)\s+", "_")
        )
        role = when(speaker == SYSTEM, SYSTEM).when(speaker == assistant, "assistant")
        return concat(
            lit(self.begin), role.otherwise(concat(lit("user name="), name)), lit("\n")
        )

    def body(self, text: Column) -> Column:
        """Render the part of a message that the speaker generates: the escaped text and the end marker."""
        return concat(self._escape(text), lit(self.end))

    def _escape(self, text: Column) -> Column:
        return replace(text, lit(self.reserved), lit(self.escaped))


def render_per_participant(
    turns: DataFrame,
    speaker_column: str = "role",
    template: ChatTemplate = ChatTemplate(),
    messages_per_part: int | None = None,
) -> DataFrame:
    """Render each conversation once per participant, with that participant as the assistant and others as named users.

    ``turns`` has ``conv_id``, ``turn``, ``text`` and the ``speaker_column``; other columns are ignored. The result
    has ``conv_id``, ``part``, ``assistant``, ``n_messages``, ``text`` and ``loss_spans``: the byte ranges of the
    assistant's messages, including end markers. By default, a conversation of any length is rendered in full as
    part 0, so it must fit in the memory of one task.

    With ``messages_per_part``, longer conversations are split into parts, each rendered for its own speakers.
    Later parts begin with the opening system message and the preceding message. These are context only and
    are excluded from ``loss_spans`` and ``n_messages``.

    Messages are deduplicated and ordered by turn (nulls last), then by speaker and text. Null text is treated
    as empty, and rows with a null ``conv_id`` form one conversation. The "system" speaker and null speakers
    provide context but are never the assistant, so a part with no other speakers produces no rows. Empty
    input produces empty output.
    """
    message = struct(
        col("turn").isNull().alias("unnumbered"),
        "turn",
        named(speaker_column).cast("string").alias("speaker"),
        coalesce("text", lit("")).alias("text"),
        lit(False).alias("carried"),
    )
    messages = turns.select(
        struct("conv_id").alias("conversation"), message.alias("message")
    )
    parts = _split_conversations(messages, messages_per_part).groupBy(
        "conversation", "part"
    )
    dialogues = parts.agg(sort_array(collect_set("message")).alias("messages"))
    speakers = F.filter("messages", lambda msg: ~msg["carried"])["speaker"]
    participants = array_distinct(F.filter(speakers, lambda name: name != SYSTEM))
    per_participant = dialogues.withColumn("assistant", explode(participants))

    def render_message(msg: Column) -> Column:
        is_target = (
            msg["speaker"].eqNullSafe(col("assistant")) & ~msg["carried"]
        ).alias("own")
        header = template.header(msg["speaker"], col("assistant")).alias("header")
        return struct(header, template.body(msg["text"]).alias("body"), is_target)

    lines = transform(
        "blocks", lambda block: concat(block["header"], block["body"], lit("\n"))
    )
    return per_participant.withColumn(
        "blocks", transform("messages", render_message)
    ).select(
        "conversation.conv_id",
        "part",
        "assistant",
        size(speakers).alias("n_messages"),
        array_join(lines, "").alias("text"),
        _loss_spans(col("blocks")).alias("loss_spans"),
    )


def with_token_masks(examples: DataFrame, model: PieceModel) -> DataFrame:
    """Add the token ``ids`` of each rendered text and a ``loss_mask``, true for tokens that start in a loss span.

    Null text is treated as empty, null spans give an all-false mask, and long texts are not truncated. Duplicate rows
    are preserved, existing columns with these names are replaced, and empty input produces empty output.
    """
    encoder = PieceEncoder(model)

    def encode_with_mask(
        text: bytes, spans: list[dict] | None
    ) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = encoder(text)
        boundaries = [boundary for span in spans or () for boundary in span.values()]
        return ids, np.searchsorted(boundaries, offsets[:-1], side="right") % 2 == 1

    return with_computed_columns(
        examples,
        encode_with_mask,
        "ids array<int>, loss_mask array<boolean>",
        text_bytes(),
        "loss_spans",
    )


def _split_conversations(
    messages: DataFrame, messages_per_part: int | None
) -> DataFrame:
    """Assign part numbers and add context messages to each part.

    Conversations that need splitting use a distributed sort, so no single task has to hold one in full.
    """
    single_part = messages.withColumn("part", lit(0).cast("bigint"))
    if messages_per_part is None:
        return single_part
    message_counts = messages.groupBy("conversation").count()
    oversized, n_oversized = store_with_count(
        message_counts.filter(col("count") > messages_per_part), "long"
    )
    if not n_oversized:
        return single_part
    unsplit = single_part.join(oversized, "conversation", "left_anti")
    numbered = with_row_number(
        messages.join(oversized, "conversation", "left_semi").distinct(),
        messages.columns,
        "position",
    )
    bounds = numbered.groupBy("conversation").agg(
        F.min("position").alias("first"), F.max("position").alias("last")
    )
    with_bounds = numbered.join(store(bounds, "ends"), "conversation")
    part, next_message_part, last_part = [
        expr(f"({position} - first) DIV {messages_per_part}")
        for position in ("position", "position + 1", "last")
    ]
    is_system_prompt = (col("position") == col("first")) & (
        col("message.speaker") == SYSTEM
    )
    context = with_bounds.filter(
        (part < last_part) & (is_system_prompt | (part < next_message_part))
    ).select(
        "conversation",
        col("message").withField("carried", lit(True)).alias("message"),
        explode(
            sequence(
                part + 1, when(is_system_prompt, last_part).otherwise(next_message_part)
            )
        ).alias("part"),
    )
    return unsplit.unionByName(
        with_bounds.select(*messages.columns, part.alias("part"))
    ).unionByName(context)


def _loss_spans(blocks: Column) -> Column:
    def build_span(block: Column, block_end: Column) -> Column:
        end = block_end - 1
        return when(
            block["own"],
            struct(
                (end - octet_length(block["body"])).alias("start"), end.alias("end")
            ),
        )

    sizes = transform(
        blocks,
        lambda block: octet_length(block["header"]) + octet_length(block["body"]) + 1,
    )
    return array_compact(zip_with(blocks, _prefix_sums(sizes), build_span))


def _prefix_sums(sizes: Column) -> Column:
    """Compute prefix sums by doubling the stride at each step. A fold would copy its growing array for every entry."""

    def scan_step(totals: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            totals, lambda x, i: x + coalesce(get(totals, i - stride), lit(0))
        )

    return aggregate(sequence(lit(0), log2(size(sizes)).cast("int")), sizes, scan_step)
