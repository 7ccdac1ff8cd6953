"""Format a table of chat turns as training examples with loss masks, using any chat template."""

from collections.abc import Collection
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from crawlsift.llm.chat_templates import CHATML, ChatTemplate, render_incrementally
from crawlsift.llm.columns import make_struct, text_or_empty
from crawlsift.llm.frames import stored
from crawlsift.operators.ordered import range_partition_rows
from crawlsift.operators.skew import join_small_table

_SPAN_SCHEMA = "struct<start: int, end: int>"
_EXAMPLE_SCHEMA = (
    f"formatted string, turns array<struct<role: string, span: {_SPAN_SCHEMA}, content: {_SPAN_SCHEMA}>>, "
    f"loss_spans array<{_SPAN_SCHEMA}>, rewritten_at int, stands_alone boolean"
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    trained_roles: Collection[str] = ("assistant",),
    max_turns: int = 512,
) -> DataFrame:
    """Return the ``formatted`` text, ``turns``, ``loss_spans`` and ``rewritten_at`` for each ``conv_id`` and ``part``.

    The input has ``conv_id``, ``turn``, ``role`` and ``text``. Spans are code point offsets into the formatted text,
    end exclusive. Loss spans cover the escaped contents of ``trained_roles``. ``rewritten_at`` is the zero-based index
    of the first turn that made the template change earlier output, or null if none did.

    Rendering every prefix is quadratic in the number of turns, so conversations longer than ``max_turns`` are split
    into ``n_parts`` and rendered in parallel. Each part holds the text its turns append to all earlier ones, with spans
    relative to the start of the part. Concatenating the parts in order gives the full example. A conversation is not
    split if the template rewrites its history. Each part is rendered with its full history unless the template sets
    ``concatenates``. That flag is validated at every split using the preceding turn, and conversations that fail the
    check fall back to the full history.

    Null roles and texts are treated as empty, invalid UTF-8 becomes U+FFFD, and texts are never truncated. Null turn
    numbers sort last, ties are broken by role and then text, and duplicate rows become duplicate turns. Rows with a
    null ``conv_id`` form one conversation. Other columns are ignored, and empty input yields an empty result.
    """
    if max_turns < 1:
        raise ValueError("An example needs at least one turn")
    schema = StructType.fromDDL(_EXAMPLE_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def build_examples(parts: pa.Array, history_lengths: pa.Array) -> pa.Array:
        pairs = zip(parts, history_lengths.to_pylist())
        return pa.array(
            [
                _build_example(part.as_py(), history_length, template, trained_roles)
                for part, history_length in pairs
            ],
            arrow_type,
        )

    def render_parts(messages: DataFrame, history_length: Column) -> DataFrame:
        return (
            messages.groupBy("conversation", "part", "n_parts")
            .agg(F.sort_array(F.collect_list("message")).alias("messages"))
            .select(
                "conversation",
                "part",
                "n_parts",
                build_examples("messages", history_length).alias("example"),
            )
        )

    def validate_parts(
        messages: DataFrame, parts: DataFrame, condition: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return the parts of conversations where every part meets ``condition``, and the messages of the rest."""
        parts = stored(parts)
        invalid_conversations = stored(
            parts.where(f"NOT ({condition})").select("conversation").distinct()
        )
        valid_parts = join_small_table(
            parts, invalid_conversations, ["conversation"], "left_anti"
        )
        return valid_parts, join_small_table(
            messages, invalid_conversations, ["conversation"], "left_semi"
        )

    single_part, multipart = _split_by_conversation_length(turns, max_turns)
    rendered_parts = []
    last_part = F.col("n_parts") - 1
    if multipart is not None:
        if template.concatenates:
            last_turns = multipart.where(
                (F.col("number") % max_turns == 0) & (F.col("part") < last_part)
            )
            overlapping = multipart.union(
                last_turns.withColumn("part", F.col("part") + 1)
            )
            parts, multipart = validate_parts(
                multipart,
                render_parts(overlapping, F.least("part", F.lit(1))),
                "example.stands_alone",
            )
            rendered_parts.append(parts)
        with_history = multipart.withColumn(
            "part", F.explode(F.sequence("part", last_part))
        )
        parts, multipart = validate_parts(
            multipart,
            render_parts(with_history, F.col("part") * max_turns),
            "example.rewritten_at IS NULL",
        )
        rendered_parts.append(parts)
        single_part = single_part.unionByName(
            multipart.withColumns(_single_part_columns()).drop("number")
        )
    result = reduce(
        DataFrame.unionByName, rendered_parts, render_parts(single_part, F.lit(0))
    )
    return result.select("conversation.conv_id", "part", "n_parts", "example.*").drop(
        "stands_alone"
    )


def _single_part_columns() -> dict[str, Column]:
    return {"part": F.lit(0).cast("long"), "n_parts": F.lit(1).cast("long")}


def _split_by_conversation_length(
    turns: DataFrame, max_turns: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the messages of single-part conversations and of multipart ones (None if there are none).

    Multipart messages are assigned a sequential ``number`` using range partitioning.
    """
    role, text = (F.make_valid_utf8(text_or_empty(name)) for name in ("role", "text"))
    message = make_struct(
        unnumbered=F.isnull("turn"), turn=F.col("turn"), role=role, text=text
    )
    messages = turns.select(
        F.struct("conv_id").alias("conversation"), message.alias("message")
    )
    part_counts = messages.groupBy("conversation").agg(
        F.ceil(F.count("*") / max_turns).alias("n_parts")
    )
    long_conversations = stored(part_counts.where("n_parts > 1"))
    single_part_cols = _single_part_columns()
    if long_conversations.isEmpty():
        return messages.withColumns(single_part_cols), None

    single_part = join_small_table(
        messages, long_conversations, ["conversation"], "left_anti"
    ).withColumns(single_part_cols)
    to_split = join_small_table(messages, long_conversations, ["conversation"], "inner")
    to_split = stored(to_split.withColumn("copy", F.monotonically_increasing_id()))
    numbered = (
        range_partition_rows(to_split, ["conversation"], ["message", "copy"])
        .with_running_total("number", F.lit(1))
        .rows
    )
    multipart = numbered.withColumn("part", F.floor((F.col("number") - 1) / max_turns))
    return single_part, multipart.drop("copy")


def _build_example(
    rows: list[dict],
    history_length: int,
    template: ChatTemplate,
    trained_roles: Collection[str],
) -> dict:
    messages = [
        {"role": row["role"], "content": template.escape(row["text"])} for row in rows
    ]
    rendering = render_incrementally(template, messages, history_length)
    turns = list(
        zip(
            (row["role"] for row in rows[history_length:]),
            rendering.turns,
            rendering.contents,
        )
    )
    return {
        "formatted": rendering.formatted,
        "turns": turns,
        "loss_spans": [
            content for role, _, content in turns if role in trained_roles and content
        ],
        "rewritten_at": rendering.rewritten_at,
        "stands_alone": rendering.rewritten_at is None
        and template.render(messages[history_length:]) == rendering.formatted,
    }
