"""Format conversations as training text with a loss mask and round-trip validation."""

from collections.abc import Collection, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, length, sort_array, struct
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.llm.chat_template import INSTRUCT, ChatTemplate, Turn
from tillbook.llm.tasks import prepare_workers, text_or_empty
from tillbook.operators.ordered import (
    Groups,
    apply_over_groups,
    sum_before,
    sum_over_group,
)

PART_CHARS = 2**20

# Added to each turn's role and text length, so that empty turns also count toward the part size.
_TURN_OVERHEAD_CHARS = 32
_ROWS_PER_BATCH = 256

_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "is_last": pa.bool_(),
        "n_turns": pa.int64(),
        "formatted": pa.string(),
        "loss_mask": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = INSTRUCT,
    trained_roles: Collection[str] = ("assistant",),
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one text per conversation.

    Returns ``conv_id``, ``part``, ``n_turns``, the ``formatted`` text, and a ``loss_mask`` of the
    code point spans that contain text from ``trained_roles``. ``template.parse`` recovers the
    source turns exactly, even if they contain control strings.

    Conversations longer than roughly ``part_chars`` are split at turn boundaries into rows ordered
    by ``part``, so that no task has to hold an entire conversation. ``is_last`` marks the final
    part, so consumers can tell from a single row whether it is a complete conversation.

    Null roles and texts are treated as empty strings, null IDs form one conversation, and null
    turn numbers sort last. Rows with duplicate turn numbers are all kept, ordered by role and
    text. Other columns are ignored, and empty input produces empty output.
    """
    prepare_workers(turns_df.sparkSession)
    normalized_df = turns_df.select(
        struct(col("conv_id").cast("long").alias("id")).alias("conversation"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    sort_cols = [col("turn").asc_nulls_last(), "role", "text"]
    turn_size = length("role") + length("text") + _TURN_OVERHEAD_CHARS

    def group_into_parts(df: DataFrame, groups: Groups) -> DataFrame:
        running_aggs = {
            "offset": sum_before(turn_size),
            "total": sum_over_group(turn_size),
        }
        offsets_df = groups.with_running(df, sort_cols, **running_aggs)
        sorted_turns = sort_array(collect_list(struct("offset", "role", "text")))
        part = expr(f"offset DIV {part_chars:d}").alias("part")
        is_last = F.max(col("offset") + turn_size == col("total")).alias("is_last")
        return offsets_df.groupBy("conversation", part).agg(
            is_last, sorted_turns.alias("turns")
        )

    def render_row(row: dict) -> dict:
        text, parsed = template.render(
            [Turn(turn["role"], turn["text"]) for turn in row["turns"]]
        )
        mask = [
            (span.start, span.end) for span in parsed if span.turn.role in trained_roles
        ]
        return {**row, "n_turns": len(parsed), "formatted": text, "loss_mask": mask}

    def render_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                rows = batch.slice(start, _ROWS_PER_BATCH).to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [render_row(row) for row in rows], _FORMATTED_SCHEMA
                )

    grouped_df = apply_over_groups(normalized_df, ["conversation"], group_into_parts)
    parts_df = grouped_df.select(
        col("conversation.id").alias("conv_id"), "part", "is_last", "turns"
    )
    return parts_df.mapInArrow(render_batches, from_arrow_schema(_FORMATTED_SCHEMA))
