"""Format conversations as training windows of whole turns within a token budget.

Window boundaries come from prefix sums of the turns' token counts. Each later window repeats the
system turn and a few turns of history. Assistant text contributes to the loss only in the first
window that contains it.

Conversations are split by turn number into sections that are formatted in parallel, so a very long
one spreads over many tasks. The required system turn and history are copied into each section.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordersift.llm.chat_template import ASSISTANT, SYSTEM, render
from ordersift.llm.documents import null_to_empty, slice_batches
from ordersift.llm.tokens import Encoder
from ordersift.operators.joins import join_lookup
from ordersift.workspace import checkpoint_eagerly

TURNS_PER_SECTION = 256

_WINDOW_SCHEMA = (
    "conv_id long, section long, window long, text string, n_tokens long, n_repeated int,"
    " loss_spans array<struct<start: long, stop: long>>"
)
# Row kinds, in the order they must be processed within a section.
_RETAINED, _HISTORY, _NEW = range(3)
_TURN_SORT_COLUMNS = ("turn", "role", "text")


class _Turn(NamedTuple):
    kind: int
    role: str
    parts: tuple[str, str, str]
    n_tokens: int


def format_conversations(
    turns_df: DataFrame,
    budget_tokens: int = 1024,
    history_turns: int = 2,
    tokenizer_path: str | None = None,
    turns_per_section: int = TURNS_PER_SECTION,
) -> DataFrame:
    """Build training windows from rows of `conv_id`, `turn`, `role` and `text`.

    Returns `conv_id`, `section` and `window` (the last two order a conversation's windows), the
    formatted `text`, `n_tokens` (the sum over its rendered turns), `n_repeated` (the number of
    leading turns repeated from an earlier window) and `loss_spans` (the code point ranges of new
    assistant text). A system turn is retained if it starts the conversation. Up to `history_turns`
    turns are repeated, provided they leave room for a new turn.

    Turns are never truncated: an oversized turn gets its own window, with the system turn, and its
    `n_tokens` exceeds the budget. A null role or text is treated as empty. Null turn numbers sort
    last, ties are broken by role and text, and duplicate rows are kept. Rows with a null `conv_id`
    form one conversation. Empty input produces empty output.
    """
    encoder = Encoder(tokenizer_path)
    schema = StructType.fromDDL(_WINDOW_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def render_and_count_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, _Turn]]:
        for batch in slice_batches(batches):
            columns = batch.to_pydict()
            parts = list(map(render, columns["role"], columns["text"]))
            token_counts = encoder.count(pa.array(map("".join, parts), pa.string()))
            section_keys = zip(columns["conv_id"], columns["section"])
            yield from zip(
                section_keys,
                map(_Turn, columns["kind"], columns["role"], parts, token_counts),
            )

    def format_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = (
            (*section_key, window_index, *_format_window(*window_turns))
            for section_key, rows in groupby(
                render_and_count_tokens(batches), itemgetter(0)
            )
            for window_index, window_turns in enumerate(
                _split_into_windows(
                    map(itemgetter(1), rows), budget_tokens, history_turns
                )
            )
        )
        for window_batch in batched(windows, 1000):
            yield pa.record_batch(list(zip(*window_batch)), schema=arrow_schema)

    normalized_df = turns_df.select(
        F.col("conv_id").cast("long"),
        F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1)).alias("turn"),
        null_to_empty("role"),
        null_to_empty("text"),
    ).withColumns(
        {"section": F.expr(f"turn div {turns_per_section:d}"), "kind": F.lit(_NEW)}
    )
    sections_df = _add_section_context(normalized_df, history_turns).repartition(
        "conv_id", "section"
    )
    sorted_df = sections_df.sortWithinPartitions(
        "conv_id", "section", "kind", *_TURN_SORT_COLUMNS
    )
    return sorted_df.mapInArrow(format_partition, schema)


def _add_section_context(turns_df: DataFrame, history_turns: int) -> DataFrame:
    """Copy the system turn and the previous section's last turns into each later section."""
    section_cols = ["conv_id", "section"]
    conversation_window = Window.partitionBy("conv_id").orderBy("section")
    transitions_df = (
        turns_df.select(section_cols)
        .distinct()
        .withColumn("next", F.lead("section").over(conversation_window))
    )
    transitions_df = transitions_df.withColumn(
        "is_first", F.row_number().over(conversation_window) == 1
    )
    transitions_df = checkpoint_eagerly(transitions_df.where(F.col("next").isNotNull()))
    if transitions_df.isEmpty():
        return turns_df

    joined_df = join_lookup(turns_df, transitions_df, section_cols)
    rank_from_end = F.row_number().over(
        Window.partitionBy(section_cols).orderBy(*map(F.desc, _TURN_SORT_COLUMNS))
    )
    # Keep one extra turn, since the earliest may be the retained system turn.
    last_turns_df = joined_df.withColumn("rank", rank_from_end).where(
        F.col("rank") <= history_turns + 1
    )
    is_first_turn = F.col("is_first") & (
        F.col("rank") == F.max("rank").over(Window.partitionBy(section_cols))
    )
    history_df = last_turns_df.withColumn(
        "is_retained", is_first_turn & (F.col("role") == SYSTEM)
    )
    history_df = history_df.where(
        ~F.col("is_retained") & (F.col("rank") <= history_turns)
    )

    first_turn = F.min(F.struct(*_TURN_SORT_COLUMNS)).alias("opening")
    first_turns_df = joined_df.where("is_first").groupBy("conv_id").agg(first_turn)
    system_turns_df = checkpoint_eagerly(
        first_turns_df.select("conv_id", "opening.*").where(F.col("role") == SYSTEM)
    )
    retained_df = join_lookup(transitions_df, system_turns_df, ["conv_id"])
    for kind, context_df in ((_HISTORY, history_df), (_RETAINED, retained_df)):
        context_df = context_df.withColumns(
            {"section": F.col("next"), "kind": F.lit(kind)}
        )
        turns_df = turns_df.union(context_df.select(turns_df.columns))
    return turns_df


def _split_into_windows(
    turns: Iterable[_Turn], budget_tokens: int, history_turns: int
) -> Iterator[tuple[list, list]]:
    """Yield the repeated turns and the new turns for each window of a section."""
    system_turns: list[_Turn] = []
    buffer: list[_Turn] = []
    # `prefix_sums[i]` is the token count before `buffer[i]`; the last entry is the running total.
    prefix_sums, n_new, is_system_new = [0], 0, False

    def build_window() -> tuple[list, list]:
        n_history = len(buffer) - n_new
        return (
            ([], system_turns + buffer)
            if is_system_new
            else (system_turns + buffer[:n_history], buffer[n_history:])
        )

    for turn in turns:
        if turn.kind == _RETAINED or (turn.kind, turn.role, system_turns, buffer) == (
            _NEW,
            SYSTEM,
            [],
            [],
        ):
            system_turns, is_system_new = [turn], turn.kind == _NEW
            budget_tokens -= turn.n_tokens
            continue
        total = prefix_sums[-1] + turn.n_tokens
        if turn.kind == _NEW and total - prefix_sums[0] > budget_tokens:
            if n_new:
                yield build_window()
                n_new, is_system_new = 0, False
            start = max(
                len(buffer) - history_turns,
                min(bisect_left(prefix_sums, total - budget_tokens), len(buffer)),
            )
            buffer, prefix_sums = buffer[start:], prefix_sums[start:]
        buffer.append(turn)
        prefix_sums.append(total)
        n_new += turn.kind == _NEW
    yield build_window()


def _format_window(
    repeated_turns: list[_Turn], new_turns: list[_Turn]
) -> tuple[str, int, int, list[tuple]]:
    offset = sum(len(part) for turn in repeated_turns for part in turn.parts)
    loss_spans = []
    for turn in new_turns:
        opening_len, text_len, closing_len = map(len, turn.parts)
        if turn.role == ASSISTANT:
            loss_spans.append((offset + opening_len, offset + opening_len + text_len))
        offset += opening_len + text_len + closing_len
    turns = repeated_turns + new_turns
    formatted = "".join(part for turn in turns for part in turn.parts)
    return (
        formatted,
        sum(turn.n_tokens for turn in turns),
        len(repeated_turns),
        loss_spans,
    )
