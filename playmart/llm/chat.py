"""Format conversations as training windows within a token budget.

Window boundaries are computed from prefix sums of token counts and always fall between turns. Each window starts
with the conversation's system turn and a limited amount of history. The loss mask covers an assistant turn only in
the first window that contains it.

Conversations are split into chunks of a fixed number of turns (the ``chapter`` column), and each chunk into
windows, so long conversations are distributed across tasks.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from playmart.llm.arrays import rebatch
from playmart.llm.chat_template import (
    ASSISTANT,
    MARKERS,
    SYSTEM,
    WINDOW_START,
    parse_turns,
    render_turn,
    unescape,
)
from playmart.llm.frames import settle, sanitize_text
from playmart.llm.tokenization import Encoder, Vocabulary
from playmart.operators.joins import skew_aware_join
from playmart.operators.ordered import with_running_aggregate

_BATCH_BYTES = 4 << 20
_AUDITS_PER_BATCH = 4096

_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_windows": pa.int64(),
    }
)


@dataclass(frozen=True)
class WindowBudget:
    """Size limits for a training window and its history.

    Attributes:
        tokens: Maximum tokens per window, including markers.
        history_turns, history_tokens: Maximum history repeated in a window, excluding the system turn.
        chapter_turns: Turns per chunk. Each chunk is processed by one task, and a window's new turns never cross
            a chunk boundary.
    """

    tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 256
    chapter_turns: int = 256

    def __post_init__(self) -> None:
        if not 0 <= self.history_turns < self.chapter_turns:
            raise ValueError("the history must be shorter than a chapter")

    def spans(
        self, token_counts: list[int], n_history: int, reserved_tokens: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the turn indices ``(history_start, new_start, end)`` of each window, with ``end`` exclusive.

        ``reserved_tokens`` is deducted from each window's budget. History is trimmed to fit the first new turn.
        """
        prefix_sums = [0, *accumulate(token_counts)]
        capacity = self.tokens - reserved_tokens
        new_start = n_history
        while new_start < len(token_counts):
            history_budget = max(
                0, min(self.history_tokens, capacity - token_counts[new_start])
            )
            history_start = max(
                bisect_left(prefix_sums, prefix_sums[new_start] - history_budget),
                new_start - self.history_turns,
            )
            end = max(
                bisect_right(prefix_sums, prefix_sums[history_start] + capacity) - 1,
                new_start + 1,
            )
            yield history_start, new_start, end
            new_start = end


def format_conversations(
    conversations: DataFrame,
    vocabulary: Vocabulary,
    budget: WindowBudget = WindowBudget(),
) -> DataFrame:
    """Build training windows from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are ordered by ``turn`` (nulls first), with ties broken by role and text. Duplicate rows count as separate
    turns. A null role or text is treated as empty, and rows with a null ``conv_id`` are dropped. A system turn is
    repeated in every window only if it is the conversation's first turn. Text is never truncated: a turn that does
    not fit gets its own window, flagged ``over_budget``. Empty input returns no rows, and other columns are ignored.

    Returns:
        One row per window: ``conv_id``; ``first_turn``, the zero-based index of the first new turn; the formatted
        ``text``; ``n_tokens``, summed over its turns; ``n_repeated``, the number of leading turns repeated from
        earlier windows; ``loss_spans``, each with a ``start`` and ``length`` in code points; and ``over_budget``.
    """
    start_tokens = len(Encoder(vocabulary).encode(pa.array([WINDOW_START]))[0])

    @F.udf("array<struct<first: int, new: int, end: int>>", useArrow=True)
    def compute_spans(
        token_counts: list[int], n_history: int, reserved_tokens: int
    ) -> list[tuple[int, int, int]]:
        return (
            list(budget.spans(list(token_counts), n_history, reserved_tokens))
            if len(token_counts)
            else [(0, 0, 0)]
        )

    chunks = _chunk_conversations(
        _render_and_measure_turns(conversations, vocabulary, budget), budget
    )
    window_spans = chunks.select(
        "*",
        F.inline(
            compute_spans(
                "turns.tokens", "n_history", _sum_tokens("system") + start_tokens
            )
        ),
    )
    is_first_window = "chapter = 0 AND new = 0"
    windows = window_spans.selectExpr(
        "conv_id",
        f"if({is_first_window}, 0, turns[new].position) AS first_turn",
        f"if({is_first_window}, 0, size(system) + new - first) AS n_repeated",
        "concat(system, slice(turns, first + 1, end - first)) AS turns",
    )
    return windows.select(
        "conv_id",
        "first_turn",
        F.concat(F.lit(WINDOW_START), F.array_join("turns.rendered", "")).alias("text"),
        (_sum_tokens("turns") + start_tokens).alias("n_tokens"),
        "n_repeated",
        _get_loss_spans().alias("loss_spans"),
    ).withColumn("over_budget", F.col("n_tokens") > budget.tokens)


def audit_windows(windows: DataFrame) -> DataFrame:
    """Reconstruct each conversation from its windows and compute checksums to reconcile with the source.

    SHA-256 digests cannot be merged from partial results, so all windows of a conversation are streamed through a
    single task in batches.

    Returns:
        ``conv_id``; ``n_turns`` and ``turns_sha256``, over each turn's newline-terminated role and text;
        ``loss_chars`` and ``loss_sha256``, over the unescaped text covered by the loss mask; ``formatted_chars``;
        and ``n_windows``.
    """
    text = F.col("text")
    new_turns = F.filter(
        parse_turns(text), lambda _, index: index >= F.col("n_repeated")
    )
    serialized_turns = F.transform(
        new_turns, lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    loss_texts = F.transform(
        "loss_spans",
        lambda span: unescape(F.substring(text, span.start + 1, span.length)),
    )
    parsed = windows.select(
        "conv_id",
        "first_turn",
        serialized_turns.alias("turns"),
        loss_texts.alias("masked"),
        F.length(text),
    )
    parsed = parsed.toDF(
        "conv_id", "first_turn", "turns", "masked", "chars"
    ).repartition("conv_id")
    return parsed.sortWithinPartitions("conv_id", "first_turn").mapInArrow(
        _audit_batches, from_arrow_schema(_AUDIT_SCHEMA)
    )


def _render_and_measure_turns(
    conversations: DataFrame, vocabulary: Vocabulary, budget: WindowBudget
) -> DataFrame:
    """Compute each turn's ``position`` in its conversation, ``rendered`` text and token count (``tokens``)."""

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in rebatch(batches, "rendered", _BATCH_BYTES):
            yield batch.append_column(
                "tokens", pa.array(np.diff(encoder.encode(batch["rendered"])[1]))
            )

    sanitized = conversations.select(
        F.col("conv_id").cast("long"), "turn", sanitize_text("role"), sanitize_text()
    )
    numbered = with_running_aggregate(
        sanitized.where("conv_id IS NOT NULL"),
        "count",
        F.sum,
        F.expr("1L"),
        order=["turn", "role", "text"],
        slices=F.expr(f"turn div {budget.chapter_turns}"),
        keys=["conv_id"],
    )
    rendered = render_turn(F.col("role"), F.col("text")).alias("rendered")
    turns = numbered.select(
        "conv_id", (F.col("count") - 1).alias("position"), "role", rendered
    )
    return settle(
        turns.mapInArrow(
            count_tokens,
            "conv_id long, position long, role string, rendered string, tokens long",
        )
    )


def _chunk_conversations(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Group turns into fixed-size chunks and attach the conversation's ``system`` turn, if any.

    Each chunk's ``turns`` array starts with ``n_history`` turns from the previous chunk.
    """
    chunk_size = budget.chapter_turns
    turns = turns.selectExpr(
        "conv_id",
        "struct(position, role, rendered, tokens) AS turn",
        f"position = 0 AND role = '{SYSTEM}' AS retained",
    )
    chunk_ids_expr = f"sequence(turn.position div {chunk_size}, (turn.position + {budget.history_turns}) div {chunk_size})"
    chunks = turns.withColumn("chapter", F.explode(F.expr(chunk_ids_expr))).groupBy(
        "conv_id", "chapter"
    )
    chunks = chunks.agg(
        F.expr("sort_array(collect_list(turn) FILTER (WHERE NOT retained)) AS turns"),
        F.expr(
            f"count_if(NOT retained AND turn.position div {chunk_size} < chapter) AS n_history"
        ),
        F.expr(f"any(turn.position div {chunk_size} = chapter) AS begun"),
    )
    system_turns = turns.where("retained").selectExpr(
        "conv_id", "array(turn) AS system"
    )
    joined = skew_aware_join(chunks.where("begun"), system_turns, "conv_id", "left")
    return joined.withColumn("system", F.expr("coalesce(system, array())"))


def _sum_tokens(turns_col: str) -> Column:
    return F.aggregate(
        f"{turns_col}.tokens", F.expr("0L"), lambda total, tokens: total + tokens
    )


def _get_loss_spans() -> Column:
    """Return the text span, excluding markers, of each new assistant turn in a window's ``turns``."""
    opening_len, closing_len = map(len, MARKERS[ASSISTANT])
    starts = F.aggregate(
        "turns.rendered",
        F.array(F.lit(len(WINDOW_START) + opening_len)).cast("array<int>"),
        lambda acc, rendered: F.array_append(
            acc, F.element_at(acc, -1) + F.length(rendered)
        ),
    )

    def build_span(turn: Column, start: Column) -> Column:
        length = F.length(turn.rendered) - opening_len - closing_len - 1
        return F.when(
            turn.role == ASSISTANT,
            F.struct(start.alias("start"), length.alias("length")),
        )

    spans = F.zip_with("turns", starts, build_span)
    return F.filter(
        spans, lambda span, index: span.isNotNull() & (index >= F.col("n_repeated"))
    )


def _audit_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    windows = (window for batch in batches for window in batch.to_pylist())
    audits = (
        _audit_conversation(*conversation)
        for conversation in groupby(windows, itemgetter("conv_id"))
    )
    while rows := list(islice(audits, _AUDITS_PER_BATCH)):
        yield pa.record_batch(
            [list(column) for column in zip(*rows, strict=True)], schema=_AUDIT_SCHEMA
        )


def _audit_conversation(conv_id: int, windows: Iterable[dict]) -> tuple:
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_windows = 0
    for window in windows:
        loss_text = "".join(window["masked"])
        turns_digest.update("".join(window["turns"]).encode())
        loss_digest.update(loss_text.encode())
        n_turns += len(window["turns"])
        loss_chars += len(loss_text)
        formatted_chars += window["chars"]
        n_windows += 1
    return (
        conv_id,
        n_turns,
        turns_digest.hexdigest(),
        loss_chars,
        loss_digest.hexdigest(),
        formatted_chars,
        n_windows,
    )
