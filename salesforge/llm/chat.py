"""Conversations as training text, put together column-wise in one byte buffer."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from salesforge.llm.shingles import text_bytes

#: A turn is START role MIDDLE text END.
START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: All control strings begin so; in roles and texts it gets one more bar.
MARK = "<|"


def unescape(text: str) -> str:
    """Undo the escaping of control strings."""
    return text.replace(MARK + "|", MARK)


def parse_chat(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    turns = [turn.split(MIDDLE) for turn in formatted.split(END)[:-1]]
    return [(unescape(role.removeprefix(START)), unescape(text)) for role, text in turns]


def format_chats(
    turns: DataFrame, learned_role: str = "assistant",
    conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``loss_spans``.

    Turns are in the order of ``turn_col``, nulls last; ties go by role, then text, and a repeated
    row is a turn of its own.  Null roles and texts are empty.  Rows without a
    conversation id form one conversation.  ``loss_spans`` are the ``start`` and
    ``end``, in characters of ``formatted``, of each text of ``learned_role``.
    ``parse_chat`` gives back roles and texts exactly.

    Rows pass through each task in order, so a task holds one batch and the
    conversation that is being read.  A conversation is one value of the result
    and has to fit one (2 GB).
    """
    rows = turns.select(
        F.col(conv_col).cast("long").alias("conv_id"), F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_last("turn"), "role", "text").drop("turn")
    found = ordered.mapInArrow(_formatter(learned_role), "conv_id long, formatted string, loss_spans array<struct<start:int,end:int>>")
    return found.withColumnRenamed("conv_id", conv_col)


def _formatter(learned_role: str):
    def form(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            first = _conversation_starts(batch["conv_id"])
            if held and held[-1]["conv_id"][-1] != batch["conv_id"][0]:
                yield assemble(held, learned_role)
                held = []
            if len(first) > 1:  # all but the last conversation end here
                yield assemble([*held, batch.slice(0, first[-1])], learned_role)
                held = []
            held.append(batch.slice(first[-1]))
        if held:
            yield assemble(held, learned_role)

    return form


def _conversation_starts(ids: pa.Array) -> np.ndarray:
    """Rows at which another id begins; a null is an id as well."""
    values, valid = pc.fill_null(ids, 0).to_numpy(), ids.is_valid().to_numpy(zero_copy_only=False)
    return np.flatnonzero(np.concatenate([[True], (values[1:] != values[:-1]) | (valid[1:] != valid[:-1])]))


def assemble(batches: list[pa.RecordBatch], learned_role: str) -> pa.RecordBatch:
    """Format whole conversations: their bytes are copied to their places in one buffer."""
    rows = pa.Table.from_batches(batches).combine_chunks()
    ids, roles, texts = (rows[c].combine_chunks() for c in ("conv_id", "role", "text"))
    learned = pc.equal(roles, learned_role).to_numpy(zero_copy_only=False)
    start, middle, end = (np.frombuffer(s.encode(), np.uint8) for s in (START, MIDDLE, END))
    role_data, role_bounds = text_bytes(pc.replace_substring(roles, MARK, MARK + "|"))
    text_data, text_bounds = text_bytes(pc.replace_substring(texts, MARK, MARK + "|"))

    role_sizes, text_sizes = np.diff(role_bounds), np.diff(text_bounds)
    ends = np.cumsum(role_sizes + text_sizes + len(start) + len(middle) + len(end))
    text_end = ends - len(end)
    text_start = text_end - text_sizes
    role_start = text_start - len(middle) - role_sizes
    out = np.empty(ends[-1], np.uint8)
    for literal, places in ((start, role_start - len(start)), (middle, text_start - len(middle)), (end, text_end)):
        out[places[:, None] + np.arange(len(literal))] = literal
    for data, bounds, sizes, places in ((role_data, role_bounds, role_sizes, role_start), (text_data, text_bounds, text_sizes, text_start)):
        out[np.repeat(places - bounds[:-1], sizes) + np.arange(bounds[0], bounds[-1])] = data[bounds[0] : bounds[-1]]

    first = _conversation_starts(ids)
    bounds = np.concatenate([[0], ends])[np.append(first, len(ids))]
    formatted = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(out)).cast(pa.string())
    # Places in characters: continuation bytes of UTF-8 do not count.
    chars = np.concatenate([[0], np.cumsum((out & 0xC0) != 0x80)])
    conversation = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(ids))))[learned]
    base = chars[bounds[conversation]]
    spans = pa.StructArray.from_arrays(
        [pa.array((chars[at[learned]] - base).astype(np.int32)) for at in (text_start, text_end)], ["start", "end"]
    )
    span_bounds = np.searchsorted(conversation, np.arange(len(first) + 1)).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(first)), formatted, pa.ListArray.from_arrays(pa.array(span_bounds), spans)], ["conv_id", "formatted", "loss_spans"]
    )
