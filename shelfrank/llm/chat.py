"""Format conversations as training text with a loss mask, using columnar byte operations.

To avoid string concatenation, each task computes the length and offset of every marker, role and
text in a batch of conversations and scatters them into one preallocated Arrow buffer.
"""

import hashlib
import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.functions.arrays import to_values
from shelfrank.llm.batches import (
    Batches,
    lengths_to_bounds,
    iter_chunks,
    get_byte_buffer,
    find_group_starts,
    concat_ranges,
    iter_group_aligned_chunks,
)
from shelfrank.llm.corpus import null_to_empty

TURNS_PER_PART = 1024

_FORMATTED_DDL = "conv_id bigint, part bigint, text string, loss_spans array<struct<start: bigint, end: bigint>>"
_AUDIT_DDL = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint"
)
_AUDIT_BATCH_SIZE = 4096


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start``, role, ``role_end``, text and ``turn_end``.

    Markers and ``reserved`` strings inside a role or text are escaped with a backslash after their
    first character: ``</s>`` becomes ``<\\/s>``. Sequences that already look escaped get one more
    backslash, so escaping is lossless. All other text is unchanged.
    """

    turn_start: str = "<s>"
    role_end: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        for control in self.controls:
            if (
                len(control) < 2
                or "\\" in control
                or first_chars.intersection(control[1:])
            ):
                raise ValueError(f"{control!r} cannot be escaped without ambiguity")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    def escape(self, texts: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(texts, self._pattern(""), r"\1\\\2")

    def unescape(self, text: str) -> str:
        return re.sub(self._pattern(r"\\"), r"\1\2", text) if "\\" in text else text

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into unescaped ``(role, text)`` pairs."""
        turns = formatted.split(self.turn_end)[:-1]
        pairs = (
            turn.removeprefix(self.turn_start).split(self.role_end) for turn in turns
        )
        return [(self.unescape(role), self.unescape(text)) for role, text in pairs]

    def _pattern(self, escape_pattern: str) -> str:
        first_chars = "".join(
            sorted({re.escape(control[0]) for control in self.controls})
        )
        suffixes = "|".join(re.escape(control[1:]) for control in self.controls)
        return rf"([{first_chars}]){escape_pattern}(\\*(?:{suffixes}))"


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows as ``conv_id, part, text, loss_spans``.

    Loss spans are end-exclusive code point ranges covering the trained role's text. A conversation
    produces one row unless its turn numbers reach ``turns_per_part``. It is then split into parts
    so that no row or task has to hold an unbounded conversation. A turn is never split.

    A null role or text is treated as empty. Null turn numbers sort first, ties are broken by role
    and text, and duplicate rows are kept. Rows with a null ID form one conversation. Other columns
    are ignored, and empty input produces empty output.
    """
    part = F.greatest(F.floor(F.col("turn") / turns_per_part), F.lit(0)).alias("part")
    conv_id = F.col("conv_id").cast("bigint")
    return (
        turns_df.select(
            conv_id, part, "turn", null_to_empty("role"), null_to_empty("text")
        )
        .repartition("conv_id", "part")
        .sortWithinPartitions("conv_id", "part", "turn", "role", "text")
        .mapInArrow(partial(_format_batches, template), _FORMATTED_DDL)
    )


def audit_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and summarize each for reconciliation with its source.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``.
    ``turns_sha256`` hashes every role and text, each followed by a newline; ``loss_sha256`` hashes
    all unescaped text in the loss spans. Hashing is sequential, so parts are streamed in order.
    """
    schema = StructType.fromDDL(_AUDIT_DDL)
    return (
        formatted_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(partial(_audit_batches, template, to_arrow_schema(schema)), schema)
    )


def _format_batches(template: ChatTemplate, batches: Batches) -> Batches:
    for chunk in iter_group_aligned_chunks(batches, ["conv_id", "part"]):
        role = template.escape(chunk["role"])
        text = template.escape(chunk["text"])
        turn_start, role_end, turn_end = (
            pa.repeat(marker, len(chunk)) for marker in template.controls[:3]
        )
        segments = (turn_start, role, role_end, text, turn_end)
        group_starts = find_group_starts(chunk, ["conv_id", "part"])
        bounds = np.append(group_starts, len(chunk))
        is_trained_role = to_values(pc.equal(chunk["role"], template.trained_role))
        yield pa.record_batch(
            {
                "conv_id": chunk["conv_id"].take(group_starts),
                "part": chunk["part"].take(group_starts),
                "text": _interleave_segments(segments, bounds),
                "loss_spans": _compute_text_spans(segments, bounds, is_trained_role),
            }
        )


def _interleave_segments(
    segments: tuple[pa.Array, ...], bounds: np.ndarray
) -> pa.Array:
    """Interleave the segments turn by turn, producing one string per range of turns."""
    sources = [get_byte_buffer(segment) for segment in segments]
    lengths = np.stack([np.diff(byte_bounds) for _, byte_bounds in sources], axis=1)
    offsets = lengths_to_bounds(lengths.ravel())
    starts = offsets[:-1].reshape(lengths.shape)
    data_buffer = pa.allocate_buffer(offsets[-1])
    target = np.frombuffer(data_buffer, np.uint8)
    for segment_idx, (data, _) in enumerate(sources):
        target[concat_ranges(starts[:, segment_idx], lengths[:, segment_idx])] = data
    offsets_buffer = pa.py_buffer(offsets[bounds * len(segments)].astype(np.int32))
    return pa.Array.from_buffers(
        pa.string(), len(bounds) - 1, [None, offsets_buffer, data_buffer]
    )


def _compute_text_spans(
    segments: tuple[pa.Array, ...], bounds: np.ndarray, mask: np.ndarray
) -> pa.Array:
    """Return the text spans of the turns selected by ``mask``, relative to each range of turns.

    A turn's text is its second-to-last segment.
    """
    *_, text_lengths, suffix_lengths = lengths = [
        to_values(pc.utf8_length(segment)) for segment in segments
    ]
    turn_bounds = lengths_to_bounds(sum(lengths))
    ends = (
        turn_bounds[1:]
        - suffix_lengths
        - np.repeat(turn_bounds[bounds[:-1]], np.diff(bounds))
    )
    spans = pa.StructArray.from_arrays(
        [(ends - text_lengths)[mask], ends[mask]], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        lengths_to_bounds(mask)[bounds].astype(np.int32), spans
    )


def _audit_batches(
    template: ChatTemplate, schema: pa.Schema, batches: Batches
) -> Batches:
    parts = (part for chunk in iter_chunks(batches) for part in chunk.to_pylist())
    conversations = groupby(parts, itemgetter("conv_id"))
    rows = (
        (conv_id, *_audit_conversation(template, group))
        for conv_id, group in conversations
    )
    while batch_rows := list(islice(rows, _AUDIT_BATCH_SIZE)):
        yield pa.record_batch(list(zip(*batch_rows, strict=True)), schema=schema)


def _audit_conversation(
    template: ChatTemplate, parts: Iterable[dict]
) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in template.parse(part["text"]):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            loss_text = template.unescape(part["text"][span["start"] : span["end"]])
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
