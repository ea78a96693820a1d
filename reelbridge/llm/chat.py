"""Convert multi-party dialogues into chat training examples from each participant's perspective."""

import json
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelbridge.llm.arrays import to_record_batches
from reelbridge.llm.columns import deterministic_uniform, text_or_empty
from reelbridge.llm.tokens import Vocabulary
from reelbridge.operators.joins import lookup_join, tiled_join
from reelbridge.operators.ordered import SUM, Sequences
from reelbridge.sources.scratch import materialize

SYSTEM_ROLE = "system"
START, END = "<|im_start|>", "<|im_end|>"

# Estimated length of a turn's markers and header, counted towards the part size.
_TURN_OVERHEAD_CHARS = 32

# Sort position for unnumbered turns; doubles this large still have enough precision for the fractional tie-breaker.
_LAST_TURN = 1 << 32

# Parts and speakers per join tile for long dialogues; kept small because each pair produces a full example.
_TILE_ROWS = 16

_EXAMPLES_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "speaker": pa.string(),
        "n_turns": pa.int32(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
        "token_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)


class _TokenizedSegment(NamedTuple):
    """A segment of rendered text and its token ids."""

    text: str
    tokens: np.ndarray


def render_perspectives(
    turns: DataFrame, vocabulary: Vocabulary, part_chars: int = 65_536
) -> DataFrame:
    """Render each dialogue in `turns` (`conv_id`, `turn`, `role`, `text`) once per participant.

    Every role except `system` is a participant. The current `speaker` becomes the assistant, the others become named
    users, and system turns are unchanged. Returns `conv_id`, `part`, `speaker`, `n_turns`, the rendered `text`,
    its `loss_spans` (code points, end exclusive), `token_ids` and a per-token `loss_mask`. The loss covers the
    speaker's messages and their end markers. Markers inside a turn are encoded as plain text, never as special tokens.

    Turns are never truncated or dropped: long dialogues are split into parts of about `part_chars` characters. Every
    part is rendered for every participant, so a speaker's rows ordered by `part` reconstruct the full dialogue. A part
    with no turns by the speaker is fully masked. Only dialogues with no participants produce no rows.

    Input rows are deduplicated. Turns with the same number are ordered deterministically by content, and unnumbered
    turns sort last. Null text is treated as empty, a null role is an anonymous user that is never the `speaker`, and
    null ids form a single dialogue. Other columns are ignored. Empty input produces empty output.
    """
    deduplicated = turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.make_valid_utf8("role").alias("role"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    ).distinct()
    # Wrap the id in a struct, which is never null, so dialogues without an id are sliced like any other.
    positioned = deduplicated.select(
        F.struct("conv_id").alias("dialogue"),
        (
            F.coalesce("turn", F.lit(_LAST_TURN))
            + deterministic_uniform("role", "text") / 2
        ).alias("position"),
        "turn",
        "role",
        "text",
    )
    ordered = Sequences.of(positioned, ["dialogue"], "position", "turn", "role", "text")
    with_offsets = ordered.running(SUM, {"before": _turn_chars()}, inclusive=False).rows
    parts = with_offsets.groupBy(
        "dialogue", F.floor(F.zeroifnull("before") / part_chars).alias("part")
    ).agg(
        F.sort_array(F.collect_list(F.struct("before", "role", "text"))).alias("turns")
    )
    flattened = parts.selectExpr(
        "dialogue",
        "dialogue.conv_id",
        "part",
        "turns.role AS roles",
        "turns.text AS texts",
    )
    render_inputs = _with_speakers(flattened, ordered.rows, part_chars).select(
        "conv_id", "part", "speakers", "roles", "texts"
    )
    return render_inputs.mapInArrow(
        partial(_render_batches, vocabulary), from_arrow_schema(_EXAMPLES_SCHEMA)
    )


def _turn_chars() -> Column:
    return F.length("text") + _TURN_OVERHEAD_CHARS


def _with_speakers(parts: DataFrame, turns: DataFrame, part_chars: int) -> DataFrame:
    """Add a `speakers` column that pairs each part with each participant in its dialogue exactly once.

    A single-part dialogue already lists all its participants, so it needs no shuffle. Longer dialogues use a
    tiled join, since they may have very many parts and participants.
    """
    role_sizes = turns.groupBy("dialogue", "role").agg(
        F.sum(_turn_chars()).alias("chars")
    )
    is_participant = F.col("role") != SYSTEM_ROLE
    dialogue_sizes = role_sizes.groupBy("dialogue").agg(
        F.ceil(F.sum("chars") / part_chars).alias("left_rows"),
        F.count_if(is_participant).alias("right_rows"),
    )
    long_dialogues = materialize(
        dialogue_sizes.where("left_rows > 1 AND right_rows > 0")
    )
    participants = role_sizes.where(is_participant).select(
        "dialogue", F.array("role").alias("speakers")
    )
    part_speakers = F.filter(
        F.array_distinct("roles"), lambda role: role != SYSTEM_ROLE
    )
    short_dialogues = lookup_join(
        parts, long_dialogues, "dialogue", "left_anti"
    ).withColumn("speakers", part_speakers)
    return short_dialogues.unionByName(
        tiled_join(parts, participants, "dialogue", long_dialogues, _TILE_ROWS)
    )


def _render_batches(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoding = None
    for batch in batches:
        encoding = encoding or vocabulary.encoding(START, END)
        examples = (
            (conv_id.as_py(), part.as_py(), *example)
            for conv_id, part, speakers, roles, texts in zip(*batch.columns)
            for example in _render_dialogue(
                speakers.as_py(), roles.as_py(), texts.as_py(), encoding
            )
        )
        yield from to_record_batches(
            examples, _EXAMPLES_SCHEMA, lambda row: 8 * len(row[-1])
        )


def _render_dialogue(
    speakers: Sequence[str],
    roles: Sequence[str | None],
    texts: Sequence[str],
    encoding: tiktoken.Encoding,
) -> Iterator[tuple]:
    """Tokenize each turn once, then assemble the dialogue with each speaker's headers and loss mask."""
    start_id, end_id = map(encoding.encode_single_token, (START, END))

    def encode_header(label: str) -> _TokenizedSegment:
        return _TokenizedSegment(
            f"{START}{label}\n",
            np.array([start_id, *encoding.encode_ordinary(f"{label}\n")], np.int32),
        )

    bodies = [
        _TokenizedSegment(
            text + END, np.array([*encoding.encode_ordinary(text), end_id], np.int32)
        )
        for text in texts
    ]
    headers = {role: encode_header(_user_header(role)) for role in dict.fromkeys(roles)}
    assistant_header = encode_header("assistant")
    newline = _TokenizedSegment(
        "\n", np.array(encoding.encode_ordinary("\n"), np.int32)
    )
    for speaker in speakers:
        segments, segment_mask = [], []
        for role, body in zip(roles, bodies):
            segments += [
                assistant_header if role == speaker else headers[role],
                body,
                newline,
            ]
            segment_mask += [False, role == speaker, False]
        segment_texts, segment_tokens = zip(*segments)
        offsets = np.cumsum([0, *map(len, segment_texts)]).tolist()
        loss_spans = [
            (offsets[i], offsets[i + 1])
            for i, has_loss in enumerate(segment_mask)
            if has_loss
        ]
        loss_mask = np.repeat(segment_mask, list(map(len, segment_tokens)))
        yield speaker, len(roles), "".join(segment_texts), loss_spans, np.concatenate(
            segment_tokens
        ), loss_mask


def _user_header(role: str | None) -> str:
    if role == SYSTEM_ROLE:
        return SYSTEM_ROLE
    return (
        "user" if role is None else f"user name={json.dumps(role, ensure_ascii=False)}"
    )
