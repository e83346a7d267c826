"""Format pairs of chosen and rejected conversations for preference training.

The common prefix of turns is the prompt, which is rendered and tokenized once. The remaining turns on each side
form its completion, with a loss mask that is 1 only on the assistant's message tokens and its end-of-turn
marker.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlore.llm.corpus import sanitize_text
from cartlore.llm.tokenizing import ENCODING_SLICE_BYTES, Encoder, shared_encoder
from cartlore.llm.workers import to_list_array, sum_segments, slice_by_weight
from cartlore.operators.joins import join_lookup
from cartlore.operators.lineage import materialize
from cartlore.operators.windows import SlicedWindow, row_number

_SIDES = ("chosen", "rejected")
_SECTIONS = ("prompt", *_SIDES)

_FORMATTED_SCHEMA = (
    "conv_id bigint, part bigint, status string, prompt_turns bigint, prompt string, prompt_ids array<int>, "
    "chosen string, chosen_ids array<int>, chosen_mask array<tinyint>, "
    "rejected string, rejected_ids array<int>, rejected_mask array<tinyint>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``start``, role, newline, text, ``end``, newline.

    Each marker is a single special token that input text cannot produce. By default, the markers use the
    first two ids after the vocabulary.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    marker_ids: tuple[int, int] | None = None
    trained_role: str = "assistant"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    tokenizer_path: str | None = None,
    turns_per_part: int = 512,
) -> DataFrame:
    """Build preference pairs from two tables of turns (``conv_id``, ``turn``, ``role``, ``text``), matched by id.

    Turns are aligned by position and compared by role and text, so the sides may number them differently. They are
    ordered by ``turn`` (nulls last), then role and text. Rows are deduplicated, a null role or text is treated as
    empty, and rows with a null ``conv_id`` are dropped. Text is never truncated. Other columns are ignored, and
    empty inputs return no rows.

    Args:
        turns_per_part: longer pairs are split into several rows, numbered by ``part``, to limit row size.
            Concatenating their texts, ids and masks in that order reconstructs the full pair.

    Returns:
        ``conv_id``, ``part``, ``prompt_turns``, the texts ``prompt``, ``chosen`` and ``rejected``, their ``_ids``,
        and the completions' ``_mask``. The ``status`` is "ok" if the pair is usable for training, and otherwise
        "unpaired", "identical", or "no_answer" if a completion has no turn from the trained role.
    """
    aligned = materialize(_align_turns(chosen, rejected))
    divergence_points = materialize(
        _find_divergence_points(aligned, template.trained_role)
    )
    is_prompt = F.col("place") <= F.col("prompt_turns")
    sections = {
        "prompt": _collect_turns("chosen", is_prompt),
        **{side: _collect_turns(side, ~is_prompt) for side in _SIDES},
    }
    text_bytes = F.sum(F.octet_length(F.concat_ws("", "chosen.text", "rejected.text")))
    pairs = (
        join_lookup(aligned, divergence_points, "conv_id", spread_by="place")
        .groupBy(
            "conv_id",
            F.expr(f"(place - 1) DIV {turns_per_part} AS part"),
            "status",
            "prompt_turns",
        )
        .agg(
            *(turns.alias(name) for name, turns in sections.items()),
            text_bytes.alias("weight"),
        )
    )
    encoder = shared_encoder(chosen.sparkSession, tokenizer_path, special_as_text=True)

    def render(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_weight(batch, batch["weight"], ENCODING_SLICE_BYTES):
                columns = {
                    name: rows[name]
                    for name in ("conv_id", "part", "status", "prompt_turns")
                }
                for name in _SECTIONS:
                    text, ids, mask = _render_sections(
                        rows[name], template, encoder.get()
                    )
                    columns |= {name: text, f"{name}_ids": ids} | (
                        {f"{name}_mask": mask} if name in _SIDES else {}
                    )
                yield pa.record_batch(columns)

    return pairs.mapInArrow(render, _FORMATTED_SCHEMA)


def _align_turns(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return one row per conversation and 1-based position (``place``), with each side's turn or null."""
    conv_id = F.col("conv_id").cast("long")
    chosen_turns, rejected_turns = (
        turns.select(
            conv_id,
            F.lit(side).alias("side"),
            "turn",
            sanitize_text("role"),
            sanitize_text(),
        )
        for side, turns in zip(_SIDES, (chosen, rejected))
    )
    turns = chosen_turns.unionByName(rejected_turns).dropna(subset="conv_id").distinct()
    ranked = SlicedWindow(
        turns, ["conv_id", "side"], ["turn", "role", "text"]
    ).with_columns(place=row_number())
    sides = (
        F.max(F.when(F.col("side") == side, F.struct("role", "text"))).alias(side)
        for side in _SIDES
    )
    return ranked.groupBy("conv_id", "place").agg(*sides)


def _find_divergence_points(aligned: DataFrame, trained_role: str) -> DataFrame:
    """Return each pair's ``status`` and ``prompt_turns``, the length of its longest common prefix."""
    first_difference = F.min(
        F.when(~F.equal_null("chosen", "rejected"), F.col("place"))
    )
    prompt_turns = F.coalesce(first_difference - 1, F.max("place"))
    last_answers = (
        F.max(F.when(F.col(side)["role"] == trained_role, F.col("place")).otherwise(0))
        for side in _SIDES
    )
    status = (
        F.when(F.least(*map(F.count, _SIDES)) == 0, "unpaired")
        .when(first_difference.isNull(), "identical")
        .when(F.least(*last_answers) <= prompt_turns, "no_answer")
        .otherwise("ok")
    )
    return aligned.groupBy("conv_id").agg(
        status.alias("status"), prompt_turns.alias("prompt_turns")
    )


def _collect_turns(side: str, condition: Column) -> Column:
    turn = F.when(
        condition & F.isnotnull(side), F.struct("place", f"{side}.role", f"{side}.text")
    )
    return F.sort_array(F.collect_list(turn))


def _render_sections(
    sections: pa.ListArray, template: ChatTemplate, encoder: Encoder
) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Return the rendered text, token ids and loss mask for each list of turns.

    Each part of a turn is encoded separately, so no token crosses a mask boundary.
    """
    turns = sections.flatten()
    turn_counts = sections.value_lengths().to_numpy()
    roles = turns.field("role")
    texts = turns.field("text")
    rendered = pc.binary_join_element_wise(
        template.start, roles, "\n", texts, f"{template.end}\n", ""
    )

    start_id, end_id = template.marker_ids or (encoder.size, encoder.size + 1)
    newline_ids = encoder.encode(pa.array(["\n"]))[0].as_py()
    headers = encoder.encode(roles, newline_ids)
    bodies = encoder.encode(texts, [end_id])
    prefixes, suffixes = (
        pa.array([ids] * len(turns), bodies.type) for ids in ([start_id], newline_ids)
    )
    parts = [prefixes, headers, bodies, suffixes]
    part_mask = np.zeros((len(turns), len(parts)), np.int8)
    part_mask[:, 2] = pc.equal(roles, template.trained_role).to_numpy(
        zero_copy_only=False
    )
    interleaved = pa.concat_arrays(parts).take(
        np.arange(part_mask.size).reshape(len(parts), len(turns)).T.ravel()
    )
    lengths = interleaved.value_lengths().to_numpy()
    sizes = sum_segments(lengths, turn_counts * len(parts))
    ids = to_list_array(interleaved.values, sizes)
    mask = to_list_array(np.repeat(part_mask.ravel(), lengths), sizes)
    return pc.binary_join(to_list_array(rendered, turn_counts), ""), ids, mask
