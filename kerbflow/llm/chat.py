"""Format conversations as training examples with per-turn spans and a loss mask.

The template is treated as a black box. It is rendered on successively longer prefixes of a conversation, and
the difference between consecutive outputs is the new turn. Two more renders with probe texts locate the text
within that turn. Some templates rewrite earlier turns, for example to strip old reasoning. In that case the
earlier turns are emitted as they were before the rewrite, so each turn is trained on in its original form.
"""

import hashlib
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kerbflow.llm import batches
from kerbflow.llm.chat_templates import (
    Template,
    Turn,
    parse_instructions,
    render_instructions,
    unescape,
)
from kerbflow.operators.lookups import lookup_join
from kerbflow.sizing import shuffle_partitions
from kerbflow.storage.scratch import materialize

# Rendering every prefix takes quadratic time, so conversations with more turns are split across tasks.
TURNS_PER_TASK = 1000

_SPAN_TYPE = pa.struct(
    {"role": pa.string(), "loss": pa.bool_()}
    | dict.fromkeys(["start", "text_start", "text_end", "end"], pa.int64())
)
_EXAMPLE_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "example": pa.int64(),
        "text": pa.string(),
        "turns": pa.list_(_SPAN_TYPE),
        "rewritten": pa.bool_(),
        "whole": pa.bool_(),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_EXAMPLE_OR_DIGEST_SCHEMA = _EXAMPLE_SCHEMA.append(
    pa.field("digests", pa.struct(_DIGEST_SCHEMA))
)
_PARTIAL_EXAMPLE_SCHEMA = _EXAMPLE_SCHEMA.append(pa.field("part", pa.int64()))
_ROWS_PER_BATCH = 500

_RenderFn = Callable[..., Iterator[dict]]


def format_conversations(
    turns: DataFrame,
    template: Template = render_instructions,
    loss_roles: Collection[str] = ("assistant",),
    turns_per_task: int = TURNS_PER_TASK,
) -> DataFrame:
    """Build training examples from rows of `conv_id`, `turn`, `role` and `text`; other columns are ignored.

    Each example has the rendered `text` and a `turns` array with each turn's `role`, `start` and `end` offsets,
    text offsets, and a `loss` flag for whether its text counts towards the loss. Offsets are in code points.
    Every input row, including duplicates, is a turn of exactly one example. Null roles and texts become empty
    strings, and null ids form one conversation. Turns are ordered by number (nulls last), then role and text.

    A conversation of any length produces one example unless the template rewrites earlier turns. At a rewrite,
    the current example ends and is flagged `rewritten`, and the next `example` starts. An example is flagged
    `whole` if it is the only one for its conversation. The template always renders from the first turn, so each
    conversation must fit in a task's memory. `turns_per_task` only controls parallelism, not the result.
    """
    rows = turns.select(
        F.col("conv_id").cast("long"),
        "turn",
        *(
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in Turn._fields
        ),
    )
    render = partial(render_with_spans, template=template, loss_roles=loss_roles)
    # Wrap the id in a struct to make the join null-safe.
    keyed = rows.withColumn("key", F.struct("conv_id"))
    hot_keys = rows.groupBy("conv_id").count().where(F.col("count") > turns_per_task)
    hot_keys = materialize(
        hot_keys.select(F.struct("conv_id").alias("key"), "count"), "long-conversations"
    )
    if hot_keys.isEmpty():
        return _format_single_pass(rows, render)
    short_examples = _format_single_pass(
        lookup_join(keyed, hot_keys, ["key"], "left_anti").drop("key"), render
    )
    return short_examples.unionByName(
        _format_in_parts(
            lookup_join(keyed, hot_keys, ["key"], "inner"), render, turns_per_task
        )
    )


def audit_examples(examples: DataFrame) -> DataFrame:
    """Parse examples rendered with the default template and compute digests to verify the round trip.

    Returns per `conv_id`: `n_turns` and `turns_sha256`, over the role, line feed, text and line feed of each
    parsed turn; `loss_chars` and `loss_sha256`, over the unescaped text selected by the loss mask; and
    `formatted_chars`. `whole` examples are hashed before the shuffle, so only the other examples' texts are
    shuffled. Partial SHA-256 digests can't be merged, so each such conversation streams through one task.
    """
    prehashed = examples.select(*_EXAMPLE_SCHEMA.names).mapInArrow(
        _digest_whole_conversations, from_arrow_schema(_EXAMPLE_OR_DIGEST_SCHEMA)
    )
    ordered = prehashed.repartition("conv_id").sortWithinPartitions(
        "conv_id", "example"
    )
    return ordered.mapInArrow(_audit_partition, from_arrow_schema(_DIGEST_SCHEMA))


def render_with_spans(
    turns: Sequence[Turn],
    template: Template,
    loss_roles: Collection[str],
    context: int = 0,
) -> Iterator[dict]:
    """Yield the examples for one conversation. The first `context` turns are rendered but get no spans."""
    previous = template(turns[:context]) if context else ""
    spans = []
    for n_turns, turn in enumerate(turns[context:], context + 1):
        current = template(turns[:n_turns])
        start = _common_prefix_length(previous, current, len(previous))
        if spans and start < spans[-1]["text_end"]:
            yield {"text": previous, "turns": spans, "rewritten": True}
            spans = []
        elif spans:
            # Trim the previous span, since the template may add a closing marker to the final turn only.
            spans[-1]["end"] = start

        probe_a, probe_b = (
            template([*turns[: n_turns - 1], turn._replace(text=probe)])
            for probe in "ab"
        )
        text_start = min(_common_prefix_length(probe_a, probe_b, start), len(current))
        text_end = max(
            len(current)
            - len(
                commonprefix([probe_a[text_start:][::-1], probe_b[text_start:][::-1]])
            ),
            text_start,
        )
        offsets = {
            "start": min(start, text_start),
            "text_start": text_start,
            "text_end": text_end,
            "end": len(current),
        }
        spans.append({"role": turn.role, "loss": turn.role in loss_roles} | offsets)
        previous = current
    yield {"text": previous, "turns": spans, "rewritten": False}


def _common_prefix_length(left: str, right: str, length_hint: int) -> int:
    """Return the common prefix length. As a fast path, the first `length_hint` characters are compared at once."""
    matched = length_hint if left[:length_hint] == right[:length_hint] else 0
    return matched + len(commonprefix([left[matched:], right[matched:]]))


def _format_single_pass(rows: DataFrame, render: _RenderFn) -> DataFrame:
    def format_partition(partition: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for conv_id, turns in groupby(_iter_records(partition), itemgetter("conv_id")):
            yield from _number_examples(
                conv_id, render([Turn(row["role"], row["text"]) for row in turns])
            )

    ordered = rows.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("turn"), *Turn._fields
    )
    return ordered.mapInArrow(
        lambda partition: _to_record_batches(
            format_partition(partition), _EXAMPLE_SCHEMA
        ),
        from_arrow_schema(_EXAMPLE_SCHEMA),
    )


def _format_in_parts(
    rows: DataFrame, render: _RenderFn, turns_per_task: int
) -> DataFrame:
    """Format long conversations across several tasks. Each row needs its conversation's turn `count`.

    Each part computes the spans of its own turns, with all earlier turns as context. Parts overlap by one turn,
    so outputs are also compared across part boundaries and the result matches `_format_single_pass`.
    """

    def format_parts(partition: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for (conv_id, part), records in groupby(
            _iter_records(partition), itemgetter("conv_id", "part")
        ):
            turns = [Turn(row["role"], row["text"]) for row in records]
            for index, example in enumerate(
                render(turns, context=max(part * turns_per_task - 1, 0))
            ):
                yield example | {"conv_id": conv_id, "part": part, "example": index}

    def merge_parts(partition: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for conv_id, partial_examples in groupby(
            _iter_records(partition), itemgetter("conv_id")
        ):
            yield from _number_examples(
                conv_id, _merge_partial_examples(partial_examples)
            )

    rank = F.row_number().over(
        Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), *Turn._fields)
    )
    first_part, last_part = (
        F.floor((F.col(name) - 1) / turns_per_task) for name in ("rank", "count")
    )
    return (
        rows.withColumn("rank", rank)
        .select(
            "conv_id",
            F.explode(F.sequence(first_part, last_part)).alias("part"),
            "rank",
            *Turn._fields,
        )
        .repartition(shuffle_partitions(rows.sparkSession), "conv_id", "part")
        .sortWithinPartitions("conv_id", "part", "rank")
        .mapInArrow(
            lambda partition: _to_record_batches(
                format_parts(partition), _PARTIAL_EXAMPLE_SCHEMA
            ),
            from_arrow_schema(_PARTIAL_EXAMPLE_SCHEMA),
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part", "example")
        .mapInArrow(
            lambda partition: _to_record_batches(
                merge_parts(partition), _EXAMPLE_SCHEMA
            ),
            from_arrow_schema(_EXAMPLE_SCHEMA),
        )
    )


def _merge_partial_examples(partial_examples: Iterable[dict]) -> Iterator[dict]:
    """Merge examples across parts. One that isn't `rewritten` continues in the next part, from its last turn."""
    spans = []
    for example in partial_examples:
        spans[-1:] = example["turns"]
        if example["rewritten"]:
            yield example | {"turns": spans}
            spans = []
    yield example | {"turns": spans}


def _number_examples(conv_id: int | None, examples: Iterator[dict]) -> Iterator[dict]:
    for index, example in enumerate(examples):
        yield example | {
            "conv_id": conv_id,
            "example": index,
            "whole": index == 0 and not example["rewritten"],
        }


def _digest_whole_conversations(
    rows: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def to_digest_record(example: dict) -> dict:
        return {
            "conv_id": example["conv_id"],
            "text": "",
            "digests": _compute_digests(example["conv_id"], [example]),
        }

    return _to_record_batches(
        (to_digest_record(row) if row["whole"] else row for row in _iter_records(rows)),
        _EXAMPLE_OR_DIGEST_SCHEMA,
    )


def _audit_partition(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def get_digests(examples: Iterator[dict]) -> dict:
        first = next(examples)
        return first["digests"] or _compute_digests(
            first["conv_id"], chain([first], examples)
        )

    conversations = groupby(_iter_records(rows), itemgetter("conv_id"))
    return _to_record_batches(
        (get_digests(examples) for _, examples in conversations), _DIGEST_SCHEMA
    )


def _compute_digests(conv_id: int | None, examples: Iterable[dict]) -> dict:
    totals = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars"], 0)
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    for example in examples:
        text, turns = example["text"], parse_instructions(example["text"])
        loss_text = "".join(
            unescape(text[span["text_start"] : span["text_end"]])
            for span in example["turns"]
            if span["loss"]
        )
        turns_hash.update(
            "".join(f"{turn.role}\n{turn.text}\n" for turn in turns).encode()
        )
        loss_hash.update(loss_text.encode())
        totals["n_turns"] += len(turns)
        totals["loss_chars"] += len(loss_text)
        totals["formatted_chars"] += len(text)
    return totals | {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _iter_records(rows: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        record for batch in batches.slice_batches(rows) for record in batch.to_pylist()
    )


def _to_record_batches(
    records: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Batch records, capping text size as well as row count because an example can hold a whole conversation."""
    buffer, text_size = [], 0
    for record in records:
        buffer.append(record)
        text_size += len(record.get("text", ""))
        if len(buffer) == _ROWS_PER_BATCH or text_size >= batches.SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, text_size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
