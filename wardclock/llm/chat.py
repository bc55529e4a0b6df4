"""Render chat logs as training text, dropping conversations that are a prefix of a longer one.

A service that logs the full history on each request stores an n-turn conversation as n snapshots, each a prefix
of the next. A 128-bit rolling hash is computed for every prefix of every conversation, and an anti-join removes
conversations whose full hash matches a proper prefix. Deduplication shuffles only hashes; the texts are shuffled
once, for rendering.

Turns are processed in parts of bounded size, so a very long conversation is never collected in a single task.
Only built-in Spark expressions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    length,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from wardclock.functions.columns import alias_columns
from wardclock.llm.arrays import let, prefix_scan
from wardclock.llm.batches import store, store_with_metrics
from wardclock.operators.lookup import lookup_join
from wardclock.operators.ranking import asc_nulls_last, with_row_numbers

_PART_KEY = ["conv_id", "block"]
_HASH_LANES = ("low", "high")
_TURN_SORT_COLUMNS = ["unnumbered", "number", "role", *_HASH_LANES]


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters around each turn's role and text. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    before_text: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Deduplicate and render the conversations in `turns` (conv_id, turn, role, text). Other columns are ignored.

    Returns conv_id, part, n_turns, n_copies, text and trained_spans. The spans are end-exclusive code point ranges
    covering the trained role's texts and their closing delimiters. Each conversation is one row with `part` 0, unless
    its turn numbers cross a multiple of `turns_per_part` or its turn count exceeds that limit. In that case,
    concatenating the parts in order gives the full text.

    A conversation is dropped if its sequence of roles and texts is a prefix of a longer one, regardless of turn
    numbers. Among `n_copies` identical conversations, the lowest id is kept. Duplicate rows count once. Tied turn
    numbers are ordered by role and then by text hash, and null turn numbers sort last in the part that starts at
    turn 0. Null text is treated as empty, a null role defaults to the template's `missing_role`, and rows with a null
    conv_id are dropped. Texts are not escaped or truncated.
    """
    role = coalesce(col("role").cast("string"), lit(template.missing_role))
    text = coalesce(col("text").cast("string"), lit(""))
    number = col("turn").cast("long")
    digests = {
        lane: xxhash64(lit(lane), length(role), role, text) for lane in _HASH_LANES
    }
    block = zeroifnull(call_function("div", number, lit(turns_per_part)))
    key_cols = alias_columns(
        block=block,
        unnumbered=number.isNull(),
        number=zeroifnull(number),
        role=role,
        **digests,
    )
    keyed_turns = turns.filter("conv_id IS NOT NULL").select(
        "conv_id", *key_cols, text.alias("text")
    )
    by_part = _split_oversized_blocks(keyed_turns, turns_per_part).groupBy(*_PART_KEY)

    def collect_turns(*fields: str) -> DataFrame:
        return by_part.agg(sort_array(collect_set(struct(*fields))).alias("turns"))

    hashed = store(collect_turns(*_TURN_SORT_COLUMNS))
    offsets = store(_places(hashed))
    deduped_parts = lookup_join(
        offsets,
        _find_maximal_conversations(hashed.join(offsets, _PART_KEY)),
        "conv_id",
        "inner",
    )
    return (
        collect_turns(*_TURN_SORT_COLUMNS, "text")
        .join(deduped_parts, _PART_KEY)
        .select(
            "conv_id",
            "part",
            "n_turns",
            "n_copies",
            *_render_turns(col("turns"), template),
        )
    )


def _split_oversized_blocks(turns: DataFrame, limit: int) -> DataFrame:
    """Split blocks oversized by tied or null turn numbers into chunks of at most `limit` distinct turns."""
    sizes = turns.groupBy(*_PART_KEY).count()
    oversized, metrics = store_with_metrics(
        sizes.filter(col("count") > limit).select(*_PART_KEY), blocks=count("*")
    )
    if not metrics["blocks"]:
        return turns
    distinct_turns = (
        lookup_join(turns, oversized, _PART_KEY, "left_semi")
        .select(*_PART_KEY, *_TURN_SORT_COLUMNS)
        .distinct()
    )
    ranked = with_row_numbers(
        distinct_turns, asc_nulls_last(*_TURN_SORT_COLUMNS), position=_PART_KEY
    ).filter(col("position") > limit)
    overflow_turns = store(
        ranked.selectExpr(
            *_PART_KEY, *_TURN_SORT_COLUMNS, f"(position - 1) div {limit} AS run"
        )
    )
    block = struct("block", zeroifnull("run").alias("run"))
    return lookup_join(
        turns, overflow_turns, _PART_KEY + _TURN_SORT_COLUMNS
    ).withColumn("block", block)


def _places(parts: DataFrame) -> DataFrame:
    """Compute each part's index, turn count and turn offset within its conversation."""
    preceding_parts = _preceding_parts_window()
    return parts.select(
        *_PART_KEY, size("turns").cast("long").alias("n_turns")
    ).withColumns(
        {
            "part": count("*").over(preceding_parts),
            "turns_before": zeroifnull(F.sum("n_turns").over(preceding_parts)),
        }
    )


def _find_maximal_conversations(parts: DataFrame) -> DataFrame:
    """Return conv_id and n_copies for each distinct conversation that is not a prefix of a longer one.

    The rolling hash is the XOR of the turn hashes, each salted with its position, so it can be combined across parts.
    """
    turns = parts.select(
        *_PART_KEY, "turns_before", posexplode("turns").alias("index", "turn")
    )
    position = col("turns_before") + col("index")
    turn_hashes = turns.select(
        *_PART_KEY,
        "index",
        *(xxhash64(position, col("turn")[lane]).alias(lane) for lane in _HASH_LANES),
    )
    xor_aggs = [bit_xor(lane).alias(lane) for lane in _HASH_LANES]
    part_hashes = store(turn_hashes.groupBy(*_PART_KEY).agg(*xor_aggs))

    def xor_over(lane: str, window: Window) -> Column:
        return zeroifnull(bit_xor(lane).over(window))

    preceding_hash = struct(
        *(xor_over(lane, _preceding_parts_window()).alias(lane) for lane in _HASH_LANES)
    )
    preceding_turns = (
        Window.partitionBy(*_PART_KEY)
        .orderBy("index")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    proper_prefixes = (
        turn_hashes.join(
            part_hashes.select(*_PART_KEY, preceding_hash.alias("carried")), _PART_KEY
        )
        .select(
            *(
                xor_over(lane, preceding_turns)
                .bitwiseXOR(col("carried")[lane])
                .alias(lane)
                for lane in _HASH_LANES
            )
        )
        .distinct()
    )
    conversations = part_hashes.groupBy("conv_id").agg(*xor_aggs)
    deduped = conversations.groupBy(*_HASH_LANES).agg(
        *alias_columns(conv_id=F.min("conv_id"), n_copies=count("*"))
    )
    return deduped.join(proper_prefixes, list(_HASH_LANES), "left_anti").select(
        "conv_id", "n_copies"
    )


def _preceding_parts_window() -> Window:
    return (
        Window.partitionBy("conv_id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _render_turns(turns: Column, template: ChatTemplate) -> list[Column]:
    def render_body(turn: Column) -> Column:
        return concat(turn["text"], lit(template.after_text))

    def render_turn(turn: Column) -> Column:
        return concat(
            lit(template.before_role),
            turn["role"],
            lit(template.before_text),
            render_body(turn),
        )

    def build_spans(offsets: Column) -> Column:
        def build_span(turn: Column, i: Column) -> Column:
            span = struct(
                *alias_columns(
                    start=offsets[i + 1] - length(render_body(turn)), end=offsets[i + 1]
                )
            )
            return when(turn["role"] == template.trained_role, span)

        return array_compact(transform(turns, build_span))

    offsets = prefix_scan(transform(turns, lambda turn: length(render_turn(turn))))
    return alias_columns(
        text=array_join(transform(turns, render_turn), ""),
        trained_spans=let(offsets, build_spans),
    )
