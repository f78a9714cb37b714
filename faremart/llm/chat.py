"""Chat template formatting for supervised training, using only Spark expressions.

    <s>[SYS]Be brief.[/SYS][INST]Hello.[SEP]Anyone there?[/INST][ANS]Yes.</s>

Consecutive turns with the same role are merged into one block, separated by `[SEP]`. Custom roles
are rendered as `[ROLE]name[TEXT]...[/ROLE]`. Control tokens inside a text are escaped by inserting
a backslash after their first character, even if backslashes are already there. This prevents text
from injecting a turn and lets every turn round-trip losslessly.

A conversation too large for one row is split at turn boundaries into segments that are formatted
by separate tasks. Concatenating the segments reproduces the unsplit output exactly.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faremart.llm.expressions import (
    bind_once,
    extract_span_texts,
    null_to_empty,
    prefix_scan,
    span,
)
from faremart.operators.ordered import (
    with_window_aggregates,
    group_sum,
    max_before,
    sum_before,
)
from faremart.operators.skew import join_many_to_one
from faremart.sources.scratch import materialize, materialize_with_cleanup

SEGMENT_BYTES = 4 << 20
# Fixed size added to each turn, so that empty turns also count toward the segment size.
_TURN_OVERHEAD_BYTES = 64
_TURN_SORT_COLUMNS = ("unnumbered", "turn", "role", "text")

BEGIN, SEPARATOR = "<s>", "[SEP]"
ROLE_START_TOKENS = {"system": "[SYS]", "user": "[INST]", "assistant": "[ANS]"}
ROLE_END_TOKENS = {"system": "[/SYS]", "user": "[/INST]", "assistant": "</s>"}
ROLE_OPENER = "[ROLE]"
ROLE_END = "[TEXT]"
ROLE_CLOSER = "[/ROLE]"


def _regex_alternation(*strings: str) -> str:
    return "(?:" + "|".join(map(re.escape, strings)) + ")"


_BLOCK_START_TOKENS = (*ROLE_START_TOKENS.values(), ROLE_END)
_BLOCK_END_TOKENS = (*ROLE_END_TOKENS.values(), ROLE_CLOSER)
_CONTROL_TOKENS = (
    BEGIN,
    SEPARATOR,
    ROLE_OPENER,
    *_BLOCK_START_TOKENS,
    *_BLOCK_END_TOKENS,
)
_CONTROL_SUFFIX_LOOKAHEAD = (
    rf"(?=\\*+{_regex_alternation(*(token[1:] for token in _CONTROL_TOKENS))})"
)


def escape_control_tokens(text: Column) -> Column:
    """Escape each control token by inserting a backslash after its first character."""
    return F.regexp_replace(text, rf"([<\[]){_CONTROL_SUFFIX_LOOKAHEAD}", r"$1\\")


def unescape(text: Column) -> Column:
    """Reverse `escape_control_tokens` to restore the original text."""
    return F.regexp_replace(text, rf"([<\[])\\{_CONTROL_SUFFIX_LOOKAHEAD}", "$1")


def format_conversations(
    turns: DataFrame, target_role: str = "assistant", segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Return the `formatted` text per `conv_id`, with `loss_spans` over the target role's texts.

    A conversation of up to `segment_bytes` produces one row with a null `segment`. A larger one
    produces a row per `segment`, each at most that size plus one turn. Segment numbers increase
    but may have gaps. `open_role` is the role of any block left open by the previous segment.

    Turns are ordered by `turn`, nulls last, with ties broken by `role` and `text`. A null role or
    text is treated as empty, duplicate rows are kept, and rows with a null `conv_id` form one
    conversation. Other columns are ignored, and empty input produces empty output.
    """
    turns = turns.select(
        "conv_id",
        F.isnull("turn").alias("unnumbered"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    ).selectExpr(
        "*",
        f"{_TURN_OVERHEAD_BYTES}L + octet_length(role) + octet_length(text) AS bytes",
    )
    sizes = turns.groupBy("conv_id").agg(F.sum("bytes").alias("bytes"))
    oversized_ids = materialize(
        sizes.where(F.col("bytes") > segment_bytes).select("conv_id")
    )
    if oversized_ids.isEmpty():
        return _format_grouped_turns(_group_by_conversation(turns), target_role)

    regular, oversized = (
        join_many_to_one(turns, oversized_ids, ["conv_id"], how)
        for how in ("anti", "semi")
    )
    segments = materialize_with_cleanup(
        turns.sparkSession,
        lambda: _format_grouped_turns(
            _group_by_segment(oversized, segment_bytes), target_role
        ),
    )
    return _format_grouped_turns(
        _group_by_conversation(regular), target_role
    ).unionByName(segments)


def _collect_sorted_turns() -> Column:
    return F.sort_array(F.collect_list(F.struct(*_TURN_SORT_COLUMNS))).alias("turns")


def _group_by_conversation(turns: DataFrame) -> DataFrame:
    """Aggregate turns into one row per conversation."""
    return turns.groupBy("conv_id").agg(
        F.lit(None).cast("long").alias("segment"),
        _collect_sorted_turns(),
        F.lit(None).cast("string").alias("open_role"),
        F.lit(True).alias("is_last"),
    )


def _group_by_segment(turns: DataFrame, segment_bytes: int) -> DataFrame:
    """Aggregate turns into one row per conversation segment, bucketed by starting byte offset."""
    turns_with_offsets = with_window_aggregates(
        materialize(turns),
        ["conv_id"],
        _TURN_SORT_COLUMNS,
        earlier=sum_before("bytes"),
        total=group_sum("bytes"),
        previous=max_before(F.struct(*_TURN_SORT_COLUMNS[:-1])),
    )
    offset = F.zeroifnull("earlier")
    return turns_with_offsets.groupBy(
        "conv_id", F.floor(offset / segment_bytes).alias("segment")
    ).agg(
        _collect_sorted_turns(),
        F.min_by("previous.role", offset).alias("open_role"),
        F.bool_or(offset + F.col("bytes") == F.col("total")).alias("is_last"),
    )


def _format_grouped_turns(grouped_turns: DataFrame, target_role: str) -> DataFrame:
    def add_headers(blocks: Column) -> Column:
        def add_header(block: Column, index: Column) -> Column:
            previous_role = F.coalesce(
                F.get(blocks, index - 1)["role"], F.col("open_role")
            )
            return block.withField(
                "head", _transition_tokens(previous_role, block["role"])
            )

        return F.transform(blocks, add_header)

    def render_blocks(blocks: Column) -> Column:
        end_token = F.when(
            F.col("is_last"), _role_end_token(F.element_at(blocks, -1)["role"])
        )
        return bind_once(
            F.transform(blocks, _render_block),
            lambda rendered: F.struct(
                F.concat_ws("", rendered, end_token).alias("formatted"),
                _compute_loss_spans(blocks, rendered, target_role).alias("loss_spans"),
            ),
        )

    output_struct = bind_once(
        bind_once(_merge_adjacent_turns(F.col("turns")), add_headers), render_blocks
    )
    return grouped_turns.select(
        "conv_id", F.inline(F.array(output_struct)), "segment", "open_role"
    )


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into blocks of `role` and escaped `texts`."""
    indices = F.sequence(F.lit(0), F.size(turns))
    block_boundaries = F.filter(
        indices,
        lambda i: ~F.equal_null(F.get(turns, i)["role"], F.get(turns, i - 1)["role"]),
    )

    def build_block(start: Column, end: Column) -> Column:
        texts = F.transform(
            F.sequence(start, end - 1),
            lambda i: escape_control_tokens(turns[i]["text"]),
        )
        return F.struct(turns[start]["role"].alias("role"), texts.alias("texts"))

    return bind_once(
        block_boundaries,
        lambda bounds: F.transform(
            F.slice(bounds, 2, F.size(bounds)),
            lambda end, i: build_block(bounds[i], end),
        ),
    )


def _map_values(value: Column, mapping: dict[str, str]) -> Column:
    return F.coalesce(
        *(F.when(value == key, result) for key, result in mapping.items())
    )


def _role_start_token(role: Column) -> Column:
    custom_header = F.concat(
        F.lit(ROLE_OPENER), escape_control_tokens(role), F.lit(ROLE_END)
    )
    return F.coalesce(_map_values(role, ROLE_START_TOKENS), custom_header)


def _role_end_token(role: Column) -> Column:
    return F.coalesce(_map_values(role, ROLE_END_TOKENS), F.lit(ROLE_CLOSER))


def _transition_tokens(previous_role: Column, role: Column) -> Column:
    """Return the control tokens between a turn of `previous_role`, if any, and one of `role`."""
    return (
        F.when(F.isnull(previous_role), F.concat(F.lit(BEGIN), _role_start_token(role)))
        .when(previous_role == role, SEPARATOR)
        .otherwise(F.concat(_role_end_token(previous_role), _role_start_token(role)))
    )


def _render_block(block: Column) -> Column:
    return F.concat(block["head"], F.array_join(block["texts"], SEPARATOR))


def _compute_loss_spans(blocks: Column, rendered: Column, target_role: str) -> Column:
    def compute_block_spans(block: Column, block_start: Column) -> Column:
        turn_lengths = F.transform(
            block["texts"], lambda text: F.length(text) + len(SEPARATOR)
        )
        turn_starts = prefix_scan(
            F.array_prepend(turn_lengths, block_start + F.length(block["head"]))
        )
        spans = bind_once(
            turn_starts,
            lambda offsets: F.transform(
                block["texts"],
                lambda text, i: span(offsets[i], offsets[i] + F.length(text)),
            ),
        )
        return F.when(block["role"] == target_role, spans)

    block_starts = prefix_scan(F.array_prepend(F.transform(rendered, F.length), 0))
    return F.flatten(
        F.filter(F.zip_with(blocks, block_starts, compute_block_spans), F.isnotnull)
    )


def add_segment_prefix(formatted: Column, open_role: Column) -> Column:
    """Prefix a segment so it can be parsed on its own. Unsplit conversations are unchanged."""
    reopened = F.concat(
        _role_start_token(open_role), F.substr(formatted, F.lit(len(SEPARATOR) + 1))
    )
    body = F.when(formatted.startswith(SEPARATOR), reopened).otherwise(formatted)
    return F.when(F.isnull(open_role), formatted).otherwise(
        F.concat(F.lit(BEGIN), body)
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into `role` and `text` structs, splitting merged turns."""

    def parse_block(block: Column) -> Column:
        def split_turns(header_and_body: Column) -> Column:
            custom_role = unescape(
                F.substr(header_and_body[0], F.lit(len(ROLE_OPENER) + 1))
            )
            builtin_roles = (
                F.when(block.startswith(token), role)
                for role, token in ROLE_START_TOKENS.items()
            )
            role = F.coalesce(*builtin_roles, custom_role).alias("role")
            texts = F.split(header_and_body[1], _regex_alternation(SEPARATOR))
            return F.transform(
                texts, lambda text: F.struct(role, unescape(text).alias("text"))
            )

        return bind_once(
            F.split(block, _regex_alternation(*_BLOCK_START_TOKENS), 2), split_turns
        )

    blocks = F.split(
        F.substr(formatted, F.lit(len(BEGIN) + 1)),
        _regex_alternation(*_BLOCK_END_TOKENS),
    )
    return F.flatten(F.transform(F.array_remove(blocks, ""), parse_block))


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Unescape and concatenate the text covered by the loss mask."""
    return F.array_join(
        F.transform(extract_span_texts(formatted, loss_spans), unescape), ""
    )
