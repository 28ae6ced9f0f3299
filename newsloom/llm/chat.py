"""Conversations as training text: a state machine over roles, driven by a declarative template.

The machine's state is the role that spoke last. Each turn is one transition, which the template
allows or not, and which emits the turn's segments with their loss flags. Only built-in expressions
are used.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    floor,
    lag,
    length,
    lit,
    max_by,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    url_decode,
    url_encode,
    when,
    zip_with,
)

from newsloom.llm.spans import cut, let, scan

START = "(start)"
# The roles that may speak in each state, and the states in which a conversation is complete.
TURN_ORDER = {
    START: ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "tool": ("tool", "assistant"),
}
FINAL_STATES = ("assistant",)
# A long conversation is spread over tasks in runs of this many turn numbers.
TURNS_PER_BLOCK = 1024


@dataclass(frozen=True)
class TurnFormat:
    """The markers around a role's text, and whether the text and its end marker carry loss."""

    opening: str
    closing: str
    loss: bool = False
    closing_loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """How conversations are written.

    ``controls`` are the strings that only markers may hold, and every marker begins with one.
    ``other`` writes any role that ``roles`` lacks, whose name replaces ``{role}`` in its opening.
    """

    prefix: str
    roles: Mapping[str, TurnFormat]
    other: TurnFormat
    controls: tuple[str, ...]
    order: Mapping[str, tuple[str, ...]] = field(default_factory=lambda: TURN_ORDER)
    final: tuple[str, ...] = FINAL_STATES

    def __post_init__(self) -> None:
        formats = [*self.roles.values(), self.other]
        if not all(
            m.startswith(self.controls) for f in formats for m in (f.opening, f.closing)
        ):
            raise ValueError("every marker must begin with a control string")
        openings = [turn.opening for turn in formats]
        if sum(a.startswith(b) for a in openings for b in openings) > len(openings):
            raise ValueError("no opening may begin with another")
        if not re.fullmatch(r"(?s).+\{role\}[^\w%*+.-].*", self.other.opening):
            raise ValueError(
                "the opening for other roles needs {role}, followed by a delimiter"
            )
        for control in self.controls:
            tails = [control[start:] for start in range(1, len(control))]
            overlap = any(
                c.startswith(t) or t.startswith(c) for c in self.controls for t in tails
            )
            if overlap or not tails or "\\" in control:
                raise ValueError(f"the control string {control!r} cannot be escaped")


INSTRUCTION_TEMPLATE = ChatTemplate(
    prefix="<s>",
    roles={
        "system": TurnFormat("<<SYS>>\n", "<</SYS>>\n"),
        "user": TurnFormat("[INST] ", "[/INST]\n"),
        "assistant": TurnFormat("[REPLY] ", "</s>\n", loss=True),
        "tool": TurnFormat("[TOOL] ", "[/TOOL]\n"),
    },
    other=TurnFormat("[ROLE]{role}\n", "[/ROLE]\n"),
    controls=tuple(
        "<s> </s> <<SYS>> <</SYS>> [INST] [/INST] [REPLY] [TOOL] [/TOOL] [ROLE] [/ROLE]".split()
    ),
)
CHATML_TEMPLATE = ChatTemplate(
    prefix="",
    roles={
        "assistant": TurnFormat("<|im_start|>assistant\n", "<|im_end|>\n", True, True)
    },
    other=TurnFormat("<|im_start|>{role}\n", "<|im_end|>\n"),
    controls=("<|im_start|>", "<|im_end|>"),
)


def escape(text: Column, template: ChatTemplate) -> Column:
    """Put a backslash after each backslash, and after the first character of a control string."""
    starts = (f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in template.controls)
    return regexp_replace(text, "|".join([r"\\", *starts]), r"$0\\")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def _render_segments(role: Column, text: Column, template: ChatTemplate) -> Column:
    """The segments of one transition."""

    def segments(turn: TurnFormat, opening: Column) -> Column:
        parts = (
            (opening, False),
            (text, turn.loss),
            (lit(turn.closing), turn.closing_loss),
        )
        return array(
            *(struct(t.alias("text"), lit(loss).alias("loss")) for t, loss in parts)
        )

    known = (
        when(role == r, segments(t, lit(t.opening))) for r, t in template.roles.items()
    )
    opening = replace(lit(template.other.opening), lit("{role}"), url_encode(role))
    return coalesce(*known, segments(template.other, opening))


def _with_states(turns: DataFrame) -> DataFrame:
    """Add each turn's ``position`` from 0, and the ``state`` it starts in, null for the first.

    Blocks of turns are ordered apart, and then joined through one summary row each.
    """
    order = struct(col("turn").isNull(), "turn", "role")
    block = coalesce(floor(col("turn") / TURNS_PER_BLOCK), lit(2**62))
    # Arrays compare equal even if they hold a null, so the null conversation joins like any other.
    blocks = turns.withColumns({"key": array("conv_id"), "block": block})
    across = Window.partitionBy("key").orderBy("block")
    seams = (
        blocks.groupBy("key", "block")
        .agg(count("*").alias("size"), F.max(order).role.alias("last_role"))
        .select(
            "key",
            "block",
            (F.sum("size").over(across) - col("size")).alias("offset"),
            lag("last_role").over(across).alias("entry_state"),
        )
    )
    within = Window.partitionBy("key", "block").orderBy(order, "text")
    return blocks.join(seams, ["key", "block"]).select(
        *turns.columns,
        (col("offset") + row_number().over(within) - 1).alias("position"),
        coalesce(lag("role").over(within), "entry_state").alias("state"),
    )


def format_turns(
    turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Run the machine over rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each row gives one of ``conv_id``, ``position``, ``role``, whether it is ``allowed`` there,
    and its ``segments`` of ``text`` and ``loss``. A turn that is not allowed is still written.

    Turns go by number, null last, and ties by role and text; repeated rows are repeated turns. A
    null role or text is empty, the null id is a conversation, and other columns are not read.
    Texts are written whole however long they are, and an empty table gives no rows.
    """
    filled = turns.select("conv_id", "turn", "role", "text").fillna(
        "", ["role", "text"]
    )
    role, state = col("role"), col("state")
    allowed = lit(False)
    for source, roles in template.order.items():
        allowed |= state.eqNullSafe(None if source == START else source) & role.isin(
            *roles
        )
    segments = let(
        escape(col("text"), template),
        lambda text: _render_segments(role, text, template),
    )
    prefix = array(struct(lit(template.prefix).alias("text"), lit(False).alias("loss")))
    lead = F.filter(prefix, lambda segment: state.isNull() & (segment.text != ""))
    return _with_states(filled).select(
        "conv_id",
        "position",
        "role",
        allowed.alias("allowed"),
        concat(lead, segments).alias("segments"),
    )


def _loss_spans(segments: Column) -> Column:
    ends = scan(transform(segments, lambda s: length(s.text)), lambda a, b: a + b)
    spans = zip_with(
        segments,
        ends,
        lambda s, end: when(
            s.loss, struct((end - length(s.text)).alias("start"), end.alias("end"))
        ),
    )
    return F.filter(spans, lambda span: span.isNotNull())


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    turns_per_row: int = 4096,
) -> DataFrame:
    """The output of ``format_turns`` as training rows, one per ``conv_id`` and ``part``.

    A conversation is a single part 0 unless it has more than ``turns_per_row`` turns; then its
    parts, in order, add up to the whole. A row has the ``segments``, their joined ``text``, the
    ``loss_spans`` within that text, ``n_turns``, the position of its ``first_error``, whether it is
    ``valid`` for having none, and whether it is ``complete`` for ending in a final state.
    """
    parts = (
        format_turns(turns, template)
        .groupBy("conv_id", expr(f"position div {turns_per_row}").alias("part"))
        .agg(
            sort_array(collect_list(struct("position", "segments"))).alias("turns"),
            F.min(when(~col("allowed"), col("position"))).alias("first_error"),
            max_by("role", "position").isin(*template.final).alias("complete"),
        )
        .withColumn("segments", flatten("turns.segments"))
    )
    return parts.select(
        "conv_id",
        "part",
        "segments",
        array_join("segments.text", "").alias("text"),
        _loss_spans(col("segments")).alias("loss_spans"),
        size("turns").cast("long").alias("n_turns"),
        "first_error",
        col("first_error").isNull().alias("valid"),
        "complete",
    )


def parse_turns(text: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> Column:
    """The ``role`` and the original ``text`` of each turn in formatted text."""
    formats = {**template.roles, None: template.other}

    def pattern(role: str | None) -> str:
        before, _, after = formats[role].opening.partition("{role}")
        name = r"([\w%*+.-]*+)" if role is None else "()"
        return f"{re.escape(before)}{name}{re.escape(after)}(.*?){re.escape(formats[role].closing)}"

    def read_as(turn: Column, role: str | None) -> Column:
        whole = rf"(?s)\A{pattern(role)}"
        name = url_decode(regexp_extract(turn, whole, 1)) if role is None else lit(role)
        body = unescape(regexp_extract(turn, whole, 2))
        return when(turn.rlike(whole), struct(name.alias("role"), body.alias("text")))

    found = regexp_extract_all(text, lit("(?s)" + "|".join(map(pattern, formats))), 0)
    return transform(
        found, lambda turn: coalesce(*(read_as(turn, role) for role in formats))
    )


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """All that lies under the loss mask of formatted text, unescaped, with nothing between."""
    return array_join(transform(cut(text, loss_spans), unescape), "")
