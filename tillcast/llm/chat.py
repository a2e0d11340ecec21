"""Format conversation turns as chat transcripts with a loss mask, and parse them back.

Uses only native Spark expressions, after a single shuffle of the turns.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    encode,
    flatten,
    floor,
    get,
    isnull,
    lit,
    octet_length,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    zip_with,
)

from tillcast.functions.evaluation import evaluate_once
from tillcast.llm.expressions import let, exclusive_prefix_sums

_ESCAPE = "\\"
_UTF32_BOM = bytes([0, 0, 0xFE, 0xFF])


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings of a transcript.

    A transcript is ``begin`` and then its messages. A message lies between the opening and the
    closing that ``roles`` gives its role, and the turns merged into it are divided by ``more``.
    Any other role is spelt out between the first two of ``other``, and closed by the third.
    """

    begin: str
    roles: Mapping[str, tuple[str, str]]
    other: tuple[str, str, str]
    more: str

    def __post_init__(self) -> None:
        controls = self.controls
        non_leading_chars = "".join(control[1:] for control in controls)
        if len(set(self.openings)) <= len(self.roles) or any(
            len(control) < 2 or _ESCAPE in control or control[0] in non_leading_chars
            for control in controls
        ):
            raise ValueError(
                "Each role needs its own opening. A control string needs two or more characters, "
                "no backslash, and a first character that occurs inside no control string."
            )
        if any(
            longer.startswith(shorter) for shorter, longer in permutations(controls, 2)
        ):
            raise ValueError("No control string may begin with another.")

    @property
    def openings(self) -> list[str]:
        """The control strings with which a message can start."""
        return [opening for opening, *_ in (*self.roles.values(), self.other)]

    @property
    def controls(self) -> list[str]:
        """All control strings."""
        role_controls = (control for pair in self.roles.values() for control in pair)
        return sorted({self.begin, self.more, *self.other, *role_controls})

    def escape(self, text: Column) -> Column:
        """Double each backslash, and put one after the first character of each control string."""
        for control in (_ESCAPE, *self.controls):
            text = replace(text, lit(control), lit(control[0] + _ESCAPE + control[1:]))
        return text

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def opening(self, role: Column) -> Column:
        """Return the opening delimiter for a message from ``role``."""
        fallback = concat(lit(self.other[0]), self.escape(role), lit(self.other[1]))
        role_cases = (
            when(role == name, opening) for name, (opening, _) in self.roles.items()
        )
        return coalesce(*role_cases, fallback)

    def closing(self, role: Column) -> Column:
        """Return the closing delimiter for a message from ``role``."""
        role_cases = (
            when(role == name, closing) for name, (_, closing) in self.roles.items()
        )
        return coalesce(*role_cases, lit(self.other[2]))


INSTRUCT_TEMPLATE = ChatTemplate(
    begin="<s>",
    roles={
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    },
    other=("[ROLE]", "[TEXT]", "[/ROLE]"),
    more="[MORE]",
)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    trained_role: str = "assistant",
    turns_per_part: int | None = None,
) -> DataFrame:
    """Build a transcript per conversation in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are sorted, and consecutive turns with the same role are merged into one message. The
    result has ``conv_id``, ``n_messages``, the transcript as ``text``, and ``loss_spans``: the
    code point offsets of each ``trained_role`` text (zero-based, end exclusive), excluding
    control strings.

    Each transcript is a single value built by one task. If a conversation may be too long for
    that, ``turns_per_part`` splits it by turn number into separate transcripts keyed by ``part``.

    Null texts and roles are treated as empty strings. Null turn numbers sort last, ties are broken
    by role and text, and duplicate rows are kept. Rows with a null ``conv_id`` form one
    conversation. Empty input returns no rows.
    """
    group_keys = [col("conv_id")]
    if turns_per_part is not None:
        if turns_per_part < 1:
            raise ValueError(
                f"A part must hold at least one turn, not {turns_per_part}."
            )
        group_keys.append(floor(col("turn") / turns_per_part).alias("part"))
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    turn = struct(isnull("turn"), "turn", role.alias("role"), text.alias("text"))
    chats = turns.groupBy(*group_keys).agg(
        sort_array(collect_list(turn)).alias("turns")
    )
    group_keys = chats.columns[:-1]

    def to_segments(message: Column) -> Column:
        return _message_segments(message, template, message["role"] == trained_role)

    prefix = array(_make_segment(lit(template.begin)))
    segments = concat(prefix, flatten(transform("messages", to_segments)))
    return (
        chats.select(
            *group_keys,
            evaluate_once(messages=let(col("turns"), _merge_consecutive_turns)),
        )
        .select(
            *group_keys,
            size("messages").alias("n_messages"),
            evaluate_once(pieces=segments),
        )
        .select(
            *group_keys,
            "n_messages",
            array_join("pieces.text", "").alias("text"),
            _loss_spans(col("pieces")).alias("loss_spans"),
        )
    )


def parse_turns(
    transcript: Column, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> Column:
    """Parse a transcript into the ``role`` and original ``text`` of each turn."""

    def parse_role(message: Column) -> Column:
        header = substring_index(message, template.other[1], 1)
        custom_role = template.unescape(substr(header, lit(len(template.other[0]) + 1)))
        roles = template.roles.items()
        role_cases = (
            when(message.startswith(opening), name) for name, (opening, _) in roles
        )
        return coalesce(*role_cases, custom_role)

    def parse_message(message: Column) -> Column:
        def split_turns(role: Column) -> Column:
            prefix_len = F.length(template.opening(role))
            suffix_len = F.length(template.closing(role))
            body = substr(
                message, prefix_len + 1, F.length(message) - prefix_len - suffix_len
            )
            return transform(
                split(body, re.escape(template.more)),
                lambda text: struct(
                    role.alias("role"), template.unescape(text).alias("text")
                ),
            )

        return let(parse_role(message), split_turns)

    parts = split(transcript, f"(?={'|'.join(map(re.escape, template.openings))})")
    return flatten(transform(F.filter(parts, lambda _, i: i > 0), parse_message))


def extract_loss_text(
    transcript: Column, spans: Column, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> Column:
    """Concatenate and unescape the text covered by the loss ``spans``."""

    # UTF-32 is fixed-width, so spans can be indexed directly; UTF-8 would need a scan per span.
    def extract_spans(encoded: Column) -> Column:
        bom_length = octet_length(encode(lit("x"), "UTF-32")) - 4

        def decode_span(span: Column) -> Column:
            start = bom_length + 4 * span["start"] + 1
            length = 4 * (span["end"] - span["start"])
            span_bytes = substr(encoded, start.cast("int"), length.cast("int"))
            return decode(concat(lit(_UTF32_BOM), span_bytes), "UTF-32")

        return array_join(transform(spans, decode_span), "")

    return template.unescape(let(encode(transcript, "UTF-32"), extract_spans))


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into messages with ``role`` and ``texts``."""

    def mark_run_start(turn: Column, i: Column) -> Column:
        return when(~turn["role"].eqNullSafe(get(turns, i - 1)["role"]), i)

    def build_messages(starts: Column) -> Column:
        def build_message(start: Column, i: Column) -> Column:
            end = coalesce(get(starts, i + 1), size(turns))
            texts = F.slice(turns, start + 1, end - start)["text"]
            return struct(turns[start]["role"].alias("role"), texts.alias("texts"))

        return transform(starts, build_message)

    return let(array_compact(transform(turns, mark_run_start)), build_messages)


def _make_segment(text: Column, in_loss: Column | None = None) -> Column:
    in_loss = lit(False) if in_loss is None else in_loss
    return struct(text.alias("text"), in_loss.alias("in_loss"))


def _message_segments(
    message: Column, template: ChatTemplate, in_loss: Column
) -> Column:
    """A message as alternating control strings and escaped texts."""

    def prepend_control(text: Column, i: Column) -> Column:
        control = when(i == 0, template.opening(message["role"])).otherwise(
            template.more
        )
        return array(
            _make_segment(control), _make_segment(template.escape(text), in_loss)
        )

    closing = array(_make_segment(template.closing(message["role"])))
    return concat(flatten(transform(message["texts"], prepend_control)), closing)


def _loss_spans(segments: Column) -> Column:
    def to_span(segment: Column, start: Column) -> Column:
        end = start + F.length(segment["text"])
        return when(segment["in_loss"], struct(start.alias("start"), end.alias("end")))

    starts = exclusive_prefix_sums(
        transform(segments, lambda segment: F.length(segment["text"]))
    )
    return array_compact(zip_with(segments, starts, to_span))
