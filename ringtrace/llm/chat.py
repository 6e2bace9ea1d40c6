"""Format conversations as training text, with round-trip validation.

The grammar is ``begin (opener body closer)*``, where no body contains a control string. Each turn
is first rendered unescaped and parsed back. If the round trip fails, progressively stronger
escaping is applied until it succeeds. The concatenated conversation is then parsed again and
compared with its source turns. Everything is implemented with the DataFrame API.

Escaping inserts a backslash after the first character of a control string, so a tokenizer won't
match it either: ``</s>`` becomes ``<\\/s>``. Text that already looks escaped gets another backslash.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringtrace.llm.expressions import (
    extract_spans,
    index_range,
    let,
    matches,
    null_to_empty,
    array_cumsum,
)


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format's control strings: ``begin``, and (role, opener, closer) per standard role.

    Any other role is written between the ``other`` markers, percent-encoded on its own line.
    Loss is computed on the text of ``trained_role`` turns.
    """

    begin: str = "<s>"
    roles: tuple[tuple[str, str, str], ...] = (
        ("system", "[SYSTEM]", "[/SYSTEM]"),
        ("user", "[INST]", "[/INST]"),
        ("assistant", "[ANSWER]", "</s>"),
    )
    other: tuple[str, str] = ("[TURN]", "[/TURN]")
    trained_role: str = "assistant"

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "control strings need two characters or more, and no backslash"
            )
        if self.trained_role not in [role for role, _, _ in self.roles]:
            raise ValueError("the trained role needs markers of its own")

    @property
    def controls(self) -> list[str]:
        markers = chain(
            [self.begin], self.other, *(markers for _, *markers in self.roles)
        )
        return sorted(set(markers), key=lambda control: (-len(control), control))

    def pattern(self, suffix_format: str = "{}") -> str:
        """Build a regex for a control string's first character plus its suffix in ``suffix_format``.

        The regex starts with a single character class, so ordinary text is skipped quickly.
        """
        parts = [
            (re.escape(control[0]), re.escape(control[1:])) for control in self.controls
        ]
        alternatives = "|".join(
            f"(?<={first}){suffix_format.format(suffix)}" for first, suffix in parts
        )
        return f"[{''.join(dict(parts))}](?:{alternatives})"

    def escape_points(self, backslashes: str) -> str:
        """Build a regex for a control string's first character before ``backslashes`` and its suffix."""
        return self.pattern(f"(?={backslashes}{{}})")

    def unescape(self, body: Column) -> Column:
        escape_pattern = self.escape_points(r"\\+")
        unescaped = F.regexp_replace(body, rf"({escape_pattern})\\", "$1")
        return F.when(body.contains("\\"), unescaped).otherwise(body)

    def opening(self, role: Column) -> Column:
        role_opener = _literal_map({name: opener for name, opener, _ in self.roles})[
            role
        ]
        return F.coalesce(
            role_opener, F.concat(F.lit(self.other[0]), F.url_encode(role), F.lit("\n"))
        )

    def closing(self, role: Column) -> Column:
        role_closer = _literal_map({name: closer for name, _, closer in self.roles})[
            role
        ]
        return F.coalesce(role_closer, F.lit(self.other[1]))


def parse_conversation(
    formatted: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Parse a formatted conversation into (role, text) turns, or null if it is malformed."""
    control_pattern = template.pattern()
    role_by_opener = _literal_map({opener: role for role, opener, _ in template.roles})
    closer_by_opener = _literal_map(
        dict([template.other, *(markers for _, *markers in template.roles)])
    )

    def parse_turn(opener: Column, body: Column) -> Column:
        encoded_role = F.substring_index(body, "\n", 1)
        is_custom_role = opener == template.other[0]
        text = F.when(
            is_custom_role, F.substr(body, F.length(encoded_role) + 2)
        ).otherwise(body)
        role = F.when(is_custom_role, F.try_url_decode(encoded_role)).otherwise(
            role_by_opener[opener]
        )
        return _turn_struct(role, template.unescape(text))

    def parse_tokens(tokens: Column) -> Column:
        markers, segments = tokens.marks, tokens.gaps

        def is_valid_turn(i: Column) -> Column:
            return closer_by_opener[markers[i]].eqNullSafe(markers[i + 1]) & (
                segments[i + 2] == ""
            )

        opener_indices = F.transform(
            index_range(F.shiftright(F.size(markers), 1)), lambda n: 2 * n + 1
        )
        has_valid_start = (
            (markers[0] == template.begin) & (segments[0] == "") & (segments[1] == "")
        )
        turns = F.transform(
            opener_indices, lambda i: parse_turn(markers[i], segments[i + 1])
        )
        return F.when(
            F.size(markers) % 2 == 1,
            F.when(has_valid_start & F.forall(opener_indices, is_valid_turn), turns),
        )

    def tokenize(text: Column) -> Column:
        markers = matches(text, control_pattern)
        segments = F.split(text, control_pattern)
        return F.struct(markers.alias("marks"), segments.alias("gaps"))

    return let(let(formatted, tokenize), parse_tokens)


def render_turns(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add ``opening``, ``body`` and ``closing`` to each (conv_id, turn, role, text) row.

    A null role or text becomes the empty string. No shuffle is needed, so this also works for
    conversations that are too long for one row.
    """
    role, text, opening, closing = map(F.col, ("role", "text", "opening", "closing"))

    def keep_if_round_trips(body: Column) -> Column:
        rendered = F.concat(F.lit(template.begin), opening, body, closing)
        return F.when(
            parse_conversation(rendered, template) == F.array(_turn_struct(role, text)),
            body,
        )

    def escape(backslashes: str) -> Column:
        return F.regexp_replace(text, template.escape_points(backslashes), r"$0\\")

    candidates = (
        let(body, keep_if_round_trips) for body in (text, escape(""), escape(r"\\*"))
    )
    return (
        turns.select(
            "conv_id",
            "turn",
            *(null_to_empty(name).alias(name) for name in ("role", "text")),
        )
        .withColumns(
            {"opening": template.opening(role), "closing": template.closing(role)}
        )
        .withColumn("body", F.coalesce(*candidates, _raise_ambiguous_template()))
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Aggregate (conv_id, turn, role, text) rows into (conv_id, formatted, loss_mask, n_escaped).

    ``loss_mask`` lists the (start, end) spans of the trained role's texts, in code points, and
    ``n_escaped`` counts the turns that needed escaping. Rows are ordered by ``turn``, nulls last,
    with ties broken by role and text. Duplicate rows are kept as separate turns, a null role or
    text is treated as empty, and rows with a null ``conv_id`` form one conversation. A conversation
    must fit in one row.
    """
    sort_keys = F.col("turn").isNull().alias("unnumbered"), "turn", "role", "text"
    # Only shuffle the body when it differs from the text.
    escaped_body = F.nullif("body", "text").alias("body")
    collected = F.sort_array(
        F.collect_list(F.struct(*sort_keys, "opening", escaped_body, "closing"))
    )
    sorted_turns = F.transform(
        collected, lambda t: t.withField("body", F.coalesce(t.body, t.text))
    )
    source_turns = F.transform("turns", lambda t: _turn_struct(t.role, t.text))
    rendered = F.transform("turns", lambda t: F.concat(t.opening, t.body, t.closing))

    def validate_round_trip(formatted: Column) -> Column:
        return F.when(
            parse_conversation(formatted, template) == source_turns, formatted
        ).otherwise(_raise_ambiguous_template())

    def build_loss_span(turn: Column, end_offset: Column) -> Column:
        end = len(template.begin) + end_offset - F.length(turn.closing)
        span = F.struct((end - F.length(turn.body)).alias("start"), end.alias("end"))
        return F.when(turn.role == template.trained_role, span)

    end_offsets = array_cumsum(F.transform(rendered, lambda text: F.length(text)))
    return (
        render_turns(turns, template)
        .groupBy("conv_id")
        .agg(sorted_turns.alias("turns"))
        .select(
            "conv_id",
            let(
                F.concat_ws("", F.lit(template.begin), rendered), validate_round_trip
            ).alias("formatted"),
            F.array_compact(F.zip_with("turns", end_offsets, build_loss_span)).alias(
                "loss_mask"
            ),
            F.size(F.filter("turns", lambda t: t.body != t.text)).alias("n_escaped"),
        )
    )


def extract_loss_text(
    formatted: Column, loss_mask: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated without a separator."""
    return F.concat_ws(
        "", F.transform(extract_spans(formatted, loss_mask), template.unescape)
    )


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _literal_map(mapping: dict[str, str]) -> Column:
    return F.create_map(*map(F.lit, chain(*mapping.items())))


def _raise_ambiguous_template() -> Column:
    return F.raise_error(
        "the template's control strings overlap, so texts can't be read back"
    )
