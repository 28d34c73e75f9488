"""Rendering conversations as training text that provably parses back, with built-ins only.

The grammar is ``(START role "\\n" text END "\\n")*``, where no role or text holds a control string.
A turn is rendered as it is, reparsed and compared with its source. If they differ, it is escaped
more and tried again. The whole conversation then takes the same round trip.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    format_string,
    length,
    lit,
    octet_length,
    raise_error,
    replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from reckonry.llm.corpus import text_or_empty

# How much of a turn is escaped: nothing, control strings and the escapes that it already holds,
# or every character with which either could begin.
_ESCAPE_LEVELS = _AS_IT_IS, _CONFLICTS, _ALL_OPENERS = range(3)


@dataclass(frozen=True)
class ChatTemplate:
    """The marks around a turn, and further control strings that no text may hold.

    A control string is escaped by writing its first character as ``&x3c;``, in hexadecimal.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)

    def __post_init__(self):
        if not all(re.match(r"[^\w\s&;]", control) for control in self._controls):
            raise ValueError(
                "a control string must begin with a symbol other than & and ;"
            )

    @property
    def _controls(self) -> tuple[str, ...]:
        return (self.start, self.end, *self.reserved)

    @property
    def _escapes(self) -> dict[str, str]:
        """The characters that can be escaped, in the order of escaping, and how each is written."""
        characters = ["&", "\n", *(control[0] for control in self._controls)]
        return {character: f"&x{ord(character):x};" for character in characters}

    def escape(self, content: Column, level: int, is_role: bool = False) -> Column:
        if level == _AS_IT_IS:
            return content
        conflicts = [*self._escapes.values(), *self._controls, *["\n"] * is_role]
        if level == _ALL_OPENERS:
            conflicts = list(dict.fromkeys(conflict[0] for conflict in conflicts))
        for conflict in conflicts:
            escaped = self._escapes[conflict[0]] + conflict[1:]
            content = replace(content, lit(conflict), lit(escaped))
        return content

    def unescape(self, content: Column) -> Column:
        for character, escaped in reversed(self._escapes.items()):
            content = replace(content, lit(escaped), lit(character))
        return content

    def render(self, role: Column, text: Column, level: int) -> Column:
        """A turn as the three strings that make it up: header, text and closing mark."""
        header = concat(
            lit(self.start), self.escape(role, level, is_role=True), lit("\n")
        )
        return array(header, self.escape(text, level), lit(f"{self.end}\n"))

    def parse(self, formatted: Column) -> Column:
        """The turns (``role``, ``text``) of a text. What breaks the grammar becomes a null turn."""
        chunks = split(formatted, re.escape(self.start))
        return transform(
            F.filter(chunks, lambda chunk, i: (i > 0) | (chunk != "")), self._turn
        )

    def _turn(self, chunk: Column) -> Column:
        def turn(content: Column) -> Column:
            is_whole = content.contains("\n") & (
                chunk == concat(content, lit(f"{self.end}\n"))
            )
            role = substring_index(content, "\n", 1)
            text = substr(content, length(role) + 2)
            fields = self.unescape(role).alias("role"), self.unescape(text).alias(
                "text"
            )
            return when(is_whole, struct(*fields))

        before_controls = chunk
        for control in (self.end, *self.reserved):
            before_controls = substring_index(before_controls, control, 1)
        return _bind_once(before_controls, turn)


def render_turns(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Each turn by itself: ``parts`` (header, text, closing mark) escaped no more than it needs.

    Nothing is shuffled, so this also serves conversations too long to be one value.
    """
    role, text = col("role"), col("text")

    def if_it_parses_back(parts: Column) -> Column:
        recovered = template.parse(array_join(parts, ""))
        return when(recovered == array(struct(role, text)), parts)

    attempts = [
        _bind_once(template.render(role, text, level), if_it_parses_back)
        for level in _ESCAPE_LEVELS
    ]
    return turns.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    ).withColumn("parts", coalesce(*attempts))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Render turns (``conv_id``, ``turn``, ``role``, ``text``) as one ``formatted`` text each.

    ``loss_spans`` is the loss mask: the texts of the ``loss_roles``, by ``start`` and ``length`` in
    code points and by ``byte_start`` and ``byte_length`` in UTF-8. A template under which some
    conversation does not parse back to its source is an error.

    A null role or text is empty. Turns go by number, nulls last, then by role and text; equal
    rows are all rendered. Rows without a conv_id form one conversation. Other columns are
    ignored, and an empty table gives an empty result. Escaping happens before the shuffle, but a
    conversation ends up as one value and must fit one; ``render_turns`` has no such bound.
    """
    order = [col("turn").asc_nulls_last(), "role", "text"]
    conversation = Window.partitionBy("conv_id").orderBy(*order)
    before = conversation.rowsBetween(Window.unboundedPreceding, -1)
    header = col("parts")[0]
    body = col("parts")[1]
    rendered = array_join("parts", "")

    def span(measure: Callable[[Column], Column], unit: str) -> list[Column]:
        start = coalesce(F.sum(measure(rendered)).over(before), lit(0)) + measure(
            header
        )
        return [
            start.alias(f"{unit}start"),
            measure(body).cast("long").alias(f"{unit}length"),
        ]

    mask = struct(*span(length, ""), *span(octet_length, "byte_"))
    placed = render_turns(turns, template).select(
        "conv_id",
        struct(
            row_number().over(conversation).alias("place"),
            struct("role", "text").alias("source"),
            rendered.alias("rendered"),
            when(col("role").isin(*loss_roles), mask).alias("mask"),
        ).alias("turn"),
    )
    whole = placed.groupBy("conv_id").agg(
        sort_array(collect_list("turn")).alias("turns")
    )

    def proven(formatted: Column) -> Column:
        failure = format_string("conversation %s does not parse back", "conv_id")
        is_same = template.parse(formatted) == col("turns.source")
        return when(is_same, formatted).otherwise(raise_error(failure))

    return whole.select(
        "conv_id",
        _bind_once(array_join("turns.rendered", ""), proven).alias("formatted"),
        array_compact("turns.mask").alias("loss_spans"),
    )


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Counts and SHA-256 digests of what can be read back from ``format_conversations`` alone.

    ``turns_sha256`` covers role and text of every turn, each followed by a line break, and
    ``loss_sha256`` covers the unescaped text under the loss mask.
    """

    def masked(data: Column) -> Column:
        def text_of(span: Column) -> Column:
            part = substr(data, span["byte_start"] + 1, span["byte_length"])
            return template.unescape(part.cast("string"))

        return array_join(transform("loss_spans", text_of), "")

    transcript = (
        r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '')"
    )
    return formatted.withColumns(
        {
            "turns": template.parse(col("formatted")),
            "loss": _bind_once(col("formatted").cast("binary"), masked),
        }
    ).selectExpr(
        "conv_id",
        "CAST(size(turns) AS long) AS n_turns",
        f"sha2({transcript}, 256) AS turns_sha256",
        "CAST(length(loss) AS long) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "CAST(length(formatted) AS long) AS formatted_chars",
    )


def _bind_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return transform(array(value), use)[0]
