"""Format multimodal conversations for training, using only DataFrame operations.

A turn contains text, image, audio and document parts. A visitor renders them in order: text is escaped, and every other
part is replaced by a placeholder, with a record of its URI and the number of tokens it will expand to. The turns are
then concatenated using a chat template, and the loss spans are recorded. Escaping prevents text from injecting a turn
or a placeholder, and :func:`parse_turns` and :func:`extract_loss_text` recover the originals from the output alone.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelfit.llm.conversations import long_running_totals, split_by_length
from panelfit.llm.text import let, coalesce_empty

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
PARTS_TYPE = "array<struct<{}>>".format(
    ", ".join(f"{name} {data_type}" for name, data_type in PART_FIELDS.items())
)

_ENTITY_PREFIX = "&#"
_PAGE_CHARS = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start``, its role, ``role_end``, its content and ``turn_end``.

    ``reserved`` lists additional strings that the tokenizer treats as special. Within text, the first character of any
    control string is escaped as a numeric entity, e.g. ``</s>`` becomes ``&#60;/s>``; all other text is unchanged.
    """

    turn_start: str = "<s>"
    role_end: str = "<|content|>"
    turn_end: str = "</s>"
    placeholders: Mapping[str, str] = field(
        default_factory=lambda: {
            part_type: f"<|{part_type}|>"
            for part_type in ("image", "audio", "document", "unknown")
        }
    )
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        inner_chars = set("#;0123456789").union(
            *(control[1:] for control in self.controls)
        )
        if not all(self.controls) or inner_chars & set(self._openers):
            raise ValueError(
                "control strings must start with a character that occurs nowhere else in them"
            )

    @property
    def controls(self) -> list[str]:
        return [
            _ENTITY_PREFIX,
            self.turn_start,
            self.role_end,
            self.turn_end,
            *self.placeholders.values(),
            *self.reserved,
        ]

    def escape(self, text: Column) -> Column:
        """Escape control strings, including a partial one at the end of the text that the next part could complete."""
        for opener in self._openers:
            suffixes = [
                control[1:] for control in self.controls if control[0] == opener
            ]
            truncated = sorted(
                {
                    re.escape(suffix[:length]) + r"\z"
                    for suffix in suffixes
                    for length in range(len(suffix))
                }
            )
            lookahead = "|".join([*map(re.escape, suffixes), *truncated])
            text = F.regexp_replace(
                text,
                f"{re.escape(opener)}(?={lookahead})",
                f"{_ENTITY_PREFIX}{ord(opener)};",
            )
        return text

    def unescape(self, text: Column) -> Column:
        for opener in reversed(self._openers):
            text = F.replace(
                text, F.lit(f"{_ENTITY_PREFIX}{ord(opener)};"), F.lit(opener)
            )
        return text

    @property
    def _openers(self) -> list[str]:
        return list(dict.fromkeys(control[:1] for control in self.controls))


@dataclass(frozen=True)
class PartVisitor:
    """Renders each type of content part. Subclass it for an encoder that counts tokens differently.

    A missing or invalid size counts as one tile, second or page. A part of unknown type counts as one token.
    """

    template: ChatTemplate = ChatTemplate()
    tile_pixels: int = 512
    tile_tokens: int = 256
    second_tokens: int = 25
    page_tokens: int = 1024

    def visit(self, part: Column) -> Column:
        """Render a part as a struct with its output text (``piece``) and, for non-text parts, its ``tokens`` count."""
        rendered = F.when(
            F.coalesce(part["type"], F.lit("text")) == "text", self.text(part)
        )
        for part_type, render in (
            ("image", self.image),
            ("audio", self.audio),
            ("document", self.document),
        ):
            rendered = rendered.when(part["type"] == part_type, render(part))
        return rendered.otherwise(self._placeholder("unknown", part, F.lit(1)))

    def text(self, part: Column) -> Column:
        return _rendered_part(
            self.template.escape(F.coalesce(part["text"], F.lit(""))),
            "text",
            F.lit(None),
            F.lit(None),
        )

    def image(self, part: Column) -> Column:
        tiles_x, tiles_y = (
            _count_units(part[dimension] / self.tile_pixels)
            for dimension in ("width", "height")
        )
        return self._placeholder("image", part, tiles_x * tiles_y * self.tile_tokens)

    def audio(self, part: Column) -> Column:
        return self._placeholder(
            "audio", part, _count_units(part["seconds"]) * self.second_tokens
        )

    def document(self, part: Column) -> Column:
        return self._placeholder(
            "document", part, _count_units(part["pages"]) * self.page_tokens
        )

    def _placeholder(self, part_type: str, part: Column, num_tokens: Column) -> Column:
        return _rendered_part(
            F.lit(self.template.placeholders[part_type]),
            part_type,
            part["uri"],
            num_tokens,
        )


def content_part(part_type: str, **values: Column) -> Column:
    """Build a content part struct of the given type. Any :data:`PART_FIELDS` not supplied are null."""
    values["type"] = F.lit(part_type)
    return F.struct(
        *(
            values.get(name, F.lit(None)).cast(data_type).alias(name)
            for name, data_type in PART_FIELDS.items()
        )
    )


def text_parts(text_col: str) -> Column:
    """Build the parts array for a plain-text turn."""
    return F.array(content_part("text", text=coalesce_empty(text_col)))


def format_conversations(
    turns_df: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    segment_turns: int | None = 4096,
) -> DataFrame:
    """Format turns into one row per ``conv_id`` and ``segment``.

    The input columns are ``conv_id``, ``turn``, ``role`` and ``parts`` (:data:`PARTS_TYPE`). In the output,
    ``formatted`` is the rendered text. ``loss_spans`` holds the ``start`` (0-based, in code points) and ``length`` of
    each trained turn's content. ``attachments`` holds the ``type``, ``uri``, ``tokens`` and ``start`` of each
    placeholder, in order, and ``attachment_tokens`` is their total token count.

    Conversations are split every ``segment_turns`` rows so that very long ones are distributed across tasks; ``None``
    disables splitting, and ``is_whole`` flags unsplit conversations. Rows are ordered by turn (nulls last), then by
    role and content, and are not deduplicated. Null roles, parts and texts are treated as empty, rows with a null id
    form one conversation, and other columns are dropped.
    """
    rendered_parts = F.transform(
        F.coalesce("parts", F.array().cast(PARTS_TYPE)),
        lambda part: visitor.visit(part),
    )
    rendered_df = turns_df.select(
        "conv_id", "turn", coalesce_empty("role"), rendered_parts
    ).toDF("conv_id", "turn", "role", "flat")
    short_df, long_df = (
        split_by_length(rendered_df, segment_turns)
        if segment_turns
        else (rendered_df, None)
    )
    formatted_df = _join_turns(
        short_df.withColumn("segment", F.lit(0).cast("long")),
        visitor.template,
        is_whole=True,
    )
    if long_df is None:
        return formatted_df
    long_df = long_df.withColumn("unnumbered", F.isnull("turn"))
    numbered_df = long_running_totals(
        long_df, ["unnumbered", "turn", "role", "flat"], {"place": F.lit(1)}
    )
    segmented_df = numbered_df.withColumn(
        "segment", F.expr(f"(place - 1) div {segment_turns}")
    )
    return formatted_df.union(
        _join_turns(segmented_df, visitor.template, is_whole=False)
    )


def _join_turns(
    turns_df: DataFrame, template: ChatTemplate, is_whole: bool
) -> DataFrame:
    order = [F.col("turn").asc_nulls_last(), "role", "flat"]
    preceding_window = (
        Window.partitionBy("conv_id", "segment")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    header = F.concat(
        F.lit(template.turn_start),
        template.escape(F.col("role")),
        F.lit(template.role_end),
    )
    content = F.array_join("flat.piece", "")
    turn_text = F.concat(header, content, F.lit(template.turn_end))
    turns_df = turns_df.withColumn(
        "start",
        F.coalesce(F.sum(F.length(turn_text)).over(preceding_window), F.lit(0))
        + F.length(header),
    )
    loss_span = F.when(
        F.col("role").isin(*template.trained_roles),
        F.struct("start", F.length(content).alias("length")),
    )
    attachments = _locate_attachments(F.col("flat"), F.col("start"))
    turn_struct = F.struct(
        "start",
        turn_text.alias("written"),
        loss_span.alias("span"),
        attachments.alias("attachments"),
    )

    segments_df = turns_df.groupBy("conv_id", "segment").agg(
        F.sort_array(F.collect_list(turn_struct)).alias("turns")
    )
    attachments = F.flatten("turns.attachments")
    total_tokens = F.aggregate(
        attachments["tokens"], F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    return segments_df.select(
        "conv_id",
        "segment",
        F.lit(is_whole).alias("is_whole"),
        F.array_join("turns.written", "").alias("formatted"),
        F.array_compact("turns.span").alias("loss_spans"),
        attachments.alias("attachments"),
        total_tokens.alias("attachment_tokens"),
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a formatted conversation into the ``role`` and ``text`` of each turn. Placeholders remain in the text."""

    def parse_turn(turn_text: Column) -> Column:
        fields = F.split(
            F.substr(turn_text, F.lit(len(template.turn_start) + 1)),
            re.escape(template.role_end),
            2,
        )
        return F.transform(fields, lambda value: template.unescape(value))

    turns = F.transform(
        F.array_remove(F.split(formatted, re.escape(template.turn_end)), ""), parse_turn
    )
    return F.transform(
        turns, lambda fields: F.struct(fields[0].alias("role"), fields[1].alias("text"))
    )


def extract_loss_text(
    formatted: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator.

    Spark locates a code point by scanning from the start of the string, so the text is split into fixed-size pages and
    each span is extracted from only the pages it overlaps.
    """

    def extract_spans(pages: Column) -> Column:
        def extract_span(span: Column) -> Column:
            start = span["start"].cast("int")
            length = span["length"]
            page_indices = F.sequence(
                *(
                    (offset / _PAGE_CHARS).cast("int")
                    for offset in (start, start + length)
                )
            )
            page_text = F.array_join(
                F.transform(page_indices, lambda i: F.get(pages, i)), ""
            )
            return template.unescape(
                F.substr(page_text, start % _PAGE_CHARS + 1, length)
            )

        return F.array_join(F.transform(spans, extract_span), "")

    return let(
        F.regexp_extract_all(formatted, F.lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0),
        extract_spans,
    )


def _rendered_part(
    text: Column, part_type: str, uri: Column, num_tokens: Column
) -> Column:
    fields = {
        "piece": text,
        "type": F.lit(part_type),
        "uri": uri.cast("string"),
        "tokens": num_tokens.cast("long"),
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _count_units(amount: Column) -> Column:
    return F.when(amount.between(1, 2**31), F.ceil(amount)).otherwise(1)


def _locate_attachments(rendered_parts: Column, start: Column) -> Column:
    """Return a turn's attachments, each with the start offset of its placeholder."""

    def accumulate(acc: Column, part: Column) -> Column:
        record = F.struct(
            *(part[name].alias(name) for name in ("type", "uri", "tokens")),
            acc["at"].alias("start"),
        )
        attachments = F.when(part["type"] == "text", acc["found"]).otherwise(
            F.array_append(acc["found"], record)
        )
        return F.struct(
            (acc["at"] + F.length(part["piece"])).alias("at"),
            attachments.alias("found"),
        )

    empty_array = F.array().cast(
        "array<struct<type string, uri string, tokens long, start long>>"
    )
    return F.aggregate(
        rendered_parts,
        F.struct(start.alias("at"), empty_array.alias("found")),
        accumulate,
    )["found"]
