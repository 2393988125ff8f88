"""Typed chat message parts, and a visitor that converts them to sequence segments."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    coalesce,
    greatest,
    lit,
    regexp_count,
    struct,
    when,
)

from tilltrace.llm.words import WHITESPACE_WORD_PATTERN

TEXT = "text"
IMAGE = "image"
AUDIO = "audio"
DOCUMENT = "document"
ATTACHMENT_KINDS = (IMAGE, AUDIO, DOCUMENT)

# Schema of a part struct. Fields that do not apply to the part's type are null.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "n_tokens": "int",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}


def _make_part(**values: Column | str | None) -> Column:
    fields = (
        lit(values.get(name)).cast(dtype).alias(name)
        for name, dtype in PART_FIELDS.items()
    )
    return struct(*fields)


def text_part(text: Column, n_tokens: Column | None = None) -> Column:
    """Build a text part. `n_tokens` is the token count of the escaped text, if known."""
    return _make_part(type=TEXT, text=text, n_tokens=n_tokens)


def image_part(uri: Column, width: Column, height: Column) -> Column:
    """Build an image part with its dimensions in pixels."""
    return _make_part(type=IMAGE, uri=uri, width=width, height=height)


def audio_part(uri: Column, seconds: Column) -> Column:
    """Build an audio part with its duration in seconds."""
    return _make_part(type=AUDIO, uri=uri, seconds=seconds)


def document_part(uri: Column, pages: Column) -> Column:
    """Build a document part with its page count."""
    return _make_part(type=DOCUMENT, uri=uri, pages=pages)


def make_segment(kind: str, value: Column, n_tokens: Column) -> Column:
    """Build a segment struct of `kind`, `value` (text or URI) and `n_tokens`."""
    fields = {"kind": lit(kind), "value": value, "n_tokens": n_tokens.cast("long")}
    return struct(*(column.alias(name) for name, column in fields.items()))


@dataclass(frozen=True)
class PartVisitor:
    """Converts each part to a segment. Override a method to match another model's encoders.

    Attributes:
        patch_pixels: side length of the square image patch that one token represents.
        max_image_side: larger images are scaled down to this many pixels on their longer side.
        tokens_per_second: token rate of the audio encoder.
        tokens_per_page: token count of each document page.
        unmeasured_tokens: fallback token count for an attachment whose size is null, non-positive
            or implausibly large.
    """

    patch_pixels: int = 28
    max_image_side: int = 1344
    tokens_per_second: float = 25.0
    tokens_per_page: int = 768
    unmeasured_tokens: int = 256

    def __post_init__(self) -> None:
        if min(self.patch_pixels, self.max_image_side) < 1:
            raise ValueError("patch_pixels and max_image_side must be positive")

    def visit(self, part: Column) -> Column:
        """Dispatch on part type. Unknown types are documents if they have a `uri`, else text."""
        return (
            when(part["type"] == TEXT, self.visit_text(part))
            .when(part["type"] == IMAGE, self.visit_image(part))
            .when(part["type"] == AUDIO, self.visit_audio(part))
            .when(
                (part["type"] == DOCUMENT) | part["uri"].isNotNull(),
                self.visit_document(part),
            )
            .otherwise(self.visit_text(part))
        )

    def visit_text(self, part: Column) -> Column:
        """Keep text inline (null as empty). Use the word count if `n_tokens` is null or negative."""
        text = coalesce(part["text"], lit(""))
        n_tokens = when(part["n_tokens"] >= 0, part["n_tokens"])
        return make_segment(
            TEXT,
            text,
            n_tokens.otherwise(regexp_count(text, lit(WHITESPACE_WORD_PATTERN))),
        )

    def visit_image(self, part: Column) -> Column:
        """Build an image segment with one token per patch of the scaled image."""
        sides = [
            when(part[name] > 0, part[name].cast("double"))
            for name in ("width", "height")
        ]
        longest = greatest(*sides, lit(self.max_image_side))
        patch_cols, patch_rows = (
            ceil(side * self.max_image_side / (longest * self.patch_pixels))
            for side in sides
        )
        return self._attachment(IMAGE, part, patch_cols * patch_rows)

    def visit_audio(self, part: Column) -> Column:
        """Build an audio segment with one token per frame, rounding up."""
        return self._attachment(AUDIO, part, part["seconds"] * self.tokens_per_second)

    def visit_document(self, part: Column) -> Column:
        """Build a document segment with a fixed number of tokens per page."""
        return self._attachment(
            DOCUMENT, part, part["pages"].cast("long") * self.tokens_per_page
        )

    def _attachment(self, kind: str, part: Column, n_tokens: Column) -> Column:
        valid_count = when((n_tokens > 0) & (n_tokens < 1 << 32), ceil(n_tokens))
        return make_segment(
            kind, part["uri"], valid_count.otherwise(self.unmeasured_tokens)
        )
