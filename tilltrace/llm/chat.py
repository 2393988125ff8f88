r"""Formatting conversations as training sequences, with a loss mask and a list of attachments.

    <turn><role>user</role>
    What is this? <image:1></turn>
    <turn><role>assistant</role>
    A lighthouse.</turn>

A visitor flattens the typed parts of each message. Text stays in place, and every other part
leaves a numbered placeholder. Where a text or a role holds something that could be taken for a
control string, a backslash follows its `<`, as in `<\/turn>`, so no message can forge a turn or an
attachment. Other text is untouched. Everything is a built-in expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    format_string,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

from tilltrace.llm.content import (
    ATTACHMENT_KINDS,
    TEXT,
    PartVisitor,
    make_segment,
    text_part,
)
from tilltrace.llm.corpus import let
from tilltrace.operators.skew import number_rows

TURN_START = "<turn><role>"
ROLE_END = "</role>\n"
TURN_END = "</turn>\n"

_PLACEHOLDER_NAME = f"(?:{'|'.join(ATTACHMENT_KINDS)}):"
# A '<' before a backslash, before a control string's name, or before letters that end the text,
# which the next part could complete to such a name.
_ESCAPE_PATTERN = rf"<(?=\\|/?(?:turn|role)>|{_PLACEHOLDER_NAME}|/?[a-z]*\z)"
_OPENING, _CLOSING = "opening", "closing"
_SEQUENCE_KEY = ("conv_id", "sequence")


@dataclass(frozen=True)
class ChatFormat:
    """What is trained on, and how long a sequence gets.

    Attributes:
        trained_roles: the text of these roles lies under the loss mask. Placeholders never do.
        train_turn_end: the mask also covers the end of their turns, which teaches a model to stop.
        max_turns: a longer conversation goes on in further sequences. No turn is left out.
        visitor: what each type of part becomes.
    """

    trained_roles: Sequence[str] = ("assistant",)
    train_turn_end: bool = False
    max_turns: int = 1024
    visitor: PartVisitor = PartVisitor()

    def __post_init__(self) -> None:
        if self.max_turns < 1:
            raise ValueError("a sequence needs room for a turn")


def format_chats(
    messages: DataFrame,
    chat_format: ChatFormat = ChatFormat(),
    parts: Column | None = None,
) -> DataFrame:
    """One row for each `conv_id` and `sequence` (from 0) of messages with a `turn` and a `role`.

    `parts` is each message's array of typed parts (see `content`); by default its `text` alone.

    - `text`, `n_turns`, and `n_tokens` with every placeholder expanded.
    - `loss_spans`: what lies under the loss mask, as `start` and `end` in characters, as
      `start_byte` and `end_byte` in UTF-8, and as `start_token` and `end_token` once expanded.
    - `attachments`: for each placeholder its `number` (from 1), `kind`, `uri` and `turn`, its
      `start` in characters, and the `n_tokens` that it expands to from `start_token` on.

    Token offsets are exact if the text parts bring their counts, each part is encoded on its own,
    and every role and control string is one special token.

    Messages are ordered by turn (null first), then by role and content. Repeated rows are a turn
    each. Null roles, texts and parts are empty ones, and null is a conversation id like any other.
    Long texts stay whole. No other column is read, and no rows give no rows. Ordinary conversations
    are shuffled once; a huge one is numbered in slices and never has to fit in a task.
    """
    parts = array(text_part(col("text"))) if parts is None else parts
    pieces = coalesce(transform(parts, chat_format.visitor.visit), array())
    role = coalesce(col("role").cast("string"), lit(""))
    turns = messages.select(
        "conv_id", "turn", role.alias("role"), pieces.alias("pieces")
    )
    turns = number_rows(
        turns, ["conv_id"], ["turn", "role", "pieces"], "number", stored=True
    )
    turns = turns.withColumn(
        "sequence", expr(f"(number - 1) div {chat_format.max_turns}")
    )
    return _assemble_sequences(_placed(turns, chat_format))


def escape(text: Column) -> Column:
    """The text without any control string, whatever comes before or after it."""
    return regexp_replace(text, _ESCAPE_PATTERN, r"<\\")


def unescape(text: Column) -> Column:
    """The inverse of `escape`, for one text or for several in a row."""
    return replace(text, lit("<\\"), lit("<"))


def parse_turns(text: Column) -> Column:
    """Parse a sequence into each turn's `role` and the `texts` around its placeholders."""

    def parsed(turn: Column) -> Column:
        role = substr(substring_index(turn, ROLE_END, 1), lit(len(TURN_START) + 1))
        texts = split(
            substring_index(turn, ROLE_END, -1), f"<{_PLACEHOLDER_NAME}[0-9]+>"
        )
        return struct(
            unescape(role).alias("role"), transform(texts, unescape).alias("texts")
        )

    return transform(array_remove(split(text, TURN_END), ""), parsed)


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """What each span of the loss mask covers, unescaped."""

    def covered(data: Column, span: Column) -> Column:
        start, end = (span[name].cast("int") for name in ("start_byte", "end_byte"))
        return unescape(substring(data, start + 1, end - start).cast("string"))

    # In bytes, an offset is found without walking the text from its start.
    encoded = text.cast("binary")
    return let(
        encoded, lambda data: transform(loss_spans, lambda span: covered(data, span))
    )


def _placed(turns: DataFrame, chat_format: ChatFormat) -> DataFrame:
    """One row for each piece and each end of a turn, with its text as `shown` and its offsets."""
    opening = concat(lit(TURN_START), escape(col("role")), lit(ROLE_END))
    # Each control string is one token, and so is the role.
    framed = concat(
        array(make_segment(_OPENING, opening, lit(3))),
        "pieces",
        array(make_segment(_CLOSING, lit(TURN_END), lit(1))),
    )
    pieces = turns.select(*_SEQUENCE_KEY, "number", "turn", "role", posexplode(framed))
    pieces = pieces.select("*", "col.*").drop("col")

    so_far = Window.partitionBy(*_SEQUENCE_KEY).orderBy("number", "pos")
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    kind = col("kind")
    is_attached = kind.isin(*ATTACHMENT_KINDS)
    shown = (
        when(is_attached, format_string("<%s:%d>", kind, "attachment"))
        .when(kind == TEXT, escape(col("value")))
        .otherwise(col("value"))
    )
    trained_kinds = [TEXT, _CLOSING] if chat_format.train_turn_end else [TEXT]
    is_trained = col("role").isin(list(chat_format.trained_roles)) & kind.isin(
        trained_kinds
    )
    return (
        pieces.withColumn(
            "attachment", when(is_attached, count_if(is_attached).over(so_far))
        )
        .withColumns({"shown": shown, "uri": when(is_attached, col("value"))})
        .select(
            "*",
            F.sum(length("shown")).over(so_far).alias("end"),
            F.sum(octet_length("shown")).over(so_far).alias("end_byte"),
            F.sum("n_tokens").over(so_far).alias("end_token"),
            is_trained.alias("is_trained"),
        )
    )


def _assemble_sequences(pieces: DataFrame) -> DataFrame:
    def listed(condition: str, *fields: str) -> Column:
        entry = when(expr(condition), struct(*map(expr, fields)))
        return sort_array(collect_list(entry))

    start = "end - length(shown) AS start"
    start_token = "end_token - n_tokens AS start_token"
    in_bytes = "end_byte - octet_length(shown) AS start_byte", "end_byte"
    span = start, "end", *in_bytes, start_token, "end_token"
    attachment = (
        "attachment AS number",
        "kind",
        "uri",
        "turn",
        start,
        start_token,
        "n_tokens",
    )
    return pieces.groupBy(*_SEQUENCE_KEY).agg(
        array_join(listed("true", "number", "pos", "shown")["shown"], "").alias("text"),
        count_if(col("kind") == _OPENING).alias("n_turns"),
        F.sum("n_tokens").alias("n_tokens"),
        listed("is_trained AND shown != ''", *span).alias("loss_spans"),
        listed("attachment IS NOT NULL", *attachment).alias("attachments"),
    )
