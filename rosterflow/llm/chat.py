"""Chat formatting: typed content parts become template text with placeholders.

A message's content is an array of parts (text, image, audio, document). A
visitor turns each part into text: words are escaped, so that nothing a user
wrote can act as a control string, and attachments become placeholders whose
references and expanded token counts are recorded in order. The escape can be
undone, so the template text gives the conversation back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ``units`` measures an attachment: pixels, milliseconds or pages.
PARTS = "array<struct<kind:string,text:string,uri:string,units:bigint>>"
START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"

#: Strings that this and other common chat templates treat as control tokens,
#: with any number of backslashes after the bracket.
CONTROL = r"([<\[])(\\*)(\|[A-Za-z0-9_]+\|>|/?s>|/?[A-Z_]+\])"
ESCAPED = re.compile(r"([<\[])\\(\\*)(\|[A-Za-z0-9_]+\|>|/?s>|/?[A-Z_]+\])")
TURN = re.compile(re.escape(START) + "(.*)" + re.escape(MESSAGE) + "(.*)" + re.escape(END), re.DOTALL)


def escape(text: Column) -> Column:
    """Put one more backslash inside every control string, so that none is left."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return ESCAPED.sub(r"\1\2\3", text)


class PartVisitor:
    """Says, for each kind of part, what text it becomes and how many tokens that text expands to.

    Text parts are tokenized later and count no tokens here. An attachment
    expands to one token per so many units, and to one at least. Override a
    method to change how one kind is shown.
    """

    units_per_token = {"image": 28 * 28, "audio": 40, "document": 1 / 1500}

    def visit_text(self, part: Column) -> tuple[Column, Column]:
        return escape(F.coalesce(part["text"], F.lit(""))), F.lit(0).cast("long")

    def visit_image(self, part: Column) -> tuple[Column, Column]:
        return self.attachment(part, "image")

    def visit_audio(self, part: Column) -> tuple[Column, Column]:
        return self.attachment(part, "audio")

    def visit_document(self, part: Column) -> tuple[Column, Column]:
        return self.attachment(part, "document")

    def attachment(self, part: Column, kind: str) -> tuple[Column, Column]:
        tokens = F.ceil(F.coalesce(part["units"], F.lit(0)) / F.lit(self.units_per_token[kind]))
        return F.lit(f"<|{kind}|>"), F.greatest(F.lit(1), tokens).cast("long")

    def visit(self, part: Column) -> Column:
        """The part's text and tokens; a part of no known kind is taken as text."""
        text, tokens = self.visit_text(part)
        for kind in self.units_per_token:
            shown, expanded = getattr(self, f"visit_{kind}")(part)
            text = F.when(part["kind"] == kind, shown).otherwise(text)
            tokens = F.when(part["kind"] == kind, expanded).otherwise(tokens)
        return F.struct(part["kind"].alias("kind"), part["uri"].alias("uri"), text.alias("shown"), tokens.alias("tokens"))

    def is_text(self, part: Column) -> Column:
        return ~F.coalesce(part["kind"].isin(*self.units_per_token), F.lit(False))

    def visit_all(self, parts: Column) -> Column:
        """Visit all parts, with neighbouring texts as one, since a control string may begin in one and end in the next."""
        def first_of_run(part: Column, i: Column) -> Column:
            return F.when((i == 0) | ~(self.is_text(part) & self.is_text(F.get(parts, i - 1))), i + 1)

        runs = F.filter(F.transform(parts, first_of_run), lambda i: i.isNotNull())

        def joined(start: Column, k: Column) -> Column:
            first = F.get(parts, start - 1)
            some = F.slice(parts, start, F.coalesce(F.get(runs, k + 1), F.size(parts) + 1) - start)
            texts = F.array_join(F.transform(some, lambda p: F.coalesce(p["text"], F.lit(""))), "")
            return F.when(self.is_text(first), text_part(texts)[0]).otherwise(first)

        return F.transform(F.transform(runs, joined), self.visit)


def text_part(text: Column) -> Column:
    """Content that is one text part."""
    nothing = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("kind"), text.cast("string").alias("text"),
                            nothing.cast("string").alias("uri"), nothing.cast("long").alias("units")))


def format_messages(
    messages: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    content: str = "content",
    trained_roles: tuple[str, ...] = ("assistant",),
    visitor: PartVisitor | None = None,
) -> DataFrame:
    """Format each message; a conversation's text is its messages' texts in turn order.

    Returns one row per message: the conversation, the turn, ``formatted``,
    ``loss_start`` and ``loss_end`` (code points of ``formatted`` under the
    loss mask; both 0 where none is), ``attachments`` (kind, uri, tokens and
    their order) and ``attachment_tokens``. Rows stay apart, so that a
    conversation of any length is formatted in parallel.

    Null content, parts and texts count as empty, a null role as an empty
    role. Repeated rows stay repeated, other columns are ignored, and an empty
    table gives no rows.
    """
    visitor = visitor or PartVisitor()
    parts = messages.select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.filter(F.coalesce(F.col(content), F.array().cast(PARTS)), lambda p: p.isNotNull()).alias("given")).withColumn(
        "parts", visitor.visit_all(F.col("given")))
    shown = parts.select(
        "conversation", "turn", "role", F.concat(F.lit(START), escape(F.col("role")), F.lit(MESSAGE)).alias("head"),
        F.array_join(F.transform("parts", lambda p: p["shown"]), "").alias("body"),
        F.filter("parts", lambda p: p["tokens"] > 0).alias("attached"))
    trained, start = F.col("role").isin(*trained_roles), F.char_length("head")
    return shown.select(
        F.col("conversation").alias(conversation), F.col("turn").alias(turn),
        F.concat("head", "body", F.lit(END)).alias("formatted"),
        F.when(trained, start).otherwise(0).cast("long").alias("loss_start"),
        F.when(trained, start + F.char_length("body")).otherwise(0).cast("long").alias("loss_end"),
        F.transform("attached", lambda p, i: F.struct(
            i.alias("position"), p["kind"].alias("kind"), p["uri"].alias("uri"), p["tokens"].alias("tokens"))
        ).alias("attachments"),
        F.aggregate("attached", F.lit(0).cast("long"), lambda total, p: total + p["tokens"]).alias("attachment_tokens"))


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of one formatted message; placeholders stay in the text."""
    role, text = TURN.fullmatch(formatted).groups()
    return unescape(role), unescape(text)


DIGESTS = ("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def conversation_digests(formatted: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Read formatted messages back and fingerprint each conversation.

    Per conversation: the number of turns, SHA-256 of role, newline, text and
    newline of every turn, characters and SHA-256 of the unescaped text under
    the loss mask, and the characters of the formatted text. Two copies of a
    conversation, or a conversation before and after a change of template,
    can so be compared without their texts.

    Turns are taken in turn order, those without a number last, and ties by
    their formatted text. Messages stream through sorted, so a conversation
    of any length needs the memory of one message.
    """
    kind = formatted.schema[conversation].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, turns, loss = None, hashlib.sha256(), hashlib.sha256()
        n_turns = loss_chars = chars = 0
        done = []

        def finished() -> tuple:
            return now, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

        def table() -> pa.RecordBatch:
            columns = zip(*done)
            types = [key_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in batches:
            key_type = batch.schema.field(0).type
            for key, text, start, end in zip(*(column.to_pylist() for column in batch.columns)):
                if n_turns and key != now:
                    done.append(finished())
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                    n_turns = loss_chars = chars = 0
                role, said = read_turn(text)
                masked = unescape(text[start:end])
                turns.update(f"{role}\n{said}\n".encode())
                loss.update(masked.encode())
                now, n_turns, loss_chars, chars = key, n_turns + 1, loss_chars + len(masked), chars + len(text)
            if len(done) >= 10_000:
                yield table()
                done.clear()
        if n_turns:
            done.append(finished())
        if done:
            yield table()

    names = [conversation, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    ordered = formatted.repartition(conversation).sortWithinPartitions(
        F.col(conversation), F.col(turn).asc_nulls_last(), F.col("formatted"))
    return ordered.select(conversation, "formatted", "loss_start", "loss_end").mapInArrow(
        read, f"`{conversation}` {kind}, {DIGESTS}")
