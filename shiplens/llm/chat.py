"""Chat formatting: conversations become training text with a loss flag for each segment.

A template declares, for each role, the label that opens its turns, the roles it may follow and
whether its text is trained on.  The roles form a finite-state machine whose state is the role of
the turn just read.  Everything is a built-in SQL expression.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "start"


@dataclass(frozen=True)
class Role:
    label: str
    follows: tuple[str, ...]
    train: bool = False
    last: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written: ``opening + label + closing + text + turn_end``, one turn per line.

    Roles that the template does not declare keep their own name, after ``other``, as the label.
    """

    roles: dict[str, Role] = field(default_factory=lambda: {
        "system": Role("System", (START,)),
        "user": Role("User", (START, "system", "assistant")),
        "assistant": Role("Assistant", ("user",), train=True, last=True),
    })
    opening: str = "### "
    closing: str = ": "
    turn_end: str = "</turn>"
    other: str = "="

    def __post_init__(self):
        for s in self.controls:
            if "\\" in s or any(s[:k] == s[-k:] for k in range(1, len(s))):
                raise ValueError(f"control string {s!r} has a backslash or ends as it begins")
        if any(r.label.startswith(self.other) or self.closing in r.label for r in self.roles.values()):
            raise ValueError("a label can't begin like an undeclared role or hold the closing string")

    @property
    def controls(self) -> list[str]:
        headers = [self.opening + r.label + self.closing for r in self.roles.values()]
        return [self.turn_end, self.opening + self.other, *headers]

    def _codes(self) -> list[tuple[str, str]]:
        """Each control string and the escape written for it; the backslash itself comes first."""
        return [("\\", "\\0"), *((s, f"\\{i:x}.") for i, s in enumerate(self.controls, 1))]

    def escape(self, text: Column) -> Column:
        """``text`` without control strings; every backslash left in it begins an escape."""
        return reduce(lambda t, c: F.replace(t, F.lit(c[0]), F.lit(c[1])), self._codes(), text)

    def unescape(self, text: Column) -> Column:
        return reduce(lambda t, c: F.replace(t, F.lit(c[1]), F.lit(c[0])), reversed(self._codes()), text)

    def label(self, role: Column) -> Column:
        own = F.replace(self.escape(role), F.lit(self.closing), F.lit("\\x."))
        return reduce(lambda e, r: F.when(role == r[0], r[1].label).otherwise(e), self.roles.items(),
                      F.concat(F.lit(self.other), own))

    def role(self, label: Column) -> Column:
        own = self.unescape(F.replace(F.substr(label, F.lit(len(self.other) + 1)), F.lit("\\x."), F.lit(self.closing)))
        return reduce(lambda e, r: F.when(label == r[1].label, r[0]).otherwise(e), self.roles.items(), own)


def _joined(parts: Column) -> Column:
    return F.array_join(parts, "")


def format_chats(df: DataFrame, template: ChatTemplate = ChatTemplate(), conversation: str = "conv_id",
                 turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its id, ``segments`` and ``first_bad_turn``.

    ``segments`` is an array of (text, train); joined, the texts are the formatted conversation, and
    text is trained on where ``train`` is true.  ``first_bad_turn`` is the 0-based position of the
    first turn whose role may not follow the one before it (the number of turns if the conversation
    stops at a role that may not be last); it is null for a valid order.  No conversation is dropped.

    Turns are ordered by ``turn`` (nulls first), ties by role and text; repeated rows are repeated
    turns.  A null role or text counts as empty.  Rows with a null id form one conversation.  An
    empty table gives no rows; other columns are ignored.  A conversation becomes one value, so it
    must fit in a row (2 GB), which its digest and a training sample need anyway.
    """
    t = template
    row = F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                   F.coalesce(text, F.lit("")).alias("text"))
    turns = df.groupBy(F.col(conversation)).agg(F.sort_array(F.collect_list(row)).alias("turns"))

    def state(i: Column) -> Column:
        return F.when(i == 0, START).otherwise(F.get("turns", i - 1)["role"])

    def allowed(x: Column, i: Column) -> Column:
        return reduce(lambda e, r: F.when(x["role"] == r[0], state(i).isin(*r[1].follows)).otherwise(e),
                      t.roles.items(), F.lit(False))

    def segments(x: Column, i: Column) -> Column:
        header = F.concat(F.when(i > 0, "\n").otherwise(""), F.lit(t.opening), t.label(x["role"]), F.lit(t.closing))
        train = x["role"].isin(*[r for r, how in t.roles.items() if how.train])
        return F.array(
            F.struct(header.alias("text"), F.lit(False).alias("train")),
            F.struct(t.escape(x["text"]).alias("text"), train.alias("train")),
            F.struct(F.lit(t.turn_end).alias("text"), F.lit(False).alias("train")),
        )

    ends = F.element_at("turns", -1)["role"].isin(*[r for r, how in t.roles.items() if how.last])
    wrong = F.array_position(F.transform("turns", allowed), False)
    return turns.select(
        conversation,
        F.flatten(F.transform("turns", segments)).alias("segments"),
        F.when(wrong > 0, wrong - 1).when(~ends, F.size("turns").cast("long")).alias("first_bad_turn"),
    )


def read_chats(formatted: DataFrame, template: ChatTemplate = ChatTemplate(), segments: str = "segments") -> DataFrame:
    """Read formatted conversations back: adds ``formatted``, ``turns`` and ``trained_text``.

    ``turns`` is an array of (role, text) parsed from the formatted text alone; ``trained_text`` is
    all text under the loss flags, unescaped, with nothing between the pieces.
    """
    t = template
    opening, closing = len(t.opening), len(t.closing)

    def turn(piece: Column) -> Column:
        piece = F.substr(F.ltrim(piece, F.lit("\n")), F.lit(opening + 1))
        label = F.substring_index(piece, t.closing, 1)
        return F.struct(t.role(label).alias("role"),
                        t.unescape(F.substr(piece, F.char_length(label) + closing + 1)).alias("text"))

    pieces = F.split("formatted", "\\Q" + t.turn_end + "\\E", -1)
    trained = F.filter(segments, lambda s: s["train"])
    return formatted.withColumn("formatted", _joined(F.transform(segments, lambda s: s["text"]))).withColumns({
        "turns": F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn),
        "trained_text": _joined(F.transform(trained, lambda s: t.unescape(s["text"]))),
    })


def chat_digests(df: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format the conversations of ``df`` and describe each from what was written.

    Returns conv_id, n_turns, turns_sha256 (role, line break, text, line break of every turn),
    loss_chars and loss_sha256 (the text trained on), formatted_chars and first_bad_turn.
    """
    read = read_chats(format_chats(df, template), template)
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(_joined(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))), 256)
        .alias("turns_sha256"),
        F.char_length("trained_text").cast("long").alias("loss_chars"),
        F.sha2("trained_text", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        "first_bad_turn",
    )
