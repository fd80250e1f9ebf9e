r"""Render conversations with a chat template so that the text always parses back.

A template marks where a turn starts, where its role ends and where the turn
ends. Text that holds a control string of its own would be read as a marker, so
each turn is rendered as it is, read back by the template's parser and compared
with its source; where the two differ, the turn's control strings are escaped and
the result is read back once more. Escaping puts a backslash after the first
character of a control string (`</s>` becomes `<\/s>`, and `<\/s>` becomes
`<\\/s>`); the parser takes one backslash away again.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """`start` role newline text `end` newline, for each turn.

    `reserved` lists further strings that a tokenizer would take for markers.
    Texts of `trained_role` are those that a model learns to write.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        if any(len(c) < 2 or "\\" in c or "\n" in c for c in self.controls):
            raise ValueError("control strings need two characters at least, and no backslash or newline")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.start, self.end, *self.reserved)

    @property
    def _heads(self) -> str:
        return "".join(sorted({re.escape(c[0]) for c in self.controls}))

    @property
    def _tails(self) -> str:
        return "|".join(re.escape(c[1:]) for c in self.controls)

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, rf"([{self._heads}])(\\*)(?={self._tails})", r"$1\\$2")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, rf"([{self._heads}])\\(\\*)(?={self._tails})", "$1$2")

    def render(self, role: Column, text: Column) -> Column:
        return F.concat(F.lit(self.start), role, F.lit("\n"), text, F.lit(f"{self.end}\n"))

    def read_turns(self, formatted: Column) -> Column:
        """The parser: an array of (role, text), with a null text where a turn holds a stray control string."""
        stray = "|".join(re.escape(c) for c in self.controls)

        def read(piece: Column) -> Column:
            body = F.substr(piece, F.lit(len(self.start) + 1))
            sound = piece.startswith(self.start) & ~F.regexp_like(body, F.lit(stray))
            role = F.substring_index(body, "\n", 1)
            text = F.substr(body, F.char_length(role) + 2)
            return F.struct(_plain_role(self.unescape(role)).alias("role"),
                            F.when(sound, self.unescape(text)).alias("text"))

        pieces = F.split(formatted, re.escape(self.end) + "\n")
        return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), read)


def _safe_role(role: Column) -> Column:
    """A role on one line: percent signs and newlines are written as codes."""
    return F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _plain_role(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate(), conv_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its id, `formatted` text and `loss_spans`.

    Rows are ordered by turn (null last), ties by role and text; repeated rows
    are repeated turns. A null role or text is empty. `loss_spans` holds the
    code-point range [begin, end) of each text of the trained role within
    `formatted`. An empty table gives an empty result; other columns are not
    read. A conversation becomes one value, so it has to fit a task.
    """
    role, text = F.coalesce(F.col("role"), F.lit("")), F.coalesce(F.col("text"), F.lit(""))
    source = F.array(F.struct(role.alias("role"), text.alias("text")))
    plain = template.render(_safe_role(role), text)
    escaped = template.render(template.escape(_safe_role(role)), template.escape(text))
    parses = lambda rendered: template.read_turns(rendered).eqNullSafe(source)
    order = Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    text_end = F.char_length("piece") - len(template.end) - 1
    text_begin = F.char_length(F.substring_index("piece", "\n", 1)) + 1
    return (turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
                         F.col(role_col).alias("role"), F.col(text_col).alias("text"))
            .withColumn("piece", F.when(parses(plain), plain).when(parses(escaped), escaped)
                        .otherwise(F.raise_error(F.lit("a rendered turn does not parse back"))))
            .withColumns({"no": F.row_number().over(order),
                          "at": F.coalesce(F.sum(F.char_length("piece")).over(
                              order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))})
            .groupBy("conv").agg(F.array_sort(F.collect_list(F.struct(
                "no", "piece", (F.col("role") == template.trained_role).alias("trained"),
                (F.col("at") + text_begin).alias("begin"), (F.col("at") + text_end).alias("end")))).alias("turns"))
            .select(F.col("conv").alias(conv_col), F.array_join("turns.piece", "").alias("formatted"),
                    F.transform(F.filter("turns", lambda t: t["trained"]),
                                lambda t: F.struct(t["begin"].alias("begin"), t["end"].alias("end"))).alias("loss_spans")))


def conversation_digests(formatted: DataFrame, template: ChatTemplate = ChatTemplate(),
                         conv_col: str = "conv_id") -> DataFrame:
    """Sizes and SHA-256 digests of what the formatted text says, for comparing it with its source.

    turns_sha256 covers role, newline, text, newline of every turn as parsed;
    loss_sha256 covers all text under the loss spans, unescaped.
    """
    line = F.lit("\n")
    turns = template.read_turns(F.col("formatted"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], line, t["text"], line)), "")
    trained = F.array_join(F.transform("loss_spans", lambda s: template.unescape(
        F.substr(F.col("formatted"), (s["begin"] + 1).cast("int"), (s["end"] - s["begin"]).cast("int")))), "")
    return (formatted.withColumns({"turns": turns}).withColumns({"said": said, "trained": trained})
            .select(conv_col, F.size("turns").cast("bigint").alias("n_turns"), F.sha2("said", 256).alias("turns_sha256"),
                    F.char_length("trained").cast("bigint").alias("loss_chars"),
                    F.sha2("trained", 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("bigint").alias("formatted_chars")))
