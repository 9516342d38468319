"""Chat conversations rendered to one training string each, proven reversible.

A turn is written as ``<|im_start|>role\\ntext<|im_end|>\\n``. The renderer
first writes every turn as it is, reads the result back with the parser and
compares. Turns that do not come back identical or hold a marker, which a model
would take for the start or end of a turn, are escaped and the conversation is
rendered again, until what the parser recovers equals the source.

Inside a text, an escaped marker carries one more backslash
(``<|im_end|>`` becomes ``<|\\im_end|>``) and the parser takes one away, so a
text that already looks escaped survives too. In a role, ``%``, ``<`` and line
feeds are escaped as in a URL.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLES = ("assistant",)

_MARKER = re.compile(r"<\|(\\*)(im_start|im_end)\|>")
_ESCAPED_MARKER = re.compile(r"<\|\\(\\*)(im_start|im_end)\|>")
_ROLE_CODES = {"%": "%25", "<": "%3C", "\n": "%0A"}
_ROLE_CODE = re.compile("%25|%3C|%0A")
_ROLE_CHARS = {code: char for char, code in _ROLE_CODES.items()}

Turn = tuple[str, str]


def escape_text(text: str) -> str:
    return _MARKER.sub(r"<|\\\1\2|>", text)


def unescape_text(text: str) -> str:
    return _ESCAPED_MARKER.sub(r"<|\1\2|>", text)


def escape_role(role: str) -> str:
    return role.translate(str.maketrans(_ROLE_CODES))


def unescape_role(role: str) -> str:
    return _ROLE_CODE.sub(lambda m: _ROLE_CHARS[m.group()], role)


def parse(rendered: str) -> list[Turn]:
    """The turns of a rendered conversation; ValueError if it breaks the grammar."""
    turns, at = [], 0
    while at < len(rendered):
        if not rendered.startswith(START, at):
            raise ValueError(f"no turn starts at character {at}")
        line_end = rendered.find("\n", at)
        text_end = rendered.find(END, line_end)
        if line_end < 0 or text_end < 0 or rendered[text_end + len(END):text_end + len(END) + 1] != "\n":
            raise ValueError(f"the turn at character {at} is not closed")
        turns.append((unescape_role(rendered[at + len(START):line_end]),
                      unescape_text(rendered[line_end + 1:text_end])))
        at = text_end + len(END) + 1
    return turns


def _comes_back(turn: Turn, rendered: str) -> bool:
    """Whether the parser recovers the turn and no markers but its own are in it."""
    if rendered.count(START) != 1 or rendered.count(END) != 1:
        return False
    try:
        return parse(rendered) == [turn]
    except ValueError:
        return False


def render(turns: list[Turn], trained_roles: tuple[str, ...] = TRAINED_ROLES
           ) -> tuple[str, list[tuple[int, int]]]:
    """The rendered conversation and the [start, end) code-point spans of the
    texts a model is trained on. Escapes only turns that need it."""
    written = [(role, text) for role, text in turns]
    while True:
        pieces = [f"{START}{role}\n{text}{END}\n" for role, text in written]
        conflicts = [i for i, piece in enumerate(pieces) if not _comes_back(turns[i], piece)]
        if not conflicts:
            break
        for i in conflicts:
            written[i] = (escape_role(turns[i][0]), escape_text(turns[i][1]))
    rendered = "".join(pieces)
    if parse(rendered) != list(turns):
        raise ValueError("the rendered conversation does not read back as its turns")
    spans, at = [], 0
    for (role, _), (written_role, written_text), piece in zip(turns, written, pieces):
        if role in trained_roles:
            start = at + len(START) + len(written_role) + 1
            spans.append((start, start + len(written_text)))
        at += len(piece)
    return rendered, spans


def format_conversations(turns: DataFrame, trained_roles: tuple[str, ...] = TRAINED_ROLES) -> DataFrame:
    """(conv_id, formatted, loss_spans) with one row per conversation.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    Turns are ordered by turn, then role, then text, a null turn first;
    repeated rows stay repeated turns. A null role or text counts as empty,
    and rows with a null conv_id form one conversation. An empty table gives
    an empty result.
    """
    grouped = (turns.groupBy("conv_id")
               .agg(F.sort_array(F.collect_list(F.struct(
                   "turn", F.coalesce("role", F.lit("")).alias("role"),
                   F.coalesce("text", F.lit("")).alias("text")))).alias("turns")))

    @F.pandas_udf("formatted string, loss_spans array<struct<start:int,end:int>>")
    def rendered(conversations: pd.Series) -> pd.DataFrame:
        rows = [render([(t["role"], t["text"]) for t in turns], trained_roles)
                for turns in conversations]
        return pd.DataFrame({"formatted": [text for text, _ in rows],
                             "loss_spans": [[{"start": a, "end": b} for a, b in spans]
                                            for _, spans in rows]})

    return (grouped.select("conv_id", rendered("turns").alias("r"))
            .select("conv_id", "r.formatted", "r.loss_spans"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Adds what the rendered strings say: ``turns`` (role and text, in order)
    and ``loss_text``, the unescaped text under the loss spans."""

    @F.pandas_udf("turns array<struct<role:string,text:string>>, loss_text string")
    def read(rendered: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({
            "turns": [[{"role": role, "text": text} for role, text in parse(r)] for r in rendered],
            "loss_text": ["".join(unescape_text(r[s["start"]:s["end"]]) for s in own)
                          for r, own in zip(rendered, spans)]})

    return (formatted.withColumn("_read", read("formatted", "loss_spans"))
            .withColumns({"turns": F.col("_read.turns"), "loss_text": F.col("_read.loss_text")})
            .drop("_read"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, sizes and SHA-256 digests of its turns and of its
    training text, all taken from the rendered string read back: a compact
    proof that a rendered corpus holds exactly its source."""
    said = F.concat_ws("", F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return read_conversations(format_conversations(turns)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
