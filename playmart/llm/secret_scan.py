"""Secrets in texts, also where they are encoded.

A text is searched as it stands for three kinds of secret: values assigned to a
name such as ``password``, cloud access keys and long hexadecimal strings. What
the text holds in encoded form is unwrapped and searched in turn: URL escapes,
Unicode escapes, base64 runs, and compressed data inside those. Each unwrapped
layer joins a worklist and may hold further ones; a layer seen before at the
same place is skipped, so data that unpacks to itself ends too. Every character
of a layer knows which part of the source text it came from, so a secret found
at any depth is reported by its place in the source.
"""

from __future__ import annotations

import base64
import bz2
import lzma
import re
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.batches import in_short_batches
from playmart.session import read_table

#: Per kind: what a match looks like, the group that holds the secret, and its least length.
KINDS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}

HEX = "[0-9A-Fa-f]"
#: One percent-encoded character of one to four UTF-8 bytes.
URL_ESCAPE = re.compile(f"%[0-7]{HEX}|%[CDcd]{HEX}%[89ABab]{HEX}|%[Ee]{HEX}(?:%[89ABab]{HEX}){{2}}"
                        f"|%[Ff][0-7](?:%[89ABab]{HEX}){{3}}")
#: One character as \uXXXX (or a surrogate pair), \UXXXXXXXX, \xXX, &#xXX; or &#NN;.
UNICODE_ESCAPE = re.compile(rf"\\u[Dd][89ABab]{HEX}{{2}}\\u[Dd][C-Fc-f]{HEX}{{2}}|\\u{HEX}{{4}}|\\U{HEX}{{8}}"
                            rf"|\\x{HEX}{{2}}|&#[xX]{HEX}{{1,6}};|&#[0-9]{{1,7}};")

#: The shortest secret, ``token=`` and eight characters, takes this many in base64.
SHORTEST_RUN = 19
#: Lines of at least 60 characters that follow each other are one run.
BASE64_RUN = re.compile(r"(?:[A-Za-z0-9+/_-]{60,}\r?\n)+[A-Za-z0-9+/_-]+|[A-Za-z0-9+/_-]{%d,}" % SHORTEST_RUN)

#: How compressed data starts, as text of one character per byte.
COMPRESSED = re.compile("\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]|BZh[1-9]1AY&SY|\xfd7zXZ\x00")

#: Compressed data is unpacked up to this many bytes, which bounds what a small
#: text that unpacks to terabytes can do; ``secrets_complete`` tells if that was all.
MAX_UNPACKED = 1 << 26


class Layer(NamedTuple):
    """A text, and the range of the source that each of its characters stands for."""

    text: str
    starts: np.ndarray
    ends: np.ndarray
    depth: int

    def source(self, start: int, end: int) -> tuple[int, int]:
        return int(self.starts[start:end].min()), int(self.ends[start:end].max())

    def part(self, text: str, starts: np.ndarray, ends: np.ndarray) -> Layer:
        """A layer whose characters stand for the given ranges of this one."""
        return Layer(text, self.starts[starts], self.ends[ends - 1], self.depth + 1)


def url_character(escape: str) -> str:
    return bytes.fromhex(escape.replace("%", "")).decode("utf-8")


def unicode_character(escape: str) -> str:
    if escape.startswith("&#"):
        return chr(int(escape[3:-1], 16) if escape[2] in "xX" else int(escape[2:-1]))
    codes = [int(code, 16) for code in re.split(r"\\[uUx]", escape)[1:]]
    if len(codes) == 2:
        return chr(0x10000 + (codes[0] - 0xD800 << 10) + codes[1] - 0xDC00)
    return chr(codes[0])


def unescaped(layer: Layer, pattern: re.Pattern, character: Callable[[str], str]) -> Iterator[Layer]:
    """The layer with its escapes replaced by what they stand for, if it has any."""
    parts, starts, ends, done = [], [], [], 0
    for match in pattern.finditer(layer.text):
        try:
            one = character(match.group())
        except (ValueError, OverflowError):
            continue  # not a character, such as bytes that are no UTF-8
        kept = np.arange(done, match.start())
        parts += [layer.text[done:match.start()], one]
        starts += [kept, [match.start()]]
        ends += [kept + 1, [match.end()]]
        done = match.end()
    if parts:
        kept = np.arange(done, len(layer.text))
        yield layer.part("".join([*parts, layer.text[done:]]), np.concatenate([*starts, kept]).astype(np.int64),
                         np.concatenate([*ends, kept + 1]).astype(np.int64))


def from_base64(layer: Layer) -> Iterator[Layer]:
    """What each base64 run stands for, one character per byte. A run may start
    with other text, such as a path, so all four ways to cut it are tried."""
    for match in BASE64_RUN.finditer(layer.text):
        places = np.arange(match.start(), match.end())
        run = match.group()
        if "\n" in run:
            places = places[[c not in "\r\n" for c in run]]
            run = run.replace("\r", "").replace("\n", "")
        run = run.replace("-", "+").replace("_", "/")
        for shift in range(4):
            data = run[shift:]
            data = data[:len(data) - (len(data) % 4 == 1)]
            decoded = base64.b64decode(data + "=" * (-len(data) % 4))
            at = np.arange(len(decoded))
            own = places[shift:]
            yield layer.part(decoded.decode("latin-1"), own[at * 4 // 3], own[-(-(at + 1) * 4 // 3) - 1] + 1)


def unpack(data: bytes) -> tuple[bytes, bool]:
    """Compressed data from its first byte, as far as it can be read, and whether
    that was within MAX_UNPACKED bytes."""
    reader = (bz2.BZ2Decompressor() if data.startswith(b"BZh") else lzma.LZMADecompressor() if data.startswith(b"\xfd")
              else zlib.decompressobj(wbits=47))
    parts, left = [], MAX_UNPACKED
    for at in range(0, len(data), 4096):  # a damaged end leaves what comes before it
        piece = data[at:at + 4096]
        while left and not reader.eof:
            try:
                out = reader.decompress(piece, left)
            except (OSError, EOFError, zlib.error, lzma.LZMAError):
                return b"".join(parts), True
            parts.append(out)
            left -= len(out)
            piece = getattr(reader, "unconsumed_tail", b"")
            if not piece and getattr(reader, "needs_input", True):
                break
        if reader.eof or not left:
            break
    return b"".join(parts), left > 0 or reader.eof


def secrets_of(text: str) -> tuple[list[tuple[str, int, int, int]], bool]:
    """(kind, start, end, depth) of every secret, by place and kind, and whether
    all compressed data was read. Depth 0 stands in the text as it is; a place
    that several layers show has the least depth."""
    found: dict[tuple[int, int, int], int] = {}
    complete = True

    def search(layer: Layer | None, text: str) -> None:
        for number, (pattern, group, least) in enumerate(KINDS.values()):
            for match in pattern.finditer(text):
                if len(match.group(group)) >= least:
                    start, end = match.span() if layer is None else layer.source(*match.span())
                    found.setdefault((start, number, end), layer.depth if layer else 0)

    search(None, text)
    long_words = max(map(len, text.split()), default=0) >= SHORTEST_RUN
    if (any(map(text.__contains__, ("%", "\\", "&#"))) or long_words and BASE64_RUN.search(text)
            or COMPRESSED.search(text)):
        at = np.arange(len(text))
        work = [Layer(text, at, at + 1, 0)]
        seen = {(text, 0, len(text))}
        while work:
            layer = work.pop(0)
            inner = [*unescaped(layer, URL_ESCAPE, url_character), *unescaped(layer, UNICODE_ESCAPE, unicode_character),
                     *from_base64(layer)]
            for match in COMPRESSED.finditer(layer.text):
                # Characters above one byte end the data.
                data = re.match("[\x00-\xff]*", layer.text[match.start():]).group().encode("latin-1")
                plain, whole = unpack(data)
                complete &= whole
                size = np.zeros(len(plain), np.int64)
                start = match.start()
                inner.append(layer.part(plain.decode("latin-1"), size + start, size + start + len(data)))
            for new in inner:
                if new.text and (key := (new.text, *new.source(0, len(new.text)))) not in seen:
                    seen.add(key)
                    search(new, new.text)
                    work.append(new)
    kinds = list(KINDS)
    return [(kinds[number], start, end, found[start, number, end]) for start, number, end in sorted(found)], complete


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``secrets``, an array of (kind, start, end, depth) ordered by
    start and kind, and ``secrets_complete``.

    Start and end count characters of ``text``, end exclusive; depth tells how
    many layers were unwrapped. A null or empty text has none. Existing columns of
    these two names are replaced, and repeated rows are searched each by itself.
    """
    @F.pandas_udf("secrets array<struct<kind string, start int, end int, depth int>>, complete boolean")
    def search(texts: pd.Series) -> pd.DataFrame:
        rows = [secrets_of(text) for text in texts.fillna("")]
        names = ("kind", "start", "end", "depth")
        return pd.DataFrame({"secrets": [[dict(zip(names, s)) for s in own] for own, _ in rows],
                             "complete": [complete for _, complete in rows]})

    rest = [c for c in docs.columns if c.lower() not in ("secrets", "secrets_complete")]
    return (in_short_batches(docs).select(*[F.col(f"`{c}`") for c in rest], search("text").alias("secrets"))
            .select(*[F.col(f"`{c}`") for c in rest], F.col("secrets.secrets").alias("secrets"),
                    F.col("secrets.complete").alias("secrets_complete")))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets: how many of each kind stand in its text as it
    is, a digest of their places, and the places of all, encoded ones included."""
    def places(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    plain = F.filter("secrets", lambda s: s["depth"] == 0)
    return find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", *map(count, KINDS), F.sha2(places(plain), 256).alias("base_sha256"),
        places(F.col("secrets")).alias("spans"), "secrets_complete")
