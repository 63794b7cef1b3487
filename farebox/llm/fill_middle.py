"""Rearranging texts for training to fill in the middle, with a piece table.

A text is never copied while it is cut and rearranged.  It is a list of pieces,
each a span of an unchanging buffer: the text itself or one of the sentinels.
Cutting splits a piece, an arrangement permutes them, and the inverse
permutation brings the text back.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SEED = 1
PLAIN_FROM = 90
SUFFIX_FIRST_BELOW = 20

# Which part follows each sentinel: 0 prefix, 1 middle, 2 suffix.
ARRANGEMENTS = {
    "psm": ((PREFIX, 0), (SUFFIX, 2), (MIDDLE, 1)),
    "spm": ((SUFFIX, 2), (PREFIX, 0), (MIDDLE, 1)),
}
LOOK_AT_ONCE = 1 << 20


class Piece(NamedTuple):
    """Bytes ``start`` to ``end`` of a buffer that is never changed."""

    buffer: memoryview
    start: int
    end: int

    def split(self, at: int) -> tuple["Piece", "Piece"]:
        return Piece(self.buffer, self.start, self.start + at), Piece(self.buffer, self.start + at, self.end)

    def view(self) -> memoryview:
        return self.buffer[self.start : self.end]


def whole(buffer: bytes | memoryview) -> Piece:
    return Piece(memoryview(buffer), 0, len(buffer))


def digest(pieces: Iterable[Piece]) -> str:
    """SHA-256 of the pieces' bytes in order, without joining them."""
    hashed = sha256()
    for piece in pieces:
        hashed.update(piece.view())
    return hashed.hexdigest()


def token_starts(text: np.ndarray) -> np.ndarray:
    """Marks the bytes where a token starts: a run of ASCII letters, or any other
    single character."""
    letters = ((text | 0x20) >= ord("a")) & ((text | 0x20) <= ord("z"))
    starts = (text & 0xC0) != 0x80
    starts[1:] &= ~(letters[1:] & letters[:-1])
    return starts


def nth_start(starts: np.ndarray, n: int) -> int:
    """Where token ``n`` (from 0) starts; the end of the text if there is none."""
    for at in range(0, len(starts), LOOK_AT_ONCE):
        part = starts[at : at + LOOK_AT_ONCE]
        held = np.count_nonzero(part)
        if n < held:
            return at + int(np.flatnonzero(part)[n])
        n -= held
    return len(starts)


def characters(piece: Piece) -> int:
    return int(np.count_nonzero((np.frombuffer(piece.view(), np.uint8) & 0xC0) != 0x80))


def arrange(text: Piece, draws: tuple[int, int, int, int]) -> tuple[int, str, list[Piece], list[Piece]]:
    """A text's number of tokens, form, its three parts and the pieces of the
    rearranged text.  The draws are any whole numbers: two choose the cuts, the
    others the form.  A text that holds a sentinel stays as it is."""
    first, second, is_plain, order = draws
    view = text.view()
    starts = token_starts(np.frombuffer(view, np.uint8))
    n = int(np.count_nonzero(starts))
    held = bytes(view)
    if not n or is_plain % 100 >= PLAIN_FROM or any(s in held for s in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", [], [text]
    low, high = sorted((first % (n + 1), second % (n + 1)))
    before, suffix = text.split(nth_start(starts, high))
    prefix, middle = before.split(nth_start(starts, low))
    parts = [prefix, middle, suffix]
    form = "spm" if order % 100 < SUFFIX_FIRST_BELOW else "psm"
    return n, form, parts, [p for sentinel, part in ARRANGEMENTS[form] for p in (whole(sentinel), parts[part])]


def original_pieces(output: Piece, form: str) -> list[Piece]:
    """The pieces of a rearranged text in the order of the original."""
    if form == "plain":
        return [output]
    held, rest, found = bytes(output.view()), output, {}
    sentinels = ARRANGEMENTS[form]
    begins, at = [], 0
    for sentinel, _ in sentinels:
        at = held.index(sentinel, at) + len(sentinel)
        begins.append(at)
    ends = [begin - len(sentinel) for begin, (sentinel, _) in zip(begins[1:], sentinels[1:])] + [len(held)]
    for (_, part), begin, end in zip(sentinels, begins, ends):
        found[part] = Piece(rest.buffer, rest.start + begin, rest.start + end)
    return [found[part] for part in range(3)]


def buffer_of(value: pa.StringScalar) -> Piece:
    held = value.as_buffer()
    return whole(memoryview(held) if held is not None else b"")


def rearranged(text: Column, draws: Column) -> Column:
    """``form``, ``n_tokens``, ``prefix_chars``, ``middle_chars``, ``output`` and
    ``output_sha256`` of each text; ``draws`` are four whole numbers."""

    @arrow_udf("struct<form: string, n_tokens: long, prefix_chars: long, middle_chars: long, output: string, output_sha256: string>")
    def rearrange(texts: pa.Array, draws: pa.Array) -> pa.Array:
        rows = []
        for value, drawn in zip(texts, draws):
            n, form, parts, pieces = arrange(buffer_of(value), tuple(drawn.as_py()))
            rows.append((
                form, n, characters(parts[0]) if parts else None, characters(parts[1]) if parts else None,
                b"".join(p.view() for p in pieces), digest(pieces),
            ))
        kinds = {"form": pa.string(), "n_tokens": pa.int64(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(),
                 "output": pa.string(), "output_sha256": pa.string()}
        columns = list(zip(*rows)) or [()] * len(kinds)
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds.values())], names=list(kinds))

    return rearrange(text, draws)


def restored(output: Column, form: Column) -> Column:
    """The original text of a rearranged one."""

    @arrow_udf("string")
    def restore(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        return pa.array(
            (b"".join(p.view() for p in original_pieces(buffer_of(o), f.as_py())) for o, f in zip(outputs, forms)), pa.string()
        )

    return restore(output, form)


def key_draws(key: Column, seed: int) -> Column:
    """Four numbers below 2^32 from a hash of the key; NULL counts as empty."""
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(hashed, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])


def fill_in_middle(df: DataFrame, key: str, text: str, seed: int = SEED) -> DataFrame:
    """Key, ``form`` ("psm", "spm" or "plain"), ``n_tokens``, ``prefix_chars``,
    ``middle_chars``, ``output`` and ``output_sha256`` of each row's text.

    Where a text is cut and how it is arranged depends on its key alone, so
    reruns agree and repeated keys are cut alike.  NULL texts count as empty;
    an empty text, or one that holds a sentinel, stays plain and has no parts.
    """
    rows = df.select(F.col(key).alias("key"), rearranged(F.col(text), key_draws(F.col(key), seed)).alias("r"))
    return rows.select(F.col("key").alias(key), "r.*")


def document_arrangements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged, as digests of the result and of the text
    restored from it."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return fill_in_middle(documents, "doc_id", "text").select(
        "doc_id", F.col("n_tokens").alias("n"), "form", "prefix_chars", "middle_chars", "output_sha256",
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
