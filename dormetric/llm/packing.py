"""Packing tokenized examples into training sequences: vector bin packing.

Every example needs tokens, one segment and loss-bearing tokens, and a sequence
has a limit on each. Of a pool of waiting examples, the next one into a sequence
is the one whose needs point most in the direction of the room that is left (the
largest dot product), so long examples and ones with many answers meet those
that need little of the same. Where examples may be cut, the last gap is filled
with the start of another one.

Each task packs what it reads and holds no more than the pool, so packing needs
no shuffle and wastes at most a few short sequences a task.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormetric.llm import bpe

POOL = 512  # examples a task chooses from
BATCH_BYTES = 8_000_000
PIECES = (
    "id bigint, start bigint, length bigint, example_tokens bigint, tokens binary, sequence_id bigint, offset bigint"
)


class Limits(NamedTuple):
    """What one sequence may hold."""

    tokens: int = 1024
    segments: int = 256
    loss_tokens: int = 1024


class Piece(NamedTuple):
    """A stretch of an example: its ids from ``start`` on, and which bear loss."""

    example: object
    example_tokens: int
    start: int
    ids: np.ndarray
    loss: np.ndarray

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return (
            self._replace(ids=self.ids[:at], loss=self.loss[:at]),
            self._replace(start=self.start + at, ids=self.ids[at:], loss=self.loss[at:]),
        )

    def longest(self, tokens: int, loss_tokens: int) -> int:
        """Length of the longest start that needs no more than this."""
        return min(tokens, int(np.searchsorted(np.cumsum(self.loss), loss_tokens, side="right")))


class Packer:
    """Packs one stream of examples. A sequence is a list of pieces."""

    def __init__(self, limits: Limits, cut: bool):
        self.limits, self.may_cut = limits, cut
        self._whole = np.array(limits, dtype=np.int64)
        self._pool: list[Piece] = []
        self._needs = np.empty((2 * POOL, 3), dtype=np.int64)

    def _add(self, piece: Piece) -> None:
        if len(self._pool) == len(self._needs):
            self._needs = np.concatenate([self._needs, np.empty_like(self._needs)])
        self._needs[len(self._pool)] = len(piece.ids), 1, np.count_nonzero(piece.loss)
        self._pool.append(piece)

    def _take(self, i: int) -> Piece:
        piece, last = self._pool[i], self._pool.pop()
        if i < len(self._pool):
            self._pool[i], self._needs[i] = last, self._needs[len(self._pool)]
        return piece

    def _sequence(self) -> list[Piece]:
        room, chosen = self._whole.copy(), []
        while self._pool and room[:2].min() > 0:  # with no room for loss, examples without any still fit
            needs = self._needs[: len(self._pool)]
            alike = needs @ (room / self._whole**2)
            fits = (needs <= room).all(axis=1)
            if fits.any():
                piece = self._take(int(np.argmax(np.where(fits, alike, -1.0))))
            elif self.may_cut:
                piece = self._take(int(np.argmax(alike)))
                at = piece.longest(int(room[0]), int(room[2]))
                piece, rest = piece.cut(at)
                self._add(rest)
                if not at:
                    break
            else:
                break
            chosen.append(piece)
            room -= len(piece.ids), 1, np.count_nonzero(piece.loss)
        return self._without_padding(chosen) if self.may_cut else chosen

    def _without_padding(self, chosen: list[Piece]) -> list[Piece]:
        """A sequence that is not full is cut back to a power of two, a length
        that batches take as it is; the rest waits for the next sequence."""
        length = sum(len(p.ids) for p in chosen)
        excess = length - (1 << length.bit_length() - 1) if length < self.limits.tokens else 0
        while excess:
            piece = chosen.pop()
            if len(piece.ids) > excess:
                piece, rest = piece.cut(len(piece.ids) - excess)
                chosen.append(piece)
            else:
                rest = piece
            self._add(rest)
            excess -= len(rest.ids)
        return chosen

    def sequences(self, examples: Iterable[Piece]) -> Iterator[list[Piece] | Piece]:
        """Every sequence, and by itself each piece that fits into none."""
        tokens, _, loss_tokens = self.limits
        for piece in examples:
            while len(piece.ids) > tokens or np.count_nonzero(piece.loss) > loss_tokens:
                if not self.may_cut or not (at := piece.longest(tokens, loss_tokens)):
                    break
                head, piece = piece.cut(at)
                if at == tokens:
                    yield [head]
                else:
                    self._add(head)
            else:
                self._add(piece)
                while len(self._pool) >= POOL:
                    yield self._sequence()
                continue
            yield piece
        while self._pool:
            yield self._sequence()


def _rows(sequences: Iterable[list[Piece] | Piece]) -> Iterator[pa.RecordBatch]:
    """Pieces as rows, a few megabytes at a time. Sequence ids hold the task's
    number, so they are unique without any task knowing of another."""
    schema = pa.schema([(n, pa.binary() if n == "tokens" else pa.int64()) for n in (c.split()[0] for c in PIECES.split(", "))])
    sequence, rows, size = TaskContext.get().partitionId() << 33, [], 0
    for packed in sequences:
        alone, offset = isinstance(packed, Piece), 0
        for p in [packed] if alone else packed:
            place = (None, None) if alone else (sequence, offset)
            rows.append((p.example, p.start, len(p.ids), p.example_tokens, p.ids.astype("<u4").tobytes(), *place))
            offset += len(p.ids)
        sequence += not alone
        size += 4 * offset
        if size > BATCH_BYTES or len(rows) > 20_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


class Encoder:
    """Token ids of whole texts under a byte-level tokenizer file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        letters, added = bpe._byte_letters(), bpe.added_tokens(spec)
        ranks = {bytes(letters[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in added}
        self._fast = tiktoken.Encoding("file", pat_str=bpe.SPLIT.pattern, mergeable_ranks=ranks, special_tokens=added)
        self._definition = definition

    def ids(self, text: str) -> np.ndarray:
        try:
            return self._fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # a run of white space too long for its pattern matcher
            return np.frombuffer(bpe._load(bpe.Vocabulary, self._definition).encode(text), dtype=np.uint32)


def pack_texts(
    docs: DataFrame, definition: str, id: str = "doc_id", text: str = "text", limits: Limits = Limits(), end: int = 0
) -> DataFrame:
    """Tokenize whole texts, end each with the id ``end``, and pack them, cut
    wherever that fills a sequence.

    One row per piece (:data:`PIECES`): the document's ``id``, the piece's
    ``start`` in it and ``length``, ``example_tokens`` of the whole document,
    ``tokens`` as little-endian unsigned 32-bit ids, and its ``offset`` in
    sequence ``sequence_id``. Sequences are full or, where a task runs out of
    texts or of segments, as long as a power of two.

    A null or empty text is the id ``end`` alone; repeated rows are packed each;
    a null id stays null; an empty table gives no rows; other columns play no part.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = bpe._load(Encoder, definition)

        def examples() -> Iterator[Piece]:
            for batch in batches:
                for key, value in zip(batch.column(0), batch.column(1)):
                    ids = np.append(encoder.ids(value.as_py() or ""), np.uint32(end))
                    yield Piece(key.as_py(), len(ids), 0, ids, np.ones(len(ids), dtype=bool))

        yield from _rows(Packer(limits, cut=True).sequences(examples()))

    return docs.select(F.col(id).cast("long"), F.col(text)).mapInArrow(pack, PIECES)


def pack_examples(
    examples: DataFrame,
    id: str = "id",
    tokens: str = "tokens",
    loss: str = "loss",
    limits: Limits = Limits(),
    cut: bool = False,
) -> DataFrame:
    """Pack tokenized examples, such as instructions with their answers.

    ``tokens`` is an ``array<int>`` and ``loss`` an ``array<boolean>`` of the
    same length that marks the tokens bearing loss. Rows as in :func:`pack_texts`.
    Unless ``cut``, examples stay whole, and one that is over a limit by itself
    has no ``sequence_id`` and no ``offset``.

    Examples without tokens, null ones included, give no row. Tokens without a
    mark (``loss`` null or too short, or a null in it) bear no loss.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces() -> Iterator[Piece]:
            for batch in batches:
                for key, ids, marks in zip(*batch.columns):
                    ids = np.array(ids.as_py() or [], dtype=np.uint32)
                    marks = np.array([bool(m) for m in marks.as_py() or []][: len(ids)], dtype=bool)
                    if len(ids):
                        yield Piece(key.as_py(), len(ids), 0, ids, np.pad(marks, (0, len(ids) - len(marks))))

        yield from _rows(Packer(limits, cut).sequences(pieces()))

    return examples.select(F.col(id).cast("long"), F.col(tokens), F.col(loss)).mapInArrow(pack, PIECES)
