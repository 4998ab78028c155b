"""Passages that occur more than once, found by refining buckets of substrings.

Windows of 200 bytes start out in buckets of short substrings: a window's
smallest 50-byte bucket is the same wherever its text occurs, and neighbouring
windows share it as a run. Buckets with one run are done. So are those whose
runs all have the same text. Only where different texts meet in a bucket are
their windows refined, by the smallest of their 150-byte buckets, and what is
still mixed then is compared window by window.

The bucket of a substring comes from those of its halves, each length reusing
the one before. Buckets only select: text counts as repeated where 128-bit
digests of whole runs or windows agree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormetric.session import materialize, passing_tables

LENGTH = 200  # bytes
LEVELS = (50, 150)  # substring lengths by which windows are put in buckets
STRETCH = 100_000  # bytes worked on at once
_BYTE = np.random.default_rng(11).integers(0, 2**63, 256, dtype=np.uint64)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_RUNS = "array<struct<start:bigint,windows:int,places:int,smallest:bigint,whole:binary>>"
_WINDOWS = "array<struct<start:bigint,whole:binary>>"
_CLEANED = "struct<n_bytes:bigint,spans:array<struct<start:bigint,stop:bigint>>,kept:binary>"


def _joined(a: np.ndarray, b: np.ndarray, offset: int) -> np.ndarray:
    """Buckets of longer substrings: those here, refined by those ``offset`` later."""
    n = len(b) - offset
    with np.errstate(over="ignore"):
        x = (a[:n] ^ (a[:n] >> np.uint64(29))) * _FACTOR + b[offset:]
        return x ^ (x >> np.uint64(32))


def window_buckets(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every position with enough bytes after it: the buckets of the
    :data:`SHORT` and of the :data:`LENGTH` bytes it begins."""
    levels = {1: _BYTE[data]}
    for n in (1, 2, 4, 8):
        levels[2 * n] = _joined(levels[n], levels[n], n)
    first = _joined(_joined(levels[16], levels[8], 16), levels[1], 24)
    short = _joined(first, first, 25)
    half = _joined(short, short, 50)
    return short, mix(_joined(half, half, 100))


def substring_buckets(data: np.ndarray, length: int) -> np.ndarray:
    """For every position with enough bytes after it, the bucket of the
    ``length`` bytes it begins."""
    found, size = _BYTE[data], 1
    while size < length:
        step = min(size, length - size)
        found, size = _joined(found, found, step), size + step
    return found


def _smallest(short: np.ndarray, span: int) -> np.ndarray:
    """The smallest of every ``span`` neighbouring buckets."""
    low, n = short, 1
    while 2 * n <= span:
        low, n = np.minimum(low[:-n], low[n:]), 2 * n
    return np.minimum(low[: len(low) - (span - n)], low[span - n :]) if n < span else low


def _bytes(text) -> np.ndarray:
    return np.frombuffer(text.as_buffer() or b"", dtype=np.uint8) if text.is_valid else np.zeros(0, np.uint8)


def _ranges(runs) -> Iterator[tuple[int, int]]:
    """The window starts that a text's runs cover, touching ones joined."""
    start = runs.values.field("start").to_numpy()
    order = np.argsort(start)
    start, stop = start[order], (start + runs.values.field("windows").to_numpy())[order]
    first = np.concatenate([[True], start[1:] > stop[:-1]])
    for a, b in zip(start[first].tolist(), stop[np.append(first[1:], True)].tolist()):
        yield from ((x, min(x + STRETCH, b)) for x in range(a, b, STRETCH))


def _blocks(texts: pa.Array, opened: pa.Array) -> Iterator[list[tuple[int, int, np.ndarray]]]:
    """The given windows in blocks of bounded size, as pieces: the number of
    their text, their first window and their bytes."""
    block, size = [], 0
    for i, (text, given) in enumerate(zip(texts, opened)):
        data = _bytes(text)
        for a, b in _ranges(given):
            block.append((i, a, data[a : b + LENGTH - 1]))
            size += b - a + LENGTH
            if size >= STRETCH:
                yield block
                block, size = [], 0
    if block:
        yield block


def _split(data: np.ndarray, begin: np.ndarray, stop: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Neighbouring windows with the same smallest bucket: where each run starts,
    its windows, whether the bucket stands in one place there or in more, as in
    periodic text, the bucket, and the run's piece. Pieces have windows from
    ``begin`` to ``stop``; those across two pieces are left out."""
    short, span = substring_buckets(data, length), LENGTH - length + 1
    low = _smallest(short, span)
    edge = np.concatenate([[True], low[1:] != low[:-1], [True]])
    edge[begin] = edge[stop] = True
    starts = np.flatnonzero(edge)
    starts, sizes = starts[:-1], np.diff(starts)
    # Places that are the smallest of some window; two equal ones in one window mark its run.
    around = np.zeros(span - 1, np.uint64)
    least = np.flatnonzero(~_smallest(~np.concatenate([around, low, around]), span) == short)
    second = least[1:][(short[least[1:]] == short[least[:-1]]) & (np.diff(least) < span)]
    places = np.ones(len(starts), np.int32)
    first = np.maximum(second - span + 1, begin[np.searchsorted(begin, second, side="right") - 1])
    places[np.searchsorted(starts, first, side="right") - 1] = 2
    if sizes.max() > span:  # periodic text: the bucket occurs again and again
        parts = -(-sizes // span)
        place = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts, places = np.repeat(starts, parts) + place * span, np.repeat(places, parts)
        sizes = np.diff(np.append(starts, len(low)))
    piece = np.searchsorted(begin, starts, side="right") - 1
    inside = starts < stop[piece]
    return starts[inside], sizes[inside].astype(np.int32), places[inside], low[starts[inside]].view(np.int64), piece[inside]


def _runs(length: int) -> Callable[[pa.Array, pa.Array], pa.Array]:
    """The runs of each text's given windows by their smallest bucket of ``length`` bytes."""

    def split(texts: pa.Array, opened: pa.Array) -> pa.Array:
        columns, whole, counts = [[np.zeros(0, k)] for k in (np.int64, np.int32, np.int32, np.int64)], [], np.zeros(len(texts), np.int64)
        for block in _blocks(texts, opened):
            number, shift = np.array([i for i, _, _ in block]), np.array([a for _, a, _ in block])
            data = np.concatenate([x for _, _, x in block])
            end = np.cumsum([len(x) for _, _, x in block])
            begin = np.append(0, end[:-1])
            starts, sizes, places, smallest, piece = _split(data, begin, end - LENGTH + 1, length)
            for column, x in zip(columns, (starts - begin[piece] + shift[piece], sizes, places, smallest)):
                column.append(x)
            view = memoryview(data)
            whole += [xxhash.xxh3_128_digest(view[x:y]) for x, y in zip(starts.tolist(), (starts + sizes + LENGTH - 1).tolist())]
            counts += np.bincount(number[piece], minlength=len(texts))
        ends = np.append(0, np.cumsum(counts)).astype(np.int32)
        flat = [pa.array(np.concatenate(c)) for c in columns] + [pa.array(whole, pa.binary())]
        return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(flat, names=["start", "windows", "places", "smallest", "whole"]))

    return split


def _windows(texts: pa.Array, opened: pa.Array) -> pa.Array:
    """The digest of every given window."""
    starts, whole, ends = [np.zeros(0, np.int64)], [], [0]
    for text, given in zip(texts, opened):
        view = memoryview(_bytes(text))
        for a, b in _ranges(given):
            starts.append(np.arange(a, b))
            whole += [xxhash.xxh3_128_digest(view[x : x + LENGTH]) for x in range(a, b)]
        ends.append(len(whole))
    values = pa.StructArray.from_arrays([pa.array(np.concatenate(starts)), pa.array(whole, pa.binary())], names=["start", "whole"])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)


def _without(texts: pa.Array, repeated: pa.Array) -> pa.Array:
    """Each text without the bytes its repeated windows cover, and where those were."""
    sizes, begin, stop, ends, kept = [], [], [], [0], []
    for text, runs in zip(texts, repeated):
        data = _bytes(text)
        edge = np.zeros(len(data) + 1, dtype=np.int32)
        if runs.is_valid and len(runs.values):
            a, n = runs.values.field("start").to_numpy(), runs.values.field("windows").to_numpy()
            np.add.at(edge, a, 1)
            np.add.at(edge, a + n + LENGTH - 1, -1)
        covered = np.cumsum(edge[:-1]) > 0
        change = np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]]).astype(np.int8)))
        sizes.append(len(data))
        begin.append(change[::2])
        stop.append(change[1::2])
        ends.append(ends[-1] + len(change) // 2)
        kept.append(data[~covered].tobytes())
    spans = pa.StructArray.from_arrays([pa.array(np.concatenate([np.zeros(0, np.int64), *x])) for x in (begin, stop)], names=["start", "stop"])
    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans), pa.array(kept, pa.binary())],
        names=["n_bytes", "spans", "kept"],
    )


def _refined(runs: DataFrame) -> DataFrame:
    """``id, start, windows, copied, mixed`` of the runs that matter further on:
    ``copied`` where the whole run's text occurs again, ``mixed`` where other
    texts share its bucket. One copy of a text speaks for all in the latter."""
    # Written aggregates let Spark split the rows of a frequent passage in the joins.
    with passing_tables(runs.sparkSession) as passing:
        runs = passing(runs)
        whole = F.xxhash64("whole")
        several = (F.min(whole) < F.max(whole)) | (F.max("places") > 1)
        buckets = passing(runs.groupBy("smallest").agg(F.sum("places").alias("times"), several.alias("mixed")).where("times > 1").drop("times"))
        runs = passing(runs.join(buckets, "smallest").select("id", "start", "windows", "whole", "mixed", F.xxhash64("id", "start").alias("key")))
        texts = passing(runs.groupBy("whole").agg((F.count(F.lit(1)) > 1).alias("copied"), F.min("key").alias("speaker")))
        runs = runs.join(texts, "whole").select("id", "start", "windows", "copied", (F.col("mixed") & (F.col("key") == F.col("speaker"))).alias("mixed"))
        return materialize(runs.where("copied or mixed"))


def _by_text(runs: DataFrame) -> DataFrame:
    return runs.groupBy("id").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))


def remove_repeated_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_bytes, spans, kept``: each text as UTF-8 without every byte that
    belongs to a 200-byte string starting anywhere else too, in this or another
    text. ``spans`` are the removed stretches, ``kept`` the bytes between them,
    which may end inside a character.

    Strings are judged on the input, so all copies go. Null and empty texts and
    those under 200 bytes stay as they are. Ids must be unique and not null.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    every = F.array(F.struct(F.lit(0).cast("long").alias("start"), (F.octet_length("text") - (LENGTH - 1)).alias("windows")))
    opened = texts.where(F.octet_length("text") >= LENGTH).withColumn("runs", every)
    repeated = []
    for length in LEVELS:
        runs = _refined(opened.select("id", F.inline(F.arrow_udf(_runs(length), _RUNS)(F.col("text"), F.col("runs")))))
        repeated.append(runs.where("copied").select("id", "start", "windows"))
        opened = texts.join(_by_text(runs.where("mixed")), "id")
    with passing_tables(docs.sparkSession) as passing:
        windows = passing(opened.select("id", F.inline(F.arrow_udf(_windows, _WINDOWS)(F.col("text"), F.col("runs")))))
        again = passing(windows.groupBy("whole").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("whole"))
        found = materialize(windows.join(again, "whole", "left_semi").select("id", "start", F.lit(1).alias("windows")))
    for runs in repeated:
        found = found.unionByName(runs)
    return texts.join(_by_text(found), "id", "left").select("id", F.arrow_udf(_without, _CLEANED)(F.col("text"), F.col("runs")).alias("r")).select("id", "r.*")
