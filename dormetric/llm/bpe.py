"""Byte-level BPE encoding and decoding: speculate and verify.

A greedy longest match proposes tokens for each new word. The proposal is what
merging would give exactly when no merge crosses the border of two adjacent
tokens. Only words that fail are merged pair by pair. Every step works on many
words at once with array operations. Words repeat, so each task keeps the
tokens of those it has met in a bounded table.
"""

from __future__ import annotations

import gc
import heapq
import json
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# The published split pattern of this family of byte-level vocabularies.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
WHITE = r"[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
BROKEN_RUN = f"{WHITE} (?:{WHITE}|$)"
KNOWN_PIECES = 120_000
CHUNK_BYTES = 2_000_000
NEVER = np.int64(1) << 40
LONG_WORD = 200  # bytes; longer words are merged one by one


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file:
    itself where it is printable, otherwise the next letter from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain}
    for i, b in enumerate(b for b in range(256) if b not in set(plain)):
        letters[chr(256 + i)] = b
    return letters


class Lookup:
    """Finds whole numbers by a key, for many keys at once (missing: -1)."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self._bits = max(4, (4 * len(keys)).bit_length())
        self._keys = np.full(1 << self._bits, -1, dtype=np.int64)
        self._values = np.full(1 << self._bits, -1, dtype=np.int32)
        place = self._place(keys)
        while len(keys):
            free = self._keys[place] < 0
            self._keys[place[free]] = keys[free]
            settled = self._keys[place] == keys
            self._values[place[settled]] = values[settled]
            keys, values, place = keys[~settled], values[~settled], self._next(place[~settled])

    def _place(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self._bits)).astype(np.int64)

    def _next(self, place: np.ndarray) -> np.ndarray:
        return (place + 1) & (len(self._keys) - 1)

    def find(self, keys: np.ndarray) -> np.ndarray:
        place = self._place(keys)
        held = self._keys[place]
        found = np.where(held == keys, self._values[place], -1)
        left = np.flatnonzero((held != keys) & (held >= 0))
        while len(left):
            place[left] = self._next(place[left])
            held = self._keys[place[left]]
            hit = held == keys[left]
            found[left[hit]] = self._values[place[left[hit]]]
            left = left[~hit & (held >= 0)]
        return found


class Vocabulary:
    """Tokens, merges and added tokens of a tokenizer file.

    Internally tokens are ranks: bytes first, then merges in order, so a
    token's rank is also the time of its merge.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        letters, vocab = _byte_letters(), spec["model"]["vocab"]
        spell = lambda token: bytes(letters[c] for c in token)
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        tokens = [bytes([b]) for b in range(256)]
        rank = {t: i for i, t in enumerate(tokens)}
        self.left, self.right = np.arange(256 + len(pairs)), np.arange(256 + len(pairs))
        self.merges: dict[tuple[int, int], int] = {}
        for i, (a, b) in enumerate(pairs, 256):
            self.left[i], self.right[i] = x, y = rank[spell(a)], rank[spell(b)]
            self.merges[x, y] = i
            tokens.append(tokens[x] + tokens[y])
            rank[tokens[-1]] = i
        ids = {spell(t): i for t, i in vocab.items() if all(c in letters for c in t)}
        self.ids = np.array([ids[t] for t in tokens], dtype=np.int32)
        codes = np.array([x * len(tokens) + y for x, y in self.merges], dtype=np.int64)
        order = np.argsort(codes)
        self._codes, self._merged = codes[order], np.arange(256, len(tokens), dtype=np.int64)[order]
        # A token that merging never leaves whole must not be proposed.
        whole = np.ones(len(tokens), dtype=bool)
        whole[256:] = self._no_merge_crosses(self.left[256:], self.right[256:], np.arange(256, len(tokens)))
        for i in range(256, len(tokens)):
            whole[i] &= whole[self.left[i]] and whole[self.right[i]]
        self._grow_tree({t: i for i, t in enumerate(tokens) if whole[i]})
        self._merge_of = Lookup(codes, np.arange(256, len(tokens)))
        self.added = added_tokens(spec)
        self._added = re.compile("|".join(map(re.escape, sorted(self.added, key=len, reverse=True))))
        self._forget()

    def _no_merge_crosses(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """For each border between whole tokens ``a`` and ``b``: does merging
        leave it alone (before merge ``until``, if given)?

        The merges beside the border are undone, latest first. At each step
        the two pieces then touching existed together until the merge just
        undone; a merge of the two with an earlier rank would have come first.
        """
        fine = np.ones(len(a), dtype=bool)
        at, x, y = np.arange(len(a)), a.astype(np.int64), b.astype(np.int64)
        limit = np.full(len(a), NEVER) if until is None else until.astype(np.int64)
        while len(at):
            code = x * len(self.left) + y
            found = np.minimum(np.searchsorted(self._codes, code), len(self._codes) - 1)
            crossed = (self._codes[found] == code) & (self._merged[found] < limit)
            fine[at[crossed]] = False
            go = ~crossed & ((x >= 256) | (y >= 256))
            at, x, y = at[go], x[go], y[go]
            undo_left = x > y
            # Equal merges run left to right, so one of equal rank on the right comes after the border's.
            limit = np.where(undo_left, x, y + 1)
            x, y = np.where(undo_left, self.right[x], x), np.where(undo_left, y, self.left[y])
        return fine

    def _grow_tree(self, proposed: dict[bytes, int]) -> None:
        """The tokens to propose as a tree of bytes: its nodes are their beginnings."""
        nodes, keys = {b"": 0}, []
        for token in proposed:
            for n in range(1, len(token) + 1):
                if token[:n] not in nodes:
                    nodes[token[:n]] = len(nodes)
                    keys.append(nodes[token[: n - 1]] << 8 | token[n - 1])
        self._child = Lookup(np.array(keys, dtype=np.int64), np.arange(1, len(nodes)))
        self._token_at = np.array([proposed.get(t, -1) for t in nodes], dtype=np.int32)

    def _propose(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``owner, token`` of each word's greedy longest matches, in order. All
        words go down the tree together, a byte a step."""
        owners, tokens = [], []
        word = np.flatnonzero(starts < ends)
        at, end = starts[word], ends[word]
        node, best, after = np.zeros(len(word), dtype=np.int64), np.zeros(len(word), dtype=np.int32), at.copy()
        while len(word):
            child = np.where(at < end, self._child.find(node << 8 | text[np.minimum(at, end - 1)]), -1)
            stuck = child < 0
            owners.append(word[stuck])
            tokens.append(best[stuck])
            token = self._token_at[child]
            longer = ~stuck & (token >= 0)
            best, after = np.where(longer, token, best), np.where(longer, at + 1, after)
            at, node = np.where(stuck, after, at + 1), np.where(stuck, 0, child)
            go = ~stuck | (after < end)
            if not go.all():
                word, at, end, node, best, after = (x[go] for x in (word, at, end, node, best, after))
        return _in_order(owners, tokens)

    def _merge_all(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``owner, token`` after exact merging of each word, lowest rank first,
        leftmost first among equals. Words of similar length stand in one table,
        a word a row, and each step does one merge in every row."""
        owners, tokens, never, many = [], [], np.int32(len(self.left)), len(self.left)
        lengths = ends - starts

        def merged(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            rank = self._merge_of.find(np.where(y >= 0, x.astype(np.int64) * many + y, 0))
            return np.where((rank >= 0) & (y >= 0), rank, never)

        sizes = np.ceil(lengths / 4).astype(np.int64) * 4
        for size in np.unique(sizes).tolist():
            word = np.flatnonzero(sizes == size)
            column = np.arange(size + 1)
            inside = column < lengths[word][:, None]
            token = np.where(inside, text[np.where(inside, starts[word][:, None] + column, 0)].astype(np.int32), np.int32(-1))
            rank = np.full(token.shape, never, dtype=np.int32)
            rank[:, :-1] = merged(token[:, :-1].ravel(), token[:, 1:].ravel()).reshape(len(word), size)
            while len(word):
                i = rank.argmin(axis=1)
                lowest = rank[np.arange(len(word)), i]
                done = lowest == never
                if done.any():
                    left = token[done]
                    owners.append(np.repeat(word[done], (left >= 0).sum(axis=1)))
                    tokens.append(left[left >= 0])
                    word, token, rank, i, lowest = (x[~done] for x in (word, token, rank, i, lowest))
                row, behind = np.arange(len(word)), column[:-1] > i[:, None]
                token[:, :-1] = np.where(behind, token[:, 1:], token[:, :-1])
                rank[:, :-1] = np.where(behind, rank[:, 1:], rank[:, :-1])
                token[:, -1], rank[:, -1] = -1, never
                token[row, i] = lowest
                rank[row, i] = merged(lowest, token[row, i + 1])
                row, i, lowest = row[i > 0], i[i > 0], lowest[i > 0]
                rank[row, i - 1] = merged(token[row, i - 1], lowest)
        return _in_order(owners, tokens)

    def _merge_long(self, word: bytes) -> list[int]:
        """The same for one word with a heap of candidate merges, n log n for n bytes."""
        token, n = list(word), len(word)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(m, i, *pair) for i, pair in enumerate(zip(token, token[1:])) if (m := self.merges.get(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            m, i, x, y = heapq.heappop(heap)
            j = after[i]
            if token[i] != x or j >= n or token[j] != y:
                continue
            token[i], token[j], after[i] = m, -1, after[j]
            if after[i] < n:
                before[after[i]] = i
                if (up := self.merges.get((m, token[after[i]]))) is not None:
                    heapq.heappush(heap, (up, i, m, token[after[i]]))
            if before[i] >= 0 and (up := self.merges.get((token[before[i]], m))) is not None:
                heapq.heappush(heap, (up, before[i], token[before[i]], m))
        return [t for t in token if t >= 0]

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word's tokens, as little-endian 32-bit integers."""
        if not words:
            return []
        ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)))
        starts = np.concatenate([[0], ends[:-1]])
        long = np.flatnonzero(ends - starts > LONG_WORD)
        text = np.frombuffer(b"".join(words), dtype=np.uint8)
        owner, token = self._propose(text, starts, np.where(ends - starts > LONG_WORD, starts, ends))
        inside = owner[1:] == owner[:-1]
        pairs, which = np.unique(token[:-1][inside].astype(np.int64) * len(self.left) + token[1:][inside], return_inverse=True)
        fine = self._no_merge_crosses(pairs // len(self.left), pairs % len(self.left))
        failed = np.zeros(len(words), dtype=bool)
        failed[owner[1:][inside][~fine[which]]] = True
        again = np.flatnonzero(failed)
        merged_owner, merged = self._merge_all(text, starts[again], ends[again])
        kept = ~failed[owner]
        owner, token = _in_order([owner[kept], again[merged_owner]], [token[kept], merged])
        ids, stops = self.ids[token].tobytes(), (4 * np.cumsum(np.bincount(owner, minlength=len(words)))).tolist()
        out = [ids[a:b] for a, b in zip([0, *stops], stops)]
        for i in long.tolist():
            out[i] = self.ids[self._merge_long(words[i])].tobytes()
        return out

    def _learn(self, pieces: set[str], table: int) -> None:
        """Enter the ids of each piece into the table of known pieces. Pieces
        of the second table stand after a space, which belongs to them."""
        lead, known, words = (" " if table else ""), self._known[table], self._words
        plain, other = [p for p in pieces if p.isalpha()], [p for p in pieces if not p.isalpha()]
        spaced, split = [lead + p for p in plain], [SPLIT.findall(lead + p) for p in other]
        new = list({*spaced, *chain.from_iterable(split)} - words.keys())
        words.update(zip(new, self.encode_words([w.encode() for w in new])))
        known.update(zip(plain, map(words.__getitem__, spaced)))
        known.update(zip(other, [b"".join(map(words.__getitem__, s)) for s in split]))

    def _forget(self) -> None:
        self._known, self._words = ({}, {}), {}

    def _tokens_of(self, pieces: list[str], table: int) -> list[bytes]:
        known = self._known[table]
        if new := [p for p in pieces if p not in known]:
            self._learn(set(new), table)
        return list(map(known.__getitem__, pieces))

    def encode(self, text: str) -> bytes:
        """The token ids of one text as little-endian 32-bit integers."""
        parts, at = [], 0
        for found in self._added.finditer(text) if any(map(text.__contains__, self.added)) else ():
            parts += [*self._tokens_of(SPLIT.findall(text[at : found.start()]), 0), np.int32(self.added[found[0]]).tobytes()]
            at = found.end()
        return b"".join(parts + self._tokens_of(SPLIT.findall(text[at:]), 0))

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """The token ids of every text (null: none), a stretch of texts at a time."""
        texts = pc.fill_null(texts, "")
        chars = np.cumsum(pc.binary_length(texts).to_numpy()) // CHUNK_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(chars)) + 1).tolist(), len(texts)]
        done = [self._encode_stretch(texts.slice(a, b - a)) for a, b in zip(cuts, cuts[1:]) if b > a]
        return pa.concat_arrays(done) if done else pa.array([], pa.list_(pa.int32()))

    def _encode_stretch(self, texts: pa.Array) -> pa.ListArray:
        """Texts are cut at their spaces, which belong to the word after them,
        and each different piece is looked up once. Where that would cut a run
        of white space, or an added token occurs, a text is split by pattern."""
        if sum(map(len, self._known)) > KNOWN_PIECES:
            self._forget()
        odd = pc.match_substring_regex(texts, BROKEN_RUN).to_numpy(zero_copy_only=False)
        for token in self.added:
            odd |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        odd_ids = [self.encode(t) for t in texts.filter(pa.array(odd)).to_pylist()]
        cut = pc.split_pattern(pc.if_else(pa.array(odd), "", texts), " ")
        starts = cut.offsets.to_numpy()[:-1]
        pieces = cut.flatten().dictionary_encode()
        spaced = self._tokens_of(pieces.dictionary.to_pylist(), 1)
        # The first piece of a text has no space before it; an odd text has all its tokens there.
        first = self._tokens_of(cut.flatten().take(pa.array(starts)).to_pylist(), 0)
        for i, ids in zip(np.flatnonzero(odd).tolist(), odd_ids):
            first[i] = ids
        which = pieces.indices.to_numpy().copy()
        which[starts] = len(spaced) + np.arange(len(texts))
        spelled = spaced + first
        sizes = np.fromiter(map(len, spelled), dtype=np.int64, count=len(spelled)) // 4
        taken = sizes[which]
        shift = (np.cumsum(sizes) - sizes)[which] - (np.cumsum(taken) - taken)
        ids = np.frombuffer(b"".join(spelled), dtype=np.int32)[np.arange(int(taken.sum())) + np.repeat(shift, taken)]
        ends = np.concatenate([[0], np.cumsum(np.add.reduceat(taken, starts))]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))


def _in_order(owners: list[np.ndarray], tokens: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Tokens found in several steps, put together word by word."""
    if not owners:
        return np.array([], dtype=np.int64), np.array([], dtype=np.int32)
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return owner[order], np.concatenate(tokens)[order]


def added_tokens(spec: dict) -> dict[str, int]:
    return {t["content"]: t["id"] for t in spec.get("added_tokens", [])}


class Speller:
    """The bytes of every token, to decode with."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        letters = _byte_letters()
        pieces = {i: bytes(letters[c] for c in t) for t, i in spec["model"]["vocab"].items() if all(c in letters for c in t)}
        pieces |= {i: t.encode() for t, i in added_tokens(spec).items()}
        spelled = [pieces.get(i, b"") for i in range(max(pieces) + 1)]
        self._lengths = np.array([len(t) for t in spelled], dtype=np.int64)
        self._starts = np.concatenate([[0], np.cumsum(self._lengths)[:-1]])
        self._bytes = np.frombuffer(b"".join(spelled), dtype=np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes the ids spell; ids outside the vocabulary spell nothing."""
        ids = ids[(ids >= 0) & (ids < len(self._lengths))]
        lengths = self._lengths[ids]
        shift = self._starts[ids] - (np.cumsum(lengths) - lengths)
        return self._bytes[np.arange(int(lengths.sum())) + np.repeat(shift, lengths)].tobytes()

    def decode_all(self, lists: pa.ListArray) -> pa.Array:
        """The text of every list of ids, some hundred lists at a time."""
        values, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy().tolist()
        done = [pa.array([], pa.string())]
        for i in range(0, len(lists), 500):
            some = ends[i : i + 501]
            done.append(pa.array([self.decode(values[a:b]).decode("utf-8", "replace") for a, b in zip(some, some[1:])], pa.string()))
        return pa.concat_arrays(done)


_loaded: dict[tuple[type, int], Vocabulary | Speller] = {}


def _load(kind: type, definition: str):
    """One table per worker process, however many batches it gets."""
    key = kind, hash(definition)
    if key not in _loaded:
        _loaded[key] = kind(definition)
    return _loaded[key]


def read_definition(path: str) -> str:
    """The tokenizer file's text. It is read once, where the query is planned,
    and travels with the job, so executors need no copy of the file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode(text: Column, definition: str) -> Column:
    """The token ids (``array<int>``) of a whole text; null and empty texts
    have none. Added tokens written out in a text become their own ids."""

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        gc.disable()  # the many small lists hold no cycles; walking them again and again takes longer than encoding
        try:
            return _load(Vocabulary, definition).encode_all(texts)
        finally:
            gc.enable()
            pa.default_memory_pool().release_unused()

    return token_ids(text)


def decode(ids: Column, definition: str) -> Column:
    """The text that token ids spell, added tokens included. Bytes that are
    not valid UTF-8 become U+FFFD; null becomes the empty text."""

    @F.arrow_udf("string")
    def spelled(lists: pa.Array) -> pa.Array:
        return _load(Speller, definition).decode_all(lists)

    return spelled(F.coalesce(ids, F.array().cast("array<int>")))


def round_trip(text: Column, definition: str) -> Column:
    """``ids, decoded``: what :func:`encode` gives for a text, and what
    :func:`decode` gives for those ids. Both run in one Python worker, so the
    ids are not sent there again and a task needs half the memory."""

    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def both(texts: pa.Array) -> pa.Array:
        gc.disable()
        try:
            ids = _load(Vocabulary, definition).encode_all(texts)
            return pa.StructArray.from_arrays([ids, _load(Speller, definition).decode_all(ids)], names=["ids", "decoded"])
        finally:
            gc.enable()
            pa.default_memory_pool().release_unused()

    return both(text)
