"""Packed sequences: nothing lost, limits kept, little padding. All texts and
examples are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from dormetric.llm import bpe, packing, queries

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def sequences(rows):
    """Pieces by sequence, checked to lie one after the other from offset 0."""
    out = defaultdict(list)
    for r in rows:
        out[r.sequence_id].append(r)
    for pieces in out.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == [sum(p.length for p in pieces[:i]) for i in range(len(pieces))]
    return out


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(2)
    odd = [None, "", " ", "one", "one", " " * 300_000 + "x", "x" * 70_000, "end <|endoftext|> more", "żółć 漢字 🙂"]
    return odd + [" ".join(rnd.choice(["alpha", "beta", "Gamma", "12"]) for _ in range(rnd.randrange(1, 900))) for _ in range(400)]


def test_every_id_of_every_text_lies_in_one_piece(spark, tmp_path, texts):
    rows = [(i if i else None, t, i, "?") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, start int, tokens string").repartition(3)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = queries.packed_sequences(spark, str(tmp_path), FILE).collect()
    pieces = defaultdict(list)
    for r in got:
        pieces[r.doc_id].append(r)
    tokenizer = Tokenizer.from_file(FILE)
    tokenizer.no_truncation(), tokenizer.no_padding()
    assert len(pieces) == len(texts)
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        at = 0
        for r in sorted(pieces[i if i else None], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at : at + r.length], dtype="<u4").tobytes())
            at += r.length
        assert at == len(ids)
    lengths = [sum(r.length for r in s) for s in sequences(got).values()]
    assert all(n == 1024 or n < 1024 and n & (n - 1) == 0 for n in lengths)
    assert sum(n < 1024 for n in lengths) <= 3 * 12


def test_examples_stay_whole_within_all_three_limits(spark):
    rnd = random.Random(4)
    rows = [(i, [i] * n, [rnd.random() < i % 3 / 2 for _ in range(n)]) for i in range(1500) for n in [rnd.randrange(1, 60)]]
    odd = [(-1, None, None), (-2, [], []), (-3, [7] * 101, None), (-4, [7] * 60, [True] * 60), (-5, [7, 7], [True]), (-6, [7], [None])]
    df = spark.createDataFrame(rows + odd, "id bigint, tokens array<int>, loss array<boolean>").coalesce(2)
    got = packing.pack_examples(df, limits=packing.Limits(100, 4, 50)).collect()
    bearing = {i: sum(map(bool, loss or [])) for i, _, loss in rows + odd}
    assert sorted(r.id for r in got) == sorted(i for i, ids, _ in rows + odd if ids)
    too_large = {i for i, ids, _ in rows + odd if ids and (len(ids) > 100 or bearing[i] > 50)}
    assert {r.id for r in got if r.sequence_id is None} == too_large > {-3, -4}
    packed = sequences(r for r in got if r.sequence_id is not None)
    for s in packed.values():
        assert len(s) <= 4 and sum(r.length for r in s) <= 100 and sum(bearing[r.id] for r in s) <= 50
    # No packing can need fewer sequences than the scarcest limit asks for.
    placed = [r for s in packed.values() for r in s]
    least = max(sum(r.length for r in placed) / 100, len(placed) / 4, sum(bearing[r.id] for r in placed) / 50)
    assert len(packed) <= 1.1 * least


def test_cut_examples_keep_the_limit_on_loss(spark):
    df = spark.createDataFrame([(1, list(range(500)), [i % 2 == 0 for i in range(500)]), (2, [5] * 70, [True] * 70)], "id bigint, tokens array<int>, loss array<boolean>")
    got = packing.pack_examples(df.coalesce(1), limits=packing.Limits(64, 8, 20), cut=True).collect()
    ids = b"".join(r.tokens for r in sorted(got, key=lambda r: r.start) if r.id == 1)
    assert np.frombuffer(ids, dtype="<u4").tolist() == list(range(500))
    bearing = lambda r: sum((r.start + k) % 2 == 0 for k in range(r.length)) if r.id == 1 else r.length
    assert all(sum(map(bearing, s)) <= 20 for s in sequences(got).values())


def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert packing.pack_texts(docs, bpe.read_definition(FILE)).isEmpty()
