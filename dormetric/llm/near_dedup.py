"""Near duplicates: MinHash bands, odd sketches and a check on full sets.

Texts whose shingle sets are equal are one class. Classes meet in buckets of
equal MinHash bands. A sketch of 512 parity bits, in which every MinHash sample
flips one, tells by its differing bits which meetings are worth checking; those
are compared on their full sets. Within large buckets a longer parity bitmap of
the full sets rules out pairs for certain before any is written.

Groups are found without comparing all their members. First come the pairs that
are alone in a bucket, and each class with the closest of those that come first in
its buckets. Then larger buckets are searched for classes that are still apart. So
a bucket of many copies costs little more than its size, and every pair the bands
bring together is either linked, connected through others, or refuted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dormetric.llm.shingles import mix, shingle_sets
from dormetric.session import materialize

# At a similarity of 0.8, a pair misses all 32 bands of 5 samples three times in a million.
BANDS, ROWS = 32, 5
SAMPLES = BANDS * ROWS
BITS = 512
PACK = 1_000
PARITY_BITS = 4_096
_FACTORS = np.random.default_rng(7).integers(0, 2**63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SKETCH = [f"s{i}" for i in range(BITS // 64)]
_SIGNATURE = "struct<n:bigint,h1:bigint,h2:bigint,bands:array<bigint>," + ",".join(f"{s}:bigint" for s in _SKETCH) + ">"


def _samples(shingles: np.ndarray) -> np.ndarray:
    """The smallest of the set's hashes under each of the hash functions."""
    out = np.full(SAMPLES, np.iinfo(np.uint64).max, dtype=np.uint64)
    with np.errstate(over="ignore"):
        for i in range(0, len(shingles), 2_048):
            np.minimum(out, (_FACTORS[:, None] * shingles[None, i : i + 2_048]).min(axis=1), out=out)
    return out


def _most_differing_bits(similarity: float) -> int:
    """Differing sketch bits that a pair at ``similarity`` exceeds about once in
    a hundred thousand times: 4.5 standard deviations of the equal samples and
    of the bits they flip."""
    equal = SAMPLES * similarity - 4.5 * (SAMPLES * similarity * (1 - similarity)) ** 0.5
    flips = 2 * (SAMPLES - max(equal, 0))
    return int(BITS / 2 * (1 - np.exp(-2 * flips / BITS)) + 2 * flips**0.5 / 2)


def signatures(text: Column, words: int) -> Column:
    """Set size, 128-bit hash of the set, band keys and odd sketch of a text."""

    @F.arrow_udf(_SIGNATURE)
    def signature(texts: pa.Array) -> pa.Array:
        n = len(texts)
        sizes, whole = np.zeros(n, np.int64), np.zeros((n, 2), np.uint64)
        samples = np.zeros((n, SAMPLES), np.uint64)
        with np.errstate(over="ignore"):
            for i, shingles in enumerate(shingle_sets(texts, words)):
                sizes[i] = len(shingles)
                if len(shingles):
                    whole[i] = shingles.sum(dtype=np.uint64), mix(shingles ^ np.uint64(0x5DEECE66D)).sum(dtype=np.uint64)
                    samples[i] = _samples(shingles)
            bands = np.zeros((n, BANDS), np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
            for r in range(ROWS):
                bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + samples[:, r::ROWS])
            place = (mix(samples + np.arange(SAMPLES, dtype=np.uint64)) % np.uint64(BITS)).astype(np.int64)
        flips = np.bincount((place + np.arange(n)[:, None] * BITS).ravel(), minlength=n * BITS).reshape(n, BITS) & 1
        sketch = np.packbits(flips.astype(np.uint8), axis=1).view(np.int64)
        return pa.StructArray.from_arrays(
            [
                pa.array(sizes), pa.array(whole[:, 0].view(np.int64) if n else sizes), pa.array(np.ascontiguousarray(whole[:, 1]).view(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32)), pa.array(bands.view(np.int64).ravel())),
                *[pa.array(np.ascontiguousarray(sketch[:, i])) for i in range(BITS // 64)],
            ],
            names=["n", "h1", "h2", "bands", *_SKETCH],
        )

    return signature(text)


def shingle_hashes(text: Column, words: int) -> Column:
    """The full set of a text's shingles as sorted hashes, and the parity of
    how many fall on each of :data:`PARITY_BITS` places."""

    @F.arrow_udf("struct<shingles:array<bigint>,parity:array<bigint>>")
    def hashes(texts: pa.Array) -> pa.Array:
        sets = list(shingle_sets(texts, words))
        ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
        parity = np.zeros((len(sets), PARITY_BITS // 8), np.uint8)
        for i, s in enumerate(sets):
            parity[i] = np.packbits((np.bincount((s % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1).astype(np.uint8))
        words_each = PARITY_BITS // 64
        return pa.StructArray.from_arrays(
            [
                pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64))),
                pa.ListArray.from_arrays(pa.array(np.arange(0, len(sets) * words_each + 1, words_each, dtype=np.int32)), pa.array(parity.view(np.int64).ravel())),
            ],
            names=["shingles", "parity"],
        )

    return hashes(text)


def _pairs_apart(most_bits: int, similarity: float, nearest: bool):
    """Pairs of members of two packs that are in different groups and may be
    similar enough; with ``nearest`` only each member's closest such partner, and
    whether that passes over any (``more``).

    Every place where two parity bitmaps differ is a shingle that only one of
    the sets has, so too many of them refute a pair.
    """
    # Sets of a and b shingles are similar when they differ in this share of a + b at most.
    share = (1 - similarity) / (1 + similarity) + 1e-9

    @F.arrow_udf("struct<pairs:array<struct<a:bigint,b:bigint>>,more:boolean>")
    def pairs(left: pa.Array, right: pa.Array) -> pa.Array:
        out, more = [], []
        for x, y in zip(left, right):
            (ids, groups, sizes, sketch, parity), (ids2, groups2, sizes2, sketch2, parity2) = (_members(z.values) for z in (x, y))
            differ = np.zeros((len(ids), len(ids2)), dtype=np.int16)
            for i in range(BITS // 64):
                differ += np.bitwise_count(sketch[:, i, None] ^ sketch2[None, :, i])
            i, j = np.nonzero((differ <= most_bits) & (groups[:, None] != groups2[None, :]))
            apart = np.zeros(len(i), dtype=np.int64)
            for k in range(PARITY_BITS // 64):
                apart += np.bitwise_count(parity[i, k] ^ parity2[j, k])
            close = np.flatnonzero(apart <= share * (sizes[i] + sizes2[j]))
            found = len(close)
            if nearest:
                close = close[np.argsort(apart[close], kind="stable")]
                close = np.union1d(close[np.unique(i[close], return_index=True)[1]], close[np.unique(j[close], return_index=True)[1]])
            more.append(len(close) < found)
            a, b = ids[i[close]], ids2[j[close]]
            out.append(np.unique(np.column_stack([np.minimum(a, b), np.maximum(a, b)]), axis=0))
        ends = np.concatenate([[0], np.cumsum([len(p) for p in out])]).astype(np.int32)
        both = np.concatenate([np.zeros((0, 2), np.int64), *out])
        lists = pa.ListArray.from_arrays(
            pa.array(ends), pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(both[:, k])) for k in (0, 1)], names=["a", "b"])
        )
        return pa.StructArray.from_arrays([lists, pa.array(more, pa.bool_())], names=["pairs", "more"])

    return pairs


def _members(pack: pa.StructArray) -> tuple[np.ndarray, ...]:
    ids, groups, sizes = (pack.field(c).to_numpy() for c in ("id", "grp", "n"))
    sketch = np.column_stack([pack.field(s).to_numpy() for s in _SKETCH]).view(np.uint64)
    return ids, groups, sizes, sketch, pack.field("parity").flatten().to_numpy().view(np.uint64).reshape(len(ids), -1)


def _linked(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Those pairs ``a, b`` whose full sets are similar enough, as links ``p, q``."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    common = F.size(F.array_intersect("left", "right"))
    percent = int(round(100 * similarity))
    union = F.size("left") + F.size("right") - common
    return pairs.join(left, "a").join(right, "b").where(100 * common >= percent * union).select(F.col("a").alias("p"), F.col("b").alias("q"))


def near_duplicates(
    docs: DataFrame, words: int = 5, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id, n_shingles, component_id, kept``, one row per row of ``docs``.

    Two texts are linked when their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``similarity`` (in whole percent). A
    component is all that links reach; its smallest id names it and stays.
    Null, empty and blank texts have no shingles and are linked with nothing.
    Ids are integers; rows with a null id stay alone. Rows repeating an id are
    one document. An empty table stays empty; other columns are ignored.
    """
    signed = materialize(
        docs.select(F.col(id_col).cast("long").alias("id"), signatures(F.col(text_col), words).alias("s")).select("id", "s.*")
    )
    usable = signed.where("n > 0 and id is not null")
    classes = usable.groupBy("h1", "h2", "n").agg(F.min("id").alias("rep"))
    reps = materialize(usable.join(classes.select(F.col("rep").alias("id")), "id", "left_semi").dropDuplicates(["id"]))

    # Buckets with company, each with its smallest class. Aggregates are written
    # before they are joined, so that Spark can split the rows of a hot key.
    keys = reps.select("id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("members")).where("members > 1")
    buckets = materialize(keys.join(materialize(shared), "key"))
    sketches = reps.select("id", *_SKETCH)
    met = buckets.select("id").distinct()
    sets = materialize(
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .join(met, "id", "left_semi")
        .select("id", shingle_hashes(F.col("text"), words).alias("s")).select("id", "s.*")
        .dropDuplicates(["id"])
    )

    most_bits = _most_differing_bits(similarity)
    differ = sum((F.bit_count(F.col(s).bitwiseXOR(F.col(f"f_{s}"))) for s in _SKETCH), F.lit(0))
    meetings = buckets.where("id <> first").groupBy("id", "first").agg((F.min("members") == 2).alias("alone"))
    stars = materialize(
        meetings
        .join(sketches, "id")
        .join(sketches.select(F.col("id").alias("first"), *[F.col(s).alias(f"f_{s}") for s in _SKETCH]), "first")
        .select("id", "first", "alone", differ.alias("differ")).where(F.col("differ") <= most_bits)
    )
    closest = stars.where("not alone").groupBy("id").agg(F.min_by("first", "differ").alias("first"))
    checked = stars.where("alone").select("id", "first").unionByName(closest).select(F.col("first").alias("a"), F.col("id").alias("b"))
    groups = _merged(met.withColumn("grp", F.col("id")), _linked(checked, sets, similarity))
    # First the closest pairs still apart, which joins nearly all that belong together, then every other.
    crowded = buckets.where("members > 2")
    for nearest in (True, False):
        placed = materialize(crowded.join(groups, "id").select("key", "id", "grp", "members"))
        mixed = _mixed(placed)
        if mixed.isEmpty():
            break
        marks = sketches.join(sets.select("id", F.size("shingles").cast("long").alias("n"), "parity"), "id")
        compared = materialize(_compared(placed.join(mixed, "key"), marks, _pairs_apart(most_bits, similarity, nearest)))
        apart = compared.select(F.explode("pairs").alias("p")).select("p.a", "p.b").distinct()
        name = lambda old: groups.select(F.col("id").alias(old), F.col("grp").alias(f"{old}_grp"))
        links = _linked(apart, sets, similarity).join(name("p"), "p").join(name("q"), "q")
        groups = _merged(groups, links.select(F.col("p_grp").alias("p"), F.col("q_grp").alias("q")))
        # Where no pair was passed over, all are settled.
        crowded = crowded.join(compared.where("more").select("key").distinct(), "key", "left_semi")
    named = classes.join(groups.select(F.col("id").alias("rep"), "grp"), "rep", "left").select(
        "h1", "h2", F.col("n").alias("size"), F.coalesce("grp", "rep").alias("component")
    )
    own = signed.select("id", "h1", "h2", "n")
    same = (own["h1"] == named["h1"]) & (own["h2"] == named["h2"]) & (own["n"] == named["size"]) & own["id"].isNotNull()
    component = F.coalesce("component", "id")
    return own.join(named, same, "left").select(
        "id", F.col("n").alias("n_shingles"), component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")
    )


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``id, grp`` after joining all groups that ``links`` (group names ``p, q``)
    connect. A group is named by its smallest id.

    Every group hooks onto the smallest one it is linked with, if that is smaller,
    and then takes the name at the end of its chain of hooks. Links that still lead
    from one group to another do the same again, until there are none.
    """
    edges = _between(links)
    while not edges.isEmpty():
        hooks = materialize(edges.groupBy("high").agg(F.min("low").alias("up")))
        while True:
            further = hooks.select(F.col("high").alias("up"), F.col("up").alias("top"))
            if hooks.join(further, "up", "left_semi").isEmpty():
                break
            hooks = materialize(hooks.join(further, "up", "left").select("high", F.coalesce("top", "up").alias("up")))
        to = lambda old, new: hooks.select(F.col("high").alias(old), F.col("up").alias(new))
        groups = materialize(groups.join(to("grp", "up"), "grp", "left").select("id", F.coalesce("up", "grp").alias("grp")))
        edges = _between(
            edges.join(to("high", "p"), "high").join(to("low", "q"), "low", "left").select("p", F.coalesce("q", "low").alias("q"))
        )
    return groups


def _between(pairs: DataFrame) -> DataFrame:
    """The pairs of different groups ``p, q``, each once, larger one first."""
    return materialize(pairs.where("p <> q").select(F.greatest("p", "q").alias("high"), F.least("p", "q").alias("low")).distinct())


def _mixed(placed: DataFrame) -> DataFrame:
    """Keys of buckets that hold more than one group."""
    spread = placed.groupBy("key").agg(F.min("grp").alias("low"), F.max("grp").alias("high"))
    return materialize(spread.where("low < high").select("key"))


def _compared(placed: DataFrame, marks: DataFrame, pairs_apart) -> DataFrame:
    """``key, pairs, more`` of :func:`_pairs_apart` for buckets given as rows ``key,
    id, grp, members``, the last being the bucket's size.

    Large buckets are cut into packs of about :data:`PACK` members, and two packs are
    compared at once, so no task holds a whole one. A group that fills packs has its
    own, which are not compared with each other: a bucket of many copies of one text
    with a few strangers costs little more than its size.
    """
    held = materialize(placed.where(F.col("members") > PACK).groupBy("key", "grp").agg(F.count(F.lit(1)).alias("held")))
    crowds = held.where(F.col("held") > PACK)
    strangers = materialize(held.where(F.col("held") <= PACK).groupBy("key").agg(F.sum("held").alias("strangers")))
    crowd = F.col("held").isNotNull()
    place = F.struct(
        crowd.alias("crowd"),
        F.when(crowd, F.col("grp")).otherwise(0).alias("grp"),
        F.pmod(F.xxhash64("id"), F.ceil(F.coalesce("held", "strangers", F.lit(1)) / PACK)).alias("number"),
    )
    packs = materialize(
        placed.join(crowds, ["key", "grp"], "left").join(strangers, "key", "left")
        .select("key", "id", "grp", (F.col("members") > PACK).alias("cut"), place.alias("place")).join(marks, "id")
        .groupBy("key", "cut", "place").agg(F.collect_list(F.struct("id", "grp", "n", "parity", *_SKETCH)).alias("members"))
    )
    other = packs.where("cut").select("key", F.col("place").alias("other"), F.col("members").alias("others"))
    met = packs.where("cut").join(other, "key").where(
        "place <= other and not (place.crowd and other.crowd and place.grp = other.grp)"
    )
    whole = packs.where("not cut").select("key", "members", F.col("members").alias("others"))
    both = whole.unionByName(met.select("key", "members", "others"))
    return both.select("key", pairs_apart(F.col("members"), F.col("others")).alias("c")).select("key", "c.*")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One document of each group, with all its columns. Ids must be unique."""
    gone = near_duplicates(docs, id_col=id_col, text_col=text_col, **options).where("not kept").select(F.col("id").alias(id_col))
    return docs.join(gone, id_col, "left_anti")
