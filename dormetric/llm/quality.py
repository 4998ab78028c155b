"""A quality score from compression.

Two zstandard dictionaries are built, one from text labelled good and one from
text labelled bad. A text close to the good one compresses better with its
dictionary. The difference of the two compressed sizes, per byte of text, is
turned into the share of good documents seen at that difference.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dormetric.llm.labels import labelled_sample

# Blocks are compressed one by one. A compressor learns a long text by itself,
# which would hide what the dictionaries add.
BLOCK = 1_024
PIECE = 128  # bytes of a text that a dictionary takes in a row, about


@dataclass
class QualityModel:
    """Dictionaries with the calibration: scores at increasing differences."""

    good: bytes
    bad: bytes
    differences: list[float] = field(default_factory=list)
    scores: list[float] = field(default_factory=list)
    prior: float = 0.5

    def compressors(self):
        """One compressor per dictionary; they can't be pickled, so workers make their own."""
        return [
            zstandard.ZstdCompressor(level=6, dict_data=d, write_content_size=False, write_dict_id=False)
            for d in (zstandard.ZstdCompressionDict(x, dict_type=zstandard.DICT_TYPE_RAWCONTENT) for x in (self.good, self.bad))
        ]


def difference(text: str, compressors) -> float:
    """Bytes saved by the good dictionary over the bad one, per byte of the whole text."""
    data = text.encode("utf-8", "replace")
    good, bad = compressors
    blocks = [data[i : i + BLOCK] for i in range(0, len(data), BLOCK)]
    return sum(len(bad.compress(b)) - len(good.compress(b)) for b in blocks) / max(len(data), 1)


def _dictionary(texts: list[str], size: int) -> bytes:
    """Equal shares of all texts, in pieces spread evenly over each. What short
    texts leave free goes to the others; ``size`` bytes are the limit in all."""
    data = [t.encode("utf-8", "replace") for t in texts]
    left, share = max(size - len(data), 0), 0
    for i, n in enumerate(sorted(map(len, data))):
        share = max(share, left // (len(data) - i))
        if n > share:
            break
        left -= n
    count = max(share // PIECE, 1)
    width = share // count
    parts = []
    for i, text in enumerate(data):
        if len(text) <= share:
            parts.append(text)
            continue
        room = len(text) - width
        # A single piece stands at another place in each text.
        starts = [room * j // (count - 1) for j in range(count)] if count > 1 else [room * (i % 8) // 7]
        parts.append(b"".join(text[a : a + width] for a in starts))
    return b"\n".join(parts)[:size]


def _isotonic(x: np.ndarray, y: np.ndarray) -> tuple[list[float], list[float]]:
    """The closest non-decreasing curve through labels ordered by ``x``."""
    blocks: list[list[float]] = []  # mean label, weight, sum of x
    for a, b in sorted(zip(x.tolist(), y.tolist())):
        blocks.append([b, 1.0, a])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            m, w, s = blocks.pop()
            n, v, r = blocks.pop()
            blocks.append([(m * w + n * v) / (w + v), w + v, s + r])
    # One imagined case of each kind keeps small blocks from certainty.
    return [s / w for _, w, s in blocks], [(m * w + 0.5) / (w + 1) for m, w, _ in blocks]


def fit(texts: list[str], labels: list[int], dictionary_bytes: int = 262_144) -> QualityModel:
    """Dictionaries from every second text, the calibration from the others.
    Each dictionary holds at most ``dictionary_bytes``, shared by all its texts.
    Without examples of both kinds every text gets their share, or 0.5."""
    y = np.array(labels, dtype=float)
    model = QualityModel(b"", b"", prior=float(y.mean()) if len(y) else 0.5)
    if len(set(labels)) < 2:
        return model
    order = np.argsort(y, kind="stable")
    first, second = order[::2], order[1::2]
    model.good = _dictionary([texts[i] for i in first if y[i]], dictionary_bytes)
    model.bad = _dictionary([texts[i] for i in first if not y[i]], dictionary_bytes)
    compressors = model.compressors()
    x = np.array([difference(texts[i], compressors) for i in second])
    model.differences, model.scores = _isotonic(x, y[second])
    return model


def fit_from_tables(docs: DataFrame, labels: DataFrame, per_class: int = 2_000, max_chars: int = 20_000) -> QualityModel:
    """A model from at most ``per_class`` documents of each quality, none over ``max_chars``."""
    return fit(*labelled_sample(docs, labels, "quality", per_class, max_chars))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Between 0 and 1, higher for better text. Whole texts of any length are
    read; empty and null texts get the share of good examples."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if not model.differences:
            return pa.array(np.full(len(texts), model.prior))
        compressors = model.compressors()
        x = np.array([difference(t.as_py(), compressors) if t.is_valid and len(t.as_buffer()) else np.nan for t in texts])
        return pa.array(np.where(np.isnan(x), model.prior, np.interp(x, model.differences, model.scores)))

    return score(text)
