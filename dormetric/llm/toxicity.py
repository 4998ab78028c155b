"""A toxicity score from a support vector machine with a string kernel.

Two expressions are alike when they share subsequences of three characters,
gaps allowed at a discount, so an insult stays close to itself with characters
inserted, dropped or spaced out. The kernel is approximated by its values
against landmark expressions (Nyström), where a linear machine is trained.
Its decision is then a sum over the subsequences of an expression, kept as one
table of weights, and scoring a text is array look-ups along its characters.

Labels belong to documents, while insults stand in single sentences. A
sentence is as toxic as its worst expression and a document as its worst
sentence; training repeatedly picks the expressions that mark the toxic
documents and never the others.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dormetric.llm.labels import labelled_rows

CLASSES = 128  # of characters; class 0 is the border of an expression, the last one a mark between texts
BETWEEN = "\ue000"
LOOKALIKES = dict(zip("013457", "oieast"))  # digits written for letters
DECAY = 0.6  # for each character skipped
# Distances from the first to the second and third character of a subsequence.
STEPS = [(1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4)]
STRETCH = 400_000  # characters scored at a time


def _character_classes() -> np.ndarray:
    """The class of each 16-bit character: 0 for white space, -1 for signs,
    which are skipped, and one of the others for letters and digits."""
    table = np.full(65_536, -1, dtype=np.int32)
    for i in range(65_536):
        c = chr(i)
        if c.isspace():
            table[i] = 0
        elif c.isalnum():
            i_read = ord(LOOKALIKES.get(c, c))
            table[i] = 1 + i_read - 97 if 97 <= i_read <= 122 else 27 + i % (CLASSES - 28)
    table[ord(BETWEEN)] = CLASSES - 1
    return table


_classes: list[np.ndarray] = []


def expressions(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The character classes of a text with one border around each expression,
    and where each expression starts. Letters standing alone in a row
    (``i d i o t``) are read as one expression."""
    if not _classes:
        _classes.append(_character_classes())
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    c = _classes[0][np.where(codes < 65_536, codes, 0x4E00)]
    c = np.concatenate([[0], c[c >= 0], [0]])
    c = c[np.concatenate([[True], (c[1:] != 0) | (c[:-1] != 0)])]
    borders = np.flatnonzero(c == 0)
    single = np.diff(borders) == 2
    joined = borders[1:-1][single[1:] & single[:-1]]
    if len(joined):
        c = np.delete(c, joined)
        borders = np.flatnonzero(c == 0)
    return c, borders[:-1]


def subsequences(c: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each way of skipping: the positions of the middle characters, the
    codes of the subsequences, and their weight. None reaches past a border."""
    border = np.cumsum(c == 0)
    for second, third in STEPS:
        n = len(c) - third
        if n <= 0:
            continue
        whole = np.flatnonzero((border[third - 1 : third - 1 + n] == border[:n]) & (c[second : second + n] != 0))
        codes = (c[whole] * CLASSES + c[whole + second]) * CLASSES + c[whole + third]
        yield whole + second, codes, DECAY ** (third - 2)


@dataclass
class ToxicityModel:
    """The machine as a weight per subsequence, with its calibration."""

    weights: np.ndarray
    bias: float = 0.0
    slope: float = 0.0
    offset: float = 0.0

    def worst(self, texts: list[str | None]) -> np.ndarray:
        """The decision for the most toxic expression of each text, at least -1."""
        most = np.full(len(texts), -1.0)
        mark = f" {BETWEEN}{BETWEEN} "
        for owners, parts in _stretches(texts):
            c, starts = expressions(mark + mark.join(parts))
            total, size = np.zeros(len(c), dtype=np.float32), np.zeros(len(c), dtype=np.float32)
            for at, codes, weight in subsequences(c):
                total[at] += weight * self.weights[codes]
                size[at] += weight * weight
            decision = np.add.reduceat(total, starts) / np.sqrt(np.maximum(np.add.reduceat(size, starts), 1e-6)) + self.bias
            marks = np.flatnonzero(c[starts + 1] == CLASSES - 1)
            decision[marks] = -1.0
            np.maximum.at(most, owners, np.maximum.reduceat(decision, marks))
        return most

    def score(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * self.worst(texts) + self.offset)))


def _stretches(texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """Whole texts, many short ones together and long ones in parts that end
    at white space, with the number of the text each part belongs to."""
    owners, parts, chars = [], [], 0
    for i, text in enumerate(texts):
        text, at = (text or "").replace(BETWEEN, " "), 0
        while at < len(text):
            end = at + STRETCH
            if end < len(text):
                space = re.compile(r"\s").search(text, end)
                end = space.end() if space else len(text)
            owners.append(i)
            parts.append(text[at:end])
            chars += len(parts[-1])
            at = end
            if chars >= STRETCH:
                yield owners, parts
                owners, parts, chars = [], [], 0
    if parts:
        yield owners, parts


def _features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word numbers in order, subsequence codes and values, scaled as
    :meth:`ToxicityModel.worst` scales them. Words have two letters or more."""
    c, starts = expressions(" ".join(words))
    word = np.cumsum(c == 0) - 1
    found = [(word[at], codes, np.full(len(at), weight)) for at, codes, weight in subsequences(c)]
    owner, codes, values = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(owner, kind="stable")
    size = np.bincount(owner, values**2, minlength=len(starts))
    return owner[order], codes[order], (values / np.sqrt(np.maximum(size, 1e-6))[owner])[order]


def _kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Similarity of every word with every landmark."""
    at, codes, values = _features(landmarks)
    own, row = np.unique(codes, return_inverse=True)
    table = np.zeros((len(own), len(landmarks)), dtype=np.float32)
    np.add.at(table, (row, at), values)
    out = np.zeros((len(words), len(landmarks)), dtype=np.float32)
    for start in range(0, len(words), 1_000):
        owner, codes, values = _features(words[start : start + 1_000])
        row = np.minimum(np.searchsorted(own, codes), len(own) - 1)
        known = own[row] == codes
        owner, row, values = owner[known], row[known], values[known].astype(np.float32)
        if len(owner):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            out[start + owner[first]] = np.add.reduceat(table[row] * values[:, None], first)
    return out


def _train_linear(x: np.ndarray, y: np.ndarray, cost: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """A linear machine with squared hinge loss, by Newton steps on the
    examples inside the margin. The last weight is the bias."""
    x = np.hstack([x, np.ones((len(x), 1))]).astype(float)
    w = np.zeros(x.shape[1])
    for _ in range(30):
        inside = y * (x @ w) < 1
        a = x[inside] * cost[inside, None]
        new = np.linalg.solve(a.T @ x[inside] + ridge * np.eye(x.shape[1]), a.T @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def _marks(docs: list[set[str]], labels: list[int], most: int, each: int = 4) -> list[str]:
    """Words that mark toxic texts: those beginning with a stem found in toxic
    texts and in no more than a stray clean one. The stem in most toxic texts
    comes first, and a text counts until ``each`` stems explain it. Copies of a
    text count once, or words that merely travel with an insult would rise."""
    stems, seen = [], set()
    same: dict[str, str] = {}  # one string for all equal stems, which saves much memory
    for words, label in zip(docs, labels):
        key = tuple(sorted(words, key=lambda w: zlib.crc32(w.encode()))[:3])
        if key not in seen or not label:
            stems.append((label, {same.setdefault(s, s) for w in words for s in (w[:4], w[:5], w[:6], w[:40])}))
        seen.add(key)
    clean = Counter(s for label, own in stems if not label for s in own)
    left = [own for label, own in stems if label]
    n_clean, n_toxic = len(stems) - len(left), len(left)
    count = Counter(s for own in left for s in own)
    # So many texts that chance would hardly have made all of them toxic.
    least = max(2, 0.015 * n_toxic, np.log(0.02) / np.log(n_toxic / (n_toxic + n_clean)))
    usable = {s for s, k in count.items() if k >= least and clean[s] * n_toxic <= 0.01 * k * n_clean}
    open_texts = [[own & usable, each] for own in left]
    chosen: list[str] = []
    while len(chosen) < most:
        count = Counter(s for own, _ in open_texts for s in own)
        # Of stems in equally many texts, the shortest covers the most forms.
        best = min(count, key=lambda s: (-count[s], len(s), s), default=None)
        if best is None or count[best] < least:
            break
        chosen.append(best)
        for text in open_texts:
            if best in text[0]:
                text[0] = {s for s in text[0] if not s.startswith(best) and not best.startswith(s)}
                text[1] -= 1
        open_texts = [t for t in open_texts if t[1] and t[0]]
    begin = tuple(chosen)
    words = Counter(w for own, label in zip(docs, labels) if label for w in own if begin and w.startswith(begin))
    return sorted(words, key=lambda w: (-words[w], w))


def _disguised(words: list[str]) -> list[str]:
    """The words with a letter put in or doubled, as insults are written to pass filters."""
    long = [w for w in words if len(w) >= 5]
    return [w[:i] + x + w[i:] for w in long for i, x in ((2, "x"), (3, "e"), (3, w[3]), (len(w) - 1, "h"))]


def _spread(words: list[str], most: int) -> list[str]:
    return words[:: max(1, -(-len(words) // most))]


def fit(texts: list[str], labels: list[int], landmarks: int = 300, most_words: int = 10_000) -> ToxicityModel:
    """A model from labelled texts. With examples of one kind only, or nothing
    that tells the kinds apart, every text gets the share of toxic ones."""
    model = ToxicityModel(np.zeros(CLASSES**3, dtype=np.float32))
    share = (sum(labels) + 0.5) / (len(labels) + 1)
    model.offset = float(np.log(share / (1 - share)))
    same: dict[str, str] = {}
    docs = [{same.setdefault(w, w) for w in re.findall(r"[^\W_]{2,40}", t.lower())} for t in texts]
    marks = _marks(docs, labels, landmarks // 2) if len(set(labels)) == 2 else []
    clean = sorted({w for own, label in zip(docs, labels) if not label for w in own} - set(marks))
    if not marks or not clean:
        return model
    marks = list(dict.fromkeys(marks[:most_words] + _disguised(marks[:landmarks])))
    others = _spread(clean, most_words)
    for last in (False, True):
        z = _spread(marks, landmarks // 2) + _spread(others, landmarks // 2)
        kzz = _kernel(z, z).astype(float)
        values, vectors = np.linalg.eigh((kzz + kzz.T) / 2)
        keep = values > 1e-3 * values.max()
        whiten = vectors[:, keep] / np.sqrt(values[keep])
        x = _kernel(marks + others, z) @ whiten
        y = np.concatenate([np.ones(len(marks)), -np.ones(len(others))])
        w = _train_linear(x, y, np.where(y > 0, 0.5 / len(marks), 0.5 / len(others)) * 1_000)
        at, codes, values = _features(z)
        model.weights[:] = np.bincount(codes, values * (whiten @ w[:-1])[at], minlength=CLASSES**3)
        model.bias = float(w[-1])
        if not last:  # once more, with the clean words that look most like insults
            decision = _decisions(model, clean)
            hard = [clean[i] for i in np.argsort(-decision, kind="stable")[: most_words // 2]]
            others = sorted(set(_spread(clean, most_words // 2)) | set(hard))
    _calibrate(model, model.worst(texts), np.array(labels, dtype=float))
    return model


def _decisions(model: ToxicityModel, words: list[str]) -> np.ndarray:
    owner, codes, values = _features(words)
    return np.bincount(owner, values * model.weights[codes], minlength=len(words)) + model.bias


def _calibrate(model: ToxicityModel, x: np.ndarray, y: np.ndarray) -> None:
    """Logistic regression of the labels on the decisions, lightly damped."""
    a = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-a @ w))
        step = np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + 0.002 * np.eye(2), a.T @ (y - p) - 0.002 * w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    model.slope, model.offset = max(float(w[0]), 0.0), float(w[1])


def fit_from_tables(docs: DataFrame, labels: DataFrame, per_class: int = 2_000, max_chars: int = 20_000) -> ToxicityModel:
    """A model from at most ``per_class`` documents of each label, none over
    ``max_chars``. One task of an executor learns it; only the finished model
    comes to the driver."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for b in batches for r in zip(*(c.to_pylist() for c in b.columns))]
        rows.sort(key=lambda r: (str(r[0]), r[2]))
        model = fit([text for _, _, text in rows], [label for _, label, _ in rows])
        values = [[model.weights.tobytes()], [model.bias], [model.slope], [model.offset]]
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in values], names=["weights", "bias", "slope", "offset"])

    sample = labelled_rows(docs, labels, "toxic", per_class, max_chars).repartition(1)
    learned = sample.mapInArrow(learn, "weights binary, bias double, slope double, offset double").first()
    if learned is None:  # an empty sample reaches no task
        return fit([], [])
    return ToxicityModel(np.frombuffer(learned["weights"], dtype=np.float32), *learned[1:])


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Between 0 and 1, higher for more toxic text. Every word of a text is
    read; texts without words, empty and null ones get the lowest decision."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts.to_pylist()), pa.float64())

    return score(text)
