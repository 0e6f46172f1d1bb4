"""Toxicity by compression distance.

Text compresses better with a dictionary of its own kind. Two zstandard
dictionaries are trained on labelled texts: one on ordinary text, one that
adds the fragments which toxic texts repeat far more often. Every text is
compressed in short windows with both. Ordinary windows come out equally long,
because both dictionaries explain them equally well; a window that the toxic
dictionary shortens holds toxic wording. The bytes saved in the best window and
per length of text are calibrated to a probability on labelled texts that the
dictionaries were not trained on.

Words are compressed by their beginnings, as insults come with many endings and
compounds, and with one byte per letter in all languages written in Latin-1.
"""

from __future__ import annotations

import codecs
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.llm.blocks import text_blocks
from flightlake.llm.samples import held_out, labelled_sample

#: Bytes of the shortest repeat that the compressor uses; fragments are chosen in the same unit.
GRAM = 5
#: Toxic texts that must share a fragment. Rarer ones are mostly chance.
SHARE = 0.03
#: How many times more often than ordinary text toxic text must use a fragment.
EXCESS = 30
WINDOW = 64
LEVEL = 5
THRESHOLD = 0.3

#: Upper bound on the intercept: text that saves nothing is not called toxic, however small the sample.
MOST_WITHOUT_SAVINGS = -2.0


@dataclass(frozen=True)
class ToxicityModel:
    """``ordinary`` and ``toxic`` dictionary contents, and the calibration.

    ``weights``: intercept, weight of the bytes saved in the best window, weight
    of the bytes saved per 1,000 (both as ``log1p``).
    """

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, float, float]


def _grams(data: bytes) -> np.ndarray:
    """Every run of ``GRAM`` bytes as one number."""
    codes = np.frombuffer(data, np.uint8).astype(np.int64)
    size = max(0, len(codes) - GRAM + 1)
    grams = np.zeros(size, np.int64)
    for k in range(GRAM):
        grams = grams << 8 | codes[k : k + size]
    return grams


codecs.register_error("as_utf8", lambda error: (error.object[error.start : error.end].encode("utf-8", "replace"), error.end))
_ENDINGS = re.compile(r"(?<=\S{5})\S+")


def _normal(text: str) -> bytes:
    """The first five letters of every word, each after a space, in lower case."""
    words = " ".join(text.lower().split())
    return f" {_ENDINGS.sub('', words)} ".encode("latin-1", "as_utf8") if words else b""


def _counts(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(np.concatenate([np.zeros(0, np.int64), *parts]), return_counts=True)


def _toxic_fragments(toxic: list[bytes], ordinary: list[bytes]) -> bytes:
    """Fragments that ``SHARE`` of the toxic texts have and that are ``EXCESS`` times as frequent in them.

    A fragment is left out if longer ones already hold all of its parts. The
    most frequent ones stand last, where the compressor refers to them most
    cheaply. Zero bytes keep them apart.
    """
    if not toxic:
        return b""
    own = [_grams(text) for text in toxic]
    known, known_times = _counts([_grams(text) for text in ordinary])
    grams, gram_times = _counts(own)
    _, texts = _counts([np.unique(part) for part in own])
    at = np.minimum(np.searchsorted(known, grams), max(len(known) - 1, 0))
    elsewhere = np.where(known[at] == grams, known_times[at], 0) if len(known) else np.zeros(len(grams))
    rate = gram_times / sum(map(len, toxic))
    is_marked = (texts >= max(3, SHARE * len(toxic))) & (rate >= EXCESS * elsewhere / max(1, sum(map(len, ordinary))))
    marked = grams[is_marked]
    times: Counter[bytes] = Counter()
    for text in toxic:
        at = np.flatnonzero(np.isin(_grams(text), marked))
        for run in np.split(at, np.flatnonzero(np.diff(at) > 1) + 1):
            if len(run):
                times[text[run[0] : run[-1] + GRAM]] += 1
    held: set[int] = set()
    chosen = []
    for fragment in sorted(times, key=lambda f: (-len(f), f)):
        parts = set(_grams(fragment).tolist())
        if parts - held:
            chosen.append(fragment)
            held |= parts
    return b"\0".join([*sorted(chosen, key=lambda f: (times[f], f)), b""])


def _ordinary_dictionary(ordinary: list[bytes], size: int = 6000) -> bytes:
    pieces = [text[k : k + 256] for text in ordinary for k in range(0, len(text), 256)]
    try:
        return zstandard.train_dictionary(size, pieces, k=64, d=8).as_bytes()[-size:]
    except zstandard.ZstdError:  # too little text to choose from: the text itself is the dictionary
        return b"".join(pieces)[-size:]


class WindowLengths:
    """Compressed length of every window of a block under one dictionary."""

    def __init__(self, dictionary: bytes) -> None:
        settings = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, source_size=WINDOW, dict_size=len(dictionary), min_match=GRAM,
            write_content_size=False, write_dict_id=False,
        )
        content = zstandard.ZstdCompressionDict(dictionary or b"\0" * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        content.precompute_compress(compression_params=settings)
        self.compressor = zstandard.ZstdCompressor(compression_params=settings, dict_data=content)

    def __call__(self, data: bytes, windows: np.ndarray) -> np.ndarray:
        held = zstandard.BufferWithSegments(data, windows.tobytes())
        return np.fromiter(map(len, self.compressor.multi_compress_to_buffer(held)), np.int64, len(windows))


def _windows(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of windows of about ``WINDOW`` bytes that end at a space."""
    spaces = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
    cuts = np.searchsorted(spaces, np.arange(WINDOW, len(data), WINDOW))
    cuts = np.unique(spaces[cuts[cuts < len(spaces)]])
    starts = np.append(0, cuts)
    return starts, np.append(cuts, len(data)) - starts


class Scorer:
    def __init__(self, model: ToxicityModel) -> None:
        self.weights = model.weights
        self.ordinary = WindowLengths(model.ordinary)
        self.toxic = WindowLengths(model.toxic + model.ordinary)

    def savings(self, texts: list[str]) -> np.ndarray:
        """Per text ``log1p`` of the bytes that the toxic dictionary saves: in the best window, per 1,000 bytes.

        Texts under 200 bytes count as that long, so that one chance match doesn't weigh too much.
        """
        data = [_normal(text) for text in texts]
        starts, lengths, owners = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        offset = 0
        for k, own in enumerate(data):
            if own:
                at, size = _windows(own)
                starts.append(at + offset), lengths.append(size), owners.append(np.full(len(at), k))
            offset += len(own)
        start, length, owner = map(np.concatenate, (starts, lengths, owners))
        found = np.zeros((len(texts), 2))
        if len(start):
            windows = np.stack([start, length], axis=1)[length > 0].astype(np.uint64)
            owner, block = owner[length > 0], b"".join(data)
            saved = np.maximum(self.ordinary(block, windows) - self.toxic(block, windows), 0)
            np.maximum.at(found[:, 0], owner, saved)
            found[:, 1] = 1000 * np.bincount(owner, saved, len(texts)) / np.maximum(200, [len(own) for own in data])
        return np.log1p(found)

    def __call__(self, texts: list[str]) -> np.ndarray:
        return _probability(self.savings(texts), self.weights)


def _probability(savings: np.ndarray, weights: tuple[float, float, float]) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(weights[0] + savings @ np.array(weights[1:]), -30, 30)))


def _calibrate(savings: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton steps, with a light ridge that keeps it finite."""
    features = np.column_stack([np.ones(len(savings)), savings])
    weights, ridge = np.zeros(3), np.diag([1e-3, 0.1, 0.1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (toxic - chance) - ridge @ weights
        weights = weights + np.linalg.solve((features.T * (chance * (1 - chance))) @ features + ridge, slope)
        if np.abs(slope).max() < 1e-6:
            break
    return min(float(weights[0]), MOST_WITHOUT_SAVINGS), float(weights[1]), float(weights[2])


def fit_toxicity(sample: list[tuple[object, str]]) -> ToxicityModel:
    """Dictionaries from four fifths of the ``(toxic, text)`` sample, calibration from the rest."""
    train = [row for k, row in enumerate(sample) if k % 5]
    ordinary = [_normal(text) for toxic, text in train if not toxic]
    toxic = [_normal(text) for toxic, text in train if toxic]
    model = ToxicityModel(_ordinary_dictionary(ordinary), _toxic_fragments(toxic, ordinary), (0.0, 0.0, 0.0))
    rest = [row for k, row in enumerate(sample) if k % 5 == 0]
    if not toxic or not ordinary or not rest:  # one class only: nothing to tell apart
        return ToxicityModel(model.ordinary, b"", (-5.0, 0.0, 0.0))
    savings = Scorer(model).savings([text for _, text in rest])
    return ToxicityModel(
        model.ordinary, model.toxic, _calibrate(savings, np.array([float(bool(label)) for label, _ in rest]))
    )


def fit_from_labels(
    docs: DataFrame, labels: DataFrame, texts_per_label: int = 3000,
    id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
) -> ToxicityModel:
    """Learns from at most ``texts_per_label`` labelled texts of each kind outside the held-out ids."""
    marks = labels.select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label")).dropDuplicates(["_id"])
    labelled = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(marks, "_id")
    return fit_toxicity(labelled_sample(labelled, texts_per_label, "_id", "_text", "_label"))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``held_out``, ``score`` (0 to 1) and ``predicted`` from its whole text.

    A null or empty text saves nothing and gets the score of ordinary text.
    Rows are scored one by one, repeated ones included, and other columns are
    left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = None
        for rows, texts in text_blocks(batches):
            scorer = scorer or Scorer(shared.value)
            scores = scorer(texts)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(1), pa.array(scores), pa.array((scores >= THRESHOLD).astype(np.int32))],
                [id_col, "held_out", "score", "predicted"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, held_out(id_col).alias("held_out"), F.col(text_col)).mapInArrow(
        run, f"`{id_col}` {kind}, held_out boolean, score double, predicted int"
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The documents not predicted toxic, with all their columns; null and empty texts stay."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    ordered = docs.select(*(c for c in docs.columns if c != text_col), text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = None
        for rows, texts in text_blocks(batches):
            scorer = scorer or Scorer(shared.value)
            yield rows.filter(pa.array(scorer(texts) < THRESHOLD))

    return ordered.mapInArrow(run, ordered.schema).select(*docs.columns)
