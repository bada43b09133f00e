"""Toxicity by compression distance.

A Zstandard dictionary is trained on ordinary texts, and a second one holds, beside that, the
fragments that toxic texts have and ordinary ones lack.  A window of text that the second one
compresses better by some bytes resembles what only toxic texts hold.  How much is saved, and in
how many windows, gives a calibrated probability.

Fragments are chosen by how much more often toxic texts have them, not by how often they occur:
insults are rare in toxic texts too, and a dictionary of frequent text has no room for them.

A window is three words in a row, written as its overlapping runs of three letters: written
plainly, a short word is too cheap for a dictionary to save anything.  Windows are compared where
one of their words alone already saves something; what a word saves is remembered, so ordinary
text costs little.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm.common import WORD, documents
from txnlake.sources.tables import read_table

# Labelled texts that are used for training and calibration, at most.
MAX_SAMPLE = 12_000
DICTIONARY_BYTES = 16_384
# Texts are cut into pieces of this size for the training of a dictionary.
SAMPLE_BYTES = 512
WINDOW_WORDS = 3
# Bytes to be saved on a word for the windows around it to be compared.
SUSPECT_BYTES = 2
# Windows are counted by the bytes saved on them.
LEVELS = (2, 4, 7)
# Fragments are put together from runs of this many bytes.
RUN_BYTES = 6
# Toxic texts in which a run follows the same bytes, this many, count once: they are copies.
CONTEXT_BYTES = 32
FEWEST_TEXTS = 3
# Log-likelihood ratio from which a run is taken as typical of toxic texts.  A sample has some
# hundred thousand different runs, of which hardly one gets there by chance.
TELLING = 15.0
# Of overlapping runs, those with less than this share of the best one's ratio are left out.
OVERLAP_SHARE = 0.5
# The weights of a text's features where no labelled text is at hand to fit them on.
UNFITTED_WEIGHTS = [-2.0, 0.2, 0.0, 0.0, 0.0, 0.0, 0.0]
PREDICT_FROM = 0.3
# Parts of the sample, each calibrated with dictionaries from the others.
FOLDS = 2
REMEMBERED_WORDS = 300_000
WORDS = re.compile(WORD.encode())


class Model(NamedTuple):
    """The ordinary and the toxic dictionary, and the weights of a text's features."""

    dictionaries: tuple[bytes, bytes]
    weights: list[float]


def plain(words: list[bytes]) -> bytes:
    """Words in lower case with one space around each."""
    return b" " + b" ".join(words).lower() + b" "


def letters(text: bytes) -> bytes:
    """A text as its overlapping runs of three bytes."""
    return b"".join([text[i:i + 3] for i in range(len(text) - 2)])


class WindowMeter:
    """Measures how much better the toxic dictionary compresses the windows of a text."""

    def __init__(self, dictionaries: tuple[bytes, bytes]):
        options = zstandard.ZstdCompressionParameters.from_level(
            3, window_log=17, write_content_size=False, write_dict_id=False, format=zstandard.FORMAT_ZSTD1_MAGICLESS)
        self.ordinary, self.toxic = (
            zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d), compression_params=options) for d in dictionaries)
        self.known: dict[bytes, int] = {}

    def saved(self, words: list[bytes]) -> int:
        """Bytes that the toxic dictionary saves on a window; 0 if it saves none."""
        window = letters(plain(words))
        return max(0, len(self.ordinary.compress(window)) - len(self.toxic.compress(window)))

    def is_suspect(self, word: bytes) -> bool:
        saved = self.known.get(word)
        if saved is None:
            if len(self.known) >= REMEMBERED_WORDS:
                self.known.clear()
            saved = self.known[word] = self.saved([word])
        return saved >= SUSPECT_BYTES

    def features(self, text: bytes) -> list[float]:
        """A constant, the most saved on one window and on three, and the number of windows at each
        level and their share of the text at the lowest one, on logarithmic scales."""
        words = WORDS.findall(text)
        starts = {start for at, word in enumerate(words) if self.is_suspect(word)
                  for start in range(max(0, at - WINDOW_WORDS + 1), at + 1)}
        saved = sorted((self.saved(words[at:at + WINDOW_WORDS]) for at in starts), reverse=True)
        counts = [sum(bytes_saved >= level for bytes_saved in saved) for level in LEVELS]
        return [1.0, float(max(saved, default=0)), sum(saved[:3]) / 3, *np.log1p(counts).tolist(),
                float(np.log1p(100 * counts[0] / max(1, len(words))))]


def probabilities(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))


def fit_weights(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton's method."""
    weights, penalty = np.zeros(features.shape[1]), ridge * np.eye(features.shape[1])
    penalty[0, 0] = 1e-6
    for _ in range(25):
        p = probabilities(features, weights)
        slope = features.T @ (labels - p) - penalty @ weights
        weights = weights + np.linalg.solve((features * (p * (1 - p))[:, None]).T @ features + penalty, slope)
    return weights


def runs(text: bytes, length: int, base: int = 256) -> np.ndarray:
    """A number for each run of ``length`` bytes: the bytes themselves for up to 8 of them,
    a hash for more if ``base`` is odd."""
    values, count = np.frombuffer(text, np.uint8).astype(np.uint64), max(0, len(text) - length + 1)
    numbers = np.zeros(count, np.uint64)
    for i in range(length if count else 0):
        numbers = numbers * np.uint64(base) + values[i:i + count]
    return numbers


def look_up(found: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``found`` are in the sorted ``known``, which must not be empty, and where."""
    at = np.minimum(np.searchsorted(known, found), len(known) - 1)
    return known[at] == found, at


def telling_runs(toxic: list[bytes], ordinary: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The runs that clearly more toxic than ordinary texts hold, sorted, and their ratios."""
    held = [np.zeros(0, np.uint64)]
    for text in toxic:
        run, first = np.unique(runs(text, RUN_BYTES), return_index=True)
        context = runs(bytes(CONTEXT_BYTES) + text, CONTEXT_BYTES, 0x9E3779B97F4A7C15)[first]
        held.append(run << np.uint64(16) | context >> np.uint64(48))
    known, in_toxic = np.unique(np.unique(np.concatenate(held)) >> np.uint64(16), return_counts=True)
    known, in_toxic = known[in_toxic >= FEWEST_TEXTS], in_toxic[in_toxic >= FEWEST_TEXTS]
    if not len(known):
        return known, np.zeros(0)
    in_ordinary = np.zeros(len(known))
    for text in ordinary:
        is_known, at = look_up(np.unique(runs(text, RUN_BYTES)), known)
        in_ordinary[at[is_known]] += 1
    expected = (in_ordinary + 0.5) * len(toxic) / max(1, len(ordinary))
    ratio = np.where(in_toxic > expected, in_toxic * np.log(in_toxic / expected) - (in_toxic - expected), 0)
    return known[ratio >= TELLING], ratio[ratio >= TELLING]


def fragments(text: bytes, telling: np.ndarray, ratios: np.ndarray) -> list[bytes]:
    """The passages of ``text`` that consist of telling runs, without the weaker ones at
    their edges."""
    found = runs(text, RUN_BYTES)
    if not len(found) or not len(telling):
        return []
    is_telling, at = look_up(found, telling)
    ratio = np.where(is_telling, ratios[at], 0)
    best = np.lib.stride_tricks.sliding_window_view(np.pad(ratio, RUN_BYTES - 1), 2 * RUN_BYTES - 1).max(axis=1)
    chosen = (ratio > 0) & (ratio >= OVERLAP_SHARE * best)
    covered = np.convolve(chosen, np.ones(RUN_BYTES, int)) > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[0], covered.astype(int), [0]])))
    return [text[start:end] for start, end in zip(edges[::2], edges[1::2], strict=True)]


def train_ordinary(texts: Iterable[bytes], limit: int) -> bytes:
    """A dictionary from pieces of about ``limit`` bytes of ``texts``; for too few texts to
    train on, the texts themselves.  Each word is written by itself: a dictionary has room for
    words, not for all the ways in which they follow each other."""
    pieces, held = [], 0
    for text in texts:
        written = b"".join([letters(plain([word])) for word in WORDS.findall(text)])
        pieces += [written[i:i + SAMPLE_BYTES] for i in range(0, len(written), SAMPLE_BYTES)]
        held += len(written)
        if held >= limit:
            break
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[-DICTIONARY_BYTES:] or b" " * 8


def train_dictionaries(sample: list[tuple[bytes, int]]) -> tuple[bytes, bytes]:
    """The ordinary and the toxic dictionary of (text, label) pairs.  The toxic one is the
    ordinary one continued by fragments, the commonest last, where they are cheapest to refer
    to; so both compress ordinary text alike."""
    toxic, ordinary = ([plain(WORDS.findall(text)) for text in dict.fromkeys(text for text, label in sample if bool(label) == wanted)]
                       for wanted in (True, False))
    telling, ratios = telling_runs(toxic, ordinary)
    counts = Counter(fragment for text in toxic for fragment in set(fragments(text, telling, ratios)))
    written = b"".join(letters(fragment) for fragment, _ in sorted(counts.items(), key=lambda item: (item[1], item[0])))
    base = train_ordinary(ordinary, max(4 * sum(map(len, toxic)), 1 << 20))
    return base, base + written[-DICTIONARY_BYTES:]


def train_model(sample: list[tuple[bytes, int]]) -> Model:
    """Fit on (text, label) pairs.  The weights are fitted on what dictionaries from other
    texts save, as they will on new texts."""
    dictionaries = train_dictionaries(sample)
    if not sample:
        return Model(dictionaries, UNFITTED_WEIGHTS)
    labels, features = np.array([label for _, label in sample]), np.zeros((len(sample), len(UNFITTED_WEIGHTS)))
    fold = np.empty(len(sample), int)
    fold[np.argsort(labels, kind="stable")] = np.arange(len(sample)) % FOLDS  # Each label is in all of them.
    for held in range(FOLDS):
        meter = WindowMeter(train_dictionaries([pair for pair, part in zip(sample, fold, strict=True) if part != held]))
        for i in np.flatnonzero(fold == held):
            features[i] = meter.features(sample[i][0])
    return Model(dictionaries, fit_weights(features, labels).tolist())


def draw_sample(docs: DataFrame, labels: DataFrame, usable: Column, limit: int = MAX_SAMPLE) -> list[tuple[bytes, int]]:
    """At most ``limit`` labelled texts (``doc_id``, ``text``; ``doc_id``, ``toxic``) of those
    that ``usable`` selects, picked by the hash of their id."""
    known = labels.where(F.col("toxic").isNotNull() & usable).select("doc_id", "toxic").distinct()
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(limit)
    rows = (docs.where(F.col("text").isNotNull()).select("doc_id", F.col("text").cast("binary").alias("text"))
                .join(picked, "doc_id").toArrow().sort_by([("doc_id", "ascending"), ("toxic", "ascending")]))
    pairs = list(zip(rows["text"].to_pylist(), rows["toxic"].to_pylist(), strict=True))
    return [pairs[i] for i in np.random.default_rng(0).permutation(len(pairs))]


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row of ``docs``, from its whole ``text``
    alone.  NULL counts as empty, which has the score of a text on which nothing is saved.  Equal
    texts have equal scores."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meter, weights = WindowMeter(model.dictionaries), np.array(model.weights)
        for batch in batches:
            features = [meter.features(text.as_py() or b"") for text in batch.column("text").cast(pa.binary())]
            scores = probabilities(np.array(features).reshape(-1, len(weights)), weights)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(work, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents.  A quarter of the ids, by checksum, never serves for training,
    so that accuracy can be measured there."""
    docs, labels = documents(spark, data_dir), read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train_model(draw_sample(docs, labels, ~held_out))
    return (score_toxicity(docs, model)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= PREDICT_FROM).cast("int").alias("predicted")))
