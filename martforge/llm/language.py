"""Language identification with a byte convolutional network.

The network reads windows of ``WINDOW`` bytes: each byte has a small learned vector,
filters of two, three and four bytes run over them, each filter keeps its strongest
response in the window, and a softmax layer turns the responses into languages. It
is trained in numpy on a bounded sample of labelled texts. A text is judged whole:
all its windows are scored in batches, and their probabilities averaged.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 256
WIDTHS = (2, 3, 4)
VECTOR, FILTERS = 6, 12  # numbers per byte; filters per width
BATCH = 64
TEXTS_PER_LANGUAGE = 1000  # bound of the training sample
WINDOWS_PER_TEXT = 3
UNKNOWN = "und"
_ASCII_LETTER = re.compile("[A-Za-z]")


@dataclass
class ByteNetwork:
    languages: list[str]
    vectors: np.ndarray  # (256, VECTOR)
    filters: np.ndarray  # (longest width * VECTOR, filters of all widths); shorter filters end in zeros
    bias: np.ndarray
    weights: np.ndarray  # (filters, languages)
    offsets: np.ndarray

    def _spans(self, windows: np.ndarray) -> np.ndarray:
        """The vectors of every span of the longest filter's width: (windows, places, width * VECTOR)."""
        flat = self.vectors[windows].reshape(len(windows), -1)
        spans = np.lib.stride_tricks.sliding_window_view(flat, max(WIDTHS) * VECTOR, axis=1)[:, ::VECTOR]
        return np.ascontiguousarray(spans)

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        spans = self._spans(windows)
        found = spans.reshape(-1, spans.shape[-1]) @ self.filters
        found = found.reshape(len(windows), -1, found.shape[-1])
        return spans, found, np.maximum(found.max(axis=1) + self.bias, 0)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return softmax(self.responses(windows)[2] @ self.weights + self.offsets)

    def predict(self, texts: list[bytes | None]) -> tuple[list[str], np.ndarray]:
        """Language and its probability for each UTF-8 text; unknown for texts without a letter."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        judged = [i for i, t in enumerate(texts) if t and has_letter(t)]
        totals = np.zeros((len(texts), len(self.languages)))
        held: list[tuple[int, np.ndarray]] = []
        size = 0
        for i in judged:
            windows = cut_windows(texts[i])
            for at in range(0, len(windows), BATCH):
                held.append((i, windows[at : at + BATCH]))
                size += len(held[-1][1])
                if size >= BATCH:
                    self._add(held, totals)
                    held, size = [], 0
        self._add(held, totals)
        sums = totals.sum(axis=1)
        scores = np.divide(totals.max(axis=1), sums, out=np.zeros(len(texts)), where=sums > 0)
        best = totals.argmax(axis=1)
        return [self.languages[b] if s > 0 else UNKNOWN for b, s in zip(best, sums, strict=True)], np.minimum(scores, 1.0)

    def _add(self, held: list[tuple[int, np.ndarray]], totals: np.ndarray) -> None:
        if held:
            owners = np.repeat([i for i, _ in held], [len(w) for _, w in held])
            np.add.at(totals, owners, self.probabilities(np.concatenate([w for _, w in held])))


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def has_letter(text: bytes) -> bool:
    decoded = text.decode(errors="replace")
    return bool(_ASCII_LETTER.search(decoded)) or any(map(str.isalpha, decoded))


def cut_windows(text: bytes) -> np.ndarray:
    """All windows of a text, the last one filled up with zeros."""
    count = -(-len(text) // WINDOW)
    return np.frombuffer(text.ljust(count * WINDOW, b"\0"), np.uint8).reshape(count, WINDOW)


def train(texts: list[bytes], labels: list[str], rounds: int = 6, rate: float = 0.01, seed: int = 0) -> ByteNetwork:
    """Fits the network to labelled texts of up to a window each, by Adam on the cross entropy.

    Without any texts it knows no language, and calls every text unknown.
    """
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    x = np.concatenate([np.zeros((0, WINDOW), np.uint8), *(cut_windows(t[:WINDOW] or b"\0") for t in texts)])
    y = np.eye(len(languages), dtype=np.float32)[np.array([languages.index(label) for label in labels], int)]
    n_filters = FILTERS * len(WIDTHS)
    shape = np.concatenate(
        [np.repeat(np.arange(max(WIDTHS)) < w, VECTOR)[:, None] * np.ones(FILTERS) for w in WIDTHS], axis=1
    ).astype(np.float32)
    net = ByteNetwork(
        languages,
        rng.normal(0, 0.5, (256, VECTOR)).astype(np.float32),
        (rng.normal(0, 0.3, shape.shape) * shape).astype(np.float32),
        np.zeros(n_filters, np.float32),
        rng.normal(0, 0.1, (n_filters, len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    names = ("vectors", "filters", "bias", "weights", "offsets")
    first = {n: np.zeros_like(getattr(net, n)) for n in names}
    second = {n: np.zeros_like(getattr(net, n)) for n in names}
    step = 0
    for _ in range(rounds):
        order = rng.permutation(len(x))
        for at in range(0, len(x), BATCH):
            chosen = order[at : at + BATCH]
            spans, found, pooled = net.responses(x[chosen])
            error = (softmax(pooled @ net.weights + net.offsets) - y[chosen]) / len(chosen)
            back = (error @ net.weights.T) * (pooled > 0)
            places = found.argmax(axis=1)  # only the strongest response of a filter learns
            rows = np.arange(len(chosen))[:, None]
            strongest = spans[rows, places]  # (texts, filters, width * VECTOR)
            to_spans = back[:, :, None] * net.filters.T[None]
            vectors = np.zeros_like(net.vectors)
            for offset in range(max(WIDTHS)):
                np.add.at(vectors, x[chosen][rows, places + offset], to_spans[:, :, offset * VECTOR : (offset + 1) * VECTOR])
            slopes = {
                "vectors": vectors,
                "filters": np.einsum("nf,nfk->kf", back, strongest) * shape,
                "bias": back.sum(axis=0),
                "weights": pooled.T @ error,
                "offsets": error.sum(axis=0),
            }
            step += 1
            for name, slope in slopes.items():
                first[name] = 0.9 * first[name] + 0.1 * slope
                second[name] = 0.999 * second[name] + 0.001 * slope**2
                change = first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.999**step)) + 1e-8)
                setattr(net, name, (getattr(net, name) - rate * change).astype(np.float32))
    return net


def train_on(labelled: DataFrame, key: str, text: str, language: str, per_language: int = TEXTS_PER_LANGUAGE) -> ByteNetwork:
    """Trains on a sample of rows with a text and a language.

    The sample holds about ``per_language`` rows of each language (all, if there are
    fewer), chosen by a hash of the key, and a few windows of each text. Without labelled
    texts the network knows no language.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(language).alias("language"))
    rows = rows.where("language is not null and text rlike '\\\\p{L}'")
    sizes = rows.groupBy("language").count().collect()  # one row per language
    if not sizes:
        return train([], [])
    draw = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) / (1 << 30)
    share = F.element_at(F.create_map(*(F.lit(v) for r in sizes for v in (r["language"], per_language / r["count"]))), F.col("language"))
    span = F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1
    starts = [F.pmod(F.xxhash64("key", F.lit(i)), span).cast("int") + 1 for i in range(WINDOWS_PER_TEXT)]
    sample = (
        rows.where(draw < share)
        .select("language", *(F.substring(F.col("text"), s, F.lit(WINDOW)).alias(f"w{i}") for i, s in enumerate(starts)))
        .limit(2 * per_language * len(sizes))  # only reached if a few keys hold most rows
        .collect()
    )
    windows = [(r[f"w{i}"].encode(), r["language"]) for r in sample for i in range(WINDOWS_PER_TEXT)]
    return train([w for w, _ in windows], [label for _, label in windows])


def predict_language(text: Column, network: ByteNetwork) -> Column:
    """struct<language string, score double> for a text column."""

    @F.pandas_udf("language string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        languages, scores = network.predict(texts.tolist())
        return pd.DataFrame({"language": languages, "score": scores})

    return predicted(F.encode(text, "UTF-8"))
