"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over the bytes of fixed-length windows; each
filter keeps its largest response in a window, and a softmax over these gives
the window's languages.  A text's languages are those of all its windows,
weighted by their length.  The network is trained in numpy on labelled texts.

The first layer looks bytes up in tables, a row per byte value and place in the
filter, instead of multiplying one-hot vectors.  For prediction the tables of
two neighbouring places are summed beforehand for every pair of bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from podium.llm.common import freeing
from podium.llm.shingles import byte_buffer, text_slices
from podium.sources.storage import ship_package

WIDTHS = (2, 3, 4)
FILTERS = 8  # of each width
WINDOW = 512
UNDETERMINED = "und"
RANKED_PARTS = 64


def windows(raw: np.ndarray, bounds: np.ndarray, length: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into windows, the last one filled up with zero bytes.

    Returns the windows' bytes in a row, the text of each and its own length.
    """
    sizes = np.diff(bounds)
    counts = (sizes + max(WIDTHS) - 2) // length + 1  # room for a filter that begins on the last byte
    first = np.concatenate([[0], np.cumsum(counts)])
    padded = np.zeros(first[-1] * length, np.uint8)
    padded[np.arange(len(raw)) + np.repeat(first[:-1] * length - bounds[:-1], sizes)] = raw
    text = np.repeat(np.arange(len(sizes)), counts)
    left = sizes[text] - (np.arange(first[-1]) - first[text]) * length
    return padded, text, np.clip(left, 0, length)


@dataclass
class ByteNetwork:
    """Filter tables (one per width: places x 256 x FILTERS), biases and the output layer."""

    languages: list[str]
    filters: list[np.ndarray]
    biases: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def features(self, data: np.ndarray, length: int = WINDOW) -> np.ndarray:
        """The largest response of each filter in each window, over the places where all of it is inside."""
        following = np.concatenate([data, np.zeros(max(WIDTHS), np.uint8)]).astype(np.int64)
        pairs = following[:-1] * 256 + following[1:]
        starts, ends = self._pair_tables
        responses = np.take(starts, pairs[: len(data)], axis=0)
        responses[:, FILTERS:] += np.take(ends, pairs[2 : len(data) + 2], axis=0)
        responses = responses.reshape(-1, length, len(self.biases))
        for k, width in enumerate(WIDTHS):  # further on, filters would read the next window's bytes
            responses[:, length - width + 1 :, k * FILTERS : (k + 1) * FILTERS] = -np.inf
        pooled = responses.max(axis=1)
        return np.maximum(pooled + self.biases, 0)

    @property
    def _pair_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Summed tables of the first two bytes of all filters, and of the next two of the wider ones."""
        if not hasattr(self, "_tables"):
            two = [(f[0][:, None] + f[1][None]).reshape(65536, FILTERS) for f in self.filters]
            third = np.repeat(self.filters[1][2], 256, axis=0)
            fourth = (self.filters[2][2][:, None] + self.filters[2][3][None]).reshape(65536, FILTERS)
            self._tables = np.hstack(two), np.hstack([third, fourth])
        return self._tables

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_tables"}

    def log_probabilities(self, features: np.ndarray) -> np.ndarray:
        scores = features @ self.output + self.output_bias
        scores = scores - scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The language number of each text and its probability."""
        data, text, lengths = windows(*byte_buffer(texts))
        logs = np.vstack(
            [
                self.log_probabilities(self.features(data[k : k + 256 * WINDOW]))
                for k in range(0, len(data), 256 * WINDOW)
            ]
        )
        total = np.zeros((len(texts), len(self.languages)))
        np.add.at(total, text, logs * lengths[:, None])
        total /= np.maximum(np.bincount(text, lengths, len(texts)), 1)[:, None]
        odds = np.exp(total - total.max(axis=1, keepdims=True))
        return total.argmax(axis=1), odds.max(axis=1) / odds.sum(axis=1)


def train(texts: list[str], labels: list[str], epochs: int = 12, batch: int = 64, seed: int = 1) -> ByteNetwork:
    """Fit a network to labelled texts with Adam on the mean cross-entropy of their windows."""
    random = np.random.default_rng(seed)
    languages = sorted(set(labels))
    data, text, lengths = windows(*byte_buffer(pa.array(texts)))
    data = data.reshape(-1, WINDOW)[lengths > 8]
    wanted = np.array([languages.index(x) for x in labels])[text[lengths > 8]]
    width = FILTERS * len(WIDTHS)
    weights = [random.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    weights += [
        np.zeros(width, np.float32),
        random.normal(0, 0.2, (width, len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    ]
    moments = [(np.zeros_like(x), np.zeros_like(x)) for x in weights]
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(data))
        for begin in range(0, len(order), batch):
            chosen = order[begin : begin + batch]
            x, y, rows = data[chosen], wanted[chosen], np.arange(len(chosen))
            pooled, places = [], []
            for filters in weights[: len(WIDTHS)]:
                span = WINDOW - len(filters) + 1
                response = sum(filters[k][x[:, k : k + span]] for k in range(len(filters)))
                places.append(response.argmax(axis=1))
                pooled.append(np.take_along_axis(response, places[-1][:, None], axis=1)[:, 0])
            before = np.hstack(pooled) + weights[-3]
            hidden = np.maximum(before, 0)
            scores = hidden @ weights[-2] + weights[-1]
            odds = np.exp(scores - scores.max(axis=1, keepdims=True))
            error = odds / odds.sum(axis=1, keepdims=True)
            error[rows, y] -= 1
            error /= len(chosen)
            back = (error @ weights[-2].T) * (before > 0)
            slopes = []
            for n, filters in enumerate(weights[: len(WIDTHS)]):
                slope = np.zeros_like(filters)
                own = back[:, n * FILTERS : (n + 1) * FILTERS]
                for k in range(len(filters)):  # only the byte that gave the largest response learns
                    np.add.at(slope[k], (x[rows[:, None], places[n] + k], np.arange(FILTERS)[None]), own)
                slopes.append(slope)
            slopes += [back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
            step += 1
            for weight, slope, (mean, square) in zip(weights, slopes, moments, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                weight -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return ByteNetwork(languages, weights[: len(WIDTHS)], *weights[len(WIDTHS) :])


def learn_languages(labelled: DataFrame, sample: int = 4000) -> ByteNetwork | None:
    """Train on one window from each of at most ``sample`` different texts with a lang.

    Every lang has an equal share of them; what a lang with fewer texts leaves
    goes to the others.  The texts and windows are picked by hash, over the whole
    of the table and of each text.  Returns None if no row has both.
    """
    pick = F.xxhash64(F.lit("sample"), "text")
    start = F.pmod(pick, F.greatest(F.char_length("text") - WINDOW, F.lit(1))).cast("int") + 1
    window = F.substring("text", start, F.lit(WINDOW))
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").where(window.rlike(r"\S"))
    labelled = labelled.select("lang", pick.alias("pick"), window.alias("text"))
    picked = labelled.select("lang", "pick").distinct()
    # First within parts of a language, so that no task ranks all its texts.
    for group in (["lang", F.pmod("pick", F.lit(RANKED_PARTS))], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy("pick"))
        picked = picked.withColumn("place", place).where(F.col("place") <= sample)
    picked = picked.orderBy("place", "pick", "lang").limit(sample).select("lang", "pick")
    rows = labelled.join(F.broadcast(picked), ["lang", "pick"]).dropDuplicates(["lang", "pick"]).orderBy("pick", "lang").collect()
    return train([row.text for row in rows], [row.lang for row in rows]) if rows else None


def identify_languages(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """The language of every whole text: the input's columns with lang_pred and score.

    Texts that are null or have no letter, and all texts if there is no network,
    get ``und`` with score 0.  Input columns named lang_pred or score are replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("lang_pred", "score")
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at)
            languages, scores = [pa.array([], pa.string())], [np.zeros(0)]
            for start, stop in text_slices(texts):
                part = texts.slice(start, stop - start)
                found, score = np.zeros(len(part), np.int64), np.zeros(len(part))
                known = pc.fill_null(pc.match_substring_regex(part, r"\pL"), False)
                if network is not None:
                    found, score = network.predict(part)
                else:
                    known = pa.array(np.zeros(len(part), bool))
                names = pa.array(network.languages if network else [UNDETERMINED]).take(pa.array(found))
                languages.append(pc.if_else(known, names, UNDETERMINED))
                scores.append(np.where(known.to_numpy(zero_copy_only=False), score, 0.0))
            columns = [*batch.columns, pa.concat_arrays(languages), pa.array(np.concatenate(scores))]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "lang_pred", "score"])

    schema = StructType([*docs.schema.fields, *StructType.fromDDL("lang_pred string, score double").fields])
    return docs.mapInArrow(freeing(run), schema)
