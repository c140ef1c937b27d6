"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads UTF-8 bytes in pieces of fixed length, forwards and
backwards, and gives every position a probability for each language; a
document's answer is the mean over all positions of its whole text.  It is
trained by backpropagation through time on a bounded sample of labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.text_arrays import slices, text_bytes

#: Bytes read in one piece.
PIECE = 64
#: Text bytes labelled at once.
_SLICE_BYTES = 1 << 19


class Direction(NamedTuple):
    """Weights of one reading direction: by input byte, and by state for the gates and the candidate."""

    byte: np.ndarray
    gates: np.ndarray
    state: np.ndarray


class LanguageNetwork(NamedTuple):
    languages: list[str]
    forward: Direction
    backward: Direction
    output: np.ndarray
    bias: np.ndarray


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """In place; NumPy's tanh is several times as fast as the exponential form."""
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


def _read(pieces: np.ndarray, way: Direction, keep: bool = False) -> tuple[np.ndarray, list]:
    """States after each byte, of shape (length, size, pieces), and what training needs."""
    size = len(way.state)
    states = np.empty((len(pieces), size, pieces.shape[1]), np.float32)
    h, kept = np.zeros((size, pieces.shape[1]), np.float32), []
    for t, byte in enumerate(pieces):
        given = np.take(way.byte, byte, 1, mode="clip")
        gates = way.gates @ h
        gates += given[: 2 * size]
        _sigmoid(gates)
        update, reset = gates[:size], gates[size:]
        new = way.state @ (reset * h)
        new += given[2 * size:]
        np.tanh(new, out=new)
        if keep:
            kept.append((h, update, reset, new))
        h = np.subtract(h, new, out=states[t])
        h *= update
        h += new
    return states, kept


def _learn(pieces: np.ndarray, way: Direction, kept: list, above: np.ndarray) -> Direction:
    """Gradients of one direction, given those of its states."""
    byte, gates, state = (np.zeros_like(x) for x in way)
    down = np.zeros_like(above[0])
    for t in range(len(pieces) - 1, -1, -1):
        h, update, reset, new = kept[t]
        down = down + above[t]
        d_new = down * (1 - update) * (1 - new * new)
        d_reset = way.state.T @ d_new
        d_gates = np.concatenate([down * (h - new) * update * (1 - update), d_reset * h * reset * (1 - reset)])
        state += d_new @ (reset * h).T
        gates += d_gates @ h.T
        np.add.at(byte.T, pieces[t], np.concatenate([d_gates, d_new]).T)
        down = down * update + d_reset * reset + way.gates.T @ d_gates
    return Direction(byte, gates, state)


def _chances(net: LanguageNetwork, ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
    size = len(net.forward.state)
    out = net.output[:, :size] @ ahead
    out += net.output[:, size:] @ back[::-1]
    out += net.bias[:, None]
    np.exp(out, out=out)
    out *= np.reciprocal(np.add.reduce(out, 1, keepdims=True))
    return out


def label_positions(net: LanguageNetwork, pieces: np.ndarray) -> np.ndarray:
    """Probabilities of shape (length, languages, pieces) for every byte."""
    return _chances(net, _read(pieces, net.forward)[0], _read(pieces[::-1], net.backward)[0])


def cut_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whole texts as pieces (length, pieces), filled up with zeros; the text and the byte count of each piece."""
    sizes = np.diff(offsets)
    counts = -(-sizes // PIECE)
    text = np.repeat(np.arange(len(sizes)), counts)
    begin = offsets[text] + PIECE * (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts))
    length = np.minimum(PIECE, offsets[text + 1] - begin)
    places = np.arange(PIECE)[:, None]
    padded = np.concatenate([data, np.zeros(PIECE, np.uint8)])
    return np.where(places < length, padded[begin + places], 0), text, length


def train(texts: list[str], labels: list[str], states: int = 6, steps: int = 150, batch: int = 256,
          rate: float = 0.02, seed: int = 5) -> LanguageNetwork:
    """Fit a network to short labelled texts with Adam; the same rows give the same network."""
    languages = sorted(set(labels))
    data, offsets = text_bytes(pa.array(texts, pa.string()))
    pieces, text, length = cut_pieces(data, offsets)
    wanted = np.searchsorted(languages, labels)[text] if labels else text
    full = np.flatnonzero(length >= PIECE // 2)
    full = full if len(full) else np.arange(len(length))
    rng = np.random.default_rng(seed)

    def weights(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.3, shape).astype(np.float32)

    ways = [Direction(weights(3 * states, 256), weights(2 * states, states), weights(states, states)) for _ in range(2)]
    net = LanguageNetwork(languages, *ways, weights(len(languages), 2 * states), np.zeros(len(languages), np.float32))
    flat = [*net.forward, *net.backward, net.output, net.bias]
    mean, square = [np.zeros_like(w) for w in flat], [np.zeros_like(w) for w in flat]
    of_language = [full[wanted[full] == k] for k in range(len(languages))]
    of_language = [x for x in of_language if len(x)]
    for step in range(1, steps + 1 if of_language else 1):
        picked = np.concatenate([rng.choice(x, batch // len(of_language) + 1) for x in of_language])
        some, truth = pieces[:, picked], wanted[picked]
        (ahead, kept_ahead), (back, kept_back) = _read(some, net.forward, True), _read(some[::-1], net.backward, True)
        error = _chances(net, ahead, back)
        error[:, truth, np.arange(len(truth))] -= 1
        error *= (np.arange(PIECE)[:, None] < length[picked])[:, None] / np.float32(error[:, 0].size)
        above = net.output.T @ error
        gradients = [*_learn(some, net.forward, kept_ahead, above[:, :states]),
                     *_learn(some[::-1], net.backward, kept_back, above[::-1, states:]),
                     np.einsum("tlp,tsp->ls", error, np.concatenate([ahead, back[::-1]], 1), optimize=True), error.sum((0, 2))]
        for w, g, m, s in zip(flat, gradients, mean, square):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return net


def fit_languages(labelled: DataFrame, per_language: int = 400, chars: int = 512, **options) -> LanguageNetwork:
    """Train on rows of ``text`` and ``lang``; rows where either is null are passed over.

    At most ``per_language`` rows of each language are gathered, picked by the
    hash of their text, with ``chars`` characters from a place in the text
    that the hash picks too.
    """
    spread = F.xxhash64("text")
    begin = F.pmod(spread, F.greatest(F.lit(1), F.length("text") - chars)) + 1
    sample = (labelled.where("text is not null and lang is not null")
              .select("lang", spread.alias("spread"), F.substring("text", begin.cast("int"), F.lit(chars)).alias("piece"))
              .groupBy("lang", F.pmod(F.shiftright("spread", 20), F.lit(per_language)))
              .agg(F.min(F.struct("spread", "piece")).alias("row"))
              .select("lang", "row.piece").orderBy("lang", "piece").collect())
    return train([r.piece for r in sample], [r.lang for r in sample], **options)


def pooled(net: LanguageNetwork, texts: pa.Array) -> np.ndarray:
    """Mean probability of each language over all bytes of each text; zeros for an empty one."""
    pieces, text, length = cut_pieces(*text_bytes(texts))
    sums = np.zeros((len(texts), len(net.languages)))
    if len(text):
        labelled = label_positions(net, pieces)
        labelled *= (np.arange(PIECE)[:, None] < length)[:, None]
        np.add.at(sums, text, labelled.sum(0).T)
    return sums / np.maximum(sums.sum(1, keepdims=True), 1e-30)


def identify_languages(docs: DataFrame, net: LanguageNetwork) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the network's mean probability of that language.

    Null texts and texts without a letter, and every text if the network
    has learned no language, are ``und`` with score 0.  Only ``text`` is
    read; other columns are passed on, and columns of the two names replaced.
    """
    docs = docs.drop("lang_pred", "score")
    marked = docs.withColumn("lang_pred", F.when(F.col("text").rlike(r"\p{L}"), "").otherwise("und"))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=_SLICE_BYTES):
            has_letter = np.array(batch["lang_pred"].to_pylist()) == ""
            if net.languages:
                chances = pooled(net, batch["text"])
                names = np.where(has_letter, np.array(net.languages)[chances.argmax(1)], "und")
                scores = np.where(has_letter, np.minimum(chances.max(1), 1), 0)
            else:
                names, scores = np.full(len(has_letter), "und"), np.zeros(len(has_letter))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(names.tolist(), pa.string()), pa.array(scores)],
                [*batch.schema.names[:-1], "lang_pred", "score"])

    return marked.mapInArrow(label, docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema)
