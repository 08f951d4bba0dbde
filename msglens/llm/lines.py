"""Content and boilerplate lines by a linear-chain conditional random field.

Every line with a word is described by a few figures: its length, its shares of symbols, capital
letters, digits and repeated words, and whether it occurred before. The field weighs these and
how labels follow each other; Viterbi decoding gives a text's most likely labels. The share of
words on content lines decides whether the text is kept, besides two fixed rules: texts of under
20 words go, and so do texts with over 30 % of their words in repeated runs of eight words.

Null, empty and blank texts have no lines; all their figures are 0 and they go by the first
rule. Repeated rows are judged alike.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from msglens.llm.tables import text_slices
from msglens.llm.words import Words, hashes, mixed, scan, table, windows

RUN_WORDS = 8
FEATURES = 10
CONTENT, BOILERPLATE = 1, 0
FIGURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "content_words")

_SYMBOLS = table(b"#*$%&|<>")
_UPPER = table(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGIT = table(b"0123456789")
_LOUD = table(b"!?=_~^@+")
_STOP = table(b".!?:;")


class Model(NamedTuple):
    """Weights of a content line's figures, and of label pairs by (before, after)."""

    weights: np.ndarray
    steps: np.ndarray


class Lines(NamedTuple):
    """The lines with a word of several texts, in order."""

    text: np.ndarray
    words: np.ndarray
    key: np.ndarray
    repeated: np.ndarray
    features: np.ndarray


def _again(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    several, before = np.zeros((2, len(keys)), dtype=bool)
    several[order[1:][same]] = several[order[:-1][same]] = True
    before[order[1:][same]] = True
    return several, before


def _counter(marked: np.ndarray):
    """Counts marked places between two positions."""
    total = np.zeros(len(marked) + 1, dtype=np.int64)
    np.cumsum(marked, out=total[1:])
    return lambda start, end: total[end] - total[start]


def describe(texts: pa.Array) -> tuple[Lines, dict[str, np.ndarray]]:
    """The lines of some texts, and each text's figures but for ``content_words``."""
    words = scan(texts)
    data, count = words.data, len(texts)
    word_text = np.repeat(np.arange(count), np.diff(words.first))
    word_hashes = hashes(words, words.starts, words.ends)
    repeated = _repeated_words(words, word_text, word_hashes)

    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([words.texts[:-1], breaks + 1]))
    text = np.searchsorted(words.texts, starts, side="right") - 1
    ends = np.minimum(
        np.append(breaks, len(data))[np.searchsorted(breaks, starts)], words.texts[np.minimum(text + 1, count)]
    )
    first, last = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
    used = last > first
    starts, ends, text, first, last = (x[used] for x in (starts, ends, text, first, last))
    key = hashes(words, starts, ends)
    before = _again(key ^ mixed(text.astype(np.uint64)))[1]

    inside = _counter((data & 0xC0) != 0x80)
    spaces = _counter(table(b"\x20\x09\x0a\x0b\x0c\x0d")[data])
    symbols, repeats = _counter(_SYMBOLS[data]), _counter(repeated)
    stutter = _counter(np.append(False, word_hashes[1:] == word_hashes[:-1]))
    n_words, n_chars = last - first, ends - starts
    features = np.stack(
        [
            np.ones(len(starts)),
            np.log1p(n_words) / 5,
            np.minimum(1, 5 * symbols(starts, ends) / n_chars),
            _counter(_UPPER[data])(starts, ends) / n_chars,
            _counter(_DIGIT[data])(starts, ends) / n_chars,
            repeats(first, last) / n_words,
            stutter(first, last) / n_words,
            before,
            _STOP[data[words.ends[last - 1] - 1]],
            np.minimum(1, 5 * _counter(_LOUD[data])(starts, ends) / n_chars),
        ],
        axis=1,
    )
    a, b = words.texts[:-1], words.texts[1:]
    figures = {
        "n_words": np.diff(words.first),
        "word_chars": inside(a, b) - spaces(a, b),
        "n_symbols": symbols(a, b),
        "n_dup_lines": np.bincount(text[before], minlength=count),
        "n_repeat_words": repeats(words.first[:-1], words.first[1:]),
    }
    return Lines(text, n_words, key, repeated, features), figures


def _repeated_words(words: Words, word_text: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Words in a run of eight that its text holds more than once."""
    runs = windows(word_hashes, RUN_WORDS)
    whole = np.flatnonzero(word_text[: len(runs)] == word_text[RUN_WORDS - 1 :]) if len(runs) else np.empty(0, int)
    several = whole[_again(runs[whole] ^ mixed(word_text[whole].astype(np.uint64)))[0]]
    change = np.zeros(len(word_hashes) + RUN_WORDS + 1, dtype=np.int64)
    change[several] += 1
    change[several + RUN_WORDS] -= 1
    return np.cumsum(change)[: len(word_hashes)] > 0


def _chains(text: np.ndarray) -> list[np.ndarray]:
    """For each step along the texts, the lines at that step, longest texts first."""
    starts = np.flatnonzero(np.append(True, text[1:] != text[:-1])) if len(text) else np.empty(0, int)
    sizes = np.diff(np.append(starts, len(text)))
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    left = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), side="left")
    return [starts[:n] + k for k, n in enumerate(left)]


def decode(lines: Lines, model: Model) -> np.ndarray:
    """The most likely labels of all lines."""
    gain = np.zeros((len(lines.text), 2))
    gain[:, CONTENT] = lines.features @ model.weights
    came = np.zeros((len(gain), 2), dtype=np.int8)
    chains = _chains(lines.text)
    for before, now in zip(chains, chains[1:], strict=False):
        paths = gain[before[: len(now)], :, None] + model.steps
        came[now] = paths.argmax(axis=1)
        gain[now] += paths.max(axis=1)
    labels = gain.argmax(axis=1).astype(np.int8)
    for now, before in zip(chains[:0:-1], chains[-2::-1], strict=False):
        labels[before[: len(now)]] = came[now, labels[now]]
    return labels


def train(lines: Lines, labels: np.ndarray, rounds: int = 200, rate: float = 0.1, ridge: float = 1e-4) -> Model:
    """Fit the field by gradient steps on the likelihood of ``labels``."""
    weights, steps = np.zeros(FEATURES), np.zeros((2, 2))
    chains, texts = _chains(lines.text), max(1, len(np.unique(lines.text)))
    seen = np.zeros((2, 2))
    for before, now in zip(chains, chains[1:], strict=False):
        np.add.at(seen, (labels[before[: len(now)]], labels[now]), 1)
    moments = [np.zeros(FEATURES + 4), np.zeros(FEATURES + 4)]
    for k in range(1, rounds + 1):
        score = np.zeros((len(labels), 2))
        score[:, CONTENT] = lines.features @ weights
        ahead, back, pairs = score.copy(), np.zeros_like(score), np.zeros((2, 2))
        for before, now in zip(chains, chains[1:], strict=False):
            ahead[now] += np.logaddexp.reduce(ahead[before[: len(now)], :, None] + steps, axis=1)
        for now, before in zip(chains[:0:-1], chains[-2::-1], strict=False):
            back[before[: len(now)]] = np.logaddexp.reduce(steps + (score[now] + back[now])[:, None, :], axis=2)
        both = ahead + back
        total = np.logaddexp(both[:, 0], both[:, 1])
        for before, now in zip(chains, chains[1:], strict=False):
            joint = ahead[before[: len(now)], :, None] + steps + (score[now] + back[now])[:, None, :]
            pairs += np.exp(joint - total[now][:, None, None]).sum(axis=0)
        likely = np.exp(both[:, CONTENT] - total)
        slope = np.append((labels - likely) @ lines.features, (seen - pairs).ravel()) / texts
        slope -= ridge * np.append(weights, steps.ravel())
        moments = [0.9 * moments[0] + 0.1 * slope, 0.99 * moments[1] + 0.01 * slope**2]
        step = rate * (moments[0] / (1 - 0.9**k)) / (np.sqrt(moments[1] / (1 - 0.99**k)) + 1e-8)
        weights, steps = weights + step[:FEATURES], steps + step[FEATURES:].reshape(2, 2)
    return Model(weights, steps)


def fit(good: list[str], bad: list[str], common_texts: int = 10) -> Model:
    """Learn from texts labelled as a whole.

    All lines of bad texts count as boilerplate; so do, in good texts, lines that repeat an
    earlier one or that ``common_texts`` texts share.
    """
    texts = pa.RecordBatch.from_arrays([pa.array([*good, *bad], pa.string())], ["text"])
    parts, before = [], 0
    for batch in text_slices(texts, "text"):
        part = describe(batch.column(0))[0]
        parts.append(part._replace(text=part.text + before))
        before += batch.num_rows
    lines = Lines(*[np.concatenate(columns) for columns in zip(*parts, strict=True)]) if parts else describe(texts.column(0))[0]
    _, place, texts = np.unique(lines.key, return_inverse=True, return_counts=True)
    labels = (lines.text < len(good)) & (lines.features[:, 7] == 0) & (texts[place] < common_texts)
    return train(lines, labels.astype(np.int64))


_JUDGED = T.StructType([T.StructField(name, T.LongType()) for name in FIGURES])


def judge(docs: DataFrame, model: Model, text: str = "text", into: str = "lines") -> DataFrame:
    """Add a struct of ``FIGURES`` for every whole text."""

    @F.arrow_udf(_JUDGED)
    def figures(texts: pa.Array) -> pa.Array:
        parts = []
        for batch in text_slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
            lines, found = describe(batch.column(0))
            content = decode(lines, model) == CONTENT
            found["content_words"] = np.bincount(lines.text, lines.words * content, batch.num_rows)
            parts.append(pa.StructArray.from_arrays([pa.array(found[n].astype(np.int64)) for n in FIGURES], FIGURES))
        return pa.concat_arrays(parts) if parts else pa.array([], to_arrow_type(_JUDGED))

    return docs.withColumn(into, figures(F.col(text)))


def apply_rules(judged: DataFrame, lines: str = "lines", least_share: float = 0.5) -> DataFrame:
    """Add ``base_failed`` by the two fixed rules and ``kept`` by them and the content share."""
    n = F.col(f"{lines}.n_words")
    failed = (n < 20) | (100 * F.col(f"{lines}.n_repeat_words") > 30 * n)
    return judged.withColumn("base_failed", failed).withColumn(
        "kept", ~failed & (F.col(f"{lines}.content_words") >= least_share * n)
    )
