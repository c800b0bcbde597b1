"""Span-level language identification.

Each word's candidate languages are restricted to those that use its script. A naive Bayes model over hashed
character n-grams scores the word for each candidate. Viterbi decoding then finds the best language sequence, with a
penalty for each language switch, so that ambiguous words are resolved from context.
"""

from __future__ import annotations

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from playmart.llm.arrays import (
    byte_lengths,
    split_by_weight,
    expand_ranges,
    lengths_to_offsets,
    get_range_indices,
    rebatch,
    runs,
    unpack,
)
from playmart.llm.frames import sanitize_text

UNDETERMINED = "und"

# The main Unicode blocks of each script. Letters outside these ranges share a single catch-all script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

_NUM_SCRIPTS = len(SCRIPT_RANGES) + 2
_NGRAM_ORDERS = (1, 2, 4)
_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = 0x9E3779B1
_SMOOTHING = 0.05
_MIN_SCRIPT_SHARE = 0.05
_MAX_WORD_EVIDENCE = 8.0
_EXCLUDED_SCORE = -1e4
_CHUNK_WORDS = 1 << 12
_BATCH_BYTES = 2 << 20
_BATCH_BYTES_TIMES_LANGUAGES = 32 << 20

_COUNTS_SCHEMA = pa.schema(
    {"language": pa.int32(), "cell": pa.int32(), "count": pa.int64()}
)
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64(), "lang": pa.string()})
_PREDICTION_SCHEMA = pa.schema(
    {"lang_pred": pa.string(), "score": pa.float64(), "spans": pa.list_(_SPAN_TYPE)}
)


@dataclass(frozen=True)
class LanguageModel:
    """N-gram log probabilities and a script usage mask for each of the ``languages``."""

    languages: list[str]
    weights: np.ndarray
    uses_script: np.ndarray


def train(docs: DataFrame, max_languages: int = 256) -> LanguageModel:
    """Train a model on rows with a non-null ``lang`` and at least one letter in ``text``, without deduplicating.

    Spark aggregates a fixed-size count vector per language. Raises ``ValueError`` if there are more than
    ``max_languages`` languages.
    """
    labelled = docs.where("lang IS NOT NULL")
    languages = sorted(
        row.lang
        for row in labelled.select("lang").distinct().limit(max_languages + 1).collect()
    )
    if len(languages) > max_languages:
        raise ValueError(f"the documents have more than {max_languages} languages")
    script_table = _build_script_table()

    def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(_NUM_FEATURES + _NUM_SCRIPTS, np.int64))
        for batch in rebatch(batches, "text", _BATCH_BYTES):
            for lang in batch["lang"].unique():
                words = _ScriptWords(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), script_table
                )
                totals[languages.index(lang.as_py())] += words.counts()
        for lang_id, lang_counts in totals.items():
            nonzero = np.flatnonzero(lang_counts)
            yield pa.record_batch(
                [np.full(len(nonzero), lang_id), nonzero, lang_counts[nonzero]],
                schema=_COUNTS_SCHEMA,
            )

    partial_counts = labelled.select("lang", sanitize_text()).mapInArrow(
        count_features, from_arrow_schema(_COUNTS_SCHEMA)
    )
    lang_ids, feature_ids, total_counts = (
        partial_counts.groupBy("language", "cell").sum("count").toArrow().columns
    )
    counts = np.zeros((_NUM_FEATURES + _NUM_SCRIPTS, len(languages)))
    counts[feature_ids.to_numpy(), lang_ids.to_numpy()] = total_counts.to_numpy()

    trained_ids = np.flatnonzero(counts.any(axis=0))
    ngram_counts, script_counts = np.split(counts[:, trained_ids], [_NUM_FEATURES])
    weights = np.log(
        (1 - _SMOOTHING) * ngram_counts / ngram_counts.sum(axis=0)
        + _SMOOTHING / _NUM_FEATURES
    )
    uses_script = script_counts >= _MIN_SCRIPT_SHARE * script_counts.sum(axis=0)
    return LanguageModel(
        [languages[index] for index in trained_ids],
        weights.astype(np.float32, order="C"),
        uses_script,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` columns, predicted from each row's full ``text``.

    ``spans`` holds the ``start``, ``end`` (in code points) and ``lang`` of each run of words in one language.
    ``lang_pred`` is the language with the most letters, with ties broken by sort order. ``score``, from 0 to 1,
    is the fraction of letters in that language, with each span weighted by the model's confidence.

    Text that is null or has no letters is labelled ``und`` with score 0, as is all text if the model is empty.
    Rows are scored independently, so duplicate rows get identical results and empty input gives empty output.
    Existing columns are preserved unless they share a name with an output column.
    """
    predictions = docs.withColumn(
        "spans", _build_prediction_column(model, switch_penalty)
    )
    return predictions.withColumns(
        {name: F.col("spans")[name] for name in _PREDICTION_SCHEMA.names}
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.3,
    switch_penalty: float = 12.0,
) -> DataFrame:
    """Return the rows whose :func:`identify_languages` score exceeds ``min_score``, without adding columns."""
    return docs.where(
        _build_prediction_column(model, switch_penalty)["score"] > min_score
    )


def viterbi(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Return the word labels that maximize each text's total score minus ``penalty`` per label switch.

    ``scores`` has one row per word of the concatenated texts, and ``lengths`` gives each text's word count.
    Decoding is vectorized across texts: words are ordered by position, longest text first, so that each step
    operates on a contiguous slice.
    """
    length_rank = np.argsort(np.argsort(-lengths, kind="stable"))
    positions = expand_ranges(0, lengths)
    step_offsets = lengths_to_offsets(np.bincount(positions))
    packed_indices = step_offsets[positions] + np.repeat(length_rank, lengths)
    # Score of the best path ending in each label, relative to the best path overall.
    path_scores = np.empty(scores.shape[::-1], scores.dtype)
    path_scores[:, packed_indices] = scores.T
    starts = step_offsets.tolist()
    counts = np.diff(step_offsets).tolist()
    for step in range(len(counts)):
        current = path_scores[:, starts[step] : starts[step + 1]]
        if step:
            current += np.maximum(
                path_scores[:, starts[step - 1] : starts[step - 1] + counts[step]],
                -penalty,
            )
        current -= np.maximum.reduce(current)

    labels = path_scores.argmax(axis=0)
    keep_label = path_scores >= -penalty
    indices = np.arange(len(packed_indices))
    for step in range(len(counts) - 1, 0, -1):
        prev_slice = slice(starts[step - 1], starts[step - 1] + counts[step])
        next_labels = labels[starts[step] : starts[step + 1]]
        np.copyto(
            labels[prev_slice],
            next_labels,
            where=keep_label[next_labels, indices[prev_slice]],
        )
    return labels[packed_indices]


def _build_prediction_column(model: LanguageModel, switch_penalty: float) -> Column:
    result_type = from_arrow_schema(_PREDICTION_SCHEMA)
    if not model.languages:
        return F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.array()).cast(result_type)
    script_table = _build_script_table()
    batch_bytes = min(
        2 * _BATCH_BYTES, _BATCH_BYTES_TIMES_LANGUAGES // len(model.languages)
    )

    def predict(texts: pa.Array) -> pa.Array:
        # Batch texts by length, because the longest text in a batch determines the number of Viterbi steps.
        lengths = byte_lengths(texts)
        order = np.argsort(lengths)
        batches = [order[rows] for rows in split_by_weight(lengths[order], batch_bytes)]
        results = [
            _predict_languages(
                _ScriptWords(texts.take(rows), script_table), model, switch_penalty
            )
            for rows in batches
        ]
        return pa.concat_arrays(results).take(np.argsort(order))

    return F.arrow_udf(predict, result_type)(sanitize_text())


def _predict_languages(
    words: _ScriptWords, model: LanguageModel, switch_penalty: float
) -> pa.StructArray:
    word_scores = words.scores(model)
    word_rows = get_range_indices(words.per_text)
    word_labels = viterbi(word_scores, words.per_text, switch_penalty)

    run_starts, run_lengths = runs(word_rows, word_labels)
    rows = word_rows[run_starts]
    labels = word_labels[run_starts]
    span_scores = np.add.reduceat(word_scores, run_starts, dtype=np.float64)
    odds = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
    confidence = odds[np.arange(len(labels)), labels] / odds.sum(axis=1)
    word_lengths = words.ends - words.starts
    in_known_script = model.uses_script.any(axis=1)[words.scripts]
    letter_counts, weighted_counts = np.zeros(
        (2, len(words.per_text), len(model.languages))
    )
    np.add.at(letter_counts, (rows, labels), np.add.reduceat(word_lengths, run_starts))
    np.add.at(
        weighted_counts,
        (rows, labels),
        np.add.reduceat(word_lengths * in_known_script, run_starts) * confidence,
    )

    lang_names = pa.array([*model.languages, UNDETERMINED])
    best_labels = letter_counts.argmax(axis=1)
    text_scores = weighted_counts[
        np.arange(len(best_labels)), best_labels
    ] / letter_counts.sum(axis=1).clip(min=1)
    starts = words.starts[run_starts] - words.borders[rows]
    ends = words.ends[run_starts + run_lengths - 1] - words.borders[rows]
    spans = pa.StructArray.from_arrays(
        [starts, ends, lang_names.take(labels)], type=_SPAN_TYPE
    )
    spans = pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(len(best_labels) + 1)), spans
    )
    predictions = lang_names.take(
        np.where(words.per_text > 0, best_labels, len(model.languages))
    )
    return pa.StructArray.from_arrays(
        [predictions, text_scores, spans], names=_PREDICTION_SCHEMA.names
    )


class _ScriptWords:
    """A batch of texts tokenized into words: lowercased runs of letters and marks in a single script."""

    def __init__(self, texts: pa.Array, script_table: np.ndarray) -> None:
        texts = pc.if_else(
            pc.match_substring_regex(texts, r"\p{L}"), pc.utf8_lower(texts), ""
        ).cast(pa.string())
        texts = pc.binary_join_element_wise(texts, "", " ")
        self.borders = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
        self._points = np.frombuffer(
            unpack(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        self._point_scripts = script_table[self._points]
        starts, lengths = runs(self._point_scripts)
        is_word = self._point_scripts[starts] > 0
        self.starts = starts[is_word]
        self.ends = (starts + lengths)[is_word]
        self.scripts = self._point_scripts[self.starts]
        self.per_text = np.diff(np.searchsorted(self.starts, self.borders))

    def counts(self) -> np.ndarray:
        """Return the hashed n-gram counts, followed by the word count for each script."""
        ngram_counts = np.zeros(_NUM_FEATURES, np.int64)
        for _, _, features in self._ngrams():
            ngram_counts += np.bincount(features.ravel(), minlength=_NUM_FEATURES)
        return np.append(
            ngram_counts, np.bincount(self.scripts, minlength=_NUM_SCRIPTS)
        )

    def scores(self, model: LanguageModel) -> np.ndarray:
        """Return each word's log odds relative to its best candidate, or all zeros if no language uses its script."""
        scores = np.empty((len(model.languages), len(self.starts)), np.float32)
        for word_slice, word_offsets, features in self._ngrams():
            letter_scores = model.weights.take(features, axis=0).sum(axis=0)
            log_likelihood = np.ascontiguousarray(
                np.add.reduceat(letter_scores, word_offsets).T
            ) / len(_NGRAM_ORDERS)
            is_candidate = model.uses_script.T.take(self.scripts[word_slice], axis=1)
            best = np.where(is_candidate, log_likelihood, -np.inf).max(axis=0)
            log_odds = np.where(
                is_candidate,
                (log_likelihood - best).clip(-_MAX_WORD_EVIDENCE, 0),
                _EXCLUDED_SCORE,
            )
            scores[:, word_slice] = log_odds * is_candidate.any(axis=0)
        return scores.T

    def _ngrams(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each chunk's word slice, word start offsets, and hashed n-grams of each order ending at each letter.

        N-grams do not cross word boundaries, and the last letter of each word carries an end-of-word marker.
        """
        for chunk_start in range(0, len(self.starts), _CHUNK_WORDS):
            word_slice = slice(chunk_start, chunk_start + _CHUNK_WORDS)
            starts = self.starts[word_slice]
            ends = self.ends[word_slice]
            offsets = lengths_to_offsets(ends - starts)
            char_slice = slice(starts[0], ends[-1])
            letters = self._points[char_slice][self._point_scripts[char_slice] > 0]
            letters[offsets[1:] - 1] += sys.maxunicode
            hashes = [letters * _HASH_MULTIPLIER]
            for order in range(2, max(_NGRAM_ORDERS) + 1):
                prefix_hashes = np.roll(hashes[-1], 1)
                prefix_hashes[offsets[:-1]] = order << 24
                hashes.append((prefix_hashes + letters) * _HASH_MULTIPLIER)
            yield word_slice, offsets[:-1], np.stack(
                [hashes[order - 1] for order in _NGRAM_ORDERS]
            ) >> (32 - _FEATURE_BITS)


@cache
def _build_script_table() -> np.ndarray:
    """Build a lookup table from code point to script id, with 0 for anything that is not a letter or mark."""
    table = np.ones(sys.maxunicode + 1, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), start=2):
        for first, last in ranges:
            table[first : last + 1] = script_id
    return table * np.array(
        [
            unicodedata.category(chr(code_point))[0] in "LM"
            for code_point in range(len(table))
        ]
    )
