"""Detect licences using a positional index of their rarest words.

The first pass computes each template word's IDF from its document frequency. The second looks up each
template's highest-IDF words in the postings to find candidate start positions. For each candidate, the postings
of all template words are intersected by relative position and the key phrases are verified. Enough words are
looked up that every match must contain at least one (prefix filtering). Texts are never shuffled, and only one
count per template word is collected to the driver.
"""

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from kerbflow.llm import batches
from kerbflow.llm.corpus import select_texts_by_id
from kerbflow.llm.license_templates import TEMPLATES, LicenseTemplate

# Maximum distance of a word from its expected position, to allow for inserted or omitted names and years.
POSITION_TOLERANCE = 4

_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
# A position's high bits store the document's index in the batch, so phrases can't span two documents.
_DOCUMENT_SHIFT = 32
_MATCH_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "template": pa.string(),
        "label": pa.string(),
        "score": pa.float64(),
    }
)
_RESULT_SCHEMA = "doc_id long, n_words long, matches array<struct<start:long,template:string,label:string,score:double>>"


def find_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Return each row's `doc_id`, `n_words` and sorted `matches` (`template`, `label`, `score` and `start`).

    Words are runs of ASCII alphanumeric or non-ASCII characters, with ASCII letters lowercased. `start` is
    the zero-based word offset of the template's first key phrase, and `score` is the fraction of the
    template's weight that matched. A null or empty text has no words and no matches.
    """
    texts = select_texts_by_id(docs)
    vocabulary = sorted(
        {
            word
            for template in templates
            for word in _tokenize_template(template.wording)
        }
    )
    weights = _compute_idf(texts, vocabulary)
    indexed = [_IndexedTemplate.of(template, weights) for template in templates]
    return texts.mapInArrow(
        partial(_scan, vocabulary=vocabulary, templates=indexed), _RESULT_SCHEMA
    )


class _Postings:
    """Positional inverted index of the vocabulary words in a batch of texts."""

    def __init__(self, texts: pa.Array, vocabulary: Sequence[str]):
        words, bounds = _words(texts)
        self.n_words = np.diff(bounds)
        word_ids = (
            pc.index_in(words, pa.array(vocabulary, pa.large_binary()))
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(word_ids >= 0)
        hits = hits[
            np.argsort(
                word_ids[hits].astype(np.min_scalar_type(len(vocabulary))),
                kind="stable",
            )
        ]
        positions = batches.concat_ranges(
            np.arange(len(texts)) << _DOCUMENT_SHIFT, self.n_words
        )[hits]
        ends = np.cumsum(np.bincount(word_ids[hits], minlength=len(vocabulary)))
        self.positions = dict(zip(vocabulary, np.split(positions, ends)))

    def phrase_starts(self, phrase: Sequence[str]) -> np.ndarray:
        return reduce(
            np.intersect1d,
            (self.positions[word] - offset for offset, word in enumerate(phrase)),
        )


@dataclass(frozen=True)
class _IndexedTemplate:
    template: LicenseTemplate
    words: list[str]
    weights: np.ndarray
    rare_offsets: np.ndarray
    key_phrases: list[range]

    @classmethod
    def of(
        cls, template: LicenseTemplate, idf: Mapping[str, float]
    ) -> "_IndexedTemplate":
        words = _tokenize_template(template.wording)
        brace_offsets = [
            len(_tokenize_template(template.wording[: brace.start()]))
            for brace in re.finditer("[{}]", template.wording)
        ]
        key_phrases = list(map(range, brace_offsets[::2], brace_offsets[1::2]))
        if not key_phrases or not all(key_phrases):
            raise ValueError(f"template {template.name} needs a key phrase in braces")
        weights = np.array([idf[word] for word in words])
        rarest_first = np.argsort(-weights, kind="stable")
        remaining_weight = np.cumsum(weights[rarest_first][::-1])[::-1]
        rare_offsets = rarest_first[
            remaining_weight >= template.min_score * remaining_weight[0]
        ]
        return cls(template, words, weights, rare_offsets, key_phrases)

    def matches(self, postings: _Postings) -> dict[int, float]:
        """Return the best score for each match, keyed by the position of its first key phrase."""
        starts = np.unique(
            np.concatenate(
                [
                    postings.positions[self.words[offset]] - offset
                    for offset in self.rare_offsets
                ]
            )
        )
        if not len(starts):
            return {}
        missing = [
            _find_nearest_positions(postings.positions[word], starts + offset) < 0
            for offset, word in enumerate(self.words)
        ]
        scores = 1 - self.weights @ np.array(missing) / self.weights.sum()
        starts, scores = (
            starts[scores >= self.template.min_score],
            scores[scores >= self.template.min_score],
        )
        if not len(starts):
            return {}
        phrase_positions = np.array(
            [
                _find_nearest_positions(
                    postings.phrase_starts(self.words[phrase.start : phrase.stop]),
                    starts + phrase.start,
                )
                for phrase in self.key_phrases
            ]
        )
        verified = (phrase_positions >= 0).all(axis=0)
        return dict(
            sorted(
                zip(phrase_positions[0, verified].tolist(), scores[verified].tolist())
            )
        )


def _find_nearest_positions(positions: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Return the nearest of the sorted `positions` to each expected one, or -1 if beyond `POSITION_TOLERANCE`."""
    if not len(positions):
        return np.full(len(expected), -1)
    indices = np.searchsorted(positions, expected)
    lower = positions.take(indices - 1, mode="clip")
    upper = positions.take(indices, mode="clip")
    nearest = np.where(abs(expected - lower) < abs(upper - expected), lower, upper)
    return np.where(abs(nearest - expected) <= POSITION_TOLERANCE, nearest, -1)


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return batches.split_words(pc.ascii_lower(texts), _SEPARATORS)


def _tokenize_template(text: str) -> list[str]:
    return [word.decode() for word in _words(pa.array([text]))[0].to_pylist()]


def _compute_idf(texts: DataFrame, vocabulary: Sequence[str]) -> dict[str, float]:
    partial_counts = texts.mapInArrow(
        partial(_count_document_frequencies, vocabulary=vocabulary),
        "word string, holders long",
    )
    doc_freqs = dict(partial_counts.groupBy("word").sum("holders").collect())
    return {
        word: math.log1p((1 + doc_freqs.get(None, 0)) / (1 + doc_freqs.get(word, 0)))
        for word in vocabulary
    }


def _count_document_frequencies(
    rows: Iterator[pa.RecordBatch], vocabulary: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Count each word's document frequency in a partition. The row with a null word has the document total."""
    doc_freqs = np.zeros(len(vocabulary), np.int64)
    n_documents = 0
    for batch in batches.slice_batches(rows):
        postings = _Postings(batch["text"], vocabulary)
        doc_freqs += [
            len(batches.run_bounds(postings.positions[word] >> _DOCUMENT_SHIFT)) - 1
            for word in vocabulary
        ]
        n_documents += len(batch)
    yield pa.record_batch(
        {
            "word": pa.array([*vocabulary, None]),
            "holders": np.append(doc_freqs, n_documents),
        }
    )


def _scan(
    rows: Iterator[pa.RecordBatch],
    vocabulary: Sequence[str],
    templates: Sequence[_IndexedTemplate],
) -> Iterator[pa.RecordBatch]:
    for batch in batches.slice_batches(rows):
        postings = _Postings(batch["text"], vocabulary)
        matches_by_doc = [[] for _ in range(len(batch))]
        for indexed in templates:
            for position, score in indexed.matches(postings).items():
                doc_index, start = divmod(position, 1 << _DOCUMENT_SHIFT)
                matches_by_doc[doc_index].append(
                    (start, indexed.template.name, indexed.template.label, score)
                )
        matches = pa.array(map(sorted, matches_by_doc), pa.list_(_MATCH_TYPE))
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "n_words": postings.n_words, "matches": matches}
        )
