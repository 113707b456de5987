"""License detection using a positional inverted index of rare words.

Spark computes the document frequency of every template word. Each template is then indexed by the words with the
highest inverse document frequency (IDF) in one of its key phrases. A scan looks up a document's words in the index
and verifies a template's key phrases wherever the postings agree on a start offset. Because key phrases are
required, the frequencies affect only the number of lookups, never which matches are found.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from difflib import SequenceMatcher
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.frames import restore_columns, stash_columns, map_text
from playmart.llm.license_templates import TEMPLATES, LicenseTemplate

# Number of indexed words per template, and how many words the rest may shift due to inserted names or edits.
NUM_ANCHORS = 2
MAX_DRIFT_WORDS = 8

_MATCH_TYPE = pa.struct(
    {
        "template": pa.string(),
        "label": pa.string(),
        "start": pa.int64(),
        "score": pa.float64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "matches": pa.list_(_MATCH_TYPE)})
# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Scan each full text and add ``n_words`` and ``matches``, an array of (template, label, start, score) in text order.

    ``start`` is the zero-based word offset of the first key phrase. ``score`` is the fraction of the template's
    IDF weight matched in order at that location. Rows are scanned independently, including duplicates.
    Null text is treated as empty and has no matches. Other columns pass through unchanged, including nulls, unless
    an output column has the same name.
    """
    index = LicenseIndex(templates, compute_idf(docs, templates))
    scanned_df = stash_columns(docs).withColumn(
        "scan", map_text(index.scan, _SCAN_RESULT_TYPE)
    )
    return restore_columns(
        scanned_df.select("*", "scan.*"), docs, _SCAN_RESULT_TYPE.names
    )


def compute_idf(
    docs: DataFrame, templates: Sequence[LicenseTemplate]
) -> dict[bytes, float]:
    """Compute the IDF of each template word across all documents. Values are always positive."""
    vocabulary = {
        word for template in templates for word in _tokenize(template.text.encode())
    }
    # Words are never empty, so b"" serves as a sentinel for counting documents.
    doc_terms = map_text(
        lambda text: [b"", *vocabulary.intersection(_tokenize(text))],
        pa.list_(pa.binary()),
    )
    count_rows = (
        docs.select(F.explode(doc_terms).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    doc_freqs = Counter({bytes(word): count for word, count in count_rows})
    return {
        word: 1 + math.log((1 + doc_freqs[b""]) / (1 + doc_freqs[word]))
        for word in vocabulary
    }


class LicenseIndex:
    """Inverted index from the rarest license words to (template, position). Its size depends only on the templates."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], idf: Mapping[bytes, float]
    ):
        self._postings: dict[bytes, list[tuple[_TokenizedTemplate, int]]] = defaultdict(
            list
        )
        for template in templates:
            tokenized = _TokenizedTemplate(template, idf)
            for position in tokenized.anchors:
                self._postings[tokenized.words[position]].append((tokenized, position))

    def scan(self, text: bytes) -> dict:
        """Return the word count and license matches for one text."""
        words, postings = _tokenize(text), self._postings
        hit_positions = [i for i, word in enumerate(words) if word in postings]
        anchor_counts = Counter(
            (tokenized, i - position)
            for i in hit_positions
            for tokenized, position in postings[words[i]]
        )
        candidates = (
            candidate
            for candidate, count in anchor_counts.items()
            if count == len(candidate[0].anchors)
        )
        matches = filter(
            None, (tokenized.verify(words, offset) for tokenized, offset in candidates)
        )
        return {
            "n_words": len(words),
            "matches": sorted(matches, key=itemgetter("start", "template")),
        }


class _TokenizedTemplate:
    """A tokenized template with the positions of its key phrases and indexed anchor words."""

    def __init__(self, template: LicenseTemplate, idf: Mapping[bytes, float]):
        self.template = template
        self.words = []
        self.phrases = []
        for part_index, part in enumerate(re.split("[{}]", template.text)):
            start = len(self.words)
            self.words += _tokenize(part.encode())
            if part_index % 2:
                self.phrases.append(range(start, len(self.words)))
        if not self.phrases or not all(self.phrases):
            raise ValueError(
                f"the template {template.name} needs key phrases, each with a word"
            )
        self.weights = [idf[word] for word in self.words]
        anchors_by_phrase = {
            phrase: sorted(phrase, key=self.weights.__getitem__)[-NUM_ANCHORS:]
            for phrase in self.phrases
        }
        self.anchored, self.anchors = max(
            anchors_by_phrase.items(),
            key=lambda item: sum(self.weights[i] for i in item[1]),
        )

    def verify(self, words: list[bytes], offset: int) -> dict | None:
        """Return the match for a template starting at ``offset``, or None if a key phrase is missing or out of range."""
        starts = [self._find(words, offset, phrase) for phrase in self.phrases]
        if None in starts:
            return None
        return {
            "template": self.template.name,
            "label": self.template.label,
            "start": starts[0],
            "score": self._coverage(words, offset),
        }

    def _find(self, words: list[bytes], offset: int, phrase: range) -> int | None:
        expected_start = offset + phrase.start
        phrase_words = self.words[phrase.start : phrase.stop]
        max_drift = 0 if phrase == self.anchored else MAX_DRIFT_WORDS
        starts = range(
            max(expected_start - max_drift, 0), expected_start + max_drift + 1
        )
        return next(
            (
                start
                for start in starts
                if words[start : start + len(phrase_words)] == phrase_words
            ),
            None,
        )

    def _coverage(self, words: list[bytes], offset: int) -> float:
        end = offset + len(self.words)
        if words[max(offset, 0) : end] == self.words:
            return 1.0
        search_window = words[max(offset - MAX_DRIFT_WORDS, 0) : end + MAX_DRIFT_WORDS]
        blocks = SequenceMatcher(
            None, self.words, search_window, autojunk=False
        ).get_matching_blocks()
        matched_weights = (
            weight
            for start, _, size in blocks
            for weight in self.weights[start : start + size]
        )
        return math.fsum(matched_weights) / math.fsum(self.weights)


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()
