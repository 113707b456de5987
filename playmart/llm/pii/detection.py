"""Detect and mask personally identifiable information (PII) in documents.

Regex patterns detect PII with a fixed format. The conditional random field detects names, secrets and identifiers
from context, and propagates each label to the other mentions in the document. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from playmart.llm.frames import (
    CLEAN_TEXT_SQL,
    get_stashed_name,
    restore_columns,
    stash_columns,
    batch_by_size,
    sample_texts,
)
from playmart.llm.pii.crf import Crf, fit_crf
from playmart.llm.pii.examples import generate_synthetic_examples
from playmart.llm.pii.patterns import PATTERN_KINDS, Span, find_pattern_spans
from playmart.llm.pii.tokens import EDGE_KINDS, TokenGraph

TAGGED_KINDS = ("person", "secret", "identifier")
KINDS = (*PATTERN_KINDS, *TAGGED_KINDS)

# Label 0 is reserved for non-PII tokens.
_LABELS = (None, *TAGGED_KINDS)
_BATCH_CHARS = 2**20
_DETECTION_RESULT_TYPE = pa.struct(
    {
        "spans": pa.list_(
            pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
        ),
        "masked": pa.string(),
    }
)


def find_personal_data(docs: DataFrame, tagger: Crf) -> DataFrame:
    """Add the PII ``spans`` found in each full text, and ``masked_text`` with those spans replaced by ``[KIND]``.

    Spans are (kind, start, end) in code points, ordered by :data:`KINDS` and then by start. Each row is
    processed independently, including duplicates. A null text is treated as empty and has no spans. Other columns
    pass through unchanged, including nulls, unless an output column has the same name.
    """

    def detect_pii(texts: pa.Array) -> pa.Array:
        results = []
        for batch in batch_by_size((text.as_py() for text in texts), len, _BATCH_CHARS):
            for text, spans in zip(batch, find_spans(batch, tagger)):
                results.append(
                    {
                        "spans": list(map(tuple, spans)),
                        "masked": mask(text, spans) if spans else None,
                    }
                )
        return pa.array(results, _DETECTION_RESULT_TYPE)

    detected_df = stash_columns(docs).withColumn(
        "found",
        F.arrow_udf(detect_pii, from_arrow_type(_DETECTION_RESULT_TYPE))("text"),
    )
    detected_df = detected_df.selectExpr(
        "*", "found.spans", "coalesce(found.masked, text) AS masked_text"
    )
    return restore_columns(detected_df, docs, ["spans", "masked_text"])


def redact(docs: DataFrame, tagger: Crf) -> DataFrame:
    """Mask PII in ``text`` and recompute ``n_chars`` if that column exists.

    Rows without PII are unchanged, including those with null text.
    """
    updates = {"text": F.col("masked_text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.length("masked_text").cast(
            docs.schema["n_chars"].dataType
        )
    detected_df = find_personal_data(stash_columns(docs), tagger)
    for name, value in updates.items():
        stashed_name = get_stashed_name(docs, name)
        detected_df = detected_df.withColumn(
            stashed_name,
            F.when(F.size("spans") > 0, value).otherwise(F.col(stashed_name)),
        )
    return restore_columns(detected_df, docs)


def fit_tagger(
    labelled_docs: DataFrame, max_rows: int = 2_000, max_chars: int = 10_000
) -> Crf:
    """Train a tagger on up to ``max_rows`` annotated (text, spans) rows, skipping texts longer than ``max_chars``."""
    eligible_df = labelled_docs.selectExpr(f"{CLEAN_TEXT_SQL} AS text", "spans").where(
        F.length("text") <= max_chars
    )
    sample_rows = (
        eligible_df.orderBy(F.xxhash64("text", "spans")).limit(max_rows).collect()
    )
    return _fit_on_examples(
        (text, [Span(span.kind, span.start, span.end) for span in spans or []])
        for text, spans in sample_rows
    )


def bootstrap_tagger(
    docs: DataFrame, max_rows: int = 500, max_chars: int = 1_000
) -> Crf:
    """Train without annotations by inserting synthetic entities into up to ``max_rows`` texts of at most ``max_chars``."""
    sample_df = sample_texts(docs.where(F.length("text") <= max_chars), max_rows)
    return _fit_on_examples(
        generate_synthetic_examples(
            sorted(row.text for row in sample_df.collect()), max_rows
        )
    )


def find_spans(texts: Sequence[str], tagger: Crf) -> list[list[Span]]:
    """Return each text's PII spans: regex matches, plus runs of other tokens that the tagger labels as PII."""
    spans_by_text = [find_pattern_spans(text) for text in texts]
    token_graph = TokenGraph(texts)
    probabilities, _ = tagger.marginals(token_graph.graph)
    labels = np.where(probabilities.max(axis=0) > 0.5, probabilities.argmax(axis=0), 0)
    for text_idx, spans in enumerate(spans_by_text):
        for span in spans:
            labels[_find_overlapping_nodes(token_graph, text_idx, span)] = 0

    continues_span = token_graph.continues & (labels == np.roll(labels, 1))
    for label, kind in enumerate(TAGGED_KINDS, start=1):
        for node in np.flatnonzero(labels == label):
            spans = spans_by_text[token_graph.texts[node]]
            start = (
                spans.pop().start
                if continues_span[node]
                else int(token_graph.starts[node])
            )
            spans.append(Span(kind, start, int(token_graph.ends[node])))
    return spans_by_text


def mask(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with ``[KIND]``. Overlapping spans are merged and take the kind of the earliest, then longest."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _fit_on_examples(examples: Iterable[tuple[str, list[Span]]]) -> Crf:
    examples = list(examples)
    token_graph = TokenGraph([text for text, _ in examples])
    if not len(token_graph.texts):
        raise ValueError("the examples have no token that could be personal data")
    labels = np.zeros(len(token_graph.texts), np.int64)
    for text_idx, (_, spans) in enumerate(examples):
        for span in spans:
            if span.kind in TAGGED_KINDS:
                labels[_find_overlapping_nodes(token_graph, text_idx, span)] = (
                    _LABELS.index(span.kind)
                )
    return fit_crf(token_graph.graph, labels, len(_LABELS), len(EDGE_KINDS))


def _find_overlapping_nodes(
    token_graph: TokenGraph, text_idx: int, span: Span
) -> slice:
    """Return the slice of nodes that overlap ``span`` in the given text."""
    start_node, end_node = np.searchsorted(token_graph.texts, [text_idx, text_idx + 1])
    return slice(
        start_node
        + np.searchsorted(
            token_graph.ends[start_node:end_node], span.start, side="right"
        ),
        start_node + np.searchsorted(token_graph.starts[start_node:end_node], span.end),
    )
