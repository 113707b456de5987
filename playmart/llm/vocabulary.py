"""Load byte-level BPE vocabularies and encode words or text as token ids.

Vocabulary files are read on the driver, and their contents are serialized to the executors with the tasks.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
import unicodedata
from collections.abc import Callable, Mapping
from pathlib import Path

import numpy as np
import regex
from tiktoken import Encoding
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

TOKEN_ID = np.dtype("<u4")
# Standard byte-level BPE pre-tokenization pattern: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A run of this many characters with fewer than two words causes excessive regex backtracking in tiktoken.
_LONG_RUN_CHARS = 5_000


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path to a file in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a token-to-id mapping from a rank file with one base64-encoded token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def make_word_splitter(pattern: str) -> Callable[[str], list[str]]:
    """Return a function that splits text into the matches of ``pattern``.

    The ``regex`` module is fast, but recognizes newer Unicode letters than the tokenizer libraries do. Text with
    code points that are unassigned in Python's Unicode database therefore falls back to ``tokenizers``.
    """
    compiled_pattern = regex.compile(pattern)
    fallback_splitter = Split(Regex(pattern), "removed", invert=True)

    def split(text: str) -> list[str]:
        if text.replace("\n", "").isprintable() or "Cn" not in map(
            unicodedata.category, set(text)
        ):
            return compiled_pattern.findall(text)
        return [word for word, _ in fallback_splitter.pre_tokenize_str(text)]

    return split


def merge_bytes(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode one pre-token as token ids by merging adjacent parts in rank order, leftmost first on ties.

    A heap of candidate merges keeps this O(n log n) in the word length.
    """
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    # Indexed by a part's start offset: its end offset (0 once merged away) and the previous part's start offset.
    ends = [*range(1, size + 1), 0]
    prev_starts = list(range(-1, size))
    merge_heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(word[i : i + 2])) is not None
    ]
    heapq.heapify(merge_heap)
    while merge_heap:
        _, start, end = heapq.heappop(merge_heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
            heapq.heappush(merge_heap, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
            heapq.heappush(merge_heap, (rank, start, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


class TextEncoder:
    """Encode text as token ids using a ``tokenizers`` file. Special token strings are treated as ordinary text.

    Plain byte-level BPE uses ``tiktoken``, which produces the same ids several times faster.
    """

    def __init__(self, path: str | Path):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._ranks = _extract_bpe_ranks(json.loads(self._definition))
        # Initialize the tokenizers lazily so they need not be serialized with the tasks.
        self._general: Tokenizer | None = None
        self._fast: Encoding | None = None

    def encode(self, text: str) -> list[int]:
        """Encode without adding special tokens, padding or truncating."""
        if self._ranks and not _has_long_run(text):
            if not self._fast:
                self._fast = Encoding(
                    "",
                    pat_str=SPLIT_PATTERN,
                    mergeable_ranks=self._ranks,
                    special_tokens={},
                )
            return self._fast.encode_ordinary(text)
        if not self._general:
            self._general = Tokenizer.from_str(self._definition)
            self._general.encode_special_tokens = True
            self._general.no_truncation()
            self._general.no_padding()
        return self._general.encode(text, add_special_tokens=False).ids


def _has_long_run(text: str) -> bool:
    chunk_ends = range(_LONG_RUN_CHARS, len(text), _LONG_RUN_CHARS)
    return any(
        len(text[end - _LONG_RUN_CHARS : end].split(maxsplit=1)) < 2
        for end in chunk_ends
    )


def _extract_bpe_ranks(config: dict) -> dict[bytes, int] | None:
    """Return token ranks if the tokenizer is plain byte-level BPE with ids in merge order, otherwise None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported += [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += [not token["special"] for token in config["added_tokens"]]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        return None
    # The file stores printable bytes as themselves and maps the rest to code points starting at 256.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_decoder = {byte: byte for byte in printable} | dict(
        enumerate(sorted({*range(256)} - {*printable}), start=256)
    )
    alphabet = [chr(code_point) for code_point in byte_decoder]
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    ids = [model["vocab"][token] for token in merged]
    if ids != sorted(set(ids)) or not model["vocab"].keys() >= set(alphabet):
        return None
    return {
        token.translate(byte_decoder).encode("latin-1"): model["vocab"][token]
        for token in alphabet + merged
    }
