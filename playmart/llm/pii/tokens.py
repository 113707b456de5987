"""Build the token graph for a skip-chain conditional random field (Sutton and McCallum, 2004).

Nodes are candidate PII tokens. Cue words, articles, pronouns and plain lower-case words have a fixed label and
only serve as context. Chain edges connect adjacent nodes, including across the full stop of an initial or a
particle such as "van". Skip edges connect each token to its first mention in the document, at any distance,
matching either exactly or ignoring case, accents and a trailing s.
"""

from __future__ import annotations

import functools
import re
import unicodedata
from collections.abc import Sequence

import numpy as np

from playmart.llm.pii.crf import Graph

# Words that indicate nearby PII, in English, French, German and Spanish.
CUE_WORDS = {
    "title": "mr mrs ms mx miss dr prof sir mme mlle monsieur madame herr frau sr sra señor señora".split(),
    "greeting": "dear hello bonjour hallo liebe lieber hola estimado estimada".split(),
    "closing": "regards sincerely signed cordialement grüße saludos atentamente".split(),
    "naming": "name surname author patient contact nom prénom vorname nachname nombre apellido".split(),
    "speech": "said says wrote asked replied déclare sagte schrieb dijo escribió".split(),
    "secret": "password passwd pwd passphrase token secret api_key apikey access_key passwort contraseña".split(),
    "register": "ssn passport iban account insurance taxpayer passeport ausweis konto pasaporte dni".split(),
    "given": """james john robert michael david william thomas daniel paul peter mary patricia jennifer linda
        elizabeth susan sarah emma anna laura jean pierre michel philippe nathalie isabelle sophie marie hans
        klaus jürgen stefan ursula monika sabine josé antonio manuel carlos juan maría carmen lucía ahmed
        mohammed fatima wei priya olga ivan""".split(),
}
# Words that may appear between a cue and its entity.
LINKING_WORDS = "is was est ist es number no id numéro nummer número".split()
# Words that are not names even at the start of a sentence, and particles that join the parts of a name.
FUNCTION_WORDS = {
    "article": "the a an le la les un une der die das ein eine el los las una".split(),
    "pronoun": """i you he she it we they this that who someone nobody everyone
        je il elle on nous ils elles ich er sie wir man yo él ella ellos ellas""".split(),
    "particle": "van von de da di bin ibn".split(),
}

# The first pattern that matches the whole token determines its shape.
_SHAPE_PATTERNS = {
    "access_key": r"(?:AKIA|ASIA|AIza|gh[pousr]_|xox[abpr]-|[sp]k[-_])[\w/+-]{16,}",
    "short_number": r"\d{1,5}",
    "long_number": r"[\d/+-]+",
    "long_code": r"(?=.*\d).{16,}",
    "code": r"(?=.*\d).{6,}",
    "short_code": r"(?=.*\d).+",
}
_COMBINED_SHAPE_PATTERN = re.compile(
    "|".join(f"(?P<{name}>{pattern})" for name, pattern in _SHAPE_PATTERNS.items())
)
_CASE_KINDS = ("lower", "upper", "capitalised", "initial", "other")
_NAME_LIKE_KINDS = ("upper", "capitalised", "initial", "given")
# Token kind ids. "edge" is the padding token at a text boundary.
_KIND_IDS = {
    kind: kind_id
    for kind_id, kind in enumerate(
        ("edge", "link", *_CASE_KINDS, *_SHAPE_PATTERNS, *CUE_WORDS, *FUNCTION_WORDS)
    )
}
_KIND_ID_BY_WORD = {
    word: _KIND_IDS[kind]
    for kind, words in {"link": LINKING_WORDS, **CUE_WORDS, **FUNCTION_WORDS}.items()
    for word in words
}
_IS_CUE = np.array([kind in CUE_WORDS for kind in _KIND_IDS])
_IS_FUNCTION_WORD = np.array([kind in FUNCTION_WORDS for kind in _KIND_IDS])
_IS_NAME_PREFIX = np.array([kind in ("title", "given") for kind in _KIND_IDS])
_IS_ENTITY_CANDIDATE = np.array(
    [kind in (*_NAME_LIKE_KINDS, *_SHAPE_PATTERNS) for kind in _KIND_IDS]
)
# Coarse shape used by cue features: name-like, code-like or neither.
_SHAPE_CLASS = np.array(
    [2 if kind in _SHAPE_PATTERNS else kind in _NAME_LIKE_KINDS for kind in _KIND_IDS]
)

# Separators between tokens: a space, an assignment, a full stop, a comma, a quote, or anything else.
_GAP_PATTERN = re.compile(
    r"""( )|(["']? *[=:] *["']?)|(\. ?)|(,\s*)|( ["'])|(.*)""", re.DOTALL
)
_SPACE, _ASSIGNMENT, _FULL_STOP = 1, 2, 3
_TOKEN_PATTERN = re.compile(r"(\w++(?:(?:[-/+]|'(?=[A-Z]))\w++)*+)")

# Adjacent nodes are coupled more strongly ("bound") when the first is an initial or a particle separates them.
EDGE_KINDS = ("next", "bound", "equal", "similar")
_NEXT, _BOUND, _EQUAL, _SIMILAR = range(len(EDGE_KINDS))
# Number of context tokens on each side used by features. Texts in a batch are separated by this many padding tokens.
_CONTEXT_WINDOW = 3


class TokenGraph:
    """The CRF graph for a batch of texts, with each node's text index and code point offsets."""

    def __init__(self, texts: Sequence[str]):
        padding = ["", ""] * _CONTEXT_WINDOW
        parts, first_token_idx = padding.copy(), []
        for text in texts:
            first_token_idx.append(len(parts) // 2)
            parts += _TOKEN_PATTERN.split(text)
            parts += padding[1:]
        tokens = parts[1::2]
        kinds = np.fromiter(
            map(functools.cache(kind_of), tokens), np.int64, len(tokens)
        )
        gaps = np.fromiter(
            map(functools.cache(_classify_gap), parts[::2]), np.int64, len(tokens)
        )
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        _reclassify_name_tokens(tokens, lengths[1::2], kinds, gaps)
        positions = np.flatnonzero(
            _IS_ENTITY_CANDIDATE[kinds]
            | (gaps == _ASSIGNMENT) & (kinds != _KIND_IDS["edge"])
        )

        part_ends = np.cumsum(lengths)
        self.texts = np.searchsorted(first_token_idx, positions, side="right") - 1
        text_offsets = part_ends[2 * np.array(first_token_idx, np.int64) - 1][
            self.texts
        ]
        self.starts = part_ends[2 * positions] - text_offsets
        self.ends = part_ends[2 * positions + 1] - text_offsets
        # A node continues the previous one if only a space, or a particle between two spaces, separates them.
        distances = np.diff(positions, prepend=0)
        after_particle = (kinds[positions - 1] == _KIND_IDS["particle"]) & (
            gaps[positions - 1] == _SPACE
        )
        self.continues = ((distances == 1) | (distances == 2) & after_particle) & (
            gaps[positions] == _SPACE
        )

        node_tokens = np.array([tokens[i] for i in positions.tolist()], object)
        first_node_by_key: dict[tuple[int, str], int] = {}
        mention_keys = zip(
            self.texts.tolist(), map(functools.cache(_normalize_token), node_tokens)
        )
        first_mention = np.fromiter(
            map(first_node_by_key.setdefault, mention_keys, range(len(positions))),
            np.int64,
            len(positions),
        )
        chain_nodes = np.flatnonzero(self.continues)
        skip_nodes = np.flatnonzero(first_mention != np.arange(len(positions)))
        # Repeats of an adjacent pair share one potential; otherwise their loops would dominate all other evidence.
        pair_keys = first_mention[chain_nodes - 1] << 32 | first_mention[chain_nodes]
        _, pair_idx, pair_counts = np.unique(
            pair_keys, return_inverse=True, return_counts=True
        )
        chain_kinds = np.where(
            (distances[chain_nodes] == 2)
            | (kinds[positions[chain_nodes - 1]] == _KIND_IDS["initial"]),
            _BOUND,
            _NEXT,
        )
        skip_kinds = np.where(
            node_tokens[skip_nodes] == node_tokens[first_mention[skip_nodes]],
            _EQUAL,
            _SIMILAR,
        )
        self.graph = Graph(
            *_extract_features(
                kinds, gaps, positions, np.bincount(first_mention)[first_mention]
            ),
            edges=np.concatenate(
                [
                    [chain_nodes - 1, chain_nodes],
                    [first_mention[skip_nodes], skip_nodes],
                ],
                axis=1,
            ),
            edge_kinds=np.concatenate([chain_kinds, skip_kinds]),
            edge_values=np.concatenate(
                [1 / pair_counts[pair_idx], np.ones(len(skip_nodes))], dtype=np.float32
            ),
        )


def kind_of(token: str) -> int:
    """Return a token's kind id from the word lists, falling back to its shape."""
    kind_id = _KIND_ID_BY_WORD.get(token.lower())
    if kind_id and not (kind_id == _KIND_IDS["given"] and token.islower()):
        return kind_id
    if not token:
        return _KIND_IDS["edge"]
    if (len(token) > 16 or not token.isalpha()) and (
        shape_match := _COMBINED_SHAPE_PATTERN.fullmatch(token)
    ):
        return _KIND_IDS[shape_match.lastgroup]
    if token[0].isupper():
        return _KIND_IDS["upper" if token[1:].isupper() else "capitalised"]
    return _KIND_IDS["lower" if token.islower() else "other"]


def has_cue(text: str) -> bool:
    """Return whether the text contains a PII cue word or an access key."""
    return any(
        _IS_CUE[kind] or kind == _KIND_IDS["access_key"]
        for kind in map(kind_of, _TOKEN_PATTERN.findall(text))
    )


def _reclassify_name_tokens(
    tokens: Sequence[str], lengths: np.ndarray, kinds: np.ndarray, gaps: np.ndarray
) -> None:
    """Reclassify function words in names ("Dr. He", "Laura A.") in place, and treat an initial's full stop as a space."""
    for i in (
        np.flatnonzero(_IS_FUNCTION_WORD[kinds[1:]] & _IS_NAME_PREFIX[kinds[:-1]]) + 1
    ):
        if tokens[i].istitle() and (
            kinds[i - 1] == _KIND_IDS["title"] or lengths[i] == 1 and gaps[i] == _SPACE
        ):
            kinds[i] = _KIND_IDS["capitalised"]
    is_initial = (
        (lengths[:-1] == 1)
        & (kinds[:-1] == _KIND_IDS["capitalised"])
        & (gaps[1:] == _FULL_STOP)
    )
    kinds[:-1][is_initial], gaps[1:][is_initial] = _KIND_IDS["initial"], _SPACE


def _extract_features(
    kinds: np.ndarray,
    gaps: np.ndarray,
    positions: np.ndarray,
    mention_counts: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return the feature ids and values for the tokens at ``positions``.

    The shape feature is divided by ``mention_counts``, so one informative context outweighs any number of repeats
    without a cue. Context features are active only when they contain a cue. A speaker preceded by an article, as
    in "the Times wrote", gets a separate feature.
    """
    kind = {
        offset: kinds[positions + offset]
        for offset in range(-_CONTEXT_WINDOW, _CONTEXT_WINDOW)
    }
    gap = {offset: gaps[positions + offset] for offset in range(-1, _CONTEXT_WINDOW)}
    shape_class = _SHAPE_CLASS[kind[0]]
    has_article = (gap[0] == _SPACE) & (
        (kind[-1] == _KIND_IDS["article"])
        | _IS_ENTITY_CANDIDATE[kind[-1]]
        & (gap[-1] == _SPACE)
        & (kind[-2] == _KIND_IDS["article"])
    )
    templates = (
        ((kind[0],), 1 / mention_counts),
        ((shape_class, gap[0], kind[-1]), _IS_CUE[kind[-1]]),
        ((kind[0], gap[0], kind[-1]), _IS_CUE[kind[-1]]),
        ((shape_class, gap[0], kind[-1], gap[-1], kind[-2]), _IS_CUE[kind[-2]]),
        ((shape_class, gap[0], kind[-1], kind[-2], kind[-3]), _IS_CUE[kind[-3]]),
        ((kind[0], gap[1], kind[1]), _IS_CUE[kind[0]] | _IS_CUE[kind[1]]),
        ((shape_class, gap[1], kind[1], gap[2], kind[2]), _IS_CUE[kind[2]]),
        (
            (shape_class,),
            has_article
            & ((kind[1] == _KIND_IDS["speech"]) | (kind[2] == _KIND_IDS["speech"])),
        ),
    )
    feature_ids = [
        functools.reduce(lambda acc, part: acc * len(_KIND_IDS) + part, parts)
        * len(templates)
        + template_idx
        for template_idx, (parts, _) in enumerate(templates)
    ]
    return np.array(feature_ids), np.array(
        [value for _, value in templates], np.float32
    )


def _classify_gap(gap: str) -> int:
    return _GAP_PATTERN.fullmatch(gap).lastindex


def _normalize_token(token: str) -> str:
    normalized = unicodedata.normalize("NFKD", token.casefold())
    normalized = normalized.removesuffix("s") if len(normalized) > 4 else normalized
    return (
        normalized
        if normalized.isascii()
        else "".join(char for char in normalized if not unicodedata.combining(char))
    )
