"""Generate labelled training examples by inserting synthetic names, secrets and identifiers into ordinary text.

Each entity appears once with a cue and may be repeated without one, which only a skip edge can explain. Negative
examples with the same shapes never get a valid cue, so the model learns that shape alone is not evidence of PII.
"""

from __future__ import annotations

import itertools
import string
from collections.abc import Iterator, Sequence
from random import Random

from playmart.llm.pii.patterns import Span
from playmart.llm.pii.tokens import CUE_WORDS, FUNCTION_WORDS, has_cue

# Templates by entity kind. @ is the entity placeholder, and {name} is replaced by a cue word from that list.
_POSITIVE_TEMPLATES = {
    "person": (
        "{title}. @",
        "{title} @",
        "{greeting} @,",
        "{closing},\n@\n",
        "my {naming} is @",
        "{naming}: @",
        "@ {speech}",
    ),
    "secret": (
        "{secret}=@",
        '{secret} = "@"',
        "{secret}: @",
        "the {secret} is @",
        '{secret} "@"',
    ),
    "identifier": (
        "{register} @",
        "{register}: @",
        "{register} number @",
        "{register} no. @",
        "{register} id is @",
    ),
}
# Contexts in which a cue word does not indicate PII.
_HARD_NEGATIVE_TEMPLATES = (
    "he {speech}. @",
    "she {speech} @",
    "a {secret}. @",
    "a {secret} for @",
    "an {register}. @",
    "the {register} of @",
    "by {naming}. @",
    "the {naming} of @",
    "say {greeting}. @",
)
_FILLER_TEXT = "It was late in the year. The work went on as before, and nothing much had changed.\nA new plan was made."

# A text segment and its entity kind, or None if it is not an entity.
_LabelledSegment = tuple[str, str | None]


def generate_synthetic_examples(
    background_texts: Sequence[str], count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield ``count`` (text, spans) examples built from the lines of ``background_texts`` that have no PII cues."""
    random = Random(seed)
    cue_free_texts = [
        "\n".join(line for line in text.split("\n") if not has_cue(line))
        for text in background_texts
    ]
    for background in itertools.islice(itertools.cycle([*cue_free_texts, ""]), count):
        phrases: list[list[_LabelledSegment]] = [
            [(word, None)] for word in f"{background} {_FILLER_TEXT}".split(" ")
        ]
        for phrase in _generate_phrases(random):
            phrases.insert(random.randrange(len(phrases)), phrase)
        text, spans = "", []
        for phrase in phrases:
            for segment, kind in phrase:
                if kind:
                    spans.append(Span(kind, len(text), len(text) + len(segment)))
                text += segment
            text += " "
        yield text, spans


def _generate_phrases(random: Random) -> Iterator[list[_LabelledSegment]]:
    for kind, generate_entity in (
        ("person", _random_person_name),
        ("person", _random_person_name),
        ("secret", _random_secret),
        ("identifier", _random_identifier),
    ):
        entity = generate_entity(random)
        yield _fill_template(
            random, random.choice(_POSITIVE_TEMPLATES[kind]), (entity, kind)
        )
        for _ in range(random.choice((0, 1, 2, 4))):
            mention = random.choice((entity, entity.split()[-1]))
            yield [(mention.upper() if random.random() < 0.2 else mention, kind)]
    yield _fill_template(random, "{secret}=@", (_random_word(random).lower(), "secret"))
    middle_initial = random.choice(("", "", "O. "))
    yield [
        (
            f"{random.choice(CUE_WORDS['given']).title()} {middle_initial}{_random_word(random)}",
            "person",
        )
    ]
    yield [
        (
            random.choice(("AKIA", "ghp_", "sk-"))
            + _random_string(random, string.ascii_uppercase + "234567", 16),
            "secret",
        )
    ]
    yield _fill_template(
        random, random.choice(_HARD_NEGATIVE_TEMPLATES), (_random_word(random), None)
    )
    institution = " ".join(_random_word(random) for _ in range(random.choice((1, 2))))
    yield _fill_template(
        random,
        f"{random.choice(FUNCTION_WORDS['article'])} @ {{speech}}",
        (institution, None),
    )
    name_like_negatives = (
        f"{_random_word(random)} {_random_word(random)}",
        f"{random.choice('QUVXYZ')}. {_random_word(random)}",
        _random_word(random).upper(),
    )
    for negative in (
        *name_like_negatives,
        _random_secret(random),
        _random_identifier(random),
    ):
        yield from [[(negative, None)]] * random.choice((1, 1, 2, 4))


def _fill_template(
    random: Random, template: str, entity: _LabelledSegment
) -> list[_LabelledSegment]:
    prefix, suffix = template.format_map(
        {name: random.choice(words) for name, words in CUE_WORDS.items()}
    ).split("@")
    return [(prefix, None), entity, (suffix, None)]


def _random_person_name(random: Random) -> str:
    given_name = random.choice(CUE_WORDS["given"]).title()
    first_initial, middle_initial = (
        f"{letter}." for letter in random.sample("BCDEFGHJKLMNPRSTW", 2)
    )
    first = random.choice((given_name, _random_word(random)))
    middle = random.choice((middle_initial, *FUNCTION_WORDS["particle"][:2]))
    forenames = random.choice(
        (
            "",
            given_name,
            _random_word(random),
            random.choice((first_initial, f"{first_initial} {middle_initial}")),
            f"{first} {middle}",
        )
    )
    return (
        given_name
        if random.random() < 0.2
        else f"{forenames} {_random_word(random)}".lstrip()
    )


def _random_secret(random: Random) -> str:
    alphabet = random.choice(("0123456789abcdef", string.ascii_letters + string.digits))
    return _random_string(
        random, alphabet, random.choice((6, 9, 12, 17, 39))
    ) + random.choice(string.digits)


def _random_identifier(random: Random) -> str:
    template = random.choice(
        ("###-##-####", "#########", "X########", "XX####################")
    )
    return "".join(
        random.choice({"#": string.digits, "X": string.ascii_uppercase}.get(char, char))
        for char in template
    )


def _random_word(random: Random) -> str:
    return "".join(
        random.choice("bdfgklmnprstvz") + random.choice("aeiou") for _ in range(3)
    ).title()


def _random_string(random: Random, alphabet: str, length: int) -> str:
    return "".join(random.choices(alphabet, k=length))
