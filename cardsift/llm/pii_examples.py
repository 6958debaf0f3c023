"""Synthetic training data for the PII model, generated from an unannotated corpus.

The corpus provides context, and its pattern matches provide labels. Synthetic mentions cover what patterns cannot
label: an initial mention with a cue word or in full form, plus repeat mentions that are variants of it.
Non-PII names and numbers are inserted and repeated in the same way, so that repetition alone does not signal PII.
"""

from __future__ import annotations

import re
from random import Random
from typing import NamedTuple

from cardsift.llm.pii_graph import ABBREVIATED, CONNECTIVES, CUES
from cardsift.llm.pii_patterns import Span, is_card, find_pattern_spans

# Each # in these formats is replaced with a random digit.
_LOCAL_PHONE_FORMATS = (
    "###-####",
    "###-###-####",
    "(###) ###-####",
    "###.###.####",
    "0## #######",
    "0#### ######",
)
_NON_PII_NUMBER_FORMATS = (
    *(
        "#",
        "##",
        "###",
        "19##",
        "20##",
        "######",
        "19##-20##",
        "20##-##-##",
        "##.##.20##",
        "##:##",
    ),
    *("#.#", "#.#.#", "$##.##", "#,###", "##%", "AB####"),
)
_NON_NAME_WORDS = ("Customer", "Reader", "Team", "Sir", "Friends", "All", "The", "This")


class Mention(NamedTuple):
    """A synthetic mention. ``kind`` is the PII type of ``text``, or None if it is not PII."""

    text: str
    kind: str | None = None
    before: str = ""


def generate_labelled_text(base_text: str, rng: Random) -> tuple[str, list[Span]]:
    """Insert synthetic mentions between the words of ``base_text`` and return the result with all its PII spans."""
    insert_offsets = [
        match.end()
        for match in re.finditer(r"(?:^|(?<![0-9)])\s)(?=[^\W\d])", base_text)
    ] or [0]
    generators = rng.choices(
        [
            _generate_name_mentions,
            _generate_phone_mentions,
            _generate_card_mentions,
            _generate_email_mentions,
            _generate_ip_mentions,
        ],
        [5, 3, 2, 1, 1],
        k=rng.randint(1, 4),
    )
    generators += rng.choices(
        [_generate_non_pii_name, _generate_non_pii_number, _generate_non_pii_code],
        [2, 2, 1],
        k=rng.randint(1, 4),
    )
    insertions = [
        (rng.choice(insert_offsets), mention)
        for generator in generators
        for mention in generator(rng)
    ]
    distractor_cues = (Mention(rng.choice(words)) for words in CUES.values())
    insertions += [
        (offset, cue)
        for cue in distractor_cues
        if base_text[(offset := rng.choice(insert_offsets)) :][:1].islower()
    ]

    text, spans, cursor = "", [], 0
    for offset, mention in sorted(insertions, key=lambda item: item[0]):
        text += base_text[cursor:offset] + mention.before
        if mention.kind:
            spans.append(
                Span(
                    mention.kind,
                    len(text),
                    len(text) + len(mention.text.removesuffix("'s")),
                )
            )
        ends_sentence = base_text[offset : offset + 1].isupper() and (
            mention.kind == "name" or rng.random() < 0.5
        )
        text = (
            text
            + mention.text
            + (". " if ends_sentence else rng.choice([" ", " ", " ", ", "]))
        )
        cursor = offset
    text += base_text[cursor:]
    return text, find_pattern_spans(text) + spans


def _generate_digits(template: str, rng: Random) -> str:
    return "".join(str(rng.randrange(10)) if char == "#" else char for char in template)


def _generate_word(rng: Random) -> str:
    syllables = (
        rng.choice("bdfghklmnprstvwz") + rng.choice("aeiou")
        for _ in range(rng.randint(2, 4))
    )
    return "".join(syllables).capitalize()


def _generate_cue(kind: str, rng: Random) -> str:
    cue = rng.choice(CUES[kind])
    suffixes = (
        ["", "."]
        if len(cue) <= ABBREVIATED
        else ["", ":", ",", f" {rng.choice(CONNECTIVES[kind])}"]
    )
    return f"{rng.choice([cue, cue.capitalize()])}{rng.choice(suffixes)} "


def _generate_repeat_mentions(
    variants: list[str], kind: str | None, rng: Random
) -> list[Mention]:
    return [
        Mention(variant, kind)
        for variant in rng.choices(variants, k=rng.choice([0, 0, 1, 1, 2, 4]))
    ]


def _generate_name_mentions(rng: Random) -> list[Mention]:
    words = [_generate_word(rng) for _ in range(rng.choice([1, 2, 2]))]
    full_name, last_name = " ".join(words), words[-1]
    repeats = _generate_repeat_mentions(
        [
            full_name,
            last_name,
            last_name,
            words[0],
            last_name.upper(),
            f"{last_name}'s",
        ],
        "name",
        rng,
    )
    return [Mention(full_name, "name", _generate_cue("name", rng)), *repeats]


def _generate_phone_mentions(rng: Random) -> list[Mention]:
    local_number = _generate_digits(rng.choice(_LOCAL_PHONE_FORMATS), rng)
    is_international = len(local_number) > 8 and rng.random() < 0.5
    international_mention = Mention(
        f"+{rng.choice([1, 1, 33, 34, 44, 49])} {local_number}", "phone"
    )
    repeats = _generate_repeat_mentions(
        [local_number, local_number, re.sub(r"\D", "", local_number)], "phone", rng
    )
    return [
        (
            international_mention
            if is_international
            else Mention(local_number, "phone", _generate_cue("phone", rng))
        ),
        *repeats,
    ]


def _generate_card_number(rng: Random, *, valid: bool) -> str:
    prefix = _generate_digits("#" * 15, rng)
    return next(
        prefix + check_digit
        for check_digit in "0123456789"
        if is_card(prefix + check_digit) == valid
    )


def _generate_card_mentions(rng: Random) -> list[Mention]:
    number = _generate_card_number(rng, valid=True)
    formatted = rng.choice(["", "", " ", "-"]).join(re.findall("....", number))
    masked = [prefix + number[-4:] for prefix in ("", "****", "xxxx-xxxx-xxxx-")]
    return [
        Mention(formatted, "card", rng.choice(["", _generate_cue("card", rng)])),
        *_generate_repeat_mentions(masked, "card", rng),
    ]


def _generate_email_mentions(rng: Random) -> list[Mention]:
    local_part = (
        _generate_digits(rng.choice(["{}", "{}.{}", "{}.##"]), rng)
        .format(_generate_word(rng), _generate_word(rng))
        .lower()
    )
    host = _generate_word(rng).lower()
    obfuscated = [
        f"{local_part}@{host}",
        f"{local_part}(at){host}.example",
        f"{local_part}[at]{host}.example",
    ]
    return [
        Mention(f"{local_part}@{host}.example", "email"),
        *_generate_repeat_mentions(obfuscated, "email", rng),
    ]


def _generate_ip_mentions(rng: Random) -> list[Mention]:
    octets = [str(rng.randrange(256)) for _ in range(4)]
    return [
        Mention(".".join(octets), "ip"),
        *_generate_repeat_mentions(["[.]".join(octets)], "ip", rng),
    ]


def _generate_non_pii_name(rng: Random) -> list[Mention]:
    if rng.random() < 0.15:
        word = rng.choice(_NON_NAME_WORDS)
        return [
            Mention(word, None, _generate_cue("name", rng)),
            *_generate_repeat_mentions([word], None, rng),
        ]
    words = [_generate_word(rng) for _ in range(rng.randint(1, 3))]
    return [
        Mention(" ".join(words)),
        *_generate_repeat_mentions(
            [" ".join(words), words[-1], words[-1].upper()], None, rng
        ),
    ]


def _generate_non_pii_number(rng: Random) -> list[Mention]:
    is_card_like = rng.random() < 0.25
    number = (
        _generate_card_number(rng, valid=False)
        if is_card_like
        else _generate_digits(rng.choice(_NON_PII_NUMBER_FORMATS), rng)
    )
    return [Mention(number), *_generate_repeat_mentions([number], None, rng)]


def _generate_non_pii_code(rng: Random) -> list[Mention]:
    """Generate mentions of a non-PII token with an otherwise unseen shape, such as a checksum."""
    alphabet = rng.choice(
        ["0123456789abcdef", "0123456789$%&/_=", "ABCDEFGHabcdefgh0123"]
    )
    code = "".join(rng.choices(alphabet, k=rng.randint(8, 40)))
    return [Mention(code), *_generate_repeat_mentions([code], None, rng)]
