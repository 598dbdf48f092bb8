"""Generate synthetic annotated texts for training the CRF when no real annotations are available.

Names and numbers are random, so the model can learn only from token shapes, context cues and repetition. A name or
number appears once with a cue and may recur without one. Non-PII capitalized words and numbers recur in the same way.
"""

from random import Random

from counterfoil.llm.pii.patterns import Span

# Phrases that precede each kind of PII in English, German, French and Spanish.
_CONTEXT_CUES = {
    "name": (
        "Mr.|Mr|Mrs.|Mrs|Ms.|Ms|Dr.|Dr|Prof.|Dear|my name is|Name:|Author:|Contact:|contact|Regards,|Sincerely,|"
        "Herr|Frau|mein Name ist|ich heiße|Monsieur|Madame|Mme|je m'appelle|Señor|Señora|Sr.|Sra.|me llamo"
    ),
    "tel": "Tel.|Tel:|Phone:|phone|phone number is|call|call me at|Mobile:|Fax:|Telefon:|Téléphone :|Teléfono:",
    "id": (
        "SSN|SSN:|social security number|passport|passport number|account number|IBAN|IBAN:|tax ID|"
        "Ausweisnummer|Steuernummer|Kontonummer|passeport|numéro fiscal|DNI|pasaporte"
    ),
}
# Number templates by PII kind: # is a digit and ? is an uppercase letter. The None key holds non-PII formats.
_NUMBER_FORMATS = {
    "tel": "###-###-####|(###) ###-####|###.###.####|###-####|0## #######|0###/######|0# ## ## ## ##|### ### ###",
    "id": "###-##-####|#########|?########|??#######|########?|###########|??####################",
    None: (
        "#|##|###|####|#.#|##.##|#.#.#|####-##-##|##.##.####|######|#########|?##|??-####|"
        "############|################"
    ),
}
_INTERNATIONAL_PHONE_FORMATS = (
    "+# (###) ###-####|+## ### #######|+## # ## ## ## ##|+#-###-###-####"
)
# Common words in the four languages, including words from cues that do not indicate PII on their own.
_COMMON_WORDS = (
    "the of and to a in is it that for on with as at by was be are this from my me number version page "
    "der die das und ist ein eine mit von zu den dem im auf für nicht sich als ich mein "
    "le la les de des du un une et est que qui dans pour pas par sur je el los las del y en con por para se no al"
).split()

_Segment = tuple[str, str | None]


def generate_synthetic_examples(
    count: int = 2000, seed: int = 0
) -> tuple[list[str], list[list[Span]]]:
    """Return synthetic texts and the PII spans in each. The output is deterministic for a given seed."""
    rng = Random(seed)
    examples = [_generate_example(rng) for _ in range(count)]
    return [text for text, _ in examples], [spans for _, spans in examples]


def _generate_example(rng: Random) -> tuple[str, list[Span]]:
    phrases = [
        phrase
        for _ in range(rng.randrange(3))
        for phrase in _generate_pii_mentions(rng)
    ]
    phrases += [
        phrase
        for _ in range(rng.randint(1, 3))
        for phrase in _generate_non_pii_mentions(rng)
    ]
    rng.shuffle(phrases)
    text, spans = "", []
    for phrase in phrases:
        text += _generate_filler(rng) if text or rng.random() < 0.7 else ""
        for segment, kind in phrase:
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(segment)))
            text += f"{segment} "
        text = text[:-1] + rng.choice([" ", " ", " ", ", ", ". ", ".\n"])
    return text, spans


def _generate_pii_mentions(rng: Random) -> list[list[_Segment]]:
    kind = rng.choice(["name", "name", "name", "tel", "id"])
    if kind == "tel" and rng.random() < 0.4:
        trailing_number = (
            [(_generate_number(rng, "################|###.##.###.##"), None)]
            if rng.random() < 0.3
            else []
        )
        return [
            [
                (_generate_number(rng, _INTERNATIONAL_PHONE_FORMATS), kind),
                *trailing_number,
            ]
        ]
    value = (
        _generate_capitalized_words(rng)
        if kind == "name"
        else _generate_number(rng, _NUMBER_FORMATS[kind])
    )
    cued_mention = [(rng.choice(_CONTEXT_CUES[kind].split("|")), None), (value, kind)]
    return [
        cued_mention,
        *(
            [(_generate_variant(rng, value), kind)]
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 5]))
        ),
    ]


def _generate_non_pii_mentions(rng: Random) -> list[list[_Segment]]:
    style = rng.random()
    if style < 0.05:
        repeated_word = _word(rng).capitalize() + rng.choice(["", "", ".", ",", " |"])
        return [[(repeated_word, None)] * rng.choice([2, 3, 4, 5, 6, 7, 12, 25])]
    if style < 0.1:
        suffix = rng.choice(["", "!"])
        return [
            [(_word(rng).upper() + suffix, None) for _ in range(rng.randint(2, 6))]
        ] * rng.randint(1, 4)
    if style < 0.14:
        return [[(f"{rng.getrandbits(rng.choice([32, 72, 160])):x}", None)]]
    value = (
        _generate_capitalized_words(rng)
        if style < 0.7
        else _generate_number(rng, _NUMBER_FORMATS[None])
    )
    prefix = [(f"{_word(rng).capitalize()}:", None)] if rng.random() < 0.15 else []
    n_repeats = rng.choice([0, 0, 1, 1, 2, 3, 5, 9])
    return [
        [*prefix, (value, None)],
        *([(_generate_variant(rng, value), None)] for _ in range(n_repeats)),
    ]


def _generate_variant(rng: Random, value: str) -> str:
    """Return a repeat mention: usually unchanged, otherwise last name only, uppercased or with different separators."""
    if not any(map(str.isdigit, value)) and rng.random() < 0.5:
        value = value.split()[-1]
    return (
        value.upper().replace("-", rng.choice(["", "."]))
        if rng.random() < 0.2
        else value
    )


def _generate_filler(rng: Random) -> str:
    text = " ".join(_word(rng) for _ in range(rng.randint(1, 5)))
    return (text.capitalize() if rng.random() < 0.3 else text) + rng.choice(
        [" ", " ", " ", ", ", ". ", ".\n"]
    )


def _generate_capitalized_words(rng: Random) -> str:
    return " ".join(
        _generate_pseudoword(rng).capitalize()
        for _ in range(rng.choice([1, 1, 2, 2, 2, 3]))
    )


def _word(rng: Random) -> str:
    return (
        rng.choice(_COMMON_WORDS) if rng.random() < 0.6 else _generate_pseudoword(rng)
    )


def _generate_pseudoword(rng: Random) -> str:
    return "".join(
        rng.choice("bcdfghjklmnprstvwz") + rng.choice("aeiou")
        for _ in range(rng.randint(2, 4))
    )


def _generate_number(rng: Random, formats: str) -> str:
    placeholders = {"#": "0123456789", "?": "ABCDEFGHKLMNPRSTXYZ"}
    return "".join(
        rng.choice(placeholders.get(char, char))
        for char in rng.choice(formats.split("|"))
    )
