"""Generate synthetic sentences with labelled PII, so that training needs no real personal data.

In a template, # is a digit, ^ an uppercase letter, % a hex digit, * a letter or digit, ~ a word, & a
capitalised word, and ¤ a number up to 255. Braces mark the entity if the template includes context.
"""

import random
import string
from collections.abc import Iterator

LabelledText = tuple[str, list[tuple[str, int, int]]]

_ENTITY_TEMPLATES = {
    "email": [
        "~@~.~",
        "~.~@~.com",
        "~.##@~#.~.com",
        "~_~#@~-~.org",
        "~ [at] ~ [dot] ~",
        "~(at)~.~",
        "~.~ (at) ~.com",
    ],
    "ip": [
        "¤.¤.¤.¤",
        "¤.¤.¤.¤",
        "{¤.¤.¤.¤}:####",
        ":".join(["%%%%"] * 8),
        "2001:%%%::%%%%:%%%",
        "fe80::%%%%:%%%%:%%",
    ],
    "card": [
        "#" * 16,
        "#" * 16,
        "#" * 15,
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ],
    "phone": [
        "+# (###) ###-####",
        "+## ## #### ####",
        "+## # ## ## ## ##",
        "+###########",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "call {###-####}",
        "phone: {##########}",
        "Tel. {0### #######}",
    ],
    "account": [
        "^^## #### #### #### #### ##",
        "^^## ^^^^ #### #### #### ##",
        "IBAN {^^" + "#" * 20 + "}",
    ],
    "national_id": [
        "###-##-####",
        "SSN: {###-##-####}",
        "SSN {#########}",
        "passport {^########}",
    ],
    "secret": [
        'token = "{' + "%" * 40 + '}"',
        'token = "{' + "%" * 40 + '}"',
        "secret: {" + "*" * 31 + "#}",
        "api_key='{#" + "*" * 27 + "}'",
        "password={**#*****#***}",
        "Bearer {" + "*" * 36 + "}",
        "AKIA" + "^" * 16,
        "AKIA^^#^^^#^^^^#^^^^",
    ],
    "name": [
        "Mr. {& &}",
        "Mrs. {&}",
        "Ms {& &}",
        "Dr. {& &}",
        "Prof. {& &-&}",
        "my name is {& &}",
        "Name: {& &}",
    ],
    "address": [
        "### & Street",
        "## & & Avenue",
        "#### & Road",
        "# & Lane",
        "### & Drive",
        "## & Boulevard",
    ],
}

# Hard negatives: text that resembles the entities above but is not PII.
_NEGATIVE_TEMPLATES = [
    "20##-0#-1#",
    "##/##/19##",
    "##.##.20##",
    "19##-20##",
    "##:##:##",
    "#######",
    "#.#######",
    "## ### ###",
    "## ## ## ## ##",
    "order ##########",
    "#############",
    "ISBN 978-#-###-#####-#",
    "commit " + "%" * 40,
    "sha256: " + "%" * 64,
    "%" * 32,
    "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
    "## @ ##.##",
    "@~",
    "version ##.#.####.##",
    "~ [@~](https://~.com/~)",
    "by @~ in ~.~",
    "@~.~(~)",
    "https://~.~/~/~/" + "%" * 40 + "/~.~",
    "https://~.~/~?~=" + "*" * 22,
    "~=#########, ~=##########",
    "~(##########)",
    "~=####.###, ~=####.###",
    "+#.######",
    "#." + "#" * 15,
    "0." + "#" * 16,
    "if ~.name is None",
    '~["&#&&"]',
    "##########.#",
    "0x%%%%",
    "#e###",
    "~#~",
    "~#######",
    "'" + "%" * 16 + "'",
    "(C) 19##-20## & & &",
    "Name: ~ ^^^^",
]
# Random negatives are built from these fragments, so the model treats unseen formats as non-PII.
_NOISE_TEMPLATES = [
    "~",
    "~",
    "&",
    "^^^",
    "#",
    "##",
    "####",
    "#######",
    "#~",
    "#*****",
    "%%%%%%%%",
    " @",
    "@ ",
]
_NOISE_SEPARATORS = [*" " * 5, *"./-_=:,()[]'\"+<>", "", ", ", ": ", "://"]

_ALPHABETS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "%": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_symbol(symbol: str) -> str:
        if symbol in _ALPHABETS:
            return rng.choice(_ALPHABETS[symbol])
        if symbol in "~&":
            return (
                _random_word(rng) if symbol == "~" else _random_word(rng).capitalize()
            )
        return str(rng.randint(0, 255)) if symbol == "¤" else symbol

    return "".join(map(expand_symbol, template))


def _random_separator(rng: random.Random) -> str:
    return rng.choices(
        [" ", ", ", ". ", "; ", "! ", " | ", "* "], [16, 3, 3, 1, 1, 1, 1]
    )[0]


def _random_filler(rng: random.Random) -> str:
    case_fns = rng.choices(
        [str.lower, str.capitalize, str.upper], [6, 2, 1], k=rng.randint(0, 3)
    )
    return "".join(
        case_fn(_random_word(rng)) + _random_separator(rng) for case_fn in case_fns
    )


def generate_synthetic_examples(count: int, seed: int = 0) -> Iterator[LabelledText]:
    """Yield short texts containing one or two entities or negatives, with each entity's kind, start and end."""
    rng = random.Random(seed)
    templates = [
        (kind, template)
        for kind, kind_templates in _ENTITY_TEMPLATES.items()
        for template in kind_templates
    ]
    templates += [(None, template) for template in _NEGATIVE_TEMPLATES] + [
        (None, None)
    ] * len(_NEGATIVE_TEMPLATES)
    for index in range(count):
        text, spans = _random_filler(rng), []
        for kind, template in [
            templates[index % len(templates)],
            *rng.sample(templates, rng.random() < 0.2),
        ]:
            template = template or "".join(
                rng.choice(_NOISE_TEMPLATES) + rng.choice(_NOISE_SEPARATORS)
                for _ in range(rng.randint(1, 8))
            )
            prefix, rest = _fill_template(
                template if "{" in template else f"{{{template}}}", rng
            ).split("{")
            entity, suffix = rest.split("}")
            if kind:
                spans.append((kind, len(text + prefix), len(text + prefix + entity)))
            # Follow a name with punctuation or a lowercase word; otherwise its end boundary is ambiguous.
            separator = (
                rng.choice([", ", ". ", f" {_random_word(rng)} "])
                if kind == "name"
                else _random_separator(rng)
            )
            text += prefix + entity + suffix + separator
        yield (text + _random_filler(rng)).rstrip(), spans
