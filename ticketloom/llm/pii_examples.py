"""Synthetic sentences with labelled PII and hard negatives, for training without real data."""

import string
from collections.abc import Callable
from random import Random

from ticketloom.llm.pii_patterns import is_iban, passes_luhn
from ticketloom.llm.pii_words import (
    GIVEN_NAMES,
    NAME_CUES,
    COMMON_WORDS,
    NAME_PARTICLES,
    PLACE_SUFFIXES,
    STREET_SUFFIXES,
)

Example = tuple[str, list[tuple[str, int, int]]]

# Template placeholders: # = digit, % = digit from 1 to 9, ^ = uppercase letter, ~ = hex digit, * = letter or digit,
# ¬ = letter, ± = symbol, ¤ = word, § = capitalised word, ¶ = given name, † = name particle,
# ‡ = capitalised common word, ° = integer from 0 to 255.
_ALPHABETS = {
    "#": string.digits,
    "%": "123456789",
    "^": string.ascii_uppercase,
    "~": "0123456789abcdef",
    "*": string.ascii_letters + string.digits * 2,
    "¬": string.ascii_letters,
    "±": "!#$%&*+/|",
    "¶": GIVEN_NAMES,
    "†": (*NAME_PARTICLES, *NAME_PARTICLES, *map(str.title, NAME_PARTICLES)),
    "‡": COMMON_WORDS,
}
_ADDRESS_TEMPLATES = (
    *(
        f"%{extra_digits} § {street}"
        for street in STREET_SUFFIXES
        for extra_digits in ("#", "##")
    ),
    "§straße %#",
    "§weg %",
)
_PLACE_NAME_TEMPLATES = tuple(
    f"{name} {place}" for name in "¶§" for place in PLACE_SUFFIXES
)
_API_KEY_TEMPLATES = (
    "#" + "~" * 31,
    "#" + "~" * 39,
    "#" + "~" * 63,
    "#" + "*" * 23,
    "¤_#" + "*" * 35,
    "¤-#" + "*" * 31,
    "¤¤§##",
)
_PHONE_TEMPLATES = (
    "+1 (###) ###-####",
    "+%# ## #### ####",
    "+%# % ## ## ## ##",
    "+%##########",
    "(%##) ###-####",
)
_GREETINGS = tuple(
    f"{cue}{punctuation} "
    for cue in NAME_CUES
    for punctuation in ("", "." if len(cue) <= 4 else "", ",")
)
_GREETINGS += ("Regards,\n", "Name: ") * 3
_NAME_TEMPLATES = (
    *["§ §"] * 6,
    "§ ¶",
    "§ § §",
    "§ §-§",
    "§-§ §",
    "§ ^. §",
    "§ † §",
    "¶ † §",
    "§ O'§",
    "§ Mc§",
    "¶ Mc§",
)
_NAME_TEMPLATES += ("§-¤ §", "§ †-§")
_NAME_PREFIXES = ("", "", "", "", "‡ ", "‡ ", "§: ", "(", "¤, ", '"')
_PASSWORD_TEMPLATES = (
    "¤",
    "¤",
    "§",
    "§",
    "§§",
    "¤§",
    "¤-¤-¤",
    "¤_¤",
    "§±¤",
    "¤@¤",
    "¬" * 12,
    "¬" * 32,
    "^" * 8,
)
_SECRET_NAMES = (
    "password",
    "password",
    "Password",
    "DB_PASSWORD",
    "passwd",
    "pwd",
    "passphrase",
    "secret",
    "token",
    "api_key",
    "Passwort",
    "mot de passe",
    "contraseña",
)
_ASSIGNMENT_SEPARATORS = (
    ": ",
    ": ",
    ": ",
    "=",
    " = ",
    " : ",
    ' = "',
    " = '",
    '="',
    '": "',
)
_SECRET_SETTINGS = tuple(
    name + separator for name in _SECRET_NAMES for separator in _ASSIGNMENT_SEPARATORS
)
_OTHER_SETTINGS = tuple(
    name + separator
    for name in ("¤", "¤", "§", "‡", "¤_¤", "^^^^")
    for separator in _ASSIGNMENT_SEPARATORS
)
_PROSE_TEMPLATES = (
    *["¤ "] * 6,
    "¤, ",
    "† ¤ ",
    "¤. § ¤ ",
    "¤.\n§ ¤ ",
    "¤. ‡ ¤ ",
    "¤. §. ",
    "¤. §, ¤ ",
    "¤. § † ¤ ",
    "¤.\n§.\n",
    "¤±±± ",
    "¤ ± ",
    "¤. §±±± ",
    "¤. ^ ¤ ",
    "¤-¤ ",
    "¤\n",
    "¤. § †. § ¤ ",
    "¤. § ¤. § ¤ ",
)

# Each entry is (PII kind, value templates, context prefixes). An empty prefix means the value needs no context.
_PII_TEMPLATES = (
    (
        "email",
        ("¤@¤.com", "¤.¤@¤.org", "¤.##@¤#.¤.com", "¤_¤#@¤-¤.de", "§.§@¤.co.uk"),
        ("", "", "email: "),
    ),
    (
        "ip",
        ("°.°.°.°", "2001:db8:~~~~::~~#", "2~~~" + ":~~~~" * 7, "fe80::~~~~:~~#"),
        ("", "", "host "),
    ),
    ("phone", (*_PHONE_TEMPLATES, "%##-###-####"), ("", "", "call ")),
    (
        "phone",
        ("0% ## ## ## ##", "0%## #######", "%##.###.####", "%## ### ###"),
        ("phone: ", "Tel. ", "call ", "fax "),
    ),
    ("national_id", ("%##-##-####",), ("", "SSN ", "social security number ")),
    (
        "secret",
        _API_KEY_TEMPLATES,
        (
            'token = "',
            "api_key=",
            "secret: ",
            "password: ",
            "password = '",
            "Bearer ",
            'key = "',
        ),
    ),
    ("person", ("§", "§ §", "§ §", "§ §-§", "§ § §", "¶ §"), _GREETINGS),
    (
        "person",
        ("¶ §", "¶ §", "¶ §", "¶ ¶ §", "¶ §-§", "¶-¶ §", "¶ ^. §"),
        _NAME_PREFIXES,
    ),
    *[("person", _NAME_TEMPLATES, _NAME_PREFIXES)] * 3,
    *[("secret", _PASSWORD_TEMPLATES, _SECRET_SETTINGS)] * 3,
    ("secret", (*_API_KEY_TEMPLATES, "¤#", "§##", "§####", "§±##"), _SECRET_SETTINGS),
    ("address", _ADDRESS_TEMPLATES, ("",)),
)
_NON_PII_TEMPLATES = (
    (
        ("%", "%#", "%##", "19##", "20##", "%####", "%,###", "%,###,###", "%#.##"),
        ("", "page ", "$"),
    ),
    (("% ###", "%# %# %#", "%.# %.# %.#", "%## %# % %###"), ("",)),
    (
        (
            "20##-0%-1#",
            "1#.0%.20##",
            "0%/1#/20##",
            "1#:3#",
            "1#:2#:4#",
            "19##-20##",
            "%# § 20##",
        ),
        ("", "on ", "date: "),
    ),
    (
        (
            "%.#",
            "%.#.##",
            "v%.#",
            "§ %",
            "§ §, § %.#",
            "^^ ^^-^^ %.#",
            "%# §",
            "%# § ‡",
            "^#",
            "%#¤",
        ),
        ("", "version "),
    ),
    (
        (
            "%##.9##.°.°",
            "°.°.°.°.°",
            "978-#-##-######-#",
            "%#######",
            "%#########",
            "^^-######",
        ),
        ("", "order ", "ISBN "),
    ),
    (_API_KEY_TEMPLATES, ("", "commit ", "sha256: ", 'id = "', "checksum ")),
    (("@¤", "¤@¤", "% @ %#"), ("",)),
    (_PLACE_NAME_TEMPLATES, ("",)),
    (
        (
            "§",
            "¶",
            "‡ §",
            "‡ ¶",
            "§ ‡",
            "‡ ‡",
            "‡ ‡ ‡",
            "‡ § ‡",
            "^^^ ‡",
            "^^^ §",
            "^^^ ^^^^",
            "§, §",
            "§\n§",
        ),
        ("",),
    ),
    (("§ ‡", "‡ §", "‡ ¶", "§ ¤ §", "§. §", "§ ‡ §", "† §"), ("",)),
    *[(_PASSWORD_TEMPLATES, _OTHER_SETTINGS)] * 2,
    (
        ("¤", "¤ ¤"),
        tuple(
            name + separator
            for name in _SECRET_NAMES
            for separator in (" ", " ", ", ", ". § ", " ¤: ")
        ),
    ),
)
_SUFFIXES = ("", "", "", "", ".", ",", "!!", ")", "***", ";")


def generate_synthetic_examples(count: int, seed: int = 0) -> list[Example]:
    """Generate `count` texts, each paired with its PII spans as (kind, start, end)."""
    rng = Random(seed)
    return [_generate_example(rng) for _ in range(count)]


def _generate_example(rng: Random) -> Example:
    text, spans, end = "", [], 0
    for _ in range(rng.choice((1, 1, 2))):
        kind, prefix, value = _generate_mention(rng)
        text += _fill_template(
            "".join(rng.choices(_PROSE_TEMPLATES, k=rng.choice((0, 0, 2, 3)))), rng
        )
        # Avoid placing an unknown capitalised word next to another, which would create an unlabelled name.
        left_context = "¤. ‡ " if (prefix + value)[0].isupper() else "¤. § "
        right_context = "¤ " if value.split()[-1][0].isupper() else "§ ¤ "
        text += _fill_template(
            rng.choice(("", "", "¤ ¤ ", "§ ¤ ", "¤ ¤. ", left_context, "^^^ ")), rng
        )
        text += prefix
        if kind:
            spans.append((kind, len(text), len(text) + len(value)))
        suffix = rng.choice(
            ("", ",")
            if kind in ("person", "address") and rng.random() < 0.5
            else _SUFFIXES
        )
        text += (
            value + (prefix[-1] if prefix.endswith(("'", '"')) else "") + suffix + " "
        )
        end = len(text)
        text += _fill_template(
            "¤ " if kind == "person" else rng.choice(("", "¤ ", "¤ ", right_context)),
            rng,
        )
    return text if rng.random() < 0.8 else text[:end], spans


def _generate_mention(rng: Random) -> tuple[str | None, str, str]:
    """Return a random (kind, prefix, value). The kind is None for a hard negative."""
    draw = rng.random()
    if draw < 0.11:
        is_card = draw < 0.055
        number = _rejection_sample(
            rng.choice(("#" * 16, "#" * 16, "#" * 15)),
            lambda candidate: passes_luhn(candidate) == is_card,
            rng,
        )
        formatted = _format_in_groups(number, ("", "", " ", "-"), rng)
        return "card" if is_card else None, rng.choice(("", "", "card ")), formatted
    if draw < 0.17:
        is_account = draw < 0.15
        template = rng.choice(
            ("DE" + "#" * 20, "FR" + "#" * 25, "ES" + "#" * 22, "GB##^^^^" + "#" * 14)
        )
        number = _rejection_sample(
            template, lambda candidate: is_iban(candidate) == is_account, rng
        )
        return (
            "iban" if is_account else None,
            rng.choice(("", "IBAN ")),
            _format_in_groups(number, ("", " "), rng),
        )
    if draw < 0.19:
        return (
            None,
            "",
            " ".join([_fill_template(rng.choice("§§§‡†^"), rng)] * rng.randint(3, 20)),
        )
    kind, templates, prefixes = (
        rng.choice(_PII_TEMPLATES)
        if draw < 0.67
        else (None, *rng.choice(_NON_PII_TEMPLATES))
    )
    return (
        kind,
        _fill_template(rng.choice(prefixes), rng),
        _fill_template(rng.choice(templates), rng),
    )


def _fill_template(template: str, rng: Random) -> str:
    def expand_symbol(symbol: str) -> str:
        if symbol == "¤" and rng.random() < 0.3:
            return rng.choice(COMMON_WORDS).lower().encode("ascii", "ignore").decode()
        if symbol in "¤§":
            syllables = range(rng.randint(2, 4))
            word = "".join(
                rng.choice("bcdfghlmnprstv") + rng.choice("aeiou") for _ in syllables
            )
            word += rng.choice(("", rng.choice(string.ascii_lowercase)))
            return word.title() if symbol == "§" else word
        if symbol == "°":
            return str(rng.randrange(rng.choice((10, 256, 256))))
        return rng.choice(_ALPHABETS.get(symbol, symbol))

    return "".join(map(expand_symbol, template))


def _rejection_sample(template: str, accept: Callable[[str], bool], rng: Random) -> str:
    while not accept(value := _fill_template(template, rng)):
        continue
    return value


def _format_in_groups(number: str, separators: tuple[str, ...], rng: Random) -> str:
    return rng.choice(separators).join(
        number[i : i + 4] for i in range(0, len(number), 4)
    )
