"""Generate labelled training examples for the tagger by inserting synthetic PII into corpus text.

All values are randomly generated, so training needs no real personal data. They include formats
that the patterns miss. Look-alikes that must not be redacted are inserted as hard negatives.
"""

import re
from collections.abc import Callable, Sequence
from random import Random
from string import ascii_letters, ascii_lowercase, digits

from tremorlake.llm.pii.patterns import API_KEY_FORMATS, Span, extract_digits, luhn_sum
from tremorlake.llm.pii.tagger import TRAINING_CHARS, Example

_HEX_DIGITS = digits + "abcdef"
_DOMAINS = ("com", "org", "net", "edu", "de", "fr", "co.uk", "example.com")
# In these formats, # is a placeholder for a random digit.
_PHONE_FORMATS = (
    "+# (###) ###-####",
    "+## ## #### ####",
    "+###########",
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "0## #### ####",
    "0# ## ## ## ##",
    "0###/#######",
)
_CARD_FORMATS = (
    "#" * 15,
    "#### #### #### ###",
    "####-####-####-###",
    "####.####.####.###",
)
_NON_PII_FORMATS = (
    "#",
    "##",
    "19##",
    "#####",
    "#.#",
    "v#.##.#",
    "20##-0#-1#",
    "1#/0#/20##",
    "1#:3#",
    "$#,###.##",
    "##%",
    "(19##)",
    "19##-20##",
    "##th",
    "mp#",
    "x = ##",
    "1#########",
    "# # # ## ## ##",
)
_SECRET_NAMES = (
    "token",
    "password",
    "secret",
    "api_key",
    "key",
    "passwd",
    "API_KEY",
    "auth",
)
_ASSIGNMENTS = ((' = "', '"'), ("=", ""), (": ", ""), ("='", "'"), ('": "', '"'))
_FILLER_SENTENCES = (
    "Please write to us or call the office at any time, and we will answer as soon as we can.",
    "The meeting is at noon. Look at the dot on the map (near Main Street) to find it.",
    'She said: "It is a well-known fact." THE END!\nThe key is under the mat; keep it secret.',
)


def generate_synthetic_examples(
    passages: Sequence[str], num_examples: int, seed: int = 0
) -> list[Example]:
    """Generate ``num_examples`` short excerpts of the passages, most containing synthetic PII.

    Words containing a digit or ``@`` are removed first, since they could be unlabelled PII.
    """
    rng = Random(seed)
    cleaned = (re.sub(r"(?<!\S)\S*[\d@]\S*", "", text) for text in passages)
    sources = [text for text in cleaned if text.strip()]
    sources += _FILLER_SENTENCES * (1 + len(sources) // 30)
    return [_generate_example(rng, rng.choice(sources)) for _ in range(num_examples)]


def _generate_example(rng: Random, source: str) -> Example:
    words = re.findall("[a-z]{2,10}", source[:300]) or ["word"]
    pii_type, generate_value = rng.choices(_GENERATORS, _GENERATOR_WEIGHTS)[0]
    prefix, value, suffix = generate_value(rng, lambda: rng.choice(words))
    context_length = max(TRAINING_CHARS - len(prefix + value + suffix) - 2, 0)
    start = rng.randrange(max(len(source) - context_length, 0) + 1)
    context = source[start : start + context_length]
    insert_at = rng.choice([0, *(match.end() for match in re.finditer(r"\s", context))])
    head = context[:insert_at] + prefix
    tail = (
        rng.choice((" ", " ", " ", ", ", ". ", "\n")) + context[insert_at:]
        if rng.random() < 0.9
        else ""
    )
    spans = [Span(pii_type, len(head), len(head) + len(value))] if pii_type else []
    return head + value + suffix + tail, spans


WordSampler = Callable[[], str]
SyntheticValue = tuple[str, str, str]


def _fill_random_format(rng: Random, formats: Sequence[str]) -> str:
    return re.sub("#", lambda _: rng.choice(digits), rng.choice(formats))


def _random_string(rng: Random, alphabet: str, length: int) -> str:
    return "".join(rng.choices(alphabet, k=length))


def _generate_email(rng: Random, word: WordSampler) -> SyntheticValue:
    user_suffix = rng.choice(
        ("", f".{word()}", f"_{word()}", _fill_random_format(rng, ("##", ".##")))
    )
    address = f"{word()}{user_suffix}@{word()}{_fill_random_format(rng, ('', '', '#'))}.{rng.choice(_DOMAINS)}"
    if obfuscation := rng.choice(("", "", "", " [{}] ", "({})", "[{}]", " ({}) ")):
        address = address.replace("@", obfuscation.format("at")).replace(
            ".", obfuscation.format("dot")
        )
    return "", address, ""


def _generate_ip(rng: Random, _: WordSampler) -> SyntheticValue:
    if rng.random() < 0.7:
        return "", ".".join(str(rng.randrange(256)) for _ in range(4)), ""
    groups = [
        _random_string(rng, _HEX_DIGITS, rng.choice((2, 3, 4, 4))) for _ in range(8)
    ]
    return (
        "",
        ":".join(groups if rng.random() < 0.6 else [*groups[:2], "", *groups[5:]]),
        "",
    )


def _generate_card(rng: Random, _: WordSampler) -> SyntheticValue:
    number = _fill_random_format(rng, _CARD_FORMATS)
    return "", f"{number}{-luhn_sum([*extract_digits(number), 0]) % 10}", ""


def _generate_phone(rng: Random, _: WordSampler) -> SyntheticValue:
    return "", _fill_random_format(rng, _PHONE_FORMATS), ""


def _generate_secret(rng: Random, _: WordSampler) -> SyntheticValue:
    prefix, alphabet, length = rng.choice(API_KEY_FORMATS)
    if rng.random() < 0.4:
        return "", prefix + _random_string(rng, alphabet, length), ""
    alphabet = rng.choice(
        (_HEX_DIGITS, _HEX_DIGITS, ascii_lowercase + digits, ascii_letters + digits)
    )
    opening, closing = rng.choice(_ASSIGNMENTS)
    value = _random_string(rng, alphabet, rng.choice((10, 12, 16, 24, 32, 40)))
    return rng.choice(_SECRET_NAMES) + opening, value, closing


def _generate_non_pii(rng: Random, word: WordSampler) -> SyntheticValue:
    opening, closing = rng.choice(_ASSIGNMENTS)
    hard_negatives = (
        f"https://www.{word()}.{rng.choice(_DOMAINS)}/{word()}",
        f"{word()}{opening}{word()}{closing}",
        f"{word()}_{word()}.txt",
        f"[{word()}]",
        f"({word()})",
        (word() + word()).upper(),
    )
    return (
        "",
        (
            rng.choice(hard_negatives)
            if rng.random() < 0.5
            else _fill_random_format(rng, _NON_PII_FORMATS)
        ),
        "",
    )


_GENERATORS = (
    ("email", _generate_email),
    ("ip", _generate_ip),
    ("card", _generate_card),
    ("phone", _generate_phone),
    ("secret", _generate_secret),
    (None, _generate_non_pii),
)
_GENERATOR_WEIGHTS = (3, 2, 2, 3, 5, 6)
