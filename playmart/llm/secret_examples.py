"""Training data for the secret tagger: synthetic credentials and hard negatives.

All values are randomly generated. None is a real credential or derived from one.
"""

from __future__ import annotations

import string
from random import Random

_ALPHANUMERIC = string.ascii_letters + string.digits
_UPPER = string.ascii_uppercase + string.digits
_HEX = "0123456789abcdef"

_SECRET_NAMES = (
    "password passwd pwd passphrase secret token api_key apikey access_key auth_token"
    " client_secret private_key secret_key db_password db_pass credentials"
).split()
_PLAIN_NAMES = (
    "name user host port url path file version id order_id type length title".split()
)
_PLAIN_WORDS = (
    "river monday orange summer window garden planet silver coffee dragon".split()
)
_ASSIGNMENT_TEMPLATES = (
    '{} = "|"',
    "{} = '|'",
    '{}="|"',
    "{}=|",
    "{} = |",
    "{}: |",
    '"{}": "|",',
    "export {}=|",
)


def generate_secret(random: Random) -> tuple[str, str, str]:
    """Generate a synthetic secret with its context, as (prefix, secret, suffix)."""
    context_draw = random.random()
    if context_draw < 0.35:
        return "", _generate_key(random), random.choice(["", "", ".", ","])
    if context_draw < 0.42:
        return (
            f"Authorization: {random.choice(['Bearer', 'Basic'])} ",
            _generate_key(random),
            "",
        )
    if context_draw < 0.5:
        scheme = random.choice(["postgres", "https", "amqp"])
        user = random.choice(_PLAIN_WORDS)
        return f"{scheme}://{user}:", _generate_password(random), "@db.example.com/main"
    prefix, suffix = _generate_assignment(random, _SECRET_NAMES)
    return prefix, random.choice([_generate_key, _generate_password])(random), suffix


def generate_hard_negative(random: Random) -> str:
    """Generate non-secret text that resembles a secret in format or context."""

    def random_digits(min_length: int, max_length: int) -> str:
        return _drawn(random, string.digits, min_length, max_length)

    first, second, third = random.choices(_PLAIN_WORDS, k=3)
    name = random.choice(_SECRET_NAMES)
    value = random.choice(
        [
            random_digits(1, 19),
            random_digits(13, 19),
            ".".join(random_digits(1, 3) for _ in range(random.randint(2, 4))),
            f"+{random_digits(1, 2)} ({random_digits(3, 3)}) {random_digits(3, 3)}-{random_digits(4, 4)}",
            f"20{random_digits(2, 2)}-{random_digits(2, 2)}-{random_digits(2, 2)}T{random_digits(2, 2)}:{random_digits(2, 2)}",
            f"{first * random.randint(1, 4)}.{random_digits(2, 2)}@mail{random_digits(1, 1)}.example.com",
            f"https://www.example.org/{first}/{random_digits(2, 6)}/{second}-{third}.html?page=2",
            "-".join(
                _drawn(random, _HEX, length, length) for length in (8, 4, 4, 4, 12)
            ),
            f"/usr/{first}/{second}_{third}{random_digits(0, 2)}.txt",
            first + second.title() + third.title(),
            f"{first}_{second}_{third}".upper(),
            "".join(random.choices(_PLAIN_WORDS, k=random.randint(1, 6))).upper(),
            "".join(random.choices(_PLAIN_WORDS, k=random.randint(1, 6))).title(),
            "".join(random.choices(_PLAIN_WORDS, k=random.randint(1, 6))),
            random.choice(
                ["utf8", "sha256", "x86_64", "H2O", "B2B", "MP3", "BY-NC 4.0", "3rd"]
            ),
        ]
    )
    context_draw = random.random()
    if context_draw < 0.6:
        return value
    if context_draw < 0.8:
        return value.join(_generate_assignment(random, _PLAIN_NAMES))
    if context_draw < 0.9:
        return f"{name} {random.choice(['is', 'for', first])} {second}"
    placeholders = [
        "None",
        "null",
        "true",
        "",
        "********",
        f"${{{name.upper()}}}",
        f"<your {name}>",
    ]
    return random.choice([*placeholders, f"getenv({first})"]).join(
        _generate_assignment(random, _SECRET_NAMES)
    )


def _drawn(random: Random, alphabet: str, min_length: int, max_length: int) -> str:
    return "".join(random.choices(alphabet, k=random.randint(min_length, max_length)))


def _generate_assignment(random: Random, names: list[str]) -> list[str]:
    name = random.choice([str.lower, str.lower, str.upper, str.title])(
        random.choice(names)
    )
    return random.choice(_ASSIGNMENT_TEMPLATES).format(name).split("|")


def _generate_password(random: Random) -> str:
    word = random.choice([str.lower, str.title])(random.choice(_PLAIN_WORDS))
    weak_password = (
        word
        + random.choice(["", "", "_", "!", "-"])
        + _drawn(random, string.digits, 1, 4)
    )
    return random.choice([weak_password, _drawn(random, _ALPHANUMERIC, 8, 20)])


def _generate_key(random: Random) -> str:
    def random_str(
        min_length: int, max_length: int, alphabet: str = _ALPHANUMERIC
    ) -> str:
        return _drawn(random, alphabet, min_length, max_length)

    prefixes = "ghp_ gho_ ghs_ glpat- sk- sk_live_ sk_test_ rk_live_ npm_ hf_ pypi- AIza".split()
    generators = (
        lambda: random_str(24, 64),
        lambda: random_str(32, 64, _HEX),
        lambda: random_str(32, 64, _HEX).upper(),
        lambda: random_str(1, 1)
        + random_str(30, 60, _ALPHANUMERIC + "+/")
        + random_str(1, 1)
        + random_str(0, 2, "="),
        lambda: random.choice(prefixes) + random_str(20, 48),
        lambda: random.choice(prefixes) + random_str(20, 48),
        lambda: random.choice(["AKIA", "ASIA"]) + random_str(16, 16, _UPPER),
        lambda: f"xox{random.choice('bp')}-{random_str(10, 13, string.digits)}-{random_str(24, 32)}",
        lambda: f"eyJ{random_str(17, 33)}.eyJ{random_str(24, 80)}.{random_str(43, 43)}",
    )
    return random.choice(generators)()
