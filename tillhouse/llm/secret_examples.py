"""Labelled training data for the secret tagger: real prose with synthetic secrets and hard negatives injected.

Real secrets are too rare and too sensitive to collect, but their formats are public. Every value here is random.
"""

from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

_HEX = digits + "abcdef"
_BASE62 = ascii_letters + digits
# API key prefixes used by well-known services.
_KEY_PREFIXES = "ghp_ gho_ glpat- sk- sk_live_ pk_test_ xoxb- AIza hf_ npm_ SG.".split()
# Common field names for secret and non-secret values.
_SECRET_NAMES = (
    "password passwd pwd pass passphrase db_password secret client_secret secret_key token auth_token access_token "
    "api_key apikey x-api-key access_key private_key auth credentials passwort kennwort passe clave"
).split()
_HARMLESS_NAMES = "id request_id uuid version order invoice phone date name user host port file path model size".split()
# Assignment templates, as (prefix, suffix) pairs around the value.
_ASSIGNMENTS = [
    ("{}=", ""),
    ("{} = ", ""),
    ("{}: ", ""),
    ('{} = "', '"'),
    ("{}='", "'"),
    ('"{}": "', '",'),
    ("export {}=", ""),
    ("--{} ", ""),
    ("'{}' => '", "',"),
    ('const {} = "', '";'),
    ('connect({}="', '");'),
    ("https://example.com/api?{}=", "&page=2"),
]
_NEUTRAL_CONTEXTS = [
    ("", ""),
    ("", ""),
    ("", "."),
    ("", ","),
    ('"', '"'),
    ("(", ")"),
    ("('", "');"),
]
_KEY_CONTEXTS = [
    *_NEUTRAL_CONTEXTS,
    ("Authorization: Bearer ", ""),
    ("Authorization: Basic ", ""),
]
_PASSWORD_CONTEXTS = [
    ("the password is ", ""),
    ("das Passwort ist ", ""),
    ("le mot de passe est ", ""),
    ("la clave es ", ""),
    ("password ", ""),
    ("password '", "'"),
    ('setPassword("', '");'),
    ("postgres://admin:", "@db.example.com/main"),
    ("mysql://app:", "@localhost/shop"),
]
_CODE_CONTEXTS = [*_NEUTRAL_CONTEXTS, ("", "(value)"), ("self.", " = 0")]

Span = tuple[int, int]


class SecretExampleGenerator:
    def __init__(self, seed: int):
        self._random = Random(seed)

    def example(self, prose: str) -> tuple[str, list[Span]]:
        """Inject values at a random rate, from sparse to config-like, and return the text and its secret spans."""
        rng = self._random
        words = prose.split(" ") if prose else [self._word() for _ in range(60)]
        injection_rate, separator = rng.choice(
            [(0.02, " "), (0.05, " "), (0.15, " "), (0.15, "\n"), (1, "\n")]
        )
        text, spans = "", []
        for word in words[:12] if injection_rate == 1 else words:
            if rng.random() >= injection_rate:
                text += word + " "
                continue
            is_secret = rng.random() < 0.4
            prefix, value, suffix = self._secret() if is_secret else self._harmless()
            if is_secret:
                spans.append((len(text + prefix), len(text + prefix + value)))
            text += prefix + value + suffix + separator
        return text, spans

    def _secret(self) -> tuple[str, str, str]:
        rng = self._random
        is_key = rng.random() < 0.65
        context = rng.choice(_KEY_CONTEXTS if is_key else _PASSWORD_CONTEXTS)
        prefix, suffix = (
            context if rng.random() < 0.5 else self._assignment(_SECRET_NAMES)
        )
        return prefix, self._key() if is_key else self._password(), suffix

    def _harmless(self) -> tuple[str, str, str]:
        rng = self._random
        if rng.random() < 0.2:
            prefix, suffix = rng.choice(
                [self._assignment(_SECRET_NAMES), (rng.choice(_SECRET_NAMES) + " ", "")]
            )
            return (
                prefix,
                rng.choice(
                    [
                        "",
                        "null",
                        "None",
                        "true",
                        "****",
                        "[REDACTED]",
                        "is",
                        self._word(),
                    ]
                ),
                suffix,
            )
        if rng.random() < 0.25:
            prefix, suffix = rng.choice(_CODE_CONTEXTS)
            return prefix, self._identifier(), suffix
        prefix, suffix = (
            self._assignment(_HARMLESS_NAMES)
            if rng.random() < 0.4
            else rng.choice(_NEUTRAL_CONTEXTS)
        )
        return prefix, self._look_alike(), suffix

    def _assignment(self, names: list[str]) -> tuple[str, str]:
        prefix, suffix = self._random.choice(_ASSIGNMENTS)
        apply_case = self._random.choice([str.lower, str.lower, str.upper, str.title])
        return prefix.format(apply_case(self._random.choice(names))), suffix

    def _key(self) -> str:
        rand_str = self._some
        generators = [
            lambda: self._random.choice(_KEY_PREFIXES) + rand_str(_BASE62, 20, 48),
            lambda: self._random.choice(_KEY_PREFIXES)
            + rand_str(_BASE62 + "-_", 20, 48),
            lambda: rand_str(_BASE62, 20, 64),
            lambda: rand_str(_HEX, 24, 64),
            lambda: rand_str(ascii_uppercase + digits, 20, 32),
            lambda: rand_str(_BASE62 + "+/", 30, 86) + rand_str("=", 0, 2),
            lambda: ".".join(
                prefix + rand_str(_BASE62 + "-_", 16, 44)
                for prefix in ("eyJ", "eyJ", "")
            ),
        ]
        return self._random.choice(generators)()

    def _password(self) -> str:
        rand_str = self._some
        generators = [
            lambda: rand_str(_BASE62, 8, 20),
            lambda: rand_str(_HEX, 10, 22),
            lambda: rand_str(_BASE62, 3, 8)
            + rand_str("!#$%*-_", 1, 1)
            + rand_str(_BASE62, 3, 8),
            lambda: rand_str(ascii_lowercase, 5, 9).title()
            + rand_str(digits, 1, 4)
            + rand_str("!", 0, 1),
            lambda: rand_str(ascii_lowercase, 5, 9) + rand_str(digits, 1, 4),
        ]
        return self._random.choice(generators)()

    def _look_alike(self) -> str:
        """Generate a hard negative: a number, address or identifier that may resemble PII but is not a credential."""
        rand_str, word = self._some, self._word
        generators = [
            lambda: rand_str(digits, 1, 19),
            lambda: ".".join(
                rand_str(digits, 1, 3) for _ in range(self._random.randint(2, 4))
            ),
            lambda: f"+{rand_str(digits, 1, 2)} ({rand_str(digits, 3, 3)}) {rand_str(digits, 3, 3)}-{rand_str(digits, 4, 4)}",
            lambda: "20{}-{}-{}T{}:{}:{}Z".format(
                *[rand_str(digits, 2, 2) for _ in range(6)]
            ),
            lambda: "-".join(rand_str(_HEX, size, size) for size in (8, 4, 4, 4, 12)),
            lambda: f"{word()}.{rand_str(digits, 1, 3)}@{word()}{rand_str(digits, 0, 1)}.example.com",
            lambda: f"https://www.{word()}.org/{word()}/{word()}-{rand_str(digits, 1, 6)}.html",
            lambda: f"/{word()}/{word()}_{rand_str(digits, 1, 8)}.{rand_str(ascii_lowercase, 2, 4)}",
            lambda: rand_str(ascii_lowercase, 0, 5)
            + "".join(word().title() for _ in range(self._random.randint(2, 5))),
            lambda: "_".join(word().upper() for _ in range(self._random.randint(1, 4))),
            lambda: rand_str(ascii_uppercase, 1, 4)
            + rand_str("-", 0, 1)
            + rand_str(digits, 1, 8),
            lambda: word() + rand_str(digits, 1, 3),
            lambda: "".join(
                rand_str(ascii_uppercase, 1, 1) + rand_str(digits, 0, 2)
                for _ in range(4)
            ),
            lambda: self._random.choice([str.lower, str.upper, str.title])(
                rand_str(ascii_lowercase, 12, 40)
            ),
        ]
        return self._random.choice(generators)()

    def _identifier(self) -> str:
        """Generate a code identifier or package name in a common case style, with digits after some words."""
        rng = self._random
        numbers = [
            self._some(digits, 1, 3) if rng.random() < 0.35 else ""
            for _ in range(rng.randint(2, 6))
        ]
        apply_case, separator = rng.choice(
            [
                *[(str.title, "")] * 3,
                (str.lower, "_"),
                (str.lower, "-"),
                (str.upper, "_"),
            ]
        )
        name = separator.join(apply_case(self._word()) + number for number in numbers)
        return (
            name[0].lower() + name[1:] if not separator and rng.random() < 0.5 else name
        )

    def _word(self) -> str:
        return self._some(ascii_lowercase, 2, 9)

    def _some(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self._random.choices(
                alphabet, k=self._random.randint(min_length, max_length)
            )
        )
