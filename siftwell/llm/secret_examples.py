"""Synthetic training data for the secret tagger. All credentials are randomly generated; none are real."""

import random
import string
import uuid
from collections.abc import Sequence

type Example = tuple[str, list[tuple[int, int]]]

_ALPHANUMERIC = string.ascii_letters + string.digits
# (prefix, alphabet, lengths) for publicly documented key formats, followed by generic random strings.
_KEY_FORMATS = (
    ("AIza", _ALPHANUMERIC + "_-", (35,)),
    ("AKIA", string.ascii_uppercase + "234567", (16,)),
    ("ASIA", string.ascii_uppercase + "234567", (16,)),
    ("eyJ", _ALPHANUMERIC + "_-.", (90, 140)),
    ("ghp_", _ALPHANUMERIC, (36,)),
    ("glpat-", _ALPHANUMERIC + "_-", (20,)),
    ("hf_", string.ascii_letters, (34,)),
    ("npm_", _ALPHANUMERIC, (36,)),
    ("sk-", _ALPHANUMERIC, (32, 48)),
    ("sk_live_", _ALPHANUMERIC, (24,)),
    ("xoxb-", _ALPHANUMERIC + "--", (48,)),
    ("", _ALPHANUMERIC, (20, 24, 32, 40)),
    ("", _ALPHANUMERIC + "+/", (40, 64)),
    ("", "0123456789abcdef", (24, 32, 40, 64)),
    ("", "0123456789ABCDEF", (32, 40)),
)
_KEY_TEMPLATES = (
    "{}",
    "{}",
    "use {}.",
    "Authorization: Bearer {}",
    "X-Auth-Key: {}",
    "export ACCESS_KEY={}",
    '"credential": "{}",',
    "Client('{}')",
    "https://example.com/v1/items?key={}&page=2",
)
_PASSWORD_TEMPLATES = (
    "pwd={}",
    "pass: {}",
    'passphrase = "{}"',
    "DB_PASS='{}'",
    "--password {}",
    "the password is {}",
    "postgres://admin:{}@db.example.com/app",
)
_TECHNICAL_WORDS = (
    "2",
    "64",
    "base64",
    "int32",
    "ipv6",
    "iso8601",
    "sha256",
    "utf8",
    "v1",
    "x86",
)
_PROSE = (
    "The service reads its settings when it starts, and a token or password is never written to the log. "
    "Keep the key secret. Users who forget their password can reset it; authorization is needed to pass the gate. "
    "Internationalization and telecommunications are the responsibilities of another team (see Section 4.2)."
)


def _random_text(rng: random.Random, alphabet: str, length: int) -> str:
    return "".join(rng.choices(alphabet, k=length))


def _generate_credential(
    rng: random.Random, words: Sequence[str]
) -> tuple[str, str, str]:
    """Generate a key or password and return (left context, secret, right context)."""
    if rng.random() < 0.7:
        prefix, alphabet, lengths = rng.choice(_KEY_FORMATS)
        secret = prefix + _random_text(rng, alphabet, rng.choice(lengths))
        templates = _KEY_TEMPLATES
    else:
        word_password = (
            rng.choice(words).title()
            + str(rng.randrange(10, 10_000))
            + rng.choice(["", *words[:2]])
        )
        random_password = _random_text(rng, _ALPHANUMERIC, rng.randint(8, 18))
        secret = rng.choice([word_password, random_password])
        templates = _PASSWORD_TEMPLATES
    before, after = rng.choice(templates).split("{}")
    return before, secret, after


def _name(rng: random.Random, words: Sequence[str]) -> str:
    """Generate a source code identifier in a random naming convention."""
    parts = [
        *rng.choices(words, k=rng.randint(1, 4)),
        *rng.choice([[], [], [rng.choice(_TECHNICAL_WORDS)]]),
    ]
    snake = "_".join(parts)
    camel = "".join(map(str.title, parts))
    return rng.choice(
        [
            snake,
            snake.upper(),
            f"__{snake}__",
            camel,
            camel.upper(),
            parts[0] + camel,
            "-".join(parts),
        ]
    )


def _generate_hard_negative(rng: random.Random, words: Sequence[str]) -> str:
    """Generate a technical or numeric string that is not a secret, sometimes inside a key template."""
    name1, name2, name3 = (_name(rng, words) for _ in range(3))
    digits, divider = _random_text(rng, string.digits, 19), rng.choice(
        "-=_*#.+/"
    ) * rng.randint(2, 12)
    return rng.choice(
        [
            str(uuid.UUID(int=rng.getrandbits(128))),
            digits[: rng.randint(1, 19)],
            f"{digits[0]}.{digits[1 : rng.randint(2, 17)]}{rng.choice(['', 'E+10', 'e-7'])}",
            ".".join(str(rng.randrange(256)) for _ in range(rng.randint(2, 4))),
            f"+{digits[0]} ({digits[1:4]}) {digits[4:7]}-{digits[7:11]}",
            f"20{digits[:2]}-0{digits[2]}-1{digits[3]}T1{digits[4]}:2{digits[5]}:3{digits[6]}Z",
            f"0x{rng.getrandbits(rng.choice([8, 16, 32])):X}",
            f"{rng.choice(words)}.{digits[:2]}@{rng.choice(words)}{digits[2]}.example.com",
            f"https://www.example.org/{name1}/{name2}/{name3}?page={digits[:3]}",
            f"/usr/lib/{name1}/{name2}.so.{digits[0]}",
            f"{name1}.{name2}.{name3}",
            f"{name1}({name2}, '{name3}')",
            f"{name1}('{rng.choice([name2, digits[:3]])}')",
            f"export {name1.upper()}={rng.choice([name2, digits[:4], 'true'])}",
            f'"{name1}": "{name2}",',
            f"{name1} = {digits[:3]}",
            f"password = ${{{name1.upper()}}}",
            rng.choice(_KEY_TEMPLATES).format(name1),
            rng.choice([divider, f"+{divider}+{divider}+", f"{name1}\n{divider}\n"]),
            _random_text(rng, string.punctuation + "dswAZ09", rng.randint(3, 16)),
            "".join(
                chr(rng.randrange(0x4E00, 0x9FFF)) for _ in range(rng.randint(2, 20))
            ),
        ]
    )


def synthesize_example(
    excerpt: str, known_spans: list[tuple[int, int]], rng: random.Random
) -> Example:
    """Build a labelled example by appending a random mix of filler, hard negatives and credentials to an excerpt.

    Known secret spans stay labelled. One in four examples omits the excerpt and is formatted like a config file.
    """
    filler = (
        excerpt.split()
        if excerpt.strip() and not known_spans and rng.random() < 0.8
        else _PROSE.split()
    )
    words = [word.lower() for word in filler if word.isalpha()] or ["name"]
    is_config = rng.random() < 0.25
    text, spans = ("", []) if is_config else (excerpt, list(known_spans))
    for _ in range(rng.randint(3, 6) if is_config else rng.randint(1, 3)):
        text += "\n" if is_config else " "
        if rng.random() < 0.35:
            before, secret, after = _generate_credential(rng, words)
            spans.append((len(text + before), len(text + before + secret)))
            text += before + secret + after
        else:
            text += _generate_hard_negative(rng, words)
        if not is_config:
            start = rng.randrange(len(filler))
            text += " " + " ".join(filler[start : start + rng.randint(0, 6)])
    return text, spans
