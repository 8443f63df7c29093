"""Secret detection rules and their checksum validators."""

import re
import string
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from hashlib import sha256

# Alphabets used to encode tokens.
_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BASE58 = "".join(digit for digit in _BASE62 if digit not in "0OIl")


def _build_translation_table(mapping: dict[str, str]) -> bytes:
    return bytes.maketrans(
        "".join(mapping).encode(), "".join(mapping.values()).encode()
    )


# Keywords are matched against a view: the text normalised with a per-character translation table.
# Secrets with no fixed prefix use a view that maps all their characters to the same one, so a run
# of that character can serve as the keyword.
LOWER_CASE = _build_translation_table({string.ascii_uppercase: string.ascii_lowercase})
HEX_AS_ZERO = _build_translation_table(dict.fromkeys("0123456789abcdef", "0"))


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of secret.

    Every ``pattern`` match must start at one of the ``keywords`` in the text translated with
    ``view``. A match is reported only if ``confirm`` accepts it.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    confirm: Callable[[re.Match], bool] = bool
    view: bytes = LOWER_CASE


def _decode_base_n(digits: str, alphabet: str) -> int:
    return sum(
        alphabet.index(d) * len(alphabet) ** n for n, d in enumerate(reversed(digits))
    )


def _has_long_value(match: re.Match) -> bool:
    return len(match[2]) >= 6


def _has_valid_crc32(match: re.Match) -> bool:
    return zlib.crc32(match["body"].encode()) == _decode_base_n(
        match["checksum"], _BASE62
    )


def _has_valid_base58_checksum(match: re.Match) -> bool:
    decoded = _decode_base_n(match[0], _BASE58).to_bytes(82, "big")
    return sha256(sha256(decoded[:-4]).digest()).digest()[:4] == decoded[-4:]


def _has_valid_luhn_checksum(match: re.Match) -> bool:
    digits = [int(digit) for digit in reversed(match[0]) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _compile_ascii(pattern: str) -> re.Pattern:
    return re.compile(pattern, re.ASCII)


# Credential assignments, cloud access key IDs and long hex keys. None of these has a checksum.
BASE_RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        _compile_ascii(
            r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
        ),
        _has_long_value,
    ),
    Rule("access", ("akia",), _compile_ascii(r"AKIA[A-Z0-9]{16,}")),
    Rule("hex", ("0" * 24,), _compile_ascii(r"[0-9a-f]{24,}"), view=HEX_AS_ZERO),
)

# Published formats whose checksum distinguishes real secrets from lookalike placeholders.
CHECKSUM_RULES = (
    Rule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        _compile_ascii(
            r"gh[pousr]_(?P<body>[A-Za-z0-9]{30})(?P<checksum>[A-Za-z0-9]{6})"
        ),
        _has_valid_crc32,
    ),
    Rule(
        "npm",
        ("npm_",),
        _compile_ascii(r"npm_(?P<body>[A-Za-z0-9]{30})(?P<checksum>[A-Za-z0-9]{6})"),
        _has_valid_crc32,
    ),
    Rule(
        "wallet",
        ("xprv",),
        _compile_ascii(rf"xprv[{_BASE58}]{{107}}"),
        _has_valid_base58_checksum,
    ),
    Rule(
        "card",
        ("0" * 16, "0000 0000 0000 0000", "0000-0000-0000-0000"),
        _compile_ascii(
            r"(?<!\w)(?<!\d[ .-])(?:4\d|5[1-5])\d\d([ -]?)\d{4}\1\d{4}\1\d{4}(?!\w|\1\d)"
        ),
        _has_valid_luhn_checksum,
        HEX_AS_ZERO,
    ),
)

# Published formats whose prefix is distinctive enough without a checksum.
PREFIX_RULES = (
    Rule("slack", ("xox",), _compile_ascii(r"xox[abprs]-\d{8,}-[A-Za-z0-9-]{12,}")),
    Rule(
        "stripe",
        ("sk_live_", "rk_live_"),
        _compile_ascii(r"[sr]k_live_[A-Za-z0-9]{24,}"),
    ),
    Rule(
        "pem",
        ("-----begin ",),
        _compile_ascii(
            r"-----BEGIN ([A-Z ]{0,20}PRIVATE KEY)-----"
            r"(?:(?:[^-]|-(?!--))*+-----END \1-----|(?:\s+[A-Za-z0-9+/=]{40,})+)"
        ),
    ),
)

RULES = BASE_RULES + CHECKSUM_RULES + PREFIX_RULES
