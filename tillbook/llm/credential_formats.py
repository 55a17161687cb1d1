"""Corpus-independent priors for the secret scanner: credential formats and a non-secret model."""

import random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import numpy as np

from tillbook.llm.automata import (
    STOP_SYMBOL,
    ALPHABET_SIZE,
    Automata,
    build_markov_chain,
)

_HEX = digits + "abcdef"
_ALNUM = ascii_letters + digits
_BASE32 = ascii_uppercase + "234567"
_BASE64 = _ALNUM + "+/"
_URL_SAFE = _ALNUM + "-_"

# Publicly documented token formats. Each segment is a literal or an (alphabet, length) tuple.
CREDENTIAL_FORMATS = {
    "aws_session_key": ["ASIA", (_BASE32, 16)],
    "base64_key": [(_BASE64, 40)],
    "github_token": ["gh", ("pousr", 1), "_", (_ALNUM, 36)],
    "gitlab_token": ["glpat-", (_URL_SAFE, 20)],
    "google_api_key": ["AIza", (_URL_SAFE, 35)],
    "json_web_token": [
        "eyJ",
        (_URL_SAFE, 33),
        ".eyJ",
        (_URL_SAFE, 40),
        ".",
        (_URL_SAFE, 43),
    ],
    "npm_token": ["npm_", (_ALNUM, 36)],
    "sendgrid_key": ["SG.", (_URL_SAFE, 22), ".", (_URL_SAFE, 43)],
    "shopify_token": ["shpat_", (_HEX, 32)],
    "stripe_key": [("sr", 1), "k_live_", (_ALNUM, 24)],
    "upper_hex_key": [(_HEX.upper(), 40)],
}

# Character class transition probabilities, in percent, for words, numbers, paths and identifiers.
# The first row is the start of a token and the first column is its end.
_CHARACTER_CLASSES = (
    chr(STOP_SYMBOL),
    ascii_lowercase,
    ascii_uppercase,
    digits,
    "+/_.=-",
)
_CLASS_TRANSITION_WEIGHTS = (
    (1, 55, 30, 12, 2),
    (4, 85, 4, 2, 5),
    (3, 40, 50, 2, 5),
    (6, 3, 2, 79, 10),
    (2, 55, 18, 20, 5),
)


def generate_synthetic_credentials(
    count: int = 400, seed: int = 0
) -> dict[str, list[str]]:
    """Generate random strings in each format, keyed by format name. None is a real credential."""
    random_choices = random.Random(seed).choices

    def render_segment(segment: str | tuple[str, int]) -> str:
        return (
            segment
            if isinstance(segment, str)
            else "".join(random_choices(segment[0], k=segment[1]))
        )

    return {
        name: ["".join(map(render_segment, segments)) for _ in range(count)]
        for name, segments in CREDENTIAL_FORMATS.items()
    }


def build_non_secret_model() -> Automata:
    """Build a language-independent Markov model of long tokens that are not secrets."""
    weights = np.full((ALPHABET_SIZE, ALPHABET_SIZE), 1e-6)
    for source_chars, transition_weights in zip(
        _CHARACTER_CLASSES, _CLASS_TRANSITION_WEIGHTS
    ):
        for target_chars, percent in zip(_CHARACTER_CLASSES, transition_weights):
            weights[
                np.ix_(list(source_chars.encode()), list(target_chars.encode()))
            ] = percent / len(target_chars)
    return build_markov_chain(weights)
