"""Synthetic labelled sentences for training a span model when no annotated documents are available.

All names and numbers are randomly generated. PII and non-PII values deliberately share formats, so that
the model has to use the check digit and the preceding keywords to distinguish them.
"""

import re
from collections.abc import Iterator
from random import Random
from string import ascii_lowercase, digits

from spend_ledger.llm.pii.candidates import NEGATIVE_CONTEXT_KEYWORDS, CONTEXT_KEYWORDS

# Placeholders: # is a digit, N a digit from 2 to 5, L a letter, H a hex digit, O an octet and C a Luhn check digit.
# Always PII, regardless of context.
_UNAMBIGUOUS_FORMATS = {
    "email": (
        "LLLLL@LLLL.org",
        "LLL.LLLL##@LLLL#.LLL.com",
        "LLLLL [at] LLLLL [dot] com",
        "LL.LLLL(at)LLLLLL.net",
    ),
    "ip": (
        "O.O.O.O",
        "NHHH:HHH:HHHH:H:HH:HHHH:HHH:HHHH",
        "NHHH:HHH::HHHH:H",
        "fe80::HHH:HHHH:HHHH:HHHH",
    ),
    "card": (
        "N##############C",
        "N### #### #### ###C",
        "N###-####-####-###C",
        "N### ###### ####C",
    ),
    "phone": (
        "+1 (N##) ###-####",
        "+N# ## #### ####",
        "+N###########",
        "(N##) ###-####",
        "(0##) #### ####",
    ),
}
# PII unless preceded by a negative keyword such as "order".
_LIKELY_FORMATS = {
    "phone": ("N##-###-####", "N##.###.####"),
    "national_id": ("N##-N#-N###",),
}
# PII only when preceded by a context keyword such as "phone".
_AMBIGUOUS_FORMATS = {
    "card": ("################", "#### #### #### ####", "####-####-####-####"),
    "phone": ("##########", "0##########", "#########", "############"),
    "national_id": ("9##-##-####", "000-##-####"),
}
# Never PII.
_NON_PII_FORMATS = (
    *(
        "##:##:##",
        "#:##:##",
        "HH:HH:HH:HH",
        "20##-0#-1#",
        "##.##.20##",
        "9##.###.##.#",
        "#.##.N###.##",
        "##",
    ),
    *(
        "####",
        "######",
        "##.##",
        "+## ###",
        "978-#-###-#####",
        "#### #### #### #### #### ##",
        "####-####-####-##",
    ),
)
_FILLERS = (
    "",
    "see",
    "and then",
    "it was",
    "the",
    "of",
    "with",
    "und die",
    "et le",
    "por la",
    "here is",
    "from",
)
_JOINERS = (" ", ": ", " is ", " number ", " no. ")


def generate_labelled_sentences(count: int, seed: int = 0) -> Iterator[dict]:
    """Yield `count` rows, each with a synthetic `text` and its PII `spans` (`kind`, `start`, `end`)."""
    rng = Random(seed)
    for _ in range(count):
        kind, fmt, keyword = _sample_case(rng)
        prefix = (
            " ".join(rng.choices(_FILLERS, k=3))
            + " "
            + (keyword + rng.choice(_JOINERS) if keyword else "")
        )
        value = _fill_format(fmt, rng)
        has_trailing_number = (
            kind and fmt in _UNAMBIGUOUS_FORMATS.get(kind, ()) and rng.random() < 0.3
        )
        suffix = (
            _fill_format(" ##.###.##", rng) if has_trailing_number else ""
        ) + rng.choice((" ", ", ", ". "))
        spans = (
            [{"kind": kind, "start": len(prefix), "end": len(prefix) + len(value)}]
            if kind
            else []
        )
        yield {"text": prefix + value + suffix + rng.choice(_FILLERS), "spans": spans}


def _sample_case(rng: Random) -> tuple[str | None, str, str]:
    """Sample the PII kind (None for a negative example), value format and context keyword for one sentence."""
    formats = rng.choice(
        (_UNAMBIGUOUS_FORMATS, _LIKELY_FORMATS, _AMBIGUOUS_FORMATS, None)
    )
    kind = rng.choice(list(formats or CONTEXT_KEYWORDS))
    keyword = rng.choice(
        ("", rng.choice(CONTEXT_KEYWORDS[kind]), rng.choice(NEGATIVE_CONTEXT_KEYWORDS))
    )
    if formats is None:
        return None, rng.choice(_NON_PII_FORMATS), keyword
    is_pii = (
        formats is _UNAMBIGUOUS_FORMATS
        or keyword in CONTEXT_KEYWORDS[kind]
        or (formats is _LIKELY_FORMATS and not keyword)
    )
    return kind if is_pii else None, rng.choice(formats[kind]), keyword


def _fill_format(fmt: str, rng: Random) -> str:
    choices = {
        "#": digits,
        "N": "2345",
        "L": ascii_lowercase,
        "H": digits + "abcdef",
        "O": range(256),
    }
    value = re.sub("[#NLHO]", lambda match: str(rng.choice(choices[match[0]])), fmt)
    if not value.endswith("C"):
        return value
    payload = [int(digit) for digit in reversed(value) if digit.isdigit()]
    luhn_sum = sum(sum(divmod(2 * digit, 10)) for digit in payload[::2]) + sum(
        payload[1::2]
    )
    return value[:-1] + str(-luhn_sum % 10)
