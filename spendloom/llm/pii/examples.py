"""Build training examples for the tagger from annotations, or bootstrap them from an unlabelled corpus."""

from __future__ import annotations

import re
import string
from itertools import accumulate
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.llm.batches import to_valid_utf8
from spendloom.llm.pii.rules import KINDS, Span, base_spans
from spendloom.llm.pii.tagger import EXAMPLE_CHARS, Example
from spendloom.llm.steps import hash_sample

# Formats for each PII kind, most of which the base patterns miss, and for hard negatives that only resemble PII.
# In a format, 9 is a digit, N a number up to 255, W a word, T a top-level domain and H a hexadecimal string.
FORMATS = {
    "email": (
        "W@W.T",
        "W.W@W.T",
        "W.99@W9.W.T",
        "W_W9@W-W.T",
        "W [at] W [dot] T",
        "W.W(at)W.T",
        "W[at]W[dot]T",
    ),
    "ip": ("N.N.N.N", "N[.]N[.]N[.]N", "N.N.N[.]N"),
    "card": (
        "9999999999999999",
        "9999 9999 9999 9999",
        "9999-9999-9999-9999",
        "9999 999999 99999",
    ),
    "phone": (
        "+9 (999) 999-9999",
        "+99 99 9999 9999",
        "+99999999999",
        "(999) 999-9999",
        "999-999-9999",
        "999.999.9999",
        "099 9999 9999",
        "09 99 99 99 99",
    ),
}
NEGATIVE_FORMATS = (
    "N",
    "9999",
    "9999-99-99",
    "99/99/9999",
    "99:99:99",
    "9.9",
    "9.99.9",
    "N,999.99",
    "#9999999",
    "W=H",
    '"H"',
)
NEGATIVE_FORMATS += ("@W", "W.W.T", "(W)", "W-W", "W99", "N%", "(9999)", "9999-9999")

_PASSAGE_CHARS = 160
# Mistyped card numbers fail the Luhn check, but must not become negative training examples.
_CARD_PATTERN = re.compile(
    r"\b(?:[0-9]{14,19}|[0-9]{4}([ .-])[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{4})?)\b"
)


def sample_annotated_examples(
    annotated_df: DataFrame, max_examples: int = 5_000
) -> list[Example]:
    """Collect a hash-based sample of at most ``max_examples`` rows of ``text`` and ``spans`` (kind, start, end)."""
    examples_df = annotated_df.select(to_valid_utf8().alias("text"), "spans")
    rows = hash_sample(examples_df, F.xxhash64("text", "spans"), max_examples).collect()
    return [
        (row.text, [Span(span.kind, span.start, span.end) for span in row.spans or ()])
        for row in rows
    ]


def bootstrap_examples(
    docs: DataFrame, max_passages: int = 1_000, n_synthetic: int = 6_000, seed: int = 0
) -> list[Example]:
    """Build examples in the corpus's language from one short passage in each of up to ``max_passages`` documents.

    The passages are labelled by the base patterns. Another ``n_synthetic`` examples insert one or two synthetic
    identifiers or hard negatives between words from the passages, so the tagger learns formats the patterns miss.
    """
    sample_key = F.xxhash64("doc_id", "text", F.lit(seed))
    start = 1 + F.pmod(
        sample_key, F.greatest(F.length(to_valid_utf8()) - _PASSAGE_CHARS, F.lit(1))
    )
    passages_df = docs.select(
        sample_key.alias("ticket"),
        F.substring(to_valid_utf8(), start, _PASSAGE_CHARS).alias("passage"),
    )
    passages = [
        row.passage
        for row in hash_sample(passages_df, passages_df.ticket, max_passages).collect()
    ]
    words = [
        word
        for passage in passages
        for word in passage.split(" ")
        if not re.search("[0-9@]", word)
    ]
    random = Random(seed)
    return [
        *map(_label_passage, passages),
        *(_build_synthetic_example(words, random) for _ in range(n_synthetic)),
    ]


def generate_synthetic_value(pattern: str, random: Random) -> str:
    """Generate a random string from a pattern in ``FORMATS`` or ``NEGATIVE_FORMATS``."""
    generators = {
        "9": lambda: random.choice(string.digits),
        "N": lambda: str(random.randrange(random.choice((10, 100, 256, 256)))),
        "W": lambda: "".join(
            random.choices(string.ascii_lowercase + "aeiot", k=random.randint(2, 9))
        ),
        "T": lambda: random.choice(
            ("com", "org", "net", "de", "fr", "es", "io", "co.uk")
        ),
        "H": lambda: random.randbytes(random.randint(6, 20)).hex(),
    }
    return "".join(
        generators[char]() if char in generators else char for char in pattern
    )


def _label_passage(passage: str) -> Example:
    return passage, [
        *(Span("card", *match.span()) for match in _CARD_PATTERN.finditer(passage)),
        *base_spans(passage),
    ]


def _build_synthetic_example(words: list[str], random: Random) -> Example:
    kinds = random.choices((*KINDS, None, None), k=1 + (random.random() < 0.2))
    formats = [
        random.choice(FORMATS[kind] if kind else NEGATIVE_FORMATS) for kind in kinds
    ]
    if len(kinds) == 1 and random.random() < 0.3:
        kinds, formats = 2 * kinds, 2 * formats
    values = [generate_synthetic_value(pattern, random) for pattern in formats]
    inserted_text = " ".join(
        value.capitalize() if random.random() < 0.15 else value for value in values
    )
    context_start = random.randrange(len(words) + 1)
    context = words[context_start : context_start + 16]
    if len(context) < 16 or random.random() < 0.2:
        context = [
            generate_synthetic_value(
                random.choice(("W", "W", "W", "W,", "W.", "at")), random
            )
            for _ in range(16)
        ]
    left_sep, right_sep = random.choice(
        ((" ", " "),) * 6 + ((" ", ". "), (": ", ", "), (" (", ") "), (" <", "> "))
    )
    right_sep = random.choice(
        (right_sep,) * 8 + ("\n", f"{random.choice('!#*$&;') * random.randint(1, 3)} ")
    )
    max_context_chars = max(EXAMPLE_CHARS - 2 - len(inserted_text), 0)
    prefix = (" ".join(context[:8]) + left_sep)[::-1][
        : random.randint(0, max_context_chars)
    ][::-1]
    suffix = (right_sep + " ".join(context[8:]))[: max_context_chars - len(prefix)]
    starts = accumulate((len(value) + 1 for value in values), initial=len(prefix))
    spans = [
        Span(kind, start, start + len(value))
        for kind, value, start in zip(kinds, values, starts)
        if kind
    ]
    return prefix + inserted_text + suffix, spans
