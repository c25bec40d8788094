"""Generate a small labelled dataset for training the PII tagger when no annotated text is available.

All values are synthetic, produced by filling templates with random letters and digits.
"""

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Template placeholders: 9 = digit, A = uppercase letter, x = hexadecimal digit, w = word.
_PERSONAL_FORMATS = {
    "email": (
        "w@w.w",
        "w.w@w.w",
        "w.99@w9.w.w",
        "w_w9@w-w.w",
        "w+w@w.w.w",
        "Aw.Aw@w.w",
        "AAAA.99@AAAA9.AAA.AAA",
    ),
    "ip": (
        "199.199.9.9",
        "99.99.199.199",
        "19.9.9.99",
        "199.99.19.199",
        "99.199.99.99",
        "199.199.199.199",
    ),
    "card": (
        "9999999999999999",
        "9999 9999 9999 9999",
        "9999-9999-9999-9999",
        "9999.9999.9999.9999",
        "399999999999999",
        "3999 999999 99999",
    ),
    "phone": (
        "+1 (999) 999-9999",
        "+99 99 9999 9999",
        "+99999999999",
        "(999) 999-9999",
        "999-999-9999",
        "999.999.9999",
        "1-999-999-9999",
        "09 99 99 99 99",
        "0999/9999999",
    ),
    "national_id": ("999-99-9999", "AA999999A", "99999999A"),
    "bank_account": (
        "AA99999999999999999999",
        "AA99 9999 9999 9999 9999 99",
        "AA99AAAA99999999999999",
    ),
}
_NON_PERSONAL_FORMATS = (
    *(
        "9",
        "99",
        "999",
        "9999",
        "99999",
        "999999",
        "99999999",
        "9999999999999",
        "9,999,999",
        "9 99 999",
        "9999 9999",
    ),
    *(
        "9.9",
        "9.99",
        "999.99",
        "9.9.9",
        "v9.99.9",
        "99%",
        "$999",
        "+9",
        "-99",
        "9w",
        "(9)",
        "(9999)",
        "AA-AA 9.9",
    ),
    *(
        "9999-99-99",
        "99/99/9999",
        "99.99.9999",
        "99:99",
        "99:99:99",
        "9999-9999",
        "99-99",
        "999-9-99-999999-9",
    ),
    *(
        "w9",
        "A9",
        "AAA-999",
        "@w",
        "w://w.w/w9",
        "x" * 7,
        "x" * 32,
        "x" * 40,
        "xxxxxxxx-xxxx-xxxx-xxxx-xxxxxxxxxxxx",
    ),
)
_FILLER_FORMATS = ("w", "w", "w", "w", "w,", "w.", "Aw", "Aw:", "AAA", "-")
_PARTS_PER_TEXT = 4
_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)
_SCHEMA = pa.schema([("text", pa.string()), ("spans", pa.list_(_SPAN_TYPE))])


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int = 600, seed: int = 0
) -> DataFrame:
    """Generate short texts that mix PII, labelled in ``spans``, with filler words and non-PII numbers."""
    rng = random.Random(seed)
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [_generate_example(rng) for _ in range(n_examples)], _SCHEMA
        )
    )


def _generate_example(rng: random.Random) -> dict:
    text, spans = "", []
    pii_formats = [
        (kind, template)
        for kind, templates in _PERSONAL_FORMATS.items()
        for template in templates
    ]
    for _ in range(_PARTS_PER_TEXT):
        text += "".join(
            _fill_template(rng.choice(_FILLER_FORMATS), rng) + " "
            for _ in range(rng.randrange(4))
        )
        kind, template = (
            rng.choice(pii_formats)
            if rng.random() < 0.5
            else (None, rng.choice(_NON_PERSONAL_FORMATS))
        )
        value = _fill_template(template, rng)
        if kind:
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
        text += value + rng.choice((" ", " ", " ", ". ", ", "))
    return {"text": text, "spans": spans}


def _fill_template(template: str, rng: random.Random) -> str:
    charsets = {
        "9": string.digits,
        "A": string.ascii_uppercase,
        "x": "0123456789abcdef",
        "w": string.ascii_lowercase,
    }
    return "".join(
        "".join(
            rng.choices(
                charsets.get(char, char), k=rng.randint(2, 8) if char == "w" else 1
            )
        )
        for char in template
    )
