"""A small test corpus of edge-case rows. All texts are synthetic."""

import random
from functools import cache

from termloom.runtime import local_table

SCHEMA = "doc_id long, text string, lang string, source string"
BOILERPLATE_LINE = "Subscribe to our newsletter today."

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMN_NAMES = "doc variant row content spans cut removed score kept host lines serial ids a.b".split()

_SYLLABLES = "ba ko ri tu me sa lo ni ve da pé ün sch or ing".split()


def generate_prose(rng, n_words):
    words = []
    for _ in range(n_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        word = rng.choice(["the", "of", "and"]) if rng.random() < 0.3 else word
        words.append(word + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 4, 1])[0])
    return "".join(words).rstrip(" ,.\n").capitalize() + "."


def junk(rng, n_words):
    words = generate_prose(rng, n_words).split()
    return rng.choice(
        [
            " ".join(word + rng.choice(["###", "$$$"]) for word in words),
            " ".join(word.upper() + "!!" for word in words),
            " ".join([words[1]] * n_words),
        ]
    )


@cache
def generate_edge_case_rows():
    rng = random.Random(0)
    duplicate_text = generate_prose(rng, 300)
    passage = generate_prose(rng, 110)
    long_text = generate_prose(rng, 30_000)
    texts = [
        *[
            None,
            None,
            "",
            "",
            " \t\r\n",
            "\n\n",
            "one",
            "ONE",
            "two words",
            "two  words\v",
        ],
        *[
            duplicate_text,
            duplicate_text,
            duplicate_text.replace(" ", " \t"),
            duplicate_text + " More.",
            duplicate_text[:900] + "?",
        ],
        *[
            f"{generate_prose(rng, 5 * n)}\n{passage} {generate_prose(rng, 60 - 5 * n)}"
            for n in range(1, 12)
        ],
        f"{long_text} {long_text[5000:5700]}",
        *["a" * 400, "b" * 401, "lorem ipsum " * 150, "\0" * 450 + "x" + "\0" * 399],
        *["é" + "漢字かな。" * 9 + passage[:380] + suffix for suffix in "èê"],
        "İstanbul ǅ ß \N{NO-BREAK SPACE}  é 🙂 <|endoftext|> it's 12,345\x1c\x85",
        "Same line\nsame line\nSame line\n \n \nSame line\r\nSame line",
        *[
            f"{BOILERPLATE_LINE}\n{generate_prose(rng, 80)}\n {BOILERPLATE_LINE}\r\n"
            for _ in range(24)
        ],
        *[junk(rng, 60) for _ in range(8)],
        *[generate_prose(rng, rng.randint(10, 200)) for _ in range(40)],
    ]
    ids = rng.sample(range(-20, 900), len(texts))
    rows = [
        (
            doc_id,
            text,
            rng.choice(["en", "en", "de", None]),
            rng.choice(["a", "a", "b", None]),
        )
        for doc_id, text in zip(ids, texts)
    ]
    duplicate_row = (1000, generate_prose(rng, 120), "en", "a")
    unique_text = generate_prose(rng, 90)
    rows += [
        duplicate_row,
        duplicate_row,
        (1000, generate_prose(rng, 100), "en", "a"),
        (2**62, duplicate_text, "en", "a"),
    ]
    return rows + [
        (None, duplicate_text, None, None),
        (None, unique_text, "en", "b"),
        (None, None, None, None),
    ]


def table(spark, rows):
    """Create a multi-partition DataFrame of documents from (doc_id, text) pairs or full rows."""
    return local_table(spark, [(*row, "en", "a")[:4] for row in rows], SCHEMA).coalesce(
        3
    )
