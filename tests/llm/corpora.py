"""Synthetic text data for the tests."""

import random


def words(count, seed):
    """Generate random words. Different seeds produce no common word sequences."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def random_text(num_words, seed):
    return " ".join(words(num_words, seed))


def replace_random_words(text, count, seed):
    """Return ``text`` with ``count`` randomly chosen words replaced."""
    tokens = text.split()
    for position, word in zip(
        random.Random(seed).sample(range(len(tokens)), count),
        words(count, f"new {seed}"),
    ):
        tokens[position] = word
    return " ".join(tokens)


SHARED_TEXT = random_text(80, "shared")
LONG_TEXT = random_text(60_000, "long")
# max(text) per id. Id 5 has two identical rows, id 6 has two conflicting rows, and one row has a null id.
EDGE_CASE_TEXTS = {
    1: "",
    2: "",
    3: " \n\t ",
    4: LONG_TEXT,
    5: random_text(70, 5),
    6: "b",
    7: SHARED_TEXT,
    2**40: SHARED_TEXT,
    -9: "x" * 30_000,
}
_EDGE_CASE_DOCS = [
    *(EDGE_CASE_TEXTS | {1: None}).items(),
    (5, EDGE_CASE_TEXTS[5]),
    (6, "a"),
    (None, EDGE_CASE_TEXTS[5]),
]

# Input column names that collide with columns the operators create.
CONFLICTING_COLUMNS = [
    "n",
    "start",
    "kept",
    "spans",
    "ids",
    "score",
    "found",
    "rejected",
    "group",
    "sketch",
    "_salt",
    "a.b",
]
EDGE_CASE_SCHEMA = "doc_id long, text string, lang string, " + ", ".join(
    f"`{name}` string" for name in CONFLICTING_COLUMNS
)
EDGE_CASE_ROWS = [
    (doc_id, text, None, *CONFLICTING_COLUMNS) for doc_id, text in _EDGE_CASE_DOCS
]
