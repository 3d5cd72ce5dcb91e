"""Helpers for building small test corpora. All texts and credentials in this directory are synthetic."""

import hashlib
import random

from riskloom.functions.frames import create_local_dataframe

# The documents table schema, plus columns whose names collide with those the operators use.
EDGE_CASE_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint, "
    "score string, text_hash string, kept int, root int, spans int, found int, n int, other_id int, wanted int"
)
SYLLABLES = {
    "xx": "ka ki ku ta ti tu na ni nu ma".split(),
    "yy": "bro stre gle ond urf sch ph zw eau oy".split(),
}


def generate_text(seed: int, n_words: int, language: str = "xx") -> str:
    """Generate sentences of synthetic words, where shorter words recur more often."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )


def documents(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_local_dataframe(spark, enumerate(texts), "doc_id bigint, text string")


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering nulls in every document column, blank and very long texts, and duplicate texts, rows and IDs."""
    rows = [
        (1, generate_text(1, 60), "xx"),
        (1, generate_text(1, 60), "xx"),
        (2, generate_text(1, 60), None),
        (3, None, "xx"),
        (4, "", "yy"),
        (5, " \t\n", "yy"),
        (None, generate_text(2, 40), "xx"),
        (None, None, None),
        (6, generate_text(3, 250_000), "xx"),
        (7, "x" * 3000 + " 😀\x00 é", "yy"),
        (8, generate_text(4, 30, "yy"), "yy"),
        (8, generate_text(5, 30, "yy"), "yy"),
    ]
    return [
        (*row, None, row[1] and len(row[1]) or None, "s", "h", *range(7))
        for row in rows
    ]


def make_edge_case_documents(spark):
    return create_local_dataframe(spark, make_edge_case_rows(), EDGE_CASE_SCHEMA)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def split_words(text: str | None) -> list[bytes]:
    """Lowercase ASCII letters and split the text on ASCII whitespace."""
    return (text or "").encode().lower().split()
