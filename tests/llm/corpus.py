"""Small test corpora covering edge cases. All texts, junk content and licence lines are synthetic."""

import re
from random import Random
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, get, length, lit, pmod

SYLLABLES = "ka lo mi ne su ta ri vé zö pu an el ßi on ár".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "a\xa0b\u2003c \x85d",
    "\0 \0\0 \0",
    "😀 文字 É é",
    "x" * 20_000,
]

# Column names that the operators use internally.
COLLIDING_COLUMNS = """block size fingerprint token id component kept score words hits row cell n_words n_tokens topic
    held_out trusted label length partition probability sampled carried offset""".split()

_TO_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def generate_words(rng: Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.choice((1, 2, 2, 3, 6))))
        for _ in range(n_words)
    ]


def apply_random_edits(rng: Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = generate_words(rng, rng.randrange(3))
    return words


def join_with_random_whitespace(rng: Random, words: list[str]) -> str:
    return "".join(
        word + rng.choice([" "] * 12 + ["\n", "  ", "\t", "\r\n"]) for word in words
    )


def generate_corpus(seed: int = 0) -> list[tuple[int, str | None]]:
    """Generate unique texts, near-duplicate chains, shared passages, repetitive texts and edge cases with random IDs."""
    rng = Random(seed)
    passage = generate_words(rng, 60)
    word_lists = [generate_words(rng, rng.randrange(1, 120)) for _ in range(40)]
    word_lists += [
        generate_words(rng, offset)
        + passage[: rng.randrange(30, 61)]
        + generate_words(rng, 9)
        for offset in range(25)
    ]
    for _ in range(12):
        cluster = [generate_words(rng, rng.randrange(6, 150))]
        for _ in range(rng.randrange(2, 12)):
            cluster.append(
                apply_random_edits(rng, rng.choice(cluster), rng.randrange(5))
            )
        word_lists += cluster
    word_lists += [
        ["again"] * 80,
        generate_words(rng, 9) * 9,
        generate_words(rng, 30_000),
    ]
    texts = [
        join_with_random_whitespace(rng, words) for words in word_lists
    ] + EDGE_CASE_TEXTS
    texts += [
        "same line\n\n\nsame line\nsame line \nsame line",
        texts[0],
        texts[1].upper(),
        None,
    ]
    return list(zip(rng.sample(range(-50, 5_000), len(texts)), texts, strict=True))


def create_documents_df(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame with metadata columns, plus extra columns to expose name collisions."""
    docs_df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    metadata_columns = {
        "lang": get(lit(["en", "en", "de"]), pmod("doc_id", lit(4)).cast("int")),
        "source": concat(lit("source"), pmod("doc_id", lit(3))),
        "n_chars": length("text").cast("long"),
    }
    return docs_df.withColumns(
        metadata_columns | dict.fromkeys(COLLIDING_COLUMNS, lit("surplus"))
    )
