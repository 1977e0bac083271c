"""Synthetic test corpora and reference implementations for computing expected results."""

import random
import string
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratioquant.sources.tables import create_local_df

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = """row size ticket lane offset arc point salt node block kept lines digest verdict first count
    word bits listed passes a.b""".split()


def words(
    count: int, seed: Hashable, alphabet: str = string.ascii_lowercase
) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(count)]


def generate_text(
    count: int, seed: Hashable, alphabet: str = string.ascii_lowercase
) -> str:
    return " ".join(words(count, seed, alphabet))


def replace_random_words(text: str, num_words: int, seed: Hashable) -> str:
    """Return the text with ``num_words`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for index, word in zip(
        random.Random(str(seed)).sample(range(len(tokens)), num_words),
        words(num_words, (seed, "new")),
    ):
        tokens[index] = word
    return " ".join(tokens)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_docs_df(spark, list(enumerate(texts)))


def create_docs_df(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    return create_local_df(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {name: F.lit("mine") for name in CONFLICTING_COLUMNS}
    return df.withColumns(
        extra_columns | {"tags": F.create_map(F.lit("kind"), F.lit("map"))}
    )


def conflicting_columns_preserved(rows: Iterable) -> bool:
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def smallest_in_group[Node](
    nodes: Iterable[Node], edges: Iterable[tuple[Node, Node]]
) -> dict[Node, Node]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components |= dict.fromkeys(components[dst], components[src])
    return {node: min(component) for node, component in components.items()}


def edit_distance_last_row(
    pattern: str, text: str, free_start: bool = False
) -> list[int]:
    """Return the edit distance from the pattern to each prefix of the text.

    With ``free_start``, use the best-matching suffix of each prefix instead (semi-global alignment).
    """
    row = [0 if free_start else j for j in range(len(text) + 1)]
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row


def add_typos(
    text: str,
    num_typos: int,
    seed: Hashable,
    alphabet: str = string.ascii_lowercase,
    kinds: int = 1,
) -> str:
    """Return the text with random character substitutions, plus insertions and deletions if ``kinds`` is 3."""
    rng = random.Random(str(seed))
    characters = list(text)
    for index in rng.sample(range(len(text)), num_typos):
        typo_char = rng.choice(alphabet.replace(text[index], ""))
        characters[index] = rng.choice([typo_char, text[index] + typo_char, ""][:kinds])
    return "".join(characters)
