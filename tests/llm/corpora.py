"""Small synthetic corpora and edge-case rows that every operator must handle."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# Names that collide with the operators' intermediate columns or require quoting.
CLASHING_COLUMNS = """
    row words tokens codes start end spans place block _block lot size count digest set_id text_hash
    fields found own_key other_key template order sha1 payload host path rows a.b
""".split()


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_words(seed, num_words: int) -> list[str]:
    """Generate random synthetic words interspersed with English stop words."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ta ri vo be du fa gé ho ju pi za".split()
    return [
        (
            rng.choice(["the", "of", "and", "to"])
            if rng.random() < 0.2
            else "".join(rng.choices(syllables, k=rng.randint(2, 3)))
        )
        for _ in range(num_words)
    ]


def generate_text(seed, num_words: int) -> str:
    return " ".join(generate_words(seed, num_words))


def edited(words: list[str], seed, num_edits: int) -> str:
    rng, words = random.Random(seed), list(words)
    for i in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = [f"x{seed}y{i}"][
            : rng.randrange(3)
        ]
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return null, blank, oddly spaced and long texts, null or duplicate IDs and duplicate rows."""
    duplicate_text = generate_text("twice", 70)
    return [
        (-5, None),
        (-4, ""),
        (-3, " \t\r\n\x0b\x0c"),
        (-2, "\n  Ünï côde stays\x00one\x85word 🔥 İ\r\n"),
        (-1, generate_text("long", 60_000)),
        (9001, duplicate_text),
        (9001, duplicate_text),
        (9001, generate_text("same id", 70)),
        (9002, "  " + duplicate_text.replace(" ", "\t\n")),
        (None, duplicate_text),
        (None, None),
        (2**63 - 1, "again " * 200),
    ]


def make_docs_df(
    spark: SparkSession, rows, schema: str = "doc_id BIGINT, text STRING"
) -> DataFrame:
    return make_df(spark, rows, schema).repartition(3)


def with_clashing_columns(docs_df: DataFrame) -> DataFrame:
    literal_columns = {name: F.lit(name) for name in CLASHING_COLUMNS}
    return docs_df.withColumns(
        {**literal_columns, "tags": F.create_map(F.lit("kind"), F.lit("made up"))}
    )


def assert_clashing_columns_preserved(result_df: DataFrame) -> None:
    preserved_df = result_df.select(
        *[f"`{name}`" for name in CLASHING_COLUMNS], "tags.kind"
    ).distinct()
    assert preserved_df.collect() == [(*CLASHING_COLUMNS, "made up")]
