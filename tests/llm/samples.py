"""Small test corpora. All texts, names and numbers are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.session import create_local_df

# Column names the operators use internally, added to test inputs to catch name collisions.
CLASHING_COLUMNS = (
    "key",
    "row",
    "start",
    "count",
    "kept",
    "cuts",
    "fingerprint",
    "spans",
    "ids",
    "copy",
)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_prose(
    seed: int, num_words: int, common: str = "the of and to in a is that it for"
) -> str:
    """Generate random sentences from a few frequent words and many rare ones."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne ru sa ti vé do pu".split()
    words = []
    for _ in range(num_words):
        rare_word = "".join(rng.choices(syllables, k=rng.randint(1, 5)))
        word = rng.choice(common.split()) if rng.random() < 0.4 else rare_word
        word = word.capitalize() if not words or words[-1].endswith(".") else word
        words.append(word + rng.choices(["", ",", "."], [17, 1, 2])[0])
    return " ".join(words)


def make_uppercase_text(seed: int) -> str:
    return " ".join(f"WORD{seed}X{n}!!" for n in range(120))


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge cases: nulls, empty and long texts, duplicate rows and IDs, unusual characters."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\v\f "),
        (903, "one"),
        (904, make_prose(904, 30_000)),
        (905, make_prose(905, 70)),
        (905, make_prose(905, 70)),
        (906, make_prose(906, 60)),
        (906, make_prose(907, 80)),
        (None, make_prose(905, 70)),
        (None, None),
        (-908, " İSTANBUL ÀB c d 😀😀 é\x00f \x1c 漢字\r\n"),
        (2**62, "x" * 5_000),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang]) rows and add the CLASHING_COLUMNS."""
    rows_with_lang = [(*row, "en")[:3] for row in rows]
    schema = "doc_id bigint, text string, lang string"
    return with_clashing_columns(create_local_df(spark, rows_with_lang, schema))
