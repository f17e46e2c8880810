"""Small test corpora and pure-Python reference implementations. All text is synthetic."""

import re
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from pacemill.llm.texts import Texts
from tests.made_up import make_df

SYLLABLES = {
    "en": "th er on an re in ed nd ing tion ly wh".split(),
    "de": "sch ung keit ge ver ein ü ä lich tz pf ß".split(),
    "fr": "eau oi é que aux ment è ier ou elle ç tre".split(),
}
# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMN_NAMES = (
    "place kept size score key node row doc count end group digest found a.`b".split()
)


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    rng, syllables = Random(seed), SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(num_words)
    )


def edited(text: str, *positions: int) -> str:
    """Return the text with the words at the given positions replaced."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"edit{position}x{len(positions)}"
    return " ".join(words)


LONG_TEXT = "\n".join(generate_text(9000 + line, 300) for line in range(450))
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "12 345 ?!",
    "One",
    "É é x \x00 😅 さんぽ",
    "w" * 3000,
    "la " * 400,
    LONG_TEXT,
]


def make_edge_case_rows(first_id: int = 900) -> list[tuple]:
    """Build edge cases: unusual texts, extreme and null IDs, and duplicate rows and IDs."""
    duplicate_row = (first_id + 50, generate_text(950, 70))
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        (-(2**63), generate_text(951, 60)),
        (2**63 - 1, generate_text(951, 60)),
        (None, generate_text(952, 60)),
        duplicate_row,
        duplicate_row,
        (first_id + 51, "a " + generate_text(953, 60)),
        (first_id + 51, "z " + generate_text(954, 60)),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame with extra columns and at most three partitions.

    Each row holds an ID, a text and, optionally, a language and a source.
    """
    padded_rows = [(*row, None, None)[:4] for row in rows]
    df = make_df(
        spark, "doc_id bigint, text string, lang string, source string", padded_rows
    )
    extra_cols = [lit("extra").alias(name) for name in COLLIDING_COLUMN_NAMES]
    return df.coalesce(3).select(
        "*", length("text").cast("long").alias("n_chars"), *extra_cols
    )


def as_texts(texts: Sequence[str | None]) -> Texts:
    return Texts.of(pa.array(texts, pa.string()))


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def get_texts_by_id(rows: Iterable[tuple]) -> dict[int, str]:
    """Return the lexicographically greatest text for each non-null ID, ordered by ID."""
    return dict(sorted((row[0], row[1] or "") for row in rows if row[0] is not None))


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = split_words(text)
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
    } - {()}


def are_alike(left: set, right: set) -> bool:
    return bool(left) and 100 * len(left & right) >= 75 * len(left | right)


def brute_force_components(
    items: dict, has_edge: Callable[..., bool] = are_alike
) -> dict:
    """Map each key to the smallest key in its connected component by comparing all pairs."""
    roots = {key: key for key in items}
    for left, right in combinations(items, 2):
        if roots[left] != roots[right] and has_edge(items[left], items[right]):
            low, high = sorted((roots[left], roots[right]))
            roots = {key: low if root == high else root for key, root in roots.items()}
    return roots


def summarize_removal(text: bytes, removed: set[int]) -> tuple[int, int, int, bytes]:
    """Return the original size, removed byte count, removed span count and remaining bytes."""
    num_spans = sum(i - 1 not in removed for i in removed)
    return (
        len(text),
        len(removed),
        num_spans,
        bytes(b for i, b in enumerate(text) if i not in removed),
    )


def split_index_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
