"""Small corpora, all made up for the tests, and plain versions of what the operators compute."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tests.support import make_arrow_table, make_dataframe, collect_sorted_tuples
from tillhouse.registry import expected_sql

DOCS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  two  words\n",
    "It's   they'll\n\n\ndon't 'S 1234567 x2 ...!!\t\ttab \n end ",
    "no\u00a0break \u00a0 thin\u2009 \u3000 wide\u0085 next\x1c \x1f unit \u2028 line",
    "naïve Ünïcödé straße İstanbul e\u0301 日本語のテキスト 😀👩\u200d👩\u200d👧 𝒳 \x00 nul",
    "<|endoftext|> <unk> <s> ▁marker Āā",
    "x" * 5000 + " " + "ab" * 40,
]


def generate_words(seed: int, count: int, vocab_size: int = 5000) -> list[str]:
    """Generate synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def generate_noisy_texts(count: int) -> list[str]:
    """Generate texts with many contractions and varied whitespace characters."""
    rng = random.Random(0)
    return [
        "".join(rng.choices("   \n\t\r'stlldaae1.é日\xa0\u2003\x1c😀", k=80))
        for _ in range(count)
    ]


def generate_overlapping_texts(
    seed: int, num_docs: int, max_span_length: int, vocab_size: int = 5000
) -> list[str]:
    """Generate texts that mix overlapping excerpts from shared sources, repeated bigrams and random words."""
    rng, texts = random.Random(seed), []
    sources = [
        generate_words(seed + 1 + source_index, 3 * max_span_length, vocab_size)
        for source_index in range(4)
    ]
    for _ in range(num_docs):
        words = []
        for _ in range(rng.randrange(5)):
            start = rng.randrange(2 * max_span_length)
            length = rng.randrange(max_span_length)
            random_words = generate_words(rng.getrandbits(32), length, vocab_size)
            words += rng.choice(
                [
                    rng.choice(sources)[start : start + length],
                    random_words,
                    random_words[:2] * (length // 2),
                ]
            )
        texts.append("".join(word + rng.choice("    \n\t") for word in words))
    return texts


def documents(
    spark: SparkSession, texts: Sequence[str | None], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of the texts with their indices as ``doc_id``, repartitioned by that column."""
    return make_dataframe(spark, DOCS_SCHEMA, list(enumerate(texts))).repartition(
        num_partitions, "doc_id"
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_repeated_positions(
    texts: Sequence[str | None], window_size: int, keep_first: bool = False
) -> list[set[int]]:
    """Return each text's word positions in duplicate windows, skipping first occurrences if ``keep_first``."""
    occurrences_by_window: dict[tuple, list] = {}
    for doc_index, words in enumerate(map(words_of, texts)):
        for start in range(len(words) - window_size + 1):
            occurrences_by_window.setdefault(
                tuple(words[start : start + window_size]), []
            ).append((doc_index, start))
    repeated_positions = [set() for _ in texts]
    for occurrences in (
        occurrences
        for occurrences in occurrences_by_window.values()
        if len(occurrences) > 1
    ):
        for doc_index, start in occurrences[keep_first:]:
            repeated_positions[doc_index].update(range(start, start + window_size))
    return repeated_positions


def assert_spans_removed(
    result_df: DataFrame,
    texts: Sequence[str | None],
    expected_positions: Sequence[set[int]],
) -> None:
    rows = sorted(result_df.collect(), key=lambda row: row.doc_id)
    for row, text, removed_positions in zip(
        rows, texts, expected_positions, strict=True
    ):
        words = words_of(text)
        assert {
            pos for span in row.removed_spans for pos in range(*span)
        } == removed_positions
        assert (row.n_words, row.n_removed) == (len(words), len(removed_positions))
        assert words_of(row.text) == [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        assert removed_positions or row.text == text


def write_table(folder: Path, name: str, schema: str, rows: Iterable[tuple]) -> str:
    pq.write_table(
        make_arrow_table(StructType.fromDDL(schema), rows), folder / f"{name}.parquet"
    )
    return str(folder)


def read_input_rows(data_dir: str, name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def assert_job_matches_sql(
    spark: SparkSession, job, data_dir: str, table: str = "documents"
) -> None:
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    expected = connection.sql(expected_sql(job.__name__))
    result_df = job(spark, data_dir)
    assert result_df.columns == expected.columns
    assert (
        collect_sorted_tuples(result_df) == expected.order("ALL NULLS FIRST").fetchall()
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
