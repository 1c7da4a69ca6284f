"""Tests that winnowing matches a rolling-hash reference and meets its match detection guarantee."""

import re

import pytest
import xxhash
from pyspark.sql.functions import col

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_overlapping_texts,
    get_executed_plan,
    generate_words,
)
from tests.support import make_dataframe, collect_sorted_tuples
from tillhouse.llm.winnowing import (
    format_fingerprint,
    fingerprint_documents,
    jaccard_similarity,
    shared_positions,
    winnow,
)

PRIME, BASE = 4294967291, 1000003


def reference_winnow(text, ngram_size, window_size):
    if not text:
        return []
    tokens = re.findall("[0-9A-Za-z\xc0-\u0dff]{1,16}|[\u0e00-\U0010ffff]", text) or [
        text
    ]
    token_hashes = [
        xxhash.xxh64_intdigest(token.encode(), seed=42) >> 33 for token in tokens
    ]
    hashes, rolling_hash = [], 0
    for i, token_hash in enumerate(token_hashes):
        outgoing_hash = token_hashes[i - ngram_size] if i >= ngram_size else 0
        rolling_hash = (
            rolling_hash * BASE + token_hash - outgoing_hash * BASE**ngram_size
        ) % PRIME
        hashes.append(rolling_hash)
    hashes = hashes[min(ngram_size, len(token_hashes)) - 1 :]
    windows = (
        range(pos, min(pos + window_size, len(hashes)))
        for pos in range(max(len(hashes) - window_size, 0) + 1)
    )
    return [
        (hashes[pos], pos)
        for pos in sorted(
            {min(reversed(indices), key=hashes.__getitem__) for indices in windows}
        )
    ]


@pytest.mark.parametrize(("gram", "window"), [(4, 8), (1, 1), (2, 3)])
def test_selects_rightmost_minimum_hash_per_window(spark, gram, window):
    texts = [
        *generate_overlapping_texts(gram, 30, 40, 4),
        *EDGE_CASE_TEXTS,
        "la " * 30,
        "?!",
        " ".join(generate_words(0, 100_000)),
    ]
    rows = (
        fingerprint_documents(documents(spark, texts), gram, window)
        .orderBy("doc_id")
        .collect()
    )
    assert [list(map(tuple, row.fingerprint)) for row in rows] == [
        reference_winnow(text, gram, window) for text in texts
    ]


def test_always_detects_and_locates_eleven_token_matches(spark):
    def make_text(seed, prefix_len, tag):
        return " ".join(
            [
                *(tag + word for word in generate_words(seed, prefix_len)),
                *generate_words(-seed, 11),
                tag,
                tag,
            ]
        )

    pairs = make_dataframe(
        spark,
        "a string, b string",
        [(make_text(n, 30, "a"), make_text(n, 7, "b")) for n in range(1, 200)],
    )
    for (matches,) in (
        pairs.select(winnow(pairs.a).alias("a"), winnow(pairs.b).alias("b"))
        .select(shared_positions(col("a"), col("b")))
        .collect()
    ):
        assert matches and all(
            match.position - match.other_position == 23 for match in matches
        )


def test_jaccard_similarity_reflects_text_overlap(spark):
    words = generate_words(1, 2000)
    variants = [
        words,
        words[:1500] + generate_words(2, 500),
        generate_words(3, 2000),
        [],
    ]
    rows = [
        (i, " ".join(words), " ".join(variant)) for i, variant in enumerate(variants)
    ] + [(4, None, "")]
    pairs = make_dataframe(spark, "place int, a string, b string", rows)
    scores = [
        score
        for _, score in collect_sorted_tuples(
            pairs.select("place", jaccard_similarity(winnow(pairs.a), winnow(pairs.b)))
        )
    ]
    assert scores == [1, pytest.approx(0.6, abs=0.05), 0, 0, 1]


def test_fingerprint_of_text_without_spaces_is_robust_to_insertion(spark):
    text = "".join(chr(0x4E00 + i * 37 % 5000) for i in range(1000))
    pair = make_dataframe(spark, "a string, b string", [(text, "新" + text)])
    assert (
        pair.select(jaccard_similarity(winnow(pair.a), winnow(pair.b))).first()[0]
        > 0.98
    )


def test_formats_fingerprint_as_string(spark):
    texts = [None, " ".join(generate_words(1, 30))]
    formatted_df = documents(spark, texts).select(
        "doc_id", format_fingerprint(winnow(col("text")))
    )
    assert collect_sorted_tuples(formatted_df) == [
        (0, ""),
        (1, " ".join(f"{h:X}@{pos}" for h, pos in reference_winnow(texts[1], 4, 8))),
    ]


def test_fingerprint_plan_has_no_python_udf_or_shuffle(spark, tables):
    plan = get_executed_plan(
        fingerprint_documents(
            spark.read.parquet(f"{tables['sf0.001']}/documents.parquet")
        )
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
