"""Tests for shared-trie token counts, checked against segmenting each pre-token independently."""

import math
from itertools import product

import regex

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    read_input_rows,
)
from tests.support import collect_sorted_tuples
from tillhouse.llm.support.inputs import resolve_tokenizer_path
from tillhouse.llm.token_counts import (
    ForwardTrie,
    UnigramModel,
    count_tokens,
    unigram_token_counts,
)

TOY_MODEL = UnigramModel(
    {
        "a": -2.0,
        "b": -2.5,
        "ab": -3.0,
        "ba": -5.0,
        "aab": -5.25,
        "bab": -4.125,
        " ": -1.0,
    }
)


def enumerate_segmentations(text):
    if not text:
        yield []
    for piece in (piece for piece in TOY_MODEL.scores if text.startswith(piece)):
        yield from (
            [piece, *rest] for rest in enumerate_segmentations(text[len(piece) :])
        )


def reference_token_counts(text, scores, unknown_score):
    pre_tokens = regex.split(r"(?<=\S)(?=[ \t-\r])", f" {text}") if text else []
    num_tokens = 0
    for word in pre_tokens:
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            starts = (
                start
                for start in range(max(end - 16, 0), end)
                if word[start:end] in scores
            )
            candidates = [
                (best[start][0] + scores[word[start:end]], best[start][1] + 1)
                for start in starts
            ]
            candidates.append(
                (best[-1][0] + unknown_score, best[-1][1] + len(word[end - 1].encode()))
            )
            best.append(max(candidates, key=lambda candidate: candidate[0]))
        num_tokens += best[-1][1]
    return len(pre_tokens), num_tokens


def test_trie_finds_best_segmentation_and_scores_each_prefix_once():
    words = sorted(
        "".join(letters)
        for length in range(1, 9)
        for letters in product("ab", repeat=length)
    )
    trie = ForwardTrie(TOY_MODEL.endings(), TOY_MODEL.unknown_score)
    for word, node in [(word, trie.insert(word)) for word in words]:
        candidates = [
            (sum(map(TOY_MODEL.scores.get, pieces)), len(pieces))
            for pieces in enumerate_segmentations(word)
        ]
        assert (
            trie.scores[node] == max(candidates)[0]
            and (trie.scores[node], trie.counts[node]) in candidates
        )
    assert len(trie.scores) == len(words) + 1


def test_breaks_ties_by_longest_last_piece():
    model = UnigramModel({"a": -1.0, "aa": -2.0})
    trie = ForwardTrie(model.endings(), model.unknown_score)
    assert trie.counts[trie.insert("aaaa")] == 2


def test_unknown_characters_use_byte_fallback(spark):
    counts_df = count_tokens(
        documents(spark, ["ab é", "日", None, "ab " * 400_000]),
        TOY_MODEL,
        leading_space=False,
    )
    assert collect_sorted_tuples(counts_df, "doc_id", "n_tokens") == [
        (0, 4),
        (1, 3),
        (2, 0),
        (3, 800_000),
    ]


def test_ranked_piece_probabilities_sum_to_one():
    model = UnigramModel.from_file(resolve_tokenizer_path("piece_bpe_32k.model"))
    assert math.isclose(sum(map(math.exp, model.scores.values())), 1)
    assert " the" in model.scores and "<0x41>" not in model.scores


def test_counts_match_reference_on_edge_cases(spark):
    model = UnigramModel.from_file(resolve_tokenizer_path("piece_bpe_32k.model"))
    expected = [
        (doc_id, *reference_token_counts(text, model.scores, model.unknown_score))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert (
        collect_sorted_tuples(
            count_tokens(documents(spark, EDGE_CASE_TEXTS), model).drop("text")
        )
        == expected
    )


def test_job_matches_reference_counts_without_shuffle(spark, tables):
    model = UnigramModel.from_file(resolve_tokenizer_path("piece_bpe_32k.model"))
    rows = read_input_rows(tables["sf0.001"])
    unknown_score = model.unknown_score
    counts_df = unigram_token_counts(spark, tables["sf0.001"])
    assert collect_sorted_tuples(counts_df) == sorted(
        (r["doc_id"], *reference_token_counts(r["text"], model.scores, unknown_score))
        for r in rows
    )
    assert "Exchange" not in get_executed_plan(counts_df)
