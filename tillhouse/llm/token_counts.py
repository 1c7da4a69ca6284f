"""Count each document's tokens under a unigram model, without materializing the tokens.

The best segmentation of a prefix does not depend on what follows it. Distinct pre-tokens (words with their
leading whitespace) are therefore inserted into a trie. Each node's forward score is computed once for all
pre-tokens that share the prefix, and a pre-token's terminal node stores its token count.
"""

from __future__ import annotations

import math
import os.path
from array import array
from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache, partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, octet_length, when
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.support.arrays import run_sums
from tillhouse.llm.support.chunks import ChunkCache, split_chunks
from tillhouse.llm.support.inputs import read_table, resolve_tokenizer_path
from tillhouse.llm.support.tasks import with_computed_columns, to_utf8_bytes

# Subtracted from the lowest piece score to get the score of an out-of-vocabulary character.
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True, eq=False)
class UnigramModel:
    """The log probability of every piece. Pieces use literal spaces instead of the SentencePiece marker."""

    scores: Mapping[str, float]

    @classmethod
    def from_file(cls, path: str) -> UnigramModel:
        """Load a SentencePiece model, excluding unknown, control, byte and unused pieces.

        A unigram model's scores are already log probabilities. A BPE model's scores are integers that only
        encode merge order, so its probabilities are derived from piece rank using Zipf's law.
        """
        processor = SentencePieceProcessor(model_file=path)
        special_checks = (
            processor.is_unknown,
            processor.is_control,
            processor.is_byte,
            processor.is_unused,
        )
        ids = [
            piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = [processor.get_score(piece_id) for piece_id in ids]
        if all(score.is_integer() for score in scores):
            harmonic_sum = sum(1 / rank for rank in range(1, len(ids) + 1))
            scores = [-math.log(rank * harmonic_sum) for rank in range(1, len(ids) + 1)]
        pieces = (processor.id_to_piece(piece_id).replace("▁", " ") for piece_id in ids)
        return cls(dict(zip(pieces, scores, strict=True)))

    @property
    def unknown_score(self) -> float:
        return min(self.scores.values(), default=0.0) - _UNKNOWN_PENALTY

    def endings(self) -> dict[str, float]:
        """Map every suffix of a piece to its own score, or to negative infinity if it is not itself a piece."""
        suffixes = (
            piece[start:] for piece in self.scores for start in range(1, len(piece))
        )
        return dict.fromkeys(suffixes, -math.inf) | dict(self.scores)


class ForwardTrie:
    """A trie in which each node stores the score and token count of its prefix's best segmentation.

    Pre-tokens should be inserted in ascending order. Each one then branches off the previous one's path, so
    nodes need no child pointers and take only twelve bytes each.
    """

    def __init__(
        self, suffix_scores: Mapping[str, float], unknown_score: float
    ) -> None:
        self._endings = suffix_scores
        self._unknown_score = unknown_score
        self.scores = array("d", [0.0])
        self.counts = array("i", [0])
        self._latest, self._path = "", array("i", [0])

    def insert(self, pre_token: str) -> int:
        """Add any missing nodes for a pre-token and return its terminal node."""
        suffix_scores = self._endings
        scores = self.scores
        counts = self.counts
        path = self._path
        del path[len(os.path.commonprefix([self._latest, pre_token])) + 1 :]
        for end in range(len(path), len(pre_token) + 1):
            best_score = scores[path[-1]] + self._unknown_score
            predecessor = None
            for start in range(end - 1, -1, -1):
                piece_score = suffix_scores.get(pre_token[start:end])
                if piece_score is None:
                    break
                if (score := scores[path[start]] + piece_score) >= best_score:
                    best_score, predecessor = score, path[start]
            if predecessor is None:
                counts.append(
                    counts[path[-1]]
                    + len(pre_token[end - 1].encode("utf-8", "surrogateescape"))
                )
            else:
                counts.append(counts[predecessor] + 1)
            path.append(len(scores))
            scores.append(best_score)
        self._latest = pre_token
        return path[-1]


def count_tokens(
    docs_df: DataFrame, model: UnigramModel, leading_space: bool = True
) -> DataFrame:
    """Add ``n_pre_tokens`` and ``n_tokens``, the length of each text's most probable segmentation.

    Pieces never span two pre-tokens. Ties are broken in favor of the segmentation with the longest last
    piece. An out-of-vocabulary character falls back to one token per UTF-8 byte. With ``leading_space``, a
    space is prepended so the first word is counted like the others. Null and empty texts have no tokens.

    Each worker caches the counts of the pre-tokens it has seen, so no shuffle is needed.
    """
    text = to_utf8_bytes()
    if leading_space:
        text = when(octet_length(text) > 0, concat(lit(b" "), text))
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)
    return with_computed_columns(
        docs_df,
        partial(_count_tokens_batch, broadcast_model),
        "n_pre_tokens long, n_tokens long",
        text,
    )


@lru_cache(maxsize=1)
def _get_token_count_cache(model: UnigramModel) -> ChunkCache:
    suffix_scores = model.endings()
    unknown_score = model.unknown_score

    def compute_token_counts(pre_tokens: list[bytes]) -> pa.Array:
        trie = ForwardTrie(suffix_scores, unknown_score)
        terminal_nodes = [
            trie.insert(pre_token.decode("utf-8", "surrogateescape"))
            for pre_token in pre_tokens
        ]
        return pa.array([trie.counts[node] for node in terminal_nodes], pa.int32())

    return ChunkCache(compute_token_counts, pa.int32())


def _count_tokens_batch(model: Broadcast, texts: pa.Array) -> tuple:
    pre_tokens, offsets = split_chunks(texts)
    counts = _get_token_count_cache(model.value).values(pre_tokens).to_numpy()
    return offsets[1:] - offsets[:-1], run_sums(counts, offsets)


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the pre-token and token counts of each document, using a 32,000-piece vocabulary."""
    model = UnigramModel.from_file(
        resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    return count_tokens(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), model
    ).drop("text")
