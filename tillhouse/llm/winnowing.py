"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), using only built-in functions.

Each n-gram of ``gram`` tokens gets a rolling Karp-Rabin hash, and the minimum of every ``window`` consecutive hashes
is selected, the rightmost on a tie. Two texts that share ``gram + window - 1`` consecutive tokens are guaranteed
to share a selected hash, whose positions locate the match. Fingerprinting is a projection and needs no shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_position,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    flatten,
    get,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.llm.support.inputs import read_table

# Words are split every 16 characters. From Thai (U+0E00) on, many scripts have no spaces, so each character is a token.
_TOKEN_PATTERN = r"[0-9A-Za-z\x{C0}-\x{DFF}]{1,16}+|[\x{E00}-\x{10FFFF}]"
_HASH_MODULUS = 4294967291
_HASH_BASE = 1000003
_MAX_POSITIONS = 1 << 31
# Appending to an array copies it, so the rolling hash is computed in blocks of this many n-grams.
_BLOCK_SIZE = 16


def winnow(text: Column, gram: int = 4, window: int = 8) -> Column:
    """Return a text's selected hashes in order, as ``array<struct<hash, position>>`` with 0-based token positions.

    ASCII whitespace and punctuation are ignored, unless the text has nothing else, in which case it is one token.
    A text shorter than ``gram`` tokens is treated as one n-gram, and one with fewer than ``window`` n-grams as
    one window, so only a null or empty text has an empty fingerprint.
    """
    if gram < 1 or window < 1:
        raise ValueError("grams and windows are at least 1 long")
    hashes = _let(_token_hashes(text), lambda tokens: _rolling_hashes(tokens, gram))
    # Pack the reversed position into the low bits, so that the minimum of equal hashes is the rightmost.
    packed_hashes = transform(
        hashes,
        lambda gram_hash, position: gram_hash * _MAX_POSITIONS
        + (_MAX_POSITIONS - 1 - position),
    )
    entries = transform(
        _let(packed_hashes, lambda gram_hashes: _window_minima(gram_hashes, window)),
        lambda packed: struct(
            shiftright(packed, 31).alias("hash"),
            (_MAX_POSITIONS - 1 - packed % _MAX_POSITIONS)
            .cast("int")
            .alias("position"),
        ),
    )
    return when(octet_length(text) > 0, entries).otherwise(array())


def fingerprint_documents(docs: DataFrame, gram: int = 4, window: int = 8) -> DataFrame:
    """Add a ``fingerprint`` column computed by ``winnow``. Identical texts have identical fingerprints."""
    return docs.withColumn(
        "fingerprint", winnow(col("text").cast("string"), gram, window)
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, from 0 to 1. Two empty fingerprints score 1."""
    union_size = size(array_union(left["hash"], right["hash"]))
    return coalesce(
        try_divide(size(array_intersect(left["hash"], right["hash"])), union_size),
        lit(1.0),
    )


def shared_positions(left: Column, right: Column) -> Column:
    """Return each ``position`` in ``left`` whose hash is in ``right``, with its first ``other_position`` there."""

    def find_matches(right_hashes: Column) -> Column:
        def match_entry(entry: Column) -> Column:
            match = get(
                right, (array_position(right_hashes, entry["hash"]) - 1).cast("int")
            )
            return struct(
                entry["position"].alias("position"),
                match["position"].alias("other_position"),
            )

        return F.filter(
            transform(left, match_entry),
            lambda pair: pair["other_position"].isNotNull(),
        )

    return _let(right["hash"], find_matches)


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated ``hash@position`` entries, with hashes in hexadecimal."""
    entries = transform(
        fingerprint,
        lambda e: concat_ws("@", F.hex(e["hash"]), e["position"].cast("string")),
    )
    return array_join(entries, " ")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlined in a lambda, it would be recomputed per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def _token_hashes(text: Column) -> Column:
    extracted = regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)
    tokens = _let(
        extracted,
        lambda matches: when(size(matches) > 0, matches).otherwise(array(text)),
    )
    return transform(tokens, lambda token: shiftrightunsigned(xxhash64(token), 33))


def _rolling_hashes(tokens: Column, gram: int) -> Column:
    """Compute each n-gram's hash from the previous one by removing the outgoing token and adding the next."""
    outgoing_weight = pow(_HASH_BASE, gram, _HASH_MODULUS)
    last_start = greatest(size(tokens) - gram, lit(0))

    def append_next_hash(hashes: Column, start: Column) -> Column:
        next_hash = (
            element_at(hashes, -1) * _HASH_BASE
            + tokens[start + (gram - 1)]
            - tokens[start - 1] * outgoing_weight
        )
        return concat(hashes, array(pmod(next_hash, lit(_HASH_MODULUS))))

    def hash_block(block_start: Column) -> Column:
        indices = sequence(block_start, least(block_start + gram, size(tokens)) - 1)
        initial_hash = aggregate(
            indices,
            lit(0).cast("long"),
            lambda acc, i: (acc * _HASH_BASE + tokens[i]) % _HASH_MODULUS,
        )
        remaining_starts = F.slice(
            sequence(block_start, least(block_start + (_BLOCK_SIZE - 1), last_start)),
            2,
            _BLOCK_SIZE,
        )
        return aggregate(remaining_starts, array(initial_hash), append_next_hash)

    return flatten(
        transform(sequence(lit(0), last_start, lit(_BLOCK_SIZE)), hash_block)
    )


def _window_minima(hashes: Column, window: int) -> Column:
    def get_window_min(start: Column) -> Column:
        rest = [hashes[start + offset] for offset in range(1, window)]
        return least(hashes[start], *rest) if rest else hashes[start]

    minima = array_distinct(
        transform(sequence(lit(0), size(hashes) - window), get_window_min)
    )
    return when(size(hashes) >= window, minima).otherwise(array(array_min(hashes)))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document. Documents that share 11 consecutive tokens are guaranteed to share a hash."""
    return fingerprint_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "fingerprint"
    )
