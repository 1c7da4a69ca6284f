"""Encode texts as token ids with the ``tokenizers`` library, caching previously seen words."""

import json
import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillhouse.llm.support.arrays import runs_to_list_array, lengths_to_offsets
from tillhouse.llm.support.chunks import ChunkCache

_CHUNKS_PER_CALL = 512


class Encoder:
    """Produces the same ids as tokenizing each full text. Special token strings are treated as ordinary text."""

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_chunk = _is_plain_byte_level(json.loads(tokenizer_json))
        self._cache = ChunkCache(self._encode_chunks, pa.list_(pa.int32()))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._by_chunk:
            return self._cache.concatenated(texts)
        return self._encode_strings(
            [(text or b"").decode("utf-8", "replace") for text in texts.to_pylist()]
        )

    def _encode_strings(self, strings: list[str]) -> pa.ListArray:
        encodings = (
            self._tokenizer.encode_batch_fast([string], add_special_tokens=False)
            for string in strings
        )
        return pa.array(
            [np.array(encoding.ids, np.int32) for (encoding,) in encodings],
            pa.list_(pa.int32()),
        )

    def _encode_chunks(self, chunks: list[bytes]) -> pa.ListArray:
        """Concatenate chunks at safe boundaries, encode them, and split the ids per chunk by token byte length."""
        strings = [chunk.decode("utf-8", "replace") for chunk in chunks]
        groups = []
        for string in strings:
            if (
                groups
                and len(groups[-1]) < _CHUNKS_PER_CALL
                and string[0] in " \n"
                and not groups[-1][-1][-1].isspace()
            ):
                groups[-1].append(string)
            else:
                groups.append([string])
        ids = (
            self._encode_strings(["".join(group) for group in groups])
            .flatten()
            .to_numpy()
        )
        chunk_offsets = lengths_to_offsets([len(string.encode()) for string in strings])
        return runs_to_list_array(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), chunk_offsets),
        )


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether each token character represents exactly one byte and no token can span two chunks."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        config.get("normalizer") is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(char in model["vocab"] for char in ByteLevel.alphabet())
        and all(token["special"] for token in config.get("added_tokens", []))
    )
