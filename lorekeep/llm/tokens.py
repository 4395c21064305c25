"""Byte-level BPE token ids of texts, computed inside Spark tasks."""

from __future__ import annotations

import base64
import functools
import os

import numpy as np

# Splits a text before byte pairs are merged (the vocabulary's own pattern).
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_CHUNKS = 400_000
LONGEST_CACHED = 48


def tokenizer_folder(folder: str | None) -> str:
    return folder or os.environ["TOKENIZER_DIR"]


class Encoder:
    """Texts to little-endian unsigned 32-bit ids.

    No token spans a space that follows a non-space, so a text is encoded
    word by word and the ids of short words are kept.  Texts with runs of
    spaces are encoded in one piece, as such runs form tokens of their own.
    """

    def __init__(self, ranks_file: str):
        import tiktoken

        with open(ranks_file, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self._encode = tiktoken.Encoding(
            "byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
        self._known: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return np.array(self._encode(text), dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        if not first or "" in rest:
            return self._ids(text)
        known = self._known
        out = [self._ids(first)]
        for word in rest:
            ids = known.get(word)
            if ids is None:
                ids = self._ids(" " + word)
                if len(word) <= LONGEST_CACHED:
                    if len(known) >= CACHED_CHUNKS:
                        known.clear()
                    known[word] = ids
            out.append(ids)
        return b"".join(out)


@functools.lru_cache(maxsize=1)
def encoder(folder: str) -> Encoder:
    """One encoder per Python worker; its cache outlives a task."""
    return Encoder(os.path.join(folder, "byte_bpe_50k.tiktoken"))
