"""Byte-pair token ids of whole texts, as packed little-endian 32-bit integers.

The ids are those of the ``tokenizers`` library for a byte-level BPE
vocabulary. The vocabulary's rank file gives the same ids several times
faster, except where a text spells out a marker of the vocabulary such as
``<|endoftext|>``: such a text is encoded by the library itself.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Callable
from functools import cache

import tiktoken
from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k"
#: The vocabulary's own split pattern: contractions, letters, digits, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_folder() -> str:
    return os.environ["TOKENIZER_DIR"]


@cache
def encoder(folder: str) -> Callable[[str], bytes]:
    """A function from text to packed ids, built once per Python worker."""
    with open(os.path.join(folder, f"{VOCABULARY}.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding(VOCABULARY, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    exact = Tokenizer.from_file(os.path.join(folder, f"{VOCABULARY}.json"))

    def encode(text: str) -> bytes:
        if "<|" in text:
            ids = exact.encode(text, add_special_tokens=False).ids
        else:
            ids = fast.encode_ordinary(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    return encode
