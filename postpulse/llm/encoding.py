"""Byte-level BPE ids of whole texts."""

from __future__ import annotations

import base64
import os
import re

import numpy as np

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"  # the same vocabulary as merge ranks
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Characters whose class every Unicode version agrees on, so that both libraries split alike.
_BEYOND_LATIN = "[^\0-ɏ]"


class Encoder:
    """Turns texts into the ids that the tokenizer file in ``folder`` gives them.

    Texts in Latin script go through the merge ranks of the same vocabulary, several times as
    fast; all others, and those that spell out one of its special tokens, through the tokenizer
    itself, which gives such a string the token's own id.
    """

    def __init__(self, folder: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(os.path.join(folder, TOKENIZER_FILE))
        added = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.own_way = re.compile("|".join([_BEYOND_LATIN, *added]))
        with open(os.path.join(folder, RANKS_FILE), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.ranks = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __call__(self, text: str) -> np.ndarray:
        if self.own_way.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        return np.array(self.ranks.encode_ordinary(text), "<u4")


_encoders: dict[str, Encoder] = {}


def encoder(folder: str | None = None) -> Encoder:
    """The process's encoder for a folder of tokenizer files, TOKENIZER_DIR by default."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    if folder not in _encoders:
        _encoders[folder] = Encoder(folder)
    return _encoders[folder]
