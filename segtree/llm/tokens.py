"""Token ids of many texts, exactly as the tokenizers library gives them for each whole text.

Made for byte-level BPE files with the usual split pattern. tiktoken encodes
with the same vocabulary several times faster, and gives the same ids: it joins
any two tokens that make up a third, the library only the pair that its merge
list names. When every token's own text encodes to that token, and ids ascend
with merges, no other pair can ever lie side by side. Both are checked when a
file is loaded. Texts that hold one of the tokenizer's added tokens, or white
space of a length that tiktoken cannot split, take the library's path.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer, pre_tokenizers

TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_LONG_GAP = re.compile(r"\s{1000}")


def tokenizer_path() -> str:
    """The byte-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def piece_model_path() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)


def token_bytes(tokenizer: Tokenizer) -> dict[int, bytes]:
    """The bytes of every token that is not an added one."""
    # Code points that together hold every byte of valid UTF-8, each byte shown as one letter.
    text = "".join(map(chr, (*range(0x800), *range(0x800, 0xD800, 0x400), *range(0xE000, 0x110000, 0x400))))
    shown = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(text)[0][0]
    byte = dict(zip(shown, text.encode()))
    added = tokenizer.get_added_tokens_decoder()
    return {i: bytes(map(byte.__getitem__, t)) for t, i in tokenizer.get_vocab().items() if i not in added and all(c in byte for c in t)}


def fast_encoding(tokenizer: Tokenizer) -> tiktoken.Encoding:
    """The tokenizer's vocabulary for tiktoken, once it is sure that both give the same ids."""
    known = token_bytes(tokenizer)
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    merges = json.loads(tokenizer.to_str())["model"]["merges"]
    ids = [vocabulary["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in merges]
    if ids != sorted(ids) or any(len(tokenizer.model.tokenize(t)) != 1 for t, i in vocabulary.items() if i in known):
        raise ValueError("the tokenizer's merges do not follow from the order of its vocabulary")
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks={b: i for i, b in known.items()}, special_tokens={})


class TextEncoder:
    """Encodes texts with a tokenizer file; if `plain`, the strings of added tokens are text like any other."""

    def __init__(self, path: str, plain: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.tokenizer.encode_special_tokens = plain
        self.added = re.compile("|".join(map(re.escape, added))) if added and not plain else None
        self.fast = fast_encoding(self.tokenizer)

    def holds_added(self, text: str) -> bool:
        return bool(self.added and self.added.search(text))

    def _ids(self, text: str) -> list[int]:
        if self.holds_added(text) or _LONG_GAP.search(text):
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and the bounds of each text's ids in them."""
        found = [self._ids(t) for t in texts]
        bounds = np.cumsum([0, *map(len, found)])
        ids = np.empty(bounds[-1], np.int32)
        for own, a, b in zip(found, bounds.tolist(), bounds[1:].tolist()):
            ids[a:b] = own
        return ids, bounds


@lru_cache(maxsize=1)
def encoder(path: str) -> TextEncoder:
    """One encoder for each Python worker."""
    return TextEncoder(path)
