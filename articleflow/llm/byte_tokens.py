"""Token ids of a byte-level BPE file of the tokenizers library."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteLevelEncoder:
    """Encodes with ``tiktoken``, which gives the same ids several times faster.

    It refuses texts with white space of about a million characters on end; those go
    to the tokenizers library itself.
    """

    def __init__(self, config: str) -> None:
        """Ids of such a file are merge ranks, and its added tokens match inside texts.

        Printable bytes stand for themselves in the file, and the others for the
        characters from 256 on, in order.
        """
        import tiktoken

        spec = json.loads(config)
        same = [*range(33, 127), *range(161, 173), *range(174, 256)]
        other = [b for b in range(256) if b not in same]
        byte = {chr(b): b for b in same} | {chr(256 + i): b for i, b in enumerate(other)}
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(byte[c] for c in piece): i for piece, i in spec["model"]["vocab"].items() if piece not in added}
        self._config, self._slow = config, None
        self._fast = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)

    def ids(self, text: str | None) -> np.ndarray:
        """Ids of ``text`` without an end mark; null counts as empty."""
        try:
            return self._fast.encode_to_numpy(text or "", allowed_special="all").astype(np.uint32)
        except ValueError:
            if self._slow is None:
                from tokenizers import Tokenizer

                self._slow = Tokenizer.from_str(self._config)
            return np.array(self._slow.encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(2)
def byte_level_encoder(config: str) -> ByteLevelEncoder:
    """The encoder of a tokenizer's JSON text, made once in each process."""
    return ByteLevelEncoder(config)
