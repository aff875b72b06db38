"""Token ids of whole texts by a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

#: How texts fall into the pieces that are merged one by one, as the vocabulary's own tokenizer splits them.
_PIECES = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


#: The vocabulary's special token, which has its own id also where a text spells it out.
_SPECIAL = {"<|endoftext|>": 50256}


def _rank_file(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=2)
def encoding(path: str | None = None) -> tiktoken.Encoding:
    """Read a rank file once per process; without a path, the 50k byte-level BPE in $TOKENIZER_DIR.
    """
    path = _rank_file(path)
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=_PIECES, mergeable_ranks=ranks, special_tokens=_SPECIAL)


@lru_cache(maxsize=2)
def _plain_tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def token_ids(text: str, path: str | None = None) -> list[int]:
    """The ids that the vocabulary's own tokenizer gives.

    ``tiktoken`` finds the same ones several times faster, but gives up on
    very long runs of white space; the tokenizer beside the rank file reads
    these.
    """
    try:
        return encoding(path).encode(text, allowed_special="all")
    except ValueError:
        own = os.path.splitext(_rank_file(path))[0] + ".json"
        return _plain_tokenizer(own).encode(text, add_special_tokens=False).ids
