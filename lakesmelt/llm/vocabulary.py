"""A byte-level BPE vocabulary and an encoder for individual pre-tokenized pieces of text."""

from __future__ import annotations

import base64
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from pathlib import Path

import tiktoken

from lakesmelt.errors import ConfigError

# GPT-2 pre-tokenizer: contractions, then words, numbers and symbols with an optional leading space, then whitespace.
GPT2_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_FILE_BYTES = 64 * 1024**2
"""Maximum size of a vocabulary file, since its ranks are sent to the tasks."""

_WHOLE_PIECE_PATTERN = "(?s).+"


@dataclass(frozen=True)
class Vocabulary:
    """Token ranks, which are also the token ids, and the pre-tokenizer pattern that splits text into pieces.

    The pattern must cover any text with non-empty matches, and must not look behind the start of a match.
    """

    ranks: Mapping[bytes, int]
    pattern: str = GPT2_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ConfigError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def load(cls, path: str | Path, pattern: str = GPT2_PATTERN) -> Vocabulary:
        """Load a vocabulary from a local file with one Base64-encoded token and its rank per line."""
        if Path(path).stat().st_size > MAX_FILE_BYTES:
            raise ConfigError(f"{path} is too large for a vocabulary")
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def piece_encoder(self) -> Callable[[str], list[int]]:
        """Return a function that encodes one piece to token ids without further pre-tokenization.

        Starting from single bytes, it merges the lowest-ranked adjacent pair (leftmost on ties) until no merge applies.
        """
        encoding = tiktoken.Encoding(
            "pieces",
            pat_str=_WHOLE_PIECE_PATTERN,
            mergeable_ranks=dict(self.ranks),
            special_tokens={},
        )
        return encoding.encode_ordinary
