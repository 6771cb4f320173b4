"""Token ids of byte-level tokenizers, for whole texts."""

from __future__ import annotations

import json
import re

#: How byte-level tokenizers cut a text before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_values() -> dict[str, int]:
    """The characters that byte-level vocabularies write for the 256 bytes.

    Visible bytes are written as themselves, the others as the characters from 256 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = (b for b in range(256) if b not in visible)
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}


def ranked_encoding(config: dict):
    """A byte-level tokenizer as a tiktoken encoding, several times as fast; None where there is none.

    tiktoken merges by token id, so ids must rise in the order of the merges,
    and it knows neither normalisation nor other ways to cut a text.
    """
    import tiktoken

    split = config.get("pre_tokenizer") or {}
    if (split.get("type") != "ByteLevel" or not split.get("use_regex", True) or split.get("add_prefix_space")
            or config.get("normalizer")):
        return None
    vocabulary, merges = config["model"]["vocab"], config["model"]["merges"]
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in merges]
    written = byte_values()
    special = {t["content"] for t in config.get("added_tokens") or []}
    if merged != sorted(merged) or max(vocabulary[c] for c in written) > merged[0]:
        return None
    ranks = {bytes(written[c] for c in token): rank for token, rank in vocabulary.items() if token not in special}
    return tiktoken.Encoding("ranked", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})


class ByteLevelTokens:
    """Encodes whole texts with a tokenizer given as JSON.

    ``special_as_text`` reads the names of special tokens as ordinary text.
    Nothing is remembered between texts, so memory stays that of one text.
    """

    #: Runs of white space this long overflow the fast encoder's stack.
    LONG_SPACE = r"\s{1000}"

    def __init__(self, tokenizer_json: str, special_as_text: bool = False):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = special_as_text
        self.config = json.loads(tokenizer_json)
        self.ranked = ranked_encoding(self.config)
        special = [] if special_as_text else [re.escape(t["content"]) for t in self.config.get("added_tokens") or []]
        self.slow = re.compile("|".join([self.LONG_SPACE, *special]))

    def encode(self, text: str) -> list[int]:
        if self.ranked is None or self.slow.search(text):
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        return self.ranked.encode_ordinary(text)

    def token_bytes(self) -> list[bytes]:
        """The bytes that every id stands for."""
        written, special = byte_values(), {t["id"]: t["content"] for t in self.config.get("added_tokens") or []}
        found = [b""] * self.tokenizer.get_vocab_size()
        for token, n in self.tokenizer.get_vocab().items():
            found[n] = special[n].encode() if n in special else bytes(written[c] for c in token)
        return found
