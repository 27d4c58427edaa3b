"""Convert a byte-level BPE vocabulary to ranks for tiktoken, which encodes several times faster than ``tokenizers``."""

import json
import re
from dataclasses import dataclass
from itertools import pairwise

from tiktoken import Encoding
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# Runs of a single character far beyond this length can overflow the stack in tiktoken's regex engine.
MAX_WORD_LENGTH = 4096
# The pre-tokenization regex built into ``ByteLevel``.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_UNSUPPORTED = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


@dataclass(frozen=True)
class ByteRanks:
    """A tiktoken encoder that matches the source tokenizer on all words that contain no ``added`` tokens."""

    encoding: Encoding
    added: re.Pattern | None

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> "ByteRanks | None":
        """Build ranks from a plain byte-level tokenizer, or return ``None`` if the token ids could differ.

        tiktoken merges the adjacent pair that forms the token with the lowest id. This matches the tokenizer's merge
        rules if they create tokens in id order and encode each token's own text as that single token.
        """
        model = json.loads(tokenizer.to_str())["model"]
        if model["type"] != "BPE" or any(map(model.get, _UNSUPPORTED)):
            return None
        vocab = model["vocab"]
        merged = ["".join(pair) for pair in model["merges"]]
        byte_decoder = _unicode_to_bytes()
        has_all_bytes = set().union(*merged) <= byte_decoder.keys() <= vocab.keys()
        in_order = all(
            vocab[earlier] < vocab[later] for earlier, later in pairwise(merged)
        )
        if not (
            has_all_bytes
            and in_order
            and all(len(tokenizer.model.tokenize(token)) == 1 for token in merged)
        ):
            return None
        ranks = {
            bytes(map(byte_decoder.get, token)): vocab[token]
            for token in [*byte_decoder, *merged]
        }
        added_pattern = "|".join(
            re.escape(token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        encoding = Encoding(
            "byte ranks",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        return cls(encoding, re.compile(added_pattern) if added_pattern else None)

    def encode(self, word: str) -> list[int] | None:
        """Return the word's token ids, or ``None`` if the caller must fall back to the source tokenizer."""
        if len(word) > MAX_WORD_LENGTH or (self.added and self.added.search(word)):
            return None
        return self.encoding.encode_ordinary(word)


def _unicode_to_bytes() -> dict[str, int]:
    """Map each character of the ``ByteLevel`` alphabet to its byte value.

    Printable bytes use their own code points. The rest are assigned consecutive code points starting at U+0100.
    """
    alphabet = sorted(ByteLevel.alphabet())
    return dict(
        zip(alphabet, sorted(range(256), key=lambda byte: chr(byte) not in alphabet))
    )
