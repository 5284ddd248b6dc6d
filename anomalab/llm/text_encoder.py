"""Token ids of many texts, with each word that they share encoded once.

Words follow a long-tailed distribution, so most words of a batch of texts have come before.
"""

from __future__ import annotations

import re
from itertools import pairwise

import numpy as np

from anomalab.llm.words import run_starts

#: White space and the word after it.  The four control characters are white space to Python
#: only, so they belong to words here.
_WORD = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")


def encodes_word_by_word(tokenizer) -> bool:
    """Whether a text's ids are those of its words, each with the white space before it, end to
    end.  Byte-level BPE does that unless the tokenizer changes whole texts or adds to them."""
    from tokenizers.models import BPE
    from tokenizers.pre_tokenizers import ByteLevel

    model, cut = tokenizer.model, tokenizer.pre_tokenizer
    whole = (tokenizer.normalizer, tokenizer.post_processor, tokenizer.truncation, tokenizer.padding)
    return (
        isinstance(model, BPE) and not (model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix)
        and isinstance(cut, ByteLevel) and cut.use_regex and not cut.add_prefix_space
        and all(part is None for part in whole)
        and all(tokenizer.token_to_id(byte) is not None for byte in ByteLevel.alphabet())
        and all(
            re.fullmatch("[!-~]+", token.content) and not (token.lstrip or token.rstrip)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


class TextEncoder:
    """Encodes lists of texts as the tokenizer does, without special tokens around them."""

    def __init__(self, tokenizer):
        self.tokenizer, self.token_bytes = tokenizer, None
        if encodes_word_by_word(tokenizer):
            tokens = tokenizer.get_vocab()
            self.token_bytes = np.zeros(max(tokens.values()) + 1, np.int64)
            # Byte-level tokens are written with one character for each byte.
            self.token_bytes[list(tokens.values())] = [len(token) for token in tokens]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text ends in them."""
        if self.token_bytes is None:
            return self._encode_whole(texts)
        places: dict[str, int] = {}
        order, word_ends, known = [], [], [0]
        for text in texts:
            order += [places.setdefault(word, len(places)) for word in _WORD.findall(text)]
            word_ends.append(len(order))
            known.append(len(places))
        distinct = list(places)
        # What a text has of new words is a text too, as only its first word can lack white space.
        ids, _ = self._encode_whole(["".join(distinct[a:b]) for a, b in pairwise(known)])
        byte_ends = np.cumsum([len(word.encode()) for word in distinct], dtype=np.int64)
        ends = np.searchsorted(np.cumsum(self.token_bytes[ids]), byte_ends) + 1
        starts = np.concatenate([[0], ends[:-1]])[: len(ends)]
        at = np.array(order, np.int64)
        lengths = (ends - starts)[at]
        totals = np.concatenate([[0], np.cumsum(lengths)])
        return ids[np.repeat(starts[at], lengths) + run_starts(lengths)], totals[word_ends]

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.concatenate(ids), np.cumsum([len(x) for x in ids])
