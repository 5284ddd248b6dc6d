"""Texts encoded word by word get the ids that the tokenizer gives whole texts."""

import json
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from anomalab.llm.text_encoder import TextEncoder
from anomalab.llm.token_files import TOKENIZER_FILE, load_tokenizer


@pytest.fixture
def tokenizer():
    return load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def check(tokenizer, texts):
    ids, ends = TextEncoder(tokenizer).encode(texts)
    found = [x.tolist() for x in np.split(ids, ends)[:-1]]
    assert found == [x.ids for x in tokenizer.encode_batch(texts, add_special_tokens=False)]


def random_texts():
    # Made-up texts of all kinds of white space, control characters, marks and special tokens.
    rng = random.Random(4)
    spaces = [" ", "  ", "\n", "\r\n", "\t ", " \n ", "\x1c", "\x1f ", "\x85", "\xa0", " ", " ", " ", "　", "​", "﻿", "\x00"]
    words = ["a", "the", "it's", "'ll", "12", "x1", "!?", "é", "é", "日本語", "😀", "<|endoftext|>", "--", "don't", "١"]
    return ["".join(rng.choice(rng.choice((spaces, words, words))) for _ in range(rng.randrange(40))) for _ in range(3000)]


def test_ids_are_those_of_whole_texts(tokenizer):
    check(tokenizer, random_texts())
    check(tokenizer, ["", "", " ", "a", "a", " a", "a ", "", "  "])
    check(tokenizer, [""])
    check(tokenizer, [f"a{chr(c)}b {chr(c)} {chr(c)}!{chr(c)}" for c in range(0x3100) if not 0xD800 <= c < 0xE000])


def test_other_tokenizers_get_whole_texts(tokenizer):
    texts = random_texts()[:200]
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    check(tokenizer, texts)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.enable_truncation(5)
    check(tokenizer, texts)


def test_bytes_without_a_token(tokenizer):
    parts = json.loads(tokenizer.to_str())
    del parts["model"]["vocab"]["\u0100"]  # stands for the byte 0
    check(Tokenizer.from_str(json.dumps(parts)), ["a\0b c", "\0", "\0 a \0"])


def test_words_are_encoded_once(tokenizer):
    seen = []

    class Watched:
        def __getattr__(self, name):
            return getattr(tokenizer, name)

        def encode_batch_fast(self, texts, **options):
            seen.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    TextEncoder(Watched()).encode(["one two two", "one two three", " two one"])
    assert seen == ["one two", " three", " one"]
