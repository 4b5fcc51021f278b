"""Encodings and text statistics must not depend on how texts are cut or on the texts beside them."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm.encoding import Encoder
from quarry.llm.factorization import structure
from quarry.llm.words import Words


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("plain", [False, True])
def test_special_tokens_in_texts(name, plain):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = plain
    texts = ["<|endoftext|>", "one<|endoftext|>two", "a <|endoftext|> b", "<|startoftext|>x|y<|endoftext|", "<|ENDOFTEXT|>", "", "end.<|endoftext|>\n"]
    ids, first = Encoder(path, plain).encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == [whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_statistics_do_not_depend_on_the_text_before():
    texts = ["one two", "two three", "three three"]
    together = structure(Words(pa.array(texts)), len(texts))
    alone = np.concatenate([structure(Words(pa.array([t])), 1) for t in texts])
    assert np.allclose(together, alone)
