"""Encoding distinct words once gives the ids that the tokenizers library gives for whole texts."""

import os

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hourmart.llm.words import BETWEEN, TextEncoder

#: Made up for the test: odd spaces, the encoder's own separator, special tokens' strings, marks and mixed scripts.
TEXTS = [
    "", " ", "  ", "a  b", " a   b c ", f"{BETWEEN} x \x00", f"two words{BETWEEN}and more", "<|endoftext|> a <|startoftext|>b",
    "don't 's 'S it 's", "é ß ſ ŉ x́ y ́", "a\tb \n c　d 　e", "日本 語 123 4 56", "x ​ y", "plain words of letters", "plain words, of letters.",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_same_ids_as_whole_texts(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        definition = file.read()
    whole = Tokenizer.from_str(definition)
    whole.encode_special_tokens = True
    encoder = TextEncoder(definition)
    # Each text alone (most have no odd space), all together, then all again from memory.
    for texts in [*([x] for x in TEXTS), TEXTS, TEXTS[5:9] + TEXTS[11:], TEXTS[::-1], []]:
        ids, lengths = encoder.encode(pa.array(texts, pa.string()))
        expected = [x.ids for x in whole.encode_batch(texts, add_special_tokens=False)]
        assert lengths.tolist() == [len(x) for x in expected]
        assert ids.tolist() == [k for x in expected for k in x]
