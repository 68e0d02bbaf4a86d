import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from candela.llm.bpe import Encoder, decode_documents, encode_documents
from candela.llm.shared import tokenizer_file
from tests.llm.corpus import documents, odd_rows

ALPHABETS = ["abcdefgh", "ththeinaner", "aaaa", "aA1'!-_ #", "0123456789", "  \n\t\x1c\x85  ab'sll", "éüßñ中日本🙂 ا", "=-=-=-", "the'tre'dll  "]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_and_trees_give_the_tokenizers_ids(name):
    content = tokenizer_file(name)
    own, reference, rng = Encoder(content, leaf=16), Tokenizer.from_str(content), random.Random(5)
    for k in range(1500):
        text = "".join(rng.choice(ALPHABETS[k % len(ALPHABETS)]) for _ in range(rng.randint(0, 300)))
        if k % 10 == 0:
            text = text[:50] + "<|endoftext|>" + text[50:]
        assert np.frombuffer(own.encode([text])[0], "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_texts_encoded_together_stay_apart(name):
    content = tokenizer_file(name)
    reference = Tokenizer.from_str(content)
    texts = ["one two", "", "a<|endoftext|>b c", "<|endoftext|>", "ends in <|endoftext|", "> starts so", "'s it", " é", "\u0301e", *(f"w{i} x{i}" for i in range(300))]
    expected = [reference.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(x, "<u4").tolist() for x in Encoder(content).encode(texts)] == expected


def test_documents_round_trip(spark):
    content = tokenizer_file("byte_bpe_50k.json")
    docs = documents(spark, odd_rows())
    rows = decode_documents(encode_documents(docs, content), content).collect()
    reference = Tokenizer.from_str(content)
    assert len(rows) == len(odd_rows())
    for r in rows:
        assert r.token_ids == reference.encode(r.text or "", add_special_tokens=False).ids
        assert r.decoded == (r.text or "")
    assert rows[0].asDict().keys() == {*docs.columns, "token_ids", "decoded"}


def test_empty_table(spark):
    content = tokenizer_file("byte_bpe_50k.json")
    assert decode_documents(encode_documents(documents(spark, []), content), content).count() == 0
