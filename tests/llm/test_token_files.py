import numpy as np
from tokenizers import Tokenizer

from candela.llm.shared import tokenizer_file
from candela.llm.token_files import read_document, read_token_files, write_token_files
from tests.llm.corpus import documents, odd_rows, prose


def test_files_give_back_every_document(spark, tmp_path):
    content = tokenizer_file("word_bpe_49k.json")
    rows = odd_rows() + [(100 + k, prose(k, 60)) for k in range(80)]
    write_token_files(documents(spark, rows), content, 1, str(tmp_path / "tokens"))
    found = sorted(read_token_files(spark, str(tmp_path / "tokens")).collect(), key=lambda r: r.start)
    reference, start = Tokenizer.from_str(content), 0
    expected = sorted((-1 if i is None else i, *reference.encode(t or "", add_special_tokens=False).ids, 1) for i, t in rows)
    assert sorted((-1 if r.doc_id is None else r.doc_id, *np.frombuffer(r.ids, "<u4").tolist()) for r in found) == expected
    ids = [-1 if r.doc_id is None else r.doc_id for r in found]
    assert ids == sorted(ids)
    for r in found:
        assert (r.start, r.n_tokens) == (start, len(r.ids) // 4)
        start += r.n_tokens
    # Documents read one at a time, repeated and unknown ids among them.
    for doc_id in (1, 12, 14, 7, 100, 179, 5_000):
        one = sorted(ids.tolist() for ids in read_document(spark, str(tmp_path / "tokens"), doc_id))
        assert one == [list(ids) for i, *ids in expected if i == doc_id]


def test_empty_table(spark, tmp_path):
    write_token_files(documents(spark, []), tokenizer_file("word_bpe_49k.json"), 1, str(tmp_path / "tokens"))
    assert read_token_files(spark, str(tmp_path / "tokens")).count() == 0
