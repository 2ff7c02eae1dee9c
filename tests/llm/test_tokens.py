import os

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dropload.llm.pieces import corpus_vocabulary, decode_ids, encode_texts
from dropload.llm.token_counts import count_tokens
from tests.llm.texts import ODD, documents, prose

TEXTS = ODD + ["a <|endoftext|> b<|endoftext|>", "tabs\t\tand  spaces \n\n end  ", "don't they'll 12³ ½ Ⅷ 漢字 👩‍👩‍👧", "\x1c\x85 x\u3000y",
               "https://a.example/x?y=1", "<s> </s> <unk> <0x41>", "  two before"] + [prose(i, 50) for i in range(20)] + ["same text"] * 5


@pytest.fixture()
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.mark.parametrize("common", [200_000, 3])
def test_counts_equal_the_tokenizer(spark, folder, common):
    file = os.path.join(folder, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in count_tokens(documents(spark, TEXTS), file, common=common).collect()}
    assert got == {i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(TEXTS)}
    assert count_tokens(documents(spark, []), file).count() == 0


def test_pieces_equal_the_library_and_decode_exactly(spark, folder):
    library = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    encoded = encode_texts(documents(spark, TEXTS), corpus_vocabulary())
    rows = {r["doc_id"]: r for r in decode_ids(encoded, corpus_vocabulary()).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        assert rows[i]["piece_ids"] == library.encode(text or ""), text
        assert rows[i]["exact"] and rows[i]["text"] == (text or "")
    assert encode_texts(documents(spark, []), corpus_vocabulary()).count() == 0
