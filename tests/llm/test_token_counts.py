"""Token counts against the libraries' own counts of the whole texts."""

import pytest

from barsmith.llm import token_counts
from barsmith.llm.byte_tokens import default_tokenizer

# Made-up texts.
TEXTS = [None, "", " ", "\n \n", "a", "  a  b ", "Don't STOP 12½ !! é é 漢字 \U0001F600", "x<|endoftext|> y <|startoftext|>",
         "<s> </s> ▁a ▁", "İstanbul ΣΑΣ ́x", "tab\tand\r\nline  ends ", "word " * 3000, "nospaceatall" * 400,
         "a b  c\n d's 't " * 200]


def library_count(path, text):
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor
        return len(SentencePieceProcessor(model_file=path).encode(text))
    from tokenizers import Tokenizer
    return len(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_equal_the_library(monkeypatch, name):
    monkeypatch.setattr(token_counts, "BATCH_CHARS", 500)  # so that the long texts are cut
    path = default_tokenizer(name)
    counter = token_counts.TokenCounter(path)
    expected = [library_count(path, t or "") for t in TEXTS]
    assert counter.counts(t or "" for t in TEXTS) == expected
    assert counter.counts(t or "" for t in TEXTS) == expected  # from remembered pieces


def test_counts_in_a_table_with_odd_rows(spark):
    rows = [(None if i == 3 else i, t, -1, "kept") for i, t in enumerate(TEXTS)]
    schema = "doc_id bigint, text string, N_tokens int, `odd name` string"
    path = default_tokenizer(token_counts.FILE_NAME)
    got = token_counts.count_tokens(spark.createDataFrame([*rows, rows[-1]], schema), path)
    assert got.columns == ["doc_id", "odd name", "n_bytes", "n_tokens"]
    expected = [(i, "kept", len((t or "").encode()), library_count(path, t or "")) for i, t, *_ in [*rows, rows[-1]]]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)
    assert token_counts.count_tokens(spark.createDataFrame([], schema), path).count() == 0
