"""Words that a weak hash confuses, and groups of texts with few words."""

import os

import numpy as np
import pytest
import sentencepiece

from marketlab.llm import near_duplicates, piece_codec, token_counts
from marketlab.llm.words import Words, hash_spans

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def alike(doublings=10):
    """Two made-up words of 1,024 letters that any polynomial hash modulo 2**64 confuses."""
    word, swap = "a", str.maketrans("ab", "ba")
    for _ in range(doublings):
        word += word.translate(swap)
    return word, word.translate(swap)


def test_confusable_words_are_told_apart(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    texts = [*alike(), " ".join(alike())]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    counts = {r.doc_id: r.n_tokens for r in token_counts.token_counts(docs, PIECES).collect()}
    ids = {r.doc_id: r.ids for r in piece_codec.encode_documents(docs, PIECES).collect()}
    for i, text in enumerate(texts):
        assert counts[i] == len(library.encode(text))
        assert np.frombuffer(ids[i], "<u4").tolist() == library.encode(text, add_bos=True, add_eos=True)
    assert all(r.kept for r in near_duplicates.near_duplicates(docs).collect())


def test_equal_spans_alone_have_equal_hashes():
    text = b"".join(b"%d " % (7 ** (k % 50)) for k in range(3000)) + b"x" * 100_000 + b" " + b"x" * 100_001
    words = Words([text])
    seen = {}
    for start, end, value in zip(words.starts, words.ends, words.hashes().tolist(), strict=True):
        assert seen.setdefault(text[start:end], value) == value
    assert len(set(seen.values())) == len(seen) == 52
    assert len(hash_spans(words.data, words.starts[:0], words.ends[:0])) == 0


@pytest.mark.parametrize("text", ["one", "hello world", "one two three", "one two three four", "", None])
def test_few_words_in_all_still_give_rows(spark, text):
    docs = spark.createDataFrame([(5, text), (6, text)], "doc_id long, text string").coalesce(1)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == ({5: (1, 5, True), 6: (1, 5, False)} if text else {5: (0, 5, True), 6: (0, 6, True)})
