"""Links between the tokens of two tokenizers, compared with a plain version."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer, pre_tokenizers

from marketlab.llm import token_alignment

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, run string, part int"
TEXTS = [None, "", " ", "a", "The cat sat on the mat.", "The cat sat on the mat.", "  two  spaces \n  and\tmore  ", "▁ mark", "it's 12'S 3456",
         "<|endoftext|> <s> </s> <0x41> <unk>", "déjà vu à  l'été  　 x", "日本語 😀 \x00 \x1c y\x85  z", "no" * 3000, "x " * 500,
         "internationalisation unbelievable antidisestablishmentarianism", "Ünïcödé ß é\n\n  é  "]


def plain_groups(text, first, second):
    """Groups of ids by walking over both lists of tokens, or nothing if bytes are lost."""
    full = (" " + (text or "")).encode()
    a, b = (first.encode(full.decode(), add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
    letters = token_alignment._byte_letters()
    a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in a]
    b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()) for i in b]
    if any(b"".join(t for _, t in side) != full for side in (a, b)):
        return []
    groups, one, two, p, q = [], [], [], 0, 0
    while a or b:
        if p <= q:
            i, token = a.pop(0)
            one.append(i)
            p += len(token)
        else:
            i, token = b.pop(0)
            two.append(i)
            q += len(token)
        if p == q:
            groups.append((one, two))
            one, two = [], []
    return groups


@pytest.mark.parametrize("links_in_a_run", [1, 4_000_000])
def test_alignment_equals_a_plain_version(spark, links_in_a_run):
    first, second = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    first.encode_special_tokens = True
    groups = [plain_groups(t, first, second) for t in TEXTS]
    links = [[(a, b) for one, two in g for a in one for b in two] for g in groups]
    counts = Counter(pair for found in links for pair in set(found))
    highest = Counter()
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)
    found = {r.doc_id: r for r in token_alignment.align_tokens(docs, BYTES, PIECES, run_links=links_in_a_run).collect()}
    assert len(found) == len(TEXTS)
    for i, pairs in enumerate(links):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups[i])
        assert tuple(found[i]) == (
            i, sum(len(a) for a, _ in groups[i]), sum(len(b) for _, b in groups[i]), len(groups[i]), len(pairs),
            sum(counts[p] == highest[p[0]] for p in pairs), sum(counts[p] for p in pairs),
            hashlib.sha256(text.encode()).hexdigest() if text else "")


def test_rows_without_text_or_id(spark):
    docs = spark.createDataFrame([(None, "a b", "", 0), (None, "a b", "", 0), (1, None, "", 0)], SCHEMA)
    found = sorted((r.n_links, r.count_sum) for r in token_alignment.align_tokens(docs, BYTES, PIECES).collect())
    assert found == [(0, 0), (2, 4), (2, 4)]
    assert token_alignment.align_tokens(docs.limit(0), BYTES, PIECES).count() == 0
    assert token_alignment.align_tokens(docs.where("doc_id = 1"), BYTES, PIECES).first().n_links == 0


def test_byte_letters_are_those_of_the_library():
    letters = token_alignment._byte_letters()
    assert set(letters) == set(pre_tokenizers.ByteLevel.alphabet()) and sorted(letters.values()) == list(range(256))
