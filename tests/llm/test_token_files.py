import os
import random
import unicodedata
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedloom.llm import token_files
from feedloom.llm.huffman import Code, code_lengths
from feedloom.llm.token_files import EVERY, read_token_file, text_encoder, write_token_file
from feedloom.session import work_path

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizers")


@pytest.mark.parametrize("counts", [[5], [1, 1], [0, 3, 0, 9], [2**i for i in range(40)], list(range(3000))])
def test_codes_are_complete_limited_and_decode(counts):
    counts = np.array(counts)
    lengths = code_lengths(counts)
    used = counts > 0
    assert (lengths[~used] == 0).all() and lengths.max() <= 20
    assert (0.5 ** lengths[used]).sum() == (1 if used.sum() > 1 else 0.5)
    ids = np.random.default_rng(1).choice(np.flatnonzero(counts), 1000)
    data, offsets = Code(lengths).encode(ids, EVERY)
    sizes = np.array([EVERY] * 3 + [1000 - 3 * EVERY])
    assert (Code(lengths).decode(data, offsets, sizes) == ids).all()


def test_too_many_ids_for_the_longest_code():
    with pytest.raises(ValueError):
        code_lengths(np.ones(5), max_bits=2)


@needs_tokenizer
def test_word_by_word_encoding_equals_whole_texts():
    tokenizer, encode, rng = Tokenizer.from_file(TOKENIZER), text_encoder(Path(TOKENIZER).read_text(), True), random.Random(3)
    letters = list("aB1.,'|s_é́ßİΣ\n\t !中\x1c ")
    for text in ["it's a..b ...,, é. | a|b 12.5, x's", "a <|EndOfText|> b", "<|ENDOFTEXT|>, c", "x<|endoftext|>y. D", *("".join(rng.choices(letters, k=25)) for _ in range(3000))]:
        assert np.frombuffer(encode(text.encode()), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, ascii(text)


@needs_tokenizer
def test_words_of_latin_letters_need_only_the_model(monkeypatch):
    tokenizer, encode, rng = Tokenizer.from_file(TOKENIZER), text_encoder(Path(TOKENIZER).read_text(), True), random.Random(5)
    letters = [c for c in map(chr, range(0x250)) if c.isalpha()]
    texts = ["".join(rng.choices(letters, k=rng.randint(1, 9))) for _ in range(3000)]
    assert [np.frombuffer(encode(t.encode()), "<u4").tolist() for t in texts] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    monkeypatch.setattr(token_files, "_ids", None)
    assert np.frombuffer(encode("größenwahnsinnig pêcheurs of".encode()), "<u4").tolist() == tokenizer.encode("größenwahnsinnig pêcheurs of", add_special_tokens=False).ids


@needs_tokenizer
def test_texts_encoded_together_share_their_words(monkeypatch):
    tokenizer, encode, learned = Tokenizer.from_file(TOKENIZER), text_encoder(Path(TOKENIZER).read_text(), True), []
    learn = encode._learn
    monkeypatch.setattr(encode, "_learn", lambda new: learned.extend(new) or learn(new))
    texts = ["of größe, it's!! it's", "", "Of <|EndOfText|>", " größe&& well-known of.\n", "größe"]
    found = encode.many([text.encode() for text in texts]).to_pylist()
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert sorted(learned) == sorted(word.encode() for word in ["of", "größe", ",", "it's", "!!", "&&", "well", "-known", "."])


@needs_tokenizer
def test_stops_after_every_assigned_character():
    tokenizer, encode = Tokenizer.from_file(TOKENIZER), text_encoder(Path(TOKENIZER).read_text(), True)
    assigned = [c for c in map(chr, range(0x110000)) if unicodedata.category(c) not in ("Cn", "Cs", "Co")]
    wrong = [ascii(c) for c in assigned if np.frombuffer(encode((text := f"b{c}. x{c}, y").encode()), "<u4").tolist() != tokenizer.encode(text, add_special_tokens=False).ids]
    assert wrong == []


@needs_tokenizer
@pytest.mark.parametrize("by_word", [True, False])
def test_file_gives_back_all_ids_in_order(spark, corpus, odd, prose, by_word):
    docs = odd.unionByName(corpus([prose(i) for i in range(30)]))
    folder = work_path(spark, "tokens")
    write_token_file(docs, folder, TOKENIZER, 2, by_word)
    rows = sorted(read_token_file(spark, folder).collect(), key=lambda r: r["start"])
    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected = sorted((r["doc_id"], tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [2]) for r in docs.collect())
    assert [r["doc_id"] for r in rows] == [doc_id for doc_id, _ in expected]
    found = [(r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in rows]
    assert sorted(found) == expected
    assert [r["start"] for r in rows] == np.cumsum([0, *(len(ids) for _, ids in found[:-1])]).tolist()


@needs_tokenizer
def test_no_documents(spark, odd):
    folder = work_path(spark, "tokens")
    write_token_file(odd.limit(0), folder, TOKENIZER, 2, True)
    assert read_token_file(spark, folder).count() == 0
