"""BPE encoding and token files against the tokenizers library."""

import hashlib
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from railpulse.llm.token_planes import LibraryEncoder, read_token_files, write_token_files
from railpulse.llm.word_bpe import WordBpe, encode_documents, encoding_digests, tokenizer_definition

CHARACTERS = "abcdeABC 'sStTreVE 0129.,!?-\t\n\x1c\x1f\x85　éÉİıßΣσς́漢字😀👍🏽½²‍​﻿\x00"
TEXTS = ["", None, "The cat's  whiskers,\nDON'T!", "a<|endoftext|>b <|startoftext|>", "x" * 3000, "ab" * 500 + " end",
         "Ünïcode ΣΑΣ\x1cparts", " \t\n", "word " * 4000]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(tokenizer_definition())


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, text, "extra") for i, text in enumerate(TEXTS)] + [(3, "repeated id", "extra")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)


def ids_of(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_own_merges_equal_the_library(library):
    bpe, draw = WordBpe(tokenizer_definition()), random.Random(1)
    texts = ["".join(draw.choice(CHARACTERS) for _ in range(draw.randint(0, 14))) for _ in range(4000)]
    for text in texts + [text or "" for text in TEXTS]:
        ids = ids_of(library, text)
        assert bpe.encode(text).tolist() == ids
        assert bpe.decode(bpe.encode(text)) == library.decode(ids, skip_special_tokens=False)


def test_documents_encode_and_decode(docs, library):
    found = {(row["doc_id"], row["decoded"]): row["ids"] for row in encode_documents(docs).collect()}
    digests = {row["ids_sha256"] for row in encoding_digests(docs).collect()}
    for row in docs.collect():
        ids = ids_of(library, row["text"])
        assert found[row["doc_id"], library.decode(ids, skip_special_tokens=False)] == ids
        assert hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest() in digests


@pytest.mark.parametrize("chunk_ids, block_ids", [(1 << 20, 1 << 16), (50, 7)])
def test_token_files_round_trip(docs, library, workdir, chunk_ids, block_ids):
    write_token_files(docs, f"{workdir}/files", chunk_ids=chunk_ids, block_ids=block_ids)
    start = 0
    found = read_token_files(docs.sparkSession, f"{workdir}/files").orderBy("start").collect()
    rows = sorted(docs.collect(), key=lambda row: (row["doc_id"], row["text"] or ""))
    assert len(found) == len(rows)
    for row, got in zip(rows, found):
        ids = np.array(ids_of(library, row["text"]) + [1], "<u4")
        assert tuple(got) == (row["doc_id"], start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_words_share_the_work_on_their_pieces(library):
    """Words that differ in marks or case alone are merged once; their ids stay those of the whole text."""
    encoder, text = LibraryEncoder(tokenizer_definition()), "Harbour harbour, (harbour) HARBOUR's Ünïcode! ünïcode 12 İı a<|endoftext|>b 漢字."
    merged, merge = [], encoder.pieces.of_word
    encoder.pieces.of_word = lambda piece: merged.append(piece) or merge(piece)
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids_of(library, text)
    assert merged.count("harbour") == merged.count("ünïcode") == 1


def test_no_documents(docs, workdir):
    write_token_files(docs.limit(0), f"{workdir}/none")
    assert read_token_files(docs.sparkSession, f"{workdir}/none").isEmpty()
    assert encode_documents(docs.limit(0)).isEmpty()
