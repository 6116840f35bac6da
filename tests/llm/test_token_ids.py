"""Token ids, counts and packing against the tokenizers library, on odd texts."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tickflow.llm.bpe import read_definition
from tickflow.llm.packing import Limits, Piece, fill_sequences, pack_documents, without_padding
from tickflow.llm.token_counts import count_tokens
from tickflow.llm.token_ids import encode_documents

# Made-up texts with what tokenizers treat specially.
TEXTS = [
    None, "", " ", "\n\n", "a\n\nb", "don't 'tis '' 'S we're I'LL you'll x'r", "\t\tfoo \n bar \n", "ΣΑΣ ß é 漢字 한글",
    "<|endoftext|>", "a <|endoftext|> b<|endoftext|>", "<|endof", "12345 1²³", "'" * 300 + "s", "a" * 5000, " " * 999 + "x",
    "👍🏽 \x00\x01", "the same text", "the same text", "word " * 9000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, i, "other") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, token_ids string")


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_and_decoded_text_equal_the_library(docs, file):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))
    rows = encode_documents(docs, read_definition(file)).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        ids = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_counts_equal_the_library(docs):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for row in count_tokens(docs, read_definition("byte_bpe_50k.json")).collect():
        text = TEXTS[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids))


def test_packing_places_every_id_once(docs):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found, sequences = defaultdict(list), defaultdict(list)
    for row in pack_documents(docs, read_definition("byte_bpe_50k.json"), limits=Limits(max_tokens=256, max_segments=4)).collect():
        found[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    for doc_id, text in enumerate(TEXTS):
        pieces = sorted(found[doc_id], key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(p.token_ids, "<u4") for p in pieces])
        assert ids.tolist() == library.encode(text or "", add_special_tokens=False).ids + [1]
    for pieces in sequences.values():
        pieces.sort(key=lambda p: p.offset)
        assert [p.offset for p in pieces] == list(np.cumsum([0] + [p.length for p in pieces])[:-1])
        total = sum(p.length for p in pieces)
        assert total <= 256 and total & (total - 1) == 0 and len(pieces) <= 4


def test_limits_on_loss_and_segments_hold():
    rng = np.random.default_rng(1)
    pieces = [Piece(i, 0, int(n), int(n * p)) for i, (n, p) in enumerate(zip(rng.integers(1, 90, 200), rng.random(200)))]
    limits = Limits(max_tokens=64, max_segments=3, max_loss_tokens=24)
    full, rest = fill_sequences(list(pieces), limits)
    for sequence in [*full, rest]:
        assert len(sequence) <= 3 and sum(p.end - p.start for p in sequence) <= 64
        assert sum(p.end - max(p.start, min(p.prompt, p.end)) for p in sequence) <= 24
    placed = sum(p.end - p.start for s in [*full, rest] for part in without_padding(s, limits) for p in part)
    assert placed == sum(p.end for p in pieces)


def test_empty_table(docs):
    none = docs.where("false")
    definition = read_definition("byte_bpe_50k.json")
    assert encode_documents(none, definition).isEmpty() and count_tokens(none, definition).isEmpty()
    assert pack_documents(none, definition).isEmpty()
