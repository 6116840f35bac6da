"""Token id files: packing is a round trip, and files hold what the tokenizers library gives, in document order."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tickflow.llm.bpe import read_definition
from tickflow.llm.id_files import BLOCK, pack_ids, read_token_ids, stored_token_ids, token_ids_between, unpack_ids, write_token_ids

# Made-up texts; ids are out of order, and one comes twice.
ROWS = [(7, "the third"), (-2, None), (3, ""), (3, "a copy of an id"), (900, "word " * 70_000), (11, "ß 漢字 <|endoftext|>"), (8, "x" * 40)]


@pytest.mark.parametrize("count", [0, 1, BLOCK - 1, BLOCK, 5 * BLOCK + 3])
@pytest.mark.parametrize("limit", [1, 2, 50_000, 2**32])
def test_packing_is_a_round_trip(count, limit):
    rng = np.random.default_rng(count)
    ids = rng.integers(0, limit, count, dtype=np.uint64).astype(np.uint32)
    ids[:: BLOCK // 3] = 2**32 - 1  # exceptions, first and last places included
    assert unpack_ids(pack_ids(ids)).tolist() == ids.tolist()
    assert unpack_ids(pack_ids(ids), 5, BLOCK + 9).tolist() == ids[5 : BLOCK + 9].tolist()


def test_few_large_ids_do_not_widen_a_block():
    ids = np.arange(BLOCK, dtype=np.uint32) % 16
    small = len(pack_ids(ids))
    ids[::100] = 2**31
    assert len(pack_ids(ids)) == small + 8 * len(ids[::100])


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("ids") / "files")
    docs = spark.createDataFrame([(i, t, 1, "other") for i, t in ROWS], "doc_id long, text string, shard int, packed string")
    write_token_ids(docs.repartition(4), path, read_definition("byte_bpe_50k.json"))
    return path


def expected():
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    start = 0
    for doc_id, text in sorted(ROWS, key=lambda row: (row[0], row[1] or "")):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        yield doc_id, start, ids
        start += len(ids)


def test_files_hold_the_library_ids_in_document_order(spark, written):
    rows = sorted(read_token_ids(spark, written).collect(), key=lambda row: row.start)
    found = [(r.doc_id, r.start, np.frombuffer(r.token_ids, "<u4").tolist()) for r in rows]
    assert found == list(expected())
    assert all(r.n_tokens == len(r.token_ids) // 4 for r in rows)


def test_any_stretch_of_the_sequence(spark, written):
    everything = [i for _, _, ids in expected() for i in ids]
    for begin, end in ((0, 3), (10, len(everything)), (len(everything) - 2, len(everything) + 5), (4, 4)):
        pieces = sorted(token_ids_between(spark, written, begin, end).collect(), key=lambda row: row.start)
        assert [i for p in pieces for i in np.frombuffer(p.token_ids, "<u4").tolist()] == everything[begin:end]


def test_job_reports_checksums_and_takes_an_empty_table(spark, tmp_path):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/full/documents.parquet")
    docs.where("false").write.parquet(f"{tmp_path}/empty/documents.parquet")
    rows = {(r.doc_id, r.start, r.n_tokens, r.ids_crc32) for r in stored_token_ids(spark, f"{tmp_path}/full").collect()}
    assert rows == {(d, s, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for d, s, ids in expected()}
    assert stored_token_ids(spark, f"{tmp_path}/empty").collect() == []
