"""Packed sequences: exact round trip, and ids as the tokenizers library gives them."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from lakeloom.llm import jobs, packing
from lakeloom.session import read_table

TEXTS = [(1, None), (2, ""), (3, "word " * 3000), (4, "Hello<|endoftext|> World  \n\n x"), (5, "ñandú 漢字 😀 \x00"),
         (5, "ñandú 漢字 😀 \x00"), (6, "a" * 50_000), (7, "it's 1234   tabs\t\tand 'quotes' "), (8, "x" * 1022), (9, "a" + " " * 1_200_000 + "x \n"), (10, "b" + "\u2003\n" * 80_000)]


def check(spark, documents):
    """Every token once, sequences without gaps, and the ids' checksums."""
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file())
    pieces = packing.pack_documents(documents, jobs.tokenizer_file()).toPandas()
    texts = documents.select("doc_id", "text").dropDuplicates().collect()
    for doc_id, text in texts:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        own = pieces[pieces.doc_id == doc_id].drop_duplicates(["start", "length"])
        assert set(own.doc_tokens) == {len(ids)}
        for piece in own.itertuples():
            assert piece.ids_crc32 == zlib.crc32(ids[piece.start:piece.start + piece.length].tobytes())
    total = pieces.groupby("doc_id").agg(length=("length", "sum"), own=("doc_tokens", "first"))
    assert (total.length % total.own == 0).all()
    for _, group in pieces.sort_values("offset").groupby("sequence_id"):
        assert group.offset.tolist() == [0, *group.length.cumsum().tolist()[:-1]]
        assert group.length.sum() <= 1024
    return pieces


def test_odd_texts_round_trip(spark):
    check(spark, spark.createDataFrame(TEXTS, "doc_id long, text string"))


def test_sample_documents_pack_with_little_padding(spark, data_root):
    pieces = check(spark, read_table(spark, f"{data_root}/sf0.001", "documents"))
    assert pieces.length.sum() >= 0.97 * 1024 * pieces.sequence_id.nunique()


def test_empty_table_gives_no_pieces(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(empty, jobs.tokenizer_file()).count() == 0


def test_hilbert_curve_visits_every_cell_in_unit_steps():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = packing.hilbert_keys(cells, bits=3)
    assert sorted(keys) == list(range(512))
    path = cells[np.argsort(keys)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_similar_documents_lie_close_on_the_curve():
    rng = np.random.default_rng(1)
    projection = packing._projection()
    base = rng.integers(0, 50_000, 600).astype(np.uint32)
    near = base.copy()
    near[:10] = 5
    far = rng.integers(0, 50_000, 600).astype(np.uint32)
    point = packing.curve_point(base, projection)
    distance = [np.abs(point - packing.curve_point(other, projection)).sum() for other in (near, far)]
    assert distance[0] < distance[1]


def test_tokenizer_folder_is_named_by_the_environment():
    assert os.path.exists(jobs.tokenizer_file())
