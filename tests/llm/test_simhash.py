import itertools

import numpy as np
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeloom.llm import simhash


def plain_fingerprint(text):
    words = (text or b"").lower().split()
    runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.sampled_from(["a", "B", "çé", "dd d", "\n", "\x0b", ""]), max_size=30), st.integers(1, 9))
def test_fingerprints_match_their_definition(parts, piece):
    text = " ".join(parts).encode()
    before, simhash.PIECE_BYTES = simhash.PIECE_BYTES, piece
    try:
        assert simhash.fingerprint(text) == plain_fingerprint(text)
    finally:
        simhash.PIECE_BYTES = before


def plain_components(values):
    group = {value: value for value in values}
    for _ in values:
        for a, b in itertools.combinations(values, 2):
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2:
                group[a] = group[b] = min(group[a], group[b])
    return group


def test_buckets_of_every_size_link_the_same_fingerprints(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(-(1 << 63), 1 << 63, 12)
    values = {0, -1}
    for centre in centres.tolist():
        for _ in range(15):
            value = centre & (1 << 64) - 1
            for bit in rng.integers(0, 64, rng.integers(0, 5)).tolist():
                value ^= 1 << bit
            values.add(value - (1 << 64) if value >> 63 else value)
    values = sorted(values)
    kinds = spark.createDataFrame([(value,) for value in values], "fingerprint long")
    expected = plain_components(values)
    for bucket in (0, 3, 64):
        found = simhash.connected_components(simhash.close_pairs(kinds, bucket))
        groups = {row.node: row.component for row in found.collect()}
        assert {value: groups.get(value, value) for value in values} == expected


def test_copies_nulls_and_other_columns(spark):
    # Texts made up for this test: a long one, its copy, one with other capitals, and odd rows.
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(5, text, "x"), (3, text, "y"), (9, text.upper(), "z"), (7, None, None), (2, "", None), (8, "  \n", None),
            (4, "entirely different words stand here", None), (None, "no id here at all", None), (4, "entirely different words stand here", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = sorted((row.doc_id or -1, row.component_id) for row in simhash.near_duplicates(docs).collect())
    assert found == [(-1, None), (2, 2), (3, 3), (4, 4), (4, 4), (5, 3), (7, 2), (8, 2), (9, 3)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
