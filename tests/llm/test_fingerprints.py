import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import md5

from counterfoil.llm.fingerprints import (
    GEAR_TABLE,
    find_chunk_boundaries,
    containment,
    fingerprint,
)
from counterfoil.llm.ragged import utf8_bytes
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)


def serial_chunk_sizes(data, target):
    sizes, size, rolling_hash = [], 0, 0
    for byte in data:
        size = size + 1
        rolling_hash = (2 * rolling_hash + int(GEAR_TABLE[byte])) % 2**16
        threshold = 2**16 // (2 * target) if size < target else 2**17 // target
        if (size >= 16 and rolling_hash < threshold) or size == 4 * target:
            sizes, size, rolling_hash = [*sizes, size], 0, 0
    return [*sizes, size] if size else sizes


def test_chunk_boundaries_match_serial_gear_hash():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    utf8 = utf8_bytes(pa.array(texts))
    for text, start, ends in zip(
        texts, utf8.offsets, find_chunk_boundaries(utf8, 48).rows()
    ):
        assert np.diff(ends, prepend=start).tolist() == serial_chunk_sizes(
            text.encode(), 48
        )


def test_containment_measures_overlap_regardless_of_position(spark):
    text, other = prose(1, 2000), prose(2, 6000)
    cases = [
        (text, text, 1),
        (text, f"é{text}", 1),
        (text, f"{other[:1001]}{text}{other[1001:]}", 1),
        (f"{other} {text}", text, 0.25),
        (text, other, 0),
        ("", None, 1),
        (None, text, 0),
        (text, "", 0),
    ]
    pairs_df = spark.createDataFrame(
        [case[:2] for case in cases], "part string, whole string"
    )
    actual = pairs_df.select(
        containment(fingerprint("part"), fingerprint("whole"))
    ).collect()
    assert [row[0] for row in actual] == pytest.approx(
        [case[2] for case in cases], abs=0.02
    )


def test_fingerprint_depends_only_on_text(spark):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS + EDGE_CASE_ROWS[::-1]), "fingerprint"
    )
    fingerprints = {
        (text or "", digest)
        for text, digest in docs_df.select("text", md5(fingerprint())).collect()
    }
    assert (
        len(fingerprints)
        == len({digest for _, digest in fingerprints})
        == len({text or "" for _, text in EDGE_CASE_ROWS})
    )
    assert documents(spark, []).select(fingerprint()).collect() == []
