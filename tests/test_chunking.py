import base64

import pytest
from hypothesis import settings
from blotter.operators.chunking import chunk_tokens, chunk_words
from tests.helpers import table_to_rows

EXPECTED_CHUNK_LENGTHS = {
    0: [0],
    400: [400],
    401: [400, 51],
    750: [400, 400],
    751: [400, 400, 51],
    1101: [400, 400, 400, 51],
}


@pytest.mark.parametrize(
    ("chunk", "length"), [(chunk_tokens, "n_tokens"), (chunk_words, "n_words")]
)
def test_chunking_stops_once_a_window_reaches_end_of_text(spark, chunk, length):
    texts_df = spark.sql(
        f"SELECT n, repeat(' the', n) AS text FROM explode(array{tuple(EXPECTED_CHUNK_LENGTHS)}) AS t(n)"
    )
    actual = sorted(
        table_to_rows(chunk(texts_df, "text").select("n", "chunk_index", length))
    )
    assert actual == [
        (n, index, size)
        for n, sizes in EXPECTED_CHUNK_LENGTHS.items()
        for index, size in enumerate(sizes)
    ]
