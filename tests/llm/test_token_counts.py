import numpy as np
import pytest
from pyspark.sql import functions as F

from careroll.llm.token_counts import count_tokens
from tests.support import assert_rows

END = 0x0100


def counts(spark, input_dir, **options):
    counts_df = count_tokens(spark, str(input_dir), END, **options)
    return counts_df.withColumn("file", F.substring_index("file", "/", -1))


def chunk_tokens_sequentially(file_name, tokens):
    doc_index = start = 0
    for position, token in enumerate(tokens):
        if token == END:
            yield file_name, doc_index, start, position - start, True
            doc_index, start = doc_index + 1, position + 1
    if start < len(tokens):
        yield file_name, doc_index, start, len(tokens) - start, False


@pytest.mark.parametrize(
    ("token_type", "block_tokens"), [("<u2", 1), ("<u2", 7), (">u4", 10**6)]
)
def test_counts_are_independent_of_block_size(
    spark, tmp_path, token_type, block_tokens
):
    files = {
        "mixed.bin": np.random.default_rng(0).choice([END, 5, 6, 7], 300).tolist(),
        "one long document.bin": [9] * 200 + [END],
        "50%25 separators.bin": [END] * 14,
        "no separator.bin": [3] * 21,
        "open end.bin": [1, 2, END, 1, 2, END, 4],
        "straddling bytes.bin": [0x0001, 0x0001, END],
        "empty.bin": [],
    }
    for name, tokens in files.items():
        np.array(tokens, token_type).tofile(tmp_path / name)
    expected = [
        row
        for name, tokens in files.items()
        for row in chunk_tokens_sequentially(name, tokens)
    ]
    assert_rows(
        counts(spark, tmp_path, token_type=token_type, block_tokens=block_tokens),
        expected,
    )


def test_file_truncated_mid_token_yields_unterminated_document(spark, tmp_path):
    # Deliberately truncate each file partway through its last token.
    (tmp_path / "a").write_bytes(np.array([1, END, 2], "<u2").tobytes()[:-1])
    (tmp_path / "b").write_bytes(np.array([1, END], "<u2").tobytes()[:-1])
    expected = [("a", 0, 0, 1, True), ("a", 1, 2, 0, False), ("b", 0, 0, 1, False)]
    assert_rows(counts(spark, tmp_path, block_tokens=2), expected)


def test_empty_directory(spark, tmp_path):
    assert counts(spark, tmp_path).count() == 0


def test_rejects_separator_out_of_range_for_token_type(spark, tmp_path):
    with pytest.raises(ValueError, match="cannot occur"):
        counts(spark, tmp_path, token_type="u1")
