"""Tests that operators passing text to Python tolerate invalid UTF-8."""

from pyspark.sql import functions as F

from pagetide.llm.extraction import extract_main_text
from pagetide.llm.jaccard_join import find_near_duplicate_groups
from pagetide.llm.tokens import tokenize_into_pieces
from tests.support import assert_rows_equal, create_dataframe


def test_invalid_utf8_byte_decodes_to_replacement_character(spark):
    # Both texts are synthetic; the first is intentionally corrupt.
    binary_df = create_dataframe(
        spark,
        [(1, b"one \xff two"), (2, "one � two".encode())],
        "doc_id bigint, text binary",
    )
    docs_df = binary_df.withColumn("text", F.col("text").cast("string"))
    assert tokenize_into_pieces(docs_df, 64).select("token_ids").distinct().count() == 1
    assert_rows_equal(find_near_duplicate_groups(docs_df), [(1, 1, 1), (2, 1, 1)])
    pages_df = docs_df.toDF("page_id", "html").withColumn(
        "url", F.lit("http://example.org/")
    )
    assert_rows_equal(extract_main_text(pages_df).select("text"), [("one � two",)] * 2)
