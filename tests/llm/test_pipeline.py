"""End-to-end pipeline tests on a corpus with known low-quality documents, duplicates and secrets."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import edge_case_texts, make_prose, split_words, write_corpus


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_texts = {n: make_prose(100 + n) for n in range(60)}
    # The low-quality documents and the credential are synthetic test data.
    dirty_texts = {
        100: make_prose(1).replace(" ", "### "),
        101: "Too short.",
        102: clean_texts[3],
        103: f"Home | News | Sport\n{clean_texts[4]} One more sentence.",
        104: f"{make_prose(2)} Use password = 'made-up-for-tests' today.",
    }
    texts = [
        (n, text, f"source{n % 3}") for n, text in (clean_texts | dirty_texts).items()
    ] + edge_case_texts()
    packed = corpus_pipeline.run(
        spark, write_corpus(tmp_path, texts), f"{tmp_path}/out"
    ).collect()
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.columns == corpus_pipeline.DOCUMENT_COLUMNS for df in stage_dfs)
    cleaned, deduplicated, redacted, mixed = (df.collect() for df in stage_dfs)

    def count_doc_ids(rows):
        return Counter(row.doc_id for row in rows)

    expected_ids = Counter([*clean_texts, 104, -5, -6, -6, None, 2**63 - 1])
    assert count_doc_ids(cleaned) == expected_ids + Counter([102, 103, -6])
    assert count_doc_ids(deduplicated) == count_doc_ids(redacted) == expected_ids
    text_by_id = {row.doc_id: row.text for row in redacted}
    assert (
        text_by_id[104] == f"{make_prose(2)} Use password = '[REDACTED]' today."
        and clean_texts.items() <= text_by_id.items()
    )
    assert set(mixed) <= set(redacted) and all(
        row.n_chars == len(row.text) for row in mixed
    )
    word_count, mixed_word_count = (
        sum(len(split_words(row.text)) for row in rows) for rows in (redacted, mixed)
    )
    assert (
        abs(mixed_word_count - 1.5 * word_count) <= 15_000
        and max(Counter(mixed).values()) == 2
    )
    assert count_doc_ids(row for row in packed if row.piece == 0) == count_doc_ids(
        mixed
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
