"""The text operators and the pipeline's stages on odd tables made up for the tests: empty ones,
nulls in any column, repeated rows, very long texts, and columns named like the operators' own."""

import os

import pytest

import corpus_pipeline
from fraudlane.llm import (decontamination, disclosure, divergence, dom_boosting, line_windows, repeat_intervals,
                           shingle_join, weak_labels)

from .test_operators import passage

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, start int, hash_a long, _id int, words string"
ITEMS = "item_id string, text string"


@pytest.fixture(scope="module")
def odd(spark):
    long = passage(50, 40_000)
    texts = [(1, long), (1, long), (2, None), (3, ""), (None, passage(51, 60)), (None, None), (4, passage(52, 80)), (5, passage(53, 80))]
    rows = [(i, t, None if k % 2 else "en", None, None, k, None, None, None) for k, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def one_row_each(items):
    """Operators that return a row for every row."""
    return {"rules": divergence.divergence_rules, "classifier": weak_labels.quality_scores,
            "lines": line_windows.remove_repeated_lines, "personal data": disclosure.find_spans,
            "benchmark": lambda d: decontamination.contamination(d, items)}


@pytest.mark.parametrize("name", ["rules", "classifier", "lines", "personal data", "benchmark"])
def test_every_row_gets_a_result(spark, odd, name):
    operator = one_row_each(spark.createDataFrame([("a", passage(52, 12)), (None, "x"), ("b", None)], ITEMS))[name]
    assert sorted(str(r["doc_id"]) for r in operator(odd).collect()) == sorted(str(r["doc_id"]) for r in odd.collect())
    assert operator(odd.limit(0)).count() == 0


@pytest.mark.parametrize("operator", [shingle_join.shingle_components, repeat_intervals.without_repeats])
def test_known_documents_get_a_result(odd, operator):
    assert {1, 2, 3, 4, 5} <= {r["doc_id"] for r in operator(odd).collect()}
    assert operator(odd.limit(0)).count() == 0


def test_empty_table_of_pages(spark):
    assert dom_boosting.main_texts(spark.createDataFrame([], "page_id long, url string, html string, text string")).count() == 0


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_pipeline_stage(spark, odd, tmp_path, name, stage):
    if stage is corpus_pipeline.encode_pieces and "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no vocabulary")
    spark.createDataFrame([("a", passage(52, 12))], ITEMS).write.parquet(str(tmp_path / "benchmark.parquet"))
    out = stage(spark, odd, str(tmp_path))
    ids = {r["doc_id"] for r in out.collect()}
    assert ids <= {None, 1, 2, 3, 4, 5} and stage(spark, odd.limit(0), str(tmp_path)).count() == 0
    if stage is corpus_pipeline.encode_pieces:
        assert out.count() == odd.count()
    else:
        assert out.columns == odd.columns
    if stage is not corpus_pipeline.keep_good_quality:
        assert {1, 5} <= ids and (4 in ids) == (stage is not corpus_pipeline.drop_contaminated)
