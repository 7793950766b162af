"""Columns beyond the corpus's own pass through every operator, whatever their names."""

import pytest
from pyspark.sql import functions as F

from candlelake.llm import decontamination, language_mix, line_dedup, packing, pii, quality, simhash, substring_dedup, token_counts
from tests.llm.test_text_operators import prose

NAMES = ["signals", "Verdict", "removed", "cuts", "cut_id", "leaks", "personal", "n_tokens", "language", "words", "for_lang",
         "print", "component_id", "label", "further", "with.dot", "item_id", "digest", "piece"]


@pytest.fixture(scope="module")
def crowded(make_docs):
    docs = make_docs([(k, prose(k)) for k in range(6)] + [(9, None)]).drop("signals", "kept")
    return docs.withColumns({n: F.concat(F.lit(f"{n} of "), "doc_id") for n in NAMES})


def assert_whole(crowded, result, added=None, rows=7):
    left = [c for c in crowded.columns if c.lower() != added]
    assert result.columns == [*left, *([added] if added else [])]
    found = result.collect()
    assert len(found) == rows
    for row in found:
        assert all(row[n] == f"{n} of {row['doc_id']}" for n in NAMES if n.lower() != added)


def test_operators_keep_columns_with_clashing_names(spark, crowded):
    benchmark = spark.createDataFrame([("q", prose(3, 30))], "item_id string, text string")
    model = language_mix.train(crowded)
    assert_whole(crowded, quality.judge(crowded), "verdict")
    assert_whole(crowded, quality.keep_good(crowded), rows=6)
    assert_whole(crowded, line_dedup.without_repeats(crowded), "removed")
    assert_whole(crowded, line_dedup.keep_new_lines(crowded))
    assert_whole(crowded, substring_dedup.without_passages(crowded))
    assert_whole(crowded, simhash.keep_one(crowded))
    assert_whole(crowded, decontamination.scan(crowded, benchmark), "leaks")
    assert_whole(crowded, decontamination.keep_clean(crowded, benchmark), rows=6)
    assert_whole(crowded, decontamination.cut_passages(crowded, benchmark))
    assert_whole(crowded, pii.with_personal_data(crowded), "personal")
    assert_whole(crowded, pii.without_personal_data(crowded))
    assert_whole(crowded, token_counts.with_token_counts(crowded), "n_tokens")
    assert_whole(crowded, language_mix.identify(crowded, model), "language")
    assert packing.pack_documents(crowded).count() == 7
