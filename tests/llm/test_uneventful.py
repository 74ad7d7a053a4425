"""Test operators on corpora with nothing to detect, where entire tasks see no matches or no words."""

import pytest
from pyspark.sql.functions import col

from starsift.llm import (
    backoff,
    decontamination,
    imatch,
    language,
    packing,
    secret_scan,
    simhash,
    substring_dedup,
    suffix_dedup,
)
from starsift.llm.queries import default_tokenizer_file
from tests.compare import assert_rows
from tests.llm.corpora import make_documents_df, random_text

CORPORA = {
    "one null": [(None, None)],
    "one blank": [(1, " ")],
    "unrelated": [(1, random_text(1, 60)), (2, random_text(2, 60)), (3, "x")],
}


@pytest.fixture(params=CORPORA)
def rows(request):
    return CORPORA[request.param]


@pytest.fixture(scope="module")
def model(spark):
    texts = [("aa", random_text(3, 200)), ("bb", "zu xy yz zz " * 50)]
    return language.LanguageModel.train(
        spark.createDataFrame(texts, "lang string, text string")
    )


@pytest.mark.parametrize(
    "operator",
    [substring_dedup.remove_repeated_words, suffix_dedup.remove_repeated_bytes],
)
def test_deduplication_removes_no_spans(spark, rows, operator):
    result_df = operator(make_documents_df(spark, rows)).select("doc_id", "spans")
    assert_rows(result_df, [(doc_id, []) for doc_id, _ in rows])


def test_no_document_is_dropped_or_changed(spark, rows, tmp_path):
    cleaned_df = simhash.drop_near_duplicates(make_documents_df(spark, rows))
    cleaned_df = decontamination.cut_contaminated(
        cleaned_df, make_documents_df(spark, [(1, random_text(4, 20))], "item_id")
    )
    assert_rows(
        secret_scan.redact_secrets(cleaned_df, str(tmp_path)).select("doc_id", "text"),
        rows,
    )


def test_every_document_gets_non_null_result(spark, rows, model):
    documents_df = make_documents_df(spark, rows)
    results = {
        "log10_score": backoff.score_documents(documents_df),
        "lang": language.identify_languages(documents_df, model),
        "fingerprint": imatch.compute_fingerprints(
            documents_df, imatch.build_idf_lexicon(documents_df)
        ),
        "ids": packing.pack_documents(documents_df, default_tokenizer_file()).filter(
            "start = 0"
        ),
    }
    for column, result_df in results.items():
        null_check_df = result_df.select("doc_id", col(column).isNotNull())
        assert_rows(null_check_df, [(doc_id, True) for doc_id, _ in rows])
