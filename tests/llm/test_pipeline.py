import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from playmart.llm.tokenization import load_vocabulary
from tests.llm.corpora import (
    replace_random_words,
    make_df,
    random_words,
    with_clashing_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = "Which of the following rivers flows through the largest number of capital cities in Europe?"


def documents(spark, rows):
    return make_df(
        spark,
        [(doc_id, text, "xx", None, len(text or "")) for doc_id, text in rows],
        DOCUMENTS_SCHEMA,
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    make_df(spark, [(1, QUESTION)], "item_id long, text string").write.parquet(
        str(path / "benchmark.parquet")
    )
    return str(path)


def test_pipeline_applies_all_stages(spark, folder):
    rng = random.Random(0)
    original, clean, unique_prefix, filler = (
        random_words(rng, count) for count in (300, 2_000, 100, 100)
    )
    texts = {
        1: " ".join(original),
        2: "12345 !!!",
        3: " ".join(original),
        4: " ".join(replace_random_words(rng, original, 2)),
        5: " ".join(unique_prefix) + "#" + " ".join(original[:60]),
        6: " ".join([*filler, QUESTION.replace("rivers", "streams")]),
        7: " ".join(clean),
    }
    documents(spark, texts.items()).write.parquet(f"{folder}/documents.parquet")
    token_ids_by_doc = {}
    for segment in corpus_pipeline.run(spark, folder).orderBy("start").collect():
        token_ids_by_doc.setdefault(segment.doc_id, []).extend(
            np.frombuffer(segment.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_str(load_vocabulary().definition)
    decoded_texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert decoded_texts == {1: texts[1], 5: " ".join(unique_prefix) + "#", 7: texts[7]}


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language_id", [3, 3, 4, None]),
        ("jaccard_join", [1, 2, 3, 4]),
        ("suffix_array_dedup", [1, 2, 3, 4]),
        ("decontamination", [1, 2, 3, 3, 4, None]),
        ("packing", [1, 2, 3, 3, 4, None]),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(spark, folder, name, kept):
    stage = dict(corpus_pipeline.STAGES)[name]
    long_text = " ".join(random_words(random.Random(1), 20_000))
    docs_df = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "twice"),
            (3, "twice"),
            (4, long_text),
            (None, "no id"),
        ],
    )
    result_df = stage(spark, with_clashing_columns(docs_df), folder)
    if name == "packing":
        result_df = result_df.filter("start = 0")
    else:
        assert result_df.dtypes == docs_df.dtypes
    assert sorted((row.doc_id for row in result_df.collect()), key=str) == kept
    assert stage(spark, documents(spark, []), folder).collect() == []
