import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from playmart.llm import queries
from playmart.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    train,
    viterbi,
)
from tests.llm.corpora import make_df, with_clashing_columns

LABELLED_SCHEMA = "text string, lang string"
ENGLISH = (
    "the weather is fine and the children are playing with their friends in the garden"
)
GERMAN = (
    "das wetter ist schön und die kinder spielen mit ihren freunden hinter dem haus"
)
RUSSIAN = "погода хорошая и дети играют со своими друзьями в саду"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (ENGLISH, "en"),
        (GERMAN, "de"),
        (RUSSIAN, "ru"),
        (GERMAN, None),
        (None, "fr"),
        ("123", "es"),
    ] * 2
    return train(with_clashing_columns(make_df(spark, rows, LABELLED_SCHEMA)))


def test_train_skips_languages_without_alphabetic_text(model):
    assert model.languages == ["de", "en", "ru"]


def test_labels_each_span_of_mixed_language_text(spark, model):
    text = f"😀 {ENGLISH.upper()}. {GERMAN}, погода! {ENGLISH} die {ENGLISH}"
    row = identify_languages(make_df(spark, [(1, text)]), model).first()
    actual = [(text[span.start : span.end], span.lang) for span in row.spans]
    assert actual == [
        (ENGLISH.upper(), "en"),
        (GERMAN, "de"),
        ("погода", "ru"),
        (f"{ENGLISH} die {ENGLISH}", "en"),
    ]
    assert row.lang_pred == "en" and 0.7 < row.score < 0.8


def test_handles_edge_case_texts(spark, model):
    long_text = f"{ENGLISH} " * 1_000 + f"{GERMAN} " * 1_500
    texts = [
        None,
        "",
        "12 + 3!",
        "\u0301",
        "щъэ",
        "γεια σου",
        long_text,
        GERMAN,
        GERMAN,
    ]
    docs_df = with_clashing_columns(make_df(spark, [(None, text) for text in texts]))
    rows = identify_languages(docs_df, model).collect()
    assert [row.lang_pred for row in rows] == ["und"] * 4 + [
        "ru",
        "de",
        "de",
        "de",
        "de",
    ]
    assert [round(row.score, 1) for row in rows] == [0, 0, 0, 0, 1, 0, 0.6, 1, 1]
    filtered_rows = filter_by_language_score(docs_df, model).collect()
    assert [(row.text, row.score) for row in filtered_rows] == [
        (text, "extra") for text in (texts[4], *texts[6:])
    ]


def test_empty_tables(spark, model):
    empty_model = train(make_df(spark, [], LABELLED_SCHEMA))
    assert identify_languages(make_df(spark, [(1, ENGLISH)]), empty_model).select(
        "lang_pred", "score"
    ).first() == ("und", 0)
    assert identify_languages(make_df(spark, []), model).collect() == []


def test_train_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 1"):
        train(
            make_df(spark, [(ENGLISH, "en"), (GERMAN, "de")], LABELLED_SCHEMA),
            max_languages=1,
        )


def test_viterbi_finds_the_best_path():
    lengths = np.array([3, 0, 7, 1, 7, 5])
    scores = np.random.default_rng(0).normal(size=(lengths.sum(), 3))
    offsets = np.cumsum(lengths)[:-1]

    def score_path(emissions, path):
        return emissions[np.arange(len(path)), list(path)].sum() - 0.8 * sum(
            a != b for a, b in pairwise(path)
        )

    for emissions, decoded_path in zip(
        np.split(scores, offsets),
        np.split(viterbi(scores, lengths, 0.8), offsets),
        strict=True,
    ):
        best_score = max(
            score_path(emissions, path)
            for path in product(range(3), repeat=len(emissions))
        )
        assert score_path(emissions, decoded_path) == pytest.approx(best_score)


def test_query_is_accurate_on_held_out_documents(spark, medium_dir):
    labels = dict(
        queries.read_table(spark, medium_dir, "documents")
        .select("doc_id", "lang")
        .collect()
    )
    rows = queries.language_predictions(spark, medium_dir).collect()
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )
