import re
from collections import Counter
from zlib import crc32

import pytest

from hoopworth.llm import jobs
from hoopworth.llm.language_id import identify_language, train_language_profiles
from tests.llm.corpus import make_corpus_df, read_columns, write_corpus

SAMPLES = {
    "de": "Über den Wolken muss die Freiheit wohl groß sein, und die Sorgen bleiben darunter.",
    "en": "The weather was fine, and they thought that nothing would happen there in the evening.",
    "ru": "Вечером погода была хорошая, и они думали, что ничего не случится.",
}


def reference_profile(text, size):
    padded_words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    counts = Counter(
        word[i : i + n]
        for word in padded_words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def reference_prediction(text, size):
    doc_profile = reference_profile(text, size)
    distances = []
    for lang, sample in SAMPLES.items():
        lang_profile = reference_profile(sample, size)
        rank_diffs = (
            abs(lang_profile.index(ngram) - rank) if ngram in lang_profile else size
            for rank, ngram in enumerate(doc_profile)
        )
        distances.append((sum(rank_diffs), lang))
    return min(distances)[1], pytest.approx(
        1 - min(distances)[0] / (size * len(doc_profile))
    )


def test_predictions_match_reference_out_of_place_distance(spark):
    training_rows = [(1, text, lang) for lang, text in SAMPLES.items()] + [
        (2, None, "fr"),
        (3, "ignored", None),
    ]
    profiles = train_language_profiles(make_corpus_df(spark, training_rows), size=60)
    assert profiles.languages == ("de", "en", "ru")
    texts = [
        "Die SORGEN und 42 Wolken",
        "then_they went",
        "что они",
        "漢",
        "the " * 100_000 + "und die " * 900_000,
    ]
    texts_without_letters = [None, "", " 12 ²…!"]
    documents_df = make_corpus_df(
        spark, [(None, text) for text in texts + texts_without_letters]
    )
    actual = [
        tuple(prediction)
        for prediction, in documents_df.select(
            identify_language("text", profiles)
        ).collect()
    ]
    assert actual == [reference_prediction(text, 60) for text in texts] + [
        ("und", 0.0)
    ] * len(texts_without_letters)
    assert [lang for lang, _ in actual[:3]] == ["de", "en", "ru"]


def test_held_out_accuracy_meets_threshold(spark, medium_sample_dir):
    true_langs = dict(read_columns(medium_sample_dir, "documents", "doc_id", "lang"))
    rows = jobs.language_id(spark, medium_sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: crc32(b"%d" % doc_id) % 4 == 2 for doc_id in true_langs
    }
    is_correct = [
        row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct) and all(
        0 <= row.score <= 1 for row in rows
    )


def test_training_excludes_held_out_documents(spark, tmp_path):
    def make_row(doc_id):
        lang = "ru" if crc32(b"%d" % doc_id) % 4 == 2 else "en"
        return doc_id, SAMPLES[lang], lang

    data_dir = write_corpus(
        tmp_path, documents=[*map(make_row, range(20)), (None, SAMPLES["de"], "de")]
    )
    assert {row.lang_pred for row in jobs.language_id(spark, data_dir).collect()} == {
        "en"
    }
