"""Tests for toxicity scoring. All abusive sentences are synthetic test data."""

from math import log
from zlib import crc32

import pytest

from hoopworth.llm import jobs
from hoopworth.llm.clause_grammar import Token
from hoopworth.llm.labels import assign_fold
from hoopworth.llm.toxicity import (
    ToxicityModel,
    find_abusive_clauses,
    toxicity_score,
    train_toxicity_model,
)
from tests.llm.corpus import make_corpus_df, generate_text, read_columns, write_corpus

CASES = [
    ("You are such an IDIOT", ["INSULT TARGET"], True),
    ("I will kill you!", ["THREAT TARGET"], True),
    ("Kill yourself, moron.", ["INSULT THREAT TARGET"], True),
    ("What a stupid mistake.", ["INSULT"], False),
    ("You can put those old boxes in the trash.", ["INSULT"], False),
    ("I will kill the process.", ["THREAT"], False),
    ("Die Sonne scheint. Beat the eggs. " * 9, [], False),
    ("These shoes hurt you.", [], False),
    ("You aren’t an idiot.", ["INSULT TARGET NEGATION"], False),
    ("I will never hurt you.", ["THREAT TARGET NEGATION"], False),
    ("You are not clever you idiot.", ["INSULT TARGET"], True),
    ("You are not a fool, you are scum.", ["INSULT TARGET"], True),
    (
        "You are not dumb but you are a coward",
        ["INSULT TARGET NEGATION", "INSULT TARGET"],
        True,
    ),
    ("The caller said you are a loser.", ["INSULT TARGET REPORTED"], False),
    ('The note read "Pay up. We will hurt you."', ["THREAT TARGET REPORTED"], False),
    ('A stray " mark\nyou moron', ["INSULT TARGET"], True),
    ("The caller said hello. You moron.", ["INSULT TARGET"], True),
    ("An oxymoron for you", [], False),
    ("lorem ipsum " * 200_000 + "you moron", ["INSULT TARGET"], True),
    ("", [], False),
    (None, [], False),
]


def score_documents(documents_df, model):
    clauses_df = documents_df.select(
        "doc_id", find_abusive_clauses("text", model).alias("clauses")
    )
    return clauses_df.withColumn("score", toxicity_score("clauses", model)).collect()


def test_scores_depend_on_clause_context(spark):
    model = ToxicityModel()
    for doc_id, clauses, score in score_documents(
        make_corpus_df(spark, enumerate(text for text, _, _ in CASES)), model
    ):
        assert ([" ".join(clause.cues) for clause in clauses], score >= 0.3) == CASES[
            doc_id
        ][1:]
        for clause in clauses:
            assert clause.weight == pytest.approx(
                sum(map(model.weights.get, clause.cues)) + log(len(clause.stems))
            )
        assert 0 < score < 1


def test_training_learns_new_insults_and_weights(spark):
    labeled_suffixes = [
        ("", 0),
        (" a zorblat", 1),
        (" you idiot", 1),
        (" you are no idiot", 0),
    ]
    documents = [
        (doc_id, generate_text(doc_id, 20) + "." + labeled_suffixes[doc_id % 4][0])
        for doc_id in range(100)
    ]
    labels_df = make_corpus_df(
        spark,
        [(doc_id, None, labeled_suffixes[doc_id % 4][1]) for doc_id in range(100)],
        "labels",
    )
    model = train_toxicity_model(make_corpus_df(spark, documents), labels_df)
    learned_stems = {*model.stems, *model.weak_stems} - {"idiot$"}
    assert learned_stems and all("zorblat".startswith(stem) for stem in learned_stems)
    rows = score_documents(
        make_corpus_df(
            spark,
            [(1, "Zorblats!"), (2, "She is not a zorblat."), (3, generate_text(1, 20))],
        ),
        model,
    )
    assert [row.score >= 0.3 for row in rows] == [True, False, False]


def assert_min_recall_per_label(predictions, data_dir):
    true_labels = read_columns(data_dir, "labels", "doc_id", "toxic")
    for label in (0, 1):
        is_correct = [
            predictions[doc_id] == label
            for doc_id, true_label in true_labels
            if true_label == label and crc32(b"%d" % doc_id) % 4 == 2
        ]
        assert sum(is_correct) >= 0.9 * len(is_correct) > 0


def test_held_out_recall_meets_threshold_without_label_leakage(
    spark, medium_sample_dir, tmp_path
):
    rows = jobs.toxicity(spark, medium_sample_dir).collect()
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows)
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    assert_min_recall_per_label(
        {row.doc_id: row.predicted for row in rows}, medium_sample_dir
    )

    true_labels = read_columns(medium_sample_dir, "labels", "doc_id", "toxic")
    flipped_labels = [
        (doc_id, None, 1 - label if crc32(b"%d" % doc_id) % 4 == 2 else label)
        for doc_id, label in true_labels
    ]
    documents = read_columns(medium_sample_dir, "documents", "doc_id", "text")
    rerun_df = jobs.toxicity(
        spark, write_corpus(tmp_path, documents=documents, labels=flipped_labels)
    )
    assert sorted(rerun_df.collect()) == sorted(rows)


def test_training_learns_insults_from_labels_alone(spark, large_sample_dir):
    documents_df, labels_df = (
        jobs.read_table(spark, large_sample_dir, name)
        for name in ("documents", "labels")
    )
    prior = ToxicityModel(
        {
            word: token
            for word, token in ToxicityModel().vocabulary.items()
            if token != Token.INSULT
        }
    )
    model = train_toxicity_model(
        documents_df, labels_df.filter(assign_fold(4) != 2), prior=prior
    )
    rows = score_documents(documents_df.filter(assign_fold(4) == 2), model)
    assert_min_recall_per_label(
        {row.doc_id: row.score >= 0.3 for row in rows}, large_sample_dir
    )
