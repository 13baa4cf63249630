"""Classify text quality using gradient-boosted trees over document-level statistics."""

import sys
from collections import Counter
from collections.abc import Iterator
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from hoopworth.llm.boosting import BoostedTrees, BoostingSettings, fit_boosted_trees
from hoopworth.llm.documents import decode_utf8, to_utf8_bytes
from hoopworth.llm.labels import sample_labelled_documents

_SYMBOL, _LETTER, _CAPITAL, _DIGIT, _SPACE, _STOP, _PAUSE, _EXCLAMATION = range(8)


class TextStatistics(NamedTuple):
    """Input features for the quality model. None depends on a specific language's vocabulary."""

    log_characters: float
    log_words: float
    log_word_length: float
    log_line_words: float
    letter_share: float
    capital_share: float
    digit_share: float
    space_share: float
    stop_share: float
    pause_share: float
    exclamation_share: float
    symbol_share: float
    plain_word_share: float
    distinct_word_share: float
    top_word_share: float
    doubled_word_share: float
    repeated_line_share: float
    finished_line_share: float


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 50_000,
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedTrees:
    """Train on up to ``max_training_rows`` documents using ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Features are computed on the executors, so the text is never collected to the driver.
    See :func:`sample_labelled_documents` for how invalid and duplicate labels are handled.
    """

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        char_classes = _build_character_classes()
        for batch in batches:
            features = dict(
                zip(
                    TextStatistics._fields,
                    _build_feature_matrix(batch["text"], char_classes).T,
                )
            )
            yield pa.record_batch({"label": batch["label"]} | features)

    columns = ["label", *TextStatistics._fields]
    sample = sample_labelled_documents(documents, labels, "quality", max_training_rows)
    table = sample.mapInArrow(
        extract_features, ", ".join(f"{name} double" for name in columns)
    ).toArrow()
    training_data = np.column_stack(
        table.sort_by([(name, "ascending") for name in columns]).columns
    )
    return fit_boosted_trees(training_data[:, 1:], training_data[:, 0], settings)


def quality_score(text_col: str, model: BoostedTrees) -> Column:
    """Return the probability that a text is high quality. Null is scored as empty text, whose features are all 0."""

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        char_classes = _build_character_classes()
        for texts in batches:
            yield pa.array(model.predict(_build_feature_matrix(texts, char_classes)))

    return arrow_udf(score_batches, "double")(to_utf8_bytes(text_col))


def drop_low_quality(
    documents: DataFrame, model: BoostedTrees, threshold: float = 0.5
) -> DataFrame:
    """Filter to the rows whose quality score is at least ``threshold``."""
    return documents.filter(quality_score("text", model) >= threshold)


def _build_character_classes() -> np.ndarray:
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    char_classes = np.full(len(characters), _SYMBOL, np.uint8)
    char_classes[np.strings.isalpha(characters)] = _LETTER
    char_classes[np.strings.isupper(characters)] = _CAPITAL
    char_classes[np.strings.isdigit(characters)] = _DIGIT
    char_classes[np.strings.isspace(characters)] = _SPACE
    for punctuation, char_class in (
        (".?。？", _STOP),
        (",;:、，", _PAUSE),
        ("!！", _EXCLAMATION),
    ):
        char_classes[[ord(char) for char in punctuation]] = char_class
    return char_classes


def _build_feature_matrix(texts: pa.Array, char_classes: np.ndarray) -> np.ndarray:
    rows = [
        _compute_text_statistics(decode_utf8(text.as_py()), char_classes)
        for text in texts
    ]
    return np.array(rows, float).reshape(len(texts), len(TextStatistics._fields))


def _compute_text_statistics(text: str, char_classes: np.ndarray) -> TextStatistics:
    class_counts = np.bincount(
        char_classes[np.frombuffer(text.encode("utf-32-le"), "<u4")], minlength=8
    ).tolist()
    words = text.split()
    lines = [line for line in map(str.strip, text.splitlines()) if line]
    word_counts = Counter(words)
    n_characters, n_words, n_lines = (
        max(len(items), 1) for items in (text, words, lines)
    )
    n_letters = class_counts[_LETTER] + class_counts[_CAPITAL]
    return TextStatistics(
        log_characters=np.log1p(len(text)),
        log_words=np.log1p(len(words)),
        log_word_length=np.log1p((len(text) - class_counts[_SPACE]) / n_words),
        log_line_words=np.log1p(len(words) / n_lines),
        letter_share=n_letters / n_characters,
        capital_share=class_counts[_CAPITAL] / max(n_letters, 1),
        digit_share=class_counts[_DIGIT] / n_characters,
        space_share=class_counts[_SPACE] / n_characters,
        stop_share=class_counts[_STOP] / n_characters,
        pause_share=class_counts[_PAUSE] / n_characters,
        exclamation_share=class_counts[_EXCLAMATION] / n_characters,
        symbol_share=class_counts[_SYMBOL] / n_characters,
        plain_word_share=sum(map(str.isalpha, words)) / n_words,
        distinct_word_share=len(word_counts) / n_words,
        top_word_share=(max(word_counts.values(), default=1) - 1) / n_words,
        doubled_word_share=sum(map(eq, words, words[1:])) / n_words,
        repeated_line_share=(len(lines) - len(set(lines))) / n_lines,
        finished_line_share=sum(char_classes[ord(line[-1])] == _STOP for line in lines)
        / n_lines,
    )
