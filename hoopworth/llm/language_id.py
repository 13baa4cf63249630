"""Language identification using rank-order n-gram profiles.

See Cavnar and Trenkle, "N-Gram-Based Text Categorization", SDAIR 1994. A profile lists the most
frequent character n-grams of length one to three, after lowercasing and treating each run of non-letters
as a single space. A text is assigned the language whose profile has the smallest out-of-place distance.
"""

import sys
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from hoopworth.llm.documents import decode_utf8, make_arrow_udf, to_utf8_bytes
from hoopworth.operators.relational import top_n_per_key

UNDETERMINED_LANGUAGE = "und"
# Caps the size of the model, which is sent to every task.
MAX_PROFILE_ENTRIES = 2_000_000

# Each n-gram is packed into a single integer, using 21 bits per code point.
_CODE_POINT_BITS = 21
_SPACE_CODE_POINT = ord(" ")
_TRAINING_BATCH_BYTES = 2**20


@dataclass(frozen=True)
class LanguageProfiles:
    """Language profiles stored as parallel arrays sorted by n-gram.

    ``grams[i]`` has rank ``ranks[i]`` in the profile of ``languages[owners[i]]``.
    """

    languages: tuple[str, ...]
    grams: np.ndarray
    owners: np.ndarray
    ranks: np.ndarray
    size: int

    def nearest(self, profile: np.ndarray) -> tuple[str, float]:
        """Return the closest language by out-of-place distance and its score, ``1 - distance / max_distance``."""
        if not len(profile) or not self.languages:
            return UNDETERMINED_LANGUAGE, 0.0
        match_starts = np.searchsorted(self.grams, profile)
        n_matches = np.searchsorted(self.grams, profile, "right") - match_starts
        text_ranks = np.repeat(np.arange(len(profile)), n_matches)
        entry_indices = (match_starts + n_matches - np.cumsum(n_matches))[
            text_ranks
        ] + np.arange(len(text_ranks))
        # A missing n-gram incurs the maximum penalty, ``size``, so score each match by how much it reduces that.
        match_scores = self.size - np.abs(self.ranks[entry_indices] - text_ranks)
        language_scores = np.bincount(
            self.owners[entry_indices], match_scores, len(self.languages)
        )
        return self.languages[language_scores.argmax()], float(
            language_scores.max() / (self.size * len(profile))
        )


def train_language_profiles(documents: DataFrame, size: int = 400) -> LanguageProfiles:
    """Count the n-grams of every ``text`` with a non-null ``lang``, and keep the top ``size`` per language.

    Duplicate rows are all counted. Frequency ties are broken by n-gram length, then by code point.
    """
    labelled = documents.filter("lang IS NOT NULL").select(
        col("lang").cast("string"), to_utf8_bytes("text").alias("text")
    )
    ngram_counts = (
        labelled.mapInArrow(_count_ngrams_by_language, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    top_ngrams = top_n_per_key(ngram_counts, ["lang"], [desc("n"), "gram"], size)
    entries = top_ngrams.limit(MAX_PROFILE_ENTRIES + 1).toArrow().sort_by("gram")
    if entries.num_rows > MAX_PROFILE_ENTRIES:
        raise ValueError(
            f"the profiles exceed {MAX_PROFILE_ENTRIES} entries; is lang really a language?"
        )
    languages, language_indices = np.unique(
        entries["lang"].to_numpy(), return_inverse=True
    )
    ranks = entries["position"].to_numpy() - 1
    return LanguageProfiles(
        tuple(languages), entries["gram"].to_numpy(), language_indices, ranks, size
    )


def identify_language(text_col: str, profiles: LanguageProfiles) -> Column:
    """Return a struct of the predicted ``lang`` and a ``score`` from 0 to 1, where 1 means identical profiles.

    Returns ``und`` with score 0 if the text is null or has no letters, or if the model has no
    languages. Ties are broken by language name in ascending order.
    """

    def make_predictor() -> Callable[[bytes], tuple[str, float]]:
        letter_table = _build_letter_table()

        def predict(text: bytes) -> tuple[str, float]:
            ngrams, counts = _count_ngrams(text, letter_table)
            return profiles.nearest(
                ngrams[np.argsort(-counts, kind="stable")[: profiles.size]]
            )

        return predict

    return make_arrow_udf(make_predictor, "lang string, score double")(
        to_utf8_bytes(text_col)
    )


def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to themselves and everything else to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return np.where(
        np.strings.isalpha(code_points.view("U1")),
        code_points,
        np.uint32(_SPACE_CODE_POINT),
    )


def _count_ngrams(
    text: bytes, letter_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct n-grams in ascending order, and their counts. N-grams never span two words."""
    code_points = letter_table[
        np.frombuffer(f" {decode_utf8(text).lower()}  ".encode("utf-32-le"), "<u4")
    ].astype(np.int64)
    trigrams = (
        code_points[:-2] << 2 * _CODE_POINT_BITS
        | code_points[1:-1] << _CODE_POINT_BITS
        | code_points[2:]
    )
    trigrams, trigram_counts = np.unique(trigrams, return_counts=True)
    bigrams, bigram_counts = _sum_counts_by_key(
        trigrams >> _CODE_POINT_BITS, trigram_counts
    )
    unigrams, unigram_counts = _sum_counts_by_key(
        bigrams >> _CODE_POINT_BITS, bigram_counts
    )
    middle_chars = (trigrams >> _CODE_POINT_BITS) % 2**_CODE_POINT_BITS
    is_valid = np.concatenate(
        [
            unigrams != _SPACE_CODE_POINT,
            bigrams != (_SPACE_CODE_POINT << _CODE_POINT_BITS | _SPACE_CODE_POINT),
            middle_chars != _SPACE_CODE_POINT,
        ]
    )
    return (
        np.concatenate([unigrams, bigrams, trigrams])[is_valid],
        np.concatenate([unigram_counts, bigram_counts, trigram_counts])[is_valid],
    )


def _sum_counts_by_key(
    sorted_keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    group_starts = np.flatnonzero(
        np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]])
    )
    return sorted_keys[group_starts], np.add.reduceat(counts, group_starts)


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    letter_table = _build_letter_table()
    buffered_texts: dict[str, list[bytes]] = defaultdict(list)

    def flush() -> Iterator[pa.RecordBatch]:
        while buffered_texts:
            lang, texts = buffered_texts.popitem()
            ngrams, counts = _count_ngrams(b" ".join(texts), letter_table)
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "n": counts}
            )

    buffered_bytes = 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            buffered_texts[lang].append(text.as_py())
            buffered_bytes += len(buffered_texts[lang][-1]) + 1
            if buffered_bytes >= _TRAINING_BATCH_BYTES:
                yield from flush()
                buffered_bytes = 0
    yield from flush()
