"""Score document toxicity from the abusive clauses matched by :mod:`hoopworth.llm.clause_grammar`.

Weights are in the log semiring. A clause has one path for each lexicon entry that matches one of its
words as an insult, and a path's weight is that entry's weight plus the weights of the grammar's cues.
A document's *evidence*, the sum of its exponentiated path weights, is added to its log odds of being toxic.

Training on labels adapts the grammar to a corpus. It adjusts the cue weights, for example so that an
insult counts even without a target. It also fits a weight for each listed insult and adds word stems to
the lexicon, which is how insults in other languages and their inflections are learned. Benign words can
match a stem too, and do so more often in longer texts, so a stem can also be *weak*: its evidence is then
normalized by text length.
"""

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    coalesce,
    col,
    count,
    exp,
    explode_outer,
    lit,
    log,
    when,
)

from hoopworth.llm.boosting import sigmoid
from hoopworth.llm.clause_grammar import (
    CLAUSE_TERMINATORS,
    VOCABULARY,
    Cue,
    Token,
    build_clause_transducer,
    build_transition_table,
)
from hoopworth.llm.documents import (
    decode_utf8,
    make_arrow_udf,
    materialize,
    to_utf8_bytes,
)
from hoopworth.llm.labels import sample_labelled_documents

# Without training, a single clause makes a text toxic if it has a target and is neither negated nor reported speech.
PRIOR_WEIGHTS = {
    "INSULT": 0.3,
    "THREAT": 0.2,
    "TARGET": 1.5,
    "NEGATION": -3.0,
    "REPORTED": -2.5,
}
PRIOR_INTERCEPT = -4.0
STEM_LENGTHS = range(4, 9)

# Standard deviations of the Gaussian priors on cue weights and listed insult weights.
_CUE_PRIOR_STDDEV = 2.0
_WORD_PRIOR_STDDEV = 1.0
# A weak stem has its nominal weight in a text of this many tokens; in shorter texts its evidence at most doubles.
_NOMINAL_TOKENS = 200
# Log-likelihood penalty per unit of stem evidence, and the evidence threshold below which a stem is pruned.
_STEM_PENALTY = 1.5
_MIN_EVIDENCE = 0.05

_TOKEN_PATTERN = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[.!?;,:\n\"“”«»]")


def _build_english_vocabulary() -> dict[str, int]:
    vocabulary = {
        word: int(token)
        for token, words in VOCABULARY.items()
        for word in words.split()
    }
    return vocabulary | {"\n": int(Token.LINE_END)}


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters: word classes, cue and lexicon weights, and the log odds of a text with no abusive clauses.

    A listed insult is stored in ``stems`` under the key ``word$``; its weight defaults to 0.
    """

    vocabulary: Mapping[str, int] = field(default_factory=_build_english_vocabulary)
    weights: Mapping[str, float] = field(default_factory=PRIOR_WEIGHTS.copy)
    stems: Mapping[str, float] = field(default_factory=dict)
    weak_stems: Mapping[str, float] = field(default_factory=dict)
    background: float = PRIOR_INTERCEPT


def find_abusive_clauses(
    text_col: str, model: ToxicityModel = ToxicityModel()
) -> Column:
    """Return the abusive clauses in a text column: lowercased ``words``, ``cues``, ``stems``, ``bulk`` and ``weight``.

    ``stems`` has one element per path: the matched lexicon entry, or null for a threat without an insult.
    ``bulk`` is the text length penalty that is subtracted from the weight of a weak stem.
    """
    transitions = build_transition_table(build_clause_transducer())
    vocabulary = dict(model.vocabulary)
    stems = {*model.stems, *model.weak_stems}
    strong_evidence = {
        stem: math.exp(model.stems.get(stem, -math.inf)) for stem in stems
    }
    weak_evidence = {
        stem: math.exp(weight) for stem, weight in model.weak_stems.items()
    }
    word_token = int(Token.WORD)
    insult_token = int(Token.INSULT)
    terminators = {int(token) for token in CLAUSE_TERMINATORS}
    trigger_words = {
        word
        for word, token in vocabulary.items()
        if token in (Token.INSULT, Token.VIOLENCE)
    }
    abuse_mask = int(Cue.INSULT | Cue.THREAT)
    prefix_length = STEM_LENGTHS[0]
    stem_prefixes = {stem[:prefix_length] for stem in stems}
    names_by_mask = [
        [cue.name for cue in Cue(cue_mask)] for cue_mask in range(2 ** len(Cue))
    ]
    weight_by_mask = [
        sum(model.weights[name] for name in cue_names) for cue_names in names_by_mask
    ]

    def match_clauses(content: bytes) -> Iterator[tuple]:
        words = _tokenize(content)
        candidate_words = {
            word
            for word in words
            if word[:prefix_length] in stem_prefixes and word not in vocabulary
        }
        stems_by_word = {
            word: sorted(matched_stems)
            for word in candidate_words
            if (matched_stems := _extract_stems(word) & stems)
        }
        if not stems_by_word and trigger_words.isdisjoint(words):
            return
        length_penalty = math.log((1 + len(words) / _NOMINAL_TOKENS) / 2)
        state, cue_mask, clause_start, paths = 0, 0, 0, []
        for position, word in enumerate(words):
            token = (
                insult_token
                if word in stems_by_word
                else vocabulary.get(word, word_token)
            )
            state, emitted_cues = transitions[state][token]
            cue_mask |= emitted_cues
            if token == insult_token:
                paths += stems_by_word.get(word, [f"{word}$"])
            elif token in terminators:
                if cue_mask & abuse_mask:
                    paths = paths or [None]
                    lexical_evidence = sum(
                        strong_evidence.get(stem, 1)
                        + weak_evidence.get(stem, 0) / math.exp(length_penalty)
                        for stem in paths
                    )
                    yield " ".join(words[clause_start:position]), names_by_mask[
                        cue_mask
                    ], paths, length_penalty, weight_by_mask[cue_mask] + math.log(
                        lexical_evidence
                    )
                cue_mask, clause_start, paths = 0, position + 1, []

    clauses_schema = "array<struct<words: string, cues: array<string>, stems: array<string>, bulk: double, weight: double>>"
    return make_arrow_udf(
        lambda: lambda content: list(match_clauses(content)), clauses_schema
    )(to_utf8_bytes(text_col))


def toxicity_score(
    clauses: Column | str, model: ToxicityModel = ToxicityModel()
) -> Column:
    """Return the probability that a document is toxic, given its clauses from :func:`find_abusive_clauses`.

    Null and empty texts have no clauses, so they get the model's low background rate.
    """
    log_odds = aggregate(
        clauses, lit(model.background), lambda acc, clause: acc + exp(clause["weight"])
    )
    return 1 / (1 + exp(-log_odds))


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    max_stems: int = 5_000,
    max_stem_hits: int = 300_000,
    prior: ToxicityModel = ToxicityModel(),
) -> ToxicityModel:
    """Fine-tune ``prior`` on ``labels`` (``doc_id``, ``toxic`` 0 or 1) for at most ``max_training_rows`` documents.

    The candidate features are the ``max_stems`` most predictive stems, or fewer if their total document
    frequency exceeds ``max_stem_hits``, which bounds the data collected to the driver. Returns the prior
    if there are no usable labels. See :func:`sample_labelled_documents` for how invalid labels are handled.
    """
    sample = materialize(
        sample_labelled_documents(documents, labels, "toxic", max_training_rows)
    )
    labels_by_id = dict(sorted(sample.select("doc_id", "label").collect()))
    if not labels_by_id:
        return prior
    candidate_stems = _select_predictive_stems(
        sample,
        (sum(labels_by_id.values()) + 1) / (len(labels_by_id) + 2),
        max_stems,
        max_stem_hits,
    )
    model = replace(
        prior,
        stems=dict.fromkeys(candidate_stems, math.log(_MIN_EVIDENCE))
        | dict(prior.stems),
    )
    paths = (
        sample.select("doc_id", find_abusive_clauses("text", model).alias("clauses"))
        .selectExpr("doc_id", "inline_outer(clauses)")
        .selectExpr("doc_id", "cues", "bulk", "explode(stems) AS stem")
        .groupBy("doc_id", "bulk", "cues", coalesce("stem", lit("")).alias("stem"))
        .agg(count("*").alias("n"))
        .select(
            "doc_id",
            "stem",
            *(array_contains("cues", cue.name).alias(cue.name) for cue in Cue),
            "bulk",
            "n",
        )
    )
    return _fit_weights(
        model,
        labels_by_id,
        paths.toArrow().sort_by([(name, "ascending") for name in paths.columns]),
    )


def _tokenize(text: bytes) -> list[str]:
    return _TOKEN_PATTERN.findall(decode_utf8(text).lower().replace("’", "'") + "\n")


def _extract_stems(word: str) -> set[str]:
    return {word[:length] for length in STEM_LENGTHS}


def _select_predictive_stems(
    sample: DataFrame, toxic_rate: float, limit: int, max_hits: int
) -> list[str]:
    """Return stems that occur in multiple toxic documents and at least double the odds, ranked by likelihood ratio."""

    def extract_document_stems(text: bytes) -> list[str]:
        words = {word for word in _tokenize(text) if word[0].isalpha()}
        return list({word[:length] for length in STEM_LENGTHS for word in words})

    n_toxic = col("toxic")
    n_clean = col("n") - col("toxic")
    log_likelihood_ratio = sum(
        coalesce(observed * log(observed / (col("n") * base_rate)), lit(0.0))
        for observed, base_rate in ((n_toxic, toxic_rate), (n_clean, 1 - toxic_rate))
    )
    # With a plain explode, Spark would add a non-empty filter that evaluates the UDF a second time.
    ranked_stems = (
        sample.select(
            "label",
            explode_outer(
                make_arrow_udf(lambda: extract_document_stems, "array<string>")("text")
            ).alias("stem"),
        )
        .groupBy("stem")
        .agg(
            count("stem").alias("n"),
            F.sum(when(col("stem").isNotNull(), col("label"))).alias("toxic"),
        )
        .filter(
            (n_toxic >= 2) & (n_toxic * (1 - toxic_rate) >= 2 * n_clean * toxic_rate)
        )
        .orderBy(log_likelihood_ratio.desc(), "stem")
    )
    top_stems = ranked_stems.limit(limit).collect()
    return [
        row.stem
        for row, total_hits in zip(top_stems, accumulate(row.n for row in top_stems))
        if total_hits <= max_hits
    ]


def _fit_weights(
    model: ToxicityModel,
    labels: Mapping[int, float],
    paths: pa.Table,
    n_steps: int = 400,
) -> ToxicityModel:
    """Fit MAP weights, with a Gaussian prior around the model's cue weights and an L1 penalty on stem evidence.

    ``labels`` must be sorted by document id. ``paths`` holds path counts grouped by document, cues and stem.
    """
    cue_names = [cue.name for cue in Cue]
    stems = paths["stem"].combine_chunks().dictionary_encode()
    # Every stem has a strong and a weak entry. Listed insults and threats without an insult use only the strong one.
    entries = [
        (stem, is_weak)
        for stem in stems.dictionary.to_pylist()
        for is_weak in (False, True)
    ]
    is_stem = np.array([stem[-1:] not in ("", "$") for stem, _ in entries], bool)
    is_trainable = is_stem | np.array(
        [bool(stem) and not is_weak for stem, is_weak in entries], bool
    )
    strong_entry_idx = 2 * stems.indices.to_numpy().astype(np.intp)
    path_idx = np.append(
        np.arange(paths.num_rows), np.flatnonzero(is_stem[strong_entry_idx])
    )
    is_weak_path = np.arange(len(path_idx)) >= paths.num_rows
    entry_idx = strong_entry_idx[path_idx] + is_weak_path
    doc_idx = np.searchsorted(list(labels), paths["doc_id"].to_numpy()[path_idx])
    counts = paths["n"].to_numpy()[path_idx] * np.exp(
        -paths["bulk"].to_numpy()[path_idx] * is_weak_path
    )
    cue_features = np.column_stack(
        [paths[name].to_numpy() for name in cue_names]
    ).astype(float)[path_idx]
    # While fitting, a stem's weight includes the INSULT cue weight; otherwise the cue could bypass the stem penalty.
    cue_features[is_stem[entry_idx], cue_names.index(Cue.INSULT.name)] = 0

    y_true = np.array(list(labels.values()))
    prior = np.array([model.background, *map(model.weights.get, cue_names)])
    weights = np.concatenate([prior, is_stem * math.log(_MIN_EVIDENCE)])
    shared_weights = weights[: len(prior)]
    cue_weights = weights[1 : len(prior)]
    entry_weights = weights[len(prior) :]
    step_sizes = np.full(len(weights), 0.05)
    prev_sign = np.zeros(len(weights))
    for _ in range(n_steps):
        evidence = counts * np.exp(
            cue_features @ cue_weights + entry_weights[entry_idx]
        )
        residuals = y_true - sigmoid(
            weights[0] + np.bincount(doc_idx, evidence, len(y_true))
        )
        path_grad = residuals[doc_idx] * evidence
        shared_grad = (
            np.append(residuals.sum(), path_grad @ cue_features)
            - (shared_weights - prior) / _CUE_PRIOR_STDDEV**2
        )
        penalty_grad = np.where(
            is_stem,
            _STEM_PENALTY * np.exp(entry_weights),
            entry_weights / _WORD_PRIOR_STDDEV**2,
        )
        entry_grad = np.bincount(entry_idx, path_grad, len(entries)) - penalty_grad
        sign = np.sign(np.concatenate([shared_grad, entry_grad * is_trainable]))
        # Rprop: grow the step while the gradient keeps its sign; when it flips, halve the step and skip the update.
        sign_flipped = sign * prev_sign < 0
        step_sizes = np.minimum(
            step_sizes
            * np.where(sign_flipped, 0.5, np.where(prev_sign == 0, 1.0, 1.2)),
            0.3,
        )
        prev_sign = np.where(sign_flipped, 0.0, sign)
        weights += prev_sign * step_sizes
        np.maximum(entry_weights, math.log(_MIN_EVIDENCE) - 5, out=entry_weights)

    weight_by_cue = dict(zip(cue_names, cue_weights.tolist()))
    strong_stems, weak_stems = {}, {}
    for (stem, is_weak), weight, is_learned_stem in zip(
        entries, entry_weights.tolist(), is_stem
    ):
        if stem.endswith("$") and not is_weak:
            strong_stems[stem] = weight
        elif is_learned_stem and weight > math.log(_MIN_EVIDENCE):
            (weak_stems if is_weak else strong_stems)[stem] = (
                weight - weight_by_cue[Cue.INSULT.name]
            )
    return replace(
        model,
        weights=weight_by_cue,
        stems=strong_stems,
        weak_stems=weak_stems,
        background=float(weights[0]),
    )
