"""Language identification with unigram models that are marginalised over segmentations.

Each language has a probability for every piece of a fixed, published vocabulary. The likelihood of
a word is the sum over all of its segmentations, computed with the forward algorithm, and the
likelihood of a text is the product over its words. The probabilities are learned by
expectation-maximisation from the word counts of all labelled documents. Matching is
case-insensitive and considers letters only.

A text that is null or has no letters is labelled ``und`` with score 0, as is every text if the
model is empty. Training ignores rows with a null language and does not deduplicate rows. Ties
between languages are broken by sort order.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hearthline.functions.columns import quoted_col
from hearthline.llm.batches import chunked_udf, iter_chunks, sanitize_text
from hearthline.llm.lattice import LATTICE_BYTES, Lattice, PieceTrie, RelaxationStep
from hearthline.llm.piece_model import read_model, get_piece_ids
from hearthline.llm.words import split_letter_words
from hearthline.scratch import materialize, scratch_scope

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
EM_ITERATIONS = 2
# Limits the model size, which grows with each language. Exceeding it raises an error.
MAX_LANGUAGES = 512
LANGUAGES_PER_PASS = 16
# Interpolation weight of the pooled distribution, so one foreign word can't rule out a language.
SMOOTHING_WEIGHT = 0.01

PREDICTION_TYPE = pa.struct([("lang", pa.string()), ("score", pa.float64())])


class LanguageModel(NamedTuple):
    """Per-language unigram models. ``log_probabilities`` has shape (pieces, languages)."""

    trie: PieceTrie
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return the log-likelihood per text and language, marginalised over segmentations."""
        words = split_letter_words(texts.cast(pa.string()))
        row_indices = words.rows()
        totals = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(self.languages), LANGUAGES_PER_PASS):
            log_probs = self.log_probabilities[
                :, start : start + LANGUAGES_PER_PASS
            ].copy()
            word_scores = np.zeros((log_probs.shape[1], len(words.spellings)))
            for chunk in iter_chunks(words.spellings, LATTICE_BYTES):
                lattice = self.trie.compose(words.spellings[chunk])
                log_alpha = _sum_path_weights(
                    lattice,
                    lattice.forward_steps(),
                    log_probs.take(lattice.pieces, axis=0),
                )
                segment_offsets = np.searchsorted(
                    lattice.cuts, lattice.word_offsets[:-1]
                )
                word_scores[:, chunk] = np.add.reduceat(
                    log_alpha[lattice.cuts[1:]], segment_offsets
                ).T
            for lang_idx, scores in enumerate(word_scores, start):
                totals[:, lang_idx] = np.bincount(
                    row_indices, scores[words.codes], len(texts)
                )
        return totals

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text and its posterior probability."""
        best_idx = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            has_letters = pc.match_substring_regex(texts, LETTER_PATTERN).to_numpy(
                zero_copy_only=False
            )
            log_joint = self.log_likelihoods(texts)[has_letters] + self.log_priors
            best_idx[has_letters] = log_joint.argmax(axis=1)
            scores[has_letters] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_idx)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], fields=list(PREDICTION_TYPE)
        )


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    vocabulary_path: str | None = None,
    iterations: int = EM_ITERATIONS,
) -> LanguageModel:
    """Fit a model on all labelled rows. See ``read_model`` for the default vocabulary."""
    is_letter_piece = regex.compile(r" ?[\p{Ll}\p{Lm}\p{Lo}\p{M}]*").fullmatch
    pieces = list(filter(is_letter_piece, get_piece_ids(read_model(vocabulary_path))))
    trie = PieceTrie(
        {piece: piece_id for piece_id, piece in enumerate(pieces)}, fallback=len(pieces)
    )
    labelled = docs.select(
        quoted_col(lang_col).cast("string").alias("lang"),
        sanitize_text(text_col).alias("text"),
    ).where(col("lang").isNotNull())

    with scratch_scope(docs.sparkSession):
        partial_counts = labelled.mapInArrow(
            _count_words, "lang string, word string, n long"
        )
        word_counts = materialize(
            partial_counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))
        )
        lang_totals = dict(
            word_counts.groupBy("lang").sum("n").limit(MAX_LANGUAGES + 1).collect()
        )
        if len(lang_totals) > MAX_LANGUAGES:
            raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} values")
        languages = sorted(lang_totals)
        log_priors = np.log(
            [
                lang_totals[language] / sum(lang_totals.values())
                for language in languages
            ]
        )
        uniform_log_probs = np.full(
            (len(pieces) + 1, len(languages)), -np.log(len(pieces) + 1)
        )
        model = LanguageModel(trie, languages, log_priors, uniform_log_probs)
        for _ in range(iterations if languages else 0):
            model = model._replace(log_probabilities=_run_em_step(model, word_counts))
    return model


def identify_language(text: Column | str, model: LanguageModel) -> Column:
    """Return a struct column of ``lang`` and ``score``, predicted from the full text alone."""
    return chunked_udf(model.predict, PREDICTION_TYPE)(sanitize_text(text))


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    min_score: float = 0.0,
) -> DataFrame:
    """Filter to rows whose language is identified with a score above ``min_score``.

    An empty model drops only texts without letters, rather than the whole corpus.
    """
    if not model.languages:
        return docs.where(sanitize_text(text_col).rlike(LETTER_PATTERN))
    return docs.where(identify_language(text_col, model)["score"] > min_score)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in iter_chunks(texts):
                words = split_letter_words(texts[chunk])
                languages = pa.repeat(language, len(words.spellings))
                counts = np.bincount(words.codes, minlength=len(words.spellings))
                yield pa.record_batch(
                    [languages, words.spellings, counts], ["lang", "word", "n"]
                )


def _sum_path_weights(
    lattice: Lattice, steps: Iterator[RelaxationStep], log_weights: np.ndarray
) -> np.ndarray:
    """Return the log of the total weight of all paths to each node within its lattice segment."""
    log_sums = np.zeros((lattice.outside + 1, *log_weights.shape[1:]))
    for step in steps:
        path_scores = log_sums.take(step.origins, axis=0) + log_weights.take(
            step.arcs, axis=0
        )
        log_sums[step.nodes] = np.logaddexp.reduceat(path_scores, step.firsts)
    return log_sums


def _arc_posteriors(lattice: Lattice, log_weights: np.ndarray) -> np.ndarray:
    """Compute the posterior probability of each arc with the forward-backward algorithm."""
    log_alpha = _sum_path_weights(lattice, lattice.forward_steps(), log_weights)
    log_beta = _sum_path_weights(lattice, lattice.backward_steps(), log_weights)
    log_total = log_alpha[lattice.stretch_ends()]
    log_alpha[lattice.cuts] = log_beta[lattice.cuts] = 0
    return np.exp(
        log_alpha[lattice.starts] + log_weights + log_beta[lattice.ends] - log_total
    )


def _run_em_step(model: LanguageModel, word_counts: DataFrame) -> np.ndarray:
    """Run one EM iteration, aggregating the expected piece counts in Spark."""
    flat_log_probs = model.log_probabilities.ravel()

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_counts = np.zeros(len(flat_log_probs))
        for batch in batches:
            for chunk in iter_chunks(batch["word"], LATTICE_BYTES):
                labels, words, counts = batch[chunk].columns
                lattice = model.trie.compose(words.cast(pa.string()))
                word_indices = (
                    np.searchsorted(lattice.word_offsets, lattice.starts, "right") - 1
                )
                lang_indices = pc.index_in(labels, pa.array(model.languages)).to_numpy()
                flat_indices = (
                    lattice.pieces * len(model.languages) + lang_indices[word_indices]
                )
                arc_counts = (
                    _arc_posteriors(lattice, flat_log_probs[flat_indices])
                    * counts.to_numpy()[word_indices]
                )
                np.add.at(partition_counts, flat_indices, arc_counts)
        flat_indices = np.flatnonzero(partition_counts)
        yield pa.record_batch(
            [flat_indices, partition_counts[flat_indices]], ["cell", "uses"]
        )

    partial_counts = word_counts.mapInArrow(
        compute_expected_counts, "cell long, uses double"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    expected_counts = np.zeros_like(model.log_probabilities)
    expected_counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    pooled_counts = expected_counts.sum(axis=1, keepdims=True) + 1
    weighted_probs = (
        (1 - SMOOTHING_WEIGHT) * expected_counts / expected_counts.sum(axis=0)
    )
    return np.log(
        weighted_probs + SMOOTHING_WEIGHT * pooled_counts / pooled_counts.sum()
    )
