"""Score document quality with a conditional random field (CRF) that labels lines good or bad.

Each line's unary score uses its own features and those of the previous and next lines. The document
score is the expected fraction of its bytes that belong to good lines.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millgauge.llm import chain_crf
from millgauge.llm.batches import Columns, with_computed_columns
from millgauge.llm.columns import pack_extra_columns, unpack_extra_columns
from millgauge.llm.hashing import WHITESPACE_TABLE, mix, skipgram_hashes, word_hashes
from millgauge.llm.ragged import Ragged, lengths_to_offsets
from millgauge.llm.training import sample_labelled_documents

MIN_GOOD_SCORE = 0.7

# ASCII character classes for the per-line ratio features. All other bytes form one extra class.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".",
    "!?",
    ",;:'\"()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_CAPITAL = 1
_STOP = 4
_OTHER = len(_CHARACTER_CLASSES)
_N_FEATURES = len(_CHARACTER_CLASSES) + 8

# Smoothing terms added to ratio denominators, so very short lines give only a weak signal.
_EXTRA_BYTES, _EXTRA_WORDS = 16, 3

# Prior log-odds that a line is good.
_PRIOR_LOG_ODDS = 2.0
_DOCUMENTS_PER_CHAIN = 4


def _build_char_class_table() -> np.ndarray:
    table = np.full(256, _OTHER, np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES):
        table[list(characters.encode())] = class_id
    return table


def _is_repeated(keys: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def extract_line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the line feature matrix, the byte length of each line and the line count per text."""
    split = pc.split_pattern(texts.fill_null(""), "\n")
    lines = Ragged.of_bytes(split.flatten())
    classes = _build_char_class_table()[lines.values]
    counts = np.bincount(
        lines.owners() * (_OTHER + 1) + classes, None, lines.n_rows * (_OTHER + 1)
    )
    first_class, last_class = (
        np.append(classes, _OTHER)[positions]
        for positions in (lines.starts, lines.ends - 1)
    )

    words = word_hashes(lines, WHITESPACE_TABLE)
    line_ids = words.owners()
    keys = mix(words.values + line_ids.view(np.uint64))
    repeats_prev_word, is_repeated_trigram = np.zeros((2, len(keys)), bool)
    repeats_prev_word[1:] = keys[1:] == keys[:-1]
    is_repeated_trigram[2:] = _is_repeated(skipgram_hashes(keys, range(3))) & (
        line_ids[2:] == line_ids[:-2]
    )

    n_bytes = lines.lengths
    n_words = words.lengths
    has_words = words.lengths > 0
    features = np.column_stack(
        [
            counts.reshape(lines.n_rows, _OTHER + 1)
            / (n_bytes[:, None] + _EXTRA_BYTES),
            words.sums(repeats_prev_word) / (n_words + _EXTRA_WORDS),
            words.sums(is_repeated_trigram) / (n_words + _EXTRA_WORDS),
            np.log1p(n_bytes),
            np.log((n_bytes + _EXTRA_BYTES) / (n_words + _EXTRA_WORDS)),
            has_words,
            has_words & (first_class == _CAPITAL),
            has_words & (last_class == _STOP),
        ]
    )
    return features, n_bytes, split.value_lengths().to_numpy()


def _add_neighbour_features(features: np.ndarray, n_lines: np.ndarray) -> np.ndarray:
    """Build the design matrix: an intercept plus current, previous and next line features."""
    offsets = lengths_to_offsets(n_lines)
    prev_features = np.roll(features, 1, axis=0)
    next_features = np.roll(features, -1, axis=0)
    prev_features[offsets[:-1]] = next_features[offsets[1:] - 1] = 0
    return np.column_stack(
        [np.ones(len(features)), features, prev_features, next_features]
    )


class LineModel(NamedTuple):
    """CRF parameters: feature standardization, weights and the coupling between adjacent lines."""

    means: np.ndarray
    scales: np.ndarray
    weights: np.ndarray
    coupling: float

    def judge(self, texts: pa.Array) -> Columns:
        """Return each text's quality score and the probability that each of its lines is good."""
        features, n_bytes, n_lines = extract_line_features(texts)
        design = _add_neighbour_features((features - self.means) / self.scales, n_lines)
        unary_scores = (design * self.weights).sum(axis=1)
        probs = Ragged(
            chain_crf.marginals(unary_scores, self.coupling, n_lines),
            lengths_to_offsets(n_lines),
        )
        scores = np.add.reduceat(
            probs.values * (n_bytes + 1), probs.starts
        ) / probs.sums(n_bytes + 1)
        return [np.clip(scores, 0, 1), probs.to_lists()]


def _fit_crf(
    features: np.ndarray, n_lines: np.ndarray, is_good: np.ndarray, ridge: float
) -> LineModel:
    """Fit the CRF, with each line inheriting its document's label.

    Documents are concatenated into chains so that the training data includes label transitions.
    """
    means = features.sum(axis=0) / max(len(features), 1)
    scales = np.sqrt(
        (np.square(features - means).sum(axis=0) + 1) / (len(features) + 1)
    )
    chain_lengths = np.add.reduceat(
        n_lines, np.arange(0, len(n_lines), _DOCUMENTS_PER_CHAIN)
    )
    design = _add_neighbour_features((features - means) / scales, chain_lengths)
    labels = np.repeat(is_good, n_lines).astype(float)
    prior = np.zeros(design.shape[1] + 1)
    prior[0] = _PRIOR_LOG_ODDS

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_likelihood, unary_grad, coupling_grad = chain_crf.log_likelihood(
            design @ params[:-1], params[-1], chain_lengths, labels
        )
        delta = params - prior
        gradient = np.append(unary_grad @ design, coupling_grad)
        return ridge / 2 * delta @ delta - log_likelihood, ridge * delta - gradient

    fitted_params = chain_crf.minimize(objective, prior)
    return LineModel(means, scales, fitted_params[:-1], fitted_params[-1])


def fit_line_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 5_000,
    max_lines: int = 100_000,
    ridge: float = 1.0,
) -> LineModel:
    """Train on up to ``max_documents`` whole labelled documents and ``max_lines`` lines in total.

    Documents longer than 1% of ``max_lines`` are excluded so that they cannot dominate the sample.
    With no labels, the model predicts that every line is good.
    """

    def featurize_batch(texts: pa.Array) -> Columns:
        features, _, n_lines = extract_line_features(texts)
        return [
            n_lines,
            Ragged(
                features.ravel(), lengths_to_offsets(n_lines) * _N_FEATURES
            ).to_lists(),
        ]

    within_line_limit = F.regexp_count("text", F.lit("\n")) < max_lines // 100
    sample = sample_labelled_documents(documents, labels, max_documents).filter(
        within_line_limit
    )
    training_data = (
        with_computed_columns(
            sample, "text", featurize_batch, "n_lines bigint, features array<float>"
        )
        .withColumn("n_so_far", F.sum("n_lines").over(Window.orderBy("draw")))
        .filter(F.col("n_so_far") <= max_lines)
        .select("draw", "is_good", "n_lines", "features")
        .toArrow()
        .sort_by("draw")
    )
    features = Ragged.of_lists(
        training_data["features"].combine_chunks()
    ).values.astype(float)
    n_lines = training_data["n_lines"].to_numpy()
    is_good = training_data["is_good"].to_numpy()
    return _fit_crf(features.reshape(-1, _N_FEATURES), n_lines, is_good, ridge)


def score_quality(
    documents: DataFrame, model: LineModel, min_score: float = MIN_GOOD_SCORE
) -> DataFrame:
    """Add ``score`` (0 to 1), ``line_scores`` and ``predicted`` columns.

    ``predicted`` is 1 if the score is at least ``min_score``, otherwise 0. The score depends only
    on the full ``text``, so duplicates get the same score. A null or empty text is treated as one
    empty line. Scoring requires no shuffle.
    """
    scored = with_computed_columns(
        documents, "text", model.judge, "score double, line_scores array<double>"
    )
    return scored.withColumn("predicted", (F.col("score") >= min_score).cast("int"))


def drop_low_quality(
    documents: DataFrame, model: LineModel, min_score: float = MIN_GOOD_SCORE
) -> DataFrame:
    """Drop documents that score below ``min_score``, leaving the other rows unchanged."""
    return unpack_extra_columns(
        score_quality(pack_extra_columns(documents), model, min_score).filter(
            "predicted = 1"
        )
    )
