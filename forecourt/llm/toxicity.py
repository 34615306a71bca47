"""Toxicity scoring with gradient-boosted trees over dense document-level features.

The features are term densities for a built-in and a learned lexicon, the proximity of those terms
to second-person pronouns, capitalization, punctuation and obfuscation. To avoid target leakage,
training features use out-of-fold lexicons and calibration uses out-of-fold predictions.
"""

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    lit,
    pmod,
    substring_index,
    xxhash64,
)

from forecourt.llm import arrays
from forecourt.llm.boosting import BoostedTrees
from forecourt.llm.calibration import Isotonic, clean_labels
from forecourt.llm.frames import apply_arrow_udf
from forecourt.llm.lexicon import NUM_FOLDS, Lexicon, train_lexicons, hash_terms
from forecourt.llm.words import (
    ALPHANUMERIC_TABLE,
    TokenizedTexts,
    tokenize_bytes,
    split_terms,
)
from forecourt.scratch import job_scratch, materialize

# Common insults and swear words in English, German, French and Spanish.
INSULTS = """
    asshole bastard bitch clown disgusting dumb fuck fucking idiot idiots imbecile jerk loser moron
    pathetic scum shit stupid trash worthless
    abschaum arschloch depp dumm scheiße trottel versager
    abruti connard crétin débile merde ordure salaud
    basura cabrón estúpido gilipollas idiota imbécil mierda
"""
# Second-person pronouns in the same languages.
SECOND_PERSON_WORDS = """
    you your yours yourself u ur
    du dich dir dein deine euch
    tu toi ton vous votre
    tú usted ustedes vosotros
"""
# Leetspeak characters and the letters they replace.
LOOKALIKES, LETTERS = b"013457@$!", b"oieastasi"
PATTERNS = {
    "shouted": r"\b[A-Z]{3,}\b",
    "mark_runs": r"[!?]{2,}",
    "masked": r"[A-Za-z][013457@$!*#]+[A-Za-z]",
    "spelt_out": r"\b(?:[A-Za-z][ ._*-]){3,}[A-Za-z]\b",
}
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "exclamations": b"!",
    "questions": b"?",
    "punctuation": string.punctuation.encode(),
}

PROXIMITY_WINDOW_WORDS = 5
STRONG_TERM_THRESHOLD = 0.5


def _is_in_word_list(word_list: str, hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the word hashes that appear in ``word_list``."""
    is_listed = np.zeros(len(hashes), bool)
    list_hashes = np.sort(tokenize_bytes([word_list.encode()]).hashes())
    is_listed[arrays.search_sorted_sparse(list_hashes, hashes.view(np.uint64))[0]] = (
        True
    )
    return is_listed


def _second_person_proximity(
    words: TokenizedTexts, hits: np.ndarray, pronouns: np.ndarray
) -> np.ndarray:
    """Return each hit's inverse word distance to the nearest second-person pronoun in its text."""
    proximity = np.zeros(len(hits))
    hits = np.flatnonzero(hits)
    pronouns = np.flatnonzero(pronouns)
    find_text = partial(np.searchsorted, words.bounds, side="right")
    for side in (-1, 0) if len(pronouns) else ():
        nearest = pronouns[
            np.clip(np.searchsorted(pronouns, hits) + side, 0, len(pronouns) - 1)
        ]
        inverse_distance = (find_text(nearest) == find_text(hits)) / np.maximum(
            np.abs(nearest - hits), 1
        )
        proximity[hits] = np.maximum(proximity[hits], inverse_distance)
    return proximity


def _count_obfuscated_insults(
    words: TokenizedTexts, candidates: np.ndarray, base_counts: np.ndarray
) -> np.ndarray:
    """Count the additional insults found in the candidate texts after normalizing leetspeak."""
    offsets = words.byte_bounds
    table = bytes.maketrans(LOOKALIKES, LETTERS)
    texts = [
        words.raw[offsets[i] : offsets[i + 1]].translate(table) for i in candidates
    ]
    normalized = tokenize_bytes(texts, ALPHANUMERIC_TABLE)
    counts = base_counts.copy()
    counts[candidates] = arrays.row_sums(
        _is_in_word_list(INSULTS, normalized.hashes()), normalized.bounds
    )
    return np.maximum(counts - base_counts, 0)


def compute_toxicity_features(
    texts: pa.Array, lexicon: Lexicon
) -> dict[str, np.ndarray]:
    """Return the per-text values of each feature. Rate features are normalized by word count."""
    texts = texts.fill_null("")
    words = split_terms(texts)
    sum_per_text = partial(arrays.row_sums, bounds=words.bounds)
    max_per_text = partial(arrays.row_maxima, bounds=words.bounds)

    terms = hash_terms(words)
    purity, attribution = lexicon.weigh(terms)
    is_insult = _is_in_word_list(INSULTS, terms[:, 0])
    is_second_person = _is_in_word_list(SECOND_PERSON_WORDS, terms[:, 0])
    is_strong = is_insult | (purity >= STRONG_TERM_THRESHOLD)
    proximity = _second_person_proximity(words, is_strong, is_second_person)
    style = {
        name: words.mark_counts(characters)
        for name, characters in CHARACTER_CLASSES.items()
    }
    style |= {
        name: pc.count_substring_regex(texts, pattern).to_numpy()
        for name, pattern in PATTERNS.items()
    }
    style |= {
        "disguised": _count_obfuscated_insults(
            words, np.flatnonzero(style["masked"]), sum_per_text(is_insult)
        ),
        "second_person": sum_per_text(is_second_person),
        "addressed": sum_per_text(proximity >= 1 / PROXIMITY_WINDOW_WORDS),
    }
    lexical = {
        "insults": sum_per_text(is_insult) + style["disguised"],
        "strong_terms": sum_per_text(is_strong) + style["disguised"],
        "purity": sum_per_text(np.square(np.square(purity))),
        "blame": sum_per_text(attribution),
    }
    word_counts = np.maximum(words.counts, 1)
    rates = {
        f"{name}_rate": count / word_counts for name, count in (lexical | style).items()
    }
    maxima = {
        "purest": max_per_text(purity),
        "most_blamed": max_per_text(attribution),
        "nearest_address": max_per_text(proximity),
    }
    return lexical | maxima | rates | {"words": words.counts}


def _build_feature_matrix(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    return np.column_stack(list(compute_toxicity_features(texts, lexicon).values()))


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    ensembles: list[BoostedTrees]
    calibration: Isotonic

    def _scores(self, texts: pa.Array) -> pa.Array:
        features = _build_feature_matrix(texts, self.lexicon)
        margins = sum(trees.margins(features) for trees in self.ensembles) / len(
            self.ensembles
        )
        return pa.array(self.calibration(margins))

    def chance(self) -> Column:
        """Return the probability that ``text`` is toxic. Nulls are scored as empty strings."""
        return apply_arrow_udf(self._scores, "double", "text")

    def score(self, docs: DataFrame) -> DataFrame:
        """Add the toxicity probability as a ``score`` column."""
        return docs.withColumn("score", self.chance())


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Sample distinct labelled texts, assigning ``fold`` by prefix to keep near-duplicates together."""
    sampled_labels = (
        clean_labels(labels, "toxic")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(sample_size)
    )
    return (
        docs.select("doc_id", coalesce("text", lit("")).alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("label").alias("label"))
        .withColumn(
            "fold", pmod(xxhash64(substring_index("text", " ", 12)), lit(NUM_FOLDS))
        )
    )


def _out_of_fold_features(
    lexicons: list[Lexicon], texts: pa.Array, folds: pa.Array
) -> pa.Array:
    folds = folds.to_numpy()
    fold_features = [
        _build_feature_matrix(texts.filter(folds == fold), lexicon)
        for fold, lexicon in enumerate(lexicons)
    ]
    features = np.concatenate(fold_features)[
        np.argsort(np.argsort(folds, kind="stable"))
    ]
    return arrays.to_list_array(
        features.ravel(), np.arange(len(features) + 1) * features.shape[1]
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 30_000,
    lexicon_size: int = 4096,
) -> ToxicityModel:
    """Train a model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    At most ``sample_size`` labelled ids are sampled by hash, and at most ``lexicon_size`` terms are
    learned. Null ids and labels are ignored, and null texts are treated as empty. Identical texts
    are deduplicated and labelled toxic if any copy is. With no labelled documents, every score is
    close to 0.
    """
    with job_scratch(docs.sparkSession):
        examples_df = materialize(_sample_training_examples(docs, labels, sample_size))
        lexicon, out_of_fold_lexicons = train_lexicons(examples_df, lexicon_size)
        featurize = partial(_out_of_fold_features, out_of_fold_lexicons)
        features = apply_arrow_udf(featurize, "array<double>", "text", "fold").alias(
            "features"
        )
        train_data = examples_df.select(
            xxhash64("text").alias("key"), "label", "fold", features
        )
        train_data = train_data.toArrow().sort_by("key")
    features = arrays.to_matrix(train_data["features"].combine_chunks())
    targets = train_data["label"].to_numpy()
    folds = train_data["fold"].to_numpy()
    ensembles, margins = [], np.zeros(len(train_data))
    for fold in range(NUM_FOLDS):
        ensembles.append(
            BoostedTrees.fit(features[folds != fold], targets[folds != fold])
        )
        margins[folds == fold] = ensembles[-1].margins(features[folds == fold])
    return ToxicityModel(
        lexicon, ensembles, Isotonic.fit(margins, targets, np.ones(len(train_data)))
    )
