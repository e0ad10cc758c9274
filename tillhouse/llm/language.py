"""Word-level and document-level language identification for mixed-language text.

A conditional random field (CRF) is fitted on a bounded sample of labelled documents. Their words
are spliced into synthetic code-switched sequences, from which it learns the cost of a switch.
Forward-backward over each full document then gives per-word language probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    greatest,
    lit,
    pmod,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from tillhouse.llm import batches
from tillhouse.llm.corpus import valid_utf8_text
from tillhouse.llm.crf import WordCrf

UNDETERMINED = "und"
# A document is accepted if at least this fraction of its words is expected to be in one language.
MIN_SCORE = 0.5

SAMPLE_DOCUMENTS = 4000
SAMPLE_CHARACTERS = 600
# The model is broadcast and takes about 0.5 MB per language.
MAX_LANGUAGES = 250
# Minimum occurrences in a language's sample for a word to be included in its lexicon.
LEXICON_MIN_COUNT = 5
CHAIN_WORDS = 48
MEAN_RUN_WORDS = 20


class WordBatch(NamedTuple):
    """A batch of tokenized texts. Words are whitespace-delimited tokens that contain a letter."""

    as_written: pa.Array
    letters: pa.Array
    tokens: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        """Tokenize texts into a vocabulary (raw and lowercase letters-only) and token sequences."""
        split = pc.utf8_split_whitespace(texts)
        encoded = split.flatten().dictionary_encode()
        letters = pc.utf8_lower(
            pc.replace_substring_regex(encoded.dictionary, r"[^\pL\pM]+", "")
        )
        tokens = encoded.indices.to_numpy()
        is_word = pc.match_substring_regex(letters, r"\pL").to_numpy(
            zero_copy_only=False
        )[tokens]
        lengths = np.diff(np.append(0, is_word.cumsum())[split.offsets.to_numpy()])
        return cls(encoded.dictionary, letters, tokens[is_word], lengths)


class LanguageModel(NamedTuple):
    """A fitted CRF (`field`) and its languages in label order. With no languages, it is None."""

    languages: list[str]
    field: WordCrf | None

    def _beliefs(self, words: WordBatch) -> np.ndarray:
        if self.field is None:
            return np.zeros((len(words.tokens), 1), np.float32)
        return self.field.marginals(words.letters, words.tokens, words.lengths)[0]

    def _best(self, probs: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        scores = probs.max(axis=1).clip(0, 1)
        label_ids = np.where(scores > 0, probs.argmax(axis=1), len(self.languages))
        return pa.array([*self.languages, UNDETERMINED]).take(label_ids), scores

    def of_documents(self, texts: pa.Array) -> list:
        """Return each text's top language, its expected fraction of words, and the word count."""
        words = WordBatch.of(texts)
        doc_indices = np.arange(len(texts)).repeat(words.lengths)
        totals = [
            np.bincount(doc_indices, probs, len(texts))
            for probs in self._beliefs(words).T
        ]
        return [*self._best((totals / np.maximum(words.lengths, 1)).T), words.lengths]

    def of_words(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's words, their most probable languages, and those probabilities."""
        words = WordBatch.of(texts)
        offsets = np.append(0, words.lengths.cumsum()).astype(np.int32)
        columns = [
            words.as_written.take(words.tokens),
            *self._best(self._beliefs(words)),
        ]
        return [pa.ListArray.from_arrays(offsets, column) for column in columns]


def _sample_by_hash(
    labelled: DataFrame, rates: dict[str, float], limit: int, max_chars: int
) -> list[Row]:
    """Collect excerpts of distinct texts, sampled by hash at each language's sampling rate."""
    rate = create_map(*map(lit, chain(*rates.items())))[col("lang")]
    sample_key = shiftrightunsigned(xxhash64("text"), 11) / 2**53 / rate
    start = pmod(F.hash("text"), greatest(F.length("text") - max_chars, lit(0)) + 1) + 1
    return (
        labelled.filter(sample_key < 1)
        .select(
            sample_key.alias("turn"),
            "lang",
            substring("text", start, max_chars).alias("text"),
        )
        .distinct()
        .orderBy("turn", "lang", "text")
        .limit(limit)
        .collect()
    )


def _stratified_sample(labelled: DataFrame, max_docs: int, max_chars: int) -> list[Row]:
    """Sample up to `max_docs` excerpts, split evenly across languages with at least one each."""
    counts = labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"A model tells at most {MAX_LANGUAGES} languages apart.")
    quota, sample = max(max_docs // max(len(counts), 1), 1), {}
    rates = {lang: quota / count for lang, count in sorted(counts)}
    while rates:
        rows = _sample_by_hash(labelled, rates, 2 * quota * len(rates), max_chars)
        sample |= {
            lang: [row for row in rows if row.lang == lang][:quota] for lang in rates
        }
        # A language with mostly duplicate rows misses its quota, so resample it at a higher rate.
        rates = {
            lang: rate * max(quota / (len(sample[lang]) + 1), 2)
            for lang, rate in rates.items()
            if rate < 1 and 2 * len(sample[lang]) < quota
        }
    return list(chain(*sample.values()))


def _build_spliced_chains(lengths: np.ndarray) -> np.ndarray:
    """Build fixed-length sequences of token positions by shuffling runs of consecutive words."""
    rng = np.random.default_rng(0)
    num_tokens = lengths.sum()
    run_ids = np.arange(len(lengths)).repeat(lengths)
    run_ids += (rng.random(num_tokens) < 1 / MEAN_RUN_WORDS).cumsum()
    order = rng.permutation(run_ids[-1] + 1)[run_ids].argsort(kind="stable")
    return np.resize(order, (-(-num_tokens // CHAIN_WORDS), CHAIN_WORDS))


def fit_language_model(
    docs: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_characters: int = SAMPLE_CHARACTERS,
) -> LanguageModel:
    """Fit a language identification model on the rows with non-null `text` and `lang`.

    Training uses at most `sample_documents` rows, taking up to `sample_characters` characters from
    a random offset in each. If the sample contains no words, the model has no languages.
    """
    labelled = docs.select("lang", valid_utf8_text().alias("text")).dropna()
    sample = _stratified_sample(labelled, sample_documents, sample_characters)
    words = WordBatch.of(pa.array([row.text for row in sample], pa.string()))
    if not len(words.tokens):
        return LanguageModel([], None)
    doc_langs = [row.lang for row, length in zip(sample, words.lengths) if length]
    languages = sorted(set(doc_langs))
    labels = np.repeat(
        [languages.index(lang) for lang in doc_langs], words.lengths[words.lengths > 0]
    )

    encoded = words.letters.dictionary_encode()
    vocabulary = encoded.dictionary
    tokens = encoded.indices.to_numpy()[words.tokens]
    counts = np.zeros((len(vocabulary), len(languages)), np.int32)
    np.add.at(counts, (tokens, labels), 1)
    lexicon_flags = counts >= LEXICON_MIN_COUNT
    in_lexicon = lexicon_flags.any(axis=1)
    positions = _build_spliced_chains(words.lengths)
    crf = WordCrf.fit(
        vocabulary,
        tokens[positions],
        labels[positions],
        vocabulary.filter(in_lexicon),
        lexicon_flags[in_lexicon],
    )
    return LanguageModel(languages, crf)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` and `n_words` for each row, based on its full text.

    The score is the expected fraction of words in the predicted language; ties are broken
    alphabetically. A text that is null or has no letters gets "und" with score 0, as does every
    text if the model has no languages. Null and duplicate ids pass through.
    """
    worker_model = batches.WorkerSingleton(docs.sparkSession, lambda: model)
    schema = "lang_pred string, score double, n_words long"
    return batches.map_texts(
        docs, lambda texts: worker_model.get().of_documents(texts), schema
    )


def label_words(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id` with parallel arrays of its `words`, `langs` and `scores`."""
    worker_model = batches.WorkerSingleton(docs.sparkSession, lambda: model)
    schema = "words array<string>, langs array<string>, scores array<float>"
    return batches.map_texts(
        docs, lambda texts: worker_model.get().of_words(texts), schema
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    languages: list[str] | None = None,
) -> DataFrame:
    """Keep rows whose predicted language is in `languages` and scores at least `min_score`.

    All columns are preserved, and `languages` defaults to all of the model's languages. Texts with
    no letters are always dropped. If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    worker_model = batches.WorkerSingleton(docs.sparkSession, lambda: model)
    allowed_langs = pa.array(
        model.languages if languages is None else languages, pa.string()
    )

    def filter_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.split_batches(record_batches):
            predicted, scores, _ = worker_model.get().of_documents(
                batch["text"].fill_null("")
            )
            yield batch.filter(
                pc.and_(pc.is_in(predicted, allowed_langs), scores >= min_score)
            )

    utf8_docs = docs.selectExpr("* EXCEPT (text)", "make_valid_utf8(text) AS text")
    return utf8_docs.mapInArrow(filter_batches, utf8_docs.schema).to(
        docs.schema.toNullable()
    )
