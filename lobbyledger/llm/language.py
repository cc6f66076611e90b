"""Language identification by cross-entropy, using one character n-gram model per language."""

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, fields, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lobbyledger.llm.arrays import (
    as_numpy,
    sizes_to_bounds,
    flatten_bytes,
    flatten_lists,
    rebatch_by_bytes,
    list_sums,
    matrix_to_list_array,
)
from lobbyledger.llm.frames import (
    Batches,
    broadcast,
    select_id_and_text,
    map_batches,
    map_groups,
    store,
    text_or_empty,
    exclude_documents,
)
from lobbyledger.llm.kneser_ney import CharacterModel, hash_ngrams
from lobbyledger.operators.joins import skew_join
from lobbyledger.staging import release

UNDETERMINED = "und"
CHARACTERS_PER_STEP = 3 << 20
# Hold out one in this many labelled texts, so that even a small corpus has calibration data.
RESERVE_EVERY = 5
# The tolerance for a cross-entropy over n characters is NOISE_BITS / sqrt(n). That is three
# standard errors, as per-character surprisal has a standard deviation of about two bits.
NOISE_BITS = 6.0
TEMPERATURES = [2.0**power for power in range(11)]
# Maximum combined broadcast size of all language models.
MAX_MODEL_BYTES = 128 << 20

_SPACE = ord(" ")
_ARRAYS = [field.name for field in fields(CharacterModel)]
_MODELS = (
    "lang string, grams array<long>, shares array<double>, contexts array<long>,"
    " backoffs array<double>"
)


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _with_text_metadata(texts: DataFrame) -> DataFrame:
    return texts.withColumns(
        {"text_hash": F.xxhash64("text"), "has_letter": _has_letter()}
    )


def _normalize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized code points and the bounds of each text.

    Letters and marks are lowercased; runs of other characters collapse to a single space.
    """
    data, _ = flatten_bytes(texts)
    codepoints = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)
    char_map = np.zeros(codepoints.max(initial=0) + 1, np.uint32)
    char_map[codepoints] = _SPACE
    for codepoint in np.flatnonzero(char_map):
        if unicodedata.category(chr(codepoint))[0] in "LM":
            char_map[codepoint] = ord(chr(codepoint).lower()[0])
    codepoints = char_map[codepoints]
    bounds = sizes_to_bounds(as_numpy(pc.utf8_length(texts)))
    after_space = np.append(True, codepoints == _SPACE)
    after_space[bounds] = True
    extra_spaces = np.flatnonzero(after_space[:-1] & (codepoints == _SPACE))
    return np.delete(codepoints, extra_spaces), bounds - np.searchsorted(
        extra_spaces, bounds
    )


def _iter_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the n-grams ending at each character, in chunks that may split a long text.

    Each chunk holds its distinct n-grams, each character's index into them, and the text bounds
    within the chunk.
    """
    codepoints, bounds = _normalize(texts)
    # Left-pad each text with spaces so that n-grams do not cross text boundaries.
    pad_positions = np.repeat(bounds[:-1], order - 1)
    padded = np.insert(codepoints, pad_positions, _SPACE)
    is_text = np.insert(np.ones(len(codepoints), bool), pad_positions, False)[
        order - 1 :
    ]
    for start in range(0, len(is_text), CHARACTERS_PER_STEP):
        chunk = slice(start, start + CHARACTERS_PER_STEP)
        windows = sliding_window_view(padded, order)[chunk]
        offsets = np.flatnonzero(is_text[chunk])
        encoded = pa.array(hash_ngrams(windows)[offsets]).dictionary_encode()
        indices = as_numpy(encoded.indices)
        unique_idx = np.empty(len(encoded.dictionary), np.int64)
        unique_idx[indices] = offsets
        yield windows[unique_idx], indices, np.clip(bounds, 0, len(indices))
        bounds = bounds - len(indices)


def _cross_entropies(
    texts: pa.Array, models: list[CharacterModel], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's character count and its bits per character under each model."""
    lengths = np.zeros(len(texts), np.int64)
    bits = np.zeros((len(texts), len(models)))
    for ngrams, indices, bounds in _iter_ngrams(texts, order):
        lengths += np.diff(bounds)
        for i, model in enumerate(models):
            bits[:, i] -= list_sums(
                np.log2(model.probabilities(ngrams)).take(indices), bounds
            )
    return lengths, bits / np.maximum(lengths, 1)[:, None]


def _posterior(entropy: Column, temperature: float) -> Column:
    """Convert a language's cross-entropy to its posterior probability among known languages."""

    def odds(bits: Column) -> Column:
        return F.pow(2.0, (F.col("lowest") - bits) * F.col("length") / temperature)

    return odds(entropy) / F.aggregate(
        "entropies", F.lit(0.0), lambda acc, x: acc + odds(x)
    )


def _entropy_lower_bound(entropy: Column) -> Column:
    return entropy - NOISE_BITS / F.sqrt("length")


@dataclass(frozen=True)
class LanguageIdentifier:
    """Fitted language identifier, as returned by `fit_languages`.

    Attributes:
        models: A `CharacterModel` for each of ``languages``.
        limits: Per-language cross-entropy thresholds above which a text is rejected.
        temperature: Divisor for log-likelihoods, needed because characters are not independent.
    """

    languages: list[str]
    models: Broadcast
    order: int
    limits: list[float]
    temperature: float = 1.0

    def measure(self, texts: DataFrame) -> DataFrame:
        """Replace ``text`` with its ``length``, per-language ``entropies`` and their ``lowest``."""
        models, order = self.models, self.order

        def score_batches(batches: Batches) -> Batches:
            for batch in rebatch_by_bytes(batches, CHARACTERS_PER_STEP * 9 // 10):
                lengths, entropies = _cross_entropies(
                    batch["text"], models.value, order
                )
                scored = batch.drop_columns("text").append_column(
                    "length", pa.array(lengths)
                )
                yield scored.append_column("entropies", matrix_to_list_array(entropies))

        schema = (
            f"{texts.drop('text').schema.toDDL()}, length long, entropies array<double>"
        )
        return map_batches(texts, score_batches, schema).withColumn(
            "lowest", F.array_min("entropies")
        )

    def identify(self, documents: DataFrame) -> DataFrame:
        """Predict each document's language from its full ``text``, without a shuffle.

        Texts that are null or have no letters are labelled ``und`` with score 0 and rejected. If no
        language was fitted, all other texts are also ``und`` but are not rejected. Ties go to the
        language that sorts first. Each input row yields one output row, regardless of ``doc_id``.
        Other columns are ignored. Very long texts are scored in chunks of three million characters.

        Returns:
            ``doc_id``, ``text_hash``, ``lang_pred`` (the language with the lowest
            ``cross_entropy``, in bits per character), its calibrated probability ``score``, and
            ``rejected``: whether the text exceeds that language's rejection threshold.
        """
        return self.judge(
            self.measure(_with_text_metadata(select_id_and_text(documents)))
        )

    def judge(self, scored: DataFrame) -> DataFrame:
        """Build the output of `identify` from precomputed cross-entropies."""
        can_predict = F.col("has_letter") & F.lit(bool(self.languages))
        lowest = F.col("lowest")
        best_idx = F.array_position("entropies", lowest).cast("int") - 1
        language = F.get(F.lit(self.languages).cast("array<string>"), best_idx)
        limit = F.get(F.lit(self.limits).cast("array<double>"), best_idx)
        rejected = F.when(can_predict, _entropy_lower_bound(lowest) > limit).otherwise(
            ~F.col("has_letter")
        )
        return scored.select(
            "doc_id",
            "text_hash",
            F.when(can_predict, language).otherwise(UNDETERMINED).alias("lang_pred"),
            F.when(can_predict, lowest).alias("cross_entropy"),
            F.when(can_predict, _posterior(lowest, self.temperature))
            .otherwise(0.0)
            .alias("score"),
            rejected.alias("rejected"),
        )

    def drop_rejected(self, documents: DataFrame) -> DataFrame:
        """Filter out the rows that `identify` rejects, preserving all columns.

        Duplicate rows are kept or dropped together. Empty input gives empty output.
        """
        return exclude_documents(documents, self.identify(documents).where("rejected"))


def _sampling_key() -> Column:
    """Hash the text to a value from 0 to 1, so that duplicates share a sampling key."""
    return F.shiftrightunsigned(F.xxhash64("text"), 1) / 2.0**63


def _sample_per_language(labelled: DataFrame, max_characters: int) -> DataFrame:
    """Randomly sample distinct, untruncated texts until each language has ``max_characters``."""
    lang_stats = labelled.groupBy("lang").agg(
        F.sum(F.length("text")).alias("characters"),
        F.min(_sampling_key()).alias("first"),
    )
    with_stats = skew_join(labelled, store(lang_stats), "lang").withColumn(
        "draw", _sampling_key()
    )
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(RESERVE_EVERY)) == 0
    is_sampled = F.col("draw") <= 2 * max_characters / F.col("characters")
    candidates = with_stats.where(
        is_sampled & ~is_holdout | (F.col("draw") == F.col("first"))
    )
    running_total = F.sum(F.length("text")).over(
        Window.partitionBy("lang").orderBy("draw")
    )
    return (
        candidates.select("lang", "text", "draw")
        .distinct()
        .withColumn("before", running_total - F.length("text"))
        .where(F.col("before") < max_characters)
        .select("lang", "text")
    )


def _estimate_model_parameters(sample: DataFrame, order: int) -> DataFrame:
    """Fit a `CharacterModel` per ``lang`` and return each model's arrays as one row."""

    def count_ngrams(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, CHARACTERS_PER_STEP):
            for language in pc.unique(batch["lang"]):
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for ngrams, indices, _ in _iter_ngrams(texts, order):
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(ngrams)),
                            "gram": matrix_to_list_array(ngrams.astype(np.int32)),
                            "count": np.bincount(indices),
                        }
                    )

    def fit_model(counts: pa.Table) -> pa.Table:
        ngrams = flatten_lists(counts["gram"])[0].astype(np.uint32).reshape(-1, order)
        model = CharacterModel.estimate(ngrams, as_numpy(counts["count"]))
        arrays = {
            name: matrix_to_list_array(getattr(model, name)[None]) for name in _ARRAYS
        }
        return pa.table({"lang": counts["lang"][:1], **arrays})

    counts = map_batches(
        sample, count_ngrams, "lang string, gram array<int>, count long"
    )
    totals = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    return map_groups(totals, "lang", fit_model, _MODELS)


def _fit_models(
    labelled: DataFrame, order: int, max_characters: int, max_model_bytes: int
) -> tuple[dict[str, CharacterModel], DataFrame]:
    """Return the models and training sample, downsampling until models fit ``max_model_bytes``."""
    model_bytes = F.octet_length("lang") + 8 * sum(
        F.size(name).cast("long") for name in _ARRAYS
    )
    while True:
        sample = store(_sample_per_language(labelled, max_characters))
        params_df = store(_estimate_model_parameters(sample, order))
        if (
            n_bytes := params_df.agg(F.sum(model_bytes)).first()[0] or 0
        ) <= max_model_bytes:
            break
        if max_characters <= 1:
            raise ValueError(
                f"Even on one text of each language the models take {n_bytes} bytes"
            )
        size_df = (
            sample.groupBy("lang")
            .agg(F.sum(F.length("text")).alias("n"))
            .agg(F.max("n"))
        )
        max_sample_size = min(size_df.first()[0], max_characters)
        max_characters = max(max_sample_size * max_model_bytes // (2 * n_bytes), 1)
        release(sample)
        release(params_df)
    params = params_df.toArrow().sort_by("lang")
    release(params_df)
    models = {
        language: CharacterModel(
            *[as_numpy(params[name][row].values) for name in _ARRAYS]
        )
        for row, language in enumerate(params["lang"].to_pylist())
    }
    return models, sample


def _calibrate(
    raw: LanguageIdentifier,
    holdout: DataFrame,
    keep_fraction: float,
    margin_bits: float,
) -> LanguageIdentifier:
    label_position = F.array_position(F.lit(raw.languages), F.col("lang")).cast("int")
    label_entropy = F.element_at("entropies", label_position)
    losses = [F.sum(-F.log(_posterior(label_entropy, t) + 1e-12)) for t in TEMPERATURES]
    quantile = F.percentile_approx(
        _entropy_lower_bound(label_entropy), keep_fraction, 100_000
    )
    lang_stats = holdout.groupBy("lang").agg(quantile, F.array(*losses)).collect()
    if not lang_stats:
        return raw
    limits = {language: entropy + margin_bits for language, entropy, _ in lang_stats}
    return replace(
        raw,
        limits=[limits.get(language, math.inf) for language in raw.languages],
        temperature=TEMPERATURES[
            np.sum([loss for _, _, loss in lang_stats], axis=0).argmin()
        ],
    )


class IdentificationResult(NamedTuple):
    """A fitted identifier and its predictions (``rows``) for the corpus it was trained on."""

    identifier: LanguageIdentifier
    rows: DataFrame


def identify_languages(
    documents: DataFrame,
    is_training: Column | bool = True,
    order: int = 4,
    max_characters: int = 2_000_000,
    keep_fraction: float = 0.999,
    margin_bits: float = 0.5,
    max_model_bytes: int = MAX_MODEL_BYTES,
) -> IdentificationResult:
    """Train on ``text`` and ``lang`` where ``is_training`` is true, then predict for every row.

    Each language's model is fitted on a sample of at most ``max_characters`` plus one text. Model
    sizes are checked before collecting to the driver. If there are so many languages that the
    total exceeds ``max_model_bytes``, the models are refitted on smaller samples.

    Every text is then scored once, and the held-out labelled texts are used for calibration. A
    language's rejection threshold is ``margin_bits`` above the ``keep_fraction`` quantile of its
    cross-entropies, adjusted for noise in short texts. A language with no held-out texts rejects
    nothing. The temperature is chosen to minimise log loss.

    Rows with a null ``lang``, or a text that is null or has no letters, are excluded from training.
    Texts are deduplicated before fitting. Empty input gives no rows and an identifier with no
    languages.

    Raises:
        ValueError: If the models are too large even with only one text per language.
    """
    label = F.when(F.lit(is_training), F.col("lang").cast("string")).alias("lang")
    texts = documents.select(
        F.col("doc_id").cast("long"), label, text_or_empty().alias("text")
    )
    texts = _with_text_metadata(texts)
    is_usable = F.col("lang").isNotNull() & F.col("has_letter")
    labelled = texts.where(is_usable).select("lang", "text")
    models, sample = _fit_models(labelled, order, max_characters, max_model_bytes)
    broadcast_models = broadcast(documents.sparkSession, list(models.values()))
    identifier = LanguageIdentifier(
        list(models), broadcast_models, order, [math.inf] * len(models)
    )
    scored = store(identifier.measure(texts))
    if models:
        training_hashes = sample.select(F.xxhash64("text").alias("text_hash"))
        holdout = skew_join(
            scored.where(is_usable), training_hashes, "text_hash", "left_anti"
        )
        identifier = _calibrate(identifier, holdout, keep_fraction, margin_bits)
    release(sample)
    return IdentificationResult(identifier, identifier.judge(scored))


def fit_languages(labelled: DataFrame, **kwargs) -> LanguageIdentifier:
    """Fit an identifier for other corpora on ``text`` and ``lang``; see `identify_languages`."""
    texts = labelled.select(F.lit(None).alias("doc_id"), "text", "lang").dropna(
        subset="lang"
    )
    return identify_languages(texts, **kwargs).identifier
