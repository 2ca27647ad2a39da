"""Language identification with a small byte-level convolutional network."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.llm.arrays import Ragged, text_blocks, utf8_bytes
from almoner.llm.documents import text_or_empty
from almoner.operators.lookups import join_lookup

UNDETERMINED = "und"

_WINDOW_BYTES = 128
_FILTER_WIDTHS = (2, 3, 5)
_FILTERS_PER_WIDTH = 16
_EMBEDDING_DIM = 8
_MAX_FILTER_WIDTH = max(_FILTER_WIDTHS)
# Windows overlap so that every receptive field falls entirely within one window.
_STRIDE = _WINDOW_BYTES - _MAX_FILTER_WIDTH + 1
# This byte never occurs in UTF-8.
_PADDING_BYTE = 0xFF
_WINDOWS_PER_BATCH = 64
_LEARNING_RATE = 0.02


@dataclass(frozen=True)
class LanguageModel:
    """CNN classifier with byte embeddings, filters of several widths, max pooling and a softmax over languages.

    Narrow filters are zero-padded to the maximum width so that one matrix product applies all filters.
    """

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @property
    def parameters(self) -> list[np.ndarray]:
        return [
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def text_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, averaged over its windows and weighted by unpadded length."""
        data = utf8_bytes(texts)
        starts, text_idx, window_lengths = _compute_windows(data)
        sums = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(starts), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            responses = self._responses(
                self._patches(
                    _extract_padded_windows(
                        data.values, starts[batch], window_lengths[batch]
                    )
                )
            )
            np.add.at(
                sums,
                text_idx[batch],
                self._softmax(self._pooled(responses)) * window_lengths[batch, None],
            )
        return sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, in the order of ``parameters``.

        Max pooling propagates the gradient only to each filter's argmax position.
        """
        patches = self._patches(windows)
        responses = self._responses(patches)
        pooled = self._pooled(responses)
        argmax = responses.argmax(axis=0)
        window_idx = np.arange(len(windows))[:, None]
        grad_logits = (
            self._softmax(pooled) - (labels[:, None] == np.arange(len(self.languages)))
        ) / len(windows)
        grad_responses = (grad_logits @ self.output.T) * (pooled > 0)

        grad_filters = (
            np.einsum("wfp,wf->pf", patches[argmax, window_idx], grad_responses)
            * _filter_mask()
        )
        patch_bytes = windows[
            window_idx[:, :, None], argmax[:, :, None] + np.arange(_MAX_FILTER_WIDTH)
        ].ravel()
        grad_patches = (grad_responses[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING_DIM
        )
        grad_embedding = np.stack(
            [np.bincount(patch_bytes, column, 256) for column in grad_patches.T], axis=1
        )
        return [
            grad_embedding,
            grad_filters,
            grad_responses.sum(axis=0),
            pooled.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Return the byte embeddings in each receptive field, indexed by position and window."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(
            embedded, _MAX_FILTER_WIDTH * _EMBEDDING_DIM, axis=1
        )[:, ::_EMBEDDING_DIM]
        return np.ascontiguousarray(patches.swapaxes(0, 1))

    def _responses(self, patches: np.ndarray) -> np.ndarray:
        return (patches.reshape(-1, len(self.filters)) @ self.filters).reshape(
            *patches.shape[:2], -1
        )

    def _pooled(self, responses: np.ndarray) -> np.ndarray:
        return np.maximum(responses.max(axis=0) + self.filter_bias, 0)

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_language_model(
    labelled_docs: DataFrame, max_examples: int = 8000, steps: int = 700, seed: int = 0
) -> LanguageModel:
    """Train the model on ``text`` and ``lang``, using one excerpt each from at most ``max_examples`` distinct texts.

    Texts are sampled by hash and roughly balanced across languages. Rows without a language or text are ignored; if
    no rows remain, the model has no languages.
    """
    examples = _sample_balanced_excerpts(labelled_docs, max_examples, seed).toArrow()
    languages, labels = np.unique(examples["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    model = _init_model(languages.tolist(), rng)
    if len(languages) > 1:
        _fit(
            model, utf8_bytes(examples["excerpt"].combine_chunks()), labels, steps, rng
        )
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, most likely language (``lang_pred``) and that language's probability (``score``).

    Predictions use the full text and ignore other columns. Text that is null or has no letters is labelled ``und``
    with score 0, as is all text if the model has no languages. Ties go to the language that sorts first. Null ids and
    duplicate rows get no special handling.
    """
    language_codes = pa.array([*model.languages, UNDETERMINED])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            pred_idx = np.full(block.num_rows, len(model.languages))
            score = np.zeros(block.num_rows)
            if model.languages:
                has_letters = pc.match_substring_regex(
                    block["text"], r"\p{L}"
                ).to_numpy(zero_copy_only=False)
                probabilities = model.text_probabilities(block["text"])[has_letters]
                pred_idx[has_letters], score[has_letters] = probabilities.argmax(
                    axis=1
                ), probabilities.max(axis=1)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "lang_pred": language_codes.take(pred_idx),
                    "score": score,
                }
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    return texts.mapInArrow(predict, "doc_id bigint, lang_pred string, score double")


def _sample_balanced_excerpts(
    labelled_docs: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    valid_docs = labelled_docs.where(F.isnotnull("lang") & (F.col("text") != ""))
    text_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "text"), 1)
    start = (
        text_hash % F.greatest(F.length("text") - 2 * _WINDOW_BYTES + 1, F.lit(1)) + 1
    )
    excerpt = F.substring("text", start.cast("int"), 2 * _WINDOW_BYTES)
    excerpts = valid_docs.select(
        F.col("lang").cast("string"), text_hash.alias("draw"), excerpt.alias("excerpt")
    )
    lang_counts = excerpts.groupBy("lang").agg(
        F.approx_count_distinct("draw").alias("texts")
    )

    # For a language with n texts, the k-th smallest hash is at about k / n of the range, so ``turn`` estimates rank k.
    ranked = join_lookup(excerpts, lang_counts, ["lang"]).withColumn(
        "turn", F.col("draw") / 2.0**63 * F.col("texts")
    )
    candidates = ranked.where(F.col("turn") <= 2 * max_examples).distinct()
    return (
        candidates.orderBy("turn", "lang").limit(max_examples).select("lang", "excerpt")
    )


def _init_model(languages: list[str], rng: np.random.Generator) -> LanguageModel:
    def init_normal(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    mask = _filter_mask()
    num_filters = mask.shape[1]
    filters = init_normal(0.2, *mask.shape) * mask
    output = init_normal(0.1, num_filters, len(languages))
    embedding = init_normal(0.3, 256, _EMBEDDING_DIM)
    return LanguageModel(
        languages,
        embedding,
        filters,
        init_normal(0, num_filters),
        output,
        init_normal(0, len(languages)),
    )


def _fit(
    model: LanguageModel,
    excerpts: Ragged,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Train the model in place using Adam with linear learning rate decay.

    About half of the windows are truncated to simulate short texts and the ends of texts.
    """
    first_moments = [np.zeros_like(parameter) for parameter in model.parameters]
    second_moments = [np.zeros_like(parameter) for parameter in model.parameters]
    lengths = excerpts.lengths
    for step in range(1, steps + 1):
        batch = rng.integers(len(labels), size=_WINDOWS_PER_BATCH)
        window_lengths = np.minimum(
            np.minimum(rng.integers(8, 2 * _WINDOW_BYTES, len(batch)), _WINDOW_BYTES),
            lengths[batch],
        )
        starts = excerpts.offsets[batch] + rng.integers(
            lengths[batch] - window_lengths + 1
        )
        gradients = model.gradients(
            _extract_padded_windows(excerpts.values, starts, window_lengths),
            labels[batch],
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for parameter, gradient, m, v in zip(
            model.parameters, gradients, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            parameter -= step_size * m / (np.sqrt(v) + 1e-8)


def _compute_windows(texts: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset, text index and unpadded byte length of each sliding window over the texts."""
    window_idx = Ragged.ranges(
        np.zeros_like(texts.lengths), -(-texts.lengths // _STRIDE)
    )
    text_idx = window_idx.owners
    starts = texts.offsets[text_idx] + window_idx.values * _STRIDE
    window_lengths = np.minimum(texts.offsets[text_idx + 1] - starts, _WINDOW_BYTES)
    return starts, text_idx, window_lengths


def _extract_padded_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    positions = np.arange(_WINDOW_BYTES)
    return np.where(
        positions < lengths[:, None],
        data.take(starts[:, None] + positions, mode="clip"),
        np.uint8(_PADDING_BYTE),
    )


def _filter_mask() -> np.ndarray:
    """Return a boolean (input, filter) mask of the inputs that fall within each filter's width."""
    return (
        np.arange(_MAX_FILTER_WIDTH * _EMBEDDING_DIM)[:, None]
        < np.repeat(_FILTER_WIDTHS, _FILTERS_PER_WIDTH) * _EMBEDDING_DIM
    )
