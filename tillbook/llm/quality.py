"""A byte-level text quality classifier, implemented as a small convolutional network in NumPy.

Each text is split into overlapping chunks. Each chunk is convolved with learned filters, max-pooled
and embedded by a hidden layer, and the mean embedding gives one probability. Pooling per chunk lets
the network detect what a passage lacks, such as variety, and the mean makes the score independent
of text length.

Training also reads whole texts, so it runs on the executors. In each round, a few tasks take Adam
steps on their own shard of the examples, and only the weights return to the driver to be averaged.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, lit, pmod, xxhash64

from tillbook.llm.arrays import run_start_mask, expand_ranges, flatten_to_bytes
from tillbook.llm.tables import settle, to_utf8_bytes
from tillbook.operators.frames import semi_join
from tillbook.session import temporary_stages

CHUNK_BYTES = 128
CHUNK_STRIDE = 120
QUALITY_THRESHOLD = 0.7

_FILTER_WIDTH, _FILTERS, _HIDDEN_UNITS = 3, 32, 16
_PADDING = 0xFF  # This byte never occurs in valid UTF-8.
_CHUNKS_IN_CACHE, _CHUNKS_AT_ONCE = 16, 1024
_SHARES = 4
_STINTS = 4
_BATCH_ROWS = 8
_LEARNING_RATE = 0.02
_LAYER_SHAPES = (
    (_FILTER_WIDTH, 256, _FILTERS),
    (_FILTERS, _HIDDEN_UNITS),
    (_HIDDEN_UNITS,),
    (_HIDDEN_UNITS,),
    (1,),
)


class ByteNetwork(NamedTuple):
    """Network weights. `filters` is indexed by kernel offset, byte value and filter."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def train_network(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 4000,
    steps: int = 400,
    seed: int = 0,
) -> ByteNetwork:
    """Fit a network to `labels` (doc_id, quality 0 or 1) of `documents` (doc_id, text).

    Training uses every chunk of at most `max_rows` labelled documents, sampled by a hash of the id.
    The batch size grows if `steps` would not cover them all. Null ids and null labels are ignored,
    and multiple labels for one id are averaged. With no training examples, the network accepts every
    text. The weights are deterministic and do not depend on how the input is partitioned.
    """
    sample_hash = xxhash64("doc_id", lit(seed))
    mean_labels = labels.groupBy("doc_id").agg(avg("quality").alias("label")).dropna()
    sampled_labels = (
        semi_join(mean_labels, documents, ["doc_id"])
        .orderBy(sample_hash)
        .limit(max_rows)
    )
    labelled = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    deduplicated = labelled.select(
        sample_hash.alias("lot"), to_utf8_bytes("text").alias("text"), "label"
    ).distinct()
    weights = _initialize_weights(seed)
    with temporary_stages(documents.sparkSession):
        examples = settle(
            deduplicated.withColumn("share", pmod("lot", lit(_SHARES)).cast("int"))
        )
        for round_index in range(_STINTS):
            weights = _run_training_round(examples, weights, round_index, steps, seed)
    return _unflatten_weights(weights)


def quality_score(network: ByteNetwork, text_col: str = "text") -> Column:
    """Return the probability that the whole text is of good quality. Null is scored as empty text."""

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(_predict_probabilities(network, *flatten_to_bytes(texts)))

    return score_texts(to_utf8_bytes(text_col))


def filter_by_quality(
    documents: DataFrame, network: ByteNetwork, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep the rows whose whole text scores at least `threshold`, preserving all columns."""
    return documents.filter(quality_score(network) >= threshold)


def _chunk_starts(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's text index and start offset. Chunks are evenly spaced over the whole text."""
    excess_bytes = np.maximum(np.diff(offsets) - CHUNK_BYTES, 0)
    counts = -(-excess_bytes // CHUNK_STRIDE) + 1
    text_ids, chunk_indices = expand_ranges(0, counts)
    return (
        text_ids,
        offsets[text_ids]
        + chunk_indices * excess_bytes[text_ids] // np.maximum(counts - 1, 1)[text_ids],
    )


def _extract_chunks(
    data: np.ndarray, starts: np.ndarray, text_ends: np.ndarray
) -> np.ndarray:
    """Return one row of bytes per chunk, padded where the text is shorter than a chunk."""
    positions = starts[:, None] + np.arange(CHUNK_BYTES)
    values = data.take(positions, mode="clip") if len(data) else np.uint8(0)
    return np.where(positions < text_ends[:, None], values, np.uint8(_PADDING))


def _convolve(filters: np.ndarray, chunks: np.ndarray) -> np.ndarray:
    """Return activations by position, chunk and filter. Convolving one-hot bytes is a sum of lookups."""
    by_position = chunks.T.astype(np.intp, order="C")
    num_positions = CHUNK_BYTES - len(filters) + 1
    activations = filters[0].take(by_position[:num_positions], axis=0)
    for offset in range(1, len(filters)):
        activations += filters[offset].take(
            by_position[offset : offset + num_positions], axis=0
        )
    return activations


def _hidden_layer(network: ByteNetwork, pooled: np.ndarray) -> np.ndarray:
    return np.tanh(np.einsum("cf,fh->ch", pooled, network.hidden) + network.hidden_bias)


def _output_layer(network: ByteNetwork, means: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(
        0.5 * ((means * network.output).sum(axis=1) + network.output_bias)
    )


def _predict_probabilities(
    network: ByteNetwork, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    text_ids, starts = _chunk_starts(offsets)
    sums = np.zeros((len(offsets) - 1, len(network.output)))
    for batch_start in range(0, len(starts), _CHUNKS_AT_ONCE):
        batch_text_ids = text_ids[batch_start : batch_start + _CHUNKS_AT_ONCE]
        chunks = _extract_chunks(
            data,
            starts[batch_start : batch_start + _CHUNKS_AT_ONCE],
            offsets[batch_text_ids + 1],
        )
        pooled = [
            _convolve(
                network.filters, chunks[block_start : block_start + _CHUNKS_IN_CACHE]
            ).max(axis=0)
            for block_start in range(0, len(chunks), _CHUNKS_IN_CACHE)
        ]
        run_starts = np.flatnonzero(run_start_mask(batch_text_ids))
        embeddings = _hidden_layer(network, np.concatenate(pooled))
        sums[batch_text_ids[run_starts]] += np.add.reduceat(
            embeddings, run_starts, dtype=np.float64
        )
    return _output_layer(network, sums / np.bincount(text_ids)[:, None])


def _max_pool(filters: np.ndarray, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each filter's maximum activation per chunk and its position (the last on a tie)."""
    activations = _convolve(filters, chunks)
    pooled = activations.max(axis=0)
    positions = np.arange(len(activations), dtype=np.uint8)
    return pooled, (
        (activations == pooled).view(np.uint8) * positions[:, None, None]
    ).max(axis=0)


def _compute_gradient(
    network: ByteNetwork, texts: Sequence[np.ndarray], labels: np.ndarray
) -> ByteNetwork:
    """Compute the gradient of the mean cross-entropy over `texts`, each given as its chunks."""
    chunks = np.concatenate(texts)
    counts = np.array([len(text) for text in texts])
    blocks = np.split(chunks, range(_CHUNKS_IN_CACHE, len(chunks), _CHUNKS_IN_CACHE))
    pooled, max_positions = map(
        np.concatenate, zip(*(_max_pool(network.filters, block) for block in blocks))
    )
    embeddings = _hidden_layer(network, pooled)
    means = np.add.reduceat(embeddings, np.cumsum(counts) - counts) / counts[:, None]

    grad_logits = (_output_layer(network, means) - labels) / len(labels)
    grad_preact = (
        np.repeat(grad_logits / counts, counts)[:, None]
        * network.output
        * (1 - embeddings**2)
    )
    grad_pooled = np.einsum("ch,fh->cf", grad_preact, network.hidden)
    # Max-pooling backpropagates a filter's gradient only to the bytes at its maximum activation.
    grad_filters = np.zeros(network.filters.shape)
    for offset, grad_table in enumerate(grad_filters):
        input_bytes = np.take_along_axis(chunks, max_positions + offset, axis=1).astype(
            np.intp
        )
        flat_indices = input_bytes * grad_table.shape[1] + np.arange(
            grad_table.shape[1]
        )
        grad_table.flat = np.bincount(
            flat_indices.ravel(), grad_pooled.ravel(), grad_table.size
        )
    grad_hidden = np.einsum("cf,ch->fh", pooled, grad_preact)
    return ByteNetwork(
        grad_filters,
        grad_hidden,
        grad_preact.sum(axis=0),
        grad_logits @ means,
        grad_logits.sum()[None],
    )


def _initialize_weights(seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    weights = np.zeros(sum(map(np.prod, _LAYER_SHAPES)), np.float32)
    network = _unflatten_weights(weights)
    network.filters[:] = rng.normal(0, 0.1, network.filters.shape)
    network.hidden[:] = rng.normal(0, _FILTERS**-0.5, network.hidden.shape)
    network.output_bias[:] = 2
    return weights


def _unflatten_weights(weights: np.ndarray) -> ByteNetwork:
    """Return the layers as views into the flat `weights` array."""
    layers = np.split(
        weights, np.cumsum([np.prod(shape) for shape in _LAYER_SHAPES[:-1]])
    )
    return ByteNetwork(
        *(layer.reshape(shape) for layer, shape in zip(layers, _LAYER_SHAPES))
    )


def _run_training_round(
    examples: DataFrame, weights: np.ndarray, round_index: int, steps: int, seed: int
) -> np.ndarray:
    def train_shard(shard: pa.Table) -> pa.Table:
        weight_bytes = _run_local_adam(
            shard, weights, round_index, steps, seed
        ).tobytes()
        return pa.table(
            {
                "share": shard["share"][:1],
                "rows": [len(shard)],
                "weights": [weight_bytes],
            }
        )

    shards = examples.repartitionById(_SHARES, "share").groupBy("share")
    results = sorted(
        shards.applyInArrow(
            train_shard, "share int, rows long, weights binary"
        ).collect()
    )
    shard_weights = [
        np.frombuffer(result.weights, np.float32) for result in results
    ] or [weights]
    return np.average(
        shard_weights, 0, [result.rows for result in results] or None
    ).astype(np.float32)


def _run_local_adam(
    shard: pa.Table, weights: np.ndarray, round_index: int, steps: int, seed: int
) -> np.ndarray:
    """Run one round of Adam on the shuffled shard. The learning rate decays to zero over `steps`."""
    shard = shard.sort_by([("lot", "ascending"), ("text", "ascending")])
    data, offsets = flatten_to_bytes(
        shard["text"].cast(pa.large_binary()).combine_chunks()
    )
    text_ids, starts = _chunk_starts(offsets)
    bounds_by_text = zip(
        np.split(starts, np.flatnonzero(run_start_mask(text_ids))[1:]),
        offsets[1:, None],
    )
    texts = [_extract_chunks(data, *bounds) for bounds in bounds_by_text]
    labels = shard["label"].to_numpy()

    rng = np.random.default_rng(seed)
    num_epochs = -(-steps * _BATCH_ROWS // len(texts))
    shuffled_rows = np.concatenate(
        [rng.permutation(len(texts)) for _ in range(num_epochs)]
    )
    batches = np.array_split(
        shuffled_rows[: max(steps * _BATCH_ROWS, len(texts))], steps
    )
    weights, (moment1, moment2) = weights.copy(), np.zeros((2, len(weights)))
    for local_step, step in enumerate(
        np.array_split(np.arange(steps), _STINTS)[round_index], 1
    ):
        rows = batches[step]
        layer_grads = _compute_gradient(
            _unflatten_weights(weights), [texts[row] for row in rows], labels[rows]
        )
        grad = np.concatenate(layer_grads, axis=None)
        lr = _LEARNING_RATE * (1 - step / steps)
        moment1 += 0.1 * (grad - moment1)
        moment2 += 0.01 * (grad**2 - moment2)
        weights -= (
            lr
            * moment1
            / (1 - 0.9**local_step)
            / (np.sqrt(moment2 / (1 - 0.99**local_step)) + 1e-6)
        )
    return weights
