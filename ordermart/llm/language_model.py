"""Train a hashed maximum-entropy language model on a full corpus and score texts with it.

A text is tokenized into its words, with A-Z lowercased, followed by one end token.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermart.llm import maxent
from ordermart.llm.batches import split_batches_by_size, lengths_to_offsets, split_words
from ordermart.llm.columns import (
    PASSTHROUGH_COLUMN,
    pack_columns,
    text_or_empty,
    unpack_columns,
)
from ordermart.llm.pieces import (
    TokenPartitioner,
    expand,
    cogroup_blocks_with_weights,
    find_run_starts,
    compress_matrix,
)
from ordermart.operators.joins import lookup
from ordermart.operators.sets import create_empty_df
from ordermart.session import materialize, releasing_shuffles

# The end token is counted as the empty word.
_END_TOKEN = b""
_LEVELS_PER_DOUBLING = 16
# Default weight table sizing: maximum training tokens per row and minimum number of hash bits.
_TOKENS_PER_ROW, _LEAST_HASH_BITS = 32, 18
# The weight table is split into shards of at most 2**_PIECE_BITS rows. The last column is the row's visit count.
_PIECE_BITS, _COLUMNS = 18, maxent.FANOUT + 1
_WEIGHT_SHARD_SCHEMA = "piece long, rows binary"
_SCORED_PER_TASK = 10_000_000
# Losses are summed in fixed point at this resolution, so the result does not depend on summation order.
_LOSS_UNIT = 2.0**-28
_SCORE_SUMS_SCHEMA = (
    "n_tokens long, n_known long, log_counts double, rare array<binary>, tokens binary"
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the ``count`` of each ``word``, total and distinct token counts, and fitted parameters."""

    counts: DataFrame
    tokens: int
    distinct: int
    # The most frequent words, add-one smoothed symbol counts, and the class tree. The last symbol represents all
    # out-of-vocabulary (OOV) words.
    vocabulary: Broadcast
    # A weight table of 2**hash_bits rows, stored as the ``rows`` of each shard (``piece``) that received any tokens.
    weights: DataFrame
    hash_bits: int


def train_language_model(
    docs: DataFrame,
    vocabulary_size: int = 2**18,
    hash_bits: int | None = None,
    updates: int = 4,
    tokens_per_task: int = 5_000_000,
) -> LanguageModel:
    """Count all tokens in the ``text`` column and fit the model in a single pass over them.

    Up to ``vocabulary_size`` of the most frequent words are predicted from their context. The rest are predicted as a
    single out-of-vocabulary class, within which probabilities are based on counts. The weight table has
    ``2**hash_bits`` rows and by default grows in proportion to the token count. It is stored in fixed-size shards, and
    tokens are partitioned across shards by their two preceding words. A feature that occurs in several shards, as skip
    features do, therefore has separate weights in each. Only the vocabulary is broadcast: a task holds one shard at a
    time, and the driver holds none.

    Texts are hash-partitioned into ``updates`` parts, and one task per shard runs gradient descent over all of them. A
    skewed shard, with more than ``tokens_per_task`` tokens per part, is split across several tasks that start each part
    from the same weights. Their precision-weighted updates are summed row by row, so a context seen by only one task
    keeps its full update. The weights are deterministic but depend on the input partitioning.

    Null and empty texts contribute one end token, long texts are not truncated, and duplicate rows count each time.
    Words with equal counts are treated equally. Empty input yields a model with no known words. Other columns are
    ignored.
    """
    sc = docs.sparkSession.sparkContext
    texts = docs.select(text_or_empty().cast("binary").alias("text"))
    batch_counts = texts.mapInArrow(_count_words, "word binary, count long")
    with releasing_shuffles(docs.sparkSession):
        counts = materialize(
            batch_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
    end_count = F.sum(F.when(F.col("word") == _END_TOKEN, F.col("count")))
    n_tokens, n_distinct, n_end_tokens = (
        value or 0
        for value in counts.agg(F.sum("count"), F.count("*"), end_count).first()
    )

    top_words = _select_vocabulary(
        counts.filter(F.col("word") != _END_TOKEN), vocabulary_size
    )
    smoothed_counts = np.append(n_end_tokens, top_words["count"].to_numpy()) + 1
    smoothed_counts = np.append(
        smoothed_counts, max(n_tokens + n_distinct + 1 - smoothed_counts.sum(), 1)
    )
    words = top_words["word"].combine_chunks().cast(pa.large_binary())
    vocabulary = sc.broadcast(
        (words, smoothed_counts, tuple(maxent.build_huffman_tree(smoothed_counts)))
    )

    if hash_bits is None:
        hash_bits = max(_LEAST_HASH_BITS, (n_tokens // _TOKENS_PER_ROW).bit_length())
    parts = texts.withColumn("part", F.pmod(F.xxhash64("text"), F.lit(updates)))
    encode = partial(
        _build_token_streams,
        vocabulary=vocabulary,
        dealer=_create_partitioner(vocabulary, hash_bits),
    )
    streams = parts.mapInArrow(encode, "part long, tokens binary").withColumn(
        "stream", F.monotonically_increasing_id()
    )
    with releasing_shuffles(docs.sparkSession):
        weights = _train_weight_shards(
            materialize(streams), vocabulary, hash_bits, updates, tokens_per_task
        )
    return LanguageModel(counts, n_tokens, n_distinct, vocabulary, weights, hash_bits)


def score_texts(
    docs: DataFrame, model: LanguageModel, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and ``score`` for each ``text``.

    ``score`` is the text's log10 probability under the model, and ``base_score`` is its log10 probability under an
    add-one smoothed unigram model. Both treat all unseen words as a single word. Tokens are shuffled to their weight
    shards, and out-of-vocabulary words are joined to their counts.

    Null and empty texts consist of just an end token, and long texts are not truncated. Rows with null or duplicate ids
    are scored independently. Empty input yields an empty result. Only the ``carry`` columns are passed through.
    """
    texts = docs.select(
        pack_columns(carry), text_or_empty().cast("binary").alias("text")
    )
    schema = StructType(
        [texts.schema[PASSTHROUGH_COLUMN], *StructType.fromDDL(_SCORE_SUMS_SCHEMA)]
    )
    partitioner = _create_partitioner(model.vocabulary, model.hash_bits)
    scored = texts.mapInArrow(
        partial(_score_by_counts, vocabulary=model.vocabulary, dealer=partitioner),
        schema,
    )
    scored = materialize(
        scored.withColumns(
            {"row": F.monotonically_increasing_id(), "n_rare": F.size("rare")}
        )
    )
    streams = scored.dropna(subset="tokens").select(
        F.lit(0).alias("part"), F.col("row").alias("stream"), "tokens"
    )
    with releasing_shuffles(docs.sparkSession):
        context_scores = materialize(_score_in_context(streams, model))

    oov_counts = lookup(
        scored.select("row", F.explode("rare").alias("word")),
        model.counts,
        ["word"],
        "inner",
    )
    oov_stats = oov_counts.groupBy("row").agg(
        F.count("*").alias("known"), F.sum(F.log10(F.col("count") + 1)).alias("logs")
    )
    oov_total = model.vocabulary.value[1][-1]
    base_score = (
        F.col("log_counts")
        + F.col("logs")
        - F.col("n_tokens") * math.log10(model.tokens + model.distinct + 1)
    )
    score = F.col("log_model") + F.col("logs") - F.col("n_rare") * math.log10(oov_total)
    n_known = (F.col("n_known") + F.col("known")).alias("n_known")
    joined = (
        scored.join(context_scores, "row")
        .join(oov_stats, "row", "left")
        .fillna(0, ["known", "logs"])
    )
    return unpack_columns(
        joined.select(
            PASSTHROUGH_COLUMN,
            "n_tokens",
            n_known,
            base_score.alias("base_score"),
            score.alias("score"),
        )
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches):
        words, counts = (
            split_words(batch["text"].to_pylist())[0].value_counts().flatten()
        )
        yield pa.record_batch({"word": words.cast(pa.binary()), "count": counts})
        yield pa.record_batch({"word": [_END_TOKEN], "count": [len(batch)]})


def _select_vocabulary(counts: DataFrame, max_words: int) -> pa.Table:
    """Return up to ``max_words`` of the most frequent words, using a histogram cutoff to avoid a global sort."""
    bucket = F.floor(F.log2("count") * _LEVELS_PER_DOUBLING)
    histogram = sorted(counts.groupBy(bucket).count().collect(), reverse=True)
    running_totals = accumulate(n_words for _, n_words in histogram)
    cutoff = next(
        (
            row[0]
            for row, total in zip(histogram, running_totals, strict=True)
            if total > max_words
        ),
        -1,
    )
    return counts.filter(bucket > cutoff).toArrow().sort_by("word")


def _encode_tokens(
    batch: pa.RecordBatch, vocabulary_words: pa.Array
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return a batch's token symbols, the start offset of each text, and the out-of-vocabulary words."""
    words, offsets = split_words(batch["text"].to_pylist())
    indices = pc.index_in(words, vocabulary_words)
    symbols = np.insert(
        indices.fill_null(len(vocabulary_words)).to_numpy() + 1,
        offsets[1:],
        maxent.END_SYMBOL,
    )
    return (
        symbols,
        offsets[:-1] + np.arange(len(batch)),
        words.filter(indices.is_null()),
    )


def _create_partitioner(vocabulary: Broadcast, hash_bits: int) -> TokenPartitioner:
    return TokenPartitioner(vocabulary, 2 ** max(hash_bits - _PIECE_BITS, 0))


def _build_token_streams(
    batches: Iterator[pa.RecordBatch], vocabulary: Broadcast, dealer: TokenPartitioner
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in batch["part"].unique():
            for texts in split_batches_by_size(
                [batch.filter(pc.equal(batch["part"], part))]
            ):
                symbols, _, _ = _encode_tokens(texts, vocabulary.value[0])
                yield pa.record_batch(
                    {"part": [part.as_py()], "tokens": [dealer.stream(symbols)]}
                )


def _train_weight_shards(
    streams: DataFrame,
    vocabulary: Broadcast,
    hash_bits: int,
    updates: int,
    tokens_per_task: int,
) -> DataFrame:
    """Train and return the weight shards. Only skewed shards, which span several tasks, are merged after each part."""
    partitioner = _create_partitioner(vocabulary, hash_bits)
    shard_size = 2 ** min(hash_bits, _PIECE_BITS)

    def fit_shard(blocks: pa.Table, initial_shard: pa.Table) -> pa.Table:
        if not len(blocks):
            return initial_shard.select(["piece", "rows"]).schema.empty_table()
        weights, visits = _load_weight_shard(initial_shard, shard_size)
        for _, _, windows in partitioner.read(blocks):
            maxent.descend(
                maxent.ClassTree(*vocabulary.value[2]), weights, visits, windows
            )
        return pa.table(
            {
                "piece": blocks["piece"][:1],
                "rows": [np.column_stack([weights, visits]).tobytes()],
            }
        )

    skewed_shards = partitioner.crowded(streams, updates * tokens_per_task)
    is_skewed = F.col("piece").isin(list(skewed_shards))
    skewed_weights = create_empty_df(
        streams.sparkSession, StructType.fromDDL(_WEIGHT_SHARD_SCHEMA)
    )
    unskewed_weights = materialize(
        cogroup_blocks_with_weights(
            partitioner.deal(streams).filter(~is_skewed), skewed_weights, {}
        ).applyInArrow(fit_shard, _WEIGHT_SHARD_SCHEMA)
    )
    for part in range(updates if skewed_shards else 0):
        blocks = partitioner.deal(streams.filter(F.col("part") == part)).filter(
            is_skewed
        )
        fitted = cogroup_blocks_with_weights(
            blocks, skewed_weights, skewed_shards
        ).applyInArrow(fit_shard, _WEIGHT_SHARD_SCHEMA)
        versions = fitted.withColumn("is_start", F.lit(False)).union(
            skewed_weights.withColumn("is_start", F.lit(True))
        )
        skewed_weights = materialize(
            versions.groupBy("piece").applyInArrow(
                _merge_shard_updates, _WEIGHT_SHARD_SCHEMA
            )
        )
    return unskewed_weights.union(skewed_weights)


def _load_weight_shard(piece: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a shard's weights and visit counts, or return zeros if the shard has not been stored."""
    values = (
        np.frombuffer(piece["rows"][0].as_py(), np.float32)
        if len(piece)
        else np.zeros(size * _COLUMNS, np.float32)
    )
    rows = values.reshape(size, _COLUMNS)
    return rows[:, :-1].copy(), rows[:, -1].copy()


def _merge_shard_updates(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge every task's updates into a shard's initial weights, streaming them to support any number of tasks.

    Each row's delta is weighted by its precision, which makes the updates additive.
    """
    initial_rows = np.zeros((1, _COLUMNS))
    n_tasks = 0
    visits = 0
    precision_sum = 0
    weighted_sum = 0
    for batch in batches:
        for serialized, is_initial in zip(
            batch["rows"], batch["is_start"].to_pylist(), strict=True
        ):
            rows = (
                np.frombuffer(serialized.as_py(), np.float32)
                .reshape(-1, _COLUMNS)
                .astype(float)
            )
            if is_initial:
                initial_rows = rows
            else:
                precision = maxent.precision(rows[:, -1:])
                n_tasks = n_tasks + 1
                visits = visits + rows[:, -1:]
                precision_sum = precision_sum + precision
                weighted_sum = weighted_sum + precision * rows[:, :-1]
    visits = visits - (n_tasks - 1) * initial_rows[:, -1:]
    weights = initial_rows[:, :-1] + (
        weighted_sum - precision_sum * initial_rows[:, :-1]
    ) / maxent.precision(visits)
    yield pa.record_batch(
        {
            "piece": [key[0].as_py()],
            "rows": [np.hstack([weights, visits], dtype="f4").tobytes()],
        }
    )


def _score_in_context(streams: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute ``log_model`` for each text's ``row`` by summing token losses within each shard, then across shards."""
    vocabulary = model.vocabulary
    shard_size = 2 ** min(model.hash_bits, _PIECE_BITS)
    partitioner = _create_partitioner(vocabulary, model.hash_bits)

    def score_shard(blocks: pa.Table, piece: pa.Table) -> pa.Table:
        tree, (weights, _) = maxent.ClassTree(*vocabulary.value[2]), _load_weight_shard(
            piece, shard_size
        )
        stream_ids, partial_losses = [], []
        for first_row_ids, token_row_ids, windows in partitioner.read(blocks):
            losses = np.rint(
                maxent.log_probabilities(tree, weights, windows) / -_LOSS_UNIT
            ).astype(np.int64)
            starts = find_run_starts(token_row_ids)
            sums = np.stack([token_row_ids[starts], np.add.reduceat(losses, starts)])
            for first_row_id, (row_ids, row_losses) in zip(
                first_row_ids,
                np.hsplit(sums, np.searchsorted(sums[0], first_row_ids[1:])),
                strict=True,
            ):
                stream_ids.append(first_row_id)
                partial_losses.append(
                    compress_matrix(
                        np.stack([np.diff(row_ids, prepend=first_row_id), row_losses])
                    )
                )
        return pa.table(
            {
                "stream": pa.array(stream_ids, pa.int64()),
                "losses": pa.array(partial_losses, pa.binary()),
            }
        )

    def sum_losses(partial_losses: pa.Table) -> pa.Table:
        row_id_deltas, losses = zip(
            *map(expand, partial_losses["losses"].to_pylist()), strict=True
        )
        sums = np.bincount(
            np.concatenate(list(map(np.cumsum, row_id_deltas))), np.concatenate(losses)
        )
        row_ids = partial_losses["stream"][0].as_py() + np.arange(len(sums))
        return pa.table(
            {"row": row_ids, "log_model": sums * -_LOSS_UNIT / math.log(10)}
        )

    cogrouped = cogroup_blocks_with_weights(
        partitioner.deal(streams),
        model.weights,
        partitioner.crowded(streams, _SCORED_PER_TASK),
    )
    partial_losses = cogrouped.applyInArrow(score_shard, "stream long, losses binary")
    return partial_losses.groupBy("stream").applyInArrow(
        sum_losses, "row long, log_model double"
    )


def _score_by_counts(
    batches: Iterator[pa.RecordBatch], vocabulary: Broadcast, dealer: TokenPartitioner
) -> Iterator[pa.RecordBatch]:
    """Yield each text's unigram sums over in-vocabulary tokens, with its out-of-vocabulary words in ``rare``.

    The first row of each batch holds the ``tokens`` stream for the whole batch.
    """
    words, smoothed_counts, _ = vocabulary.value
    log_counts = np.append(np.log10(smoothed_counts[:-1]), 0)
    for batch in split_batches_by_size(batches):
        symbols, starts, oov_words = _encode_tokens(batch, words)
        sum_per_text = partial(np.add.reduceat, indices=starts)
        oov_offsets = lengths_to_offsets(
            sum_per_text(symbols > len(words), dtype=np.int64)
        )
        columns = {
            "n_tokens": np.diff(starts, append=len(symbols)),
            "n_known": sum_per_text(log_counts[symbols] > 0, dtype=np.int64),
            "log_counts": sum_per_text(log_counts[symbols]),
            "rare": pa.ListArray.from_arrays(oov_offsets, oov_words.cast(pa.binary())),
            "tokens": [dealer.stream(symbols), *[None] * (len(batch) - 1)],
        }
        yield pa.record_batch(
            {PASSTHROUGH_COLUMN: batch[PASSTHROUGH_COLUMN], **columns}
        )
