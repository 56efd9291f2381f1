"""Score documents with a hierarchical Pitman-Yor bigram model trained on the corpus itself (Teh, 2006).

In Chinese restaurant process terms, each context word has a restaurant whose customers are the words that follow it.
Each table contributes one customer to a parent restaurant, which is shared by all contexts and has a uniform base
distribution. Table counts are drawn by blocked Gibbs sampling: given an auxiliary weight for each context and the
parent's word distribution, the table counts of all bigrams are independent, so a sweep runs in parallel and exchanges
only per-word sums. A token's probability is the mean of its predictive probabilities over the sweeps after burn-in.

The model is never collected in one place. Texts stay in packed blocks, which request the counts they need through
``exchange``. Words and bigrams are identified by 63-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from heatledger.llm.arrays import (
    TokenisedTexts,
    iter_chunks,
    counts_to_offsets,
    mix_hash64,
)
from heatledger.llm.exchange import (
    MESSAGE_SCHEMA,
    PACKED_WRITE_OPTIONS,
    Bucket,
    build_requests,
    pack_arrays,
    decode_responses,
    unpack_arrays,
    apply_with_responses,
)
from heatledger.llm.seating import sample_gamma, sample_table_counts
from heatledger.session import get_shuffle_partitions
from heatledger.sources.scratch import intermediate_tables, materialize

# The end-of-text token, also the context of a first word. This is both its key and its index in every block's vocabulary.
_BOUNDARY_TOKEN = 0
_TOKENS_PER_BUCKET = 1_000_000
_RANDOM_STREAMS = (
    "context",
    "share",
    "tables",
    "parent tables",
    "parent weight",
    "spare share",
)


@dataclass(frozen=True)
class PitmanYorConfig:
    """Discount and strength parameters for both levels of the model, and the length of the Gibbs chain.

    ``smoothing`` is the pseudocount that the unigram baseline adds to every word. ``block_bytes`` sets how much text
    is processed at once and does not affect the scores.
    """

    discount: float = 0.8
    strength: float = 10.0
    parent_discount: float = 0.6
    parent_strength: float = 100.0
    burn_in: int = 2
    samples: int = 3
    seed: int = 0
    smoothing: float = 0.1
    block_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and 0 < self.parent_discount < 1):
            raise ValueError("discounts must lie between 0 and 1")
        if min(self.strength, self.parent_strength, self.samples, self.smoothing) <= 0:
            raise ValueError("strengths, samples and smoothing must be positive")


def score_documents(
    docs: DataFrame, held_out: Column, model: PitmanYorConfig = PitmanYorConfig()
) -> DataFrame:
    """Train on the rows where ``held_out`` is false, then score every row.

    Tokens are the ASCII-lowercased words plus an end-of-text token. The result has ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, the log10 probabilities ``base_score``
    (smoothed unigram model) and ``score`` (this model), and this model's ``perplexity``. All unseen words are treated
    as a single out-of-vocabulary word.

    A null or empty text has only the end-of-text token. Rows with a null ``held_out`` are excluded from training, and
    null ids are passed through. Duplicate rows each count and get equal scores. Texts are never truncated. Without
    training rows every score is 0, and empty input returns no rows.
    """
    spark = docs.sparkSession
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select(
        "doc_id", coalesce(held_out, lit(True)).alias("held_out"), "text"
    )
    with intermediate_tables(spark) as materialize_result:
        blocks = texts.mapInArrow(
            partial(_tokenise, block_bytes=model.block_bytes),
            f"doc_ids array<{id_type}>, n_tokens bigint, texts binary",
        )
        blocks = materialize(
            blocks.withColumn("block", monotonically_increasing_id()),
            PACKED_WRITE_OPTIONS,
        )
        n_tokens = blocks.agg(F.sum("n_tokens")).first()[0] or 0
        n_buckets = max(
            n_tokens // _TOKENS_PER_BUCKET,
            min(get_shuffle_partitions(spark), n_tokens // 50_000),
            1,
        )

        packed = blocks.select("block", "texts")
        requests = packed.mapInArrow(
            partial(_request_bigram_counts, n_buckets=n_buckets), MESSAGE_SCHEMA
        )
        bigram_counts = materialize(
            requests.groupBy("bucket").applyInArrow(_count_bigrams, MESSAGE_SCHEMA),
            PACKED_WRITE_OPTIONS,
        )
        sweeps, seatings = _run_chain(packed, bigram_counts, model, n_buckets)

        responses = seatings.unionByName(bigram_counts, allowMissingColumns=True)
        scores = apply_with_responses(
            blocks,
            responses,
            partial(
                _score_block,
                sweeps=sweeps,
                id_type=texts.limit(0).toArrow().schema.field("doc_id").type,
            ),
            f"""doc_id {id_type}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,
            base_score double, score double""",
        )
        return materialize_result(scores).withColumn(
            "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
        )


class _SeatingCounts(NamedTuple):
    """Customer and table counts for each word, both as a context and as an outcome in the parent restaurant."""

    customers: np.ndarray
    tables: np.ndarray
    parent_customers: np.ndarray
    parent_tables: np.ndarray


class _VocabularyTotals(NamedTuple):
    """Sums over the whole vocabulary."""

    words: int = 0
    customers: int = 0
    parent_customers: int = 0
    parent_tables: int = 0
    shares: float = 0.0


class _GibbsSweep(NamedTuple):
    """One Gibbs iteration and its conditional draws, which are deterministic across tasks."""

    model: PitmanYorConfig
    number: int
    totals: _VocabularyTotals = _VocabularyTotals()

    def dice(self, stream: str, keys: np.ndarray) -> np.ndarray:
        return mix_hash64(
            mix_hash64(keys, self.model.seed),
            self.number * len(_RANDOM_STREAMS) + _RANDOM_STREAMS.index(stream),
        )

    def shares(
        self, words: np.ndarray, seating: _SeatingCounts, indices: np.ndarray
    ) -> np.ndarray:
        """Sample unnormalised Dirichlet weights of the parent distribution for the words at ``indices``."""
        shapes = (
            seating.parent_customers
            - self.model.parent_discount * seating.parent_tables
        )
        return self._draw_for_words("share", shapes, words, indices)

    def reseat_bigrams(
        self, words: np.ndarray, seating: _SeatingCounts, bigrams: _Bigrams
    ) -> np.ndarray:
        """Sample bigram table counts for the next sweep. The parent's residual mass is spread evenly over the words."""
        model = self.model
        residual_mass = self._draw_one("spare share", self._parent_reserve())
        repeated = np.flatnonzero(bigrams.customers > 1)
        contexts, targets, customers = (column[repeated] for column in bigrams)
        parent_probs = (
            self.shares(words, seating, targets)
            + residual_mass / (self.totals.words + 1)
        ) / (self.totals.shares + residual_mass)
        context_weights = self._draw_for_words(
            "context", model.strength / model.discount + seating.tables, words, contexts
        )
        seeds = self.dice("tables", _hash_bigrams(words, contexts, targets))
        table_counts = bigrams.customers.copy()
        table_counts[repeated] = sample_table_counts(
            customers,
            model.discount * context_weights * parent_probs,
            model.discount,
            seeds,
        )
        return table_counts

    def reseat_parent(self, words: np.ndarray, customers: np.ndarray) -> np.ndarray:
        """Sample each word's parent table count for the next sweep."""
        discount = self.model.parent_discount
        weight = (
            discount
            * self._draw_one("parent weight", self._parent_reserve() / discount)
            / (self.totals.words + 1)
        )
        return sample_table_counts(
            customers,
            np.full(len(words), weight),
            discount,
            self.dice("parent tables", words),
        )

    def predict(
        self, seating: _SeatingCounts, bigrams: _Bigrams, table_counts: np.ndarray
    ) -> np.ndarray:
        """Return the predictive probability of each bigram's target word given its context."""
        model, totals = self.model, self.totals
        discounted_counts = (
            seating.parent_customers - model.parent_discount * seating.parent_tables
        )
        base_mass = self._parent_reserve() / (totals.words + 1)
        parent_probs = (discounted_counts + base_mass) / (
            model.parent_strength + totals.parent_customers
        )
        backoff_mass = (
            model.strength + model.discount * seating.tables[bigrams.contexts]
        )
        mass = (
            bigrams.customers
            - model.discount * table_counts
            + backoff_mass * parent_probs[bigrams.dishes]
        )
        return mass / (model.strength + seating.customers[bigrams.contexts])

    def _parent_reserve(self) -> float:
        return (
            self.model.parent_strength
            + self.model.parent_discount * self.totals.parent_tables
        )

    def _draw_for_words(
        self, stream: str, shapes: np.ndarray, words: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        """Sample gamma variates only for the words at ``indices``, once per distinct word, as most are not needed."""
        unique_indices = np.flatnonzero(np.bincount(indices))
        variates = np.empty(len(words))
        variates[unique_indices] = sample_gamma(
            shapes[unique_indices], self.dice(stream, words[unique_indices])
        )
        return variates[indices]

    def _draw_one(self, stream: str, shape: float) -> float:
        return sample_gamma(
            np.array([shape]), self.dice(stream, np.zeros(1, np.int64))
        )[0]


class _Bigrams(NamedTuple):
    """Context and target (``dishes``) indices into a block's vocabulary, with training counts (``customers``)."""

    contexts: np.ndarray
    dishes: np.ndarray
    customers: np.ndarray


class _TokenisedBlock:
    """An unpacked block: its sorted vocabulary (``words``), ``tokens`` as vocabulary indices, and distinct bigrams."""

    def __init__(self, texts: bytes):
        self.words, self.tokens, self.lengths, self.held_out = unpack_arrays(texts)
        self.in_training = np.repeat(self.held_out == 0, self.lengths)
        previous_tokens = np.roll(self.tokens, 1)
        self.bigram_keys, self.bigram_of_token = np.unique(
            _hash_bigrams(self.words, previous_tokens, self.tokens), return_inverse=True
        )
        bigram_positions = np.empty(len(self.bigram_keys), np.int64)
        bigram_positions[self.bigram_of_token] = np.arange(len(self.tokens))
        self.contexts, self.dishes = (
            previous_tokens[bigram_positions],
            self.tokens[bigram_positions],
        )


def _hash_bigrams(
    words: np.ndarray, contexts: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    return (
        mix_hash64(mix_hash64(words)[contexts] + words.view(np.uint64)[targets]) >> 1
    ).view(np.int64)


def _tokenise(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text", block_bytes):
        tokenised = TokenisedTexts.split(pc.ascii_lower(chunk["text"]))
        # Arrow would otherwise retain these buffers while the worker allocates as much memory again in NumPy.
        pa.default_memory_pool().release_unused()
        keys = np.append(
            (tokenised.spelling_hashes() >> 1).view(np.int64), _BOUNDARY_TOKEN
        )
        words, word_indices = np.unique(keys, return_inverse=True)
        tokens = np.insert(
            word_indices[tokenised.ids], np.cumsum(tokenised.counts), _BOUNDARY_TOKEN
        )
        doc_ids = pa.ListArray.from_arrays(
            [0, len(chunk)], chunk["doc_id"].combine_chunks()
        )
        texts = pack_arrays(
            words, tokens, tokenised.counts + 1, chunk["held_out"].to_numpy()
        )
        yield pa.record_batch(
            {"doc_ids": doc_ids, "n_tokens": [len(tokens)], "texts": [texts]}
        )


def _request_bigram_counts(
    batches: Iterator[pa.RecordBatch], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    def count_block_bigrams(texts: bytes) -> tuple[np.ndarray, np.ndarray]:
        block = _TokenisedBlock(texts)
        return block.bigram_keys, np.bincount(block.bigram_of_token, block.in_training)

    for batch in batches:
        for block_id, texts in zip(batch["block"], batch["texts"]):
            yield from build_requests(
                block_id.as_py(), n_buckets, *count_block_bigrams(texts.as_py())
            ).to_batches()


def _count_bigrams(messages: pa.Table) -> pa.Table:
    """Respond with each bigram's global count, and assign one owner block to report its table count."""
    bucket = Bucket(messages)
    return bucket.answer(bucket.totals[0][bucket.places], bucket.elect())


def _run_chain(
    blocks: DataFrame, bigram_counts: DataFrame, model: PitmanYorConfig, n_buckets: int
) -> tuple[list[_GibbsSweep], DataFrame]:
    """Run the Gibbs chain and return the retained sweeps and the one before them, with each block's seating counts.

    Sweep 0 has one table per word type in each restaurant, which is the Kneser-Ney estimate.
    """
    with intermediate_tables(blocks.sparkSession) as materialize_result:
        sweep_inputs = apply_with_responses(
            blocks, bigram_counts, _build_sweep_inputs, "block bigint, duties binary"
        )
        sweep_inputs = materialize(sweep_inputs, PACKED_WRITE_OPTIONS)
        sweeps, seatings = [], []
        previous, responses = None, bigram_counts.limit(0)
        for iteration in range(model.burn_in + model.samples + 1):
            sweep_output = materialize(
                _run_sweep(
                    sweep_inputs,
                    responses,
                    previous,
                    _GibbsSweep(model, iteration),
                    n_buckets,
                ),
                PACKED_WRITE_OPTIONS,
            )
            totals = _VocabularyTotals(
                *sweep_output.agg(*map(F.sum, _VocabularyTotals._fields)).first()
            )
            previous, responses = _GibbsSweep(
                model, iteration, totals
            ), sweep_output.drop(*_VocabularyTotals._fields)
            if iteration >= model.burn_in:
                sweeps.append(previous)
                seatings.append(responses.withColumn("sweep", lit(iteration)))
        return sweeps, materialize_result(
            reduce(DataFrame.union, seatings), PACKED_WRITE_OPTIONS
        )


def _run_sweep(
    sweep_inputs: DataFrame,
    answers: DataFrame,
    previous: _GibbsSweep | None,
    sweep: _GibbsSweep,
    n_buckets: int,
) -> DataFrame:
    """Resample bigram table counts per block, sum them by word, then resample parent table counts per bucket."""
    resample = partial(_resample_block, previous=previous, n_buckets=n_buckets)
    buckets = apply_with_responses(
        sweep_inputs, answers, resample, MESSAGE_SCHEMA
    ).groupBy("bucket")
    schema = ", ".join(
        [MESSAGE_SCHEMA, *(f"{name} double" for name in _VocabularyTotals._fields)]
    )
    return buckets.applyInArrow(
        lambda messages: _resample_parent(previous, sweep, messages), schema
    )


def _build_sweep_inputs(row: dict, bigram_counts: pa.Table) -> pa.Table:
    """Pack a block's inputs for every sweep. A bigram seen once always has one table, so only repeated ones are listed."""
    block = _TokenisedBlock(row["texts"])
    customers, is_owner = decode_responses(bigram_counts, len(block.contexts))
    is_singleton = (is_owner == 1) & (customers == 1)
    is_repeated = (is_owner == 1) & (customers > 1)
    count_by_word = partial(np.bincount, minlength=len(block.words))
    fixed_counts = (
        count_by_word(block.tokens[block.in_training]),
        count_by_word(block.contexts[is_singleton]),
        count_by_word(block.dishes[is_singleton]),
    )
    sweep_inputs = pack_arrays(
        block.words,
        *fixed_counts,
        block.contexts[is_repeated],
        block.dishes[is_repeated],
        customers[is_repeated],
    )
    return pa.table({"block": [row["block"]], "duties": [sweep_inputs]})


def _resample_block(
    row: dict, answers: pa.Table, previous: _GibbsSweep | None, n_buckets: int
) -> pa.Table:
    words, customers, tables_by_context, tables_by_target, *repeated = unpack_arrays(
        row["duties"]
    )
    bigrams = _Bigrams(*repeated)
    table_counts = np.ones(len(bigrams.customers))
    if previous:
        table_counts = previous.reseat_bigrams(
            words, _SeatingCounts(*decode_responses(answers, len(words))), bigrams
        )
    tables_by_context = tables_by_context + np.bincount(
        bigrams.contexts, table_counts, len(words)
    )
    tables_by_target = tables_by_target + np.bincount(
        bigrams.dishes, table_counts, len(words)
    )
    return build_requests(
        row["block"], n_buckets, words, customers, tables_by_context, tables_by_target
    )


def _resample_parent(
    previous: _GibbsSweep | None, sweep: _GibbsSweep, messages: pa.Table
) -> pa.Table:
    """Respond with each word's new seating counts. The first message also carries the bucket's partial totals."""
    bucket = Bucket(messages)
    customers, _, parent_customers = bucket.totals
    parent_tables = (
        previous.reseat_parent(bucket.keys, parent_customers)
        if previous
        else np.minimum(parent_customers, 1)
    )
    seating = _SeatingCounts(*bucket.totals, parent_tables)
    responses = bucket.answer(*(values[bucket.places] for values in seating))
    word_stats = (
        customers > 0,
        customers,
        parent_customers,
        parent_tables,
        sweep.shares(bucket.keys, seating, np.flatnonzero(parent_customers)),
    )
    for name, values in zip(_VocabularyTotals._fields, word_stats):
        responses = responses.append_column(
            name, pa.array(np.pad([float(values.sum())], (0, len(responses) - 1)))
        )
    return responses


def _score_block(
    row: dict, answers: pa.Table, sweeps: list[_GibbsSweep], id_type: pa.DataType
) -> pa.Table:
    block = _TokenisedBlock(row["texts"])
    customers, _ = decode_responses(
        answers.filter(pc.field("sweep").is_null()), len(block.contexts)
    )
    bigrams = _Bigrams(block.contexts, block.dishes, customers)
    responses_by_sweep = (
        answers.filter(pc.field("sweep") == sweep.number) for sweep in sweeps
    )
    seatings = [
        _SeatingCounts(*decode_responses(messages, len(block.words)))
        for messages in responses_by_sweep
    ]
    probabilities = np.zeros(len(block.contexts))
    for previous, previous_seating, sweep, seating in zip(
        sweeps, seatings, sweeps[1:], seatings[1:]
    ):
        table_counts = previous.reseat_bigrams(block.words, previous_seating, bigrams)
        probabilities += sweep.predict(seating, bigrams, table_counts) / (
            len(sweeps) - 1
        )

    counts = seatings[0].customers
    totals = sweeps[0].totals
    smoothing = sweeps[0].model.smoothing
    baseline = np.log10(
        (counts + smoothing) / (totals.customers + smoothing * (totals.words + 1))
    )
    sum_by_doc = partial(np.add.reduceat, indices=counts_to_offsets(block.lengths)[:-1])
    return pa.table(
        {
            "doc_id": pa.array(row["doc_ids"], id_type),
            "held_out": block.held_out == 1,
            "n_tokens": block.lengths,
            "n_known": sum_by_doc(np.minimum(counts, 1)[block.tokens]),
            "train_tokens": np.full(len(block.lengths), int(totals.customers)),
            "base_score": sum_by_doc(baseline[block.tokens]),
            "score": sum_by_doc(np.log10(probabilities)[block.bigram_of_token]),
        }
    )
