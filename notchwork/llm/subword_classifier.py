"""A text classifier on learned subword embeddings (Joulin et al., "Bag of Tricks", 2017), for quality filtering.

Words, word bigrams and character n-grams are hashed into buckets, each with an embedding. A text is represented by
its mean feature embedding, which a softmax layer maps to class probabilities. Both are trained with stochastic
gradient descent (SGD).

The examples are partitioned into shards of bounded size. In each round, every shard runs SGD independently from the
shared model, and Spark averages the weights slice by slice (McDonald, Hall and Mann, 2010). Only a single model is
collected or broadcast, and its size is fixed by the config.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from notchwork.llm.columns import text_or_empty
from notchwork.llm.scratch import store, stored_briefly
from notchwork.llm.subwords import WEIGHT_DTYPE, Embeddings, EmbeddingConfig, softmax
from notchwork.sources.folders import read_json, write_json

MIN_SHARDS = 4
TEXT_BYTES_PER_SHARD = 8 * 2**20

_N_SLICES = 64


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling and SGD hyperparameters.

    At most ``max_examples`` labelled ids are sampled by hash, and their full texts are used. In each of ``n_rounds``,
    a shard runs whole epochs until it has taken at least ``min_steps`` steps, so small datasets get more epochs.
    The ``learning_rate`` decays linearly to zero over all rounds.
    """

    max_examples: int = 20_000
    n_rounds: int = 4
    min_steps: int = 1000
    learning_rate: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class SubwordClassifier:
    """Classifies the texts in a DataFrame using trained embeddings."""

    embeddings: Embeddings

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        embedding_config: EmbeddingConfig = EmbeddingConfig(),
        training_config: TrainingConfig = TrainingConfig(),
    ) -> SubwordClassifier:
        """Train on the ``text`` of the documents whose ``doc_id`` has a zero-based ``label`` in ``labels``.

        Labels that are null, out of range or missing an id are ignored, as are ids with conflicting labels. Duplicate
        rows and identical texts within a class are deduplicated, and null text is treated as empty. With no examples,
        the model stays untrained. The result depends only on the rows, not on storage layout or cluster size.
        """
        model = Embeddings.untrained(embedding_config, training_config.seed)
        with stored_briefly(
            _sample_training_examples(
                documents, labels, embedding_config, training_config
            )
        ) as examples:
            n_examples, n_bytes = examples.agg(
                F.count("*"), F.sum(F.octet_length("text"))
            ).first()
            if n_examples:
                n_shards = max(math.ceil(n_bytes / TEXT_BYTES_PER_SHARD), MIN_SHARDS)
                sharded_examples = examples.withColumn(
                    "shard", F.pmod("draw", F.lit(n_shards))
                )
                for round_index in range(training_config.n_rounds):
                    model = _train_round(
                        model, sharded_examples, training_config, round_index
                    )
        return cls(model)

    def probabilities(self, spark: SparkSession, text: Column) -> Column:
        """Return an array column with the probability of each class. ``text`` must not be null."""
        embedding_config = self.embeddings.shape
        logits = spark.sparkContext.broadcast(self.embeddings.logits_per_bucket())

        @F.arrow_udf("array<double>")
        def classify(texts: pa.Array) -> pa.Array:
            probs = softmax(
                np.vstack(
                    [bags.means(logits.value) for bags in embedding_config.bags(texts)]
                )
            )
            return pa.FixedSizeListArray.from_arrays(
                probs.ravel(), embedding_config.n_classes
            ).cast(pa.list_(pa.float64()))

        return classify(text)

    def score(self, documents: DataFrame, label: int = 1) -> DataFrame:
        """Add ``score``, the probability of ``label`` based only on the full text. Null text is treated as empty."""
        return documents.withColumn(
            "score", self.probabilities(documents.sparkSession, text_or_empty())[label]
        )

    def keep_likely(
        self, documents: DataFrame, threshold: float, label: int = 1
    ) -> DataFrame:
        """Return the rows that score at least ``threshold``, unchanged."""
        return documents.where(
            self.probabilities(documents.sparkSession, text_or_empty())[label]
            >= threshold
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new folder."""
        store(spark.createDataFrame(_to_slices(self.embeddings)), f"{folder}/weights")
        write_json(spark, f"{folder}/shape.json", vars(self.embeddings.shape))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> SubwordClassifier:
        saved_config = read_json(spark, f"{folder}/shape.json")
        embedding_config = EmbeddingConfig(
            **saved_config | {"gram_lengths": tuple(saved_config["gram_lengths"])}
        )
        return cls(
            _from_slices(embedding_config, spark.read.parquet(f"{folder}/weights"))
        )


def _train_round(
    model: Embeddings,
    examples: DataFrame,
    training_config: TrainingConfig,
    round_index: int,
) -> Embeddings:
    embedding_config = model.shape
    broadcast_weights = examples.sparkSession.sparkContext.broadcast(model.weights)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        features = [
            text_features
            for bags in embedding_config.bags(shard["text"].combine_chunks())
            for text_features in bags.shares()
        ]
        labels = shard["label"].to_pylist()
        local_model = Embeddings(embedding_config, broadcast_weights.value.copy())
        rng = np.random.default_rng([training_config.seed, round_index])
        n_epochs = math.ceil(training_config.min_steps / len(shard))
        order = np.concatenate([rng.permutation(len(shard)) for _ in range(n_epochs)])
        for step, example_index in enumerate(order):
            progress = (round_index + step / len(order)) / training_config.n_rounds
            local_model.step(
                *features[example_index],
                labels[example_index],
                training_config.learning_rate * (1 - progress),
            )
        return _to_slices(local_model).append_column(
            "shard", pa.repeat(shard["shard"][0], _N_SLICES)
        )

    def average_weights(replicas: pa.Table) -> pa.Table:
        shard_weights = [
            np.frombuffer(buffer, WEIGHT_DTYPE)
            for buffer in replicas.sort_by("shard")["weights"].to_pylist()
        ]
        return pa.table(
            {
                "slice": replicas["slice"][:1],
                "weights": [np.mean(shard_weights, axis=0).tobytes()],
            }
        )

    trained_slices = examples.groupBy("shard").applyInArrow(
        train_shard, "slice long, weights binary, shard long"
    )
    with stored_briefly(
        trained_slices.groupBy("slice").applyInArrow(
            average_weights, "slice long, weights binary"
        )
    ) as slices:
        broadcast_weights.destroy()
        return _from_slices(embedding_config, slices)


def _to_slices(model: Embeddings) -> pa.Table:
    buffers = [
        weight_slice.tobytes()
        for weight_slice in np.array_split(model.weights, _N_SLICES)
    ]
    return pa.table({"slice": range(_N_SLICES), "weights": buffers})


def _from_slices(embedding_config: EmbeddingConfig, slices: DataFrame) -> Embeddings:
    weight_bytes = b"".join(slices.toArrow().sort_by("slice")["weights"].to_pylist())
    return Embeddings(
        embedding_config,
        np.frombuffer(weight_bytes, WEIGHT_DTYPE).reshape(
            -1, embedding_config.dimensions
        ),
    )


def _sample_training_examples(
    documents: DataFrame,
    labels: DataFrame,
    embedding_config: EmbeddingConfig,
    training_config: TrainingConfig,
) -> DataFrame:
    """Return distinct examples with ``text``, ``label`` and ``draw``, a hash of both.

    The sampled labels are small enough for a broadcast join with the corpus.
    """
    label = F.col("label").try_cast("int")
    sampled_labels = (
        labels.where(
            F.col("doc_id").isNotNull()
            & label.between(0, embedding_config.n_classes - 1)
        )
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .where("label = highest")
        .orderBy(F.xxhash64(F.lit(training_config.seed), "doc_id"), "doc_id")
        .limit(training_config.max_examples)
    )
    labelled_texts = documents.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return labelled_texts.select(
        "text", "label", F.xxhash64("text", "label").alias("draw")
    ).dropDuplicates(["draw"])
