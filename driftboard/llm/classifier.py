"""A supervised text classifier over hashed subword embeddings.

Words, word bigrams and character n-grams are hashed to rows of an embedding table. A text is
represented by its mean embedding, which a softmax layer maps to class probabilities (Joulin et
al., "Bag of Tricks for Efficient Text Classification", 2016). Case is preserved because it is a
strong quality signal.

Each task runs stochastic gradient descent (SGD) on its partition of a bounded sample, and the
models are averaged after each epoch. Scoring takes a single scan with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftboard.llm.batches import (
    to_list_array,
    to_single_list_array,
    get_parent_indices,
    map_text_batches,
    to_utf8_bytes,
)
from driftboard.llm.frames import bounded_sample
from driftboard.llm.words import HASH_MULTIPLIER, hash_ngrams, split_words
from driftboard.sources.scratch import materialise

# Every example updates the output layer, so it uses a much lower learning rate than the embeddings.
_OUTPUT_STEP = 0.02


@dataclass(frozen=True)
class ClassifierSettings:
    """Model dimensions and training hyperparameters.

    Training uses at most ``max_examples`` labelled documents, sampled by a hash of their ID, and
    runs for ``passes`` epochs. In each epoch, each of the ``workers`` processes all of its
    examples, repeating them as needed to reach ``min_steps`` updates.
    """

    n_classes: int = 2
    buckets: int = 1 << 18
    dimensions: int = 8
    character_widths: tuple[int, ...] = (3, 4, 5)
    max_examples: int = 8_000
    workers: int = 4
    passes: int = 3
    min_steps: int = 1_000
    learning_rate: float = 0.5
    seed: int = 0


class Features:
    """Embedding indices for a batch of texts. Word features are stored once per distinct word."""

    def __init__(self, texts: pa.Array, settings: ClassifierSettings):
        words = split_words(texts, lower=False)
        word_hashes = words.vocabulary_hashes()
        self.n_texts = len(texts)
        self.codes = words.codes
        self.owners = get_parent_indices(words.lengths)

        # Words never contain whitespace, so tab and newline are safe start and end markers.
        delimited_words = b"".join(
            b"\t%b\n" % word for word in np.asarray(words.vocabulary)
        )
        code_points = np.frombuffer(
            delimited_words.decode(errors="replace").encode("utf-32-le"), np.uint32
        )
        word_indices = np.cumsum(code_points == ord("\t")) - 1
        word_features = [(np.arange(len(word_hashes)), word_hashes)]
        for width in settings.character_widths:
            starts, ngram_hashes = hash_ngrams(
                code_points * HASH_MULTIPLIER, word_indices, width
            )
            word_features.append((word_indices[starts], ngram_hashes))

        # Every text gets a constant bias feature, which is the only feature of an empty text.
        starts, bigram_hashes = hash_ngrams(word_hashes[self.codes], self.owners, 2)
        bias_features = np.arange(self.n_texts), np.zeros(self.n_texts, np.uint64)
        # Repeated-word bigrams share one embedding so that they needn't be learnt separately.
        bigram_hashes[self.codes[starts] == self.codes[starts + 1]] = HASH_MULTIPLIER
        text_features = [bias_features, (self.owners[starts], bigram_hashes)]

        def assign_buckets(
            feature_groups: list[tuple],
        ) -> tuple[np.ndarray, np.ndarray]:
            parent_indices, hashes = map(np.concatenate, zip(*feature_groups))
            return parent_indices, ((hashes >> 32) % settings.buckets).astype(np.intp)

        self.word_of_row, self.word_rows = assign_buckets(word_features)
        self.text_of_row, self.text_rows = assign_buckets(text_features)

    def means(self, table: np.ndarray) -> np.ndarray:
        """Mean-pool the rows of ``table`` selected by each text's features."""

        def sum_by_text(column: np.ndarray) -> np.ndarray:
            word_sums = np.bincount(self.word_of_row, column[self.word_rows])
            text_sums = np.bincount(self.owners, word_sums[self.codes], self.n_texts)
            return text_sums + np.bincount(self.text_of_row, column[self.text_rows])

        return (
            np.array([sum_by_text(column) for column in table.T])
            / sum_by_text(np.ones(len(table)))
        ).T

    def bag(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct embedding indices across all texts and their relative frequencies."""
        counts = np.append(
            np.bincount(self.codes)[self.word_of_row], np.ones(len(self.text_rows))
        )
        indices, inverse = np.unique(
            np.append(self.word_rows, self.text_rows), return_inverse=True
        )
        return indices.astype(np.int32), (
            np.bincount(inverse, counts) / counts.sum()
        ).astype(np.float32)


@dataclass(frozen=True)
class SubwordClassifier:
    """A trained classifier whose size depends only on ``settings`` (8 MB by default)."""

    settings: ClassifierSettings
    embeddings: np.ndarray
    output: np.ndarray

    def with_probabilities(self, docs_df: DataFrame) -> DataFrame:
        """Add a ``probabilities`` column with one value per class, based only on the full text.

        Null and blank texts all get the same probabilities.
        """
        settings = self.settings
        # The output layer is linear, so it can be applied to the embeddings before mean pooling.
        logits = docs_df.sparkSession.sparkContext.broadcast(
            self.embeddings @ self.output
        )

        def classify(texts: pa.Array) -> pa.Array:
            probabilities = _softmax(Features(texts, settings).means(logits.value))
            return to_list_array(
                np.full(len(texts), settings.n_classes), probabilities.ravel()
            )

        return docs_df.withColumn(
            "probabilities", map_text_batches(classify, "text", "array<double>")
        )


def train_classifier(
    docs_df: DataFrame,
    labels_df: DataFrame,
    settings: ClassifierSettings = ClassifierSettings(),
) -> SubwordClassifier:
    """Train on the documents that ``labels_df`` maps by ``doc_id`` to a zero-based ``label``.

    Labels that are null, invalid or have no matching document are ignored. A document with two
    different labels is an example of both classes. For duplicate IDs, the lexicographically
    smallest text is used. Null text is treated as empty. With no training examples, all classes are
    equally likely. Training is deterministic.
    """
    is_valid = F.isnotnull("doc_id") & F.col("label").isin(*range(settings.n_classes))
    valid_labels_df = (
        labels_df.filter(is_valid)
        .select("doc_id", F.col("label").cast("int"))
        .distinct()
    )
    sampled_labels_df = bounded_sample(
        valid_labels_df, settings.max_examples, "doc_id", "label"
    )
    train_df = (
        docs_df.select("doc_id", to_utf8_bytes("text").alias("text"))
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .withColumn("worker", F.pmod(F.xxhash64("doc_id"), F.lit(settings.workers)))
    )
    train_df = materialise(train_df, "examples")

    # Initialise embeddings to zero so that features unseen in training carry no signal.
    shape = settings.dimensions, settings.n_classes
    output = np.random.default_rng(settings.seed).normal(
        0, settings.dimensions**-0.5, shape
    )
    embeddings = np.zeros((settings.buckets, settings.dimensions), np.float32)
    model = SubwordClassifier(settings, embeddings, output.astype(np.float32))
    for epoch in range(settings.passes):
        model = _train_averaged_epoch(model, train_df, epoch)
    return model


def _train_averaged_epoch(
    model: SubwordClassifier, train_df: DataFrame, epoch: int
) -> SubwordClassifier:
    settings = model.settings
    initial_weights = train_df.sparkSession.sparkContext.broadcast(
        (model.embeddings, model.output)
    )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (record_batches := list(batches)):
            return
        partition = pa.Table.from_batches(record_batches)
        texts = partition["text"].combine_chunks()
        labels = partition["label"].to_pylist()
        bags = [
            Features(texts[row : row + 1], settings).bag() for row in range(len(texts))
        ]
        embeddings, output = (weights.copy() for weights in initial_weights.value)
        n_steps = max(settings.min_steps, len(bags))
        shuffled_indices = np.random.default_rng([settings.seed, epoch]).permutation(
            n_steps
        ) % len(bags)
        for step, index in enumerate(shuffled_indices):
            learning_rate = settings.learning_rate * (
                1 - (epoch + step / n_steps) / settings.passes
            )
            _sgd_step(embeddings, output, *bags[index], labels[index], learning_rate)
        yield pa.record_batch(
            {"weights": to_single_list_array(np.append(embeddings, output))}
        )

    partitioned_df = train_df.repartitionById(
        settings.workers, F.col("worker").cast("int")
    )
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "label")
    worker_models = sorted_df.mapInArrow(
        train_partition, "weights array<float>"
    ).toArrow()
    initial_weights.unpersist()
    if not len(worker_models):
        return model
    weights = pc.list_flatten(worker_models["weights"]).to_numpy()
    mean_weights = weights.reshape(len(worker_models), -1).mean(axis=0)
    embeddings, output = np.split(mean_weights, [model.embeddings.size])
    return SubwordClassifier(
        settings,
        embeddings.reshape(model.embeddings.shape),
        output.reshape(model.output.shape),
    )


def _sgd_step(
    embeddings: np.ndarray,
    output: np.ndarray,
    indices: np.ndarray,
    frequencies: np.ndarray,
    label: int,
    learning_rate: float,
) -> None:
    """Apply one in-place SGD update for a single example's cross-entropy loss."""
    hidden = frequencies @ embeddings[indices]
    error = _softmax(hidden @ output)
    error[label] -= 1
    # Divide by the squared norm so that the mean embedding's update is independent of text length.
    embeddings[indices] -= np.outer(
        learning_rate * frequencies / (frequencies @ frequencies), output @ error
    )
    output -= learning_rate * _OUTPUT_STEP * np.outer(hidden, error)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
