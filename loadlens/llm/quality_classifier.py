"""Train a text quality classifier on labelled documents and use it to score full texts."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from loadlens.llm.byte_network import (
    BATCH_SIZE,
    sample_chunk_groups,
    predict_proba,
    train,
)
from loadlens.llm.descent import Weights
from loadlens.llm.samples import sample_labelled_documents
from loadlens.llm.texts import as_bytes, map_texts
from loadlens.storage import checkpoint

_EXAMPLES_PER_PARTITION = 16_384


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted byte-level network, or a ``constant`` score if training lacked either class."""

    weights: Weights | None
    constant: float = 1.0

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is good, computed from all of its bytes.

        The score depends only on the text, so duplicate rows get the same score. A null text is
        scored as an empty string. Scoring requires no shuffle.
        """
        if self.weights is None:
            return lit(self.constant)
        return map_texts(text, self._probabilities, "double")

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        return pa.array(predict_proba(self.weights, as_bytes(texts)))


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 6000,
    steps: int = 600,
    seed: int = 0,
) -> QualityClassifier:
    """Fit the network to ``labels`` (``doc_id``, and ``label``: 1 for good, 0 for bad).

    Trains on every chunk of up to ``max_examples`` labelled documents, for at least ``steps``
    steps. Spark generates and shuffles the chunks, and the driver streams them a few megabytes at a
    time. Classes are weighted equally, as are the texts within a class regardless of length; the
    output bias is then corrected to the true class prior. Training is deterministic.

    Null ids and labels are skipped, and duplicates count once. With no bad examples, including for
    empty input, every text scores 1; with only bad examples, 0. Other columns are ignored.
    """
    sample = sample_labelled_documents(docs, labels, max_examples)
    class_counts = dict(sample.groupBy("label").count().collect())
    if len(class_counts) < 2:
        return QualityClassifier(None, constant=float(0 not in class_counts))
    examples_per_text = {
        label: math.ceil(steps * BATCH_SIZE / 2 / n)
        for label, n in class_counts.items()
    }
    examples = checkpoint(build_training_examples(sample, examples_per_text, seed))
    num_examples = examples.count()
    shuffled = examples.repartitionByRange(
        1 + num_examples // _EXAMPLES_PER_PARTITION, "lot"
    )
    weights = train(
        shuffled.sortWithinPartitions("lot").drop("lot").toLocalIterator(),
        num_examples,
        seed,
    )
    weights["output_bias"] += np.log(class_counts[1] / class_counts[0])
    return QualityClassifier(weights)


def build_training_examples(
    sample: DataFrame, examples_per_text: Mapping[float, int], seed: int
) -> DataFrame:
    """Split each ``text`` into training examples, each holding one group of ``chunks``.

    Examples also have a ``label``, a sample weight (``emphasis``) and a random sort key (``lot``).
    A text yields ``examples_per_text[label]`` examples, or more if needed to cover all its chunks,
    in which case they are down-weighted proportionally.
    """

    def generate_examples(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, label in zip(as_bytes(batch["text"]), batch["label"].to_pylist()):
                rng = np.random.default_rng([seed, xxhash.xxh64_intdigest(text)])
                groups = sample_chunk_groups(text, examples_per_text[label], rng)
                weight, sort_keys = examples_per_text[label] / len(groups), rng.random(
                    len(groups)
                )
                rows += [
                    (bytes(group), label, weight, key)
                    for group, key in zip(groups, sort_keys)
                ]
            yield pa.record_batch(
                dict(zip(["chunks", "label", "emphasis", "lot"], zip(*rows)))
            )

    schema = "chunks binary, label double, emphasis double, lot double"
    return sample.select("text", "label").mapInArrow(generate_examples, schema)
