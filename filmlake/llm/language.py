"""Hierarchical language identification: predict the family, then the language within it.

Each tree node takes a vote among one-vs-one linear support vector machines (SVMs) over hashed character trigrams. An
SVM for two related languages is trained on only those two, so its weights focus on the few spellings that differ.
With many families, upper levels choose among clusters of families, so each text is scored by only a few of the SVMs.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, exists, expr

from filmlake.llm.arrays import row_sums, sigmoid
from filmlake.llm.features import SPARSE_ROW_SCHEMA, NormalisedCodePoints, SparseRows
from filmlake.llm.labelled import MAX_SAMPLE_ROWS, sample_per_label
from filmlake.llm.language_families import FAMILIES, Family, build_family_tree
from filmlake.llm.tasks import make_arrow_udf, map_groups
from filmlake.workspace import Scratch

UNDETERMINED = "und"

_TRIGRAM_BITS = 16
_PROFILE_SIZE = 1 << 12
# Cap on the total number of SVM weights, which are broadcast. Trigrams are hashed to fewer bits to stay within it.
_MAX_WEIGHTS = 1 << 25
_EXAMPLES_PER_CLASS_AND_TASK = 500
_SVM_COST = 4.0
_MAX_EPOCHS = 30
_TOLERANCE = 0.1
# Sigmoid slope that maps a margin to a confidence: 0.5 at the decision boundary and 0.98 at the target margin of 1.
_MARGIN_SLOPE = 4.0


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language family ``tree`` with pairwise SVMs at every internal node, each with ``2 ** bits`` weights."""

    tree: Family
    machines: dict[Family, np.ndarray]
    bits: int

    @property
    def languages(self) -> dict[str, list[str]]:
        """The languages, grouped by their immediate parent family."""
        by_family = (
            (name, [child.name for child in children if not child.members])
            for name, children in self.tree.choices()
        )
        return {name: languages for name, languages in by_family if languages}

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``lang_pred``, its ``family`` and a ``score`` from 0 to 1, predicted from the full ``text``.

        The score is the product of the winning class's lowest pairwise confidence at each level; it is not a
        calibrated probability. Ties go to the name that sorts first. Texts that are null or contain no letters get
        ``und`` with score 0, as do all texts if the model is empty. Rows, including duplicates, are classified
        independently without a shuffle. Empty input returns no rows.
        """
        scored = docs.withColumn("score", self._verdict(docs))
        return scored.withColumns(
            {name: col("score")[name] for name in ("lang_pred", "family", "score")}
        )

    def keep(
        self,
        docs: DataFrame,
        languages: Sequence[str] | None = None,
        min_score: float = 0.5,
    ) -> DataFrame:
        """Filter to rows in one of ``languages`` (default: any) scoring at least ``min_score``, keeping all columns.

        An empty model cannot classify any text, so it keeps every row that contains a letter.
        """
        if not self.languages:
            return docs.filter(col("text").rlike(r"\p{L}"))
        accepted = self.tree.languages() if languages is None else list(languages)
        predictions = array(self._verdict(docs))
        return docs.filter(
            exists(
                predictions,
                lambda pred: pred.lang_pred.isin(accepted) & (pred.score >= min_score),
            )
        )

    def _verdict(self, docs: DataFrame) -> Column:
        model = docs.sparkSession.sparkContext.broadcast(self)
        ddl = "lang_pred string, family string, score double"
        return make_arrow_udf(
            docs.sparkSession, lambda texts: model.value._classify(texts), ddl
        )("text")

    def _classify(self, texts: pa.Array) -> pa.Array:
        languages, families = np.full((2, len(texts)), UNDETERMINED, object)
        is_classifiable = np.asarray(
            pc.match_substring_regex(texts, r"\pL").fill_null(False)
        ) & bool(self.machines)
        scores = is_classifiable.astype(np.float64)

        def classify_subtree(
            family: Family, rows: np.ndarray, features: SparseRows
        ) -> None:
            predictions, confidence = _vote_one_vs_one(
                features, self.machines[family], len(family.members)
            )
            scores[rows] *= confidence
            for class_id in np.unique(predictions):
                child = family.members[class_id]
                indices = np.flatnonzero(predictions == class_id)
                if child.members:
                    classify_subtree(child, rows[indices], features.take(indices))
                else:
                    languages[rows[indices]], families[rows[indices]] = (
                        child.name,
                        family.name,
                    )

        if is_classifiable.any():
            classify_subtree(
                self.tree,
                np.flatnonzero(is_classifiable),
                _extract_trigram_features(texts.filter(is_classifiable), self.bits),
            )
        columns = [
            pa.array(languages, pa.string()),
            pa.array(families, pa.string()),
            scores,
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "family", "score"])


def train_language_identifier(
    docs: DataFrame,
    per_language: int = 2000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    max_examples: int = MAX_SAMPLE_ROWS,
) -> LanguageIdentifier:
    """Train on ``text`` and ``lang``, with up to ``per_language`` documents per language and ``max_examples`` in total.

    Rows with a null ``lang`` or ``doc_id`` are ignored, and duplicate rows count once. Each node's examples are
    partitioned across tasks, a few hundred per class, and the resulting SVM weights are averaged.
    """
    with Scratch(docs.sparkSession) as scratch:
        sample = scratch.save(
            sample_per_label(
                docs, docs.select("doc_id", "lang"), per_language, max_examples
            )[0]
        )
        label_counts = dict(sample.groupBy("label").count().collect())
        get_profiles = cache(partial(_build_language_profiles, sample))
        tree = build_family_tree(
            label_counts, families, lambda language: get_profiles()[language]
        )
        nodes = list(tree.choices())
        pair_counts = [math.comb(len(node.members), 2) for node in nodes]
        bits = min(
            _TRIGRAM_BITS, int(math.log2(_MAX_WEIGHTS / max(1, sum(pair_counts))))
        )
        svms = [np.zeros((count, 1 << bits), np.float16) for count in pair_counts]
        if any(pair_counts):
            for node, pair, weights in _train_pairwise_svms(
                sample, _roles(nodes, label_counts), bits
            ).collect():
                svms[node][pair] = np.frombuffer(weights, np.float16)
    return LanguageIdentifier(tree, dict(zip(nodes, svms)), bits)


def _with_features(sample: DataFrame, bits: int) -> DataFrame:
    features_udf = make_arrow_udf(
        sample.sparkSession,
        lambda texts: _extract_trigram_features(texts, bits).to_arrow(),
        SPARSE_ROW_SCHEMA,
    )
    return sample.withColumn("text", features_udf("text")).select(
        "draw", "label", "text.*"
    )


def _sum_sparse_rows(rows: pa.Table, size: int) -> np.ndarray:
    columns, values = (
        pc.list_flatten(rows[name]).to_numpy() for name in ("columns", "values")
    )
    return np.bincount(columns % size, values, size).astype(np.float32)


def _build_language_profiles(sample: DataFrame) -> dict[str, np.ndarray]:
    """Sum each language's feature vectors into a profile of ``_PROFILE_SIZE`` hash buckets."""

    def sum_features(examples: pa.Table) -> pa.Table:
        return pa.table(
            {
                "label": examples["label"][:1],
                "sums": [_sum_sparse_rows(examples, _PROFILE_SIZE).tobytes()],
            }
        )

    profiles = map_groups(
        _with_features(sample, _TRIGRAM_BITS),
        ["label"],
        sum_features,
        "label string, sums binary",
    )
    return {
        label: np.frombuffer(sums, np.float32) for label, sums in profiles.collect()
    }


def _roles(nodes: list[Family], label_counts: dict[str, int]) -> pa.Table:
    """Build a lookup table of each language's class (``rival``) at each node and how its examples are partitioned.

    A node has as many partitions (``parts``) as its largest class needs. Smaller classes have fewer buckets
    (``lots``), which are reused across partitions.
    """
    assignments = []
    for node_id, node in enumerate(nodes):
        classes = [child.languages() or [child.name] for child in node.members]
        bucket_counts = [
            math.ceil(sum(map(label_counts.get, labels)) / _EXAMPLES_PER_CLASS_AND_TASK)
            for labels in classes
        ]
        for class_id, labels in enumerate(classes if len(classes) > 1 else []):
            assignments += [
                (
                    label,
                    node_id,
                    class_id,
                    len(classes),
                    bucket_counts[class_id],
                    max(bucket_counts),
                )
                for label in labels
            ]
    return pa.table(
        list(zip(*assignments)),
        names=["label", "choice", "rival", "rivals", "lots", "parts"],
    )


def _train_pairwise_svms(
    sample: DataFrame, assignments: pa.Table, bits: int
) -> DataFrame:
    def train_partition(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by([("draw", "ascending"), ("label", "ascending")])
        columns, values = (
            [row.values.to_numpy() for row in examples[name]]
            for name in ("columns", "values")
        )
        class_ids, svms = examples["rival"].to_numpy(), []
        for pos_class, neg_class in combinations(
            range(examples["rivals"][0].as_py()), 2
        ):
            weights = _fit_svm(
                columns,
                values,
                1.0 * (class_ids == pos_class) - (class_ids == neg_class),
                bits,
            )
            svms.append(
                (np.flatnonzero(weights).astype(np.int32), weights[weights != 0])
            )
        keys = pa.repeat(examples["choice"][0], len(svms)), np.arange(len(svms))
        return pa.table(
            [*keys, *zip(*svms)], names=["choice", "duel", "columns", "values"]
        )

    def average_weights(svms: pa.Table) -> pa.Table:
        weights = (_sum_sparse_rows(svms, 1 << bits) / len(svms)).astype(np.float16)
        return svms.select(["choice", "duel"])[:1].append_column(
            "weights", [[weights.tobytes()]]
        )

    examples = _with_features(sample, bits).join(
        broadcast(sample.sparkSession.createDataFrame(assignments)), "label"
    )
    partitioned = examples.withColumn(
        "part", expr("explode(sequence(pmod(hash(draw), lots), parts - 1, lots))")
    )
    trained = map_groups(
        partitioned,
        ["choice", "part"],
        train_partition,
        f"choice long, duel long, {SPARSE_ROW_SCHEMA}",
    )
    return trained.groupBy("choice", "duel").applyInArrow(
        average_weights, "choice long, duel long, weights binary"
    )


def _fit_svm(columns: list, values: list, targets: np.ndarray, bits: int) -> np.ndarray:
    """Fit hinge-loss SVM weights by dual coordinate descent. Examples with a target of 0 are skipped."""
    rows = np.flatnonzero(targets)
    targets = targets.tolist()
    rng = np.random.default_rng(0)
    weights = np.zeros(1 << bits, np.float32)
    duals = [0.0] * len(targets)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for row in rng.permutation(rows).tolist():
            # Examples have unit norm, so the optimal coordinate step before clipping is 1 minus the margin.
            margin_gap = 1 - targets[row] * float(
                weights.take(columns[row]) @ values[row]
            )
            step = min(max(margin_gap, -duals[row]), _SVM_COST - duals[row])
            if step:
                duals[row] += step
                weights[columns[row]] += step * targets[row] * values[row]
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights


def _extract_trigram_features(texts: pa.Array, bits: int) -> SparseRows:
    """Return the square roots of each text's relative trigram frequencies, which form a unit vector."""
    counts = NormalisedCodePoints(texts).trigrams(bits)
    totals = np.repeat(row_sums(counts.values, counts.offsets), counts.sizes)
    return counts._replace(values=np.sqrt(counts.values / totals))


def _vote_one_vs_one(
    features: SparseRows, svms: np.ndarray, num_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's most-voted class and the confidence of its minimum margin, which also breaks ties."""
    votes = np.zeros((num_classes, len(features.sizes)))
    columns = features.columns.astype(np.intp)
    min_margins = np.full_like(votes, np.inf)
    for weights, (pos_class, neg_class) in zip(
        svms, combinations(range(num_classes), 2)
    ):
        margins = row_sums(
            weights.astype(np.float32)[columns] * features.values, features.offsets
        )
        for class_id, class_margins in ((pos_class, margins), (neg_class, -margins)):
            votes[class_id] += class_margins > 0
            min_margins[class_id] = np.minimum(min_margins[class_id], class_margins)
    confidence = sigmoid(_MARGIN_SLOPE * min_margins)
    predictions = (2 * votes + confidence).argmax(axis=0)
    return predictions, confidence[predictions, np.arange(len(predictions))]
