"""Find frequent questions in the request log and train a classifier that routes without a language model call."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    get,
    lit,
    lower,
    split,
)

from askframe.agent.domains import OUT_OF_SCOPE, join_domain_by_reply
from askframe.functions.dates import utc_midnight
from askframe.functions.text import empty_if_null, squeeze, words
from askframe.operators.aggregates import global_aggregate
from askframe.sources.scratch import snapshot
from askframe.sources.tables import read_table
from askframe.sources.warehouse import Draft, Warehouse

ROUTER = "question_router"
_NUM_HASH_FEATURES = 1 << 15

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QuestionRouter:
    """Bag-of-words classifier using complement naive Bayes (Rennie et al., 2003) to handle class imbalance.

    Feature hashing keeps the model size independent of the log size. Training is a single pass of integer counts,
    so it is deterministic. ``labels`` is sorted by descending frequency; with fewer than two, no classifier is fitted.
    """

    labels: list[str]
    classifier: NaiveBayesModel | None

    @classmethod
    def train(cls, examples: DataFrame) -> QuestionRouter:
        """Train a router on rows with ``question`` and ``label`` columns."""
        labels = [
            row.label
            for row in examples.groupBy("label")
            .count()
            .orderBy(desc("count"), "label")
            .collect()
        ]
        if len(labels) < 2:
            return cls(labels or [OUT_OF_SCOPE], None)
        indexed = examples.withColumn(
            "_class", array_position(lit(labels), col("label")) - 1
        )
        estimator = NaiveBayes(
            featuresCol="_features",
            labelCol="_class",
            modelType="complement",
            smoothing=0.1,
        )
        return cls(labels, estimator.fit(_featurize(indexed)))

    def predict(self, questions: DataFrame) -> DataFrame:
        """Add a ``predicted_label`` for each ``question``."""
        if self.classifier is None:
            return questions.withColumn("predicted_label", lit(self.labels[0]))
        predicted_label = get(lit(self.labels), col("prediction").cast("int")).alias(
            "predicted_label"
        )
        return self.classifier.transform(_featurize(questions)).select(
            *questions.columns, predicted_label
        )

    def save(self, warehouse: Warehouse) -> None:
        model_dir = f"{ROUTER}/{uuid.uuid4().hex}" if self.classifier else None
        if self.classifier:
            self.classifier.save(f"{warehouse.root}/{model_dir}")
        with warehouse.publish() as draft:
            draft.notes[ROUTER] = {"labels": self.labels, "folder": model_dir}

    @classmethod
    def load(cls, warehouse: Warehouse) -> QuestionRouter:
        meta = warehouse.version().notes[ROUTER]
        return cls(
            meta["labels"],
            meta["folder"]
            and NaiveBayesModel.load(f"{warehouse.root}/{meta['folder']}"),
        )


def learn_question_router(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    test_from: date = date(2025, 10, 1),
) -> DataFrame:
    """Train and save a router on routing decisions logged before ``test_from`` (UTC), then predict on later requests.

    The test accuracy of the router and of a majority-class baseline is logged and stored in the warehouse's
    ``notes`` metadata as ``router_accuracy``.
    """
    domains = read_table(spark, data_dir, "agent_domains").select("domain_name")
    requests = join_domain_by_reply(
        read_table(spark, data_dir, "agent_requests"), "route_reply", domains
    )
    is_test = (col("asked_at") >= lit(utc_midnight(test_from))).alias("is_test")
    label = coalesce("domain_name", lit(OUT_OF_SCOPE)).alias("label")
    labelled = snapshot(
        requests.select("request_id", "question", label, is_test).distinct()
    )

    warehouse = Warehouse(spark, target)
    QuestionRouter.train(labelled.filter("NOT is_test")).save(warehouse)
    router = QuestionRouter.load(warehouse)
    with warehouse.publish() as draft:
        scored = router.predict(labelled.filter("is_test")).select(
            "request_id", "label", "predicted_label"
        )
        predictions = draft.replace("router_predictions", scored)
        _report_accuracy(draft, predictions, commonest=router.labels[0])
    return predictions


def frequent_questions(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Return questions that account for at least ``min_share`` of all requests after normalizing case and whitespace.

    These are candidates for a domain's few-shot examples. Deduplicating requests already requires a shuffle, after
    which counting is cheap, so ``approx_count`` is exact despite its name.
    """
    requests = read_table(spark, data_dir, "agent_requests")
    deduped = requests.select("request_id", "question").distinct()
    counts = deduped.groupBy(lower(squeeze("question")).alias("question_text")).agg(
        count("*").alias("approx_count")
    )
    share = col("approx_count") / global_aggregate(
        requests, count_distinct("request_id")
    )
    return counts.filter(share >= min_share)


def _featurize(questions: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="_words",
        outputCol="_features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    # Questions with no words get a single empty token, since the absence of words is also a signal.
    tokens = split(array_join(words(empty_if_null("question")), " "), " ")
    return hashing_tf.transform(questions.withColumn("_words", tokens))


def _report_accuracy(draft: Draft, predictions: DataFrame, commonest: str) -> None:
    prediction_cols = {
        "router": col("predicted_label"),
        "commonest_label": lit(commonest),
    }
    accuracies = [
        avg((col("label") == pred).cast("int")).alias(name)
        for name, pred in prediction_cols.items()
    ]
    draft.notes["router_accuracy"] = predictions.agg(*accuracies).first().asDict()
    log.info(
        "Share of held-out requests routed right: %s", draft.notes["router_accuracy"]
    )
