"""Intent of customer chat turns, learned from hand labels with Spark ML.

Features come from the chat text only: lower-cased word tokens hashed into term counts, feeding
a multinomial Naive Bayes model. Training, scoring and the holdout split all run as distributed
Spark jobs.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.schemas import CHAT_POSITION

LABEL_KEYS = ["kafka_partition", "kafka_offset"]


def labelled_turns(turns: DataFrame, labels: DataFrame) -> DataFrame:
    """Customer turns that carry a label, joined on partition and offset."""
    one_per_record = labels.dropDuplicates(LABEL_KEYS).select(*LABEL_KEYS, "intent")
    return turns.join(one_per_record, LABEL_KEYS, "inner")


def holdout_flag(fraction: float = 0.2) -> F.Column:
    """A repeatable split: a turn is held out when a hash of its position falls in ``fraction``."""
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in CHAT_POSITION]), F.lit(1000))
    return bucket < int(fraction * 1000)


def intent_pipeline(num_features: int = 1 << 16, smoothing: float = 1.0) -> Pipeline:
    """Word counts of the lower-cased chat, hashed, feeding multinomial Naive Bayes.

    Naive Bayes fits in one aggregation pass and, with unseen-word smoothing, holds its accuracy
    on turns it was not trained on.
    """
    tokenizer = RegexTokenizer(
        inputCol="chat", outputCol="_words", pattern="[^\\p{L}\\p{N}_']+", toLowercase=True
    )
    tf = HashingTF(inputCol="_words", outputCol="_tf", numFeatures=num_features)
    nb = NaiveBayes(
        featuresCol="_tf",
        labelCol="_label",
        predictionCol="_prediction",
        probabilityCol="_probability",
        rawPredictionCol="_raw",
        modelType="multinomial",
        smoothing=smoothing,
    )
    return Pipeline(stages=[tokenizer, tf, nb])


def train_intent_model(
    labelled: DataFrame, holdout: float = 0.2
) -> tuple[PipelineModel, list[str]]:
    """Fit the pipeline on the labelled turns outside the holdout share.

    Returns the fitted model and the intent names in the order of its class indices. The labelled
    turns are kept on disk while the pipeline passes over them.
    """
    chat = F.coalesce(F.col("chat"), F.lit(""))
    train = labelled.where(~holdout_flag(holdout)).withColumn("chat", chat)
    train = train.select("chat", "intent").persist(StorageLevel.DISK_ONLY)
    indexer = StringIndexer(inputCol="intent", outputCol="_label", stringOrderType="alphabetAsc")
    try:
        indexed = indexer.fit(train)
        model = intent_pipeline().fit(indexed.transform(train))
    finally:
        train.unpersist()
    return model, list(indexed.labels)


def assign_intents(model: PipelineModel, labels: list[str], turns: DataFrame) -> DataFrame:
    """One predicted intent for every turn, labelled or not."""
    scored = model.transform(turns.withColumn("chat", F.coalesce(F.col("chat"), F.lit(""))))
    to_text = IndexToString(inputCol="_prediction", outputCol="intent", labels=labels)
    return to_text.transform(scored).select(*CHAT_POSITION, "intent")
