"""Topic classification: predict which service a question is about with naive Bayes on hashed unigrams and bigrams."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import DataFrame

from vivabench.functions.sql import array_literal
from vivabench.storage import Folder

# Number of model weights per topic, independent of the size of the question bank.
NUM_FEATURES = 1 << 14


def _with_features(questions: DataFrame) -> DataFrame:
    terms = "concat(_words, zip_with(_words, slice(_words, 2, size(_words)), (one, next) -> concat_ws(' ', one, next)))"
    tokenized = questions.selectExpr(
        "*", r"regexp_extract_all(lower(question), r'[\p{L}\p{M}\p{N}]+', 0) AS _words"
    )
    hashing_tf = HashingTF(
        inputCol="_terms", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    return hashing_tf.transform(
        tokenized.selectExpr("* EXCEPT (_words)", f"{terms} AS _terms")
    )


def fit_topic_model(train: DataFrame) -> PipelineModel:
    """Fit the classifier on the ``question`` and ``topic`` columns. Requires at least one row."""
    indexer = StringIndexer(
        inputCol="_topic", outputCol="label", stringOrderType="alphabetAsc"
    )
    labelled = _with_features(train.selectExpr("question", "topic AS _topic"))
    return Pipeline(stages=[indexer, NaiveBayes(smoothing=0.5)]).fit(labelled)


def predict_topics(questions: DataFrame, model: PipelineModel) -> DataFrame:
    """Add a ``predicted_topic`` for each ``question`` without a shuffle."""
    indexer, classifier = model.stages
    predicted = classifier.transform(_with_features(questions))
    return predicted.selectExpr(
        *questions.columns,
        f"{array_literal(indexer.labels)}[INT(prediction)] AS predicted_topic",
    )


def load_topic_model(folder: Folder) -> PipelineModel:
    """Load a topic model saved by an earlier run."""
    return PipelineModel.load(folder.path)
