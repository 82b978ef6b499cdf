"""Trainable and reloadable sentiment models over the stored tables.

The learned backend is a ``pyspark.ml`` pipeline: lexicon-style tokens,
hashed term frequencies and a multinomial logistic regression, fitted on the
human chunk labels joined to the chunks they describe. Training runs on the
cluster through MLlib; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer, UnivariateFeatureSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlance.operators.stages import ChunkTranscripts, LexiconSentiment, LexiconTokens
from parlance.plans.transcripts import current_chunks, current_transcripts
from parlance.session import work_dir
from parlance.sources.tables import read_table


def labelled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each human label joined to its chunk's text (labels without a chunk drop)."""
    labels = read_table(spark, data_dir, "chunk_labels").select("doc_id", "id", "label")
    return labels.join(current_chunks(spark, data_dir).select("doc_id", "id", "text"),
                       ["doc_id", "id"])


def sentiment_pipeline(num_features: int = 1 << 16, top_terms: int = 100,
                       reg: float = 0.01) -> Pipeline:
    """Tokens, hashed term counts, the ``top_terms`` most label-dependent terms
    by a chi-squared test, and a multinomial logistic regression."""
    selector = (UnivariateFeatureSelector(featuresCol="tf", outputCol="features", labelCol="target",
                                          selectionMode="numTopFeatures")
                .setFeatureType("categorical").setLabelType("categorical")
                .setSelectionThreshold(top_terms))
    return Pipeline(stages=[
        LexiconTokens(),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
        StringIndexer(inputCol="label", outputCol="target", stringOrderType="alphabetAsc"),
        selector,
        LogisticRegression(featuresCol="features", labelCol="target", family="multinomial",
                           regParam=reg, maxIter=100, predictionCol="prediction"),
    ])


def _with_label(model: PipelineModel, df: DataFrame) -> DataFrame:
    labels = model.stages[2].labels
    scored = model.transform(df)
    return IndexToString(inputCol="prediction", outputCol="predicted", labels=labels).transform(scored)


def sentiment_model_train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the trainable backend on documents with doc_id mod 5 != 0, save it,
    and report its accuracy and the majority baseline on the held-out rest."""
    examples = labelled_examples(spark, data_dir)
    held_out = F.pmod(F.col("doc_id"), F.lit(5)) == 0
    train, test = examples.where(~held_out), examples.where(held_out)
    model = sentiment_pipeline().fit(train)
    model.write().overwrite().save(work_dir(spark, "sentiment_model"))
    scored = _with_label(model, test)
    stats = scored.agg(F.count("*").alias("n_test"),
                       F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"))
    top = test.groupBy("label").agg(F.count("*").alias("c")).agg(F.max("c").alias("top"))
    n_train = train.agg(F.count("*").alias("n_train"))
    return (n_train.join(stats, how="inner").join(top, how="inner")
            .select("n_train", "n_test",
                    (F.col("top") / F.col("n_test")).alias("majority_accuracy"), "accuracy"))


def sentiment_learned_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every chunk of every current transcript with the model trained on
    all human labels."""
    model = sentiment_pipeline().fit(labelled_examples(spark, data_dir))
    chunks = current_chunks(spark, data_dir).select("doc_id", "id", "text")
    return _with_label(model, chunks).select("doc_id", "id", F.array("predicted").alias("result"))


def lexicon_pipeline(lexicon: DataFrame, lexicon_path: str) -> Pipeline:
    return Pipeline(stages=[ChunkTranscripts(), LexiconSentiment.from_table(lexicon, lexicon_path)])


def sentiment_model_reload_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the chunk-and-lexicon pipeline, save it, load it in a new session
    and apply the loaded copy to all current transcripts."""
    lexicon = read_table(spark, data_dir, "sentiment_lexicon")
    folder = work_dir(spark, "lexicon_pipeline")
    fitted = lexicon_pipeline(lexicon, f"{folder}/lexicon").fit(current_transcripts(spark, data_dir))
    fitted.write().save(f"{folder}/model")
    other = spark.newSession()
    loaded = PipelineModel.read().session(other).load(f"{folder}/model")
    return loaded.transform(current_transcripts(other, data_dir)).select(
        "doc_id", "id", "text", "score", "result")
