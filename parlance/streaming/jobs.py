"""Structured Streaming jobs: topic enrichment, transcript messages, live panels.

Record-keyed jobs (sentiment, entities, summaries) write each micro-batch to
its own ``batch_id=N`` folder with overwrite, after dropping records that the
sink's list of stored offsets holds; a retried batch rewrites the same folder,
so each record lands exactly once without keeping every key in streaming state. The transcript message job is stateless and uses the file
sink's own commit log. Live panels keep one count per distinct key in
state and publish the whole answer as a new version each trigger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlance.functions.timefmt import in_time_range
from parlance.operators import dashboard, entities, messages, rollup, sentiment, summarize, transcripts, upsert
from parlance.sources.offsets import StoredOffsets
from parlance.sources.versioned import VersionedTable

RECORD_KEYS = ("partition", "offset")


def append_once(transform: Callable[[DataFrame], DataFrame], sink: str):
    """A ``foreachBatch`` function that appends ``transform(new records)``.

    The output goes to ``sink/batch_id=N``; then the batch's offsets are added to the list
    of stored ones in ``sink/_offsets``. A batch that failed before that is written again in
    the same place, one that is listed is left alone, and replayed records are found in
    the list without reading what earlier batches stored.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        offsets = StoredOffsets(batch.sparkSession, f"{sink}/_offsets")
        if offsets.holds_batch(batch_id):
            return
        fresh = offsets.missing(batch)
        transform(fresh).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
        offsets.add(fresh.select("topic", *RECORD_KEYS), batch_id)
    return run


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_sink(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).drop("batch_id")


def start_record_stream(records: DataFrame, topic: str | None, transform: Callable[[DataFrame], DataFrame],
                        sink: str, checkpoint: str, available_now: bool = True):
    """Append what ``transform`` makes of each record of a topic, or of all topics, to ``sink``."""
    stream = records if topic is None else records.where(F.col("topic") == F.lit(topic))
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(append_once(transform, sink)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def sentiment_records(lexicon: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Decode chunk records and label them with the lexicon classifier."""
    def transform(records: DataFrame) -> DataFrame:
        decoded = messages.decode_chunk_values(records, topics=("sentiment",))
        labelled = sentiment.classify_lexicon(decoded, lexicon, keys=RECORD_KEYS,
                                              empty_when_no_words=True)
        return labelled.select("partition", "offset", "doc_id", "timestamp", "id", "text", "result")
    return transform


def entity_records(gazetteer: entities.Gazetteer) -> Callable[[DataFrame], DataFrame]:
    """Decode chunk records and emit one row per gazetteer mention."""
    def transform(records: DataFrame) -> DataFrame:
        decoded = messages.decode_chunk_values(records, topics=("entities",))
        found = entities.with_mentions(decoded, gazetteer, "text", with_offsets=False,
                                       keys=RECORD_KEYS)
        return (found.select("partition", "offset", "doc_id", "timestamp", "id", "text",
                             F.posexplode_outer("mentions").alias("pos", "m"))
                .where(F.col("m").isNotNull())
                .select("partition", "offset", F.col("pos").cast("int").alias("pos"), "doc_id",
                        "timestamp", "id", "text", F.col("m.entities").alias("entities"),
                        F.col("m.entity_type").alias("entity_type")))
    return transform


def summary_records(summarise: Callable[[DataFrame], DataFrame] | None = None,
                    max_chars: int = 1700) -> Callable[[DataFrame], DataFrame]:
    """Decode full-text records and summarise each with ``summarise`` (a
    function of a ``(doc_id, submitted_at, text)`` frame, for example a remote
    client wrapped by ``summarize_remote``); extractive by default."""
    def transform(records: DataFrame) -> DataFrame:
        decoded = messages.decode_full_text_values(records)
        keyed = decoded.select("partition", "offset", F.col("doc_id").alias("_doc"),
                               F.col("timestamp").alias("submitted_at"), "text",
                               F.struct("partition", "offset").alias("doc_id"))
        if summarise is None:
            out = summarize.summarize_extractive(keyed.select("doc_id", "submitted_at", "text"),
                                                 max_chars)
        else:
            out = summarise(keyed.select("doc_id", "submitted_at", "text"))
        return (keyed.join(out.select("doc_id", "summary", "error"), "doc_id", "left")
                .select("partition", "offset", F.col("_doc").alias("doc_id"),
                        F.col("submitted_at").alias("timestamp"), "summary", "error"))
    return transform


def transcript_message_stream(transcript_runs: DataFrame, sink: str, checkpoint: str,
                              available_now: bool = True):
    """Append full-text and chunk messages for every transcript run as it lands."""
    msgs = transcripts.build_messages(transcript_runs, keep=("submitted_at",))
    writer = (msgs.select("doc_id", "submitted_at", "is_full_text", "id", "message")
              .writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(sink)


RESULTS = ("doc_id long, submitted_at timestamp, model_size string, source_path string, text string, "
           "chunks array<struct<id:int,text:string,result:array<string>,entities:array<string>>>")


def chunk_results(runs: DataFrame, lexicon: DataFrame, gazetteer: entities.Gazetteer) -> DataFrame:
    """One row per transcript run with the label and the mentions of each of its chunks.

    ``runs`` holds one run per document. A text without words has no chunks, but keeps
    its row, so that an older run can't take its place later.
    """
    chunks = transcripts.chunk_transcripts(runs).select("doc_id", "id", "text")
    labelled = entities.with_mentions(sentiment.classify_lexicon(chunks, lexicon), gazetteer, with_offsets=False)
    chunk = F.struct("id", "text", "result", F.transform("mentions", lambda m: m["entities"]).alias("entities"))
    found = labelled.groupBy("doc_id").agg(F.array_sort(F.collect_list(chunk)).alias("chunks"))
    return runs.join(found, "doc_id", "left").withColumn("chunks", F.coalesce("chunks", F.array()))


def transcript_results_live(transcript_runs: DataFrame, lexicon: DataFrame, gazetteer: entities.Gazetteer,
                            table: VersionedTable, checkpoint: str, available_now: bool = True):
    """Keep the results of every document's current transcript in ``table``.

    A batch is reduced to its newest run per document, labelled, and merged: a newer
    run takes the place of all results of the older one, an older or repeated run
    changes nothing. A batch that runs again after a restart is merged once.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        newest = upsert.latest_by_key(batch, ["doc_id"], upsert.transcript_order())
        table.upsert_part(chunk_results(newest, lexicon, gazetteer), upsert.TRANSCRIPT_ORDER, batch_id)

    writer = transcript_runs.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def router_stream(requests: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """The router as a stream: parse each posted body, drop those without a
    message, fan chunk messages out to the sentiment and entities topics and
    everything else to summary, and append topic records (JSON value, doc id
    key) to one folder per topic. Each topic has one partition here, and the
    request id, unique within it, is the offset. Stateless, so the file sink's
    commit log gives exactly-once output."""
    routed = messages.route(messages.drop_missing_message(messages.parse_events(requests)))
    records = (messages.encode_topic_records(routed.drop("_flag"))
               .withColumn("value", F.encode("value", "UTF-8")).withColumn("partition", F.lit(0))
               .withColumn("offset", F.col("request_id")).withColumn("timestamp", F.col("ingest_ts")))
    writer = (records.writeStream.format("parquet").outputMode("append").partitionBy("topic")
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(sink)


def _publish(answer: Callable[[DataFrame], DataFrame], table: VersionedTable):
    """A ``foreachBatch`` function that publishes ``answer(state)`` as the table's next
    version: readers always find one whole answer, and a failed write leaves the last one."""
    return lambda batch, batch_id: table.replace(answer(batch))


def top_tags_live(mentions: DataFrame, table: VersionedTable, checkpoint: str, k: int = 10,
                  available_now: bool = True):
    """Keep the top tags panel current: counts per tag in state (complete
    mode), the top ``k`` published to ``table`` every trigger."""
    counts = (mentions.where(in_time_range(F.col("timestamp")) & F.col("entities").isNotNull())
              .groupBy(F.col("entities").alias("tag")).agg(F.count("*").alias("n")))

    def answer(batch: DataFrame) -> DataFrame:
        return dashboard._rank_terms(batch, (), "tag", k).select("rank", "tag", "n")

    writer = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(_publish(answer, table)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def sentiment_distribution_live(results: DataFrame, table: VersionedTable, checkpoint: str,
                                available_now: bool = True):
    """Keep the sentiment distribution panel current from streaming results."""
    counts = (results.where(in_time_range(F.col("timestamp")))
              .agg(*[F.count_if(F.array_contains("result", F.lit(l))).alias(l)
                     for l in dashboard.LABELS]))
    writer = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(_publish(lambda b: dashboard._label_shares(b, ()), table)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


class LiveDashboard:
    """All eight panels, kept current while rows stream into the three result indexes.

    ``rollup`` gets the counts of each batch as one part, ``answers`` the panels' rows as
    whole versions, which is all that readers need.
    """

    ANSWER = "panel string, item string, bucket int, n long, position double"

    def __init__(self, spark: SparkSession, folder: str):
        self.rollup = VersionedTable(spark, f"{folder}/rollup", rollup.SCHEMA, rollup.KEYS)
        self.answers = VersionedTable(spark, f"{folder}/answers", self.ANSWER, ["panel"], buckets=1)
        self.checkpoint = f"{folder}/checkpoint"

    def refresh(self) -> None:
        """Publish the panels as they are now."""
        self.answers.replace(rollup.answer(self.rollup.read()).drop("period"))

    def start(self, sentiment_index: DataFrame, entity_index: DataFrame, summary_index: DataFrame, available_now: bool = True):
        """One query over the three streams, so that a batch counts in all panels or in none."""
        empty = {"timestamp": "string", "id": "int", "result": "array<string>", "entities": "string", "summary": "string"}
        rows = [df.select(F.lit(kind).alias("kind"), *[(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c)
                                                       for c, t in empty.items()])
                for kind, df in (("sentiment", sentiment_index), ("entity", entity_index), ("summary", summary_index))]

        def run(batch: DataFrame, batch_id: int) -> None:
            of = lambda kind: batch.where(F.col("kind") == kind)
            counts = rollup.roll_up(of("sentiment"), of("entity"), of("summary"), by_document=False)
            self.rollup.append(counts, batch_id, rollup.add_up)
            self.refresh()

        writer = (rows[0].unionByName(rows[1]).unionByName(rows[2]).writeStream
                  .option("checkpointLocation", self.checkpoint).foreachBatch(run))
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def start_clock(self, every: str = "1 minute"):
        """Refresh the panels also while nothing arrives, for rows whose time comes later."""
        ticks = self.rollup.spark.readStream.format("rate").option("rowsPerSecond", 1).load()
        return ticks.writeStream.trigger(processingTime=every).foreachBatch(lambda batch, batch_id: self.refresh()).start()
