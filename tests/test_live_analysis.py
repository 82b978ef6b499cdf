"""Panels kept current from posted requests equal the same steps over the whole log at once."""

import os

from pyspark.sql import functions as F

from parlance.operators import entities, messages
from parlance.plans import streams
from parlance.schemas import TABLES
from parlance.sources.tables import read_table
from parlance.sources.topics import read_stream
from parlance.streaming import jobs
from parlance.streaming.analysis import LiveAnalysis
from tests.oracle import sorted_rows
from tests.test_rollup import batch_answer


def test_requests_in_parts_give_the_batch_answer(spark, sf_small, tmp_path):
    log = read_table(spark, sf_small, "ingest_log")
    lexicon, gazetteer = (read_table(spark, sf_small, t) for t in ("sentiment_lexicon", "gazetteer"))
    gaz = entities.Gazetteer.from_table(gazetteer)
    connect = lambda: lambda instruction, text: f"about {text[:20]}"  # stands for a language model
    requests = lambda: read_stream(spark, f"{tmp_path}/log/*", "ingest_log", file_glob="*.parquet")
    for part in range(2):  # a new object each time, as after a restart
        log.where(F.col("request_id") % 2 == part).coalesce(2).write.parquet(f"{tmp_path}/log/{part}")
        live = LiveAnalysis(spark, f"{tmp_path}/live", lexicon, gaz, connect)
        got = sorted_rows(live.catch_up(requests()).collect())
    assert sorted_rows(live.catch_up(requests()).collect()) == got

    routed = messages.route(messages.drop_missing_message(messages.parse_events(log)))
    records = (messages.encode_topic_records(routed.drop("_flag")).withColumn("value", F.encode("value", "UTF-8"))
               .withColumn("partition", F.lit(0)).withColumn("offset", F.col("request_id")))
    texts = messages.decode_full_text_values(records)
    indexes = [jobs.sentiment_records(lexicon)(records), jobs.entity_records(gaz)(records),
               texts.withColumn("summary", F.concat(F.lit("about "), F.substring("text", 1, 20)))]
    assert got == batch_answer(*indexes)
    for name, want in zip(("sentiment_index", "entity_index", "summary_index"), indexes):
        stored = spark.read.schema(TABLES[name]).parquet(f"{tmp_path}/live/{name}")
        assert stored.count() == want.count() > 0


def test_stored_model_summarises(spark, sf_small):
    panels = {r.panel for r in streams.live_analysis_job(spark, sf_small).collect()}
    assert len(panels) == 8
