"""From posted requests to current panels: dependent streams run as one job."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from parlance.operators import entities, messages, summarize
from parlance.schemas import TABLES
from parlance.streaming import jobs


class LiveAnalysis:
    """Routes requests to topics, fills the three result indexes from them and keeps all panels current.

    Every step is a stream with its own checkpoint and reads only what the step before has
    committed, so each request counts once wherever a run stops. The lexicon and the
    gazetteer must be small enough to be looked up inside the plan.
    """

    def __init__(self, spark: SparkSession, folder: str, lexicon: DataFrame, gazetteer: entities.Gazetteer,
                 connect: Callable[[], summarize.SummaryClient]):
        self.spark, self.folder = spark, folder
        self.dashboard = jobs.LiveDashboard(spark, f"{folder}/dashboard")

        def summaries(records: DataFrame) -> DataFrame:
            return summarize.summarize_remote(messages.decode_full_text_values(records), connect, time_col="timestamp", skip_blank=False)

        self.steps = {"sentiment_index": jobs.sentiment_records(lexicon), "entity_index": jobs.entity_records(gazetteer),
                      "summary_index": summaries}

    def committed(self, name: str, max_files_per_trigger: int = 1000) -> DataFrame:
        """What a step has committed, as a stream: ``topic_records`` or one of the three indexes."""
        return (self.spark.readStream.schema(TABLES[name]).option("maxFilesPerTrigger", max_files_per_trigger)
                .parquet(f"{self.folder}/{name}"))

    def catch_up(self, requests: DataFrame) -> DataFrame:
        """Take in all requests that arrived since the last call; returns the current panels.

        Call it again whenever more may have arrived, also after a failure.
        """
        jobs._run(jobs.router_stream(requests, f"{self.folder}/topic_records", f"{self.folder}/checkpoints/topic_records"))
        running = []
        for name, transform in self.steps.items():
            rows = transform(self.committed("topic_records")).select(*TABLES[name].names)
            running.append(rows.writeStream.format("parquet").outputMode("append").trigger(availableNow=True)
                           .option("checkpointLocation", f"{self.folder}/checkpoints/{name}").start(f"{self.folder}/{name}"))
        for query in running:
            jobs._run(query)
        jobs._run(self.dashboard.start(*map(self.committed, self.steps)))
        self.dashboard.refresh()
        return self.dashboard.answers.read()
