"""Requests without a usable response in time, from the request log and the responses as they land."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ceres.operators.latest import latest_per_key
from ceres.session import scratch_path
from ceres.sources.landing import stream_table
from ceres.sources.responses import html_body, html_type

REQUEST = ["source", "url", "station_code", "planned_at"]
FILES_PER_BATCH = 1_000


def overdue_requests(spark: SparkSession, base_dir: str, out_dir: str | None = None, hours: int = 24,
                     files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Requests whose deadline, ``hours`` after they were planned, passed without a usable response.

    Both logs are streamed side by side, and it does not matter which runs ahead: the state keeps each
    request with the times of its successful responses.  Each micro-batch writes the requests it
    touched to a folder of its own, replaced if the batch is run again.  The newest response tells
    the time, so a request is overdue from the first response after its deadline on, and one that
    comes later does not change that.  Pass ``out_dir`` to go on from an earlier run's checkpoint.
    """
    run = out_dir or scratch_path(spark, f"overdue_requests-{uuid.uuid4().hex[:12]}")
    table, ok = os.path.join(run, "emitted"), F.col("http_status") == 200
    page = html_type("content_type") | html_body("head")
    requests, responses = (stream_table(spark, base_dir, name, files_per_batch) for name in ("fetch_requests", "api_responses"))
    log = (requests.select("request_id", F.struct(*REQUEST).alias("request"))
           .unionByName(responses.select(
               "request_id", "fetched_at", F.when(ok, F.struct("fetched_at", page.alias("page"))).alias("answer")), True))
    known = log.groupBy("request_id").agg(F.max("request").alias("request"), F.max("fetched_at").alias("last"),
                                          F.collect_set("answer").alias("answers"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(os.path.join(table, f"batch={batch_id}")))

    (known.writeStream.outputMode("update").foreachBatch(write_batch).trigger(availableNow=True)
     .option("checkpointLocation", os.path.join(run, "_checkpoint")).start().awaitTermination())
    emitted = spark.read.parquet(os.path.join(table, "batch=*"))
    clock = emitted.agg(F.max("last").alias("now"))  # one row
    seen = (latest_per_key(emitted, ["request_id"], ["batch_id"]).filter("request is not null")
            .select("request_id", "request.*", "answers")
            .withColumn("deadline", F.col("planned_at") + F.make_interval(hours=F.lit(hours))))
    in_time = F.exists("answers", lambda a: a["fetched_at"].between(F.col("planned_at"), F.col("deadline"))
                       & ~((F.col("source") == "workbook") & a["page"]))
    return (seen.filter(~in_time).join(F.broadcast(clock), F.col("deadline") < F.col("now"))
            .select("request_id", "source", "url", "station_code", "deadline"))
