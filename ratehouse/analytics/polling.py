"""Polling health metrics derived from the request and response logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    count,
    count_if,
    expr,
    isnull,
    lit,
    to_date,
    zeroifnull,
)

from ratehouse.operators.joins import lookup_join
from ratehouse.operators.ordered import OrderedGroups, sum_before
from ratehouse.operators.quantiles import order_statistics, percentile
from ratehouse.operators.records import is_successful_response, decode
from ratehouse.operators.selection import latest_per_key


def backlog(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return requests without a usable response, with their ``attempts`` and latest status."""
    # Deduplicate after decoding so that payloads are never shuffled.
    attempts = decode(responses).selectExpr(
        "request_id",
        "attempt",
        "response_id",
        "http_status AS last_status",
        "received_at AS last_received_at",
        "reason IS NULL AS usable",
    )
    outcomes = latest_per_key(
        attempts.distinct(),
        ["request_id"],
        ["attempt", "response_id"],
        attempts=count("*"),
        settled=bool_or("usable"),
    )
    return (
        requests.join(outcomes, "request_id", "left")
        .where("settled IS NOT TRUE")
        .withColumn("attempts", zeroifnull("attempts"))
        .select(*requests.columns, "attempts", "last_status", "last_received_at")
    )


def compute_daily_health(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Compute request, success and attempt counts and exact p95 latency per host, feed and day."""
    group_keys = ["base_url", "feed", "run_date"]
    sent_requests = requests.select(
        "request_id", "base_url", "feed", to_date("run_at").alias("run_date")
    )
    attempts = responses.select(
        "response_id", "request_id", "elapsed_ms", is_successful_response().alias("ok")
    )
    attempts = attempts.distinct()

    outcomes = attempts.groupBy("request_id").agg(
        bool_or("ok").alias("ok"), count("*").alias("attempts")
    )
    totals = (
        sent_requests.join(outcomes, "request_id", "left")
        .groupBy(*group_keys)
        .agg(
            count("*").alias("requests"),
            count_if("ok").alias("succeeded"),
            count_if(isnull("attempts")).alias("unanswered"),
            zeroifnull(F.sum("attempts")).alias("attempts"),
        )
    )
    request_attempts = lookup_join(attempts, sent_requests, ["request_id"])
    latency = order_statistics(
        request_attempts, group_keys, "elapsed_ms", p95_elapsed_ms=percentile(95)
    )
    return totals.join(latency, group_keys, "left")


def find_outages(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Find each host's outages: consecutive runs with no successful request."""
    successful_requests = (
        responses.where(is_successful_response())
        .select("request_id", lit(1).alias("up"))
        .distinct()
    )
    runs = (
        requests.join(successful_requests, "request_id", "left")
        .groupBy("base_url", "run_at")
        .agg(count("*").alias("requests"), zeroifnull(F.max("up")).alias("up"))
    )
    # Gaps and islands: an outage and its recovery run share the same count of prior successful runs.
    return (
        OrderedGroups.of(runs, ["base_url"], ["run_at"], sized_by=requests)
        .add(good_runs_before=sum_before("up"))
        .rows.groupBy("base_url", "good_runs_before")
        .agg(
            expr("min(run_at) AS first_run_at"),
            expr("max(run_at) FILTER (WHERE up = 0) AS last_run_at"),
            expr("count_if(up = 0) AS runs"),
            expr("sum(requests) FILTER (WHERE up = 0) AS requests"),
            expr("max(run_at) FILTER (WHERE up = 1) AS recovered_at"),
        )
        .where("runs > 0")
        .drop("good_runs_before")
    )
