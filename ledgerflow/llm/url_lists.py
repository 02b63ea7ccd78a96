"""URL filtering against dated lists: each capture is judged by the entries in force when it was fetched.

A list records changes: on a date, a target is listed or released. Targets are hosts, which cover their subdomains, or
hosts with a path, which cover the paths below. Case, ports, and trailing or double slashes make no difference.
Changes become validity intervals, and an as-of join finds for every capture the intervals that hold its fetch time.

Of several changes to a target on one date, a listing wins over a release. Captures whose URL or time is null match
nothing and are kept. Repeated captures each get their own row. Extra columns of the captures are passed on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOREVER = "9999-12-31"


def listed_intervals(entries: DataFrame) -> DataFrame:
    """(target, valid_from, valid_to) for the times a target was listed; valid_to is the first day that it no longer was.

    entries: target string, listed boolean, dated date.
    """
    host, steps = _host_and_steps(F.col("target"))
    daily = (
        entries.where("target is not null and listed is not null and dated is not null")
        .where(host != "")
        .groupBy(F.lower(F.array_join(F.concat(F.array(host), steps), "/")).alias("target"), "dated")
        .agg(F.max("listed").alias("listed"))  # before the window, so a target has one row a day at most
    )
    by_date = Window.partitionBy("target").orderBy("dated")
    until = F.coalesce(F.lead("dated").over(by_date), F.lit(FOREVER).cast("date"))
    return daily.select("target", "listed", F.col("dated").alias("valid_from"), until.alias("valid_to")).where("listed").drop("listed")


def _host_and_steps(address: Column) -> tuple[Column, Column]:
    """The host in lower case, without user and port, and the parts of the path that are not empty."""
    bare = F.regexp_replace(address, r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.lower(F.regexp_extract(bare, r"^(?:[^/@]*@)?([^/:]+)", 1))
    return host, F.filter(F.split(F.regexp_replace(bare, r"^[^/]*", ""), "/"), lambda s: s != "")


def url_targets(url: Column) -> Column:
    """Everything a list could name to cover this URL: its host and parent domains, and its host with each leading path."""
    host, steps = _host_and_steps(F.regexp_replace(url, r"[?#].*$", ""))
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.when(F.size(steps) > 0, F.transform(
        F.sequence(F.lit(1), F.size(steps)), lambda i: F.concat(host, F.lit("/"), F.lower(F.array_join(F.slice(steps, F.lit(1), i), "/")))
    ))
    return F.when(host != "", F.array_distinct(F.concat(domains, F.coalesce(paths, F.array().cast("array<string>")))))


def judge_captures(captures: DataFrame, entries: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """The captures with `blocked`, and `matched`: the targets in force at their fetch time, sorted, empty if none.

    Each distinct pair of URL and fetch date is judged once. Intervals and captures meet by target and month, so a target
    with a long history is not searched from its beginning.
    """
    day = F.to_date(F.col(fetched_at))
    # Hosts repeat far more than they differ, so the join sees each target and day once, however many captures share it.
    asked = captures.where(F.col(url).isNotNull() & day.isNotNull()).select(F.explode(url_targets(F.col(url))).alias("target"), day.alias("day")).distinct()
    horizon = asked.agg(F.max("day")).first()[0]
    month = F.trunc("day", "month")
    intervals = listed_intervals(entries)
    if horizon is not None:
        last = F.least(F.date_sub("valid_to", 1), F.lit(horizon))
        intervals = intervals.where(F.col("valid_from") <= F.lit(horizon)).withColumn(
            "month", F.explode(F.sequence(F.trunc("valid_from", "month"), F.trunc(last, "month"), F.expr("interval 1 month")))
        )
    else:
        intervals = intervals.withColumn("month", F.col("valid_from"))
    active = (
        asked.withColumn("month", month)
        .join(intervals, ["target", "month"])
        .where((F.col("day") >= F.col("valid_from")) & (F.col("day") < F.col("valid_to")))
        .select(F.col("target").alias("_target"), F.col("day").alias("_day"))
    )
    pairs = captures.select(F.col(url).alias("_url"), day.alias("_day")).where("_url is not null and _day is not null").distinct()
    wanted = pairs.select("_url", "_day", F.explode(url_targets(F.col("_url"))).alias("_target"))
    matched = wanted.join(active, ["_target", "_day"]).groupBy("_url", "_day").agg(F.sort_array(F.collect_set("_target")).alias("_found"))
    judged = captures.join(matched, (F.col(url) == F.col("_url")) & (day == F.col("_day")), "left").drop("_url", "_day")
    found = F.coalesce("_found", F.array().cast("array<string>"))
    return judged.withColumns({"blocked": F.size(found) > 0, "matched": found}).drop("_found")
