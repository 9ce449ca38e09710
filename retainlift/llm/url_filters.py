"""URL filter lists as they stood when a page was fetched, with DataFrame operations only.

Lists change.  Their dated entries become validity intervals, and each capture
is held against the entries that were active at its own fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .shared import GROUP_SPLITS


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``(list_name, domain, valid_from, valid_to)`` from dated list entries.

    ``entries`` needs ``list_name``, ``domain``, ``changed_at`` (timestamp) and
    ``action`` (``add`` or ``remove``).  An addition holds from its time until
    the next entry of the same list and domain, or for good (null
    ``valid_to``); of entries at one time a removal counts last.  Domains are
    compared in lower case without a dot at either end; entries that lack a
    value, or have another action, are ignored.
    """
    clean = entries.select("list_name", F.lower(F.trim(F.trim("domain"), F.lit("."))).alias("domain"),
                           "changed_at", "action") \
        .where("list_name is not null and domain <> '' and changed_at is not null and action in ('add', 'remove')")
    in_time = Window.partitionBy("list_name", "domain").orderBy("changed_at", "action")
    return (clean.distinct().withColumn("valid_to", F.lead("changed_at").over(in_time))
            .where("action = 'add' and (valid_to is null or valid_to > changed_at)")
            .select("list_name", "domain", F.col("changed_at").alias("valid_from"), "valid_to"))


def url_host(url: Column | str) -> Column:
    """A URL's host in lower case, without user, port and a final dot; null if it has none."""
    host = F.lower(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1))
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Which lists named a capture's host, or a domain above it, when it was fetched.

    ``captures`` needs ``page_id``, ``url`` and ``fetched_at``; for ``entries``
    see ``validity_intervals``.  Returns one row per capture: ``page_id``,
    ``url``, ``fetched_at``, ``host``, ``lists`` (sorted names) and ``blocked``.
    A capture without a host or a time is on no list; exact repeats come back
    as often as they came in.

    A busy host's captures are dealt to several tasks, each with its own copy
    of the entries.
    """
    rows = captures.groupBy("page_id", "url", "fetched_at").agg(F.count("*").alias("copies")) \
        .withColumn("host", url_host("url")).withColumn("row_id", F.xxhash64("page_id", "url", "fetched_at"))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    asked = rows.where("host is not null and fetched_at is not null").select(
        "row_id", "fetched_at", F.explode(domains).alias("domain"),
        F.pmod("row_id", F.lit(GROUP_SPLITS)).alias("part"))
    held = validity_intervals(entries).withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(GROUP_SPLITS - 1).cast("long"))))
    active = (F.col("fetched_at") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    named = (asked.join(held, ["domain", "part"]).where(active)
             .groupBy("row_id").agg(F.sort_array(F.collect_set("list_name")).alias("lists")))
    return (rows.join(named, "row_id", "left")
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
            .select("page_id", "url", "fetched_at", "host",
                    F.coalesce("lists", F.array().cast("array<string>")).alias("lists"),
                    F.col("lists").isNotNull().alias("blocked")))
