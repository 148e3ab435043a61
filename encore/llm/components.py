"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.staging import stage


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked id the smallest id it can reach.

    `links` has two long columns `a` and `b`, in any direction, repeated or not. Returns `id,
    component` for each id that has a link. Every round takes the smallest label among the
    neighbours and then follows that label one step further, so that chains shorten quickly. Labels
    and links stay tables; only whether anything changed reaches the driver.
    """
    links = links.filter("a <> b")
    both = stage(links.select("a", "b").union(links.select("b", "a")).toDF("id", "other").distinct(), "links")
    labels = stage(both.groupBy("id").agg(F.least("id", F.min("other")).alias("component")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("id", "other"), "other").groupBy("id").agg(F.min("component").alias("near"))
        onward = labels.select(F.col("id").alias("component"), F.col("component").alias("onward"))
        step = labels.join(near, "id").join(onward, "component")
        new = F.least("component", "near", "onward")
        found = stage(step.select("id", new.alias("component"), (new < F.col("component")).alias("changed")), "labels")
        labels = found.select("id", "component")
        if found.filter("changed").isEmpty():
            return labels
