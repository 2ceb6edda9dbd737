"""Groups of records whose texts are equal or one typing error apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_run_folder


def squeezed(text: Column) -> Column:
    """The text in lower case without any white space."""
    return F.regexp_replace(F.lower(text), r"[\s\x0B\x1C-\x1F\x85\p{Z}]", "")


def one_edit_links(names: DataFrame) -> DataFrame:
    """``(a, b)`` links that join all of ``names(node, block, name)`` with equal blocks and one edit between their names.

    Two names differ by one replaced character exactly if they are equal without the character at that position, and by
    one inserted character exactly if one of them is equal to the other without it.  So every name is listed as it is and
    without each of its characters, and whatever meets under one text is linked to the smallest node there.  No pairs are
    compared, however many names begin alike.  Names are distinct within a block.
    """
    listed = names.select("node", "block", "name", F.explode(F.sequence(F.lit(0), F.length("name"))).alias("at"))
    text = F.when(F.col("at") == 0, F.col("name")).otherwise(
        F.concat(F.substring("name", F.lit(1), F.col("at") - 1), F.substring("name", F.col("at") + 1, F.length("name"))))
    listed = listed.select("node", "block", "at", F.sha2(text, 256).alias("text"))
    same_text = Window.partitionBy("block", "text")
    whole = F.min(F.when(F.col("at") == 0, F.col("node"))).over(same_text)
    met = listed.withColumns({"whole": whole, "replaced": F.min("node").over(same_text.partitionBy("block", "text", "at"))})
    links = met.where("at > 0").select(F.col("node").alias("a"), F.explode(F.array_compact(F.array("whole", "replaced"))).alias("b"))
    return links.where("a != b").distinct()


def connected_groups(links: DataFrame) -> DataFrame:
    """``(node, group_id)`` for every node of ``links(a, b)``: the smallest node that links lead to, over any distance.

    In each round a node takes the smallest group among its neighbours, then that node's own group, so groups spread over
    about twice the distance of the round before.  Each round is written to the shared folder and read back.
    """
    spark, folder, n = links.sparkSession, new_run_folder(links.sparkSession, "groups"), 0

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    both = kept(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    groups = kept(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("group_id")).withColumnRenamed("a", "node")
                  .withColumn("changed", F.lit(True)), "round-0")
    while not groups.where("changed").isEmpty():
        n += 1
        near = both.join(groups.select(F.col("node").alias("b"), F.col("group_id").alias("near")), "b").groupBy("a").agg(F.min("near").alias("near"))
        moved = groups.join(near.withColumnRenamed("a", "node"), "node").select("node", F.col("group_id").alias("before"), F.least("group_id", "near").alias("via"))
        ahead = groups.select(F.col("node").alias("via"), F.col("group_id").alias("ahead"))
        groups = kept(moved.join(ahead, "via").select("node", F.col("ahead").alias("group_id"), (F.col("ahead") != F.col("before")).alias("changed")), f"round-{n}")
    return groups.select("node", "group_id")


def duplicate_groups(records: DataFrame, key: str, name: str, block: str) -> DataFrame:
    """Records entered more than once: ``key``, the smallest key of the record's group, and the group's size.

    Records are linked if their ``block`` is equal and their ``name`` is equal or differs by one character, both without
    regard to case and white space; links carry on from record to record.  Where nothing is left of either text, a record
    links to nobody.  Records of one name are one node, so a very common name costs no more than a rare one.
    """
    texts = records.select(key, squeezed(F.col(name)).alias("name"), squeezed(F.col(block)).alias("block")).where("name != '' AND block != ''")
    names = texts.groupBy("block", "name").agg(F.min(key).alias("node"), F.count(F.lit(1)).alias("n"))
    groups = names.join(connected_groups(one_edit_links(names)), "node", "left").withColumn("group_id", F.coalesce("group_id", "node"))
    sizes = groups.groupBy("group_id").agg(F.sum("n").alias("group_size")).where("group_size > 1")
    return texts.join(groups.join(sizes, "group_id").select("block", "name", "group_id", "group_size"), ["block", "name"]).select(key, "group_id", "group_size")
