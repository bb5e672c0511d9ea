"""Graph reports on accounts linked by shared devices or referrals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.names import all_not_null
from ledgerlake.operators.graph import connected_components, find_tree_roots
from ledgerlake.operators.joins import join_features, lookup
from ledgerlake.sources.scratch import store


def find_linked_accounts(events: DataFrame) -> DataFrame:
    """Group accounts connected by shared devices, using the minimum user ID as the group ID.

    Each user of a device is linked to a single anchor user rather than to all the others, so the
    edge count grows linearly with the number of users per device.
    """
    user_devices = store(
        events.select("user_id", "device_id").where(all_not_null("user_id")).distinct(),
        "phones",
    )
    valid_user_devices = user_devices.where(all_not_null("device_id"))
    devices = valid_user_devices.groupBy("device_id").agg(
        F.min("user_id").alias("anchor"), F.count("*").alias("users")
    )
    edges = lookup(
        valid_user_devices, devices.where(F.col("users") > 1), "device_id"
    ).select("user_id", "anchor")

    members = connected_components(edges.toDF("a", "b")).withColumnRenamed(
        "node", "user_id"
    )
    groups = members.groupBy("component").agg(
        F.min("user_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return join_features(
        [
            user_devices.select("user_id").distinct(),
            lookup(members, groups, "component"),
        ],
        how="left",
    ).select(
        "user_id",
        F.coalesce("group_id", "user_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def find_referral_roots(accounts: DataFrame) -> DataFrame:
    """Find the root of each account's referral chain. Chains with a cycle have no root and are flagged by ``loops``."""
    node_roots = find_tree_roots(
        accounts.select(
            F.col("user_id").alias("node"), F.col("referred_by").alias("parent")
        )
    )
    tree_sizes = (
        node_roots.where(all_not_null("root"))
        .groupBy("root")
        .agg(F.count("*").alias("tree_size"))
    )
    return lookup(node_roots, tree_sizes, "root", "left").select(
        F.col("node").alias("user_id"),
        F.col("root").alias("root_id"),
        F.col("depth").cast("int"),
        "tree_size",
        F.col("root").isNull().alias("loops"),
    )
