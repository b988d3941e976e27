"""Every version of each customer record, from the changes made to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.operators.changes import number_rows

FIELDS = ("contact_first_name", "contact_last_name", "contact_phone_number", "address", "active_flag")


def customer_versions(customers: DataFrame, updates: DataFrame, requests: DataFrame) -> DataFrame:
    """Customers with the time from which and up to which each version held.

    An update sets all of ``FIELDS`` for every customer of its name, and a new
    name founds a customer, numbered after the highest stored id by its first
    ``change_id``.  A soft delete request turns an active flag of 1 into 0 if
    the customer exists by then.  At one moment updates come first.  A version
    is the state after all changes of a moment that changed anything; a stored
    customer's first has no ``valid_from``, and its last no ``valid_to``.

    Each update sets every field, so the state at any moment follows from the
    last update and the last request until then; nothing is replayed.
    """
    updates = updates.where("name IS NOT NULL")
    top = customers.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    new = updates.groupBy("name").agg(F.min("change_id").alias("_first")).join(customers, "name", "left_anti")
    founded = number_rows(new, ["_first"], top).select("id", "name")
    names = customers.select("id", "name").unionByName(founded)

    state, none = F.struct(*FIELDS), F.lit(None).cast("timestamp_ntz")
    stored = customers.select("id", none.alias("at"), F.lit(None).cast("long").alias("change_id"), state.alias("state"), F.lit(False).alias("deleted"))
    changed = updates.join(names, "name").select("id", F.col("changed_at").alias("at"), "change_id", state.alias("state"), F.lit(False).alias("deleted"))
    deleted = requests.where("table_name = 'customers' AND mode = 'soft'").select(
        F.col("row_id").alias("id"), F.col("requested_at").alias("at"), F.lit(None).cast("long").alias("change_id"), F.lit(None).alias("state"), F.lit(True).alias("deleted")
    )
    moments = stored.unionByName(changed).unionByName(deleted).groupBy("id", "at").agg(
        F.max(F.when(F.col("state").isNotNull(), F.struct(F.coalesce("change_id", F.lit(-(2**63))).alias("change_id"), "state"))).alias("set"),
        F.max("deleted").alias("deleted"),
    )

    upwards = Window.partitionBy("id").orderBy("at")
    so_far = upwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The moment of the last update; stored rows have none, so they count as before all times.
    moments = moments.select(
        "id",
        "at",
        F.last(F.when(F.col("set").isNotNull(), F.struct("at", "set.state")), ignorenulls=True).over(so_far).alias("last"),
        F.max(F.when(F.col("deleted"), F.col("at"))).over(so_far).alias("deleted_at"),
    ).where("last IS NOT NULL")
    off = (F.col("last.state.active_flag") == 1) & F.coalesce(F.col("deleted_at") >= F.col("last.at"), F.col("deleted_at").isNotNull())
    flag = F.when(off, F.lit(0)).otherwise(F.col("last.state.active_flag")).alias("active_flag")
    now = F.struct(*(F.col(f"last.state.{c}").alias(c) for c in FIELDS[:-1]), flag)
    states = moments.select("id", "at", now.alias("now"))
    first, before = F.row_number().over(upwards) == 1, F.lag("now").over(upwards)
    versions = states.withColumn("_new", first | ~F.col("now").eqNullSafe(before)).where("_new")
    return versions.select(
        "id", F.row_number().over(upwards).alias("version"), "now.*", F.col("at").alias("valid_from"), F.lead("at").over(upwards).alias("valid_to")
    ).join(names, "id").select("id", "version", "name", *FIELDS, "valid_from", "valid_to")
