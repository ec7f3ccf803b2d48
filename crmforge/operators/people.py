"""Find people who hold several client ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmforge.operators.quality import email_ok, phone_ok
from crmforge.sinks.writers import keep_table


def client_contacts(clients: DataFrame) -> DataFrame:
    """``client`` and ``contact``: a valid email address or phone together with the first name.

    Case and outer spaces of names and emails don't count.  Clients without a first
    name have no contacts.
    """
    name, email = F.lower(F.trim("first_name")), F.lower(F.trim("email"))
    phones = [F.when(phone_ok(F.col(c)), F.col(c)) for c in ("mobile_phone", "home_phone", "work_phone")]
    one = clients.filter(name != "").select(
        F.col("source_id").alias("client"), name.alias("name"), F.explode(F.array(F.when(email_ok(email), email), *phones)).alias("value"))
    return one.filter(F.col("value").isNotNull()).select("client", F.struct("name", "value").alias("contact")).distinct()


def group_by_shared(members: DataFrame) -> DataFrame:
    """``client`` and ``group``, the lowest client that shared contacts lead to.

    Each pass hands every client, and the client it points to, the lowest one
    found at its contacts, then follows each pointer one step further.  The number of
    passes grows with the logarithm of the longest chain.  A contact's clients are
    only ever aggregated, never listed, so one contact may have any number of them.
    """
    groups = keep_table(members.select("client", F.col("client").alias("group")).distinct(), "groups")
    while True:
        seen = members.join(groups, "client")
        lowest = seen.groupBy("contact").agg(F.min("group").alias("lowest"))
        moved = (seen.join(lowest, "contact").select(F.explode(F.array("client", "group")).alias("client"), "lowest").distinct()
                 .groupBy("client").agg(F.min("lowest").alias("next")))
        moved = keep_table(moved, "moved")
        further = moved.select(F.col("client").alias("next"), F.col("next").alias("after"))
        stepped = keep_table(moved.join(further, "next").join(groups, "client").select("client", F.col("after").alias("group"), F.col("group").alias("was")),
                        "groups")
        groups = stepped.select("client", "group")
        if stepped.filter("group != was").isEmpty():
            return groups


def find_duplicate_clients(clients: DataFrame) -> DataFrame:
    """Clients with the same first name who share an email address or phone, directly or through others.

    ``group_id`` is the lowest client id of the group.  Clients who match nobody aren't listed.
    """
    contacts = client_contacts(clients)
    shared = contacts.groupBy("contact").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("contact")
    groups = group_by_shared(keep_table(contacts.join(shared, "contact"), "contacts"))
    sizes = groups.groupBy("group").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group").select(F.col("client").alias("client_source_id"), F.col("group").alias("group_id"), "group_size")
