"""Customer records that belong to one person.

Two records match by email, or by birth date and name. Every record is linked
with the first record that shares its key, so a key that very many records hold
gives one link each and no pairs; connected groups of links are persons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.components import connected_components


def _plain(text: str) -> Column:
    """Text in lower case without spaces at either end, and with single spaces within; NULL if blank."""
    return F.nullif(F.lower(F.regexp_replace(F.trim(text), " +", " ")), F.lit(""))


def match_keys(customers: DataFrame) -> DataFrame:
    """(customer_id, key): the keys by which a record matches others, at most two."""
    email = F.nullif(F.lower(F.trim("email")), F.lit(""))
    person = F.concat(F.col("date_of_birth").cast("string"), F.lit(" "), _plain("full_name"))
    keys = F.array(F.concat(F.lit("email "), email), F.concat(F.lit("person "), person))
    return customers.select("customer_id", F.explode(F.array_compact(keys)).alias("key"))


def persons(customers: DataFrame) -> DataFrame:
    """One row per record: the lowest customer_id of its person, and how many records that person has."""
    keyed = match_keys(customers)
    first = keyed.groupBy("key").agg(F.min("customer_id").alias("b"))
    # Keyed by bytes, the first records get a shuffle of their own; only then can adaptive execution
    # split the records of a key that very many share.
    first = first.select(F.col("key").cast("binary").alias("_key"), "b")
    links = keyed.join(first, F.col("key").cast("binary") == F.col("_key")).select(F.col("customer_id").alias("a"), "b")
    found = connected_components(links)
    kept = customers.select("customer_id").join(found, F.col("customer_id") == F.col("node"), "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("kept_customer_id"))
    sizes = kept.groupBy(F.col("kept_customer_id").alias("_kept")).agg(F.count(F.lit(1)).alias("person_records"))
    return kept.join(sizes, F.col("kept_customer_id") == F.col("_kept")).drop("_kept")
