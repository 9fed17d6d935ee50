"""The people behind customer records, so that somebody registered twice counts once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.operators.components import linked_groups
from storeflow.plans import readers
from storeflow.sources.collections import read_table
from storeflow.sources.exports import parse_documents
from storeflow.sources.schemas import CUSTOMER_DOC
from storeflow.workspace import cut_lineage


def find_people(records: DataFrame) -> DataFrame:
    """``person_id`` and ``person_records`` for each record (``record_id``, ``customer_id``, ``name``, ``email``).

    Two records belong to one person if they share the e-mail, or both customer id and
    name, directly or through other records. E-mails and names are compared in lower
    case without outer spaces. Missing and blank values link nothing. A person is named
    after their smallest record id.
    """
    def plain(column: str):
        text = F.lower(F.trim(column))
        return F.when(text != "", text)

    known_id = F.when(F.trim("customer_id") != "", F.col("customer_id"))
    nothing = F.lit(None).cast("string")
    person = F.when(plain("name").isNotNull() & known_id.isNotNull(), F.struct(known_id.alias("x"), plain("name").alias("y")))
    email = F.when(plain("email").isNotNull(), F.struct(plain("email").alias("x"), nothing.alias("y")))
    shared = cut_lineage(records.select("record_id", F.explode(F.array_compact(F.array(email, person))).alias("key")))
    # Everybody who shares a value is linked to the first of them, not to each other.
    first = shared.groupBy("key").agg(F.min("record_id").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    groups = linked_groups(shared.join(first, "key").select(F.col("record_id").alias("a"), "b"))
    named = records.join(groups.withColumnRenamed("node", "record_id"), "record_id", "left").select(
        "record_id", "customer_id", F.coalesce("group", "record_id").alias("person_id"))
    sizes = named.groupBy("person_id").agg(F.count("*").alias("person_records"))
    return named.join(sizes, "person_id").select("record_id", "customer_id", "person_id", "person_records")


def customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The people behind the shop's own customer documents and those of its partner's dump."""
    own = readers.customer_docs(spark, data_dir).dropDuplicates(["_id"]).withColumn("record_id", F.concat(F.lit("shop:"), "_id"))
    lines = read_table(spark, data_dir, "document_dump").where("collection = 'customers'")
    partner = parse_documents(lines, CUSTOMER_DOC, keep=["line_id"])[0].withColumn(
        "record_id", F.concat(F.lit("partner:"), "line_id"))
    columns = ["record_id", "customer_id", "name", "email"]
    return find_people(cut_lineage(own.select(columns).union(partner.select(columns))))
