"""Each person behind the names and emails of all commit logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ragspark.functions.text import WHITE_SPACE_JAVA
from ragspark.operators.storage import materialize
from ragspark.session import run_dir
from ragspark.sources.tables import read_table

SIGNED = r"(?s)^(.*)<([^<]*)>\z"  # name <email>
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _trimmed(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), rf"^[{WHITE_SPACE_JAVA}]+|[{WHITE_SPACE_JAVA}]+\z", "")


def signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (name, email, commit) of all commit logs; a missing part is ''."""
    fields = read_table(spark, data_dir, "commit_log_a").select(F.col("author_name").alias("name"), F.col("author_email").alias("email"), F.col("commit_hash").alias("commit"))
    joined = read_table(spark, data_dir, "commit_log_b").select("author", "commit").unionAll(
        read_table(spark, data_dir, "commit_log_c").select("author", "commit_hash")).withColumn("author", _trimmed(F.col("author")))
    signed = F.col("author").rlike(SIGNED)
    joined = joined.select(F.when(signed, F.regexp_extract("author", SIGNED, 1)).otherwise(F.col("author")).alias("name"),
                           F.when(signed, F.regexp_extract("author", SIGNED, 2)).alias("email"), "commit")
    both = fields.unionByName(joined).select(_trimmed(F.col("name")).alias("name"), F.translate(_trimmed(F.col("email")), UPPER, LOWER).alias("email"), "commit")
    return both.filter("name <> '' or email <> ''").distinct()


def same_people(found: DataFrame, work: str) -> DataFrame:
    """``found`` (name, email) with the person: the smallest email, or else name, linked to it by shared names and emails.

    Each round a signature takes the smallest person known under its name, its email
    and its present person, until none changes; the last of the three makes long
    chains short. Groups are only ever reduced to their minimum, whatever their size.
    """
    person = F.struct((F.col("email") == "").alias("by_name"), F.when(F.col("email") == "", F.col("name")).otherwise(F.col("email")).alias("id"))
    people, step = materialize(found.withColumn("person", person), f"{work}/round=0"), 0
    while True:
        step += 1
        least = {c: people.filter(F.col(c) != "").groupBy(c).agg(F.min("person").alias(f"of_{c}")) for c in ("name", "email")}
        lead = least["email"].select(F.struct(F.lit(False).alias("by_name"), F.col("email").alias("id")).alias("person"), F.col("of_email").alias("lead"))
        joined = people.join(least["name"], "name", "left").join(least["email"], "email", "left").join(lead, "person", "left")
        after = joined.select("name", "email", F.least("person", "of_name", "of_email", "lead").alias("person"), F.col("person").alias("before"))
        after = materialize(after, f"{work}/round={step}")
        people = after.drop("before")
        if after.filter("person <> before").isEmpty():
            return people.select("name", "email", F.col("person.id").alias("person"))


def unify_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct name and email: the person, and the number of commits signed so."""
    work = run_dir(spark, "unify_authors")
    signed = materialize(signatures(spark, data_dir), f"{work}/signatures")
    counts = signed.groupBy("name", "email").agg(F.count_distinct(F.when(F.col("commit") != "", F.col("commit"))).alias("commits"))
    return same_people(signed.select("name", "email").distinct(), work).join(counts, ["name", "email"])
