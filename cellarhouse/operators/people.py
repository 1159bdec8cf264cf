"""Finding people who are on record more than once under different numbers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarhouse.functions.text import clean_email
from cellarhouse.session import workspace

# The till's stand-in for an unknown birth date; it says nothing about a person.
UNKNOWN_BIRTH_DATE = dt.date(1900, 1, 1)


def _traits(first: Column, last: Column, email: Column, born: Column) -> Column:
    """What a record can share with another of the same person.

    Each trait is a struct whose fields must all be equal. Names that differ in
    one replaced letter are equal without it (``cut`` is its place); names that
    differ in one added letter share the shorter name (``cut`` 0), which one of
    them has as its ``whole`` name. So no two names are ever compared.
    """
    def trait(cut, whole: bool, born: Column, name: Column, email: Column) -> Column:
        return F.struct(F.lit(cut).alias("cut") if isinstance(cut, int) else cut.alias("cut"), born.alias("born"),
                        name.alias("name"), email.alias("email"), F.lit(whole).alias("whole"))

    name, none = F.concat(first, F.lit(" "), last), F.lit("")
    without = lambda at: F.concat(name.substr(F.lit(1), at - 1), name.substr(at + 1, F.length(name)))
    places = F.sequence(F.lit(1), F.length(name))
    by_name = F.concat(F.array(trait(0, True, born, name, none)),
                       F.transform(places, lambda at: trait(at, True, born, without(at), none)),
                       F.transform(places, lambda at: trait(0, False, born, without(at), none)))
    by_email = F.array(trait(-1, True, F.lit(UNKNOWN_BIRTH_DATE), first, email))
    empty = F.slice(by_email, 1, 0)
    return F.concat(F.when(first.isNotNull() & email.isNotNull(), by_email).otherwise(empty),
                    F.when(name.isNotNull() & (born != F.lit(UNKNOWN_BIRTH_DATE)), by_name).otherwise(empty))


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``least``, the least node reachable from it, for a table of links.

    Each round every node takes the least label among its neighbours and then
    that label's own label, so long chains shorten quickly. A node with very many
    neighbours only meets them in aggregations and in joins that can be split.
    """
    workspace(links.sparkSession)  # checkpoints need the shared folder
    a, b = links.columns
    near = (links.select(F.explode(F.array(*[F.struct(F.col(x).alias("node"), F.col(y).alias("other"))
                                             for x, y in ((a, b), (b, a), (a, a), (b, b))])).alias("link"))
            .select("link.*").distinct().checkpoint())
    labels = near.groupBy("node").agg(F.min("other").alias("least")).checkpoint()
    while True:
        met = (near.join(labels.toDF("other", "label"), "other").groupBy("node")
               .agg(F.min("label").alias("label"), F.min(F.when(F.col("node") == F.col("other"), F.col("label"))).alias("before")))
        moved = met.join(labels.toDF("label", "least"), "label").select("node", "least", "before").checkpoint()
        labels = moved.select("node", "least")
        if moved.where("least < before").isEmpty():
            return labels


def same_people(records: DataFrame, key: str = "cust_num") -> DataFrame:
    """``key``, ``person_id`` (the least key of the person's records) and
    ``person_records`` (their number) for customer records with unique keys.

    Two records match if first name and usable e-mail are equal, or if birth dates
    are equal and full names differ by one letter at most, ignoring case and outer
    spaces. Missing values match nothing. A chain of matches is one person.
    """
    text = lambda c: F.lower(F.trim(c))
    traits = _traits(text(F.col("cust_first_name")), text(F.col("cust_last_name")), text(clean_email("cust_email")), F.col("cust_birth_date"))
    fields = ["cut", "born", "name", "email"]
    has = records.select(F.col(key).alias("_record"), F.explode(traits).alias("_trait")).select("_record", "_trait.*")
    # Everyone who shares a trait is linked to the least of them, not to each other.
    shared = (has.groupBy(*fields).agg(F.min("_record").alias("_least"), F.max("_record").alias("_greatest"), F.max("whole").alias("_whole"))
              .where("_whole and _least < _greatest").drop("_whole", "_greatest"))
    links = has.join(shared, fields).select("_record", "_least").where("_record != _least")
    person = connected(links).toDF(key, "_person")
    found = records.select(key).join(person, key, "left").select(key, F.coalesce("_person", key).alias("person_id"))
    sizes = found.groupBy("person_id").agg(F.count(F.lit(1)).alias("person_records"))
    return found.join(sizes, "person_id").select(key, "person_id", "person_records")
