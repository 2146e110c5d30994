"""Connected groups over links of any length, and the customers that are one person."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.sources.store import materialized

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def connected_groups(links: DataFrame) -> DataFrame:
    """(node, root) for each node of the links (a, b); root is the smallest node it is connected to.

    In each pass every node hands the smallest node it knows to all others it knows, which
    at least halves long chains. A pass is an aggregation and a join, so no group has to fit
    into a task. It ends when every node points to its root.
    """
    links = materialized(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        # To the smallest neighbour: first all larger neighbours, then all smaller ones.
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        known = larger.union(least.where("m < a")).distinct()
        roots = known.groupBy("a").agg(F.min("b").alias("m"))
        smaller = known.join(roots, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        links = materialized(smaller.where("a <> b").distinct(), "links")
        # Done when no node has two targets and no target points further.
        open_ends = links.groupBy("a").count().where("count > 1").select("a").union(links.join(links.select(F.col("b").alias("a")), "a", "left_semi").select("a"))
        if not open_ends.limit(1).count():
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())


def comparable(text: Column) -> Column:
    """Text without white space at its ends and without the case of A to Z; NULL if nothing is left."""
    bare = F.translate(F.btrim(text, F.lit(" \t\u00a0")), UPPER, UPPER.lower())
    return F.when(bare != "", bare)


def same_person(customers: DataFrame) -> DataFrame:
    """(id, person_id, person_keys): customers that agree in two of name, email and phone, directly or through others.

    All customers with the same two values are linked to the smallest of them, so a value
    shared by many adds one link for each.
    """
    first, last, email, phone = (comparable(F.col(c)) for c in ("first_name", "last_name", "email", "phone"))
    name = F.when(first.isNotNull() & last.isNotNull(), F.to_json(F.struct(first, last)))
    known = customers.select("id", name.alias("name"), email.alias("email"), phone.alias("phone"))
    pairs = [("name", "email"), ("name", "phone"), ("email", "phone")]
    shared = known.select("id", F.explode(F.array(*[F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), F.struct(F.lit(a + b).alias("kind"), F.col(a).alias("x"), F.col(b).alias("y"))) for a, b in pairs])).alias("k"))
    shared = materialized(shared.where(F.col("k").isNotNull()).select("id", "k.*"), "agreements")
    least = shared.groupBy("kind", "x", "y").agg(F.min("id").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    groups = connected_groups(shared.join(least, ["kind", "x", "y"]).select(F.col("id").alias("a"), "b"))
    persons = customers.select("id").join(groups.withColumnRenamed("node", "id"), "id", "left").select("id", F.coalesce("root", "id").alias("person_id"))
    sizes = persons.groupBy("person_id").agg(F.count(F.lit(1)).alias("person_keys"))
    return persons.join(sizes, "person_id").select("id", "person_id", "person_keys")
