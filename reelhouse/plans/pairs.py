"""Films rented by the same customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.relational import scalar, top_k
from reelhouse.plans.sql import CURRENT_RENTALS_CTE
from reelhouse.sources.store import materialize
from reelhouse.sources.tables import Tables

# At most this many of the customers with most films are set apart.
_MOST_APART = 32
# About so many pairs are made or counted in one task.
_PAIRS_PER_TASK = 1_000_000


def shared_owners(held: DataFrame, owner: str, item: str, min_both: int) -> DataFrame:
    """(a, b, both): item pairs, a < b, that at least ``min_both`` owners hold; ``held`` has distinct (owner, item) rows.

    An owner of n items makes n² / 2 pairs, and one that holds nearly
    everything would make most of all pairs.  So the owners with most items are
    set apart, at most half of ``min_both``.  A pair that enough owners hold is
    then held by the other half among the rest, whose pairs are counted; the
    owners set apart are only looked up for pairs that reach this.  The rest
    are dealt to tasks by the number of pairs they make, not by their rows.
    """
    n_apart = min(min_both // 2, _MOST_APART)
    sizes = held.groupBy(owner).agg(F.count(F.lit(1)).alias("items"))
    apart = F.broadcast(materialize(top_k(sizes, n_apart, [F.desc("items"), F.asc(owner)]).select(owner), "large-owners"))
    made = scalar(sizes.join(apart, owner, "left_anti"), F.sum(F.col("items") * (F.col("items") - 1) / 2)) or 0
    tasks = int(made // _PAIRS_PER_TASK) + 1
    others = held.join(apart, owner, "left_anti").repartition(tasks, owner)
    pairs = others.select(owner, F.col(item).alias("a")).join(others.select(owner, F.col(item).alias("b")), owner).where("a < b").select("a", "b")
    items = held.select(item).distinct().count()
    if made < items * items / 2:
        # Most pairs are made once or twice, so counting them before they are dealt out would combine next to nothing.
        pairs = pairs.repartition(tasks, "a", "b")
    pairs = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_both - n_apart)
    large = held.join(apart, owner, "left_semi").groupBy(item).agg(F.collect_set(owner).alias("owners"))
    for side in ("a", "b"):
        pairs = pairs.join(large.select(F.col(item).alias(side), F.col("owners").alias(f"{side}_owners")), side, "left")
    common = F.coalesce(F.size(F.array_intersect("a_owners", "b_owners")), F.lit(0))
    return pairs.select("a", "b", (F.col("n") + F.greatest(common, F.lit(0))).alias("both")).where(F.col("both") >= min_both)


def co_rented_films(spark: SparkSession, source, min_both: int = 5) -> DataFrame:
    """Ordered pairs of films that at least ``min_both`` customers both rented, with confidence and lift."""
    t = Tables.of(spark, source)
    held = materialize(
        t.current("rental").select("customer_id", "inventory_id").join(t["inventory"].select("inventory_id", "film_id"), "inventory_id")
        .select("customer_id", "film_id").distinct(), "rented-films")
    renters = held.groupBy("film_id").agg(F.count(F.lit(1)).alias("renters"))
    customers = held.select("customer_id").distinct().count()
    pairs = shared_owners(held, "customer_id", "film_id", min_both)
    pairs = pairs.join(renters.select(F.col("film_id").alias("a"), F.col("renters").alias("a_renters")), "a").join(
        renters.select(F.col("film_id").alias("b"), F.col("renters").alias("b_renters")), "b")

    def rule(film, other):
        return F.struct(F.col(film).alias("film_id"), F.col(other).alias("other_film_id"),
                        (F.col("both") / F.col(f"{film}_renters")).alias("confidence"))

    rules = pairs.select(
        F.explode(F.array(rule("a", "b"), rule("b", "a"))).alias("rule"), F.col("both").alias("renters_both"),
        (F.col("both") * customers / (F.col("a_renters") * F.col("b_renters"))).alias("lift"))
    return rules.select("rule.film_id", "rule.other_film_id", "renters_both", "rule.confidence", "lift")


CO_RENTED_FILMS_SQL = f"""
WITH {CURRENT_RENTALS_CTE},
held AS (SELECT DISTINCT customer_id, film_id FROM cur JOIN inventory USING (inventory_id)),
renters AS (SELECT film_id, count(*) AS n FROM held GROUP BY film_id),
pairs AS (
  SELECT a.film_id, b.film_id AS other_film_id, count(*) AS renters_both
  FROM held a JOIN held b ON a.customer_id = b.customer_id AND a.film_id <> b.film_id
  GROUP BY ALL HAVING count(*) >= 5
)
SELECT p.film_id, p.other_film_id, p.renters_both, p.renters_both / a.n AS confidence,
       p.renters_both * (SELECT count(DISTINCT customer_id) FROM held) / (a.n * b.n) AS lift
FROM pairs p JOIN renters a ON a.film_id = p.film_id JOIN renters b ON b.film_id = p.other_film_id
"""
