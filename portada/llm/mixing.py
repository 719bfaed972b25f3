"""Mixing sources to target weights by Poisson replication.

Each source gets a mean repetition rate that brings its share of all characters to its target.  A
document's number of copies is the Poisson count with that mean at a point drawn by hashing the
document, so runs agree and no counter is shared between tasks.  The copies are then shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portada.session import fresh_work_dir

FLATTEN = 0.7
SEED = 20_250_101


def poisson_steps(mean: Column) -> Column:
    """The cumulative Poisson probabilities of 0, 1, 2, ..., until what is left cannot be drawn."""
    most = F.ceil(mean + 12 * F.sqrt(mean) + 30).cast("int")
    start = F.struct((-mean).alias("log"), F.exp(-mean).alias("sum"),
                     F.array(F.exp(-mean)).alias("steps"))

    def step(done: Column, k: Column) -> Column:
        log = done["log"] + F.ln(mean) - F.ln(k)
        total = done["sum"] + F.exp(log)
        return F.struct(log.alias("log"), total.alias("sum"),
                        F.concat(done["steps"], F.array(total)).alias("steps"))

    return F.aggregate(F.sequence(F.lit(1), most), start, step, lambda done: done["steps"])


def _uniform(*values: Column) -> Column:
    """A number in [0, 1) from a hash of the values."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / F.lit(float(2**53))


def repetition_rates(docs: DataFrame, targets: dict[str, float] | None = None,
                     source_col: str = "source", text_col: str = "text") -> DataFrame:
    """One row per source: ``_source``, its characters, and its mean number of copies ``rate``.

    ``targets`` gives the sources' weights; sources it leaves out get none.  Without it, weights
    are the sources' characters to the power 0.7, which lifts small sources.  The total number of
    characters stays the same in the mean.  Documents without a source form a source of their own.
    """
    sizes = docs.groupBy(F.col(source_col).alias("_source")).agg(
        F.sum(F.coalesce(F.length(text_col), F.lit(0)) + F.lit(1.0)).alias("chars"))
    weight = F.pow("chars", F.lit(FLATTEN))
    if targets is not None:
        weight = F.lit(0.0)
        for name, value in targets.items():
            weight = F.when(F.col("_source").eqNullSafe(name), float(value)).otherwise(weight)
    sizes = sizes.withColumn("weight", weight)
    total = sizes.agg(F.sum("chars").alias("chars"), F.sum("weight").alias("weight")).first()
    scale = (total["chars"] or 0.0) / (total["weight"] or 1.0)
    return sizes.select("_source", "chars",
                        (F.col("weight") * scale / F.col("chars")).alias("rate"))


def mix_sources(docs: DataFrame, targets: dict[str, float] | None = None, seed: int = SEED,
                id_col: str = "doc_id", source_col: str = "source", text_col: str = "text"
                ) -> DataFrame:
    """Repeat or drop documents so that sources meet their weights, in a random order.

    Keeps all columns and adds ``copy``, counted from 1 (a column of that name is replaced).
    Equal ids and texts get equal numbers of copies.
    """
    # Read back from a table, the rates have a known size, by which Spark chooses the join.
    path = fresh_work_dir(docs.sparkSession, "rates")
    (repetition_rates(docs, targets, source_col, text_col).where("rate > 0")
     .select("_source", poisson_steps(F.col("rate")).alias("_steps")).write.parquet(path))
    rates = docs.sparkSession.read.parquet(path)
    point = _uniform(F.col(id_col), F.octet_length(text_col), F.lit(seed))
    copies = F.size(F.filter("_steps", lambda p: p <= F.col("_point")))
    drawn = (docs.join(rates, docs[source_col].eqNullSafe(rates["_source"]))
             .withColumn("_point", point).withColumn("_copies", copies).where("_copies > 0")
             .drop("_point", "_steps", "_source")
             .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))))
    order = F.xxhash64(F.col(id_col), F.col("copy"), F.octet_length(text_col), F.lit(seed + 1))
    return (drawn.withColumn("_copies", order).repartition("_copies")
            .sortWithinPartitions("_copies").drop("_copies"))
