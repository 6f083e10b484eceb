"""Mix the sources of a corpus to target weights by repeating or leaving out documents at random.

How often a document stands in the mixture follows a Poisson distribution
whose mean is its source's repetition rate, so the expected mixture has the
target weights exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from spokeline.sources.outputs import stored

# Largest mean of one draw; a higher rate is the sum of several draws.
DRAW_MEAN = 8.0
# A Poisson variable with mean 8 exceeds this once in 10 ** 27 draws.
DRAW_MOST = 60


def source_rates(docs: DataFrame, weights: dict[str, float] | None, epochs: float, source: str, text: str) -> DataFrame:
    """``(source, rate)``: how often each source's documents are repeated on average."""
    sizes = docs.groupBy(F.col(source).alias("_source")).agg(
        F.sum(F.octet_length(F.coalesce(F.col(text).cast("string"), F.lit("")))).alias("size"))
    if weights is None:
        named = sizes.withColumn("weight", F.lit(1.0))
    else:
        given = docs.sparkSession.createDataFrame([(k, float(w)) for k, w in weights.items()], "_name string, weight double")
        named = sizes.join(given, F.col("_source").cast("string") == F.col("_name"), "left").drop("_name")
    totals = named.agg(F.sum("size").alias("size"), F.sum(F.when(F.col("size") > 0, F.col("weight"))).alias("w")).first()
    share = F.col("weight") / F.lit(totals.w or 1.0)
    rate = F.when(F.col("size") > 0, F.coalesce(share * (totals["size"] or 0) / F.col("size"), F.lit(0.0)))
    return named.select("_source", (F.coalesce(rate, F.lit(1.0)) * epochs).alias("rate"))


def poisson(mean: Column, uniform: Column) -> Column:
    """The Poisson variable with ``mean``, up to ``DRAW_MEAN``, at the quantile ``uniform``."""
    first = F.struct(F.exp(-mean).alias("p"), F.exp(-mean).alias("below"), F.lit(0).alias("n"))

    def step(s: Column, k: Column) -> Column:
        p = s.p * mean / k
        return F.struct(p.alias("p"), (s.below + p).alias("below"),
                        (s.n + F.when(uniform >= s.below, 1).otherwise(0)).alias("n"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(DRAW_MOST)), first, step, lambda s: s.n)


def mix(docs: DataFrame, weights: dict[str, float] | None = None, epochs: float = 1.0, seed: int = 0,
        doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """A random mixture of ``docs`` in random order, with ``copy`` numbering a document's copies from 1.

    ``weights`` give each source's share of the text, in proportion (default:
    equal shares); sources that they don't name get none.  The mixture has
    about ``epochs`` times the text of ``docs``.  Draws depend on ``seed``, id
    and text alone, so a rerun gives the same mixture, and repeated rows are
    drawn alike.  Null is a source of its own, named by no weight.  A source
    without any text keeps its documents ``epochs`` times on average.
    """
    # A small table of its own, so that Spark knows its size when it plans the join.
    rates = stored(source_rates(docs, weights, epochs, source, text), "source_rates")
    columns = [F.col(f"`{c}`") for c in docs.columns if c.lower() != "copy"]
    rows = docs.select(F.struct(*columns).alias("row"), F.col(source).alias("source"),
                       F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)).alias("key"))
    drawn = (rows.join(rates, F.col("source").eqNullSafe(F.col("_source")))
             .withColumn("draws", F.greatest(F.ceil(F.col("rate") / DRAW_MEAN), F.lit(1)))
             .withColumn("draw", F.explode(F.sequence(F.lit(1).cast("long"), "draws")))
             # 53 random bits
             .withColumn("uniform", F.shiftrightunsigned(F.xxhash64("key", "draw"), 11) * F.lit(2.0 ** -53))
             .withColumn("count", poisson(F.col("rate") / F.col("draws"), F.col("uniform")))
             .where("count > 0")
             .withColumn("copy", F.explode(F.sequence(F.lit(1), "count"))))
    order = F.xxhash64("key", "draw", "copy", F.lit(seed))
    # Copies of a draw are numbered within it; draws follow each other in steps of the most a draw can give.
    number = (F.col("draw") - 1) * DRAW_MOST + F.col("copy")
    return (drawn.select("row", number.alias("copy"), order.alias("order"))
            .repartition("order").sortWithinPartitions("order").select("row.*", "copy"))
