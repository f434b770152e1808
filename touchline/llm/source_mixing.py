"""Mixing sources to target weights by systematic sampling.

Each source gets a target size.  Its documents stand in one line, each as long as its
expected number of copies; a comb with one tooth per whole number, shifted by one random
offset, is laid over the line, and a document is emitted once per tooth that hits it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.session import scratch_root

STRIPES = 64


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    words = F.split(F.trim(F.translate(text, "\t\n\u000b\f\r", "     ")), " +")
    return F.when(F.coalesce(F.length(F.trim(F.translate(text, "\t\n\u000b\f\r", "     "))), F.lit(0)) == 0, 0).otherwise(
        F.size(words)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total_share: float, most_copies: float) -> DataFrame:
    """Rows (source, source_size, target) from rows (source, source_size).

    Sources in code-point order, null last, take the ``weights`` in turn and share
    ``total_share`` of all sizes by weight.  A target stops at ``most_copies`` times its
    source's size; what it leaves over is shared again until no target is above.
    """
    # A source's place is its number of smaller ones: counted per partition of the sorted names, then added up.
    spark = sizes.sparkSession
    ordered = sizes.repartitionByRange(F.col("source").asc_nulls_last()).sortWithinPartitions(F.col("source").asc_nulls_last())
    ordered = ordered.withColumn("place", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("place", 33)
    counts = ordered.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = counts.withColumn("before", F.coalesce(F.sum("n").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    place = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1)
    turn = F.get(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights)).cast("int"))
    weighed = ordered.join(F.broadcast(before), part == F.col("part")).select(
        "source", "source_size", turn.alias("weight"))
    weighed = weighed.withColumn("most", most_copies * F.col("source_size")).checkpoint()
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    level, at_most = 0.0, -1
    while True:  # each pass fixes the sources that the new level fills up
        full = F.col("most") <= level * F.col("weight")
        row = weighed.agg(F.sum(F.when(full, F.col("most"))).alias("fixed"), F.sum(F.when(~full, F.col("weight"))).alias("rest"),
                          F.count(F.when(full, 1)).alias("n")).first()
        if row.n == at_most or not row.rest:
            break
        at_most = row.n
        level = max(level, (total_share * total - (row.fixed or 0)) / row.rest)
    target = F.least(F.col("most"), F.lit(level) * F.col("weight"))
    return weighed.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = (3, 1, 2), total_share: float = 1.5, most_copies: float = 2.0,
                seed: int = 0) -> DataFrame:
    """Copies of every document in the mix: (id, size, source, source_size, target, copies).

    A document's size is its number of words and its expected number of copies is its
    source's target over its source's size, so it never has more than that number rounded
    up.  Documents stand in order of size, which keeps a source's taken words near its
    target.  The offset is drawn from ``seed`` and the source, so reruns agree.  Empty and
    null texts have size 0; the documents of a source without words get no copy; null is a
    source of its own; repeated rows are sampled one by one.

    Running sums are kept per stripe (size class and a hash of the id) and then over the
    stripes of a source, so that no task holds a whole source.
    """
    scratch_root(docs.sparkSession)
    width = F.floor(8 * F.log2(F.col("size") + 1.0))
    sized = docs.select(F.col(id_col).alias("id"), word_count(F.col(text_col)).alias("size"), F.col(source_col).alias("source"))
    sized = sized.withColumn("stripe", (width * STRIPES + F.pmod(F.xxhash64("id"), F.lit(STRIPES))).cast("int")).checkpoint()
    stripes = sized.groupBy("source", "stripe").agg(F.count("*").alias("n"), F.sum("size").alias("stripe_size"))
    sizes = stripes.groupBy("source").agg(F.sum("stripe_size").alias("source_size"))
    targets = source_targets(sizes, weights, total_share, most_copies)
    along = Window.partitionBy("source").orderBy("stripe").rowsBetween(Window.unboundedPreceding, -1)
    begun = stripes.withColumn("before", F.coalesce(F.sum("n").over(along), F.lit(0))).drop("n", "stripe_size")
    begun = begun.withColumnRenamed("source", "s").join(targets, F.col("s").eqNullSafe(F.col("source"))).select(
        F.col("s"), F.col("stripe").alias("p"), "before", "source_size", "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("expected"))
    place = F.row_number().over(Window.partitionBy("source", "stripe").orderBy("size", "id"))
    lined = sized.withColumn("place", place).join(
        begun, F.col("s").eqNullSafe(F.col("source")) & (F.col("p") == F.col("stripe")))
    offset = F.pmod(F.xxhash64(F.lit(seed), F.coalesce("source", F.lit("")), F.col("source").isNull()), F.lit(1024)) / 1024.0
    end = (F.col("before") + F.col("place")) * F.col("expected")
    start = (F.col("before") + F.col("place") - 1) * F.col("expected")
    copies = F.floor(end + offset) - F.floor(start + offset)
    return lined.select(F.col("id").alias(id_col), "size", "source", "source_size", "target", copies.alias("copies"))


def emit_copies(docs: DataFrame, copies: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with each row repeated by the copies of its id; ids must be unique and not null."""
    taken = copies.filter("copies > 0").select(F.col(id_col).alias("__id"), F.col("copies").cast("int").alias("__copies"))
    mixed = docs.join(taken, F.col(id_col) == F.col("__id")).withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies")))
    return mixed.select(*[docs[c] for c in docs.columns])
