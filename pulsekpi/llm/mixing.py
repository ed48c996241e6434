"""Mix sources to target weights by weighted fair queueing, with Spark's own expressions only.

Each source is a queue of shuffled documents. A document's virtual finish time is the number of its source's words up
to and including it, divided by the source's target. The mix takes documents in order of finish time until the total
budget is used up, so every source comes near its target at any cut. A source whose target exceeds its size queues its
documents again, up to ``max_epochs`` times.

Running totals over a hot source are not computed in one task: documents are dealt into buckets by their shuffle hash,
the buckets' sums are totalled in a small table, and only the rows of one bucket are ordered together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsekpi.llm.common import stored

#: Parts of a source's queue, and of one unit of virtual time, that are summed up on their own.
BUCKETS = 4096

WORD = r"[^\x20\x09-\x0D]++"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: int) -> DataFrame:
    """Each source's target in words. ``sizes`` has ``source`` and ``source_size``, one row a source.

    Sources in code point order, null last, get the weights in turn. Together they get ``share`` of all words. A target
    stops at ``max_epochs`` times its source's size, and what is cut off goes to the others by weight.

    With sources ordered by ceiling per weight, the level when the first k are at their ceiling is
    (budget - their ceilings) / (weights of the others). It rises as long as sources are above it, then falls, so the
    level that leaves nobody above the ceiling is the largest of these.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = sizes.withColumn("n", F.row_number().over(in_order) - 1).select(
        "source",
        "source_size",
        F.element_at(cycle, (F.col("n") % len(weights) + 1).cast("int")).alias("weight"),
        (F.col("source_size") * max_epochs).cast("double").alias("ceiling"),
    )
    by_ceiling = Window.orderBy(F.col("ceiling") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_ceiling.rowsBetween(Window.unboundedPreceding, -1)
    after = by_ceiling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    budget = F.least(F.lit(float(share)), F.lit(float(max_epochs))) * F.sum("source_size").over(everything)
    levels = weighted.withColumn("budget", budget).withColumn(
        "level", (F.col("budget") - F.coalesce(F.sum("ceiling").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    )
    level = F.max("level").over(everything)
    return levels.select(
        "source", "source_size", "budget", F.least(F.col("ceiling"), F.col("weight") * level).alias("target")
    )


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_epochs: int = 2,
    seed: int = 17,
) -> DataFrame:
    """Decide how often the mix takes each document.

    Reads ``doc_id``, ``source`` and ``text``; further columns are ignored. Returns one row for each different
    combination of the three: ``doc_id, source, text_hash, copies_in`` (how many equal rows there were)``, size``
    (words of one)``, source_size, target, finish_time`` (of the first epoch)``, copies`` (how often the mix takes each
    row) and ``taken`` (words the mix takes of it, repeats counted).

    Null texts and texts without words have size 0 and cost nothing: they stay once. Null sources form a source of
    their own. Equal rows are scheduled as one. An empty table gives an empty result. Reruns give the same mix.
    """
    sized = docs.select(
        F.col("doc_id"),
        F.col("source").cast("string").alias("source"),
        F.xxhash64(F.coalesce(F.col("text"), F.lit(""))).alias("text_hash"),
        word_count(F.col("text")).alias("size"),
    )
    items = stored(
        sized.groupBy("doc_id", "source", "text_hash", "size")
        .agg(F.count(F.lit(1)).alias("copies_in"))
        .withColumn("shuffled", F.xxhash64(F.lit(seed), "doc_id", "text_hash"))
        .withColumn("bucket", F.pmod("shuffled", F.lit(BUCKETS)).cast("int")),
        "mixing-items",
    )
    words = F.col("size") * F.col("copies_in")
    buckets = items.groupBy("source", "bucket").agg(F.sum(words).alias("bucket_size"))
    sizes = buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size"))
    targets = source_targets(sizes, weights, share, max_epochs)
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        buckets.withColumn("offset", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)))
        .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .select(F.col("source").alias("of"), F.col("bucket").alias("in"), "offset", "source_size", "target", "budget")
    )
    up_to = Window.partitionBy("source", "bucket").orderBy("shuffled", "doc_id", "text_hash")
    up_to = up_to.rowsBetween(Window.unboundedPreceding, 0)
    queued = stored(
        items.withColumn("within", F.sum(words).over(up_to))
        .join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("in")))
        .withColumn("finish_time", F.try_divide(F.col("offset") + F.col("within"), F.col("target")))
        .drop("of", "in", "within", "offset", "bucket", "shuffled"),
        "mixing-queue",
    )
    cut = _last_finish_time(queued, max_epochs)
    taken_copies = sum((_finish_time(F.lit(e)) <= F.lit(cut)).cast("int") for e in range(max_epochs))
    return queued.withColumn("copies", F.when(F.col("size") == 0, 1).otherwise(taken_copies)).select(
        "doc_id", "source", "text_hash", "copies_in", "size", "source_size", "target", "finish_time", "copies",
        (F.col("copies") * words).alias("taken"),
    )


def _finish_time(epoch: Column) -> Column:
    """The virtual finish time of a queued document in its source's ``epoch``, counted from 0."""
    return F.col("finish_time") + F.try_divide(epoch * F.col("source_size"), F.col("target"))


def _last_finish_time(queued: DataFrame, max_epochs: int) -> float:
    """The latest finish time up to which the words of all queued documents stay within the budget.

    Time is cut into slices whose sums are totalled first; then only the slice in which the budget ends is ordered.
    """
    queue = (
        queued.filter("size > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .select(
            _finish_time(F.col("epoch")).alias("at"),
            (F.col("size") * F.col("copies_in")).alias("words"),
            "budget",
        )
        .withColumn("slice", F.floor(F.least(F.col("at"), F.lit(4.0)) * BUCKETS))
    )
    slices = queue.groupBy("slice").agg(F.sum("words").alias("words"), F.max("budget").alias("budget"))
    running = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)
    totals = slices.withColumn("total", F.sum("words").over(running))
    over = totals.filter("total > budget").orderBy("slice").limit(1).collect()
    if not over:
        return float("inf")
    ends_in, before, budget = over[0]["slice"], over[0]["total"] - over[0]["words"], over[0]["budget"]
    by_time = Window.orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last = (
        queue.filter(F.col("slice") == ends_in)
        .withColumn("total", F.sum("words").over(by_time) + before)
        .filter(F.col("total") <= budget)
        .agg(F.max("at"))
        .first()[0]
    )
    # When not even the slice's first document fits, the mix ends just before the slice.
    return last if last is not None else ends_in / BUCKETS - 1e-12


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as :func:`mix` takes it, with the columns of ``docs``."""
    plan = mix(docs, **settings).filter("copies > 0")
    plan = plan.select(
        F.col("doc_id").alias("__id"), F.col("source").alias("__source"), F.col("text_hash").alias("__hash"), "copies"
    ).withColumnRenamed("copies", "__copies")
    same = (
        F.col("doc_id").eqNullSafe(F.col("__id"))
        & F.col("source").cast("string").eqNullSafe(F.col("__source"))
        & (F.xxhash64(F.coalesce(F.col("text"), F.lit(""))) == F.col("__hash"))
    )
    repeated = docs.join(plan, same).withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
    return repeated.select(*[F.col(f"`{c}`") for c in docs.columns])
