"""Mixing sources to target weights by entropy balancing.

Every source has a target number of words.  Among all ways to repeat or leave out documents that
meet the targets, entropy balancing takes the one closest to using each document once.  Its rates
are exponential tilts of the document's size, one multiplier per source, bounded by the most copies
a document may have:

    rate = most / (1 + exp(-multiplier * size))

The multipliers solve a convex dual problem by Newton steps.  Each step needs two sums per source,
taken over the counts of documents by source and size, which are far fewer than the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.operators.rows import broadcast_if_small, global_row_number
from courtside.session import ensure_checkpoint_dir

#: Rates are whole numbers of this unit, so that rounding them to copies is exact arithmetic.
UNIT = 1_000_000
WORD = "[^\\x20\\x09-\\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float,
                   most: float) -> DataFrame:
    """Add ``target`` to (source, source_size).

    Sources in code-point order, null last, take the weights in turn and divide ``share`` times all
    words by them.  A target stops at ``most`` times its source; what is left over goes to the
    others by weight, until none is above.
    """
    order = [F.col("source").isNull(), F.col("source")]
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = global_row_number(sizes, order, "place").withColumn(
        "weight", F.element_at(cycle, (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))) \
        .drop("place").checkpoint()
    total = (ranked.agg(F.sum("source_size")).first()[0] or 0) * share
    limit, level, before = F.col("source_size") * float(most), 0.0, -1
    while True:
        full = limit <= F.col("weight") * level
        row = ranked.agg(F.sum(F.when(full, limit)).alias("used"), F.sum(F.when(~full, F.col("weight"))).alias("open"),
                         F.count(F.when(full, 1)).alias("n")).first()
        if row.n == before or not row.open:
            break
        before, level = row.n, (total - (row.used or 0.0)) / row.open
    return ranked.select("source", "source_size",
                         F.least(limit, F.col("weight") * level).alias("target"))


def balance(cells: DataFrame, targets: DataFrame, most: float, tolerance: float = 1e-9,
            rounds: int = 100) -> DataFrame:
    """(source, multiplier, unit): the dual solution for each source of ``targets``.

    ``cells`` counts documents by (source, size).  ``unit`` is the source's mean size, by which
    sizes are measured.  A Newton step that leaves the known bracket is replaced by its middle, so
    every source converges; the loop ends when all have.
    """
    mean = cells.groupBy("source").agg((F.sum(F.col("n") * F.col("size")) / F.sum("n")).alias("unit"))
    state = targets.alias("t").join(mean.alias("m"), F.col("t.source").eqNullSafe(F.col("m.source"))) \
        .where((F.col("target") > 0) & (F.col("target") < most * F.col("source_size"))) \
        .select("t.source", "target", "unit", F.lit(0.0).alias("multiplier"),
                F.lit(-1e4).alias("low"), F.lit(1e4).alias("high")).checkpoint()
    for _ in range(rounds):
        rate = most / (1 + F.exp(-F.col("multiplier") * F.col("size") / F.col("unit")))
        words = F.col("n") * F.col("size")
        sums = cells.alias("c").join(state.alias("s"), F.col("c.source").eqNullSafe(F.col("s.source"))) \
            .groupBy(F.col("s.source").alias("source"), "target", "unit", "multiplier", "low", "high") \
            .agg((F.sum(words * rate) - F.first("target")).alias("excess"),
                 F.sum(words * F.col("size") / F.col("unit") * rate * (1 - rate / most)).alias("slope"))
        low = F.when(F.col("excess") < 0, F.col("multiplier")).otherwise(F.col("low"))
        high = F.when(F.col("excess") < 0, F.col("high")).otherwise(F.col("multiplier"))
        newton = F.col("multiplier") - F.try_divide("excess", "slope")
        inside = (newton > low) & (newton < high)
        done = F.abs("excess") <= tolerance * F.col("target")
        state = sums.select("source", "target", "unit", "multiplier", "excess",
                            F.when(done, F.col("multiplier")).when(inside, newton)
                            .otherwise((low + high) / 2).alias("next"),
                            low.alias("low"), high.alias("high"), done.alias("done")).checkpoint()
        if state.where(~F.col("done")).isEmpty():
            break
        state = state.select("source", "target", "unit", F.col("next").alias("multiplier"), "low", "high")
    return state.select("source", "multiplier", "unit")


def cell_rates(cells: DataFrame, targets: DataFrame, most: int) -> DataFrame:
    """(source, size, base, extra): copies every document of a cell gets, and the share of its
    documents that get one more.

    The fractions of a copy are added up over a source's cells from small to large documents, and a
    document is rounded up whenever the sum passes a whole number, so the rounding error of a
    source is at most about its largest document.
    """
    solved = balance(cells, targets, most)
    joined = cells.alias("c").join(targets.alias("t"), F.col("c.source").eqNullSafe(F.col("t.source"))) \
        .select("c.*", "target", "source_size").alias("c") \
        .join(solved.alias("s"), F.col("c.source").eqNullSafe(F.col("s.source")), "left")
    rate = F.coalesce(most / (1 + F.exp(-F.col("multiplier") * F.col("size") / F.col("unit"))),
                      F.when(F.col("target") > 0, F.lit(float(most))).otherwise(F.lit(0.0)))
    whole = joined.select("c.source", "size", "n", F.round(rate * UNIT).cast("long").alias("rate"))
    part = F.col("n") * (F.col("rate") % UNIT)
    upto = F.sum(part).over(Window.partitionBy("source").orderBy("size"))
    return whole.withColumn("_part", part).withColumn("_upto", upto).select(
        "source", "size", F.floor(F.col("rate") / UNIT).alias("base"),
        ((F.floor((F.col("_upto") + UNIT // 2) / UNIT)
          - F.floor((F.col("_upto") - F.col("_part") + UNIT // 2) / UNIT)) / F.col("n")).alias("extra"))


def mixing_plan(sized: DataFrame, weights: tuple[float, ...], share: float, most: int) -> DataFrame:
    """Copies by (source, size), with each source's size and target, for rows of (source, size)."""
    cells = sized.groupBy("source", "size").agg(F.count("*").alias("n")).checkpoint()
    sources = cells.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"))
    targets = source_targets(sources, weights, share, most).checkpoint()
    return cell_rates(cells, targets, most).alias("p").join(
        targets.alias("t"), F.col("p.source").eqNullSafe(F.col("t.source"))) \
        .select("p.*", "source_size", "target").checkpoint()


def with_copies(sized: DataFrame, plan: DataFrame, broadcast_rows: int = 500_000) -> DataFrame:
    """Columns of ``sized`` (which has doc_id, source and size), source_size, target and copies."""
    small = broadcast_if_small(plan, broadcast_rows)
    chance = F.pmod(F.xxhash64("doc_id", "d.size"), F.lit(1 << 30)) / float(1 << 30)
    return sized.alias("d").join(small.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source"))
                                 & (F.col("d.size") == F.col("p.size"))) \
        .select("d.*", "source_size", "target",
                (F.col("base") + (chance < F.col("extra")).cast("int")).cast("int").alias("copies"))


def mixture(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
            most: int = 2) -> DataFrame:
    """Copies of every document in a mix that meets the sources' target sizes.

    Returns, for every row of ``documents``: doc_id, size (words), source_size, target (both of its
    source), copies (0 to ``most``) and taken (size times copies).  The choice of the documents
    that get the larger of two neighbouring numbers of copies hangs on a hash of id and size only,
    so reruns agree.  A null source is a source of its own; empty texts have size 0.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    sized = documents.select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()
    return with_copies(sized, mixing_plan(sized, weights, share, most)).select(
        "doc_id", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                    most: int = 2) -> DataFrame:
    """The mix itself: each row of ``documents`` as often as ``mixture`` says."""
    ensure_checkpoint_dir(documents.sparkSession)
    sized = documents.select(F.struct("*").alias("row"), "doc_id", "source",
                             word_count(F.col("text")).alias("size"))
    plan = mixing_plan(sized.select("source", "size"), weights, share, most)
    return with_copies(sized, plan).where("copies > 0") \
        .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
