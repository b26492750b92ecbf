"""Mixing sources to target weights by pivotal dependent rounding.

Every document of a source should be taken target / size times, a fraction in general.
Rounding each on its own would miss the target; here fractions are settled in pairs.
Of two documents, one gives some of its words' worth of probability to the other until
one of them is certain to be left out or taken.  Which one gives is drawn so that no
expected count changes, and the pair's expected words stay exactly the same.  The one
document left at the end is rounded.  What that misses is evened out with single documents, from
large to small.

Pairs are settled in a reduction tree: blocks of about ``FAN_IN`` documents each leave at
most one open document, and those are settled in blocks again.  A source of any size is
spread over many blocks.  Draws are hashes of the documents' ids, so reruns agree.

Defined cases: null texts have no words and take none; documents equal in source, id and
size are settled as one and their copies dealt out evenly; a null source comes last; an
empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from traffic_analytics.llm.tables import bring_back, saved, set_aside
from traffic_analytics.llm.words import split_words

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
FAN_IN = 64
#: Documents of each order of magnitude that can even a source out.
SPARE = 4


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Targets in words from (``source``, ``source_size``).

    Sources in code point order, null last, get the weights in turn and share all words.
    No source gets more than ``max_repeats`` times its size; what that leaves over is
    shared again by weight.  Sorted by limit per weight, the limited sources come first,
    so one running sum finds the level at which the others share the rest.  There is one
    row per source, so these windows stay small.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    out = sizes.withColumn("_weight", F.get(cycle, (number % len(weights)).cast("int")))
    out = out.withColumn("_limit", max_repeats * F.col("source_size"))
    out = out.withColumn("_ratio", F.col("_limit") / F.col("_weight"))
    everything = Window.partitionBy()
    before = Window.orderBy("_ratio", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = lambda c, total: F.sum(total).over(everything) - F.coalesce(F.sum(c).over(before), F.lit(0))
    out = out.withColumn("_level", left("_limit", "source_size") / left("_weight", "_weight"))
    level = F.max(F.when(F.col("_level") <= F.col("_ratio"), F.col("_level"))).over(everything)
    target = F.least(F.col("_limit").cast("double"), F.coalesce(level, F.lit(0.0)) * F.col("_weight"))
    return out.select("source", "source_size", target.alias("target"))


def _draw(*keys: Column) -> Column:
    """A number from 0 to 1 that depends on the keys alone."""
    return F.pmod(F.xxhash64(*keys), F.lit(1 << 30)) / (1 << 30)


def _let(value: Column, use) -> Column:
    """``use(value)``, with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _settle_pair(a: Column, b: Column) -> Column:
    """``done`` and ``open`` after moving probability between two open documents.

    ``a`` and ``b`` have ``unit``, ``size`` (words) and ``p`` (probability of being taken).
    """
    unit = lambda x, p: F.struct(x["unit"].alias("unit"), x["size"].alias("size"), p.cast("double").alias("p"))
    pair = lambda done, still: F.struct(done.alias("done"), still.alias("open"))
    room = F.struct(
        ((1 - a["p"]) * a["size"]).alias("a_up"), (a["p"] * a["size"]).alias("a_down"),
        ((1 - b["p"]) * b["size"]).alias("b_up"), (b["p"] * b["size"]).alias("b_down"),
    )

    def settle(r: Column) -> Column:
        to_a, to_b = F.least(r["a_up"], r["b_down"]), F.least(r["a_down"], r["b_up"])
        a_gains = _draw(a["unit"], b["unit"]) * (to_a + to_b) < to_b
        return (
            F.when(a_gains & (r["a_up"] <= r["b_down"]), pair(unit(a, F.lit(1)), unit(b, b["p"] - r["a_up"] / b["size"])))
            .when(a_gains, pair(unit(b, F.lit(0)), unit(a, a["p"] + r["b_down"] / a["size"])))
            .when(r["a_down"] <= r["b_up"], pair(unit(a, F.lit(0)), unit(b, b["p"] + r["a_down"] / b["size"])))
            .otherwise(pair(unit(b, F.lit(1)), unit(a, a["p"] - r["b_up"] / a["size"])))
        )

    return _let(room, settle)


def _settle_blocks(nodes: DataFrame) -> DataFrame:
    """Settle each block's documents from the largest down; one row per block."""
    node = F.struct("unit", F.col("size").cast("double").alias("size"), "p")
    blocks = nodes.groupBy("source", "block").agg(F.sort_array(F.collect_list(F.struct("size", node.alias("node"))), asc=False).alias("_sorted"))
    blocks = blocks.select("source", "block", F.transform("_sorted", lambda x: x["node"]).alias("_nodes"))
    start = F.struct(F.slice("_nodes", 1, 0).alias("done"), F.get("_nodes", F.lit(0)).alias("open"))
    step = lambda acc, x: _let(_settle_pair(acc["open"], x), lambda s: F.struct(F.array_append(acc["done"], s["done"]).alias("done"), s["open"].alias("open")))
    rest = F.slice("_nodes", F.lit(2), F.size("_nodes"))
    return blocks.select("source", F.aggregate(rest, start, step).alias("_out")).select("source", "_out.done", "_out.open")


def taken_units(nodes: DataFrame) -> DataFrame:
    """The units that are taken, of nodes (``source``, ``unit``, ``size``, ``p``)."""
    taken = []
    while True:
        counts = nodes.groupBy("source").agg(F.ceil(F.count(F.lit(1)) / FAN_IN).alias("blocks"))
        most = counts.agg(F.max("blocks")).first()[0] or 0
        blocks = nodes.join(F.broadcast(counts), nodes["source"].eqNullSafe(counts["source"])).drop(counts["source"])
        blocks = blocks.withColumn("block", F.pmod(F.xxhash64("unit", F.lit(len(taken))), F.col("blocks")))
        level = saved(_settle_blocks(blocks), "mix-level")
        taken.append(level.select(F.explode("done").alias("n")).filter("n.p = 1").select("n.unit"))
        if most <= 1:
            last = level.select("open.*").filter("p >= 0.5")
            return reduce(DataFrame.unionAll, taken).unionAll(last.select("unit"))
        nodes = level.select("source", "open.*")


def even_out(units: DataFrame, max_repeats: int) -> DataFrame:
    """Changes (``unit``, ``more``: 1 or -1) that bring each source's words nearer to its target.

    A few documents of each order of magnitude stand ready.  From the largest down, each is taken
    once more or once less where that at least doesn't widen the gap, so that what is left is
    about half a small document.
    """
    spare = Window.partitionBy("source", "_magnitude").orderBy(F.xxhash64("unit"))
    ready = units.filter("size > 0").withColumn("_magnitude", F.floor(F.log2("size"))).withColumn("_place", F.row_number().over(spare)).filter(F.col("_place") <= SPARE)
    node = F.struct(F.col("size").cast("double").alias("size"), "unit", "_copies", (F.col("rows") * max_repeats).alias("most"))
    nodes = ready.groupBy("source").agg(F.sort_array(F.collect_list(node), asc=False).alias("_nodes")).withColumnRenamed("source", "_source")
    gaps = units.groupBy("source").agg((F.first("target") - F.sum(F.col("_copies") * F.col("size"))).alias("_gap"))
    change = lambda x, more: F.struct(x["unit"].alias("unit"), F.lit(more).alias("more"))
    state = lambda gap, changes: F.struct(gap.alias("gap"), changes.alias("changes"))

    def step(now: Column, x: Column) -> Column:
        more = (now["gap"] >= x["size"] / 2) & (x["_copies"] < x["most"])
        less = (now["gap"] <= -x["size"] / 2) & (x["_copies"] > 0)
        changed = lambda sign: state(now["gap"] - sign * x["size"], F.array_append(now["changes"], change(x, sign)))
        return F.when(more, changed(1)).when(less, changed(-1)).otherwise(now)

    start = state(F.col("_gap"), F.slice(F.transform("_nodes", lambda x: change(x, 0)), 1, 0))
    both = gaps.join(nodes, F.col("source").eqNullSafe(F.col("_source")))
    return both.select(F.explode(F.aggregate("_nodes", start, step)["changes"]).alias("_c")).select("_c.*")


def with_copies(docs: DataFrame, size: str = "size", weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Documents with ``source_size``, ``target`` and ``copies``, how often the mix takes each."""
    unit = F.struct("source", "doc_id", F.col(size).alias("size"))
    units = saved(docs.groupBy(unit.alias("unit")).agg(F.count(F.lit(1)).alias("rows")), "mix-units").withColumns({"source": F.col("unit.source"), "size": F.col("unit.size")})
    sizes = units.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"))
    targets = saved(source_targets(sizes, weights, max_repeats), "mix-targets")
    expected = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0) * F.col("rows")
    units = units.join(F.broadcast(targets.withColumnRenamed("source", "_source")), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    units = units.withColumn("_expected", F.round(expected, 9)).withColumn("_sure", F.floor("_expected"))
    nodes = units.filter(F.col("_expected") > F.col("_sure")).select("source", "unit", "size", (F.col("_expected") - F.col("_sure")).alias("p"))
    taken = taken_units(nodes).withColumn("_more", F.lit(1))
    units = saved(units.join(taken, "unit", "left").withColumn("_copies", F.col("_sure") + F.coalesce("_more", F.lit(0))), "mix-copies")
    units = units.join(even_out(units, max_repeats), "unit", "left").withColumn("_copies", F.col("_copies") + F.coalesce("more", F.lit(0)))
    keyed = docs.withColumn("unit", unit).join(units.select("unit", "rows", "source_size", "target", "_copies"), "unit")
    place = F.row_number().over(Window.partitionBy("unit").orderBy("unit")) - 1
    even = F.floor(F.col("_copies") / F.col("rows")) + (place < F.col("_copies") % F.col("rows")).cast("long")
    return keyed.withColumn("copies", even.cast("long")).drop("unit", "rows", "_copies")


def mix_sources(docs: DataFrame) -> DataFrame:
    """The mix itself: every document as many times as it is taken, numbered by ``copy`` (or
    ``_copy`` and so on, if documents have a column of that name)."""
    used = ("doc_id", "source")
    size = F.size(split_words(F.col("_own.text"))).cast("long")
    mixed = with_copies(set_aside(docs, *used).withColumn("_size", size), "_size").filter("copies > 0")
    number = "copy"
    while number in docs.columns:
        number = f"_{number}"
    return mixed.select(*bring_back(docs.columns, *used), F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias(number))
