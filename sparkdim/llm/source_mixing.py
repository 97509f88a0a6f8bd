"""Mix sources to target weights by hierarchical budgeting.

Documents form a tree: domains hold languages, languages hold sources.  A token
budget is shared from the top down by weight.  No node gets more than its
documents can give in the allowed number of epochs; what one lacks goes to its
siblings, and only what they can't take either goes to the siblings of their
parent.  Each source then gives whole epochs and the start of one more, in an
order drawn by a seed.

Shares are worked out on one row per source with Spark's own functions.  The
last document of a source's partial epoch is found in two steps, over sums by
leading bits of its order and then within one of 65,536 parts, so no task ever
holds a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkdim.session import stored

LEVELS = ("domain", "lang", "source")
MAX_EPOCHS = 2
SEED = 17
PART_BITS = 16


def share_budget(nodes: DataFrame, parent: list[str], budget: str = "budget") -> DataFrame:
    """Add ``share``: each node's part of its parent's ``budget`` by ``weight``, at most its ``capacity``.

    What a node can't take goes to the others by their weights.  Nodes whose
    capacity is small for their weight fill up first; from the first that does
    not, the rest of the budget is shared by weight.
    """
    order = Window.partitionBy(*parent).orderBy(F.col("capacity") / F.col("weight"), "node")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    rate = (F.col(budget) - F.coalesce(F.sum("capacity").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    # A node that is not full takes weight * rate, and the rate is then the same for all after it.
    return (nodes.withColumn("rate", rate)
            .withColumn("full", F.col("capacity") <= F.col("weight") * F.col("rate"))
            .withColumn("rate", F.min(F.when(~F.col("full"), F.struct(F.col("capacity") / F.col("weight"), "rate")))
                        .over(Window.partitionBy(*parent))["rate"])
            .withColumn("share", F.when(F.col("full"), F.col("capacity")).otherwise(F.col("weight") * F.col("rate")))
            .drop("rate", "full"))


def source_budgets(leaves: DataFrame, weights: list[Column], budget: Column, max_epochs: int) -> DataFrame:
    """One row per leaf (levels, tokens) with its ``share`` of the budget in tokens.

    ``weights`` holds an expression per level over the levels' names and
    ``tokens``, the node's own.  Nodes with no tokens or no positive weight get none.
    """
    tokens = F.sum("tokens").alias("tokens")
    above = leaves.agg(tokens).select(F.lit(0).alias("all"), budget.cast("double").alias("budget"))
    keys = ["all"]
    leaves = leaves.withColumn("all", F.lit(0))
    for level, weight in zip(LEVELS, weights):
        nodes = leaves.groupBy(*keys, level).agg(tokens).where("tokens > 0")
        nodes = (nodes.withColumn("weight", weight.cast("double")).where("weight > 0")
                 .withColumn("capacity", F.col("tokens") * float(max_epochs)).withColumn("node", F.col(level)))
        shared = share_budget(nodes.join(above.drop("tokens"), keys), keys)
        keys = [*keys, level]
        above = shared.select(*keys, "tokens", F.col("share").alias("budget"))
    return above.select(*LEVELS, "tokens", F.col("budget").alias("share"))


def mix_sources(docs: DataFrame, levels: list[Column], weights: list[Column], tokens: Column,
                budget: Column | None = None, max_epochs: int = MAX_EPOCHS, seed: int = SEED,
                doc_id: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that make up the mix, with their columns and ``epoch``, from 0.

    ``levels`` tells each row's domain, language and source; null counts as
    empty text.  ``budget`` is an expression over the corpus's
    ``tokens``, and all of them by default.  A document that starts within its source's share is taken
    whole, so a source exceeds its share by less than one document.  A row
    without tokens is in every epoch that reaches it.  Repeated rows have the
    same place in the order and are taken together.  An existing column
    ``epoch`` is replaced.
    """
    named = [F.coalesce(x.cast("string"), F.lit("")).alias(name) for x, name in zip(levels, LEVELS)]
    row = F.struct(*[F.col(f"`{c.replace('`', '``')}`") for c in docs.columns if c != "epoch"]).alias("row")
    rows = docs.select(row, F.struct(*named).alias("leaf"), F.coalesce(tokens, F.lit(0)).cast("long").alias("tokens"),
                       F.xxhash64(F.col(doc_id), F.lit(seed)).alias("key"))
    light = rows.select("leaf", "tokens", "key")
    leaves = light.groupBy("leaf").agg(F.sum("tokens").alias("tokens")).select("leaf.*", "tokens")
    shares = source_budgets(leaves, weights, F.col("tokens") if budget is None else budget, max_epochs).select(
        F.struct(*LEVELS).alias("leaf"), F.floor(F.col("share") / F.col("tokens") + 1e-9).cast("int").alias("epochs"),
        (F.col("share") % F.col("tokens")).alias("rest"))
    shares = stored(shares, "mix_shares")

    order = F.xxhash64("key", "epochs")
    part = F.shiftright(order, 64 - PART_BITS)
    placed = light.join(shares, "leaf").select("leaf", "tokens", "rest", order.alias("at"), part.alias("part"))
    parts = placed.groupBy("leaf", "part", "rest").agg(F.sum("tokens").alias("n"))
    upto = Window.partitionBy("leaf").orderBy("part")
    last = (parts.withColumn("before", F.sum("n").over(upto) - F.col("n"))
            .where("before < rest and before + n >= rest").select("leaf", "part", "before"))
    within = Window.partitionBy("leaf").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same = placed.groupBy("leaf", "part", "at", "rest").agg(F.sum("tokens").alias("n")).join(last, ["leaf", "part"])
    ends = (same.withColumn("start", F.col("before") + F.sum("n").over(within) - F.col("n"))
            .where("start < rest").groupBy("leaf").agg(F.max("at").alias("end")))
    plan = stored(shares.join(ends, "leaf", "left").select("leaf", "epochs", "end"), "mix_plan")

    partial = F.coalesce(order <= F.col("end"), F.lit(False))
    times = F.col("epochs") + F.when(partial, 1).otherwise(0)
    return (rows.join(plan, "leaf").withColumn("times", times).where("times > 0")
            .select("row.*", F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("epoch")))


def mix_documents(docs: DataFrame) -> DataFrame:
    """Mix documents with as many tokens as there are, three fifths of them from long texts.

    Documents carry no domain, so long and short texts are the domains.
    Languages and sources weigh by a power of their size, which lifts small ones.
    """
    words = F.ceil(F.length("text") / 6)
    domain = F.when(F.length("text") >= 2000, "long").otherwise("short")
    return mix_sources(docs, [domain, F.col("lang"), F.col("source")],
                       [F.when(F.col("domain") == "long", 0.6).otherwise(0.4),
                        F.pow("tokens", F.lit(0.7)), F.pow("tokens", F.lit(0.5))], words)


def documents_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents of a training mix, one row per epoch that a document is part of."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return mix_documents(docs).select("doc_id", "lang", "source", "n_chars", "epoch")
