"""Mix the sources of a corpus by temperature: small sources are repeated, large ones thinned.

A source's weight is its share of all tokens raised to an exponent, then normalised. Exponent 1
keeps the corpus as it is, 0 gives every source the same weight. The exponent is found by
bisection. Each source then fills its budget of tokens from whole permutations of its documents,
the last one cut off where the budget ends.

A source is dealt into blocks by a hash. Its permutation orders the blocks, then the documents of
each block. So a source of any size is permuted and cut without gathering it: only the sums of its
blocks are put in order, and only the block where the budget ends is read document by document.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.llm.storage import JobTables

# Blocks of a source: a source of 30 TB has blocks of about 100 MB; a small one has a document in each.
BLOCKS = 1 << 18
# Exponents tried at once by each step of the bisection, and its steps: precise to 16 ** -5.
TRIED_AT_ONCE = 15
STEPS = 5


def _measures(sources: DataFrame, exponents: list[float], growth: float) -> list[tuple[float, float]]:
    """For each exponent the mix's entropy, as a share of the highest possible, and its highest repetition."""
    share = F.log("share")
    sums = []
    for e in exponents:
        weight = F.exp(share * e)
        sums += [F.sum(weight), F.sum(weight * share * e), F.max(F.exp(share * (e - 1)))]
    row = sources.agg(F.count("*"), *sums).first()
    highest = math.log(row[0]) if row[0] > 1 else 0.0
    out = []
    for z, s, repeated in zip(row[1::3], row[2::3], row[3::3]):
        out.append(((math.log(z) - s / z) / highest if highest else 1.0, repeated / z * growth))
    return out


def temperature(sources: DataFrame, entropy: float, max_repetition: float, growth: float = 1.0) -> float:
    """The largest exponent whose mix reaches the entropy, or a larger one if that would repeat a source too often.

    `sources` has each source's `share` of the tokens; `growth` is the budget divided by all tokens.
    """
    def turn(holds) -> tuple[float, float]:
        """Neighbouring exponents in [0, 1] between which `holds` becomes true."""
        if holds(*_measures(sources, [0.0], growth)[0]):
            return 0.0, 0.0
        low, high = 0.0, 1.0
        for _ in range(STEPS):
            width = (high - low) / (TRIED_AT_ONCE + 1)
            tried = [low + width * (i + 1) for i in range(TRIED_AT_ONCE)]
            first = [*(holds(*m) for m in _measures(sources, tried, growth)), True].index(True)
            low, high = low + width * first, low + width * (first + 1)
        return low, high

    even = turn(lambda reached, _: reached < entropy)[0]
    return max(even, turn(lambda _, repeated: repeated <= max_repetition)[1])


def mix(spark: SparkSession, docs: DataFrame, budget: float = 1.0, entropy: float = 0.97,
        max_repetition: float = 4.0) -> DataFrame:
    """All columns of the documents and mix_epoch, mix_order, mix_weight: one row for each use of a document.

    `budget` is the number of tokens to fill, as a multiple of all tokens; `entropy` the mix's
    entropy as a share of that of equal weights; no source is repeated more than `max_repetition`
    times on average. `mix_order`, from 0 to 1, is the place of a use in the whole mix: each source's
    permutations are spread evenly over it, one after another, so any long stretch holds the target
    weights. `mix_epoch` numbers a source's permutations. Each source ends within one document of its budget. Tokens are runs of non-blank characters; documents without
    any take no part. Documents without a source are a source of their own. Columns of these three
    names that an earlier mix left are replaced.
    """
    docs = docs.drop("mix_epoch", "mix_order", "mix_weight")
    tables = JobTables(spark, "source-mixing")
    tokens = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0))
    key = F.xxhash64("doc_id", "text")
    rows = (docs.select(F.struct("*").alias("row"), F.col("source").alias("name"), key.alias("key"),
                        F.pmod(key, F.lit(BLOCKS)).alias("block"), tokens.alias("tokens")).where("tokens > 0"))
    blocks = tables.store(rows.groupBy("name", "block").agg(F.sum("tokens").alias("tokens")))
    total = blocks.agg(F.sum("tokens")).first()[0]
    sources = blocks.groupBy("name").agg(F.sum("tokens").alias("own"))
    sources = tables.store(sources.withColumn("share", F.col("own") / F.lit(total)))
    exponent = temperature(sources, entropy, max_repetition, budget) if total else 1.0
    scale = sources.agg(F.sum(F.pow("share", F.lit(exponent)))).first()[0]

    # Each source's weight, its whole permutations, and the tokens left for the last one.
    plan = (sources.withColumn("weight", F.pow("share", F.lit(exponent)) / F.lit(scale))
            .withColumn("wanted", F.col("weight") * F.lit(budget) * F.lit(total))
            .withColumn("whole", F.floor(F.col("wanted") / F.col("own")).cast("int"))
            .withColumn("rest", F.col("wanted") - F.col("whole") * F.col("own"))
            .select(F.col("name").alias("of"), "weight", "whole", "rest", (F.col("rest") / F.col("own")).alias("last_pass")))
    place = F.struct(F.xxhash64(F.lit(17), "whole", "block").alias("at"), "block")
    of_source = F.col("name").eqNullSafe(F.col("of"))
    upto = F.sum("tokens").over(Window.partitionBy("name").orderBy(place))
    cut = (blocks.join(plan, of_source).withColumn("upto", upto)
           .where("upto > rest AND upto - tokens <= rest")
           .select(F.col("name").alias("cut_name"), place.alias("cut"),
                   (F.col("rest") - F.col("upto") + F.col("tokens")).alias("left")))
    plan = tables.store(plan.join(cut, F.col("of").eqNullSafe(F.col("cut_name")), "left").drop("cut_name", "rest"))

    planned = rows.join(plan, of_source)
    uses = F.col("whole") + F.when(F.col("cut").isNull() | (place < F.col("cut")), 1).otherwise(0)
    whole = planned.withColumn("uses", uses).where("uses > 0").withColumn("epoch", F.explode(F.expr("sequence(0, uses - 1)")))
    in_block = Window.partitionBy("name", "block").orderBy(F.xxhash64(F.lit(17), "whole", "key"), "key")
    last = (planned.where(place == F.col("cut")).withColumn("upto", F.sum("tokens").over(in_block.rowsBetween(
        Window.unboundedPreceding, Window.currentRow))).where("upto - tokens < left").withColumn("epoch", F.col("whole")))
    drawn = F.pmod(F.xxhash64(F.lit(17), "epoch", "key"), F.lit(1 << 52)) / F.lit(float(1 << 52))
    length = F.when(F.col("epoch") < F.col("whole"), 1.0).otherwise(F.col("last_pass"))
    order = (F.col("epoch") + drawn * length) / (F.col("whole") + F.col("last_pass"))
    columns = ["row.*", F.col("epoch").alias("mix_epoch"), order.alias("mix_order"),
               F.col("weight").alias("mix_weight")]
    return whole.select(*columns).union(last.select(*columns))
