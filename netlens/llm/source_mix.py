"""Mixing the sources of a corpus to target weights.

Each source's documents are dealt by hash into blocks. What a source shall
give is a number of words, hence of block draws: whole passes over its blocks,
then some blocks once more. A tree over the output shards divides the draws:
at each node the left half takes its number of draws out of the urn of all
sources' draws, which is a multivariate hypergeometric split. Every shard so
gets exact quotas whose mix is random like that of a global shuffle, and fills
them with blocks of its own from each source's permuted list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netlens.llm.tables import stored

#: State: draws left in the urn, draws the left half still needs, draws the left half has from each source.
_SPLIT = """
    aggregate(quotas, named_struct('urn', aggregate(quotas, 0L, (a, q) -> a + q), 'need', need_left, 'got', cast(array() as array<bigint>)),
        (s, q) -> named_struct(
            'urn', s.urn - q,
            'need', s.need - {draw},
            'got', array_append(s.got, {draw})),
        s -> s.got)"""
#: How many of a source's q draws fall to the left half, one by one, by numbers that reruns repeat.
_DRAW = """
    aggregate(if(q > 0, sequence(1L, q), cast(array() as array<bigint>)), 0L, (x, i) -> x + if(
        pmod(xxhash64({seed}, node, size(s.got), i), 1000000007L) * (s.urn - i + 1) < 1000000007D * (s.need - x), 1L, 0L))"""


def targets(sizes: DataFrame, most: float = 3.0) -> DataFrame:
    """Words wanted of each source: columns source, source_size and target.

    ``sizes`` has source and size. Sources by code point, null last, weigh 1,
    2, 3, repeating. Their targets add up to the size of the corpus; none is
    above ``most`` times its source's size, and what that cuts off is shared
    by weight among the others. Windows here see one row per source.
    """
    everything = Window.partitionBy()
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last()))
    sources = sources.withColumn("weight", (number - 1) % 3 + 1).withColumn("limit", most * F.col("source_size"))
    by_room = everything.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("limit").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    sources = sources.withColumn("level", (F.sum("source_size").over(everything) - full) / others)
    free = F.when(F.col("limit") > F.col("level") * F.col("weight"), F.struct(F.col("limit") / F.col("weight"), "level"))
    level = F.min(free).over(everything)["level"]
    return sources.withColumn("target", F.least("limit", F.coalesce(level * F.col("weight"), "limit"))).select("source", "source_size", "target")


def shard_quotas(draws: DataFrame, depth: int, seed: int) -> DataFrame:
    """Columns source, shard and draws: ``draws`` (source, draws) divided among 2^depth shards by a splitting tree."""
    nodes = draws.agg(F.sort_array(F.collect_list(F.struct("source", "draws"))).alias("all")).select(
        F.lit(1).alias("node"), F.col("all.source").alias("sources"), F.col("all.draws").alias("quotas"))
    draw = _DRAW.format(seed=seed)
    for _ in range(depth):
        nodes = nodes.withColumn("need_left", F.expr("(aggregate(quotas, 0L, (a, q) -> a + q) + 1) div 2"))
        nodes = nodes.withColumn("left", F.expr(_SPLIT.format(draw=draw)))
        halves = F.array(F.struct((2 * F.col("node")).alias("node"), F.col("left").alias("quotas")),
                         F.struct((2 * F.col("node") + 1).alias("node"), F.zip_with("quotas", "left", lambda q, x: q - x).alias("quotas")))
        nodes = nodes.select("sources", F.explode(halves).alias("half")).select("half.node", "sources", "half.quotas")
    return nodes.select((F.col("node") - (1 << depth)).alias("shard"), F.explode(F.arrays_zip("sources", "quotas")).alias("x")).select(
        F.col("x.sources").alias("source"), "shard", F.col("x.quotas").alias("draws"))


def mix(docs: DataFrame, most: int = 3, block_words: int = 1_000_000, depth: int = 3, seed: int = 0) -> DataFrame:
    """What a mix of the corpus takes of each of ``docs`` (doc_id, text, source).

    Returns doc_id, size (words), source_size, target (words wanted of the
    source), taken (words the mix takes, repeats counted) and shards, the
    output shard of each pass over the document. Each source gives its target
    to the word: its last document is taken in part. Null text has no words;
    null is a source like others. Documents of equal rank in a block are
    ordered by doc_id, and reruns agree. Other columns are ignored.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sizes = stored(docs.select("doc_id", "source", words.alias("size")), "sizes")
    wanted = targets(sizes, most).withColumn("words", F.round("target").cast("long"))
    wanted = wanted.withColumn("passes", F.when(F.col("source_size") > 0, F.expr("words div source_size")).otherwise(0))
    wanted = stored(wanted.withColumns({
        "more": F.col("words") - F.col("passes") * F.col("source_size"),
        "n_blocks": F.ceil(F.col("source_size") / block_words).cast("long") + 1}).withColumnRenamed("source", "of"), "targets")

    def same(a: str, b: str):
        return F.col(a).eqNullSafe(F.col(b))

    dealt = sizes.join(wanted, same("source", "of")).withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(seed)), "n_blocks"))
    order = Window.partitionBy("of").orderBy(F.xxhash64("block", F.lit(seed)), "block")
    blocks = (dealt.groupBy("of", "block", "passes", "more").agg(F.sum("size").alias("block_size"))
              .withColumn("before", F.sum("block_size").over(order) - F.col("block_size"))
              .withColumn("left", F.col("more") - F.col("before"))
              .withColumn("draws", F.col("passes") + F.when(F.col("left") > 0, 1).otherwise(0))
              .withColumn("first_draw", F.sum("draws").over(order) - F.col("draws")))
    blocks = stored(blocks.select("of", "block", "block_size", "left", "draws", "first_draw"), "blocks")

    quotas = shard_quotas(blocks.groupBy(F.col("of").alias("source")).agg(F.sum("draws").alias("draws")), depth, seed)
    ends = quotas.withColumn("end", F.sum("draws").over(Window.partitionBy("source").orderBy("shard")))
    ends = ends.groupBy(F.col("source").alias("from")).agg(F.sort_array(F.collect_list("end")).alias("ends"))
    blocks = blocks.join(ends, same("of", "from")).withColumn("shards", F.expr("""
        if(draws > 0, transform(sequence(first_draw, first_draw + draws - 1), d -> size(filter(ends, e -> e <= d))), cast(array() as array<int>))"""))
    blocks = blocks.select(F.col("of").alias("in"), F.col("block").alias("number"), "block_size", "left", "shards")

    rows = dealt.join(blocks, same("of", "in") & (F.col("block") == F.col("number")))
    inside = Window.partitionBy("of", "block").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    cut = F.col("left").between(1, F.col("block_size") - 1)
    whole = rows.where(~cut).withColumn("part", F.when(F.col("left") > 0, F.col("size")).otherwise(0))
    partly = rows.where(cut).withColumn("part", F.greatest(F.lit(0), F.least(
        "size", F.col("left") - F.coalesce(F.sum("size").over(inside), F.lit(0)))))
    return whole.unionByName(partly).select(
        "doc_id", "size", "source_size", "target", (F.col("passes") * F.col("size") + F.col("part")).alias("taken"), "shards")


def whole_draws(mixed: DataFrame, seed: int = 0) -> DataFrame:
    """Documents for each output shard: doc_id, shard and place, one row each time ``mix`` takes a document.

    Documents taken in part count as a whole or not at all, whichever is
    nearer. Ordering a shard by ``place`` shuffles it; reruns agree.
    """
    copies = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    return (mixed.select("doc_id", F.posexplode(F.slice("shards", 1, copies)).alias("again", "shard"))
            .select("doc_id", "shard", F.xxhash64("doc_id", "again", F.lit(seed)).alias("place")))
