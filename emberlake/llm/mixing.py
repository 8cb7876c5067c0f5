"""Mixing sources to target weights by exact word budgets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlake.llm.tables import all_columns, free_names, stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_EPOCHS = 2


def word_count(text: Column) -> Column:
    """Words in a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights=WEIGHTS, share: float = SHARE,
                   most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Adds ``target``, the words to take from each source, to ``source, source_size``.

    Sources in code point order, null last, get the ``weights`` in turn. They divide
    ``share`` times all words by weight; a target stops at ``most_epochs`` times its source,
    and what that frees is divided among the others in the same way. The table has one short
    row per source; only sums of it reach the driver.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    t = (sources.withColumn("weight", weight)
         .withColumn("most", F.col("source_size") * float(most_epochs)).checkpoint())
    total = float(t.agg(F.sum("source_size")).first()[0] or 0) * share
    level, full = 0.0, -1
    while True:
        over = F.col("most") <= F.col("weight") * level
        n, used, open_weight = t.agg(F.count(F.when(over, 1)), F.sum(F.when(over, F.col("most"))),
                                     F.sum(F.when(~over, F.col("weight")))).first()
        if n == full or not open_weight:
            break
        full, level = n, (total - (used or 0.0)) / open_weight
    return t.withColumn("target", F.least("most", F.col("weight") * level)).drop("weight", "most")


def mix_sources(docs: DataFrame, weights=WEIGHTS, share: float = SHARE, most_epochs: int = MOST_EPOCHS,
                seed: int = 17) -> DataFrame:
    """``doc_id, source, text_hash, size, source_size, target, taken`` per row of ``docs``.

    ``taken`` counts the words that the mix takes from the document, repeats included. Each
    source's documents are put in a random but fixed order, by a seeded hash of id and
    text, and taken from the start until the source's target is reached to the word; the
    document at the cut gives only its first words. A target beyond the source takes whole
    epochs first.

    Equal ranges of the hash cut a source of n documents into about sqrt(n) slices of as many
    documents. Slices are summed and sorted on their own, and start at the sum of the slices
    before them, so neither a slice nor the list of slices of a large source fills a task. Null and blank texts have no words and
    give none; a null source is a source of its own; repeated rows count one by one.
    """
    key = F.xxhash64(F.lit(seed), "doc_id", "text_hash")
    sized = stored(docs.select(F.col("doc_id"), F.col("source").cast("string").alias("source"),
                               F.xxhash64(F.col("text").cast("string")).alias("text_hash"),
                               word_count(F.col("text").cast("string")).alias("size"))
                   .withColumn("key", key), "document-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    targets = source_targets(sources, weights, share, most_epochs).checkpoint()
    same = F.col("d.source").eqNullSafe(F.col("t.source"))
    slices = F.ceil(F.sqrt("n"))
    part = F.floor((F.shiftrightunsigned("key", 11) / F.lit(float(2**53))) * slices)
    placed = (sized.alias("d").join(targets.alias("t"), same)
              .select("d.*", "source_size", "target", part.alias("slice")))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("source", "slice").agg(F.sum("size").alias("words"))
              .withColumn("start", F.coalesce(F.sum("words").over(earlier), F.lit(0))).drop("words"))
    within = (Window.partitionBy("source", "slice").orderBy("key", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, 0))
    local = placed.withColumn("end", F.sum("size").over(within))
    same = F.col("p.source").eqNullSafe(F.col("s.source")) & (F.col("p.slice") == F.col("s.slice"))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    left = F.floor(F.col("target")) - epochs * F.col("source_size")
    cut = F.least("size", F.greatest(F.lit(0), left - (F.col("start") + F.col("end") - F.col("size"))))
    return (local.alias("p").join(starts.alias("s"), same)
            .select("doc_id", "p.source", "text_hash", "size", "source_size", "target",
                    (epochs * F.col("size") + cut).cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: documents repeated once per epoch, the one at a cut shortened.

    Adds ``taken``, the words of that copy, in place of a column of that name. Other columns
    stay as they are.
    Rows equal in id, source and text share one decision per copy.
    """
    doc_id, source, text_hash, size, taken_here, own_hash = free_names(docs, "_id", "_source", "_hash", "_size", "_taken", "_own_hash")
    taken = mix_sources(docs, **options).where("taken > 0")
    taken = taken.select(F.col("doc_id").alias(doc_id), F.col("source").alias(source), F.col("text_hash").alias(text_hash),
                         F.col("size").alias(size), F.col("taken").alias(taken_here))
    one = docs.withColumn(own_hash, F.xxhash64(F.col("text").cast("string")))
    one = one.dropDuplicates(["doc_id", own_hash, "source"])
    same = (F.col("doc_id").eqNullSafe(F.col(doc_id)) & F.col("source").cast("string").eqNullSafe(F.col(source))
            & (F.col(own_hash) == F.col(text_hash)))
    whole = F.floor(F.col(taken_here) / F.col(size)).cast("int")
    rest = (F.col(taken_here) % F.col(size)).cast("int")
    parts = F.concat(F.array_repeat(F.col(size), whole),
                     F.when(rest > 0, F.array(rest.cast("long"))).otherwise(F.array().cast("array<long>")))
    pieces = F.regexp_extract_all(F.col("text"), F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    text = F.when(F.col("taken") < F.col(size),
                  F.array_join(F.slice(pieces, 1, F.col("taken").cast("int")), "")).otherwise(F.col("text"))
    out = one.join(taken, same).withColumn("taken", F.explode(parts)).withColumn("text", text)
    return out.select(*all_columns(docs.drop("taken")), "taken")
