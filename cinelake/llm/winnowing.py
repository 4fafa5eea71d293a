"""Document fingerprints by winnowing, in Spark's own functions.

Every run of eight characters is hashed; of every eight runs in a row the
smallest hash is kept, the rightmost of equal ones, with its position.  Two
texts that share fifteen characters in a row therefore share a kept hash,
whether or not their words are set apart by spaces.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm.columns import let

GRAM_CHARACTERS = 8
#: Runs of which one is kept; a power of two.
WINDOW_GRAMS = 8
#: Fewest documents that are put in order together, about.
ORDERED_TOGETHER = 2_000

#: White space other than a single space.
_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
#: Bytes of a character in UTF-32, where all have the same length.
_WIDTH = 4
_POSITION_BITS = 31
_LAST_POSITION = (1 << _POSITION_BITS) - 1


def _grams(text: Column) -> Column:
    """Hash and place of each run of characters, in one number that sorts by hash, then from the right.

    A place is the number of the run's first byte in UTF-32, from 1.
    """
    def packed(wide: Column, byte: Column) -> Column:
        run = F.xxhash64(F.substring(wide, byte, F.lit(GRAM_CHARACTERS * _WIDTH)))
        return run.bitwiseOR(F.lit(_LAST_POSITION)) - byte

    def runs(wide: Column) -> Column:
        length = F.floor(F.octet_length(wide) / _WIDTH).cast("int")
        count = F.greatest(length - (GRAM_CHARACTERS - 1), F.least(length, F.lit(1)))
        first_bytes = F.slice(F.sequence(F.lit(1), length * _WIDTH + 1, F.lit(_WIDTH)), F.lit(1), count)
        return F.transform(first_bytes, lambda byte: packed(wide, byte))

    return let(F.encode(text, "UTF-32"), runs)


def _pairwise_least(step: int):
    # Past the end the second list has nulls, which least() passes over.
    return lambda values: F.zip_with(values, F.slice(values, F.lit(step + 1), F.size(values)), lambda a, b: F.least(a, b))


def fingerprint(text: Column) -> Column:
    """Kept hashes of a text with their positions, as an array of numbers, by position.

    White space of any length counts as one space, and none at the ends.  A
    text under eight characters is one run; null, empty and wordless texts
    keep nothing.  :func:`kept_hashes` and :func:`fingerprint_text` read the result.
    """
    plain = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), _SPACE, " "))

    def keep(grams: Column) -> Column:
        least = grams
        step = 1
        while step < WINDOW_GRAMS:
            least = let(least, _pairwise_least(step))
            step *= 2
        windows = F.greatest(F.size(grams) - (WINDOW_GRAMS - 1), F.least(F.size(grams), F.lit(1)))
        return F.array_distinct(F.slice(least, 1, windows))

    return let(_grams(plain), keep)


def kept_hashes(print_: Column) -> Column:
    return F.array_distinct(F.transform(print_, lambda v: F.shiftrightunsigned(v, _POSITION_BITS)))


def fingerprint_text(print_: Column) -> Column:
    """The fingerprint as text: ``position:hash`` in hexadecimal, by position."""
    position = lambda v: F.shiftright(F.lit(_LAST_POSITION) - v.bitwiseAND(F.lit(_LAST_POSITION)), 2)
    mark = lambda v: F.concat(F.hex(position(v)), F.lit(":"), F.hex(F.shiftrightunsigned(v, _POSITION_BITS)))
    return F.lower(F.array_join(F.transform(print_, mark), " "))


def likeness(left: Column, right: Column) -> Column:
    """Share of two texts' kept hashes that both have, 0 to 1; 1 for two without any."""
    def share(both: Column) -> Column:
        a, b = both["a"], both["b"]
        common = F.size(F.array_intersect(a, b))
        union = F.size(a) + F.size(b) - common
        return F.when(union == 0, 1.0).otherwise(common / union)

    return let(F.struct(left.alias("a"), right.alias("b")), share)


def _cuts_below(value: Column, cuts: list[int]) -> Column:
    """How many of the ascending ``cuts`` lie below ``value``: first by groups of cuts, then within one."""
    size = math.isqrt(len(cuts)) + 1
    groups = [cuts[i : i + size] for i in range(0, len(cuts), size)] or [[]]
    numbers = lambda values: F.array(*(F.lit(v) for v in values)).cast("array<long>")
    below = lambda values: F.size(F.filter(values, lambda cut: cut < value))
    # The group of the last cut below the value holds all cuts in doubt.
    return let(F.greatest(below(numbers([g[0] for g in groups if g])) - 1, F.lit(0)), lambda group: group * size + below(F.get(F.array(*map(numbers, groups)), group)))


def with_next(docs: DataFrame) -> DataFrame:
    """Add each text's fingerprint and kept hashes, and what follows it: the next smaller doc_id; after the last, the first.

    Returns doc_id, text, print, kept, next_text and next_kept.

    The id range is cut into parts that are put in order on their own.  Each
    part also gets the first row of the part below it, for its last row.  Parts
    and their number both grow with the square root of the table.
    """
    rows = docs.select("doc_id").count()
    cuts = rows // max(ORDERED_TOGETHER, math.isqrt(rows))
    bounds = docs.agg(F.percentile_approx("doc_id", [i / (cuts + 1) for i in range(1, cuts + 1)], max(10_000, 10 * cuts))).first()[0] if cuts else []
    part = _cuts_below(F.col("doc_id"), sorted(set(bounds or [])))
    part = F.when(F.col("doc_id").isNull(), 0).otherwise(part)
    heads = [(r["part"], r["head"]) for r in docs.groupBy(part.alias("part")).agg(F.max("doc_id").alias("head")).orderBy("part").collect()]
    above = [(head, heads[(i + 1) % len(heads)][0]) for i, (_, head) in enumerate(heads)]
    guests = docs.sparkSession.createDataFrame(above, "doc_id long, guest_of int")
    places = F.array_compact(F.array(F.struct(part.alias("part"), F.lit(False).alias("guest")), F.when(F.col("guest_of").isNotNull(), F.struct(F.col("guest_of").alias("part"), F.lit(True).alias("guest")))))
    placed = docs.join(F.broadcast(guests), "doc_id", "left").select("text", "doc_id", F.explode(places).alias("place")).select("text", "doc_id", "place.part", "place.guest")
    # Fingerprints are larger than their texts, so they are made where the rows are put in order.
    placed = placed.repartition("part").withColumn("print", fingerprint(F.col("text"))).withColumn("kept", kept_hashes(F.col("print")))
    order = Window.partitionBy("part").orderBy("guest", F.col("doc_id").desc_nulls_last(), F.xxhash64("text"))
    following = placed.select("doc_id", "text", "print", "kept", "guest", *(F.lead(c).over(order).alias(f"next_{c}") for c in ("text", "kept")))
    return following.where(~F.col("guest")).drop("guest")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited copy of it.

    The edited copy has the last half of its characters replaced by the first
    as many (or all) of the next document, by descending doc_id.  Null texts
    are empty.  Of rows that share a doc_id, each follows the other.  Returns
    doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next; other columns of ``docs`` are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    printed = with_next(texts)
    n, half = F.length("text"), F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half))
    made = printed.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "print", "kept", F.coalesce("next_kept", F.array().cast("array<long>")).alias("next_kept"))
    made = made.withColumn("edited_print", fingerprint(F.col("edited")))
    return made.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), fingerprint_text(F.col("print")).alias("fingerprint"),
        fingerprint_text(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("kept"), kept_hashes(F.col("edited_print"))).alias("near_edited"), likeness(F.col("kept"), F.col("next_kept")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of the whole ``documents`` table and of its edited texts."""
    return fingerprint_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
