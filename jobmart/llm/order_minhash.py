"""Order MinHash fingerprints, which tell edited texts from reordered ones.

A text's k-mers are runs of words, numbered by occurrence so that repeats
count.  Each of ``SIGNATURES`` orders of their hashes picks its first k-mers;
these are put back into text order and hashed together.  Two texts agree in a
signature when they share those k-mers in the same order, which happens the
more often the smaller their edit distance is.

The orders are rotations of one hash circle: order j starts at point j of it.
One hash per k-mer then serves all orders, and short texts need no special
case, since an order simply runs on to the next k-mer on the circle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmart.llm.frames import BLANKS

WORDS = 2
SIGNATURES = 64
# Parts of the circle per order, each represented by its first k-mer.
PARTS = 4


def _word_runs(text: Column) -> Column:
    """Array of structs of ``WORDS`` successive words, after a first entry without words.

    Fewer words are one run; a text without words has the first entry only.
    """
    text = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\u000b\f\r"))
    words = F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, f"[{BLANKS}]+"))
    runs = F.greatest(F.size(words) - (WORDS - 1), F.least(F.size(words), F.lit(1)))
    names = [f"w{i}" for i in range(WORDS)]
    return F.concat(F.array(F.struct(*[F.lit(None).cast("string").alias(n) for n in names])),
                    F.arrays_zip(*[F.slice(words, i + 1, runs).alias(n) for i, n in enumerate(names)]))


def _signatures(firsts: Column) -> Column:
    """Signature array from the k-mers (``part``, ``hash``, ``place``) that represent their part, in circle order."""
    count = F.size(firsts)
    order = lambda part: F.floor(part / PARTS).cast("int")

    def pair(at: Column) -> Column:
        one, two = F.get(firsts, at), F.get(firsts, (at + 1) % count)
        first, second = (F.when(one["place"] <= two["place"], a).otherwise(b) for a, b in ((one, two), (two, one)))
        return F.shiftright(F.xxhash64(first["hash"], second["hash"]), 32).cast("int")

    # k-mer i comes first in the orders that start after the part of k-mer i - 1 and not after its own
    runs = F.transform(firsts, lambda x, i: F.array_repeat(
        pair(i), (order(x["part"]) - F.when(i > 0, order(F.get(firsts, i - 1)["part"])).otherwise(-1)).cast("int")))
    rest = SIGNATURES - 1 - order(F.element_at(firsts, -1)["part"])
    return F.concat(F.flatten(runs), F.array_repeat(pair(F.lit(0)), rest.cast("int")))


def fingerprints(texts: DataFrame, keys: list[str], note: str | None = None, dealt: bool = False) -> DataFrame:
    """``keys``, ``note`` and ``signatures`` (an array of ``SIGNATURES`` integers) of every whole ``text``.

    ``keys`` name the columns that identify a text; the k-mers of rows with
    equal keys count as those of one text.  ``note`` names a string column to
    keep.  Texts are dealt out by their keys, and their k-mers never leave the
    task; pass ``dealt`` when a join on one of the keys has done that already.
    Null and blank texts have signatures of zeros.  Other columns are ignored,
    and an empty input gives an empty result.
    """
    rows = texts if dealt else texts.repartition(*keys)
    runs = rows.select(*keys, (F.col(note) if note else F.lit(None).cast("string")).alias("_note"),
                       F.posexplode(_word_runs(F.col("text"))).alias("_place", "_run"))
    # Only a text's first entry, which has no words, carries the note.
    runs = runs.select(*keys, "_place", F.when(F.col("_place") == 0, F.col("_note")).alias("_note"),
                       F.when(F.col("_place") > 0, F.xxhash64(*[F.col("_run")[f"w{i}"] for i in range(WORDS)])).alias("_run"))
    # The run's hash leads the sort, as most rows differ there already.
    repeat = F.row_number().over(Window.partitionBy("_run", *keys).orderBy("_place"))
    kmers = runs.withColumn("_hash", F.when(F.col("_run").isNotNull(), F.xxhash64("_run", repeat)))
    part = F.shiftrightunsigned("_hash", 64 - (SIGNATURES * PARTS - 1).bit_length()).cast("int")
    firsts = (kmers.withColumn("_part", part).groupBy(*keys, "_part", "_note")
              .agg(F.min("_hash").alias("hash"), F.min_by("_place", "_hash").alias("place")))
    entry = F.when(F.col("_part").isNotNull(), F.struct(F.col("_part").alias("part"), "hash", "place"))
    return (firsts.groupBy(*keys).agg(F.sort_array(F.collect_list(entry)).alias("_firsts"), F.max("_note").alias("_note"))
            .select(*keys, *([F.col("_note").alias(note)] if note else []),
                    F.when(F.size("_firsts") > 0, _signatures(F.col("_firsts")))
                    .otherwise(F.array_repeat(F.lit(0), SIGNATURES)).alias("signatures")))


def likeness(one: Column, other: Column) -> Column:
    """Share of equal signatures of two fingerprints, 0 to 1."""
    return reduce(lambda a, b: a + b, [(F.get(one, F.lit(i)) == F.get(other, F.lit(i))).cast("int")
                                       for i in range(SIGNATURES)]) / SIGNATURES


def as_text(signatures: Column) -> Column:
    """The fingerprint as hexadecimal text, eight digits per signature."""
    return F.lower(F.array_join(F.transform(signatures, lambda s: F.lpad(F.hex(s.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), ""))
