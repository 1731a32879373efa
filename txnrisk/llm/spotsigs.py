"""Document fingerprints made of spot signatures.

A signature is an anchor (an article or a form of "to be") with the chain of the three content words that
follow it; other common words are skipped.  Running prose has many anchors, while menus, tables and
other page furniture have few, so the signatures describe mostly the article and not its frame.  Lists and texts in
other languages have hardly any anchors.  So in every text some content words, picked by their checksum, begin
a chain as well.

Fingerprints are compared by Jaccard similarity.  It cannot exceed the ratio of the set lengths, so
pairs whose lengths rule out a wanted similarity are not intersected.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Anchors in English, German, French and Spanish.
ANCHORS = ("a an the is are was were der die das ein eine ist sind war le la les un une est sont "
           "el los las una es son era").split()
#: Other common words, which a chain skips.
SKIPPED = ("and or of to in on for with by from as at that this it he she they be have has had not but "
           "und oder von zu mit auf für im den dem des nicht sich er sie es wir ihr auch "
           "et ou de du des en dans pour par sur que qui ne pas il elle au aux avec "
           "y o del al en con por para que no se su lo como más").split()
CHAIN = 3
#: One content word in so many begins a chain of its own.
PICKED = 4


def spot_signatures(df: DataFrame, text: str, to: str) -> DataFrame:
    """Add ``to``, the sorted distinct signatures of column ``text`` as 32-bit numbers.

    The first content word always begins a chain.  In a text of common words alone, each of them does.  A text
    without words has a signature of its characters; a null or empty text has none.
    """
    common = sorted({*ANCHORS, *SKIPPED})
    letters = F.coalesce(F.col(text), F.lit(""))
    df = df.withColumn("_words", F.filter(F.split(F.lower(letters), r"[^\p{L}\p{N}]+"), lambda w: w != ""))
    places = F.when(F.size("_words") > 0, F.sequence(F.lit(0), F.size("_words") - 1)).otherwise(F.array().cast("array<int>"))
    df = (df.withColumn("_common", F.filter(places, lambda i: F.get("_words", i).isin(common)))
          .withColumn("_content", F.filter("_words", lambda w: ~w.isin(common))))

    def signature(place: Column, before: Column) -> Column:
        anchor, first = F.get("_words", place), place - before
        chain = [F.get("_content", first + i) for i in range(CHAIN)]
        return F.when(anchor.isin(ANCHORS) & chain[0].isNotNull(), F.hash(anchor, *chain))

    def chains(of: str, starts: Column) -> Column:
        return F.transform(starts, lambda i: F.hash(*[F.get(of, i + n) for n in range(CHAIN)]))

    df = df.withColumn("_spots", F.filter(F.transform("_common", signature), lambda s: s.isNotNull()))
    whole_chains = lambda of: F.sequence(F.lit(0), F.greatest(F.size(of) - CHAIN, F.lit(0)))
    picked = F.filter(whole_chains("_content"), lambda i: (i == 0) | (F.crc32(F.get("_content", i)) % PICKED == 0))
    whole = (F.when(F.size("_content") > 0, F.sort_array(F.array_union("_spots", chains("_content", picked))))
             .when(F.size("_words") > 0, F.sort_array(F.array_distinct(chains("_words", whole_chains("_words")))))
             .when(letters != "", F.array(F.hash(letters))).otherwise(F.array().cast("array<int>")))
    return df.withColumn(to, whole).drop("_words", "_common", "_content", "_spots")


def length_partition(signatures: Column, similarity: float = 0.8) -> Column:
    """Similar sets lie in the same partition or in neighbouring ones."""
    return F.floor(F.log(F.greatest(F.size(signatures), F.lit(1))) / math.log(1 / similarity) + 1e-9).cast("int")


def likeness(a: Column, b: Column, at_least: float = 0.0) -> Column:
    """Jaccard similarity of two fingerprints; two empty ones are alike.

    Pairs whose lengths already rule out ``at_least`` give 0 without being intersected.
    """
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    common = F.size(F.array_intersect(a, b))
    return (F.when(large == 0, 1.0).when((small == 0) | (small < at_least * large), 0.0)
            .otherwise(common / (small + large - common)))


def fingerprint_text(signatures: Column) -> Column:
    """A fingerprint as text: its signatures in ascending order, as decimal numbers."""
    return F.array_join(signatures.cast("array<string>"), " ")
