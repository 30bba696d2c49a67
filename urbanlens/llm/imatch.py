"""I-Match fingerprints of documents over many random parts of a lexicon.

The lexicon holds the terms whose document frequency lies between
1/``RARE`` and 1/``COMMON`` of all documents (a band of inverse document
frequency), so it has at most ``RARE`` times the mean number of terms of a
document, however many documents there are. A document's terms inside the band
are sorted, and hashed once for each of many random parts of the lexicon. Parts
come in sizes from a half to a few thousandths of the lexicon: the large ones tell
close copies of short documents, the small ones survive edits of long documents.

The band is too narrow for short texts: documents of up to ``SHORT`` distinct terms are
signed by all their terms that aren't common, rare ones included.

The fingerprint has three hex digits for each part, ``...`` where a document has
no term in it. A document without any term to sign by is signed by all of its
terms together. Null texts count as empty. Equal texts have equal fingerprints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanlens.llm.common import materialize

RARE, COMMON = 200, 10
SHORT = 60
LEVELS = 10
#: Each series of parts starts with half of the lexicon and is halved ``LEVELS`` times, by other bits of the terms' hashes.
SERIES, STRIDE = 16, 3
DIGITS = 3
EMPTY = "." * DIGITS
WHOLE = -1
PARTS = LEVELS * SERIES


def _terms(text: str) -> F.Column:
    """Hashes of the distinct words."""
    words = F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[\s\p{Punct}]+")
    return F.transform(F.array_distinct(words), lambda w: F.xxhash64(w))


def lexicon(docs: DataFrame, text: str = "text") -> DataFrame:
    """(term, common): hashes of the terms inside the band and of the more common ones, counted over all documents."""
    total = docs.count()
    counts = docs.select(F.explode(_terms(text)).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    return materialize(counts.where(F.col("n") * RARE >= total).select("term", (F.col("n") * COMMON > total).alias("common")))


def fingerprints(texts: DataFrame, keys: list[str], terms: DataFrame, text: str = "text") -> DataFrame:
    """``keys`` and ``fingerprint`` of each text; ``keys`` tell the rows apart."""
    # Every text also has the mark WHOLE, which carries the hash of all its terms, so none is lost.
    own = F.transform(F.col("terms"), lambda t: F.struct(t.alias("term"), t.alias("value")))
    whole = F.struct(F.lit(WHOLE).alias("term"), F.xxhash64(F.sort_array("terms")).alias("value"))
    marked = texts.select(*keys, _terms(text).alias("terms")).select(*keys, (F.size("terms") <= SHORT).alias("short"), F.inline(F.concat(own, F.array(whole))))
    signs = (F.col("term") == WHOLE) | ~F.coalesce("common", ~F.col("short"))
    found = (
        marked.join(F.broadcast(terms), "term", "left").where(signs)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.when(F.col("term") != WHOLE, F.col("value")))).alias("inside"),
             F.max(F.when(F.col("term") == WHOLE, F.col("value"))).alias("all"))
        .withColumn("inside", F.when(F.size("inside") > 0, F.col("inside")).otherwise(F.array("all")))
    )
    signature = lambda part: F.when(F.size(part) == 0, EMPTY).otherwise(F.right(F.lower(F.lpad(F.hex(F.xxhash64(part)), 16, "0")), F.lit(DIGITS)))

    def halved(state, bit):
        """Keep the terms without this bit in their hash, and sign what is left."""
        rest = F.filter(state.rest, lambda t: F.getbit(t, bit) == 0)
        return F.struct(rest.alias("rest"), F.concat(state.signs, F.array(signature(rest))).alias("signs"))

    start = F.struct(F.col("inside").alias("rest"), F.array().cast("array<string>").alias("signs"))
    bits = lambda first: F.sequence(first, first + LEVELS - 1)
    parts = F.transform(F.sequence(F.lit(0), F.lit(STRIDE * (SERIES - 1)), F.lit(STRIDE)), lambda first: F.aggregate(bits(first), start, halved, lambda s: s.signs))
    return found.select(*keys, F.concat_ws("", F.flatten(parts)).alias("fingerprint"))


def likeness(a: str, b: str) -> F.Column:
    """Share of the parts with equal signatures among those where either document has terms; 1 for equal fingerprints."""
    parts = lambda c: F.regexp_extract_all(F.col(c), F.lit("." * DIGITS), F.lit(0))
    pairs = F.zip_with(parts(a), parts(b), lambda x, y: F.when((x == EMPTY) & (y == EMPTY), None).otherwise((x == y).cast("int")))
    sums = F.aggregate(pairs, F.struct(F.lit(0).alias("same"), F.lit(0).alias("all")), lambda s, p: F.struct(
        (s.same + F.coalesce(p, F.lit(0))).alias("same"), (s.all + p.isNotNull().cast("int")).alias("all")), lambda s: s.same / F.greatest(s.all, F.lit(1)))
    return F.when(F.col(a) == F.col(b), 1.0).otherwise(sums)
