"""Lines that recur across documents with changing fields, by a template tree of fixed depth.

The tree parses a line by its number of words and then by its first words;
words with digits count as variable from the start.  A leaf holds any number
of templates, and unrelated lines besides.  In each place after the first
words, a line's word counts as often as the leaf's lines have it there.  The
constant words of a template are all as frequent as the template itself, so
the words of a line that are not much rarer than its constant places must be
are its template, and the others are fields.

Long templates are dropped from all but the first of their documents, short
ones, which can recur by chance, only if they are found in many.  Lines with
too few words without digits, such as rows of numbers, are compared by their
exact text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.llm.storage import stored
from ludex.runtime import broadcast_if_small

FIRST_WORDS = 3
FIELD = "<*>"
#: Share of a document's words in lines of one other document that makes it a copy of that one.
COPIED = 0.8
#: Shorter lines recur by chance and stay.
LEAST_WORDS = 4
#: Lines with fewer constant words than ``LONG_WORDS`` must recur in ``LEAST_DOCUMENTS``, others in two.
LONG_WORDS = 8
LEAST_DOCUMENTS = 10
#: Share of the places after the first words that must be constant in a template.
LEAST_CONSTANT = 0.6
#: A word this much rarer than a line's least frequent necessary constant is a field.
MAJORITY = 0.5
#: Bits for each leaf in the filter of ``_in_leaves``, and the most of them in all (128 MB).
LEAF_BITS = 16
MOST_BITS = 1 << 30


def row_key() -> Column:
    """Names a document; rows with the same id and text are the same document."""
    return F.struct("doc_id", F.xxhash64("text").alias("text"))


def _words(line: Column) -> Column:
    return F.split(F.trim(line), r"\s+")


def _lines(documents: DataFrame) -> DataFrame:
    """``document, at, words, leaf, line, fixed`` of every line that is long enough.

    ``words`` are hashes, which take less room than text; ``fixed`` is the
    number of words without digits.
    """
    lines = documents.where("text is not null").select(
        row_key().alias("document"), F.posexplode(F.split("text", "\n")).alias("at", "text")
    )
    digits = F.col("text").rlike(r"\d")
    fields = F.when(digits, F.regexp_replace("text", r"(?<!\S)[^\s\d]*+\d\S*+", FIELD)).otherwise(F.col("text"))
    lines = lines.select("document", "at", "text", _words(fields).alias("words")).where(F.size("words") >= LEAST_WORDS)
    lines = lines.withColumn("fixed", F.size(F.array_remove("words", FIELD)))
    words = F.when(F.col("fixed") >= LEAST_WORDS, F.col("words")).otherwise(_words(F.col("text")))
    lines = lines.select("document", "at", "fixed", F.transform(words, lambda w: F.xxhash64(w)).alias("words"))
    leaf = F.xxhash64(F.size("words"), F.slice("words", 1, FIRST_WORDS)).alias("leaf")
    return lines.select("*", leaf, F.xxhash64("words").alias("line"))


def _in_leaves(lines: DataFrame, leaves: DataFrame) -> DataFrame:
    """The lines of ``leaves``, and a few others whose leaf falls on the same bit.

    Every task gets the leaves as bits, which are far smaller than the leaves
    themselves, so that no line has to be moved to be found in none of them.
    """
    cell = F.pmod("leaf", F.lit(min(LEAF_BITS * max(leaves.count(), 1), MOST_BITS)))
    bucket, bit = F.bitmap_bucket_number(cell).alias("bucket"), F.bitmap_bit_position(cell)
    bits = leaves.select(bucket, bit.alias("bit")).repartition("bucket").groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits"))
    byte = F.conv(F.hex(F.substr("bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = lines.select("*", bucket).join(F.broadcast(bits), "bucket")
    return found.where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(lines.columns)


def _templates(lines: DataFrame) -> DataFrame:
    """``line, template, constants`` for lines that may share a template with others of their leaf."""
    lines = lines.where(F.col("fixed") >= LEAST_WORDS)
    distinct = stored(lines.groupBy("leaf", "line").agg(F.first("words").alias("words")), "leaf-lines")
    leaves = distinct.groupBy("leaf").agg(F.count("*").alias("lines")).where("lines > 1").select("leaf")
    field = F.xxhash64(F.lit(FIELD))
    first = F.size(F.array_remove(F.slice("words", 1, FIRST_WORDS), field)).alias("first")
    words = distinct.join(leaves, "leaf").select("leaf", "line", first, F.size("words").alias("size"), F.posexplode("words").alias("place", "word"))
    words = words.where((F.col("place") >= FIRST_WORDS) & (F.col("word") != field))
    shared = words.groupBy("leaf", "place", "word").agg(F.count("*").alias("n")).where("n > 1")
    words = words.join(broadcast_if_small(stored(shared, "shared-words")), ["leaf", "place", "word"])
    common = F.sort_array(F.collect_list(F.struct("n", "place", "word")), asc=False).alias("common")
    found = words.groupBy("leaf", "line", "first", "size").agg(common)
    needed = F.ceil((F.col("size") - FIRST_WORDS) * LEAST_CONSTANT).cast("int")
    found = found.where(F.size("common") >= needed).withColumn("least", F.get("common", needed - 1)["n"] * MAJORITY)
    constant = F.filter("common", lambda w: w["n"] > F.col("least"))
    constant = F.array_sort(F.transform(constant, lambda w: F.struct(w["place"].alias("place"), w["word"].alias("word"))))
    found = found.select("leaf", "line", "first", constant.alias("constant"))
    found = found.select("line", F.xxhash64("leaf", "constant").alias("template"), (F.col("first") + F.size("constant")).alias("constants"))
    return found.where(F.col("constants") >= LEAST_WORDS)


def recurring_lines(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, leave_copies: bool = False) -> DataFrame:
    """``document, places``: the numbers of the lines to drop from each document, from 0."""
    lines = stored(_lines(documents), "lines")
    narrow = lines.drop("words")
    least = F.when(F.col("fixed") >= LONG_WORDS, min(2, least_documents)).otherwise(least_documents)
    spread = lambda rows, by: rows.groupBy(by, "document").agg(F.max("fixed").alias("fixed")).groupBy(by).agg(
        F.count("*").alias("documents"), F.min("document").alias("first"), F.max("fixed").alias("fixed")
    ).where(F.col("documents") >= least)
    several = lambda column: F.min(column) != F.max(column)
    leaves = narrow.groupBy("leaf").agg(several(F.xxhash64("document")).alias("shared"), several("line").alias("varied"))
    leaves = stored(leaves.where("shared").select("leaf", "varied"), "leaves")
    templates = stored(_templates(_in_leaves(lines, leaves.where("varied"))), "templates")
    shared = _in_leaves(narrow, leaves).join(broadcast_if_small(templates), "line", "left")
    shared = stored(
        shared.select("document", "at", F.coalesce("template", "line").alias("template"), F.coalesce("constants", "fixed").alias("fixed")), "templated"
    )
    recurring = spread(shared, "template").select("template", "first")
    dropped = shared.join(broadcast_if_small(stored(recurring, "recurring")), "template").where("document != first")
    if leave_copies:
        size = narrow.groupBy("document").agg(F.sum("fixed").alias("size"))
        copied = dropped.groupBy("document", "first").agg(F.sum("fixed").alias("copied")).groupBy("document").agg(F.max("copied").alias("copied"))
        copies = copied.join(size, "document").where(F.col("copied") >= COPIED * F.col("size")).select("document")
        dropped = dropped.join(broadcast_if_small(stored(copies, "copies")), "document", "left_anti")
    return dropped.groupBy("document").agg(F.collect_set("at").alias("places"))


def drop_recurring_lines(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, leave_copies: bool = False) -> DataFrame:
    """``documents`` without the lines whose template recurs across documents.

    Templates of ``LONG_WORDS`` constant words recur from the second document
    on, shorter ones from ``least_documents``.
    The document with the smallest id keeps its lines, so of many copies one
    stays whole.  With ``leave_copies``, a document that has ``COPIED`` of its
    words from lines of one other document keeps them too: removing near
    copies is left to a later step, which would not know them by the few lines
    that differ.  All columns stay, with ``text`` shortened and
    ``dropped_lines`` added.  Lines end at line feeds; lines of fewer than
    ``LEAST_WORDS`` words, and null and empty texts, stay as they are.  Rows
    that repeat an id and text count as one document and lose the same lines.
    """
    drops = broadcast_if_small(stored(recurring_lines(documents, least_documents, leave_copies), "drops"))
    drops = drops.select(F.col("document").alias("_document"), F.col("places").alias("_places"))
    joined = documents.join(drops, row_key() == F.col("_document"), "left")
    kept = F.filter(F.split("text", "\n"), lambda _, at: ~F.array_contains("_places", at))
    shorter = F.when(F.col("_places").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    dropped = F.when(F.col("_places").isNull(), 0).otherwise(F.size("_places")).cast("long")
    return joined.withColumns({"text": shorter, "dropped_lines": dropped}).drop("_document", "_places")
