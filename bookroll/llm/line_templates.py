"""Drops lines whose template recurs across documents.

Lines go down a tree of fixed depth, as log parsers do it: first by their number
of words, then by their leading words, numbers left out. At the leaf the rest of
the line is cut into a few fields. Lines that agree in all fields but one are of
the same template, and the odd field is its variable part. Each line therefore
has one key for itself and one for each field left out; lines that share a key
share a template. Keys are hashes, so that texts are not shuffled to compare
them, and only smallest and largest ids are kept of each.

Templates with several variable parts ("Posted by <name> in <section> on Monday")
are told by counts over all documents. Here a leaf holds the lines of a length
that begin, or that end, with the same two words. At each place of the line it is
counted how many lines of the leaf have which word. Constant words are commoner
than what fills the variable parts, so lines of one template agree in the commoner
two thirds of their words, wherever these are.

Very short lines ("Thank you.") also recur by chance, the more often the shorter
they are and the more documents there are. They count as recurring from a number
of documents on that grows with both; the same holds for the constant words of a
template with several variable parts.

A template's first document keeps its lines; others lose them. Only DataFrame
operations are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookroll.llm.batches import few_rows_at_once
from bookroll.session import fresh_folder, remove_folder, written

#: Lines with as many words or bytes don't recur by chance: two documents are enough.
LONG_WORDS, LONG_BYTES = 5, 40
#: Shorter lines recur in this many documents at least, and in this share of all
#: documents if they have one word; each further word divides the share by ten.
SHORT_DOCUMENTS, ONE_WORD_SHARE = 10, 0.02
#: Lines with fewer words have no variable field apart from numbers.
LEAST_WORDS_WITH_FIELD = 12
LEADING_WORDS = 3
FIELDS = 4
#: Templates with several variable parts recur in this many documents at least.
TEMPLATE_DOCUMENTS = 5
#: Longer lines are cut into this many places of several words each.
PLACES = 12
#: Words at the beginning or end that lines of a leaf share.
END_WORDS = 2
#: White space other than the space character.
OTHER_SPACES = r"[\t\x0B\f\r\x85\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
#: Scripts that don't divide words by spaces; two characters count as a word.
UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]{1,2})"


def _words(line: Column) -> Column:
    plain = F.regexp_replace(F.regexp_replace(line, r"\d+", "0"), OTHER_SPACES, " ")
    # Only texts with many bytes a character can be in these scripts for the most part.
    spaced = F.when(F.octet_length(line) > F.length(line) * 1.5, F.regexp_replace(plain, UNSPACED, " $1 ")).otherwise(plain)
    return F.array_remove(F.split(spaced, " "), "")


def _places(words: Column) -> Column:
    """Hashes of the words at each place of a line."""
    count = F.size(words)
    places = F.least(count, F.lit(PLACES))

    def start(i: Column) -> Column:
        return F.floor(i * count / places).cast("int")

    return F.transform(F.sequence(F.lit(0), places - 1), lambda i: F.hash(F.slice(words, start(i) + 1, start(i + 1) - start(i))))


def _of_words(words: Column) -> Column:
    """``words``, ``long``, ``keys``, ``leaves`` and ``places`` of a line; the last two are null for a short line."""
    count = F.size(words)
    length = F.ceil((count - LEADING_WORDS) / FIELDS).cast("int")
    node = F.xxhash64(count, F.slice(words, 1, LEADING_WORDS))
    fields = [F.xxhash64(F.slice(words, F.lit(LEADING_WORDS + 1) + length * i, length)) for i in range(FIELDS)]

    def keys(f: Column) -> Column:
        each = [f[i] for i in range(FIELDS)]
        left_out = [F.xxhash64(node, F.lit(i), *(x for j, x in enumerate(each) if j != i)) for i in range(FIELDS)]
        own = F.xxhash64(node, F.lit(-1), *each)
        return F.when(count >= LEAST_WORDS_WITH_FIELD, F.array(own, *left_out)).otherwise(F.array(own))

    short = F.array(F.xxhash64(count, words))
    long = (count >= LONG_WORDS) | (F.octet_length(F.array_join(words, "")) >= LONG_BYTES)
    found = F.when(count >= LONG_WORDS, F.transform(F.array(F.array(*fields)), keys)[0]).otherwise(short)
    leaves = F.array(F.xxhash64(count, F.lit(0), F.slice(words, 1, END_WORDS)), F.xxhash64(count, F.lit(1), F.slice(words, -END_WORDS, END_WORDS)))
    counted = [F.when(count >= LONG_WORDS, c).alias(name) for c, name in ((leaves, "leaves"), (_places(words), "places"))]
    return F.struct(count.alias("words"), long.alias("long"), found.alias("keys"), *counted)


def _lines(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``line_no`` and what :func:`_of_words` finds for each line; blank ones have no words."""
    lines = documents.where("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    found = lines.select("doc_id", "line_no", F.explode(F.transform(F.array(_words(F.col("line"))), _of_words)).alias("found"))
    return found.select("doc_id", "line_no", "found.*")


def _in_many(keys: DataFrame, documents: DataFrame) -> DataFrame:
    """``key`` and ``first`` document of the keys that more documents share than by chance."""
    total = documents.agg(F.count_distinct("doc_id").alias("total"))
    shared = keys.select("key", "words", "doc_id").distinct().groupBy("key", "words").agg(F.min("doc_id").alias("first"), F.count("*").alias("sharing"))
    chance = F.col("total") * ONE_WORD_SHARE * F.pow(F.lit(10.0), 1 - F.col("words"))
    least = F.when(F.col("words") >= LONG_WORDS, TEMPLATE_DOCUMENTS).otherwise(F.greatest(F.lit(SHORT_DOCUMENTS), chance))
    return shared.where(F.col("sharing") >= TEMPLATE_DOCUMENTS).join(F.broadcast(total)).where(F.col("sharing") >= least).select("key", "first")


def _counted_templates(lines: DataFrame, known: DataFrame, kept: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``doc_id``, ``line_no``, ``key`` and constant ``words`` of lines that may have several variable parts.

    Only leaves count that have a line not ``known`` to recur yet, after their first
    document. ``kept`` writes a result.
    """
    branches = lines.where("leaves is not null").select("doc_id", "line_no", "words", F.col("keys")[0].alias("own"), "places", F.explode("leaves").alias("leaf"))

    def large(members: DataFrame, open_line: Column) -> DataFrame:
        """Leaves with enough lines, and an open one that is not in the first document."""
        last = F.max(F.when(open_line, F.col("doc_id"))).alias("last")
        sizes = members.groupBy("leaf").agg(F.count("*").alias("size"), F.min("doc_id").alias("first"), last)
        return sizes.where((F.col("size") >= TEMPLATE_DOCUMENTS) & (F.col("first") < F.col("last"))).select("leaf")

    # Most leaves are small. Of the others, many hold nothing but copies.
    members = branches.join(kept(large(branches, F.lit(True)), "line-leaves"), "leaf")
    members = kept(members.join(known.withColumn("known", F.lit(True)), ["doc_id", "line_no"], "left"), "line-members")
    members = members.join(kept(large(members, F.col("known").isNull()), "open-leaves"), "leaf").withColumn("variant", F.xxhash64("leaf", "own"))
    # Equal lines of a leaf are one variant, so that a very common line is counted once.
    variants = members.groupBy("variant").agg(F.count("*").alias("lines"), *(F.first(c).alias(c) for c in ("leaf", "words", "places")))
    placed = variants.select("variant", "leaf", "words", "lines", F.posexplode("places").alias("place", "field"))
    common = placed.groupBy("leaf", "place", "field").agg(F.sum("lines").alias("common"))
    ranked = placed.join(common, ["leaf", "place", "field"]).groupBy("variant").agg(
        F.first("leaf").alias("leaf"), F.first("words").alias("words"),
        F.sort_array(F.collect_list(F.struct((-F.col("common")).alias("rarity"), "place", "field"))).alias("fields"),
    )
    constant = F.ceil(F.size("fields") * 2 / 3).cast("int")
    key = F.xxhash64("leaf", F.slice("fields", 1, constant)).alias("key")
    templates = ranked.select("variant", key, F.floor(F.col("words") * constant / F.size("fields")).cast("int").alias("words"))
    return members.select("doc_id", "line_no", "variant").join(templates, "variant").select("doc_id", "line_no", "words", "key")


def recurring_lines(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``dropped``: numbers (from 0) of its lines that an earlier document has."""
    spark, folders = documents.sparkSession, []

    def kept(frame: DataFrame, label: str) -> DataFrame:
        folders.append(fresh_folder(spark, label))
        frame.write.parquet(folders[-1])
        return spark.read.parquet(folders[-1])

    with few_rows_at_once(spark):
        lines = kept(_lines(documents), "line-keys").where("words > 0")
    keys = lines.select("doc_id", "line_no", "words", "long", F.explode("keys").alias("key"))
    shared = keys.where("long").groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    shared = shared.select("key", "first").union(_in_many(keys.where("not long"), documents))
    places = ["doc_id", "line_no"]
    known = kept(keys.join(shared, "key").where("doc_id > first").select(places).distinct(), "known-lines")
    templates = kept(_counted_templates(lines, known, kept), "line-templates")
    later = templates.join(_in_many(templates, documents), "key").where("doc_id > first").select(places)
    found = known.union(later).groupBy("doc_id").agg(F.collect_set("line_no").alias("dropped"))
    result = written(found, "recurring-lines")
    for folder in folders:
        remove_folder(spark, folder)
    return result


def drop_recurring_lines(documents: DataFrame, whole_text: str | None = None) -> DataFrame:
    """``documents`` without lines whose template an earlier document has.

    Adds ``dropped_lines`` (long), replacing a column of this name. Documents are
    ordered by ``doc_id``; all rows are returned, texts may become empty. Null
    texts stay null, rows without id keep all their lines, and rows that repeat an
    id count as one document.

    With ``whole_text``, a column of this name holds the text as it was of each
    document that lost lines, and null for others. Copies can still be told by it.
    """
    dropped = recurring_lines(documents.select("doc_id", "text"))
    joined = documents.drop("dropped_lines").join(dropped, "doc_id", "left")
    lines = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "dropped")
    shortened = F.transform(F.array(lines), lambda all_lines: F.array_join(F.transform(kept, lambda i: all_lines[i]), "\n"))
    shortened = F.when(F.col("dropped").isNotNull(), F.get(shortened, F.lit(0)))
    changed = joined.withColumn("dropped", F.struct("dropped", shortened.alias("left")))
    left = F.col("dropped.left")
    columns = [F.coalesce(left, "text").alias("text") if c == "text" else F.col(c) for c in documents.columns if c not in ("dropped_lines", whole_text)]
    if whole_text:
        columns.append(F.when(left.isNotNull(), F.col("text")).alias(whole_text))
    return changed.select(*columns, F.when(left.isNull(), F.lit(0)).otherwise(F.size("dropped.dropped")).cast("long").alias("dropped_lines"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The table ``documents`` without recurring lines."""
    return drop_recurring_lines(spark.read.parquet(f"{folder}/documents.parquet"))
