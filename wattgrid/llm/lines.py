"""Fuzzy line deduplication.

Lines are compared without their punctuation and spacing: A-Z count as lower case, and everything between words
that are made of ASCII letters, digits and other characters is the same. Every line is written with one sign for each word and
cut into parts of a few signs, each with its SimHash. Lines that have the same SimHash at the same place are compared by edit
distance. A changed word spoils only the part it is in, and a line that may differ in so many words has more parts than that:
one of them is whole, by the pigeonhole principle. The first half of a line is cut from its start and the second half from its
end, so an added or missing word leaves all parts on one side of it in their places.

Lines are similar if a tenth of their words or fewer were edited. Short lines, and those of scripts without spaces,
are cut and compared by letters instead. Of every connected group of similar lines one occurrence stays, the first by document.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wattgrid.llm.groups import group_by_keys, odd_marks
from wattgrid.llm.texts import read_documents, stored

#: Lines with fewer words and fewer letters recur by chance (headings, list marks), so all of them stay.
MIN_WORDS, MIN_LETTERS = 3, 20
SIMILARITY = 0.9
#: Signs in a part of a line. Lines of ``LONG`` signs or one more are cut both ways, as their copies can be a little longer or shorter.
SHORT_PART, LONG_PART, LONG = 5, 7, 21
#: Lines with fewer words, or with more bytes to a word, are compared by letters instead of words.
FEW_WORDS, WORD_BYTES = 10, 48
#: What stands between words, in lower-case text. Characters are listed one by one, as Java looks those up faster than ranges.
BETWEEN_WORDS = "[" + "".join(f"\\x{c:02X}" for c in range(0x80) if chr(c) not in string.ascii_lowercase + string.digits) + "]+"
#: Characters that stand for words in comparisons: all those of two bytes. Two words share one by chance once in 1,920 times.
SIGNS = "".join(map(chr, range(0x80, 0x800)))
#: Numbers of 64 bits that tell for groups of signs whether a line has an odd number of them.
MARKS = 16


def _words(line: Column) -> Column:
    ascii_only = F.octet_length(line) == F.length(line)
    lower = F.when(ascii_only, F.lower(line)).otherwise(F.translate(line, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(lower, BETWEEN_WORDS), "")


def _signs(line: Column, words: Column) -> Column:
    """What a line is compared by: ``signs``, one for each word, or its ``letters``."""
    n, wording = F.size(words), F.array_join(words, " ")
    by_words = (n >= FEW_WORDS) & ((F.octet_length(line) <= WORD_BYTES * n) | (F.octet_length(wording) <= WORD_BYTES * n))
    signs = F.array(*map(F.lit, SIGNS))
    worded = F.array_join(F.transform(words, lambda word: F.get(signs, F.pmod(F.hash(word), F.lit(len(SIGNS))))), "")
    only_symbols = F.btrim(line, F.lit(" \t\r\x0b\f"))
    return F.when(by_words, F.struct(F.lit(False).alias("letters"), worded.alias("signs"))).otherwise(
        F.struct(F.lit(True).alias("letters"), F.lower(F.when(n > 0, wording).otherwise(only_symbols)).alias("signs")))


def _parts(size: int) -> Column:
    """Every part of ``size`` signs and its place: even places count from the start of the line, odd ones from its end."""
    n = F.length("signs")
    count = F.floor((n - 1) / (2 * size)).cast("int") + 1

    def part(place: Column) -> Column:
        k = F.shiftright(place, 1)
        start = F.when(place.bitwiseAND(F.lit(1)) == 0, k * size + 1).otherwise(n - (k + 1) * size + 1)
        return F.struct(place.alias("place"), F.substring("signs", start, F.lit(size)).alias("part"))

    return F.transform(F.sequence(F.lit(0), 2 * count - 1), part)


def simhash(part: Column) -> Column:
    """64-bit SimHash of a part of five or seven signs: each bit is the one that most of their hashes have.

    All 64 bits are counted at once, in numbers that hold a binary digit of every count.
    """
    a, b, c, d, e, f = (F.xxhash64(F.substring(part, k, 1)) for k in range(1, 7))
    # in a part of five, two opposite hashes stand for the missing ones
    g = F.when(F.length(part) == SHORT_PART, F.bitwise_not(f)).otherwise(F.xxhash64(F.substring(part, 7, 1)))

    def odd(x: Column, y: Column, z: Column) -> Column:
        return x.bitwiseXOR(y).bitwiseXOR(z)

    def most(x: Column, y: Column, z: Column) -> Column:
        return x.bitwiseAND(y).bitwiseOR(z.bitwiseAND(x.bitwiseXOR(y)))

    return most(most(a, b, c), most(d, e, f), most(odd(a, b, c), odd(d, e, f), g))


def document_lines(docs: DataFrame) -> DataFrame:
    """Every line that counts: ``doc_id``, document ``key``, ``place``, hash ``line``, its ``signs``, ``letters`` and ``keys``.

    Of equal lines only the first has signs and keys, the parts by which similar lines are found.
    """
    cut = F.transform(F.split("text", "\n"), lambda line: F.struct(line.alias("line"), _words(line).alias("words")))
    written = F.transform(cut, lambda x: _signs(x["line"], x["words"]))
    lines = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), F.posexplode_outer(written).alias("place", "x"))
    lines = lines.select("doc_id", "key", "place", "x.*", F.xxhash64("x.letters", "x.signs").alias("line")).where(
        ~F.col("letters") | (F.length("signs") >= MIN_LETTERS) | (F.size(F.split("signs", " ")) >= MIN_WORDS))
    # repeated rows are the same document, so their lines come first together
    rank = F.rank().over(Window.partitionBy("line").orderBy("doc_id", "key", "place"))
    once = lines.withColumn("rank", rank).withColumn("signs", F.when(F.col("rank") == 1, F.col("signs"))).drop("rank")
    n, none = F.length("signs"), F.array().cast("array<struct<place:int,part:string>>")
    short = F.when((n >= 2 * SHORT_PART) & (n <= LONG + 1), _parts(SHORT_PART)).otherwise(none)
    keys = F.when(n >= LONG, F.concat(_parts(LONG_PART), short)).otherwise(short)
    return stored(once, "lines").withColumn("keys", keys)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Places of all lines that repeat another one: document ``key`` and its ``removed`` line numbers."""
    lines = document_lines(docs)
    firsts = lines.where("signs is not null")
    parts = firsts.select(F.col("line").alias("node"), "letters", F.explode_outer("keys").alias("at")).where("at is not null")
    keyed = parts.select("node", F.xxhash64(simhash(F.col("at.part")), "at.place", F.length("at.part"), "letters").alias("key"))
    same = Window.partitionBy("key")
    shared = keyed.withColumn("low", F.min("node").over(same)).withColumn("high", F.max("node").over(same)).where("low < high")
    members = stored(shared.select("node", "key").distinct(), "line-keys")

    def contents(nodes: DataFrame) -> DataFrame:
        return (firsts.select(F.col("line").alias("node"), F.col("signs").alias("content"), "letters").join(nodes, "node")
                .dropDuplicates(["node"]))

    def brief(held: DataFrame) -> DataFrame:
        """Length and marks of contents, and the most marks that an edit changes.

        An edit takes one sign away and adds one. Lines share most letters, so pairs of neighbouring letters are marked.
        """
        letters = F.split("content", "")
        pairs = F.zip_with(letters, F.slice(letters, 2, F.length("content")), lambda x, y: F.concat(x, F.coalesce(y, F.lit(""))))
        elements = held.select("node", F.explode(F.when(F.col("letters"), pairs).otherwise(letters)).alias("element"))
        marks = odd_marks(elements.select("node", F.xxhash64("element").alias("element")), MARKS)
        changes = F.when(F.col("letters"), 4).otherwise(2)
        return (held.select("node", F.length("content").alias("length"), changes.alias("changes")).join(marks, "node")
                .select("node", F.struct("length", "changes", "marks").alias("brief")))

    def most(x: Column, y: Column) -> Column:
        return F.floor((1 - SIMILARITY) * F.greatest(x, y) + 1e-9).cast("int")

    def near(x: Column, y: Column) -> Column:
        differing = sum((F.bit_count(x["marks"][k].bitwiseXOR(y["marks"][k])) for k in range(MARKS)), F.lit(0))
        edits, longer = most(x["length"], y["length"]), F.abs(x["length"] - y["length"])
        # an added or missing sign changes fewer marks than a replaced one
        return (longer <= edits) & (differing <= F.greatest(x["changes"], y["changes"]) * edits - longer)

    edits = most(F.length("x"), F.length("y"))
    similar = F.when(F.abs(F.length("x") - F.length("y")) <= edits, F.call_function("levenshtein", F.col("x"), F.col("y"), edits) >= 0
                     ).otherwise(False)
    groups = group_by_keys(members, contents, similar, brief=brief, near=near).withColumnRenamed("node", "line")
    found = firsts.select("line", "doc_id", "key", "place").distinct().join(groups, "line")
    kept = found.groupBy("root").agg(F.min(F.struct("doc_id", "key", "place")).alias("kept"))
    similar_ones = found.join(kept, "root").where("key <> kept.key or place <> kept.place").select("key", "place")
    again = lines.where("signs is null").select("key", "place").union(similar_ones)
    return again.groupBy("key").agg(F.collect_set("place").alias("removed"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that repeat another one, in ``text``; all other columns stay as they are.

    Uses ``doc_id`` and ``text``. Every row stays, even if all its lines go. Null and empty
    texts stay as they are, and so do lines of fewer than three words and twenty letters, copies included.
    Repeated rows count as one document and are treated alike. An empty table stays empty.
    """
    removed = repeated_lines(docs).select(F.col("key").alias("_key"), F.col("removed").alias("_removed"))
    kept = F.filter(F.split("text", "\n"), lambda _, place: ~F.array_contains("_removed", place))
    text = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return (docs.withColumn("_key", F.xxhash64("doc_id", "text")).join(removed, "_key", "left")
            .withColumn("text", text).select(*docs.columns))


def fuzzy_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every landed document without lines that repeat another one."""
    return drop_repeated_lines(read_documents(spark, sf_dir))
